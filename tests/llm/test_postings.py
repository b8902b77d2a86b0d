"""Packed shuffles preserve all postings, co-locate equal keys and distribute hot keys across tasks."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablecheck.llm import postings
from tablecheck.llm.arrays import (
    TokenizedTexts,
    mix64,
    rolling_hashes,
    iter_text_chunks,
)

LONGS = st.integers(-(2**63), 2**63 - 1)


@given(
    st.lists(
        st.tuples(LONGS, LONGS, LONGS, st.sampled_from([0, 1, 300, 70_000])), min_size=1
    )
)
def test_block_packing_round_trips(rows):
    *columns, targets = np.array(rows, np.int64).T
    blocks = postings._pack_blocks(np.array(columns), targets)
    actual = [
        (*posting, target)
        for target, block in blocks
        for posting in postings._unpack_block(block).T.tolist()
    ]
    assert sorted(actual) == sorted(rows)


@given(st.lists(st.integers(1, 3), max_size=80), st.integers(1, 60))
def test_rolling_hashes_match_only_for_equal_windows(items, width):
    windows = [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]
    hashes = rolling_hashes(mix64(np.array(items, np.int64)), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_word_hashes_match_only_for_equal_words_regardless_of_position():
    words = [
        "a" * before + char + "a" * after
        for before in range(42)
        for after in range(42)
        for char in "a\x00é🔧"
    ]
    forward_hashes = TokenizedTexts(pa.array([" ".join(words)])).hashes().tolist()
    reversed_hashes = (
        TokenizedTexts(pa.array([None, "", *reversed(words)], pa.large_string()))
        .hashes()
        .tolist()
    )
    assert forward_hashes == reversed_hashes[::-1]
    assert (
        len(set(zip(words, forward_hashes, strict=True)))
        == len(set(words))
        == len(set(forward_hashes))
    )
    assert TokenizedTexts(pa.array([None, " "])).hashes().tolist() == []


def test_chunk_size_is_bounded_without_splitting_texts():
    texts = ["aaaa", None, "bbbb", "c" * 30, "", "dd"]
    chunks = iter_text_chunks(
        [
            pa.record_batch({"text": texts}),
            pa.record_batch({"text": pa.array([], pa.string())}),
        ],
        8,
    )
    assert [chunk["text"].to_pylist() for chunk in chunks] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]


def test_hot_key_is_distributed_across_all_tasks(spark):
    def generate_postings(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield postings.build_postings(ids, np.where(ids % 3 == 0, -7, ids // 2))

    input_df = spark.range(30_000, numPartitions=4)
    hot_keys = postings.find_hot_keys(input_df, generate_postings)
    assert (
        hot_keys.keys.tolist(),
        hot_keys.counts.tolist(),
        hot_keys.all_postings,
    ) == ([-7], [10_000], 30_000)
    shuffle = postings.PostingsShuffle(5, hot_keys.address)

    def extract_keys(batches):
        return (
            pa.record_batch({"key": group[postings.KEY]})
            for group in shuffle.receive(batches)
        )

    counts_df = (
        shuffle.send(input_df, generate_postings)
        .mapInArrow(extract_keys, "key long")
        .groupBy("key", F.spark_partition_id())
        .count()
    )
    assert [
        1800 < row["count"] < 2200 for row in counts_df.filter("key = -7").collect()
    ] == [True] * 5
    assert counts_df.filter("key != -7").count() == 15_000


@given(st.integers(1, 10**7))
def test_no_hop_exceeds_max_receivers(num_tasks):
    widths = postings._compute_range_widths(num_tasks)
    assert widths[-1] == 1 and (len(widths) == 1) == (
        num_tasks <= postings.MAX_RECEIVERS
    )
    assert all(
        width <= next_width * postings.MAX_RECEIVERS
        for width, next_width in zip([num_tasks, *widths], widths)
    )


@pytest.mark.parametrize(("max_receivers", "most_blocks"), [(2048, 12), (4, 4), (3, 3)])
def test_multi_hop_shuffle_routes_all_postings_with_bounded_block_count(
    spark, monkeypatch, max_receivers, most_blocks
):
    monkeypatch.setattr(postings, "MAX_RECEIVERS", max_receivers)
    shuffle = postings.PostingsShuffle(11, postings.by_document)

    def generate_postings(batches):
        return (
            postings.build_postings(ids, -ids, ids % 7)
            for ids in (batch["id"].to_numpy() for batch in batches)
        )

    def unpack(batches):
        return (
            pa.record_batch(list(group), ["doc", "key", "value"])
            for group in shuffle.receive(batches)
        )

    blocks_df = shuffle.send(spark.range(6000, numPartitions=12), generate_postings)
    postings_df = blocks_df.mapInArrow(unpack, "doc long, key long, value long").select(
        "*", F.spark_partition_id()
    )
    expected_tasks = (mix64(np.arange(6000)) % 11).tolist()
    assert sorted(map(tuple, postings_df.collect())) == [
        (doc_id, -doc_id, doc_id % 7, task)
        for doc_id, task in enumerate(expected_tasks)
    ]
    assert (
        blocks_df.groupBy("task").count().agg(F.max("count")).first()[0] == most_blocks
    )


def thinly_spread(batches):
    """Yield chunks of three postings, so key -7 makes up a third of all postings but never repeats within a chunk."""
    for batch in batches:
        for doc_id in batch["id"].to_pylist():
            yield postings.build_postings(
                doc_id, np.array([-7, 2 * doc_id, 2 * doc_id + 1])
            )


def test_detects_hot_key_that_never_repeats_within_a_chunk(spark, monkeypatch):
    monkeypatch.setattr(postings, "DRAW_EVERY", 300)
    hot_keys = postings.find_hot_keys(
        spark.range(12_000, numPartitions=4), thinly_spread
    )
    assert (hot_keys.keys.tolist(), hot_keys.all_postings) == ([-7], 36_000)
    assert 6000 < hot_keys.counts[0] < 18_000 and hot_keys.holders[0] < 2000
