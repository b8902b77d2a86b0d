"""Tests that spaced seeds find the same overlaps as a sliding-window search, using synthetic benchmark items."""

import random
import re
from itertools import combinations

import pytest

from tablecheck.llm import decontamination
from tablecheck.llm.decontamination import OverlapConfig, find_contamination
from tests.helpers import (
    executed_plan,
    create_df,
    normalize_and_sort,
    plans_run,
    settings,
    tuples,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_words,
    assign_random_ids,
)

BENCHMARK_ITEM = [f"item{i}" for i in range(13)]


def benchmark(spark, texts):
    return create_df(spark, "item_id LONG, text STRING", enumerate(texts))


def max_matching_words(doc_words: list[str], item_words: list[str]) -> int:
    max_matches = 0
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= offset + pos < len(doc_words) and doc_words[offset + pos] == word
            for pos, word in enumerate(item_words)
        ]
        max_matches = max(
            max_matches,
            *(sum(matches[start : start + 13]) for start in range(len(item_words))),
        )
    return max_matches


@pytest.mark.parametrize("broadcast_seeds", [8_000_000, 0])
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast_seeds):
    rng = random.Random(2)
    items = [random_words(rng, length, vocabulary=3) for length in (11, 13, 20, 30)]
    texts = assign_random_ids(
        rng,
        [
            " ".join(random_words(rng, rng.randrange(70), vocabulary=3))
            for _ in range(150)
        ],
    )
    expected = {}
    for doc_id, text in texts.items():
        overlaps = {
            item_id: count
            for item_id, item in enumerate(items)
            if (count := max_matching_words(text.split(), item)) >= 11
        }
        expected[doc_id] = (
            bool(overlaps),
            list(overlaps),
            max(overlaps.values(), default=0),
        )
    assert (
        10 < sum(is_contaminated for is_contaminated, _, _ in expected.values()) < 100
    )
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", broadcast_seeds)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            index_by_id(
                find_contamination(
                    documents(spark, texts), benchmark(spark, map(" ".join, items))
                )
            )
            == expected
        )


def test_tolerates_two_substitutions_but_not_three_across_tile_boundaries(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(
            ["pad"] * (240 + i % 20)
            + [
                "other" if pos in positions else BENCHMARK_ITEM[pos]
                for pos in range(13)
            ]
        )
        for i, positions in enumerate(substitutions)
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, [" ".join(BENCHMARK_ITEM)])
    )
    assert index_by_id(result_df.select("doc_id", "contaminated")) == {
        i: (len(p) == 2,) for i, p in enumerate(substitutions)
    }
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", executed_plan(result_df)
    )


def test_reports_all_items_containing_leaked_passage(spark):
    passage = " ".join(BENCHMARK_ITEM)
    shared_text = "before " * 20 + passage + " after" * 20
    unique_text = " ".join(f"own{i}" for i in range(13))
    benchmark_df = benchmark(
        spark,
        [shared_text, shared_text, f"{unique_text} {shared_text}", "unrelated " * 13],
    )
    result_df = find_contamination(
        documents(spark, {1: passage, 2: unique_text, 3: "clean"}), benchmark_df
    )
    assert index_by_id(result_df) == {
        1: (True, [0, 1, 2], 13),
        2: (True, [2], 13),
        3: (False, [], 0),
    }


def test_handles_edge_case_rows_and_short_items(spark):
    passage = " ".join(BENCHMARK_ITEM)
    benchmark_df = benchmark(
        spark, [None, "", passage, passage, "a b c d e f g h", "far too short"]
    )
    rows = [
        (1, "far " * 200_000 + ", ".join(BENCHMARK_ITEM).upper()),
        (2, "a b c d e f g h"),
        (3, "a b c d e f g x"),
    ]
    rows += [
        (4, "far too short"),
        (None, passage),
        (5, passage),
        (5, passage),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    overlaps = {1: ([2, 3], 13), 2: ([4], 8), None: ([2, 3], 13), 5: ([2, 3], 13)}
    expected = [
        (doc_id, doc_id in overlaps, *overlaps.get(doc_id, ([], 0)))
        for doc_id, _ in rows
    ]
    assert tuples(
        find_contamination(documents(spark, rows), benchmark_df)
    ) == normalize_and_sort(expected)
    assert (
        find_contamination(documents(spark, rows[1:]), benchmark(spark, []))
        .where("contaminated")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("broadcast_hashes", "is_anchored"),
    [(4 * len(BENCHMARK_ITEM), True), (3 * len(BENCHMARK_ITEM), False)],
)
def test_anchor_prefilter_is_used_only_within_broadcast_limit(
    spark, monkeypatch, broadcast_hashes, is_anchored
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", broadcast_hashes)
    with plans_run(spark) as plans:
        result_df = find_contamination(
            documents(spark, {1: " ".join(BENCHMARK_ITEM)}),
            benchmark(spark, [" ".join(BENCHMARK_ITEM)]),
        )
    assert index_by_id(result_df) == {1: (True, [0], 13)}
    (semi_join_plan,) = [plan for plan in plans if "LeftSemi" in plan]
    assert (
        bool(
            re.search(
                r"(?s)explode\(array\(xxhash64.*\[anchor#\d+L\], LeftSemi",
                semi_join_plan,
            )
        )
        == is_anchored
    )


@pytest.mark.parametrize(
    "overlap",
    [
        OverlapConfig(),
        OverlapConfig(13, 0, ("1" * 13,)),
        OverlapConfig(13, 1, ("11", "101", "1001")),
    ],
)
def test_anchors_cause_no_false_positives_or_negatives_across_masks(spark, overlap):
    passage = " ".join(BENCHMARK_ITEM)
    anchor_only_text = " ".join(
        word if pos in (0, 2, 5) else "other" for pos, word in enumerate(BENCHMARK_ITEM)
    )
    rows = [
        (1, passage),
        (1, None),
        (None, f"ends with {passage}"),
        (None, ""),
        (2, anchor_only_text),
        (2, anchor_only_text),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, start=10)
    expected = [
        (doc_id, True, [0], 13) if doc_id in (1, None) else (doc_id, False, [], 0)
        for doc_id, _ in rows
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, [passage, None, ""]), overlap
    )
    assert tuples(result_df) == normalize_and_sort(expected)


@pytest.mark.parametrize("masks", [("1111111",), ("0111",), ("1" * 14,), ()])
def test_rejects_masks_that_could_miss_overlaps(masks):
    with pytest.raises(ValueError, match="mask"):
        OverlapConfig(masks=masks)
