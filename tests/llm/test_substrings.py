"""Anchor-and-extend substring deduplication matches a brute-force comparison of all windows."""

import random

import pytest

from tablecheck.llm import postings
from tablecheck.llm.substrings import remove_duplicate_substrings
from tests.helpers import executed_plan, settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_random_words,
    random_words,
    assign_random_ids,
    split_words,
)


def brute_force(texts: dict, width: int) -> dict:
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed = {
            pos
            for start, window in enumerate(windows)
            if window in seen
            for pos in range(start, start + width)
        }
        expected[doc_id] = (
            len(words),
            len(removed),
            " ".join(word for pos, word in enumerate(words) if pos not in removed),
        )
        seen.update(windows)
    return expected


@pytest.mark.parametrize(("width", "hot_from"), [(50, 256), (50, 3), (7, 5), (1, 3)])
def test_removal_matches_brute_force(spark, monkeypatch, width, hot_from):
    monkeypatch.setattr(postings, "MIN_HOT_POSTINGS", hot_from)
    rng, word_lists = random.Random(width), []
    # Cover passage lengths just below, at and just above the window width, at every offset from a block boundary.
    for offset in range(width + 1):
        for length in (width - 1, width, width + 1):
            passage = random_words(rng, length, 10**6)
            word_lists += [
                random_words(rng, prefix_len, 10**6)
                + passage
                + random_words(rng, 2, 10**6)
                for prefix_len in (offset, offset + 3)
            ]
    original = random_words(rng, 200)
    long_text = random_words(rng, 40_000)
    word_lists += [
        replace_random_words(rng, original, rng.randrange(4)) for _ in range(60)
    ] + [long_text, long_text[30_000:30_400]]
    word_lists += [
        ["a"] * 500,
        ["a"] * 60,
        ["A"] * 60,
        ["a", "b"] * 70,
        ["b", "a"] * 26,
    ]
    texts = assign_random_ids(
        rng,
        [
            *(rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists),
            *EDGE_CASE_TEXTS * 2,
        ],
    )
    assert index_by_id(
        remove_duplicate_substrings(documents(spark, texts), width).drop("removed")
    ) == brute_force(texts, width)


def test_removal_with_multi_hop_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(postings, "MAX_RECEIVERS", 2)
    rng = random.Random(3)
    original = random_words(rng, 120)
    texts = assign_random_ids(
        rng,
        [
            " ".join(replace_random_words(rng, original, rng.randrange(20)))
            for _ in range(80)
        ],
    )
    assert index_by_id(
        remove_duplicate_substrings(documents(spark, texts), 9).drop("removed")
    ) == brute_force(texts, 9)


def test_merges_spans_and_drops_null_and_duplicate_ids(spark):
    rows = [
        (None, "x a b c"),
        (1, "a b c d e"),
        (1, "a b c d e"),
        (2, "x a b c d x c d e a b c"),
        (2, "y"),
        (3, None),
    ]
    assert index_by_id(remove_duplicate_substrings(documents(spark, rows), 3)) == {
        1: (5, 0, [], "a b c d e"),
        2: (12, 10, [(1, 5), (6, 12)], "x x"),
        3: (0, 0, [], ""),
    }


def test_texts_are_shuffled_once_for_both_joins(spark, small_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(
            remove_duplicate_substrings(
                spark.read.parquet(f"{small_dir}/documents.parquet")
            )
        )
    assert "ReusedExchange" in plan
