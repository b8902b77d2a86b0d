"""Tests that the Jaccard join finds the same connected components as brute force without comparing all pairs."""

import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tablecheck.llm import jaccard, postings
from tablecheck.llm.jaccard import (
    compute_required_matches,
    find_similar_pairs,
    cluster_similar_documents,
)
from tests.helpers import normalize_and_sort, settings, tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_random_words,
    random_words,
    assign_random_ids,
    split_words,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_sets(texts: dict, width: int) -> dict:
    shingles_by_id = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(ASCII_LOWER))
        shingles_by_id[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        } - {()}
    return shingles_by_id


def brute_force(texts: dict, width: int, threshold: Fraction) -> dict:
    shingles_by_id, components = shingle_sets(texts, width), {
        doc_id: {doc_id} for doc_id in texts
    }
    for id_a, id_b in combinations(texts, 2):
        overlap = len(shingles_by_id[id_a] & shingles_by_id[id_b])
        if (
            overlap
            and overlap
            >= threshold
            * (len(shingles_by_id[id_a]) + len(shingles_by_id[id_b]) - overlap)
            and id_b not in components[id_a]
        ):
            components |= dict.fromkeys(
                merged := components[id_a] | components[id_b], merged
            )
    return {
        doc_id: (len(shingles_by_id[doc_id]), min(components[doc_id]))
        for doc_id in texts
    }


def make_near_duplicate_corpus(rng: random.Random) -> dict:
    """Generate near-threshold clusters, a similarity chain, duplicates, shared passages and small-vocabulary texts."""
    word_lists, passage = [], random_words(rng, 40)
    for _ in range(12):
        original = random_words(rng, rng.randrange(20, 120))
        word_lists += [
            replace_random_words(rng, original, rng.randrange(4))[
                : rng.choice([None, None, -3])
            ]
            for _ in range(8)
        ]
    long_text = random_words(rng, 60_000)
    word_lists += [
        long_text,
        replace_random_words(rng, long_text, 300),
        *(long_text[start : start + 100] for start in range(0, 100, 5)),
    ]
    word_lists += [
        passage + random_words(rng, rng.randrange(12)) for _ in range(40)
    ] + [passage[:9]] * 30
    word_lists += [
        random_words(rng, rng.randrange(1, 25), vocabulary=rng.choice([2, 3, 30]))
        for _ in range(120)
    ]
    return assign_random_ids(
        rng,
        [
            *map(" ".join, word_lists),
            *EDGE_CASE_TEXTS * 2,
            "ONE",
            "é",
            "É",
            "a a a a a a a a",
            "a\ta a a a",
        ],
    )


@pytest.mark.parametrize(
    ("width", "percent", "hot_from"), [(4, 85, 3), (5, 80, 256), (1, 50, 20)]
)
def test_components_match_brute_force(spark, monkeypatch, width, percent, hot_from):
    monkeypatch.setattr(postings, "MIN_HOT_POSTINGS", hot_from)
    texts = make_near_duplicate_corpus(random.Random(width))
    result_df = cluster_similar_documents(documents(spark, texts), width, percent / 100)
    assert index_by_id(result_df) == brute_force(texts, width, Fraction(percent, 100))


def test_finds_all_similar_pairs_of_distinct_sets_with_longest_prefixes(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "VERIFICATION_COST", 10**6)
    texts = make_near_duplicate_corpus(random.Random(7))
    shingles_by_id = {
        doc_id: frozenset(shingles)
        for doc_id, shingles in shingle_sets(texts, 2).items()
        if shingles
    }
    canonical_ids = {
        shingles_by_id[doc_id]: doc_id
        for doc_id in sorted(shingles_by_id, reverse=True)
    }
    similarities = {
        (id_a, id_b): (overlap := len(shingles_by_id[id_a] & shingles_by_id[id_b]))
        / (len(shingles_by_id[id_a]) + len(shingles_by_id[id_b]) - overlap)
        for id_a, id_b in combinations(sorted(canonical_ids.values()), 2)
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        similar_pairs, duplicates = map(
            tuples, find_similar_pairs(documents(spark, texts), 2, 0.7)
        )
    assert similar_pairs == normalize_and_sort(
        (*pair, score) for pair, score in similarities.items() if score >= 0.7
    )
    assert duplicates == normalize_and_sort(
        (doc_id, canonical_ids[shingles])
        for doc_id, shingles in shingles_by_id.items()
        if canonical_ids[shingles] != doc_id
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard._verified
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda pairs, sets: candidate_counts.append(pairs.count())
        or original_verify(pairs, sets),
    )
    rng = random.Random(1)
    original = random_words(rng, 150)
    texts = dict(
        enumerate(
            " ".join(replace_random_words(rng, original, rng.randrange(1, 5)))
            for _ in range(800)
        )
    )
    assert index_by_id(
        cluster_similar_documents(documents(spark, texts), 4, 0.85)
    ) == brute_force(texts, 4, Fraction(85, 100))
    assert sum(candidate_counts) < 25 * len(texts)


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_dropped(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [
        (1, words),
        (2, words[:17]),
        (3, words[4:]),
        (None, words),
        (4, ["z"]),
        (4, words),
        (4, words),
    ]
    result_df = cluster_similar_documents(
        documents(spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows]),
        1,
        0.85,
    )
    assert index_by_id(result_df) == {1: (20, 1), 2: (17, 1), 3: (16, 3), 4: (20, 1)}


@pytest.mark.parametrize(
    ("frequencies", "expected"),
    [
        ([2, 3, 5, 6, 7, 8, 9, 10, 11, 12], 2),
        ([4, 4, 4, 5, 6, 7, 8, 9, 10, 11], 4),
        ([2, 3, 5, *[9000] * 7], 1),
        ([500] * 10, 1),
        ([400, 400, 500, *[600] * 7], 1),
    ],
    ids=[
        "chance matches",
        "a short passage",
        "too costly to lengthen",
        "near copies",
        "near copies that lost lines",
    ],
)
def test_prefix_is_extended_only_when_cost_effective(frequencies, expected):
    assert (
        compute_required_matches(
            np.array(frequencies, float), prefix_length=3, overlap=100
        )
        == expected
    )
