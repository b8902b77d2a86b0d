"""Token attribution matches a brute-force reference that uses offsets from an independent tokenizer."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablecheck.llm.documents import get_tokenizer_path
from tablecheck.llm.token_counts import ATTRIBUTION_RULES, count_tokens, concat_fields
from tests.helpers import create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents

TEXTS = [
    *EDGE_CASE_TEXTS,
    "Internationalization isn't simple.\n\nReally?",
    "日本語 🔧🔧 naïve <|endoftext|>",
]


@pytest.fixture(scope="module")
def ranks():
    return get_tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return tokenizer


def brute_force(
    token_spans: list[tuple[int, int]], sections: list[tuple], rule: str
) -> tuple:
    counts = [0.0] * len(sections)
    num_crossing = 0
    num_unassigned = 0
    for start, end in token_spans:
        overlaps = {
            index: range(max(start, low), min(end, high))
            for index, (_, low, high) in enumerate(sections)
        }
        nonempty_overlaps = {
            index: overlap for index, overlap in overlaps.items() if overlap
        }
        num_unassigned += not nonempty_overlaps
        num_crossing += bool(nonempty_overlaps) and list(
            nonempty_overlaps.values()
        ) != [range(start, end)]
        if rule == "proportional":
            for index, overlap in nonempty_overlaps.items():
                counts[index] += len(overlap) / sum(
                    map(len, nonempty_overlaps.values())
                )
        elif nonempty_overlaps:
            score_overlap = {
                "first": lambda span: -span.start,
                "last": lambda span: span.stop,
                "majority": len,
            }[rule]
            counts[
                max(
                    nonempty_overlaps,
                    key=lambda index: score_overlap(nonempty_overlaps[index]),
                )
            ] += 1
    return len(token_spans), num_crossing, num_unassigned, pytest.approx(counts)


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_matches_brute_force(spark, ranks, library, rule):
    rng, rows = random.Random(4), []
    for doc_id, text in enumerate(TEXTS * 12):
        bounds = [
            rng.choices(range(-2, len(text or "") + 3), k=2)
            for _ in range(rng.randrange(6))
        ]
        rows.append(
            (
                doc_id,
                text,
                [(f"part{index}", *pair) for index, pair in enumerate(bounds)],
            )
        )
    input_df = documents(
        spark,
        rows,
        "doc_id LONG, text STRING, parts ARRAY<STRUCT<label: STRING, a: INT, b: INT>>",
    )
    result_df = count_tokens(input_df, ranks, F.col("parts"), rule).withColumn(
        "sections", F.col("sections.tokens")
    )
    expected = {
        doc_id: brute_force(library.encode(text or "").offsets, sections, rule)
        for doc_id, text, sections in rows
    }
    assert index_by_id(result_df) == expected


def test_token_spanning_two_fields_is_counted_once(spark, ranks):
    fields_df = create_df(
        spark,
        "doc_id LONG, head STRING, gap STRING, tail STRING",
        [(1, "the inter", None, "national day")],
    )
    concatenated_df = concat_fields(fields_df, ["head", "gap", "tail"], separator="")
    sections = [("head", 0, 9, 1.0), ("gap", 9, 9, 0.0), ("tail", 9, 21, 2.0)]
    assert index_by_id(count_tokens(concatenated_df, ranks, F.col("sections"))) == {
        1: (3, 1, 0, sections)
    }


def test_line_token_counts_sum_to_total_for_edge_case_and_long_texts(
    spark, ranks, library
):
    texts = [
        *TEXTS,
        "some words here\n" * 20_000,
        "ab" * 20_000,
        " " * 20_000 + "x",
        "\n\nlate title",
    ]
    results = count_tokens(
        documents(spark, [*enumerate(texts), (None, "x"), (None, "x")]), ranks
    ).collect()
    assert [row.n_tokens for row in results] == [
        len(library.encode(text or "")) for text in texts
    ] + [1, 1]
    assert all(
        sum(section.tokens for section in row.sections) == row.n_tokens
        for row in results
    )
    expected_sections = [("title", 0, 35), ("paragraph", 35, 36), ("paragraph", 36, 43)]
    assert [section[:3] for section in results[6].sections] == expected_sections


def test_counts_over_a_million_consecutive_spaces(spark, ranks):
    (result,) = count_tokens(
        documents(spark, {1: "two words" + " " * 1_200_000 + " more"}), ranks
    ).collect()
    assert result.n_tokens == 2 + 1_200_000 + 1


def test_no_tokens_are_attributed_to_null_sections(spark, ranks):
    rows = [(1, "two words", None), (2, "two words", [None, (None, None, 3)])]
    input_df = create_df(
        spark,
        "doc_id LONG, text STRING, parts ARRAY<STRUCT<name: STRING, a: INT, b: INT>>",
        rows,
    )
    assert index_by_id(count_tokens(input_df, ranks, F.col("parts"))) == {
        1: (2, 0, 2, []),
        2: (2, 0, 2, [(None, 0, 0, 0.0)]),
    }
