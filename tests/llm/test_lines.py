"""Tests that duplicate line blocks are kept in the first document and removed from later ones, using synthetic data."""

import random
from itertools import takewhile

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablecheck.llm.lines import find_patience_matches, remove_shared_lines
from tablecheck.operators import skew
from tests.helpers import settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_words,
    assign_random_ids,
)

A, B, C, D = (f"line {letter} " * 6 + "ends" for letter in "abcd")


def brute_force_deduplicate_blocks(texts: dict, min_chars: int) -> dict:
    """Deduplicate blocks by extending every line match with an earlier document, without pairing or diffing."""
    lines_by_id = {
        doc_id: [line.strip(" \t\r") for line in text.split("\n")]
        for doc_id, text in texts.items()
        if text
    }
    occurrences, expected = {}, dict(texts)
    for doc_id, doc_lines in sorted(lines_by_id.items()):
        removed_positions = set()
        for pos, line in enumerate(doc_lines):
            for earlier_lines, earlier_pos in occurrences.get(line, []):
                if (
                    earlier_pos
                    and pos
                    and earlier_lines[earlier_pos - 1] == doc_lines[pos - 1]
                ):
                    continue
                block = [
                    doc_line
                    for doc_line, _ in takewhile(
                        lambda pair: pair[0] == pair[1],
                        zip(doc_lines[pos:], earlier_lines[earlier_pos:]),
                    )
                ]
                if sum(map(len, block)) >= min_chars:
                    removed_positions.update(range(pos, pos + len(block)))
        for pos, line in enumerate(doc_lines):
            occurrences.setdefault(line, []).append((doc_lines, pos))
        expected[doc_id] = "\n".join(
            line
            for i, line in enumerate(texts[doc_id].split("\n"))
            if i not in removed_positions
        )
    return expected


def test_patience_diff_anchors_on_unique_lines():
    assert find_patience_matches("a{{{b", "b{{{a") == [(0, 4)]
    assert find_patience_matches("xabcdy", "zcabdw") == [(1, 2), (2, 3), (4, 4)]
    assert find_patience_matches("xaay", "zaaw") == [(1, 1), (2, 2)]


@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_matches_are_increasing_with_no_common_lines_in_gaps(earlier, later):
    matches = find_patience_matches(earlier, later)
    assert all(earlier[a] == later[b] for a, b in matches)
    for (a, b), (next_a, next_b) in zip(
        [(-1, -1), *matches], [*matches, (len(earlier), len(later))]
    ):
        assert a < next_a and b < next_b
        assert not set(earlier[a + 1 : next_a]) & set(later[b + 1 : next_b])


def test_block_removal_matches_hand_computed_results(spark):
    rows = [
        (1, f"{A}\nok\n\n{B}\n{C}"),
        (2, f"new\n  {A}\r\nok\n\n{B}\nend"),
        (3, f"ok\n{D}\n{D}"),
        (4, f"{C}\nmoved\n{A}\nok"),
        (5, f"{A}\nok\n\n{B}\n{C}"),
        (5, "the other text of a repeated id"),
        (None, D),
        (6, None),
        (7, ""),
    ]
    assert index_by_id(remove_shared_lines(documents(spark, rows))) == {
        1: (5, 0, [], rows[0][1]),
        2: (6, 4, [1], "new\nend"),
        3: (3, 0, [], rows[2][1]),
        4: (4, 3, [1], "moved"),
        5: (5, 5, [1], ""),
        6: (0, 0, [], None),
        7: (0, 0, [], ""),
    }


def test_removes_short_line_blocks_when_total_length_reaches_min_chars(spark):
    menu = "Home page\nAbout us\n\nContact form\nLegal notes"
    texts = {
        1: menu,
        2: menu,
        3: f"top\n{menu}\nend",
        4: menu[:-1],
        5: menu[:-1],
        6: f"{A}\n{menu}",
    }
    actual = dict(
        remove_shared_lines(documents(spark, texts)).select("doc_id", "text").collect()
    )
    assert (
        actual
        == brute_force_deduplicate_blocks(texts, 40)
        == texts | {2: "", 3: "top\nend", 6: A}
    )


def test_removes_blocks_when_reordered_repeated_or_outnumbered_by_short_lines(spark):
    texts = {
        1: f"{A}\n{B}",
        2: f"{B}\n{A}",
        3: f"{A}\nown\n{A}",
        4: f"{C}\nx\ny",
        5: f"x\ny\n{C}",
    }
    actual = dict(
        remove_shared_lines(documents(spark, texts)).select("doc_id", "text").collect()
    )
    assert (
        actual
        == brute_force_deduplicate_blocks(texts, 40)
        == texts | {2: "", 3: "own", 5: "x\ny"}
    )


@pytest.mark.parametrize("min_chars", [12, 40])
def test_deduplication_matches_brute_force_on_random_short_lines(spark, min_chars):
    rng = random.Random(3)
    line_pool = ["", " ", "a", "b" * 5, "c" * 9, "d" * 11, "e" * 20, "f" * 39]
    texts = assign_random_ids(
        rng,
        ["\n".join(rng.choices(line_pool, k=rng.randrange(20))) for _ in range(150)],
    )
    actual = dict(
        remove_shared_lines(documents(spark, texts), min_chars)
        .select("doc_id", "text")
        .collect()
    )
    assert actual == brute_force_deduplicate_blocks(texts, min_chars)


def test_deduplication_matches_brute_force_with_skewed_lines_and_many_duplicates(
    spark, monkeypatch
):
    rng = random.Random(1)
    line_pool = [" ".join(random_words(rng, rng.choice([0, 1, 9]))) for _ in range(400)]
    long_text = [f"{A} {i}" for i in range(20_000)]
    line_lists = [
        line_pool[start : start + rng.randrange(8)]
        + rng.choices([*line_pool, *[B] * 200], k=3)
        for start in range(300)
    ]
    line_lists += [[C, "", D]] * 150 + [
        long_text,
        long_text[:9000] + long_text[12_000:] + long_text[9000:12_000],
    ]
    texts = assign_random_ids(rng, [*map("\n".join, line_lists), *EDGE_CASE_TEXTS * 2])
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = dict(
            remove_shared_lines(documents(spark, texts), 40)
            .select("doc_id", "text")
            .collect()
        )
    assert actual == brute_force_deduplicate_blocks(texts, 40)
    assert list(actual.values()).count(f"{C}\n\n{D}") == 1

    def get_distinct_lines(corpus):
        return {line for text in corpus.values() for line in (text or "").split("\n")}

    assert get_distinct_lines(actual) == get_distinct_lines(texts)
