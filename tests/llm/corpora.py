"""Helpers for building small synthetic corpora, including edge cases that every operator must handle."""

import random
import re

from pyspark.sql import functions as F

from tests.helpers import create_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "size token group rank count score key value words lines id first sections rejected decoded copy a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\x00 three",
    "é\u00a0É \u2003 🔧\x1c\x85x",
]


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate ``count`` synthetic words."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with new words substituted at ``num_edits`` random positions."""
    words = list(words)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"x{rng.randrange(10**9)}"
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assign_random_ids(
    rng: random.Random, texts: list[str | None]
) -> dict[int, str | None]:
    """Assign each text a random ID, including negative IDs and the int64 boundary values."""
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**6), 10**6), len(texts) - 2)]
    return dict(zip(rng.sample(ids, len(ids)), texts))


def documents(spark, rows, schema: str = "doc_id LONG, text STRING"):
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    rows = rows.items() if isinstance(rows, dict) else rows
    return (
        create_df(spark, schema, rows)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def index_by_id(df) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = [tuple(row) for row in df.collect()]
    rows_by_id = {row[0]: row[1:] for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
