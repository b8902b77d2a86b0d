"""Shared input handling for corpus operators: document IDs, deduplication and the held-out fold."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.functions.columns import make_unique_name

NUM_FOLDS = 4
HELD_OUT_FOLD = 2


def select_id_and_text(documents_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` as a string, and any ``extra_cols``."""
    return documents_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Deduplicate ``df`` on ``key_col``, since operators that compare rows require a unique, non-null key.

    Rows with a null key are dropped. For duplicate keys, the row with the smallest ``content_col``
    is kept, with nulls sorted last. Full rows are shuffled only if duplicates exist.
    """
    non_null_df = df.filter(F.col(key_col).isNotNull())
    if (
        non_null_df.groupBy(key_col)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
        .isEmpty()
    ):
        return non_null_df
    rank_col = make_unique_name("copy", df.columns)
    key_window = Window.partitionBy(key_col).orderBy(
        F.asc_nulls_last(content_col), F.to_json(F.struct("*"))
    )
    return (
        non_null_df.withColumn(rank_col, F.row_number().over(key_window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def held_out() -> Column:
    """Return whether a document is in the 25% fold excluded from training. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)
