"""Low-cost estimates to run before an expensive exact check. None of them shuffles the table's raw rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.columns import (
    all_not_null,
    column,
    is_finite,
    to_load_date,
    merge_group,
)
from tablecheck.functions.ratios import drop_fraction
from tablecheck.model import LOAD_DATE

# HyperLogLog precision: the standard error is 0.2% with 2^18 registers and 0.8% with 2^14.
PRECISE_SKETCH_BITS = 18
DAILY_SKETCH_BITS = 14

# The relative rank error of approximate percentiles is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# The frequent-items sketch's count error is less than 3.5 / MAX_TRACKED_VALUES of the row count.
MAX_TRACKED_VALUES = 10_000


def _key_sketch(key_cols: Sequence[str], precision_bits: int) -> Column:
    """Build an HLL sketch of keys with no null columns. Hashing first supports any type and empty strings."""
    return F.hll_sketch_agg(
        F.when(all_not_null(key_cols), F.xxhash64(*map(column, key_cols))),
        precision_bits,
    )


def estimate_duplicate_rates(df: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Return each key's exact non-null row count (``keyed_rows``), ``distinct_estimate`` and ``surplus_fraction``."""
    partial_df = df.groupBy(merge_group()).agg(
        F.array(*(F.count_if(all_not_null(key)) for key in keys)).alias("rows"),
        F.array(*(_key_sketch(key, PRECISE_SKETCH_BITS) for key in keys)).alias(
            "sketches"
        ),
    )

    def merge_key_stats(key_index: int) -> Column:
        keyed_rows = F.coalesce(F.sum(F.col("rows")[key_index]), F.lit(0))
        estimate = F.hll_sketch_estimate(F.hll_union_agg(F.col("sketches")[key_index]))
        return F.struct(
            F.lit(",".join(keys[key_index])).alias("key_columns"),
            keyed_rows.alias("keyed_rows"),
            F.least(estimate, keyed_rows).alias("distinct_estimate"),
        )

    return (
        partial_df.agg(F.array(*map(merge_key_stats, range(len(keys)))).alias("keys"))
        .select(F.inline("keys"))
        .withColumn(
            "surplus_fraction",
            drop_fraction(F.col("keyed_rows"), F.col("distinct_estimate")),
        )
    )


DAILY_SKETCH_SCHEMA = "load_date DATE, row_count BIGINT, key_sketch BINARY"


def build_daily_key_sketches(
    df: DataFrame, key_cols: Sequence[str], date_column: str = LOAD_DATE
) -> DataFrame:
    """Return the ``row_count`` and a ``key_sketch`` of at most 16 kB for each load date."""
    load_date = to_load_date(date_column)
    return (
        df.filter(load_date.isNotNull())
        .groupBy(load_date.alias("load_date"))
        .agg(
            F.count("*").alias("row_count"),
            _key_sketch(key_cols, DAILY_SKETCH_BITS).alias("key_sketch"),
        )
    )


def estimate_distinct_keys(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct key counts using only the daily sketches."""
    is_same_day = F.col("age") == 0
    return (
        sketches_df.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("load_date", "age").alias("load_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("row_count"))).alias("row_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("key_sketch"))).alias(
                "day_keys"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("key_sketch")).alias("week_keys"),
        )
        .filter("row_count IS NOT NULL")
    )


def estimate_range_bounds(
    df: DataFrame, group_by: Sequence[str], column_names: Sequence[str]
) -> DataFrame:
    """Return the exact count and approximate ``p01``, ``p50`` and ``p99`` of finite values per group and column."""

    def summarize_column(column_name: str) -> Column:
        finite_value = F.when(
            is_finite(column(column_name)), column(column_name).cast("double")
        )
        return F.struct(
            F.lit(column_name).alias("column_name"),
            F.count(finite_value).alias("value_count"),
            F.percentile_approx(
                finite_value, [0.01, 0.5, 0.99], PERCENTILE_ACCURACY
            ).alias("percentiles"),
        )

    return (
        df.groupBy(*group_by)
        .agg(F.array(*map(summarize_column, column_names)).alias("summaries"))
        .select(*group_by, F.inline("summaries"))
        .filter("value_count > 0")
        .withColumns(
            {
                name: F.col("percentiles")[index]
                for index, name in enumerate(["p01", "p50", "p99"])
            }
        )
        .drop("percentiles")
    )


def find_hot_keys(df: DataFrame, column_name: str, share: float) -> DataFrame:
    """Return the non-null values that make up roughly ``share`` of the rows or more, with a ``count_estimate``.

    Values with a frequency of at least ``share`` are always reported; those below ``share / 2`` never are.
    """
    max_tracked = max(MAX_TRACKED_VALUES, math.ceil(20 / share))
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {math.ceil(2 / share)})"
    return (
        df.select(column(column_name).alias("value"))
        .filter("value IS NOT NULL")
        .groupBy(merge_group())
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
        )
        # Group by a constant instead of aggregating globally: Spark cannot combine sketches on empty input.
        .groupBy(F.lit("all"))
        .agg(F.sum("rows").alias("rows"), F.expr(top_k_expr).alias("frequent"))
        .select("rows", F.inline("frequent"))
        .filter(F.col("count") >= F.col("rows") * share * 0.75)
        .select(
            F.col("item").alias(column_name), F.col("count").alias("count_estimate")
        )
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the ``join_key`` values in ``child_df`` that are missing from ``parent_df``, with their ``row_count``.

    Both sides are reduced to distinct keys before the join, so only one column is read and no raw rows
    are shuffled. This is cheap enough to compute exactly, with no false positives or false negatives.
    """
    child_keys, parent_keys = (
        df.select(column(join_key)).filter(column(join_key).isNotNull())
        for df in (child_df, parent_df)
    )
    return (
        child_keys.groupBy(column(join_key))
        .agg(F.count("*").alias("row_count"))
        .join(parent_keys.distinct(), join_key, "left_anti")
    )


def deterministic_sample(
    df: DataFrame, id_column: str, share: float, seed: int = 0
) -> DataFrame:
    """Sample each row with probability ``share`` by hashing its unique ID, independent of partitioning."""
    hash_bucket = F.pmod(F.xxhash64(column(id_column), F.lit(seed)), F.lit(2**30))
    return df.filter(hash_bucket < share * 2**30)
