"""Skew-resistant window operations that avoid sorting all rows of a hot key in one task.

A standard window sends all rows for a key to one task. These operators produce the same results
but scale when one key accounts for a large share of the table. Null is treated as a regular key.
"""

from collections.abc import Mapping, Sequence
from numbers import Rational

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.functions.columns import all_of, any_of, column
from tablecheck.functions.ratios import nearest_rank
from tablecheck.operators.skew import build_hot_key_condition
from tablecheck.sources.scratch import checkpoint

BLOCK_ROWS = 100_000

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def get_first_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, ordered by ``order_by`` and numbered from 1 in ``rank_column``.

    For ``n`` up to 1000, Spark also applies the limit in each task before the shuffle (a partial
    ``WindowGroupLimit``), so no single task receives all rows of a hot key.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(column, keys)).orderBy(*order_by)
    )
    return rows.withColumn(rank_column, row_number).filter(column(rank_column) <= n)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, treating nulls as earliest.

    Each task shuffles at most one row per key.
    """
    descending_order = [column(name).desc_nulls_last() for name in order_by]
    return get_first_n_per_key(rows, keys, descending_order, 1, "_place").drop("_place")


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    prefix: str,
) -> DataFrame:
    """Add per-key sums of ``amount`` over the preceding rows and over all rows.

    The new columns are ``{prefix}_before`` and ``{prefix}_total``. Most keys use a standard window,
    which needs one shuffle. Only hot keys are range-partitioned.
    """
    amounts_df = checkpoint(rows.withColumn("_amount", F.coalesce(amount, F.lit(0))))
    is_hot_key = build_hot_key_condition(amounts_df, F.xxhash64(*map(column, keys)))
    combined_df = amounts_df.withColumns(
        {"_range": F.lit(-1), "_earlier": F.lit(None), "_elsewhere": F.lit(None)}
    )
    if is_hot_key is not None:
        combined_df = combined_df.filter(~is_hot_key).unionByName(
            _partition_by_range(amounts_df.filter(is_hot_key), keys, order_by)
        )
    range_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)

    def sum_with_offset(frame: tuple[int, int], offset_column: str) -> Column:
        local_sum = F.sum("_amount").over(range_window.rowsBetween(*frame))
        return F.coalesce(local_sum, F.lit(0)) + F.coalesce(offset_column, F.lit(0))

    return combined_df.select(
        *map(column, rows.columns),
        sum_with_offset(_PRECEDING_FRAME, "_earlier").alias(f"{prefix}_before"),
        sum_with_offset(_UNBOUNDED_FRAME, "_elsewhere").alias(f"{prefix}_total"),
    )


def _partition_by_range(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Split ``rows`` into similarly sized ranges and add per-key sums over preceding and all other ranges."""
    partitioned_df = rows.repartitionByRange(*keys, *order_by)
    # Spark resamples range boundaries for every plan, so checkpoint to give both uses below the same ones.
    partitioned_df = checkpoint(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )

    key_window = Window.partitionBy(*keys).orderBy("_range")
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(F.sum("_amount").alias("_sum"))
        .select(
            *(column(key).alias(f"_carried_{key}") for key in (*keys, "_range")),
            F.sum("_sum")
            .over(key_window.rowsBetween(*_PRECEDING_FRAME))
            .alias("_earlier"),
            (
                F.sum("_sum").over(key_window.rowsBetween(*_UNBOUNDED_FRAME))
                - F.col("_sum")
            ).alias("_elsewhere"),
            F.count("*")
            .over(key_window.rowsBetween(*_UNBOUNDED_FRAME))
            .alias("_ranges"),
        )
        .filter(F.col("_ranges") > 1)
    )
    join_condition = all_of(
        column(key).eqNullSafe(column(f"_carried_{key}")) for key in (*keys, "_range")
    )
    # Only the first and last key of a range can span partitions, so at most two rows per partition are broadcast.
    joined_df = partitioned_df.join(F.broadcast(offsets_df), join_condition, "left")
    return joined_df.select(
        *map(column, partitioned_df.columns), "_earlier", "_elsewhere"
    )


def with_trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
    window_size: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``rows_before`` and a per-key rolling sum of each amount over the previous ``window_size`` rows.

    The rows for each key are numbered and split into blocks. The last ``window_size`` rows of each
    block are replicated into the next one so that blocks can be summed independently.
    """
    block_rows = max(block_rows, window_size)
    current_block = F.expr(f"rows_before div {block_rows}")
    last_block = F.expr(f"(rows_before + {window_size}) div {block_rows}")
    trailing_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("rows_before")
        .rowsBetween(-window_size, -1)
    )
    return (
        with_running_totals(rows, keys, order_by, F.lit(1), "rows")
        .withColumn("_block", F.explode(F.sequence(current_block, last_block)))
        .withColumns(
            {
                name: F.sum(amount).over(trailing_window)
                for name, amount in amounts.items()
            }
        )
        .filter(F.col("_block") == current_block)
        .drop("_block", "rows_total")
    )


def compute_exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, Rational],
    weight: str | None = None,
) -> DataFrame:
    """Compute ``value_count`` and exact nearest-rank percentiles for each key with a non-null value.

    ``percentiles`` maps each output column to a percentile in (0, 100]. ``weight`` optionally names a
    frequency column; otherwise each row counts once. Equal values are pre-aggregated and, unlike with
    Spark's built-in ``percentile``, no task holds all values of a hot key.
    """
    frequency = F.count("*") if weight is None else F.sum(column(weight))
    counts_df = (
        rows.filter(column(value).isNotNull())
        .groupBy(*keys, value)
        .agg(frequency.alias("_count"))
    )
    ranked_df = with_running_totals(counts_df, keys, [value], F.col("_count"), "values")
    first_rank = F.col("values_before") + 1
    last_rank = F.col("values_before") + F.col("_count")
    rank_conditions = {
        name: nearest_rank(F.col("values_total"), percent).between(
            first_rank, last_rank
        )
        for name, percent in percentiles.items()
    }
    return (
        ranked_df.filter(any_of(rank_conditions.values()))
        .groupBy(*keys)
        .agg(
            F.max("values_total").alias("value_count"),
            *(
                F.max(F.when(condition, column(value))).alias(name)
                for name, condition in rank_conditions.items()
            ),
        )
    )
