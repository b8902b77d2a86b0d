"""Outlier detection using bounds derived from the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.columns import all_not_null, column, is_finite
from tablecheck.operators.ordered import compute_exact_percentiles
from tablecheck.operators.skew import salted_lookup_join
from tablecheck.sources.frames import union_all
from tablecheck.sources.scratch import stage

# Values between these percentiles (the core) are aggregated once, so later passes only rescan the tails.
CORE = {"core_low": 10, "core_high": 90}

# Values smaller than their scale factor by more than this ratio risk losing precision when squared.
MAX_UNIT_RATIO = 2.0**200


def find_median_outliers(
    df: DataFrame, keys: Sequence[str], value_column: str, factor: float
) -> DataFrame:
    """Return rows whose value is above ``median * factor`` or below ``median / factor`` for their key.

    Only finite, positive values are considered. Adds the exact ``median`` (the lower middle value
    for an even count) and the key's ``value_count``.
    """
    value = column(value_column)
    eligible_df = df.filter(all_not_null(keys) & is_finite(value) & (value > 0))
    medians_df = compute_exact_percentiles(
        eligible_df, keys, value_column, {"median": 50}
    )
    is_outlier = (value > F.col("median") * factor) | (value < F.col("median") / factor)
    return salted_lookup_join(eligible_df, medians_df, keys).filter(is_outlier)


def compute_sigma_clipped_bounds(
    df: DataFrame, key: str, value_column: str, deviations: float, min_values: int
) -> DataFrame:
    """Compute per-key bounds by iteratively sigma-clipping the finite values until convergence.

    An outlier is more than ``deviations`` (which must exceed 1) population standard deviations from
    the mean of the retained values. Output columns: ``key``, ``value_count``, ``kept_count``,
    ``min_value`` and ``max_value``. The table is scanned once to build a histogram, and each pass runs
    one Spark aggregation over its tails. If a key's bounds exclude part of its pre-aggregated core,
    the core is recomputed from the remaining values.
    """
    if deviations <= 1:
        raise ValueError(
            "Clipping at one standard deviation or less can drop every value"
        )
    histogram_df = stage(
        df.filter(column(key).isNotNull() & is_finite(column(value_column)))
        .groupBy(
            column(key).alias("key"), column(value_column).cast("double").alias("value")
        )
        .agg(F.count("*").alias("weight"))
    )
    core_bounds_df = stage(
        compute_exact_percentiles(histogram_df, ["key"], "value", CORE, "weight")
    ).filter(f"value_count >= {min_values}")
    counts_df = core_bounds_df.select("key", "value_count")
    converged_dfs = []
    while True:
        stats_df = union_all(
            _run_clipping_passes(histogram_df, core_bounds_df, deviations)
        )
        converged_dfs.append(stats_df.filter("is_settled"))
        clipped_cores_df = stats_df.filter("NOT keeps_core")
        if clipped_cores_df.isEmpty():
            break
        histogram_df = stage(
            salted_lookup_join(histogram_df, clipped_cores_df, ["key"])
            .filter(_is_within_bounds("value"))
            .select(histogram_df.columns)
        )
        core_bounds_df = stage(
            compute_exact_percentiles(histogram_df, ["key"], "value", CORE, "weight")
        )
    bounds_df = union_all(converged_dfs).select(
        "key", "kept_count", "min_value", "max_value"
    )
    return counts_df.join(bounds_df, "key").withColumnRenamed("key", key)


def _run_clipping_passes(
    histogram_df: DataFrame, core_bounds_df: DataFrame, deviations: float
) -> list[DataFrame]:
    """Clip until every key converges or would lose part of its core, and return the statistics of each pass."""
    buckets_df = stage(_aggregate_core_and_tails(histogram_df, core_bounds_df))
    retained_df = salted_lookup_join(
        buckets_df,
        buckets_df.groupBy("key").agg(F.max("part_unit").alias("unit")),
        ["key"],
    )
    scale_ratio = F.col("part_unit") / F.col("unit")
    count = F.col("kept_count")
    total = F.col("total")
    # Removing an extreme value can leave the scale factor far too large. Such a pass is imprecise and clips nothing.
    is_precise = F.col("unit") / MAX_UNIT_RATIO <= F.col("next_unit")
    scaled_variance = F.greatest(count * F.col("squares") - total * total, F.lit(0.0))
    stats_dfs = []
    while True:
        stats_df = stage(
            retained_df.groupBy("key", "unit", *CORE)
            .agg(
                F.sum("weight").alias("kept_count"),
                F.sum(F.col("part_total") * scale_ratio).alias("total"),
                F.sum(F.col("part_squares") * scale_ratio * scale_ratio).alias(
                    "squares"
                ),
                F.min("low").alias("min_value"),
                F.max("high").alias("max_value"),
                F.max("part_unit").alias("next_unit"),
            )
            .withColumn(
                "limit",
                F.when(is_precise, scaled_variance * deviations**2).otherwise(
                    float("inf")
                ),
            )
            .withColumn(
                "is_settled",
                is_precise
                & _is_within_bounds("min_value")
                & _is_within_bounds("max_value"),
            )
            .withColumn(
                "keeps_core",
                _is_within_bounds("core_low") & _is_within_bounds("core_high"),
            )
        )
        stats_dfs.append(stats_df)
        unconverged_df = stats_df.filter("keeps_core AND NOT is_settled").drop(*CORE)
        if unconverged_df.isEmpty():
            return stats_dfs
        retained_df = (
            salted_lookup_join(buckets_df, unconverged_df, ["key"])
            .filter(_is_within_bounds("low"))
            .withColumn("unit", F.col("next_unit"))
        )


def _aggregate_core_and_tails(
    histogram_df: DataFrame, core_bounds_df: DataFrame
) -> DataFrame:
    """Sum offsets and squared offsets into one row per key's core and one row per tail value.

    Offsets are relative to the core's lower bound to keep the variance numerically stable. Each bucket is scaled
    by a power of two near its magnitude, which is exact and prevents overflow when squaring the largest doubles.
    """
    magnitude = F.greatest(
        *(F.abs(name) for name in ("value", *CORE)), F.lit(2.0**-1022)
    )
    scale = F.pow(2.0, F.least(F.floor(F.log2(magnitude)), F.lit(1023)))
    offset = _offset("value", "part_unit")
    weight = F.col("weight")
    tail_value = F.when(
        ~F.col("value").between(*map(F.col, CORE)), F.col("value")
    ).alias("tail_value")
    return (
        salted_lookup_join(histogram_df, core_bounds_df, ["key"])
        .withColumn("part_unit", scale)
        .groupBy("key", *CORE, "part_unit", tail_value)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum(weight).alias("weight"),
            F.sum(offset * weight).alias("part_total"),
            F.sum(offset * offset * weight).alias("part_squares"),
        )
    )


def _offset(value_column: str, scale_column: str) -> Column:
    return F.col(value_column) / F.col(scale_column) - F.col("core_low") / F.col(
        scale_column
    )


def _is_within_bounds(value_column: str) -> Column:
    """Check whether a value is within a pass's bounds. Avoids dividing by the count, so integers compare exactly."""
    scaled_deviation = _offset(value_column, "unit") * F.col("kept_count") - F.col(
        "total"
    )
    return F.col(value_column).between(F.col("min_value"), F.col("max_value")) & (
        scaled_deviation * scaled_deviation <= F.col("limit")
    )
