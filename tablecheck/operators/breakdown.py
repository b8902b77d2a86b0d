"""Break down a table's violations by segment, arrival time and sample.

Each operator aggregates the table into per-group counts in one scan, then works on those counts.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.columns import all_of
from tablecheck.functions.ratios import exact_product, safe_divide, verdict
from tablecheck.model import LOAD_DATE
from tablecheck.operators.ordered import compute_exact_percentiles, get_first_n_per_key
from tablecheck.operators.row_checks import RowChecks, check_metrics
from tablecheck.sources.scratch import checkpoint

SKIPPED = "SKIPPED"


def rollup_failures(metrics: DataFrame, levels: dict[str, str]) -> DataFrame:
    """Roll up ``check_metrics`` counts over a hierarchy, with a ``scope`` for each level and ``ALL``.

    ``levels`` maps scope names to columns, from coarsest to finest. The scope distinguishes a
    null group from a subtotal.
    """
    level_cols = list(levels.values())
    scopes = F.array(*map(F.lit, [*reversed(levels), "ALL"]))
    count_cols = ["total_record_count", "failed_record_count"]
    return (
        metrics.groupingSets(
            [["check_id", *level_cols[:depth]] for depth in range(len(level_cols) + 1)],
            "check_id",
            *level_cols,
        )
        .agg(
            F.get(scopes, F.bit_count(F.grouping_id())).alias("scope"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .select("check_id", "scope", *level_cols, *count_cols)
        .withColumn(
            "failure_percentage",
            safe_divide(F.col("failed_record_count"), F.col("total_record_count")),
        )
    )


def failure_hotspots(
    df: DataFrame, checks: RowChecks, dimensions: Sequence[str], places: int
) -> DataFrame:
    """Return the segments with the most excess violations for each check.

    A segment is a combination of non-null values for one or two ``dimensions``. ``excess_failed`` is
    its violation count minus the count expected from the check's overall failure rate. Ranking uses
    integer arithmetic, so floating-point error cannot affect the order.
    """
    metrics = checkpoint(check_metrics(df, checks, dimensions))
    totals = metrics.groupBy("check_id").agg(
        F.sum("total_record_count").alias("all_rows"),
        F.sum("failed_record_count").alias("all_failed"),
    )
    grouping_sets = [
        ["check_id", *cols]
        for size in (1, 2)
        for cols in combinations(dimensions, size)
    ]
    segments = (
        metrics.groupingSets(grouping_sets, "check_id", *dimensions)
        .agg(
            F.sum("total_record_count").alias("segment_rows"),
            F.sum("failed_record_count").alias("segment_failed"),
            all_of(
                (F.grouping(name) == 1) | F.col(name).isNotNull() for name in dimensions
            ).alias("has_values"),
        )
        .filter("has_values")
    )
    scaled_excess = exact_product(
        F.col("segment_failed"), F.col("all_rows")
    ) - exact_product(F.col("segment_rows"), F.col("all_failed"))
    # The broadcast side has one row per check.
    joined = segments.join(F.broadcast(totals), "check_id")
    hotspots = joined.withColumn("scaled", scaled_excess).filter("scaled > 0")
    return get_first_n_per_key(
        hotspots, ["check_id"], [F.desc("scaled"), *dimensions], places
    ).select(
        "check_id",
        "place",
        *dimensions,
        "segment_rows",
        "segment_failed",
        (F.col("scaled").cast("double") / F.col("all_rows")).alias("excess_failed"),
    )


def redundant_checks(df: DataFrame, checks: RowChecks) -> DataFrame:
    """Count each violated check's total and exclusive violations, and list the checks that cover all of them.

    Returns ``check_id``, ``failed_record_count``, ``sole_failed_count`` and ``covered_by``. Rows are
    counted per set of violated checks, so later steps scale with the check suite rather than the table.
    """
    is_same_check = F.col("other_id") == F.col("check_id")
    return (
        df.groupBy(checks.violated_ids().alias("ids"))
        .count()
        # A plain explode implies a filter that Spark would push down to the scan, evaluating the checks twice per row.
        .withColumn("check_id", F.explode_outer("ids"))
        .withColumn("other_id", F.explode_outer("ids"))
        .filter("check_id IS NOT NULL")
        .groupBy("check_id", "other_id")
        .agg(
            F.sum("count").alias("shared"),
            F.sum(F.when(F.size("ids") == 1, F.col("count")).otherwise(0)).alias(
                "alone"
            ),
        )
        .groupBy("check_id")
        .agg(
            F.max("shared").alias("failed_record_count"),
            F.sum("alone").alias("sole_failed_count"),
            F.sort_array(
                F.collect_list(F.when(~is_same_check, F.struct("other_id", "shared")))
            ).alias("others"),
        )
        .withColumn(
            "covered_by",
            F.filter(
                "others", lambda other: other["shared"] == F.col("failed_record_count")
            )["other_id"],
        )
        .drop("others")
    )


def is_late(arrival_col: str) -> Column:
    """Return true if the row arrived after its load date and therefore missed that day's run."""
    return F.coalesce(F.to_date(arrival_col) > F.col(LOAD_DATE), F.lit(False))


def late_rows_recheck(df: DataFrame, checks: RowChecks, arrival_col: str) -> DataFrame:
    """Compare the verdicts for on-time rows and all rows, per check and load date with late-arriving data."""
    dated_rows = df.filter(F.col(LOAD_DATE).isNotNull())
    metrics = check_metrics(
        dated_rows, checks, [LOAD_DATE, is_late(arrival_col).alias("late")]
    )

    def build_verdict_aggs(prefix: str, condition: Column) -> list[Column]:
        total = F.sum(F.when(condition, F.col("total_record_count")).otherwise(0))
        failed = F.sum(F.when(condition, F.col("failed_record_count")).otherwise(0))
        status = F.when(total == 0, SKIPPED).otherwise(
            verdict(failed, total, F.col("threshold"))
        )
        return [
            total.alias(f"{prefix}_total"),
            failed.alias(f"{prefix}_failed"),
            status.alias(f"{prefix}_status"),
        ]

    return (
        metrics.groupBy("check_id", LOAD_DATE, "threshold")
        .agg(
            *build_verdict_aggs("on_time", ~F.col("late")),
            *build_verdict_aggs("final", F.lit(True)),
        )
        .filter("final_total > on_time_total")
        .withColumn("verdict_changed", F.col("on_time_status") != F.col("final_status"))
        .drop("threshold")
    )


def load_lateness(df: DataFrame, event_col: str, arrival_col: str) -> DataFrame:
    """Return total and late row counts and exact event-to-arrival delay percentiles (seconds) per load date."""
    delay = F.when(
        F.col(event_col) <= F.col(arrival_col),
        (F.col(arrival_col) - F.col(event_col)).cast("long"),
    )
    dated_rows = df.filter(F.col(LOAD_DATE).isNotNull())
    counts = dated_rows.groupBy(LOAD_DATE).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_late(arrival_col)).alias("late_rows"),
    )
    percentiles = {"median_delay_sec": 50, "p95_delay_sec": 95, "max_delay_sec": 100}
    delays = compute_exact_percentiles(
        dated_rows.select(LOAD_DATE, delay.alias("delay")),
        [LOAD_DATE],
        "delay",
        percentiles,
    )
    return counts.join(delays.drop("value_count"), LOAD_DATE, "left")
