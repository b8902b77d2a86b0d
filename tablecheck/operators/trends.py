"""Analyze trends in check results from the audit log: latest status, failure episodes, spikes and alerts.

A single series can dominate the log, so these operators avoid windows over an entire series.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.ratios import safe_divide
from tablecheck.model import FAIL, PASS
from tablecheck.operators.audit_log import (
    SERIES_KEY,
    SERIES_ORDER,
    deduplicate_records,
    has_status,
)
from tablecheck.operators.ordered import (
    compute_exact_percentiles,
    get_first_n_per_key,
    with_running_totals,
    with_trailing_sums,
)
from tablecheck.operators.skew import salted_lookup_join
from tablecheck.sources.scratch import checkpoint
from tablecheck.sources.versioned import VersionedTable

_STREAK_KEY = [*SERIES_KEY, "passes_before"]


class CheckStatusTable:
    """Table with one row per series, holding its latest verdict and the time it last passed."""

    SCHEMA = """
        source_location STRING, rule_id STRING, column_name STRING, query_id STRING,
        start_time TIMESTAMP_NTZ, rule_status STRING, failure_percentage DOUBLE, last_pass_time TIMESTAMP_NTZ
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, self.SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, audit_df: DataFrame) -> None:
        """Upsert a batch of audit records. Only maxima are kept, so merges are idempotent and order-independent."""
        latest = F.max(F.struct(*SERIES_ORDER, "rule_status", "failure_percentage"))
        statuses_df = audit_df.withColumn(
            "last_pass_time", F.when(has_status(PASS), F.col("start_time"))
        )
        self._table.upsert(
            statuses_df.select(self._table.schema.names),
            lambda existing, updates: existing.unionByName(updates)
            .groupBy(SERIES_KEY)
            .agg(
                latest.alias("newest"), F.max("last_pass_time").alias("last_pass_time")
            )
            .select(*SERIES_KEY, "newest.*", "last_pass_time"),
        )


def failure_episodes(audit_df: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive ``FAIL`` verdicts. An ``ERROR`` neither extends nor ends a streak."""
    is_fail = has_status(FAIL)
    return (
        _assign_streaks(audit_df.filter(has_status(PASS, FAIL)), "failure_percentage")
        .groupBy(_STREAK_KEY)
        .agg(
            F.min(F.when(is_fail, F.struct(*SERIES_ORDER))).alias("first"),
            F.count_if(is_fail).alias("fail_count"),
            F.max(F.when(is_fail, F.col("failure_percentage"))).alias("worst_fraction"),
            F.max(F.when(~is_fail, F.col("start_time"))).alias("recovered_at"),
        )
        .filter("fail_count > 0")
        .select(
            F.col("first.query_id").alias("first_query_id"),
            *SERIES_KEY,
            F.col("first.start_time").alias("started_at"),
            "fail_count",
            "worst_fraction",
            "recovered_at",
        )
    )


def bad_streaks(audit_df: DataFrame, max_records: int) -> DataFrame:
    """Return one row per streak of consecutive verdicts other than ``PASS``.

    Columns: the series key, ``first_records`` (the streak's first ``max_records`` records) and
    ``closed_at`` (null until the series passes again).
    """
    is_pass = has_status(PASS)
    # Collect only the closing PASS and the first few records, regardless of the streak's length.
    truncated_df = get_first_n_per_key(
        _assign_streaks(audit_df),
        _STREAK_KEY,
        [is_pass.desc(), *SERIES_ORDER],
        max_records + 1,
    )
    non_pass_records = F.collect_list(
        F.when(~is_pass, F.struct(*SERIES_ORDER, "rule_status"))
    )
    return (
        truncated_df.groupBy(_STREAK_KEY)
        .agg(
            F.slice(F.sort_array(non_pass_records), 1, max_records).alias(
                "first_records"
            ),
            F.max(F.when(is_pass, F.col("start_time"))).alias("closed_at"),
        )
        .filter(F.size("first_records") > 0)
        .select(*SERIES_KEY, "first_records", "closed_at")
    )


def find_failure_rate_spikes(
    audit_df: DataFrame, runs: int, factor: float
) -> DataFrame:
    """Return verdicts whose failure rate exceeds ``factor`` times the pooled rate of the previous ``runs`` runs."""
    output_cols = [*SERIES_KEY, "start_time", "rule_status", "failure_percentage"]
    verdicts_df = deduplicate_records(
        audit_df.filter(has_status(PASS, FAIL)),
        *output_cols,
        "failed_record_count",
        "total_record_count",
    )
    sum_cols = {
        "recent_failed": F.col("failed_record_count"),
        "recent_total": F.col("total_record_count"),
    }
    return (
        with_trailing_sums(verdicts_df, SERIES_KEY, SERIES_ORDER, sum_cols, runs)
        .filter(F.col("rows_before") >= runs)
        .select(
            "query_id",
            *output_cols,
            safe_divide(F.col("recent_failed"), F.col("recent_total")).alias(
                "baseline"
            ),
        )
        .filter(F.col("failure_percentage") > F.col("baseline") * factor)
    )


def learn_thresholds(
    audit_df: DataFrame, test_start_date: date, percent: int, min_runs: int
) -> DataFrame:
    """Learn and backtest each series' threshold as a percentile of its failure rates before ``test_start_date``.

    Runs on or after that date form the test set. ``test_alerts`` counts the test runs above the learned
    threshold, and ``recorded_fails`` counts those that failed under the configured threshold.
    """
    verdicts_df = audit_df.filter(has_status(PASS, FAIL))
    is_test = F.to_date("start_time") >= test_start_date
    # Wrap the series key in a struct to make the join null-safe, since column_name can be null.
    columns = [
        F.struct(*SERIES_KEY).alias("series"),
        "rule_status",
        "failure_percentage",
    ]
    thresholds_df = compute_exact_percentiles(
        deduplicate_records(verdicts_df.filter(~is_test), *columns),
        ["series"],
        "failure_percentage",
        {"learned_threshold": percent},
    )
    thresholds_df = checkpoint(thresholds_df.filter(F.col("value_count") >= min_runs))
    is_alert = (F.col("failure_percentage") > F.col("learned_threshold")).alias(
        "alerted"
    )
    test_df = salted_lookup_join(
        verdicts_df.filter(is_test).select("query_id", *columns),
        thresholds_df,
        ["series"],
    )
    test_metrics_df = (
        deduplicate_records(test_df, "series", "rule_status", is_alert)
        .groupBy("series")
        .agg(
            F.count("*").alias("test_runs"),
            F.count_if("alerted").alias("test_alerts"),
            F.count_if(has_status(FAIL)).alias("recorded_fails"),
        )
    )
    return thresholds_df.join(test_metrics_df, "series", "left").select(
        "series.*",
        F.col("value_count").alias("train_runs"),
        "learned_threshold",
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("test_runs", "test_alerts", "recorded_fails")
        ),
    )


def _assign_streaks(audit_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate records and add ``passes_before``, which groups a series' non-passing runs with the next ``PASS``."""
    verdicts_df = deduplicate_records(
        audit_df, *SERIES_KEY, "start_time", "rule_status", *extra_cols
    )
    return with_running_totals(
        verdicts_df, SERIES_KEY, SERIES_ORDER, has_status(PASS).cast("int"), "passes"
    )
