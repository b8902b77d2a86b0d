"""Audit log reports on check runs, failures and failing values.

The log may contain duplicate records, which share a ``query_id``. The records of one check,
ordered by start time, form a *series*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecheck import schemas
from tablecheck.functions.json_text import (
    decode_json_string,
    extract_member_values,
    parse_json_strict,
)
from tablecheck.model import DUPLICATE_BREACH, ERROR, FAIL, HIGH, PASS
from tablecheck.operators.ordered import get_first_n_per_key, get_latest_per_key
from tablecheck.operators.skew import salted_lookup_join
from tablecheck.operators.volume import TABLE_DAY_KEY, daily_counts
from tablecheck.sources.scratch import checkpoint

SERIES_KEY = ["source_location", "rule_id", "column_name"]
SERIES_ORDER = ["start_time", "query_id"]


def has_status(*statuses: str) -> Column:
    return F.col("rule_status").isin(*statuses)


def run_date() -> Column:
    """Return the date on which a record's check started."""
    return F.to_date("start_time").alias("run_date")


def deduplicate_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct rows of ``query_id`` and ``columns``. Projecting first avoids shuffling the samples."""
    return records.select("query_id", *columns).distinct()


def run_report(records: DataFrame) -> DataFrame:
    """Return one row per check run, with its failure rate rounded to four decimals and its stored verdict."""
    return deduplicate_records(
        records,
        run_date(),
        "table_name",
        "rule_id",
        "rule_type",
        "column_name",
        "rule_expression",
        "total_record_count",
        "failed_record_count",
        F.round("failure_percentage", 4).alias("failure_percentage"),
        "threshold",
        "rule_status",
    )


def compact_records(records: DataFrame) -> DataFrame:
    """Deduplicate records, add ``run_date`` and rebalance so each day is written as a few evenly sized files."""
    return records.distinct().select("*", run_date()).hint("rebalance", "run_date")


def daily_scorecard(records: DataFrame) -> DataFrame:
    """Count verdicts per run date by table, schema, database and overall, using each check's latest run that day."""
    level_cols = ["database_name", "schema_name", "table_name"]
    verdicts = records.select(
        run_date(), *SERIES_KEY, *SERIES_ORDER, *level_cols, "rule_status", "severity"
    )
    scopes = F.array(*map(F.lit, ["TABLE", "SCHEMA", "DATABASE", "ALL"]))
    total_checks = F.col("pass_count") + F.col("fail_count") + F.col("error_count")
    return (
        get_latest_per_key(verdicts, ["run_date", *SERIES_KEY], SERIES_ORDER)
        .groupingSets(
            [["run_date", *level_cols[:depth]] for depth in range(4)],
            "run_date",
            *level_cols,
        )
        .agg(
            F.get(scopes, F.bit_count(F.grouping_id())).alias("scope"),
            F.count_if(has_status(PASS)).alias("pass_count"),
            F.count_if(has_status(FAIL)).alias("fail_count"),
            F.count_if(has_status(ERROR)).alias("error_count"),
            F.count_if(has_status(FAIL) & (F.col("severity") == HIGH)).alias(
                "high_fail_count"
            ),
        )
        .select(
            "run_date",
            "scope",
            *level_cols,
            "pass_count",
            "fail_count",
            "error_count",
            "high_fail_count",
        )
        .withColumn("pass_rate", F.try_divide("pass_count", total_checks))
    )


def threshold_what_if(records: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Count the past runs that would fail or change verdict, per rule type and candidate threshold."""

    def simulate_threshold(threshold: float) -> Column:
        exceeds_threshold = F.col("failure_percentage") > threshold
        return F.struct(
            F.lit(float(threshold)).alias("candidate_threshold"),
            F.count("*").alias("run_count"),
            F.count_if(exceeds_threshold).alias("would_fail"),
            F.count_if(exceeds_threshold & has_status(PASS)).alias("newly_failing"),
            F.count_if(~exceeds_threshold & has_status(FAIL)).alias("newly_passing"),
        )

    verdicts = deduplicate_records(
        records.filter(has_status(PASS, FAIL)),
        "rule_type",
        "rule_status",
        "failure_percentage",
    )
    simulations = verdicts.groupBy("rule_type").agg(
        F.array(*map(simulate_threshold, thresholds)).alias("replays")
    )
    return simulations.select("rule_type", F.inline("replays"))


def error_digest(records: DataFrame) -> DataFrame:
    """Group errors by message with digits masked. Messages that are not JSON strings are grouped under null."""
    template = F.regexp_replace(
        decode_json_string(F.col("error_message")), "[0-9]+", "#"
    )
    return (
        deduplicate_records(
            records.filter(has_status(ERROR)),
            template.alias("template"),
            "source_location",
            "start_time",
        )
        .groupBy("template")
        .agg(
            F.count("*").alias("error_count"),
            F.count_distinct("source_location").alias("table_count"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
    )


def get_duplicate_breaches(records: DataFrame) -> DataFrame:
    """Return one row per duplicate threshold breach, with the error message parsed into columns."""
    candidates = records.filter(F.col("error_message").contains(DUPLICATE_BREACH))
    detail = parse_json_strict(
        F.col("error_message"), f"STRUCT<{schemas.BREACH_DETAIL}>"
    )
    return (
        deduplicate_records(
            candidates, "source_location", run_date(), F.inline(F.array(detail))
        )
        .filter(F.col("reason") == DUPLICATE_BREACH)
        .drop("reason")
    )


def check_run_costs(records: DataFrame) -> DataFrame:
    """Return the run count, rows checked, runtime and seconds per failure for each series.

    Records with the same table, start time and end time shared a scan, so its duration is split evenly among them.
    """
    scan_key = ["source_location", "start_time", "end_time"]
    checks_per_scan = F.count("*").over(Window.partitionBy(scan_key))
    # Sum integer microseconds so that the total does not depend on record order.
    total_seconds = F.sum("microseconds") / 1e6
    return (
        deduplicate_records(
            records,
            *SERIES_KEY,
            *scan_key[1:],
            "rule_status",
            "total_record_count",
            "execution_duration_sec",
        )
        .withColumn(
            "microseconds",
            F.floor(F.col("execution_duration_sec") * 1e6 / checks_per_scan + 0.5),
        )
        .groupBy(SERIES_KEY)
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(has_status(FAIL)).alias("fail_count"),
            F.sum("total_record_count").alias("rows_checked"),
            total_seconds.alias("total_sec"),
            (F.max("microseconds") / 1e6).alias("slowest_sec"),
        )
        .withColumn("sec_per_failure", F.try_divide("total_sec", "fail_count"))
    )


def top_offending_values(records: DataFrame, places: int) -> DataFrame:
    """Return the most frequent values in the failure samples, including null, per table and checked column."""
    group_cols = ["source_location", "column_name"]
    values = extract_member_values(F.col("failed_sample_data"), F.upper("column_name"))
    with_samples = records.filter(
        F.col("column_name").isNotNull() & (F.col("failed_sample_data") != "[]")
    )
    # Include the position so that deduplication drops duplicate records but keeps repeated values in a sample.
    counts = (
        deduplicate_records(
            with_samples,
            *group_cols,
            F.posexplode(values).alias("position", "bad_value"),
        )
        .groupBy(*group_cols, "bad_value")
        .agg(F.count("*").alias("sample_count"))
    )
    ranked = get_first_n_per_key(
        counts,
        group_cols,
        [F.desc("sample_count"), F.asc_nulls_first("bad_value")],
        places,
    )
    return ranked.select(*group_cols, "place", "bad_value", "sample_count")


def incomplete_runs(records: DataFrame) -> DataFrame:
    """Find the dates between two runs of a check on which its table was validated but the check did not run.

    Returns the series key, ``run_date``, ``previous_run_date`` and ``next_run_date``. Both the
    window and the array of a table's run dates hold at most one entry per calendar day.
    """
    check_runs = checkpoint(records.select(*SERIES_KEY, run_date()).distinct())
    table_days = check_runs.groupBy("source_location").agg(
        F.collect_set("run_date").alias("table_days")
    )
    gaps = check_runs.select(
        *SERIES_KEY,
        F.col("run_date").alias("previous_run_date"),
        F.lead("run_date")
        .over(Window.partitionBy(*SERIES_KEY).orderBy("run_date"))
        .alias("next_run_date"),
    ).filter(F.datediff("next_run_date", "previous_run_date") > 1)
    missed_days = F.filter(
        "table_days",
        lambda day: (day > F.col("previous_run_date")) & (day < F.col("next_run_date")),
    )
    return salted_lookup_join(checkpoint(gaps), table_days, ["source_location"]).select(
        *SERIES_KEY,
        F.explode(missed_days).alias("run_date"),
        "previous_run_date",
        "next_run_date",
    )


def passed_despite_drop(
    records: DataFrame, history: DataFrame, kept_share: float
) -> DataFrame:
    """Return loads below ``kept_share`` of the prior day's row count that passed all checks, with ``passed_checks``."""
    previous_day_window = (
        Window.partitionBy("table_name")
        .orderBy(F.unix_date("load_date"))
        .rangeBetween(-1, -1)
    )
    volume_drops = (
        daily_counts(history)
        .select(
            *TABLE_DAY_KEY,
            F.max("record_count").over(previous_day_window).alias("yesterday_count"),
            F.col("record_count").alias("today_count"),
        )
        .filter(
            (F.col("yesterday_count") > 0)
            & (F.col("today_count") < F.col("yesterday_count") * kept_share)
        )
    )
    daily_results = (
        deduplicate_records(
            records,
            "table_name",
            run_date().alias("load_date"),
            has_status(PASS).alias("passed"),
        )
        .groupBy(TABLE_DAY_KEY)
        .agg(
            F.count("*").alias("passed_checks"),
            F.bool_and("passed").alias("all_passed"),
        )
    )
    return volume_drops.join(
        daily_results.filter("all_passed").drop("all_passed"), TABLE_DAY_KEY
    )
