"""Reporting and maintenance jobs for ``check_results``, the append-only audit log of past runs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck import schemas
from tablecheck.jobs.warehouse import (
    Warehouse,
    build_date_batch_filters,
    resolve_output_dir,
)
from tablecheck.operators import audit_log, trends
from tablecheck.sources.versioned import VersionedTable


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each executed check once: rule, bounds, counts, failure rate (four decimals), threshold and status."""
    return audit_log.run_report(_read_audit_records(spark, data_dir))


def daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily check results by table, schema, database and overall."""
    return audit_log.daily_scorecard(_read_audit_records(spark, data_dir))


def latest_check_status(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_starts: Sequence[date] = (date(2024, 2, 15),),
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert each check's latest status and when it last passed into ``check_status`` in ``out_dir``.

    Records are merged in batches by creation date. Each date in ``batch_starts`` begins a new batch.
    """
    audit_df = _read_audit_records(spark, data_dir)
    status_table = trends.CheckStatusTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/check_status"
    )
    for batch_filter in build_date_batch_filters(
        F.to_date("created_timestamp"), batch_starts
    ).values():
        status_table.merge(audit_df.filter(batch_filter))
    return status_table.read()


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show when each check began failing, for how many runs, and when it recovered."""
    return trends.failure_episodes(_read_audit_records(spark, data_dir))


def failure_rate_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag checks whose failure rate is more than twice that of their previous seven runs, even if they pass."""
    return trends.find_failure_rate_spikes(
        _read_audit_records(spark, data_dir), runs=7, factor=2
    )


def threshold_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest five alternative thresholds against the audit log and count the alerts each would have raised."""
    return audit_log.threshold_what_if(
        _read_audit_records(spark, data_dir), [0, 0.001, 0.01, 0.05, 0.2]
    )


def error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group check errors by message to show which ones recur and how widespread they are."""
    return audit_log.error_digest(_read_audit_records(spark, data_dir))


def duplicate_breach_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each failed duplicate check with its key, duplicate groups, failure rate and threshold."""
    return audit_log.get_duplicate_breaches(_read_audit_records(spark, data_dir))


def check_run_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report compute time and failures per check to identify expensive checks that detect nothing."""
    return audit_log.check_run_costs(_read_audit_records(spark, data_dir))


def top_offending_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most frequent invalid values per column in the stored failure samples."""
    return audit_log.top_offending_values(
        _read_audit_records(spark, data_dir), places=3
    )


def incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checks missing from a table's daily run, which indicates that the run was interrupted."""
    return audit_log.incomplete_runs(_read_audit_records(spark, data_dir))


def passed_despite_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that passed all checks despite having less than half the previous day's row count."""
    warehouse = Warehouse(spark, data_dir)
    return audit_log.passed_despite_drop(
        warehouse.read("check_results"), warehouse.read("volume_log"), kept_share=0.5
    )


def compact_results(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the audit log into ``compacted_results`` in ``out_dir``, partitioned by run date.

    Returns daily row counts before and after compaction, with control totals for the stored data.
    """
    audit_df = _read_audit_records(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/compacted_results"
    compacted_table = VersionedTable(
        spark, path, f"{schemas.AUDIT_RECORD}, run_date DATE", "run_date"
    )
    compacted_table.replace(audit_log.compact_records(audit_df))
    before_totals_df = audit_df.groupBy(audit_log.run_date()).agg(
        F.count("*").alias("rows_before")
    )
    after_totals_df = (
        compacted_table.read()
        .groupBy("run_date")
        .agg(
            F.count("*").alias("rows_after"),
            F.sum("failed_record_count").alias("failed_total"),
            F.sum(F.length("failed_sample_data")).alias("sample_chars"),
        )
    )
    return before_totals_df.join(after_totals_df, "run_date", "left")


def _read_audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("check_results")
