"""Streaming monitors. Each job processes the files that have arrived since its last run with the same ``out_dir``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tablecheck import schemas
from tablecheck.jobs.warehouse import (
    PURCHASE_LINES_SCHEMA,
    STOCK_MOVES,
    Warehouse,
    resolve_output_dir,
)
from tablecheck.operators.volume import compare_day_over_day
from tablecheck.streaming.alerts import alert_monitor
from tablecheck.streaming.arrivals import hourly_count_monitor, inactivity_monitor
from tablecheck.streaming.matching import unmatched_monitor
from tablecheck.streaming.validation import (
    duplicate_key_monitor,
    quarantine_monitor,
    verdict_monitor,
)


def stream_check_metrics(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the check results per load date for ``stock_moves``, including late-arriving rows."""
    warehouse = Warehouse(spark, data_dir)
    monitor_dir = f"{resolve_output_dir(spark, out_dir)}/check_metrics"
    moves_df = warehouse.stream("stock_moves", STOCK_MOVES)
    return verdict_monitor(
        moves_df, warehouse.row_checks("stock_moves", rows=moves_df), monitor_dir
    ).catch_up()


def stream_quarantine(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Route each incoming order line to a clean or quarantine table exactly once, and return the quarantined rows."""
    warehouse = Warehouse(spark, data_dir)
    monitor_dir = f"{resolve_output_dir(spark, out_dir)}/routed_lines"
    lines_df = warehouse.stream("purchase_lines", PURCHASE_LINES_SCHEMA)
    quarantined_df = quarantine_monitor(
        lines_df, warehouse.row_checks("purchase_lines", rows=lines_df), monitor_dir
    ).catch_up()
    return quarantined_df.select(
        "po_line_id", "ponum", "line_no", "order_qty", "load_date", "failed_check_ids"
    )


def stream_duplicate_keys(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Detect duplicate ``move_id`` values, even when the duplicates arrive days apart."""
    moves_df = Warehouse(spark, data_dir).stream("stock_moves", STOCK_MOVES)
    monitor_dir = f"{resolve_output_dir(spark, out_dir)}/repeated_moves"
    return duplicate_key_monitor(
        moves_df, ["move_id"], "loaded_at", monitor_dir
    ).catch_up()


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compare hourly move counts per site with the same hour of the previous day, to detect volume drops early."""
    warehouse = Warehouse(spark, data_dir)
    monitor_dir = f"{resolve_output_dir(spark, out_dir)}/hourly_volume"
    moves_df = warehouse.stream("stock_moves", STOCK_MOVES)
    counts_df = hourly_count_monitor(
        moves_df, ["storeroom_id"], "loaded_at", monitor_dir
    ).catch_up()
    comparison_df = compare_day_over_day(
        warehouse.with_site(counts_df), ["site"], "hour_start", "row_count"
    )
    return comparison_df.selectExpr(
        "site",
        "hour_start",
        "today_count AS row_count",
        "yesterday_count",
        "drop_fraction",
    )


def stream_silent_sources(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Report each period in which a storeroom sent no moves for more than six hours."""
    moves_df = Warehouse(spark, data_dir).stream("stock_moves", STOCK_MOVES)
    monitor_dir = f"{resolve_output_dir(spark, out_dir)}/silent_sources"
    return inactivity_monitor(
        moves_df, "storeroom_id", "loaded_at", timedelta(hours=6), monitor_dir
    ).catch_up()


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream the audit log, opening a single alert after three consecutive failures and closing it on recovery."""
    audit_df = Warehouse(spark, data_dir).stream("check_results", schemas.AUDIT_RECORD)
    return alert_monitor(
        audit_df, 3, f"{resolve_output_dir(spark, out_dir)}/failure_alerts"
    ).catch_up()


def stream_unmatched_receipts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Report receipts with no matching order line loaded in the 14 days up to the receipt's load date."""
    warehouse = Warehouse(spark, data_dir)
    monitor_dir = f"{resolve_output_dir(spark, out_dir)}/unmatched_receipts"
    moves_df = warehouse.stream("stock_moves", STOCK_MOVES)
    receipts_df = moves_df.filter("move_type = 'RECEIPT'").select(
        "row_id", "move_id", "po_line_id", "load_date"
    )
    lines_df = warehouse.stream("purchase_lines", PURCHASE_LINES_SCHEMA)
    return unmatched_monitor(
        receipts_df, lines_df, "row_id", "po_line_id", 14, monitor_dir
    ).catch_up()
