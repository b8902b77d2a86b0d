"""Jobs for root cause analysis of row check violations in ``stock_moves``."""

from pyspark.sql import DataFrame, SparkSession

from tablecheck.jobs.warehouse import Warehouse
from tablecheck.operators import breakdown
from tablecheck.operators.row_checks import check_metrics


def failure_rates_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each check's failure rate by site and storeroom, with subtotals."""
    warehouse = Warehouse(spark, data_dir)
    metrics_df = check_metrics(
        warehouse.read("stock_moves"),
        warehouse.row_checks("stock_moves"),
        ["storeroom_id"],
    )
    return breakdown.rollup_failures(
        warehouse.with_site(metrics_df), {"SITE": "site", "STOREROOM": "storeroom_id"}
    )


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each check's top three (date, storeroom, move type) segments by violations above the expected count."""
    warehouse = Warehouse(spark, data_dir)
    moves_df = warehouse.read("stock_moves")
    checks = warehouse.row_checks("stock_moves")
    return breakdown.failure_hotspots(
        moves_df, checks, ["load_date", "storeroom_id", "move_type"], places=3
    )


def late_rows_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate load dates whose daily run missed late-arriving rows, and report status changes."""
    warehouse = Warehouse(spark, data_dir)
    return breakdown.late_rows_recheck(
        warehouse.read("stock_moves"), warehouse.row_checks("stock_moves"), "loaded_at"
    )


def redundant_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid rows unique to each check, and identify checks made redundant by another."""
    warehouse = Warehouse(spark, data_dir)
    return breakdown.redundant_checks(
        warehouse.read("stock_moves"), warehouse.row_checks("stock_moves")
    )
