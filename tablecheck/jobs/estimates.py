"""Jobs that compute fast approximate metrics for ``stock_moves`` using sketches and sampling."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.jobs.warehouse import Warehouse, resolve_output_dir
from tablecheck.operators import sketches
from tablecheck.operators.row_checks import check_metrics
from tablecheck.sources.tables import scan_load_days
from tablecheck.sources.versioned import VersionedTable


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duplicate rates of three candidate keys to within 1% in a single scan."""
    candidate_keys = [
        ["move_id"],
        ["itemnum", "storeroom_id"],
        ["itemnum", "storeroom_id", "moved_at"],
    ]
    return sketches.estimate_duplicate_rates(
        Warehouse(spark, data_dir).read("stock_moves"), candidate_keys
    )


def approx_key_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Sequence[date] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct items moved per day and trailing week, since redelivered rows can mask a volume drop.

    Daily sketches are stored as ``key_sketches`` in ``out_dir``. If ``days`` is given, only those dates are scanned.
    """
    moves_df = scan_load_days(Warehouse(spark, data_dir).read("stock_moves"), days)
    path = f"{resolve_output_dir(spark, out_dir)}/key_sketches"
    sketch_table = VersionedTable(
        spark, path, sketches.DAILY_SKETCH_SCHEMA, "load_date"
    )
    sketch_table.replace(
        sketches.build_daily_key_sketches(moves_df, ["itemnum"]), days or ()
    )
    return sketches.estimate_distinct_keys(sketch_table.read())


def approx_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose range bounds per storeroom from approximate percentiles of quantities and costs."""
    moves_df = Warehouse(spark, data_dir).read("stock_moves")
    return sketches.estimate_range_bounds(
        moves_df, ["storeroom_id"], ["quantity", "unit_cost", "line_cost"]
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item numbers that account for at least 1% of stock moves, such as defaults and catch-all codes."""
    return sketches.find_hot_keys(
        Warehouse(spark, data_dir).read("stock_moves"), "itemnum", share=0.01
    )


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen stock moves for orphaned purchase line IDs, joining only the distinct IDs from each side."""
    warehouse = Warehouse(spark, data_dir)
    return sketches.find_orphan_keys(
        warehouse.read("stock_moves"), warehouse.read("purchase_lines"), "po_line_id"
    )


def sampled_check_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each row check's failure rate from a deterministic 10% sample of stock moves."""
    warehouse = Warehouse(spark, data_dir)
    sample_df = sketches.deterministic_sample(
        warehouse.read("stock_moves"), "row_id", share=0.1
    )
    return check_metrics(sample_df, warehouse.row_checks("stock_moves")).select(
        "check_id",
        F.col("total_record_count").alias("sample_rows"),
        F.col("failed_record_count").alias("sample_failed"),
        F.try_divide("failed_record_count", "total_record_count").alias(
            "failure_estimate"
        ),
    )
