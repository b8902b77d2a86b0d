"""Exact profiling of the target tables, used to choose checks, bounds and thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.jobs.warehouse import Warehouse
from tablecheck.operators import profiling
from tablecheck.operators.outliers import compute_sigma_clipped_bounds
from tablecheck.operators.references import find_inclusion_dependencies
from tablecheck.sources.frames import union_all


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each target table: nulls, distinct values, blanks, lengths and min/max values."""
    profiles_df = union_all(
        profiling.column_profile(df).select(F.lit(table_name).alias("table_name"), "*")
        for table_name, df in Warehouse(spark, data_dir).targets().items()
    )
    return profiles_df.withColumn("column_name", F.lower("column_name"))


def value_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the value formats observed in the code columns of ``stock_moves``."""
    moves_df = Warehouse(spark, data_dir).read("stock_moves")
    return profiling.profile_value_formats(
        moves_df, ["itemnum", "currency", "gl_account", "lotnum"]
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each load date's distribution drift in move type, currency and storeroom against the previous week."""
    moves_df = Warehouse(spark, data_dir).read("stock_moves")
    return profiling.distribution_drift(
        moves_df, ["move_type", "currency", "storeroom_id"], baseline_days=7
    )


def null_rate_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find load dates on which any column, checked or not, had twice the previous week's null rate."""
    return union_all(
        profiling.null_rate_jumps(df, baseline_days=7, factor=2, min_rows=10).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name, df in Warehouse(spark, data_dir).targets().items()
    )


def minimal_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal column sets that are 90% unique across order lines, as candidate keys for duplicate checks."""
    candidate_cols = [
        "po_line_id",
        "ponum",
        "line_no",
        "itemnum",
        "vendor_code",
        "load_date",
    ]
    return profiling.find_minimal_unique_keys(
        Warehouse(spark, data_dir).read("purchase_lines"), candidate_cols, percent=90
    )


def discover_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate foreign keys for reference checks: columns with 90% of their values in another column."""
    return find_inclusion_dependencies(Warehouse(spark, data_dir).targets(), percent=90)


def clipped_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit cost bounds per currency by sigma clipping until the bounds converge."""
    moves_df = Warehouse(spark, data_dir).read("stock_moves")
    return compute_sigma_clipped_bounds(
        moves_df, "currency", "unit_cost", deviations=4, min_values=30
    )
