"""Jobs that keep invalid rows and failed loads of ``stock_moves`` from reaching downstream consumers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.text import tidy_code
from tablecheck.jobs.warehouse import (
    DELIVERY_ORDER,
    Warehouse,
    build_date_batch_filters,
    resolve_output_dir,
)
from tablecheck.model import HIGH
from tablecheck.operators import routing
from tablecheck.operators.quarantine import RELEASED, Quarantine
from tablecheck.sources.tables import scan_load_days


def quarantine_split(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Split the moves into valid and quarantined rows and write them to ``routed_moves`` in ``out_dir``.

    Returns the quarantined rows, each with its failed checks and whether any of them is high severity.
    """
    warehouse = Warehouse(spark, data_dir)
    moves_df = warehouse.read("stock_moves")
    checks = warehouse.row_checks("stock_moves")
    quarantine = Quarantine(
        spark, f"{resolve_output_dir(spark, out_dir)}/routed_moves", moves_df.schema
    )
    quarantine.split(moves_df, checks)
    high_severity_ids = F.lit(
        [check.check_id for check in checks.checks if check.severity == HIGH]
    ).cast("array<bigint>")
    has_high_severity = F.arrays_overlap("failed_check_ids", high_severity_ids).alias(
        "has_high"
    )
    return quarantine.held().select(
        "row_id", "move_id", "load_date", "failed_check_ids", has_high_severity
    )


def repair_quarantine(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Normalize the failing text values of quarantined moves and release those that then pass every row check.

    Operates on ``routed_moves`` in ``out_dir``, running the split first if that table does not exist. Returns
    every move ever quarantined, with its failed checks before and after the repair, and its outcome.
    """
    warehouse = Warehouse(spark, data_dir)
    moves_df = warehouse.read("stock_moves")
    checks = warehouse.row_checks("stock_moves")
    quarantine = Quarantine(
        spark, f"{resolve_output_dir(spark, out_dir)}/routed_moves", moves_df.schema
    )
    if not quarantine.exists():
        quarantine.split(moves_df, checks)
    return quarantine.release(checks, tidy_code).select(
        "row_id",
        F.col("failed_check_ids").alias("failed_before"),
        F.col("repairs.column_name").alias("repaired_columns"),
        "failed_after",
        F.when(F.col("route") == RELEASED, "RELEASED")
        .otherwise("HELD")
        .alias("outcome"),
    )


def publish_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Sequence[date] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish only the load dates that pass every high-severity row check, and block the rest.

    Rows are written to ``published`` in ``out_dir``, and the checks that blocked a date to ``gate_decisions``.
    If ``days`` is given, only those dates are evaluated and overwritten.
    """
    warehouse = Warehouse(spark, data_dir)
    moves_df = scan_load_days(warehouse.read("stock_moves"), days)
    gate = routing.PublishGate(
        spark, resolve_output_dir(spark, out_dir), moves_df.schema
    )
    gate.run(moves_df, warehouse.row_checks("stock_moves", HIGH))
    return (
        gate.decisions.read()
        .join(gate.published.read().groupBy("load_date").count(), "load_date", "left")
        .select(
            "load_date",
            "row_count",
            F.size("held_by").cast("long").alias("failed_checks"),
            "decision",
            F.coalesce("count", F.lit(0)).alias("published_rows"),
        )
    )


def merge_valid_moves(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_cuts: Sequence[date] = (date(2024, 2, 15), date(2024, 2, 25)),
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the moves that pass every high-severity row check into a table with one row per move.

    Rows are merged in batches by load date, with a new batch starting at each date in ``batch_cuts``.
    Valid rows go to ``current`` in ``out_dir``, and invalid rows to ``rejects``.
    """
    warehouse = Warehouse(spark, data_dir)
    moves_df = warehouse.read("stock_moves")
    checks = warehouse.row_checks("stock_moves", HIGH)
    current_table = routing.LatestRecordTable(
        spark,
        resolve_output_dir(spark, out_dir),
        moves_df.schema,
        "move_id",
        DELIVERY_ORDER,
    )
    for batch_name, batch_filter in build_date_batch_filters(
        F.col("load_date"), batch_cuts
    ).items():
        current_table.merge(batch_name, moves_df.filter(batch_filter), checks)
    return current_table.read().select(
        "move_id",
        "row_id",
        "itemnum",
        "quantity",
        "unit_cost",
        "loaded_at",
        "load_date",
    )
