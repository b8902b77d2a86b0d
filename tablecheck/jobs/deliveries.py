"""Jobs that reconcile loads against source manifests and detect changes between loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.text import parse_amount
from tablecheck.jobs.warehouse import TARGET_TABLES, Warehouse
from tablecheck.operators import deliveries
from tablecheck.operators.ordered import get_latest_per_key
from tablecheck.plans.targets import filter_well_formed_checks
from tablecheck.sources.frames import union_all


def reconcile_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load date's row count and control totals against the latest source manifests."""
    warehouse = Warehouse(spark, data_dir)
    null_measures = {"quantity": F.lit(None), "amount": F.lit(None)}
    measures = {
        "stock_moves": {"quantity": F.col("quantity"), "amount": F.col("line_cost")},
        "purchase_lines": {
            "quantity": parse_amount(F.col("order_qty")),
            "amount": parse_amount(F.col("unit_price")),
        },
    }
    loaded_totals_df = union_all(
        deliveries.compute_loaded_totals(
            df, measures.get(name, null_measures)
        ).withColumn("table_name", F.lit(name))
        for name, df in warehouse.targets().items()
    )
    manifests_df = (
        get_latest_per_key(
            warehouse.read("source_manifests"),
            ["batch_id"],
            ["declared_at", "manifest_id"],
        )
        .withColumnsRenamed(
            {
                "row_count": "rows",
                "quantity_total": "quantity",
                "amount_total": "amount",
            }
        )
        .withColumn("table_name", F.lower("table_name"))
        .filter(F.col("table_name").isin(*TARGET_TABLES))
    )
    return deliveries.reconcile(manifests_df, loaded_totals_df, list(null_measures))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that each load added, dropped or retyped, with the checks that each change would break."""
    warehouse = Warehouse(spark, data_dir)
    changes_df = deliveries.detect_schema_changes(warehouse.read("load_schemas"))
    return deliveries.with_broken_checks(
        changes_df, filter_well_formed_checks(spark, warehouse.active_checks())
    )


def load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the item values that each load updated, populated or cleared relative to the item's previous version."""
    value_columns = [
        "description",
        "rotating",
        "lottype",
        "capitalized",
        "msdsnum",
        "outside",
    ]
    return deliveries.detect_value_changes(
        Warehouse(spark, data_dir).read("item_master"), ["itemnum"], value_columns
    )
