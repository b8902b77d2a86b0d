"""Integrity checks on stock moves and order lines against parent tables, master data and each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.columns import all_not_null
from tablecheck.functions.text import is_blank, readable_number
from tablecheck.jobs.warehouse import Warehouse
from tablecheck.operators import integrity
from tablecheck.operators.ordered import get_latest_per_key
from tablecheck.operators.outliers import find_median_outliers

# Outbound move types remove stock from a storeroom; inbound move types add to it.
OUTBOUND_MOVE_TYPES = ["ISSUE"]
INBOUND_MOVE_TYPES = ["OPENING", "RECEIPT", "RETURN", "ADJUST"]


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moves that reference a nonexistent item, storeroom or order line."""
    warehouse = Warehouse(spark, data_dir)
    parent_tables = {
        "item_missing": (warehouse.read("item_master"), ["itemnum"]),
        "storeroom_missing": (warehouse.read("storerooms"), ["storeroom_id"]),
        "order_line_missing": (warehouse.read("purchase_lines"), ["po_line_id"]),
    }
    return integrity.flag_orphans(
        warehouse.read("stock_moves"), "row_id", parent_tables
    )


def over_receipt_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose received quantity exceeds their latest parseable order quantity.

    Both sides are reduced to one row per order line before the join, so hot keys do not skew it.
    """
    warehouse = Warehouse(spark, data_dir)
    lines_df = (
        warehouse.read("purchase_lines")
        .select(
            "po_line_id",
            "load_date",
            readable_number(F.col("order_qty")).alias("ordered_qty"),
        )
        .filter(all_not_null(["po_line_id", "ordered_qty"]))
    )
    ordered_qty_df = get_latest_per_key(
        lines_df, ["po_line_id"], ["load_date", "ordered_qty"]
    ).drop("load_date")
    received_qty_df = (
        warehouse.current_moves("po_line_id", "move_type", "quantity")
        .filter(
            (F.col("move_type") == "RECEIPT") & all_not_null(["po_line_id", "quantity"])
        )
        .groupBy("po_line_id")
        .agg(
            F.count("*").alias("receipt_count"), F.sum("quantity").alias("received_qty")
        )
    )
    return ordered_qty_df.join(received_qty_df, "po_line_id").filter(
        "received_qty > ordered_qty"
    )


def order_vendor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose vendor differs from the most common vendor on the same order."""
    lines_df = (
        Warehouse(spark, data_dir)
        .read("purchase_lines")
        .filter(~is_blank(F.col("ponum")))
    )
    line_vendors_df = lines_df.select(
        "po_line_id", "ponum", "line_no", "load_date", "vendor_code"
    )
    violations_df = integrity.find_dependency_violations(
        line_vendors_df, ["ponum"], "vendor_code"
    )
    return violations_df.withColumnRenamed("usual_value", "usual_vendor")


def lot_number_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moves with no lot number whose item was lot-tracked as of the move's load date."""
    warehouse = Warehouse(spark, data_dir)
    missing_lot_df = warehouse.read("stock_moves").filter(
        F.col("lotnum").isNull() | is_blank(F.col("lotnum"))
    )
    lot_tracked_df = integrity.filter_by_master_as_of(
        missing_lot_df.select("row_id", "itemnum", "load_date"),
        warehouse.read("item_master"),
        ["itemnum"],
        F.col("lottype") == "LOT",
    )
    return lot_tracked_df.withColumnRenamed("master_load_date", "item_load_date")


def negative_stock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moves that take an item's running stock balance, across all storerooms, below zero."""
    move_type = F.col("move_type")
    quantity = F.col("quantity")
    signed_qty = F.when(move_type.isin(OUTBOUND_MOVE_TYPES), -quantity).when(
        move_type.isin(INBOUND_MOVE_TYPES), quantity
    )
    moves_df = (
        Warehouse(spark, data_dir)
        .current_moves("itemnum", "moved_at", "move_type", "quantity")
        .select("move_id", "itemnum", "moved_at", signed_qty.alias("change"))
        .filter(all_not_null(["itemnum", "moved_at", "change"]))
    )
    return integrity.find_overdrafts(
        moves_df, ["itemnum"], ["moved_at", "move_id"], F.col("change")
    ).drop("change")


def sequence_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges missing from the source's ``move_id`` sequence."""
    return integrity.find_sequence_gaps(
        Warehouse(spark, data_dir).read("stock_moves"), "move_id"
    )


def cost_outlier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit costs more than a factor of four from the item's median, for items with at least five costs."""
    moves_df = (
        Warehouse(spark, data_dir)
        .read("stock_moves")
        .select("row_id", "itemnum", "unit_cost")
    )
    outliers_df = find_median_outliers(
        moves_df, ["itemnum"], "unit_cost", factor=4
    ).filter("value_count >= 5")
    return outliers_df.select(*moves_df.columns, F.col("median").alias("median_cost"))


def reference_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each ``ref_move_id`` chain to its end and classify it as rooted, dangling or circular."""
    moves_df = Warehouse(spark, data_dir).current_moves("ref_move_id")
    return integrity.classify_parent_chains(
        moves_df, "move_id", "ref_move_id"
    ).withColumnRenamed("end", "end_move_id")


def quarantine_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moves without a positive quantity and all their descendants, so removing them leaves no orphans."""
    moves_df = Warehouse(spark, data_dir).current_moves("ref_move_id", "quantity")
    is_invalid = F.col("quantity").isNull() | (F.col("quantity") <= 0)
    return integrity.find_invalid_rows_and_descendants(
        moves_df, "move_id", "ref_move_id", is_invalid
    ).withColumnRenamed("cause", "cause_move_id")
