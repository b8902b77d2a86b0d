"""Jobs that detect and classify duplicate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.text import is_full_match
from tablecheck.jobs.warehouse import ITEM_NUMBER_PATTERN, Warehouse
from tablecheck.operators import duplicates

ITEM_DAY_KEY = ["itemnum", "load_date"]


def duplicate_rows_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stock moves with a duplicate (item, storeroom, timestamp) key."""
    key_columns = ["itemnum", "storeroom_id", "moved_at"]
    moves_df = (
        Warehouse(spark, data_dir)
        .read("stock_moves")
        .select("row_id", "move_id", *key_columns, "load_date")
    )
    return duplicates.find_duplicate_rows(moves_df, key_columns)


def duplicate_groups_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List item numbers duplicated within a load, with their row counts."""
    return duplicates.find_duplicate_groups(
        Warehouse(spark, data_dir).read("item_master"), ITEM_DAY_KEY
    )


def cross_day_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stock moves already loaded on an earlier date, which a single-day check cannot detect."""
    columns = ["row_id", "move_id", "load_date"]
    duplicates_df = duplicates.find_cross_day_duplicates(
        Warehouse(spark, data_dir).read("stock_moves").select(columns), ["move_id"]
    )
    return duplicates_df.select(*columns, "first_load_date", "days_since_first")


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate items within a load as exact or conflicting, and list the columns that differ."""
    return duplicates.duplicate_conflicts(
        Warehouse(spark, data_dir).read("item_master"), ITEM_DAY_KEY
    )


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item numbers across tables that differ only in case, whitespace or punctuation."""
    table_dfs = map(
        Warehouse(spark, data_dir).read,
        ["item_master", "stock_moves", "purchase_lines"],
    )
    return duplicates.find_spelling_variants(table_dfs, "itemnum")


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster item numbers linked directly or transitively by a shared description."""
    items_df = (
        Warehouse(spark, data_dir)
        .read("item_master")
        .filter(is_full_match(F.col("itemnum"), ITEM_NUMBER_PATTERN))
    )
    normalized_description = F.nullif(F.lower(F.trim("description")), F.lit(""))
    clusters_df = duplicates.find_duplicate_clusters(
        items_df, F.col("itemnum"), normalized_description
    )
    return clusters_df.toDF("itemnum", "cluster_itemnum", "cluster_size")
