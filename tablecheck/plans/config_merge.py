"""Merge suite file rules into the configuration table, so file-based and table-based runs share them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecheck import schemas
from tablecheck.operators.ordered import get_latest_per_key
from tablecheck.sources.frames import conform_to_schema


def normalize_name(col_name: str) -> Column:
    """Normalize a column of table names or column lists by uppercasing it and removing spaces."""
    return F.upper(F.replace(F.col(col_name), F.lit(" "), F.lit(""))).alias(col_name)


def merge_suite_rules(config_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Upsert flattened suite rules into the configuration and add a ``change_type`` column.

    Rules are matched to checks on table, columns and rule id. Matched checks take the rule's bounds
    and threshold (``UPDATED``). Unmatched rules become checks with a new id and their suite's
    settings (``INSERTED``). All other checks are ``KEPT``. Rules with the same merge key are
    deduplicated, keeping the last by file name and position.
    """
    # Use a struct as the join key so that the comparison is null-safe.
    merge_key = F.struct(
        normalize_name("table_name"), normalize_name("column_names"), "rule_id"
    ).alias("match")
    updates = {
        "min_value": F.coalesce("min_length", "min_value").try_cast("double"),
        "max_value": F.col("max_value").try_cast("double"),
        "threshold": F.col("threshold"),
    }
    checks_df = conform_to_schema(config_df, schemas.MERGED_CHECK_CONFIG).select(
        "*", merge_key
    )
    latest_rules_df = get_latest_per_key(
        rules_df.withColumns(updates).select("*", merge_key),
        ["match"],
        ["file_name", "rule_no"],
    )

    is_matched = F.col("rule").isNotNull()
    existing_df = (
        checks_df.join(
            latest_rules_df.select("match", F.struct(*updates).alias("rule")),
            "match",
            "left",
        )
        .withColumns(
            {
                name: F.when(is_matched, F.col("rule")[name]).otherwise(F.col(name))
                for name in updates
            }
        )
        .withColumn("change_type", F.when(is_matched, "UPDATED").otherwise("KEPT"))
    )
    max_check_id = F.coalesce(config_df.agg(F.max("check_id")).scalar(), F.lit(0))
    # New rules are hand-written control data, small enough for a single-partition window.
    row_number = F.row_number().over(
        Window.partitionBy("change_type").orderBy("file_name", "rule_no")
    )
    inserted_df = (
        latest_rules_df.join(checks_df, "match", "left_anti")
        .withColumns(
            {
                "change_type": F.lit("INSERTED"),
                "pattern": F.lit(None),
                "custom_sql": F.lit(None),
            }
        )
        .withColumn("number", row_number)
        .withColumn("check_id", max_check_id + F.col("number"))
    )
    output_schema = f"{schemas.MERGED_CHECK_CONFIG}, change_type STRING"
    return conform_to_schema(existing_df, output_schema).union(
        conform_to_schema(inserted_df, output_schema)
    )
