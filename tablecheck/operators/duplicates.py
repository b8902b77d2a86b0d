"""Find duplicate keys, their rows and groups, and conflicts between duplicates."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.columns import all_not_null, column, to_load_date
from tablecheck.functions.text import normal_key
from tablecheck.model import LOAD_DATE
from tablecheck.operators.graph import connected_components
from tablecheck.operators.skew import salted_lookup_join
from tablecheck.sources.frames import union_all
from tablecheck.sources.scratch import checkpoint


def find_duplicate_groups(
    df: DataFrame, key_cols: Sequence[str], count_col: str = "row_count"
) -> DataFrame:
    """Return each duplicate key with its row count. Nulls compare equal, so they also form groups."""
    key_counts = df.groupBy(*map(column, key_cols)).agg(F.count("*").alias(count_col))
    return key_counts.filter(column(count_col) > 1)


def find_duplicate_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, including the first occurrence. Keys containing a null are excluded."""
    valid_rows = df.filter(all_not_null(key_cols))
    duplicate_keys = find_duplicate_groups(valid_rows, key_cols, "_rows").drop("_rows")
    return salted_lookup_join(valid_rows, duplicate_keys, key_cols, "left_semi").select(
        *map(column, df.columns)
    )


def count_duplicate_rows_per_day(
    df: DataFrame, key_cols: Sequence[str], date_column: str = LOAD_DATE
) -> DataFrame:
    """Per ``load_date``: ``total_record_count``, and in ``failed_record_count`` the rows whose key repeats.

    The rows are counted from the sizes of their groups, so no join is needed.
    """
    key_parts = {f"part_{index}": column(name) for index, name in enumerate(key_cols)}
    keys = df.select(
        to_load_date(date_column).alias(LOAD_DATE),
        *(part.alias(name) for name, part in key_parts.items()),
    )
    duplicate_count = F.when(
        (F.col("count") > 1) & all_not_null(key_parts), F.col("count")
    ).otherwise(0)
    return (
        keys.groupBy(LOAD_DATE, *key_parts)
        .count()
        .groupBy(LOAD_DATE)
        .agg(
            F.sum("count").alias("total_record_count"),
            F.sum(duplicate_count).alias("failed_record_count"),
        )
    )


def find_cross_day_duplicates(
    df: DataFrame, key_cols: Sequence[str], date_column: str = LOAD_DATE
) -> DataFrame:
    """Return rows whose key appeared on an earlier load date, with ``first_load_date`` and ``days_since_first``."""
    load_date = to_load_date(date_column)
    valid_rows = df.filter(all_not_null(key_cols) & load_date.isNotNull())
    recurring_keys = (
        valid_rows.groupBy(*map(column, key_cols))
        .agg(F.min(load_date).alias("first_load_date"), F.max(load_date).alias("_last"))
        .filter(F.col("first_load_date") < F.col("_last"))
    )
    return (
        salted_lookup_join(valid_rows, recurring_keys.drop("_last"), key_cols)
        .filter(load_date > F.col("first_load_date"))
        .withColumn("days_since_first", F.datediff(load_date, "first_load_date"))
    )


def duplicate_conflicts(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return ``row_count``, ``version_count`` (distinct rows) and ``differing_columns`` per duplicate key.

    Keys containing a null are excluded. In non-key columns, null differs from every non-null value.
    """

    def get_name_if_conflicting(name: str) -> Column:
        value = column(name)
        is_partially_null = F.count(value).between(1, F.count("*") - 1)
        return F.when(is_partially_null | (F.min(value) != F.max(value)), name)

    value_cols = [name for name in df.columns if name not in key_cols]
    return (
        df.filter(all_not_null(key_cols))
        .groupBy(*map(column, df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*map(column, key_cols))
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.concat_ws(",", *map(get_name_if_conflicting, value_cols)).alias(
                "differing_columns"
            ),
        )
        .filter(F.col("row_count") > 1)
    )


def find_spelling_variants(tables: Iterable[DataFrame], key_col: str) -> DataFrame:
    """Find values of ``key_col`` across the tables that differ only in case, spacing or punctuation.

    Returns ``normal_key``, ``spelling_count``, ``row_count``, ``usual_spelling`` (the most
    frequent, or the smallest on ties) and ``variant_rows`` (the number of rows with other spellings).
    """
    spellings = union_all(
        table.select(column(key_col).alias("spelling")) for table in tables
    )
    # Explode prevents pushdown of the empty-key filter below the aggregate, so it is evaluated once per spelling.
    non_empty_key = F.explode(
        F.array_remove(F.array(normal_key(F.col("spelling"))), "")
    )
    return (
        spellings.filter(F.col("spelling").isNotNull())
        .groupBy("spelling")
        .count()
        .withColumn("normal_key", non_empty_key)
        .groupBy("normal_key")
        .agg(
            F.count("*").alias("spelling_count"),
            F.sum("count").alias("row_count"),
            F.min_by("spelling", F.struct(-F.col("count"), "spelling")).alias(
                "usual_spelling"
            ),
            (F.sum("count") - F.max("count")).alias("variant_rows"),
        )
        .filter(F.col("spelling_count") > 1)
    )


def find_duplicate_clusters(df: DataFrame, member: Column, link: Column) -> DataFrame:
    """Cluster members that are connected by shared ``link`` values, directly or transitively.

    Returns one row per ``member`` of a cluster of two or more, with ``cluster`` (the smallest member)
    and ``cluster_size``. Members sharing a link are connected only to its smallest member, so the
    edge count grows linearly rather than quadratically.
    """
    pairs = df.select(member.alias("member"), link.alias("link")).filter(
        all_not_null(["member", "link"])
    )
    pairs = checkpoint(pairs.distinct())
    link_groups = pairs.groupBy("link").agg(
        F.min("member").alias("hub"), F.count("*").alias("members")
    )
    edges = salted_lookup_join(
        pairs, link_groups.filter(F.col("members") > 1), ["link"]
    ).select("member", "hub")
    return connected_components(edges).toDF("member", "cluster", "cluster_size")
