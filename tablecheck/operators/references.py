"""Discover foreign key candidates by testing all inclusion dependencies at once on distinct values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tablecheck.functions.columns import column
from tablecheck.sources.frames import union_all

_CELL_TYPE = "STRUCT<child: INT, text: STRING, number: BIGINT>"


def find_inclusion_dependencies(
    tables: Mapping[str, DataFrame], percent: int
) -> DataFrame:
    """Find column pairs where at least ``percent`` of the child's non-null rows match a value in the parent.

    Both columns must be strings or both integers. Each pair has exact ``child_rows``, ``matched_rows``,
    ``child_values``, ``parent_values`` and ``shared_values`` counts. To avoid pairwise joins, each table is
    scanned once to build an inverted index from values to the columns that contain them. Values found in the
    same set of columns are aggregated before pairs are generated (Kruse, Papenbrock and Naumann,
    "Scaling Out the Discovery of Inclusion Dependencies", 2015).
    """
    table_names = []
    column_names = []
    unpivoted_dfs = []
    for table_name, df in tables.items():
        value_structs = []
        for field in df.schema:
            if isinstance(field.dataType, (StringType, IntegralType)):
                slots = [column(field.name), F.lit(None)]
                slots = slots if isinstance(field.dataType, StringType) else slots[::-1]
                value_structs.append(
                    F.struct(F.lit(len(column_names)), *slots).cast(_CELL_TYPE)
                )
                table_names.append(table_name.lower())
                column_names.append(field.name.lower())
        unpivoted_dfs.append(
            df.select(F.inline(F.array(*value_structs).cast(f"ARRAY<{_CELL_TYPE}>")))
        )

    non_null_df = union_all(unpivoted_dfs).filter(
        "text IS NOT NULL OR number IS NOT NULL"
    )
    counts_df = non_null_df.groupBy("text", "number", "child").count()
    # Each collected list has at most one entry per column, regardless of how many rows contain the value.
    inverted_index_df = counts_df.groupBy("text", "number").agg(
        F.sort_array(F.collect_list(F.struct("child", "count"))).alias("in")
    )
    pairs_df = (
        inverted_index_df.select(F.col("in")["child"].alias("holders"), F.inline("in"))
        .groupBy("holders", "child")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("values"))
        .withColumn("parent", F.explode("holders"))
        .groupBy("child", "parent")
        .agg(
            F.sum("rows").alias("matched_rows"), F.sum("values").alias("shared_values")
        )
    )
    # The window maximum gives a column's totals: they come from its self-pair, which no other pair can exceed.
    child_window = Window.partitionBy("child")
    parent_window = Window.partitionBy("parent")
    name_arrays = {
        "table": F.lit(table_names).cast("array<string>"),
        "column": F.lit(column_names).cast("array<string>"),
    }
    return pairs_df.select(
        *(
            name_arrays[name_type][F.col(side)].alias(f"{side}_{name_type}")
            for side in ("child", "parent")
            for name_type in name_arrays
        ),
        F.max("matched_rows").over(child_window).alias("child_rows"),
        "matched_rows",
        F.max("shared_values").over(child_window).alias("child_values"),
        F.max("shared_values").over(parent_window).alias("parent_values"),
        "shared_values",
    ).filter(
        F.expr("child_table != parent_table OR child_column != parent_column")
        & (100 * F.col("matched_rows") >= percent * F.col("child_rows"))
    )
