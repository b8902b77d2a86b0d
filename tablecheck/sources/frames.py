"""Conform DataFrames to a schema and move control data (never table data) to and from the driver."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablecheck.functions.columns import column

Schema = StructType | str

MAX_CONTROL_ROWS = 1_000_000


def to_struct_type(schema: Schema) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types. Fail if a column is missing."""
    fields = to_struct_type(schema)
    return df.select(
        *(column(field.name).cast(field.dataType).alias(field.name) for field in fields)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that reading it starts no Python worker."""
    struct_type = to_struct_type(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def collect_control_rows(df: DataFrame, limit: int = MAX_CONTROL_ROWS) -> list[Row]:
    """Collect control data, such as check definitions, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit} rows of control data with columns {df.columns}"
        )
    return rows
