"""Helpers for building test DataFrames and comparing results against DuckDB."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa

from tablecheck.sources.frames import create_local_df, to_struct_type


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples whose values follow the column order of ``schema``."""
    column_names = to_struct_type(schema).names
    return create_local_df(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def tuples(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as deterministically sorted tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return normalize_and_sort(zip(*(column.to_pylist() for column in table.columns)))


def normalize_and_sort(rows) -> list[tuple]:
    """Sort ``rows`` after normalizing NaN and negative zero for comparison."""

    def normalize_value(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else value + 0.0
        return value

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)


def database(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def query(data_dir, sql: str) -> pa.Table:
    with database(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_same_table(result, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. Doubles are compared exactly, with no tolerance."""
    actual = result.toArrow()
    assert _schema_signature(actual) == _schema_signature(expected)
    assert tuples(actual) == tuples(expected)


def executed_plan(result) -> str:
    """Execute ``result`` and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def plans_run(spark):
    """Yield a list that is populated on exit with the final physical plans of the queries run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).collect()
    baseline_id = get_latest_execution_id()
    yield plans
    for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1):
        nodes = status_store.planGraph(execution_id).allNodes()
        plans.append("\n".join(nodes.apply(i).desc() for i in range(nodes.size())))


@contextmanager
def settings(spark, changed: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type):
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]
