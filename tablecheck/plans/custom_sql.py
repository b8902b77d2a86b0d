"""Custom SQL checks: every row returned by a user-supplied query is a violation."""

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablecheck.errors import (
    SPARK_ERRORS,
    BrokenCheck,
    ConfigIssue,
    summarize_error,
    is_transient_error,
)
from tablecheck.functions.columns import quoted
from tablecheck.sources.tables import TableSource

_TEMP_VIEW_LOCK = threading.Lock()


def custom_sql_check(
    source: TableSource,
    query: str,
    run_date: date,
    schema: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Return the rows of ``query``, which may use unqualified source table names and ``:as_of`` for the run date.

    Raises ``BrokenCheck``, without executing anything, unless the SQL is exactly one valid query.
    Comments, ``WITH`` and a trailing semicolon are allowed. This blocks commands and writes, but it
    is not a sandbox: a query can call any function in the session, so its author must be trusted.
    """
    spark, params = source.spark, {"as_of": run_date}
    resolved_names = {
        token: source.locate(token, schema, database)
        for token in set(re.findall(r"\w+", query.lower()))
    }
    try:
        tables = {
            token: source.read(name)
            for token, name in resolved_names.items()
            if name is not None
        }
        with _temporary_views(spark, tables):
            # ``spark.sql`` executes commands eagerly. DESCRIBE QUERY accepts only queries and analyses
            # them without executing. A single word, however, parses as a column of a table named "query".
            if "info_name" in spark.sql(f"DESCRIBE QUERY {query}", params).columns:
                raise BrokenCheck(ConfigIssue.BAD_SQL, "the text is not a query")
            return spark.sql(query, params)
    except SPARK_ERRORS as error:
        if is_transient_error(error):
            raise
        raise BrokenCheck(
            ConfigIssue.BAD_SQL,
            f"not one valid read-only query: {summarize_error(error)}",
        ) from error


@contextmanager
def _temporary_views(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Iterator[None]:
    """Register ``tables`` as temp views for query analysis, and restore the session's views on exit."""
    with _TEMP_VIEW_LOCK, ExitStack() as stack:
        for name, table_df in tables.items():
            # Dropping a view uncaches its plan, so add a no-op filter to make it differ from the caller's.
            view_name, view_df = quoted(name), table_df.filter("true")
            try:
                view_df.createTempView(view_name)
                stack.callback(spark.catalog.dropTempView, name)
            except AnalysisException:
                stack.callback(
                    spark.table(view_name).createOrReplaceTempView, view_name
                )
                view_df.createOrReplaceTempView(view_name)
        yield
