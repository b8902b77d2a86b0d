"""Resolve a check's target table from a Parquet directory, a catalog or caller-supplied DataFrames."""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tablecheck.functions.columns import to_load_date, quoted
from tablecheck.model import LOAD_DATE
from tablecheck.sources.catalog import ExternalTable
from tablecheck.sources.files import SharedPath
from tablecheck.sources.frames import Schema
from tablecheck.sources.versioned import VersionedTable

FILES_PER_BATCH = 10_000


class TableSource(Protocol):
    """Interface for resolving and reading the tables that checks run against."""

    spark: SparkSession

    def locate(
        self, table: str, schema: str | None = None, database: str | None = None
    ) -> str | None:
        """Return the table's canonical name, or ``None`` if it does not exist."""

    def read(self, name: str) -> DataFrame:
        """Read the full table, given the name returned by ``locate``."""


class ParquetFolder:
    """A directory of tables, each a file or subdirectory named ``NAME.parquet`` or ``NAME``.

    Table names are case-insensitive, and lookups ignore database and schema names. For versioned
    tables, only the current rows are read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        entries = SharedPath(spark, self._folder).children()
        if not entries:
            raise FileNotFoundError(f"There are no tables in {self._folder}")
        self._entries = {
            entry.lower().removesuffix(".parquet"): entry for entry in entries
        }
        self._opened: dict[str, DataFrame] = {}

    def locate(
        self, table: str, schema: str | None = None, database: str | None = None
    ) -> str | None:
        return table.lower() if table.lower() in self._entries else None

    def read(self, name: str) -> DataFrame:
        if name not in self._opened:
            path = f"{self._folder}/{self._entry(name)}"
            versioned_table = self._stored(path)
            self._opened[name] = (
                versioned_table.read()
                if versioned_table
                else self.spark.read.parquet(path)
            )
        return self._opened[name]

    def register(self, name: str, database: str) -> None:
        """Register a table in the session catalog as ``database.name``. The database must already exist."""
        path = f"{self._folder}/{self._entry(name)}"
        qualified_name = f"{database}.{name}"
        if versioned_table := self._stored(path):
            versioned_table.register(qualified_name)
        else:
            ExternalTable(self.spark, qualified_name).show_folder(path)

    def stored_tables(self) -> list[str]:
        """Return the names of the versioned tables in this directory."""
        entries = self._entries.items()
        return [
            name
            for name, entry in entries
            if VersionedTable.is_at(self.spark, f"{self._folder}/{entry}")
        ]

    def stream(
        self, name: str, schema: Schema, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        entry = self._entry(name)
        if VersionedTable.is_at(self.spark, f"{self._folder}/{entry}"):
            raise ValueError(
                f"Table {name} is replaced in versions, so its new files are not its new rows"
            )
        if not SharedPath(self.spark, f"{self._folder}/{entry}").is_folder():
            # The file stream source requires a directory or glob, so wrap a single file name in a glob.
            entry = "{" + entry + "}"
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        return reader.option("maxFileAge", "36500d").parquet(f"{self._folder}/{entry}")

    def _stored(self, path: str) -> VersionedTable | None:
        if not VersionedTable.is_at(self.spark, path):
            return None
        if versioned_table := VersionedTable.open(self.spark, path):
            return versioned_table
        raise FileNotFoundError(f"The first write to {path} has not finished")

    def _entry(self, name: str) -> str:
        if name.lower() not in self._entries:
            raise FileNotFoundError(f"There is no table {name} in {self._folder}")
        return self._entries[name.lower()]


class CatalogTables:
    """Tables and views in the session's catalogs.

    ``database.schema.table`` resolves to ``catalog.schema.table`` if the session has a catalog of
    that name. Otherwise the database name is ignored. The ``home`` schema is searched first, by
    unqualified table name, regardless of the requested database and schema.
    """

    def __init__(self, spark: SparkSession, home: str | None = None):
        self.spark = spark
        self._home = home

    def locate(
        self, table: str, schema: str | None = None, database: str | None = None
    ) -> str | None:
        parts = [part.lower() for part in (schema, table) if part]
        if database and self.spark.conf.get(
            f"spark.sql.catalog.{database.lower()}", None
        ):
            parts.insert(0, database.lower())
        candidates = (
            [[*self._home.split("."), table.lower()], parts] if self._home else [parts]
        )
        names = (".".join(map(quoted, candidate)) for candidate in candidates)
        return next(
            (name for name in names if table and self.spark.catalog.tableExists(name)),
            None,
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.table(name)


class NamedFrames:
    """Caller-supplied DataFrames, such as a micro-batch, looked up by case-insensitive name."""

    def __init__(self, spark: SparkSession, dfs: Mapping[str, DataFrame]):
        self.spark = spark
        self._frames = {name.lower(): df for name, df in dfs.items()}

    def locate(
        self, table: str, schema: str | None = None, database: str | None = None
    ) -> str | None:
        return table.lower() if table.lower() in self._frames else None

    def read(self, name: str) -> DataFrame:
        return self._frames[name.lower()]


def scan_load_day(
    df: DataFrame, run_date: date, date_column: str = LOAD_DATE, days_back: int = 0
) -> DataFrame:
    """Filter to one load date. The filter supports partition pruning and Parquet predicate pushdown."""
    return df.filter(to_load_date(date_column) == run_date - timedelta(days=days_back))


def scan_load_days(
    df: DataFrame, dates: Iterable[date] | None, date_column: str = LOAD_DATE
) -> DataFrame:
    """Filter to the given load dates, or to all non-null load dates if ``dates`` is ``None``."""
    load_date = to_load_date(date_column)
    return df.filter(
        load_date.isNotNull() if dates is None else load_date.isin(list(dates))
    )
