"""Overwrite Parquet tables safely by writing a new version alongside the old one, then committing it."""

import json
from collections.abc import Callable, Iterable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablecheck.functions.columns import column
from tablecheck.sources.catalog import ExternalTable
from tablecheck.sources.files import SharedPath
from tablecheck.sources.frames import (
    Schema,
    conform_to_schema,
    collect_control_rows,
    create_local_df,
    to_struct_type,
)

_VERSION_PREFIX = "table_version="
_VERSIONED = "_VERSIONED"
_CATALOG_NAME = "_CATALOG_NAME-"
_CONTENTS = "_CONTENTS"
_COMMITTED = "_COMMITTED"


class VersionedTable:
    """A Parquet table stored as ``table_version=N`` subdirectories, each written by one Spark job.

    Readers see only committed versions, so an interrupted write has no effect and a job can read
    the table it is overwriting. Old versions are never deleted. With ``partition_by``, a version
    contains only the partitions it overwrites, and its manifest records the locations of the
    rest. Concurrent writers are not supported.

    Read the table through this class, through ``ParquetFolder``, or by the name passed to ``register``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema).toNullable()
        # Partition directory names use the column's casing from the schema.
        canonical_names = {name.lower(): name for name in self.schema.names}
        self.partition_by = (
            None if partition_by is None else canonical_names[partition_by.lower()]
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable | None":
        """Open the table at ``path`` from its latest committed manifest, or return ``None`` if there is none."""
        manifest = _read_latest_manifest(
            spark, path, SharedPath(spark, path).children()
        )
        return manifest and cls(
            spark,
            path,
            StructType.fromJson(manifest["schema"]),
            manifest["partition_by"],
        )

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` is a versioned table, committed or not, without listing the directory."""
        return SharedPath(spark, f"{path}/{_VERSIONED}").exists()

    def exists(self) -> bool:
        return bool(self.current_folders())

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first commit."""
        folders = self.current_folders()
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return df.select(*map(column, self.schema.names))

    def replace(self, rows: DataFrame, partitions: Iterable[object] = ()) -> None:
        """Overwrite the table or, if it is partitioned, only the partitions present in ``rows``.

        Partitions listed in ``partitions`` are overwritten even if ``rows`` has no data for them.
        """
        entries = self._entries()
        folders = self._folders(entries)
        version = f"{_VERSION_PREFIX}{max(_parse_versions(entries), default=0) + 1}"
        version_path = f"{self.path}/{version}"
        if _VERSIONED not in entries:
            SharedPath(self.spark, f"{self.path}/{_VERSIONED}").create_file()
        conform_to_schema(rows, self.schema).write.parquet(
            version_path, partitionBy=self.partition_by
        )
        if self.partition_by is None:
            folders = {"": version}
        else:
            partition_dirs = {
                unquote(name): name
                for name in SharedPath(self.spark, version_path).children()
                if "=" in name
            }
            for empty_partition in {
                f"{self.partition_by}={value}" for value in partitions
            } - partition_dirs.keys():
                partition_dirs[empty_partition] = quote(empty_partition, safe="=")
                SharedPath(
                    self.spark, f"{version_path}/{partition_dirs[empty_partition]}"
                ).make_folder()
            folders |= {
                partition: f"{version}/{name}"
                for partition, name in partition_dirs.items()
            }
        manifest = {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "folders": folders,
        }
        SharedPath(self.spark, f"{version_path}/{_CONTENTS}").create_file(
            json.dumps(manifest)
        )
        SharedPath(self.spark, f"{version_path}/{_COMMITTED}").create_file()
        self._update_catalog()

    def upsert(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Write ``merge_fn(existing, rows)``, reading and rewriting only the partitions present in ``rows``."""
        self.replace(merge_fn(self.touched_by(rows), rows))

    def touched_by(self, rows: DataFrame) -> DataFrame:
        """Return the existing rows of the partitions present in ``rows``."""
        if self.partition_by is None:
            return self.read()
        partition_column = column(self.partition_by)
        partition_values = [
            value
            for (value,) in collect_control_rows(
                rows.select(partition_column).distinct()
            )
        ]
        partition_filter = partition_column.isin(
            [value for value in partition_values if value is not None]
        )
        return self.read().filter(
            partition_filter | partition_column.isNull()
            if None in partition_values
            else partition_filter
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to the current version of an unpartitioned table, creating the table if needed."""
        if self.partition_by is not None:
            raise ValueError("A partitioned table is changed by replace or upsert")
        if folders := self.current_folders():
            conform_to_schema(rows, self.schema).write.mode("append").parquet(
                folders[0]
            )
            self._update_catalog()
        else:
            self.replace(rows)

    def register(self, name: str) -> None:
        """Register the table in the catalog as ``name``. Later writes keep the catalog entry in sync."""
        ExternalTable(self.spark, name).show(
            self.path, self.schema, self.partition_by, self._folders(self._entries())
        )
        if not (
            marker := SharedPath(
                self.spark, f"{self.path}/{_CATALOG_NAME}{quote(name, safe='')}"
            )
        ).exists():
            marker.create_file()

    def current_folders(self) -> list[str]:
        """Return the directories that hold the current rows. All others in the table are superseded."""
        return [
            f"{self.path}/{folder}"
            for folder in self._folders(self._entries()).values()
        ]

    def _entries(self) -> list[str]:
        return SharedPath(self.spark, self.path).children()

    def _folders(self, entries: list[str]) -> dict[str, str]:
        """Map each partition to its current directory. An unpartitioned table uses the empty string as its key."""
        manifest = _read_latest_manifest(self.spark, self.path, entries)
        return manifest["folders"] if manifest else {}

    def _update_catalog(self) -> None:
        entries = self._entries()
        for marker in (entry for entry in entries if entry.startswith(_CATALOG_NAME)):
            external_table = ExternalTable(
                self.spark, unquote(marker.removeprefix(_CATALOG_NAME))
            )
            if external_table.shows(self.path):
                external_table.show(
                    self.path, self.schema, self.partition_by, self._folders(entries)
                )


def _parse_versions(entries: list[str]) -> list[int]:
    return [
        int(name.removeprefix(_VERSION_PREFIX))
        for name in entries
        if name.startswith(_VERSION_PREFIX)
    ]


def _read_latest_manifest(
    spark: SparkSession, path: str, entries: list[str]
) -> dict | None:
    for version in sorted(_parse_versions(entries), reverse=True):
        if SharedPath(
            spark, f"{path}/{_VERSION_PREFIX}{version}/{_COMMITTED}"
        ).exists():
            return json.loads(
                SharedPath(
                    spark, f"{path}/{_VERSION_PREFIX}{version}/{_CONTENTS}"
                ).read_text()
            )
    return None
