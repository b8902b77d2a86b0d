"""Register Parquet directories as external tables in the session catalog so they can be queried with SQL."""

import hashlib
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tablecheck.functions.columns import quoted
from tablecheck.sources.files import SharedPath

_ROOT = "tablecheck.root"
_LAYOUT = "tablecheck.layout"
_VERSION = "tablecheck.version"

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ExternalTable:
    """An external catalog table. Dropping or replacing it does not delete its data files.

    Replacing a table that was not registered by tablecheck raises ``ValueError``.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = ".".join(map(quoted, name.split(".")))

    def shows(self, root: str) -> bool:
        """Return whether the table exists and is registered for the data at ``root``."""
        return (self._properties() or {}).get(_ROOT) == _digest(self._location(root))

    def show_folder(self, path: str) -> None:
        """Register the table for an unversioned Parquet file or directory."""
        self._drop(self._properties())
        self._create("USING parquet", path, path)
        if any(
            column.isPartition for column in self.spark.catalog.listColumns(self.name)
        ):
            self.spark.catalog.recoverPartitions(self.name)

    def show(
        self,
        root: str,
        schema: StructType,
        partition_by: str | None,
        folders: Mapping[str, str],
    ) -> None:
        """Sync the catalog with a versioned table's current ``folders``, updating only outdated locations."""
        partition_clause = (
            f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
        )
        table_ddl = f"({schema.toDDL()}) USING parquet {partition_clause}"
        properties = self._properties()
        if not self.shows(root) or properties[_LAYOUT] != _digest(table_ddl):
            self._drop(properties)
            # Start from an empty location. At the root, Spark would infer the version directories as partitions.
            self._create(table_ddl, f"{root}/table_version=0", root)
            properties = {}
        versions = {
            partition: int(folder.split("/")[0].split("=")[1])
            for partition, folder in folders.items()
        }
        for partition, folder in folders.items():
            if versions[partition] > int(properties.get(_VERSION, 0)):
                self._move(
                    partition_by,
                    partition.partition("=")[2],
                    self._location(f"{root}/{folder}"),
                )
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ({_VERSION} {max(versions.values(), default=0)})"
        )
        self.spark.catalog.refreshTable(self.name)

    def _create(self, table_ddl: str, path: str, root: str) -> None:
        properties = f"{_ROOT} '{_digest(self._location(root))}', {_LAYOUT} '{_digest(table_ddl)}'"
        self.spark.sql(
            f"CREATE TABLE {self.name} {table_ddl} LOCATION {self._location(path)} TBLPROPERTIES ({properties})"
        )

    def _move(self, partition_by: str | None, value: str, location: str) -> None:
        partition_spec = ""
        if partition_by:
            partition_spec = f"PARTITION ({quoted(partition_by)} = {'NULL' if value == _NULL_PARTITION else _sql_string_literal(value)})"
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_spec} LOCATION {location}"
            )
        self.spark.sql(
            f"ALTER TABLE {self.name} {partition_spec} SET LOCATION {location}"
        )

    def _drop(self, properties: Mapping[str, str] | None) -> None:
        if properties is not None:
            if _ROOT not in properties:
                raise ValueError(
                    f"Table {self.name} exists, and was not registered by tablecheck"
                )
            self.spark.sql(f"DROP TABLE {self.name}")

    def _properties(self) -> dict[str, str] | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def _location(self, path: str) -> str:
        return _sql_string_literal(SharedPath(self.spark, path).absolute())


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create the database ``name`` if it does not exist, located in a hidden subdirectory of ``folder``."""
    location = _sql_string_literal(SharedPath(spark, f"{folder}/_database").absolute())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {location}")


def _digest(text: str) -> str:
    """Hash a table property value, because Spark redacts values containing words like "token" or "url"."""
    return hashlib.sha256(text.encode()).hexdigest()


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
