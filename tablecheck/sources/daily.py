"""An append-only Parquet table partitioned by date."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tablecheck.sources.files import SharedPath
from tablecheck.sources.frames import (
    Schema,
    conform_to_schema,
    create_local_df,
    to_struct_type,
)


class DatePartitionedTable:
    """A table partitioned by a non-null ``date_column``. Reads list files only in the selected partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, date_column: str
    ):
        self._spark = spark
        self._path = path
        self._schema = to_struct_type(schema)
        self._day = date_column

    def append(self, df: DataFrame, *subpartition_columns: str) -> None:
        """Append ``df``, partitioned by date and then by ``subpartition_columns``."""
        conform_to_schema(df, self._schema).write.parquet(
            self._path, mode="append", partitionBy=[self._day, *subpartition_columns]
        )

    def read(self, date_filter: Callable[[date], bool]) -> DataFrame:
        """Read the partitions whose date satisfies ``date_filter``."""
        partitions = [
            name
            for name in SharedPath(self._spark, self._path).children()
            if name.startswith(f"{self._day}=")
        ]
        paths = [
            f"{self._path}/{name}"
            for name in partitions
            if date_filter(date.fromisoformat(name.partition("=")[2]))
        ]
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        df = (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*paths)
        )
        return conform_to_schema(df, self._schema)
