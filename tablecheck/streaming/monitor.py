"""Streaming query execution and incremental maintenance of keyed tables."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablecheck.operators.ordered import get_latest_per_key
from tablecheck.sources.frames import Schema, to_struct_type
from tablecheck.sources.versioned import VersionedTable

# Store state in RocksDB on executor disks instead of on the heap, with changelog checkpointing enabled.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class ParquetSink:
    """An append-only, exactly-once Parquet sink. Spark tracks committed files in its metadata log."""

    path: str
    partition_by: str


@dataclass(frozen=True)
class Monitor:
    """A streaming DataFrame, its micro-batch handler, and a reader for the stored ``result``.

    Progress and state are checkpointed under ``folder``. Restarting with the same folder resumes the
    query and replays the in-flight batch, so ``on_batch`` must be idempotent. Alternatively,
    ``on_batch`` can be a ``ParquetSink``, in which case Spark's built-in sink handles replays.
    """

    stream: DataFrame
    folder: str
    on_batch: Callable[[DataFrame, int], None] | ParquetSink
    result: Callable[[], DataFrame]
    has_large_state: bool = False

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or with ``availableNow`` if omitted."""
        writer = self.stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        writer = writer.trigger(
            **({"processingTime": every} if every else {"availableNow": True})
        )
        if isinstance(self.on_batch, ParquetSink):
            writer = (
                writer.format("parquet")
                .partitionBy(self.on_batch.partition_by)
                .option("path", self.on_batch.path)
            )
        else:
            writer = writer.outputMode("update").foreachBatch(self.on_batch)
        # The query copies the session config on start, so the settings are only needed temporarily.
        with _temporary_conf_defaults(
            self.stream.sparkSession,
            ROCKSDB_STATE_SETTINGS if self.has_large_state else {},
        ):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()


class ChangeLog:
    """A keyed table backed by an append-only log of each micro-batch's changes.

    The latest entry for a key determines its current row. Replaying a batch appends identical entries
    without affecting the result, so appends need not be atomic. The log is compacted to its current
    rows every ``COMPACT_EVERY`` batches, which keeps reads cheap for long-running streams.
    """

    COMPACT_EVERY = 200

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, keys: Sequence[str]
    ):
        self._keys = keys
        self._names = to_struct_type(schema).names
        entry_schema = StructType(
            [
                *to_struct_type(schema),
                *to_struct_type("batch_id BIGINT, is_present BOOLEAN"),
            ]
        )
        self._entries = VersionedTable(spark, path, entry_schema)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows of one micro-batch by key."""
        self._append(batch_df.withColumn("is_present", F.lit(True)), batch_id)

    def replace(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, logging only the difference."""
        signed_df = old_df.withColumn("sign", F.lit(-1)).unionByName(
            new_df.withColumn("sign", F.lit(1))
        )
        changes_df = (
            signed_df.groupBy(self._names)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )
        self._append(changes_df.withColumn("is_present", F.col("sign") > 0), batch_id)

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Return the current rows, or the snapshot preceding ``before_batch``, ignoring its earlier attempts."""
        return self._current_entries(before_batch).select(self._names)

    def _current_entries(self, before_batch: int | None) -> DataFrame:
        entries_df = self._entries.read()
        if before_batch is not None:
            entries_df = entries_df.filter(F.col("batch_id") < before_batch)
        return get_latest_per_key(
            entries_df, self._keys, ["batch_id", "is_present"]
        ).filter("is_present")

    def _append(self, entries_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.COMPACT_EVERY == 0:
            self._entries.replace(self._current_entries(batch_id))
        self._entries.append(entries_df.withColumn("batch_id", F.lit(batch_id)))


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    with ExitStack() as stack:
        for key, value in settings.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield
