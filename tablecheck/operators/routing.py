"""Route rows based on check results: gate publishing by load date and upsert only valid rows."""

from collections.abc import Collection, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecheck.functions.columns import column, quoted
from tablecheck.functions.json_text import row_json
from tablecheck.functions.ratios import verdict
from tablecheck.model import FAIL, LOAD_DATE
from tablecheck.operators.ordered import get_latest_per_key
from tablecheck.operators.row_checks import RowChecks
from tablecheck.operators.skew import build_hot_key_condition, get_shuffle_partitions
from tablecheck.sources.frames import (
    collect_control_rows,
    create_local_df,
    to_struct_type,
)
from tablecheck.sources.scratch import checkpoint, stage
from tablecheck.sources.versioned import VersionedTable

PUBLISHED = "PUBLISHED"
HELD = "HELD"


class PublishGate:
    """Quality gate that publishes a whole load date partition only if it passes every gating check.

    ``published`` stores the rows, partitioned by load date. ``decisions`` stores each date's
    ``row_count``, ``decision`` and the IDs of the checks that blocked it (``held_by``).
    """

    DECISION = (
        "load_date DATE, row_count BIGINT, held_by ARRAY<BIGINT>, decision STRING"
    )

    def __init__(self, spark: SparkSession, base_path: str, schema: StructType):
        self.published = VersionedTable(
            spark, f"{base_path}/published", schema, LOAD_DATE
        )
        self.decisions = VersionedTable(
            spark, f"{base_path}/gate_decisions", self.DECISION
        )

    def run(self, df: DataFrame, checks: RowChecks) -> None:
        """Re-evaluate every load date in ``df``, publishing those that pass and removing those that now fail.

        Partitions that are already published with identical rows are not rewritten.
        """
        decisions_df = checkpoint(self._decide(df, checks))
        decision_by_date = dict(
            collect_control_rows(decisions_df.select(LOAD_DATE, "decision"))
        )
        passing_dates = {
            day for day, decision in decision_by_date.items() if decision == PUBLISHED
        }
        stored_checksums = _compute_daily_checksums(
            self.published.read(), decision_by_date
        )
        unchanged_dates = {
            day
            for day, _ in _compute_daily_checksums(
                df, passing_dates & stored_checksums.keys()
            ).items()
            & stored_checksums.items()
        }
        changed_dates = (passing_dates | stored_checksums.keys()) - unchanged_dates
        if changed_dates or not self.published.exists():
            # Rebalance so that each partition's file count depends on its size, not on the number of input tasks.
            updates_df = df.filter(
                F.col(LOAD_DATE).isin(passing_dates - unchanged_dates)
            ).hint("rebalance", LOAD_DATE)
            self.published.replace(updates_df, changed_dates)
        self.decisions.upsert(
            decisions_df,
            lambda existing, updates: existing.join(
                updates, LOAD_DATE, "left_anti"
            ).unionByName(updates),
        )

    @staticmethod
    def _decide(df: DataFrame, checks: RowChecks) -> DataFrame:
        failed_checks = F.filter(
            "counts",
            lambda check: verdict(
                check["failed_record_count"], F.col("row_count"), check["threshold"]
            )
            == FAIL,
        )
        return (
            df.filter(F.col(LOAD_DATE).isNotNull())
            .groupBy(LOAD_DATE)
            .agg(
                F.count("*").alias("row_count"), checks.failed_counts().alias("counts")
            )
            .select(LOAD_DATE, "row_count", failed_checks["check_id"].alias("held_by"))
            .withColumn(
                "decision", F.when(F.size("held_by") > 0, HELD).otherwise(PUBLISHED)
            )
        )


def _compute_daily_checksums(
    df: DataFrame, load_dates: Collection[date]
) -> dict[date, Decimal]:
    """Return an order-independent checksum of the rows for each non-empty date in ``load_dates``."""
    if not load_dates:
        return {}
    checksum = F.sum(F.xxhash64(row_json(df.columns)).cast("decimal(38,0)"))
    return dict(
        collect_control_rows(
            df.filter(F.col(LOAD_DATE).isin(list(load_dates)))
            .groupBy(LOAD_DATE)
            .agg(checksum)
        )
    )


class LatestRecordTable:
    """Table of the latest valid row per business key, with rejected rows stored separately by batch.

    The key must be an integer. Rows are partitioned into ranges of ``keys_per_range`` keys, and a batch
    rewrites only the ranges in which it inserts or updates a key. Range IDs wrap modulo ``RANGES``,
    which bounds the number of partition directories for sparse keys.
    """

    RANGES = 4096
    FILES_PER_RANGE = 64

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        schema: StructType,
        key: str,
        order_by: Sequence[str],
        keys_per_range: int = 2**22,
    ):
        self._key, self._order = key, order_by
        self._key_range = F.pmod(
            F.expr(f"{quoted(key)} div {keys_per_range}"), F.lit(self.RANGES)
        )
        self._slice = F.pmod(F.xxhash64(column(key)), F.lit(self.FILES_PER_RANGE))
        self._current = _open_partitioned_table(
            spark, f"{base_path}/current", schema, "key_range BIGINT"
        )
        self.rejects = _open_partitioned_table(
            spark, f"{base_path}/rejects", schema, "batch STRING"
        )

    def read(self) -> DataFrame:
        return self._current.read().drop("key_range")

    def merge(self, batch_id: str, df: DataFrame, checks: RowChecks) -> None:
        """Upsert a batch's valid rows and store its rejects. Replays with the same ``batch_id`` are idempotent."""
        is_valid = column(self._key).isNotNull() & ~checks.any_violated()
        # Stage the batch so that it is read and validated only once. Invalid rows get a null key range.
        staged_df = stage(df.withColumn("key_range", F.when(is_valid, self._key_range)))
        self.rejects.replace(
            staged_df.filter("key_range IS NULL").withColumn("batch", F.lit(batch_id)),
            [batch_id],
        )
        updates_df = staged_df.filter("key_range IS NOT NULL")
        range_stats = self._summary(updates_df)
        if changed_ranges := self._changed_ranges(updates_df, range_stats):
            combined_df = self._current.read().unionByName(
                self._without_hot_keys(updates_df, range_stats)
            )
            self._current.replace(
                self._newest(
                    combined_df.filter(F.col("key_range").isin(changed_ranges))
                )
            )

    def _summary(self, updates_df: DataFrame) -> list[Row]:
        """Collect each key range's row count, largest hash bucket size and maximum key in one scan of the keys."""
        bucket_stats_df = updates_df.groupBy("key_range", self._slice).agg(
            F.count("*").alias("row_count"), F.max(column(self._key)).alias("top_key")
        )
        range_stats_df = bucket_stats_df.groupBy("key_range").agg(
            F.sum("row_count").alias("row_count"),
            F.max("row_count").alias("fullest_slice"),
            F.max("top_key").alias("top_key"),
        )
        return collect_control_rows(range_stats_df)

    def _changed_ranges(
        self, updates_df: DataFrame, range_stats: list[Row]
    ) -> set[int]:
        """Return the ranges where an incoming row is the latest for its key. Reads only key and ordering columns.

        A range always changes if its maximum incoming key is new. Only the other ranges are compared key by key.
        """
        batch_ranges = {row.key_range for row in range_stats}
        if not self._current.exists():
            return batch_ranges
        existing_df = self._current.touched_by(
            create_local_df(
                updates_df.sparkSession,
                map(Row.asDict, range_stats),
                "key_range BIGINT",
            )
        )
        matched_max_keys_df = existing_df.filter(
            column(self._key).isin([row.top_key for row in range_stats])
        )
        candidate_ranges = {
            key_range
            for (key_range,) in collect_control_rows(
                matched_max_keys_df.select("key_range")
            )
        }
        if not candidate_ranges:
            return batch_ranges

        combined_df = existing_df.withColumn("_is_stored", F.lit(True)).unionByName(
            updates_df.withColumn("_is_stored", F.lit(False))
        )
        candidates_df = combined_df.filter(F.col("key_range").isin(candidate_ranges))
        latest = F.max(F.struct(*map(column, self._order), "_is_stored")).alias(
            "newest"
        )
        changed_df = (
            candidates_df.groupBy("key_range", column(self._key))
            .agg(latest)
            .filter("NOT newest._is_stored")
        )
        return (batch_ranges - candidate_ranges) | {
            key_range
            for (key_range,) in collect_control_rows(
                changed_df.select("key_range").distinct()
            )
        }

    def _without_hot_keys(
        self, updates_df: DataFrame, range_stats: list[Row]
    ) -> DataFrame:
        """Deduplicate each hot key in ``updates_df`` to its latest row to avoid task skew.

        A hot key inflates its hash bucket, so ranges with evenly sized buckets are not sampled.
        """
        skew_threshold = sum(row.row_count for row in range_stats) / (
            2 * get_shuffle_partitions(updates_df)
        )
        skewed_ranges = [
            row.key_range
            for row in range_stats
            if row.fullest_slice - row.row_count / self.FILES_PER_RANGE
            >= skew_threshold
        ]
        is_hot = build_hot_key_condition(
            updates_df.filter(F.col("key_range").isin(skewed_ranges)),
            F.xxhash64(column(self._key)),
        )
        if is_hot is None:
            return updates_df
        return updates_df.filter(~is_hot).unionByName(
            get_latest_per_key(updates_df.filter(is_hot), [self._key], self._order)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key. One shuffle by range and bucket colocates keys and sets the file layout."""
        bucketed_df = df.withColumn("_slice", self._slice)
        partition_cols = ["key_range", "_slice"]
        return get_latest_per_key(
            bucketed_df.repartition(*partition_cols),
            [*partition_cols, self._key],
            self._order,
        )


def _open_partitioned_table(
    spark: SparkSession, path: str, schema: StructType, partition_ddl: str
) -> VersionedTable:
    (field,) = to_struct_type(partition_ddl)
    return VersionedTable(spark, path, StructType([*schema, field]), field.name)
