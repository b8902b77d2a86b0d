"""Monitor row arrivals for hourly volume and source inactivity."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.streaming.monitor import ChangeLog, Monitor


def hourly_count_monitor(
    stream_df: DataFrame, group_columns: Sequence[str], arrival_column: str, folder: str
) -> Monitor:
    """Maintain a ``row_count`` per group and ``hour_start``, including out-of-order rows."""
    counts_df = (
        stream_df.groupBy(*group_columns, F.window(arrival_column, "1 hour"))
        .count()
        .select(
            *group_columns,
            F.col("window.start").alias("hour_start"),
            F.col("count").alias("row_count"),
        )
    )
    counts_log = ChangeLog(
        stream_df.sparkSession,
        f"{folder}/hourly_counts",
        counts_df.schema,
        [*group_columns, "hour_start"],
    )
    return Monitor(counts_df, folder, counts_log.upsert, counts_log.read)


def inactivity_monitor(
    stream_df: DataFrame,
    source_column: str,
    arrival_column: str,
    max_gap: timedelta,
    folder: str,
) -> Monitor:
    """Report each period in which a source sent no rows for longer than ``max_gap``.

    The result has ``source_column``, ``last_seen_at`` and ``resumed_at``. ``resumed_at`` is null for a source
    that is still inactive, measured against the latest arrival across all sources rather than wall-clock time.

    Such a gap cannot fit inside a tumbling window of length ``max_gap``, so the state holds only the first
    and last arrival per source and window. A late row updates its window, which corrects the reported periods.
    """
    windowed_df = (
        stream_df.filter(F.col(source_column).isNotNull())
        .groupBy(
            source_column,
            F.window(
                arrival_column, f"{max_gap // timedelta(microseconds=1)} microseconds"
            ),
        )
        .agg(
            F.min(arrival_column).alias("first_seen_at"),
            F.max(arrival_column).alias("last_seen_at"),
        )
    )
    activity_log = ChangeLog(
        stream_df.sparkSession,
        f"{folder}/activity",
        windowed_df.schema,
        [source_column, "window"],
    )

    def find_inactive_periods() -> DataFrame:
        activity_df = activity_log.read()
        next_arrival = F.lead("first_seen_at").over(
            Window.partitionBy(source_column).orderBy("first_seen_at")
        )
        gap_end = F.coalesce(
            "resumed_at", activity_df.agg(F.max("last_seen_at")).scalar()
        )
        gaps_df = activity_df.select(
            source_column, "last_seen_at", next_arrival.alias("resumed_at")
        )
        return gaps_df.filter(gap_end - F.col("last_seen_at") > F.lit(max_gap))

    return Monitor(windowed_df, folder, activity_log.upsert, find_inactive_periods)
