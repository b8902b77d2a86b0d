"""Streaming row validation and duplicate key detection."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecheck.functions.columns import all_not_null
from tablecheck.model import LOAD_DATE
from tablecheck.operators.quarantine import CLEAN, QUARANTINE, tag_violations
from tablecheck.operators.row_checks import (
    RowChecks,
    check_metrics,
    add_threshold_verdict,
)
from tablecheck.schemas import DAILY_VERDICT
from tablecheck.sources.files import SharedPath
from tablecheck.sources.frames import create_local_df, to_struct_type
from tablecheck.streaming.monitor import ChangeLog, Monitor, ParquetSink


def verdict_monitor(stream_df: DataFrame, checks: RowChecks, folder: str) -> Monitor:
    """Build a monitor that maintains a verdict per check and load date, including arbitrarily late data.

    The state holds one row of counters per load date. Counters are only valid for the checks that produced
    them, so each set of checks uses its own subfolder, and changing the checks starts from empty state.
    """
    folder = f"{folder}/checks-{hashlib.sha256(repr(checks.checks).encode()).hexdigest()[:16]}"
    change_log = ChangeLog(
        stream_df.sparkSession,
        f"{folder}/verdicts",
        DAILY_VERDICT,
        ["check_id", LOAD_DATE],
    )
    verdicts_df = add_threshold_verdict(
        check_metrics(
            stream_df.filter(F.col(LOAD_DATE).isNotNull()), checks, [LOAD_DATE]
        )
    )
    return Monitor(verdicts_df, folder, change_log.upsert, change_log.read)


def read_routed_tables(
    spark: SparkSession, folder: str, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Read a quarantine monitor's clean rows (in ``schema``) and quarantined rows (plus ``failed_check_ids``)."""
    path = f"{folder}/rows"
    tagged_schema = StructType(
        [*schema, *to_struct_type("failed_check_ids ARRAY<BIGINT>, route STRING")]
    )
    sink_exists = SharedPath(spark, path).exists()
    routed_df = (
        spark.read.schema(tagged_schema).parquet(path)
        if sink_exists
        else create_local_df(spark, [], tagged_schema)
    )
    clean_df, quarantined_df = (
        routed_df.filter(F.col("route") == route).drop("route")
        for route in (CLEAN, QUARANTINE)
    )
    return clean_df.drop("failed_check_ids"), quarantined_df


def quarantine_monitor(stream_df: DataFrame, checks: RowChecks, folder: str) -> Monitor:
    """Build a monitor that routes each row to a clean or quarantine table exactly once.

    The tables are partitions of the same sink, so each batch is validated once and committed to both
    atomically. The monitor's result is the quarantine table.
    """
    sink = ParquetSink(f"{folder}/rows", "route")
    return Monitor(
        tag_violations(stream_df, checks),
        folder,
        sink,
        lambda: read_routed_tables(stream_df.sparkSession, folder, stream_df.schema)[1],
    )


def duplicate_key_monitor(
    stream_df: DataFrame, key_cols: Sequence[str], arrival_col: str, folder: str
) -> Monitor:
    """Build a monitor that reports each duplicate key with its ``row_count`` and first and last arrival.

    Duplicates can arrive arbitrarily far apart, so state is never evicted. Each key takes one small entry on disk.
    """
    duplicates_df = (
        stream_df.filter(all_not_null(key_cols))
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.min(arrival_col).alias(f"first_{arrival_col}"),
            F.max(arrival_col).alias(f"last_{arrival_col}"),
        )
        .filter("row_count > 1")
    )
    change_log = ChangeLog(
        stream_df.sparkSession,
        f"{folder}/duplicate_keys",
        duplicates_df.schema,
        key_cols,
    )
    return Monitor(
        duplicates_df, folder, change_log.upsert, change_log.read, has_large_state=True
    )
