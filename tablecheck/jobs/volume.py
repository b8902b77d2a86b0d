"""Jobs that monitor load volumes and arrival latency."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck import schemas
from tablecheck.jobs.warehouse import (
    LOAD_DATE_RANGE,
    RUN_DATE,
    Warehouse,
    resolve_output_dir,
)
from tablecheck.operators import breakdown, volume
from tablecheck.plans import volumes
from tablecheck.sources.frames import union_all
from tablecheck.sources.versioned import VersionedTable


def volume_day_drop(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each target's row count on the run date with the previous day, to detect partial or missing loads."""
    return union_all(
        volume.volume_day_drop(df, run_date).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name, df in Warehouse(spark, data_dir).targets().items()
    )


def volume_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each target table's row count per load date to ``target_volumes`` in ``out_dir``."""
    history_table = VersionedTable(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/target_volumes",
        schemas.VOLUME_HISTORY,
    )
    history_table.replace(volume.volume_history(Warehouse(spark, data_dir).targets()))
    return history_table.read()


def run_volume_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    first_date: date = LOAD_DATE_RANGE[0],
    last_date: date = LOAD_DATE_RANGE[1],
    max_drop: float = volumes.MAX_DROP,
    out_dir: str | None = None,
) -> DataFrame:
    """Check each configured table's row count against the previous day and its moving average.

    Covers ``run_date`` if given, otherwise the date range. Results are written to ``volume_verdicts`` in ``out_dir``,
    and rerunning a date overwrites only that date. Dates on which any table did not pass are logged as failed.
    """
    warehouse = Warehouse(spark, data_dir)
    results_path = f"{resolve_output_dir(spark, out_dir)}/volume_verdicts"
    date_range = (run_date, run_date) if run_date else (first_date, last_date)
    return volumes.monitor_volumes(
        warehouse, warehouse.active_checks(), *date_range, max_drop, results_path
    ).verdicts


def merge_volume_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the target tables' current daily counts into the volume history and report which counts changed.

    The history is stored as ``volume_history`` in ``out_dir`` and is seeded from ``volume_log``.
    """
    warehouse = Warehouse(spark, data_dir)
    history_table = volume.VolumeHistoryTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/volume_history"
    )
    if not history_table.exists():
        history_table.merge(volume.daily_counts(warehouse.read("volume_log")))
    return history_table.merge(volume.volume_history(warehouse.targets()))


def latest_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitored table's seven latest logged counts, from which its baseline is computed."""
    return volume.latest_volumes(Warehouse(spark, data_dir).read("volume_log"))


def volume_recent_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitored table's baseline as the mean of its seven latest logged counts."""
    return volume.volume_recent_average(Warehouse(spark, data_dir).read("volume_log"))


def volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily counts that are more than 50% below the table's moving average."""
    return volume.volume_anomaly(
        Warehouse(spark, data_dir).read("volume_log"), threshold=0.5
    )


def volume_weekday_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect partial and duplicated loads against a same-weekday baseline, avoiding false alerts on weekends."""
    return volume.find_weekday_anomalies(
        Warehouse(spark, data_dir).read("volume_log"), low=0.5, high=1.5
    )


def missing_load_days(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Find date ranges in which a monitored table logged no loads, including ongoing gaps."""
    return volume.missing_load_days(
        Warehouse(spark, data_dir).read("volume_log"), run_date
    )


def site_volume_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the day-over-day drop in moves per site, since the total can mask a single-site outage."""
    warehouse = Warehouse(spark, data_dir)
    counts_df = (
        warehouse.read("stock_moves")
        .filter("load_date IS NOT NULL")
        .groupBy("storeroom_id", "load_date")
        .count()
    )
    return volume.compare_day_over_day(
        warehouse.with_site(counts_df), ["site"], "load_date", "count"
    )


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival latency per load date and count the moves that arrived too late for that date's validation."""
    return breakdown.load_lateness(
        Warehouse(spark, data_dir).read("stock_moves"), "moved_at", "loaded_at"
    )
