"""Volume monitoring for a validation run: a low-volume or missing load fails even if it violates no check."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck import schemas
from tablecheck.errors import SPARK_ERRORS, summarize_error, is_transient_error
from tablecheck.model import ERROR, FAIL, LOAD_DATE, PASS, Check
from tablecheck.operators.volume import (
    BASELINE_LOADS,
    detect_volume_drops,
    volume_history,
)
from tablecheck.plans.targets import group_checks_by_table
from tablecheck.sources.frames import (
    conform_to_schema,
    collect_control_rows,
    create_local_df,
)
from tablecheck.sources.scratch import checkpoint
from tablecheck.sources.tables import TableSource
from tablecheck.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

NO_LOAD = "NO_LOAD"
MAX_DROP = 0.5

# Lookback window that covers all baseline loads for most tables.
RECENT_DAYS = 14


@dataclass(frozen=True)
class VolumeRun:
    """The ``verdicts`` per table and run date, and the dates on which at least one table did not pass."""

    verdicts: DataFrame
    failed_dates: list[date]


def monitor_volumes(
    source: TableSource,
    checks: Iterable[Check],
    start_date: date,
    end_date: date | None = None,
    max_drop: float = MAX_DROP,
    path: str | None = None,
) -> VolumeRun:
    """Check the load volume of every table referenced by ``checks``, for one run date or an inclusive range.

    A table is ``ERROR`` if it is missing or has no load date column, ``NO_LOAD`` if it has no rows that day,
    and ``FAIL`` if its row count is more than ``max_drop`` below the previous day's or its moving average.
    If ``path`` is given, the verdicts are written there, overwriting only these run date partitions.
    """
    run_dates = [
        start_date + timedelta(offset)
        for offset in range(((end_date or start_date) - start_date).days + 1)
    ]
    if not run_dates:
        raise ValueError("The last run date lies before the first")
    verdicts_df = _compute_volume_verdicts(
        source, _load_configured_tables(source, checks), run_dates, max_drop
    )
    if path is None:
        verdicts_df = checkpoint(verdicts_df)
    else:
        verdict_table = VersionedTable(
            source.spark, path, schemas.VOLUME_VERDICT, "run_date"
        )
        verdict_table.replace(verdicts_df.repartition("run_date"), run_dates)
        verdicts_df = verdict_table.read().filter(
            F.col("run_date").between(run_dates[0], run_dates[-1])
        )
    failures_df = (
        verdicts_df.filter(F.col("status") != PASS)
        .groupBy("run_date")
        .agg(F.collect_set("table_name"))
    )
    failures_by_date = dict(sorted(collect_control_rows(failures_df)))
    for run_date, table_names in failures_by_date.items():
        log.warning(
            "The load of %s has failed for %s", run_date, ", ".join(sorted(table_names))
        )
    return VolumeRun(verdicts_df, list(failures_by_date))


def _load_configured_tables(
    source: TableSource, checks: Iterable[Check]
) -> dict[str, DataFrame | None]:
    """Map each table name to a DataFrame of its load date column, or to ``None`` if it cannot be read."""
    checks_by_table = group_checks_by_table(source, checks)
    tables = dict.fromkeys(
        check.table_name.lower()
        for check in checks_by_table.pop(None, [])
        if check.table_name is not None
    )
    for name in checks_by_table:
        display_name = name.replace("`", "")
        try:
            tables[display_name] = source.read(name).select(LOAD_DATE)
        except SPARK_ERRORS as error:
            if is_transient_error(error):
                raise
            log.warning(
                "Cannot count the loads of %s: %s", display_name, summarize_error(error)
            )
            tables[display_name] = None
    return tables


def _load_volume_history(
    tables: dict[str, DataFrame], run_dates: list[date]
) -> DataFrame:
    """Return the daily row counts needed for ``run_dates``, scanning old partitions only for rarely loaded tables."""
    load_date = F.col("load_date")
    lookback_start = run_dates[0] - timedelta(RECENT_DAYS)
    recent_df = checkpoint(
        volume_history(tables).filter(load_date.between(lookback_start, run_dates[-1]))
    )
    load_counts = dict(
        collect_control_rows(
            recent_df.filter(load_date < run_dates[0]).groupBy("table_name").count()
        )
    )
    sparse_tables = {
        name: df
        for name, df in tables.items()
        if load_counts.get(name, 0) < BASELINE_LOADS
    }
    return (
        recent_df.union(
            volume_history(sparse_tables).filter(load_date < lookback_start)
        )
        if sparse_tables
        else recent_df
    )


def _compute_volume_verdicts(
    source: TableSource,
    tables: dict[str, DataFrame | None],
    run_dates: list[date],
    max_drop: float,
) -> DataFrame:
    readable_tables = {name: df for name, df in tables.items() if df is not None}
    history_df = (
        _load_volume_history(readable_tables, run_dates)
        if readable_tables
        else create_local_df(source.spark, [], schemas.VOLUME_HISTORY)
    )
    table_names_df = create_local_df(
        source.spark, ({"table_name": name} for name in tables), "table_name STRING"
    )
    table_dates_df = table_names_df.withColumn(
        "run_date", F.explode(F.sequence(F.lit(run_dates[0]), F.lit(run_dates[-1])))
    )
    is_readable = F.col("table_name").isin(list(readable_tables))
    exceeds_max_drop = F.greatest("day_drop", "baseline_drop") > max_drop
    status = (
        F.when(F.col("today_count") == 0, NO_LOAD)
        .when(exceeds_max_drop, FAIL)
        .otherwise(PASS)
    )
    drops_df = detect_volume_drops(history_df, table_dates_df.filter(is_readable))
    unreadable_df = table_dates_df.filter(~is_readable).withColumn(
        "status", F.lit(ERROR)
    )
    verdicts_df = drops_df.withColumn("status", status).unionByName(
        unreadable_df, allowMissingColumns=True
    )
    return conform_to_schema(verdicts_df, schemas.VOLUME_VERDICT)
