"""Track row counts per load date and detect volume drops, spikes and gaps.

A volume history has the columns ``table_name``, ``load_date`` and ``record_count``. Windows run only
after it is aggregated to one row per table and date, so their size is bounded by the number of days.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck import schemas
from tablecheck.functions.columns import all_not_null, to_load_date
from tablecheck.functions.ratios import array_median, drop_fraction
from tablecheck.model import LOAD_DATE
from tablecheck.operators.ordered import get_first_n_per_key
from tablecheck.sources.frames import union_all
from tablecheck.sources.scratch import checkpoint
from tablecheck.sources.versioned import VersionedTable

TABLE_DAY_KEY = ["table_name", "load_date"]
BASELINE_LOADS = 7


def volume_history(
    tables: Mapping[str, DataFrame], date_column: str = LOAD_DATE
) -> DataFrame:
    """Count rows per table and load date. Dates without rows are omitted."""
    load_dates_df = union_all(
        df.select(
            F.lit(table_name).alias("table_name"),
            to_load_date(date_column).alias("load_date"),
        )
        for table_name, df in tables.items()
    )
    return (
        load_dates_df.filter("load_date IS NOT NULL")
        .groupBy(TABLE_DAY_KEY)
        .agg(F.count("*").alias("record_count"))
    )


def volume_day_drop(
    df: DataFrame, run_date: date, date_column: str = LOAD_DATE
) -> DataFrame:
    """Return one row with ``yesterday_count``, ``today_count`` and ``drop_fraction``, reading only those two days."""
    load_date = to_load_date(date_column)
    yesterday = run_date - timedelta(days=1)
    return (
        df.filter(load_date.between(yesterday, run_date))
        .agg(
            F.count_if(load_date == yesterday).alias("yesterday_count"),
            F.count_if(load_date == run_date).alias("today_count"),
        )
        .withColumn(
            "drop_fraction",
            drop_fraction(F.col("yesterday_count"), F.col("today_count")),
        )
    )


def compare_day_over_day(
    counts_df: DataFrame, group_by: Sequence[str], period_col: str, count_col: str
) -> DataFrame:
    """Compare the sum of ``count_col`` for each group and period with the same period a day earlier.

    Columns: ``group_by``, ``period_col``, ``yesterday_count``, ``today_count`` and ``drop_fraction``. An
    empty period is included if it had rows the previous day, up to the latest period across all groups.
    """
    totals_df = checkpoint(
        counts_df.groupBy(*group_by, period_col).agg(F.sum(count_col).alias("rows"))
    )
    next_day = (F.col(period_col) + F.expr("INTERVAL 1 DAY")).alias(period_col)
    current_and_next_day = F.array(
        F.struct(
            period_col,
            F.lit(0).alias("yesterday_count"),
            F.col("rows").alias("today_count"),
        ),
        F.struct(
            next_day,
            F.col("rows").alias("yesterday_count"),
            F.lit(0).alias("today_count"),
        ),
    )
    return (
        totals_df.select(*group_by, F.inline(current_and_next_day))
        .filter(F.col(period_col) <= totals_df.agg(F.max(period_col)).scalar())
        .groupBy(*group_by, period_col)
        .agg(
            F.sum("yesterday_count").alias("yesterday_count"),
            F.sum("today_count").alias("today_count"),
        )
        .withColumn(
            "drop_fraction",
            drop_fraction(F.col("yesterday_count"), F.col("today_count")),
        )
    )


def daily_counts(history_df: DataFrame) -> DataFrame:
    """Return the maximum count per table and date, since smaller counts were recorded mid-load."""
    non_null_df = history_df.filter(all_not_null([*TABLE_DAY_KEY, "record_count"]))
    return non_null_df.groupBy(TABLE_DAY_KEY).agg(
        F.max("record_count").alias("record_count")
    )


def latest_volumes(history_df: DataFrame, num_loads: int = BASELINE_LOADS) -> DataFrame:
    """Return each table's latest ``num_loads`` history rows (not calendar days), with their rank in ``place``."""
    latest_first = [F.desc_nulls_last("load_date"), F.desc_nulls_last("record_count")]
    return get_first_n_per_key(
        history_df.filter("table_name IS NOT NULL"),
        ["table_name"],
        latest_first,
        num_loads,
    )


def volume_recent_average(
    history_df: DataFrame, num_loads: int = BASELINE_LOADS
) -> DataFrame:
    """Return each table's average count over its latest history rows, with the number of rows and their date range."""
    return (
        latest_volumes(history_df, num_loads)
        .groupBy("table_name")
        .agg(
            F.count("*").alias("rows_used"),
            F.min("load_date").alias("oldest_date"),
            F.max("load_date").alias("newest_date"),
            F.avg("record_count").alias("average_count"),
        )
    )


def volume_anomaly(
    history_df: DataFrame, threshold: float, num_loads: int = BASELINE_LOADS
) -> DataFrame:
    """Compare each daily count with the average of the preceding loads and flag drops above ``threshold``."""
    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("load_date")
        .rowsBetween(-num_loads, -1)
    )
    return (
        daily_counts(history_df)
        .withColumn("baseline", F.avg("record_count").over(baseline_window))
        .withColumn(
            "drop_fraction", drop_fraction(F.col("baseline"), F.col("record_count"))
        )
        .withColumn("is_anomaly", F.col("drop_fraction") > threshold)
    )


def detect_volume_drops(
    history_df: DataFrame, run_dates_df: DataFrame, num_loads: int = BASELINE_LOADS
) -> DataFrame:
    """Compare the count for each requested ``table_name`` and ``run_date`` with the prior day and the preceding loads.

    ``history_df`` contains only dates with rows. Columns added: ``today_count``, ``yesterday_count``,
    ``baseline``, ``day_drop`` and ``baseline_drop``. Dates without a load have a count of 0.
    """
    today_count = F.col("today_count")
    date_window = Window.partitionBy("table_name").orderBy(F.unix_date("run_date"))
    baseline_window = (
        Window.partitionBy("table_name", today_count > 0)
        .orderBy("run_date")
        .rowsBetween(1 - num_loads, 0)
    )
    counts_df = history_df.withColumnsRenamed(
        {"load_date": "run_date", "record_count": "today_count"}
    )
    return (
        counts_df.join(
            run_dates_df.withColumn("is_asked", F.lit(True)),
            ["table_name", "run_date"],
            "full",
        )
        .fillna(0, "today_count")
        .withColumn(
            "mean", F.when(today_count > 0, F.avg(today_count).over(baseline_window))
        )
        .withColumn(
            "yesterday_count",
            F.coalesce(
                F.sum(today_count).over(date_window.rangeBetween(-1, -1)), F.lit(0)
            ),
        )
        .withColumn("baseline", F.lag("mean").over(date_window))
        .withColumn("baseline", F.last("baseline", ignorenulls=True).over(date_window))
        .withColumn("day_drop", drop_fraction(F.col("yesterday_count"), today_count))
        .withColumn("baseline_drop", drop_fraction(F.col("baseline"), today_count))
        .filter("is_asked")
        .drop("is_asked", "mean")
    )


def same_weekday_counts(num_weeks: int) -> Column:
    """Collect a table's available daily counts for the same weekday over the previous ``num_weeks`` weeks."""
    weekday_window = (
        Window.partitionBy("table_name", F.weekday("load_date"))
        .orderBy(F.unix_date("load_date"))
        .rangeBetween(-7 * num_weeks, -7)
    )
    return F.collect_list("record_count").over(weekday_window)


def find_weekday_anomalies(
    history_df: DataFrame, low: float, high: float, num_weeks: int = 4
) -> DataFrame:
    """Return daily counts below ``low`` or above ``high`` times the median for the same weekday in prior weeks.

    ``baseline`` is that median, which requires at least two counts and must be positive. ``direction`` is
    ``DROP`` or ``SPIKE``.
    """
    count = F.col("record_count")
    baseline = F.col("baseline")
    direction = F.when(count < baseline * low, "DROP").when(
        count > baseline * high, "SPIKE"
    )
    return (
        daily_counts(history_df)
        .withColumn("earlier", same_weekday_counts(num_weeks))
        .withColumn("baseline", array_median(F.col("earlier")))
        .withColumn("direction", direction)
        .filter(
            (F.size("earlier") >= 2) & (baseline > 0) & F.col("direction").isNotNull()
        )
        .drop("earlier")
    )


def missing_load_days(history_df: DataFrame, run_date: date) -> DataFrame:
    """Return one row per gap of consecutive missing dates between a table's first load and ``run_date``.

    Columns: ``table_name``, ``first_missing``, ``last_missing``, ``missing_days`` and
    ``is_open`` (true if the gap extends to the run date).
    """
    next_load = F.lead("load_date").over(
        Window.partitionBy("table_name").orderBy("load_date")
    )
    last_missing = F.coalesce(F.date_sub("next_load", 1), F.lit(run_date))
    return (
        history_df.filter(
            F.col("table_name").isNotNull() & (F.col("load_date") <= run_date)
        )
        .select(TABLE_DAY_KEY)
        .distinct()
        .withColumn("next_load", next_load)
        .select(
            "table_name",
            F.date_add("load_date", 1).alias("first_missing"),
            last_missing.alias("last_missing"),
            F.datediff(last_missing, "load_date").alias("missing_days"),
            F.col("next_load").isNull().alias("is_open"),
        )
        .filter("missing_days > 0")
    )


class VolumeHistoryTable:
    """Volume history with one row per table and date, partitioned by month to limit the data a merge rewrites."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, f"{schemas.VOLUME_HISTORY}, load_month DATE", "load_month"
        )

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return self._table.read().drop("load_month")

    def merge(self, counts_df: DataFrame) -> DataFrame:
        """Upsert ``counts_df`` and return the full history with ``previous_count`` and ``change_type``."""
        previous_df = self.read().withColumnRenamed("record_count", "previous_count")
        self._table.upsert(
            checkpoint(
                counts_df.withColumn("load_month", F.trunc("load_date", "month"))
            ),
            lambda existing, updates: existing.join(
                updates, TABLE_DAY_KEY, "left_anti"
            ).unionByName(updates),
        )
        change_type = (
            F.when(F.col("previous_count").isNull(), "INSERTED")
            .when(F.col("previous_count") != F.col("record_count"), "UPDATED")
            .otherwise("KEPT")
        )
        return (
            self.read()
            .join(previous_df, TABLE_DAY_KEY, "left")
            .withColumn("change_type", change_type)
        )
