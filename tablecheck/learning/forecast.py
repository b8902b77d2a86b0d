"""Daily row count forecasts based on each table's level and weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.functions.ratios import array_median
from tablecheck.operators.volume import daily_counts

LEVEL_WINDOW_LOADS = 9


def fit_volume_model(counts_df: DataFrame) -> DataFrame:
    """Fit a model to daily counts, returning one row per table: ``loads``, ``level`` and seven ``weekday_factors``.

    A weekday's factor is the median ratio of its counts to the centered seven-day rolling median, so
    trends and level shifts cancel out. The level is the median of the latest deseasonalized counts.
    Medians make both robust to empty and duplicated loads. All steps are partitioned by
    table and share one shuffle.
    """
    table_window = Window.partitionBy("table_name")
    centered_week_window = table_window.orderBy(F.unix_date("load_date")).rangeBetween(
        -3, 3
    )
    seasonal_ratio = F.try_divide("record_count", "week_level")
    factors_df = (
        counts_df.withColumns(
            {
                "loads": F.count("*").over(table_window),
                "age": F.row_number().over(table_window.orderBy(F.desc("load_date"))),
                "weekday": F.weekday("load_date"),
            }
        )
        # Exclude zeros so that tables loaded only a few days a week still get a nonzero level.
        .withColumn(
            "week",
            F.collect_list(F.nullif("record_count", F.lit(0))).over(
                centered_week_window
            ),
        )
        .withColumn("week_level", array_median(F.col("week")))
        .withColumn(
            "ratios",
            F.collect_list(seasonal_ratio).over(
                Window.partitionBy("table_name", "weekday")
            ),
        )
        .withColumn("factor", F.coalesce(array_median(F.col("ratios")), F.lit(1.0)))
    )
    recent_levels = F.collect_list(
        F.when(
            F.col("age") <= LEVEL_WINDOW_LOADS, F.try_divide("record_count", "factor")
        )
    )
    weekday_factors = [
        F.max(F.when(F.col("weekday") == weekday, F.col("factor")))
        for weekday in range(7)
    ]
    return factors_df.groupBy("table_name").agg(
        F.max("loads").alias("loads"),
        F.coalesce(array_median(recent_levels), F.lit(0.0)).alias("level"),
        F.array(*(F.coalesce(factor, F.lit(1.0)) for factor in weekday_factors)).alias(
            "weekday_factors"
        ),
    )


def forecast_volumes(
    history_df: DataFrame, forecast_from: date, min_loads: int
) -> DataFrame:
    """Return daily counts from ``forecast_from`` onward, with an ``expected_count`` fitted only on earlier dates."""
    in_training_period = F.col("load_date") < forecast_from
    model_df = fit_volume_model(
        daily_counts(history_df.filter(in_training_period))
    ).filter(F.col("loads") >= min_loads)
    expected_count = F.col("level") * F.get("weekday_factors", F.weekday("load_date"))
    return (
        daily_counts(history_df.filter(~in_training_period))
        .join(model_df, "table_name")
        .select(
            "table_name",
            "load_date",
            "record_count",
            F.greatest(expected_count, F.lit(0.0)).alias("expected_count"),
        )
    )
