"""Train a classifier on operator feedback to predict which volume changes are real incidents."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.functions.ratios import array_median
from tablecheck.operators.skew import salted_lookup_join
from tablecheck.operators.volume import TABLE_DAY_KEY, daily_counts, same_weekday_counts
from tablecheck.sources.frames import create_local_df
from tablecheck.sources.scratch import checkpoint

BASELINE_WEEKS = 4
RECENT_LOADS = 5

# Thresholds on the ratio of actual to expected row count. The model learns one weight per threshold.
LOW_VOLUME_THRESHOLDS = (0.85, 0.75, 0.65, 0.5, 0.25)
HIGH_VOLUME_THRESHOLDS = (1.2, 1.4, 1.7, 2.5)


def with_signals(loads_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add ``signals``, an array of binary features, to rows with a ``table_name`` and ``load_date``.

    The features measure how far the row count deviates from the same weekday in previous weeks,
    with and without adjusting for recent loads, to distinguish a level shift from a one-day anomaly.
    Only counts up to and including the load date are used.
    """
    recent_window = (
        Window.partitionBy("table_name")
        .orderBy("load_date")
        .rowsBetween(-RECENT_LOADS, -1)
    )
    count = F.col("record_count")
    ratios_df = (
        daily_counts(history_df)
        .withColumn("recent_counts", F.collect_list(count).over(recent_window))
        .withColumn("same_weekday", same_weekday_counts(BASELINE_WEEKS))
        .withColumn(
            "weekday_ratio", F.try_divide(count, array_median(F.col("same_weekday")))
        )
        .withColumn(
            "recent_ratios", F.collect_list("weekday_ratio").over(recent_window)
        )
        .select(
            *TABLE_DAY_KEY,
            count,
            "weekday_ratio",
            F.try_divide("weekday_ratio", array_median(F.col("recent_ratios"))).alias(
                "level_ratio"
            ),
            F.try_divide(count, array_median(F.col("recent_counts"))).alias(
                "recent_ratio"
            ),
        )
    )
    signals = [count.isNull(), count == 0, F.col("weekday_ratio").isNull()]
    for ratio in (
        F.col("weekday_ratio"),
        F.coalesce("level_ratio", "weekday_ratio"),
        F.col("recent_ratio"),
    ):
        signals += [ratio < threshold for threshold in LOW_VOLUME_THRESHOLDS] + [
            ratio > threshold for threshold in HIGH_VOLUME_THRESHOLDS
        ]
    return salted_lookup_join(loads_df, ratios_df, TABLE_DAY_KEY, "left").select(
        *loads_df.columns, F.array(*map(_to_indicator, signals)).alias("signals")
    )


def train_incident_model(labelled_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to rows with ``signals`` and a non-null ``is_incident``.

    There are only a few thousand possible signal combinations, so rows are pre-aggregated and the
    counts are used as sample weights. This makes the cost per iteration independent of the input
    size. The aggregated rows are sorted to keep training deterministic.
    """
    spark = labelled_df.sparkSession
    num_features = 3 + 3 * (len(LOW_VOLUME_THRESHOLDS) + len(HIGH_VOLUME_THRESHOLDS))
    # Add one all-zero example per class as a prior, so the model can be fitted even on empty input.
    prior_rows = (
        {"signals": [0.0] * num_features, "is_incident": label}
        for label in (False, True)
    )
    counts_df = (
        labelled_df.select("signals", "is_incident")
        .unionByName(
            create_local_df(
                spark, prior_rows, "signals ARRAY<DOUBLE>, is_incident BOOLEAN"
            )
        )
        .groupBy("signals", "is_incident")
        .count()
        .repartition(1)
        .sortWithinPartitions("signals", "is_incident")
    )
    training_df = checkpoint(counts_df).select(
        array_to_vector(F.col("signals")).alias("features"),
        _to_indicator(F.col("is_incident")).alias("label"),
        "count",
    )
    return LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=30, tol=1e-4
    ).fit(training_df)


def score_incidents(model: LogisticRegressionModel, loads_df: DataFrame) -> DataFrame:
    """Replace the ``signals`` column with ``score``, the predicted probability of an incident."""
    scored_df = model.transform(
        loads_df.withColumn("features", array_to_vector(F.col("signals")))
    )
    return scored_df.select(
        *loads_df.columns, vector_to_array(F.col("probability"))[1].alias("score")
    ).drop("signals")


def _to_indicator(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)
