"""Test trained models for accuracy on held-out data and for data leakage."""

import shutil
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from tablecheck import NamedFrames, ParquetFolder, run_extended_suite, schemas
from tablecheck.jobs import learning
from tablecheck.learning import incidents
from tablecheck.learning.forecast import forecast_volumes
from tablecheck.learning.suggest import suggest_checks
from tablecheck.plans.suites import daily_verdicts
from tablecheck.sources.config import ControlTables, load_active_checks
from tests.helpers import create_df, query, tuples

FORECAST_FROM = date(2024, 2, 16)


@pytest.mark.parametrize("warehouse", ["sample_dir", "awkward_dir", "empty_dir"])
def test_forecast_covers_holdout_dates_for_tables_with_enough_history(
    spark, request, warehouse
):
    data_dir = request.getfixturevalue(warehouse)
    expected_sql = f"""
        SELECT table_name, load_date, max(record_count) FROM volume_log WHERE COLUMNS(*) IS NOT NULL
        GROUP BY table_name, load_date
        QUALIFY load_date >= '{FORECAST_FROM}'
            AND count(*) FILTER (load_date < '{FORECAST_FROM}') OVER (PARTITION BY table_name) >= 28
    """
    actual = tuples(learning.volume_forecast(spark, data_dir))
    assert [row[:3] for row in actual] == tuples(query(data_dir, expected_sql))
    assert all(0 <= row[3] < float("inf") for row in actual)


def test_forecast_is_accurate_without_holdout_leakage(spark, sample_dir):
    forecast_df = learning.volume_forecast(spark, sample_dir)
    relative_error = F.abs(F.col("expected_count") - F.col("record_count")) / F.col(
        "record_count"
    )
    assert (
        forecast_df.where("record_count > 0").agg(F.median(relative_error)).first()[0]
        <= 0.07
    )

    tripled = F.col("record_count") * F.when(
        F.col("load_date") >= FORECAST_FROM, 3
    ).otherwise(1)
    history_df = (
        ParquetFolder(spark, sample_dir)
        .read("volume_log")
        .withColumn("record_count", tripled)
        .repartition(5)
    )
    perturbed_forecast_df = forecast_volumes(history_df, FORECAST_FROM, 28)
    assert tuples(perturbed_forecast_df.drop("record_count")) == tuples(
        forecast_df.drop("record_count")
    )


def test_forecast_tracks_level_shift_and_ignores_outlier_load(spark):
    def baseline_count(day):
        return [100, 100, 100, 100, 100, 30, 0][day.weekday()] * (
            2 if day >= date(2024, 2, 1) else 1
        )

    days = [FORECAST_FROM + timedelta(offset) for offset in range(-70, 7)]
    rows = [
        ("t", day, 7 if day == date(2024, 2, 14) else baseline_count(day))
        for day in days
    ]
    forecast_df = forecast_volumes(
        create_df(spark, schemas.VOLUME_HISTORY, rows), FORECAST_FROM, 28
    )
    assert [row[3] for row in tuples(forecast_df)] == pytest.approx(
        [baseline_count(day) for day in days[-7:]]
    )


def test_weekly_seasonality_is_learned_from_full_history(spark):
    """Monday volume is tripled in the first 28 of 40 weeks, but not in the last 12."""
    days = [FORECAST_FROM - timedelta(days_ago) for days_ago in range(-6, 281)]
    rows = [
        (
            "t",
            day,
            300 if day.weekday() == 0 and (FORECAST_FROM - day).days > 84 else 100,
        )
        for day in days
    ]
    forecast_df = forecast_volumes(
        create_df(spark, schemas.VOLUME_HISTORY, rows), FORECAST_FROM, min_loads=28
    )
    assert forecast_df.where("weekday(load_date) = 0").first().expected_count == 300


def test_incident_scores_rank_held_out_incidents_first(spark, sample_dir, tmp_path):
    tables = ParquetFolder(spark, sample_dir)
    reviews_df = tables.read("load_reviews")
    history_df = tables.read("volume_log")
    scores_df = learning.incident_classifier(spark, sample_dir, out_dir=tmp_path)
    labeled_pdf = pd.DataFrame(
        tuples(
            scores_df.join(reviews_df.dropna(), "review_id").select(
                "score", "is_incident"
            )
        )
    )
    positive_ranks = labeled_pdf[0].rank()[labeled_pdf[1]]
    positive_count = labeled_pdf[1].sum()
    roc_auc = (positive_ranks.mean() - (positive_count + 1) / 2) / (
        len(labeled_pdf) - positive_count
    )
    assert roc_auc >= 0.93

    # The saved model produces the same scores when the history is truncated at the scoring date.
    (model_path,) = (tmp_path / "incident_models").iterdir()
    date_filter = F.col("load_date") == date(2024, 2, 12)
    features_df = incidents.with_signals(
        reviews_df.where(date_filter),
        history_df.where(F.col("load_date") <= date(2024, 2, 12)),
    )
    rescored_df = incidents.score_incidents(
        LogisticRegressionModel.load(str(model_path)), features_df
    )
    assert (
        tuples(rescored_df.drop("is_incident"))
        == tuples(scores_df.where(date_filter))
        != []
    )

    # Flipping the held-out labels and repartitioning the inputs must not change any score.
    flipped_label = F.col("is_incident") != (F.col("load_date") >= date(2024, 2, 1))
    reviews_df.withColumn("is_incident", flipped_label).repartition(3).write.parquet(
        f"{tmp_path}/in/load_reviews"
    )
    history_df.repartition(5).write.parquet(f"{tmp_path}/in/volume_log")
    assert tuples(learning.incident_classifier(spark, f"{tmp_path}/in")) == tuples(
        scores_df
    )


@pytest.mark.parametrize("test_from", [date(2024, 2, 1), date(2000, 1, 1)])
def test_all_holdout_loads_are_scored_even_without_training_data(
    spark, awkward_dir, test_from
):
    scores_df = learning.incident_classifier(spark, awkward_dir, test_from=test_from)
    expected = query(
        awkward_dir,
        f"SELECT * EXCLUDE (is_incident) FROM load_reviews WHERE load_date >= '{test_from}'",
    )
    assert tuples(scores_df.where("score BETWEEN 0 AND 1").drop("score")) == tuples(
        expected
    )


def test_suggested_checks_pass_on_holdout_dates_and_detect_corruption(
    spark, sample_dir, tmp_path
):
    tables = ParquetFolder(spark, sample_dir)
    control_tables = ControlTables(spark, tmp_path)
    control_tables.set_up(
        learning.suggest_check_suite(spark, sample_dir), tables.read("rule_catalog")
    )
    config_df = control_tables.config.read()
    catalog_df = control_tables.catalog.read()
    checks = load_active_checks(config_df, catalog_df)
    patterns = {
        (check.table_name, check.column_names): check.pattern
        for check in checks
        if check.pattern
    }
    assert patterns["item_master", "itemnum"] == "[A-Z]{2}-[0-9]{8}"
    assert patterns["stock_moves", "currency"] == "EUR|GBP|SEK|USD"
    keys = {
        check.column_names for check in checks if check.rule_type == "DUPLICATE_CHECK"
    }
    assert keys == {"row_id", "move_id", "po_line_id"}

    statuses = [
        status
        for *_, status in tuples(
            daily_verdicts(tables, checks, [date(2024, 3, 4), date(2024, 3, 5)])
        )
    ]
    assert len(statuses) == 2 * len(checks)
    assert statuses.count("PASS") >= 0.95 * len(statuses)

    # Inject synthetic corruption: prices in cents, an all-null column and a changed code format.
    corruptions = {
        "unit_cost": F.col("unit_cost") * 100,
        "currency": F.lit(None).cast("string"),
        "itemnum": F.lower("itemnum"),
    }
    corrupted_tables = NamedFrames(
        spark, {"stock_moves": tables.read("stock_moves").withColumns(corruptions)}
    )
    audit_df = run_extended_suite(
        corrupted_tables, config_df, catalog_df, date(2024, 3, 4)
    ).records
    assert {
        name
        for (name,) in tuples(
            audit_df.where("rule_status = 'FAIL'").select("column_name")
        )
    } >= corruptions.keys()


def test_suggested_checks_are_valid_for_edge_case_columns(spark, small_dir):
    day = date(2024, 1, 1)
    rows = [
        (
            f"({n % 50:02})\\.",
            ["a|b", "$"][n % 2],
            -1e300 * (n % 3),
            None,
            n % 2 == 0,
            day,
        )
        for n in range(200)
    ]
    df = create_df(
        spark,
        "code STRING, kind STRING, size DOUBLE, unused INT, flag BOOLEAN, load_date DATE",
        rows,
    )
    catalog_df = ParquetFolder(spark, small_dir).read("rule_catalog")
    config_df = suggest_checks({"odd": df}, catalog_df)
    audit_df = run_extended_suite(
        NamedFrames(spark, {"odd": df}), config_df, catalog_df, day
    ).records
    assert tuples(audit_df.select("rule_status", "failed_record_count").distinct()) == [
        ("PASS", 0)
    ]
    assert audit_df.where("rule_type = 'REGEX_CHECK'").count() == 2


def test_suggested_bounds_use_all_values_of_high_cardinality_columns(spark, small_dir):
    sizes = [digits * 10**power for power in range(14) for digits in range(10, 100)]
    rows = [
        (float(sizes[n % 1260]), "x" * (n + 1), date(2024, 1, 1)) for n in range(3780)
    ]
    df = create_df(spark, "size DOUBLE, note STRING, load_date DATE", rows)
    config_df = suggest_checks(
        {"wide": df}, ParquetFolder(spark, small_dir).read("rule_catalog")
    )
    # The tail quantiles fall at ranks 95 and 3686, giving sizes 41 and 68e13 and lengths 95 and 3686.
    bounds_df = config_df.select("column_names", "min_value", "max_value").dropna(
        thresh=2
    )
    assert tuples(bounds_df) == [
        ("note", 48, None),
        ("note", None, 7372),
        ("size", 0, 2 * 68 * 10**13 - 41),
    ]


def test_injected_anomalies_get_highest_scores(spark, sample_dir, tmp_path):
    # Inject anomalies by posting a few ISSUE moves to a GL account that is valid for receipts.
    moves_df = ParquetFolder(spark, sample_dir).read("stock_moves")
    is_injected = (
        (F.col("row_id") % 2000 == 7)
        & (F.col("move_type") == "ISSUE")
        & F.col("gl_account").endswith("-00")
    )
    account = F.when(
        is_injected, F.regexp_replace("gl_account", "00$", "01")
    ).otherwise(F.col("gl_account"))
    moves_df.withColumn("gl_account", account).write.parquet(f"{tmp_path}/stock_moves")
    shutil.copyfile(
        f"{sample_dir}/item_master.parquet", tmp_path / "item_master.parquet"
    )

    scored_rows = learning.row_anomaly_scores(spark, str(tmp_path)).collect()
    injected_ids = {
        row_id for (row_id,) in tuples(moves_df.where(is_injected).select("row_id"))
    }
    top_rows = sorted(scored_rows, key=lambda row: -row.anomaly_score)[
        : len(injected_ids)
    ]
    assert len(scored_rows) == moves_df.count()
    assert {row.row_id for row in top_rows} == injected_ids != set()
    assert all("gl_purpose=01" in row.unusual_values for row in top_rows)
    assert sum(row.anomaly_score == 0 for row in scored_rows) >= 0.8 * len(scored_rows)


@pytest.mark.parametrize("warehouse", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "job",
    [
        learning.suggest_check_suite,
        learning.row_anomaly_scores,
        learning.incident_classifier,
    ],
)
def test_learning_jobs_handle_edge_case_and_empty_tables(
    spark, request, job, warehouse
):
    assert job(spark, request.getfixturevalue(warehouse)).isEmpty() == (
        warehouse == "empty_dir"
    )
