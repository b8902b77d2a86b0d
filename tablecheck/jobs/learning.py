"""Jobs that learn thresholds, baselines, checks and anomaly models from historical warehouse data."""

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.columns import is_finite
from tablecheck.functions.text import is_full_match
from tablecheck.jobs.warehouse import (
    GL_ACCOUNT_PATTERN,
    ITEM_NUMBER_PATTERN,
    RUN_DATE,
    Warehouse,
    resolve_output_dir,
)
from tablecheck.learning import incidents
from tablecheck.learning.combinations import score_rare_combinations
from tablecheck.learning.forecast import forecast_volumes
from tablecheck.learning.suggest import suggest_checks
from tablecheck.operators import trends
from tablecheck.operators.ordered import get_latest_per_key
from tablecheck.operators.skew import salted_lookup_join
from tablecheck.sources.scratch import checkpoint
from tablecheck.sources.versioned import VersionedTable


def learn_thresholds(
    spark: SparkSession, data_dir: str, *, test_from: date = date(2024, 2, 20)
) -> DataFrame:
    """Learn each check's threshold as the 90th percentile of its history, and count its alerts on later runs."""
    return trends.learn_thresholds(
        Warehouse(spark, data_dir).read("check_results"),
        test_from,
        percent=90,
        min_runs=10,
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, *, test_from: date = date(2024, 2, 16)
) -> DataFrame:
    """Forecast row counts from level and weekly seasonality for tables with at least 28 loads before ``test_from``."""
    return forecast_volumes(
        Warehouse(spark, data_dir).read("volume_log"), test_from, min_loads=28
    )


def incident_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: date = date(2024, 2, 1),
    out_dir: str | None = None,
) -> DataFrame:
    """Train a volume incident classifier on operator-labeled loads before ``test_from`` and score the later loads.

    Each run saves its model to a new directory under ``incident_models`` in ``out_dir``.
    """
    warehouse = Warehouse(spark, data_dir)
    loads_df = checkpoint(
        incidents.with_signals(
            warehouse.read("load_reviews"), warehouse.read("volume_log")
        )
    )
    in_test_period = F.col("load_date") >= test_from
    model = incidents.train_incident_model(
        loads_df.filter(~in_test_period & F.col("is_incident").isNotNull())
    )
    model.save(
        f"{resolve_output_dir(spark, out_dir)}/incident_models/{test_from}-{uuid.uuid4().hex}"
    )
    return incidents.score_incidents(
        model, loads_df.filter(in_test_period).drop("is_incident")
    )


def suggest_check_suite(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Suggest checks with bounds, patterns and thresholds inferred from the loads before the run date.

    The suggestions are written to ``suggested_checks`` in ``out_dir``, with all check
    configuration columns and the supporting evidence for each.
    """
    warehouse = Warehouse(spark, data_dir)
    history_by_table = {
        table_name: warehouse.read(table_name).filter(F.col("load_date") < run_date)
        for table_name in ("item_master", "stock_moves", "purchase_lines")
    }
    suggestions_df = suggest_checks(history_by_table, warehouse.read("rule_catalog"))
    output_table = VersionedTable(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/suggested_checks",
        suggestions_df.schema,
    )
    output_table.replace(suggestions_df.withColumn("create_date", F.lit(run_date)))
    return output_table.read()


def row_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each move by its most anomalous pair of values, such as a valid currency in the wrong storeroom."""
    warehouse = Warehouse(spark, data_dir)
    items_df = (
        warehouse.read("item_master")
        .select("itemnum", "lottype", "load_date")
        .filter("lottype IS NOT NULL")
    )
    lot_types_df = get_latest_per_key(
        items_df, ["itemnum"], ["load_date", "lottype"]
    ).drop("load_date")
    moves_df = salted_lookup_join(
        warehouse.read("stock_moves").drop("memo"), lot_types_df, ["itemnum"], "left"
    )
    features = {
        "storeroom_id": F.col("storeroom_id"),
        "move_type": F.col("move_type"),
        "currency": F.col("currency"),
        "item_family": F.when(
            is_full_match(F.col("itemnum"), ITEM_NUMBER_PATTERN),
            F.substring_index("itemnum", "-", 1),
        ),
        "gl_class": _extract_account_segment(1),
        "gl_cost_centre": _extract_account_segment(2),
        "gl_purpose": _extract_account_segment(3),
        "lottype": F.col("lottype"),
        "has_lot": F.col("lotnum").isNotNull(),
        "has_order_line": F.col("po_line_id").isNotNull(),
        "follows_a_move": F.col("ref_move_id").isNotNull(),
        "quantity_digits": _order_of_magnitude(F.col("quantity")),
        "cost_digits": _order_of_magnitude(F.col("unit_cost")),
    }
    return score_rare_combinations(moves_df, "row_id", features)


def _extract_account_segment(group_index: int) -> Column:
    return F.nullif(
        F.regexp_extract("gl_account", rf"\A{GL_ACCOUNT_PATTERN}\z", group_index),
        F.lit(""),
    )


def _order_of_magnitude(amount: Column) -> Column:
    """Return the order of magnitude of a positive amount."""
    return F.when(is_finite(amount), F.floor(F.log10(amount)) + 1)
