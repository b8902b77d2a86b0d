"""Validation jobs that evaluate the configured checks and record their results."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck import model
from tablecheck.functions.columns import to_load_date
from tablecheck.functions.json_text import decode_json_string
from tablecheck.functions.rules import ROW_RULES, RowRule
from tablecheck.jobs.warehouse import (
    CATALOG_FILE,
    RUN_DATE,
    Warehouse,
    resolve_output_dir,
)
from tablecheck.model import Check
from tablecheck.operators import row_checks
from tablecheck.plans import suites
from tablecheck.plans.measure import RunOptions
from tablecheck.plans.targets import group_checks_by_table, filter_valid_row_checks
from tablecheck.sources.config import ControlTables, append_results
from tablecheck.sources.frames import union_all
from tablecheck.sources.suite_files import write_documents

COUNT_COLUMNS = ["total_record_count", "failed_record_count"]
RESULT_COLUMNS = [
    *COUNT_COLUMNS,
    "passed_record_count",
    "failure_percentage",
    "rule_status",
]


def run_daily_suite(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate one load date of every configured table using the four basic rule types.

    Returns each check's result and appends its audit record to ``check_results`` in ``out_dir``.
    """
    warehouse = Warehouse(spark, data_dir)
    run = suites.run_daily_suite(
        warehouse,
        warehouse.read("check_config"),
        warehouse.read("rule_catalog"),
        run_date,
    )
    return _save_audit_records(run, out_dir).select(
        "check_id", "table_name", "rule_type", *RESULT_COLUMNS
    )


def run_extended_suite(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate one load date of every configured table using all eleven rule types.

    Returns each check's result or error and appends its audit record to ``check_results`` in ``out_dir``.
    """
    warehouse = Warehouse(spark, data_dir)
    run = suites.run_extended_suite(
        warehouse,
        warehouse.read("check_config"),
        warehouse.read("rule_catalog"),
        run_date,
    )
    error_message = decode_json_string(F.col("error_message")).alias("error_message")
    return _save_audit_records(run, out_dir).select(
        "check_id", "table_name", "rule_type", *RESULT_COLUMNS, error_message
    )


def run_json_suite(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate entire tables against the JSON suites stored in ``suite_files``.

    The documents are first written to files, which are retained as a record of what was run. Returns
    each rule's result and appends its audit record to ``check_results`` in ``out_dir``.
    """
    warehouse = Warehouse(spark, data_dir)
    output_root = resolve_output_dir(spark, out_dir)
    suite_paths = write_documents(
        warehouse.read("suite_files"), f"{output_root}/suites/{uuid.uuid4().hex}"
    )
    catalog_path = suite_paths.pop(CATALOG_FILE, None)
    run = suites.run_json_suite(warehouse, list(suite_paths.values()), catalog_path)
    breach_reason = F.get_json_object("error_message", "$.reason").alias(
        "breach_reason"
    )
    return _save_audit_records(run, output_root).select(
        "file_name", "rule_no", "rule_type", *RESULT_COLUMNS, breach_reason
    )


def append_result_records(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Run one day's row checks on ``stock_moves`` and append their full audit records to the existing log.

    The log in ``out_dir`` is seeded from ``check_results``. Returns the new records, read back from the log.
    """
    warehouse = Warehouse(spark, data_dir)
    audit_log = ControlTables(spark, resolve_output_dir(spark, out_dir)).results
    if not audit_log.exists():
        audit_log.replace(warehouse.read("check_results"))
    checks = filter_valid_row_checks(warehouse, warehouse.active_checks("stock_moves"))
    run = suites.run_checks(warehouse, checks, RunOptions(run_date))
    append_results(run.records, audit_log)
    return audit_log.read().filter(F.col("query_id").startswith(run.run_id))


def resume_suite_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Run one day's row checks across multiple attempts, recording each check exactly once.

    The first attempt stops after ``item_master``, the second resumes from the stored records and
    completes the run, and the third is a no-op. Returns each result with the attempt that wrote it.
    """
    warehouse = Warehouse(spark, data_dir)
    records_path = f"{resolve_output_dir(spark, out_dir)}/run_records"
    checks = filter_valid_row_checks(warehouse, warehouse.active_checks())
    item_master_checks = group_checks_by_table(warehouse, checks).get("item_master", [])
    for attempt_number, attempt_checks in enumerate(
        [item_master_checks, checks, checks], start=1
    ):
        run = suites.ResumableRun(spark, records_path, RunOptions(run_date))
        run.attempt(warehouse, attempt_checks, attempt_number)
    return run.records().select("check_id", "attempt", *COUNT_COLUMNS, "rule_status")


def events_daily_suite(
    spark: SparkSession, data_dir: str, *, run_date: date = date(2024, 1, 15)
) -> DataFrame:
    """Validate one day of ``events`` with checks defined in code, deriving the load date from a timestamp column."""
    checks = [
        Check(1, model.DUPLICATE_CHECK, "events", "user_id, event_type"),
        Check(2, model.NULL_CHECK, "events", "user_id", threshold=0.2),
        Check(
            3,
            model.RANGE_CHECK,
            "events",
            "value",
            min_value=1,
            max_value=100,
            threshold=0.2,
        ),
        Check(4, model.MIN_LENGTH_CHECK, "events", "event_type", min_value=5),
    ]
    run = suites.run_checks(
        Warehouse(spark, data_dir), checks, RunOptions(run_date, date_column="ts")
    )
    return run.records.select("rule_type", *RESULT_COLUMNS)


def backfill_suite(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Sequence[date] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill daily check results for every target table, for all load dates or only ``days``.

    Returns the results stored in ``daily_verdicts``. Rerunning a date overwrites only that date.
    """
    warehouse = Warehouse(spark, data_dir)
    results_path = f"{resolve_output_dir(spark, out_dir)}/daily_verdicts"
    return suites.backfill(warehouse, warehouse.active_checks(), results_path, days)


def check_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every row check against its target table's full history, in one scan per table."""
    warehouse = Warehouse(spark, data_dir)
    metrics_df = union_all(
        row_checks.check_metrics(df, warehouse.row_checks(table_name)).withColumn(
            "table_name", F.lit(table_name)
        )
        for table_name, df in warehouse.targets().items()
    )
    return row_checks.add_threshold_verdict(metrics_df).select(
        "check_id", "table_name", *RESULT_COLUMNS
    )


def custom_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate currencies per load date using a custom rule type alongside a built-in one."""
    allowed_values_rule = RowRule(
        lambda subject, check: ~subject.text.isin(check.pattern.split(",")),
        label="{column} IN ({pattern})",
        parameters=("pattern",),
    )
    checks = [
        Check(
            0,
            "ALLOWED_VALUES_CHECK",
            column_names="currency",
            pattern="EUR,USD,GBP,SEK",
            threshold=0.01,
        ),
        Check(1, model.NULL_CHECK, column_names="currency", threshold=0.01),
    ]
    moves_df = (
        Warehouse(spark, data_dir).read("stock_moves").filter("load_date IS NOT NULL")
    )
    rules = {**ROW_RULES, "ALLOWED_VALUES_CHECK": allowed_values_rule}
    compiled_checks = row_checks.RowChecks(
        checks, moves_df.schema, to_load_date(), rules
    )
    rule_type = F.lit([check.rule_type for check in checks])[F.col("check_id")].alias(
        "rule_type"
    )
    results_df = row_checks.add_threshold_verdict(
        row_checks.check_metrics(moves_df, compiled_checks, ["load_date"])
    )
    return results_df.select(
        rule_type, "load_date", *COUNT_COLUMNS, "failure_percentage", "rule_status"
    )


def _save_audit_records(run: suites.SuiteRun, out_dir: str | None) -> DataFrame:
    spark = run.records.sparkSession
    append_results(
        run.records, ControlTables(spark, resolve_output_dir(spark, out_dir)).results
    )
    return run.records
