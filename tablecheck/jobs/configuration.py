"""Jobs that initialize, validate and extend the check configuration."""

import uuid
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck import schemas
from tablecheck.jobs.warehouse import (
    CATALOG_FILE,
    RUN_DATE,
    TARGET_TABLES,
    Warehouse,
    resolve_output_dir,
)
from tablecheck.plans import targets
from tablecheck.plans.config_merge import merge_suite_rules, normalize_name
from tablecheck.plans.suites import run_installed_suite
from tablecheck.sources.config import ControlTables, load_checks, resolve_rule_types
from tablecheck.sources.scratch import checkpoint
from tablecheck.sources.suite_files import flatten_suites, report_unparsable
from tablecheck.sources.versioned import VersionedTable


def store_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Create or replace the rule catalog, the check configuration and an empty audit log in ``out_dir``.

    If ``database`` is given, the tables are also registered there. Returns the stored checks, each with
    its ``rule_name`` from the rule catalog.
    """
    warehouse = Warehouse(spark, data_dir)
    control_tables = ControlTables(spark, resolve_output_dir(spark, out_dir))
    control_tables.set_up(
        warehouse.read("check_config"), warehouse.read("rule_catalog"), database
    )
    return resolve_rule_types(
        control_tables.config.read(), control_tables.catalog.read()
    )


def seed_catalog_and_validate(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Sequence[date] = (RUN_DATE - timedelta(days=1), RUN_DATE),
    database: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Seed the control tables from a configuration without check IDs, then validate ``days`` via the catalog.

    The control and target tables are registered in ``database``, which defaults to a new database. Returns
    the audit records of all runs, read from the catalog table as a plain SQL query would see them.
    """
    warehouse, database = (
        Warehouse(spark, data_dir),
        database or f"tablecheck_{uuid.uuid4().hex}",
    )
    seed_df = warehouse.read("check_config").drop("check_id", "pattern", "custom_sql")
    ControlTables(spark, resolve_output_dir(spark, out_dir)).set_up(
        seed_df, warehouse.read("rule_catalog"), database
    )
    for target in targets.group_checks_by_table(
        warehouse, warehouse.active_checks()
    ).keys() - {None}:
        warehouse.register(target, database)
    config, catalog, results = (
        f"{database}.{name}"
        for name in ("check_config", "rule_catalog", "check_results")
    )
    for run_date in days:
        run_installed_suite(spark, config, catalog, results, run_date)
    config_columns = [
        "table_name",
        "rule_id",
        "rule_type",
        "column_name",
        "severity",
        "threshold",
    ]
    result_columns = [
        "total_record_count",
        "failed_record_count",
        "rule_status",
        "query_id",
    ]
    return spark.table(results).select(*config_columns, *result_columns)


def validate_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skipped and misconfigured checks before an expensive run, using only the target table schemas."""
    warehouse = Warehouse(spark, data_dir)
    checks = load_checks(warehouse.read("check_config"), warehouse.read("rule_catalog"))
    return targets.validate_config(warehouse, checks).drop("detail")


def merge_json_checks(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert JSON suite rules into the check configuration and report the changes.

    The result is stored as ``merged_check_config`` in ``out_dir``. The first run starts from ``check_config``.
    """
    warehouse = Warehouse(spark, data_dir)
    config_table = VersionedTable(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/merged_check_config",
        schemas.MERGED_CHECK_CONFIG,
    )
    suite_files_df = warehouse.read("suite_files").filter(
        F.col("file_name") != CATALOG_FILE
    )
    report_unparsable(suite_files_df)
    config_df = (
        config_table.read() if config_table.exists() else warehouse.read("check_config")
    )
    merged_df = checkpoint(merge_suite_rules(config_df, flatten_suites(suite_files_df)))
    config_table.replace(merged_df)
    return merged_df.select(
        F.when(F.col("change_type") != "INSERTED", F.col("check_id")).alias(
            "old_check_id"
        ),
        normalize_name("table_name"),
        "rule_id",
        normalize_name("column_names"),
        "min_value",
        "max_value",
        "threshold",
        "change_type",
    )


def check_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which target columns are not covered by a valid check, along with their null counts."""
    warehouse = Warehouse(spark, data_dir)
    return targets.compute_check_coverage(
        warehouse, warehouse.active_checks(), TARGET_TABLES
    )
