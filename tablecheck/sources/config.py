"""Read and write the control tables: the rule catalog, the check configuration and the audit log."""

import logging
from collections.abc import Mapping
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NullType

from tablecheck import schemas
from tablecheck.functions.columns import column
from tablecheck.model import Check
from tablecheck.sources.catalog import create_database
from tablecheck.sources.frames import (
    conform_to_schema,
    collect_control_rows,
    create_local_df,
)
from tablecheck.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def resolve_rule_types(config_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Add the catalog's ``rule_name`` to each configuration row, or null if its ``rule_id`` is unknown."""
    return config_df.join(
        catalog_df.select("rule_id", "rule_name"), "rule_id", "left"
    ).select(*config_df.columns, "rule_name")


def check_from_settings(settings: Mapping[str, object]) -> Check:
    """Build a check from one row of settings. Missing settings default to ``None``, and a null threshold to 0."""
    field_values = {field.name: settings.get(field.name) for field in fields(Check)}
    return Check(**{**field_values, "threshold": float(field_values["threshold"] or 0)})


def load_checks(config_df: DataFrame, catalog_df: DataFrame) -> list[Check]:
    """Return all configured checks sorted by id, with ``rule_type`` unset for unknown rule ids.

    Column names are case-insensitive, and ``pattern`` and ``custom_sql`` are optional. If there
    is no ``check_id`` column, ids are assigned after sorting the rows by their values.
    """
    resolved_df = resolve_rule_types(config_df, catalog_df).withColumnRenamed(
        "rule_name", "rule_type"
    )
    rows = collect_control_rows(
        resolved_df.toDF(*(name.lower() for name in resolved_df.columns))
    )
    checks = [
        check_from_settings({"check_id": row_number, **row.asDict()})
        for row_number, row in enumerate(sorted(rows, key=repr), start=1)
    ]
    return sorted(checks, key=lambda check: check.check_id)


def load_active_checks(config_df: DataFrame, catalog_df: DataFrame) -> list[Check]:
    """Return the active checks, logging and skipping any with an unknown rule id."""
    active_checks = load_checks(config_df.filter(F.col("is_active")), catalog_df)
    for check in active_checks:
        if check.rule_type is None:
            log.warning(
                "Skipping check %s: rule id %s is not in the catalog",
                check.check_id,
                check.rule_id,
            )
    return [check for check in active_checks if check.rule_type is not None]


def normalize_config(config_df: DataFrame) -> DataFrame:
    """Conform ``config_df`` to the full schema, adding ``check_id``, ``pattern`` and ``custom_sql`` if missing.

    Generated ids follow the sort order of the rows, and duplicate rows are kept. Bounds use an
    integer type only if the input does, so they are never truncated.
    """
    config_df = config_df.toDF(*(name.lower() for name in config_df.columns))
    # The configuration is small, hand-written control data, so an unpartitioned window is fine.
    row_number = F.row_number().over(Window.orderBy(*map(column, config_df.columns)))
    defaults = {
        "check_id": row_number,
        "pattern": F.lit(None),
        "custom_sql": F.lit(None),
    }
    with_defaults_df = config_df.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in config_df.columns
        }
    )
    bound_types = [
        config_df.schema[name].dataType for name in ("min_value", "max_value")
    ]
    has_integer_bounds = all(
        isinstance(data_type, (IntegralType, NullType)) for data_type in bound_types
    )
    return conform_to_schema(
        with_defaults_df,
        schemas.CHECK_CONFIG if has_integer_bounds else schemas.MERGED_CHECK_CONFIG,
    )


class ControlTables:
    """The three control tables of an installation, stored under one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self._folder = spark, str(folder)
        self.catalog = VersionedTable(
            spark, f"{folder}/rule_catalog", schemas.RULE_CATALOG
        )
        self.results = VersionedTable(
            spark, f"{folder}/check_results", schemas.AUDIT_RECORD
        )

    @property
    def config(self) -> VersionedTable:
        """The check configuration table, opened with its stored schema to preserve the bound types."""
        path = f"{self._folder}/check_config"
        return VersionedTable.open(self.spark, path) or VersionedTable(
            self.spark, path, schemas.CHECK_CONFIG
        )

    def set_up(
        self, config_df: DataFrame, catalog_df: DataFrame, database: str | None = None
    ) -> None:
        """Create or replace the rule catalog, the check configuration and an empty audit log.

        If ``database`` is given, register them there as ``rule_catalog``, ``check_config`` and ``check_results``.
        """
        checks_df = normalize_config(config_df)
        self.catalog.replace(catalog_df)
        VersionedTable(self.spark, self.config.path, checks_df.schema).replace(
            checks_df
        )
        self.results.replace(create_local_df(self.spark, [], schemas.AUDIT_RECORD))
        if database is not None:
            create_database(self.spark, database, self._folder)
            for table in (self.catalog, self.config, self.results):
                table.register(f"{database}.{table.path.rpartition('/')[2]}")


def append_results(audit_df: DataFrame, target: VersionedTable | str) -> None:
    """Append a run's audit records as a single file to a versioned table, Parquet directory or catalog table.

    A string ``target`` is treated as a path if it contains a slash, and as a catalog table name otherwise.
    """
    coalesced_df = conform_to_schema(audit_df, schemas.AUDIT_RECORD).coalesce(1)
    if (
        isinstance(target, str)
        and "/" in target
        and VersionedTable.is_at(audit_df.sparkSession, target)
    ):
        target = VersionedTable(audit_df.sparkSession, target, schemas.AUDIT_RECORD)
    if isinstance(target, VersionedTable):
        target.append(coalesced_df)
    elif "/" in target:
        coalesced_df.write.mode("append").parquet(target)
    else:
        coalesced_df.write.mode("append").saveAsTable(target)
