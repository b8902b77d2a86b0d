"""Bind checks to their target tables. Binding reads only schemas, never rows."""

import logging
import math
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablecheck.errors import (
    SPARK_ERRORS,
    BrokenCheck,
    ConfigIssue,
    summarize_error,
    is_transient_error,
)
from tablecheck.functions.rules import ROW_RULES, Rules
from tablecheck.model import CUSTOM_SQL, DUPLICATE_CHECK, LOAD_DATE, REGEX_CHECK, Check
from tablecheck.operators.profiling import null_counts
from tablecheck.operators.row_checks import resolve_check_field, find_field
from tablecheck.plans.custom_sql import custom_sql_check
from tablecheck.sources.frames import create_local_df, union_all
from tablecheck.sources.tables import NamedFrames, TableSource

log = logging.getLogger(__name__)


@dataclass
class Target:
    """A table and its checks, grouped by the kind of Spark job that measures them.

    If the table is missing, ``rows`` is ``None`` and every check is in ``broken``.
    Duplicate checks on the same key share an entry in ``key_checks``, so they need only one shuffle.
    """

    name: str | None
    rows: DataFrame | None
    row_checks: list[Check] = field(default_factory=list)
    key_checks: dict[tuple[str, ...], list[Check]] = field(default_factory=dict)
    query_checks: dict[Check, DataFrame] = field(default_factory=dict)
    broken: dict[Check, BrokenCheck] = field(default_factory=dict)

    @property
    def duplicate_checks(self) -> list[Check]:
        return [check for checks in self.key_checks.values() for check in checks]

    @property
    def working_checks(self) -> list[Check]:
        return [*self.row_checks, *self.duplicate_checks, *self.query_checks]

    def report_broken(self) -> None:
        """Log the broken checks, for jobs that skip them without writing error records."""
        for check, error in self.broken.items():
            log.warning("Leaving out check %s: %s", check.check_id, error)


def group_checks_by_table(
    source: TableSource, checks: Iterable[Check]
) -> dict[str | None, list[Check]]:
    """Group checks by resolved table name, using ``None`` for tables that do not exist."""
    resolved_names: dict[tuple[str | None, ...], str | None] = {}
    checks_by_table: dict[str | None, list[Check]] = {}
    for check in checks:
        table_ref = (check.table_name, check.schema_name, check.database_name)
        if table_ref not in resolved_names:
            resolved_names[table_ref] = (
                None if check.table_name is None else source.locate(*table_ref)
            )
        checks_by_table.setdefault(resolved_names[table_ref], []).append(check)
    return checks_by_table


def bind_targets(
    source: TableSource,
    checks: Iterable[Check],
    run_date: date | None = None,
    rules: Rules = ROW_RULES,
) -> list[Target]:
    """Group checks by table and identify the broken ones. ``run_date`` is used only by custom SQL checks."""
    checks = list(checks)
    if len({check.check_id for check in checks}) < len(checks):
        raise ValueError("Every check needs a check_id of its own")
    targets = []
    for name, table_checks in group_checks_by_table(source, checks).items():
        target = Target(name, None)
        missing_reason = "does not exist"
        try:
            target.rows = None if name is None else source.read(name)
        except SPARK_ERRORS as error:
            if is_transient_error(error):
                raise
            missing_reason = f"cannot be read: {summarize_error(error)}"
        for check in table_checks:
            try:
                if check.rule_type not in (*rules, DUPLICATE_CHECK, CUSTOM_SQL):
                    raise BrokenCheck(
                        ConfigIssue.UNSUPPORTED_TYPE,
                        f"there is no rule type {check.rule_type}",
                    )
                if target.rows is None:
                    raise BrokenCheck(
                        ConfigIssue.MISSING_TABLE,
                        f"table {check.table_name} {missing_reason}",
                    )
                _bind_check(source, target, check, run_date or date.today(), rules)
            except BrokenCheck as check_error:
                target.broken[check] = check_error
        targets.append(target)
    return targets


def filter_valid_row_checks(
    source: TableSource, checks: Iterable[Check], rules: Rules = ROW_RULES
) -> list[Check]:
    """Return the valid row-level checks and log the broken ones."""
    valid_checks = []
    for target in bind_targets(
        source, [check for check in checks if check.rule_type in rules], rules=rules
    ):
        target.report_broken()
        valid_checks += target.row_checks
    return valid_checks


def filter_well_formed_checks(
    spark: SparkSession, checks: Iterable[Check], rules: Rules = ROW_RULES
) -> list[Check]:
    """Return the row and duplicate checks that are valid for any table that has their columns as strings."""
    checks = [
        check
        for check in checks
        if check.rule_type != CUSTOM_SQL and check.table_name is not None
    ]
    col_names = {
        name.strip(" ").lower()
        for check in checks
        for name in check.named_columns
        if name is not None
    }
    stub_df = create_local_df(
        spark,
        [],
        StructType(
            [StructField(name, StringType()) for name in col_names | {LOAD_DATE}]
        ),
    )
    source = NamedFrames(spark, {check.table_name: stub_df for check in checks})
    return [
        check
        for target in bind_targets(source, checks, rules=rules)
        for check in target.working_checks
    ]


def validate_config(
    source: TableSource, checks: Iterable[Check], rules: Rules = ROW_RULES
) -> DataFrame:
    """Dry-run the checks, returning ``check_id``, ``rule_type``, ``finding`` and, for broken checks, ``detail``."""
    checks = list(checks)
    active_checks = [
        check for check in checks if check.is_active and check.rule_type is not None
    ]
    errors = {
        check: error
        for t in bind_targets(source, active_checks, rules=rules)
        for check, error in t.broken.items()
    }

    def get_finding(check: Check) -> dict[str, str]:
        if not check.is_active:
            return {"finding": ConfigIssue.INACTIVE}
        if check.rule_type is None:
            return {"finding": ConfigIssue.UNKNOWN_RULE}
        if check in errors:
            return {"finding": errors[check].finding, "detail": str(errors[check])}
        return {"finding": ConfigIssue.OK}

    rows = (
        {"check_id": check.check_id, "rule_type": check.rule_type, **get_finding(check)}
        for check in checks
    )
    return create_local_df(
        source.spark,
        rows,
        "check_id BIGINT, rule_type STRING, finding STRING, detail STRING",
    )


def compute_check_coverage(
    source: TableSource,
    checks: Iterable[Check],
    table_names: Iterable[str],
    rules: Rules = ROW_RULES,
) -> DataFrame:
    """Return the valid check count, rule types and null count for each column of the given tables."""
    coverage_rows = []
    for target in bind_targets(
        source,
        [check for check in checks if check.rule_type != CUSTOM_SQL],
        rules=rules,
    ):
        for check in target.working_checks:
            coverage_rows += [
                {
                    "table_name": target.name,
                    "column_name": name,
                    "rule_type": check.rule_type,
                }
                for name in _resolve_check_columns(check, target.rows)
            ]
    coverage_df = create_local_df(
        source.spark,
        coverage_rows,
        "table_name STRING, column_name STRING, rule_type STRING",
    )
    return (
        union_all(
            null_counts(source.read(name)).withColumn("table_name", F.lit(name))
            for name in table_names
        )
        .join(coverage_df, ["table_name", "column_name"], "left")
        .groupBy("table_name", "column_name", "null_rows")
        .agg(
            F.count("rule_type").alias("check_count"),
            F.array_join(F.sort_array(F.collect_set("rule_type")), ",").alias(
                "rule_types"
            ),
        )
        .select(
            "table_name",
            F.lower("column_name").alias("column_name"),
            "check_count",
            "rule_types",
            "null_rows",
        )
    )


def _bind_check(
    source: TableSource, target: Target, check: Check, run_date: date, rules: Rules
) -> None:
    if math.isnan(check.threshold):
        raise BrokenCheck(
            ConfigIssue.MISSING_PARAMETER, "the threshold is not a number"
        )
    if check.rule_type == CUSTOM_SQL:
        if check.custom_sql is None:
            raise BrokenCheck(
                ConfigIssue.MISSING_PARAMETER, f"{CUSTOM_SQL} needs custom_sql"
            )
        target.query_checks[check] = custom_sql_check(
            source, check.custom_sql, run_date, check.schema_name, check.database_name
        )
    elif check.rule_type == DUPLICATE_CHECK:
        target.key_checks.setdefault(
            _resolve_check_columns(check, target.rows), []
        ).append(check)
    else:
        resolve_check_field(check, target.rows.schema, rules)
        if check.rule_type == REGEX_CHECK:
            _require_valid_pattern(source.spark, check.pattern)
        target.row_checks.append(check)


def _resolve_check_columns(check: Check, df: DataFrame) -> tuple[str, ...]:
    """Return the distinct columns that a check references, using the table's casing and column order."""
    referenced_columns = {
        find_field(df.schema, name).name for name in check.named_columns
    }
    return tuple(name for name in df.columns if name in referenced_columns)


def _require_valid_pattern(spark: SparkSession, pattern: str) -> None:
    """Compile the pattern in Spark, since it uses Java rather than Python regex syntax. Does not trigger a job."""
    try:
        spark.sql(
            "SELECT text RLIKE :pattern FROM VALUES ('') AS probe(text)",
            {"pattern": pattern},
        ).collect()
    except SPARK_ERRORS as error:
        raise BrokenCheck(
            ConfigIssue.BAD_PATTERN, f"'{pattern}' is not a valid regular expression"
        ) from error
