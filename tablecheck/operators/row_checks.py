"""Apply row-level rules to a table, individually or as a suite in a single scan."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablecheck import model
from tablecheck.errors import BrokenCheck, ConfigIssue
from tablecheck.functions.columns import any_of, column
from tablecheck.functions.ratios import safe_divide, verdict
from tablecheck.functions.rules import ROW_RULES, Rules, RuleInput
from tablecheck.model import Check


def find_field(schema: StructType, name: str | None) -> StructField:
    """Return the schema field for a configured column name, ignoring case and surrounding spaces."""
    if name is None:
        raise BrokenCheck(ConfigIssue.MISSING_COLUMN, "no column is named")
    for field in schema:
        if field.name.lower() == name.strip(" ").lower():
            return field
    raise BrokenCheck(
        ConfigIssue.MISSING_COLUMN, f"there is no column '{name.strip(' ')}'"
    )


def resolve_check_field(
    check: Check, schema: StructType, rules: Rules = ROW_RULES
) -> StructField:
    """Return the field that a row check targets. Raises ``BrokenCheck`` if the check is misconfigured."""
    if check.rule_type not in rules:
        raise BrokenCheck(
            ConfigIssue.UNSUPPORTED_TYPE, f"{check.rule_type} is not a row rule"
        )
    rule = rules[check.rule_type]
    field = find_field(schema, check.column_names)
    param_values = [
        value for name in rule.parameters if (value := getattr(check, name)) is not None
    ]
    if rule.parameters and not param_values:
        raise BrokenCheck(
            ConfigIssue.MISSING_PARAMETER,
            f"{check.rule_type} needs {' or '.join(rule.parameters)}",
        )
    if any(isinstance(value, float) and math.isnan(value) for value in param_values):
        raise BrokenCheck(ConfigIssue.MISSING_PARAMETER, "a bound is not a number")
    if not isinstance(field.dataType, rule.column_types):
        dtype = field.dataType.simpleString()
        raise BrokenCheck(
            ConfigIssue.WRONG_COLUMN_TYPE,
            f"{check.rule_type} does not apply to {dtype} '{field.name}'",
        )
    return field


def build_violation_condition(
    check: Check, schema: StructType, run_date: Column, rules: Rules = ROW_RULES
) -> Column:
    """Build a condition that is true for rows that violate a row check."""
    field = resolve_check_field(check, schema, rules)
    rule_input = RuleInput(column(field.name), field.dataType, run_date)
    return rules[check.rule_type].violated(rule_input, check)


class RowChecks:
    """A table's row checks, compiled to column expressions that can be evaluated in a single scan.

    ``run_date`` is a literal for a single-day run, or the load date column for a multi-day job.
    """

    def __init__(
        self,
        checks: Iterable[Check],
        schema: StructType,
        run_date: Column,
        rules: Rules = ROW_RULES,
    ):
        self.checks = sorted(checks, key=lambda check: check.check_id)
        self.conditions = {
            check.check_id: build_violation_condition(check, schema, run_date, rules)
            for check in self.checks
        }

    def any_violated(self) -> Column:
        """Return a non-null boolean column that is true if the row violates at least one check."""
        return F.coalesce(any_of(self.conditions.values()), F.lit(False))

    def violated_ids(self) -> Column:
        """Return the IDs of the checks that the row violates, in ascending order."""
        return matching_ids(self.conditions)

    def failed_counts(self) -> Column:
        """Return an aggregate expression with one ``(check_id, threshold, failed_record_count)`` struct per check."""
        check_ids = F.lit(list(self.conditions))
        thresholds = F.lit([check.threshold for check in self.checks])
        counts = F.array(
            *(
                F.count(F.when(condition, True))
                for condition in self.conditions.values()
            )
        )
        return F.arrays_zip(check_ids, thresholds, counts).cast(
            "ARRAY<STRUCT<check_id: BIGINT, threshold: DOUBLE, failed_record_count: BIGINT>>"
        )


def matching_ids(conditions: Mapping[int, Column]) -> Column:
    """Return an array of the IDs whose condition is true, in input order.

    Uses a sentinel to allow code generation; ``array_compact`` would force every condition to be interpreted.
    """
    sentinel = min(conditions, default=0) - 1
    ids = [
        F.when(condition, check_id).otherwise(sentinel)
        for check_id, condition in conditions.items()
    ]
    return F.array_remove(
        F.array(*ids).cast("array<bigint>"), F.lit(sentinel).cast("bigint")
    )


def check_metrics(
    rows: DataFrame, checks: RowChecks, group_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Count rows and violations per check and group in one aggregation. Supports streaming DataFrames.

    Columns: ``group_by``, ``total_record_count``, ``check_id``, ``threshold``, ``failed_record_count``.
    """
    counts_df = rows.groupBy(*group_by).agg(
        F.count("*").alias("total_record_count"),
        checks.failed_counts().alias("_failed"),
    )
    return counts_df.select("*", F.inline("_failed")).drop("_failed")


def add_threshold_verdict(metrics_df: DataFrame) -> DataFrame:
    """Add ``passed_record_count``, ``failure_percentage`` (a fraction) and ``rule_status``."""
    failed_count = F.col("failed_record_count")
    total_count = F.col("total_record_count")
    return metrics_df.withColumns(
        {
            "passed_record_count": total_count - failed_count,
            "failure_percentage": safe_divide(failed_count, total_count),
            "rule_status": verdict(failed_count, total_count, F.col("threshold")),
        }
    )


def filter_violations(
    rows: DataFrame,
    check: Check,
    run_date: date | None = None,
    rules: Rules = ROW_RULES,
) -> DataFrame:
    """Return the rows that violate a row check, unmodified. ``run_date`` defaults to today."""
    return rows.filter(
        build_violation_condition(
            check, rows.schema, F.lit(run_date or date.today()), rules
        )
    )


def null_check(rows: DataFrame, name: str) -> DataFrame:
    """Return rows where the value is null. Nulls pass every other row rule."""
    return filter_violations(rows, Check(0, model.NULL_CHECK, column_names=name))


def range_check(
    rows: DataFrame, name: str, min_value: float | None, max_value: float | None
) -> DataFrame:
    """Return rows where the value is out of range. A bound of ``None`` leaves that side unbounded."""
    check = Check(
        0,
        model.RANGE_CHECK,
        column_names=name,
        min_value=min_value,
        max_value=max_value,
    )
    return filter_violations(rows, check)


def positive_check(rows: DataFrame, name: str) -> DataFrame:
    """Return rows where the value is zero, negative or a non-numeric string."""
    return filter_violations(rows, Check(0, model.POSITIVE_CHECK, column_names=name))


def min_length_check(rows: DataFrame, name: str, length: int) -> DataFrame:
    """Return rows where the string has fewer than ``length`` code points."""
    return filter_violations(
        rows, Check(0, model.MIN_LENGTH_CHECK, column_names=name, min_value=length)
    )


def max_length_check(rows: DataFrame, name: str, length: int) -> DataFrame:
    """Return rows where the string has more than ``length`` code points."""
    return filter_violations(
        rows, Check(0, model.MAX_LENGTH_CHECK, column_names=name, max_value=length)
    )


def exact_length_check(rows: DataFrame, name: str, length: int) -> DataFrame:
    """Return rows where the string does not have exactly ``length`` code points."""
    return filter_violations(
        rows, Check(0, model.EXACT_LENGTH_CHECK, column_names=name, min_value=length)
    )


def empty_string_check(rows: DataFrame, name: str) -> DataFrame:
    """Return rows where the string is empty or contains only spaces."""
    return filter_violations(
        rows, Check(0, model.EMPTY_STRING_CHECK, column_names=name)
    )


def regex_check(rows: DataFrame, name: str, pattern: str) -> DataFrame:
    """Return rows where the string does not fully match the Java regex ``pattern``."""
    return filter_violations(
        rows, Check(0, model.REGEX_CHECK, column_names=name, pattern=pattern)
    )


def not_future_date_check(rows: DataFrame, name: str, run_date: date) -> DataFrame:
    """Return rows where the value falls on a calendar day after ``run_date`` or is an invalid date string."""
    return filter_violations(
        rows, Check(0, model.NOT_FUTURE_DATE_CHECK, column_names=name), run_date
    )
