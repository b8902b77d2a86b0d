"""Row-level validation rules and the violation condition for each rule type.

To add a rule type, pass ``{**ROW_RULES, "MY_CHECK": RowRule(...)}`` wherever a ``rules``
argument is accepted.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablecheck import model
from tablecheck.functions.columns import any_of
from tablecheck.functions.text import (
    is_blank,
    is_full_match,
    readable_date,
    readable_number,
)
from tablecheck.model import Check

FLOAT_TYPES = (FloatType, DoubleType)
TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class RuleInput:
    """Input to a row rule: a value, its declared type and the row's run date."""

    value: Column
    data_type: DataType
    run_date: Column

    @property
    def text(self) -> Column:
        """The value cast to a string."""
        return self.value.cast("string")

    def judge(
        self, parse: Callable[[Column], Column], is_invalid: Callable[[Column], Column]
    ) -> Column:
        """Apply ``is_invalid`` to the value. Strings are parsed first, and unparsable ones count as violations."""
        if isinstance(self.data_type, StringType):
            return F.coalesce(is_invalid(parse(self.value)), self.value.isNotNull())
        return is_invalid(self.value)


@dataclass(frozen=True)
class RowRule:
    """A rule type that validates one column value in each row.

    A row fails only where ``violated`` is true, so a null condition passes. ``label`` is a display
    template and may use ``{column}``, ``{min}``, ``{max}`` and ``{pattern}``. A valid check must
    set at least one of ``parameters``, if any are listed, and its column must have one of ``column_types``.
    """

    violated: Callable[[RuleInput, Check], Column]
    label: str
    parameters: tuple[str, ...] = ()
    column_types: tuple[type[DataType], ...] = (DataType,)


Rules = Mapping[str, RowRule]


def _out_of_range(subject: RuleInput, check: Check) -> Column:
    def is_out_of_bounds(number: Column) -> Column:
        conditions = []
        if check.min_value is not None:
            conditions.append(number < check.min_value)
        if check.max_value is not None:
            conditions.append(number > check.max_value)
            if isinstance(subject.data_type, FLOAT_TYPES):
                # Parquet statistics exclude NaN, so a pushed-down comparison alone could skip NaN rows.
                conditions.append(F.isnan(number))
        return any_of(conditions)

    return subject.judge(readable_number, is_out_of_bounds)


def _not_positive(subject: RuleInput, _: Check) -> Column:
    return subject.judge(readable_number, lambda number: number <= 0)


def _is_future_date(subject: RuleInput, _: Check) -> Column:
    is_after_run_date = subject.judge(
        readable_date, lambda value: value.cast("date") > subject.run_date
    )
    return subject.run_date.isNotNull() & is_after_run_date


ROW_RULES: Rules = MappingProxyType(
    {
        model.NULL_CHECK: RowRule(
            lambda subject, _: subject.value.isNull(), "{column} IS NOT NULL"
        ),
        model.EMPTY_STRING_CHECK: RowRule(
            lambda subject, _: is_blank(subject.text), "{column} IS EMPTY"
        ),
        model.RANGE_CHECK: RowRule(
            _out_of_range,
            "{column} BETWEEN {min} AND {max}",
            parameters=("min_value", "max_value"),
            column_types=(NumericType, StringType),
        ),
        model.POSITIVE_CHECK: RowRule(
            _not_positive, "{column} > 0", column_types=(NumericType, StringType)
        ),
        model.NOT_FUTURE_DATE_CHECK: RowRule(
            _is_future_date,
            "{column} <= CURRENT_DATE",
            column_types=(*TIME_TYPES, StringType),
        ),
        model.MIN_LENGTH_CHECK: RowRule(
            lambda subject, check: F.length(subject.text) < check.min_value,
            "LENGTH({column}) >= {min}",
            parameters=("min_value",),
        ),
        model.MAX_LENGTH_CHECK: RowRule(
            lambda subject, check: F.length(subject.text) > check.max_value,
            "LENGTH({column}) <= {max}",
            parameters=("max_value",),
        ),
        model.EXACT_LENGTH_CHECK: RowRule(
            lambda subject, check: F.length(subject.text) != check.min_value,
            "LENGTH({column}) = {min}",
            parameters=("min_value",),
        ),
        model.REGEX_CHECK: RowRule(
            lambda subject, check: ~is_full_match(subject.text, check.pattern),
            "{column} MATCHES {pattern}",
            parameters=("pattern",),
        ),
    }
)


def format_rule_label(check: Check, rules: Rules = ROW_RULES) -> str | None:
    """Return a check's display label for audit records, or ``None`` if its rule type is unsupported."""
    if check.rule_type == model.CUSTOM_SQL:
        return "CUSTOM SQL"
    if check.rule_type == model.DUPLICATE_CHECK:
        key_label = ", ".join(
            map(_format_setting, check.key_columns or [check.column_names])
        )
        return f"DUPLICATE CHECK ON ({key_label})"
    if check.rule_type not in rules:
        return None
    return rules[check.rule_type].label.format(
        column=_format_setting(check.column_names),
        min=_format_setting(check.min_value),
        max=_format_setting(check.max_value),
        pattern=_format_setting(check.pattern),
    )


def _format_setting(setting: object) -> str:
    return "NULL" if setting is None else str(setting)
