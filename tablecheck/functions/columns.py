"""Small helpers for naming columns and combining conditions."""

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecheck.model import LOAD_DATE

MERGE_GROUPS = 256


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column ``name``, treating dots as literal characters rather than field access."""
    return F.col(quoted(name))


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it is not in ``existing_names``, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true if there are none."""
    return _tree_reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, returning false if there are none."""
    return _tree_reduce(operator.or_, list(conditions) or [F.lit(False)])


def _tree_reduce(
    combine: Callable[[Column, Column], Column], operands: list[Column]
) -> Column:
    """Reduce as a balanced tree, since chaining a few hundred conditions overflows the analyzer's stack."""
    if len(operands) == 1:
        return operands[0]
    mid = len(operands) // 2
    return combine(
        _tree_reduce(combine, operands[:mid]), _tree_reduce(combine, operands[mid:])
    )


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true if none of the given columns is null. NaN counts as non-null."""
    return all_of(column(name).isNotNull() for name in column_names)


def is_finite(number: Column) -> Column:
    """Return true for finite values. NaN is excluded because Spark orders it above infinity."""
    return F.abs(number.cast("double")) < float("inf")


def to_load_date(date_column: str = LOAD_DATE) -> Column:
    """Cast a date, timestamp or string column to a date, returning null for invalid values."""
    return column(date_column).try_cast("date")


def merge_group() -> Column:
    """Return a salt for two-stage global aggregation, so no single task merges every input split's partial result."""
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
