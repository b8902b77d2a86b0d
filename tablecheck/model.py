"""The ``Check`` model and constants for rule types and verdicts."""

from dataclasses import dataclass

NULL_CHECK = "NULL_CHECK"
RANGE_CHECK = "RANGE_CHECK"
POSITIVE_CHECK = "POSITIVE_CHECK"
NOT_FUTURE_DATE_CHECK = "NOT_FUTURE_DATE_CHECK"
MIN_LENGTH_CHECK = "MIN_LENGTH_CHECK"
MAX_LENGTH_CHECK = "MAX_LENGTH_CHECK"
EXACT_LENGTH_CHECK = "EXACT_LENGTH_CHECK"
EMPTY_STRING_CHECK = "EMPTY_STRING_CHECK"
REGEX_CHECK = "REGEX_CHECK"
DUPLICATE_CHECK = "DUPLICATE_CHECK"
CUSTOM_SQL = "CUSTOM_SQL"

PASS = "PASS"
FAIL = "FAIL"
ERROR = "ERROR"

HIGH = "HIGH"

DUPLICATE_BREACH = "DUPLICATE_THRESHOLD_BREACH"

LOAD_DATE = "load_date"
SAMPLE_SIZE = 5


@dataclass(frozen=True)
class Check:
    """A rule bound to a table, with its columns, parameters and failure rate threshold.

    ``check_id`` must be unique within a run; ``rule_id`` only identifies the rule type.
    ``column_names`` is a single column or, for duplicate checks, a comma-separated list. A key
    configured as a list is also stored in ``key_columns``, so that column names may contain commas.
    """

    check_id: int
    rule_type: str | None
    table_name: str | None = None
    column_names: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    pattern: str | None = None
    custom_sql: str | None = None
    threshold: float = 0.0
    severity: str | None = None
    rule_id: str | None = None
    database_name: str | None = None
    schema_name: str | None = None
    is_active: bool | None = True
    created_by: str | None = None
    key_columns: tuple[str | None, ...] | None = None

    @property
    def named_columns(self) -> tuple[str | None, ...]:
        """The column names that must exist in the target table; ``None`` marks an omitted name."""
        if self.key_columns:
            return self.key_columns
        if self.rule_type == DUPLICATE_CHECK and self.column_names is not None:
            return tuple(self.column_names.split(","))
        return (self.column_names,)
