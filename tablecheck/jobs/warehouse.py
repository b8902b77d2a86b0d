"""Tables, keys and load dates of the inventory warehouse, shared by the jobs."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.columns import to_load_date
from tablecheck.model import Check
from tablecheck.operators.ordered import get_latest_per_key
from tablecheck.operators.row_checks import RowChecks
from tablecheck.plans.targets import group_checks_by_table, filter_valid_row_checks
from tablecheck.sources.config import load_active_checks
from tablecheck.sources.scratch import new_scratch_path
from tablecheck.sources.tables import NamedFrames, ParquetFolder

log = logging.getLogger(__name__)

RUN_DATE = date(2024, 3, 1)

# First and last load dates of the target tables.
LOAD_DATE_RANGE = (date(2024, 2, 5), date(2024, 3, 5))

TARGET_TABLES = ("item_master", "stock_moves", "purchase_lines", "storerooms")

CATALOG_FILE = "catalog.json"

ITEM_NUMBER_PATTERN = "[A-Z]{2}-[0-9]{8}"
GL_ACCOUNT_PATTERN = "([0-9]{4})-([0-9]{3})-([0-9]{2})"

STOCK_MOVES = """
    row_id BIGINT, move_id BIGINT, itemnum STRING, storeroom_id BIGINT, move_type STRING, quantity BIGINT,
    unit_cost DOUBLE, line_cost DECIMAL(14, 2), currency STRING, gl_account STRING, lotnum STRING,
    po_line_id BIGINT, ref_move_id BIGINT, memo STRING, moved_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ,
    load_date DATE
"""

PURCHASE_LINES_SCHEMA = """
    po_line_id BIGINT, ponum STRING, line_no BIGINT, itemnum STRING, vendor_code STRING, order_qty STRING,
    unit_price STRING, order_date STRING, buyer_email STRING, load_date DATE
"""

# Resent or corrected moves arrive more than once. Deduplication keeps the last record in this sort order.
DELIVERY_ORDER = ("loaded_at", "row_id")


class Warehouse(ParquetFolder):
    """Reader for the target tables, control tables and logs stored in one directory."""

    def targets(self) -> dict[str, DataFrame]:
        return {table_name: self.read(table_name) for table_name in TARGET_TABLES}

    def active_checks(self, table_name: str | None = None) -> list[Check]:
        """Return the active checks for ``table_name``, or for all tables if it is omitted."""
        return (
            self._active
            if table_name is None
            else group_checks_by_table(self, self._active).get(table_name, [])
        )

    @cached_property
    def _active(self) -> list[Check]:
        return load_active_checks(self.read("check_config"), self.read("rule_catalog"))

    def row_checks(
        self,
        table_name: str,
        severity: str | None = None,
        rows: DataFrame | None = None,
    ) -> RowChecks:
        """Return a table's valid row checks, optionally filtered by severity. Each row's load date is its run date.

        The checks are bound to ``rows`` if given (e.g. a stream of the table), otherwise to the stored table.
        """
        rows = self.read(table_name) if rows is None else rows
        checks = [
            check
            for check in self.active_checks(table_name)
            if severity in (None, check.severity)
        ]
        return RowChecks(
            filter_valid_row_checks(
                NamedFrames(self.spark, {table_name: rows}), checks
            ),
            rows.schema,
            to_load_date(),
        )

    def current_moves(self, *columns: str) -> DataFrame:
        """Deduplicate moves by ``move_id``, returning ``columns`` from the latest record."""
        moves_df = (
            self.read("stock_moves")
            .filter("move_id IS NOT NULL")
            .select("move_id", *columns, *DELIVERY_ORDER)
        )
        return get_latest_per_key(moves_df, ["move_id"], DELIVERY_ORDER).drop(
            *DELIVERY_ORDER
        )

    def with_site(self, counts_df: DataFrame) -> DataFrame:
        """Add ``site`` to the counts by joining on ``storeroom_id``; it is null for unknown storerooms."""
        return counts_df.join(
            self.read("storerooms").select("storeroom_id", "site"),
            "storeroom_id",
            "left",
        )


def build_date_batch_filters(
    date_col: Column, boundaries: Sequence[date]
) -> dict[str, Column]:
    """Return filters keyed by batch name, starting a new batch at each boundary. Null dates go in the last batch."""
    batch_filters = {}
    lower_bound_filter = F.lit(True)
    for boundary in sorted(set(boundaries)):
        batch_filters[f"before-{boundary}"] = lower_bound_filter & (date_col < boundary)
        lower_bound_filter = date_col >= boundary
    return {**batch_filters, "rest": lower_bound_filter | date_col.isNull()}


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output directory: ``out_dir`` if given, otherwise a new scratch path on shared storage."""
    output_root = (
        new_scratch_path(spark, "output")
        if out_dir is None
        else str(out_dir).rstrip("/")
    )
    log.info("Storing output in %s", output_root)
    return output_root
