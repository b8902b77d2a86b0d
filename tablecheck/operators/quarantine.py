"""Quarantine rows that fail checks and release those that pass after repair."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tablecheck.functions.columns import column
from tablecheck.operators.row_checks import RowChecks, find_field
from tablecheck.sources.frames import to_struct_type
from tablecheck.sources.scratch import stage
from tablecheck.sources.versioned import VersionedTable

CLEAN = "clean"
QUARANTINE = "quarantine"
RELEASED = "released"

REPAIR_TYPE = "STRUCT<column_name: STRING, old_value: STRING, new_value: STRING>"
REPAIR_ARRAY_TYPE = f"ARRAY<{REPAIR_TYPE}>"


def tag_violations(df: DataFrame, checks: RowChecks) -> DataFrame:
    """Add ``failed_check_ids`` and the resulting ``route``, regardless of check thresholds."""
    tagged_df = df.withColumn("failed_check_ids", checks.violated_ids())
    return tagged_df.withColumn(
        "route", F.when(F.size("failed_check_ids") > 0, QUARANTINE).otherwise(CLEAN)
    )


def try_repairs(
    quarantined_df: DataFrame, checks: RowChecks, repair_fn: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``repair_fn`` to the string columns covered by each row's ``failed_check_ids``, then revalidate.

    Adds ``repairs`` (the changed values, sorted by column name) and ``failed_after`` (the checks that fail
    after repair). A row keeps its original values unless the repaired row passes every check.
    """
    check_ids_by_column: dict[str, list[int]] = {}
    for check in checks.checks:
        field = find_field(quarantined_df.schema, check.column_names)
        if isinstance(field.dataType, StringType):
            check_ids_by_column.setdefault(field.name, []).append(check.check_id)
    column_names = sorted(check_ids_by_column, key=str.lower)
    repaired_columns = {
        name: F.when(
            F.arrays_overlap("failed_check_ids", F.lit(check_ids)),
            repair_fn(column(name)),
        ).otherwise(column(name))
        for name, check_ids in check_ids_by_column.items()
    }
    repair_log = F.array(
        *(
            F.struct(F.lit(name.lower()), column(name), repaired_columns[name]).cast(
                REPAIR_TYPE
            )
            for name in column_names
        )
    )
    repaired_df = quarantined_df.withColumns(
        {"repairs": repair_log.cast(REPAIR_ARRAY_TYPE), **repaired_columns}
    )
    revalidated_df = repaired_df.withColumn("failed_after", checks.violated_ids())
    final_columns = {
        name: F.when(
            F.size("failed_after") > 0, F.col("repairs")[index]["old_value"]
        ).otherwise(column(name))
        for index, name in enumerate(column_names)
    }
    changes = F.filter(
        "repairs", lambda change: ~change["old_value"].eqNullSafe(change["new_value"])
    )
    return revalidated_df.withColumns({**final_columns, "repairs": changes})


class Quarantine:
    """A table's rows, stored in the folders ``route=clean``, ``route=quarantine`` and ``route=released``.

    Every change is a single write, so a row is always in exactly one of them. The clean table is the
    first and the last together, which lets a release leave the rows that were always clean untouched.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        metadata_schema = to_struct_type(
            f"failed_check_ids ARRAY<BIGINT>, repairs {REPAIR_ARRAY_TYPE}, route STRING"
        )
        self._columns = [column(name) for name in schema.names]
        self._table = VersionedTable(
            spark, path, StructType([*schema, *metadata_schema]), "route"
        )

    def exists(self) -> bool:
        return self._table.exists()

    def clean(self) -> DataFrame:
        """Return the rows that pass all checks, including those released after repair."""
        return self._routed(CLEAN, RELEASED).select(self._columns)

    def held(self) -> DataFrame:
        """Return the quarantined rows with their original values and ``failed_check_ids``."""
        return self._routed(QUARANTINE).select(*self._columns, "failed_check_ids")

    def split(self, df: DataFrame, checks: RowChecks) -> None:
        """Overwrite the table with ``df``, split into clean and quarantined rows in one scan with no shuffle."""
        routed_df = tag_violations(df, checks).withColumn("repairs", F.lit(None))
        self._table.replace(routed_df, [CLEAN, QUARANTINE, RELEASED])

    def release(
        self, checks: RowChecks, repair_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Move quarantined rows that pass after ``try_repairs`` to the clean table, recording their ``repairs``.

        Returns every row that was ever quarantined, with its ``route``, ``repairs`` and ``failed_after``.
        """
        route = F.when(F.size("failed_after") > 0, QUARANTINE).otherwise(RELEASED)
        revalidated_df = stage(
            try_repairs(self.held(), checks, repair_fn).withColumn("route", route)
        )
        outcomes_df = revalidated_df.unionByName(
            self._routed(RELEASED).withColumn("failed_after", F.array())
        )
        is_released = F.col("route") == RELEASED
        if not revalidated_df.filter(is_released).isEmpty():
            self._table.replace(
                outcomes_df.withColumn(
                    "repairs", F.when(is_released, F.col("repairs"))
                ),
                [QUARANTINE],
            )
        return outcomes_df

    def _routed(self, *routes: str) -> DataFrame:
        return self._table.read().filter(F.col("route").isin(*routes))
