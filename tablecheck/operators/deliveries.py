"""Reconcile each load against its source's control totals, and detect changes from the previous load."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType

from tablecheck.functions.columns import all_not_null, any_of, column, to_load_date
from tablecheck.functions.rules import ROW_RULES, Rules
from tablecheck.model import LOAD_DATE, Check
from tablecheck.operators.ordered import get_latest_per_key
from tablecheck.operators.skew import build_hot_key_condition, get_shuffle_partitions
from tablecheck.operators.volume import TABLE_DAY_KEY
from tablecheck.sources.frames import create_local_df

AMOUNT_TYPE = "decimal(38,2)"

# Struct fields of each ``delivered_columns`` entry.
SCHEMA_ENTRY_FIELDS = ("column_name", "data_type")

# Patterns matching source type names, for the types that a rule can reject.
DELIVERED_TYPE_PATTERNS = {
    DoubleType(): r"\A(?:(?:tinyint|smallint|int|bigint|float|double)\z|decimal)",
    DateType(): r"\A(?:date\z|timestamp)",
}


def compute_loaded_totals(
    df: DataFrame, amounts: Mapping[str, Column], date_column: str = LOAD_DATE
) -> DataFrame:
    """Return ``loaded_rows`` and each amount's exact sum as ``loaded_NAME`` (0 if all null) per ``load_date``."""
    sums = [
        F.sum(amount.cast(AMOUNT_TYPE)).alias(f"loaded_{name}")
        for name, amount in amounts.items()
    ]
    by_date = df.filter(to_load_date(date_column).isNotNull()).groupBy(
        to_load_date(date_column).alias("load_date")
    )
    return by_date.agg(F.count("*").alias("loaded_rows"), *sums).fillna(0)


def reconcile(
    batches: DataFrame, loaded: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Compare the totals declared in ``batches`` with ``loaded``, and assign a ``status`` per table and load date.

    ``batches`` has a ``rows`` column and each of ``amount_cols``. A declared total is null, and is not
    compared, if any of that day's batches omits it. Both sides are aggregated before the join.
    """
    measures = ["rows", *amount_cols]
    declared_sums = [
        F.when(F.count(name) == F.count("*"), F.sum(name)).alias(f"declared_{name}")
        for name in measures
    ]
    declared = (
        batches.filter(all_not_null(TABLE_DAY_KEY))
        .groupBy(TABLE_DAY_KEY)
        .agg(F.count("*").alias("batches"), *declared_sums)
    )
    joined = declared.join(loaded, TABLE_DAY_KEY, "full").fillna(
        0, [f"loaded_{name}" for name in measures]
    )
    mismatches = {
        name: F.col(f"declared_{name}") != F.col(f"loaded_{name}") for name in measures
    }
    status = (
        F.when(F.col("batches").isNull(), "UNDECLARED")
        .when((F.col("loaded_rows") == 0) & (F.col("declared_rows") > 0), "NOT_LOADED")
        .when(mismatches["rows"], "ROWS_DIFFER")
        .when(any_of(mismatches.values()), "TOTALS_DIFFER")
        .otherwise("MATCH")
    )
    totals = [
        F.col(f"{side}_{name}").cast(AMOUNT_TYPE)
        for name in amount_cols
        for side in ("declared", "loaded")
    ]
    return joined.select(
        *TABLE_DAY_KEY, "declared_rows", "loaded_rows", *totals, status.alias("status")
    )


def detect_value_changes(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key, load date and value column that changed from the key's previous version.

    Each day's version is its greatest row ordered by ``value_cols``, with nulls lowest. Adds ``column_name``,
    ``previous_load_date``, ``old_value`` and ``new_value`` (both as strings), and ``change_type``. Rows are
    deduplicated before the window, so each window partition has at most one row per day.
    """
    version_key = [*key_cols, LOAD_DATE]
    versions = get_latest_per_key(
        df.filter(all_not_null(version_key)).select(
            *map(column, [*version_key, *value_cols])
        ),
        version_key,
        value_cols,
    )
    previous = F.lag(F.struct(LOAD_DATE, *map(column, value_cols))).over(
        Window.partitionBy(*key_cols).orderBy(LOAD_DATE)
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("_previous")[LOAD_DATE].alias("previous_load_date"),
            F.col("_previous")[name].cast("string").alias("old_value"),
            column(name).cast("string").alias("new_value"),
        )
        for name in value_cols
    ]
    change_type = (
        F.when(F.isnull("old_value"), "FILLED")
        .when(F.isnull("new_value"), "ERASED")
        .otherwise("CHANGED")
    )
    return (
        versions.withColumn("_previous", previous)
        .filter("_previous IS NOT NULL")
        .select(*map(column, version_key), F.inline(F.array(*comparisons)))
        .filter("old_value IS DISTINCT FROM new_value")
        .withColumn("change_type", change_type)
    )


def detect_schema_changes(deliveries: DataFrame) -> DataFrame:
    """Return one row per column added, dropped or retyped since the table's previous load.

    ``deliveries`` has ``table_name``, ``load_date``, ``delivered_columns`` (names and types) and
    ``schema_id``. The highest ``schema_id`` of each day is used. Case and surrounding spaces are ignored.
    The previous load's types are returned in the map column ``previous``.
    """
    valid_deliveries = deliveries.filter(
        all_not_null([*TABLE_DAY_KEY, "delivered_columns"])
    )
    # A JSON string is much smaller than an array of structs in sorts and shuffles, and is cheap to compare.
    schema_json = F.to_json(
        F.struct(
            *(
                F.col("delivered_columns")[field].alias(field)
                for field in SCHEMA_ENTRY_FIELDS
            )
        )
    )
    schemas = valid_deliveries.select(
        F.lower("table_name").alias("table_name"),
        "load_date",
        "schema_id",
        schema_json.alias("text"),
    )
    # Probing ``valid_deliveries`` would read ``delivered_columns`` as well as the table names.
    is_hot = build_hot_key_condition(
        deliveries.filter("table_name IS NOT NULL"), F.xxhash64(F.lower("table_name"))
    )
    latest = get_latest_per_key(
        _repartition_by_table(schemas, is_hot), TABLE_DAY_KEY, ["schema_id"]
    )

    window = Window.partitionBy("table_name").orderBy("load_date")
    loads = latest.withColumns(
        {f"previous_{name}": F.lag(name).over(window) for name in ("load_date", "text")}
    )
    # Skip loads with an unchanged schema. The lag below stays correct, as the last retained load has the same columns.
    loads = loads.filter("text IS DISTINCT FROM previous_text")
    old_type = F.col("previous")[F.col("column_name")]
    new_type = F.col("current")[F.col("column_name")]
    return (
        _with_current_types(loads)
        .withColumn("previous", F.lag("current").over(window))
        .filter(F.map_entries("previous") != F.map_entries("current"))
        .withColumn(
            "column_name",
            F.explode(F.array_union(F.map_keys("previous"), F.map_keys("current"))),
        )
        .filter(~old_type.eqNullSafe(new_type))
        .select(
            *TABLE_DAY_KEY,
            "column_name",
            "previous_load_date",
            F.when(old_type.isNull(), "ADDED")
            .when(new_type.isNull(), "DROPPED")
            .otherwise("RETYPED")
            .alias("change_type"),
            old_type.alias("old_type"),
            new_type.alias("new_type"),
            "previous",
        )
    )


def with_broken_checks(
    changes: DataFrame, checks: Iterable[Check], rules: Rules = ROW_RULES
) -> DataFrame:
    """Add ``broken_check_ids`` to the output of ``detect_schema_changes``.

    A check is listed if it was compatible with the previous schema and this change alone breaks it.
    ``checks`` must already pass all validation that does not depend on the table's schema.
    """
    dependencies = [
        {
            "table_name": check.table_name.lower(),
            "column_name": name,
            "needs": requirements,
        }
        for check in checks
        for requirements in [_get_check_requirements(check, rules)]
        for name in requirements["names"]
    ]
    schema = "table_name STRING, column_name STRING, needs STRUCT<id: BIGINT, names: ARRAY<STRING>, refused: STRING>"
    by_column = create_local_df(changes.sparkSession, dependencies, schema).groupBy(
        "table_name", "column_name"
    )

    def is_broken(requirements: Column) -> Column:
        def is_compatible(type_col: str) -> Column:
            return F.col(type_col).isNotNull() & ~F.regexp_like(
                F.col(type_col), requirements["refused"]
            )

        had_required_cols = (
            F.size(F.array_except(requirements["names"], F.map_keys("previous"))) == 0
        )
        return (
            had_required_cols & is_compatible("old_type") & ~is_compatible("new_type")
        )

    broken_ids = F.coalesce(
        F.sort_array(F.filter("guards", is_broken)["id"]), F.array()
    ).alias("broken_check_ids")
    column_requirements = by_column.agg(F.collect_list("needs").alias("guards"))
    joined = changes.join(column_requirements, ["table_name", "column_name"], "left")
    return joined.select(*changes.drop("previous").columns, broken_ids)


def _repartition_by_table(df: DataFrame, is_hot: Column | None) -> DataFrame:
    """Repartition by table so that the daily deduplication and the lag window share one shuffle.

    Hot tables are first reduced to one row per day to avoid skewed tasks.
    """
    if is_hot is not None:
        df = df.filter(~is_hot).unionByName(
            get_latest_per_key(df.filter(is_hot), TABLE_DAY_KEY, ["schema_id"])
        )
    # Sorting makes a table's identical schemas adjacent, so they compress well. Set the partition count explicitly,
    # because AQE would coalesce partitions by their compressed size and create oversized tasks.
    return df.sortWithinPartitions(*TABLE_DAY_KEY).repartition(
        get_shuffle_partitions(df), "table_name"
    )


def _with_current_types(loads: DataFrame) -> DataFrame:
    """Parse ``text`` into the name-to-type map ``current``, using each column's first complete entry."""
    parsed_schema = F.from_json(
        "text", ", ".join(f"{field} ARRAY<STRING>" for field in SCHEMA_ENTRY_FIELDS)
    )
    entries = F.arrays_zip(*(f"parts.{field}" for field in SCHEMA_ENTRY_FIELDS))
    valid_entries = F.filter(
        entries,
        lambda entry: entry.column_name.isNotNull() & entry.data_type.isNotNull(),
    )
    names, types = (
        F.transform(valid_entries[field], _normalize_text)
        for field in SCHEMA_ENTRY_FIELDS
    )
    distinct_names = F.array_distinct("names")
    first_types = F.transform(
        distinct_names,
        lambda name: F.element_at("types", F.array_position("names", name).cast("int")),
    )
    normalized = loads.withColumn("parts", parsed_schema).withColumns(
        {"names": names, "types": types}
    )
    return normalized.select(
        *loads.columns, F.map_from_arrays(distinct_names, first_types).alias("current")
    )


def _normalize_text(text: Column) -> Column:
    return F.lower(F.trim(text))


def _get_check_requirements(check: Check, rules: Rules) -> dict[str, object]:
    """Return a check's required columns and a regex matching the types it rejects."""
    accepted_types = (
        rules[check.rule_type].column_types if check.rule_type in rules else DataType
    )
    rejected_patterns = [
        pattern
        for dtype, pattern in DELIVERED_TYPE_PATTERNS.items()
        if not isinstance(dtype, accepted_types)
    ]
    required_cols = sorted({name.strip(" ").lower() for name in check.named_columns})
    return {
        "id": check.check_id,
        "names": required_cols,
        "refused": "|".join(rejected_patterns) or "(?!)",
    }
