"""Data profiling to guide check selection: column statistics, value formats, drift and candidate keys."""

from collections.abc import Collection, Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructField

from tablecheck.functions.columns import all_of, column, is_finite, to_load_date
from tablecheck.functions.ratios import exact_product
from tablecheck.functions.rules import TIME_TYPES
from tablecheck.functions.text import is_blank, to_format_mask
from tablecheck.model import LOAD_DATE
from tablecheck.operators.skew import salted_lookup_join
from tablecheck.sources.frames import create_local_df
from tablecheck.sources.scratch import checkpoint, stage

MAX_KEY_CANDIDATES = 12

ColumnSet = frozenset[str]


def unpivot_as_strings(names: Iterable[str]) -> Column:
    """Build an expression that unpivots the named columns into ``(column_name, value)`` rows with string values."""
    structs = [
        F.struct(
            F.lit(name).alias("column_name"), column(name).cast("string").alias("value")
        )
        for name in names
    ]
    return F.inline(F.array(*structs))


def null_counts(rows: DataFrame, group_by: Sequence[Column | str] = ()) -> DataFrame:
    """Count nulls per group and column in a single scan.

    Output columns: the ``group_by`` columns, ``row_count``, ``column_name`` and ``null_rows``.
    """
    count_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(column(name).isNull()).alias("null_rows"),
        )
        for name in rows.columns
    ]
    counts_df = rows.groupBy(*group_by).agg(
        F.count("*").alias("row_count"), F.array(*count_structs).alias("counts")
    )
    return counts_df.select("*", F.inline("counts")).drop("counts")


def null_rate_jumps(
    rows: DataFrame,
    baseline_days: int,
    factor: float,
    min_rows: int,
    date_column: str = LOAD_DATE,
) -> DataFrame:
    """Return the columns and load dates whose null rate exceeds ``factor`` times the baseline rate.

    The baseline pools the preceding ``baseline_days`` days. A date is reported only if it has a non-empty
    baseline and at least ``min_rows`` nulls. ``null_fraction`` and ``baseline_fraction`` hold the two rates.
    """
    baseline_window = (
        Window.partitionBy("column_name")
        .orderBy(F.unix_date("load_date"))
        .rangeBetween(-baseline_days, -1)
    )
    load_date = to_load_date(date_column)
    return (
        null_counts(rows.filter(load_date.isNotNull()), [load_date.alias("load_date")])
        .select(
            "column_name",
            "load_date",
            "row_count",
            "null_rows",
            (F.col("null_rows") / F.col("row_count")).alias("null_fraction"),
            (
                F.sum("null_rows").over(baseline_window)
                / F.sum("row_count").over(baseline_window)
            ).alias("baseline_fraction"),
        )
        .filter(F.col("null_rows") >= min_rows)
        .filter(F.col("null_fraction") > F.col("baseline_fraction") * factor)
    )


def value_counts(rows: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``count`` for each distinct value of every column, including null.

    The value is exposed as ``is_null`` and, depending on its type, as ``text``, ``number`` or ``day``.
    All columns are unpivoted into structs in one scan and partially aggregated before the shuffle.
    Each struct has one field per data type rather than per column, so it stays narrow and needs no cast.
    """
    data_types = list(dict.fromkeys(field.dataType for field in rows.schema))
    slot_types = {
        f"slot_{index}": data_type for index, data_type in enumerate(data_types)
    }
    null_slots = {
        name: F.lit(None).cast(data_type).alias(name)
        for name, data_type in slot_types.items()
    }

    def build_value_struct(field: StructField) -> Column:
        slot_name = f"slot_{data_types.index(field.dataType)}"
        return F.struct(
            *{**null_slots, slot_name: column(field.name).alias(slot_name)}.values()
        )

    def coalesce_slots(target_type: str, *source_types: type[DataType]) -> Column:
        values = [
            F.col(name)
            for name, data_type in slot_types.items()
            if isinstance(data_type, source_types)
        ]
        return F.coalesce(
            *(value.cast(target_type) for value in [*values, F.lit(None)])
        )

    return (
        rows.select(
            F.posexplode(F.array(*map(build_value_struct, rows.schema))).alias(
                "position", "cell"
            )
        )
        .groupBy("position", *(f"cell.{name}" for name in slot_types))
        .count()
        .select(
            F.lit(rows.columns)[F.col("position")].alias("column_name"),
            all_of(F.col(name).isNull() for name in slot_types).alias("is_null"),
            coalesce_slots("string", StringType).alias("text"),
            coalesce_slots("double", NumericType).alias("number"),
            coalesce_slots("date", *TIME_TYPES).alias("day"),
            "count",
        )
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Profile each column: row, null, exact distinct and blank counts, string lengths, and finite min and max."""
    finite_value = F.when(is_finite(F.col("number")), F.col("number"))
    stats_df = (
        value_counts(rows)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("is_null"), F.col("count"))).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            F.sum(F.when(is_blank(F.col("text")), F.col("count"))).alias("blank_count"),
            F.min(F.length("text")).alias("min_length"),
            F.max(F.length("text")).alias("max_length"),
            F.min(finite_value).alias("min_number"),
            F.max(finite_value).alias("max_number"),
        )
    )
    # Start from the schema so that every column gets a row even when the table is empty.
    column_metadata = [
        {"column_name": field.name, "is_text": isinstance(field.dataType, StringType)}
        for field in rows.schema
    ]
    string_metrics = ["blank_count", "min_length", "max_length"]
    return (
        create_local_df(
            rows.sparkSession, column_metadata, "column_name STRING, is_text BOOLEAN"
        )
        .join(stats_df, "column_name", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "blank_count"])
        .withColumns(
            {name: F.when(F.col("is_text"), F.col(name)) for name in string_metrics}
        )
        .drop("is_text")
    )


def profile_value_formats(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the row count, ``share`` of non-null rows and an ``example`` for each column and format mask."""
    formats_df = checkpoint(
        rows.select(unpivot_as_strings(names))
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name", to_format_mask(F.col("value")).alias("shape"))
        .agg(F.sum("count").alias("row_count"), F.min("value").alias("example"))
    )
    totals_df = formats_df.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    # The broadcast side has one row per profiled column.
    return formats_df.join(F.broadcast(totals_df), "column_name").select(
        "column_name",
        "shape",
        "row_count",
        (F.col("row_count") / F.col("total")).alias("share"),
        "example",
    )


def distribution_drift(
    rows: DataFrame,
    names: Sequence[str],
    baseline_days: int,
    date_column: str = LOAD_DATE,
) -> DataFrame:
    """Compute the total variation ``distance`` from the baseline for each column and load date.

    The baseline pools the preceding ``baseline_days`` days, and null counts as a distinct value.
    Only daily value counts, not raw rows, are replicated to later dates. The distance is summed
    using integer arithmetic so that the result is deterministic.
    """
    group_keys = ["column_name", "load_date"]
    daily_counts_df = (
        rows.select(
            to_load_date(date_column).alias("load_date"), unpivot_as_strings(names)
        )
        .filter("load_date IS NOT NULL")
        .groupBy(*group_keys, "value")
        .count()
    )
    frequencies_df = checkpoint(
        daily_counts_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
        )
        .groupBy(
            "column_name", F.date_add("load_date", "age").alias("load_date"), "value"
        )
        .agg(
            F.sum(F.when(F.col("age") == 0, F.col("count")).otherwise(0)).alias(
                "in_day"
            ),
            F.sum(F.when(F.col("age") > 0, F.col("count")).otherwise(0)).alias(
                "in_baseline"
            ),
        )
        .drop("value")
    )
    totals_df = (
        frequencies_df.groupBy(group_keys)
        .agg(
            F.sum("in_day").alias("day_rows"),
            F.sum("in_baseline").alias("baseline_rows"),
        )
        .filter("day_rows > 0 AND baseline_rows > 0")
    )
    day_rows = F.col("day_rows")
    baseline_rows = F.col("baseline_rows")
    scaled_diff = F.abs(
        exact_product(F.col("in_day"), baseline_rows)
        - exact_product(F.col("in_baseline"), day_rows)
    )
    distance = (
        F.sum(scaled_diff).cast("double")
        / exact_product(day_rows, baseline_rows).cast("double")
        / 2
    )
    return (
        salted_lookup_join(frequencies_df, totals_df, group_keys)
        .groupBy(*group_keys, "day_rows", "baseline_rows")
        .agg(distance.alias("distance"))
    )


def find_minimal_unique_keys(
    rows: DataFrame, candidate_columns: Sequence[str], percent: int
) -> DataFrame:
    """Find minimal sets of ``candidate_columns`` whose cardinality is at least ``percent`` of the distinct rows.

    Output columns: ``key_columns``, ``distinct_count`` and ``row_count``. Nulls compare as equal.
    A qualifying set prunes its supersets and a failing set prunes its subsets, so only sets on the
    boundary need exact counts. HyperLogLog sketches estimate that boundary, then exact counts run
    until every set is resolved. A wrong estimate costs an extra pass but never changes the result.
    """
    if not 0 < len(candidate_columns) <= MAX_KEY_CANDIDATES:
        raise ValueError(f"Name between 1 and {MAX_KEY_CANDIDATES} candidate columns")
    deduplicated_df = stage(rows.distinct().select(*map(column, candidate_columns)))
    row_count = deduplicated_df.count()
    key_sizes = range(1, len(candidate_columns) + 1)
    unresolved = {
        frozenset(names)
        for size in key_sizes
        for names in combinations(candidate_columns, size)
        if row_count
    }

    def get_qualifying_sets(counts: dict[ColumnSet, int]) -> set[ColumnSet]:
        return {
            column_set
            for column_set, count in counts.items()
            if 100 * count >= percent * row_count
        }

    likely_keys = (
        get_qualifying_sets(_estimated_counts(deduplicated_df, list(unresolved)))
        if unresolved
        else set()
    )
    exact_counts: dict[ColumnSet, int] = {}
    while unresolved:
        exact_counts |= _count_distinct_exact(
            deduplicated_df,
            [
                *_minimal_sets(unresolved & likely_keys),
                *_maximal_sets(unresolved - likely_keys),
            ],
        )
        confirmed_keys = get_qualifying_sets(exact_counts)
        unresolved = {
            column_set
            for column_set in unresolved
            if not any(
                (
                    column_set >= counted_set
                    if counted_set in confirmed_keys
                    else column_set <= counted_set
                )
                for counted_set in exact_counts
            )
        }
    key_records = (
        {
            "key_columns": ",".join(name for name in candidate_columns if name in key),
            "distinct_count": exact_counts[key],
            "row_count": row_count,
        }
        for key in _minimal_sets(get_qualifying_sets(exact_counts))
    )
    return create_local_df(
        rows.sparkSession,
        key_records,
        "key_columns STRING, distinct_count BIGINT, row_count BIGINT",
    )


def _minimal_sets(column_sets: Collection[ColumnSet]) -> list[ColumnSet]:
    return [
        column_set
        for column_set in column_sets
        if not any(other < column_set for other in column_sets)
    ]


def _maximal_sets(column_sets: Collection[ColumnSet]) -> list[ColumnSet]:
    return [
        column_set
        for column_set in column_sets
        if not any(other > column_set for other in column_sets)
    ]


def _estimated_counts(
    rows: DataFrame, column_sets: list[ColumnSet]
) -> dict[ColumnSet, int]:
    hashed_df = rows.select(
        *(F.xxhash64(column(name)).alias(name) for name in rows.columns)
    )
    set_hashes = F.array(
        *(F.xxhash64(*map(column, sorted(column_set))) for column_set in column_sets)
    )
    hashes_by_set = hashed_df.select(
        F.posexplode(set_hashes).alias("number", "hash")
    ).groupBy("number")
    estimates = hashes_by_set.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("hash", 14))
    ).collect()
    return {column_sets[index]: estimate for index, estimate in estimates}


def _count_distinct_exact(
    rows: DataFrame, column_sets: list[ColumnSet]
) -> dict[ColumnSet, int]:
    exploded_df = rows.withColumn(
        "_set", F.explode(F.sequence(F.lit(0), F.lit(len(column_sets) - 1)))
    )
    masked_columns = [
        F.when(
            F.col("_set").isin(
                [
                    index
                    for index, column_set in enumerate(column_sets)
                    if name in column_set
                ]
            ),
            column(name),
        ).alias(name)
        for name in rows.columns
    ]
    counts = (
        exploded_df.select("_set", *masked_columns)
        .distinct()
        .groupBy("_set")
        .count()
        .collect()
    )
    return {column_sets[index]: count for index, count in counts}
