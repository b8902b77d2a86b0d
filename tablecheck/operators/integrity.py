"""Cross-row integrity checks: foreign keys, master data, hierarchies, running balances and sequences."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.functions.columns import all_not_null, any_of, column, to_load_date
from tablecheck.model import LOAD_DATE
from tablecheck.operators.graph import resolve_chains
from tablecheck.operators.ordered import with_running_totals
from tablecheck.operators.skew import salted_lookup_join
from tablecheck.sources.frames import union_all
from tablecheck.sources.scratch import stage


def flag_orphans(
    child_df: DataFrame,
    row_id_column: str,
    parents: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Return ``row_id_column`` and one flag per parent for rows with at least one unmatched foreign key.

    ``parents`` maps each flag name to a parent DataFrame and its join key with ``child_df``. The first scan
    collects the distinct values of all keys, so only those are compared with the parents. The second scan
    flags the rows and avoids shuffling them when few keys are unmatched.
    """
    key_columns = list(
        dict.fromkeys(name for _, join_keys in parents.values() for name in join_keys)
    )
    key_structs = [
        F.struct(
            F.lit(flag).alias("_flag"),
            *(
                F.when(F.lit(name in join_keys), column(name)).alias(name)
                for name in key_columns
            )
        )
        for flag, (_, join_keys) in parents.items()
    ]
    all_keys_df = child_df.select(
        F.inline(F.array(*key_structs)), F.lit(False).alias("_known")
    )
    for flag, (parent_df, join_keys) in parents.items():
        parent_keys_df = parent_df.select(
            F.lit(flag).alias("_flag"),
            *map(column, join_keys),
            F.lit(True).alias("_known")
        )
        all_keys_df = all_keys_df.unionByName(parent_keys_df, allowMissingColumns=True)
    unmatched_df = stage(
        all_keys_df.groupBy("_flag", *map(column, key_columns))
        .agg(F.max("_known").alias("_any"))
        .filter("NOT _any")
    )

    flagged_df = projected_df = child_df.select(
        *map(column, dict.fromkeys([row_id_column, *key_columns]))
    )
    for flag, (_, join_keys) in parents.items():
        orphan_keys_df = unmatched_df.filter(
            (F.col("_flag") == flag) & all_not_null(join_keys)
        ).select(*map(column, join_keys))
        flagged_df = salted_lookup_join(
            flagged_df,
            orphan_keys_df.withColumn(flag, F.lit(True)),
            join_keys,
            "left",
            probed=projected_df,
        )
    return (
        flagged_df.fillna(False, list(parents))
        .filter(any_of(map(column, parents)))
        .select(row_id_column, *parents)
    )


def filter_by_master_as_of(
    df: DataFrame,
    master_df: DataFrame,
    keys: Sequence[str],
    condition: Column,
    date_column: str = LOAD_DATE,
) -> DataFrame:
    """Return rows whose master data met ``condition`` as of their load date, adding ``master_load_date``.

    Each row is matched to the master records for its key with the latest load date on or before its
    own. At least one of those records must meet the condition. Both sides are aggregated to one row
    per key and date, which bounds the window size by the number of dates. The master results are
    then forward-filled and equi-joined back to the input rows.
    """
    join_keys = [*keys, "_day"]
    dated_df, master_versions_df = (
        source_df.withColumn("_day", to_load_date(date_column)).filter(
            all_not_null(join_keys)
        )
        for source_df in (df, master_df)
    )
    lookup_keys_df = dated_df.select(
        *join_keys, F.lit(None).alias("_holds"), F.lit(True).alias("_asked")
    )
    master_status_df = master_versions_df.select(
        *join_keys, F.coalesce(condition, F.lit(False)), F.lit(False)
    )
    as_of_window = Window.partitionBy(*keys).orderBy("_day")
    matches_df = (
        lookup_keys_df.union(master_status_df)
        .groupBy(join_keys)
        .agg(F.max("_holds").alias("_holds"), F.max("_asked").alias("_asked"))
        .withColumn(
            "master_load_date",
            F.max(F.when(F.col("_holds").isNotNull(), F.col("_day"))).over(
                as_of_window
            ),
        )
        .withColumn("_holds", F.last("_holds", ignorenulls=True).over(as_of_window))
        .filter("_asked AND _holds")
    )
    return salted_lookup_join(dated_df, matches_df, join_keys).select(
        *map(column, df.columns), "master_load_date"
    )


def find_dependency_violations(
    df: DataFrame, keys: Sequence[str], dependent_column: str
) -> DataFrame:
    """Return rows that violate the functional dependency of ``dependent_column`` on ``keys``.

    A violation is a value that differs from the majority value for its key. Adds ``usual_value``,
    ``usual_rows`` and ``key_rows``. Nulls are ignored, and a key is checked only if more than half
    of its rows share one value.
    """
    non_null_df = df.filter(all_not_null([*keys, dependent_column]))
    conflicting_keys_df = (
        non_null_df.groupBy(*keys, dependent_column)
        .agg(F.count("*").alias("_rows"))
        .groupBy(*keys)
        .agg(
            F.max_by(column(dependent_column), "_rows").alias("usual_value"),
            F.max("_rows").alias("usual_rows"),
            F.sum("_rows").alias("key_rows"),
        )
        .filter("usual_rows < key_rows AND 2 * usual_rows > key_rows")
    )
    violations_df = salted_lookup_join(non_null_df, conflicting_keys_df, keys).filter(
        column(dependent_column) != F.col("usual_value")
    )
    return violations_df.select(
        *map(column, df.columns), "usual_value", "usual_rows", "key_rows"
    )


def classify_parent_chains(df: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Classify each row's parent chain, returning ``key``, ``outcome``, ``end`` and ``depth``.

    ``key`` must be unique and non-null. Rows without a parent are excluded. A chain is ``ROOTED`` if it
    ends at a row without a parent, ``DANGLING`` if it ends at a nonexistent ID, and ``CIRCULAR`` otherwise.
    """
    edges_df = stage(
        df.select(column(key).alias("node"), column(parent_key).alias("parent"))
    )
    roots_df = edges_df.filter("parent IS NULL").select(
        F.col("node").alias("end"), F.lit("ROOTED").alias("rooted")
    )
    chains_df = salted_lookup_join(
        resolve_chains(edges_df.filter("parent IS NOT NULL")), roots_df, ["end"], "left"
    )
    outcome = F.when(F.col("end").isNull(), "CIRCULAR").otherwise(
        F.coalesce("rooted", F.lit("DANGLING"))
    )
    return chains_df.select(
        F.col("node").alias(key),
        outcome.alias("outcome"),
        "end",
        F.col("depth").cast("int"),
    )


def find_invalid_rows_and_descendants(
    df: DataFrame, key: str, parent_key: str, is_invalid: Column
) -> DataFrame:
    """Return ``key``, ``cause`` (the nearest invalid row) and ``depth`` for invalid rows and their descendants.

    ``key`` must be unique and non-null. The parent edges of invalid rows are removed so that each
    traversal stops at the nearest invalid ancestor.
    """
    invalid_flag = F.coalesce(is_invalid, F.lit(False)).alias("bad")
    edges_df = stage(
        df.select(
            column(key).alias("node"), column(parent_key).alias("parent"), invalid_flag
        )
    )
    invalid_df = edges_df.filter("bad").select(F.col("node").alias("end"))
    chains_df = resolve_chains(
        edges_df.filter("NOT bad AND parent IS NOT NULL").drop("bad")
    )
    descendants_df = salted_lookup_join(
        chains_df.filter("end IS NOT NULL"), invalid_df, ["end"], "left_semi"
    )
    return (
        descendants_df.select("node", "end", F.col("depth").cast("int"))
        .union(invalid_df.select("end", "end", F.lit(0)))
        .toDF(key, "cause", "depth")
    )


def find_overdrafts(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], amount: Column
) -> DataFrame:
    """Return rows where the running balance for a key goes from non-negative to negative.

    Adds ``balance_before`` and ``balance_after``. Every balance starts at zero.
    """
    return (
        with_running_totals(df, keys, order_by, amount, "balance")
        .withColumn("balance_after", F.col("balance_before") + amount)
        .filter((F.col("balance_before") >= 0) & (F.col("balance_after") < 0))
        .drop("balance_total")
    )


def find_sequence_gaps(df: DataFrame, sequence_column: str) -> DataFrame:
    """Return the maximal ranges of missing integers between a column's minimum and maximum.

    Output columns: ``first_missing``, ``last_missing`` and ``missing_count``. Values are packed into
    64-bit bitmaps before the shuffle and decoded into consecutive runs afterwards. Gaps are found
    within blocks of 2^16 values, then between those blocks within blocks of 2^32, and so on. This
    limits each window partition to 65,536 rows regardless of the value distribution.
    """
    value = column(sequence_column).cast("long")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
    bitmaps_df = (
        df.filter(value.isNotNull())
        .groupBy(value.bitwiseAND(-64).alias("base"))
        .agg(F.bit_or(bit_mask).alias("bits"))
    )

    def find_run_boundaries(shifted_bits: Column) -> Column:
        boundary_bits = F.col("bits").bitwiseAND(F.bitwise_not(shifted_bits))
        return F.filter(
            F.sequence(F.lit(0), F.lit(63)),
            lambda position: F.getbit(boundary_bits, position) == 1,
        )

    runs = F.arrays_zip(
        find_run_boundaries(F.shiftleft("bits", 1)).alias("first"),
        find_run_boundaries(F.shiftrightunsigned("bits", 1)).alias("last"),
    )
    ranges_df = bitmaps_df.select("base", F.inline(runs)).selectExpr(
        "base + first AS first", "base + last AS last"
    )

    gap_candidate_dfs = []
    for block_mask in (-(2**16), -(2**32), -(2**48), 0):
        block_ranges_df = ranges_df.withColumn(
            "block", F.col("first").bitwiseAND(block_mask)
        )
        next_start = F.lead("first").over(Window.partitionBy("block").orderBy("first"))
        gap_candidate_dfs.append(
            block_ranges_df.select("last", next_start.alias("following"))
        )
        ranges_df = block_ranges_df.groupBy("block").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    return (
        union_all(gap_candidate_dfs)
        .filter("following - 1 > last")
        .selectExpr("last + 1 AS first_missing", "following - 1 AS last_missing")
        .withColumn("missing_count", F.col("last_missing") - F.col("first_missing") + 1)
    )
