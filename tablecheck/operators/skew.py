"""Hot key detection and salted lookup joins for skewed data."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.columns import column, make_unique_name

PROBE_FRACTION = 0.01
MIN_PROBE_HITS = 20

# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 4
MAX_SALTS = 16_384


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def build_hot_key_condition(rows: DataFrame, key_hash: Column) -> Column | None:
    """Build a condition matching keys that fill at least half an average shuffle partition, or ``None`` if none do.

    Hot keys are detected from a sample. By definition, there are at most twice as many as there are partitions.
    """
    num_partitions = get_shuffle_partitions(rows)
    sample_counts_df = (
        rows.select(key_hash.alias("hash"))
        .sample(PROBE_FRACTION, seed=0)
        .rollup("hash")
        .count()
    )
    frequent_keys_df = sample_counts_df.filter(
        F.col("count") >= MIN_PROBE_HITS
    ).orderBy(F.desc("count"), "hash")
    counts = dict(frequent_keys_df.take(2 * num_partitions + 1))
    sample_size = counts.pop(None, 0)
    hot_hashes = [
        hash_value
        for hash_value, count in counts.items()
        if 2 * count * num_partitions >= sample_size
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


@dataclass(frozen=True)
class Salting:
    """Salting strategy for joining a table to lookups on ``keys``. Hot keys are detected once and reused.

    Adaptive query execution cannot split a skewed join whose other side comes directly from an aggregation,
    as lookups do. Rows with hot keys are salted instead, and only the lookup rows for those keys are
    replicated across all salts. Sampling affects only the partitioning, never the join result.
    """

    rows: DataFrame
    keys: list[str]
    is_hot: Column | None

    @classmethod
    def probe(
        cls, rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
    ) -> "Salting":
        """Detect the hot keys in ``rows``. ``lookup_df`` is used only for its join key types."""
        return cls(
            rows,
            list(keys),
            build_hot_key_condition(rows, _join_key_hash(rows, lookup_df, keys)),
        )

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        if self.is_hot is None:
            return self.rows.join(lookup_df, self.keys, how)
        num_salts = min(SALTS_PER_TASK * get_shuffle_partitions(self.rows), MAX_SALTS)
        salt_col = make_unique_name("salt", self.rows.columns + lookup_df.columns)
        # Salt by input partition ID: it spreads even identical rows and is stable across task retries.
        salted_df = self.rows.withColumn(
            salt_col,
            F.when(self.is_hot, F.spark_partition_id() % num_salts).otherwise(0),
        )
        replicated_df = lookup_df.withColumn(
            salt_col,
            F.explode(
                F.sequence(F.lit(0), F.when(self.is_hot, num_salts - 1).otherwise(0))
            ),
        )
        return salted_df.join(replicated_df, [*self.keys, salt_col], how).drop(salt_col)


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probed: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on ``keys``, salting hot keys to spread them across tasks.

    ``lookup_df`` must have only a few rows per key, and ``how`` must be ``inner``, ``left``, ``left_semi``
    or ``left_anti``. Hot key detection rereads the join keys, so ``rows`` should be a scan or a
    checkpoint; otherwise, pass one with the same keys as ``probed``. Detection is skipped if Spark
    plans a broadcast join, which needs no shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied lookup rows")
    unsalted_df = rows.join(lookup_df, list(keys), how)
    if _is_broadcast(unsalted_df):
        return unsalted_df
    return replace(
        Salting.probe(rows if probed is None else probed, lookup_df, keys), rows=rows
    ).join(lookup_df, how)


def _is_broadcast(joined: DataFrame) -> bool:
    """Return whether the topmost join in the physical plan runs without a shuffle."""
    ((plan,),) = joined.sparkSession.sql(
        "EXPLAIN SELECT * FROM {joined}", joined=joined
    ).collect()
    join_match = re.search(r"\b(BroadcastHash|ShuffledHash|SortMerge)Join\b", plan)
    return join_match is None or join_match[1] == "BroadcastHash"


def _join_key_hash(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> Column:
    """Hash the join keys after widening them to a common type, so that e.g. INT and BIGINT keys match."""
    key_cols = [column(key) for key in keys]
    widened_schema = rows.select(*key_cols).union(lookup_df.select(*key_cols)).schema
    return F.xxhash64(
        *(column(field.name).cast(field.dataType) for field in widened_schema)
    )
