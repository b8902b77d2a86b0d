"""Anomaly detection for rows whose values are individually common but rarely co-occur."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.operators.skew import salted_lookup_join, get_shuffle_partitions
from tablecheck.sources.scratch import stage

# Pairs that are less than twice as rare as expected by chance are treated as noise.
MIN_ANOMALY_SCORE = 1.0


def score_rare_combinations(
    df: DataFrame, id_col: str, features: Mapping[str, Column]
) -> DataFrame:
    """Score each row by its most anomalous pair of feature values.

    Features should have low cardinality. A pair's score is ``log2(expected / observed)``, where
    ``expected`` is the number of rows that would contain both values if the two features were
    independent, and ``observed`` is first increased by four standard errors. A score of 5 therefore
    means at least 32 times rarer than chance. Single-column anomalies are left to other checks: nulls
    are excluded from pairs, and an individually rare value has too low an expected count to score.

    Returns ``id_col``, ``anomaly_score`` (0 for a normal row) and, for a positive score, the pair
    as ``unusual_values`` with its ``expected_rows`` and ``seen_rows``. Rows are pre-aggregated by
    profile (the combination of all feature values), so only distinct profiles are exploded into pairs.
    """
    # xxhash64 skips nulls, so their positions are hashed too.
    profile_id = F.xxhash64(*features, *(F.col(name).isNull() for name in features))
    features_df = df.select(
        id_col, *(expr.alias(name) for name, expr in features.items())
    )
    row_profiles_df = stage(features_df.withColumn("profile_id", profile_id))
    row_count = row_profiles_df.count()
    labels = {
        name: F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
        for name in features
    }
    profile_counts_df = stage(
        row_profiles_df.groupBy("profile_id", *features).count().withColumns(labels)
    )

    pair_structs = [
        F.struct(F.col(a).alias("one"), F.col(b).alias("other"))
        for a, b in combinations(features, 2)
    ]
    # The profiles are small but expensive to process, so use more partitions than their size suggests.
    repartitioned_df = profile_counts_df.repartition(
        get_shuffle_partitions(df), "profile_id"
    )
    pairs_df = repartitioned_df.select(
        "profile_id", "count", F.inline(F.array(*pair_structs))
    )

    values_df = profile_counts_df.select(
        F.explode(F.array(*features)).alias("label"), "count"
    )
    frequencies_df = values_df.groupBy("label").agg(F.sum("count") / row_count)
    rare_pairs_df = stage(
        pairs_df.groupBy("one", "other")
        .agg(F.sum("count").alias("seen_rows"))
        .join(frequencies_df.toDF("one", "one_share"), "one")
        .join(frequencies_df.toDF("other", "other_share"), "other")
        .withColumn(
            "expected_rows", F.col("one_share") * F.col("other_share") * row_count
        )
        .withColumn(
            "anomaly_score",
            F.log2(F.col("expected_rows") / (F.sqrt("seen_rows") + 2) ** 2),
        )
        .filter(F.col("anomaly_score") >= MIN_ANOMALY_SCORE)
    )
    pair_label = F.concat_ws(", ", "one", "other").alias("unusual_values")
    anomaly = F.struct("anomaly_score", pair_label, "expected_rows", "seen_rows")
    top_anomaly_df = (
        salted_lookup_join(pairs_df, rare_pairs_df, ["one", "other"])
        .groupBy("profile_id")
        .agg(F.max(anomaly).alias("finding"))
    )
    scored_df = salted_lookup_join(
        row_profiles_df, top_anomaly_df, ["profile_id"], "left"
    )
    return scored_df.select(id_col, "finding.*").fillna(0.0, ["anomaly_score"])
