"""Test that skew-safe operators match their plain equivalents and split hot keys across partitions."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablecheck.operators import ordered, skew
from tablecheck.operators.skew import salted_lookup_join
from tablecheck.sources.scratch import checkpoint
from tests.helpers import executed_plan, create_df, normalize_and_sort, settings, tuples


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows are identical and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 1000)
    return spark.range(30_000, numPartitions=8).select(
        key.cast("int").alias("key"), F.lit("x").alias("salt")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )


@pytest.fixture
def events(spark, monkeypatch):
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    rng = random.Random(3)
    keys = ["hot"] * 12 + [None] * 6 + list("abcz")
    amounts = [*range(-40, 40), None]
    rows = [
        (rng.choice(keys), rng.choice([1, 1, 1, 2, None]), n, rng.choice(amounts))
        for n in range(900)
    ]
    return create_df(spark, "key STRING, tick INT, id INT, amount BIGINT", rows)


def largest_share(df, group_col) -> float:
    sizes = [count for _, count in df.groupBy(group_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, lookup, how):
    salted_df = salted_lookup_join(facts, lookup, ["key"], how)
    expected_df = facts.join(lookup, "key", how)
    assert salted_df.columns == expected_df.columns
    assert tuples(salted_df) == tuples(expected_df)


@pytest.mark.parametrize("hot", ["key = 7", "key IS NULL"])
def test_salted_join_spreads_hot_key_across_partitions(facts, lookup, hot):
    def get_max_partition_share(joined_df):
        return largest_share(
            joined_df.withColumn("task", F.spark_partition_id()).filter(hot), "task"
        )

    assert get_max_partition_share(facts.join(lookup, "key", "left")) == 1
    assert (
        get_max_partition_share(salted_lookup_join(facts, lookup, ["key"], "left"))
        <= 0.51
    )


def test_salted_join_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        salted_lookup_join(facts, lookup, ["key"], "full")


def test_running_totals_match_plain_window_and_split_hot_key(events, monkeypatch):
    checkpoints = []
    monkeypatch.setattr(
        ordered,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    amount = F.coalesce("amount", F.lit(0))
    key_window = Window.partitionBy("key")
    expected_df = events.select(
        "*",
        F.sum(amount).over(key_window.orderBy("tick", "id")) - amount,
        F.sum(amount).over(key_window),
    )
    assert tuples(
        ordered.with_running_totals(
            events, ["key"], ["tick", "id"], F.col("amount"), "sum"
        )
    ) == tuples(expected_df)
    assert largest_share(checkpoints[-1].filter("key = 'hot'"), "_range") < 0.6
    assert tuples(checkpoints[-1].select("key").distinct()) == [("hot",), (None,)]


@pytest.mark.parametrize("block_rows", [1, 7, 10, 100_000])
def test_trailing_sums_match_plain_window(events, block_rows):
    key_window = Window.partitionBy("key").orderBy("tick", "id")
    expected_df = events.select(
        "*",
        F.row_number().over(key_window) - 1,
        F.sum("amount").over(key_window.rowsBetween(-7, -1)),
    )
    actual_df = ordered.with_trailing_sums(
        events, ["key"], ["tick", "id"], {"recent": F.col("amount")}, 7, block_rows
    )
    assert tuples(actual_df) == tuples(expected_df)


def test_exact_percentiles_match_nearest_rank_reference(events):
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    amounts_by_key = {}
    for key, _, _, amount in tuples(events.filter("amount IS NOT NULL")):
        amounts_by_key.setdefault(key, []).append(amount)
    expected = [
        (
            key,
            len(amounts),
            *(
                sorted(amounts)[math.ceil(len(amounts) * percent / 100) - 1]
                for percent in percentiles.values()
            ),
        )
        for key, amounts in amounts_by_key.items()
    ]
    assert tuples(
        ordered.compute_exact_percentiles(events, ["key"], "amount", percentiles)
    ) == normalize_and_sort(expected)


def test_latest_per_key_applies_group_limit_before_shuffle(events):
    pre_shuffle_plan = executed_plan(
        ordered.get_latest_per_key(events, ["key"], ["tick", "id"])
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
