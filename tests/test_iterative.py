"""Test iterative and level-wise operators against brute-force implementations on adversarial inputs."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tablecheck.operators import integrity, profiling
from tablecheck.operators.graph import connected_components
from tablecheck.operators.outliers import compute_sigma_clipped_bounds
from tests.helpers import create_df, normalize_and_sort, tuples


@pytest.fixture(scope="module")
def parents():
    """Child-to-parent map with chain lengths near powers of two, a hub, even and odd cycles, and paths into them."""
    chains = [
        (0, 130, None),
        (200, 64, -1),
        (300, 17, 402),
        (400, 8, 407),
        (500, 3, 502),
        (600, 1, 600),
    ]
    parents = {}
    for start, length, start_parent in chains:
        parents |= {start: start_parent} | {
            node: node - 1 for node in range(start + 1, start + length)
        }
    return parents | dict.fromkeys(range(700, 800), 64)


def walk_ancestors(parents, node, stop_nodes=()):
    """Return the last ID reached from ``node`` and the number of hops, or ``(None, None)`` for a cycle."""
    for depth in range(len(parents) + 1):
        if node in stop_nodes or parents.get(node) is None:
            return node, depth
        node = parents[node]
    return None, None


def test_classify_parent_chains(spark, parents):
    expected = []
    for node in (node for node, parent in parents.items() if parent is not None):
        end, depth = walk_ancestors(parents, node)
        expected.append(
            (
                node,
                (
                    "CIRCULAR"
                    if end is None
                    else "ROOTED" if end in parents else "DANGLING"
                ),
                end,
                depth,
            )
        )
    df = create_df(spark, "id BIGINT, parent BIGINT", parents.items())
    assert tuples(
        integrity.classify_parent_chains(df, "id", "parent")
    ) == normalize_and_sort(expected)


def test_find_invalid_rows_and_descendants(spark, parents):
    invalid_ids = [3, 100, 405, 600]
    traversals = [
        (node, *walk_ancestors(parents, node, invalid_ids)) for node in parents
    ]
    df = create_df(spark, "id BIGINT, parent BIGINT", parents.items())
    actual_df = integrity.find_invalid_rows_and_descendants(
        df, "id", "parent", F.col("id").isin(invalid_ids)
    )
    assert tuples(actual_df) == normalize_and_sort(
        row for row in traversals if row[1] in invalid_ids
    )


def test_connected_components(spark):
    rng = random.Random(5)
    shuffled_ids = rng.sample(range(100, 220), 120)
    edges = [
        *pairwise(range(70)),
        *pairwise(shuffled_ids),
        *((399, leaf) for leaf in range(300, 350)),
        (900, 900),
    ]
    edges += [
        (rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(110)
    ] * 2
    components = []
    for edge in map(set, edges):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if not nodes & edge] + [
            edge.union(*overlapping)
        ]
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in components
        if len(nodes) > 1
        for node in nodes
    ]
    assert tuples(
        connected_components(create_df(spark, "a INT, b INT", edges))
    ) == normalize_and_sort(expected)


@pytest.mark.parametrize(
    "values",
    [
        [5, 5, None],
        [-(2**63), -(2**63) + 2, -(2**62), 0, 2**62, 2**63 - 3, 2**63 - 1],
        [
            sign * 2**bits + offset
            for sign in (1, -1)
            for bits in (6, 16, 32, 48)
            for offset in (-3, -1, 0, 2)
        ],
        [*range(-200, 200), *random.Random(1).sample(range(65_000, 66_000), 800)],
    ],
)
def test_sequence_gaps(spark, values):
    distinct_ids = sorted(set(values) - {None})
    expected = [
        (low + 1, high - 1, high - low - 1)
        for low, high in pairwise(distinct_ids)
        if high - low > 1
    ]
    df = create_df(spark, "id BIGINT", [(value,) for value in values])
    assert tuples(integrity.find_sequence_gaps(df, "id")) == normalize_and_sort(
        expected
    )


def test_sigma_clipped_bounds_match_exact_arithmetic(spark):
    rng = random.Random(2)
    groups = {
        "heavy tail": [rng.lognormvariate(0, 1.2) for _ in range(300)] + [-500.0],
        "huge": [1e9 + rng.random() for _ in range(60)] + [1e200, -1e15],
        "sums beyond the largest double": [*map(float, range(100)), 1e308, 1e308],
        "both ends of the doubles": [1.7e308, -1.7e308, 5e-324] * 10,
        "tiny": [n * 1e-300 for n in range(40)] + [1e-290, 1.0],
        "clipped into its core": [1.0] * 40 + [10.0**power for power in range(1, 9)],
        "constant": [0.1] * 30,
        "exactly four deviations": [0.0] * 32 + [17.0] * 2,
        "too few": [1.0] * 29,
    }
    expected = []
    for key, values in groups.items():
        inliers, prev_count = list(map(Fraction, values)), 0
        while len(inliers) != prev_count:
            prev_count, mean = len(inliers), sum(inliers) / len(inliers)
            variance = sum((value - mean) ** 2 for value in inliers) / prev_count
            inliers = [
                value for value in inliers if (value - mean) ** 2 <= 16 * variance
            ]
        expected.append(
            (key, len(values), len(inliers), float(min(inliers)), float(max(inliers)))
        )
    invalid = [None, float("nan"), float("inf")]
    df = create_df(
        spark,
        "name STRING, cost DOUBLE",
        [(k, v) for k, values in groups.items() for v in values + invalid],
    )
    assert tuples(
        compute_sigma_clipped_bounds(df, "name", "cost", 4, 30)
    ) == normalize_and_sort(expected[:-1])


@pytest.mark.parametrize("wrong_estimate", [None, 0, 10**9])
def test_minimal_keys_do_not_depend_on_cardinality_estimates(
    spark, monkeypatch, wrong_estimate
):
    if wrong_estimate is not None:
        monkeypatch.setattr(
            profiling,
            "_estimated_counts",
            lambda _, subsets: dict.fromkeys(subsets, wrong_estimate),
        )
    rng = random.Random(4)
    rows = [
        (n if n < 89 else None, n % 10, n // 10 or None, rng.randrange(60))
        for n in range(100)
    ]
    column_sets = [
        indices for size in range(1, 5) for indices in combinations(range(4), size)
    ]
    distinct_counts = {
        indices: len({tuple(row[i] for i in indices) for row in rows})
        for indices in column_sets
    }
    keys = [indices for indices in column_sets if distinct_counts[indices] >= 90]
    expected = [
        (",".join("abcd"[i] for i in key), distinct_counts[key], 100)
        for key in keys
        if not any(set(other) < set(key) for other in keys)
    ]
    actual_df = profiling.find_minimal_unique_keys(
        create_df(spark, "a INT, b INT, c INT, d INT", rows * 2), list("abcd"), 90
    )
    assert tuples(actual_df) == normalize_and_sort(expected)
    assert ("a", 90, 100) in expected
