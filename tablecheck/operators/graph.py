"""Graph algorithms whose iteration count grows logarithmically with path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.operators.skew import salted_lookup_join
from tablecheck.sources.frames import union_all
from tablecheck.sources.scratch import stage


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each node to the terminal node of its chain, which has no outgoing edge.

    ``edges`` has two non-null columns: a unique source node and its target. The result has one
    row per edge: ``node``, the terminal node ``end`` and the ``depth`` in edges. The last two are
    null if the path enters a cycle.

    Uses pointer jumping: each iteration extends every active path by the path of its end node,
    doubling its length. An iteration reads only the previous iteration's output, so its cost scales
    with the active paths, and a few long chains do not cause the many short ones to be reshuffled.
    """
    initial_state = {"depth": F.lit(1).cast("long"), "done": F.lit(False)}
    active = lookup = stage(edges.toDF("node", "end").withColumns(initial_state))
    resolved = []
    active_count = active.count()
    while active_count:
        next_hops = lookup.toDF("end", "next_end", "next_depth", "next_done")
        extended = stage(
            salted_lookup_join(active, next_hops, ["end"], "left").select(
                "node",
                F.coalesce("next_end", "end").alias("end"),
                (F.col("depth") + F.coalesce("next_depth", F.lit(0))).alias("depth"),
                F.coalesce("next_done", F.lit(True)).alias("done"),
                F.col("end").alias("via"),
                "next_depth",
            )
        )
        paths = extended.drop("via", "next_depth")
        resolved.append(paths.filter("done"))
        active = paths.filter("NOT done")
        # Of the previously resolved paths, only those joined in this iteration can be reached again.
        reachable = extended.filter("done AND next_depth IS NOT NULL").select(
            "via", "end", "next_depth", "done"
        )
        lookup = paths.union(reachable.distinct())
        previous_count = active_count
        active_count = active.count()
        # No progress means the remaining paths enter cycles: a terminating chain would have resolved at least one node.
        if active_count == previous_count:
            break
    is_resolved = F.col("done")
    return union_all([active, *resolved]).select(
        "node",
        F.when(is_resolved, F.col("end")).alias("end"),
        F.when(is_resolved, F.col("depth")).alias("depth"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node in it) and the component's ``size``.

    ``edges`` has two non-null columns. Nodes with only self-loops are excluded. Implements the
    alternating star contraction of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), in which the number of edges never grows.
    """
    non_loop_edges = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    edges = stage(
        non_loop_edges.select(
            F.greatest("one", "other").alias("high"),
            F.least("one", "other").alias("low"),
        )
    )
    while not _has_converged(edges):
        edges = stage(_small_star(stage(_large_star(edges))))

    sizes = edges.groupBy("low").agg((F.count("*") + 1).alias("size"))
    leaves = salted_lookup_join(edges, sizes, ["low"]).select("high", "low", "size")
    return leaves.union(sizes.select("low", "low", "size")).toDF(
        "node", "component", "size"
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbour, if it has one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = salted_lookup_join(edges, _get_min_neighbours(edges), ["high"])
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the contraction is complete: every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("lower"), F.count("*").alias("degree")
    )
    return degrees.filter("lower > 0 AND degree > 1").isEmpty()
