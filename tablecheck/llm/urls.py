"""Filter pages by URL rules, and classify the remaining hosts by link-based trust scores.

Trust propagates forward from trusted hosts (Gyöngyi et al., "Combating Web Spam with TrustRank", 2004).
Distrust propagates backward from blocked hosts, because linking to spam is a spam signal, while being
linked from spam is not (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.operators.skew import Salting, salted_lookup_join
from tablecheck.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
IP_ADDRESS_PATTERN = r"^[0-9.:]+$"
MAX_HOST_LABELS = 127

STEPS_PER_STAGE = 4


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    threshold: float = 0.01,
    damping: float = 0.85,
    steps: int = 20,
    parent_weight: float = 1.0,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust`` per page.

    ``pages`` has columns ``page_id``, ``url`` and ``html``. ``rules`` has ``host``, ``path`` and ``verdict``
    (allow or block). A rule matches pages on its host and all subdomains by path prefix. The longest
    matching rule applies, and block takes precedence on ties. A page with no matching rule is blocked if
    its host's distrust exceeds its trust by more than ``threshold``.

    A host is a seed if the rules give a majority of its pages the same verdict. Hosts that are linked to
    but not crawled use the verdict for their root path. Edges are weighted by the number of linking pages.
    Each host is also connected to its parent domain in both directions with weight ``parent_weight``, so
    that new subdomains inherit the site's reputation.

    A URL that is null or has no ``://`` gets an empty host and path, is excluded from the graph and is allowed.
    Null HTML yields no links, and rules containing a null are ignored. Null and duplicate ids pass through.
    """
    url_parts = [
        F.coalesce(F.regexp_extract("url", HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    ]
    linked_hosts = F.array_distinct(
        F.transform(
            F.regexp_extract_all("html", F.lit(LINKED_HOST_PATTERN), 1),
            _lowercase_ascii,
        )
    )
    parsed = stage(
        pages.select(
            "page_id", _lowercase_ascii(url_parts[0]), url_parts[1], linked_hosts
        ).toDF("page_id", "host", "path", "to")
    )
    edges = stage(_build_host_edges(parsed.filter("host != ''"), parent_weight))
    paths = parsed.drop("to")

    crawled_hosts = paths.select("host").filter("host != ''").distinct()
    uncrawled_hosts = edges.select(F.col("target").alias("host")).subtract(
        crawled_hosts
    )
    host_rules = stage(
        _match_rules_to_hosts(crawled_hosts.union(uncrawled_hosts), rules)
    )
    root_pages = uncrawled_hosts.join(host_rules, "host").withColumn("path", F.lit("/"))
    pages_with_rules = salted_lookup_join(
        paths.drop("page_id"), host_rules, ["host"]
    ).unionByName(root_pages)
    majority_flags = [
        (2 * F.count_if(F.col("verdict") == label) > F.count("*")).cast("double")
        for label in (ALLOW, BLOCK)
    ]
    seeds = (
        _with_longest_rule(pages_with_rules)
        .groupBy("host")
        .agg(*majority_flags)
        .toDF("host", "trust", "distrust")
    )

    hosts = stage(
        propagate_trust(edges, seeds, damping, steps).join(host_rules, "host", "full")
    )
    scored = _with_longest_rule(
        salted_lookup_join(paths, hosts, ["host"], "left")
    ).fillna(0.0, ["trust", "distrust"])
    link_verdict = F.when(
        F.col("distrust") - F.col("trust") > threshold, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce("verdict", link_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from a seed, using personalised PageRank.

    ``edges`` has a ``source``, a ``target`` and a positive ``weight``; ``seeds`` has a ``host`` and its
    initial ``trust`` and ``distrust``. Scores are in units of one seed, so they do not shrink as the graph
    grows. Both scores propagate in the same joins, and the scores of dangling nodes are not redistributed.
    """
    directions = F.array(
        F.struct(
            F.lit(True).alias("along"),
            F.col("source").alias("host"),
            F.col("target").alias("to"),
        ),
        F.struct(
            F.lit(False).alias("along"),
            F.col("target").alias("host"),
            F.col("source").alias("to"),
        ),
    )
    node_key = ["along", "host"]
    arcs = edges.select(F.inline(directions), "weight")
    arcs = salted_lookup_join(
        arcs, arcs.groupBy(*node_key).agg(F.sum("weight").alias("total")), node_key
    )
    arcs = stage(
        arcs.select(
            *node_key, "to", (damping * F.col("weight") / F.col("total")).alias("share")
        )
    )

    score_by_direction = F.create_map(F.lit(True), "trust", F.lit(False), "distrust")
    restart = seeds.select(
        "host", F.explode(score_by_direction).alias("along", "score")
    ).filter("score > 0")
    restart = scores = stage(
        restart.select(*node_key, ((1 - damping) * F.col("score")).alias("score"))
    )
    # Salt the join to spread a high-degree node's arcs across tasks, replicating its score to each.
    salted_arcs = Salting.probe(arcs, restart, node_key)
    for step in range(1, steps + 1):
        contributions = salted_arcs.join(scores).select(
            "along", "to", F.col("share") * F.col("score")
        )
        scores = (
            restart.union(contributions)
            .groupBy(*node_key)
            .agg(F.sum("score").alias("score"))
        )
        if step % STEPS_PER_STAGE == 0:
            scores = stage(scores)
    # Round to mask floating-point differences caused by summation order.
    totals = [
        F.round(
            F.sum(F.when(F.col("along") == direction, F.col("score")).otherwise(0.0)),
            12,
        )
        for direction in (True, False)
    ]
    return scores.groupBy("host").agg(*totals).toDF("host", "trust", "distrust")


def _lowercase_ascii(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _get_domain_suffixes() -> Column:
    """Return the host's domain suffixes, from the top-level domain to the full host name."""
    label_count = F.least(F.size(F.split("host", r"\.")), F.lit(MAX_HOST_LABELS))
    return F.transform(F.sequence(F.lit(1), label_count), _last_labels)


def _last_labels(count: Column) -> Column:
    return F.call_function("substring_index", F.col("host"), F.lit("."), -count)


def _build_host_edges(pages: DataFrame, parent_weight: float) -> DataFrame:
    links = pages.select(
        F.col("host").alias("source"),
        F.explode("to").alias("target"),
        F.lit(1.0).alias("weight"),
    )
    if parent_weight > 0:
        hosts = (
            pages.select("host")
            .union(links.select("target"))
            .filter(~F.col("host").rlike(IP_ADDRESS_PATTERN))
            .distinct()
        )
        domains = hosts.select(
            "host", F.posexplode(_get_domain_suffixes()).alias("depth", "domain")
        ).filter("depth >= 2")
        domain_parents = domains.select(
            "domain", _last_labels(F.col("depth")).alias("parent")
        ).distinct()
        for endpoints in (("domain", "parent"), ("parent", "domain")):
            links = links.union(
                domain_parents.select(*endpoints, F.lit(float(parent_weight)))
            )
    return (
        links.filter("source != target")
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def _match_rules_to_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` matching each host or its parent domains, highest precedence first."""
    rule_name = F.concat("domain", "path")
    rule = F.struct(
        F.length(rule_name).alias("length"), "verdict", rule_name.alias("name"), "path"
    )
    valid_rules = rules.select(
        _lowercase_ascii(F.col("host")).alias("domain"), "path", "verdict"
    ).dropna()
    matched = salted_lookup_join(
        hosts.withColumn("domain", F.explode(_get_domain_suffixes())),
        valid_rules,
        ["domain"],
    )
    return matched.groupBy("host").agg(
        F.sort_array(F.collect_set(rule), asc=False).alias("rules")
    )


def _with_longest_rule(pages: DataFrame) -> DataFrame:
    longest_match = F.get(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"])), 0
    )
    return pages.withColumns(
        {"rule": longest_match["name"], "verdict": longest_match["verdict"]}
    )
