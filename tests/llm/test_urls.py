"""URL filtering applies explicit rules first and falls back to link graph scores. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from tablecheck.llm.urls import filter_urls, propagate_trust
from tablecheck.operators import skew
from tests.helpers import create_df, normalize_and_sort, settings, tuples
from tests.llm.corpora import index_by_id, documents

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"
RULES_SCHEMA = "host STRING, path STRING, verdict STRING"


def test_scores_match_power_iteration_on_skewed_graph(spark, monkeypatch):
    rng = random.Random(8)
    weights = np.zeros((60, 60))
    for source, target in [
        *((0, n) for n in range(1, 50)),
        *(rng.sample(range(58), 2) for _ in range(90)),
    ]:
        weights[source, target] = rng.randint(1, 5)
    seeds = np.zeros((2, 60))
    seeds[0, [0, 3]], seeds[1, [7, 59]] = 1.0, [0.5, 1.0]
    expected = []
    for adjacency, seed in zip((weights, weights.T), seeds):
        scores = 0.15 * seed
        for _ in range(5):
            scores = 0.15 * seed + 0.85 * scores @ (
                adjacency / adjacency.sum(axis=1, keepdims=True).clip(min=1)
            )
        expected.append(scores)

    edges = [
        (str(source), str(target), weights[source, target])
        for source, target in zip(*np.nonzero(weights))
    ]
    edges = create_df(spark, "source STRING, target STRING, weight DOUBLE", edges)
    seeds_df = create_df(
        spark,
        "host STRING, trust DOUBLE, distrust DOUBLE",
        zip(map(str, range(60)), *seeds),
    )
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = index_by_id(propagate_trust(edges, seeds_df, steps=5))
    assert np.array(
        [actual.get(str(host), (0, 0)) for host in range(60)]
    ).T == pytest.approx(np.array(expected))


def test_distrust_propagates_only_backward_along_links(spark):
    def make_page(host, *targets):
        links = "".join(
            f'<A class="x" HREF="https://{target}/page">text</a>' for target in targets
        )
        return (
            f"https://{host}/",
            f'{"<a <p>filler" * 20_000}<a href="/own">x</a><img src="//spam.test/x">{links}',
        )

    pages = {
        "spam": make_page("spam.test", "victim.test"),
        "farm": make_page("farm.test", "SPAM.test", "unseen.invalid"),
        "feeder": make_page("feeder.test", "farm.test"),
        "new subdomain": make_page("new.farm.test"),
        "victim": make_page("victim.test"),
        "library": make_page("library.test", "news.test"),
        "news": make_page("news.test", "spam.test", "library.test"),
        "alone": make_page("alone.test"),
    }
    rules = [
        ("spam.test", "/", "block"),
        ("invalid", "/", "block"),
        ("library.test", "/", "allow"),
    ]
    pages_df = documents(
        spark,
        [(page_id, *page) for page_id, page in enumerate(pages.values())],
        PAGES_SCHEMA,
    )
    verdicts = index_by_id(
        filter_urls(pages_df, create_df(spark, RULES_SCHEMA, rules), steps=4).select(
            "page_id", "verdict"
        )
    )
    blocked = [
        name for page_id, name in enumerate(pages) if verdicts[page_id] == ("block",)
    ]
    assert blocked == ["spam", "farm", "feeder", "new subdomain"]


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    rules = [
        ("test", "/", "block"),
        ("Ok.test", "/en/", "allow"),
        ("tie.example", "/", "allow"),
    ] * 2
    rules += [
        ("tie.example", "/", "block"),
        (None, "/", "block"),
        ("example", None, "block"),
    ]
    expected = {
        "HTTP://WWW.OK.test/en/A?x=/de#y": (
            "www.ok.test",
            "/en/A",
            "ok.test/en/",
            "allow",
        ),
        "http://ok.test/EN/": ("ok.test", "/EN/", "test/", "block"),
        "http://notok.test/en/": ("notok.test", "/en/", "test/", "block"),
        "x://tie.example/://b.test/\n": (
            "tie.example",
            "/://b.test/\n",
            "tie.example/",
            "block",
        ),
        "https://É.example?to=http://b.test/": ("É.example", "", None, "allow"),
        "file:///etc/": ("", "/etc/", None, "allow"),
        "b.test/no-scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = documents(
        spark,
        [(page_id, url, None) for url in expected for page_id in (1, 1, None)],
        PAGES_SCHEMA,
    )
    result_df = filter_urls(
        pages_df, create_df(spark, RULES_SCHEMA, rules), steps=1
    ).drop("trust", "distrust")
    assert tuples(result_df) == normalize_and_sort(
        (page_id, *row) for row in expected.values() for page_id in (1, 1, None)
    )
