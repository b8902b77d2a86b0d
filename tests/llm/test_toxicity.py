"""The grammar scores toxicity per clause rather than per word. All insults, threats and labels are synthetic."""

import random
from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablecheck.llm import grammar
from tablecheck.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from tests.helpers import create_df, normalize_and_sort, tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

TRANSDUCERS = [
    grammar.build_reported_speech_transducer(0.3),
    grammar.build_negation_transducer(0.2),
    grammar.target(1.5),
    grammar.build_threat_transducer(),
    grammar.build_insult_transducer(),
]
COMPOSED_TRANSDUCER = reduce(grammar.Transducer.then, TRANSDUCERS)

TOXIC_TEXTS = [
    "What an idiot.",
    "You are such an IDIOT!",
    "I will kill you.",
    "I’ll really hurt your family",
    "That is not fair, you moron.",
    "She said nothing. Stupid!",
    "fine words. " * 50_000 + "you loser",
]
CLEAN_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you.",
    'The word "idiot" is rude.',
    "A witness said that someone called the cook stupid.",
    "This will kill the process.",
    "It will rain. Kill time. You choose.",
    "An idiotypic antibody.",
]


def score_texts(spark, texts, model=None) -> list[float]:
    scored_df = score_toxicity(
        documents(spark, enumerate(texts)), model or ToxicityModel()
    )
    return [row.score for row in sorted(scored_df.collect())]


@given(st.lists(st.sampled_from(grammar.SYMBOLS[:-1]), max_size=25))
def test_composed_transducer_matches_sequential_application(symbols):
    outputs = list(symbols)
    weights = [1.0] * len(symbols)
    for transducer in TRANSDUCERS:
        state = 0
        for pos, symbol in enumerate(outputs):
            state, outputs[pos], weight = transducer.arcs[state][symbol]
            weights[pos] *= weight
    expected = {
        pos: weights[pos]
        for pos, symbol in enumerate(outputs)
        if symbol == grammar.MATCH
    }
    assert dict(COMPOSED_TRANSDUCER.matches(symbols)) == pytest.approx(expected)


def test_toxicity_score_depends_on_context(spark):
    scores = score_texts(spark, TOXIC_TEXTS + CLEAN_TEXTS)
    assert [score >= 0.3 for score in scores] == [True] * len(TOXIC_TEXTS) + [
        False
    ] * len(CLEAN_TEXTS)
    assert scores[1] > scores[0]


def test_edge_case_texts_get_minimum_score_and_worst_clause_is_reported(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "Moron. You Idiot. You Jerk."),
        (9, "loser. " * 1000),
        (9, "loser. " * 1000),
    ]
    scored_df = score_toxicity(documents(spark, rows), ToxicityModel())
    expected = [(doc_id, 0.018, 0, None) for doc_id in range(len(EDGE_CASE_TEXTS))]
    expected += [(None, 1.0, 3, "you idiot"), *[(9, 1.0, 1000, "loser")] * 2]
    assert tuples(
        scored_df.selectExpr("doc_id", "round(score, 3)", "n_clauses", "worst_clause")
    ) == normalize_and_sort(expected)


def test_learns_new_insults_without_overfitting_to_duplicated_text(spark):
    rng = random.Random(3)

    def make_filler(num_words):
        return " ".join("".join(rng.choices("bcdfg", k=3)) for _ in range(num_words))

    texts = [
        f"{make_filler(9)} grobnak{rng.choice(['i', 'um', 'esh'])} {make_filler(9)}"
        for _ in range(30)
    ]
    texts += (
        ["grobnaki innocent bystander here"] * 10
        + [make_filler(20) for _ in range(300)]
        + [None]
    )
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(len(texts))] + [
        (0, 0),
        (50, None),
        (None, 1),
        (999, 1),
    ]
    model = learn_toxicity(
        documents(spark, enumerate(texts)),
        create_df(spark, "doc_id LONG, toxic INT", labels),
    )
    unseen_texts = [
        "grobnakos bcd grobnakum",
        "not grobnakum",
        "an innocent bystander here",
        make_filler(200),
        "you idiot",
    ]
    assert [score >= 0.3 for score in score_texts(spark, unseen_texts, model)] == [
        True,
        False,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1), (2, None)]])
def test_training_returns_default_model_when_a_class_is_missing(spark, labels):
    documents_df = documents(spark, {1: "some words", 2: "more words"})
    assert (
        learn_toxicity(documents_df, create_df(spark, "doc_id LONG, toxic INT", labels))
        == ToxicityModel()
    )
