"""Tests for compression-based language identification and low-confidence rejection, using two synthetic languages."""

import random

import pytest

from tablecheck.llm.language import identify_languages, learn_dictionaries
from tests.helpers import normalize_and_sort, tuples
from tests.llm.corpora import index_by_id, documents

LABELLED_SCHEMA = "doc_id LONG, text STRING, lang STRING"
SYLLABLES = {
    "xa": ["ka", "lo", "mi", "tu", "ren"],
    "xb": ["ши", "ро", "да", "ве", "нул"],
}


def generate_text(lang: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (doc_id, generate_text(lang, 60, doc_id), lang)
        for doc_id, lang in enumerate(["xa"] * 8 + ["xb"] * 12)
    ]
    rows += [
        (None, None, "xc"),
        (30, "12 34", "xc"),
        (31, "unlabelled words", None),
        rows[0],
    ]
    return learn_dictionaries(documents(spark, rows, LABELLED_SCHEMA))


def test_learns_only_labelled_alphabetic_text_and_orders_languages_by_frequency(
    dictionaries,
):
    assert list(dictionaries) == ["xb", "xa"]
    assert b"unlabelled" not in b"".join(dictionaries.values())


def test_prediction_uses_full_text(spark, dictionaries):
    texts = {
        1: generate_text("xa", 2),
        2: generate_text("xb", 30).upper(),
        3: generate_text("xb", 2000) + " " + generate_text("xa", 200_000),
    }
    actual = index_by_id(
        identify_languages(documents(spark, texts), dictionaries).drop("margin")
    )
    assert actual == {1: ("xa", False), 2: ("xb", False), 3: ("xa", False)}


def test_rejects_low_margins_and_texts_without_letters(spark, dictionaries):
    rows = [(1, None), (2, ""), (2, ""), (None, "42 + 🔧"), (4, "γεια σου κόσμε")]
    expected = [
        (doc_id, "xb" if doc_id == 4 else "und", 0.0, True) for doc_id, _ in rows
    ]
    assert tuples(
        identify_languages(documents(spark, rows), dictionaries)
    ) == normalize_and_sort(expected)


def test_handles_one_or_zero_dictionaries(spark, dictionaries):
    docs_df = documents(spark, {1: generate_text("xa", 20), 2: "γεια σου κόσμε"})
    single_lang_df = identify_languages(docs_df, {"xa": dictionaries["xa"]})
    assert index_by_id(single_lang_df.drop("margin")) == {
        1: ("xa", False),
        2: ("xa", True),
    }
    assert index_by_id(identify_languages(docs_df, {})) == dict.fromkeys(
        [1, 2], ("und", 0.0, True)
    )


def test_respects_sample_and_dictionary_size_limits(spark):
    rows = [(doc_id, f"common own{chr(0x4E00 + doc_id)}", "xa") for doc_id in range(50)]
    training_df = documents(spark, rows, LABELLED_SCHEMA)
    assert len(learn_dictionaries(training_df, max_examples=7)["xa"].split()) == 8
    assert learn_dictionaries(training_df, words=1) == {"xa": b" common "}
