"""Test the jobs on the sample corpus and empty tables, and the pipeline on synthetic edge cases."""

import hashlib
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablecheck.llm import jobs
from tablecheck.llm.documents import get_tokenizer_path
from tablecheck.llm.sql import get_job_sql
from tablecheck.sources.scratch import stage
from tests.helpers import assert_same_table, query, tuples
from tests.llm.corpora import index_by_id, documents

TABLES = ["documents", "labels", "benchmark", "pages", "embeddings"]
JOBS = [
    jobs.toxicity_scores,
    jobs.near_duplicate_classes,
    jobs.document_languages,
    jobs.section_token_counts,
    jobs.repeated_passages,
    jobs.nearest_embeddings,
    jobs.token_digests,
    jobs.url_verdicts,
    jobs.deduplicated_lines,
    jobs.benchmark_leaks,
    corpus_pipeline.run,
]


def table(data_dir, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def is_held_out(row: dict) -> bool:
    return zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2


@pytest.mark.parametrize(
    "job",
    [jobs.near_duplicate_classes, jobs.repeated_passages, jobs.nearest_embeddings],
)
def test_exact_jobs_match_reference_sql(spark, sample_dir, job):
    assert_same_table(
        job(spark, sample_dir), query(sample_dir, get_job_sql(job.__name__))
    )


def test_url_rules_match_reference_sql(spark, sample_dir):
    rule_exprs = [
        "page_id",
        "host",
        "path",
        "rule",
        "IF(rule IS NULL, NULL, verdict) AS verdict",
    ]
    actual_df = jobs.url_verdicts(spark, sample_dir).selectExpr(*rule_exprs)
    assert_same_table(actual_df, query(sample_dir, get_job_sql("url_verdicts")))


def test_token_digests_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(jobs.WORD_VOCABULARY_FILE)))
    expected = {}
    for row in table(small_dir, "documents"):
        token_ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        expected[row["doc_id"]] = (
            len(token_ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )
    assert index_by_id(jobs.token_digests(spark, small_dir)) == expected


def test_language_detection_accuracy_on_held_out_documents(spark, sample_dir):
    actual = index_by_id(
        jobs.document_languages(spark, sample_dir)
        .filter("held_out")
        .select("doc_id", "lang_pred")
    )
    expected = {
        row["doc_id"]: (row["lang"],)
        for row in table(sample_dir, "documents")
        if is_held_out(row)
    }
    assert actual.keys() == expected.keys()
    assert len(actual.items() & expected.items()) >= 0.99 * len(expected)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"]
        for row in table(data_dir, "labels")
        if is_held_out(row)
    }
    flagged_ids = (
        index_by_id(
            jobs.toxicity_scores(spark, data_dir).filter("predicted = 1")
        ).keys()
        & labels.keys()
    )
    true_positives = sum(labels[doc_id] for doc_id in flagged_ids)
    assert true_positives >= 0.9 * len(flagged_ids) and true_positives >= 0.9 * sum(
        labels.values()
    )


@pytest.mark.parametrize(
    ("job", "name", "wrong"),
    [
        (jobs.toxicity_scores, "labels", {"toxic": 1}),
        (jobs.document_languages, "documents", {"lang": "xx"}),
    ],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, small_dir, tmp_path, job, name, wrong
):
    for dataset in ("documents", "labels"):
        rows = [
            row | wrong if dataset == name and is_held_out(row) else row
            for row in table(small_dir, dataset)
        ]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{dataset}.parquet")
    assert tuples(job(spark, str(tmp_path))) == tuples(job(spark, small_dir))


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_produce_empty_results(spark, small_dir, tmp_path, job):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert job(spark, str(tmp_path)).collect() == []


def test_each_stage_drops_only_targeted_documents(spark, small_dir):
    """Use synthetic documents built from words randomly drawn from the sample corpus."""
    rng, words_by_lang = random.Random(9), {}
    for row in table(small_dir, "documents"):
        words_by_lang.setdefault(row["lang"], []).extend(row["text"].split())

    def sample_doc_text(num_words=80, lang="en"):
        return " ".join(rng.choices(words_by_lang[lang], k=num_words))

    clean_rows = [
        (doc_id, sample_doc_text(lang=lang), lang)
        for doc_id, lang in enumerate([*words_by_lang] * 15)
    ]
    clean_rows += [(70, sample_doc_text(), None), (71, sample_doc_text(50_000), "en")]
    original = next(row[1] for row in clean_rows if row[2] == "en")
    unique_line = sample_doc_text()
    edge_cases = [
        (100, None),
        (101, ""),
        (102, "12 34 !"),
        (103, original),
        (104, f"{unique_line}\n{original}"),
    ]
    edge_cases += [
        (105, f"{original} the"),
        (106, f"{sample_doc_text()} {table(small_dir, 'benchmark')[2]['text']}"),
        (None, sample_doc_text()),
    ]
    rows = [*clean_rows, clean_rows[0], *((*row, "en") for row in edge_cases)]
    schema = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
    docs_df = documents(spark, [(*row, None, None) for row in rows], schema)

    expected_ids = {row[0] for row in rows}
    expected_dtypes = docs_df.dtypes
    for (_, step), dropped_ids in zip(
        corpus_pipeline.STAGES, [{None, 100, 101, 102}, {103}, {105}, {106}]
    ):
        docs_df = stage(step(spark, docs_df, small_dir))
        expected_ids = expected_ids - dropped_ids
        assert (index_by_id(docs_df).keys(), docs_df.dtypes) == (
            expected_ids,
            expected_dtypes,
        )
    assert index_by_id(docs_df.select("doc_id", "text", "n_chars"))[104] == (
        unique_line,
        len(unique_line),
    )
    assert (
        index_by_id(
            corpus_pipeline.STAGES[-1][1](spark, docs_df, small_dir).filter(
                "n_tokens > 0"
            )
        ).keys()
        == expected_ids
    )


@pytest.mark.parametrize("step", [step for _, step in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_keep_one_row_per_id_for_null_and_empty_texts(
    spark, small_dir, step
):
    docs_df = documents(
        spark, [(1, None), (2, None), (3, ""), (3, ""), (4, " "), (None, "no id")]
    )
    assert index_by_id(step(spark, docs_df, small_dir)).keys() == {1, 2, 3, 4}
