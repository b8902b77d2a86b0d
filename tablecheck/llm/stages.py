"""Pipeline steps that turn raw documents into training tokens. Each takes ``(spark, docs, data_dir)``.

Every step drops rows with a null ``doc_id`` and deduplicates by id, keeping the row with the smallest
text. All steps but the last preserve the input columns, regardless of their names. Empty input
produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.columns import column
from tablecheck.llm.bpe import encode_and_decode
from tablecheck.llm.decontamination import find_contamination
from tablecheck.llm.documents import held_out, deduplicate_by_key, get_tokenizer_path
from tablecheck.llm.jaccard import cluster_similar_documents
from tablecheck.llm.jobs import WORD_VOCABULARY_FILE, read_table
from tablecheck.llm.language import identify_languages, learn_dictionaries
from tablecheck.llm.lines import remove_shared_lines
from tablecheck.sources.scratch import stage

Step = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including those with null text or no letters.

    Language dictionaries are learned from ``docs``. Documents with a null ``lang`` are classified like
    any other, but if ``lang`` is null in every row, no language can be identified.
    """
    docs = deduplicate_by_key(docs)
    return _exclude_documents(
        docs,
        identify_languages(docs, learn_dictionaries(docs.filter(~held_out()))).filter(
            "rejected"
        ),
    )


def delete_shared_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove blocks of lines that appear in earlier documents, and drop documents that become blank.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or blank are kept.
    """
    cleaned_df = remove_shared_lines(
        docs, carry=F.struct(*map(column, docs.drop("text").columns))
    )
    is_changed = F.col("n_removed") > 0
    output_cols = {name: F.col("carried")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in output_cols:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        output_cols["n_chars"] = F.when(is_changed, length).otherwise(
            output_cols["n_chars"]
        )
    filtered_df = cleaned_df.filter(~is_changed | F.col("text").rlike(r"\S"))
    return filtered_df.select(*(expr.alias(name) for name, expr in output_cols.items()))


def keep_one_per_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (five-word shingles, similarity 0.8).

    Null and blank texts are never treated as duplicates.
    """
    docs = deduplicate_by_key(docs)
    return _exclude_documents(
        docs,
        cluster_similar_documents(docs, shingle_words=5, threshold=0.8).filter(
            "doc_id != component_id"
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    docs = deduplicate_by_key(docs)
    return _exclude_documents(
        docs,
        find_contamination(docs, read_table(spark, data_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and ``decoded`` text per document. Null text has no tokens."""
    tokenized_df = encode_and_decode(
        deduplicate_by_key(docs), get_tokenizer_path(WORD_VOCABULARY_FILE)
    )
    return tokenized_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "decoded",
    )


def run_steps(spark: SparkSession, data_dir: str, steps: Sequence[Step]) -> DataFrame:
    """Apply ``steps`` in order to the ``documents`` table, materializing each result in shared scratch storage."""
    docs = read_table(spark, data_dir, "documents")
    for step in steps:
        docs = stage(step(spark, docs, data_dir))
    return docs


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``. Staging the ids tells Spark their size, so a small set needs no shuffle of the text."""
    return docs.join(stage(excluded_df.select("doc_id")), "doc_id", "left_anti").select(
        *map(column, docs.columns)
    )
