"""Corpus jobs over the ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.bpe import encode_and_decode
from tablecheck.llm.decontamination import find_contamination
from tablecheck.llm.documents import held_out, get_tokenizer_path
from tablecheck.llm.jaccard import cluster_similar_documents
from tablecheck.llm.language import identify_languages, learn_dictionaries
from tablecheck.llm.lines import remove_shared_lines
from tablecheck.llm.substrings import remove_duplicate_substrings
from tablecheck.llm.token_counts import count_tokens
from tablecheck.llm.topk import quantize, top_inner_products
from tablecheck.llm.toxicity import learn_toxicity, score_toxicity
from tablecheck.llm.urls import ALLOW, BLOCK, filter_urls
from tablecheck.sources.frames import create_local_df

TOXICITY_THRESHOLD = 0.3
QUERY_SAMPLE_INTERVAL = 50

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"

URL_RULES = [
    {"verdict": BLOCK, "host": "net", "path": "/"},
    {"verdict": ALLOW, "host": "example.net", "path": "/en/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/de/"},
    {"verdict": ALLOW, "host": "org", "path": "/fr/"},
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as ``<name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using an insult lexicon and weights trained without the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    model = learn_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted,
        "n_clauses",
        "worst_clause",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    return cluster_similar_documents(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using dictionaries trained without the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, learn_dictionaries(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        predictions.margin.alias("score"),
        "rejected",
    )


def section_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in every document, its title and each of its paragraphs."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and hash the remaining text."""
    cleaned = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_words=50
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth vector, after quantizing to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("embedding")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors, k=5
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through the tokenizer, and hash both the token ids and the decoded text."""
    vocabulary_path = get_tokenizer_path(WORD_VOCABULARY_FILE, tokenizer_dir)
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), vocabulary_path
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the URL rules, falling back to the trust and distrust propagated to its host."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return filter_urls(read_table(spark, data_dir, "pages"), rules)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from every document the blocks of lines that duplicate an earlier document."""
    return remove_shared_lines(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination, including passages with some words replaced."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
