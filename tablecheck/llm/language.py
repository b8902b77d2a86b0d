"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablecheck.llm.documents import select_id_and_text
from tablecheck.sources.frames import collect_control_rows

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Matches words, or bounded chunks of text in scripts that are written without spaces.
WORD_PATTERN = r"[\p{L}\p{M}]{1,24}"

# Compress in segments of this size, or back-references within a long text would outweigh the dictionary.
SEGMENT_BYTES = 2048

# The compressor stores a block raw unless it saves several bytes, and does not search for matches at its end.
# Highly compressible padding lets even a two-word text compress differently across dictionaries.
PADDING = b" " * 48

NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


def learn_dictionaries(
    examples: DataFrame, max_examples: int = 1000, words: int = 8000
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` from its top ``words`` words by document frequency.

    At most ``max_examples`` full texts per language are sampled by hash. Languages are returned in descending
    order of row count. Rows with a null language or no letters contribute no words. More than
    ``MAX_LANGUAGES`` languages raises an error.
    """
    labelled = examples.select("doc_id", "text", F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    language_counts = collect_control_rows(
        labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang"), MAX_LANGUAGES
    )
    if not language_counts:
        return {}
    # Pre-filter to about twice the sample size during the scan, so the shuffle does not grow with the corpus.
    fractions = F.create_map(
        *(
            F.lit(entry)
            for lang, row_count in language_counts
            for entry in (lang, 2 * max_examples / row_count)
        )
    )
    candidates = labelled.withColumn(
        "draw", F.pmod(F.xxhash64("doc_id", "text"), 2**52) / 2**52
    )
    candidates = candidates.filter(
        (F.col("draw") < fractions[F.col("lang")]) & F.col("text").rlike(r"\p{L}")
    )
    sample = _limit_per_group(
        candidates, max_examples, Window.partitionBy("lang").orderBy("draw")
    )
    distinct_words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    )
    word_counts = (
        sample.select("lang", F.explode(distinct_words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    top_words = _limit_per_group(
        word_counts,
        words,
        Window.partitionBy("lang").orderBy(F.desc("count"), F.xxhash64("word")),
    )
    # Put the most frequent words last, where back-references are cheapest to encode.
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")), asc=False)
    contents = dict(
        top_words.groupBy("lang").agg(F.array_join(sorted_words["word"], " ")).collect()
    )
    return {
        lang: f" {contents[lang]} ".encode()
        for lang, _ in language_counts
        if lang in contents
    }


def identify_languages(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``margin`` and a ``rejected`` flag.

    The margin, from 0 to 1, is the fraction of bytes saved relative to the second-best language or, with
    only one language, to using no dictionary. A text is rejected if its margin is below ``min_margin``. Ties
    resolve to the language listed first, with margin 0. A text that is null or has no letters is ``und`` and
    rejected, as is every text if there are no dictionaries. Rows are classified independently, so null and
    duplicate ids pass through.
    """
    languages = list(dictionaries)
    contents = [*dictionaries.values(), b""][: max(len(languages), 2)]

    def predict_batches(batches):
        compressors = [_make_compressor(content) for content in contents]
        for batch in batches:
            labels = [UNDETERMINED] * batch.num_rows
            margins = np.zeros(batch.num_rows)
            for row, text in enumerate(batch["text"]):
                if text.is_valid and languages:
                    sizes = _compute_compressed_sizes(text.as_py(), compressors)
                    best_index = min(range(len(languages)), key=sizes.__getitem__)
                    labels[row], margins[row] = languages[best_index], max(
                        0, 1 - sizes.pop(best_index) / min(sizes)
                    )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang": pa.array(labels, pa.string()),
                    "margin": margins,
                }
            )

    lowercase_text = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text"))
    texts = select_id_and_text(documents).withColumn(
        "text", lowercase_text.cast("binary")
    )
    predictions = texts.mapInArrow(
        predict_batches, "doc_id long, lang string, margin double"
    )
    is_rejected = (F.col("margin") < min_margin) | (F.col("lang") == UNDETERMINED)
    return predictions.select(
        "doc_id",
        F.col("lang").alias("lang_pred"),
        "margin",
        is_rejected.alias("rejected"),
    )


def _limit_per_group(df: DataFrame, limit: int, window: WindowSpec) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= limit
    )


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    """Build a compressor with short matches and minimal framing, so even short texts differ across dictionaries."""
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY,
        window_log=18,
        hash_log=16,
        chain_log=16,
        search_log=1,
        min_match=4,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters).compress
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


def _compute_compressed_sizes(
    text: bytes, compressors: list[Callable[[bytes], bytes]]
) -> list[int]:
    normalized = b" " + b" ".join(text.translate(NON_LETTERS_TO_SPACE).split())
    segments = [
        normalized[start : start + SEGMENT_BYTES] + PADDING
        for start in range(0, len(normalized), SEGMENT_BYTES)
    ]
    return [sum(map(len, map(compress, segments))) for compress in compressors]
