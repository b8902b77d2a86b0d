"""Substring deduplication using fixed-block anchors.

Every window of ``n`` words contains one whole block of ``(n + 1) // 2`` words that starts at a
multiple of that length. It is therefore enough to index those non-overlapping blocks, probe them with
every rolling window of the same length, and extend the matches.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.arrays import (
    TokenizedTexts,
    build_coverage_mask,
    is_run_start,
    get_list_lengths,
    build_list_array,
    get_run_ids,
    rolling_hashes,
    runs,
    iter_text_chunks,
)
from tablecheck.llm.documents import select_id_and_text, deduplicate_by_key
from tablecheck.llm.postings import (
    DOC,
    KEY,
    VALUE,
    HotKeys,
    Postings,
    PostingsShuffle,
    by_document,
    find_hot_keys,
    build_postings,
    compute_task_count,
)

# Probe hashes are truncated to log2(posting count) plus this many bits. A collision only costs an extension.
SPARE_PROBE_BITS = 10

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_duplicate_substrings(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also appears in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the maximal ``removed`` spans (0-based word offsets,
    end exclusive) and the remaining words joined by single spaces as ``text``. Sequences are matched on
    the original input by 64-bit hashes of their exact words, and repeats within one document are kept.
    Null text has no words. Rows with a null id are dropped, and duplicate ids keep their smallest text.
    """
    if min_words < 1:
        raise ValueError("A repeat needs at least one word")
    texts_df = deduplicate_by_key(select_id_and_text(documents))
    block_words = (min_words + 1) // 2

    def emit_all_windows(batches):
        for chunk in iter_text_chunks(batches):
            words = TokenizedTexts(chunk["text"])
            hashes = words.hashes()
            yield from (
                _build_window_postings(chunk, words, hashes, width)
                for width in {block_words, min_words}
            )

    def remove_marked_spans(batches):
        return map(_remove_spans, iter_text_chunks(batches))

    hot_keys = find_hot_keys(texts_df, emit_all_windows)
    num_tasks = compute_task_count(texts_df, hot_keys.all_postings // 2)
    # Both left joins keep all texts and belong to the same plan, so Spark reuses one shuffle of the texts.
    anchored_df = texts_df.join(
        _find_anchors(texts_df, block_words, hot_keys, num_tasks), "doc_id", "left"
    )
    marked_df = texts_df.join(
        _extend_anchors(anchored_df, block_words, min_words, hot_keys, num_tasks),
        "doc_id",
        "left",
    )
    return marked_df.mapInArrow(
        remove_marked_spans,
        f"doc_id long, n_words long, n_removed long, removed {SPANS_SCHEMA}, text string",
    )


def _build_window_postings(
    chunk: pa.RecordBatch,
    words: TokenizedTexts,
    hashes: np.ndarray,
    width: int,
    start_mask=None,
) -> Postings:
    """Build a posting with each window's hash and position. ``start_mask`` optionally filters by first word."""
    starts = words.window_starts(width)
    starts = starts if start_mask is None else starts[start_mask[starts]]
    rows = words.row[starts]
    keys = rolling_hashes(hashes, width)[starts]
    return build_postings(
        chunk["doc_id"].to_numpy()[rows], keys, starts - words.starts[rows]
    )


def _find_anchors(
    texts_df: DataFrame, block_words: int, hot_keys: HotKeys, num_tasks: int
) -> DataFrame:
    """Return per-document positions of windows matching an earlier block and of blocks matching a later window."""
    hash_mask = (
        1 << min(63, hot_keys.all_postings.bit_length() + SPARE_PROBE_BITS)
    ) - 1
    keys, unique_indices = np.unique(hot_keys.keys & hash_mask, return_index=True)
    hot_keys = replace(
        hot_keys,
        keys=keys,
        counts=hot_keys.counts[unique_indices],
        holders=hot_keys.holders[unique_indices],
    )
    block_shuffle = PostingsShuffle(num_tasks, hot_keys.address)

    def emit_probes(batches):
        for chunk in iter_text_chunks(batches):
            words = TokenizedTexts(chunk["text"])
            part = _build_window_postings(chunk, words, words.hashes(), block_words)
            part[KEY] &= hash_mask
            yield part

    def find_matches(batches):
        for group in block_shuffle.receive(batches):
            doc_ids, keys, positions = group[:, np.argsort(group[KEY])]
            starts, lengths = runs(keys)
            is_block = positions % block_words == 0
            first_block_doc = np.minimum.reduceat(
                np.where(is_block, doc_ids, doc_ids.max()), starts
            ).repeat(lengths)
            last_probe_doc = np.maximum.reduceat(doc_ids, starts).repeat(lengths)
            is_match = (doc_ids > first_block_doc) | (
                is_block & (doc_ids < last_probe_doc)
            )
            # Hot keys are salted across many tasks, so extend their windows without checking for a matching block.
            is_match[hot_keys.find(keys)[0]] = True
            yield pa.record_batch(
                {"doc_id": doc_ids[is_match], "position": positions[is_match]}
            )

    matches_df = block_shuffle.send(texts_df, emit_probes).mapInArrow(
        find_matches, "doc_id long, position long"
    )
    return matches_df.groupBy("doc_id").agg(F.collect_list("position").alias("anchors"))


def _extend_anchors(
    anchored_df: DataFrame,
    block_words: int,
    min_words: int,
    hot_keys: HotKeys,
    num_tasks: int,
) -> DataFrame:
    """Extend the anchors into each document's maximal ``removed`` spans.

    Pairwise extension would be quadratic in the number of duplicates. Instead, each anchor is expanded
    to the full-length windows around it, all occurrences of a window are compared with the first document
    containing it in one pass, and the confirmed duplicate windows are merged.
    """
    window_shuffle = PostingsShuffle(num_tasks, hot_keys.address)
    doc_shuffle = PostingsShuffle(num_tasks, by_document)

    def emit_candidate_windows(batches):
        for chunk in iter_text_chunks(
            batch.filter(batch["anchors"].is_valid()) for batch in batches
        ):
            words = TokenizedTexts(chunk["text"])
            anchors = (
                words.starts[get_run_ids(get_list_lengths(chunk["anchors"]))]
                + chunk["anchors"].flatten().to_numpy()
            )
            start_mask = build_coverage_mask(
                (anchors - (min_words - block_words)).clip(min=0),
                anchors + 1,
                len(words.row),
            )
            yield _build_window_postings(
                chunk, words, words.hashes(), min_words, start_mask
            )

    def confirm_duplicates(batches):
        for group in window_shuffle.receive(batches):
            doc_ids, keys, positions = group[:, np.argsort(group[KEY])]
            starts, lengths = runs(keys)
            min_doc_ids = np.minimum.reduceat(doc_ids, starts)
            key_indices, hot_indices = hot_keys.find(keys[starts])
            min_doc_ids[key_indices] = np.minimum(
                min_doc_ids[key_indices], hot_keys.holders[hot_indices]
            )
            duplicate_indices = np.flatnonzero(doc_ids > min_doc_ids.repeat(lengths))
            duplicate_indices = duplicate_indices[
                np.argsort(doc_ids[duplicate_indices])
            ]
            yield build_postings(
                doc_ids[duplicate_indices], values=positions[duplicate_indices]
            )

    def build_spans(batches):
        return (
            _merge_windows(group, min_words) for group in doc_shuffle.receive(batches)
        )

    duplicates_df = doc_shuffle.send(
        window_shuffle.send(anchored_df, emit_candidate_windows), confirm_duplicates
    )
    return duplicates_df.mapInArrow(build_spans, f"doc_id long, removed {SPANS_SCHEMA}")


def _merge_windows(group: Postings, width: int) -> pa.RecordBatch:
    """Merge each document's overlapping or adjacent windows into spans."""
    doc_ids, _, positions = group[:, np.lexsort((group[VALUE], group[DOC]))]
    first_indices = np.flatnonzero(
        is_run_start(doc_ids) | (np.diff(positions, prepend=0) > width)
    )
    ends = np.maximum.reduceat(positions, first_indices) + width
    spans = pa.StructArray.from_arrays(
        [positions[first_indices], ends], ["start", "end"]
    )
    starts, counts = runs(doc_ids[first_indices])
    return pa.record_batch(
        {
            "doc_id": doc_ids[first_indices[starts]],
            "removed": build_list_array(counts, spans),
        }
    )


def _remove_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts(chunk["text"])
    span_counts = get_list_lengths(chunk["removed"])
    spans = chunk["removed"].flatten()
    doc_starts = words.starts[get_run_ids(span_counts)]
    keep_mask = ~build_coverage_mask(
        doc_starts + spans.field("start").to_numpy(),
        doc_starts + spans.field("end").to_numpy(),
        len(words.row),
    )
    kept_counts = np.bincount(words.row[keep_mask], minlength=chunk.num_rows)
    text = pc.binary_join(
        build_list_array(kept_counts, words.strings.filter(keep_mask)),
        pa.scalar(" ", words.strings.type),
    )
    counts = {"n_words": words.counts, "n_removed": words.counts - kept_counts}
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            **counts,
            "removed": build_list_array(span_counts, spans),
            "text": text,
        }
    )
