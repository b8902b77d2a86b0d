"""Deduplicate blocks of lines across documents by aligning document pairs with patience diff."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.arrays import (
    combine_hashes,
    get_list_lengths,
    offsets,
    get_run_ids,
    split_batch,
)
from tablecheck.llm.documents import select_id_and_text, deduplicate_by_key
from tablecheck.operators.skew import salted_lookup_join
from tablecheck.sources.scratch import stage

Match = tuple[int, int]

CHUNK_LINES = 100_000


def remove_shared_lines(
    documents: DataFrame, min_block_chars: int = 40, carry: Column | None = None
) -> DataFrame:
    """Remove from each document every block of consecutive lines that appears in an earlier document.

    Lines are split on line feeds, trimmed of spaces, tabs and carriage returns, and compared by 64-bit
    hashes. A block is removed if its lines total at least ``min_block_chars``, so short lines are removed
    only together with their neighbours in the input text. A document is aligned with the first document
    containing each of its blocks, and blocks that the diff misses are realigned. This removes every
    occurrence in later documents, regardless of position. Repeats within the first document are kept.

    Returns ``doc_id``, ``n_lines``, ``n_removed``, the ``sources`` of the removed blocks, and the remaining
    ``text``. The value of ``carry`` is passed through as ``carried`` to avoid a join. A null or empty text
    has no lines and is returned unchanged. Rows with a null id are dropped, and duplicate ids are
    deduplicated by keeping the smallest text.
    """
    passthrough_cols = [] if carry is None else [carry.alias("carried")]
    texts = deduplicate_by_key(select_id_and_text(documents, *passthrough_cols))
    trimmed = texts.select(
        "doc_id",
        F.transform(_split_lines(), lambda line: F.btrim(line, F.lit(" \t\r"))).alias(
            "lines"
        ),
    )
    hashes = F.transform("lines", lambda line: F.xxhash64(line))
    hashed_docs = stage(
        trimmed.select(
            "doc_id",
            hashes.alias("hashes"),
            F.transform("lines", F.length).alias("sizes"),
        )
    )

    def align_pairs(batches):
        for batch in batches:
            line_numbers = [
                _find_shared_lines(
                    *(cell.values.to_numpy().tolist() for cell in row),
                    runs.as_py(),
                    min_block_chars,
                )
                for *row, runs in zip(
                    batch["source_hashes"],
                    batch["hashes"],
                    batch["sizes"],
                    batch["runs"],
                )
            ]
            yield batch.select(["doc_id", "source"]).append_column(
                "numbers", pa.array(line_numbers, pa.list_(pa.int32()))
            )

    pairs = stage(
        _find_overlapping_pairs(
            stage(_find_shortest_runs(hashed_docs, max(min_block_chars, 1)))
        )
    )
    sources = hashed_docs.select(
        F.col("doc_id").alias("source"), F.col("hashes").alias("source_hashes")
    )
    pairs_with_hashes = salted_lookup_join(
        stage(pairs.join(hashed_docs, "doc_id")), sources, ["source"]
    )
    aligned = pairs_with_hashes.mapInArrow(
        align_pairs, "doc_id long, source long, numbers array<int>"
    )
    deletions = aligned.select(
        "doc_id", "source", F.explode("numbers").alias("number")
    ).groupBy("doc_id")
    deletions = deletions.agg(
        F.collect_set("number").alias("numbers"),
        F.collect_set("source").alias("sources"),
    )
    return _remove_marked_lines(texts.join(deletions, "doc_id", "left"))


def find_patience_matches(
    earlier: Sequence[Hashable], later: Sequence[Hashable]
) -> list[Match]:
    """Return the index pairs aligned by patience diff, ascending in both sequences.

    The common prefix and suffix are matched first. The longest common subsequence of items that occur once
    on each side then provides the anchors, and the gaps between them are aligned in the same way.
    """
    matches = []
    gaps = [(0, len(earlier), 0, len(later))]
    while gaps:
        a_start, a_end, b_start, b_end = gaps.pop()
        while (
            a_start < a_end and b_start < b_end and earlier[a_start] == later[b_start]
        ):
            matches.append((a_start, b_start))
            a_start, b_start = a_start + 1, b_start + 1
        while (
            a_start < a_end
            and b_start < b_end
            and earlier[a_end - 1] == later[b_end - 1]
        ):
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        candidates = _find_unique_matches(earlier[a_start:a_end], later[b_start:b_end])
        anchors = [
            (a_start + a, b_start + b)
            for a, b in _longest_increasing_subsequence(candidates)
        ]
        matches += anchors
        for a, b in anchors:
            gaps.append((a_start, a, b_start, b))
            a_start, b_start = a + 1, b + 1
        if anchors:
            gaps.append((a_start, a_end, b_start, b_end))
    return sorted(matches)


def _find_unique_matches(
    earlier: Sequence[Hashable], later: Sequence[Hashable]
) -> list[Match]:
    """Match items that occur once on each side. If there are none, fall back to pairing n-th occurrences."""
    earlier_counts = Counter()
    later_counts = Counter()
    positions = dict(_enumerate_occurrences(earlier, earlier_counts))
    matches = [
        (positions[item], b)
        for item, b in _enumerate_occurrences(later, later_counts)
        if item in positions
    ]
    return [
        (a, b)
        for a, b in matches
        if earlier_counts[later[b]] == later_counts[later[b]] == 1
    ] or matches


def _enumerate_occurrences(
    items: Sequence[Hashable], counts: Counter
) -> Iterator[tuple[tuple[Hashable, int], int]]:
    for position, item in enumerate(items):
        counts[item] += 1
        yield (item, counts[item]), position


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence of ``matches`` with increasing first indices, using patience sorting."""
    pile_tops, chains = [], []
    for match in matches:
        pile = bisect_left(pile_tops, match[0])
        pile_tops[pile : pile + 1] = [match[0]]
        chains[pile : pile + 1] = [(match, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        match, node = node
        subsequence.append(match)
    return subsequence[::-1]


def _find_aligned_lines(
    earlier: list[int], later: list[int], line_lengths: list[int], min_block_chars: int
) -> list[int]:
    """Return the later document's line numbers in contiguous aligned blocks of at least ``min_block_chars``."""
    line_numbers = []
    matches = enumerate(find_patience_matches(earlier, later))
    for _, block in groupby(
        matches, key=lambda item: (item[1][0] - item[0], item[1][1] - item[0])
    ):
        block_lines = [line for _, (_, line) in block]
        if sum(line_lengths[line] for line in block_lines) >= min_block_chars:
            line_numbers += block_lines
    return line_numbers


def _find_shared_lines(
    earlier: list[int],
    later: list[int],
    line_lengths: list[int],
    runs: list[list[int]],
    min_block_chars: int,
) -> list[int]:
    """Return the line numbers aligned by a full-document diff, plus those in the shared ``runs`` it missed.

    A diff preserves order and uses each earlier line once. Rerunning it may match the same short lines
    indefinitely, so each missed run is aligned directly with its known range in the earlier document.
    """
    is_shared = np.zeros(len(later), bool)
    is_shared[_find_aligned_lines(earlier, later, line_lengths, min_block_chars)] = True
    for start, end, source_start in sorted(runs, key=lambda run: (run[0], -run[1])):
        if not is_shared[start:end].all():
            source_run = earlier[source_start : source_start + end - start]
            is_shared[start:end][
                _find_aligned_lines(
                    source_run,
                    later[start:end],
                    line_lengths[start:end],
                    min_block_chars,
                )
            ] = True
    return np.flatnonzero(is_shared).tolist()


def _split_lines() -> Column:
    return F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())


def _find_shortest_runs(hashed_docs: DataFrame, min_chars: int) -> DataFrame:
    """Find and hash the shortest runs of lines with at least ``min_chars`` that start or end at each line.

    Any block of at least ``min_chars`` is fully covered by its runs: a line too close to the end to start a
    run is part of the run that ends the block. A long enough line is a run by itself.
    """

    def find_chunk_runs(chunk: pa.RecordBatch) -> pa.RecordBatch:
        line_counts = get_list_lengths(chunk["sizes"])
        char_offsets = offsets(chunk["sizes"].flatten().to_numpy())
        row_indices = get_run_ids(line_counts)
        row_offsets = offsets(line_counts)
        forward_ends = np.searchsorted(char_offsets, char_offsets[:-1] + min_chars)
        backward_starts = (
            np.searchsorted(char_offsets, char_offsets[1:] - min_chars, side="right")
            - 1
        )
        first_lines = np.flatnonzero(forward_ends <= row_offsets[row_indices + 1])
        last_lines = np.flatnonzero(backward_starts >= row_offsets[row_indices])
        last_lines = last_lines[
            forward_ends[backward_starts[last_lines]] != last_lines + 1
        ]
        starts = np.concatenate([first_lines, backward_starts[last_lines]])
        ends = np.concatenate([forward_ends[first_lines], last_lines + 1])
        run_hashes = _hash_runs(chunk["hashes"].flatten().to_numpy(), starts, ends)
        doc_starts = row_offsets[row_indices[starts]]
        doc_ids = chunk["doc_id"].take(row_indices[starts])
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "run": run_hashes,
                "start": starts - doc_starts,
                "end": ends - doc_starts,
            }
        )

    def find_partition_runs(batches):
        for batch in batches:
            yield from map(
                find_chunk_runs,
                split_batch(batch, get_list_lengths(batch["sizes"]), CHUNK_LINES),
            )

    return hashed_docs.mapInArrow(
        find_partition_runs, "doc_id long, run long, start long, end long"
    )


def _hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each run as two overlapping windows to avoid quadratic time on long stretches of blank lines."""
    run_hashes = np.empty(len(starts), np.int64)
    width = 1
    while (window_fits := ends - starts >= width).any():
        run_hashes[window_fits] = combine_hashes(
            hashes[starts[window_fits]], hashes[ends[window_fits] - width]
        )
        hashes = combine_hashes(hashes[:-width], hashes[width:])
        width = 2 * width
    return combine_hashes(run_hashes, ends - starts)


def _find_overlapping_pairs(runs: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with every earlier ``source`` in which any of its ``runs`` first appears.

    Each run is represented by its start and end in the document, and its start in the source.
    """
    source_aggs = F.min("doc_id").alias("source"), F.min_by("start", "doc_id").alias(
        "source_start"
    )
    shared_runs = (
        runs.groupBy("run")
        .agg(*source_aggs, F.max("doc_id").alias("latest"))
        .filter("latest > source")
    )
    duplicate_runs = salted_lookup_join(runs, shared_runs, ["run"]).filter(
        "doc_id > source"
    )
    return duplicate_runs.groupBy("doc_id", "source").agg(
        F.collect_list(F.array("start", "end", "source_start")).alias("runs")
    )


def _remove_marked_lines(marked_docs: DataFrame) -> DataFrame:
    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "numbers"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: F.get(lines, index)), "\n"
        )

    # Bind the lines through a lambda so the text is split once, even when Spark inlines this into a filter.
    remaining_text = F.transform(F.array(_split_lines()), rebuild_text)[0]
    return marked_docs.select(
        "doc_id",
        F.size(_split_lines()).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("numbers"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.sort_array("sources"), F.array()).alias("sources"),
        F.when(F.col("numbers").isNull(), F.col("text"))
        .otherwise(remaining_text)
        .alias("text"),
        *marked_docs.drop("doc_id", "text", "numbers", "sources").columns,
    )
