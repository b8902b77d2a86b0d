"""NumPy and Arrow helpers for processing text within a task: chunking, word splitting and n-gram hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20

# Words up to this length use vectorized hashing, eight bytes at a time. Longer words are rare and hashed individually.
SHORT_WORD_BYTES = 32
PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into chunks of roughly ``target_size``. Rows are never split, even if oversized."""
    chunk_starts = find_run_starts(offsets(row_sizes)[:-1] // target_size)
    for start, end in pairwise([*chunk_starts, batch.num_rows]):
        yield batch.slice(start, end - start)
        # Workers are reused, and Arrow would otherwise retain each chunk's memory for the worker's lifetime.
        pa.default_memory_pool().release_unused()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with roughly ``target_bytes`` of ``text`` each, to bound task memory usage."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), target_bytes
        )


def offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column, including the first row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    return np.flatnonzero(is_run_start(*columns))


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs of equal rows."""
    starts = find_run_starts(*columns)
    return starts, np.diff(starts, append=len(columns[0]))


def build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any ``[start, end)`` interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def build_list_array(lengths, values) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def get_list_lengths(column: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)


def get_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of ``strings``, which must not contain nulls."""
    buffer = pc.binary_join(
        build_list_array([len(strings)], strings.cast(pa.binary())), pa.scalar(b"")
    )[0].as_buffer()
    return np.frombuffer(buffer, np.uint8), offsets(
        pc.binary_length(strings).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for 64-bit integers."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)).view(np.int64)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * np.int64(0x2545F4914F6CDD1D) + second)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` elements in O(log(window_size)) vectorized steps."""
    if window_size == 1:
        return hashes
    if len(hashes) < window_size:
        return hashes[:0]
    if window_size % 2:
        return combine_hashes(
            rolling_hashes(hashes[:-1], window_size - 1), hashes[window_size - 1 :]
        )
    half_size = window_size // 2
    half_hashes = rolling_hashes(hashes, half_size)
    return combine_hashes(half_hashes[:-half_size], half_hashes[half_size:])


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace and stored as one flat array of words."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        self.strings = tokens.filter(is_word)
        self.row = get_run_ids(get_list_lengths(token_lists))[is_word]
        self.counts = np.bincount(self.row, minlength=len(texts))
        self.starts = offsets(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        data, word_offsets = get_utf8_buffers(self.strings)
        starts = word_offsets[:-1]
        lengths = np.diff(word_offsets)
        int64_view = np.ndarray(len(data), "<i8", np.pad(data, (0, 8)), strides=1)
        hashes, remaining = lengths.copy(), slice(None)
        for offset in range(0, SHORT_WORD_BYTES, 8):
            block = int64_view[starts[remaining] + offset] & PREFIX_BYTE_MASKS.take(
                lengths[remaining] - offset, mode="clip"
            )
            hashes[remaining] = combine_hashes(hashes[remaining], block)
            remaining = np.flatnonzero(lengths > offset + 8)
        long_words = self.strings.take(remaining).cast(pa.large_binary()).to_pylist()
        hashes[remaining] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_words), np.uint64
        ).view(np.int64)
        return hashes

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self.row)) + window_size <= self.starts[self.row + 1]
        )
