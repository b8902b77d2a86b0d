"""Shuffle one posting per corpus word without the overhead of one Spark row per word.

A posting consists of a document id, a 64-bit key and a small value. Tasks store postings in a three-row
integer matrix, and Spark shuffles them as compressed blocks of about nine bytes per posting.
Routing depends only on the posting and its source partition id, so task retries are deterministic.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.arrays import combine_hashes, mix64, runs
from tablecheck.operators.skew import get_shuffle_partitions
from tablecheck.sources.scratch import stage

DOC, KEY, VALUE = range(3)

Postings = np.ndarray
Producer = Callable[[Iterator[pa.RecordBatch]], Iterable[Postings]]

# Each task keeps its postings compressed and decompresses one group at a time.
POSTINGS_PER_TASK = 6_000_000
GROUPS_PER_TASK = 16
POSTINGS_PER_STEP = 200_000

# Above this fan-out, the blocks of one step would be too small to compress or fetch efficiently.
MAX_RECEIVERS = 2048

MIN_HOT_POSTINGS = 256
MAX_HOT_KEYS = 2_000_000

# Keys that are rare within a chunk are sampled at 1 in DRAW_EVERY. Fewer than MIN_SAMPLE_HITS hits may be noise.
DRAW_EVERY = 4096
MIN_SAMPLE_HITS = 8


def build_postings(
    doc_ids: np.ndarray, keys: np.ndarray | int = 0, values: np.ndarray | int = 0
) -> Postings:
    """Stack document ids, keys and values into a postings matrix."""
    return np.stack(np.broadcast_arrays(doc_ids, keys, values), dtype=np.int64)


@dataclass(frozen=True)
class HotKeys:
    """Sorted keys with too many postings for one task, each with a count and the id of a document containing it."""

    keys: np.ndarray
    counts: np.ndarray
    holders: np.ndarray
    all_postings: int

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of hot keys in ``keys`` and their indices in ``self.keys``."""
        positions = np.flatnonzero(
            np.isin(keys & 0xFFFFFF, self.keys & 0xFFFFFF, kind="table")
        )
        hot_indices = np.searchsorted(self.keys, keys[positions]).clip(
            max=len(self.keys) - 1
        )
        is_match = self.keys[hot_indices] == keys[positions]
        return positions[is_match], hot_indices[is_match]

    def address(self, part: Postings) -> np.ndarray:
        """Return each posting's partition key, salting hot keys where the document id exceeds that in ``holders``."""
        positions, hot_indices = self.find(part[KEY])
        to_salt = positions[part[DOC, positions] > self.holders[hot_indices]]
        partition_keys = part[KEY].copy()
        partition_keys[to_salt] = combine_hashes(
            partition_keys[to_salt], part[DOC, to_salt]
        )
        return partition_keys


def find_hot_keys(rows: DataFrame, producer: Producer) -> HotKeys:
    """Count all postings and detect keys that would cause skew. This affects partitioning, never results.

    A key is counted exactly in chunks where it occurs more than twice. Its count in other chunks is estimated
    by sampling, which catches sparse keys such as a line in every long document. A hot key must account for
    more than ``1 / MAX_HOT_KEYS`` of the counted postings, which bounds the number of hot keys.
    """

    def count_keys(batches):
        for part in producer(batches):
            order = np.argsort(part[KEY])
            starts, counts = runs(part[KEY, order])
            keys = part[KEY, order[starts]]
            min_doc_ids = np.minimum.reduceat(part[DOC, order], starts)
            key_counts = pa.record_batch(
                {"key": keys, "n": counts, "holder": min_doc_ids, "recurs": counts > 2}
            )
            yield key_counts.filter(
                (counts > 2) | (combine_hashes(keys, min_doc_ids) % DRAW_EVERY == 0)
            )
            yield pa.record_batch(
                [[None], [len(order)], [None], [True]], key_counts.schema
            )

    exact, sampled = (
        F.sum(F.when(F.col("recurs") == recurs, F.col("n")).otherwise(0))
        for recurs in (True, False)
    )
    estimate = exact + F.when(
        sampled >= MIN_SAMPLE_HITS, sampled * DRAW_EVERY
    ).otherwise(0)
    counts_by_key = rows.mapInArrow(
        count_keys, "key long, n long, holder long, recurs boolean"
    ).groupBy("key")
    totals_df = counts_by_key.agg(estimate.alias("n"), F.min("holder").alias("holder"))
    has_key = F.col("key").isNotNull()
    frequent_df = stage(totals_df.filter(~has_key | (F.col("n") >= MIN_HOT_POSTINGS)))
    sums = dict(frequent_df.groupBy(has_key).sum("n").collect())
    hot_df = frequent_df.filter(
        has_key & (F.col("n") > max(sums.values(), default=0) // MAX_HOT_KEYS)
    )
    return HotKeys(
        *(column.to_numpy() for column in hot_df.toArrow().sort_by("key").columns),
        sums.get(False, 0),
    )


def compute_task_count(rows: DataFrame, total_postings: int) -> int:
    """Return the task count for ``POSTINGS_PER_TASK`` postings each, at least the session's shuffle partition count."""
    return max(get_shuffle_partitions(rows), -(-total_postings // POSTINGS_PER_TASK))


def by_document(part: Postings) -> np.ndarray:
    """Return document ids as partition keys, to co-locate each document's postings."""
    return part[DOC]


@dataclass(frozen=True)
class PostingsShuffle:
    """A shuffle that puts postings with the same partition key, as returned by ``address``, in the same group."""

    tasks: int
    address: Callable[[Postings], np.ndarray]

    def send(self, rows: DataFrame, producer: Producer) -> DataFrame:
        """Shuffle the postings that ``producer`` emits for each partition. Tasks read the result with ``receive``.

        Fan-out per task is capped at ``MAX_RECEIVERS``. With more tasks than that, the shuffle runs in multiple
        hops, as in a radix sort: each hop routes postings to a narrower range of tasks containing their target.
        """
        for width in _compute_range_widths(self.tasks):
            rows = self._hop(rows, producer, width)
            producer = _unpack_batches
        return rows

    def receive(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
        """Yield one task's non-empty groups. Group order is deterministic, but order within a group is not."""
        groups = [[] for _ in range(GROUPS_PER_TASK)]
        for part in _coalesce_postings(_unpack_batches(batches)):
            for group_id, block in _pack_blocks(
                part, mix64(self.address(part)) // self.tasks % GROUPS_PER_TASK
            ):
                groups[group_id].append(block)
        while groups:
            if blocks := groups.pop():
                yield np.concatenate([_unpack_block(block) for block in blocks], axis=1)

    def _hop(self, rows: DataFrame, producer: Producer, width: int) -> DataFrame:
        """Route each posting to its range of ``width`` tasks, at an offset given by the source partition id."""

        def pack_partition(batches):
            offset = TaskContext.get().partitionId() % width
            for part in _coalesce_postings(producer(batches)):
                range_ids = mix64(self.address(part)) % self.tasks // width
                task_ids, blocks = zip(*_pack_blocks(part, range_ids * width + offset))
                yield pa.record_batch(
                    {
                        "task": pa.array(task_ids, pa.int32()),
                        "block": pa.array(blocks, pa.binary()),
                    }
                )

        return rows.mapInArrow(
            pack_partition, "task int, block binary"
        ).repartitionById(-(-self.tasks // width) * width, "task")


def _compute_range_widths(num_tasks: int) -> list[int]:
    """Return the task range width after each hop, ending at 1, using the fewest hops with equal fan-out."""
    num_hops = next(
        num_hops for num_hops in count(1) if MAX_RECEIVERS**num_hops >= num_tasks
    )
    fan_out = next(fan_out for fan_out in count(1) if fan_out**num_hops >= num_tasks)
    return [fan_out**remaining_hops for remaining_hops in reversed(range(num_hops))]


def _coalesce_postings(parts: Iterable[Postings]) -> Iterator[Postings]:
    """Concatenate ``parts`` into batches large enough to compress well."""
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += part.shape[1]
        if size >= POSTINGS_PER_STEP:
            yield np.concatenate(buffer, axis=1)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer, axis=1)


def _pack_blocks(part: Postings, targets: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Yield one compressed block per target. Delta-encoded ids and byte shuffling help unused bytes compress."""
    compressor = zstandard.ZstdCompressor(level=1)
    order = np.argsort(targets.astype(np.min_scalar_type(targets.max())), kind="stable")
    for start, length in zip(*runs(targets[order])):
        block = part.take(order[start : start + length], axis=1)
        block[DOC, 1:] = np.diff(block[DOC])
        byte_planes = block.view(np.uint8).reshape(3, length, 8).transpose(0, 2, 1)
        yield int(targets[order[start]]), compressor.compress(
            np.ascontiguousarray(byte_planes).tobytes()
        )


def _unpack_block(block: bytes) -> Postings:
    byte_planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(3, 8, -1)
    part = byte_planes.transpose(0, 2, 1).copy().view(np.int64).reshape(3, -1)
    np.cumsum(part[DOC], out=part[DOC])
    return part


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
    return (
        _unpack_block(block.as_py()) for batch in batches for block in batch["block"]
    )
