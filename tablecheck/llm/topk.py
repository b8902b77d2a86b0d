"""Exact top-k inner-product search using columnar branch and bound.

Scores are accumulated one block of dimensions at a time. The contribution of the remaining dimensions is
at most the product of the two suffix norms, and candidates whose upper bound is below the k-th best score
are pruned (de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data", 2002).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablecheck.llm.arrays import get_list_lengths, runs
from tablecheck.llm.documents import deduplicate_by_key

# Each task holds about this many candidate vector components, and at most as many query components.
BLOCK_COMPONENTS = 1_000_000
PAIRS_PER_TILE = 500_000
DIMENSION_BLOCKS = 8

# Switch from dense matrices to index lists once at most this fraction of pairs remains unpruned.
COMPACTION_THRESHOLD = 0.02

# Bounds are computed in floating point, so they are widened by far more than their rounding error.
SCORE_TOLERANCE = 1e-9


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null or non-finite."""
    return F.when(
        _is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def top_inner_products(
    queries: DataFrame, corpus: DataFrame, k: int, exclude_self: bool = True
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k`` candidates.

    Both inputs need ``vec_id`` and ``embedding`` columns. Ties go to the smaller id. Integer vectors give
    exact long scores, which saturate on overflow, and other vectors give doubles. Shorter vectors are
    zero-padded. Rows with a null id or vector, or with a null or non-finite component, are dropped.
    Rows are deduplicated by id, keeping the smallest vector.

    Both sides are hash-partitioned into blocks by id, and each pair of blocks is searched in its own task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, corpus = _select_valid_vectors(
        queries, numeric_type
    ), _select_valid_vectors(corpus, numeric_type)
    num_query_blocks = _compute_block_count(queries)
    num_corpus_blocks = max(
        _compute_block_count(corpus),
        corpus.sparkSession.sparkContext.defaultParallelism // num_query_blocks,
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        bucketed_df = df.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
        )
        return replicated_df.groupBy("query_block", "corpus_block")

    def search_block_pair(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        return _search_cell(
            query_table, corpus_table.sort_by("vec_id"), k + exclude_self
        )

    query_groups = group_by_block_pair(
        queries, "query_block", num_query_blocks, "corpus_block", num_corpus_blocks
    )
    corpus_groups = group_by_block_pair(
        corpus, "corpus_block", num_corpus_blocks, "query_block", num_query_blocks
    )
    scores_df = query_groups.cogroup(corpus_groups).applyInArrow(
        search_block_pair, f"query_id long, vec_id long, score {numeric_type}"
    )
    if exclude_self:
        scores_df = scores_df.filter("query_id != vec_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class ColumnarBlock:
    """Candidate vectors in columnar layout, with dimensions ordered by descending sum of squares."""

    def __init__(self, vectors: np.ndarray):
        columns = vectors.T.astype(np.float64)
        self.order = np.argsort(-np.square(columns).sum(axis=1), kind="stable")
        self.blocks = np.array_split(columns[self.order], DIMENSION_BLOCKS)
        self.remaining = _compute_suffix_norms(self.blocks)

    def survivors(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of the unpruned pairs, which include every top-k pair."""
        query_blocks = np.array_split(
            queries.T.astype(np.float64)[self.order], DIMENSION_BLOCKS
        )
        query_suffix_norms = _compute_suffix_norms(query_blocks)
        tolerance = SCORE_TOLERANCE * query_suffix_norms[0] * self.remaining[0].max()
        k = min(k, self.remaining.shape[1])

        # Dense matrices are cheaper than index lists while most pairs remain. Bounds are too loose to prune before halfway.
        half = DIMENSION_BLOCKS // 2
        partial_scores = np.concatenate(query_blocks[:half]).T @ np.concatenate(
            self.blocks[:half]
        )
        threshold = self._kth_of_leaders(query_blocks, partial_scores, k) - tolerance
        for next_block in range(half, DIMENSION_BLOCKS + 1):
            is_active = (
                partial_scores
                + np.outer(query_suffix_norms[next_block], self.remaining[next_block])
                >= threshold[:, None]
            )
            if (
                next_block == DIMENSION_BLOCKS
                or np.count_nonzero(is_active) <= COMPACTION_THRESHOLD * is_active.size
            ):
                break
            partial_scores += query_blocks[next_block].T @ self.blocks[next_block]

        query_idx, candidate_idx = np.nonzero(is_active)
        partial_scores = partial_scores[query_idx, candidate_idx]
        for block in range(next_block, DIMENSION_BLOCKS):
            partial_scores += np.einsum(
                "dp,dp->p",
                query_blocks[block][:, query_idx],
                self.blocks[block][:, candidate_idx],
            )
            is_active = (
                partial_scores
                + query_suffix_norms[block + 1, query_idx]
                * self.remaining[block + 1, candidate_idx]
                >= threshold[query_idx]
            )
            query_idx = query_idx[is_active]
            candidate_idx = candidate_idx[is_active]
            partial_scores = partial_scores[is_active]
        return query_idx, candidate_idx

    def _kth_of_leaders(
        self, query_blocks: list[np.ndarray], partial_scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on the k-th best score by fully scoring the candidates with the best partial scores."""
        num_candidates = min(8 * k, partial_scores.shape[1])
        top_indices = np.argpartition(partial_scores, -num_candidates, axis=1)[
            :, -num_candidates:
        ]
        scores = sum(
            np.einsum("dq,dql->ql", query_block, block[:, top_indices])
            for query_block, block in zip(query_blocks, self.blocks)
        )
        return np.partition(scores, -k, axis=1)[:, -k]


def _compute_suffix_norms(blocks: list[np.ndarray]) -> np.ndarray:
    """Return a matrix whose row ``n`` holds each vector's norm over ``blocks[n:]``. The last row is all zeros."""
    squared_norms = np.array(
        [
            *(np.square(block).sum(axis=0) for block in blocks),
            np.zeros(blocks[0].shape[1]),
        ]
    )
    return np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])


def _search_cell(query_table: pa.Table, corpus_table: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates from ``corpus_table``, which must be sorted by id."""
    vectors = [
        table["embedding"].combine_chunks() for table in (query_table, corpus_table)
    ]
    num_dims = max(get_list_lengths(side).max(initial=0) for side in vectors)
    queries, corpus = (_to_matrix(side, num_dims) for side in vectors)
    results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, corpus.dtype))
    ]
    if len(corpus):
        block = ColumnarBlock(corpus)
        tile_size = max(1, PAIRS_PER_TILE // len(corpus))
        for tile_start in range(0, len(queries), tile_size):
            query_idx, candidate_idx = block.survivors(
                queries[tile_start : tile_start + tile_size], k
            )
            for start, length in zip(*runs(query_idx)):
                row = tile_start + query_idx[start]
                candidates = candidate_idx[start : start + length]
                scores = _compute_exact_scores(queries[row], corpus[candidates])
                top_indices = np.lexsort((-candidates, scores))[::-1][:k]
                results.append(
                    (
                        np.full(len(top_indices), row),
                        candidates[top_indices],
                        scores[top_indices],
                    )
                )
    query_idx, candidate_idx, scores = map(np.concatenate, zip(*results))
    ids = {
        "query_id": query_table["vec_id"].take(query_idx),
        "vec_id": corpus_table["vec_id"].take(candidate_idx),
    }
    return pa.table({**ids, "score": scores})


def _to_matrix(vectors: pa.ListArray, num_dims: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), num_dims), values.dtype)
    matrix[np.arange(num_dims) < get_list_lengths(vectors)[:, None]] = values
    return matrix


def _compute_exact_scores(query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    limits = np.iinfo(np.int64)
    if (
        query.dtype.kind == "i"
        and (np.abs(candidates * 1.0) @ np.abs(query * 1.0)).max() > limits.max / 2
    ):
        return (
            (candidates.astype(object) @ query.astype(object))
            .clip(limits.min, limits.max)
            .astype(np.int64)
        )
    return (candidates * query).sum(axis=1)


def _is_finite(vector: Column) -> Column:
    return F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )


def _select_valid_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{numeric_type}>")
    )
    return deduplicate_by_key(
        typed_df.filter(_is_finite(F.col("embedding"))), "vec_id", "embedding"
    )


def _compute_block_count(df: DataFrame) -> int:
    num_components = (
        df.agg(F.count("*") * (F.max(F.size("embedding")) + 1)).first()[0] or 1
    )
    return -(-num_components // BLOCK_COMPONENTS)
