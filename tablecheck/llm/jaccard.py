"""An exact Jaccard self-join on word shingles, using adaptive prefix filtering.

With all shingles ordered from rare to frequent, two sets that must share ``overlap`` shingles share
at least ``m`` among the first ``size - overlap + m`` of each (Wang, Li and Feng, "Can We Beat the
Prefix Filtering?", 2012). ``m`` is chosen per document to minimize the estimated cost.

The token and pivot joins read staged tables, so adaptive query execution splits their skewed partitions.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.arrays import (
    TokenizedTexts,
    is_run_start,
    mix64,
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
from tablecheck.operators.graph import connected_components
from tablecheck.operators.ordered import get_first_n_per_key
from tablecheck.operators.skew import salted_lookup_join
from tablecheck.sources.frames import create_local_df
from tablecheck.sources.scratch import stage

MAX_MATCHES = 8
# Verifying a pair costs about as much as joining this many prefix tokens, plus one for every ten shingles.
VERIFICATION_COST = 20
# If even a set's rarest shingles occur in more documents than this, those are assumed to be near-duplicates.
MAX_RANDOM_CANDIDATES = 64

# Pivots per token in each round before the exhaustive pass. A round only covers tokens with more documents than pivots.
PIVOT_COUNTS = (1, 64, 1000)

# A token is the id of a shared shingle. Its top byte is a frequency bucket, so tokens sort from rare to frequent.
FREQUENCY_BUCKET_SHIFT = 56
BUCKETS_PER_DOUBLING = 3

SET_SCHEMA = (
    "doc_id long, size long, own long, matches int, prefix array<long>, tokens binary"
)
PAIR_COLUMNS = ["one", "other", "sizes", "overlap"]


def cluster_similar_documents(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    Each document is represented by its shingle set after lower-casing A-Z. Two documents are connected if
    their Jaccard similarity is at least ``threshold``. Shingles are compared by 64-bit hashes. A text
    shorter than ``shingle_words`` is a single shingle. A null or blank text has none and matches nothing.
    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the smallest text.

    Clusters are never expanded into all their pairs. Identical sets are merged first. The rest are compared
    with a growing number of pivots while they remain unconnected, which clusters near-duplicates in linear
    work. Finally, all remaining cross-component candidates are verified, so the components are exact.
    """
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    sets, duplicates, prefixes = _build_prefix_index(
        documents, shingle_words, min_similarity
    )
    groups = _find_linked_groups(prefixes, sets, min_similarity)
    grouped_duplicates = salted_lookup_join(
        duplicates, groups.withColumnRenamed("doc_id", "first"), ["first"], "left"
    )
    members = groups.union(
        grouped_duplicates.select("doc_id", F.coalesce("group", "first"))
    )
    return _with_group(sets, members).selectExpr(
        "doc_id", "size AS n_shingles", "group AS component_id"
    )


def find_similar_pairs(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs behind ``cluster_similar_documents`` and the exact duplicates excluded from them.

    The first DataFrame has every similar pair of distinct sets: ``one``, ``other`` (the larger id) and their
    ``similarity``. The second maps each duplicate ``doc_id`` to the ``first`` document with the same set.
    The pair count can be quadratic in the size of a near-duplicate cluster, so prefer clusters if they suffice.
    """
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    sets, duplicates, prefixes = _build_prefix_index(
        documents, shingle_words, min_similarity
    )
    cross_group_postings = _filter_cross_group_postings(
        prefixes.withColumn("group", F.col("doc_id")), min_similarity
    )
    edges = _verified(
        _generate_candidate_pairs(cross_group_postings, None, min_similarity), sets
    )
    ordered_ids = [
        F.least("one", "other").alias("one"),
        F.greatest("one", "other").alias("other"),
    ]
    return (
        edges.select(
            *ordered_ids, F.expr("shared / (sizes - shared)").alias("similarity")
        ),
        duplicates,
    )


def compute_required_matches(
    frequencies: np.ndarray, prefix_length: int, overlap: int
) -> int:
    """Return how many prefix tokens a candidate must share, given the frequencies of a set's shared tokens.

    Each additional match extends the prefix by one token, which adds its postings to the join but saves
    some verifications. To estimate the savings, a run of equally frequent tokens is modelled as one passage
    shared with a separate set of documents, which remain candidates only if the prefix covers enough of
    that run. Near-duplicates remain candidates regardless of the required match count.
    """
    if prefix_length < 1:
        return 1
    other_doc_counts = frequencies[: prefix_length + min(MAX_MATCHES, overlap) - 1] - 1
    join_costs = np.cumsum(other_doc_counts)[prefix_length - 1 :]
    starts, lengths = runs(other_doc_counts)
    match_counts = np.arange(1, len(join_costs) + 1)
    is_candidate = (lengths >= match_counts[:, None]) | (
        other_doc_counts[starts] > MAX_RANDOM_CANDIDATES
    )
    candidate_counts = (is_candidate & (starts < prefix_length)) @ other_doc_counts[
        starts
    ]
    return int(
        match_counts[
            np.argmin(
                join_costs + candidate_counts * (VERIFICATION_COST + overlap / 10)
            )
        ]
    )


def _build_prefix_index(
    documents: DataFrame, shingle_words: int, min_similarity: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all token sets, the documents that duplicate an earlier set, and the prefix postings of the rest."""
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError("A shingle needs a word, and the threshold must lie in (0, 1]")
    sets = stage(
        _build_token_sets(
            deduplicate_by_key(select_id_and_text(documents)),
            shingle_words,
            min_similarity,
        )
    )
    matchable_sets = sets.filter("matches > 0")
    duplicates = stage(_find_duplicate_sets(matchable_sets))
    return (
        sets,
        duplicates,
        stage(
            _build_prefix_postings(
                matchable_sets.join(duplicates, "doc_id", "left_anti"), min_similarity
            )
        ),
    )


def _build_token_sets(
    texts: DataFrame, shingle_words: int, min_similarity: Fraction
) -> DataFrame:
    """Return each document's set ``size``, its unshared shingle count (``own``) and its shared shingles as tokens."""

    def extract_shingles(batches):
        return (
            _build_shingle_postings(chunk, shingle_words)
            for chunk in iter_text_chunks(batches)
        )

    hot_keys = find_hot_keys(texts, extract_shingles)
    num_tasks = compute_task_count(texts, hot_keys.all_postings)
    shingle_shuffle = PostingsShuffle(num_tasks, hot_keys.address)
    doc_shuffle = PostingsShuffle(num_tasks, by_document)

    def encode_shingles(batches):
        return _encode_shared_shingles(shingle_shuffle.receive(batches), hot_keys)

    def build_records(batches):
        return (
            _build_set_records(postings, min_similarity)
            for postings in doc_shuffle.receive(batches)
        )

    return doc_shuffle.send(
        shingle_shuffle.send(texts, extract_shingles), encode_shingles
    ).mapInArrow(build_records, SET_SCHEMA)


def _build_shingle_postings(chunk: pa.RecordBatch, shingle_words: int) -> Postings:
    """Build a posting per distinct shingle and, per document, a header posting whose value is the set size plus one."""
    doc_ids = chunk["doc_id"].to_numpy()
    words = TokenizedTexts(pc.ascii_lower(chunk["text"]))
    word_hashes = words.hashes()
    window_hashes = rolling_hashes(word_hashes, shingle_words)
    keys = []
    for header_key, start, count in zip(
        mix64(doc_ids)[:, None], words.starts.tolist(), words.counts.tolist()
    ):
        if count >= shingle_words:
            shingles = np.sort(window_hashes[start : start + count - shingle_words + 1])
        else:
            shingles = rolling_hashes(word_hashes[start : start + count], max(count, 1))
        keys += [header_key, shingles]
    posting_doc_ids, keys = np.repeat(
        doc_ids, [len(shingles) + 1 for shingles in keys[1::2]]
    ), np.concatenate(keys)
    is_distinct = is_run_start(posting_doc_ids, keys)
    postings = build_postings(posting_doc_ids[is_distinct], keys[is_distinct])
    header_indices, lengths = runs(postings[DOC])
    postings[VALUE, header_indices] = lengths
    return postings


def _encode_shared_shingles(
    posting_groups: Iterable[Postings], hot_keys: HotKeys
) -> Iterator[Postings]:
    """Encode shingles as tokens, dropping those that occur in only one document because they cannot match."""
    next_token_id = (TaskContext.get().partitionId() + 1) << 32
    for postings in posting_groups:
        # Emit the set size under key 0 so that it sorts before all of the set's tokens.
        headers = postings[:, postings[VALUE] > 0]
        yield build_postings(headers[DOC], values=headers[VALUE])
        postings = postings[:, postings[VALUE] == 0]
        doc_ids, keys, _ = postings[:, np.argsort(postings[KEY])]
        starts, doc_counts = runs(keys)
        frequencies = doc_counts.copy()
        token_ids = next_token_id + np.cumsum(doc_counts > 1)
        next_token_id += np.count_nonzero(doc_counts > 1)
        hot_positions, hot_key_ids = hot_keys.find(keys[starts])
        frequencies[hot_positions], token_ids[hot_positions] = (
            hot_keys.counts[hot_key_ids],
            hot_key_ids,
        )
        buckets = (
            (BUCKETS_PER_DOUBLING * np.log2(frequencies)).astype(np.int64).clip(max=127)
        )
        shared_postings = build_postings(
            doc_ids,
            np.repeat(buckets << FREQUENCY_BUCKET_SHIFT | token_ids, doc_counts),
        )
        shared_postings = shared_postings[:, np.repeat(frequencies > 1, doc_counts)]
        yield shared_postings[:, np.argsort(shared_postings[DOC])]


def _build_set_records(postings: Postings, min_similarity: Fraction) -> pa.RecordBatch:
    """Build ``SET_SCHEMA`` rows. A set with only unshared shingles in its prefix cannot match, so ``matches`` is 0."""
    doc_ids, tokens, values = postings[:, np.lexsort((postings[KEY], postings[DOC]))]
    header_indices, lengths = runs(doc_ids)
    sizes = values[header_indices] - 1
    shared_counts = lengths - 1
    overlaps = -(-sizes * min_similarity.numerator // min_similarity.denominator)
    overlaps_if_smaller = -(
        -2
        * sizes
        * min_similarity.numerator
        // (min_similarity.numerator + min_similarity.denominator)
    )
    required_matches = np.zeros(len(header_indices), np.int32)
    prefixes = [None] * len(header_indices)
    packed = [None] * len(header_indices)
    for row in np.flatnonzero((shared_counts >= overlaps) & (sizes > 0)):
        doc_tokens = tokens[
            header_indices[row] + 1 : header_indices[row] + lengths[row]
        ]
        frequencies = np.exp2(
            (doc_tokens >> FREQUENCY_BUCKET_SHIFT) / BUCKETS_PER_DOUBLING
        )
        required_matches[row] = compute_required_matches(
            frequencies,
            shared_counts[row] - overlaps_if_smaller[row] + 1,
            overlaps[row],
        )
        prefixes[row] = doc_tokens[
            : shared_counts[row] - overlaps[row] + required_matches[row]
        ]
        packed[row] = zstandard.compress(
            np.diff(doc_tokens, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes(), 1
        )
    columns = {
        "doc_id": doc_ids[header_indices],
        "size": sizes,
        "own": sizes - shared_counts,
        "matches": required_matches,
    }
    columns |= {
        "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        "tokens": pa.array(packed, pa.binary()),
    }
    return pa.record_batch(columns)


def _unpack_tokens(packed: bytes) -> np.ndarray:
    return np.cumsum(
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.int64)
    )


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Map each document that duplicates an earlier set to the ``first`` document with that set."""
    fingerprints = sets.filter("own = 0").select(
        "doc_id", F.unhex(F.sha2("tokens", 256)).alias("print")
    )
    canonical_ids = fingerprints.groupBy("print").agg(F.min("doc_id").alias("first"))
    return (
        salted_lookup_join(fingerprints, canonical_ids, ["print"])
        .filter("doc_id > first")
        .select("doc_id", "first")
    )


def _min_required_overlap(
    left_size_col: str, right_size_col: str, min_similarity: Fraction
) -> Column:
    """Compute how many shingles two sets of the given sizes must share, using integer arithmetic."""
    ratio = min_similarity / (1 + min_similarity)
    scaled = (F.col(left_size_col) + F.col(right_size_col)) * ratio.numerator
    return F.call_function(
        "div", scaled + (ratio.denominator - 1), F.lit(ratio.denominator)
    )


def _build_prefix_postings(sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return a row per prefix token, where ``left`` counts the set's shingles from that token onward.

    The smaller set of a pair must share a larger fraction of its shingles, so only the start of its prefix is ``indexed``.
    """
    tokens = sets.select(
        "doc_id",
        "size",
        "own",
        "matches",
        F.posexplode("prefix").alias("place", "token"),
    )
    remaining = F.col("size") - F.col("own") - F.col("place")
    is_indexed = remaining + F.col("matches") > _min_required_overlap(
        "size", "size", min_similarity
    )
    return tokens.select(
        "token",
        "doc_id",
        "size",
        "matches",
        remaining.alias("left"),
        is_indexed.alias("indexed"),
    )


def _find_linked_groups(
    prefixes: DataFrame, sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the connected component (``group``) of every ``doc_id`` that has a similar document."""
    groups = create_local_df(prefixes.sparkSession, [], "doc_id long, group long")
    cross_group_postings = _filter_cross_group_postings(
        _with_group(prefixes, groups), min_similarity
    )
    for num_pivots in (*PIVOT_COUNTS, None):
        frequent_postings = cross_group_postings.filter(
            F.col("holders") > (num_pivots or 0)
        )
        if frequent_postings.isEmpty():
            continue
        edges = stage(
            _verified(
                _generate_candidate_pairs(
                    frequent_postings, num_pivots, min_similarity
                ),
                sets,
            ).select("one", "other")
        )
        if not edges.isEmpty():
            groups = stage(
                connected_components(groups.union(edges))
                .drop("size")
                .toDF("doc_id", "group")
            )
            cross_group_postings = (
                _filter_cross_group_postings(
                    _with_group(cross_group_postings, groups), min_similarity
                )
                if num_pivots
                else None
            )
    return groups


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return (
        rows.drop("group")
        .join(groups, "doc_id", "left")
        .withColumn("group", F.coalesce("group", "doc_id"))
    )


def _centrality() -> Column:
    """Return a key that sorts a token's documents by their count of rarer shingles, so originals precede edits."""
    return F.struct((F.col("size") - F.col("left")).alias("rarer"), "doc_id")


def _filter_cross_group_postings(
    prefixes: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Keep postings that can still connect two groups, flagging those ``inside`` their token's central group."""
    is_indexed = F.col("indexed")
    token_stats = prefixes.groupBy("token").agg(
        F.min_by("group", F.when(is_indexed, _centrality())).alias("central_group"),
        F.min(F.when(is_indexed, F.col("size"))).alias("smallest"),
        F.count("*").alias("holders"),
        (F.min("group") < F.max("group")).alias("divided"),
    )
    with_stats = prefixes.drop("holders").join(
        stage(token_stats.filter("divided AND smallest IS NOT NULL")), "token"
    )
    eligible = with_stats.filter(
        F.col("left") + F.col("matches")
        > _min_required_overlap("size", "smallest", min_similarity)
    )
    flagged = eligible.withColumn("inside", F.col("group") == F.col("central_group"))
    return stage(flagged.drop("central_group", "smallest", "divided"))


def _generate_candidate_pairs(
    prefixes: DataFrame, num_pivots: int | None, min_similarity: Fraction
) -> DataFrame:
    """Return cross-group pairs that share enough prefix tokens and pass the length and positional filters.

    With ``num_pivots``, only that many central documents are indexed per token, and each document keeps
    about as many candidates. Two postings inside a token's central group are never joined.
    """
    index = prefixes.filter("indexed")
    pair_filter = F.col("a.group") != F.col("b.group")
    if num_pivots:
        index = get_first_n_per_key(index, ["token"], [_centrality()], num_pivots)
    else:
        pair_filter &= F.expr("(a.size, a.doc_id) < (b.size, b.doc_id)")
    inside_join_keys = F.when(F.col("inside"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    probes = prefixes.withColumn("inside", F.explode(inside_join_keys))

    overlap = _min_required_overlap("a.size", "b.size", min_similarity)
    required_matches = F.least("a.matches", "b.matches")
    can_match = (F.least("a.size", "b.size") >= overlap) & (
        F.least("a.left", "b.left") + required_matches > overlap
    )
    token_matches = (
        index.alias("a")
        .join(probes.alias("b"), ["token", "inside"])
        .filter(pair_filter & can_match)
    )
    pair_ids = [F.col("a.doc_id").alias("one"), F.col("b.doc_id").alias("other")]
    total_size = (F.col("a.size") + F.col("b.size")).alias("sizes")
    match_counts = token_matches.groupBy(
        *pair_ids,
        total_size,
        overlap.alias("overlap"),
        required_matches.alias("matches"),
    ).count()
    pairs = match_counts.filter(F.col("count") >= F.col("matches"))
    return (
        get_first_n_per_key(
            pairs, ["other"], [F.desc("count"), "one"], max(num_pivots, 3)
        )
        if num_pivots
        else pairs
    )


def _verified(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the candidates whose full sets meet the required overlap, with their ``shared`` shingle count."""

    def count_shared_tokens(batches):
        for batch in batches:
            shared_counts = [
                len(
                    np.intersect1d(
                        _unpack_tokens(left.as_py()),
                        _unpack_tokens(right.as_py()),
                        assume_unique=True,
                    )
                )
                for left, right in zip(batch["one_tokens"], batch["other_tokens"])
            ]
            yield batch.select(PAIR_COLUMNS).append_column(
                "shared", pa.array(shared_counts, pa.int64())
            )

    pairs = stage(candidates.select(PAIR_COLUMNS))
    for side in ("other", "one"):
        pairs = pairs.join(
            sets.filter("matches > 0")
            .select("doc_id", "tokens")
            .toDF(side, f"{side}_tokens"),
            side,
        )
    pair_overlaps = pairs.mapInArrow(
        count_shared_tokens,
        ", ".join(f"{name} long" for name in [*PAIR_COLUMNS, "shared"]),
    )
    return pair_overlaps.filter("shared >= overlap")
