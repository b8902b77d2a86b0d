"""Score toxicity per clause with a weighted grammar, and learn its insult lexicon from labelled data."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.arrays import get_list_lengths, get_run_ids, iter_text_chunks
from tablecheck.llm.documents import select_id_and_text, deduplicate_by_key
from tablecheck.llm.grammar import (
    HARM,
    INSULT,
    OTHER,
    WORD_CLASSES,
    Transducer,
    toxicity_grammar,
)
from tablecheck.sources.scratch import stage

# Seed lexicon of common English insults, available before any training.
SEED_INSULTS = "asshole bastard cretin dimwit idiot idiots imbecile jerk loser losers moron morons scumbag stupid"

# Placeholder term whose weight applies to every matched threat.
THREAT_TERM = "<threat>"

WORD_PATTERN = r"[\p{L}\p{M}]++(?:'[\p{L}\p{M}]++)?"
TOKEN_PATTERN = regex.compile(WORD_PATTERN + '|[",:“”„«»]')
CLAUSE_END_PATTERN = r"[.!?;\n]+"

# A term is either a word or a stem such as "idio*", which matches all longer words with that prefix.
STEM_LENGTHS = range(8, 3, -1)

# In the untrained model, a text starts at these log-odds and one plain match makes it likely toxic.
PRIOR_BIAS = -4.0
PRIOR_WEIGHT = 5.0
PRIOR_STRENGTH = 0.3

# A learned term's prior is a fraction of PRIOR_WEIGHT, reaching one half at this evidence score.
HALF_CONFIDENCE_EVIDENCE = 10.0
MIN_PRECISION = 0.6


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model whose log-odds are ``bias`` plus the sum of term weight times grammar weight per match."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(
            [THREAT_TERM, *SEED_INSULTS.split()], PRIOR_WEIGHT
        )
    )
    bias: float = PRIOR_BIAS
    grammar: Transducer = field(default_factory=toxicity_grammar)
    word_classes: Mapping[int, str] = field(default_factory=WORD_CLASSES.copy)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, ``n_clauses`` matched and the ``worst_clause`` for each row.

    Null or empty text has no clauses and gets the minimum score. ``worst_clause`` is lowercased, and ties
    go to the first clause. Rows are scored independently, so null and duplicate ids pass through.
    """

    def score_partition(batches):
        for chunk in iter_text_chunks(batches):
            log_odds = np.full(chunk.num_rows, model.bias)
            clause_counts = np.zeros(chunk.num_rows, np.int64)
            worst_clauses = [(-1.0, None)] * chunk.num_rows
            for row, clause, matches in _iter_matched_clauses(chunk["text"], model):
                weight = sum(
                    model.weights.get(term, 0.0) * grammar_weight
                    for term, grammar_weight in matches
                )
                log_odds[row] += weight
                clause_counts[row] += 1
                if weight > worst_clauses[row][0]:
                    worst_clauses[row] = weight, clause
            columns = {
                "doc_id": chunk["doc_id"],
                "score": _sigmoid(log_odds),
                "n_clauses": clause_counts,
            }
            yield pa.record_batch(
                {
                    **columns,
                    "worst_clause": pa.array(
                        [text for _, text in worst_clauses], pa.string()
                    ),
                }
            )

    return select_id_and_text(documents).mapInArrow(
        score_partition,
        "doc_id long, score double, n_clauses long, worst_clause string",
    )


def learn_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 2000,
    min_evidence: float = 5.5,
) -> ToxicityModel:
    """Extend the default model with learned insults, in any language, and fit all weights to ``labels``.

    ``labels`` has a ``doc_id`` and a 0/1 ``toxic`` column. At most ``max_examples`` labelled documents
    are sampled by id hash and read in full. A term qualifies as an insult if most texts containing it are
    toxic, with a log-likelihood ratio of at least ``min_evidence`` against the base rate. The top
    ``max_terms`` by evidence are kept. Null labels and ids are ignored, and duplicate labels resolve to
    their maximum. The default model is returned unless the sample contains both classes.
    """
    doc_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    doc_labels = doc_labels.agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    ).dropna()
    sample_df = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    train_df = deduplicate_by_key(
        stage(select_id_and_text(documents).join(F.broadcast(sample_df), "doc_id"))
    )
    model = ToxicityModel()
    base_rate = train_df.agg(F.avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return model
    terms_df = _compute_term_evidence(train_df, base_rate).filter(
        F.col("evidence") >= min_evidence
    )
    insults = terms_df.orderBy(F.desc("evidence"), "term").take(max_terms)
    priors = {
        term: PRIOR_WEIGHT * evidence / (evidence + HALF_CONFIDENCE_EVIDENCE)
        for term, evidence in insults
    }
    return _fit_weights(train_df, replace(model, weights={**priors, **model.weights}))


def _iter_matched_clauses(
    texts: pa.Array, model: ToxicityModel
) -> Iterator[tuple[int, str, list[tuple[str, float]]]]:
    """Yield the row index, text and weighted terms of each clause that the grammar matches."""
    word_to_symbol = {
        word: symbol
        for symbol, words in model.word_classes.items()
        for word in words.split()
    }
    clause_lists = pc.split_pattern_regex(
        pc.replace_substring(pc.utf8_lower(texts), "’", "'"), CLAUSE_END_PATTERN
    )
    clauses = clause_lists.flatten()
    # Only clauses with an insult or harm word can match, so prefilter in Arrow to avoid processing the rest in Python.
    trigger_pattern = "|".join(
        re.escape(term.rstrip("*"))
        for term in [*model.weights, *model.word_classes[HARM].split()]
    )
    is_candidate = pc.match_substring_regex(clauses, trigger_pattern).to_numpy(
        zero_copy_only=False
    )
    for row, clause in zip(
        get_run_ids(get_list_lengths(clause_lists))[is_candidate].tolist(),
        clauses.filter(is_candidate).to_pylist(),
    ):
        words = TOKEN_PATTERN.findall(clause)
        terms = [
            None if word in word_to_symbol else _match_term(word, model.weights)
            for word in words
        ]
        symbols = [
            INSULT if term else word_to_symbol.get(word, OTHER)
            for word, term in zip(words, terms)
        ]
        if matches := [
            (terms[position] or THREAT_TERM, weight)
            for position, weight in model.grammar.matches(symbols)
        ]:
            yield row, clause.strip(), matches


def _match_term(word: str, terms: Mapping[str, float]) -> str | None:
    """Return the exact term for ``word``, falling back to the longest matching stem, or None."""
    if word in terms:
        return word
    for length in STEM_LENGTHS:
        if length < len(word) and (stem := word[:length] + "*") in terms:
            return stem
    return None


def _compute_term_evidence(train_df: DataFrame, base_rate: float) -> DataFrame:
    """Return the terms that occur mostly in toxic texts, with their log-likelihood ratio as ``evidence``.

    Toxic occurrences count once per distinct next word, so duplicates of a toxic text do not inflate benign terms.
    """
    words = F.array_distinct(
        F.regexp_extract_all(
            F.replace(F.lower("text"), F.lit("’"), F.lit("'")), F.lit(WORD_PATTERN), 0
        )
    )
    bigrams = F.arrays_zip("words", F.slice("words", 2, F.size("words")))
    words_df = train_df.select("doc_id", "toxic", words.alias("words"))
    words_df = words_df.select(
        "doc_id", "toxic", F.inline(bigrams).alias("word", "next")
    )
    stems = [
        F.when(F.length("word") > n, F.concat(F.left("word", F.lit(n)), F.lit("*")))
        for n in STEM_LENGTHS
    ]
    terms_df = words_df.withColumn("term", F.explode(F.array("word", *stems))).filter(
        "term IS NOT NULL"
    )

    is_toxic = F.col("toxic") == 1
    hits = F.col("hits")
    misses = F.col("misses")
    toxic_id = F.when(is_toxic, F.col("doc_id"))
    counts_df = terms_df.groupBy("term").agg(
        F.count_distinct(F.when(is_toxic, F.xxhash64("next"))).alias("hits"),
        F.count_if(~is_toxic).alias("misses"),
        (F.min(toxic_id) < F.max(toxic_id)).alias("in_several"),
    )
    precision = (hits + 0.5) / (hits + misses + 1)
    evidence = hits * F.log(precision / base_rate) + misses * F.log(
        (1 - precision) / (1 - base_rate)
    )
    toxic_terms_df = counts_df.filter(
        F.col("in_several") & (precision > max(MIN_PRECISION, base_rate))
    )
    return toxic_terms_df.select("term", evidence.alias("evidence"))


def _fit_weights(
    train_df: DataFrame, model: ToxicityModel, num_iterations: int = 200
) -> ToxicityModel:
    """Fit logistic regression on grammar matches, regularized towards the priors, with non-negative term weights."""
    term_to_id = {term: term_id for term_id, term in enumerate(model.weights, start=1)}

    def extract_features(batches):
        schema = pa.schema(
            {"doc_id": pa.int64(), "term": pa.int64(), "weight": pa.float64()}
        )
        for chunk in iter_text_chunks(batches):
            ids = chunk["doc_id"].to_pylist()
            records = [
                {"doc_id": ids[row], "term": term_to_id[term], "weight": weight}
                for row, _, matches in _iter_matched_clauses(chunk["text"], model)
                for term, weight in matches
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    label_table = train_df.select("doc_id", "toxic").toArrow().sort_by("doc_id")
    matches_df = train_df.mapInArrow(
        extract_features, "doc_id long, term long, weight double"
    )
    # Term 0 is the intercept: its feature value is 1 for every example and its weight is the bias.
    features = (
        matches_df.groupBy("doc_id", "term")
        .sum("weight")
        .union(train_df.select("doc_id", F.lit(0), F.lit(1.0)))
    )
    features = features.toArrow().sort_by(
        [("doc_id", "ascending"), ("term", "ascending")]
    )
    doc_ids, term_ids, values = (column.to_numpy() for column in features.columns)
    rows = np.searchsorted(label_table["doc_id"].to_numpy(), doc_ids)
    labels = label_table["toxic"].to_numpy()

    prior = np.array([model.bias, *model.weights.values()])
    weights = prior.copy()
    row_sums = np.bincount(rows, values)
    for _ in range(num_iterations):
        predicted = _sigmoid(np.bincount(rows, weights[term_ids] * values))
        gradient = np.bincount(
            term_ids, (labels - predicted)[rows] * values, len(prior)
        ) - PRIOR_STRENGTH * (weights - prior)
        curvature = np.bincount(
            term_ids,
            (predicted * (1 - predicted) * row_sums)[rows] * values,
            len(prior),
        )
        weights += (gradient / (curvature + PRIOR_STRENGTH)).clip(-0.5, 0.5) / 2
        weights[1:] = weights[1:].clip(min=0)
    return replace(
        model,
        bias=float(weights[0]),
        weights=dict(zip(model.weights, weights[1:].tolist())),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
