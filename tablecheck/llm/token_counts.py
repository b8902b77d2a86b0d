"""Count tokens per field or section from a single tokenization of the whole document.

Tokenizing sections separately gives different totals, because tokens can span section boundaries.
"""

import base64
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.columns import column
from tablecheck.llm.arrays import (
    build_list_array,
    offsets,
    get_run_ids,
    iter_text_chunks,
)
from tablecheck.llm.bpe import BYTE_LEVEL_PATTERN
from tablecheck.llm.documents import select_id_and_text

ATTRIBUTION_RULES = ("first", "last", "majority", "proportional")

# Default sections: the first line is the title and each later line a paragraph, including trailing newlines.
TITLE_AND_PARAGRAPHS_PATTERN = r"(?P<title>\A[^\n]+\n?)|(?P<paragraph>[^\n]+\n?|\n)"

SECTION_SCHEMA = "struct<name: string, start: long, end: long>"
TOKEN_COUNTS_SCHEMA = (
    "doc_id long, n_tokens long, n_crossing long, n_unassigned long, "
    "sections array<struct<name: string, start: long, end: long, tokens: double>>"
)


def concat_fields(df: DataFrame, fields: list[str], separator: str = "\n") -> DataFrame:
    """Return ``doc_id``, ``fields`` concatenated as ``text``, and their ``sections``. Nulls are treated as empty."""
    values = [F.coalesce(column(name).cast("string"), F.lit("")) for name in fields]
    sections, start = [], F.lit(0)
    for name, value in zip(fields, values):
        sections.append(
            F.struct(F.lit(name), start, start + F.length(value)).cast(SECTION_SCHEMA)
        )
        start += F.length(value) + len(separator)
    return df.select(
        "doc_id",
        F.concat_ws(separator, *values).alias("text"),
        F.array(*sections).alias("sections"),
    )


def count_tokens(
    documents: DataFrame,
    ranks_file: str | Path,
    sections: Column | str = TITLE_AND_PARAGRAPHS_PATTERN,
    rule: str = "majority",
    split_pattern: str = BYTE_LEVEL_PATTERN,
) -> DataFrame:
    """Count the tokens in each row's text and in each of its sections. The output has ``TOKEN_COUNTS_SCHEMA``.

    ``ranks_file`` is a byte-level vocabulary in tiktoken's format. ``sections`` is either a column of
    (name, start, end) with 0-based, end-exclusive character offsets, or a regex whose matches are the
    sections, named after their capture group. Sections may overlap or leave gaps, are clipped to the text,
    and are empty if a bound is null. A token counts as crossing if it overlaps several sections or lies
    partly outside its only section. ``rule`` attributes each token among the sections it overlaps:

    - ``first`` or ``last``: the section whose overlap starts earliest or ends latest, respectively;
    - ``majority``: the section with the largest overlap in characters;
    - ``proportional``: every section, in proportion to its overlap.

    Ties go to the section listed first, and a token that overlaps no section is unassigned, so the counts
    always sum to ``n_tokens``. Null text is treated as empty, and special tokens are encoded as ordinary
    text. Rows are processed independently, so null and duplicate ids pass through.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {ATTRIBUTION_RULES}")
    lines = Path(ranks_file).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = regex.compile(sections) if isinstance(sections, str) else None
    extra_cols = (
        [] if pattern else [sections.cast(f"array<{SECTION_SCHEMA}>").alias("sections")]
    )

    def count_partition_tokens(batches):
        tokenizer = _Tokenizer(ranks, split_pattern)
        for chunk in iter_text_chunks(batches):
            texts = chunk["text"].fill_null("").to_pylist()
            if pattern:
                spans = [
                    [
                        (match.lastgroup, *match.span())
                        for match in pattern.finditer(text)
                    ]
                    for text in texts
                ]
            else:
                spans = list(map(_clip_sections, chunk["sections"].to_pylist(), texts))
            counts = _attribute_tokens(
                texts, list(map(tokenizer.token_bytes, texts)), spans, rule
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], **counts})

    return select_id_and_text(documents, *extra_cols).mapInArrow(
        count_partition_tokens, TOKEN_COUNTS_SCHEMA
    )


class _Tokenizer:
    """A tokenizer that returns the byte length of each token, for computing token offsets."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str):
        self._ranks = ranks
        self._split_pattern = split_pattern
        self._encode = self._encoder(split_pattern)
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int32)
        self._lengths[list(ranks.values())] = list(map(len, ranks))

    def token_bytes(self, text: str) -> np.ndarray:
        try:
            return self._lengths[self._encode(text)]
        except ValueError:
            # tiktoken's regex engine fails on a run of a million spaces, so split here and use it only for BPE merges.
            words = regex.findall(self._split_pattern, text)
            return self._lengths[
                np.concatenate(list(map(self._encoder(r"(?s).+"), words)))
            ]

    def _encoder(self, pattern: str) -> Callable[[str], np.ndarray]:
        encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )
        return partial(encoding.encode_to_numpy, disallowed_special=())


def _clip_sections(
    sections: list[dict | None] | None, text: str
) -> list[tuple[str | None, int, int]]:
    clipped = []
    for name, start, end in (section.values() for section in sections or [] if section):
        start, end = (
            (0, 0)
            if start is None or end is None
            else (min(max(pos, 0), len(text)) for pos in (start, end))
        )
        clipped.append((name, start, max(start, end)))
    return clipped


def _compute_character_spans(
    texts: list[str], token_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's character span in the concatenated texts, expanded to whole UTF-8 characters."""
    utf8_bytes = np.frombuffer("".join(texts).encode(), np.uint8)
    cumulative_chars = np.cumsum(utf8_bytes & 0xC0 != 0x80, dtype=np.int32)
    byte_offsets = offsets(token_bytes)
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _attribute_tokens(
    texts: list[str],
    token_bytes: list[np.ndarray],
    sections: list[list[tuple]],
    rule: str,
) -> dict:
    """Interval-join the tokens of ``texts`` to their sections and attribute each token according to ``rule``."""
    token_counts, section_counts = (
        np.array(list(map(len, items)), np.int64) for items in (token_bytes, sections)
    )
    token_starts, token_ends = _compute_character_spans(
        texts, np.concatenate(token_bytes)
    )
    flat_sections = [section for doc_sections in sections for section in doc_sections]
    bounds = (
        np.array([section[1:] for section in flat_sections], np.int64)
        .reshape(-1, 2)
        .T.copy()
    )
    starts, ends = bounds + offsets(list(map(len, texts)))[get_run_ids(section_counts)]

    # Tokens are sorted, so those overlapping a section form a contiguous range.
    first_tokens = np.searchsorted(token_ends, starts, side="right")
    overlap_counts = np.where(
        starts < ends, np.searchsorted(token_starts, ends) - first_tokens, 0
    )
    section_idx = get_run_ids(overlap_counts)
    token_idx = (
        np.arange(len(section_idx))
        + (first_tokens - offsets(overlap_counts)[:-1])[section_idx]
    )
    low = np.maximum(token_starts[token_idx], starts[section_idx])
    high = np.minimum(token_ends[token_idx], ends[section_idx])

    sections_per_token = np.bincount(token_idx, minlength=len(token_starts))
    is_crossing = sections_per_token > 1
    is_crossing[token_idx[high - low < (token_ends - token_starts)[token_idx]]] = True
    shares = np.ones(len(token_idx))
    is_shared = sections_per_token[token_idx] > 1
    shares[is_shared] = _compute_token_shares(
        token_idx[is_shared], low[is_shared], high[is_shared], rule
    )

    names = pa.array([name for name, _, _ in flat_sections], pa.string())
    tokens_per_section = np.bincount(section_idx, shares, len(flat_sections)).astype(
        np.float64
    )
    section_structs = pa.StructArray.from_arrays(
        [names, *bounds, tokens_per_section], ["name", "start", "end", "tokens"]
    )
    rows = get_run_ids(token_counts)
    return {
        "n_tokens": token_counts,
        "n_crossing": np.bincount(rows[is_crossing], minlength=len(texts)),
        "n_unassigned": np.bincount(
            rows[sections_per_token == 0], minlength=len(texts)
        ),
        "sections": build_list_array(section_counts, section_structs),
    }


def _compute_token_shares(
    token_idx: np.ndarray, low: np.ndarray, high: np.ndarray, rule: str
) -> np.ndarray:
    """Return the fraction of its token attributed to each overlap ``[low, high)``."""
    if rule == "proportional":
        return (high - low) / np.bincount(token_idx, high - low)[token_idx]
    order = np.lexsort(
        ({"first": low, "last": -high, "majority": low - high}[rule], token_idx)
    )
    shares = np.zeros(len(token_idx))
    shares[order[np.unique(token_idx[order], return_index=True)[1]]] = 1
    return shares
