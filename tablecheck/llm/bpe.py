"""Byte-pair encoding (BPE) and decoding, with merges vectorized across words in NumPy.

Vocabularies are loaded from ``tokenizers`` JSON files, and the output matches that library's.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tablecheck.llm.arrays import (
    get_list_lengths,
    build_list_array,
    offsets,
    get_run_ids,
    split_batch,
    iter_text_chunks,
    get_utf8_buffers,
)
from tablecheck.llm.documents import select_id_and_text

# Pre-tokenization pattern that byte-level vocabularies use to split text into words.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Byte-level vocabularies map visible bytes to themselves and all other bytes to code points starting at U+0100.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in VISIBLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(VISIBLE_BYTES)))
}

# Larger chunks benefit more from deduplication, since each distinct word is merged only once per chunk.
CHUNK_BYTES = 3 << 20
SEGMENTS_PER_BATCH = 20_000
TOKENS_PER_CHUNK = 200_000

NO_MERGE = np.iinfo(np.int32).max

ENCODED_SCHEMA = "doc_id long, token_ids array<int>"

TaskFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Merges:
    """BPE merge table: sorted pair keys, their ranks, and the merged token ID for each rank."""

    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    products: np.ndarray
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray

    @classmethod
    def of(cls, model: dict) -> "Merges":
        vocab = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        left, right, merged_ids = (
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64)
            .reshape(-1, 3)
            .T
        )
        rank_by_token = np.full(max(vocab.values()) + 1, -1)
        np.maximum.at(rank_by_token, merged_ids, np.arange(len(pairs)))
        if (
            np.maximum(rank_by_token[left], rank_by_token[right])
            >= np.arange(len(pairs))
        ).any():
            raise ValueError("Every merge must rank after those that make its parts")
        keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        order = np.argsort(keys)
        characters = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        alphabets = [
            np.array([vocab[character + suffix] for character in characters], np.int32)
            for suffix in ("", model.get("end_of_word_suffix") or "")
        ]
        return cls(
            keys[order],
            np.append(order[:-1], NO_MERGE).astype(np.int32),
            merged_ids.astype(np.int32),
            *alphabets,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank by binary search, returning ``NO_MERGE`` for unknown pairs."""
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_MERGE
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as a list of token IDs. Words must be non-empty.

        All symbols are stored in one flat array. Each iteration merges every occurrence of each word's
        lowest-ranked pair, updates ranks only for changed pairs, and removes finished words from the array.
        """
        data, word_offsets = get_utf8_buffers(words)
        lengths = np.diff(word_offsets)
        word_indices = np.arange(len(words))
        last_positions = word_offsets[1:] - 1
        symbols = self.byte_ids[data]
        symbols[last_positions] = self.last_byte_ids[data[last_positions]]
        ranks = self.ranks(symbols, np.roll(symbols, -1))
        finished = [(word_indices[:0], lengths[:0], symbols[:0])]
        while len(word_indices):
            word_offsets = offsets(lengths)
            ranks[word_offsets[1:] - 1] = NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, word_offsets[:-1])
            is_active = min_ranks != NO_MERGE
            keep_mask = is_active.repeat(lengths)
            finished.append(
                (word_indices[~is_active], lengths[~is_active], symbols[~keep_mask])
            )

            positions = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks.repeat(lengths)) & keep_mask)
            )
            symbols[positions] = self.products[ranks[positions]]
            keep_mask[positions + 1] = False
            ranks[positions] = -1
            lengths = np.add.reduceat(keep_mask, word_offsets[:-1], dtype=np.int64)[
                is_active
            ]
            word_indices = word_indices[is_active]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]

            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate([merged - 1, merged])
            ranks[changed] = self.ranks(
                symbols[changed], symbols.take(changed + 1, mode="clip")
            )
        word_indices, lengths, symbols = map(np.concatenate, zip(*finished))
        return build_list_array(lengths, symbols).take(np.argsort(word_indices))


class Encoder:
    """Pre-tokenizes texts according to the tokenizer config and applies BPE once per distinct word."""

    def __init__(self, config: dict, merges: Merges):
        self._merges = merges
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = (
            "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
            or r"[^\s\S]"
        )
        self._around_special = re.compile(f"({special_pattern})")
        # Latin letters are stable across Unicode versions. Other text falls back to the tokenizers library.
        self._unusual = r"[^\x00-\x{24F}]|" + special_pattern
        self._pattern = regex.compile(_get_pretokenizer_pattern(config))
        self._lower_case = "Lowercase" in _get_steps_by_type(config["normalizer"])
        self._library = tokenizers.Tokenizer.from_str(
            json.dumps(config | {"added_tokens": []})
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        segments, segment_counts = _split_into_segments(texts.fill_null(""))
        segments = segments.dictionary_encode()
        starts = range(0, len(segments.dictionary) + 1, SEGMENTS_PER_BATCH)
        words = pa.concat_arrays(
            [
                self._words(segments.dictionary.slice(start, SEGMENTS_PER_BATCH))
                for start in starts
            ]
        )
        distinct_words = words.flatten().dictionary_encode()
        starts = range(0, len(distinct_words.dictionary) + 1, SEGMENTS_PER_BATCH)
        token_ids = pa.concat_arrays(
            [
                self._ids(distinct_words.dictionary.slice(start, SEGMENTS_PER_BATCH))
                for start in starts
            ]
        )
        segment_token_ids = _concat_lists(
            token_ids.take(distinct_words.indices), get_list_lengths(words)
        )
        return _concat_lists(segment_token_ids.take(segments.indices), segment_counts)

    def _words(self, segments: pa.Array) -> pa.ListArray:
        texts = segments.to_numpy(zero_copy_only=False)
        words = list(
            map(
                self._pattern.findall,
                map(str.lower, texts) if self._lower_case else texts,
            )
        )
        for row in pc.indices_nonzero(
            pc.match_substring_regex(segments, self._unusual)
        ).to_pylist():
            words[row] = list(
                chain.from_iterable(
                    map(self._library_words, self._around_special.split(texts[row]))
                )
            )
        return pa.array(words, pa.list_(pa.string()))

    def _library_words(self, text: str) -> list[str]:
        if text in self._special:
            return [text]
        text = (
            self._library.normalizer.normalize_str(text)
            if self._library.normalizer
            else text
        )
        return [
            _token_to_bytes(word).decode()
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _ids(self, words: pa.Array) -> pa.ListArray:
        special_indices = (
            pc.index_in(words, pa.array(self._special, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )
        token_ids = pa.concat_arrays([self._merges.encode(words), special_ids])
        return token_ids.take(
            np.where(
                special_indices < 0, np.arange(len(words)), len(words) + special_indices
            )
        )


def encode_texts(documents_df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return each row's ``doc_id`` and ``token_ids``, without adding tokens, truncating or padding.

    Special token strings in the text are encoded as those tokens, and null text is treated as empty. Rows are
    encoded independently, so null and duplicate IDs pass through. Unsupported configs raise ``ValueError``.
    """
    return select_id_and_text(documents_df).mapInArrow(
        _make_encode_task(tokenizer_path), ENCODED_SCHEMA
    )


def decode_tokens(df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, replacing any existing column of that name.

    A byte-level decoder concatenates token bytes and replaces invalid UTF-8 with U+FFFD. Without a
    decoder, token strings are joined with spaces. Special tokens are kept, null and unknown IDs are
    skipped, and a null list is treated as empty.
    """
    df = df.drop("decoded")
    return df.mapInArrow(
        _make_decode_task(tokenizer_path),
        StructType([*df.schema, StructField("decoded", StringType())]),
    )


def encode_and_decode(documents_df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Run the equivalent of ``encode_texts`` then ``decode_tokens`` in one Python worker per task instead of two."""
    encode = _make_encode_task(tokenizer_path)
    decode = _make_decode_task(tokenizer_path)
    return select_id_and_text(documents_df).mapInArrow(
        lambda batches: decode(encode(batches)), f"{ENCODED_SCHEMA}, decoded string"
    )


def _make_encode_task(tokenizer_path: str | Path) -> TaskFunction:
    config = json.loads(Path(tokenizer_path).read_bytes())
    _get_pretokenizer_pattern(config)
    merges = Merges.of(config["model"])
    config["model"] = {"type": "BPE", "vocab": {}, "merges": []}

    def encode(batches):
        encoder = Encoder(config, merges)
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "token_ids": encoder.encode(chunk["text"])}
            )

    return encode


def _make_decode_task(tokenizer_path: str | Path) -> TaskFunction:
    config = json.loads(Path(tokenizer_path).read_bytes())
    if _get_steps_by_type(config["decoder"]).keys() - {"ByteLevel"}:
        raise ValueError("Only a byte-level decoder, or none, is supported")
    to_bytes, separator = (
        (_token_to_bytes, b"") if config["decoder"] else (str.encode, b" ")
    )
    bytes_by_id = {
        token_id: to_bytes(token)
        for token, token_id in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    lookup_table = pa.array(
        [bytes_by_id.get(token_id) for token_id in range(-1, max(bytes_by_id) + 2)],
        pa.binary(),
    )

    def decode(batches):
        for batch in batches:
            for chunk in split_batch(
                batch, get_list_lengths(batch["token_ids"]), TOKENS_PER_CHUNK
            ):
                counts = get_list_lengths(chunk["token_ids"])
                token_ids = chunk["token_ids"].flatten().fill_null(-1).to_numpy()
                token_bytes = lookup_table.take(
                    token_ids.clip(-1, len(lookup_table) - 2) + 1
                )
                if token_bytes.null_count:
                    is_known = token_bytes.is_valid().to_numpy(zero_copy_only=False)
                    counts = np.bincount(
                        get_run_ids(counts)[is_known], minlength=len(counts)
                    )
                    token_bytes = token_bytes.drop_null()
                text_bytes = pc.binary_join(
                    build_list_array(counts, token_bytes), pa.scalar(separator)
                ).to_pylist()
                texts = [text.decode(errors="replace") for text in text_bytes]
                yield chunk.append_column("decoded", pa.array(texts, pa.string()))

    return decode


def _get_steps_by_type(component: dict | None) -> dict[str, dict]:
    """Return the steps of a normalizer, pre-tokenizer or decoder, keyed by type."""
    if component and component["type"] == "Sequence":
        return {
            step["type"]: step
            for value in component.values()
            if isinstance(value, list)
            for step in value
        }
    return {component["type"]: component} if component else {}


def _get_pretokenizer_pattern(config: dict) -> str:
    """Validate the config and return its word regex. Words either keep their leading space or drop all whitespace."""
    model = config["model"]
    normalizers = _get_steps_by_type(config["normalizer"])
    pre_tokenizers = _get_steps_by_type(config["pre_tokenizer"])
    byte_level = pre_tokenizers.get("ByteLevel", {})
    split = pre_tokenizers.get("Split", {})
    unsupported_flags = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_flags += [
        byte_level.get("add_prefix_space", True),
        model["type"] != "BPE",
    ]
    for token in config["added_tokens"]:
        unsupported_flags += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        unsupported_flags.append(
            not re.fullmatch(r"[^\w\s]+\w+[^\w\s]+", token["content"])
        )
    if not any(unsupported_flags):
        if (
            list(pre_tokenizers) == ["ByteLevel"]
            and byte_level["use_regex"]
            and not normalizers
        ):
            return BYTE_LEVEL_PATTERN
        pattern = split.get("pattern", {}).get("Regex", " ")
        drops_whitespace = (
            split.get("invert")
            and split["behavior"] == "Removed"
            and not regex.search(pattern, " \t\n")
        )
        collapse_whitespace = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        normalizers_supported = all(
            step == collapse_whitespace or step_type in ("NFC", "Lowercase")
            for step_type, step in normalizers.items()
        )
        if (
            list(pre_tokenizers) == ["Split", "ByteLevel"]
            and drops_whitespace
            and normalizers_supported
            and not byte_level["use_regex"]
        ):
            return pattern
    raise ValueError("This vocabulary file is not a plain byte-level BPE")


def _token_to_bytes(name: str) -> bytes:
    return bytes(map(CHAR_TO_BYTE.__getitem__, name))


def _split_into_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments and return them with the segment count per text.

    Splits occur where whitespace follows a visible character, which is always a word boundary.
    """
    data, text_offsets = get_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    after_ascii = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F)
    after_two_byte_letter = (data[:-2] > 0xC2) & (data[:-2] < 0xE0)
    is_boundary[2:-1] = ((data[2:] == 0x20) | (data[2:] == 0x0A)) & (
        after_ascii | after_two_byte_letter
    )
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return segments, np.diff(np.searchsorted(starts, text_offsets))


def _concat_lists(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(offsets(group_sizes)), lists.values
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in "aaaa", by keeping every other pair starting with the leftmost."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]
