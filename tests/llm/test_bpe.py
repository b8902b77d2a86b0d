"""Tests that BPE encoding and decoding exactly match the tokenizers library."""

import json
import random

import pytest
from tokenizers import Tokenizer

from tablecheck.llm.bpe import decode_tokens, encode_and_decode, encode_texts
from tablecheck.llm.documents import get_tokenizer_path
from tests.helpers import create_df, normalize_and_sort, tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *"a aa A the The 's 'LL ' 1 23 ² ½ . !? - _ é É e\u0301 ß İ ǅ ſ ΟΔΟΣ σ я 日本 한 \u1112\u1161 🔧 </w> Ġ <| |>".split(),
    *[
        " ",
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\xad",
        "\u2003",
        "\ufeff",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(4000)]
    code_points = [
        *range(0x400),
        *rng.sample(range(0x400, 0xD800), 500),
        *rng.sample(range(0xE000, 0x20000), 500),
    ]
    texts += [
        f"a{char}b {char} {char}{char}.{char}  1" for char in map(chr, code_points)
    ]
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        "a" * 30_001,
        "".join(rng.choices("abcdefgh", k=20_000)),
        "Many words. " * 30_000,
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    path = get_tokenizer_path(name)
    texts = make_edge_case_texts()
    tokenizer = Tokenizer.from_file(str(path))
    token_ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    expected = dict(
        enumerate(
            zip(token_ids, tokenizer.decode_batch(token_ids, skip_special_tokens=False))
        )
    )
    actual = index_by_id(encode_and_decode(documents(spark, enumerate(texts)), path))
    assert [
        texts[doc_id] for doc_id in expected if actual[doc_id] != expected[doc_id]
    ] == []
    if name.startswith("byte"):
        assert [actual[doc_id][1] for doc_id in expected] == [
            text or "" for text in texts
        ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, name):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    rows = [
        (1, None, "old"),
        (2, [], "old"),
        (3, [72, None, -5, 10**6, 127, 300], "old"),
    ]
    result_df = decode_tokens(
        create_df(spark, "id INT, token_ids ARRAY<INT>, decoded STRING", rows),
        get_tokenizer_path(name),
    )
    assert index_by_id(result_df.drop("token_ids")) == {
        1: ("",),
        2: ("",),
        3: (tokenizer.decode([72, 10**6, 127, 300]),),
    }


def test_encode_preserves_null_and_duplicate_rows(spark):
    rows = [(None, None), (1, ""), (1, "")]
    result_df = encode_texts(
        documents(spark, rows), get_tokenizer_path(VOCABULARIES[0])
    )
    assert tuples(result_df) == normalize_and_sort((doc_id, []) for doc_id, _ in rows)


@pytest.mark.parametrize(
    "change",
    [{"normalizer": {"type": "NFKC"}}, {"pre_tokenizer": {"type": "Whitespace"}}],
)
def test_rejects_unsupported_tokenizer_config(spark, tmp_path, change):
    config_path = tmp_path / "changed.json"
    config_path.write_text(
        json.dumps(
            json.loads(get_tokenizer_path(VOCABULARIES[0]).read_bytes()) | change
        )
    )
    with pytest.raises(ValueError, match="plain byte-level"):
        encode_texts(documents(spark, []), config_path)
