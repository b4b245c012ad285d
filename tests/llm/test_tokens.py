"""Test cached encoding and tree-based merging against full-text tokenization."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from searchperf.llm import bpe, tokens
from searchperf.llm.tokens import TextCodec
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_text

FRAGMENTS = [
    *filter(None, EDGE_CASE_TEXTS),
    *"ab ,.'\n",
    "the",
    "'ll",
    "́",
    "̣",
    "̖",
    "ᄀ",
    "ᅡ",
    "×",
    "ß",
]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec(request, tokenizer_path) -> TextCodec:
    return TextCodec(
        Path(tokenizer_path).with_name(request.param).read_text(encoding="utf-8")
    )


def make_fuzz_text(rng: random.Random) -> str:
    return "".join(
        rng.choice(FRAGMENTS) * rng.choice([1, 1, 1, 1, 2, 3, 150])
        for _ in range(rng.randrange(25))
    )


def test_cached_encoding_matches_full_text_encoding(codec, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_CACHE_BYTES", 200_000)
    rng = random.Random(1)
    for count in [1, 0, *[100] * 10]:
        texts = ["", *(make_fuzz_text(rng) for _ in range(count))]
        ids, offsets = codec.encode(pa.array(["skipped", *texts])[1:], end_id=7)
        expected = [[*codec.encode_one(text), 7] for text in texts]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_encodes_low_code_points_within_and_around_words(codec):
    text = "".join(
        f"{char} {char}{char} ab{char}cd {char}e\n{char} "
        for char in map(chr, range(0x600))
    )
    assert codec.encode(pa.array([text]))[0].tolist() == codec.encode_one(text).tolist()


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(tokenizer_path):
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8")) | {
        "pre_tokenizer": None
    }
    codec = TextCodec(json.dumps(config))
    texts = ["to get her, now", "", "to get her, now"]
    assert (
        codec.encode(pa.array(texts))[0].tolist()
        == codec.encode_one(texts[0]).tolist() * 2
    )


def test_merged_encodings_match_full_text_encoding(codec):
    rng = random.Random(2)
    long_words = [
        "a" * 3001,
        "ab" * 900 + "a",
        make_random_text(rng, 900).replace(" ", ""),
        "a" + "̖" * 700 + "́",
    ]
    for text in [
        *long_words,
        " " * 900 + "x",
        "x " * 700,
        *(make_fuzz_text(rng) for _ in range(120)),
    ]:
        leaves = bpe.split_into_leaves(text, rng.choice([40, 190, 500]))
        merged = bpe.merge_encodings(
            [bpe.EncodedText(leaf, codec.encode_one(leaf)) for leaf in leaves], codec
        )
        assert merged.ids.tolist() == codec.encode_one(text).tolist(), text


def test_merge_within_long_word_reencodes_only_near_boundaries(codec, monkeypatch):
    text = make_random_text(random.Random(3), 20_000).replace(" ", "")
    original_encode = codec.encode_one
    window_lengths = []
    leaves = [
        bpe.EncodedText(leaf, original_encode(leaf))
        for leaf in bpe.split_into_leaves(text, 8000)
    ]
    monkeypatch.setattr(
        codec,
        "encode_one",
        lambda window: window_lengths.append(len(window)) or original_encode(window),
    )
    assert (
        bpe.merge_encodings(leaves, codec).ids.tolist()
        == original_encode(text).tolist()
    )
    assert sum(window_lengths) < len(text) / 5


def test_document_encoding_and_decoding_match_tokenizers_library(
    documents, tokenizer_path
):
    rng = random.Random(4)
    codec = TextCodec(Path(tokenizer_path).read_text(encoding="utf-8"))
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(make_fuzz_text(rng) for _ in range(30)),
                make_random_text(rng, 5000),
            ]
        )
    )
    expected = {}
    for doc_id, text in texts.items():
        ids = codec.tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[doc_id] = (
            np.array(ids, "<u4").tobytes(),
            codec.tokenizer.decode(ids, skip_special_tokens=False),
        )

    one_step_df = bpe.encode_documents(
        documents(texts), tokenizer_path, leaf_chars=300, with_decoded=True
    )
    two_step_df = bpe.decode_documents(
        bpe.encode_documents(documents(texts), tokenizer_path), tokenizer_path
    )
    for result_df in (one_step_df, two_step_df):
        assert {
            row.doc_id: (bytes(row.ids), row.decoded) for row in result_df.collect()
        } == expected
