"""Round-trip tests for the rANS entropy coder and token files."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from searchperf.llm import token_files
from searchperf.llm.rans import (
    SEGMENT_IDS,
    RansCoder,
    CorruptSegmentError,
    normalize_frequencies,
)
from searchperf.session import temporary_setting
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_text


def make_zipf_ids(count: int, vocabulary_size: int) -> np.ndarray:
    return np.random.default_rng(count).zipf(1.3, count) % vocabulary_size


@pytest.mark.parametrize("vocabulary", [1, 2, 200_000])
@pytest.mark.parametrize("count", [1, 513, 70_001, SEGMENT_IDS, 2 * SEGMENT_IDS + 3])
def test_segments_decode_independently(count, vocabulary):
    ids = make_zipf_ids(count, vocabulary)
    coder = RansCoder(normalize_frequencies(np.bincount(ids)))
    segments = coder.encode(ids)
    assert len(segments) == -(-count // SEGMENT_IDS)
    for i in reversed(range(len(segments))):
        assert np.array_equal(
            coder.decode(segments[i]), ids[i * SEGMENT_IDS :][:SEGMENT_IDS]
        )


def test_compressed_size_is_close_to_entropy():
    ids = make_zipf_ids(1_000_000, 50_000)
    counts = np.bincount(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert (
        sum(map(len, RansCoder(normalize_frequencies(counts)).encode(ids)))
        < 1.04 * entropy_bytes
    )


def test_decode_rejects_corrupt_segments():
    ids = make_zipf_ids(20_000, 300)
    coder = RansCoder(normalize_frequencies(np.bincount(ids)))
    (segment,) = coder.encode(ids)
    # Deliberately corrupt the segment: flip a bit in the header, coder states or payload words, or truncate it.
    bit_flipped = [
        segment[:offset] + bytes([segment[offset] ^ 64]) + segment[offset + 1 :]
        for offset in (0, 4, 8, 13, 2000)
    ]
    for corrupt_segment in [*bit_flipped, segment[:-40], segment[:5]]:
        with pytest.raises(CorruptSegmentError):
            coder.decode(corrupt_segment)


def test_token_files_store_documents_in_doc_id_order(
    spark, documents, tokenizer_path, tmp_path
):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = [
        *EDGE_CASE_TEXTS,
        "7 " * (SEGMENT_IDS + 50),
        *(make_random_text(rng, rng.randrange(300)) for _ in range(200)),
    ]
    texts = dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        token_files.write_token_files(
            documents(texts), tokenizer_path, 1, str(tmp_path)
        )
    assert spark.read.parquet(f"{tmp_path}/shards").count() > 1

    token_stream, expected = [], {}
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        expected[doc_id] = (len(token_stream), ids)
        token_stream += ids
    stored_rows = token_files.read_documents(spark, str(tmp_path)).collect()
    assert {
        row.doc_id: (row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in stored_rows
    } == expected

    for start, stop in [(5, 9), (300_000, len(token_stream) + 10)]:
        chunks = sorted(
            token_files.read_range(spark, str(tmp_path), start, stop).collect()
        )
        assert (
            np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
            == token_stream[start:stop]
        )
