"""Test exact and line-level deduplication against in-memory reference implementations."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from searchperf.llm import exact_dedup, line_dedup
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_text


@pytest.mark.parametrize("max_filter_words", [exact_dedup.MAX_FILTER_WORDS, 3])
def test_finds_duplicate_groups_of_any_size(documents, max_filter_words):
    duplicates = [
        f"Copy {size}"
        for size in (2, 3, 4, 8, 15, 16, 17, 256, 700)
        for _ in range(size)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "COPY 2",
        "Ünï Code",
        "Ünï code",
        "ünï code",
        *duplicates,
        *map(str, range(1000)),
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[sha256((text or "").encode().lower()).digest()].append(doc_id)
    expected = [
        (member_id, max(ids), len(ids), member_id == max(ids), digest)
        for digest, ids in groups.items()
        for member_id in ids
    ]
    result_df = exact_dedup.find_exact_duplicates(
        documents(enumerate(texts)), max_filter_words
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_candidate_filter_excludes_nearly_all_unique_rows(spark):
    digests_df = spark.range(100_000).selectExpr(
        "unhex(sha2(string(if(id < 2000, id % 1000, id)), 256)) AS digest"
    )
    candidates_df, unique_df = exact_dedup.split_duplicate_candidates(digests_df)
    assert (
        2000 <= candidates_df.count() < 4000
        and candidates_df.count() + unique_df.count() == 100_000
    )


def test_keeps_duplicate_lines_only_in_first_document(documents):
    rng = random.Random(1)
    edge_cases = [
        "123456789",
        "1234567890",
        " 123456789\t",
        "🍵" * 9,
        "🍵" * 10,
        "École Normale",
        "école normale",
    ]
    line_pool = [
        *edge_cases,
        "\x0bÉCOLE NORMALE\r",
        " 1234567890",
        "",
        *(make_random_text(rng, 4) for _ in range(1500)),
    ]
    texts = [*EDGE_CASE_TEXTS, "all rights reserved\n" * 3]
    for _ in range(600):
        texts.append(
            "\n".join(
                [
                    *rng.choices(line_pool[:10], k=2),
                    "All rights reserved",
                    *rng.choices(line_pool, k=4),
                ]
            )
        )
    texts.append("all rights reserved")

    first_doc_ids, expected = {}, {}
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        expected[doc_id] = (
            len(lines),
            len(lines) - len(retained_lines),
            text and "\n".join(retained_lines),
        )

    docs = documents(enumerate(texts))
    bitmaps_df = line_dedup.keep_bitmaps(docs)
    result_rows = (
        line_dedup.apply_keep_bitmaps(docs, bitmaps_df)
        .join(bitmaps_df, "doc_id")
        .collect()
    )
    assert {
        row.doc_id: (row.n_lines, row.n_dropped, row.text) for row in result_rows
    } == expected


def test_bitmap_run_length_encodes_retained_lines(documents):
    bitmaps_df = line_dedup.keep_bitmaps(
        documents({1: "a shared line", 2: "a\n" * 5000 + "a shared line\n" * 2 + "b"})
    )
    assert {
        row.doc_id: list(map(tuple, row.keep_runs)) for row in bitmaps_df.collect()
    } == {
        1: [(0, 1)],
        2: [(0, 5000), (5002, 1)],
    }
