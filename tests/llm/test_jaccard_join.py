"""Test the parity-sketch similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searchperf.llm import jaccard_join, parity_sketch
from searchperf.llm.parity_sketch import Similarity
from tests.llm.texts import EDGE_CASE_TEXTS, words

SIMILARITY_RULE = Similarity.at_least(0.8, 5)


def brute_force_jaccard_join(
    texts: list[str | None], threshold: str
) -> tuple[list, list]:
    """Return (index, shingle count, component ID) per text, and similar pairs using the first text of each shingle set."""
    word_lists = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingle_sets = [
        {tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))}
        - {()}
        for tokens in word_lists
    ]
    components, pairs = list(range(len(texts))), []
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and (
            jaccard := Fraction(
                len(shingle_sets[a] & shingle_sets[b]),
                len(shingle_sets[a] | shingle_sets[b]),
            )
        ) >= Fraction(threshold):
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component == max_id else component for component in components
            ]
            if (
                shingle_sets.index(shingle_sets[a]),
                shingle_sets.index(shingle_sets[b]),
            ) == (a, b):
                pairs.append((a, b, float(jaccard)))
    return list(zip(range(len(texts)), map(len, shingle_sets), components)), pairs


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    replacements = dict(
        zip(rng.choices(range(len(tokens)), k=num_edits), words(rng, num_edits))
    )
    return [replacements.get(position, word) for position, word in enumerate(tokens)]


@settings(max_examples=400)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([2**8, 2**60, 2**64]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_enough_blocking_keys_despite_hash_skew(
    num_shared, split_ratio, hash_limit, seed
):
    hashes = np.random.default_rng(seed).integers(
        0, hash_limit, num_shared + num_shared // 4, np.uint64
    )
    hashes = np.random.default_rng(seed).permutation(np.unique(hashes))
    num_right_only = int(len(hashes) // 5 * split_ratio)
    hash_sets = np.sort(hashes[num_right_only:]), np.sort(
        hashes[: len(hashes) - len(hashes) // 5 + num_right_only]
    )
    band = min(map(len, hash_sets)).bit_length() - 1
    left, right = (
        next(
            keys
            for keys in parity_sketch.compute_block_keys(hash_set, SIMILARITY_RULE)
            if keys.band == band
        )
        for hash_set in hash_sets
    )
    assert (
        np.isin(left.keys, right.keys).sum() >= left.needed
        and np.isin(right.keys, left.keys).sum() >= right.needed
    )
    sketches = parity_sketch.align_sketches(
        [
            parity_sketch.build_folded_sketch(hash_set).tobytes()
            for hash_set in hash_sets
        ]
    )
    assert parity_sketch.may_be_similar(
        sketches, np.array(list(map(len, hash_sets))), 0, slice(1, 2), SIMILARITY_RULE
    )


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_components_and_pairs_match_brute_force(documents, monkeypatch, threshold):
    monkeypatch.setattr(jaccard_join, "_SLICE_MEMBERS", 4)
    monkeypatch.setattr(jaccard_join, "_SETS_PER_SAMPLE", 2)
    monkeypatch.setattr(jaccard_join, "_KEYS_PER_SHARD", 500)
    rng, word_lists = random.Random(1), []
    for length in (3, 5, 8, 9, 14, 36, 40, 68, 104, 132, 600):
        base = words(rng, length)
        word_lists += [
            base,
            base,
            *(
                apply_random_edits(rng, base, rng.randint(1, 1 + length // 25))
                for _ in range(10)
            ),
        ]
        word_lists += [
            base[: 4 + (length - 4) * 4 // 5],
            base[: 3 + (length - 4) * 4 // 5],
            base * 2,
        ]
    stream, template = words(rng, 700), words(rng, 80)
    word_lists += [stream[start : start + 100] for start in range(0, 600, 10)]
    word_lists += [template + words(rng, rng.randint(8, 14)) for _ in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(rng.choice([" ", "\n", " \t"]).join(tokens) for tokens in word_lists),
    ]
    rng.shuffle(texts)
    docs, (expected_components, expected_pairs) = documents(
        enumerate(texts)
    ), brute_force_jaccard_join(texts, threshold)
    assert (
        sorted(
            map(
                tuple,
                jaccard_join.find_near_duplicates(docs, float(threshold)).collect(),
            )
        )
        == expected_components
    )
    assert (
        sorted(
            map(tuple, jaccard_join.similar_pairs(docs, float(threshold))[0].collect())
        )
        == expected_pairs
    )


def test_comparison_count_is_linear_for_large_cluster_and_shared_passage(
    documents, monkeypatch
):
    rng = random.Random(2)
    original_verify = jaccard_join._verified
    pair_counts = []
    base, passage = words(rng, 150), words(rng, 60)
    word_lists = [apply_random_edits(rng, base, 1) for _ in range(2000)] + [
        passage + words(rng, 50) for _ in range(2000)
    ]

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    result_df = jaccard_join.find_near_duplicates(
        documents(enumerate(map(" ".join, word_lists)))
    )
    assert [row.component_id for row in result_df.orderBy("doc_id").collect()] == [
        0
    ] * 2000 + list(range(2000, 4000))
    assert sum(pair_counts) < 5 * len(word_lists)
