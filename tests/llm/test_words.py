"""Test in-place word counting and hashing against a plain whitespace split. All texts are synthetic."""

import numpy as np
import pyarrow as pa
from hypothesis import example, given
from hypothesis import strategies as st

from searchperf.llm.words import hash_words, words_per_text
from tests.llm.texts import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = st.sampled_from(
    [*" \t\n\x0b\x0c\r\x00\x08\x0e\x1f!\x85\xa0aé語", "abcdefg", "b" * 8, "c" * 56]
)


@given(
    st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join)),
    st.sampled_from([pa.string(), pa.large_string()]),
)
@example(EDGE_CASE_TEXTS, pa.string())
def test_word_hash_is_independent_of_position(texts, text_type):
    column = pa.array(["before", *texts, "after"], text_type)[1:-1]
    word_lists = [(text or "").encode().split() for text in texts]
    hash_by_word = {
        word: hash_words(pa.array([word]))[0].item()
        for word in set().union(*word_lists)
    }
    hashes, counts = hash_words(column)
    assert (
        counts.tolist() == words_per_text(column).tolist() == list(map(len, word_lists))
    )
    assert hashes.tolist() == [
        hash_by_word[word] for words in word_lists for word in words
    ]
    assert len(set(hash_by_word.values())) == len(hash_by_word)


def test_word_hash_depends_on_every_byte():
    words = {
        padding * position + char + padding * (length - position - 1)
        for length in [*range(1, 80), 1000]
        for position in range(length)
        for padding in "a\x00"
        for char in "ab\x00"
    }
    hashes, _ = hash_words(pa.array([" ".join(words)]))
    assert len(np.unique(hashes)) == len(words)
