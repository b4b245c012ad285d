"""Test the Kneser-Ney model against its recursive definition, and the classifier against held-out labels."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from searchperf.llm import kneser_ney, quality
from searchperf.llm.documents import get_document_texts
from tests.llm.texts import EDGE_CASE_TEXTS


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney that follows the formula directly."""

    def __init__(self, texts: list[str], order: int, max_vocabulary: int):
        frequencies = Counter(word for text in texts for word in text.encode().split())
        self.words = set(
            sorted(frequencies, key=lambda word: (-frequencies[word], word))[
                :max_vocabulary
            ]
        )
        self.order, self.unknown_words = order, len(frequencies) - len(self.words) + 1
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            self.discounts[length] = (
                0,
                *kneser_ney.discounts(Counter(counts.values())),
            )
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str) -> list[tuple]:
        tokens = [
            word if word in self.words else "unknown" for word in text.encode().split()
        ]
        padded = ["start"] * (self.order - 1) + tokens + ["end"]
        return [
            tuple(padded[start : start + self.order])
            for start in range(len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 2)
        lower_order_prob = self.probability(ngram[1:])
        counts = self.following[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not counts:
            return lower_order_prob
        count = counts.get(ngram[-1], 0)
        total_discount = sum(
            discounts[min(3, ngram_count)] for ngram_count in counts.values()
        )
        return (
            count - discounts[min(3, count)] + total_discount * lower_order_prob
        ) / sum(counts.values())

    def log_probability(self, text: str) -> float:
        probabilities = [
            self.probability(ngram) / self.unknown_words ** (ngram[-1] == "unknown")
            for ngram in self.grams(text)
        ]
        return sum(map(math.log, probabilities))


def make_zipf_text(rng: random.Random) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(60)))


def test_estimates_discounts_from_counts_of_counts():
    assert kneser_ney.discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert kneser_ney.discounts({1: 7}) == (0.5, 1.0, 1.5)


@pytest.mark.parametrize("order, max_vocabulary", [(2, 1000), (3, 1000), (4, 40)])
def test_log_probabilities_match_reference_model(
    documents, monkeypatch, order, max_vocabulary
):
    monkeypatch.setattr(kneser_ney, "_WEIGHTS_PER_SHARD", 1000)
    monkeypatch.setattr(kneser_ney, "_WORDS_PER_JOIN_TASK", 100)
    rng = random.Random(order)
    training_texts = [make_zipf_text(rng) for _ in range(150)]
    reference = ReferenceKneserNeyModel(training_texts, order, max_vocabulary)
    context = reference.grams(training_texts[0])[1][:-1]
    assert sum(
        reference.probability((*context, word))
        for word in [*reference.words, "unknown", "end"]
    ) == pytest.approx(1)

    texts = [
        *EDGE_CASE_TEXTS,
        *training_texts[:5],
        *(make_zipf_text(rng) for _ in range(60)),
    ]
    model = kneser_ney.train(
        documents(enumerate(training_texts)), order, max_vocabulary
    )
    scored_rows = (
        kneser_ney.compute_log_probabilities(
            get_document_texts(documents(enumerate(texts))), model
        )
        .orderBy("doc_id")
        .collect()
    )
    expected = [reference.log_probability(text or "") for text in texts]
    assert [row.log_probability for row in scored_rows] == pytest.approx(
        expected, abs=1e-3
    )


@pytest.mark.parametrize(
    "order, listed_words", [(2, 10), (3, 0), (3, 10), (4, 10), (5, 1000)]
)
def test_rare_words_are_counted_individually(
    documents, monkeypatch, order, listed_words
):
    monkeypatch.setattr(kneser_ney, "_LISTED_WORDS", listed_words)
    monkeypatch.setattr(kneser_ney, "_WEIGHTS_PER_SHARD", 1000)
    monkeypatch.setattr(kneser_ney, "_WORDS_PER_JOIN_TASK", 500)
    rng = random.Random(order)
    training_texts = [
        " ".join(f"rare{i}" for i in range(5000)),
        "",
        *(make_zipf_text(rng) for _ in range(150)),
    ]
    reference = ReferenceKneserNeyModel(training_texts, order, 10**9)

    texts = [
        *EDGE_CASE_TEXTS,
        *training_texts[:5],
        *(make_zipf_text(rng) for _ in range(60)),
    ]
    model = kneser_ney.train(documents(enumerate(training_texts)), order)
    docs = documents([((i - 30) << 55, text) for i, text in enumerate(texts)])
    scored_rows = (
        kneser_ney.compute_log_probabilities(get_document_texts(docs), model)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        reference.log_probability(text or "") / len(reference.grams(text or ""))
        for text in texts
    ]
    assert [row.log_probability / row.n_tokens for row in scored_rows] == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize("trusted_count", [1300, None])
def test_trains_on_all_trusted_documents(documents, trusted_count):
    rng = random.Random(7)
    texts = [f"text{i} {make_zipf_text(rng)}" for i in range(1500)]
    reference = ReferenceKneserNeyModel(texts[:trusted_count], 3, 10**9)

    docs = documents([(-1, texts[0]), *enumerate(texts)])
    trusted_docs = (
        None if trusted_count is None else docs.filter(f"doc_id < {trusted_count}")
    )
    classified_rows = (
        quality.classify_quality(docs, quality.train_quality_model(docs, trusted_docs))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        math.exp(-reference.log_probability(text) / len(reference.grams(text)))
        for text in [texts[0], *texts]
    ]
    assert [row.perplexity for row in classified_rows] == pytest.approx(
        expected, rel=1e-5
    )


def test_word_lookup_does_not_allocate_per_vocabulary_entry(documents):
    vocabulary_size = 50_000
    vocabulary = kneser_ney.train(
        documents({0: " ".join(f"w{i}" for i in range(vocabulary_size))})
    ).words.value
    texts = pa.array(["w0 w1 w0"])
    pool = pa.default_memory_pool()
    allocated_before = pool.total_bytes_allocated()
    ids, _ = kneser_ney._encode_texts(texts, vocabulary, 2)
    assert pool.total_bytes_allocated() - allocated_before < vocabulary_size / 10
    first_word_id = kneser_ney._FIRST_WORD
    assert ids.tolist() == [
        kneser_ney._START,
        first_word_id,
        first_word_id + 1,
        first_word_id,
        kneser_ney._END,
    ]


def test_filters_low_quality_documents_and_keeps_clean_ones(
    spark, sample_dir, sample_documents
):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    model = quality.train_quality_model(
        sample_documents.join(
            labels_df.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id"
        )
    )
    classified_df = quality.classify_quality(sample_documents, model).selectExpr(
        "*", "int(keep) AS kept"
    )
    held_out_df = classified_df.join(
        labels_df.filter("quality = 0 OR doc_id % 2 = 1"), "doc_id"
    )
    retention_rates = dict(held_out_df.groupBy("quality").avg("kept").collect())
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.45
    assert all(
        0.89 < rate < 0.93
        for _, rate in classified_df.groupBy("lang").avg("kept").collect()
    )


def test_ties_share_a_quantile_and_blank_texts_are_rejected(documents):
    docs = documents(
        [
            *((doc_id, "one two", "en") for doc_id in range(20)),
            (20, " ", "en"),
            (21, "zzz", None),
        ]
    )
    classified_df = quality.classify_quality(docs, quality.train_quality_model(docs))
    assert set(
        classified_df.select("lang", "quantile", "bucket", "keep").collect()
    ) == {
        ("en", 0.0, "head", True),
        ("en", None, None, False),
        ("und", 0.0, "head", True),
    }
