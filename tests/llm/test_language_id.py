"""Test cross-parsing against brute-force substring search, and language ID accuracy on held-out documents."""

import random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from searchperf.llm import language_id
from searchperf.llm.language_id import (
    SEGMENT_BYTES,
    Automaton,
    count_phrases,
    build_suffix_automaton,
)
from searchperf.llm.queries import predict_languages
from tests.helpers import count_rows
from tests.llm.texts import make_random_text


def brute_force_phrase_count(text: bytes, exemplar: bytes) -> int:
    count, phrase = 0, None
    for position in range(len(text)):
        symbol = text[position : position + 1]
        if position % SEGMENT_BYTES and phrase + symbol in exemplar:
            phrase += symbol
        else:
            count, phrase = count + 1, symbol
    return count


@given(
    st.text("abé", min_size=1, max_size=60),
    st.lists(st.text("abcé", max_size=40), min_size=1),
    st.integers(1, 40),
)
def test_phrase_counts_match_brute_force(exemplar, texts, repeats):
    exemplar, texts = exemplar.encode(), [text * repeats for text in texts]
    automaton = Automaton(
        "x", len(exemplar), build_suffix_automaton(exemplar).tobytes()
    )
    expected = [[brute_force_phrase_count(text.encode(), exemplar)] for text in texts]
    assert count_phrases(pa.array(texts), [automaton]).tolist() == expected


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, sample_documents, tmp_path
):
    predictions_df = predict_languages(spark, sample_dir)
    evaluation_df = predictions_df.join(sample_documents, "doc_id")
    assert (
        evaluation_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == 1000

    relabelled_df = evaluation_df.selectExpr(
        "doc_id", "text", "if(held_out, 'xx', lang) AS lang"
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert count_rows(predict_languages(spark, str(tmp_path))) == count_rows(
        predictions_df
    )


def test_prediction_uses_full_text_without_bias_toward_short_exemplars(documents):
    rng = random.Random(3)
    training_rows = [
        (1, make_random_text(rng, 3000), "en"),
        (2, make_random_text(rng, 3000, "дежзик"), "ru"),
        (3, "et", "la"),
        (4, "zz", None),
    ]
    model = language_id.train_language_model(documents(training_rows))
    texts = {
        1: make_random_text(rng, 50),
        2: f"{make_random_text(rng, 2000)} {make_random_text(rng, 9000, 'дежзик')}",
        3: "12 + 3",
        4: "",
        5: None,
    }
    predictions_df = documents(texts).select(
        "doc_id", language_id.predict_language(F.col("text"), model)["lang_pred"]
    )
    assert dict(predictions_df.collect()) == {
        1: "en",
        2: "ru",
        3: "und",
        4: "und",
        5: "und",
    }


def test_tie_resolves_alphabetically_with_half_score(documents):
    model = language_id.train_language_model(
        documents([(1, "same text", "nb"), (2, "same text", "da")])
    )
    prediction = (
        documents({1: "some text"})
        .select(language_id.predict_language(F.col("text"), model))
        .first()[0]
    )
    assert (prediction.lang_pred, prediction.score) == ("da", 0.5)
