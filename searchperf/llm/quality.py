"""Quality classifier that ranks documents within each language by perplexity under a model trained on trusted text.

Follows Wenzek et al., "CCNet" (2020). Perplexity is not comparable across languages, so each document is scored by
the fraction of same-language documents with a lower perplexity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchperf.llm import kneser_ney
from searchperf.llm.documents import UNDETERMINED_LANGUAGE, get_document_texts
from searchperf.operators.membership import bloom_filter_join
from searchperf.operators.ordered import with_preceding
from searchperf.session import materialize

# Quantiles are computed from a histogram of all documents. Bins are about 0.1% wide, and perplexities in a bin tie.
_BINS_PER_NAT = 1000


def train_quality_model(
    docs: DataFrame, trusted: DataFrame | None = None, *, order: int = 3
) -> kneser_ney.KneserNeyModel:
    """Train on the full text of the documents whose doc_id is in `trusted`, or of all documents if it is None.

    Texts are deduplicated per language. Texts with no letters or a null `lang` are excluded.
    """
    if trusted is not None:
        docs = bloom_filter_join(
            docs.select("doc_id", "lang", "text"),
            trusted.select("doc_id"),
            ["doc_id"],
            "left_semi",
        )
    valid_docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    return kneser_ney.train(
        valid_docs.select("lang", F.make_valid_utf8("text").alias("text")).distinct(),
        order,
    )


def classify_quality(
    docs: DataFrame, model: kneser_ney.KneserNeyModel, keep_quantile: float = 0.9
) -> DataFrame:
    """Return (doc_id, lang, n_tokens, perplexity, quantile, bucket, keep) for each document.

    `quantile` is the fraction of same-language documents with a lower perplexity, so ties are kept or dropped
    together and each language's best document is always kept. `bucket` is the tercile: head, middle or tail.
    Training texts score better than comparable unseen texts.

    A null language becomes `und`. Null texts and texts without words have a null perplexity, are excluded from the
    quantiles and are not kept. Rows with a null id are dropped and duplicate ids are deduplicated. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = get_document_texts(
        docs, F.coalesce("lang", F.lit(UNDETERMINED_LANGUAGE)).alias("lang")
    )
    cross_entropy = F.when(
        F.col("n_tokens") > 1, -F.col("log_probability") / F.col("n_tokens")
    )
    scored = kneser_ney.compute_log_probabilities(texts, model).select(
        "doc_id",
        "lang",
        "n_tokens",
        F.exp(cross_entropy).alias("perplexity"),
        F.floor(cross_entropy * _BINS_PER_NAT).alias("bin"),
    )
    scored = materialize(scored, "perplexities")

    histogram = scored.filter("bin IS NOT NULL").groupBy("lang", "bin").count()
    ranked = with_preceding(
        histogram,
        ["lang"],
        F.shiftright("bin", 7),
        ["bin"],
        {"below": F.col("count")},
        totals={"all": F.col("count")},
    )
    quantiles = ranked.select(
        "lang", "bin", (F.col("below") / F.col("all")).alias("quantile")
    )

    quantile = F.col("quantile")
    bucket = (
        F.when(quantile < 1 / 3, "head")
        .when(quantile < 2 / 3, "middle")
        .when(quantile.isNotNull(), "tail")
    )
    keep = F.coalesce(quantile < keep_quantile, F.lit(False))
    return scored.join(quantiles, ["lang", "bin"], "left").select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        quantile,
        bucket.alias("bucket"),
        keep.alias("keep"),
    )
