"""Normalization and tokenization of search queries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column) -> Column:
    """Normalize non-null text to Unicode NFKC and lowercase it, regardless of the system locale."""
    # Spark has no Unicode normalization function, so call the ICU library that it bundles.
    composed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(True)
    )
    lowercased = F.collate(F.lower(F.collate(composed, "UNICODE")), "UTF8_BINARY")
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(lowercased.cast("string"))


def distinct_terms(query: Column) -> Column:
    """Tokenize a query into distinct terms, ignoring differences in case, character width and whitespace."""
    return F.array_distinct(
        F.regexp_extract_all(normalize_text(query), F.lit(r"\P{IsWhite_Space}+"), 0)
    )
