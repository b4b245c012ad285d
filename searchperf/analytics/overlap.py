"""Exact set-similarity self-join that finds pairs of pages with similar query sets.

A naive self-join on query would be quadratic in the page count of the most frequent query. Instead, each page's
queries are sorted by ascending frequency. The first shared query of a qualifying pair must leave enough queries
in both lists to reach the required overlap, so only the list prefixes are joined (prefix and positional filtering:
Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008). A page's most
frequent query is never used to generate candidates, and there are no false negatives.

URLs and queries are long strings, so they are assigned numeric IDs after counting. The similarity join shuffles
only these IDs, and the URLs are joined back onto the matching pairs at the end.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchperf.operators.groups import join_per_group
from searchperf.operators.ordered import with_preceding
from searchperf.operators.pages import has_required_keys
from searchperf.schemas import SITE_PAGE, SITE_QUERY
from searchperf.session import materialize, smaller_tasks

_LINKS_PER_SLICE = 100_000
_PAGES_PER_BLOCK = 500

# Approximate byte size of a URL and query relative to their numeric IDs.
_TEXT_TO_ID_SIZE_RATIO = 4


def find_similar_pages(
    facts: DataFrame, min_overlap: Fraction = Fraction(1, 5), min_shared: int = 2
) -> DataFrame:
    """Return same-site page pairs with at least `min_shared` shared queries and Jaccard similarity >= `min_overlap`."""
    links, pages = _build_shared_query_links(facts, min_shared)
    with smaller_tasks(facts.sparkSession, _TEXT_TO_ID_SIZE_RATIO):
        pairs = materialize(
            _find_similar_pairs(links, min_overlap, min_shared), "similar-pairs"
        )
    pairs_with_url = pairs.join(
        pages.alias("a"), F.col("smaller") == F.col("a.page_no")
    )
    return pairs_with_url.join(
        pages.alias("b"), F.col("larger") == F.col("b.page_no")
    ).select(
        "a.site_id",
        F.least("a.url", "b.url").alias("url_a"),
        F.greatest("a.url", "b.url").alias("url_b"),
        "shared_queries",
        "all_queries",
        (F.col("shared_queries") / F.col("all_queries")).alias("overlap"),
    )


def _find_similar_pairs(
    links: DataFrame, min_overlap: Fraction, min_shared: int
) -> DataFrame:
    """Return the qualifying page ID pairs (smaller, larger) with their intersection and union sizes."""
    candidates = _find_candidate_pairs(
        _with_remaining_link_count(links), min_overlap, min_shared
    )
    smaller_links = links.select("query_no", F.col("page_no").alias("smaller"))
    larger_links = links.select("query_no", F.col("page_no").alias("larger"))
    overlap_counts = (
        candidates.join(smaller_links, "smaller")
        .join(larger_links, ["query_no", "larger"], "left_semi")
        .groupBy(candidates.columns)
        .agg(F.count("*").alias("shared_queries"))
    )
    shared_count = F.col("shared_queries")
    union_size = F.col("sizes") - shared_count
    matches = overlap_counts.filter(
        (shared_count >= min_shared)
        & _meets_min_ratio(shared_count, min_overlap, union_size)
    )
    return matches.select(
        "smaller", "larger", shared_count, union_size.alias("all_queries")
    )


def _meets_min_ratio(
    numerator: Column, min_ratio: Fraction, denominator: Column
) -> Column:
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator


def _with_unique_id(rows: DataFrame, name: str, label: str) -> DataFrame:
    """Add a unique ID column. IDs depend on row order, so the result is materialized to keep them stable."""
    return materialize(rows.withColumn(name, F.monotonically_increasing_id()), label)


def _build_shared_query_links(
    facts: DataFrame, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return shareable links, with query frequency (`pages`) and query set `size`, and the page lookup table.

    A link is a (`query_no`, `page_no`) pair. IDs are unique across sites, so links need no `site_id`.
    """
    links = materialize(
        facts.filter(has_required_keys()).select(*SITE_QUERY, "url").distinct(), "links"
    )
    queries = (
        links.groupBy(SITE_QUERY)
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") > 1)
    )
    pages = (
        links.groupBy(SITE_PAGE)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_shared)
    )
    queries = _with_unique_id(queries, "query_no", "queries")
    pages = _with_unique_id(pages, "page_no", "pages")
    shared_links = join_per_group(
        join_per_group(links, queries, SITE_QUERY), pages, SITE_PAGE
    )
    return (
        materialize(
            shared_links.select("query_no", "page_no", "pages", "size"), "shared-links"
        ),
        pages,
    )


def _with_remaining_link_count(links: DataFrame) -> DataFrame:
    """Add `remaining`, the number of links from the current one (inclusive) to the end of the page's sorted list."""
    # Break frequency ties by hash, so a skewed page can be split into hash-range buckets.
    normalized_hash = F.hash("query_no") / 2.0**32 + 0.5
    hash_bucket = F.floor(normalized_hash * F.ceil(F.col("size") / _LINKS_PER_SLICE))
    ranked_links = with_preceding(
        links,
        ["page_no"],
        bucket=F.struct("pages", hash_bucket.alias("part")),
        order=[normalized_hash, "query_no"],
        sums={"before": F.lit(1)},
        totals={"listed": F.lit(1)},
    )
    return ranked_links.withColumn("remaining", F.col("listed") - F.col("before"))


def _find_candidate_pairs(
    links: DataFrame, min_overlap: Fraction, min_shared: int
) -> DataFrame:
    """Return the candidate pairs (smaller, larger) that pass the prefix and positional filters."""
    # A qualifying pair's intersection is at least this fraction of the sum of its two set sizes.
    min_shared_ratio = min_overlap / (1 + min_overlap)
    remaining = F.col("remaining")
    size = F.col("size")
    prefixes = links.filter(
        (remaining >= min_shared) & _meets_min_ratio(remaining, min_overlap, size)
    )
    prefixes = materialize(
        prefixes.select("query_no", "size", "page_no", "remaining"), "list-heads"
    )

    # Salt the join key with a block number, so the pairs of a query in many prefixes are spread across tasks.
    block_counts = prefixes.groupBy("query_no").agg(
        F.ceil(F.count("*") / _PAGES_PER_BLOCK).alias("blocks")
    )
    prefixes = join_per_group(prefixes, block_counts, ["query_no"])
    page = F.struct("size", "page_no", "remaining")
    larger = prefixes.select(
        "query_no",
        page.alias("b"),
        F.pmod(F.xxhash64("page_no"), "blocks").alias("block"),
    )
    smaller = prefixes.filter(
        _meets_min_ratio(remaining, 2 * min_shared_ratio, size)
    ).select(
        "query_no",
        page.alias("a"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    )
    size_sum = F.col("a.size") + F.col("b.size")
    return (
        smaller.join(larger, ["query_no", "block"])
        .filter(
            (F.col("a") < F.col("b"))
            & _meets_min_ratio(
                F.least("a.remaining", "b.remaining"), min_shared_ratio, size_sum
            )
        )
        .select(
            F.col("a.page_no").alias("smaller"),
            F.col("b.page_no").alias("larger"),
            size_sum.alias("sizes"),
        )
        .distinct()
    )
