"""Test connected components and page similarity on inputs that are pathological for naive algorithms."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from searchperf.analytics import overlap
from searchperf.operators.components import connected_components
from searchperf.schemas import FACT
from tests.helpers import count_rows
from tests.made_up import make_fact


def test_connected_components_on_long_path_star_and_isolated_pairs(spark):
    path = [f"path {n}" for n in random.Random(1).sample(range(1_500), 1_500)]
    star = ["hub", *(f"leaf {n}" for n in range(300))]
    pairs = [[f"left {n}", f"right {n}"] for n in range(100)]
    edges = [
        (1, *edge)
        for edge in [
            *zip(path, path[1:]),
            *((leaf, "hub") for leaf in star[1:]),
            *pairs,
        ]
    ]
    edges += [(2, "hub", "path 0"), (2, "path 0", "hub"), (2, "", "left 0")]

    edges_df = spark.createDataFrame(
        edges, "site_id long, node string, neighbour string"
    )
    nodes_by_component = defaultdict(list)
    for row in connected_components(edges_df, ["site_id"]).collect():
        nodes_by_component[row.site_id, row.component].append(row.node)

    expected = [(1, nodes) for nodes in [path, star, *pairs]] + [
        (2, ["hub", "path 0"]),
        (2, ["", "left 0"]),
    ]
    assert all(
        component in nodes for (_, component), nodes in nodes_by_component.items()
    )
    assert sorted(
        (site_id, sorted(nodes)) for (site_id, _), nodes in nodes_by_component.items()
    ) == sorted((site_id, sorted(nodes)) for site_id, nodes in expected)


@pytest.mark.parametrize(
    "min_overlap, min_shared", [(Fraction(1, 5), 2), (Fraction(1, 2), 1)]
)
def test_similarity_matches_brute_force_when_pages_and_queries_are_split(
    frame, monkeypatch, min_overlap, min_shared
):
    monkeypatch.setattr(overlap, "_LINKS_PER_SLICE", 3)
    monkeypatch.setattr(overlap, "_PAGES_PER_BLOCK", 4)
    rng = random.Random(4)
    query_sets = {
        f"page {n:03}": {
            f"query {int(rng.paretovariate(0.4)) % 90}"
            for _ in range(rng.choice([1, 3, 6, 12, 40]))
        }
        for n in range(160)
    }
    facts_df = frame(
        [
            make_fact(query, url)
            for url, queries in query_sets.items()
            for query in queries
        ],
        FACT,
    )
    sizes_by_pair = {
        (a, b): (len(query_sets[a] & query_sets[b]), len(query_sets[a] | query_sets[b]))
        for a, b in combinations(query_sets, 2)
    }
    expected = [
        (*pair, intersection_size, union_size)
        for pair, (intersection_size, union_size) in sizes_by_pair.items()
        if intersection_size >= min_shared
        and Fraction(intersection_size, union_size) >= min_overlap
    ]
    result_df = overlap.find_similar_pages(facts_df, min_overlap, min_shared)
    assert len(expected) > 100
    assert count_rows(
        result_df, "url_a", "url_b", "shared_queries", "all_queries"
    ) == dict.fromkeys(expected, 1)


def test_similarity_is_per_site_and_ignores_duplicates_and_null_keys(frame):
    site_rows = [
        make_fact(query, url) for query in ("", "tea", None) for url in ("", "b", None)
    ]
    other_site_rows = [
        make_fact(query, url, site_id=None) for query in ("", "tea") for url in "ab"
    ]
    other_site_rows += [make_fact(query, "c", site_id=2) for query in ("", "tea")] + [
        make_fact("tea", "b", site_id=2)
    ]
    facts_df = frame(
        [*site_rows, *site_rows, make_fact("Tea", "b", day=None), *other_site_rows],
        FACT,
    )
    assert count_rows(overlap.find_similar_pages(facts_df)) == {
        (1, "", "b", 2, 3, 2 / 3): 1
    }
    assert overlap.find_similar_pages(frame([], FACT)).isEmpty()


def test_query_shared_by_all_pages_does_not_cause_join_explosion(spark):
    """A self-join of these 60,000 pages on their shared query would produce 1.8 billion pairs."""
    queries = F.array(
        F.lit("brand"), F.format_string("twin %d", F.floor(F.col("id") / 2))
    )
    facts_df = spark.range(60_000).select(
        F.lit(1).alias("site_id"),
        F.col("id").cast("string").alias("url"),
        F.explode(queries).alias("query"),
    )
    assert overlap.find_similar_pages(facts_df).count() == 30_000
