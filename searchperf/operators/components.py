"""Connected components by randomised contraction, using only joins.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each node is merged into
the node with the smallest hash within two hops. This removes a constant fraction of the nodes regardless of
topology, so a star graph takes one iteration and the number of iterations is logarithmic even for a long path.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchperf.operators.groups import join_per_group
from searchperf.session import materialize


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label each node with its `component`, identified by one of the component's nodes.

    `edges` holds (node, neighbour) pairs, with a separate graph for each value of `keys`.
    """
    edges = materialize(edges.select(*keys, "node", "neighbour"), "edges")
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leaders = materialize(
            _elect_leaders(edges, keys, seed=len(leader_mappings)), "leaders"
        )
        edges = materialize(_contract_edges(edges, leaders, keys), "edges")
        leader_mappings.append(leaders)

    components = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leader_mappings):
        joined = leaders.join(
            components.withColumnRenamed("node", "leader"), [*keys, "leader"], "left"
        )
        components = joined.select(
            *keys, "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _elect_leaders(edges: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    symmetric_edges = edges.union(edges.select(*keys, "neighbour", "node"))
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("node", "neighbour")
    ]
    one_hop_minima = symmetric_edges.groupBy(*keys, "neighbour").agg(
        F.min(F.least(*ranked_endpoints)).alias("least")
    )
    candidates = join_per_group(symmetric_edges, one_hop_minima, [*keys, "neighbour"])
    return candidates.groupBy(*keys, "node").agg(F.min("least")["name"].alias("leader"))


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        edges.join(leaders, [*keys, "node"])
        .join(leaders.toDF(*keys, "neighbour", "other"), [*keys, "neighbour"])
        .filter(F.col("leader") != F.col("other"))
        .select(
            *keys,
            F.greatest("leader", "other").alias("node"),
            F.least("leader", "other").alias("neighbour")
        )
        .distinct()
    )
