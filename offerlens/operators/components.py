"""Connected components of a graph given as an edge list.

Implements the alternating large-star and small-star algorithm from Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and
long chains converge in a number of iterations that is polylogarithmic in their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.series import SeriesAggregate, Series
from offerlens.operators.skew import HeavyKeys
from offerlens.session import materialise_to_parquet

NODE, PEER = "node", "peer"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of `edges` (`node`, `peer`) with the minimum node of their `component`.

    Minimum nodes and isolated nodes are omitted from the result: each is its own label.
    """
    graph = edges.select(
        F.greatest(NODE, PEER).alias(NODE), F.least(NODE, PEER).alias(PEER)
    )
    graph = materialise_to_parquet(graph.where(F.col(NODE) != F.col(PEER)).distinct())
    while True:
        n_unconverged, max_degree = _compute_convergence_stats(graph)
        if not n_unconverged:
            return graph.withColumnRenamed(PEER, "component")
        # A node's current degree is an upper bound on its row count in both steps.
        heavy_keys = HeavyKeys.of(_symmetrize_edges(graph), [NODE], largest=max_degree)
        graph = materialise_to_parquet(
            _small_star(_large_star(graph, heavy_keys), heavy_keys)
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(PEER, NODE))


def _compute_convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Return the count of nodes with a smaller neighbour and degree > 1, and the max degree."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy(NODE)
        .agg(F.count("*").alias("n"), F.min(PEER).alias(PEER))
    )
    is_unconverged = (F.col(PEER) < F.col(NODE)) & (F.col("n") > 1)
    return degrees.agg(F.count_if(is_unconverged), F.max("n")).first()


def _with_least_neighbour(edges: DataFrame, heavy_keys: HeavyKeys) -> DataFrame:
    neighbourhoods = Series.of(edges, [NODE], edges.drop(NODE).columns, heavy_keys)
    return neighbourhoods.with_columns(
        least=SeriesAggregate(F.min, F.least(NODE, PEER))
    ).rows()


def _large_star(edges: DataFrame, heavy_keys: HeavyKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    larger_peers = _with_least_neighbour(_symmetrize_edges(edges), heavy_keys).where(
        F.col(PEER) > F.col(NODE)
    )
    return larger_peers.select(PEER, "least", NODE).toDF(NODE, PEER, "by_way_of")


def _small_star(edges: DataFrame, heavy_keys: HeavyKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source = F.when(F.col(PEER) == F.col("least"), F.col(NODE)).otherwise(F.col(PEER))
    return (
        _with_least_neighbour(edges, heavy_keys)
        .select(source, "least")
        .toDF(NODE, PEER)
        .distinct()
    )
