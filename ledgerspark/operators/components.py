"""Connected components of a graph with bigint node IDs.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never exceeds that of the input, and
the number of iterations grows with the logarithm of component size, not with path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import lookup_join
from ledgerspark.runtime import materialize_with_metrics


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, given undirected edges (``a``, ``b``) in ``links``.

    The component ID is its minimum node ID. That node and isolated nodes are omitted.
    """
    canonical_edges = links.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges, metrics = materialize_with_metrics(
        canonical_edges.distinct(), "edges", edges="count(*)", moved="count(*)"
    )
    while metrics["moved"]:
        star_edges = _small_star(_large_star(edges, metrics["edges"]), metrics["edges"])
        edges, metrics = materialize_with_metrics(
            aggregate_by(star_edges, ["high", "low"], moved="bool_or(moved)"),
            "edges",
            edges="count(*)",
            moved="count_if(moved)",
        )
    return edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(
        edges, min_neighbours, ["low"], ["high"], lookup_rows=edge_count
    ).selectExpr("high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved")


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    return lookup_join(
        edges, min_neighbours, ["high"], ["low"], lookup_rows=edge_count
    ).selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by(edges, ["high"], lowest="min(low)")
