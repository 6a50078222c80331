"""Connected components of a graph of symbols.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). It converges in few iterations even for long chains. Each step is a per-node minimum
and a join, so high-degree nodes are handled by map-side aggregation and skew join splitting. The minima are
computed before the join because Spark cannot split a skewed join when one side comes directly from an aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.execution import prepare_lookup, materialize
from candlemill.functions import exprs


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_parents = edges.groupBy(*exprs("node AS parent")).agg(
        *exprs("min(parent) AS least")
    )
    return edges.join(prepare_lookup(min_parents), "parent", "left").selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_parents = edges.groupBy("node").agg(*exprs("min(parent) AS least"))
    joined = edges.join(prepare_lookup(min_parents), "node")
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and every parent is a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (name, is_child)")
    degrees = endpoints.groupBy("name").agg(
        *exprs("sum(is_child) AS parents", "count(*) AS links")
    )
    return degrees.filter("parents > 0 AND links > 1").isEmpty()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to its root, the minimum node in its connected component.

    Each edge must point from a ``node`` to a smaller ``parent``. Roots have no row of their own in the result.
    """
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star_step(_large_star_step(edges)).distinct())
    return edges
