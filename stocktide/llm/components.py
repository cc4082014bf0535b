"""Connected components of a graph represented as an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (node, root) row per non-root node, given edges (high, low) with high > low.

    The root is the smallest node in a component, and a node's parent is its smallest neighbour. Each iteration
    redirects parent edges to the grandparents (pointer jumping) and moves all other edges to the parents of their
    endpoints, until every component is a star. Chain lengths halve with each iteration. Adjacency lists are never
    collected: the edges of a high-degree node only go through a partial min aggregation and joins that Spark can split.
    """
    edges = stored(edges.select("high", "low").distinct())
    while True:
        parents = stored(edges.groupBy("high").agg(F.min("low").alias("parent")))
        with_parents = edges.join(parents, "high").join(
            parents.toDF("low", "above_low"), "low", "left"
        )
        rewired = with_parents.selectExpr(
            "if(low = parent, high, parent) AS one",
            "coalesce(above_low, low) AS other",
            "low != parent OR above_low IS NOT NULL AS moved",
        )
        edges = stored(
            rewired.filter("one != other")
            .groupBy(
                F.greatest("one", "other").alias("high"),
                F.least("one", "other").alias("low"),
            )
            .agg(F.bool_or("moved").alias("moved"))
        )
        if not edges.agg(F.bool_or("moved")).first()[0]:
            return edges.selectExpr("high AS node", "low AS root")


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to at most one (high, low) edge per node, preserving the connected components."""
    nodes, endpoints = np.unique(np.stack((src, dst)), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]
