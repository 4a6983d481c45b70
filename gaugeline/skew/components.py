"""Connected components by alternating star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the longest path, and no iteration collects a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from gaugeline.skew.lookup import lookup
from gaugeline.workspace import stage


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    The roots themselves get no row.
    """
    endpoints = edges.columns
    graph = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    graph = stage(graph.filter("node <> root").distinct())
    while not _is_star_forest(graph):
        graph = stage(_small_star(stage(_large_star(graph))))
    return graph


def _find_min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", key_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each edge from its smaller endpoint to that endpoint's minimum neighbour."""
    joined = lookup(edges, _find_min_neighbours(edges, "root"), ["root"], ["node"])
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup(edges, _find_min_neighbours(edges, "node"), ["node"], ["root"])
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    degrees = endpoints.groupBy("member").agg(
        count("*").alias("links"), F.max("points").alias("points")
    )
    return degrees.filter("points AND links > 1").isEmpty()
