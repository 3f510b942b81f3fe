"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps is logarithmic in the
size of the largest component, even for a path graph, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.operators.skew import salted_join
from barsignals.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in an undirected two-column edge list to `root`, the smallest node in its component.

    Root nodes, and therefore isolated nodes, have no output row.
    """
    src_col, dst_col = edges.columns
    directed_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    graph = materialize(directed_edges.where("node != root").distinct(), "edges")
    while not _is_forest_of_stars(graph):
        graph = materialize(
            _small_star(materialize(_large_star(graph), "edges")), "edges"
        )
    return graph


def _large_star(graph: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    self_loops = graph.selectExpr("root AS node", "root")
    min_neighbors = (
        graph.union(self_loops)
        .groupBy(F.col("node").alias("centre"))
        .agg(F.min("root").alias("least"))
    )
    joined = salted_join(
        graph.withColumnRenamed("root", "centre"),
        min_neighbors,
        "centre",
        salt_from="node",
    )
    return joined.selectExpr("node", "least AS root").distinct()


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    min_neighbors = graph.groupBy("node").agg(F.min("root").alias("least"))
    joined = salted_join(graph, min_neighbors, "node", salt_from="root")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_forest_of_stars(graph: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = graph.selectExpr(
        "stack(2, node, true, root, false) AS (end_node, points)"
    )
    return (
        endpoints.groupBy("end_node")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )
