"""Connected components of graphs whose nodes are 64-bit integers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsignals.operators.components import connected_components
from barsignals.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges (`node`, `root`), map each node to the minimum node of its component as `root`. Roots are omitted.

    Each bounded-size partition is first contracted to stars, which saves most iterations of the distributed algorithm.
    """
    materialized_edges = materialize(edges, "edges")
    partitioned_edges = materialized_edges.repartition(
        materialized_edges.count() // task_edges + 1
    )
    return connected_components(
        partitioned_edges.mapInArrow(_contract_edges, "node long, root long")
    )


def build_spanning_stars(src_nodes: np.ndarray, dst_nodes: np.ndarray) -> pa.Table:
    """Reduce each component to a star, with one edge from each non-root `node` to its minimum node, `root`."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([src_nodes, dst_nodes]), return_inverse=True
    )
    (src, dst), parents = endpoint_indices.reshape(2, -1), np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        src, dst = parents[src], parents[dst]
    return pa.table({"node": nodes, "root": nodes[parents]}).filter(
        nodes != nodes[parents]
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.concat_batches(buffered_batches)
        yield from build_spanning_stars(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        ).to_batches()
