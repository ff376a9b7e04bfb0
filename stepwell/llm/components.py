"""Distributed connected components for graphs too large to fit on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.llm.frames import stored

EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, as `EDGE_SCHEMA` rows. The root itself has no row.

    Each iteration contracts the edges within a batch into stars, then repoints every edge to its root's root
    (pointer jumping), so the iteration count is logarithmic in the longest path. Edges are partitioned by their
    larger endpoint only, which spreads a giant component across all tasks and avoids skew.
    """
    edges = edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    while True:
        edges = stored(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_build_star_edge_batches, EDGE_SCHEMA)
        )
        min_roots = stored(
            edges.groupBy("node").agg(
                F.min("root").alias("next"), F.count("*").alias("n_roots")
            )
        )
        joined = edges.join(
            min_roots.selectExpr("node AS root", "next"), "root", "left"
        )
        unconverged = (
            min_roots.filter("n_roots > 1")
            .select("node")
            .union(joined.filter("next IS NOT NULL").select("node"))
        )
        if not unconverged.count():
            return edges
        edges = joined.selectExpr("node", "coalesce(next, root) AS root")


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return `EDGE_SCHEMA` edges with the same connectivity, linking each non-root node to its component's minimum."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    roots = np.arange(len(nodes))
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _build_star_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield build_star_edges(batch["node"].to_numpy(), batch["root"].to_numpy())
