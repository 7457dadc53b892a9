"""Merge linked groups of duplicates into connected components, each identified by its first member."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from recordlake.operators.components import connected_components
from recordlake.operators.joins import attach_summary, join_summary
from recordlake.operators.skew import get_hot_key_threshold
from recordlake.workspace import pin, pin_and_measure

# An edge is only two integers, so a task can handle this many times more edges than regular rows.
_EDGES_PER_ROW = 10


def propagate_min_labels(
    src: np.ndarray, dst: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return ``labels`` updated to each node's lowest reachable node, given edges ``src``, ``dst``. Ids start at 0."""
    labels = labels.copy()
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
    return labels


def with_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group_first``: the minimum ``first`` in each ``node``'s connected component of ``edges`` (``a``, ``b``).

    Each task first reduces a bounded partition of the edges to star graphs. If there are multiple partitions,
    the stars are then contracted across the cluster.
    """
    measured = pin_and_measure(edges.select("a", "b").filter("a <> b").distinct())
    n_partitions = math.ceil(
        measured.n_rows / (_EDGES_PER_ROW * get_hot_key_threshold(edges.sparkSession))
    )
    partitioned = measured.frame.repartitionByRange(max(n_partitions, 1), "a", "b")
    star_edges = partitioned.mapInArrow(
        _reduce_to_star_edges, "node bigint, component bigint"
    )
    labels = (
        connected_components(star_edges.toDF("a", "b"))
        if n_partitions > 1
        else star_edges
    )
    labelled_nodes = pin(join_summary(nodes.select("node", "first"), labels, ["node"]))
    component_mins = labelled_nodes.groupBy("component").agg(
        F.min("first").alias("group_first")
    )
    node_mins = join_summary(labelled_nodes, component_mins, ["component"]).select(
        "node", "group_first"
    )
    return attach_summary(nodes, node_mins, ["node"]).withColumn(
        "group_first", coalesce("group_first", "first")
    )


def _reduce_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        labels = propagate_min_labels(
            *node_indices.reshape(2, -1), np.arange(len(nodes))
        )
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})
