"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns a new pseudo-random order and merges every node into the first node of its
neighbourhood. The graph shrinks by a constant factor on average, so the iteration count is logarithmic
in the size of the largest component, even for a long chain. Fully contracted components are excluded
from later iterations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from recordlake.operators.groups import with_group_aggregates
from recordlake.operators.joins import join_summary
from recordlake.workspace import MeasuredFrame, pin_and_measure


def build_shared_key_edges(
    memberships_df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges (``a``, ``b``) from each key's minimum node to its other nodes, avoiding all-pairs edges."""
    star_df = with_group_aggregates(memberships_df, keys, {"_centre": F.min(node_col)})
    return star_df.select(col("_centre").alias("a"), col(node_col).alias("b")).filter(
        "a <> b"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a neighbour in the edge list (``a``, ``b``).

    The component ID is one of its node IDs and is deterministic across runs.
    """
    merge_maps: list[MeasuredFrame] = []
    remaining_edges = pin_and_measure(_normalize_edges(edges_df))
    while remaining_edges.n_rows:
        merge_map = pin_and_measure(
            _select_merge_targets(remaining_edges.frame, seed=len(merge_maps))
        )
        merge_maps.append(merge_map)
        contracted_df = remaining_edges.frame
        for endpoint_col in ("a", "b"):
            contracted_df = _relabel_merged_nodes(
                contracted_df, endpoint_col, merge_map
            )
        remaining_edges = pin_and_measure(_normalize_edges(contracted_df))
    if not merge_maps:
        return remaining_edges.frame.toDF("node", "component")
    # Compose the mappings in reverse, smallest first, to keep the total work linear in the graph size.
    labels = merge_maps.pop()
    while merge_maps:
        labels = pin_and_measure(
            _relabel_merged_nodes(merge_maps.pop().frame, "target", labels)
        )
    return labels.frame.selectExpr("node", "target AS component")


def with_component(df: DataFrame, node_col: str, edges_df: DataFrame) -> DataFrame:
    """Add a ``component`` column. An isolated node forms its own component."""
    labelled_df = join_summary(
        df,
        connected_components(edges_df).withColumnRenamed("node", node_col),
        [node_col],
        "left",
    )
    return labelled_df.select(
        *df.columns, coalesce("component", node_col).alias("component")
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    def build_priority_expr(endpoint_col: str) -> str:
        return f"named_struct('ticket', xxhash64({seed}, {endpoint_col}), 'node', {endpoint_col})"

    endpoints_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node",
        f"least({build_priority_expr('a')}, {build_priority_expr('b')}) AS first",
    )
    return endpoints_df.groupBy("node").agg(F.min("first")["node"].alias("target"))


def _relabel_merged_nodes(
    df: DataFrame, column: str, merge_map: MeasuredFrame
) -> DataFrame:
    """Replace each node in ``column`` with its merge target, leaving unmapped nodes unchanged."""
    target_lookup = replace(
        merge_map,
        frame=merge_map.frame.selectExpr(f"node AS {column}", "target AS _target"),
    )
    return (
        join_summary(df, target_lookup, [column], "left")
        .withColumn(column, coalesce("_target", column))
        .drop("_target")
    )
