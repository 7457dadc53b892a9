"""Near-duplicate detection and fuzzy string matching, using equi-joins instead of all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    length,
    levenshtein,
    lit,
    md5,
    negative,
    struct,
    to_json,
    unhex,
    when,
)

from recordlake.functions.text import extract_digits, normalize_text
from recordlake.operators.components import build_shared_key_edges, with_component
from recordlake.operators.groups import with_group_aggregates
from recordlake.operators.skew import repartition_for_fanout
from recordlake.operators.summaries import count_by
from recordlake.workspace import pin


def near_duplicate_clusters(
    df: DataFrame, row_id: str, exact: Sequence[str], fuzzy: Sequence[str]
) -> DataFrame:
    """Cluster rows that match on all ``exact`` columns and differ in at most one ``fuzzy`` column.

    Clustering is transitive. Each row in a cluster of two or more gets the cluster's lowest id and its size.
    """
    projected = df.select(row_id, *exact, *fuzzy)
    candidates = pin(
        with_group_aggregates(projected, exact, {"_n": count("*")})
        .filter("_n > 1")
        .drop("_n")
    )
    # Collapse exact duplicates into a single graph node.
    with_variant_id = pin(
        with_group_aggregates(candidates, [*exact, *fuzzy], {"_variant": F.min(row_id)})
    )
    variants = with_variant_id.filter(col(row_id) == col("_variant"))
    # Two rows differ in at most one column if and only if masking some column makes them equal.
    masked = variants.withColumn(
        "_blank", explode(lit(list(range(len(fuzzy)))))
    ).withColumns(
        {
            column: when(col("_blank") != i, col(column))
            for i, column in enumerate(fuzzy)
        }
    )
    edges = build_shared_key_edges(masked, "_variant", [*exact, *fuzzy, "_blank"])
    members = with_component(
        with_variant_id.select(row_id, "_variant"), "_variant", edges
    ).drop("_variant")
    aggregates = {"cluster_id": F.min(row_id), "cluster_size": count("*")}
    return (
        with_group_aggregates(pin(members), ["component"], aggregates)
        .filter("cluster_size > 1")
        .drop("component")
    )


def spelling_clusters(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Cluster spelling variants of a name within each group, using the most frequent as the canonical name.

    Two names match when their normalized forms have the same digits and are at most one edit apart, so
    ``AVE 1`` never matches ``AVE 2``. Clustering is transitive, and names are compared without truncation.
    """
    counts = count_by(df.filter(isnotnull(name)), [*keys, name], "n_rows")
    spellings = pin(
        counts.withColumn("text", normalize_text(name)).withColumn(
            "form", _hash_columns(*keys, "text")
        )
    )
    forms = spellings.select(
        "form", "text", _hash_columns(*keys, extract_digits("text")).alias("scope")
    )
    edges = build_shared_key_edges(
        _one_edit_blocking_keys(
            pin(repartition_for_fanout(forms, ["form"]).distinct())
        ),
        "form",
        ["edit_key"],
    )
    aggregates = {
        "canonical_name": F.min(struct(negative("n_rows"), name)),
        "n_spellings": count("*"),
    }
    clustered = with_group_aggregates(
        pin(with_component(spellings, "form", edges)), ["component"], aggregates
    )
    return clustered.select(
        *counts.columns,
        col("canonical_name")[name].alias("canonical_name"),
        "n_spellings",
    )


def edit_distance_join(
    texts: DataFrame, entries: DataFrame, on: Sequence[str], max_distance: int
) -> DataFrame:
    """Join each distinct ``text`` to the rows whose ``entry`` is within ``max_distance`` edits of it.

    The result has the columns of ``entries`` plus ``text`` and ``distance``. Each entry is split into
    ``max_distance + 1`` segments, so a match must contain one segment unchanged and near its original position
    (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Distance is computed only for pairs that share a segment.
    """
    n_segments = max_distance + 1
    max_shift = max_distance
    start = f"(_size * _piece DIV {n_segments})"
    end = f"(_size * (_piece + 1) DIV {n_segments})"
    segment_index = expr(f"explode(sequence(0, {n_segments - 1}))")
    indexed = entries.withColumns(
        {"_size": length("entry"), "_piece": segment_index}
    ).withColumn("_part", expr(f"substr(entry, {start} + 1, {end} - {start})"))
    probes = (
        texts.select(*on, "text")
        .distinct()
        .withColumn(
            "_size",
            expr(
                f"explode(sequence(greatest(length(text) - {max_shift}, 0), length(text) + {max_shift}))"
            ),
        )
        .withColumn("_piece", segment_index)
        .withColumn("_shift", expr(f"explode(sequence(-{max_shift}, {max_shift}))"))
        .filter(
            f"{start} + _shift >= 0 AND abs(_shift) + abs(length(text) - _size - _shift) <= {max_shift}"
        )
        .withColumn(
            "_part", expr(f"substr(text, {start} + _shift + 1, {end} - {start})")
        )
    )
    return (
        probes.join(indexed, [*on, "_size", "_piece", "_part"])
        .select(
            *entries.columns, "text", levenshtein("text", "entry").alias("distance")
        )
        .filter(col("distance") <= max_distance)
        .distinct()
    )


def _hash_columns(*columns: Column | str) -> Column:
    """Hash a combination of potentially long values into a compact key."""
    return unhex(md5(to_json(struct(*columns))))


def _one_edit_blocking_keys(forms: DataFrame) -> DataFrame:
    """Generate blocking keys that two texts in a ``scope`` share if and only if they are at most one edit apart.

    A key is a prefix and a suffix of the text, with at most one character omitted between them. All texts
    with the same key are within one edit of each other, so no pairwise verification is needed.
    Building every key in full would be quadratic in the text length. Instead, split positions are grouped into
    chunks of about sqrt(length), and the text outside a chunk is hashed once for all of its positions.
    """
    chunks = (
        forms.selectExpr(
            "*",
            "length(text) AS size",
            "explode(sequence(0, least(length(text), 1))) AS skip",
        )
        .selectExpr(
            "*", "size - skip AS kept", "32 + CAST(sqrt(size - skip) AS INT) AS width"
        )
        .selectExpr("*", "explode(sequence(0, kept, width)) AS start")
        .selectExpr(
            "form",
            "skip",
            "least(width - 1, kept - start) AS last_cut",
            "substr(text, start + 1, width + skip) AS inside",
            """md5(concat(hex(scope), kept, ':', start, ':',
                          left(text, start), substr(text, start + width + skip + 1))) AS outside""",
        )
    )
    return chunks.selectExpr("*", "explode(sequence(0, last_cut)) AS cut").selectExpr(
        "form",
        "unhex(md5(concat(outside, cut, ':', left(inside, cut), substr(inside, cut + skip + 1)))) AS edit_key",
    )
