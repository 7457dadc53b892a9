"""Find near-duplicate embeddings using binary codes, then verify them in double precision.

1. Exact duplicates are grouped, and each unique vector gets a randomly rotated code (`rotated_codes`).
2. Vectors are bucketed by LSH bands of their sign bits. Band width grows with the largest label group to keep
   buckets small, and the band count follows from the target false-negative rate. Only codes are shuffled here.
3. Similarity estimates and confidence bounds from the codes select candidate pairs that could reach the threshold.
4. Full vectors are fetched and exact similarities computed for the candidate pairs only.

Each pair is assigned to its first matching band, so it is counted once, and tasks return one row per vector, never
pairs. Counting every edge still takes time quadratic in the size of a cluster of distinct near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    exists,
    expr,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
)

from recordlake.llm.arrays import (
    binary_array,
    unpack_binary_array,
    list_array,
    unpack_list_array,
)
from recordlake.llm.corpus import hash128
from recordlake.llm.graph import propagate_min_labels, with_component_min
from recordlake.llm.rotated_codes import Quantiser
from recordlake.llm.tiles import BLOCK_ROWS, Tiles, assign_tiles, map_tiles
from recordlake.operators.joins import attach_summary, broadcast_if_small
from recordlake.workspace import pin, pin_columnar

_BUCKET_COLUMNS = ("band_bits", "band", "label", "dimension")
_MIN_BAND_BITS = 8
_COMPONENTS_PER_BATCH = 2**20


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side search steps. The ``miss_chance`` budget is split evenly between bands and confidence bounds."""

    threshold: float
    miss_chance: float
    band_bits: int
    seed: int
    quantisers: dict[int, Quantiser] = field(default_factory=dict)

    @property
    def n_bands(self) -> int:
        collision_probability = (
            1 - math.acos(self.threshold) / math.pi
        ) ** self.band_bits
        return math.ceil(
            math.log(self.miss_chance / 2) / math.log(1 - collision_probability)
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension in batch["dimension"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["dimension"], dimension))
                yield from (
                    self._encoded(rows[chunk], dimension)
                    for chunk in _batch_slices(len(rows), dimension)
                )

    def shortlist(self, tiles: Tiles) -> Iterator[pa.RecordBatch]:
        """Yield the rows that belong to a candidate pair and so need exact verification."""
        is_candidate = np.zeros(tiles.rows.num_rows, bool)
        for start, _, left, right in self._undecided_pairs(tiles):
            is_candidate[start + left] = is_candidate[start + right] = True
        yield tiles.rows.filter(is_candidate)

    def confirm(self, tiles: Tiles) -> Iterator[pa.RecordBatch]:
        """Verify candidate pairs and yield each matched row's neighbor count and lowest connected node."""
        nodes = tiles.rows["node"].to_numpy()
        counts = tiles.rows["copies"].to_numpy()
        values, offsets = unpack_list_array(tiles.rows["vector"])
        degrees = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for start, stop, left, right in self._undecided_pairs(tiles):
            normalized = _l2_normalize(
                values[offsets[start] : offsets[stop]].reshape(stop - start, -1)
            )
            chunks = _batch_slices(len(left), normalized.shape[1])
            cosines = np.concatenate(
                [
                    np.vecdot(normalized[left[chunk]], normalized[right[chunk]])
                    for chunk in chunks
                ]
            )
            left, right = (
                left[cosines >= self.threshold],
                right[cosines >= self.threshold],
            )
            np.add.at(
                degrees,
                start + np.append(left, right),
                counts[start + np.append(right, left)],
            )
            roots[start:stop] = start + propagate_min_labels(
                left, right, np.arange(stop - start)
            )
        yield pa.record_batch(
            {"node": nodes, "n_links": degrees, "lowest": nodes[roots]}
        ).filter(degrees > 0)

    def _undecided_pairs(
        self, tiles: Tiles
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield the row range and candidate pair indices for each tile that has candidates.

        A pair is a candidate if the codes cannot rule it out and it does not collide in an earlier band.
        """
        data, offsets = unpack_binary_array(tiles.rows["code"])
        bands = tiles.rows["band"].to_numpy()
        dimensions = tiles.rows["dimension"].to_numpy()
        for left_block, right_block in tiles.sides():
            start, stop = left_block.start, right_block.stop
            quantiser = self._quantiser(int(dimensions[start]))
            codes = quantiser.decode(
                data[offsets[start] : offsets[stop]].view(quantiser.code_type)
            )
            sides = slice(0, left_block.stop - start), slice(
                right_block.start - start, stop - start
            )
            upper_bounds = codes.estimates(*sides) + codes.margins(
                *sides, self.threshold, self.miss_chance / 2
            )
            is_candidate = np.triu(upper_bounds >= self.threshold, 1 - sides[1].start)
            if is_candidate.any():
                for keys in self._band_keys(codes.signs).T[: bands[start]]:
                    is_candidate &= keys[sides[0], None] != keys[sides[1]]
            left, right = np.nonzero(is_candidate)
            if len(left):
                yield start, stop, left, right + sides[1].start

    def _encoded(self, rows: pa.RecordBatch, dimension: int) -> pa.RecordBatch:
        codes = self._quantiser(dimension).encode(
            _l2_normalize(unpack_list_array(rows["vector"])[0].reshape(-1, dimension))
        )
        keys = self._band_keys(np.unpackbits(codes["signs"], axis=1))
        offsets = np.arange(len(codes) + 1)
        return (
            rows.select(["node", "label", "dimension"])
            .append_column(
                "code",
                binary_array(codes.view(np.uint8), offsets * codes.itemsize).cast(
                    pa.binary()
                ),
            )
            .append_column("bands", list_array(keys.ravel(), offsets * self.n_bands))
        )

    def _band_keys(self, signs: np.ndarray) -> np.ndarray:
        bands = signs[:, : self.n_bands * self.band_bits].reshape(
            len(signs), self.n_bands, self.band_bits
        )
        return bands @ (1 << np.arange(self.band_bits))

    def _quantiser(self, dimension: int) -> Quantiser:
        if dimension not in self.quantisers:
            self.quantisers[dimension] = Quantiser(
                dimension, self.n_bands * self.band_bits, self.seed
            )
        return self.quantisers[dimension]


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    label: str | None = "label",
    miss_chance: float = 1e-7,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Match (``vec_id``, ``embedding``) rows with the same ``label`` and cosine similarity of at least ``threshold``.

    For every row, returns ``vec_id``, ``n_links`` (the number of other rows it matches directly), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether it has that id). Pairs below the threshold
    never match. A pair at the threshold is missed with probability about ``miss_chance``, and more similar pairs
    less often. With ``label=None`` all rows are compared.

    A row never matches if its label is null, or its vector is null, empty, zero, or has a null or non-finite
    element. Vectors of different dimensions never match. Duplicate rows match each other. Rows with a null id
    match like any other, but never supply the component id.
    """
    if not (0 < threshold < 1 and 0 < miss_chance < 1):
        raise ValueError(
            "the threshold and the chance of a miss must lie between 0 and 1"
        )
    labels = col(label).cast("string") if label else lit("")
    rows = vectors.select(
        "vec_id", labels.alias("label"), col("embedding").alias("vector")
    )
    rows = rows.withColumn("digest", _digest_if_comparable())
    unique_vectors = pin_columnar(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest", "label")
        .agg(
            F.min("vec_id").alias("first"),
            count("*").alias("copies"),
            any_value("vector").alias("vector"),
        )
        .withColumns(
            {"node": monotonically_increasing_id(), "dimension": size("vector")}
        )
    )
    max_group_size = (
        unique_vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    )
    band_bits = max(
        _MIN_BAND_BITS, math.ceil(math.log2(2 * max_group_size / block_rows))
    )
    matches = _find_verified_edges(
        unique_vectors,
        _SimilaritySearch(threshold, miss_chance, band_bits, seed),
        block_rows,
    )

    edges = matches.selectExpr("lowest AS a", "node AS b")
    components = with_component_min(
        unique_vectors.select("node", "digest", "first", "copies"), edges
    )
    with_degrees = attach_summary(
        components,
        matches.groupBy("node").agg(F.sum("n_links").alias("n_links")),
        ["node"],
    )
    by_digest = with_degrees.selectExpr(
        "digest", "group_first", "coalesce(n_links, 0) + copies - 1 AS n_links"
    )
    return (
        attach_summary(
            rows.select("vec_id", "digest"), by_digest.filter("n_links > 0"), ["digest"]
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(group_first, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _digest_if_comparable() -> Column:
    """Return a 128-bit hash of the label and vector, or null if the row cannot be compared."""
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_comparable = isnotnull("label") & is_finite & exists("vector", lambda x: x != 0)
    return when(is_comparable, hash128("label", "vector"))


def _find_verified_edges(
    vectors: DataFrame, search: _SimilaritySearch, block_rows: int
) -> DataFrame:
    code_schema = (
        "node bigint, label string, dimension int, code binary, bands array<bigint>"
    )
    codes = pin_columnar(
        vectors.select("node", "label", "dimension", "vector").mapInArrow(
            search.encode, code_schema
        )
    )
    band_rows = codes.select(
        "node",
        "label",
        "dimension",
        "code",
        posexplode("bands").alias("band", "band_bits"),
    )
    tiled = assign_tiles(band_rows, _BUCKET_COLUMNS, "node", block_rows)
    candidates = map_tiles(
        tiled, _BUCKET_COLUMNS, "node", search.shortlist, tiled.schema.simpleString()
    )
    joined = vectors.select("node", "copies", "vector").join(
        broadcast_if_small(candidates), "node"
    )
    return pin(
        map_tiles(
            joined,
            _BUCKET_COLUMNS,
            "node",
            search.confirm,
            "node bigint, n_links bigint, lowest bigint",
        )
    )


def _batch_slices(n_rows: int, dimension: int) -> Iterator[slice]:
    batch_size = max(_COMPONENTS_PER_BATCH // dimension, 1)
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Return unit vectors in double precision. Scaling first prevents overflow and underflow when squaring."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
