"""Pairwise comparison of rows within buckets, split into tasks of bounded size.

A typical bucket is a single tile. A larger one is hashed into blocks, with one tile per block and one per pair of
blocks, so every pair of rows is compared exactly once. Pairs are generated inside a task and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from recordlake.llm.arrays import (
    offsets_to_segment_ids,
    slice_by_size,
    concat_ranges,
    segment_sums,
)
from recordlake.operators.joins import attach_summary
from recordlake.operators.skew import repartition_for_fanout

TILE_COLUMNS = ("low_block", "high_block", "side")
BLOCK_ROWS = 1024

_SAMPLED_PER_BLOCK = 32
_PAIRS_PER_BATCH = 2**18


@dataclass(frozen=True)
class Tiles:
    """A batch of complete tiles. ``bounds`` holds the tile offsets into ``rows``."""

    rows: pa.RecordBatch
    bounds: np.ndarray

    def sides(self) -> Iterator[tuple[slice, slice]]:
        """Yield both blocks' row slices for each tile that has pairs. The slices are equal for a single-block tile."""
        starts = self.bounds[:-1]
        middles = self._second_blocks()
        stops = self.bounds[1:]
        for tile in np.flatnonzero((stops - starts > 1) & (middles < stops)):
            start = starts[tile]
            middle = middles[tile]
            stop = stops[tile]
            yield slice(start, middle if middle > start else stop), slice(middle, stop)

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of all pairs in these tiles, in batches of bounded size."""
        row = np.arange(self.rows.num_rows)
        tile = offsets_to_segment_ids(self.bounds)
        side = self.rows["side"].to_numpy()
        starts = np.where(side == 0, row + 1, self._second_blocks()[tile])
        counts = np.where(side > 0, 0, self.bounds[tile + 1] - starts)
        for batch_slice in slice_by_size(counts, _PAIRS_PER_BATCH):
            yield np.repeat(row[batch_slice], counts[batch_slice]), concat_ranges(
                starts[batch_slice], counts[batch_slice]
            )

    def _second_blocks(self) -> np.ndarray:
        return self.bounds[:-1] + segment_sums(
            self.rows["side"].to_numpy() < 0, self.bounds
        ).astype(np.int64)


def assign_tiles(
    df: DataFrame,
    bucket_keys: Sequence[str],
    id_column: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Replicate each row once per block of its bucket and add `TILE_COLUMNS`. ``id_column`` must be unique per bucket.

    Bucket sizes are estimated from a sample. The estimate affects only load balancing, not correctness.
    """
    sample_interval = max(block_rows // _SAMPLED_PER_BLOCK, 1)
    sampled = df.filter(pmod(xxhash64(id_column), lit(sample_interval)) == 0)
    block_counts = sampled.groupBy(*bucket_keys).agg(
        ceil(count("*") * sample_interval / block_rows).cast("int").alias("n_blocks")
    )
    n_blocks = coalesce("n_blocks", lit(1))
    replicated = attach_summary(
        df, block_counts.filter("n_blocks > 1"), bucket_keys
    ).select(
        *df.columns,
        pmod(F.hash(id_column), n_blocks).alias("own"),
        explode(sequence(lit(0), n_blocks - 1)).alias("other"),
    )
    return replicated.selectExpr(
        *df.columns,
        "least(own, other) AS low_block",
        "greatest(own, other) AS high_block",
        "CAST(sign(own - other) AS TINYINT) AS side",
    )


def map_tiles(
    tiled_df: DataFrame,
    bucket_keys: Sequence[str],
    id_column: str,
    compare: Callable[[Tiles], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition by tile, sort each tile by side and ``id_column``, and return the combined output of ``compare``."""
    keys = [*bucket_keys, "low_block", "high_block"]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches, keys):
            yield from compare(tiles)

    return (
        repartition_for_fanout(tiled_df, keys)
        .sortWithinPartitions(*keys, "side", id_column)
        .mapInArrow(compare_partition, schema)
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Tiles]:
    """Realign sorted batches on tile boundaries so that no tile spans two batches."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        key_changes = [
            pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        starts = np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
        if len(starts) > 1:
            yield Tiles(rows[: starts[-1]], starts)
        pending = rows[starts[-1] :]
    if pending is not None:
        yield Tiles(pending, np.array([0, pending.num_rows]))
