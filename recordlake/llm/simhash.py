"""Near-duplicate document detection with SimHash (Charikar, 2002) and pigeonring filtering (Qin and Xiao, 2018).

A fingerprint's m segments are arranged in a ring. If two fingerprints differ in at most d bits, there is a starting
segment from which every chain of l consecutive segments differs in at most l * d / m bits. This is much more
selective than requiring one equal segment, and it is used twice: the segments that must match in such a chain form
long bucket keys, and within a bucket the chain's prefix thresholds prune candidate pairs before the full Hamming
distance is computed. The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, lower, lpad, posexplode

from recordlake.functions.columns import literal_array
from recordlake.llm.corpus import document_key, pack_rows, unpack_rows
from recordlake.llm.graph import propagate_min_labels, with_component_min
from recordlake.llm.tasks import map_texts
from recordlake.llm.tiles import BLOCK_ROWS, Tiles, assign_tiles, map_tiles
from recordlake.operators.joins import attach_summary, join_summary
from recordlake.workspace import pin, pin_columnar

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3


@dataclass(frozen=True)
class HammingSearchConfig:
    """Settings for finding fingerprints within ``max_distance`` bits. The other fields only affect performance.

    Longer chains give more keys per fingerprint and smaller buckets. The defaults give 24 keys of 32 bits.
    """

    max_distance: int = 3
    n_segments: int = 8
    chain_length: int = 5
    block_rows: int = BLOCK_ROWS

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_distance < self.n_segments <= BITS
            and 0 < self.chain_length <= self.n_segments
        ):
            raise ValueError(
                "a ring needs more segments than differing bits, and a chain that fits in it"
            )

    def budget(self, prefix_length: int) -> int:
        """Return the maximum Hamming distance allowed over the first ``prefix_length`` segments of a chain."""
        return prefix_length * self.max_distance // self.n_segments

    def chains(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket key mask and segment masks for each chain pattern that meets the prefix thresholds."""
        boundaries = [
            1 << BITS * segment // self.n_segments
            for segment in range(self.n_segments + 1)
        ]
        segment_masks = np.array(
            [high - low for low, high in zip(boundaries, boundaries[1:])], np.uint64
        )
        key_masks, chain_masks = [], []
        for mismatches in combinations(
            range(self.chain_length), self.budget(self.chain_length)
        ):
            if all(
                count <= self.budget(position + 1)
                for count, position in enumerate(mismatches, 1)
            ):
                for start in range(self.n_segments):
                    chain_masks.append(
                        np.roll(segment_masks, -start)[: self.chain_length]
                    )
                    key_masks.append(
                        np.bitwise_or.reduce(np.delete(chain_masks[-1], mismatches))
                    )
        return np.array(key_masks), np.array(chain_masks)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in over half of the XXH64 shingle hashes, or 0 if there are no words.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    ring: HammingSearchConfig = HammingSearchConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Texts that are null or have no words get fingerprint zero and are matched normally. Each row is grouped by its
    own full text, regardless of id. Null ids are included, but ``component_id`` is null if all ids in a group are.
    """
    groups_df = _with_duplicate_groups(docs, shingle_words, ring)
    hex_fingerprint = lower(lpad(F.hex("node"), BITS // 4, "0"))
    return groups_df.select(
        "key.doc_id",
        hex_fingerprint.alias("fingerprint"),
        col("group_first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    ring: HammingSearchConfig = HammingSearchConfig(),
) -> DataFrame:
    """Keep only the row with the smallest id in each `find_near_duplicate_groups` group, preserving all columns.

    Null ids sort last, ties are broken by a hash of the text, and exact duplicates are reduced to one row.
    """
    duplicates_df = _with_duplicate_groups(docs, shingle_words, ring).filter(
        "has_company"
    )
    duplicate_keys = pin(
        duplicates_df.groupBy("key", expr("key = group_first AS stays"))
        .count()
        .filter("count > 1 OR NOT stays")
    )
    keyed_df = pack_rows(docs, document_key())
    tied_keys = duplicate_keys.filter("stays").select("key")
    unique_df = join_summary(keyed_df, duplicate_keys.select("key"), ["key"], "anti")
    if tied_keys.isEmpty():
        return unpack_rows(unique_df)
    # Dropping exact duplicates requires a shuffle, so limit it to those rows to avoid shuffling the other texts.
    return unpack_rows(
        unique_df.union(
            join_summary(keyed_df, tied_keys, ["key"], "semi").dropDuplicates(["key"])
        )
    )


def _compute_fingerprints(shingle_words: int) -> Column:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = np.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], np.uint64
        )
        return pa.array(fingerprints.view(np.int64))

    return map_texts(
        fingerprint_batch, "bigint", coalesce("text", lit("")).cast("binary")
    )


def _with_duplicate_groups(
    docs: DataFrame, shingle_words: int, ring: HammingSearchConfig
) -> DataFrame:
    """Assign rows to groups, scanning texts once. Equal fingerprints are merged into one ``node`` before searching."""
    fingerprints = pin_columnar(
        docs.select(document_key(), _compute_fingerprints(shingle_words).alias("node"))
    )
    nodes = pin(
        fingerprints.groupBy("node").agg(
            F.min("key").alias("first"), F.count("*").alias("copies")
        )
    )
    components = with_component_min(
        nodes, find_fingerprint_edges(nodes.select("node"), ring)
    )
    duplicate_nodes = components.filter("copies > 1 OR first <> group_first").select(
        "node", "group_first"
    )
    return attach_summary(fingerprints, duplicate_nodes, ["node"]).selectExpr(
        "key",
        "node",
        "group_first IS NOT NULL AS has_company",
        "coalesce(group_first, key) AS group_first",
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, ring: HammingSearchConfig = HammingSearchConfig()
) -> DataFrame:
    """Return edges (``a``, ``b``) that give the same connected components as all near-duplicate pairs.

    The input must be a single column of distinct fingerprints. Each tile emits a spanning forest, so even a dense
    cluster of near-duplicates produces no more edges than nodes per tile.
    """
    masks = literal_array(ring.chains()[0].view(np.int64).tolist(), "bigint")
    exploded_df = fingerprints.toDF("node").select(
        "node", posexplode(masks).alias("chain", "mask")
    )
    bucket_cols = ["equal_bits", "chain"]
    tiled_df = assign_tiles(
        exploded_df.selectExpr("node", "chain", "node & mask AS equal_bits"),
        bucket_cols,
        "node",
        ring.block_rows,
    )
    return map_tiles(
        tiled_df,
        bucket_cols,
        "node",
        partial(_find_tile_edges, ring=ring),
        "a bigint, b bigint",
    )


def _find_tile_edges(
    tiles: Tiles, ring: HammingSearchConfig
) -> Iterator[pa.RecordBatch]:
    nodes = tiles.rows["node"].to_numpy()
    chain_ids = tiles.rows["chain"].to_numpy()
    _, chain_masks = ring.chains()
    labels = np.arange(len(nodes))
    for left, right in tiles.pairs():
        diff_bits = (nodes[left] ^ nodes[right]).view(np.uint64)
        prefix_distance = np.zeros(len(left), np.uint8)
        for position in range(ring.chain_length):
            prefix_distance += np.bitwise_count(
                diff_bits & chain_masks[chain_ids[left], position]
            )
            viable = prefix_distance <= ring.budget(position + 1)
            left = left[viable]
            right = right[viable]
            diff_bits = diff_bits[viable]
            prefix_distance = prefix_distance[viable]
        is_match = np.bitwise_count(diff_bits) <= ring.max_distance
        labels = propagate_min_labels(left[is_match], right[is_match], labels)
    non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
    yield pa.record_batch({"a": nodes[labels[non_roots]], "b": nodes[non_roots]})
