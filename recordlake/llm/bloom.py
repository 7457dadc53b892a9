"""A size-bounded Bloom filter for dropping non-matching rows before a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or

# Maximum size in 64-bit words (32 MiB). A fuller filter only sends more false positives to the downstream exact join.
MAX_WORDS = 2**22
_WORDS_PER_HASH = 8


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. Each 64-bit hash sets three bits in one word, so a lookup needs one memory access."""

    words: np.ndarray

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        word_indices, masks = _place(hashes, len(self.words))
        return self.words[word_indices] & masks == masks

    def may_hold(self, hashes: Column) -> Column:
        """Apply `contains` to a column as an Arrow UDF. Only the hashes leave the JVM."""

        def probe_batch(batch: pa.Array) -> pa.Array:
            return pa.array(self.contains(batch.to_numpy()))

        return arrow_udf(probe_batch, "boolean")(hashes)


def build_bloom_filter(hashes: DataFrame) -> BloomFilter:
    """Build a Bloom filter from a column of hashes. Scans the input twice and merges the words on the executors."""
    n_words = min(1 << (_WORDS_PER_HASH * hashes.count()).bit_length(), MAX_WORDS)

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_place(batch[0].to_numpy(), n_words)), ["word", "bits"]
            )

    merged = (
        hashes.mapInArrow(compute_masks, "word bigint, bits bigint")
        .groupBy("word")
        .agg(bit_or("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[merged[0].to_numpy()] = merged[1].to_numpy()
    return BloomFilter(words)


def _place(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    masks = (
        1 << (hashes >> 26 & 63) | 1 << (hashes >> 20 & 63) | 1 << (hashes >> 14 & 63)
    )
    return (hashes >> 32) & (n_words - 1), masks
