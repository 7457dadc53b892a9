"""Run vectorised text functions inside Spark tasks, in chunks of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from recordlake.llm.arrays import slice_by_size

# Vectorised code uses tens of bytes of memory per byte of text. A text over this limit gets its own chunk, unsplit.
CHUNK_BYTES = 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MiB to 4 MiB, unless the session already sets it.

    Each task holds several off-heap copies of a batch. This setting does not affect results.
    """
    spark.conf.set(_BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, "4m"))


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column. Every chunk has at least one row."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in _chunk_rows(batch["text"], max_bytes)
        )


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text_col: Column | None = None,
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``text_col`` (default: `sanitized_text`). No other column leaves the JVM."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _chunk_rows(texts, CHUNK_BYTES)]
        )

    return arrow_udf(apply_in_chunks, result_type)(
        sanitized_text() if text_col is None else text_col
    )


def _chunk_rows(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)
