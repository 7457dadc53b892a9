"""Helpers for identifying corpus rows, regardless of their ids and other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, xxhash64

from recordlake.functions.columns import ColumnOrName


def document_key() -> Column:
    """Build a non-null ``key`` that sorts rows by id, nulls last, and breaks ties by text hash.

    Rows with the same id and text share a key, so they get the same result.
    """
    fields = (
        isnull("doc_id").alias("no_id"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    return struct(*fields).alias("key")


def hash128(*columns: ColumnOrName) -> Column:
    """Hash ``columns`` to 128 bits, enough to make collisions negligible across many billions of rows."""
    return struct(
        *(xxhash64(lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def pack_rows(docs: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the added working ``columns``."""
    return docs.select(struct("*").alias("row"), *columns)


def unpack_rows(packed: DataFrame) -> DataFrame:
    return packed.select("row.*")
