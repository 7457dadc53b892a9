"""Replace identifiers with their hashes.

This is pseudonymisation, not anonymisation: an unsalted hash of a value from a small domain can
be reversed by brute force. Pass a secret ``salt`` where that matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from recordlake.functions.digests import sha256_hex
from recordlake.operators.frames import non_null_values
from recordlake.operators.skew import transform_with_skew_split
from recordlake.workspace import pin


def pseudonymize(df: DataFrame, column: str, salt: str | None = None) -> DataFrame:
    """Replace a column's values with their SHA-256 digests, keeping the column name."""
    return df.withColumn(column, sha256_hex(column, salt))


def hash_lookup(df: DataFrame, column: str, salt: str | None = None) -> DataFrame:
    """Map each distinct non-null value to its ``identifier_hash`` and, if ``salt`` is given, its ``salted_hash``."""
    values_df = pin(non_null_values(df, column))
    distinct_df = transform_with_skew_split(
        values_df,
        [column],
        lambda unskewed_df: unskewed_df.distinct(),
        lambda hot_df: hot_df.distinct(),
    )
    lookup_df = distinct_df.withColumn("identifier_hash", sha256_hex(column))
    return (
        lookup_df
        if salt is None
        else lookup_df.withColumn("salted_hash", sha256_hex(column, salt))
    )
