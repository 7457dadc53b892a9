"""Text digests and key hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    md5,
    sha2,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from recordlake.functions.columns import ColumnOrName, as_column, quoted


def sha256_hex(text: ColumnOrName, salt: str | None = None) -> Column:
    """Return the SHA-256 of the UTF-8 text, prefixed with the optional salt, as 64 lowercase hex digits."""
    return sha2(concat(lit(salt), as_column(text)) if salt else as_column(text), 256)


def key_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit key hash. Spark's hash skips nulls, so null flags distinguish (null, x) from (x, null)."""
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))
    return expr(f"xxhash64({seed}, {hash_args})")


def grouping_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash sort key that clusters rows by their first three key columns.

    Rows in this order compress far better, in files and downstream shuffles, than rows sorted by a plain hash.
    """
    return shiftleft(xxhash64(*keys[:3]), 32).bitwiseOR(
        shiftrightunsigned(xxhash64(*keys), 32)
    )


def random_sort_key(seed: int, columns: Sequence[str]) -> Column:
    """Return a deterministic pseudo-random sort key derived only from the seed and the column values."""
    values = (coalesce(col(column).cast("string"), lit("\x1e")) for column in columns)
    return md5(concat_ws("\x1f", lit(str(seed)), *values))
