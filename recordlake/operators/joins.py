"""Equi-joins for adding lookup columns, filtering by key and finding removed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from recordlake.functions.columns import quoted
from recordlake.operators.frames import other_columns
from recordlake.operators.skew import (
    MAX_LISTED_GROUPS,
    key_hash_in,
    find_hot_key_hashes,
    estimate_key_skew,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from recordlake.workspace import MeasuredFrame, pin_and_measure

BROADCAST_BYTES_SETTING = "spark.recordlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


def broadcast_if_small(df: DataFrame | MeasuredFrame) -> DataFrame:
    """Materialize a join input and add a broadcast hint if its measured size is within the threshold.

    A larger input gets a sort-merge hint. Because it is pinned, both sides of the join read directly
    from a shuffle, which adaptive query execution (AQE) requires to split a skewed partition.
    """
    measured = _ensure_measured(df)
    return measured.frame.hint("broadcast" if _can_broadcast(measured) else "merge")


def join_on_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join."""
    aliases = _right_aliases(keys, how)
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(aliases), expr(condition), how
    ).drop(*aliases.values())


def attach_columns(
    df: DataFrame, lookup: DataFrame | MeasuredFrame, on: Sequence[str]
) -> DataFrame:
    """Left join a lookup table with one row per key, overwriting non-key columns of the same name.

    A `MeasuredFrame` lookup is joined using `join_summary`, which handles tables of any size.
    """
    if isinstance(lookup, MeasuredFrame):
        return join_summary(
            df.drop(*other_columns(lookup.frame, on)), lookup, on, "left"
        )
    return join_on_keys(df.drop(*other_columns(lookup, on)), lookup, on, "left")


def join_summary(
    df: DataFrame,
    summary: DataFrame | MeasuredFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a skew-aware `join_on_keys` against a derived table of any size with one row per key.

    A summary within the broadcast threshold is broadcast, so ``df`` is not shuffled. Otherwise, only the summary
    rows for the hot keys of ``df`` are broadcast, and other keys are shuffled into partitions sized by row count.
    """
    measured = _ensure_measured(summary)
    hinted_df = broadcast_if_small(measured)
    if _can_broadcast(measured):
        return join_on_keys(df, hinted_df, on, how)
    hot_key_hashes, n_unskewed_rows = (
        ([], 0) if df.isStreaming else estimate_key_skew(df, on)[:2]
    )
    # Hot keys beyond the list limit are left to AQE, which cannot split explicitly repartitioned data.
    n_partitions = (
        estimate_num_partitions(df.sparkSession, n_unskewed_rows)
        if len(hot_key_hashes) < MAX_LISTED_GROUPS
        else None
    )
    schema = df.schema.toNullable()
    is_hot = key_hash_in(
        hot_key_hashes, [col(key).cast(schema[key].dataType) for key in on]
    )
    unskewed_joined_df = _join_with_partition_count(
        df.filter(~is_hot), hinted_df, on, how, n_partitions
    )
    if not hot_key_hashes:
        return unskewed_joined_df
    hot_summary_df = broadcast_if_small(measured.frame.filter(is_hot))
    return unskewed_joined_df.unionByName(
        join_on_keys(df.filter(is_hot), hot_summary_df, on, how)
    )


def attach_summary(df: DataFrame, summary: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add summary columns like `attach_columns`, always using `join_summary`."""
    return join_summary(df.drop(*other_columns(summary, on)), summary, on, "left")


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted `join_on_keys` against a lookup table that is too wide to materialize first.

    Unused lookup columns are pruned before the shuffle. Hot-key rows in ``df`` are salted by ``spread_by``,
    and the matching lookup row is replicated for each salt value.
    """
    hot_key_hashes = find_hot_key_hashes(df, on)
    if not hot_key_hashes:
        return join_on_keys(df, lookup, on, how)
    n_salt_buckets = when(
        key_hash_in(hot_key_hashes, on), get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), n_salt_buckets))
    replicated_lookup_df = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salt_buckets - 1))
    )
    return join_on_keys(salted_df, replicated_lookup_df, [*on, "_salt"], how).drop(
        "_salt"
    )


def restrict_to_keys(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return every row of ``keys_df``, left joined to the matching rows of ``df``."""
    extra_cols = other_columns(keys_df, on)
    return join_on_keys(keys_df, df.drop(*extra_cols), on, "left").select(
        *other_columns(df, extra_cols), *extra_cols
    )


def find_removed_rows(
    before_df: DataFrame, after_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``before_df`` whose key is missing from ``after_df``."""
    return join_on_keys(before_df, after_df.select(*on), on, "anti")


def _join_with_partition_count(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    n_partitions: int | None,
) -> DataFrame:
    """Join like `join_on_keys`, using ``n_partitions`` partitions if given.

    Keys with mismatched types hash differently, so in that case partitioning is left to Spark.
    """
    if (
        not n_partitions
        or left_df.select(*map(quoted, keys)).dtypes
        != right_df.select(*map(quoted, keys)).dtypes
    ):
        return join_on_keys(left_df, right_df, keys, how)
    aliases = _right_aliases(keys, how)

    def build_join_keys(key_names: Sequence[str]) -> tuple[Column, Column]:
        # Struct fields compare null-safely. Joining on the exact partitioning expressions avoids a second shuffle.
        key_cols = [col(quoted(name)) for name in key_names]
        return xxhash64(*key_cols), struct(
            *(key_col.alias(f"_{i}") for i, key_col in enumerate(key_cols))
        )

    left_keys = build_join_keys(keys)
    right_keys = build_join_keys(list(aliases.values()))
    repartitioned_right_df = right_df.withColumnsRenamed(aliases).repartition(
        n_partitions, *right_keys
    )
    condition = [
        left_key == right_key
        for left_key, right_key in zip(left_keys, right_keys, strict=True)
    ]
    return (
        left_df.repartition(n_partitions, *left_keys)
        .join(repartitioned_right_df, condition, how)
        .drop(*aliases.values())
    )


def _right_aliases(keys: Sequence[str], how: str) -> dict[str, str]:
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how!r} join would lose the keys of the right side")
    return {key: f"_right_key_{i}" for i, key in enumerate(keys)}


def _ensure_measured(df: DataFrame | MeasuredFrame) -> MeasuredFrame:
    return df if isinstance(df, MeasuredFrame) else pin_and_measure(df)


def _can_broadcast(measured: MeasuredFrame) -> bool:
    threshold_bytes = measured.frame.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return measured.n_bytes <= int(threshold_bytes)
