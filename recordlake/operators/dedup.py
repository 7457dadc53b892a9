"""Deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    min_by,
    negative,
    row_number,
    struct,
    when,
)

from recordlake.functions.digests import grouping_hash
from recordlake.operators.frames import Split, other_columns, split_by
from recordlake.operators.groups import group_by_wide_key, with_group_aggregates
from recordlake.operators.skew import repartition_by_keys, transform_with_skew_split


def descending_rank_key(value_col: str, row_id_col: str) -> Column:
    """Build a sort key that orders by ``value_col`` descending (nulls last), then ``row_id_col`` ascending."""
    return struct(
        isnull(value_col).alias("is_null"),
        negative(value_col).alias("negated"),
        col(row_id_col).alias("row_id"),
    )


def deduplicate_by_rank(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Return the row with the minimum ``rank`` per key. Use this when the discarded rows are not needed.

    Non-skewed keys are repartitioned, then sorted once. Hot-key rows are repartitioned by ``rank``, which should
    have few ties, and partially aggregated to one row per key in each task. ``df`` is read more than once, so it
    should be stored or pinned.
    """

    def deduplicate_with_aggregate(subset_df: DataFrame) -> DataFrame:
        best_row = min_by(struct(*other_columns(df, keys)), rank).alias("_best")
        return (
            group_by_wide_key(subset_df, keys)
            .agg(best_row)
            .select(*keys, "_best.*")
            .select(*df.columns)
        )

    deduplicate_with_window = partial(_first_row_per_key, keys=keys, rank=rank)
    return transform_with_skew_split(
        df,
        keys,
        deduplicate_with_window,
        deduplicate_with_aggregate,
        [grouping_hash(keys)],
        spread_by=[rank],
    )


def deduplicate_unskewed(
    df: DataFrame, keys: Sequence[str], rank: Column, n_rows: int
) -> DataFrame:
    """Deduplicate like `deduplicate_by_rank` in a single pass over about ``n_rows`` rows. Assumes no hot keys."""
    return _first_row_per_key(
        repartition_by_keys(df, [grouping_hash(keys)], n_rows), keys, rank
    )


def with_best_row_id(
    df: DataFrame, keys: Sequence[str], rank: Column, output_col: str
) -> DataFrame:
    """Add the ``row_id`` of each key's top-ranked row. ``rank`` must come from `descending_rank_key`."""
    return with_group_aggregates(df, keys, {output_col: F.min(rank)}).withColumn(
        output_col, col(output_col)["row_id"]
    )


def dedup_keep_best(
    df: DataFrame,
    keys: Sequence[str],
    rank: Column,
    reason: str = "duplicate_key",
    arrange_by: Column | None = None,
) -> Split:
    """Keep the row with the minimum ``rank`` per key and reject the rest. Ranks must be unique within a key.

    ``arrange_by`` is passed to `with_group_aggregates` and can avoid an extra shuffle in a partitioned write.
    """
    with_min_rank_df = with_group_aggregates(
        df, keys, {"_best": F.min(rank)}, arrange_by=arrange_by
    )
    return Split(
        split_by(with_min_rank_df, rank == col("_best"), reason).rows.drop("_best")
    )


def keep_max_ties(
    df: DataFrame, keys: Sequence[str], value_col: str, reason: str = "below_maximum"
) -> Split:
    """Keep all rows tied for the maximum value per key. Null values are always rejected.

    Adds the maximum as ``max_in_key`` and the number of rows with that value as ``n_kept_in_key``.
    """
    is_max = col(value_col) == col("max_in_key")
    with_max_df = with_group_aggregates(
        df,
        keys,
        {"max_in_key": F.max(value_col)},
        {"n_kept_in_key": count(when(is_max, 1))},
    )
    return split_by(with_max_df, is_max, reason)


def find_duplicate_key_rows(
    df: DataFrame, keys: Sequence[str], **extra_aggregates: Column
) -> DataFrame:
    """Return all rows with a duplicate key, adding the key's row count (``nb_rows``) and any extra aggregates."""
    return with_group_aggregates(
        df, keys, {"nb_rows": count("*"), **extra_aggregates}
    ).filter("nb_rows > 1")


def _first_row_per_key(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    # Put the hash first so that most sort comparisons only need to compare one integer.
    key_window = Window.partitionBy("_key_hash", *keys).orderBy(rank.asc_nulls_last())
    ranked_df = df.withColumn("_key_hash", grouping_hash(keys)).withColumn(
        "_place", row_number().over(key_window)
    )
    return ranked_df.filter("_place = 1").drop("_key_hash", "_place")
