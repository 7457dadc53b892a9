"""Per-group operations that stay parallel on skewed data.

A window function is the cheapest way to add a group aggregate to each row, but it shuffles the whole group
to one task. It is therefore used only for groups that `recordlake.operators.skew` identifies as small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from recordlake.functions.columns import ColumnOrName
from recordlake.functions.digests import grouping_hash
from recordlake.operators.joins import attach_summary
from recordlake.operators.skew import transform_with_skew_split, get_shuffle_partitions


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *agg_steps: Mapping[str, Column],
    arrange_by: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row. Each step may reference columns added by earlier steps.

    Non-skewed groups need one shuffle. Hot groups are partially aggregated map-side and joined back.
    If given, ``arrange_by`` must be functionally dependent on the keys. The shuffle then clusters rows by it,
    so each partition holds only a few of its values.
    """
    key_hash = grouping_hash(keys)
    use_range_partitioning = arrange_by is not None
    # Put the hash first so that most sort comparisons only need to compare one integer.
    temp_cols = (
        {"_key_hash": key_hash, "_arranged": arrange_by}
        if use_range_partitioning
        else {"_key_hash": key_hash}
    )
    group_window = Window.partitionBy(*temp_cols, *keys)

    def aggregate_with_window(subset_df: DataFrame) -> DataFrame:
        subset_df = subset_df.withColumns(temp_cols)
        for step in agg_steps:
            subset_df = subset_df.withColumns(
                {name: aggregate.over(group_window) for name, aggregate in step.items()}
            )
        return subset_df.drop(*temp_cols)

    def aggregate_and_join(subset_df: DataFrame) -> DataFrame:
        for step in agg_steps:
            summary_df = subset_df.groupBy(*keys).agg(
                *(aggregate.alias(name) for name, aggregate in step.items())
            )
            subset_df = attach_summary(subset_df, summary_df, keys)
        return subset_df

    partition_exprs = [arrange_by, key_hash] if use_range_partitioning else [key_hash]
    return transform_with_skew_split(
        df,
        keys,
        aggregate_with_window,
        aggregate_and_join,
        partition_exprs,
        use_range_partitioning,
    )


def group_by_wide_key(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` for string or struct aggregates, which use sort-based aggregation. Adds ``_key_hash``.

    The hash comes first so that most sort comparisons only need to compare one integer.
    """
    return df.groupBy(xxhash64(*keys).alias("_key_hash"), *keys)


def aggregate_by_wide_key(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    spread_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Aggregate by a high-cardinality key, keeping task memory independent of input split size.

    Non-skewed keys are repartitioned first, and hot keys are partially aggregated map-side. ``df`` should be
    stored or pinned. String and struct aggregates require a sort, so pass a row ID as ``spread_by`` to
    repartition hot-key rows too.
    """

    def aggregate(subset_df: DataFrame) -> DataFrame:
        return group_by_wide_key(subset_df, keys).agg(*aggregates).drop("_key_hash")

    return transform_with_skew_split(
        df, keys, aggregate, aggregate, [xxhash64(*keys)], spread_by=spread_by
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1. ``order_by`` must break every tie.

    Up to ``windowGroupLimitThreshold``, Spark limits each group to ``n`` rows per task before the shuffle.
    For larger ``n``, this function salts the groups and applies an equivalent partial limit.
    """

    def take_top_n(input_df: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        ranked_df = input_df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked_df.filter(col(rank_col) <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(spark)))
        df = take_top_n(df, *keys, salt).drop(rank_col)
    return take_top_n(df, *keys)
