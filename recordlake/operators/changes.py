"""Compare versions and sources of a table, using unions and aggregations instead of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from recordlake.operators.frames import other_columns
from recordlake.operators.ordering import with_group_row_number


def find_changed_keys(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], price_col: str
) -> DataFrame:
    """Return the keys that changed between two versions.

    The change is ``added``, ``removed``, ``repriced`` (maximum price differs) or ``recounted`` (row count differs).
    """
    versions_df = _union_versions(
        old_df.select(*keys, price_col), new_df.select(*keys, price_col)
    )
    comparison_df = versions_df.groupBy(*keys).agg(
        *_side_counts(),
        _max_for_side(price_col, "old").alias("old_price"),
        _max_for_side(price_col, "new").alias("new_price"),
    )
    change_type = expr("""CASE WHEN n_old = 0 THEN 'added'
                WHEN n_new = 0 THEN 'removed'
                WHEN NOT old_price <=> new_price THEN 'repriced'
                WHEN n_old <> n_new THEN 'recounted' END""")
    changes_df = comparison_df.select(
        *keys, change_type.alias("change"), "n_old", "n_new", "old_price", "new_price"
    )
    return changes_df.filter(isnotnull("change"))


def source_overlap(
    df: DataFrame, keys: Sequence[str], source_col: str, price_col: str
) -> DataFrame:
    """Count the keys and price conflicts for each set of ``sources`` that report the same keys.

    Compares each source's maximum price per key. Source IDs are collected into a list, as there are only a few.
    """
    source_stats_df = df.groupBy(*keys, source_col).agg(
        count("*").alias("_n"), F.max(price_col).alias("_price")
    )
    key_stats_df = source_stats_df.groupBy(*keys).agg(
        array_join(
            sort_array(collect_list(source_col)).cast("array<string>"), ","
        ).alias("sources"),
        F.sum("_n").alias("_n"),
        expr("max(_price) - min(_price)").alias("_gap"),
    )
    return key_stats_df.groupBy("sources").agg(
        count("*").alias("n_keys"),
        F.sum("_n").alias("n_rows"),
        count_if(col("_gap") > 0).alias("n_price_conflicts"),
        F.max("_gap").alias("largest_price_gap"),
    )


def build_row_crosswalk(
    old_df: DataFrame, new_df: DataFrame, position_col: str
) -> DataFrame:
    """Map old row positions to new ones, with a status of ``matched``, ``gone`` or ``new``.

    Among rows that are equal in every other column, the k-th old row is matched to the k-th new row.
    """
    content_cols = other_columns(old_df, [position_col])
    numbered_df = with_group_row_number(
        _union_versions(old_df, new_df),
        [*content_cols, "_side"],
        [position_col],
        "_copy",
    )
    old_position_col = f"old_{position_col}"
    new_position_col = f"new_{position_col}"
    paired_df = numbered_df.groupBy(*content_cols, "_copy").agg(
        _max_for_side(position_col, "old").alias(old_position_col),
        _max_for_side(position_col, "new").alias(new_position_col),
    )
    status = (
        when(isnull(new_position_col), "gone")
        .when(isnull(old_position_col), "new")
        .otherwise("matched")
    )
    return paired_df.select(
        old_position_col, new_position_col, *content_cols, status.alias("status")
    )


def diff_partitions(
    old_df: DataFrame, new_df: DataFrame, partition_col: str
) -> DataFrame:
    """Classify each partition as ``added``, ``dropped``, ``unchanged`` or ``replaced``.

    Compares full rows and their duplicate counts rather than checksums.
    """
    row_counts_df = (
        _union_versions(old_df, new_df).groupBy(*old_df.columns).agg(*_side_counts())
    )
    action = expr("""CASE WHEN sum(n_old) = 0 THEN 'added'
                WHEN sum(n_new) = 0 THEN 'dropped'
                WHEN every(n_old = n_new) THEN 'unchanged'
                ELSE 'replaced' END""")
    return row_counts_df.groupBy(partition_col).agg(
        action.alias("action"),
        F.sum("n_old").alias("rows_before"),
        F.sum("n_new").alias("rows_after"),
    )


def _union_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.withColumn("_side", lit("old")).unionByName(
        new_df.withColumn("_side", lit("new"))
    )


def _side_counts() -> list[Column]:
    return [
        count_if(col("_side") == side).alias(f"n_{side}") for side in ("old", "new")
    ]


def _max_for_side(column: str, side: str) -> Column:
    return F.max(when(col("_side") == side, col(column)))
