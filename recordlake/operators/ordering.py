"""Row numbers, running totals and top-N queries that avoid shuffling a large table or group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from recordlake.functions.columns import ColumnOrName, literal_array
from recordlake.operators.joins import attach_summary, broadcast_if_small
from recordlake.operators.skew import (
    repartition_by_keys,
    get_hot_key_threshold,
    coalesce_input_splits,
    transform_with_skew_split,
)
from recordlake.workspace import pin, pin_and_measure

# monotonically_increasing_id stores the row number in this many low bits, with the partition ID above them.
_ROW_BITS = 33
# Dropping this many low bits from unique positions gives buckets of at most 65,536 rows.
_BUCKET_BITS = 16


def top_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    n: int | None = None,
    place: str | None = None,
) -> DataFrame:
    """Sort the rows, optionally limiting them to ``n`` and adding a one-based rank column named by ``place``."""
    if n is None:
        return (
            with_row_index(df, order_by, place, start=1)
            if place
            else df.orderBy(*order_by)
        )
    top_df = coalesce_input_splits(df).orderBy(*order_by).limit(n)
    return (
        top_df.withColumn(place, row_number().over(Window.orderBy(*order_by)))
        if place
        else top_df
    )


def with_row_index(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str = "row_index",
    start: int = 0,
    n_rows: int = 0,
) -> DataFrame:
    """Add a consecutive row index ordered by ``order_by``, which must break every tie.

    The table is range-partitioned, sorted and pinned, and each partition's indexes are offset by the row count
    of the preceding partitions. The result stays sorted, so writing it produces sorted files. For a large table,
    pass an approximate ``n_rows`` to size partitions by row count rather than compressed bytes.
    """
    sorted_df = repartition_by_keys(
        df, order_by, n_rows, in_order=True
    ).sortWithinPartitions(*order_by)
    indexed_df = pin(sorted_df.withColumn(output_col, monotonically_increasing_id()))
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    offsets = literal_array(accumulate(ordered_sizes, initial=start), "bigint")
    return indexed_df.withColumn(
        output_col,
        get(offsets, partition_id) + col(output_col).bitwiseAND(2**_ROW_BITS - 1),
    )


def with_load_index(
    df: DataFrame, load_cols: Sequence[str], position_col: str
) -> DataFrame:
    """Add a consecutive zero-based ``row_index`` and the table's total ``row_count``.

    Rows are ordered by the non-null ``load_cols``, then by an integer ``position_col`` that is unique
    within a load. Uniqueness bounds the size of each position bucket, so unlike `with_row_index` this
    neither samples nor materializes the table: it counts the rows per bucket and shuffles them once.
    """
    bucket_keys = [*load_cols, "_bucket"]
    bucketed_df = df.withColumn(
        "_bucket", shiftright(col(position_col).cast("bigint"), _BUCKET_BITS)
    )
    bucket_sizes_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(count("*").alias("n"))
        .withColumn("_table", lit(0))
    )
    offsets_df = with_running_totals(
        bucket_sizes_df, ["_table"], bucket_keys, ["n"]
    ).select(
        *bucket_keys,
        (col("running_n") - col("n")).alias("_offset"),
        col("total_n").alias("row_count"),
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(position_col)
    )
    return (
        bucketed_df.join(broadcast_if_small(offsets_df), bucket_keys, "left")
        .withColumn("row_index", col("_offset") + bucket_row_number - 1)
        .select(*df.columns, "row_index", "row_count")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add per-group ``running_w`` (including the current row) and ``total_w`` for each weight column ``w``."""
    measured = pin_and_measure(df)
    if measured.n_rows <= get_hot_key_threshold(df.sparkSession):
        return _window_running_totals(measured.frame, keys, order_by, weight_cols)
    return _skew_aware_running_totals(measured.frame, keys, order_by, weight_cols)


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a one-based row number per group. ``df`` is read more than once, so it should be stored or pinned."""
    numbered_df = _skew_aware_running_totals(
        df.withColumn("_one", lit(1)), keys, order_by, ["_one"]
    )
    return numbered_df.select(*df.columns, col("running__one").alias(output_col))


def _skew_aware_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight_cols: Sequence[str],
) -> DataFrame:
    return transform_with_skew_split(
        df,
        keys,
        small=lambda unskewed_df: _window_running_totals(
            unskewed_df, keys, order_by, weight_cols
        ),
        hot=lambda hot_df: with_range_partitioned_running_totals(
            hot_df, keys, order_by, weight_cols
        ),
    )


def _window_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight_cols: Sequence[str],
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(*order_by)
    windows = {
        "running": ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
        "total": ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{prefix}_{weight}": F.sum(weight).over(window)
            for weight in weight_cols
            for prefix, window in windows.items()
        }
    )


def with_range_partitioned_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add the columns of `with_running_totals` for large groups.

    Range-partitions the rows, computes running totals per partition, then adds the totals of preceding partitions.
    """
    # Range boundaries are sampled, so pin the result to ensure both passes see the same partitions.
    partitioned_df = pin(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    partition_sums_df = partitioned_df.groupBy(*partition_keys).agg(
        *(F.sum(weight).alias(weight) for weight in weight_cols)
    )
    offsets_df = _window_running_totals(
        partition_sums_df, keys, ["_slice"], weight_cols
    ).select(
        *partition_keys,
        *(f"total_{weight}" for weight in weight_cols),
        *(
            (col(f"running_{weight}") - col(weight)).alias(f"_before_{weight}")
            for weight in weight_cols
        ),
    )
    return (
        attach_summary(
            _window_running_totals(
                partitioned_df, partition_keys, order_by, weight_cols
            ),
            offsets_df,
            partition_keys,
        )
        .withColumns(
            {
                f"running_{w}": col(f"running_{w}") + col(f"_before_{w}")
                for w in weight_cols
            }
        )
        .drop("_slice", *(f"_before_{weight}" for weight in weight_cols))
    )
