"""Data skew handling and partition sizing.

Hot keys, whose groups are too large for one task, are detected from a small sample and processed
separately. The sample also determines how many partitions the remaining keys need. Sampling affects
only the execution path and partition count: the result is always the same, and exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, xxhash64

from recordlake.functions.columns import ColumnOrName

HOT_KEY_THRESHOLD_CONF = "spark.recordlake.hotGroupRows"
DEFAULT_HOT_KEY_THRESHOLD = 100_000
MAX_LISTED_GROUPS = 1_000
ROWS_PER_TASK_CONF = "spark.recordlake.taskRows"
DEFAULT_ROWS_PER_TASK = 250_000

# With more partitions than this, a task buffers its whole shuffle output instead of streaming it to files.
_MAX_STREAMED_PARTITIONS = 200

# Expected number of sampled rows for a key at the threshold. A key is hot if it has more than half this
# many, so the probability of missing a key at twice the threshold is below one in 10**14.
_SAMPLED_ROWS_AT_THRESHOLD = 40

Transform = Callable[[DataFrame], DataFrame]


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a group is considered too large for a single task."""
    return int(spark.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Estimate the partition count for sorting or grouping ``n_rows``, or return None if they fit in one task.

    Spark sizes partitions by compressed bytes, but a row can be 50 times larger in memory than in Parquet.
    """
    n_partitions = -(
        -n_rows // int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
    )
    if n_partitions <= 2:
        return None
    max_partitions = max(_MAX_STREAMED_PARTITIONS, get_shuffle_partitions(spark))
    return max(min(n_partitions, max_partitions), spark.sparkContext.defaultParallelism)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[ColumnOrName], n_rows: int, in_order: bool = False
) -> DataFrame:
    """Repartition by ``keys``, sized for ``n_rows`` by `estimate_num_partitions`, so grouping needs no extra shuffle.

    With ``in_order``, use range partitioning. Without it, a small DataFrame is returned unchanged.
    """
    n_partitions = estimate_num_partitions(df.sparkSession, n_rows)
    if in_order:
        return (
            df.repartitionByRange(n_partitions, *keys)
            if n_partitions
            else df.repartitionByRange(*keys)
        )
    return df.repartition(n_partitions, *keys) if n_partitions else df


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys, limited to the `MAX_LISTED_GROUPS` most frequent."""
    return estimate_key_skew(df, keys)[0]


def key_hash_in(hashes: list[int], keys: Sequence[ColumnOrName]) -> Column:
    """Check whether a row's key hash is in ``hashes``. A hash collision only affects a key's execution path."""
    return xxhash64(*keys).isin(hashes)


def transform_with_skew_split(
    df: DataFrame,
    keys: Sequence[str],
    small: Transform,
    hot: Transform,
    partition_by: Sequence[ColumnOrName] | None = None,
    in_order: bool = False,
    growth: int = 1,
    spread_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Apply ``small`` to regular groups and ``hot`` to hot-key groups, then union the results.

    The input to ``small`` is partitioned with `repartition_by_keys` on ``keys`` or ``partition_by`` (which must be
    derived from the keys), and sized for a fan-out of ``growth`` rows per input row. ``hot`` keeps the existing
    partitioning and must handle groups of any size: if the hot key count reaches `MAX_LISTED_GROUPS`, it
    receives all rows. ``df`` is scanned more than once, so it should be read from storage or pinned.

    If ``hot`` sorts, set ``spread_by`` to high-cardinality columns, such as an id, to repartition its input
    first. Rows with the same key compress so well that a small input split can hold millions of them.
    """

    def transform_hot_keys(hot_df: DataFrame, n_rows: int) -> DataFrame:
        return hot(
            repartition_by_keys(hot_df, spread_by, n_rows * growth)
            if spread_by
            else hot_df
        )

    hashes, n_regular, n_hot = estimate_key_skew(df, keys)
    if len(hashes) == MAX_LISTED_GROUPS:
        return transform_hot_keys(df, n_regular + n_hot)
    is_hot = key_hash_in(hashes, keys)
    regular_df = small(
        repartition_by_keys(
            df.filter(~is_hot) if hashes else df,
            partition_by or keys,
            n_regular * growth,
            in_order,
        )
    )
    return (
        regular_df.unionByName(transform_hot_keys(df.filter(is_hot), n_hot))
        if hashes
        else regular_df
    )


def repartition_for_fanout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition before a fan-out. Adaptive query execution would size partitions by the unexpanded input."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def coalesce_input_splits(df: DataFrame) -> DataFrame:
    """Coalesce input splits into fewer tasks. Use when each emits a large partial result that one task must merge."""
    spark = df.sparkSession
    return df.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def estimate_key_skew(df: DataFrame, keys: Sequence[str]) -> tuple[list[int], int, int]:
    """Return the hot key hashes and the estimated row counts for regular keys and hot keys, in that order."""
    threshold = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / threshold)
    sampled = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .select(xxhash64(*keys).alias("key_hash"))
    )
    key_counts = (
        sampled.rollup("key_hash")
        .count()
        .filter(col("count") > threshold * fraction / 2)
    )
    hot_key_counts = dict(key_counts.orderBy(desc("count")).take(MAX_LISTED_GROUPS + 1))
    n_sampled = hot_key_counts.pop(None, 0)
    n_hot = sum(hot_key_counts.values())
    return (
        list(hot_key_counts),
        round((n_sampled - n_hot) / fraction),
        round(n_hot / fraction),
    )
