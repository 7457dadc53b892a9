"""Approximate aggregations using fixed-size, mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    kurtosis,
    lit,
    percentile_approx,
    skewness,
    spark_partition_id,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from recordlake.functions.digests import key_hash
from recordlake.functions.months import is_valid_month
from recordlake.functions.numbers import is_finite, total
from recordlake.operators.frames import unpivot_columns
from recordlake.operators.joins import attach_summary
from recordlake.operators.outliers import IQR_MULTIPLIER, is_outlier, with_iqr_fences
from recordlake.operators.periods import trailing_months_window
from recordlake.operators.quantiles import PROFILE_QUANTILES, QUARTILES
from recordlake.operators.skew import coalesce_input_splits

# 2**14 HyperLogLog registers give a relative standard error of about 0.8%.
HLL_PRECISION = 14
# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def approx_distinct_counts(
    df: DataFrame, keys: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Estimate the distinct count of every column and each named composite key in one scan.

    ``n_values`` is exact. It excludes nulls for a single column, but counts every row for a composite key.
    """
    hashes = {
        column: when(isnotnull(column), xxhash64(column)) for column in df.columns
    }
    hashes |= {name: key_hash(columns) for name, columns in (keys or {}).items()}
    hashed = df.select(
        *(value.alias(f"hash_{i}") for i, value in enumerate(hashes.values()))
    )
    partial = hashed.groupBy(_merge_group()).agg(
        *(count(column).alias(f"n_{column}") for column in hashed.columns),
        *(
            hll_sketch_agg(column, HLL_PRECISION).alias(column)
            for column in hashed.columns
        ),
    )
    metrics = (
        struct(
            lit(name).alias("column_name"),
            total(f"n_{column}").alias("n_values"),
            _merged_estimate(hll_union_agg(column)).alias("approx_distinct"),
        )
        for name, column in zip(hashes, hashed.columns)
    )
    return partial.agg(array(*metrics).alias("lines")).select(inline("lines"))


def approx_numeric_profile(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute each numeric column's moments and quantiles (within ``rank_error``) in one scan, without sorting."""
    numeric = df.select(
        *(
            when(is_finite(column), col(column).cast("double")).alias(column)
            for column in columns
        )
    )
    return (
        unpivot_columns(coalesce_input_splits(numeric), columns)
        .groupBy("column_name")
        .agg(
            count("value").alias("n"),
            count_if(isnull("value")).alias("n_missing"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("stddev"),
            *_approx_quantiles("value", PROFILE_QUANTILES, rank_error),
            skewness("value").alias("skewness"),
            kurtosis("value").alias("kurtosis"),
        )
    )


def approx_cohort_fences(
    df: DataFrame,
    value: str,
    cohort: Sequence[str],
    rank_error: float = 0.001,
    k: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return each cohort's quartiles (within ``rank_error``), IQR fences and exact count outside the fences."""
    values = df.select(*cohort, value).filter(isnotnull(value))
    quartiles = _approx_quantiles(value, QUARTILES, rank_error)
    fences = with_iqr_fences(
        coalesce_input_splits(values)
        .groupBy(*cohort)
        .agg(count("*").alias("n"), *quartiles),
        k,
    )
    with_fences = attach_summary(values, fences, cohort)
    return with_fences.groupBy(*fences.columns).agg(
        count_if(is_outlier(value)).alias("n_outlier")
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find values whose share of a string column's non-null rows exceeds ``support``, using a Misra-Gries sketch.

    There are no false negatives, no value below ``support - error`` is reported, and each ``approx_count`` is
    accurate to within ``error`` times the column's row count. These bounds are deterministic, not probabilistic.
    """
    # The sketch's error is below 3.5 / n_counters, so this keeps it within half the allowed error.
    n_counters = math.ceil(8 / error)
    max_candidates = math.ceil(1 / (support - error))
    unpivoted = unpivot_columns(df, columns).filter(isnotnull("value"))
    partial = unpivoted.groupBy("column_name", _merge_group()).agg(
        count("*").alias("n"),
        expr(f"approx_top_k_accumulate(value, {n_counters})").alias("sketch"),
    )
    merged = partial.groupBy("column_name").agg(
        F.sum("n").alias("n"),
        expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
    )
    top_k = inline(expr(f"approx_top_k_estimate(sketch, {max_candidates})")).alias(
        "value", "approx_count"
    )
    is_frequent = col("approx_count") > col("n") * (support - error / 2)
    return merged.select("column_name", "n", top_k).filter(is_frequent).drop("n")


def monthly_sketches(
    df: DataFrame, by: Sequence[str], month: str, item_keys: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` and a persistable HyperLogLog ``sketch`` of distinct items per group and valid month."""
    sketch = hll_sketch_agg(key_hash(item_keys), HLL_PRECISION)
    return (
        df.filter(is_valid_month(month))
        .groupBy(*by, month)
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
    )


def trailing_distinct(
    sketches: DataFrame, by: Sequence[str], month: str, months: int = 12
) -> DataFrame:
    """Estimate distinct counts from `monthly_sketches`: ``in_month``, and ``in_span`` for the trailing ``months``."""
    trailing_sketch = hll_union_agg("sketch").over(
        trailing_months_window(by, month, months - 1)
    )
    estimates = {
        "in_month": hll_sketch_estimate("sketch"),
        "in_span": _merged_estimate(trailing_sketch),
    }
    return sketches.withColumns(estimates).drop("sketch")


def _approx_quantiles(
    value: str, probabilities: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Estimate all quantiles from one sketch, with higher accuracy than requested to allow for merge error."""
    estimates = percentile_approx(
        value, list(probabilities.values()), math.ceil(4 / rank_error)
    )
    return [estimates[i].alias(name) for i, name in enumerate(probabilities)]


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")


def _merged_estimate(sketch: Column) -> Column:
    return coalesce(hll_sketch_estimate(sketch), lit(0))
