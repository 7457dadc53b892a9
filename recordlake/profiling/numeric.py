"""Exact statistics and histograms of numeric columns. NaN and infinities count as missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnotnull, lit, sequence, when

from recordlake.functions.numbers import equal_width_bin, is_finite, total
from recordlake.operators.joins import attach_summary
from recordlake.operators.quantiles import (
    PROFILE_QUANTILES,
    mean_of_values,
    quantile,
    with_cumulative_counts,
    sum_of_values,
)
from recordlake.profiling.counts import ValueCounts
from recordlake.workspace import pin

_COLUMN_KEY = ["column_name"]


def profile_numeric(counts: ValueCounts) -> DataFrame:
    """Compute dispersion, quantiles and shape for each numeric column. ``mad`` is the median absolute deviation."""
    values_df = _finite_values(counts)
    stats_df = pin(
        with_cumulative_counts(values_df, _COLUMN_KEY)
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum("n").alias("n"),
            expr("sum(n_rows - n)").alias("n_missing"),
            total("n", where=col("value") == 0).alias("n_zero"),
            total("n", where=col("value") < 0).alias("n_negative"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            sum_of_values().alias("total"),
            mean_of_values().alias("mean"),
            *(quantile(p).alias(name) for name, p in PROFILE_QUANTILES.items()),
        )
    )
    deviations_df = attach_summary(
        values_df, stats_df.select(*_COLUMN_KEY, "mean", "median"), _COLUMN_KEY
    ).selectExpr(
        *_COLUMN_KEY,
        "n_rows",
        "value - mean AS from_mean",
        "abs(value - median) AS value",
    )
    dispersion_df = (
        with_cumulative_counts(deviations_df, _COLUMN_KEY)
        .groupBy(*_COLUMN_KEY)
        .agg(quantile(0.5).alias("mad"), *_shape_aggregates())
    )
    return stats_df.join(dispersion_df, _COLUMN_KEY).selectExpr(
        *(column for column in stats_df.columns if column not in PROFILE_QUANTILES),
        "variance",
        "sqrt(variance) AS stddev",
        *PROFILE_QUANTILES,
        "q3 - q1 AS iqr",
        "mad",
        "skewness",
        "kurtosis",
    )


def profile_shape(counts: ValueCounts) -> DataFrame:
    """Compute only the variance, skewness and kurtosis of `profile_numeric`, which require no sort."""
    values_df = (
        _finite_values(counts)
        .filter(isnotnull("value"))
        .withColumnRenamed("n_rows", "n")
    )
    means_df = values_df.groupBy(*_COLUMN_KEY).agg(mean_of_values().alias("mean"))
    centred_df = attach_summary(values_df, means_df, _COLUMN_KEY).withColumn(
        "from_mean", expr("value - mean")
    )
    return centred_df.groupBy(*_COLUMN_KEY).agg(*_shape_aggregates())


def profile_histogram(counts: ValueCounts, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram from each column's min to its max, including empty bins."""
    values_df = _finite_values(counts).filter(isnotnull("value"))
    ranges_df = pin(
        values_df.groupBy(*_COLUMN_KEY).agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
    )
    low, high = col("low"), col("high")
    bin_counts_df = (
        attach_summary(values_df, ranges_df, _COLUMN_KEY)
        .groupBy(
            *_COLUMN_KEY, equal_width_bin(col("value"), low, high, bins).alias("bin")
        )
        .agg(F.sum("n_rows").alias("n"))
    )
    all_bins_df = ranges_df.withColumn(
        "bin", explode(sequence(lit(0), when(low < high, bins - 1).otherwise(0)))
    )
    return all_bins_df.join(bin_counts_df, [*_COLUMN_KEY, "bin"], "left").selectExpr(
        *_COLUMN_KEY,
        "bin",
        f"low + bin * (high - low) / {bins} AS bin_start",
        f"low + (bin + 1) * (high - low) / {bins} AS bin_end",
        "coalesce(n, 0) AS n",
    )


def _finite_values(counts: ValueCounts) -> DataFrame:
    value = when(is_finite("number_value"), col("number_value"))
    return (
        counts.numbers()
        .pinned()
        .frame.select(*_COLUMN_KEY, value.alias("value"), col("n").alias("n_rows"))
    )


def _shape_aggregates() -> list[Column]:
    """Build aggregates for sample variance and population skewness and excess kurtosis from central moments."""
    m2, m3, m4 = (
        f"try_divide(sum(n * pow(from_mean, {power})), sum(n))" for power in (2, 3, 4)
    )
    has_variance = "min(from_mean) < max(from_mean)"
    return [
        expr(
            f"IF(sum(n) > 1, IF({has_variance}, {m2} * sum(n) / (sum(n) - 1), 0), NULL) AS variance"
        ),
        expr(f"IF({has_variance}, try_divide({m3}, pow({m2}, 1.5)), NULL) AS skewness"),
        expr(
            f"IF({has_variance}, try_divide({m4}, pow({m2}, 2)) - 3, NULL) AS kurtosis"
        ),
    ]
