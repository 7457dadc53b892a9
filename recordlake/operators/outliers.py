"""Outlier detection with Tukey's fences: values more than ``k`` IQRs outside their cohort's quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from recordlake.functions.numbers import total
from recordlake.operators.joins import attach_summary
from recordlake.operators.quantiles import (
    QUARTILES,
    quantile,
    with_cumulative_counts,
    value_counts,
)
from recordlake.operators.summaries import with_grand_total
from recordlake.workspace import pin

IQR_MULTIPLIER = 1.5


def with_iqr_fences(quartiles: DataFrame, k: float = IQR_MULTIPLIER) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence``, computed from the ``q1`` and ``q3`` columns."""
    q1, q3 = col("q1"), col("q3")
    return quartiles.withColumns(
        {"lower_fence": q1 - k * (q3 - q1), "upper_fence": q3 + k * (q3 - q1)}
    )


def is_low_outlier(value: str) -> Column:
    return col(value) < col("lower_fence")


def is_high_outlier(value: str) -> Column:
    return col(value) > col("upper_fence")


def is_outlier(value: str) -> Column:
    return is_low_outlier(value) | is_high_outlier(value)


def cohort_quartiles(df: DataFrame, value: str, cohort: Sequence[str]) -> DataFrame:
    """Return each cohort's ``cohort_size`` (including nulls) and exact ``q1``, ``median`` and ``q3``."""
    return quartiles_from_counts(value_counts(df, cohort, value), cohort)


def quartiles_from_counts(counts: DataFrame, cohort: Sequence[str]) -> DataFrame:
    """Compute `cohort_quartiles` from precomputed value counts."""
    quartiles = (quantile(p).alias(name) for name, p in QUARTILES.items())
    return (
        with_cumulative_counts(counts, cohort)
        .groupBy(*cohort)
        .agg(F.sum("n_rows").alias("cohort_size"), *quartiles)
    )


def with_cohort_quartiles(
    df: DataFrame, value: str, cohort: Sequence[str]
) -> DataFrame:
    return attach_summary(df, cohort_quartiles(df, value, cohort), cohort)


def flag_iqr_outliers(
    df: DataFrame, value: str, cohort: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add the cohort's quartiles and fences, and an ``is_outlier`` flag that is null for null values."""
    return with_iqr_fences(with_cohort_quartiles(df, value, cohort), k).withColumn(
        "is_outlier", is_outlier(value)
    )


def outlier_summary(
    df: DataFrame,
    value: str,
    cohort: Sequence[str],
    by: Sequence[str],
    k: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Count low and high outliers per ``by`` group and overall in one scan. ``by`` must be a subset of ``cohort``."""
    counts = pin(value_counts(df, cohort, value))
    with_fences = attach_summary(
        counts, with_iqr_fences(quartiles_from_counts(counts, cohort), k), cohort
    )
    outlier_counts = with_fences.groupBy(*by).agg(
        F.sum("n_rows").alias("n"),
        total("n_rows", where=is_low_outlier("value")).alias("n_low"),
        total("n_rows", where=is_high_outlier("value")).alias("n_high"),
        total("n_rows", where=is_outlier("value")).alias("n_outlier"),
    )
    return with_grand_total(outlier_counts, by).withColumn(
        "pcnt_outlier", try_divide("n_outlier", "n")
    )
