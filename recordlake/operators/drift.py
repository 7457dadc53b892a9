"""Measure distribution drift between consecutive periods.

``period_col`` names an integer column, such as a year. Period ``p`` is compared with period ``p - 1``
only if both have values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from recordlake.operators.frames import unpivot_columns
from recordlake.operators.joins import attach_summary
from recordlake.operators.ordering import with_running_totals
from recordlake.operators.quantiles import quantile
from recordlake.operators.summaries import count_by
from recordlake.workspace import pin

_BOTH_HAVE_VALUES = "total_now > 0 AND total_before > 0"


def category_drift(df: DataFrame, columns: Sequence[str], period_col: str) -> DataFrame:
    """Compute each string column's total variation ``distance`` and count added and removed categories.

    Null is treated as a category.
    """
    group_keys = ["column_name", period_col]
    counts_df = pin(
        _with_previous_period_counts(
            unpivot_columns(df, columns, [period_col]), period_col
        )
    )
    totals_df = counts_df.groupBy(*group_keys).agg(
        F.sum("now").alias("total_now"), F.sum("before").alias("total_before")
    )
    return (
        attach_summary(counts_df, totals_df, group_keys)
        .filter(_BOTH_HAVE_VALUES)
        .groupBy(*group_keys)
        .agg(
            F.sum("now").alias("n_rows"),
            expr(
                "least(sum(abs(now / total_now - before / total_before)) / 2, 1)"
            ).alias("distance"),
            expr("count_if(before = 0)").alias("n_new"),
            expr("count_if(now = 0)").alias("n_gone"),
        )
    )


def numeric_drift(df: DataFrame, columns: Sequence[str], period_col: str) -> DataFrame:
    """Compute each numeric column's exact two-sample Kolmogorov-Smirnov distance and both periods' medians."""
    group_keys = ["column_name", period_col]
    numeric_df = df.select(
        period_col, *(col(column).cast("double") for column in columns)
    )
    unpivoted_df = unpivot_columns(numeric_df, columns, [period_col]).filter(
        isnotnull("value")
    )
    return (
        with_running_totals(
            _with_previous_period_counts(unpivoted_df, period_col),
            group_keys,
            ["value"],
            ["now", "before"],
        )
        .filter(_BOTH_HAVE_VALUES)
        .groupBy(*group_keys)
        .agg(
            F.sum("now").alias("n"),
            F.sum("before").alias("n_previous"),
            expr(
                "max(abs(running_now / total_now - running_before / total_before))"
            ).alias("ks_distance"),
            quantile(0.5, "now").alias("median"),
            quantile(0.5, "before").alias("median_previous"),
        )
    )


def _with_previous_period_counts(unpivoted_df: DataFrame, period_col: str) -> DataFrame:
    """Count each value in the current period (``now``) and the previous period (``before``)."""
    counts_df = count_by(
        unpivoted_df.filter(isnotnull(period_col)), ["column_name", period_col, "value"]
    )
    lagged_df = counts_df.withColumn("_lag", expr("explode(array(0, 1))"))
    return lagged_df.groupBy(
        "column_name", (col(period_col) + col("_lag")).alias(period_col), "value"
    ).agg(
        expr("sum(n * (1 - _lag))").alias("now"), expr("sum(n * _lag)").alias("before")
    )
