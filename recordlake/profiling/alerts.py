"""Column-level data quality alerts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    try_divide,
    when,
)

from recordlake.functions.numbers import total
from recordlake.operators.frames import union_all
from recordlake.profiling.counts import HAS_VALUE, ValueCounts, text_columns
from recordlake.profiling.numeric import profile_shape


@dataclass(frozen=True)
class Thresholds:
    """Alert thresholds. An alert fires when its metric is strictly above the threshold."""

    high_cardinality: int = 50
    missing: float = 0.01
    zeros: float = 0.01
    skewed: float = 20.0
    imbalanced: float = 0.5
    correlated: float = 0.5


def profile_alerts(
    counts: ValueCounts,
    correlations_df: DataFrame | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return one row per column and triggered ``alert``, with its ``measure``. Undefined metrics trigger no alert.

    ``correlations_df`` is the optional output of `recordlake.profiling.pairs.rank_correlations`.
    Imbalance is ``1 - entropy / max_entropy`` over the values of a text column.
    """
    counts = counts.pinned()
    has_value = expr(HAS_VALUE)
    n_rows = F.sum("n")
    n_values = total("n", where=has_value)
    entropy = log(n_values) - try_divide(
        F.sum(when(has_value, col("n") * log("n"))), n_values
    )
    stats_df = counts.frame.groupBy("column_name").agg(
        n_rows.alias("n_rows"),
        count_if(has_value).alias("n_distinct"),
        try_divide(n_rows - n_values, n_rows).alias("null_share"),
        try_divide(total("n", where=col("number_value") == 0), n_rows).alias(
            "zero_share"
        ),
        entropy.alias("entropy"),
    )
    n_distinct = col("n_distinct")
    is_text = col("column_name").isin(text_columns(counts.schema))
    imbalance = 1 - try_divide("entropy", log(n_distinct))
    alert_dfs = [
        _unpivot_alerts(
            stats_df,
            constant=when(n_distinct == 1, n_distinct),
            unique=when(n_distinct == col("n_rows"), n_distinct),
            high_cardinality=_value_if_above(
                when(is_text, n_distinct), thresholds.high_cardinality
            ),
            missing=_value_if_above(col("null_share"), thresholds.missing),
            zeros=_value_if_above(col("zero_share"), thresholds.zeros),
            imbalanced=_value_if_above(when(is_text, imbalance), thresholds.imbalanced),
        ),
        _unpivot_alerts(
            profile_shape(counts),
            skewed=_value_if_above(F.abs("skewness"), thresholds.skewed),
        ),
    ]
    if correlations_df is not None:
        exploded_df = correlations_df.selectExpr(
            "explode(array(column_a, column_b)) AS column_name", "spearman"
        )
        max_corr_df = exploded_df.groupBy("column_name").agg(
            F.max(F.abs("spearman")).alias("strength")
        )
        alert_dfs.append(
            _unpivot_alerts(
                max_corr_df,
                correlated=_value_if_above(col("strength"), thresholds.correlated),
            )
        )
    return union_all(alert_dfs)


def _value_if_above(metric: Column, threshold: float) -> Column:
    return when(metric > threshold, metric)


def _unpivot_alerts(stats_df: DataFrame, **metrics: Column) -> DataFrame:
    """Unpivot the named metrics into one row per column and alert, dropping nulls."""
    map_args = (
        arg
        for alert, metric in metrics.items()
        for arg in (lit(alert), metric.cast("double"))
    )
    alerts_df = stats_df.select(
        "column_name", explode(create_map(*map_args)).alias("alert", "measure")
    )
    return alerts_df.filter(isnotnull("measure"))
