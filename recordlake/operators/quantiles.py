"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module instead
computes value counts, then a distributed cumulative sum in value order. A quantile is then a regular
aggregate that interpolates between the two values around its position::

    value_distribution(sales, ["town"], "price").groupBy("town").agg(quantile(0.5).alias("median"))
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, lit, when

from recordlake.functions.columns import ColumnOrName, as_column
from recordlake.operators.ordering import with_running_totals
from recordlake.operators.skew import transform_with_skew_split

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
PROFILE_QUANTILES = {"p05": 0.05, **QUARTILES, "p95": 0.95}


def value_counts(df: DataFrame, keys: Sequence[str], value: ColumnOrName) -> DataFrame:
    """Return ``n_rows`` per group and distinct ``value`` (cast to double, including null)."""
    return df.groupBy(*keys, as_column(value).cast("double").alias("value")).agg(
        count("*").alias("n_rows")
    )


def with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``n`` (0 for the null value), ``running_n`` and ``total_n`` to the result of `value_counts`."""
    weighted = counts.withColumn("n", F.expr("IF(value IS NULL, 0, n_rows)"))
    return with_running_totals(weighted, keys, ["value"], ["n"])


def value_distribution(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Return the distribution of ``value`` per group, in the format expected by the aggregates below."""
    return with_cumulative_counts(value_counts(df, keys, value), keys)


def quantile(p: float, weight: str = "n") -> Column:
    """Return quantile ``p`` of the non-null values, linearly interpolated at zero-based position ``p * (n - 1)``."""
    if not 0 <= p <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {p}")
    position = f"(total_{weight} - 1) * {float(p)!r}D"
    lower = f"min(IF(running_{weight} > floor({position}), value, NULL))"
    upper = f"min(IF(running_{weight} > ceil({position}), value, NULL))"
    fraction = f"max({position} - floor({position}))"
    return F.expr(
        f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {fraction})"
    )


def sum_of_values() -> Column:
    return F.expr("sum(value * n)")


def mean_of_values() -> Column:
    return F.expr("try_divide(sum(value * n), sum(n))")


def group_medians(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Return one row per group with ``n_rows`` and each measure's median in a column named after the measure."""
    projected = df.select(
        *keys,
        *(
            as_column(value).cast("double").alias(name)
            for name, value in measures.items()
        ),
    )

    def count_values(subset_df: DataFrame) -> DataFrame:
        # Unlike unpivot, explode preserves the partitioning by key, which avoids a shuffle.
        measure_map = create_map(
            *(expr for name in measures for expr in (lit(name), col(name)))
        )
        unpivoted = subset_df.select(
            *keys, explode(measure_map).alias("column_name", "value")
        )
        return value_counts(unpivoted, [*keys, "column_name"], "value")

    counts = (
        transform_with_skew_split(
            projected, keys, count_values, count_values, growth=len(measures)
        )
        if keys
        else count_values(projected)
    )
    return medians_from_counts(counts, keys, list(measures))


def medians_from_counts(
    counts: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute `group_medians`, including ``sum_<measure>``, from value counts by ``keys`` and ``column_name``."""
    per_measure = (
        with_cumulative_counts(counts, [*keys, "column_name"])
        .groupBy(*keys, "column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            quantile(0.5).alias("median"),
            sum_of_values().alias("sum"),
        )
    )

    def pivot_stat(measure: str, stat: str) -> Column:
        return F.max(when(col("column_name") == measure, col(stat)))

    return per_measure.groupBy(*keys).agg(
        F.max("n_rows").alias("n_rows"),
        *(pivot_stat(measure, "median").alias(measure) for measure in measures),
        *(pivot_stat(measure, "sum").alias(f"sum_{measure}") for measure in measures),
    )
