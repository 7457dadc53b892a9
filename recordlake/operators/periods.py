"""Monthly coverage and gap analysis.

Rows are first aggregated to counts per valid month. Four-digit years allow 120,000 months, which bounds
every window in this module regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    negative,
    percentile,
    sequence,
    stddev_samp,
    struct,
    when,
    year,
)

from recordlake.functions.months import (
    first_day,
    is_valid_month,
    from_month_index,
    to_month_index,
)
from recordlake.functions.numbers import total
from recordlake.operators.groups import top_per_group
from recordlake.operators.joins import attach_columns
from recordlake.operators.quantiles import QUARTILES
from recordlake.operators.summaries import count_by
from recordlake.workspace import pin


def trailing_months_window(
    keys: Sequence[str], month: str, max_lag: int, min_lag: int = 0
) -> WindowSpec:
    """Return a window from ``max_lag`` to ``min_lag`` calendar months back. Expects one row per key and month."""
    return (
        Window.partitionBy(*keys)
        .orderBy(to_month_index(month))
        .rangeBetween(-max_lag, -min_lag)
    )


def monthly_counts(df: DataFrame, month: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` for each month in the data, ignoring rows without a valid month."""
    return count_by(df.filter(is_valid_month(month)), [*by, month], "n_rows")


def latest_periods(
    df: DataFrame, month: str, by: Sequence[str] = (), n: int = 12
) -> DataFrame:
    """Return row counts for the latest ``n`` months, ranked by ``recency`` (1 is the most recent)."""
    return top_per_group(monthly_counts(df, month, by), by, [desc(month)], n, "recency")


def period_volume_stats(df: DataFrame, month: str) -> DataFrame:
    """Summarize monthly row counts, including the lowest- and highest-volume months (earliest on ties)."""
    return monthly_counts(df, month).agg(
        count("*").alias("n_months"),
        avg("n_rows").alias("mean_rows"),
        stddev_samp("n_rows").alias("stddev_rows"),
        F.min("n_rows").alias("min_rows"),
        *(
            percentile("n_rows", p).alias(f"{name}_rows")
            for name, p in QUARTILES.items()
        ),
        F.max("n_rows").alias("max_rows"),
        min_by(month, struct("n_rows", month)).alias("thinnest_month"),
        min_by(month, struct(negative("n_rows"), month)).alias("fullest_month"),
    )


def period_span(df: DataFrame, month: str, source: str) -> DataFrame:
    """Return each source's row count, first and last month, and gap or overlap with the previous source.

    ``months_after_previous`` is 1 when the sources are contiguous. ``n_overlap`` counts the rows in or before
    the previous source's last month.
    """
    counts = pin(
        count_by(df, [source, when(is_valid_month(month), col(month)).alias("_month")])
    )
    spans = counts.groupBy(source).agg(
        F.min("_month").alias("first_month"), F.max("_month").alias("last_month")
    )
    spans = spans.withColumn(
        "_previous_end", lag("last_month").over(Window.orderBy(source))
    )
    month_diff = to_month_index("first_month") - to_month_index("_previous_end")
    return (
        attach_columns(counts, spans, [source])
        .groupBy(*spans.columns)
        .agg(
            F.sum("n").alias("n_rows"),
            total("n", where=isnull("_month")).alias("n_bad_month"),
            total("n", where=col("_month") <= col("_previous_end")).alias("n_overlap"),
        )
        .select(
            source,
            "n_rows",
            "n_bad_month",
            "first_month",
            "last_month",
            month_diff.alias("months_after_previous"),
            when(month_diff.isNotNull(), col("n_overlap")).alias("n_overlap"),
        )
    )


def calendar_spine(df: DataFrame, month: str) -> DataFrame:
    """Return the first day (``monthdate``) of every month from the earliest valid month to the latest."""
    bounds = df.filter(is_valid_month(month)).agg(
        F.min(month).alias("first"), F.max(month).alias("last")
    )
    indices = bounds.select(
        explode(sequence(to_month_index("first"), to_month_index("last"))).alias(
            "number"
        )
    )
    return indices.select(first_day(from_month_index("number")).alias("monthdate"))


def period_gaps(df: DataFrame, month: str) -> DataFrame:
    """Return the calendar spine with ``n_rows`` per month. ``in_data`` is 1, or null for a missing month."""
    counts = pin(monthly_counts(df, month))
    observed = counts.select(
        first_day(month).alias("monthdate"), "n_rows", lit(1).alias("in_data")
    )
    return (
        calendar_spine(counts, month)
        .join(observed, "monthdate", "left")
        .fillna({"n_rows": 0})
    )


def year_coverage(df: DataFrame, month: str) -> DataFrame:
    """For each year, count the months within the table's date range and how many of them have rows."""
    by_year = period_gaps(df, month).groupBy(year("monthdate").alias("year"))
    return by_year.agg(
        count("*").alias("months_expected"), count("in_data").alias("months_present")
    )


def find_gap_ranges(df: DataFrame, month: str, by: Sequence[str]) -> DataFrame:
    """Return the ranges of consecutive missing months between each group's first and last month."""
    observed = monthly_counts(df, month, by).select(
        *by, to_month_index(month).alias("_number")
    )
    next_index = lead("_number").over(Window.partitionBy(*by).orderBy("_number"))
    gaps = observed.select(
        *by, (col("_number") + 1).alias("_start"), (next_index - 1).alias("_end")
    )
    return gaps.filter("_start <= _end").select(
        *by,
        from_month_index("_start").alias("gap_start"),
        from_month_index("_end").alias("gap_end"),
        expr("_end - _start + 1").alias("n_months"),
    )
