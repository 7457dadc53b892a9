"""Price reports. Sales are pre-aggregated to counts or monthly totals before any window function is applied."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    try_divide,
    when,
)

from recordlake.functions.columns import all_positive, all_not_null
from recordlake.functions.months import is_valid_month, year_of
from recordlake.operators.frames import create_literal_df, unpivot_columns
from recordlake.operators.joins import attach_summary
from recordlake.operators.periods import trailing_months_window
from recordlake.operators.quantiles import (
    medians_from_counts,
    quantile,
    with_cumulative_counts,
    value_distribution,
    sum_of_values,
    value_counts,
)
from recordlake.plans.schema import AREA, PRICE, RECORD_ID, SOURCE

UNLISTED_GROUP = "(unlisted)"


def price_per_sqm() -> Column:
    """Return the price per square metre, or null unless both price and area are positive."""
    return when(all_positive(PRICE, AREA), try_divide(PRICE, AREA))


def dashboard_totals(sales: DataFrame) -> DataFrame:
    """Compute sale counts, total value and exact medians by year, town and flat type. Nulls mark subtotals."""
    dims = ["year", "town", "flat_type"]
    measures = {"price": col(PRICE), "rate": price_per_sqm()}
    unpivoted_df = unpivot_columns(
        sales.withColumns({"year": year_of("month"), **measures}), list(measures), dims
    )
    value_key = ["column_name", "value"]
    grouping_sets = [
        [*subset, *value_key]
        for size in range(len(dims) + 1)
        for subset in combinations(dims, size)
    ]
    counts = unpivoted_df.groupingSets(grouping_sets, *dims, *value_key).agg(
        count("*").alias("n_rows")
    )
    zero_total_df = create_literal_df(
        sales.sparkSession,
        [("price", 0)],
        {"column_name": "string", "n_rows": "bigint"},
    )
    counts = counts.unionByName(zero_total_df, allowMissingColumns=True)
    return medians_from_counts(counts, dims, list(measures)).selectExpr(
        *dims,
        "n_rows AS n_sales",
        "sum_price AS total_value",
        "price AS median_price",
        "rate AS median_price_per_sqm",
    )


def monthly_summary(sales: DataFrame) -> DataFrame:
    """Compute sale and town counts and the minimum, maximum and mean price for each source and month."""
    return sales.groupBy(SOURCE, "month").agg(
        count("*").alias("n_sales"),
        count_distinct("town").alias("n_towns"),
        F.min(PRICE).alias("min_price"),
        F.max(PRICE).alias("max_price"),
        avg(PRICE).alias("avg_price"),
    )


def price_trend(sales: DataFrame) -> DataFrame:
    """Compute the monthly median price, year-over-year ratio and trailing 12-month mean by town and flat type."""
    series_key = ["town", "flat_type"]
    valid_df = sales.filter(
        is_valid_month("month") & all_not_null(*series_key) & all_positive(PRICE)
    )
    monthly_df = (
        value_distribution(valid_df, [*series_key, "month"], PRICE)
        .groupBy(*series_key, "month")
        .agg(
            F.sum("n").alias("n_sales"),
            quantile(0.5).alias("median_price"),
            sum_of_values().alias("value"),
        )
    )
    yoy_window = trailing_months_window(series_key, "month", 12, 12)
    trailing_window = trailing_months_window(series_key, "month", 11)
    return monthly_df.select(
        *series_key,
        "month",
        "n_sales",
        "median_price",
        (col("median_price") / F.max("median_price").over(yoy_window)).alias(
            "year_ratio"
        ),
        F.sum("n_sales").over(trailing_window).alias("trailing_sales"),
        (
            F.sum("value").over(trailing_window)
            / F.sum("n_sales").over(trailing_window)
        ).alias("trailing_mean_price"),
    )


def model_group_prices(
    sales: DataFrame, dictionary: DataFrame, band_years: int = 10
) -> DataFrame:
    """Compute the median price per square metre by flat model group and lease age band at the time of sale.

    A model's group is its minimum ``value_group`` in the dictionary, or the model itself if it has none.
    """
    model_groups = (
        dictionary.filter("field_name = 'flat_model' AND allowed_value IS NOT NULL")
        .groupBy(col("allowed_value").alias("flat_model"))
        .agg(
            coalesce(F.min("value_group"), F.min("allowed_value")).alias("model_group")
        )
    )
    age = year_of("month") - col("lease_commence_date")
    valid_df = sales.filter(all_positive(PRICE, AREA) & (age >= 0)).withColumn(
        "age_band", age - age % band_years
    )
    joined_df = attach_summary(valid_df, model_groups, ["flat_model"]).fillna(
        {"model_group": UNLISTED_GROUP}
    )
    group_key = ["model_group", "age_band"]
    return (
        with_cumulative_counts(
            value_counts(joined_df, [*group_key, "flat_model"], price_per_sqm()),
            group_key,
        )
        .groupBy(*group_key)
        .agg(
            F.sum("n_rows").alias("n_sales"),
            count_distinct("flat_model").alias("n_models"),
            quantile(0.5).alias("median_price_per_sqm"),
        )
    )


def compare_with_recent_sales(
    sales: DataFrame, months: int = 12, min_comparables: int = 5, tolerance: float = 0.5
) -> DataFrame:
    """Compare each price with sales of the same flat type on the same street in the preceding ``months``.

    The expected price is the flat's area times the comparables' pooled price per square metre. A sale is suspect
    if it has at least ``min_comparables`` and its relative deviation from that price exceeds ``tolerance``.
    """
    series_key = ["town", "street_name", "flat_type"]
    valid_df = sales.filter(
        is_valid_month("month") & all_not_null(*series_key) & all_positive(PRICE, AREA)
    )
    monthly_df = valid_df.groupBy(*series_key, "month").agg(
        count("*").alias("n"), F.sum(PRICE).alias("value"), F.sum(AREA).alias("area")
    )
    window = trailing_months_window(series_key, "month", months, 1)
    comparables = monthly_df.select(
        *series_key,
        "month",
        *(F.sum(c).over(window).alias(c) for c in ("n", "value", "area")),
    )
    expected = col(AREA) * col("value") / col("area")
    comparison_df = attach_summary(
        valid_df, comparables, [*series_key, "month"]
    ).select(
        RECORD_ID,
        PRICE,
        coalesce("n", lit(0)).alias("n_comparables"),
        expected.alias("expected_price"),
        try_divide(PRICE, expected).alias("price_ratio"),
    )
    is_outlier = ~F.round("price_ratio", 6).between(1 - tolerance, 1 + tolerance)
    return comparison_df.withColumn(
        "is_suspect", (col("n_comparables") >= max(min_comparables, 1)) & is_outlier
    )
