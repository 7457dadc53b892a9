"""Time coverage, category distributions and drift in the sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordlake.functions.columns import all_not_null
from recordlake.functions.months import year_of
from recordlake.operators import drift, periods, sketches, summaries
from recordlake.operators.frames import union_all
from recordlake.operators.rules import dictionary_rules, rule_not_null, split_valid
from recordlake.operators.unify import tag_source
from recordlake.plans.health import check_raw_zone
from recordlake.plans.schema import AREA, BUILDING_KEY, CATEGORY_COLUMNS, PRICE, SOURCE
from recordlake.queries import inputs
from recordlake.sources.zones import write_and_read_back


def profile_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw zone health check: source row counts, months per year, nulls and price outliers."""
    return check_raw_zone(
        inputs.create_lake_from_raw_sales(spark, data_dir),
        inputs.output_path(spark, "health_report"),
    )


def source_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's row count, date range, and any gap or overlap with the previous source."""
    return periods.period_span(inputs.read_raw_sales(spark, data_dir), "month", SOURCE)


def latest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales in each source's latest twelve months as a freshness check."""
    sources = inputs.read_source_tables(spark, data_dir)
    months_df = union_all(
        tag_source(df.select("month"), SOURCE, version)
        for version, df in sources.items()
    )
    return periods.latest_periods(months_df, "month", [SOURCE]).withColumnRenamed(
        "n_rows", "number_of_sales"
    )


def monthly_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of monthly row counts to detect unusually low or high volumes."""
    return periods.period_volume_stats(inputs.read_raw_sales(spark, data_dir), "month")


def month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales counts to a monthly date spine to find months with no sales."""
    return periods.period_gaps(inputs.read_raw_sales(spark, data_dir), "month")


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected and actual number of months with sales for each year."""
    return periods.year_coverage(inputs.read_raw_sales(spark, data_dir), "month")


def town_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive months with no sales for each town and flat type."""
    group_cols = ["town", "flat_type"]
    rules = [
        *map(rule_not_null, group_cols),
        *dictionary_rules(inputs.dictionary(spark, data_dir), group_cols),
    ]
    return periods.find_gap_ranges(
        split_valid(inputs.read_raw_sales(spark, data_dir), rules).kept,
        "month",
        group_cols,
    )


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every combination of town, flat type and model, with its share and rank."""
    return summaries.frequency_table(
        inputs.read_raw_sales(spark, data_dir), CATEGORY_COLUMNS
    )


def rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the long tail of flat models and storey ranges, and flag values rare enough to merge."""
    return summaries.long_tail(
        inputs.read_raw_sales(spark, data_dir), ["flat_model", "storey_range"]
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year distribution drift for each categorical column."""
    sales_df = inputs.read_raw_sales(spark, data_dir).withColumn(
        "year", year_of("month")
    )
    return drift.category_drift(sales_df, [*CATEGORY_COLUMNS, "storey_range"], "year")


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year distribution drift for floor area, lease year and price."""
    sales_df = inputs.read_raw_sales(spark, data_dir).withColumn(
        "year", year_of("month")
    )
    return drift.numeric_drift(sales_df, [AREA, "lease_commence_date", PRICE], "year")


def approx_building_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct building counts per town by month and trailing year, from stored monthly sketches."""
    sales_df = inputs.read_raw_sales(spark, data_dir).filter(
        all_not_null(*BUILDING_KEY)
    )
    sketches_df = sketches.monthly_sketches(
        sales_df, ["town"], "month", ["street_name", "block"]
    )
    stored_sketches_df = write_and_read_back(
        sketches_df, inputs.output_path(spark, "building_sketches")
    )
    return sketches.trailing_distinct(
        stored_sketches_df, ["town"], "month"
    ).withColumnsRenamed(
        {
            "n_rows": "n_sales",
            "in_month": "buildings_month",
            "in_span": "buildings_year",
        }
    )
