"""Basic pipeline transformations exposed as standalone queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordlake.functions import months
from recordlake.operators import frames, joins, ordering, periods, summaries
from recordlake.plans.schema import GROUP_MEAN, PRICE, PRICE_GROUP, RECORD_ID, SOURCE
from recordlake.queries import inputs
from recordlake.workspace import pin_and_measure


def scope_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw rows to the reporting period."""
    return frames.filter_by_period(
        inputs.read_raw_sales(spark, data_dir), "month", inputs.SETTINGS.period
    )


def reshape_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop `remaining_lease`, which only one source has, and rename `lease_commence_date`, which holds a year."""
    column_mapping = {"lease_commence_date": "lease_commence_year"}
    return frames.reshape_columns(
        inputs.read_raw_sales(spark, data_dir),
        drop=["remaining_lease"],
        rename=column_mapping,
    )


def non_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null `remaining_lease` values from the raw table."""
    return frames.non_null_values(
        inputs.read_raw_sales(spark, data_dir), "remaining_lease"
    )


def period_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's month into a date, year and two-digit month, or nulls if it is invalid."""
    return (
        inputs.read_raw_sales(spark, data_dir)
        .select(RECORD_ID, "month")
        .withColumns(months.period_parts("month"))
    )


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by source and unparsed month string."""
    return summaries.count_by(inputs.read_raw_sales(spark, data_dir), [SOURCE, "month"])


def calendar_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly date spine from the first sale to the last."""
    return periods.calendar_spine(inputs.read_raw_sales(spark, data_dir), "month")


def with_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a contiguous, zero-based row index in load order, regardless of gaps in record IDs."""
    return ordering.with_row_index(
        inputs.read_raw_sales(spark, data_dir).select(RECORD_ID), [RECORD_ID]
    )


def with_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the rounded mean price by month, town and flat type to each raw sale."""
    sales_df = inputs.read_raw_sales(spark, data_dir).select(
        RECORD_ID, *PRICE_GROUP, PRICE
    )
    return summaries.with_group_mean(sales_df, PRICE, PRICE_GROUP, GROUP_MEAN)


def attach_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each raw row to its published digest, which is null for unpublished rows."""
    flow = inputs.build_flow(spark, data_dir)
    digests_df = flow.hashed.select(
        RECORD_ID, col("resale_identifier").alias("published_digest")
    )
    return joins.attach_columns(flow.raw, pin_and_measure(digests_df), [RECORD_ID])
