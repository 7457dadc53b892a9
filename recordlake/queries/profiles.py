"""Data profiling queries for the raw table: the full report and its individual sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from recordlake.operators import sketches, summaries
from recordlake.plans.schema import (
    BUILDING_KEY,
    CATEGORY_COLUMNS,
    NUMBER_COLUMNS,
    PRICE,
    RECORD_ID,
    SALE_KEY,
    SALE_TYPES,
    SOURCE,
    TEXT_COLUMNS,
)
from recordlake.profiling import alerts, columns, numeric, pairs, report, rows, text
from recordlake.profiling.counts import count_values, numeric_columns
from recordlake.queries import inputs

PRICE_BAND_WIDTH = 100_000


def full_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profile as report tables, and return its statistics in long format."""
    tables = report.write_profile(
        inputs.read_raw_sales(spark, data_dir),
        inputs.output_path(spark, "profile"),
        RECORD_ID,
    )
    return report.unpivot_profile(tables)


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the table in one row: size, column types, missing values and duplicate rows."""
    return rows.profile_overview(
        inputs.read_raw_sales(spark, data_dir), ignore=[RECORD_ID]
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type, null count and exact distinct count."""
    return columns.profile_columns(count_values(inputs.read_raw_sales(spark, data_dir)))


def profile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent, ten smallest and ten largest values of each column."""
    return columns.profile_values(count_values(inputs.read_raw_sales(spark, data_dir)))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics per numeric column: dispersion, quantiles, skewness, kurtosis, zeros and negatives."""
    return numeric.profile_numeric(
        count_values(inputs.read_raw_sales(spark, data_dir), NUMBER_COLUMNS)
    )


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each numeric column."""
    return numeric.profile_histogram(
        count_values(inputs.read_raw_sales(spark, data_dir), NUMBER_COLUMNS)
    )


def profile_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length statistics for each text column, and count its empty, padded and non-ASCII values."""
    return text.profile_text_lengths(
        count_values(inputs.read_raw_sales(spark, data_dir), TEXT_COLUMNS)
    )


def profile_text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word and character frequencies per text column to detect unexpected symbols and free-text notes."""
    return text.profile_text_tokens(
        count_values(inputs.read_raw_sales(spark, data_dir), TEXT_COLUMNS)
    )


def audit_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check text columns for near-uniqueness, numbers or dates stored as strings, and case variants."""
    return text.audit_categoricals(
        count_values(inputs.read_raw_sales(spark, data_dir), [RECORD_ID, *TEXT_COLUMNS])
    )


def format_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns found in the month, block and storey range columns."""
    return text.format_shapes(
        count_values(
            inputs.read_raw_sales(spark, data_dir), ["month", "block", "storey_range"]
        )
    )


def profile_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation for each pair of numeric columns."""
    return pairs.rank_correlations(
        inputs.read_raw_sales(spark, data_dir), NUMBER_COLUMNS
    )


def profile_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association (Cramer's V) for each pair of categorical columns, including the price band."""
    sales_df = inputs.read_raw_sales(spark, data_dir).withColumn(
        "price_band", floor(col(PRICE) / PRICE_BAND_WIDTH)
    )
    return pairs.associations(
        sales_df, [*CATEGORY_COLUMNS, "storey_range", SOURCE, "price_band"]
    )


def profile_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint distribution of each pair of numeric columns on a 20 x 20 grid."""
    return pairs.interactions(inputs.read_raw_sales(spark, data_dir), NUMBER_COLUMNS)


def profile_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with each combination of null columns, per source."""
    return rows.profile_missing(
        inputs.read_raw_sales(spark, data_dir), list(SALE_TYPES), [SOURCE]
    )


def profile_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List exact duplicate rows with their occurrence counts."""
    duplicates_df = rows.profile_duplicates(
        inputs.read_raw_sales(spark, data_dir), RECORD_ID
    )
    return duplicates_df.select("first_record_id", SOURCE, *SALE_TYPES, "n_copies")


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns that are constant, unique, high-cardinality, often null/zero, skewed, imbalanced or correlated."""
    df = inputs.read_raw_sales(spark, data_dir)
    return alerts.profile_alerts(
        count_values(df), pairs.rank_correlations(df, numeric_columns(df.schema))
    )


def describe_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the price column in one row: counts, min, max, mean, standard deviation and exact quartiles."""
    return summaries.describe_column(inputs.read_raw_sales(spark, data_dir), PRICE)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for each column and the sale key, with about 1% relative error."""
    return sketches.approx_distinct_counts(
        inputs.read_raw_sales(spark, data_dir), {"sale_key": SALE_KEY}
    )


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric columns in a single scan, with a relative quantile rank error of at most 0.001."""
    return sketches.approx_numeric_profile(
        inputs.read_raw_sales(spark, data_dir), NUMBER_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find towns, streets and blocks present in over 0.5% of rows, to detect skew and exports that repeat a value."""
    return sketches.approx_frequent_values(
        inputs.read_raw_sales(spark, data_dir), BUILDING_KEY
    )
