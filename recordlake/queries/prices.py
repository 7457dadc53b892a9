"""Queries for price outliers, price reports and model-based checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordlake.functions.columns import all_not_null
from recordlake.functions.months import year_of
from recordlake.operators import outliers, sketches
from recordlake.operators.trimming import trim_outliers
from recordlake.plans import models, prices
from recordlake.plans.health import PRICE_COHORT, with_year_text
from recordlake.plans.price_index import like_for_like_index
from recordlake.plans.schema import PRICE, RECORD_ID
from recordlake.queries import inputs

# Models are trained on sales before this month and applied to the rest.
TRAINING_CUTOFF = "2016-01"


def flag_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prices outside the IQR fences for their year and flat type, keeping all rows."""
    flagged_df = outliers.flag_iqr_outliers(
        with_year_text(inputs.read_raw_sales(spark, data_dir)), PRICE, PRICE_COHORT
    )
    return flagged_df.selectExpr(
        RECORD_ID,
        *PRICE_COHORT,
        PRICE,
        "cohort_size AS group_samplesize",
        "q1",
        "median AS group_median",
        "q3",
        "lower_fence",
        "upper_fence",
        "is_outlier",
    )


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales priced outside their cohort's IQR fences, per year and overall."""
    return outliers.outlier_summary(
        with_year_text(inputs.read_raw_sales(spark, data_dir)),
        PRICE,
        PRICE_COHORT,
        ["year"],
    )


def approx_cohort_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cohort's price quartiles and IQR fences with a relative rank error of at most 0.001."""
    return sketches.approx_cohort_fences(
        with_year_text(inputs.read_raw_sales(spark, data_dir)), PRICE, PRICE_COHORT
    )


def repeated_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim price outliers iteratively until the IQR fences converge, to find those masked by more extreme prices."""
    df = (
        inputs.read_raw_sales(spark, data_dir)
        .withColumn("year", year_of("month"))
        .filter(all_not_null(*PRICE_COHORT))
    )
    return trim_outliers(
        df.select(RECORD_ID, *PRICE_COHORT, PRICE), PRICE, PRICE_COHORT
    )


def comparable_sales_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prices that deviate from the previous 12 months' sales for the same street and flat type."""
    return prices.compare_with_recent_sales(inputs.read_raw_sales(spark, data_dir))


def price_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate published sales and prices over a cube of year, town and flat type."""
    return prices.dashboard_totals(inputs.build_flow(spark, data_dir).hashed)


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly median price, year-over-year ratio and trailing mean per town and flat type."""
    return prices.price_trend(inputs.read_raw_sales(spark, data_dir))


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index matched on building and flat type, alongside a simple mean price index."""
    return like_for_like_index(inputs.build_flow(spark, data_dir).cleaned)


def merge_model_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map flat model variants to model groups, and compare group prices by lease age."""
    return prices.model_group_prices(
        inputs.read_raw_sales(spark, data_dir), inputs.dictionary(spark, data_dir)
    )


def price_model_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a price model on earlier sales, and flag later sales priced far from its predictions."""
    return models.detect_price_anomalies(
        inputs.read_raw_sales(spark, data_dir), TRAINING_CUTOFF
    )


def impute_flat_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid flat types so that quarantined sales can be recovered."""
    sales_df = inputs.read_raw_sales(spark, data_dir)
    dictionary = inputs.dictionary(spark, data_dir)
    return models.impute_flat_types(sales_df, dictionary, TRAINING_CUTOFF)


def building_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buildings into eight market segments by flat size, age and price level."""
    return models.segment_buildings(
        inputs.read_raw_sales(spark, data_dir), inputs.SETTINGS.period
    )
