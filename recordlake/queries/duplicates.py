"""Exact and near-duplicate detection for sales records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, size

from recordlake.functions.columns import all_not_null
from recordlake.operators import changes, dedup, similarity, summaries
from recordlake.operators.frames import filter_by_period
from recordlake.plans.schema import BUILDING_KEY, PRICE, RECORD_ID, SALE_KEY, SOURCE
from recordlake.queries import inputs

CANDIDATE_KEYS = {
    "sale": SALE_KEY,
    "sale_and_price": (*SALE_KEY, PRICE),
    "building_month": ("month", *BUILDING_KEY),
}


def key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check three candidate keys for uniqueness and report the distribution of rows per key value."""
    return summaries.nested_key_multiplicity(
        inputs.read_raw_sales(spark, data_dir), CANDIDATE_KEYS
    )


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a duplicate sale key, for inspection before deduplication."""
    # collect_set stays small: there are only a few source versions, however often a key repeats.
    duplicates_df = dedup.find_duplicate_key_rows(
        inputs.read_raw_sales(spark, data_dir), SALE_KEY, sources=collect_set(SOURCE)
    )
    return duplicates_df.withColumn("n_sources", size("sources").cast("bigint")).drop(
        "sources"
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales and cross-source price conflicts for each combination of sources."""
    return changes.source_overlap(
        inputs.read_raw_sales(spark, data_dir), SALE_KEY, SOURCE, PRICE
    )


def keep_top_price_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the highest-priced rows per sale key as kept, treating ties as separate sales."""
    sales_df = filter_by_period(
        inputs.read_raw_sales(spark, data_dir), "month", inputs.SETTINGS.period
    )
    flagged_df = dedup.keep_max_ties(sales_df, SALE_KEY, PRICE).flagged()
    return flagged_df.selectExpr(
        RECORD_ID, PRICE, "max_in_key AS max_price_in_key", "kept", "n_kept_in_key"
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely re-entered sales: rows with the same building and price that differ in one field."""
    exact_match_cols = (*BUILDING_KEY, PRICE)
    comparison_cols = [column for column in SALE_KEY if column not in exact_match_cols]
    sales_df = inputs.read_raw_sales(spark, data_dir).filter(
        all_not_null(*exact_match_cols)
    )
    return similarity.near_duplicate_clusters(
        sales_df, RECORD_ID, exact_match_cols, comparison_cols
    )


def street_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise street name spellings within each town so that misspelt duplicates can be detected."""
    sales_df = inputs.read_raw_sales(spark, data_dir).filter(all_not_null("town"))
    return similarity.spelling_clusters(sales_df, "street_name", ["town"])
