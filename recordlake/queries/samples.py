"""Queries that sample rows for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, isnotnull

from recordlake.operators import sampling
from recordlake.operators.frames import drop_incomplete
from recordlake.operators.ordering import top_rows
from recordlake.plans.identifier_audits import sample_price_groups
from recordlake.plans.schema import PRICE, RECORD_ID, SOURCE
from recordlake.plans.validation import OPTIONAL_COLUMNS
from recordlake.queries import inputs


def top_priced_sales(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` sales by price, breaking ties by most recent month."""
    df = inputs.read_raw_sales(spark, data_dir).filter(isnotnull(PRICE))
    return top_rows(df, [desc(PRICE), desc("month"), RECORD_ID], n, "place").select(
        "place", *df.columns
    )


def sample_exact(
    spark: SparkSession, data_dir: str, n: int = 1_000, seed: int = inputs.ROW_SEED
) -> DataFrame:
    """Draw a reproducible random sample of exactly ``n`` records."""
    return sampling.sample_n(
        inputs.read_raw_sales(spark, data_dir), n, seed, [RECORD_ID]
    )


def sample_stratified(
    spark: SparkSession, data_dir: str, n: int = 300, seed: int = inputs.TRIAL_SEED
) -> DataFrame:
    """Draw a reproducible sample of complete records, stratified by source with equal allocation."""
    complete_df = drop_incomplete(
        inputs.read_raw_sales(spark, data_dir), OPTIONAL_COLUMNS
    )
    return sampling.sample_stratified(complete_df, [SOURCE], n, seed, [RECORD_ID])


def spot_check_group(
    spark: SparkSession, data_dir: str, seed: int = inputs.TRIAL_SEED
) -> DataFrame:
    """Return all sales in one random (month, town, flat type) group so its mean price can be checked manually."""
    return sample_price_groups(
        inputs.read_raw_sales(spark, data_dir), inputs.SETTINGS.period, seed
    )
