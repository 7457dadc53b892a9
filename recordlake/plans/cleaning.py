"""Clean validated rows and deduplicate them to one row per sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from recordlake.functions.lease import remaining_lease
from recordlake.operators.dedup import dedup_keep_best, descending_rank_key
from recordlake.operators.frames import (
    Split,
    other_columns,
    reshape_columns,
    filter_by_period,
)
from recordlake.plans.schema import (
    CLEANED_KEY,
    CLEANED_SCHEMA,
    NOTICE_SCHEMA,
    PRICE,
    RECORD_ID,
)
from recordlake.plans.settings import RunSettings

SALE_KEY_DUPLICATE = "sale_key_duplicate"


def price_rank(row_id: str = RECORD_ID) -> Column:
    """Return the sort key for deduplication: price descending, nulls last, with ties broken by lowest id."""
    return descending_rank_key(PRICE, row_id)


def prepare_sales(valid_df: DataFrame, settings: RunSettings) -> DataFrame:
    """Filter to the run period and compute each flat's remaining lease as of the run date."""
    sales = reshape_columns(
        filter_by_period(valid_df, "month", settings.period),
        rename={"lease_commence_date": "lease_commence_year"},
    )
    lease = remaining_lease(
        "lease_commence_year", settings.run_date, mode=settings.lease_mode
    )
    return sales.withColumn("remaining_lease", lease)


def sale_key(prepared_df: DataFrame) -> list[str]:
    """Return a sale's natural key: all columns, including extra ones, except price and lineage columns.

    The remaining lease is also excluded, since at this point it is derived from the lease year.
    """
    return [
        *CLEANED_KEY,
        *other_columns(prepared_df, CLEANED_SCHEMA.names + NOTICE_SCHEMA.names),
    ]


def dedup_by_sale_key(prepared_df: DataFrame, row_id: str = RECORD_ID) -> Split:
    """Deduplicate by sale key within and across sources, keeping the top-ranked record.

    Each output partition holds only a few months, ready for a write partitioned by month.
    """
    return dedup_keep_best(
        prepared_df,
        sale_key(prepared_df),
        price_rank(row_id),
        SALE_KEY_DUPLICATE,
        col("month"),
    )
