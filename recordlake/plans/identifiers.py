"""The nine-character resale identifier.

Block 19, a group mean of 230,000, January and a town beginning with A give ``S0192301A``. The identifier
encodes neither year nor street, so unrelated sales can collide. The published table still keeps only one
sale per identifier; `recordlake.plans.identifier_audits` measures the resulting data loss.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    substring,
    when,
    zeroifnull,
)

from recordlake.functions.months import month_digits
from recordlake.functions.numbers import exact, rounded_quotient
from recordlake.functions.text import digit_code, leading_digits
from recordlake.operators.dedup import deduplicate_unskewed, dedup_keep_best
from recordlake.operators.frames import REJECT_REASON, Split
from recordlake.operators.groups import aggregate_by_wide_key, group_by_wide_key
from recordlake.operators.skew import transform_with_skew_split
from recordlake.operators.summaries import with_group_mean
from recordlake.plans.cleaning import price_rank
from recordlake.plans.schema import (
    GROUP_MEAN,
    IDENTIFIER,
    PRICE,
    PRICE_GROUP,
    RECORD_ID,
)

IDENTIFIER_PREFIX = "S"
BLOCK_KEY = (*PRICE_GROUP, "block_digits")
NO_IDENTIFIER = "no_identifier"
IDENTIFIER_DUPLICATE = "identifier_duplicate"


def identifier_parts() -> dict[str, Column]:
    """Return the four identifier parts that follow the prefix, in order. Requires the group mean price column."""
    return {
        "block_digits": digit_code("block"),
        "avg_price_digits": leading_digits(GROUP_MEAN),
        "month_digits": month_digits("month"),
        "town_initial": substring("town", 1, 1),
    }


def resale_identifier(separator: str = "", **overrides: Column) -> Column:
    """Concatenate the prefix and parts, returning null if any part is null. ``overrides`` replace derived parts."""
    parts = (identifier_parts() | overrides).values()
    return concat(
        lit(IDENTIFIER_PREFIX),
        *(expr for part in parts for expr in (lit(separator), part)),
    )


def with_resale_identifier(sales: DataFrame, separator: str = "") -> DataFrame:
    """Add the mean price per month, town and flat type to cleaned sales, and the identifier derived from it."""
    return with_group_mean(sales, PRICE, PRICE_GROUP, GROUP_MEAN).withColumn(
        IDENTIFIER, resale_identifier(separator)
    )


def dedup_by_identifier(identified_df: DataFrame, row_id: str = RECORD_ID) -> Split:
    """Keep the top-ranked sale per identifier across all years. Sales with a null identifier are rejected.

    Each output partition holds only a few calendar months, ready for a write partitioned by month.
    """
    month_of_year = substring(IDENTIFIER, -3, 2)
    flagged_df = dedup_keep_best(
        identified_df,
        [IDENTIFIER],
        price_rank(row_id),
        IDENTIFIER_DUPLICATE,
        month_of_year,
    ).rows
    reason = when(isnull(IDENTIFIER), NO_IDENTIFIER).otherwise(col(REJECT_REASON))
    return Split(flagged_df.withColumn(REJECT_REASON, reason))


def get_best_sale_per_identifier(
    cleaned_df: DataFrame, row_id: str = RECORD_ID
) -> DataFrame:
    """Return the sales `dedup_by_identifier` would keep, without a join. ``cleaned_df`` should be materialized."""
    blocks = merge_block_aggregates(
        to_block_aggregates(cleaned_df), cleaned_df.columns, row_id
    )
    candidates = blocks.filter(isnotnull(IDENTIFIER)).select(
        *cleaned_df.columns, IDENTIFIER
    )
    # Skew is bounded: an identifier has at most one candidate per year, town and flat type.
    return deduplicate_unskewed(
        candidates, [IDENTIFIER], price_rank(row_id), cleaned_df.count()
    )


def to_block_aggregates(
    sales: DataFrame, replaced_price: Column | None = None
) -> DataFrame:
    """Add each sale's ``block_digits`` and its contribution to the group's ``price_total`` and ``n_priced``."""
    price = exact(PRICE)
    old_price = exact(lit(replaced_price))
    return sales.withColumns(
        {
            "block_digits": identifier_parts()["block_digits"],
            "price_total": zeroifnull(price) - zeroifnull(old_price),
            "n_priced": price.isNotNull().cast("bigint")
            - old_price.isNotNull().cast("bigint"),
        }
    )


def merge_block_aggregates(
    partials: DataFrame, sale_cols: Iterable[str], row_id: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per `BLOCK_KEY` with its top-ranked sale, totals, identifier and any extra aggregates.

    Sales with the same block key always share an identifier, so only the top-ranked one can be published.
    Unskewed price groups are merged and averaged in one shuffle. Groups grow with the table until most rows fall
    under hot keys, so those groups are distributed by block first. ``partials`` should be materialized.
    """
    sale_struct = struct(*(column for column in sale_cols if column not in BLOCK_KEY))
    # A price group has at most 1,001 blocks: one per three-digit code, plus one for a missing code.
    group_window = Window.partitionBy(*PRICE_GROUP)
    sum_cols = ("price_total", "n_priced")
    block_aggs = (
        min_by(sale_struct, price_rank(row_id)).alias("_best"),
        *(F.sum(c).alias(c) for c in sum_cols),
        *extra_aggs,
    )

    def with_group_totals(blocks: DataFrame) -> DataFrame:
        return blocks.select(
            "*",
            "_best.*",
            *(F.sum(c).over(group_window).alias(f"_{c}") for c in sum_cols),
        )

    def aggregate_small_groups(df: DataFrame) -> DataFrame:
        return with_group_totals(
            group_by_wide_key(df, BLOCK_KEY).agg(*block_aggs).drop("_key_hash")
        )

    def aggregate_hot_groups(df: DataFrame) -> DataFrame:
        return with_group_totals(
            aggregate_by_wide_key(df, BLOCK_KEY, *block_aggs, spread_by=[row_id])
        )

    totals = transform_with_skew_split(
        partials, PRICE_GROUP, aggregate_small_groups, aggregate_hot_groups
    )
    with_mean = totals.withColumn(
        GROUP_MEAN, rounded_quotient(col("_price_total"), col("_n_priced"))
    )
    identifier = resale_identifier(block_digits=col("block_digits"))
    return with_mean.withColumn(IDENTIFIER, identifier).drop(
        "_best", "_price_total", "_n_priced"
    )
