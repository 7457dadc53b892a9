"""Row-level lineage: the outcome of each raw row and the published record that represents it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from recordlake.operators.audits import reconcile_stages
from recordlake.operators.dedup import with_best_row_id
from recordlake.operators.summaries import with_group_mean
from recordlake.plans.cleaning import SALE_KEY_DUPLICATE, price_rank
from recordlake.plans.flow import ResaleFlow
from recordlake.plans.identifiers import (
    IDENTIFIER_DUPLICATE,
    NO_IDENTIFIER,
    resale_identifier,
)
from recordlake.plans.schema import (
    CLEANED_KEY,
    GROUP_MEAN,
    IDENTIFIER,
    PRICE,
    PRICE_GROUP,
)
from recordlake.workspace import pin_columnar


def stage_reconciliation(flow: ResaleFlow) -> DataFrame:
    """Count the rows that each stage received, kept and removed."""
    outputs = {
        "validate": flow.validation.kept,
        "scope": flow.prepared,
        "sale_key": flow.cleaned,
        "identifier": flow.transformed,
        "hash": flow.hashed,
    }
    return reconcile_stages(flow.raw, outputs, flow.row_id)


def record_lineage(flow: ResaleFlow) -> DataFrame:
    """Return each raw row's outcome (``fate``), superseding row (``beaten_by``) and final row (``published_as``)."""
    in_period = flow.settings.period.contains("month")
    excluded_df = (
        flow.validation.flagged("passed")
        .filter(~(col("passed") & in_period))
        .select(
            flow.row_id,
            when(col("passed"), "out_of_period").otherwise("invalid").alias("fate"),
        )
    )
    return _dedup_lineage(flow).unionByName(excluded_df, allowMissingColumns=True)


def _dedup_lineage(flow: ResaleFlow) -> DataFrame:
    """Trace the valid rows in the period through both deduplication steps.

    A sale key duplicate gets the same identifier as its surviving row and can never outrank it. It can
    therefore stay in the identifier ranking, which resolves its published record without a join.
    """
    row_id = col(flow.row_id)
    rank = price_rank(flow.row_id)
    sales = with_best_row_id(flow.prepared, CLEANED_KEY, rank, "sale_winner")
    sales = pin_columnar(
        sales.select(row_id, *PRICE_GROUP, "block", PRICE, "sale_winner")
    )
    is_sale_survivor = row_id == col("sale_winner")
    with_mean_df = with_group_mean(
        sales, when(is_sale_survivor, col(PRICE)), PRICE_GROUP, GROUP_MEAN
    )
    ranked_df = with_best_row_id(
        with_mean_df.withColumn(IDENTIFIER, resale_identifier()),
        [IDENTIFIER],
        rank,
        "winner",
    )
    published_as = when(isnotnull(IDENTIFIER), col("winner"))
    outcome = (
        when(~is_sale_survivor, SALE_KEY_DUPLICATE)
        .when(isnull(IDENTIFIER), NO_IDENTIFIER)
        .when(published_as != row_id, IDENTIFIER_DUPLICATE)
        .otherwise("published")
    )
    superseded_by = when(~is_sale_survivor, col("sale_winner")).when(
        published_as != row_id, published_as
    )
    return ranked_df.select(
        row_id,
        outcome.alias("fate"),
        superseded_by.alias("beaten_by"),
        published_as.alias("published_as"),
    )
