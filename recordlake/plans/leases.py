"""Remaining lease reports and consistency checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    max_by,
    when,
    zeroifnull,
)

from recordlake.functions.columns import all_not_null
from recordlake.functions.lease import (
    LEASE_TERM_YEARS,
    is_lease_expired,
    remaining_lease_months,
    remaining_lease,
)
from recordlake.functions.months import year_of
from recordlake.operators.joins import attach_summary
from recordlake.plans.schema import BUILDING_KEY, RECORD_ID, SALE_KEY
from recordlake.plans.settings import RunSettings


def leases_as_of(raw: DataFrame, as_of: date) -> DataFrame:
    """Compute each flat's remaining lease as of a given date, ignoring the value reported by the source."""
    start_year = col("lease_commence_date")
    return raw.select(
        RECORD_ID,
        start_year.alias("lease_commence_year"),
        remaining_lease_months(start_year, as_of).alias("months_left"),
        remaining_lease(start_year, as_of, mode="calendar").alias("remaining_lease"),
        is_lease_expired(start_year, as_of).alias("expired"),
    )


def audit_reported_leases(raw: DataFrame) -> DataFrame:
    """Compare each reported remaining lease with the value derived from the lease start year and sale year.

    The exact lease start date is unknown, so a difference of one year is tolerated.
    """
    expected_years = col("lease_commence_date") + LEASE_TERM_YEARS - year_of("month")
    comparison_df = raw.filter(isnotnull("remaining_lease")).select(
        RECORD_ID,
        col("remaining_lease").alias("reported_years"),
        expected_years.alias("expected_years"),
    )
    verdict = (
        when(isnull("expected_years"), "unknown")
        .when(col("expected_years") > LEASE_TERM_YEARS, "sold_before_lease")
        .when(F.abs("difference") <= 1, "consistent")
        .otherwise("mismatch")
    )
    return comparison_df.withColumn(
        "difference", expr("reported_years - expected_years")
    ).withColumn("verdict", verdict)


def lease_register(raw: DataFrame) -> DataFrame:
    """Return each building's ``n_votes`` and ``agreed_year``, which needs a strict majority and at least two votes.

    Sales are deduplicated on the sale key, which excludes price, so each sale with a lease year counts once.
    """
    year_col = "lease_commence_date"
    sales = raw.filter(all_not_null(*BUILDING_KEY)).select(*SALE_KEY).distinct()
    vote_counts = sales.groupBy(*BUILDING_KEY, year_col).agg(
        count(year_col).alias("votes")
    )
    has_majority = expr("max(votes) >= 2 AND 2 * max(votes) > sum(votes)")
    return vote_counts.groupBy(*BUILDING_KEY).agg(
        F.sum("votes").alias("n_votes"),
        when(has_majority, max_by(year_col, "votes")).alias("agreed_year"),
    )


def check_lease_years(
    cleaned_df: DataFrame, register_df: DataFrame, settings: RunSettings
) -> DataFrame:
    """Compare each sale's lease year with its building's ``agreed_year``, and add the latter's remaining lease."""
    reported_year = col("lease_commence_year")
    verdict = (
        when(~all_not_null(*BUILDING_KEY), "no_building")
        .when(isnull("agreed_year"), "unsettled")
        .when(reported_year.isNull(), "missing")
        .when(reported_year != col("agreed_year"), "conflict")
        .otherwise("agrees")
    )
    agreed_lease = remaining_lease(
        "agreed_year", settings.run_date, mode=settings.lease_mode
    )
    return attach_summary(
        cleaned_df.select(RECORD_ID, *BUILDING_KEY, reported_year),
        register_df,
        BUILDING_KEY,
    ).withColumns(
        {
            "n_votes": zeroifnull("n_votes"),
            "verdict": verdict,
            "agreed_remaining_lease": agreed_lease,
        }
    )
