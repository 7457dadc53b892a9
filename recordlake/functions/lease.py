"""Remaining lease calculations. Only the start year is known, so leases are assumed to start on 1 January."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, lit, when

from recordlake.functions.columns import ColumnOrName, as_column

LEASE_TERM_YEARS = 99
LEASE_MODES = ("calendar", "year_end")


def remaining_lease_months(
    start_year: ColumnOrName, as_of: date, term_years: int = LEASE_TERM_YEARS
) -> Column:
    """Return the number of full calendar months from ``as_of`` to lease expiry, or 0 if already expired."""
    first_full_month = as_of.year * 12 + as_of.month - (1 if as_of.day == 1 else 0)
    months = (as_column(start_year).cast("bigint") + term_years) * 12 - first_full_month
    return when(months < 0, 0).otherwise(months)


def is_lease_expired(
    start_year: ColumnOrName, as_of: date, term_years: int = LEASE_TERM_YEARS
) -> Column:
    """Return true if the lease expired on or before ``as_of``."""
    return as_column(start_year) <= as_of.year - term_years


def remaining_lease(
    start_year: ColumnOrName,
    as_of: date,
    term_years: int = LEASE_TERM_YEARS,
    mode: str = "calendar",
) -> Column:
    """The time left as text, such as ``58 years, 5 months``; null for an unknown starting year.

    ``calendar`` gives true whole years and months, never below zero. ``year_end`` is the convention of
    the published tables: the years from next 1 January, and the months of this year that follow next
    month. It runs one or two months short, and goes negative in December and for ended leases.
    """
    if mode == "calendar":
        months_left = remaining_lease_months(start_year, as_of, term_years)
        years = call_function("div", months_left, lit(12))
        months = months_left % 12
    elif mode == "year_end":
        years = as_column(start_year) + (term_years - as_of.year - 1)
        months = lit(11 - as_of.month)
    else:
        raise ValueError(f"mode must be one of {LEASE_MODES}, not {mode!r}")
    return concat(
        years.cast("string"), lit(" years, "), months.cast("string"), lit(" months")
    )
