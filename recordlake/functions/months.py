"""Helpers for months stored as ``YYYY-MM`` strings, which sort chronologically.

A month is *valid* if it matches that format exactly, in ASCII digits, with a month from 01 to 12.
Values derived from any other string are null, so malformed input never raises.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    substring,
    unix_seconds,
    when,
)

from recordlake.functions.columns import ColumnOrName, as_column
from recordlake.functions.text import is_full_match, zero_pad

MONTH_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"
_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class Period:
    """An inclusive range of months from ``first`` to ``last``."""

    first: str
    last: str

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(MONTH_PATTERN, month) for month in (self.first, self.last)
        ):
            raise ValueError(
                f"a period is given as two YYYY-MM months, not {self.first!r}, {self.last!r}"
            )
        if self.first > self.last:
            raise ValueError(
                f"the period {self.first} to {self.last} ends before it begins"
            )

    def contains(self, month: ColumnOrName) -> Column:
        """Return true for a valid month in the period. The range predicate is pushed down for partition pruning."""
        return as_column(month).between(self.first, self.last) & is_valid_month(month)


def is_valid_month(month: ColumnOrName) -> Column:
    return is_full_match(month, MONTH_PATTERN)


def year_text(month: ColumnOrName) -> Column:
    """Extract the ``YYYY`` substring without validating the month."""
    return substring(month, 1, 4)


def month_digits(month: ColumnOrName) -> Column:
    """Extract the ``MM`` substring without validating the month."""
    return substring(month, 6, 2)


def year_of(month: ColumnOrName) -> Column:
    return when(is_valid_month(month), year_text(month).try_cast("int"))


def to_month_index(month: ColumnOrName) -> Column:
    """Return the number of months since January of year 0, for calendar arithmetic and window ranges."""
    return year_of(month) * 12 + month_digits(month).try_cast("int") - 1


def from_month_index(month_index: ColumnOrName) -> Column:
    """Convert a month index to ``YYYY-MM``. Inverse of `to_month_index`."""
    month_index = as_column(month_index)
    return concat(
        zero_pad(floor(month_index / 12), 4),
        lit("-"),
        zero_pad(month_index % 12 + 1, 2),
    )


def first_day(month: ColumnOrName) -> Column:
    return make_date(year_of(month), month_digits(month).try_cast("int"), lit(1))


def period_parts(month: ColumnOrName) -> dict[str, Column]:
    """Return a valid month's first day, year and two-digit month as a mapping for ``withColumns``."""
    return {
        "monthdate": first_day(month),
        "year": year_of(month),
        "month_digits": when(is_valid_month(month), month_digits(month)),
    }


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
