"""Sums, means and binning that handle empty, null and constant input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    floor,
    least,
    lit,
    nullif,
    raise_error,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from recordlake.functions.columns import ColumnOrName, as_column

# A scale of 12 preserves every digit of a double >= 10,000. Means must fit in a bigint.
AMOUNT_TYPE = DecimalType(31, 12)
TOTAL_TYPE = DecimalType(38, AMOUNT_TYPE.scale)
_AMOUNT_LIMIT = 9e18


def total(weight: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a count column, optionally filtered by ``where``. Return 0 instead of null if no rows match."""
    filtered_weight = (
        as_column(weight) if where is None else when(where, as_column(weight))
    )
    return coalesce(F.sum(filtered_weight), lit(0))


def is_finite(number: ColumnOrName) -> Column:
    return F.abs(number) < float("inf")


def exact(amount: ColumnOrName) -> Column:
    """Cast an amount to decimal so that its sum does not depend on the order of addition.

    NaN, infinities and values too large for a bigint raise an error instead of being silently excluded from a mean.
    """
    amount = as_column(amount)
    error_message = concat(
        lit("cannot take an exact mean of the amount "), amount.cast("string")
    )
    return when(F.abs(amount) > _AMOUNT_LIMIT, raise_error(error_message)).otherwise(
        amount.cast(AMOUNT_TYPE)
    )


def rounded_quotient(decimal_sum: Column, count: Column) -> Column:
    """Return ``decimal_sum / count`` as an integer, rounding half away from zero; null if ``count`` is 0.

    Uses integer division to avoid double rounding.
    """
    abs_sum = F.abs(decimal_sum)
    divisor = nullif(count, lit(0))
    magnitude = call_function("div", abs_sum, divisor) + (
        abs_sum % divisor * 2 >= divisor
    ).cast("bigint")
    overflow_check = when(
        decimal_sum.isNull() & (count > 0),
        raise_error("a total of amounts is too large"),
    )
    return overflow_check.when(decimal_sum < 0, -magnitude).otherwise(magnitude)


def rounded_mean(amount: ColumnOrName) -> Column:
    """Return the mean as an integer, rounding half away from zero. The result is independent of partitioning."""
    return rounded_quotient(F.sum(exact(amount)), F.count(exact(amount)))


def equal_width_bin(value: Column, low: Column, high: Column, n_bins: int) -> Column:
    """Return the zero-based bin of ``value``. ``high`` falls in the last bin, and a zero-width range maps to bin 0."""
    bin_index = floor(try_divide(n_bins * (value - low), high - low))
    return when(
        value.isNotNull(), least(coalesce(bin_index, lit(0)), lit(n_bins - 1))
    ).cast("int")
