"""A monthly price index over comparable flats, which controls for changes in the sales mix."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    log,
    struct,
)

from recordlake.functions.columns import all_positive, all_not_null
from recordlake.operators.frames import create_literal_df
from recordlake.operators.skew import transform_with_skew_split
from recordlake.plans.schema import AREA, BUILDING_KEY, PRICE
from recordlake.workspace import pin, pin_columnar

COMPARABLE_FLAT_KEY = (*BUILDING_KEY, "flat_type")

_INDEX_TYPES = {
    "month": "string",
    "n_sales": "bigint",
    "n_matched": "bigint",
    "price_index": "double",
    "plain_index": "double",
}


def like_for_like_index(cleaned_df: DataFrame) -> DataFrame:
    """Fit log price per square metre by least squares, with fixed effects for `COMPARABLE_FLAT_KEY` and month.

    ``price_index`` is 100 in the first month, and null for months not connected to it through shared groups.
    ``plain_index`` uses the unadjusted mean instead. ``n_matched`` counts sales whose group spans multiple months.

    The group effects are eliminated exactly on the executors. This leaves one equation per month to solve on
    the driver, regardless of the number of sales and groups.
    """
    valid_df = cleaned_df.filter(
        all_not_null("street_name", "block") & all_positive(PRICE, AREA)
    )
    rates = pin_columnar(
        valid_df.select(
            *COMPARABLE_FLAT_KEY, "month", log(col(PRICE) / col(AREA)).alias("log_rate")
        )
    )
    groups = transform_with_skew_split(
        rates,
        COMPARABLE_FLAT_KEY,
        _aggregate_monthly_log_rates,
        _aggregate_monthly_log_rates,
    )
    group_months = pin(groups.drop(*COMPARABLE_FLAT_KEY)).select("*", inline("cells"))
    monthly_df = group_months.groupBy("month").agg(
        F.sum("n").alias("n_sales"),
        expr("sum(IF(n < group_n, n, 0)) AS n_matched"),
        expr("sum(y) / sum(n) AS mean"),
        expr("sum(y - n * group_mean) AS excess"),
    )
    months = sorted(monthly_df.collect())
    month_idx = {row.month: i for i, row in enumerate(months)}
    pairs = group_months.select(
        "month", "n", "group_n", explode("cells").alias("other")
    ).filter("month < other.month")
    adjacency = np.zeros((len(months), len(months)))
    for a, b, weight in (
        pairs.groupBy("month", "other.month")
        .agg(expr("sum(n / group_n * other.n)"))
        .collect()
    ):
        adjacency[month_idx[a], month_idx[b]] = adjacency[
            month_idx[b], month_idx[a]
        ] = weight

    effects = _solve_month_effects(adjacency, np.array([row.excess for row in months]))
    rows = (
        (
            *row[:3],
            100 * math.exp(effects[i]) if i in effects else None,
            100 * math.exp(row.mean - months[0].mean),
        )
        for i, row in enumerate(months)
    )
    return create_literal_df(cleaned_df.sparkSession, rows, _INDEX_TYPES)


def _aggregate_monthly_log_rates(rates: DataFrame) -> DataFrame:
    """Return one row per group of comparable flats, with its sale count and sum of log rates for each month."""
    group_months = rates.groupBy(*COMPARABLE_FLAT_KEY, "month").agg(
        count("*").alias("n"), F.sum("log_rate").alias("y")
    )
    return group_months.groupBy(*COMPARABLE_FLAT_KEY).agg(
        collect_list(struct("month", "n", "y")).alias("cells"),
        F.sum("n").alias("group_n"),
        expr("sum(y) / sum(n) AS group_mean"),
    )


def _solve_month_effects(adjacency: np.ndarray, rhs: np.ndarray) -> dict[int, float]:
    """Solve the normal equations, given by the Laplacian of ``adjacency``, for the months connected to the first."""
    visited = np.arange(len(rhs)) == 0
    while (frontier := adjacency[visited].any(axis=0) & ~visited).any():
        visited |= frontier
    indices = np.flatnonzero(visited)[1:]
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    return {0: 0.0} | dict(
        zip(
            indices.tolist(),
            np.linalg.solve(laplacian[np.ix_(indices, indices)], rhs[indices]),
        )
    )
