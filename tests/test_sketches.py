"""Check that sketch estimates stay within their stated error bounds, using exact results from plain Python."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from recordlake.operators.quantiles import PROFILE_QUANTILES, QUARTILES
from recordlake.operators.sketches import approx_frequent_values
from recordlake.plans.schema import SALE_KEY
from recordlake.queries import coverage, prices, profiles
from recordlake.queries.profiles_sql import PROFILE_NUMERIC_SQL
from tests.awkward_tables import write_edge_case_tables
from tests.builders import collect_as_dict
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module", params=["medium", "awkward"])
def data_dir(request, medium_tables, tmp_path_factory):
    return (
        medium_tables
        if request.param == "medium"
        else write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(scope="module")
def sales(data_dir):
    return pq.read_table(f"{data_dir}/resale_raw.parquet").to_pylist()


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def is_within_rank_error(estimate, p, sorted_values):
    tolerance = 0.001 * len(sorted_values) + 1
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= p * len(sorted_values) <= max_rank + tolerance
    )


def test_numeric_profile(spark, data_dir, sales):
    profile_df = profiles.approx_numeric_profile(spark, data_dir)
    moments_df = profile_df.drop(*PROFILE_QUANTILES)
    assert_matches_sql(
        moments_df,
        f"SELECT {', '.join(moments_df.columns)} FROM ({PROFILE_NUMERIC_SQL})",
        data_dir,
    )
    for row in profile_df.collect():
        sample = sorted(
            sale[row.column_name] for sale in sales if sale[row.column_name] is not None
        )
        assert all(
            is_within_rank_error(row[name], p, sample)
            for name, p in PROFILE_QUANTILES.items()
        )


def test_distinct_counts(spark, data_dir, sales):
    values_by_column = {
        name: [sale[name] for sale in sales if sale[name] is not None]
        for name in sales[0]
    }
    values_by_column["sale_key"] = [
        tuple(sale[name] for name in SALE_KEY) for sale in sales
    ]
    actual = profiles.approx_distinct_profile(spark, data_dir).collect()
    assert [row.column_name for row in actual] == list(values_by_column)
    for name, n_values, estimate in actual:
        assert n_values == len(values_by_column[name]) and is_close(
            estimate, len(set(values_by_column[name]))
        )


def test_cohort_fences(spark, data_dir, sales):
    cohorts = defaultdict(list)
    for sale in sales:
        if sale["resale_price"] is not None:
            cohorts[sale["month"] and sale["month"][:4], sale["flat_type"]].append(
                sale["resale_price"]
            )
    actual = prices.approx_cohort_fences(spark, data_dir).collect()
    assert len(actual) == len(cohorts)
    for row in actual:
        sample = sorted(cohorts[row.year, row.flat_type])
        assert all(
            is_within_rank_error(row[name], p, sample) for name, p in QUARTILES.items()
        )
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert (row.n, row.lower_fence, row.upper_fence) == (
            len(sample),
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )
        assert row.n_outlier == sum(
            not row.lower_fence <= price <= row.upper_fence for price in sample
        )


def test_frequent_values(spark, data_dir, sales):
    actual = profiles.approx_frequent_values(spark, data_dir).collect()
    for column in ("town", "street_name", "block"):
        counts = Counter(sale[column] for sale in sales if sale[column] is not None)
        estimates = {
            row.value: row.approx_count for row in actual if row.column_name == column
        }
        assert {
            value for value, n in counts.items() if n > 0.005 * counts.total()
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert (
                counts[value] >= 0.004 * counts.total()
                and abs(estimate - counts[value]) <= 0.001 * counts.total()
            )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 198 = 0 THEN 'just over' WHEN id % 252 = 1 THEN 'just under' ELSE string(id) END AS v"
    counts_df = approx_frequent_values(
        spark.range(0, 300_000, 1, 6).selectExpr(value_expr), ["v"]
    )
    assert collect_as_dict(counts_df, "value", "approx_count") == {
        "just over": pytest.approx(300_000 / 198, abs=300)
    }


def test_building_coverage(spark, data_dir, sales):
    buildings = defaultdict(list)
    for sale in sales:
        address = (sale["town"], sale["street_name"], sale["block"])
        if None not in address and re.fullmatch(
            "[0-9]{4}-(0[1-9]|1[0-2])", sale["month"] or ""
        ):
            buildings[
                sale["town"], int(sale["month"][:4]) * 12 + int(sale["month"][5:])
            ].append(address)
    actual = coverage.approx_building_coverage(spark, data_dir).collect()
    assert len(actual) == len(buildings)
    for row in actual:
        month_index = int(row.month[:4]) * 12 + int(row.month[5:])
        this_month = buildings[row.town, month_index]
        trailing_year = {
            address
            for lag in range(12)
            for address in buildings.get((row.town, month_index - lag), ())
        }
        assert row.n_sales == len(this_month)
        assert is_close(row.buildings_month, len(set(this_month))) and is_close(
            row.buildings_year, len(trailing_year)
        )
