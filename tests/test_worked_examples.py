"""Test report queries on small synthetic datasets against hand-calculated results."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from recordlake.plans.schema import NOTICE_SCHEMA, RAW_SCHEMA, SALE_SCHEMA
from recordlake.queries.registry import all_queries
from tests.builders import DICTIONARY, SALE
from tests.comparison import assert_same_rows


def sale(month="2012-01", price=230e3, **changes):
    return {**SALE, "month": month, "resale_price": price, **changes}


# r0 and r1 have a mean price of 235,000 and collide with r2 and r3 on identifier S0192301A.
# r4 has a unique identifier, and r5 has none.
DUPLICATE_CANDIDATES = [
    sale(),
    sale(price=240e3, street_name="HIGH ST", floor_area_sqm=80.0),
    sale("2013-01", 239e3, town="ASPEN"),
    sale("2013-01", 231e3, flat_type="4 BED"),
    sale("2012-06", 500e3, block="7", floor_area_sqm=100.0),
    sale("2012-09", None, block=None),
]


@pytest.fixture
def run(spark, tmp_path):
    def write_table(name, rows, schema=None):
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")

    def run_query(name, raw=(), feed=(), **sources):
        write_table(
            "allowed_values",
            [
                dict(zip(("field_name", "allowed_value", "value_group"), row))
                for row in DICTIONARY
            ],
        )
        rows_with_lineage = [
            {"record_id": f"r{n}", "tabling_version": 2, **row}
            for n, row in enumerate(raw)
        ]
        write_table("resale_raw", rows_with_lineage, to_arrow_schema(RAW_SCHEMA))
        write_table(
            "resale_feed",
            [{"notice_id": n, **row} for n, row in enumerate(feed)],
            to_arrow_schema(NOTICE_SCHEMA),
        )
        source_schema = to_arrow_schema(SALE_SCHEMA).append(
            pa.field("row_pos", pa.int64())
        )
        for source, rows in sources.items():
            write_table(
                f"resale_{source}",
                [{"row_pos": n, **row} for n, row in enumerate(rows)],
                source_schema,
            )
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def test_category_drift(run):
    towns_by_month = {
        "2012-01": ["A", "A", "A", "B"],
        "2013-05": ["A", None],
        "2015-01": ["A"],
        "2013-13": ["C"],
    }
    drift_df = run(
        "category_drift",
        [
            sale(month, town=town)
            for month, towns in towns_by_month.items()
            for town in towns
        ],
    )
    zero_drift_rows = [
        (column, 2013, 2, 0.0, 0, 0)
        for column in ("flat_type", "flat_model", "storey_range")
    ]
    assert_same_rows(
        drift_df.collect(),
        [("town", 2013, 2, (1 / 4 + 1 / 4 + 1 / 2) / 2, 1, 1), *zero_drift_rows],
    )


def test_numeric_drift(run):
    sales = [sale("2012-01", price) for price in (1, 2, 3, 4)] + [
        sale("2013-01", price) for price in (3, 9, 9, None)
    ]
    drift_df = run("numeric_drift", sales).where("column_name = 'resale_price'")
    assert_same_rows(
        drift_df.collect(), [("resale_price", 2013, 3, 4, 1 - 1 / 3, 9.0, 2.5)]
    )


def test_town_gap_runs(run):
    sales = [
        *map(sale, ["2012-10", "2012-10", "2013-02", "2013-03", "2013-05"]),
        sale("2012-12", town="alder"),
    ]
    expected = [
        ("ALDER", "3 BED", "2012-11", "2013-01", 3),
        ("ALDER", "3 BED", "2013-04", "2013-04", 1),
    ]
    assert_same_rows(run("town_gap_runs", sales).collect(), expected)


def test_latest_months(run):
    sales = [sale(f"{year}-01") for year in range(2000, 2013)]
    latest_df = run(
        "latest_months",
        source_2=sales,
        source_3=[sale(), sale(), sale("2013-13")],
        source_4=[sale(None)],
    )
    assert_same_rows(
        latest_df.collect(),
        [(3, "2012-01", 2, 1), *((2, f"{2013 - n}-01", 1, n) for n in range(1, 13))],
    )


def test_rare_categories(run):
    sales = [
        sale(flat_model=model) for model in ["A"] * 100 + ["B"] * 98 + ["", "b", None]
    ]
    result_df = (
        run("rare_categories", sales)
        .where("column_name = 'flat_model'")
        .drop("column_name")
    )
    expected = [
        ("A", 100, False, 1.0),
        ("B", 98, True, 0.5),
        ("", 1, True, 0.01),
        ("b", 1, True, 0.01),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_monthly_price_trend(run):
    sales = [
        sale(price=100),
        sale(price=300),
        sale("2012-02", 500),
        sale("2013-01", 300),
        sale("2013-01", 0),
    ]
    expected = [
        ("2012-01", 2, 200.0, None, 2, 200.0),
        ("2012-02", 1, 500.0, None, 3, 300.0),
        ("2013-01", 1, 300.0, 1.5, 2, 400.0),
    ]
    assert_same_rows(
        run("monthly_price_trend", sales).drop("town", "flat_type").collect(), expected
    )


def test_merge_model_groups(run):
    price_by_model = {"Slab": 900, "Tower": 1800, "slab": 90, None: 270}
    sales = [
        sale(price=price, flat_model=model) for model, price in price_by_model.items()
    ]
    sales += [sale(price=450, lease_commence_date=2003), sale(lease_commence_date=2013)]
    listed_groups = [
        ("Low", 20, 1, 1, 10.0),
        ("Low", 0, 1, 1, 5.0),
        ("Tower", 20, 1, 1, 20.0),
    ]
    assert_same_rows(
        run("merge_model_groups", sales).collect(),
        [*listed_groups, ("(unlisted)", 20, 2, 1, 2.0)],
    )


def test_comparable_sales_check(run):
    later_sales = [
        sale("2013-01", 135),
        sale("2013-01", 90, floor_area_sqm=45.0),
        sale("2013-02", 15),
    ]
    result_df = run(
        "comparable_sales_check", later_sales + [sale("2012-01", 90)] * 5
    ).where("record_id <= 'r3'")
    expected = [
        ("r0", 135.0, 5, 90.0, 1.5, False),
        ("r1", 90.0, 5, 45.0, 2.0, True),
        ("r2", 15.0, 2, 150.0, 0.1, False),
        ("r3", 90.0, 0, None, None, False),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_price_dashboard_totals(run):
    cube_keys = [
        (year, town, flat_type)
        for year in (2012, None)
        for town in ("ALDER", None)
        for flat_type in ("3 BED", None)
    ]
    assert_same_rows(
        run("price_dashboard_totals", DUPLICATE_CANDIDATES).collect(),
        [(*key, 2, 740e3, 370e3, 4e3) for key in cube_keys],
    )


def test_identifier_collisions(run):
    assert run("identifier_collisions", DUPLICATE_CANDIDATES).collect() == [
        ("S0192301A", 4, 2, 2, 2, 2, 230e3, 240e3, "r1")
    ]


def test_identifier_extensions(run):
    result_df = run("identifier_extensions", DUPLICATE_CANDIDATES).select(
        "n_added", "n_published", "most_sharing_one"
    )
    assert sorted(result_df.collect()) == [
        (0, 2, 4),
        (1, 3, 2),
        (2, 4, 2),
        (3, 4, 2),
        (4, 5, 1),
        (5, 5, 1),
    ]


def test_identifier_dedup_bias(run):
    expected = [
        (2012, "3 BED", 4, 2, 0.5, 970e3 / 3, 370e3, 240e3, 370e3),
        (2013, "3 BED", 1, 0, 0.0, 239e3, None, 239e3, None),
        (2013, "4 BED", 1, 0, 0.0, 231e3, None, 231e3, None),
    ]
    assert_same_rows(
        run("identifier_dedup_bias", DUPLICATE_CANDIDATES).collect(), expected
    )


def test_hash_lookup(run):
    def compute_digests(identifier):
        return (
            hashlib.sha256(f"{salt}{identifier}".encode()).hexdigest()
            for salt in ("", "example-salt")
        )

    expected = [
        (identifier, *compute_digests(identifier))
        for identifier in ("S0192301A", "S0075006A")
    ]
    assert_same_rows(run("hash_lookup", DUPLICATE_CANDIDATES).collect(), expected)


def test_identifier_remap_after_feed(run):
    raw = [
        sale(price=100e3),
        sale(),
        sale(block="7"),
        sale("2012-02", None),
        sale("2012-03"),
    ]
    feed = [
        sale(price=270e3),
        sale(price=270e3),
        sale("2012-02", 990e3),
        sale("2012-03", 1.0),
    ]
    remapped_df = run("identifier_remap_after_feed", raw, feed).select(
        "record_id", "old_identifier", "new_identifier"
    )
    expected = [
        ("r0", "S0192301A", "S0192501A"),
        ("r2", "S0072301A", "S0072501A"),
        ("r3", None, "S0199902A"),
    ]
    assert_same_rows(remapped_df.collect(), expected)


def test_source_reissue_diff(run):
    old = [
        sale(block="same", price=None),
        sale(block="gone"),
        sale(block="dearer", price=None),
        sale(block=None),
    ]
    new = [
        sale(block="same", price=None, remaining_lease=70),
        *(sale(block=b) for b in ("new", "dearer", None, None)),
    ]
    diff_df = run("source_reissue_diff", source_4=old, source_4_reissue=new).select(
        "block", "change", "n_old", "n_new"
    )
    expected = [
        ("gone", "removed", 1, 0),
        ("new", "added", 0, 1),
        ("dearer", "repriced", 1, 1),
    ]
    assert_same_rows(diff_df.collect(), [*expected, (None, "recounted", 1, 2)])


def test_source_overlap(run):
    sales = [
        sale(price=1),
        sale(price=5),
        sale(price=8, tabling_version=3),
        sale("2012-02"),
        sale("2012-03"),
    ]
    result_df = run("source_overlap", [*sales, sale("2012-03", tabling_version=3)])
    assert_same_rows(result_df.collect(), [("2,3", 2, 5, 1, 3.0), ("2", 1, 1, 0, 0.0)])


def test_reported_lease_audit(run):
    changes = [
        {"remaining_lease": 72},
        {"remaining_lease": 75},
        {"lease_commence_date": 2013},
        {"month": "2012/01"},
    ]
    result_df = run(
        "reported_lease_audit",
        [*(sale(remaining_lease=99) | change for change in changes), sale()],
    )
    expected = [
        ("r0", 72, 73, -1, "consistent"),
        ("r1", 75, 73, 2, "mismatch"),
        ("r2", 99, 100, -1, "sold_before_lease"),
        ("r3", 99, None, None, "unknown"),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_learn_domains(run):
    result_df = run(
        "learn_domains",
        [sale(flat_model=model) for model in ("Slab", "Slab", "slab", "", None)],
    )
    expected = [
        ("", 1, "unlisted", 1),
        ("Slab", 2, "listed", 2),
        ("Tower", 0, "unused", 3),
        ("slab", 1, "unlisted", 4),
    ]
    assert_same_rows(
        result_df.where("column_name = 'flat_model'").drop("column_name").collect(),
        expected,
    )


def test_format_shapes(run):
    result_df = run(
        "format_shapes",
        [sale(block=block) for block in ("19A", "07B", "19A", "é x１", "", None)],
    )
    expected = [
        ("99A", 3, 2, 0.6, "07B"),
        ("é a１", 1, 1, 0.2, "é x１"),
        ("", 1, 1, 0.2, ""),
    ]
    assert_same_rows(
        result_df.where("column_name = 'block'").drop("column_name").collect(), expected
    )


def test_audit_categoricals(run):
    blocks = ["19a", " 19A ", "É", "é", "-1.5", "-1.5", "2012-01-99", "2012-13", None]
    result_df = run(
        "audit_categoricals", [sale(block=block, town=None) for block in blocks]
    )
    expected = [
        ("block", 8, 7, False, 6, 1, 2 / 8, 1 / 8),
        ("record_id", 9, 9, True, 9, 0, 0.0, 0.0),
        ("town", 0, 0, False, 0, 0, None, None),
    ]
    assert_same_rows(
        result_df.where("column_name IN ('block', 'record_id', 'town')").collect(),
        expected,
    )


def test_profile_interactions(run):
    points = [(0.0, 10), (4.9, 10), (5.0, 20), (100.0, 30), (None, 50)]
    result_df = run(
        "profile_interactions",
        [sale(price=price, floor_area_sqm=area) for area, price in points],
    )
    bins_df = result_df.where(
        "column_a = 'floor_area_sqm' AND column_b = 'resale_price'"
    ).select("bin_a", "bin_b", "n")
    assert_same_rows(bins_df.collect(), [(0, 0, 2), (1, 5, 1), (19, 10, 1)])


def test_building_lease_register(run):
    building_sales = [
        sale(),
        sale("2012-02", lease_commence_date=1900),
        sale("2012-03", lease_commence_date=None),
    ]
    other_sales = [
        sale(block="7"),
        sale(block=None),
        sale("no month"),
        sale(block="7", price=1.0),
    ]
    result_df = run("building_lease_register", building_sales + other_sales).drop(
        "town", "street_name", "block", "lease_commence_year"
    )
    statuses = ("agrees", "conflict", "missing")
    resolved_rows = [
        (f"r{n}", 3, 1986, status, "58 years, 4 months")
        for n, status in enumerate(statuses)
    ]
    unresolved_rows = [
        ("r3", 1, None, "unsettled", None),
        ("r4", 0, None, "no_building", None),
    ]
    assert_same_rows(result_df.collect(), resolved_rows + unresolved_rows)


@pytest.mark.parametrize("factor", [1, 2])
def test_like_for_like_price_index(run, factor):
    low_price_sales = [
        sale("2012-01", 100),
        sale("2012-02", 110),
        sale("2012-02", 0, floor_area_sqm=1.0),
    ]
    high_price_sales = [
        sale("2012-02", 440 * factor, block="7"),
        sale("2012-03", 660 * factor, block="7"),
    ]
    result_df = run(
        "like_for_like_price_index",
        [*low_price_sales, *high_price_sales, sale("2012-04", 50, block="1")],
    )
    expected = [
        ("2012-01", 1, 1, 100.0, 100.0),
        ("2012-02", 2, 2, 110.0, 220 * factor**0.5),
        ("2012-03", 1, 1, 165.0, 660.0 * factor),
        ("2012-04", 1, 0, None, 50.0),
    ]
    assert_same_rows(result_df.collect(), expected)
