import hashlib
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, lit, struct

from recordlake.functions import months, text
from recordlake.functions.digests import key_hash, sha256_hex
from recordlake.functions.lease import (
    is_lease_expired,
    remaining_lease_months,
    remaining_lease,
)
from recordlake.functions.numbers import equal_width_bin, rounded_mean
from tests.builders import single_column_frame, frame, values


def apply(spark, dtype, inputs, expression):
    return values(single_column_frame(spark, dtype, inputs).select(expression))


def test_digit_code_pads_and_truncates(spark):
    cases = {
        "19": "019",
        "10A": "010",
        "1234": "123",
        "A1B2": "012",
        "ABC": "000",
        "１９": "000",
        "": "000",
        None: None,
    }
    assert apply(spark, "string", cases, text.digit_code("v")) == list(cases.values())


def test_leading_digits_never_use_scientific_notation(spark):
    cases = {230000.0: "23", 12e6: "12", 7.0: "7", -660.0: "-6", None: None}
    assert apply(spark, "double", cases, text.leading_digits("v")) == list(
        cases.values()
    )


def test_zero_pad_never_truncates(spark):
    assert apply(spark, "int", [7, 1234], text.zero_pad("v", 3)) == ["007", "1234"]


def test_normalization_affects_only_ascii_letters_and_spaces(spark):
    assert apply(spark, "string", ["  é   mill lane\t "], text.normalize_text("v")) == [
        "é MILL LANE\t"
    ]
    assert apply(spark, "string", ["07 To é９"], text.format_mask("v")) == ["99 Aa é９"]


def test_valid_month_requires_exact_format(spark):
    invalid_months = [
        "2012-13",
        "2012-00",
        "2012-1",
        "2012-01\n",
        " 2012-01",
        "2012-01-01",
        "２０１２-01",
        "",
    ]
    assert apply(
        spark, "string", ["2012-12", *invalid_months], months.is_valid_month("v")
    ) == [True] + [False] * len(invalid_months)
    assert apply(spark, "string", invalid_months, months.to_month_index("v")) == [
        None
    ] * len(invalid_months)


def test_month_index_round_trip(spark):
    inputs = ["0001-01", "1999-12", "2000-01", "9999-12"]
    assert (
        apply(
            spark, "string", inputs, months.from_month_index(months.to_month_index("v"))
        )
        == inputs
    )


def test_period_parts(spark):
    parts = (
        single_column_frame(spark, "string", ["2013-07", "Jul 2013"])
        .withColumns(months.period_parts("v"))
        .collect()
    )
    assert parts == [
        ("2013-07", date(2013, 7, 1), 2013, "07"),
        ("Jul 2013", None, None, None),
    ]


@pytest.mark.parametrize("first, last", [("2012-1", "2013-01"), ("2013-01", "2012-12")])
def test_period_rejects_malformed_or_reversed_bounds(first, last):
    with pytest.raises(ValueError):
        months.Period(first, last)


def test_to_utc_date_ignores_session_time_zone(either_spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, timezone.utc)
        for year in (1969, 2016)
    ]
    assert apply(either_spark, "timestamp", timestamps, months.to_utc_date("v")) == [
        date(1969, 12, 31),
        date(2016, 12, 31),
    ]


@pytest.mark.parametrize(
    "as_of, calendar, year_end",
    [
        (date(2026, 1, 31), "58 years, 11 months", "58 years, 10 months"),
        (date(2026, 7, 1), "58 years, 6 months", "58 years, 4 months"),
        (date(2026, 7, 17), "58 years, 5 months", "58 years, 4 months"),
        (date(2026, 12, 15), "58 years, 0 months", "58 years, -1 months"),
        (date(2090, 7, 17), "0 years, 0 months", "-6 years, 4 months"),
    ],
)
def test_remaining_lease_in_both_modes(spark, as_of, calendar, year_end):
    assert apply(spark, "long", [1986, None], remaining_lease("v", as_of)) == [
        calendar,
        None,
    ]
    assert apply(
        spark, "long", [1986, None], remaining_lease("v", as_of, mode="year_end")
    ) == [year_end, None]


def test_lease_expires_on_january_first(spark):
    expiry_date = date(2085, 1, 1)
    day_before = date(2084, 12, 31)
    assert apply(spark, "long", [1986, 1987], is_lease_expired("v", expiry_date)) == [
        True,
        False,
    ]
    assert apply(
        spark,
        "long",
        [1986],
        struct(
            is_lease_expired("v", day_before), remaining_lease_months("v", day_before)
        ),
    ) == [(False, 0)]


def test_unknown_lease_mode_is_rejected(spark):
    with pytest.raises(ValueError):
        remaining_lease("v", date(2026, 1, 1), mode="lunar")


def test_sha256_hex_hashes_utf8_bytes(spark):
    digests = apply(spark, "string", ["S0192301A", None], sha256_hex("v"))
    assert digests == [
        "448f39f057bbe98860987d8d529913af05548f08fb3395021ed5105d324dd993",
        None,
    ]
    salted_digest = hashlib.sha256("pinchS0192301É".encode()).hexdigest()
    assert apply(spark, "string", ["S0192301É"], sha256_hex("v", "pinch")) == [
        salted_digest
    ]


def test_key_hash_distinguishes_null_positions(spark):
    df = frame(
        spark, "a string, b string", [("x", None), (None, "x"), ("x", ""), (None, None)]
    )
    assert len(set(values(df.select(key_hash(["a", "b"]))))) == 4


@pytest.mark.parametrize(
    "prices, mean",
    [
        ([299_999.0, 300_000.0], 300_000),
        ([2.0, 3.0, None], 3),
        ([-2.0, -3.0], -3),
        ([0.1] * 9 + [4.1], 1),
        ([1.0, 1.0, 2.0], 1),
        ([229_999.4999996], 229_999),
        ([3e18, 1.0], 1_500_000_000_000_000_001),
        ([None], None),
    ],
)
def test_rounded_mean_rounds_half_away_from_zero(spark, prices, mean):
    assert apply(spark, "double", prices, rounded_mean("v")) == [mean]


@pytest.mark.parametrize("price", [1e19, -1e300, float("inf"), float("nan")])
def test_rounded_mean_raises_on_out_of_range_or_non_finite_price(spark, price):
    with pytest.raises(Exception, match="exact mean"):
        apply(spark, "double", [1.0, price], rounded_mean("v"))


def test_equal_width_bin_includes_maximum_and_handles_zero_width_range(spark):
    bin_expr, zero_width_bin_expr = (
        equal_width_bin(col("v"), lit(0.0), lit(high), 5) for high in (10.0, 0.0)
    )
    assert apply(spark, "double", [0.0, 1.99, 2.0, 10.0, None], bin_expr) == [
        0,
        0,
        1,
        4,
        None,
    ]
    assert apply(spark, "double", [0.0], zero_width_bin_expr) == [0]
