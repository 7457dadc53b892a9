import pytest
from pyspark.sql import functions as F

from recordlake.operators import dedup
from tests.builders import frame, collect_as_dict, values

ROWS = [
    ("b", "x", 300.0),
    ("a", "x", 300.0),
    ("c", "x", 200.0),
    ("d", "x", None),
    ("e", None, None),
    ("f", None, -5.0),
    ("g", "unpriced", None),
    ("h", "", 1.0),
]


@pytest.fixture
def table(either_spark):
    return frame(either_spark, "id string, k string, price double", ROWS).repartition(3)


@pytest.fixture
def rank(spark):
    return dedup.descending_rank_key("price", "id")


def test_keeps_highest_price_and_breaks_ties_by_lowest_id(table, rank):
    split = dedup.dedup_keep_best(table, ["k"], rank)
    assert sorted(values(split.kept)) == ["a", "f", "g", "h"]
    assert collect_as_dict(split.rejected, "id", "reject_reason") == dict.fromkeys(
        "bcde", "duplicate_key"
    )
    assert sorted(dedup.deduplicate_by_rank(table, ["k"], rank).collect()) == sorted(
        split.kept.collect()
    )
    assert dedup.dedup_keep_best(split.kept, ["k"], rank).rejected.isEmpty()


def test_adds_best_row_id_to_every_row(table, rank):
    best_row_ids = collect_as_dict(
        dedup.with_best_row_id(table, ["k"], rank, "winner"), "id", "winner"
    )
    assert best_row_ids == dict(zip("abcdefgh", "aaaaffgh"))


def test_keep_max_ties_retains_ties_and_rejects_null_prices(table):
    split = dedup.keep_max_ties(table, ["k"], "price")
    assert sorted(values(split.kept)) == ["a", "b", "f", "h"]
    assert collect_as_dict(split.rejected, "id", "n_kept_in_key") == {
        "c": 2,
        "d": 2,
        "e": 1,
        "g": 0,
    }


def test_null_keys_are_duplicates_of_each_other(table):
    duplicates_df = dedup.find_duplicate_key_rows(table, ["k"], cheapest=F.min("price"))
    assert collect_as_dict(duplicates_df, "id", "nb_rows") == {
        **dict.fromkeys("abcd", 4),
        "e": 2,
        "f": 2,
    }
    assert set(values(duplicates_df, "cheapest")) == {200.0, -5.0}


def test_signed_zeros_are_the_same_key_in_both_dedup_functions(either_spark, rank):
    keys = [0.0] * 10 + [-0.0] + [float("nan")] * 2
    df = frame(
        either_spark,
        "id int, k double, price double",
        [(n, key, 1.0) for n, key in enumerate(keys)],
    )
    assert sorted(values(dedup.dedup_keep_best(df, ["k"], rank).kept)) == [0, 11]
    assert sorted(values(dedup.deduplicate_by_rank(df, ["k"], rank))) == [0, 11]
