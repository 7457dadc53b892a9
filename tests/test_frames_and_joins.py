import pytest
from pyspark.sql.functions import col

from recordlake.functions.months import Period
from recordlake.operators import frames, joins
from tests.builders import single_column_frame, frame, values
from tests.comparison import assert_same_rows


def test_filter_by_period_is_inclusive_and_drops_malformed_months(spark):
    months_df = single_column_frame(
        spark,
        "string",
        ["2011-12", "2012-01", "2013-13", "2014-05 ", "2016-12", "2017-01", None],
    )
    assert values(
        frames.filter_by_period(months_df, "v", Period("2012-01", "2016-12"))
    ) == ["2012-01", "2016-12"]


def test_reshape_selects_drops_and_renames(spark):
    df = frame(spark, "a int, b int, c int", [(1, 2, 3)])
    assert frames.reshape_columns(
        df, keep=["c", "b", "a"], drop=["b"], rename={"a": "z"}
    ).columns == ["c", "z"]
    assert frames.reshape_columns(df).columns == df.columns


def test_only_null_counts_as_missing(spark):
    rows = [(1, "", float("nan"), None), (2, None, 1.0, 1), (3, "x", None, 1)]
    df = frame(spark, "id int, text string, number double, optional int", rows)
    assert values(frames.drop_incomplete(df, ["optional"])) == [1]
    assert values(frames.non_null_values(df, "text")) == ["", "x"]


def test_split_by_routes_null_condition_to_rejected(spark):
    split = frames.split_by(
        single_column_frame(spark, "int", [1, -1, None]), col("v") > 0, "not_positive"
    )
    assert split.kept.collect() == [(1,)]
    assert split.rejected.collect() == [(-1, "not_positive"), (None, "not_positive")]
    assert values(split.flagged(), "kept") == [True, False, False]


def test_create_literal_df_handles_types_nulls_and_empty_input(spark):
    column_types = {"name": "string", "n": "bigint"}
    rows = [('"é"\n', 2**60), (None, None)]
    assert frames.create_literal_df(spark, rows, column_types).collect() == rows
    assert frames.create_literal_df(spark, [], column_types).count() == 0


def test_attach_replaces_columns_and_matches_null_keys(either_spark):
    df = frame(either_spark, "k string, v int", [("a", 1), (None, 2), ("", 3)])
    lookup_df = frame(
        either_spark, "k string, v string", [("a", "A"), (None, "null"), ("z", "Z")]
    )
    for attach in (joins.attach_columns, joins.attach_summary):
        assert_same_rows(
            attach(df, lookup_df, ["k"]).collect(),
            [("a", "A"), (None, "null"), ("", None)],
        )


def test_restrict_keeps_every_listed_key(spark):
    df = frame(spark, "k int, v string", [(1, "one"), (2, "two")])
    keys_df = frame(spark, "k int, tag string", [(2, "b"), (3, "c")])
    assert_same_rows(
        joins.restrict_to_keys(df, keys_df, ["k"]).collect(),
        [(2, "two", "b"), (3, None, "c")],
    )


def test_find_removed_rows_returns_filtered_out_rows(spark):
    before_df = single_column_frame(spark, "int", [1, 2, 2, None])
    assert values(
        joins.find_removed_rows(
            before_df, before_df.filter("v = 1 OR v IS NULL"), ["v"]
        )
    ) == [2, 2]


def test_join_on_keys_rejects_full_outer_join(spark):
    df = single_column_frame(spark, "int", [1])
    with pytest.raises(ValueError):
        joins.join_on_keys(df, df, ["v"], "full")
