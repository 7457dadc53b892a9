from datetime import date

import pytest

from recordlake.operators import audits, changes, periods, summaries
from tests.builders import single_column_frame, frame, collect_as_dict, values
from tests.comparison import assert_same_rows


def test_key_multiplicity_reports_share_of_distinct_keys(spark):
    df = single_column_frame(spark, "string", ["x", "x", "y", None, None])
    assert_same_rows(
        summaries.key_multiplicity(df, ["v"]).collect(),
        [(1, 1, 1 / 3, False), (2, 2, 2 / 3, False)],
    )
    assert summaries.key_multiplicity(df.distinct(), ["v"]).collect() == [
        (1, 3, 1.0, True)
    ]


def test_frequency_table_assigns_same_rank_to_ties(spark):
    df = single_column_frame(spark, "string", ["x", "x", "", None, None])
    expected = [("x", 2, 0.4, 1), (None, 2, 0.4, 1), ("", 1, 0.2, 3)]
    assert_same_rows(summaries.frequency_table(df, ["v"]).collect(), expected)


def test_describe_column_handles_numeric_and_string_types(spark):
    stats_df = summaries.describe_column(
        single_column_frame(spark, "int", [1, 2, 3, 10, None]), "v"
    )
    assert stats_df.first() == pytest.approx(
        (4, 1, 1, 10, 4.0, (50 / 3) ** 0.5, 1.75, 2.5, 4.75)
    )
    assert summaries.describe_column(
        single_column_frame(spark, "string", ["b", None, "a"]), "v"
    ).collect() == [(2, 1, "a", "b")]


def test_calendar_spine_includes_missing_months(spark):
    months_df = single_column_frame(
        spark, "string", ["2011-12", "2012-01", "2012-03", "2012-03", "2019-13", None]
    )
    dates = [date(2011, 12, 1), date(2012, 1, 1), date(2012, 2, 1), date(2012, 3, 1)]
    assert values(periods.calendar_spine(months_df, "v")) == dates
    assert sorted(periods.period_gaps(months_df, "v").collect()) == list(
        zip(dates, [1, 1, 0, 2], [1, 1, None, 1])
    )
    assert sorted(periods.year_coverage(months_df, "v").collect()) == [
        (2011, 1, 1),
        (2012, 3, 2),
    ]


def test_calendar_is_empty_without_valid_months(spark):
    months_df = single_column_frame(spark, "string", ["soon", None])
    assert periods.period_gaps(months_df, "v").collect() == []
    assert periods.period_volume_stats(months_df, "v").collect() == [(0, *[None] * 9)]


def test_period_span_reports_overlap_and_skips_sources_without_months(spark):
    rows = [
        (1, "2011-11"),
        (1, "2012-01"),
        (2, "2011-12"),
        (2, "2012-02"),
        (3, None),
        (4, "2013-01"),
    ]
    spans_df = periods.period_span(
        frame(spark, "source int, month string", rows), "month", "source"
    )
    overlaps = spans_df.select("source", "months_after_previous", "n_overlap").collect()
    assert sorted(overlaps) == [
        (1, None, None),
        (2, -1, 1),
        (3, None, None),
        (4, None, None),
    ]


def test_row_ratio_and_count_reconciliation(spark):
    assert audits.row_ratio(spark.range(4), spark.range(3)).collect() == [(4, 3, 0.75)]
    assert audits.row_ratio(spark.range(0), spark.range(0)).collect() == [(0, 0, None)]
    assert audits.reconcile_counts(
        spark.range(4), spark.range(3), spark.range(1)
    ).collect() == [(4, 3, 1, True)]
    assert audits.reconcile_counts(spark.range(4), spark.range(3)).collect() == [
        (4, 3, 0, False)
    ]


def test_stage_reconciliation_flags_duplicate_and_unexpected_rows(spark):
    outputs = {"filters": [1, 2], "doubles": [1, 1], "invents": [1, 1, 9]}
    stages = {
        name: single_column_frame(spark, "int", ids) for name, ids in outputs.items()
    }
    report_df = audits.reconcile_stages(
        single_column_frame(spark, "int", [1, 2, 3]), stages, "v"
    )
    assert collect_as_dict(report_df, "stage", "balanced") == {
        "filters": True,
        "doubles": False,
        "invents": False,
    }


def test_row_and_key_counts_are_exact(spark):
    df = frame(spark, "a string, b string", [("x", None), (None, "x"), (None, "x")])
    assert audits.count_rows_and_keys(df, ["a", "b"]) == (3, 2)
    assert audits.count_rows_and_keys(df.distinct(), ["a", "b"]) == (2, 2)


def test_cross_group_hash_collision_appears_only_in_total_row(spark):
    df = frame(
        spark,
        "source int, plain string, digest string",
        [(1, "a", "same"), (2, "b", "same")],
    )
    assert_same_rows(
        audits.audit_hash_collisions(df, "plain", "digest", ["source"]).collect(),
        [(1, 1, 1, 1, True), (2, 1, 1, 1, True), (None, 2, 2, 1, False)],
    )
    assert audits.audit_hash_collisions(df.limit(0), "plain", "digest").collect() == [
        (0, 0, 0, True)
    ]


def test_row_crosswalk_matches_duplicates_in_position_order(either_spark):
    old_df = frame(
        either_spark, "at int, v string", [(9, None), (1, None), (5, None), (2, "gone")]
    )
    new_df = frame(either_spark, "at int, v string", [(4, None), (3, None), (1, "new")])
    assert_same_rows(
        changes.build_row_crosswalk(old_df, new_df, "at")
        .select("old_at", "new_at", "status")
        .collect(),
        [
            (1, 3, "matched"),
            (5, 4, "matched"),
            (9, None, "gone"),
            (2, None, "gone"),
            (None, 1, "new"),
        ],
    )
