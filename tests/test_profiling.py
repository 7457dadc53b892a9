"""Test profiling and rule proposals, including on tables unrelated to the resale schema."""

import json
import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from recordlake.operators.rules import failure_cases
from recordlake.profiling import pairs
from recordlake.profiling.columns import profile_columns
from recordlake.profiling.counts import count_values
from recordlake.profiling.proposals import (
    ProposalPolicy,
    accept_proposals,
    propose_rules,
)
from recordlake.profiling.report import REPORT_SUBJECTS, unpivot_profile, write_profile
from recordlake.queries import inputs, profiles, profiles_sql, validation
from tests.builders import single_column_frame, frame, collect_as_dict, values
from tests.comparison import assert_same_rows, connect

READINGS = [
    (1, "north", "a 🏠 a", 1.0, 10, date(2020, 1, 1), None),
    (2, "north", "b", 2.0, 20, date(2020, 1, 1), None),
    (3, "south", "", 3.0, 30, None, None),
    (4, "south", " c", 10.0, 40, date(2020, 1, 2), None),
    (5, "south", None, float("nan"), 0, None, None),
    (6, "south", None, float("nan"), 0, None, None),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    df = frame(
        spark,
        "id int, site string, note string, level double, n long, day date, unused int",
        READINGS,
    )
    return write_profile(df, str(tmp_path_factory.mktemp("profile")), "id")


def test_profile_includes_all_reports(report):
    assert set(report) == {*REPORT_SUBJECTS, "duplicate_rows"}
    assert report["duplicate_rows"].select("first_id", "n_copies").collect() == [(5, 2)]


def test_unpivoted_profile_has_expected_metrics(report):
    rows = unpivot_profile(report).collect()
    metrics = {row[:3]: row.text if row.number is None else row.number for row in rows}
    assert len(metrics) == len(rows)
    expected = {
        ("overview", "", "missing_cells"): 11,
        ("overview", "", "duplicate_rows"): 1,
        ("columns", "day", "max_text"): "2020-01-02",
        ("values", "site / common / 1", "text_value"): "south",
        ("numeric", "level", "n_missing"): 2,
        ("numeric", "level", "mad"): 1.0,
        ("numeric", "level", "skewness"): 1.0182337649,
        ("numeric", "unused", "n"): 0,
        ("histograms", "level / 49", "n"): 1,
        ("text_lengths", "note", "max_length"): 5,
        ("text_lengths", "note", "n_padded"): 1,
        ("text_tokens", "note / word / a", "n_occurrences"): 2,
        ("text_tokens", "note / word / a", "n_rows"): 1,
        ("text_tokens", "note / char / 🏠", "n_rows"): 1,
        ("missing_patterns", "day,note,unused", "n_rows"): 2,
        ("rank_correlations", "level / n", "spearman"): 1.0,
        ("rank_correlations", "level / unused", "n"): 0,
        ("associations", "note / site", "cramers_v"): 1.0,
        ("alerts", "id / unique", "measure"): 6,
        ("alerts", "n / zeros", "measure"): 1 / 3,
    }
    assert {key: metrics[key] for key in expected} == pytest.approx(expected)


def test_full_profile_of_sample_tables(spark, small_tables):
    metrics_df = profiles.full_profile_report(spark, small_tables)
    assert set(values(metrics_df.select("report").distinct())) == set(REPORT_SUBJECTS)
    measures = "COLUMNS(* EXCLUDE column_name)"
    wide_sql = f"SELECT column_name, {measures}::DOUBLE FROM ({profiles_sql.ALL_NUMBER_STATISTICS})"
    with connect(small_tables) as connection:
        expected = connection.sql(f"UNPIVOT ({wide_sql}) ON {measures}").fetchall()
    assert_same_rows(
        metrics_df.filter("report = 'numeric'")
        .select("subject", "measure", "number")
        .collect(),
        expected,
    )


def test_associations_include_high_cardinality_columns(spark, tmp_path):
    df = spark.range(1_500).selectExpr("string(id) AS street", "string(id % 3) AS town")
    assert values(write_profile(df, str(tmp_path))["associations"], "cramers_v") == [
        pytest.approx(1)
    ]


def test_distinct_count_preserves_large_integer_precision(spark):
    counts = count_values(single_column_frame(spark, "long", [2**62, 2**62 + 1]))
    assert profile_columns(counts).first().n_distinct == 2


def test_constant_column_has_null_correlation_and_association(spark):
    df = frame(spark, "a int, b int", [(1, 5), (2, 5), (3, None)])
    assert pairs.rank_correlations(df, ["b", "a"]).collect() == [("a", "b", 2, None)]
    assert pairs.associations(df, ["b", "a"]).collect() == [
        ("a", "b", 2, 2, 1, None, None)
    ]


def test_proposals_distinguish_patterned_categorical_and_free_text_columns(spark):
    colours = ["red", "green", "blue"]
    rows = [
        (
            f"[{n:03}].{n % 10}",
            colours[n % 3],
            f"remark {'x' * n}",
            n if n % 2 else None,
        )
        for n in range(400)
    ]
    # These invalid rows are synthetic test data.
    rows += [
        ("7", "Red ", None, None),
        ("[123].4", "gren", "", None),
        *[("[123].4", "n/a", "", None)] * 6,
    ]
    candidates_df = propose_rules(
        count_values(
            frame(spark, "code string, colour string, remark string, rare int", rows)
        )
    )
    withheld = collect_as_dict(
        candidates_df.filter(
            "column_name IN ('remark', 'rare') AND withheld IS NOT NULL"
        ),
        "rule",
        "withheld",
    )
    assert set(withheld) == {"not_null", "pattern", "membership"}
    proposals_df = candidates_df.filter("withheld IS NULL")
    assert sorted(values(proposals_df.filter("rule = 'not_null'"))) == [
        "code",
        "colour",
        "remark",
    ]
    value_rules = {
        row.column_name: row
        for row in proposals_df.filter("rule <> 'not_null'").collect()
    }
    assert set(value_rules) == {"code", "colour"}
    assert (value_rules["code"].parameter, value_rules["code"].n_failing) == (
        r"\[[0-9]{3}\]\.[0-9]{1}",
        1,
    )
    assert (
        json.loads(value_rules["colour"].parameter),
        value_rules["colour"].n_failing,
    ) == (sorted(colours), 8)


def test_accepted_proposals_match_reported_failure_counts(spark, medium_tables):
    candidates_df = validation.propose_validation_rules(spark, medium_tables)
    proposals_df = candidates_df.filter("withheld IS NULL")
    assert collect_as_dict(
        proposals_df.filter("rule <> 'not_null' AND column_name <> 'block'"),
        "column_name",
        "rule",
    ) == {
        **dict.fromkeys(["month", "storey_range"], "pattern"),
        **dict.fromkeys(["town", "flat_type", "flat_model"], "membership"),
    }
    assert "remaining_lease" not in values(proposals_df)
    failures_df = failure_cases(
        inputs.read_raw_sales(spark, medium_tables),
        accept_proposals(candidates_df),
        "record_id",
    )
    expected_df = proposals_df.filter(col("n_failing") > 0).select(
        "column_name", "rule", "n_failing"
    )
    assert_same_rows(
        failures_df.groupBy("column_name", "check_name").count().collect(),
        expected_df.collect(),
    )


def test_proposals_allow_rare_valid_values_and_reject_invalid_months(
    spark, sample_tables
):
    data_dir = f"{sample_tables}/sf0.1"
    proposals_df = validation.propose_validation_rules(spark, data_dir).filter(
        "parameter IS NOT NULL"
    )
    parameters = collect_as_dict(proposals_df, "column_name", "parameter")
    assert re.fullmatch(parameters["month"], "2013-12") and not re.fullmatch(
        parameters["month"], "2013-13"
    )
    observed = (
        validation.learn_domains(spark, data_dir).filter("status = 'listed'").collect()
    )
    for column in ("town", "flat_type", "flat_model"):
        listed = {row.value for row in observed if row.column_name == column}
        proposed = json.loads(parameters[column])
        assert listed <= set(proposed) and len(set(proposed) - listed) <= 3


def test_membership_rule_exceeding_max_values_is_withheld_with_reason(spark):
    counts = count_values(
        single_column_frame(spark, "string", ["red", "green", "blue"] * 9)
    )
    membership = (
        propose_rules(counts, ProposalPolicy(max_values=2))
        .filter("rule = 'membership'")
        .first()
    )
    assert membership.parameter is None and membership.withheld.startswith("3 values")
