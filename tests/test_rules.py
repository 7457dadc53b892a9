import pytest

from recordlake.operators import rules
from recordlake.operators.rule_sets import build_rules
from recordlake.plans.lake import Lake
from recordlake.plans.validation import (
    COMPLETE_RULES,
    INJECTED_FAULTS,
    run_fault_injection,
    build_sale_rules,
)
from recordlake.sources.zones import read_zone
from tests.builders import dictionary_frame, collect_as_dict, raw_frame, values
from tests.comparison import assert_same_rows

# The invalid values are synthetic test data.
CHANGES = [
    {"storey_range": "09 TO 07"},
    {"month": "2012-01\n", "town": "alder"},
    {"flat_model": None},
    {"storey_range": "1 TO 3"},
    {"town": "ÉGLANTINE"},
    {"block": None},
]


@pytest.fixture(params=["short", "long"])
def checks(request, either_spark):
    """Build the same rules from a dictionary small enough to inline and from one that requires a lookup join."""
    dictionary_df = dictionary_frame(either_spark)
    if request.param == "long":
        padding_df = either_spark.range(rules.MAX_INLINE_VALUES).selectExpr(
            "'town'", "concat('T', id)", "NULL"
        )
        dictionary_df = dictionary_df.union(padding_df)
    sale_rules = build_sale_rules(dictionary_df)
    assert any(rule.lookup is not None for rule in sale_rules) == (
        request.param == "long"
    )
    return sale_rules


def test_each_invalid_row_is_rejected_once_and_each_failure_reported_once(
    either_spark, checks
):
    sales_df = raw_frame(either_spark, *CHANGES)
    split = rules.split_valid(sales_df, checks)
    assert split.kept.columns == sales_df.columns
    assert sorted(values(split.kept)) == ["r0", "r5"]
    expected_reasons = {
        "r1": "month,town",
        "r2": "flat_model",
        "r3": "storey_range",
        "r4": "town",
    }
    assert (
        collect_as_dict(split.rejected, "record_id", "reject_reason")
        == expected_reasons
    )
    assert_same_rows(
        rules.failure_cases(sales_df, checks, "record_id").collect(),
        [
            ("r1", "month", "pattern", "2012-01\n"),
            ("r1", "town", "membership", "alder"),
            ("r2", "flat_model", "not_null", None),
            ("r3", "storey_range", "pattern", "1 TO 3"),
            ("r4", "town", "membership", "ÉGLANTINE"),
        ],
    )
    assert rules.failure_summary(sales_df, checks).filter(
        "column_name = 'all'"
    ).collect() == [("all", 6, 5, 1, 4, 4 / 6)]


def test_complete_rules_require_additional_columns(spark):
    split = rules.split_valid(
        raw_frame(spark, *CHANGES), build_rules(COMPLETE_RULES, dictionary_frame(spark))
    )
    assert values(split.kept) == ["r0"]


def test_empty_dictionary_fails_all_membership_checks(spark):
    split = rules.split_valid(
        raw_frame(spark, {}), build_sale_rules(dictionary_frame(spark).limit(0))
    )
    assert values(split.rejected, "reject_reason") == ["flat_model,flat_type,town"]


def test_fault_injection_corrupts_five_distinct_valid_rows(spark, tmp_path):
    zone = Lake(spark, str(tmp_path)).zone("failed_validation")
    faults = run_fault_injection(
        raw_frame(spark, {"month": "never"}, *[{}] * 6), zone, seed=1
    ).collect()
    assert {row.column_name: row.bad_value for row in faults} == INJECTED_FAULTS
    assert {
        (row.caught, row.rejected_before, row.rejected_after) for row in faults
    } == {(True, 1, 6)}
    stored_reasons = collect_as_dict(
        read_zone(spark, zone), "record_id", "reject_reason"
    )
    assert stored_reasons == {"r0": "month"} | {
        row.record_id: row.column_name for row in faults
    }


def test_fault_injection_reports_undetected_fault(spark, tmp_path):
    sales_df = raw_frame(spark, *[{"town": INJECTED_FAULTS["town"]}] * 5)
    faults_df = run_fault_injection(
        sales_df, Lake(spark, str(tmp_path)).zone("failed_validation"), seed=1
    )
    assert values(faults_df.filter("NOT caught")) == ["town"]


def test_fault_injection_requires_five_valid_rows(spark, tmp_path):
    zone = Lake(spark, str(tmp_path)).zone("failed_validation")
    assert (
        run_fault_injection(
            raw_frame(spark, *[{}] * 4, {"town": None}), zone, seed=1
        ).collect()
        == []
    )
