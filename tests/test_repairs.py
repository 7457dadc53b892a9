"""Test repairs of rejected sales. All invalid values defined here are synthetic."""

from recordlake.plans.repairs import repair_sales
from recordlake.plans.validation import CHECKED_COLUMNS
from recordlake.queries import inputs, validation
from tests.builders import SALE, dictionary_frame, raw_frame

# Format and spelling variants of the values in SALE.
REPAIRABLE_VALUES = {
    "month": ["2012/01", "2012-1", "2012-01-31", "Jan 2012", " 2012-01\n"],
    "storey_range": ["7 TO 9", "07-09", "07  to 09\n"],
    "town": ["alder ", "ALDR", "ALDER "],
    "flat_type": ["3 bed", "3 BEDS"],
    "flat_model": ["SLAB"],
}
UNREPAIRABLE_VALUES = {
    "month": ["2012-13", "12-01", "Jan", "", None],
    "storey_range": ["PODIUM", "100 TO 102", None],
    "town": ["UNKNOWN", "ALPER", None],
    "flat_type": ["5 BED", "BED", "33 BED", ""],
}


def make_invalid_overrides(values_by_column):
    return [
        {column: value}
        for column, invalid_values in values_by_column.items()
        for value in invalid_values
    ]


def test_repairs_formatting_errors_and_typos(either_spark):
    overrides = [
        *make_invalid_overrides(REPAIRABLE_VALUES),
        {"town": "alder", "month": "2012/1"},
    ]
    repaired = repair_sales(
        raw_frame(either_spark, *overrides), dictionary_frame(either_spark)
    ).collect()
    assert len(repaired) == len(overrides)
    for row in repaired:
        assert row.passed and {column: row[column] for column in SALE} == SALE
        assert row.repaired_columns == ",".join(
            sorted(overrides[int(row.record_id[1:])])
        )


def test_leaves_ambiguous_and_unrepairable_values_unchanged(spark):
    rejected_df = raw_frame(spark, *make_invalid_overrides(UNREPAIRABLE_VALUES))
    tied_match_df = spark.sql("SELECT 'town', 'ALTER', NULL")
    repaired_df = repair_sales(
        rejected_df, dictionary_frame(spark).union(tied_match_df)
    )
    assert sorted(repaired_df.select(*rejected_df.columns).collect()) == sorted(
        rejected_df.collect()
    )
    assert repaired_df.filter("passed OR repaired_columns <> ''").isEmpty()


def test_repairs_only_invalid_fields_in_sample_tables(spark, small_tables):
    originals = {
        row.record_id: row
        for row in inputs.build_flow(spark, small_tables).validation.rejected.collect()
    }
    repaired = validation.repair_quarantined_rows(spark, small_tables).collect()
    assert sorted(row.record_id for row in repaired) == sorted(originals)
    assert any(row.passed for row in repaired)
    for row in repaired:
        changed_columns = {
            column for column in SALE if row[column] != originals[row.record_id][column]
        }
        failed_columns = set(row.failed_columns.split(",")) & set(CHECKED_COLUMNS)
        assert sorted([*changed_columns, *failed_columns]) == row.reject_reason.split(
            ","
        )
