"""Validation rules for sales, and a fault injection check that verifies they reject invalid values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, split

from recordlake.functions.months import MONTH_PATTERN
from recordlake.operators.domains import learn_domains
from recordlake.operators.frames import REJECT_REASON, create_literal_df
from recordlake.operators.rule_sets import RuleSpec, build_rules
from recordlake.operators.rules import (
    Rule,
    sample_fault_targets,
    inject_faults,
    split_valid,
)
from recordlake.plans.schema import CATEGORY_COLUMNS, RECORD_ID, SALE_TYPES, schema_of
from recordlake.sources.zones import Zone, read_zone, write_zone
from recordlake.workspace import pin

# Required formats. The two floors of a storey range may appear in either order.
FORMATS = {"month": MONTH_PATTERN, "storey_range": "[0-9]{2} TO [0-9]{2}"}
CHECKED_COLUMNS = (*FORMATS, *CATEGORY_COLUMNS)
CHECKED_SCHEMA = schema_of({name: SALE_TYPES[name] for name in CHECKED_COLUMNS})
# Only one source reports the remaining lease, so a row is complete without it.
OPTIONAL_COLUMNS = ("remaining_lease",)

# Two pattern checks, three membership checks, and not-null checks on those five columns. Values are not
# trimmed or normalised first, so extra whitespace or different casing fails validation.
STANDARD_RULES = (
    *(RuleSpec(column, "not_null") for column in CHECKED_COLUMNS),
    *(RuleSpec(column, "pattern", pattern) for column, pattern in FORMATS.items()),
    *(RuleSpec(column, "membership") for column in CATEGORY_COLUMNS),
)
# The standard rules, plus not-null checks on the other columns that every source reports.
COMPLETE_RULES = (
    *STANDARD_RULES,
    *(
        RuleSpec(column, "not_null")
        for column in SALE_TYPES
        if column not in (*CHECKED_COLUMNS, *OPTIONAL_COLUMNS)
    ),
)
RULE_SETS = {"standard": STANDARD_RULES, "complete": COMPLETE_RULES}

# The invalid value injected into each checked column.
INJECTED_FAULTS = {
    "month": "2025 January",
    "town": "Taman Mount Austin",
    "flat_type": "Maisonette",
    "flat_model": "Model-a",
    "storey_range": "Higher Floor",
}
_FAULT_RESULT_TYPES = {
    "column_name": "string",
    "bad_value": "string",
    RECORD_ID: "string",
    "caught": "boolean",
    "rejected_before": "bigint",
    "rejected_after": "bigint",
}


def build_sale_rules(dictionary: DataFrame) -> list[Rule]:
    return build_rules(STANDARD_RULES, dictionary)


def run_fault_injection(raw: DataFrame, rejected_zone: Zone, seed: int) -> DataFrame:
    """Corrupt one field in each of five valid rows, validate the whole table, and report which faults were caught.

    Allowed values are learned before injection. Rejected rows of the corrupted table are written to
    ``rejected_zone`` and read back to compute the results. ``raw`` is not modified.
    """
    rules = build_sale_rules(pin(learn_domains(raw, CATEGORY_COLUMNS)))
    baseline = split_valid(raw, rules)
    targets = sample_fault_targets(
        baseline.kept, list(INJECTED_FAULTS), seed, RECORD_ID
    )
    write_zone(
        split_valid(
            inject_faults(raw, INJECTED_FAULTS, targets, RECORD_ID), rules
        ).rejected,
        rejected_zone,
    )

    rejected_df = read_zone(raw.sparkSession, rejected_zone)
    injected_df = rejected_df.filter(col(RECORD_ID).isin(list(targets.values())))
    reasons_by_id = dict(
        injected_df.select(RECORD_ID, split(REJECT_REASON, ",")).collect()
    )
    rejected_counts = (baseline.rejected.count(), rejected_df.count())
    results = (
        (
            column,
            INJECTED_FAULTS[column],
            row_id,
            column in reasons_by_id.get(row_id, ()),
            *rejected_counts,
        )
        for column, row_id in targets.items()
    )
    return create_literal_df(raw.sparkSession, results, _FAULT_RESULT_TYPES)
