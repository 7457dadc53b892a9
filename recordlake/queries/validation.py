"""Queries for validation failures, allowed-value dictionaries and lease checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordlake.operators import domains, rules
from recordlake.operators.frames import drop_incomplete
from recordlake.plans.leases import (
    audit_reported_leases,
    check_lease_years,
    lease_register,
    leases_as_of,
)
from recordlake.plans.repairs import repair_sales
from recordlake.plans.schema import CATEGORY_COLUMNS, RECORD_ID, SALE_TYPES, SOURCE
from recordlake.plans.validation import (
    OPTIONAL_COLUMNS,
    run_fault_injection,
    build_sale_rules,
)
from recordlake.profiling.counts import count_values
from recordlake.profiling.proposals import propose_rules
from recordlake.queries import inputs
from recordlake.sources.zones import write_and_read_back
from recordlake.workspace import pin_columnar


def validation_fault_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that each rule fires on the real table by injecting one invalid value into each of five random rows."""
    failed_zone = inputs.create_scratch_lake(spark).zone("failed_validation")
    return run_fault_injection(
        inputs.read_raw_sales(spark, data_dir), failed_zone, inputs.ROW_SEED
    )


def failure_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field that fails validation, with its record ID, the rule and the invalid value."""
    sale_rules = build_sale_rules(inputs.dictionary(spark, data_dir))
    return rules.failure_cases(
        inputs.read_raw_sales(spark, data_dir), sale_rules, RECORD_ID
    )


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing fields and failing rows, by column and by source."""
    sale_rules = build_sale_rules(inputs.dictionary(spark, data_dir))
    return rules.failure_summary(
        inputs.read_raw_sales(spark, data_dir), sale_rules, [SOURCE]
    )


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a missing value in any column other than the remaining lease."""
    return drop_incomplete(inputs.read_raw_sales(spark, data_dir), OPTIONAL_COLUMNS)


def propose_validation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose format, allowed-value and not-null rules from the data, counting the rows each would reject."""
    return propose_rules(
        count_values(inputs.read_raw_sales(spark, data_dir), list(SALE_TYPES))
    )


def learn_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the observed category values as a dictionary, and compare it with the publisher's."""
    learned_df = domains.learn_domains(
        inputs.read_raw_sales(spark, data_dir), CATEGORY_COLUMNS
    )
    stored_df = write_and_read_back(
        learned_df, inputs.output_path(spark, "learned_dictionary")
    )
    return domains.compare_domains(
        stored_df, inputs.dictionary(spark, data_dir), CATEGORY_COLUMNS
    )


def suggest_dictionary_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely dictionary match for each unlisted town, flat type or model."""
    sales_df = inputs.read_raw_sales(spark, data_dir)
    dictionary = inputs.dictionary(spark, data_dir)
    return domains.suggest_fixes(sales_df, dictionary, CATEGORY_COLUMNS)


def repair_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair simple formatting errors in rejected rows, and report which rows now pass validation."""
    flow = inputs.build_flow(spark, data_dir)
    return repair_sales(pin_columnar(flow.validation.rejected), flow.dictionary)


def remaining_lease_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flat's remaining lease in whole calendar years and months as of the run date, floored at zero."""
    return leases_as_of(
        inputs.read_raw_sales(spark, data_dir), inputs.SETTINGS.run_date
    )


def reported_lease_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reported remaining lease with the expected value, before cleaning overwrites it."""
    return audit_reported_leases(inputs.read_raw_sales(spark, data_dir))


def building_lease_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each building's majority lease year, and flag cleaned sales with a missing or conflicting year."""
    flow = inputs.build_flow(spark, data_dir)
    register_df = write_and_read_back(
        lease_register(flow.raw), inputs.output_path(spark, "lease_register")
    )
    return check_lease_years(flow.cleaned, register_df, inputs.SETTINGS)
