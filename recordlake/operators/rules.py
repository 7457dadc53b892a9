"""Row-level validation. Every rule is a predicate on one column, so a whole rule set runs in one scan.

A *dictionary* is a table of ``field_name`` and ``allowed_value``. Duplicate and null entries are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from recordlake.functions.columns import any_of, concat_matching_names
from recordlake.functions.text import is_full_match
from recordlake.operators.frames import Split, split_by
from recordlake.operators.joins import join_summary
from recordlake.operators.sampling import sample_n
from recordlake.workspace import MeasuredFrame, pin_and_measure

# A dictionary with more entries than this is joined as a lookup table instead of inlined in the query plan.
MAX_INLINE_VALUES = 1_000
_FAILURE_CASE_TYPE = (
    "struct<column_name: string, check_name: string, failure_value: string>"
)


@dataclass(frozen=True, eq=False)
class Rule:
    """A named check on one column. ``fails`` is never null, and a null value fails only `rule_not_null`.

    ``lookup``, if set, is a table of allowed values that must be joined before evaluating ``fails``.
    """

    column: str
    check: str
    fails: Column
    lookup: MeasuredFrame | None = None


def rule_not_null(column: str) -> Rule:
    return Rule(column, "not_null", isnull(column))


def rule_matches(column: str, pattern: str) -> Rule:
    """Build a rule requiring the whole value to match a Java regular expression."""
    return Rule(column, "pattern", isnotnull(column) & ~is_full_match(column, pattern))


def rule_in(column: str, domain: Collection[str] | DataFrame) -> Rule:
    """Build a rule requiring the value to be in ``domain``, a collection or single-column DataFrame of any size."""
    if isinstance(domain, DataFrame):
        match_flag = f"_listed_{uuid.uuid4().hex}"
        lookup = pin_and_measure(
            domain.toDF(column).distinct().withColumn(match_flag, lit(True))
        )
        return Rule(
            column, "membership", isnotnull(column) & isnull(match_flag), lookup
        )
    allowed = sorted(set(domain) - {None})
    return Rule(column, "membership", isnotnull(column) & ~col(column).isin(allowed))


def dictionary_entries(dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct, non-null entries for ``columns`` as ``column_name`` and ``value``."""
    entries = dictionary.selectExpr(
        "field_name AS column_name", "allowed_value AS value"
    )
    return entries.filter(
        col("column_name").isin(*columns) & isnotnull("value")
    ).distinct()


def dictionary_rules(dictionary: DataFrame, columns: Sequence[str]) -> list[Rule]:
    """Build one membership rule per column from the dictionary."""
    entries = dictionary_entries(dictionary, columns)
    collected = entries.take(MAX_INLINE_VALUES + 1)
    if len(collected) > MAX_INLINE_VALUES:
        return [
            rule_in(name, entries.filter(col("column_name") == name).select("value"))
            for name in columns
        ]
    return [
        rule_in(name, [row.value for row in collected if row.column_name == name])
        for name in columns
    ]


def with_validation_result(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``failed_columns`` (the failing column names in alphabetical order) and a ``passed`` flag."""
    failures = _failure_conditions_by_column(rules)
    return _join_lookups(df, rules).select(
        *df.columns,
        concat_matching_names(failures).alias("failed_columns"),
        (~any_of(failures.values())).alias("passed"),
    )


def split_valid(df: DataFrame, rules: Sequence[Rule]) -> Split:
    """Split valid from rejected rows. Each rejected row appears once, with its failing columns as the reason."""
    split = split_by(
        with_validation_result(df, rules), col("passed"), col("failed_columns")
    )
    return Split(split.rows.drop("failed_columns", "passed"))


def failure_cases(df: DataFrame, rules: Sequence[Rule], id_column: str) -> DataFrame:
    """Return one row per rule violation, with the row id, column name, check name and failing value."""

    def build_case(rule: Rule) -> Column:
        return when(
            rule.fails,
            struct(lit(rule.column), lit(rule.check), col(rule.column).cast("string")),
        )

    invalid_df = _join_lookups(df, rules).filter(any_of(rule.fails for rule in rules))
    cases = array(*map(build_case, rules)).cast(f"array<{_FAILURE_CASE_TYPE}>")
    return invalid_df.select(id_column, inline(cases)).filter(isnotnull("column_name"))


def failure_summary(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count failing values and rows per group, with one row per validated column and a total row named ``all``."""
    failures = _failure_conditions_by_column(rules)
    flags = {column: f"_fails_{i}" for i, column in enumerate(failures)}
    flagged = _join_lookups(df, rules).withColumns(
        {flags[column]: failures[column] for column in flags}
    )

    def build_metrics(name: str, columns: Collection[str]) -> Column:
        fails = {column: col(flags[column]) for column in columns}
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            sum(count_if(failed) for failed in fails.values()).alias("n_failures"),
            sum(
                count_if(failed & isnull(column)) for column, failed in fails.items()
            ).alias("n_null"),
            count_if(any_of(fails.values())).alias("n_failed_rows"),
        )

    metrics = array(
        *(build_metrics(column, [column]) for column in flags),
        build_metrics("all", flags),
    )
    return (
        flagged.groupBy(*by)
        .agg(metrics.alias("_lines"))
        .select(*by, inline("_lines"))
        .withColumn("failed_share", try_divide("n_failed_rows", "n_rows"))
    )


def sample_fault_targets(
    candidates: DataFrame, columns: Sequence[str], seed: int, id_column: str
) -> dict[str, object]:
    """Map each column to the id of a different random row. Return an empty dict if there are too few rows."""
    sampled = sample_n(
        candidates.select(id_column), len(columns), seed, [id_column]
    ).collect()
    return (
        {columns[row.draw_no - 1]: row[id_column] for row in sampled}
        if len(sampled) == len(columns)
        else {}
    )


def inject_faults(
    df: DataFrame,
    invalid_values: Mapping[str, object],
    targets: Mapping[str, object],
    id_column: str,
) -> DataFrame:
    """For each column and row id in ``targets``, overwrite that cell with the column's invalid value."""
    return df.withColumns(
        {
            column: when(
                col(id_column) == row_id, lit(invalid_values[column])
            ).otherwise(col(column))
            for column, row_id in targets.items()
        }
    )


def _failure_conditions_by_column(rules: Sequence[Rule]) -> dict[str, Column]:
    columns = dict.fromkeys(rule.column for rule in rules)
    return {
        column: any_of(rule.fails for rule in rules if rule.column == column)
        for column in columns
    }


def _join_lookups(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    for rule in rules:
        if rule.lookup is not None:
            df = join_summary(df, rule.lookup, [rule.column], "left")
    return df
