"""Validation rules inferred from a table's value distributions and proposed for manual review."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    format_string,
    isnull,
    length,
    lit,
    min_by,
    negative,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    transform,
    trim,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from recordlake.functions.months import MONTH_PATTERN, is_valid_month
from recordlake.functions.numbers import total
from recordlake.functions.text import extract_digits
from recordlake.operators.frames import union_all
from recordlake.operators.joins import attach_summary, join_summary
from recordlake.operators.rule_sets import build_rules, read_rule_set
from recordlake.operators.rules import Rule
from recordlake.operators.similarity import edit_distance_join
from recordlake.profiling.counts import HAS_VALUE, ValueCounts, text_columns
from recordlake.workspace import pin

# Upper-case placeholders for missing values. These are never proposed as allowed values.
PLACEHOLDERS = ("", "-", "?", "N/A", "NA", "NONE", "NULL", "UNKNOWN")


@dataclass(frozen=True)
class ProposalPolicy:
    """Thresholds for proposing rules. Shares are fractions of a column's non-null rows unless named otherwise.

    A value is common if it reaches both ``common_share`` and ``common_rows``. A rarer value is treated as a typo if
    it is within ``slip_edits`` edits of a value with the same digits that is at least ``slip_ratio`` times as frequent.
    """

    max_null_share_of_rows: float = 0.05
    min_coverage: float = 0.97
    min_shape_share: float = 0.01
    common_share: float = 0.0005
    common_rows: int = 5
    slip_edits: int = 2
    slip_ratio: float = 10.0
    max_values: int = 100


def propose_rules(
    counts: ValueCounts, policy: ProposalPolicy = ProposalPolicy()
) -> DataFrame:
    """Return one row per candidate ``rule``. ``withheld`` is null if it is proposed, or else the rejection reason.

    Each proposed rule includes its ``parameter`` and the counts of checked and failing rows.

    * ``not_null`` applies to columns with a low null rate.
    * ``pattern`` (a regular expression) applies to text that almost always matches one of a few formats
      containing digits, such as months and codes. Such columns are expected to receive new values.
    * ``membership`` (a JSON list) applies to other text made up almost entirely of common values. Rare values are
      also listed, except placeholders and typos. Only the most frequent case or whitespace variant is listed.
    """
    counts = counts.pinned()
    totals_df = pin(
        counts.frame.groupBy("column_name").agg(
            F.sum("n").alias("n_rows"),
            total("n", where=expr(HAS_VALUE)).alias("n_checked"),
        )
    )
    text_totals_df = totals_df.filter(
        col("column_name").isin(text_columns(counts.schema))
    ).drop("n_rows")
    values_df = join_summary(
        counts.frame.filter(HAS_VALUE), text_totals_df, ["column_name"]
    )
    patterns_df = pin(_propose_pattern_rules(values_df, text_totals_df, policy))
    columns_df = patterns_df.select(
        "column_name", "n_checked", isnull("withheld").alias("has_format")
    )
    candidates_df = union_all(
        [
            _propose_not_null_rules(totals_df, policy),
            patterns_df,
            _propose_membership_rules(values_df, columns_df, policy),
        ]
    )
    n_failing = when(isnull("withheld"), col("n_checked") - col("n_passing"))
    return candidates_df.select(
        "column_name",
        "rule",
        when(isnull("withheld"), col("parameter")).alias("parameter"),
        "n_checked",
        n_failing.alias("n_failing"),
        try_divide(n_failing, "n_checked").alias("failing_share"),
        "withheld",
    )


def accept_proposals(proposals_df: DataFrame) -> list[Rule]:
    """Convert the rules proposed by `propose_rules` (at most two per column) into executable validation rules."""
    return build_rules(read_rule_set(proposals_df))


def _propose_not_null_rules(totals_df: DataFrame, policy: ProposalPolicy) -> DataFrame:
    stats_df = totals_df.selectExpr(
        "column_name", "n_rows AS n_checked", "n_checked AS n_passing"
    )
    withheld_reason = when(
        ~_meets_coverage("n_passing", 1 - policy.max_null_share_of_rows),
        "too few rows have a value",
    )
    return _build_proposals(stats_df, "not_null", lit(None), withheld_reason)


def _propose_pattern_rules(
    values_df: DataFrame, columns_df: DataFrame, policy: ProposalPolicy
) -> DataFrame:
    masks_df = values_df.groupBy(
        "column_name",
        "n_checked",
        regexp_replace("text_value", "[0-9]", "9").alias("shape"),
    )
    masks_df = masks_df.agg(
        F.sum("n").alias("n"),
        total("n", where=is_valid_month("text_value")).alias("n_months"),
    )
    common_df = masks_df.filter(
        _meets_coverage("n", policy.min_shape_share) & col("shape").contains("9")
    )
    is_month_format = col("n_months") >= col("n") * policy.min_coverage
    regex = when(is_month_format, MONTH_PATTERN).otherwise(
        _shape_to_regex(col("shape"))
    )
    formats_df = common_df.groupBy("column_name").agg(
        array_join(sort_array(collect_list(regex)), "|").alias("expression"),
        F.sum(when(is_month_format, col("n_months")).otherwise(col("n"))).alias(
            "n_passing"
        ),
        bool_or(col("shape").contains("99")).alias("has_numbers"),
    )
    withheld_reason = when(
        ~_meets_coverage("n_passing", policy.min_coverage),
        "no few formats with digits cover the column",
    ).when(
        ~col("has_numbers"),
        "single digits allow so few values that listing them is sharper",
    )
    return _build_proposals(
        columns_df.join(formats_df, "column_name", "left"),
        "pattern",
        col("expression"),
        withheld_reason,
    )


def _propose_membership_rules(
    values_df: DataFrame, columns_df: DataFrame, policy: ProposalPolicy
) -> DataFrame:
    normalised_text = upper(trim(regexp_replace("text_value", r"[\s\h]+", " ")))
    canonical_df = values_df.groupBy(
        "column_name", "n_checked", normalised_text.alias("text")
    ).agg(
        F.max("n").alias("n"),
        min_by("text_value", struct(negative("n"), "text_value")).alias("value"),
    )
    is_common = _meets_coverage("n", policy.common_share) & (
        col("n") >= policy.common_rows
    )
    canonical_df = pin(
        canonical_df.filter(~col("text").isin(*PLACEHOLDERS)).withColumn(
            "is_common", is_common
        )
    )
    common_df = (
        canonical_df.filter("is_common")
        .groupBy("column_name")
        .agg(F.sum("n").alias("n_common"), bool_and(_has_letter()).alias("is_worded"))
    )
    open_domain_reason = when(
        col("has_format"), "the column has a format, so new values are to be expected"
    ).when(
        ~_meets_coverage("n_common", policy.min_coverage),
        "too many rows have rare values",
    )
    columns_df = pin(
        columns_df.join(common_df, "column_name", "left").withColumn(
            "not_closed", open_domain_reason
        )
    )

    closed_domains_df = columns_df.filter(isnull("not_closed")).select(
        "column_name", "is_worded"
    )
    allowed_df = pin(
        _drop_likely_typos(
            join_summary(canonical_df, closed_domains_df, ["column_name"]), policy
        )
    )
    totals_df = allowed_df.groupBy("column_name").agg(
        count("*").alias("n_values"), F.sum("n").alias("n_passing")
    )
    is_within_limit = col("n_values") <= policy.max_values
    value_lists_df = (
        attach_summary(allowed_df, totals_df, ["column_name"])
        .groupBy(*totals_df.columns)
        .agg(
            to_json(
                sort_array(collect_list(when(is_within_limit, col("value"))))
            ).alias("listed")
        )
    )
    over_limit_reason = when(
        ~is_within_limit,
        format_string("%d values are too many to list; use a dictionary", "n_values"),
    )
    stats_df = columns_df.join(value_lists_df, "column_name", "left")
    return _build_proposals(
        stats_df, "membership", col("listed"), coalesce("not_closed", over_limit_reason)
    )


def _drop_likely_typos(values_df: DataFrame, policy: ProposalPolicy) -> DataFrame:
    """Drop rare values that closely match a much more frequent one, or have no letters when all common values do."""
    rare_df = values_df.filter("NOT is_common")
    reference_df = values_df.filter(col("n") >= policy.slip_ratio).selectExpr(
        "column_name", "text AS entry", "n AS model_n"
    )
    matches_df = edit_distance_join(
        rare_df, reference_df, ["column_name"], policy.slip_edits
    )
    max_frequency_df = (
        matches_df.filter(extract_digits("text") == extract_digits("entry"))
        .groupBy("column_name", "text")
        .agg(F.max("model_n").alias("model_n"))
    )
    is_typo = (zeroifnull("model_n") >= col("n") * policy.slip_ratio) | (
        col("is_worded") & ~_has_letter()
    )
    return values_df.join(max_frequency_df, ["column_name", "text"], "left").filter(
        col("is_common") | ~is_typo
    )


def _build_proposals(
    stats_df: DataFrame, rule: str, parameter: Column, withheld_reason: Column
) -> DataFrame:
    proposal_columns = {
        "rule": lit(rule),
        "parameter": parameter.cast("string"),
        "withheld": withheld_reason,
    }
    return stats_df.withColumns(proposal_columns).select(
        "column_name", "n_checked", "n_passing", *proposal_columns
    )


def _meets_coverage(count_column: str, min_share: float) -> Column:
    return zeroifnull(try_divide(count_column, "n_checked")) >= min_share


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _shape_to_regex(mask: Column) -> Column:
    """Convert a format mask (9 means any digit) to a regex: ``99 TO 9`` becomes ``[0-9]{2} TO [0-9]{1}``."""

    def token_to_regex(token: Column) -> Column:
        digit_regex = format_string("[0-9]{%d}", length(token))
        return when(token.startswith("9"), digit_regex).otherwise(
            regexp_replace(token, r"[\\.^$|?*+()\[\]{}]", r"\\$0")
        )

    return array_join(
        transform(regexp_extract_all(mask, lit("9+|[^9]+"), 0), token_to_regex), ""
    )
