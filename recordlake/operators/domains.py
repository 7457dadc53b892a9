"""Profile the value domains of categorical columns and compare them with a data dictionary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    lower,
    struct,
    trim,
)

from recordlake.functions.text import ascii_upper
from recordlake.operators.frames import unpivot_columns
from recordlake.operators.joins import attach_summary
from recordlake.operators.ordering import with_group_row_number
from recordlake.operators.rules import dictionary_entries
from recordlake.operators.similarity import edit_distance_join
from recordlake.workspace import pin

_DICTIONARY_KEY_COLUMNS = ["column_name", "value"]


def learn_domains(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a data dictionary of each string column's distinct non-null values, with counts in ``n_rows``."""
    unpivoted_df = unpivot_columns(df, columns).filter(isnotnull("value"))
    return (
        unpivoted_df.groupBy(*_DICTIONARY_KEY_COLUMNS)
        .count()
        .toDF("field_name", "allowed_value", "n_rows")
    )


def compare_domains(
    domains_df: DataFrame, dictionary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Classify each value as ``listed``, ``unlisted`` (only in the data) or ``unused`` (only in the dictionary).

    ``sort_no`` is the value's rank within its column, in code point order.
    """
    allowed_df = dictionary_entries(dictionary, columns).withColumn("listed", lit(True))
    comparison_df = (
        _observed(domains_df)
        .join(allowed_df, _DICTIONARY_KEY_COLUMNS, "full")
        .selectExpr(
            *_DICTIONARY_KEY_COLUMNS,
            "coalesce(n_rows, 0) AS n_rows",
            "CASE WHEN n_rows IS NULL THEN 'unused' WHEN listed THEN 'listed' ELSE 'unlisted' END AS status",
        )
    )
    return with_group_row_number(
        pin(comparison_df), ["column_name"], ["value"], "sort_no"
    )


def suggest_fixes(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str], max_distance: int = 2
) -> DataFrame:
    """Suggest the closest allowed value by edit distance for each unlisted value.

    Ignores ASCII case and leading or trailing spaces. Ties are broken by code point order, and ``n_tied``
    counts the candidates at the minimum distance.
    """
    normalized_value = ascii_upper(trim("value"))
    allowed_df = dictionary_entries(dictionary, columns)
    unlisted_df = pin(
        _observed(learn_domains(df, columns))
        .join(allowed_df, _DICTIONARY_KEY_COLUMNS, "anti")
        .withColumn("text", normalized_value)
    )
    candidates_df = allowed_df.select(
        "column_name", normalized_value.alias("entry"), col("value").alias("suggestion")
    )
    best_matches_df = (
        edit_distance_join(unlisted_df, candidates_df, ["column_name"], max_distance)
        .groupBy("column_name", "text", "distance")
        .agg(
            F.min("suggestion").alias("suggestion"),
            count("*").cast("int").alias("n_tied"),
        )
        .groupBy("column_name", "text")
        .agg(F.min(struct("distance", "suggestion", "n_tied")).alias("best"))
    )
    return unlisted_df.join(
        best_matches_df, ["column_name", "text"], "left"
    ).selectExpr(
        *_DICTIONARY_KEY_COLUMNS,
        "n_rows",
        "best.suggestion",
        "best.distance",
        "coalesce(best.n_tied, 0) AS n_tied",
    )


def normalize_case(df: DataFrame, column: str, dictionary: DataFrame) -> DataFrame:
    """Replace case-insensitive matches with the dictionary's spelling, leaving other values unchanged."""
    canonical_values_df = (
        dictionary_entries(dictionary, [column])
        .groupBy(lower("value").alias("_lowered"))
        .agg(F.min("value").alias("_spelling"))
    )
    joined_df = attach_summary(
        df.withColumn("_lowered", lower(column)), canonical_values_df, ["_lowered"]
    )
    return joined_df.withColumn(column, coalesce("_spelling", column)).select(
        *df.columns
    )


def _observed(domains_df: DataFrame) -> DataFrame:
    return domains_df.selectExpr(
        "field_name AS column_name", "allowed_value AS value", "n_rows"
    )
