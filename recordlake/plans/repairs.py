"""Recovery of quarantined sales that failed validation only because of spelling or formatting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    substr,
    substring,
    when,
)

from recordlake.functions.columns import literal_array, concat_matching_names
from recordlake.functions.text import ascii_upper, extract_digits, is_full_match
from recordlake.operators.domains import suggest_fixes
from recordlake.operators.joins import attach_summary
from recordlake.operators.rules import with_validation_result
from recordlake.plans.schema import CATEGORY_COLUMNS
from recordlake.plans.validation import FORMATS, build_sale_rules
from recordlake.workspace import pin

_MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)


def repair_sales(rejected_df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Apply unambiguous fixes, list the changed columns in ``repaired_columns``, and revalidate.

    Months and storey ranges are normalized from other common formats. A category takes the dictionary's spelling
    when, ignoring case and padding, exactly one entry with the same digits is within an edit distance of one.
    Nothing is imputed: nulls and all other values are left unchanged.
    """
    fixes = pin(
        suggest_fixes(rejected_df, dictionary, CATEGORY_COLUMNS, max_distance=1).filter(
            (col("n_tied") == 1)
            & (extract_digits("value") == extract_digits("suggestion"))
        )
    )
    df = rejected_df
    for column in CATEGORY_COLUMNS:
        column_fixes = fixes.filter(col("column_name") == column).select(
            "value", "suggestion"
        )
        df = attach_summary(df, column_fixes.toDF(column, f"mended_{column}"), [column])
    for column, normalized in {
        "month": _normalize_month(),
        "storey_range": _normalize_storey_range(),
    }.items():
        df = df.withColumn(
            f"mended_{column}",
            when(is_full_match(normalized, FORMATS[column]), normalized),
        )

    corrections = {
        column: col(f"mended_{column}") for column in (*FORMATS, *CATEGORY_COLUMNS)
    }
    changes = concat_matching_names(
        {column: value != col(column) for column, value in corrections.items()}
    )
    repaired_df = df.withColumns(
        {
            "repaired_columns": changes,
            **{
                column: coalesce(value, column) for column, value in corrections.items()
            },
        }
    )
    return with_validation_result(
        repaired_df.select(*rejected_df.columns, "repaired_columns"),
        build_sale_rules(dictionary),
    )


def _normalize_month() -> Column:
    """Normalize formats such as ``2013/07``, ``2013-7``, ``2013-07-15`` and ``Jul 2013`` to ``2013-07``."""
    text = _upper_without_whitespace("month")
    from_numeric = regexp_replace(
        text, r"\A([0-9]{4})[-/]([0-9]{1,2})([-/][0-9]{1,2})?\z", "$1-$2"
    )
    month_number = array_position(
        literal_array(_MONTH_NAMES, "string"), substring(text, 1, 3)
    )
    from_name = concat(substr(text, lit(4)), lit("-"), month_number)
    return _zero_pad_single_digits(
        when(month_number > 0, from_name).otherwise(from_numeric)
    )


def _normalize_storey_range() -> Column:
    """Normalize formats such as ``7 to 9`` and ``07-09`` to ``07 TO 09``."""
    return _zero_pad_single_digits(
        regexp_replace(_upper_without_whitespace("storey_range"), "TO|-", " TO ")
    )


def _upper_without_whitespace(column: str) -> Column:
    return regexp_replace(ascii_upper(column), r"[\h\v]+", "")


def _zero_pad_single_digits(text: Column) -> Column:
    return regexp_replace(text, "(?<![0-9])[0-9](?![0-9])", "0$0")
