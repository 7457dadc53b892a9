"""Lengths, tokens, formats and spelling variants of text columns.

All statistics are computed once per distinct value and weighted by the value's count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sort_array,
    trim,
    try_divide,
)

from recordlake.functions.months import MONTH_PATTERN
from recordlake.functions.numbers import total
from recordlake.functions.text import ascii_lower, format_mask, is_full_match
from recordlake.operators.quantiles import (
    mean_of_values,
    quantile,
    with_cumulative_counts,
)
from recordlake.operators.skew import repartition_by_keys
from recordlake.operators.summaries import with_share
from recordlake.profiling.counts import ValueCounts

NEAR_KEY_SHARE = 0.9
_WHITE_SPACE = r" \t\n\r"


def profile_text_lengths(counts: ValueCounts) -> DataFrame:
    """Compute length statistics in code points, and count empty, whitespace-padded and non-ASCII values."""
    text = col("text_value")
    length_counts_df = (
        counts.texts()
        .frame.groupBy("column_name", length(text).cast("double").alias("value"))
        .agg(
            F.sum("n").alias("n_rows"),
            total(
                "n", where=text.rlike(rf"\A[{_WHITE_SPACE}]|[{_WHITE_SPACE}]\z")
            ).alias("n_padded"),
            total("n", where=octet_length(text) > length(text)).alias("n_non_ascii"),
        )
    )
    return (
        with_cumulative_counts(length_counts_df, ["column_name"])
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_values"),
            F.min("value").cast("int").alias("min_length"),
            F.max("value").cast("int").alias("max_length"),
            mean_of_values().alias("mean_length"),
            quantile(0.5).alias("median_length"),
            total("n", where=col("value") == 0).alias("n_empty"),
            F.sum("n_padded").alias("n_padded"),
            F.sum("n_non_ascii").alias("n_non_ascii"),
        )
    )


def profile_text_tokens(counts: ValueCounts) -> DataFrame:
    """Count the occurrences of each word and code point, and the number of rows that contain it."""
    words = regexp_extract_all("text_value", lit(f"[^{_WHITE_SPACE}]+"), 0)
    characters = regexp_extract_all("text_value", lit("(?s)."), 0)
    # Sorting makes duplicate tokens within a value adjacent, so first occurrences are found without a shuffle.
    tokens_by_kind = create_map(
        lit("word"), sort_array(words), lit("char"), sort_array(characters)
    )
    return (
        counts.texts()
        .frame.select(
            "column_name", "n", explode(tokens_by_kind).alias("kind", "tokens")
        )
        .selectExpr("*", "array_prepend(tokens, '') AS shifted")
        .select(
            "column_name",
            "n",
            "kind",
            inline(arrays_zip("tokens", "shifted")).alias("token", "previous"),
        )
        .filter(isnotnull("token"))
        .groupBy("column_name", "kind", "token")
        .agg(
            F.sum("n").alias("n_occurrences"),
            total("n", where=expr("token <> previous")).alias("n_rows"),
        )
    )


def format_shapes(counts: ValueCounts) -> DataFrame:
    """Return each column's format masks, with their row count, distinct count, share and an example value."""
    masks_df = (
        counts.texts()
        .frame.filter(isnotnull("text_value"))
        .groupBy("column_name", format_mask("text_value").alias("shape"))
        .agg(
            F.sum("n").alias("n_rows"),
            count("*").alias("n_distinct"),
            F.min("text_value").alias("example"),
        )
    )
    shares_df = with_share(masks_df, ["column_name"], "n_rows")
    return shares_df.select(
        "column_name", "shape", "n_rows", "n_distinct", "share", "example"
    )


def audit_categoricals(counts: ValueCounts) -> DataFrame:
    """Flag text columns that may not be clean categoricals: near-unique values, numbers, dates or case variants.

    A value's ``folded`` form is normalised by trimming spaces and lower-casing ASCII letters.
    """
    normalised_df = counts.texts().frame.withColumn(
        "folded", ascii_lower(trim("text_value"))
    )
    variant_counts_df = (
        repartition_by_keys(normalised_df, ["column_name", "folded"], counts.rough_size)
        .groupBy("column_name", "folded")
        .agg(
            total("n", where=isnotnull("folded")).alias("n"),
            count("folded").alias("spellings"),
        )
    )
    n_values = F.sum("n")
    n_distinct = F.sum("spellings")
    n_numeric = total("n", where=is_full_match("folded", r"-?[0-9]+(\.[0-9]+)?"))
    n_dates = total("n", where=is_full_match("folded", MONTH_PATTERN + "(-[0-9]{2})?"))
    return variant_counts_df.groupBy("column_name").agg(
        n_values.alias("n_values"),
        n_distinct.alias("n_distinct"),
        coalesce(try_divide(n_distinct, n_values) > NEAR_KEY_SHARE, lit(False)).alias(
            "near_key"
        ),
        count("folded").alias("n_folded"),
        count_if(col("spellings") > 1).alias("n_variant_groups"),
        try_divide(n_numeric, n_values).alias("numeric_share"),
        try_divide(n_dates, n_values).alias("date_share"),
    )
