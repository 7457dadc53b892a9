"""Row-level statistics: row counts, missing values and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, try_divide

from recordlake.functions.columns import concat_matching_names
from recordlake.functions.numbers import total
from recordlake.operators.frames import other_columns
from recordlake.operators.groups import aggregate_by_wide_key
from recordlake.operators.summaries import count_by, with_share
from recordlake.profiling.counts import numeric_columns, text_columns


def profile_overview(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Return a one-row summary of the table. Columns in ``ignore`` are excluded from duplicate detection."""
    row_counts_df = df.groupBy(*other_columns(df, ignore)).agg(
        count("*").alias("_rows"), F.sum(_null_count(df.columns)).alias("_nulls")
    )
    n_rows = total("_rows")
    n_missing = total("_nulls")
    n_duplicates = n_rows - count("*")
    return row_counts_df.agg(
        n_rows.alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        lit(len(text_columns(df.schema))).alias("n_text_columns"),
        lit(len(numeric_columns(df.schema))).alias("n_numeric_columns"),
        n_missing.alias("missing_cells"),
        try_divide(n_missing, n_rows * len(df.columns)).alias("missing_share"),
        n_duplicates.alias("duplicate_rows"),
        try_divide(n_duplicates, n_rows).alias("duplicate_share"),
    )


def profile_missing(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return each null pattern across ``columns``, with its row count and share of the group's rows."""
    null_pattern = concat_matching_names(
        {column: isnull(column) for column in columns}
    ).alias("missing_columns")
    patterns_df = count_by(
        df, [*group_by, null_pattern, _null_count(columns).alias("n_missing")], "n_rows"
    )
    return with_share(
        patterns_df.withColumn("_table", lit(0)), [*group_by, "_table"], "n_rows"
    ).drop("_table")


def profile_duplicates(df: DataFrame, id_column: str | None = None) -> DataFrame:
    """Return one row per group of duplicates, ignoring ``id_column``, with ``n_copies`` and the lowest ID."""
    id_columns = [id_column] if id_column else []
    id_aggs = [F.min(id_column).alias(f"first_{id_column}")] if id_column else []
    row_counts_df = aggregate_by_wide_key(
        df,
        other_columns(df, id_columns),
        count("*").alias("n_copies"),
        *id_aggs,
        spread_by=id_columns,
    )
    return row_counts_df.filter("n_copies > 1")


def _null_count(columns: Sequence[str]) -> Column:
    return sum(isnull(column).cast("int") for column in columns)
