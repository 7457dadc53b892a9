"""Projections, filters and DataFrame helpers shared by the other operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, isnotnull, isnull, lit, when

from recordlake.functions.columns import all_not_null
from recordlake.functions.months import Period

REJECT_REASON = "reject_reason"


@dataclass(frozen=True)
class Split:
    """Rows split into kept and rejected by ``reject_reason``, which is null for kept rows.

    Both outputs filter on the same column, so every row appears in exactly one of them.
    """

    rows: DataFrame

    @property
    def kept(self) -> DataFrame:
        return self.rows.filter(isnull(REJECT_REASON)).drop(REJECT_REASON)

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter(isnotnull(REJECT_REASON))

    def flagged(self, output_col: str = "kept") -> DataFrame:
        """Return all rows, replacing the reject reason with a flag that is true for kept rows."""
        return self.rows.withColumn(output_col, isnull(REJECT_REASON)).drop(
            REJECT_REASON
        )


def split_by(df: DataFrame, keep: Column, reason: Column | str) -> Split:
    """Reject the rows for which ``keep`` is false or null."""
    return Split(df.withColumn(REJECT_REASON, when(keep, None).otherwise(lit(reason))))


def filter_by_period(df: DataFrame, month_col: str, period: Period) -> DataFrame:
    """Return rows with a valid month within ``period``. Other rows are dropped, not marked as rejected."""
    return df.filter(period.contains(month_col))


def reshape_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, drop and rename columns, in that order. All three steps use the input column names."""
    return (
        df.select(*(df.columns if keep is None else keep))
        .drop(*drop)
        .withColumnsRenamed(dict(rename or {}))
    )


def drop_incomplete(df: DataFrame, except_columns: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a null in any column other than ``except_columns``."""
    return df.filter(all_not_null(*other_columns(df, except_columns)))


def non_null_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).filter(isnotnull(column))


def other_columns(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    excluded = set(excluded)
    return [column for column in df.columns if column not in excluded]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All inputs must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, with ``keep`` as the identifier columns."""
    return df.unpivot(list(keep), list(columns), "column_name", "value")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small metadata DataFrame from a single literal, which avoids starting a Python worker."""
    records_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    fields_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in schema.items()
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(records_json), f"array<struct<{fields_ddl}>>"))
    )
