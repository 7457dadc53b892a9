"""Value counts for multiple columns in a single DataFrame, shuffling each column only once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, get, lit
from pyspark.sql.types import LongType, NumericType, StringType, StructField, StructType

from recordlake.functions.columns import quoted
from recordlake.operators.frames import create_literal_df, union_all
from recordlake.operators.groups import aggregate_by_wide_key
from recordlake.operators.skew import estimate_num_partitions
from recordlake.workspace import pin

_CELL_COLUMNS = ("place", "text_value", "number_value", "whole_value")


def numeric_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, NumericType)]


def text_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


@dataclass(frozen=True)
class ValueCounts:
    """A frequency table with one row per ``column_name`` and distinct value, and its row count ``n``.

    Numeric values are stored in ``number_value`` and all others in ``text_value``. Rows where both are null
    hold the column's null count; every column has at least one such row, even if its ``n`` is 0.
    ``rough_size`` is the estimated row count of a large ``frame``, used to size downstream shuffles.
    """

    frame: DataFrame
    schema: StructType
    is_pinned: bool = False
    rough_size: int = 0

    def pinned(self) -> ValueCounts:
        """Return the counts materialised for reuse, so they are computed only once."""
        return (
            self
            if self.is_pinned
            else replace(self, frame=pin(self.frame), is_pinned=True)
        )

    def only(self, columns: Sequence[str]) -> ValueCounts:
        schema = StructType([self.schema[name] for name in columns])
        return replace(
            self,
            frame=self.frame.filter(col("column_name").isin(list(columns))),
            schema=schema,
        )

    def numbers(self) -> ValueCounts:
        return self.only(numeric_columns(self.schema))

    def texts(self) -> ValueCounts:
        return self.only(text_columns(self.schema))


HAS_VALUE = "(text_value IS NOT NULL OR number_value IS NOT NULL)"


def count_values(df: DataFrame, columns: Sequence[str] | None = None) -> ValueCounts:
    """Compute value counts for ``columns`` (default: all). ``df`` should be read from storage or pinned.

    Low-cardinality columns use map-side aggregation. Columns with too many distinct values for one task
    are repartitioned first.
    """
    schema = (
        df.schema
        if columns is None
        else StructType([df.schema[name] for name in columns])
    )
    cardinalities = _estimate_cardinalities(df, schema)
    high_card_indices = [
        i
        for i, n in enumerate(cardinalities)
        if estimate_num_partitions(df.sparkSession, n)
    ]
    count_dfs = []
    if low_card_indices := [
        i for i in range(len(schema)) if i not in high_card_indices
    ]:
        count_dfs.append(
            _unpivot_columns(df, schema, low_card_indices)
            .groupBy(*_CELL_COLUMNS)
            .agg(count("*").alias("n"))
        )
    if high_card_indices:
        count_dfs.append(
            aggregate_by_wide_key(
                _unpivot_columns(df, schema, high_card_indices),
                _CELL_COLUMNS,
                count("*").alias("n"),
            )
        )
    counts_df = union_all(count_dfs)
    zero_counts_df = create_literal_df(
        df.sparkSession,
        ((i, 0) for i in range(len(schema))),
        {"place": "int", "n": "bigint"},
    )
    result_df = counts_df.unionByName(zero_counts_df, allowMissingColumns=True).select(
        get(lit(schema.names), "place").alias("column_name"),
        "text_value",
        "number_value",
        "n",
    )
    return ValueCounts(result_df, schema, rough_size=sum(cardinalities))


def _estimate_cardinalities(df: DataFrame, schema: StructType) -> list[int]:
    """Return each column's approximate distinct count, or all zeros if the table is too small to repartition."""
    if not estimate_num_partitions(df.sparkSession, df.count()):
        return [0] * len(schema)
    numeric_names = numeric_columns(schema)
    exprs = (
        quoted(name) if name in numeric_names else f"CAST({quoted(name)} AS STRING)"
        for name in schema.names
    )
    return list(
        df.selectExpr(
            *(f"approx_count_distinct({expr}, 0.15)" for expr in exprs)
        ).first()
    )


def _unpivot_columns(
    df: DataFrame, schema: StructType, column_indices: Sequence[int]
) -> DataFrame:
    stack_args = ", ".join(f"{i}, {_cell_sql(schema[i])}" for i in column_indices)
    return df.selectExpr(
        f"stack({len(column_indices)}, {stack_args}) AS ({', '.join(_CELL_COLUMNS)})"
    )


def _cell_sql(field: StructField) -> str:
    """Build the SQL for a field's string, double and bigint representations.

    The bigint distinguishes large integers that round to the same double.
    """
    name = quoted(field.name)
    is_numeric = isinstance(field.dataType, NumericType)
    text_sql, number_sql = ("NULL", name) if is_numeric else (name, "NULL")
    bigint_sql = name if isinstance(field.dataType, LongType) else "NULL"
    return f"CAST({text_sql} AS STRING), CAST({number_sql} AS DOUBLE), CAST({bigint_sql} AS BIGINT)"
