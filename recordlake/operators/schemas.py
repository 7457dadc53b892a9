"""Validate a DataFrame's schema against an expected schema without reading any rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recordlake.errors import SchemaError
from recordlake.operators.frames import create_literal_df


class SchemaMismatch(NamedTuple):
    """A column whose expected and actual types differ. A type is None if that schema lacks the column."""

    column: str
    expected: str | None
    found: str | None

    def __str__(self) -> str:
        return f"{self.column} should be {self.expected or 'absent'} but is {self.found or 'absent'}"


def check_schema(
    df: DataFrame, expected: StructType, strict: bool = False
) -> list[SchemaMismatch]:
    """Return mismatches for missing or wrongly typed columns. With ``strict``, also report unexpected columns."""
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    names = expected_types | actual_types if strict else expected_types
    columns = (
        SchemaMismatch(name, expected_types.get(name), actual_types.get(name))
        for name in names
    )
    return [column for column in columns if column.expected != column.found]


def require_schema(df: DataFrame, expected: StructType, strict: bool = False) -> None:
    if mismatches := check_schema(df, expected, strict):
        raise SchemaError("; ".join(map(str, mismatches)))


def describe_schema(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame of column names and data types, sorted by type."""
    by_type = sorted(
        ((field.name, field.dataType.simpleString()) for field in schema),
        key=lambda column: column[1],
    )
    return create_literal_df(
        spark, by_type, {"column_name": "string", "data_type": "string"}
    )
