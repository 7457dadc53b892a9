"""Union sources whose schemas may differ, and assign record ids for lineage."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, length, lit

from recordlake.errors import SchemaError
from recordlake.functions.columns import quoted
from recordlake.functions.text import zero_pad
from recordlake.operators.frames import create_literal_df, union_all
from recordlake.operators.ordering import with_load_index


def tag_source(df: DataFrame, name: str, value: int | str) -> DataFrame:
    """Add a literal column identifying the source of the rows."""
    return df.withColumn(name, lit(value))


def differing_columns(master: DataFrame, other: DataFrame) -> list[str]:
    """Return the columns that are missing from either DataFrame, or that differ in type or relative order."""
    master_types = dict(master.dtypes)
    other_types = dict(other.dtypes)
    mismatched = {
        name
        for name in master_types | other_types
        if master_types.get(name) != other_types.get(name)
    }
    master_order = [name for name in master_types if name in other_types]
    other_order = [name for name in other_types if name in master_types]
    return sorted(
        mismatched
        | {
            name
            for name, other_name in zip(master_order, other_order)
            if name != other_name
        }
    )


def union_strict(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames without coercion. Raise `SchemaError` if column names, order or types differ."""
    for index, df in enumerate(dfs):
        if columns := differing_columns(dfs[0], df):
            raise SchemaError(
                f"frame {index} differs from the first in: {', '.join(columns)}"
            )
    return union_all(dfs)


def union_diagonal(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, in first-seen column order, filling missing columns with nulls.

    Raise `SchemaError` if a column has conflicting types, since Spark would otherwise silently cast one side.
    """
    types: dict[str, str] = {}
    for name, dtype in (column for df in dfs for column in df.dtypes):
        if types.setdefault(name, dtype) != dtype:
            raise SchemaError(
                f"column {name} is {types[name]} in one source and {dtype} in another"
            )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cast_conflicting_columns_to_string(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Cast columns whose type differs across the DataFrames to string, which can represent all their values."""
    type_counts = Counter(
        name for name, _ in {column for df in dfs for column in df.dtypes}
    )
    return [
        df.withColumns(
            {
                name: col(quoted(name)).cast("string")
                for name in df.columns
                if type_counts[name] > 1
            }
        )
        for df in dfs
    ]


def union_matching_sources(
    sources: Mapping[int, DataFrame], master_key: int, source_col: str
) -> tuple[DataFrame, dict[int, list[str]]]:
    """Return the union of the sources that match the master schema, and the mismatched columns of the rest."""
    mismatches = {
        key: differing_columns(sources[master_key], df) for key, df in sources.items()
    }
    matching_dfs = [
        tag_source(df, source_col, key)
        for key, df in sources.items()
        if not mismatches[key]
    ]
    return union_strict(matching_dfs), {
        key: columns for key, columns in mismatches.items() if columns
    }


def schema_diff(sources: Mapping[int | str, DataFrame]) -> DataFrame:
    """Return each column's type per source as ``type_<source>``, and whether it matches across all sources."""
    schemas = [dict(df.dtypes) for df in sources.values()]
    rows = []
    for name in sorted(set().union(*schemas)):
        dtypes = [schema.get(name) for schema in schemas]
        rows.append((name, *dtypes, len(set(dtypes)) == 1))
    output_types = {
        "column_name": "string",
        **{f"type_{key}": "string" for key in sources},
        "all_match": "boolean",
    }
    return create_literal_df(
        next(iter(sources.values())).sparkSession, rows, output_types
    )


def with_record_id(
    df: DataFrame, source_col: str, order_by: Sequence[str], name: str = "record_id"
) -> DataFrame:
    """Add an id such as ``002-000007`` that sorts in load order.

    The id concatenates the source tag and a row number that is consecutive across all sources, zero-padded
    to the width of the largest. Rows are ordered by ``source_col`` and then ``order_by``, whose last column
    must be an integer position that is unique within the preceding columns. The id identifies a row only
    within one load: it changes when the sources do.
    """
    *load_keys, position_col = order_by
    width = length((col("row_count") - 1).cast("string"))
    record_id = concat(zero_pad(source_col, 3), lit("-"), zero_pad("row_index", width))
    return with_load_index(df, [source_col, *load_keys], position_col).select(
        record_id.alias(name), *df.columns
    )
