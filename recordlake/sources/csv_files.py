"""Loading CSV files."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from recordlake.errors import SchemaError
from recordlake.functions.columns import all_of, quoted
from recordlake.functions.digests import key_hash
from recordlake.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, is_full_match
from recordlake.operators.joins import attach_summary
from recordlake.operators.ordering import with_running_totals
from recordlake.sources.csv_lines import (
    ADDED_FIELDS,
    parse_field_names,
    parse_lines,
    with_headers,
)
from recordlake.sources.landing import parse_file_origin
from recordlake.workspace import pin, pin_columnar

# Sort key for `CsvLoad.lines` within a source: by file, then by line position.
LINE_ORDER = ("file_name", "part", "split_start", "ordinal")

# Inferable types, narrowest first, each with the pattern that every value in the column must match.
_TYPE_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "boolean": "(?i)true|false",
}


def read_csv_typed(
    spark: SparkSession, paths: str | Sequence[str], overrides: Mapping[str, str]
) -> DataFrame:
    """Read files with a shared header using Spark's CSV reader, inferring the types not in ``overrides``.

    Intended for quickly exploring a new source. Keeps all columns and drops repeated header rows.
    Values that cannot be cast to their overridden type become null, and a mismatched header raises. Use
    `load_csv` when every line must be accounted for.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw_df = spark.read.csv(
        paths, header=True, escape='"', enforceSchema=False, recursiveFileLookup=True
    )
    fields = {name: col(quoted(name)) for name in raw_df.columns}
    data_df = raw_df.filter(
        ~all_of(field.eqNullSafe(name) for name, field in fields.items())
    )
    types = (
        data_df.agg(
            *(
                _infer_narrowest_type(field).alias(name)
                for name, field in fields.items()
            )
        )
        .first()
        .asDict()
    )
    return data_df.select(
        *(
            field.try_cast((types | overrides)[name]).alias(name)
            for name, field in fields.items()
        )
    )


@dataclass(frozen=True)
class CsvLoad:
    """All parsed and materialized lines of a CSV load, plus the sorted header names that are not in the schema."""

    lines: DataFrame
    added_names: list[str]
    source: str
    schema: StructType

    @property
    def rows(self) -> DataFrame:
        """The valid lines as typed rows, with their source, `LINE_ORDER` and `ADDED_FIELDS`."""
        return self.lines.filter(isnull("reason")).select(
            self.source, *LINE_ORDER, *self.schema.names, ADDED_FIELDS
        )

    def malformed(self) -> DataFrame:
        """Return the rejected lines after each file's header, with their ``line_no`` in the file and ``reason``."""
        file_key = [self.source, "file_name"]
        split_key = [*file_key, "part", "split_start"]
        header_count = expr("IF(split_start = 0, 1, 0)")
        splits_df = self.lines.groupBy(*split_key).agg(
            (F.min("ordinal") + header_count).alias("first_ordinal"),
            (count("*") - header_count).alias("n"),
        )
        splits_df = with_running_totals(
            splits_df, file_key, ["part", "split_start"], ["n"]
        )
        rejected_df = attach_summary(
            self.lines.filter(isnotnull("reason")), splits_df, split_key
        )
        return rejected_df.filter("ordinal >= first_ordinal").select(
            "file_name",
            expr("2 + running_n - n + ordinal - first_ordinal").alias("line_no"),
            self.source,
            "line_text",
            "reason",
            "bad_column",
        )


def load_csv(
    landing_df: DataFrame,
    source_col: str,
    schema: StructType,
    keep: Callable[[DataFrame], DataFrame] = pin_columnar,
) -> CsvLoad:
    """Parse lines taken directly from a landing folder scan, using each file's own header.

    Large files are split across tasks. Line order is recovered from each split's byte offset and a
    monotonically increasing ID, so no file has to go through a single task. ``keep`` materializes the
    parsed lines so that those IDs are stable for all downstream reads.
    """
    # Replace the long URI with a 16-byte hash to keep the file table small enough to broadcast.
    file_id = {f"file_id_{index}": key_hash(["uri"], index) for index in (0, 1)}
    indexed_df = landing_df.withColumns(
        {"ordinal": monotonically_increasing_id(), **file_id}
    )
    first_line = min_by("line_text", "ordinal").alias("line_text")
    files_df = (
        indexed_df.filter("split_start = 0").groupBy(*file_id, "uri").agg(first_line)
    )
    files_df = pin(
        files_df.withColumns(parse_file_origin(col("uri"), source_col)).drop("uri")
    )
    header_fields = (
        files_df.select(
            source_col, explode(parse_field_names(col("line_text"))).alias("name")
        )
        .distinct()
        .collect()
    )
    if any(row[source_col] is None for row in header_fields):
        raise SchemaError(
            f"landed files must lie in folders named {source_col}=<number>"
        )
    lines_df = with_headers(
        indexed_df.drop("uri"), files_df, list(file_id), schema.names
    ).drop(*file_id)
    parsed_df = parse_lines(lines_df, schema).withColumn(
        "line_text", when(isnotnull("reason"), col("line_text"))
    )
    return CsvLoad(
        keep(parsed_df),
        sorted({row.name for row in header_fields} - set(schema.names)),
        source_col,
        schema,
    )


def _infer_narrowest_type(field: Column) -> Column:
    candidates = (
        when(bool_and(is_full_match(field, pattern)), dtype)
        for dtype, pattern in _TYPE_PATTERNS.items()
    )
    return coalesce(*candidates, lit("string"))
