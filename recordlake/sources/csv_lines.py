"""Strict parsing of CSV lines stored in a DataFrame.

Spark's CSV reader pads short lines, accepts unclosed quotes and uses one header for all files. These
functions instead validate each line against its own file's header and report a rejection reason.
Fields are comma-delimited and optionally double-quoted, with embedded quotes escaped by doubling.
Whitespace is not trimmed, empty fields are null, and multiline fields are not supported.

*Numbered lines* have the columns ``file_name``, ``line_no`` (1-based) and ``line_text``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_arrays,
    md5,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    transform,
    transform_values,
    unhex,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

from recordlake.errors import SchemaError
from recordlake.functions.columns import literal_array
from recordlake.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, is_full_match
from recordlake.operators.joins import join_summary

# A quoted or unquoted field followed by a comma. Possessive quantifiers keep matching linear on very long fields.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'
# Map column holding the fields that are not in the schema, keyed by field name.
ADDED_FIELDS = "added_fields"
_HEADER_COLUMNS = ("header", "names", "places", "added_places")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Stops at the first field with malformed quoting."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def field_value(field: Column) -> Column:
    """Unquote a field from `split_fields`, returning null if the value is empty."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_field_names(header: Column) -> Column:
    """Parse header names. Empty or duplicate names get a 1-based position suffix, e.g. ``column_3`` or ``note_7``."""
    names = transform(split_fields(header), field_value)

    def make_unique_name(name: Column, index: Column) -> Column:
        suffixed_name = concat_ws(
            "_", coalesce(name, lit("column")), (index + 1).cast("string")
        )
        return when(array_position(names, name) == index + 1, name).otherwise(
            suffixed_name
        )

    return transform(names, make_unique_name)


def with_headers(
    lines_df: DataFrame,
    first_lines_df: DataFrame,
    file_key: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Join each line to its file's ``header``, field ``names`` and the indices of ``columns`` (``places``).

    ``added_places`` maps the remaining names to their indices. Columns of ``first_lines_df`` other than the join key
    and ``line_text`` are passed through. Many files share a header, so each file references its header by hash.
    """

    def get_field_indices(names: Column) -> Column:
        return transform(names, lambda name: array_position("names", name) - 1).cast(
            "array<int>"
        )

    declared_names = literal_array(columns, "string")
    added_names = array_except("names", declared_names)
    files_df = first_lines_df.withColumn("_header_id", unhex(md5("line_text")))
    headers_df = files_df.selectExpr("_header_id", "line_text AS header").distinct()
    headers_df = headers_df.withColumn("names", parse_field_names(col("header")))
    headers_df = headers_df.withColumns(
        {
            "places": get_field_indices(declared_names),
            "added_places": map_from_arrays(
                added_names, get_field_indices(added_names)
            ),
        }
    )
    joined_df = join_summary(lines_df, files_df.drop("line_text"), file_key, "left")
    return join_summary(joined_df, headers_df, ["_header_id"], "left").drop(
        "_header_id"
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines from `with_headers` into the typed columns of ``schema``.

    Columns missing from a file are null, and columns not in ``schema`` go to `ADDED_FIELDS`. ``reason`` is null
    for a valid line, otherwise the first of ``blank``, ``header``, ``field_count`` and ``bad_number`` that
    applies. For ``bad_number``, ``bad_column`` names the leftmost invalid field.
    """
    if conflicts := {
        *lines_df.columns,
        "fields",
        "reason",
        "bad_column",
        ADDED_FIELDS,
    }.intersection(schema.names):
        raise SchemaError(
            f"the parser needs these column names itself: {', '.join(sorted(conflicts))}"
        )
    passthrough_cols = [
        column for column in lines_df.columns if column not in _HEADER_COLUMNS
    ]
    field_indices = {
        field.name: get("places", index) for index, field in enumerate(schema)
    }
    raw_df = _with_fields(lines_df).withColumns(
        {name: get("fields", index) for name, index in field_indices.items()}
    )
    unquoted_df = raw_df.withColumns(
        {name: field_value(col(name)) for name in field_indices}
    )
    invalid_indices = [
        when(
            ~is_full_match(field.name, _number_pattern(field)),
            field_indices[field.name],
        )
        for field in schema
        if isinstance(field.dataType, NumericType)
    ]
    first_invalid_index = array_min(array(*invalid_indices).cast("array<int>"))
    checked_df = unquoted_df.withColumn(
        "bad_column", when(isnull("reason"), get("names", first_invalid_index))
    )
    return checked_df.select(
        *passthrough_cols,
        coalesce("reason", when(isnotnull("bad_column"), "bad_number")).alias("reason"),
        "bad_column",
        *(
            col(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        ),
        transform_values(
            "added_places", lambda _, index: field_value(get("fields", index))
        ).alias(ADDED_FIELDS),
    )


def get_rejected_lines(numbered_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the numbered lines after the header that fail to parse, with ``reason`` and ``bad_column``."""
    parsed_df = parse_lines(_get_data_lines(numbered_df, schema.names), schema)
    # Use a generator instead of a filter so that Spark does not parse each line twice.
    rejection = when(isnotnull("reason"), array(struct("reason", "bad_column")))
    return parsed_df.select(*numbered_df.columns, inline(rejection))


def infer_column_types(
    numbered_df: DataFrame, group_cols: Sequence[str], overrides: Mapping[str, str]
) -> DataFrame:
    """Infer each column's type from all its values on well-formed lines, and apply the ``overrides``."""
    valid_df = _with_fields(_get_data_lines(numbered_df)).filter(isnull("reason"))
    cells_df = valid_df.select(
        *group_cols, inline(arrays_zip("names", "fields")).alias("column_name", "field")
    )
    value_kind = (
        when(isnull("value"), "empty")
        .when(is_full_match("value", INTEGER_PATTERN), "integer")
        .when(is_full_match("value", DECIMAL_PATTERN), "decimal")
        .otherwise("text")
    )
    counts_df = (
        cells_df.withColumn("value", field_value(col("field")))
        .withColumn("kind", value_kind)
        .groupBy(*group_cols, "column_name")
        .agg(
            *(
                count_if(col("kind") == k).alias(f"n_{k}")
                for k in ("empty", "integer", "decimal", "text")
            )
        )
    )
    inferred_type = expr(
        """CASE WHEN n_text > 0 OR n_integer + n_decimal = 0 THEN 'string'
                WHEN n_decimal > 0 THEN 'double'
                ELSE 'bigint' END"""
    )
    override_types = (
        when(col("column_name") == column, dtype) for column, dtype in overrides.items()
    )
    return counts_df.withColumns(
        {
            "inferred_type": inferred_type,
            "final_type": coalesce(*override_types, inferred_type),
        }
    )


def _get_data_lines(numbered_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    first_lines_df = numbered_df.filter("line_no = 1").select("file_name", "line_text")
    return with_headers(
        numbered_df.filter("line_no > 1"), first_lines_df, ["file_name"], columns
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``fields``, and a rejection ``reason`` if the line is structurally invalid."""
    # A generator evaluates the split once, whereas a projection would be inlined into every downstream filter.
    split_df = lines_df.withColumn(
        "fields", explode(array(split_fields(col("line_text"))))
    )
    reason = expr(
        """CASE WHEN line_text = '' THEN 'blank'
                WHEN line_text = header THEN 'header'
                WHEN size(fields) <> size(names) THEN 'field_count'
                WHEN contains(line_text, '"') AND array_join(fields, ',') <> line_text THEN 'field_count' END"""
    )
    return split_df.withColumn("reason", reason)


def _number_pattern(field: StructField) -> str:
    return (
        INTEGER_PATTERN if isinstance(field.dataType, IntegralType) else DECIMAL_PATTERN
    )
