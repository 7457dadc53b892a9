"""The columns, keys and declared schemas of resale data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def schema_of(*mappings: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns from one or more mappings of name to type."""
    return StructType(
        [
            StructField(name, dtype)
            for mapping in mappings
            for name, dtype in mapping.items()
        ]
    )


RECORD_ID = "record_id"
NOTICE_ID = "notice_id"
SOURCE = "tabling_version"
ROW_POSITION = "row_pos"
PRICE = "resale_price"
AREA = "floor_area_sqm"
IDENTIFIER = "resale_identifier"
GROUP_MEAN = "avg_price_group"

_FLAT_COLUMN_TYPES = {
    "month": StringType(),
    "town": StringType(),
    "flat_type": StringType(),
    "block": StringType(),
    "street_name": StringType(),
    "storey_range": StringType(),
    AREA: DoubleType(),
    "flat_model": StringType(),
}
_LINEAGE_TYPES = {RECORD_ID: StringType(), SOURCE: IntegerType()}

# The registry provides no sale id, so these columns form the natural key of a sale.
SALE_KEY_TYPES = {**_FLAT_COLUMN_TYPES, "lease_commence_date": LongType()}
SALE_TYPES = {**SALE_KEY_TYPES, "remaining_lease": LongType(), PRICE: DoubleType()}
# Cleaning renames lease_commence_date, which holds a year, and formats the remaining lease as a string.
CLEANED_KEY_TYPES = {**_FLAT_COLUMN_TYPES, "lease_commence_year": LongType()}
CLEANED_SALE_TYPES = {
    **CLEANED_KEY_TYPES,
    "remaining_lease": StringType(),
    PRICE: DoubleType(),
}

SALE_KEY = tuple(SALE_KEY_TYPES)
CLEANED_KEY = tuple(CLEANED_KEY_TYPES)
PRICE_GROUP = ("month", "town", "flat_type")
BUILDING_KEY = ("town", "street_name", "block")
CATEGORY_COLUMNS = ("town", "flat_type", "flat_model")
TEXT_COLUMNS = tuple(
    name for name, dtype in SALE_TYPES.items() if dtype == StringType()
)
NUMBER_COLUMNS = tuple(name for name in SALE_TYPES if name not in TEXT_COLUMNS)

# Schema inference would otherwise read areas, prices and blocks as integers if a file has only whole numbers.
CSV_TYPE_OVERRIDES = {AREA: "double", PRICE: "double", "block": "string"}

SALE_SCHEMA = schema_of(SALE_TYPES)
RAW_SCHEMA = schema_of(_LINEAGE_TYPES, SALE_TYPES)
CLEANED_SCHEMA = schema_of(_LINEAGE_TYPES, CLEANED_SALE_TYPES)
IDENTIFIED_SCHEMA = schema_of(
    _LINEAGE_TYPES, CLEANED_SALE_TYPES, {IDENTIFIER: StringType()}
)
NOTICE_SCHEMA = schema_of(
    {
        NOTICE_ID: LongType(),
        "published_at": TimestampType(),
        "registered_at": TimestampType(),
    },
    SALE_TYPES,
)
FAILURE_CASE_SCHEMA = schema_of(
    dict.fromkeys(
        (RECORD_ID, "column_name", "check_name", "failure_value"), StringType()
    )
)
MALFORMED_LINE_SCHEMA = schema_of(
    {
        "file_name": StringType(),
        "line_no": LongType(),
        SOURCE: IntegerType(),
        "line_text": StringType(),
        "reason": StringType(),
        "bad_column": StringType(),
    }
)
