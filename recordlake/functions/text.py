"""Text patterns, ASCII case folding and digit codes."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    lpad,
    regexp_replace,
    substring,
    translate,
    trim,
)

from recordlake.functions.columns import ColumnOrName, as_column

# Up to 18 digits always fit in a bigint.
INTEGER_PATTERN = "-?[0-9]{1,18}"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(\.[0-9]+)?"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return true if the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def ascii_upper(text: ColumnOrName) -> Column:
    return translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: ColumnOrName) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_text(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters, trim leading and trailing spaces, and collapse repeated spaces."""
    return regexp_replace(trim(ascii_upper(text)), " +", " ")


def format_mask(text: ColumnOrName) -> Column:
    """Map ASCII digits to 9, uppercase letters to A and lowercase to a: ``07 TO 09`` becomes ``99 AA 99``."""
    return translate(
        text, digits + ascii_uppercase + ascii_lowercase, "9" * 10 + "A" * 26 + "a" * 26
    )


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def digit_code(text: ColumnOrName, width: int = 3) -> Column:
    """Extract digits and zero-pad or truncate to ``width``: ``19A`` becomes ``019``, ``1234`` becomes ``123``."""
    return lpad(extract_digits(text), width, "0")


def leading_digits(number: ColumnOrName, n: int = 2) -> Column:
    """Return the first ``n`` characters of an integer formatted without scientific notation."""
    return substring(as_column(number).cast("bigint").cast("string"), 1, n)


def zero_pad(number: ColumnOrName, width: Column | int) -> Column:
    """Zero-pad an integer to at least ``width`` digits. Longer values are never truncated."""
    text = as_column(number).cast("string")
    return lpad(text, greatest(length(text), lit(width)), "0")
