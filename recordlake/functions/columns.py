"""Helpers for naming and combining columns."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, from_json, isnotnull, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string to avoid a call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*columns: str) -> Column:
    """Return true if all columns are non-null. Empty strings and NaN count as non-null."""
    return all_of(isnotnull(column) for column in columns)


def all_positive(*columns: str) -> Column:
    return all_of(col(column) > 0 for column in columns)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the sorted, comma-separated names whose condition is true, or an empty string if none match."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )
