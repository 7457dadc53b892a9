"""Registry for looking up built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from recordlake.queries import (
    audits,
    basics,
    coverage,
    duplicates,
    etl,
    loading,
    prices,
    profiles,
    samples,
    streams,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    etl,
    loading,
    validation,
    coverage,
    profiles,
    duplicates,
    audits,
    samples,
    prices,
    streams,
    basics,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_for(query: Query) -> str | None:
    """Return the query's DuckDB SQL equivalent, or None if it has none."""
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, f"{query.__name__.upper()}_SQL", None)
