"""Declarative validation rules, so a run can use a different rule set without code changes."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from recordlake.operators.rules import (
    Rule,
    dictionary_rules,
    rule_in,
    rule_matches,
    rule_not_null,
)


class RuleSpec(NamedTuple):
    """A rule definition: ``not_null``, ``pattern`` with a regular expression, or ``membership`` with a JSON list.

    A membership rule without a list reads the column's allowed values from the dictionary.
    """

    column_name: str
    rule: str
    parameter: str | None = None


def read_rule_set(df: DataFrame) -> tuple[RuleSpec, ...]:
    """Collect `RuleSpec` rows from a table, such as proposed rules, skipping any marked ``withheld``."""
    active = df.filter(isnull("withheld")) if "withheld" in df.columns else df
    fields = [
        name for name in RuleSpec._fields if name != "parameter" or name in df.columns
    ]
    return tuple(
        sorted((RuleSpec(*row) for row in active.select(*fields).collect()), key=repr)
    )


def build_rules(
    rule_set: Sequence[RuleSpec], dictionary: DataFrame | None = None
) -> list[Rule]:
    """Build a `Rule` for each distinct spec in ``rule_set``."""
    rules, lookup_columns = [], []
    for spec in dict.fromkeys(rule_set):
        match spec:
            case (column, "not_null", _):
                rules.append(rule_not_null(column))
            case (column, "pattern", str(pattern)):
                rules.append(rule_matches(column, pattern))
            case (column, "membership", str(values)):
                rules.append(rule_in(column, json.loads(values)))
            case (column, "membership", None) if dictionary is not None:
                lookup_columns.append(column)
            case _:
                raise ValueError(
                    f"{spec} is of an unknown kind, or lacks its parameter"
                )
    return rules + (
        dictionary_rules(dictionary, lookup_columns) if lookup_columns else []
    )


def dictionary_columns(rule_set: Sequence[RuleSpec]) -> list[str]:
    """Return the columns whose allowed values come from the dictionary."""
    return sorted(
        {
            column
            for column, rule, parameter in rule_set
            if rule == "membership" and parameter is None
        }
    )
