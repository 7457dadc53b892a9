"""Configuration for a pipeline run."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from datetime import date

from recordlake.functions.lease import LEASE_MODES
from recordlake.functions.months import Period
from recordlake.operators.rule_sets import RuleSpec
from recordlake.plans.validation import STANDARD_RULES

PUBLISHED_PERIOD = Period("2012-01", "2016-12")


@dataclass(frozen=True)
class RunSettings:
    """Run parameters. No job reads the system clock, so a rerun with the same settings produces the same rows.

    Remaining leases are computed as of ``run_date`` using ``lease_mode``. ``salt`` is used for hashing
    and is never persisted. ``rule_set`` holds the validation rules.
    """

    run_date: date
    period: Period = PUBLISHED_PERIOD
    lease_mode: str = "year_end"
    salt: str | None = field(default=None, repr=False)
    rule_set: tuple[RuleSpec, ...] = STANDARD_RULES

    def __post_init__(self) -> None:
        if self.lease_mode not in LEASE_MODES:
            raise ValueError(
                f"lease_mode must be one of {LEASE_MODES}, not {self.lease_mode!r}"
            )

    def __str__(self) -> str:
        leases = f"{self.lease_mode} leases as of {self.run_date}"
        rules = (
            f"rule set {hashlib.sha256(repr(self.rule_set).encode()).hexdigest()[:16]}"
        )
        return f"{self.period.first} to {self.period.last}, {leases}, {rules}"
