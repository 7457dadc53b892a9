"""Pipeline stages downstream of loading. Each reads one zone, overwrites the next, and can run independently.

Key uniqueness is checked on the written data, and a stage that fails its check writes no manifest. Columns
outside the declared schema pass through every stage. Running a stage makes its downstream zones stale.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from recordlake.errors import AuditError, SchemaError
from recordlake.functions.columns import all_of
from recordlake.functions.digests import sha256_hex
from recordlake.functions.numbers import total
from recordlake.operators.audits import count_rows_and_keys
from recordlake.operators.domains import learn_domains
from recordlake.operators.frames import REJECT_REASON, Split
from recordlake.operators.hashing import pseudonymize
from recordlake.operators.rule_sets import RuleSpec, build_rules, dictionary_columns
from recordlake.operators.rules import failure_cases, split_valid
from recordlake.operators.schemas import require_schema
from recordlake.plans.cleaning import dedup_by_sale_key, prepare_sales, sale_key
from recordlake.plans.identifiers import dedup_by_identifier, with_resale_identifier
from recordlake.plans.lake import Lake, StageManifest
from recordlake.plans.schema import GROUP_MEAN, IDENTIFIER, RECORD_ID, SOURCE
from recordlake.plans.settings import RunSettings
from recordlake.plans.validation import CHECKED_SCHEMA, STANDARD_RULES
from recordlake.sources.zones import (
    read_with_merged_schema,
    read_zone,
    write_split,
    write_zone,
)
from recordlake.workspace import pin

Stage = Callable[[Lake], StageManifest]

# The sales zones that each stage writes: accepted rows first, then rejected rows.
STAGE_ZONES = {
    "load": ("raw",),
    "validate": ("validated", "failed_validation"),
    "clean": ("cleaned", "failed_sale_key"),
    "identify": ("transformed", "failed_identifier"),
    "hash": ("hashed",),
}


def build_downstream_stages(
    dictionary: DataFrame | None, settings: RunSettings
) -> dict[str, Stage]:
    """Return this module's stages in execution order, as callables that take a lake."""
    return {
        "validate": partial(
            validate, dictionary=dictionary, rule_set=settings.rule_set
        ),
        "clean": partial(clean, settings=settings),
        "identify": identify,
        "hash": partial(hash_identifiers, salt=settings.salt),
    }


def validate(
    lake: Lake,
    dictionary: DataFrame | None,
    rule_set: Sequence[RuleSpec] = STANDARD_RULES,
) -> StageManifest:
    """Write valid and invalid raw rows to separate zones, and record each rule violation as a failure case.

    Without a dictionary, every category value found in the raw zone is allowed.
    """
    raw = read_with_merged_schema(lake.spark, lake.finished_zone("raw"))
    require_schema(raw, CHECKED_SCHEMA)
    if missing := {spec.column_name for spec in rule_set} - set(raw.columns):
        raise SchemaError(
            f"the rules name columns that the raw zone lacks: {', '.join(sorted(missing))}"
        )
    if dictionary is None and dictionary_columns(rule_set):
        dictionary = pin(learn_domains(raw, dictionary_columns(rule_set)))
    rules = build_rules(rule_set, dictionary)
    zone_names = (*STAGE_ZONES["validate"], "failure_cases")
    added_fields = lake.zone("validated").undeclared(raw)
    zone, failed_zone, cases_zone = (
        lake.zone(name, added_fields) for name in zone_names
    )
    with lake.writing(
        "validate", *zone_names, reads="raw", added=added_fields
    ) as manifest:
        n_failed_fields = total(size(F.split(REJECT_REASON, ",")))
        counts = write_split(
            split_valid(raw, rules),
            zone,
            failed_zone,
            reuse=False,
            field_failures=n_failed_fields,
        )
        write_zone(
            failure_cases(read_zone(lake.spark, failed_zone), rules, RECORD_ID),
            cases_zone,
        )
        manifest.counts.update(counts)
    return manifest


def clean(lake: Lake, settings: RunSettings) -> StageManifest:
    """Write the period's sales, deduplicated by sale key. Rows outside the period are dropped, not quarantined."""
    prepared_df = prepare_sales(lake.read("validated"), settings)
    return _write_deduplicated(
        lake,
        "clean",
        "validated",
        dedup_by_sale_key(prepared_df),
        sale_key(prepared_df),
    )


def identify(lake: Lake, keep_mean: bool = False) -> StageManifest:
    """Write cleaned sales, deduplicated by identifier. ``keep_mean`` retains the group mean used to derive it."""
    identified_df = with_resale_identifier(lake.read("cleaned"))
    split = dedup_by_identifier(
        identified_df if keep_mean else identified_df.drop(GROUP_MEAN)
    )
    return _write_deduplicated(lake, "identify", "cleaned", split, [IDENTIFIER])


def hash_identifiers(lake: Lake, salt: str | None = None) -> StageManifest:
    """Write the transformed rows with hashed identifiers, and verify that the digests are unique."""
    transformed_df = lake.read("transformed")
    added_fields = lake.zone("hashed").undeclared(transformed_df)
    zone = lake.zone("hashed", added_fields)
    with lake.writing(
        "hash", "hashed", reads="transformed", added=added_fields
    ) as manifest:
        write_zone(
            pseudonymize(transformed_df, IDENTIFIER, salt), zone.for_arranged_rows()
        )
        n_rows, n_digests = count_rows_and_keys(
            read_zone(lake.spark, zone), [IDENTIFIER], nullable=False
        )
        if n_rows != n_digests:
            raise AuditError(f"{zone.path} has {n_rows} rows for {n_digests} digests")
        manifest.counts.update(kept=n_rows, rejected=0)
    return manifest


def was_hashed_with(lake: Lake, salt: str | None) -> bool:
    """Check whether the hashed zone used ``salt`` by recomputing one digest, so no salt metadata is stored."""
    sample_row = lake.read("transformed").first()
    if sample_row is None:
        return True
    same_row = all_of(
        col(column).eqNullSafe(sample_row[column])
        for column in (SOURCE, "month", RECORD_ID)
    )
    same_digest = col(IDENTIFIER) == sha256_hex(lit(sample_row[IDENTIFIER]), salt)
    return not lake.read("hashed").filter(same_row & same_digest).isEmpty()


def _write_deduplicated(
    lake: Lake, stage: str, reads: str, split: Split, key: Sequence[str]
) -> StageManifest:
    zone_names = STAGE_ZONES[stage]
    added_fields = lake.zone(zone_names[0]).undeclared(split.kept)
    zone, failed_zone = (lake.zone(name, added_fields) for name in zone_names)
    with lake.writing(stage, *zone_names, reads=reads, added=added_fields) as manifest:
        n_rejected = write_split(split, zone.for_arranged_rows(), failed_zone)[
            "rejected"
        ]
        n_rows, n_keys = count_rows_and_keys(read_zone(lake.spark, zone), key)
        if n_rows != n_keys:
            raise AuditError(
                f"{zone.path} has {n_rows} rows for {n_keys} values of ({', '.join(key)})"
            )
        n_input = n_rows + n_rejected
        ratio = n_rows / n_input if n_input else None
        manifest.counts.update(
            received=n_input, kept=n_rows, rejected=n_rejected, kept_ratio=ratio
        )
    return manifest
