"""Data lake layout: zone locations, and the manifests that track completion and staleness."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from recordlake.errors import StaleZoneError, UnfinishedZoneError
from recordlake.filesystem import Files
from recordlake.plans.schema import (
    CLEANED_SCHEMA,
    FAILURE_CASE_SCHEMA,
    IDENTIFIED_SCHEMA,
    MALFORMED_LINE_SCHEMA,
    RAW_SCHEMA,
    SOURCE,
)
from recordlake.sources.zones import Zone, read_zone

log = logging.getLogger(__name__)

_PARTITION_BY_SOURCE = (SOURCE,)
_PARTITION_BY_SOURCE_MONTH = (SOURCE, "month")
# The eight sales datasets. Each also carries any extra columns added by the publisher.
SALE_ZONES = {
    "raw": Zone("raw", RAW_SCHEMA, _PARTITION_BY_SOURCE),
    "validated": Zone("validated", RAW_SCHEMA, _PARTITION_BY_SOURCE),
    "failed_validation": Zone(
        "failed/validation", RAW_SCHEMA, _PARTITION_BY_SOURCE, rebalance=True
    ).for_rejects(),
    "cleaned": Zone(
        "cleaned", CLEANED_SCHEMA, _PARTITION_BY_SOURCE_MONTH, rebalance=True
    ),
    "failed_sale_key": Zone(
        "failed/sale_key", CLEANED_SCHEMA, _PARTITION_BY_SOURCE, rebalance=True
    ).for_rejects(),
    "transformed": Zone(
        "transformed", IDENTIFIED_SCHEMA, _PARTITION_BY_SOURCE_MONTH, rebalance=True
    ),
    "failed_identifier": Zone(
        "failed/identifier", IDENTIFIED_SCHEMA, _PARTITION_BY_SOURCE
    ).for_rejects(),
    "hashed": Zone(
        "hashed", IDENTIFIED_SCHEMA, _PARTITION_BY_SOURCE_MONTH, rebalance=True
    ),
}
ZONES = {
    **SALE_ZONES,
    "malformed_lines": Zone(
        "quarantine/malformed_lines",
        MALFORMED_LINE_SCHEMA,
        _PARTITION_BY_SOURCE,
        rebalance=True,
    ),
    "failure_cases": Zone("reports/failure_cases", FAILURE_CASE_SCHEMA),
}
_RECEIPT = "_RECEIPT.json"


@dataclass(frozen=True)
class StageManifest:
    """Metadata that a stage writes to each output zone once all of them are written and verified.

    ``inputs`` maps each input zone to the ``id`` of its manifest. ``added_fields`` lists the sales columns
    that are not in the declared schema.
    """

    stage: str
    run: str | None
    counts: dict[str, int | float | None] = field(default_factory=dict)
    id: str | None = None
    inputs: dict[str, str | None] = field(default_factory=dict)
    added_fields: list[dict] = field(default_factory=list)


@dataclass(frozen=True)
class Lake:
    """The zones under a ``root`` path. ``run`` labels the writes made through this object.

    ``mounted`` maps externally managed zones to their paths. These zones are read-only.
    """

    spark: SparkSession
    root: str
    mounted: Mapping[str, str] = field(default_factory=dict)
    run: str | None = None

    def zone(self, name: str, added: Sequence[StructField] = ()) -> Zone:
        """Return a writable zone, extended with the ``added`` columns if it is a sales zone."""
        if name in self.mounted:
            raise ValueError(
                f"the {name} zone is mounted from {self.mounted[name]} and cannot be written"
            )
        zone = replace(ZONES[name], path=f"{self.root}/{ZONES[name].path}")
        return zone.with_fields(*added) if name in SALE_ZONES else zone

    def finished_zone(self, name: str) -> Zone:
        """Return a readable zone. Raise if it is incomplete or an upstream zone has since been rewritten."""
        if name in self.mounted:
            return replace(ZONES[name], path=self.mounted[name])
        manifest = self.receipt(name)
        if manifest is None:
            raise UnfinishedZoneError(
                f"no stage has finished writing {self.zone(name).path}"
            )
        if not self.is_current(manifest):
            raise StaleZoneError(
                f"{self.zone(name).path} was made from rows that have been replaced since"
            )
        return self.zone(
            name,
            [StructField.fromJson(field_json) for field_json in manifest.added_fields],
        )

    def read(self, name: str) -> DataFrame:
        return read_zone(self.spark, self.finished_zone(name))

    def receipt(self, name: str) -> StageManifest | None:
        payload = (
            None
            if name in self.mounted
            else Files(self.spark).read_json(self._receipt_path(name))
        )
        return payload and StageManifest(**payload)

    def is_current(self, manifest: StageManifest) -> bool:
        """Return whether a stage's direct and transitive input zones are unchanged."""
        upstream = (
            (self.receipt(name), input_id) for name, input_id in manifest.inputs.items()
        )
        return all(
            parent and parent.id == input_id and self.is_current(parent)
            for parent, input_id in upstream
        )

    @contextmanager
    def writing(
        self,
        stage: str,
        *zone_names: str,
        reads: str | None = None,
        added: Sequence[StructField] = (),
    ) -> Iterator[StageManifest]:
        """Mark zones as incomplete until the block succeeds. The caller fills in the yielded manifest's counts."""
        files = Files(self.spark)
        input_manifest = reads and self.receipt(reads)
        inputs = {reads: input_manifest.id} if input_manifest else {}
        manifest = StageManifest(
            stage,
            self.run,
            {},
            uuid.uuid4().hex,
            inputs,
            [col.jsonValue() for col in added],
        )
        paths = [self._receipt_path(name) for name in zone_names]
        for path in filter(files.exists, paths):
            files.write_text(path, "")
        yield manifest
        for path in paths:
            files.write_text(path, json.dumps(asdict(manifest)))
        log.info("%s: %s", stage, manifest.counts)

    def mark_changed(self, name: str) -> None:
        """Invalidate downstream zones before modifying partitions of a completed zone."""
        self.finished_zone(name)
        new_manifest = replace(self.receipt(name), id=uuid.uuid4().hex)
        Files(self.spark).write_text(
            self._receipt_path(name), json.dumps(asdict(new_manifest))
        )

    def _receipt_path(self, name: str) -> str:
        return f"{self.zone(name).path}/{_RECEIPT}"
