"""A keyed merge-on-read Parquet table whose write cost scales with the number of changed rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, negative, regexp_extract
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from recordlake.filesystem import Files
from recordlake.functions.columns import ColumnOrName, as_column
from recordlake.operators.dedup import deduplicate_unskewed
from recordlake.operators.joins import join_summary
from recordlake.sources.zones import Zone, write_zone

BATCH_ID = "batch_id"
IS_DELETED = "is_deleted"
# Manifest mapping each partition to its current folders. Written last to commit a batch.
_CONTENTS = "_CONTENTS.json"
_METADATA_FIELDS = (
    StructField(IS_DELETED, BooleanType()),
    StructField(BATCH_ID, LongType()),
)


@dataclass(frozen=True, eq=False)
class LiveTable:
    """A table with one row per ``key``. Batches write only changes, and reads return each key's latest version.

    ``partition`` must be derived from the key and be a short string of letters, digits and hyphens, such as a month.
    A partition that reaches ``snapshot_every`` folders is compacted into one, without reading or writing other
    partitions. Folders absent from the last two batch manifests are never read again and may be expired.
    """

    path: str
    schema: StructType
    key: tuple[str, ...]
    partition: ColumnOrName | None = None
    snapshot_every: int = 25

    def apply(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert one row per key, or delete the key if the optional ``is_deleted`` column is true.

        The batch commits atomically. Reuse the latest ``batch_id`` to replace that batch.
        """
        spark = changes_df.sparkSession
        files = Files(changes_df.sparkSession)
        last_batch_id, manifest = self._contents(spark, batch_id)
        batch_id = last_batch_id + 1 if batch_id is None else batch_id
        batch_df = changes_df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema),
            (col(IS_DELETED) if IS_DELETED in changes_df.columns else lit(False)).alias(
                IS_DELETED
            ),
            lit(batch_id).cast("bigint").alias(BATCH_ID),
            self._partition_name().alias("part"),
        )
        changes_folder = f"{batch_id:012d}-changes"
        snapshot_folder = f"{batch_id:012d}-snapshot"
        for part in self._write(batch_df, changes_folder):
            manifest.setdefault(part, []).append(changes_folder)
        if to_compact := {
            part: folders
            for part, folders in manifest.items()
            if len(folders) >= self.snapshot_every
        }:
            file_partition = regexp_extract(
                "_metadata.file_path", "/part=([^/]*)/[^/]*$", 1
            )
            versions_df = self._versions(spark, to_compact, to_compact)
            latest_df = self._newest(
                versions_df.withColumn("part", file_partition), versions_df.count()
            )
            manifest |= dict.fromkeys(to_compact, []) | dict.fromkeys(
                self._write(latest_df, snapshot_folder), [snapshot_folder]
            )
        files.write_text(
            f"{self.path}/{changes_folder}/{_CONTENTS}", json.dumps(manifest)
        )

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state preceding batch ID ``before``."""
        _, manifest = self._contents(spark, before)
        versions_df = self._versions(spark, manifest, manifest)
        return self._newest(versions_df, versions_df.count()).select(*self.schema.names)

    def look_up(
        self,
        lookup_df: DataFrame,
        join_keys: Sequence[ColumnOrName],
        before: int | None = None,
    ) -> DataFrame:
        """`read` only the rows matching ``lookup_df`` on ``join_keys``, which must be derived from the table key.

        Scans only the partitions present in ``lookup_df``, and drops unmatched rows before deduplicating versions.
        """
        spark = lookup_df.sparkSession
        join_cols = {
            f"_trait_{index}": as_column(join_key)
            for index, join_key in enumerate(join_keys)
        }
        _, manifest = self._contents(spark, before)
        if not manifest:
            return self._versions(spark, manifest, ()).select(*self.schema.names)
        partitions = [
            f"part={name}"
            for (name,) in lookup_df.select(self._partition_name()).distinct().collect()
        ]
        versions_df = self._versions(spark, manifest, partitions)
        keys_df = lookup_df.withColumns(join_cols).select(*join_cols).distinct()
        matched_df = join_summary(
            versions_df.withColumns(join_cols), keys_df, list(join_cols), "semi"
        ).drop(*join_cols)
        return self._newest(matched_df, versions_df.count()).select(*self.schema.names)

    def _partition_name(self) -> Column:
        return lit("all") if self.partition is None else as_column(self.partition)

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        schema = StructType(
            [*self.schema, *_METADATA_FIELDS, StructField("part", StringType())]
        )
        zone = Zone(f"{self.path}/{folder}", schema, ("part",), rebalance=True)
        write_zone(df, zone)
        return Files(df.sparkSession).names(zone.path)

    def _contents(
        self, spark: SparkSession, before: int | None
    ) -> tuple[int, dict[str, list[str]]]:
        """Return the ID and manifest of the latest committed batch, preceding ``before`` if given."""
        files = Files(spark)
        for name in reversed(files.names(self.path)):
            batch_id = int(name.partition("-")[0])
            if before is None or batch_id < before:
                if (
                    manifest := files.read_json(f"{self.path}/{name}/{_CONTENTS}")
                ) is not None:
                    return batch_id, manifest
        return -1, {}

    def _versions(
        self,
        spark: SparkSession,
        manifest: dict[str, list[str]],
        partitions: Iterable[str],
    ) -> DataFrame:
        folders = (
            f"{self.path}/{folder}/{part}"
            for part in partitions
            for folder in manifest.get(part, ())
        )
        return spark.read.schema(StructType([*self.schema, *_METADATA_FIELDS])).parquet(
            *folders
        )

    def _newest(self, versions_df: DataFrame, n_rows: int) -> DataFrame:
        """Keep each key's latest version unless deleted. Keys have at most one version per folder, so none is skewed."""
        return deduplicate_unskewed(
            versions_df, self.key, negative(BATCH_ID), n_rows
        ).filter(~col(IS_DELETED))
