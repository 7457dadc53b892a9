"""Idempotent Parquet sinks for ``foreachBatch``."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField

from recordlake.filesystem import Files
from recordlake.sources.live_table import BATCH_ID
from recordlake.sources.zones import Zone, overwrite_partitions, read_zone


@dataclass(frozen=True)
class AppendOnlyZone:
    """An append-only zone in which each partition is subpartitioned by batch ID."""

    zone: Zone

    def append(self, df: DataFrame, batch_id: int) -> None:
        overwrite_partitions(
            df.withColumn(BATCH_ID, lit(batch_id).cast("bigint")), self._by_batch()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if not Files(spark).exists(self.zone.path):
            return spark.read.schema(self.zone.schema).parquet()
        return read_zone(spark, self._by_batch()).drop(BATCH_ID)

    def _by_batch(self) -> Zone:
        zone = self.zone.with_fields(StructField(BATCH_ID, LongType()))
        return replace(zone, partition_by=(*zone.partition_by, BATCH_ID))
