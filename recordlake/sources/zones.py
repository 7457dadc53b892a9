"""Read and write zones: partitioned Parquet datasets with a declared schema."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass, replace
from threading import Thread

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, regexp_replace
from pyspark.sql.types import StringType, StructField, StructType

from recordlake.errors import SchemaError
from recordlake.operators.frames import REJECT_REASON, Split
from recordlake.operators.schemas import require_schema
from recordlake.session import temporary_settings

_COALESCE_WHEN_CACHING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_OBSERVATION_SECONDS = 5
# Concurrent writers keep one file open per output partition, avoiding a sort that could spill to disk.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


@dataclass(frozen=True)
class Zone:
    """The path, schema and partition columns of a dataset.

    Set ``rebalance`` for a zone with many partitions. Rows are then shuffled by the partition columns before
    writing, so tasks do not each write a small file to every partition. Large partitions are split.
    """

    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    rebalance: bool = False

    def with_fields(self, *fields: StructField) -> Zone:
        """Return a copy of the zone with any missing ``fields`` appended to its schema."""
        new_fields = [field for field in fields if field.name not in self.schema.names]
        return replace(self, schema=StructType([*self.schema, *new_fields]))

    def undeclared(self, df: DataFrame) -> list[StructField]:
        """Return the fields of ``df`` that are not in the zone's schema."""
        return [
            StructField(field.name, field.dataType)
            for field in df.schema
            if field.name not in self.schema.names
        ]

    def for_rejects(self) -> Zone:
        return self.with_fields(StructField(REJECT_REASON, StringType()))

    def for_arranged_rows(self) -> Zone:
        """Return a copy that skips the rebalance shuffle, for data where each task already writes few partitions."""
        return replace(self, rebalance=False)


def read_zone(spark: SparkSession, zone: Zone) -> DataFrame:
    """Read a zone with its declared types and column order, even if it is empty."""
    return spark.read.schema(zone.schema).parquet(zone.path).select(*zone.schema.names)


def read_with_merged_schema(spark: SparkSession, zone: Zone) -> DataFrame:
    """Read a zone with the merged schema of all its files, so that the stored columns can be validated."""
    try:
        return spark.read.parquet(zone.path, mergeSchema=True)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaError(
            f"the files of {zone.path} disagree on the type of a column"
        ) from error
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return read_zone(spark, zone)


def write_zone(df: DataFrame, zone: Zone, **metrics: Column) -> dict:
    """Overwrite the whole zone, removing any partitions from earlier runs.

    Returns the values of ``metrics``, aggregate expressions that are computed during the write.
    """
    output_df = _arranged(df, zone)
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    _write(
        output_df.observe(observation, *metric_exprs) if metric_exprs else output_df,
        zone,
        "static",
    )
    if not metric_exprs:
        return {}
    return (
        _observed(observation)
        or read_zone(df.sparkSession, zone).agg(*metric_exprs).first().asDict()
    )


def overwrite_partitions(df: DataFrame, zone: Zone) -> None:
    """Overwrite only the partitions present in ``df``, leaving the others untouched."""
    _write(_arranged(df, zone), zone, "dynamic")


def write_split(
    split: Split,
    zone: Zone,
    failed_zone: Zone,
    reuse: bool = True,
    **of_rejected: Column,
) -> dict:
    """Overwrite ``zone`` with the kept rows and ``failed_zone`` with the rejected rows.

    The input is cached for both writes. Disable ``reuse`` when it comes straight from a scan, which is cheaper
    to repeat than to cache. Returns the ``kept`` and ``rejected`` row counts, plus any ``of_rejected`` metrics.
    """
    if reuse:
        # Without this, caching would keep every small shuffle partition, and each would become a file.
        with temporary_settings(
            split.rows.sparkSession, {_COALESCE_WHEN_CACHING: "true"}
        ):
            split.rows.persist()
    try:
        rejected_metrics = write_zone(
            split.rejected, failed_zone, rejected=count("*"), **of_rejected
        )
        return write_zone(split.kept, zone, kept=count("*")) | rejected_metrics
    finally:
        if reuse:
            split.rows.unpersist()


def write_and_read_back(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write ``df`` as a zone with its own schema, then read it back."""
    zone = Zone(path, df.schema, partition_by)
    write_zone(df, zone)
    return read_zone(df.sparkSession, zone)


def list_partition_folders(spark: SparkSession, zone: Zone) -> DataFrame:
    """Return the partition values and ``folder`` URI of each non-empty partition."""
    folder = regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
    return (
        spark.read.schema(zone.schema)
        .parquet(zone.path)
        .select(*zone.partition_by, folder)
        .distinct()
    )


def _arranged(df: DataFrame, zone: Zone) -> DataFrame:
    require_schema(df, zone.schema)
    projected_df = df.select(*zone.schema.names)
    return (
        projected_df.hint("rebalance", *zone.partition_by)
        if zone.rebalance
        else projected_df
    )


def _write(rows: DataFrame, zone: Zone, overwrite_mode: str) -> None:
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    with temporary_settings(
        rows.sparkSession, _UNSORTED_WRITE if zone.partition_by else {}
    ):
        writer.partitionBy(*zone.partition_by).parquet(zone.path)


def _observed(observation: Observation) -> dict:
    """Return the observed metrics, or an empty dict if unavailable: a busy application may drop the listener event."""
    metrics = {}

    def wait_for_metrics() -> None:
        with suppress(Py4JError):
            metrics.update(observation.get)

    thread = Thread(target=wait_for_metrics, daemon=True)
    thread.start()
    thread.join(_OBSERVATION_SECONDS)
    return metrics
