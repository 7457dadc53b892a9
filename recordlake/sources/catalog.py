"""Publishing a zone as an SQL table."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.types import StructType

from recordlake.errors import SchemaError
from recordlake.filesystem import Files
from recordlake.functions.columns import quoted
from recordlake.operators.schemas import require_schema
from recordlake.operators.skew import repartition_for_fanout
from recordlake.sources.zones import Zone, read_with_merged_schema


def publish_table(spark: SparkSession, zone: Zone, table_name: str) -> DataFrame:
    """Register a zone as an external table and sync its partitions.

    Raises unless every file has exactly the declared columns, types and partition keys. Publish again to
    pick up a rewritten zone. An existing table with a different location or schema is never altered or dropped.
    """
    location = Files(spark).qualified(zone.path)
    _validate_file_layout(spark, zone, location)
    table = ".".join(map(quoted, table_name.split(".")))
    if spark.catalog.tableExists(table):
        _validate_existing_table(spark, table, zone, location)
    else:
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}"
            for field in zone.schema
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, zone.partition_by))})"
            if zone.partition_by
            else ""
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet {partition_clause} LOCATION '{escaped_location}'"
        )
    if zone.partition_by:
        spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*zone.schema.names)


def _validate_file_layout(spark: SparkSession, zone: Zone, location: str) -> None:
    """Read all Parquet footers on the executors, then validate one file per distinct schema and partition layout."""

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = (pq.read_schema(uri) for uri in batch["arrow_uri"].to_pylist())
            yield batch.append_column(
                "footer",
                pa.array([f"{schema.names} {schema.types}" for schema in schemas]),
            )

    uri = col("_metadata.file_path")
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(zone.path)
    )
    files_df = listing_df.select(
        uri.alias("uri"), regexp_replace(uri, "^s3[an]:", "s3:").alias("arrow_uri")
    )
    footers_df = repartition_for_fanout(files_df, ["uri"]).mapInArrow(
        read_footers, "uri string, arrow_uri string, footer string"
    )
    partition_layout = regexp_replace("uri", "=[^/]*|/[^/]*$", "")
    data_schema = StructType(
        [field for field in zone.schema if field.name not in zone.partition_by]
    )
    for *_, sample_uri in (
        footers_df.groupBy("footer", partition_layout)
        .agg(F.min("uri"))
        .toLocalIterator()
    ):
        path = Files(spark).qualified(unquote(sample_uri))
        partition_keys = tuple(
            folder.partition("=")[0]
            for folder in path.removeprefix(location).split("/")[1:-1]
        )
        if partition_keys != zone.partition_by:
            raise SchemaError(
                f"{path} is partitioned by {partition_keys}, not by {zone.partition_by}"
            )
        require_schema(spark.read.parquet(path), data_schema, strict=True)
    require_schema(read_with_merged_schema(spark, zone), zone.schema, strict=True)


def _validate_existing_table(
    spark: SparkSession, table: str, zone: Zone, location: str
) -> None:
    metadata = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
    }
    if (
        "Location" not in metadata
        or Files(spark).qualified(metadata["Location"]) != location
    ):
        raise SchemaError(f"{table} already exists and does not lie at {location}")
    require_schema(spark.table(table), zone.schema, strict=True)
    partition_keys = tuple(
        column.name for column in spark.catalog.listColumns(table) if column.isPartition
    )
    if partition_keys != zone.partition_by:
        raise SchemaError(
            f"{table} is partitioned by {partition_keys}, not by {zone.partition_by}"
        )
