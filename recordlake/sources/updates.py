"""Incremental zone updates that rewrite only changed partitions."""

from __future__ import annotations

from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from recordlake.filesystem import TempDirectory
from recordlake.operators.changes import diff_partitions
from recordlake.sources.zones import (
    Zone,
    overwrite_partitions,
    list_partition_folders,
    read_zone,
)
from recordlake.workspace import pin


def sync_partitions(
    zone: Zone, source_df: DataFrame, managed_dir: TempDirectory | None = None
) -> DataFrame:
    """Sync a zone with a single partition column to match ``source_df``, and return the action for each partition.

    Only changed partitions are written. Partitions missing from ``source_df`` are deleted if the zone is stored in
    ``managed_dir``. The library never deletes folders elsewhere, so otherwise they are overwritten with zero rows.
    """
    if managed_dir is not None and managed_dir.path != zone.path:
        raise ValueError(f"{zone.path} is not the folder that was made for it")
    spark = source_df.sparkSession
    (partition_col,) = zone.partition_by
    source_df = source_df.select(*zone.schema.names)
    actions_df = pin(diff_partitions(read_zone(spark, zone), source_df, partition_col))
    changes = actions_df.filter("action <> 'unchanged'").collect()
    if to_overwrite := [
        row[partition_col] for row in changes if row.action != "dropped"
    ]:
        overwrite_partitions(
            _filter_partitions(source_df, partition_col, to_overwrite), zone
        )
    if to_drop := [row[partition_col] for row in changes if row.action == "dropped"]:
        folders_df = _filter_partitions(
            list_partition_folders(spark, zone), partition_col, to_drop
        )
        folders = [unquote(row.folder) for row in folders_df.collect()]
        if managed_dir is not None:
            managed_dir.remove_entries(set(map(basename, folders)))
        else:
            for folder in folders:
                source_df.drop(partition_col).limit(0).write.mode("overwrite").parquet(
                    folder
                )
    return actions_df


def _filter_partitions(df: DataFrame, partition_col: str, values: list) -> DataFrame:
    matches_value = col(partition_col).isin(
        [value for value in values if value is not None]
    )
    return df.filter(
        matches_value | isnull(partition_col) if None in values else matches_value
    )
