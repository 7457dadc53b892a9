"""Queries for ingesting sources, combining them and tracking changes in reissues."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from recordlake.filesystem import TempDirectory
from recordlake.operators.changes import find_changed_keys, build_row_crosswalk
from recordlake.operators.frames import create_literal_df, other_columns
from recordlake.operators.unify import (
    union_matching_sources,
    schema_diff,
    tag_source,
    union_diagonal,
    cast_conflicting_columns_to_string,
)
from recordlake.plans.loading import backfill_source, load_csv_folder, load_sources
from recordlake.plans.schema import (
    CSV_TYPE_OVERRIDES,
    PRICE,
    RAW_SCHEMA,
    ROW_POSITION,
    SALE_KEY,
    SALE_SCHEMA,
    SOURCE,
)
from recordlake.plans.upserts import BestPriceTable, MonthlySnapshot
from recordlake.queries import inputs
from recordlake.queries.inputs import CURRENT_SOURCES, LEGACY_SOURCE, SETTINGS
from recordlake.sources import csv_files
from recordlake.sources.csv_lines import infer_column_types, get_rejected_lines
from recordlake.sources.landing import write_landing_files, list_source_folders
from recordlake.sources.zones import read_zone, write_zone
from recordlake.streaming.replay import split_into_deliveries
from recordlake.workspace import get_shared_folder

log = logging.getLogger(__name__)


def csv_to_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files with different headers into one typed raw zone, with traceable record IDs."""
    lake = inputs.create_scratch_lake(spark)
    load_csv_folder(
        lake, write_landing_files(inputs.read_csv_lines(spark, data_dir), SOURCE)
    )
    return lake.read("raw")


def read_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of each source for exploration, using type inference and Spark's permissive CSV reader."""
    folders = list_source_folders(
        spark, write_landing_files(inputs.read_csv_lines(spark, data_dir), SOURCE)
    )
    if not folders:
        return create_literal_df(
            spark,
            [],
            {field.name: field.dataType.simpleString() for field in RAW_SCHEMA[1:]},
        )
    sources = [
        tag_source(
            csv_files.read_csv_typed(spark, folder, CSV_TYPE_OVERRIDES), SOURCE, version
        )
        for version, folder in folders.items()
    ]
    combined_df = union_diagonal(cast_conflicting_columns_to_string(sources))
    return combined_df.select(SOURCE, *other_columns(combined_df, [SOURCE]))


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV lines with their location and rejection reason, to report to the publisher."""
    quarantine = inputs.create_scratch_lake(spark).zone("malformed_lines")
    write_zone(
        get_rejected_lines(inputs.read_csv_lines(spark, data_dir), SALE_SCHEMA),
        quarantine,
    )
    return read_zone(spark, quarantine)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all its values, and show where type overrides change the result."""
    return infer_column_types(
        inputs.read_csv_lines(spark, data_dir), [SOURCE], CSV_TYPE_OVERRIDES
    )


def unify_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the typed sources into one raw zone, with source tags and consecutive record IDs."""
    lake = inputs.create_scratch_lake(spark)
    load_sources(lake, inputs.read_source_tables(spark, data_dir))
    return lake.read("raw")


def strict_append_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sources that match the reference schema, and reject mismatched sources entirely."""
    sources = inputs.read_source_tables(
        spark, data_dir, (LEGACY_SOURCE, *CURRENT_SOURCES)
    )
    ref_version = CURRENT_SOURCES[0]
    combined_df, rejected_sources = union_matching_sources(sources, ref_version, SOURCE)
    for version, columns in rejected_sources.items():
        log.warning(
            "source %s is refused: it differs from source %s in %s",
            version,
            ref_version,
            ", ".join(columns),
        )
    return combined_df.select(SOURCE, *sources[ref_version].columns)


def source_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source schemas column by column."""
    return schema_diff(
        inputs.read_source_tables(spark, data_dir, (LEGACY_SOURCE, *CURRENT_SOURCES))
    )


def backfill_legacy_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the legacy source, which has different column types, without changing existing raw zone rows."""
    lake = inputs.create_scratch_lake(spark, raw=inputs.read_raw_sales(spark, data_dir))
    legacy_df = inputs.read_source_tables(spark, data_dir, [LEGACY_SOURCE])[
        LEGACY_SOURCE
    ]
    backfill_source(lake, legacy_df, LEGACY_SOURCE, inputs.dictionary(spark, data_dir))
    return lake.read("raw")


def source_reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale keys that were added or removed in a reissue, or whose price or row count changed."""
    return find_changed_keys(
        *inputs.read_source_and_reissue(spark, data_dir), SALE_KEY, PRICE
    )


def row_crosswalk_after_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source row's position to its position in the reissue to preserve lineage."""
    crosswalk_df = build_row_crosswalk(
        *inputs.read_source_and_reissue(spark, data_dir), ROW_POSITION
    )
    return crosswalk_df.select("old_row_pos", "new_row_pos", "month", "status")


def replace_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a month-partitioned source snapshot from its reissue, overwriting only changed partitions."""
    original_df, reissue_df = inputs.read_source_and_reissue(spark, data_dir)
    snapshot = MonthlySnapshot(
        TempDirectory(spark, get_shared_folder(spark), "monthly-copy")
    )
    snapshot.create(original_df)
    return snapshot.update(reissue_df)


def upsert_feed_into_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batches of new and updated sales into a stored table, keeping the highest price per sale key."""
    sales_table = BestPriceTable(
        inputs.output_path(spark, "best_prices"), SETTINGS.period
    )
    sales_table.create(inputs.read_raw_sales(spark, data_dir))
    notices_df = inputs.notices(spark, data_dir)
    for batch_path in split_into_deliveries(notices_df, deliveries=2):
        sales_table.merge(spark.read.schema(notices_df.schema).parquet(batch_path))
    return sales_table.read(spark)
