"""Input tables and settings shared by the built-in queries."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recordlake.plans.flow import ResaleFlow
from recordlake.plans.lake import Lake
from recordlake.plans.settings import RunSettings
from recordlake.sources.zones import write_zone
from recordlake.workspace import create_scratch_folder

SETTINGS = RunSettings(run_date=date(2026, 7, 17))
CURRENT_SOURCES = (2, 3, 4)
LEGACY_SOURCE = 1
# Random seeds: one for row-level sampling, one for dry runs and spot checks.
ROW_SEED = 22345
TRIAL_SEED = 4


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "resale_raw")


def notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "resale_feed")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "resale_csv_lines")


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "allowed_values")


def read_source_tables(
    spark: SparkSession, data_dir: str, versions: Iterable[int] = CURRENT_SOURCES
) -> dict[int, DataFrame]:
    return {
        version: table(spark, data_dir, f"resale_source_{version}")
        for version in versions
    }


def read_source_and_reissue(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "resale_source_4"), table(
        spark, data_dir, "resale_source_4_reissue"
    )


def build_flow(
    spark: SparkSession, data_dir: str, pin_stages: bool = False
) -> ResaleFlow:
    return ResaleFlow(
        read_raw_sales(spark, data_dir),
        dictionary(spark, data_dir),
        SETTINGS,
        pin_stages=pin_stages,
    )


def output_path(spark: SparkSession, name: str) -> str:
    return f"{create_scratch_folder(spark, 'output')}/{name}"


def create_lake_from_raw_sales(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake that mounts the existing raw table as its raw zone, without copying it."""
    return Lake(
        spark,
        create_scratch_folder(spark, "lake"),
        mounted={"raw": f"{data_dir}/resale_raw.parquet"},
    )


def create_scratch_lake(spark: SparkSession, **zones: DataFrame) -> Lake:
    """Create a scratch lake populated with only the given zones, as input for a stage."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    for zone_name, df in zones.items():
        import_zone(lake, zone_name, df)
    return lake


def import_zone(lake: Lake, zone_name: str, df: DataFrame) -> None:
    """Write a DataFrame computed outside the lake to the given zone."""
    extra_cols = lake.zone(zone_name).undeclared(df)
    with lake.writing("import", zone_name, added=extra_cols):
        write_zone(df, lake.zone(zone_name, extra_cols))
