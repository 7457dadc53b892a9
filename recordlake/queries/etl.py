"""Queries that run the ETL stages individually and end to end."""

from __future__ import annotations

import hashlib
from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from recordlake.operators.frames import REJECT_REASON, Split
from recordlake.plans import etl, stages
from recordlake.plans.flow import dry_run
from recordlake.plans.lake import Lake
from recordlake.plans.loading import load_rows, load_sources
from recordlake.plans.prices import monthly_summary
from recordlake.plans.schema import (
    GROUP_MEAN,
    IDENTIFIER,
    PRICE,
    PRICE_GROUP,
    RECORD_ID,
    SOURCE,
)
from recordlake.plans.validation import COMPLETE_RULES
from recordlake.queries import inputs
from recordlake.queries.inputs import SETTINGS
from recordlake.sources.catalog import publish_table
from recordlake.sources.landing import write_landing_files
from recordlake.workspace import pin, pin_columnar, create_scratch_folder


def resale_etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from landing CSV files to the hashed table, persisting all zones and rejected rows."""
    landing = write_landing_files(inputs.read_csv_lines(spark, data_dir), SOURCE)
    lake = inputs.create_scratch_lake(spark)
    allowed_values_df = inputs.dictionary(spark, data_dir)
    etl.run_resale_etl(
        spark, landing, lake.root, allowed_values_df, SETTINGS.period, SETTINGS.run_date
    )
    return lake.read("hashed")


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw rows, quarantine the invalid ones, and return every row with its failed columns."""
    lake = inputs.create_lake_from_raw_sales(spark, data_dir)
    stages.validate(lake, inputs.dictionary(spark, data_dir))
    results_df = _read_stage_split(lake, "validate").rows.withColumn(
        "failed_columns", coalesce(REJECT_REASON, lit(""))
    )
    return Split(results_df).flagged("passed")


def clean_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter valid sales to the period, recompute leases, and flag the top-ranked row per sale key as kept."""
    lake = inputs.create_scratch_lake(
        spark, validated=inputs.build_flow(spark, data_dir).validation.kept
    )
    stages.clean(lake, SETTINGS)
    return _read_stage_split(lake, "clean").flagged()


def identify_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each cleaned sale's identifier and flag the top-ranked sale per identifier as kept."""
    lake = inputs.create_scratch_lake(
        spark, cleaned=inputs.build_flow(spark, data_dir).cleaned
    )
    stages.identify(lake, keep_mean=True)
    sales_df = _read_stage_split(lake, "identify").flagged()
    return sales_df.select(
        RECORD_ID, SOURCE, *PRICE_GROUP, "block", PRICE, GROUP_MEAN, IDENTIFIER, "kept"
    )


def hash_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each identifier with its digest so that end users never see the plaintext value."""
    lake = inputs.create_scratch_lake(
        spark, transformed=inputs.build_flow(spark, data_dir).transformed
    )
    stages.hash_identifiers(lake)
    return lake.read("hashed")


def publish_hashed_table(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    lake_folder: str | None = None,
) -> DataFrame:
    """Publish only the hashed zone as a SQL table and query it for a dashboard-style monthly summary."""
    lake = Lake(spark, lake_folder or _get_publish_folder(spark, data_dir))
    inputs.import_zone(lake, "hashed", inputs.build_flow(spark, data_dir).hashed)
    table_name = (
        table or f"hashed_resales_{hashlib.sha256(lake.root.encode()).hexdigest()[:12]}"
    )
    return monthly_summary(
        publish_table(spark, lake.finished_zone("hashed"), table_name)
    )


def resale_etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after the clean stage, resume it with the same run ID, and return the final lake inventory."""
    lake = inputs.create_scratch_lake(spark)
    load_raw = partial(load_rows, raw=inputs.read_raw_sales(spark, data_dir))
    run_pipeline = partial(
        etl.run_stages,
        lake,
        load_raw,
        inputs.dictionary(spark, data_dir),
        SETTINGS,
        run_id="nightly",
    )
    run_pipeline(stop_after="clean")
    run_pipeline()
    return etl.lake_inventory(lake)


def scheduled_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh after the latest source is reissued, and compare the hashed zone before and after."""
    lake = inputs.create_scratch_lake(spark)
    allowed_values_df = inputs.dictionary(spark, data_dir)

    def refresh(sources: dict[int, DataFrame]) -> DataFrame:
        etl.run_stages(
            lake, partial(load_sources, sources=sources), allowed_values_df, SETTINGS
        )
        return pin(etl.partition_totals(lake.read("hashed")))

    sources = inputs.read_source_tables(spark, data_dir)
    _, reissue_df = inputs.read_source_and_reissue(spark, data_dir)
    before_df = refresh(sources)
    return etl.compare_refresh(before_df, refresh(sources | {max(sources): reissue_df}))


def roll_out_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun with the completeness (not-null) rules and compare each record's failures and digest before and after."""
    lake = inputs.create_scratch_lake(spark)
    allowed_values_df = inputs.dictionary(spark, data_dir)
    etl.run_stages(
        lake,
        partial(load_rows, raw=inputs.read_raw_sales(spark, data_dir)),
        allowed_values_df,
        SETTINGS,
    )
    before_df = pin_columnar(etl.record_outcomes(lake))
    etl.run_stages(
        lake, None, allowed_values_df, replace(SETTINGS, rule_set=COMPLETE_RULES)
    )
    return etl.compare_outcomes(lake.read("raw"), before_df, etl.record_outcomes(lake))


def sampled_dry_run(
    spark: SparkSession, data_dir: str, n: int = 5, seed: int = inputs.TRIAL_SEED
) -> DataFrame:
    """Run the cleaning and identifier rules on a sample of `n` rows per source, without writing to any zone."""
    dry_run_df = dry_run(
        inputs.build_flow(spark, data_dir).validation.kept,
        SETTINGS,
        rows_per_source=n,
        seed=seed,
    )
    return dry_run_df.select(
        SOURCE,
        "draw_no",
        "n_candidates",
        RECORD_ID,
        "remaining_lease",
        IDENTIFIER,
        "kept",
    )


@cache
def _get_publish_folder(spark: SparkSession, data_dir: str) -> str:
    """Return a scratch lake folder, cached per session and input so that republishing reuses the same table."""
    return create_scratch_folder(spark, "published")


def _read_stage_split(lake: Lake, stage: str) -> Split:
    accepted_df, rejected_df = map(lake.read, stages.STAGE_ZONES[stage])
    return Split(accepted_df.unionByName(rejected_df, allowMissingColumns=True))
