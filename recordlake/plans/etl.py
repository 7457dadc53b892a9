"""Run all pipeline stages on a lake, either from scratch or by resuming a previous attempt."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    lit,
    lower,
    sort_array,
    unhex,
)

from recordlake.functions.months import Period
from recordlake.operators.frames import union_all
from recordlake.plans.lake import Lake, StageManifest
from recordlake.plans.loading import load_csv_folder
from recordlake.plans.schema import IDENTIFIER, PRICE, RECORD_ID, SOURCE
from recordlake.plans.settings import RunSettings
from recordlake.plans.stages import (
    STAGE_ZONES,
    Stage,
    build_downstream_stages,
    was_hashed_with,
)


def run_stages(
    lake: Lake,
    load: Stage | None,
    dictionary: DataFrame | None,
    settings: RunSettings,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> list[StageManifest]:
    """Load, validate, clean, identify and hash, and return each stage's manifest. A failure aborts the run.

    ``load`` populates the raw zone (see `recordlake.plans.loading`); pass None to use the existing raw zone.
    A ``run_id`` identifies one set of inputs. Rerunning with the same id and settings skips completed stages
    and resumes from the first incomplete one; changing the salt reruns only the hash stage.
    A different or omitted id triggers a full refresh that overwrites every zone.
    """
    if stop_after not in (None, *STAGE_ZONES):
        raise ValueError(
            f"stop_after must be one of {list(STAGE_ZONES)}, not {stop_after!r}"
        )
    lake = replace(lake, run=f"{run_id or uuid.uuid4().hex}: {settings}")
    manifests, resuming = [], True
    for stage, run_stage in {
        "load": load,
        **build_downstream_stages(dictionary, settings),
    }.items():
        if run_stage is not None:
            existing_manifest = (
                _get_current_run_manifest(lake, stage) if resuming else None
            )
            resuming = existing_manifest is not None and (
                stage != "hash" or was_hashed_with(lake, settings.salt)
            )
            manifests.append(existing_manifest if resuming else run_stage(lake))
        if stage == stop_after:
            break
    return manifests


def run_resale_etl(
    spark: SparkSession,
    input_folder: str,
    lake_folder: str,
    dictionary: DataFrame | None,
    period: Period,
    run_date: date,
    run_id: str | None = None,
) -> list[StageManifest]:
    """Build the hashed table from the CSV files in a landing folder, persisting every intermediate zone."""
    load = partial(load_csv_folder, folder=input_folder)
    return run_stages(
        Lake(spark, lake_folder),
        load,
        dictionary,
        RunSettings(run_date, period),
        run_id,
    )


def lake_inventory(lake: Lake) -> DataFrame:
    """Return the row count, distinct record id count and price sum per source in each of the eight zones."""
    names = [name for zones in STAGE_ZONES.values() for name in zones]
    df = union_all(
        lake.read(name).select(lit(name).alias("zone"), SOURCE, RECORD_ID, PRICE)
        for name in names
    )
    return df.groupBy("zone", SOURCE).agg(
        count("*").alias("n_rows"),
        count_distinct(RECORD_ID).alias("n_record_ids"),
        F.sum(PRICE).alias("price_sum"),
    )


def get_final_zone_records(lake: Lake, period: Period) -> DataFrame:
    """Return each raw record from the last ``zone`` it reached, with the common columns and its digest, if any."""
    zones = {
        name: lake.read(name)
        for name in (
            "failed_validation",
            "failed_sale_key",
            "failed_identifier",
            "hashed",
        )
    }
    zones["validated"] = lake.read("validated").filter(
        ~period.contains("month").eqNullSafe(True)
    )
    common_cols = [
        column[0]
        for column in zones["hashed"].dtypes
        if column in zones["validated"].dtypes
    ]
    digests = {
        name: col(IDENTIFIER) if name == "hashed" else lit(None) for name in zones
    }
    return union_all(
        df.select(
            *common_cols, lit(name).alias("zone"), digests[name].alias(IDENTIFIER)
        )
        for name, df in zones.items()
    )


def partition_totals(hashed_df: DataFrame) -> DataFrame:
    """Return the row count and price sum for each partition of the hashed zone."""
    return hashed_df.groupBy(SOURCE, "month").agg(
        count("*").alias("rows"), F.sum(PRICE).alias("price_sum")
    )


def compare_refresh(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the `partition_totals` of two runs, reporting 0 rows for a missing partition."""
    before, after = (
        totals.withColumnsRenamed(
            {"rows": f"rows_{suffix}", "price_sum": f"price_sum_{suffix}"}
        )
        for suffix, totals in (("before", before), ("after", after))
    )
    joined = before.join(after, [SOURCE, "month"], "full").fillna(
        {"rows_before": 0, "rows_after": 0}
    )
    return joined.select(
        SOURCE,
        "month",
        "rows_before",
        "rows_after",
        "price_sum_before",
        "price_sum_after",
    )


def record_outcomes(lake: Lake) -> DataFrame:
    """Return each invalid record's failed ``checks`` as ``column:check``, and each published record's ``digest``."""
    checks = array_join(
        sort_array(collect_list(concat_ws(":", "column_name", "check_name"))), ","
    )
    failed = lake.read("failure_cases").groupBy(RECORD_ID).agg(checks.alias("checks"))
    published = lake.read("hashed").select(RECORD_ID, col(IDENTIFIER).alias("digest"))
    return failed.unionByName(published, allowMissingColumns=True)


def compare_outcomes(raw: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Join every raw record to its `record_outcomes` from two runs."""
    records = raw.select(RECORD_ID, SOURCE)
    for suffix, outcomes in (("before", before), ("after", after)):
        # Digests do not compress, so shuffle them as binary, which is half the size of the hex string.
        binary_df = outcomes.withColumn("digest", unhex("digest"))
        records = records.join(
            binary_df.toDF(RECORD_ID, f"checks_{suffix}", f"digest_{suffix}"),
            RECORD_ID,
            "left",
        )
    check_cols = ["checks_before", "checks_after"]
    digest_cols = (
        lower(F.hex(name)).alias(name) for name in ("digest_before", "digest_after")
    )
    return records.fillna("", check_cols).select(
        RECORD_ID, SOURCE, *check_cols, *digest_cols
    )


def _get_current_run_manifest(lake: Lake, stage: str) -> StageManifest | None:
    manifests = [lake.receipt(name) for name in STAGE_ZONES[stage]]
    is_complete = all(
        manifest is not None and manifest.run == lake.run for manifest in manifests
    )
    return manifests[0] if is_complete and lake.is_current(manifests[0]) else None
