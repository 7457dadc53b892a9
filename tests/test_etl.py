import hashlib
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from recordlake.errors import (
    AuditError,
    SchemaError,
    StaleZoneError,
    UnfinishedZoneError,
)
from recordlake.operators.frames import split_by
from recordlake.operators.rule_sets import RuleSpec
from recordlake.plans import identifier_audits, stages
from recordlake.plans.etl import get_final_zone_records, run_stages
from recordlake.plans.flow import ResaleFlow, dry_run
from recordlake.plans.identifiers import with_resale_identifier
from recordlake.plans.lake import SALE_ZONES, Lake
from recordlake.plans.lineage import record_lineage
from recordlake.plans.loading import backfill_source, load_csv_folder, load_rows
from recordlake.plans.validation import COMPLETE_RULES
from recordlake.queries.inputs import create_scratch_lake
from recordlake.sources.zones import write_and_read_back, write_zone
from tests.builders import (
    SALE,
    SETTINGS,
    list_data_files,
    dictionary_frame,
    collect_as_dict,
    raw_frame,
    values,
)
from tests.comparison import assert_same_rows

# One row for each possible pipeline outcome.
SALES = [
    {},
    {"resale_price": 100e3, "tabling_version": 3},
    {
        "month": "2013-01",
        "town": "ASPEN",
        "block": "19A",
        "resale_price": 239e3,
        "tabling_version": 3,
    },
    {"month": "2014-06", "block": None},
    {"month": "2011-12"},
    {"town": "alder", "storey_range": None},
]
LINEAGE = [
    ("r0", "identifier_duplicate", "r2", "r2"),
    ("r1", "sale_key_duplicate", "r0", "r2"),
    ("r2", "published", None, "r2"),
    ("r3", "no_identifier", None, None),
    ("r4", "out_of_period", None, None),
    ("r5", "invalid", None, None),
]


@pytest.fixture(scope="module")
def flow(spark):
    return ResaleFlow(raw_frame(spark, *SALES), dictionary_frame(spark), SETTINGS)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def run(lake, flow, **options):
    return run_stages(
        lake,
        partial(load_rows, raw=flow.raw),
        flow.dictionary,
        flow.settings,
        **options,
    )


def assert_lake_equals(lake, flow):
    for name, expected in flow.datasets().items():
        assert lake.read(name).dtypes == expected.dtypes
        assert_same_rows(lake.read(name).collect(), expected.collect())


def test_identifier_concatenates_block_mean_price_month_and_town(spark):
    sales_df = raw_frame(
        spark,
        {"resale_price": 220e3},
        {"resale_price": 240e3, "block": "1234"},
        {"resale_price": None},
    )
    assert values(with_resale_identifier(sales_df), "resale_identifier") == [
        "S0192301A",
        "S1232301A",
        "S0192301A",
    ]
    assert (
        values(with_resale_identifier(sales_df, "-"), "resale_identifier")[0]
        == "S-019-23-01-A"
    )


def test_lineage_tracks_rows_through_both_dedup_steps(either_spark):
    flow = ResaleFlow(
        raw_frame(either_spark, *SALES), dictionary_frame(either_spark), SETTINGS
    )
    assert sorted(record_lineage(flow).collect()) == LINEAGE


def test_run_reports_counts_and_full_refresh_removes_stale_data(spark, lake, flow):
    counts = {receipt.stage: receipt.counts for receipt in run(lake, flow)}
    assert counts == {
        "load": {"source_2": 4, "source_3": 2, "kept": 6},
        "validate": {"kept": 5, "rejected": 1, "field_failures": 2},
        "clean": {"received": 4, "kept": 3, "rejected": 1, "kept_ratio": 3 / 4},
        "identify": {"received": 3, "kept": 1, "rejected": 2, "kept_ratio": 1 / 3},
        "hash": {"kept": 1, "rejected": 0},
    }
    published = (
        lake.read("hashed")
        .select("record_id", "remaining_lease", "resale_identifier")
        .collect()
    )
    assert published == [
        ("r2", "58 years, 4 months", hashlib.sha256(b"S0192301A").hexdigest())
    ]

    refreshed_flow = replace(flow, raw=raw_frame(spark, {"month": "2015-05"}))
    run(lake, refreshed_flow)
    assert_lake_equals(lake, refreshed_flow)
    assert {
        str(Path(path).parent) for path in list_data_files(f"{lake.root}/hashed")
    } == {"tabling_version=2/month=2015-05"}


def test_run_resumes_from_stage_that_failed_mid_write(lake, flow, monkeypatch):
    original_write_split = stages.write_split

    def fail_in_identify_stage(split, zone, failed_zone, **options):
        if zone.path.endswith("transformed"):
            write_zone(split.rejected, zone)
            raise OSError("stopped for the test")
        return original_write_split(split, zone, failed_zone, **options)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(stages, "write_split", fail_in_identify_stage)
        run(lake, flow, run_id="night")
    with pytest.raises(UnfinishedZoneError):
        stages.hash_identifiers(lake)
    assert not Path(lake.zone("hashed").path).exists()
    committed_files = {
        path
        for path in list_data_files(lake.root)
        if not path.startswith("transformed")
    }

    assert [receipt.stage for receipt in run(lake, flow, run_id="night")] == list(
        stages.STAGE_ZONES
    )
    assert committed_files <= list_data_files(lake.root)
    assert_lake_equals(lake, flow)


def test_changed_settings_trigger_rerun_and_salt_is_not_persisted(lake, flow):
    # The salt is a dummy test value.
    salted_flow = replace(
        flow, settings=replace(SETTINGS, run_date=date(2030, 1, 1), salt="made-up-salt")
    )
    run(lake, flow, run_id="night", stop_after="clean")
    run(lake, salted_flow, run_id="night")
    published = (
        lake.read("hashed").select("remaining_lease", "resale_identifier").collect()
    )
    assert published == [
        ("54 years, 10 months", hashlib.sha256(b"made-up-saltS0192301A").hexdigest())
    ]
    assert not any(
        b"made-up-salt" in path.read_bytes()
        for path in Path(lake.root).rglob("*")
        if path.is_file()
    )


def test_empty_raw_zone_produces_empty_lake(lake, flow):
    receipts = run(lake, replace(flow, raw=flow.raw.limit(0)))
    assert [receipt.counts["kept"] for receipt in receipts] == [0] * 5
    assert lake.read("hashed").collect() == []


@pytest.mark.parametrize(
    "spoil",
    [lambda df: df.drop("town"), lambda df: df.withColumn("month", lit(201201))],
)
def test_validation_fails_on_missing_column_or_type_mismatch(
    lake, flow, tmp_path, spoil
):
    spoil(flow.raw).write.parquet(str(tmp_path / "raw"))
    with pytest.raises(SchemaError):
        stages.validate(
            replace(lake, mounted={"raw": str(tmp_path / "raw")}), flow.dictionary
        )
    assert not Path(lake.root).exists()


def test_validation_preserves_extra_columns_and_can_infer_dictionary(lake, flow):
    load_rows(lake, flow.raw.withColumn("agent", lit("x")))
    stages.validate(lake, None)
    assert collect_as_dict(
        lake.read("failed_validation"), "record_id", "reject_reason"
    ) == {"r5": "storey_range"}
    assert values(lake.read("validated"), "agent") == ["x"] * 5


def test_validation_merges_schemas_across_partitions(lake, flow, tmp_path):
    df = flow.raw.filter("record_id = 'r0'").drop("tabling_version")
    df.write.parquet(f"{tmp_path}/raw/tabling_version=2")
    df.withColumn("agent", lit("x")).write.parquet(f"{tmp_path}/raw/tabling_version=3")
    mounted_lake = replace(lake, mounted={"raw": f"{tmp_path}/raw"})
    stages.validate(mounted_lake, flow.dictionary)
    assert collect_as_dict(lake.read("validated"), "tabling_version", "agent") == {
        2: None,
        3: "x",
    }
    df.withColumn("town", lit(7)).write.parquet(f"{tmp_path}/raw/tabling_version=4")
    with pytest.raises(SchemaError):
        stages.validate(mounted_lake, flow.dictionary)


def test_new_source_columns_propagate_to_all_zones_and_extend_sale_key(
    lake, flow, tmp_path
):
    landing_dir = tmp_path / "landing" / "tabling_version=2"
    landing_dir.mkdir(parents=True)
    header = ",".join(SALE)
    line = ",".join("" if value is None else str(value) for value in SALE.values())
    (landing_dir / "a.csv").write_text(
        f"unit no.,{header},Record_ID\nU1,{line},x\nU2,{line},x\nU2,{line},x\n"
    )
    (landing_dir / "b.csv").write_text(f"{header}\n{line}\n")
    run_stages(
        lake,
        partial(load_csv_folder, folder=str(landing_dir.parent)),
        flow.dictionary,
        SETTINGS,
    )
    assert all(
        {"unit_no_", "added_Record_ID"} < set(lake.read(name).columns)
        for name in SALE_ZONES
    )
    actual = (
        get_final_zone_records(lake, SETTINGS.period)
        .orderBy("record_id")
        .select("unit_no_", "zone")
        .collect()
    )
    expected_zones = [
        "hashed",
        "failed_identifier",
        "failed_sale_key",
        "failed_identifier",
    ]
    assert actual == list(zip(["U1", "U2", "U2", None], expected_zones))


def test_changed_rule_set_rebuilds_lake_and_failure_cases(lake, flow):
    default_failures = [
        ("r5", "storey_range", "not_null", None),
        ("r5", "town", "membership", "alder"),
    ]
    run(lake, flow, run_id="night", stop_after="validate")
    assert_same_rows(lake.read("failure_cases").collect(), default_failures)
    rule_set = (*COMPLETE_RULES, RuleSpec("block", "pattern", "[0-9]+"))
    strict_flow = replace(flow, settings=replace(SETTINGS, rule_set=rule_set))
    run(lake, strict_flow, run_id="night")
    new_failures = [
        ("r2", "block", "pattern", "19A"),
        ("r3", "block", "not_null", None),
    ]
    assert_same_rows(
        lake.read("failure_cases").collect(), default_failures + new_failures
    )
    with pytest.raises(SchemaError, match="agent"):
        stages.validate(lake, flow.dictionary, [RuleSpec("agent", "not_null")])
    assert_lake_equals(lake, strict_flow)
    assert stages.validate(lake, None, []).counts["kept"] == len(SALES)


def test_changed_salt_rehashes_and_standalone_stage_invalidates_downstream_zones(
    lake, flow
):
    # The salts are dummy test values.
    first_run, same_salt_run, new_salt_run = (
        run(lake, replace(flow, settings=replace(SETTINGS, salt=salt)), run_id="night")
        for salt in ("a", "a", "b")
    )
    assert first_run == same_salt_run and first_run[:-1] == new_salt_run[:-1]
    assert values(lake.read("hashed"), "resale_identifier") == [
        hashlib.sha256(b"bS0192301A").hexdigest()
    ]
    stages.clean(lake, SETTINGS)
    for name in ("transformed", "failed_identifier", "hashed"):
        with pytest.raises(StaleZoneError):
            lake.finished_zone(name)


def test_rejected_load_leaves_raw_zone_readable(lake, flow):
    load_rows(lake, flow.raw)
    with pytest.raises(SchemaError):
        load_rows(lake, flow.raw.drop("town"))
    assert lake.read("raw").count() == len(SALES)


def test_mounted_zone_is_read_only(lake, flow, tmp_path):
    with pytest.raises(ValueError, match="mounted"):
        load_rows(replace(lake, mounted={"raw": str(tmp_path)}), flow.raw)


def test_stage_fails_audit_on_duplicate_keys(spark, flow, monkeypatch):
    lake = create_scratch_lake(spark, validated=flow.validation.kept)
    monkeypatch.setattr(
        stages, "dedup_by_sale_key", lambda df: split_by(df, lit(True), "never")
    )
    with pytest.raises(AuditError):
        stages.clean(lake, SETTINGS)
    assert lake.receipt("cleaned") is None


def test_duplicate_identifiers_are_not_hashed(spark, flow):
    lake = create_scratch_lake(
        spark, transformed=flow.transformed.union(flow.transformed)
    )
    with pytest.raises(AuditError):
        stages.hash_identifiers(lake)
    assert lake.receipt("hashed") is None


def test_backfill_writes_only_its_partition_and_is_idempotent(spark, lake, flow):
    run(lake, flow, stop_after="validate")
    files_before = list_data_files(lake.root)
    integer_columns = {
        "row_pos": 7,
        "block": 19,
        "floor_area_sqm": 90,
        "resale_price": 12_000_000,
    }
    legacy_df = raw_frame(spark, {"flat_model": "SLAB"}).drop(
        "record_id", "tabling_version", "remaining_lease"
    )
    legacy_df = legacy_df.withColumns(
        {name: lit(value).cast("long") for name, value in integer_columns.items()}
    )
    for _ in range(2):
        backfill_source(lake, legacy_df, 1, flow.dictionary)
    assert files_before < list_data_files(lake.root)
    backfilled_df = (
        lake.read("raw")
        .filter("tabling_version = 1")
        .select("record_id", "block", "flat_model", "resale_price")
    )
    assert backfilled_df.collect() == [("001-0", "19", "Slab", 12e6)]
    with pytest.raises(StaleZoneError):
        lake.read("validated")


def test_dry_run_returns_every_sampled_row(flow):
    result_df = dry_run(flow.validation.kept, SETTINGS, rows_per_source=5, seed=1)
    expected = [
        ("r0", "S0192301A", False),
        ("r1", None, False),
        ("r2", "S0192301A", True),
    ]
    assert (
        sorted(result_df.select("record_id", "resale_identifier", "kept").collect())
        == expected
    )


def test_identifiers_are_recoverable_only_from_unsalted_digests(spark, flow):
    extreme_prices_df = raw_frame(
        spark, {"resale_price": 990e3}, {"block": "7", "resale_price": 10.0}
    )
    recovered_df = identifier_audits.recover_identifiers(
        replace(flow, raw=extreme_prices_df).hashed
    )
    assert collect_as_dict(recovered_df, "record_id", "recovered_identifier") == {
        "r0": "S0194901A",
        "r1": "S0074901A",
    }
    salted_flow = replace(flow, settings=replace(SETTINGS, salt="pinch"))
    assert values(
        identifier_audits.recover_identifiers(salted_flow.hashed), "recovered"
    ) == [False]


def test_review_sheet_is_sorted_across_output_files(crowded_spark, tmp_path):
    sales_df = raw_frame(
        crowded_spark, *({"month": f"2012-{n * 5 % 12 + 1:02}"} for n in range(40))
    )
    write_and_read_back(
        identifier_audits.build_review_sheet(with_resale_identifier(sales_df)),
        str(tmp_path / "sheet"),
    )
    files = sorted((tmp_path / "sheet").glob("*.parquet"))
    assert len(files) > 1
    assert [
        n for path in files for n in pq.read_table(path)["sort_no"].to_pylist()
    ] == list(range(1, 41))
