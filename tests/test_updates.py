from pathlib import Path

import pytest

from recordlake.filesystem import Files, TempDirectory
from recordlake.plans.schema import SALE_TYPES
from recordlake.plans.settings import PUBLISHED_PERIOD
from recordlake.plans.upserts import BestPriceTable, MonthlySnapshot
from recordlake.sources.zones import read_zone
from tests.builders import (
    list_data_files,
    collect_as_dict,
    notice_frame,
    raw_frame,
    values,
)
from tests.comparison import assert_same_rows

NOTICES = [
    {"notice_id": 1, "block": "tied"},
    {"notice_id": 3, "block": "beaten", "resale_price": 300e3},
    {"notice_id": 2, "block": "beaten", "resale_price": 300e3},
    {"notice_id": 4, "block": None, "month": "2014-04", "resale_price": None},
    {"notice_id": 5, "month": "2017-01"},
]
MERGED = [
    ("tied", 230e3, "r0", None, "unchanged"),
    ("beaten", 300e3, "r1", 2, "updated"),
    ("apart", 230e3, "r2", None, "unchanged"),
    (None, None, None, 4, "inserted"),
]


def untouched_folders(files_before, files_after):
    return {str(Path(path).parent) for path in files_before & files_after}


@pytest.mark.parametrize("in_own_folder", [True, False])
def test_snapshot_update_rewrites_only_changed_partitions(
    spark, tmp_path, in_own_folder
):
    def make_source_df(*months):
        return raw_frame(spark, *({"month": month} for month in months)).select(
            *SALE_TYPES
        )

    snapshot = MonthlySnapshot(
        TempDirectory(spark, str(tmp_path), "a copy")
        if in_own_folder
        else str(tmp_path / "a copy")
    )
    snapshot.create(make_source_df("2015-01", "2015-02", "2015-03", None))
    files_before = list_data_files(snapshot.zone.path)
    reissue_df = make_source_df("2015-01", "2015-02", "2015-02", "2015-04", None)
    assert collect_as_dict(snapshot.update(reissue_df), "month_key", "action") == {
        "2015-01": "unchanged",
        "2015-02": "replaced",
        "2015-03": "dropped",
        "2015-04": "added",
        "invalid": "unchanged",
    }
    files_after = list_data_files(snapshot.zone.path)
    assert Path(snapshot.zone.path, "month_key=2015-03").exists() != in_own_folder
    assert untouched_folders(files_before, files_after) == {
        "month_key=2015-01",
        "month_key=invalid",
    }
    assert_same_rows(
        read_zone(spark, snapshot.zone).drop("month_key").collect(),
        reissue_df.collect(),
    )
    assert values(snapshot.update(reissue_df), "action") == ["unchanged"] * 4
    assert list_data_files(snapshot.zone.path) == files_after


@pytest.fixture
def sales(spark, tmp_path):
    table = BestPriceTable(str(tmp_path / "sales"), PUBLISHED_PERIOD)
    table.create(
        raw_frame(
            spark,
            {"block": "tied"},
            {"block": "beaten"},
            {"block": "apart", "month": "2013-03"},
        )
    )
    return table


def collect_upsert_result(spark, table):
    return (
        table.read(spark)
        .select("block", "resale_price", "record_id", "notice_id", "status")
        .collect()
    )


@pytest.mark.parametrize(
    "batches", [[NOTICES], [NOTICES[2:], NOTICES[:2], NOTICES[2:]]]
)
def test_merge_is_idempotent_and_order_independent(spark, sales, batches):
    files_before = list_data_files(sales.table.path)
    for batch in batches:
        sales.merge(notice_frame(spark, *batch))
    assert_same_rows(collect_upsert_result(spark, sales), MERGED)
    assert files_before < list_data_files(sales.table.path)
    new_files = list_data_files(sales.table.path) - files_before
    assert sorted(Path(path).parent.name for path in new_files) == [
        "part=2012-01",
        "part=2014-04",
    ]


def test_merge_failure_before_commit_leaves_table_unchanged(spark, sales, monkeypatch):
    def fail_write(*_):
        raise OSError("stopped for the test")

    rows_before = collect_upsert_result(spark, sales)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Files, "write_text", fail_write)
        sales.merge(notice_frame(spark, *NOTICES))
    assert_same_rows(collect_upsert_result(spark, sales), rows_before)
    sales.merge(notice_frame(spark, *NOTICES))
    assert_same_rows(collect_upsert_result(spark, sales), MERGED)
