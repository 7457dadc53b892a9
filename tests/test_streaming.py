import os
import random
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from recordlake.plans.flow import ResaleFlow
from recordlake.plans.schema import NOTICE_SCHEMA, SOURCE
from recordlake.sources.arrivals import read_file_stream
from recordlake.sources.landing import write_landing_files, read_landing_stream
from recordlake.sources.live_table import LiveTable
from recordlake.streaming.hashed_zone import HashedZone
from recordlake.streaming.ingest import CsvIngest
from recordlake.streaming.job import STATE_SETTINGS
from recordlake.streaming.notices import (
    BestPrices,
    FeedHealth,
    GroupMeans,
    NoticeValidation,
    PriceAlerts,
)
from tests.builders import (
    SETTINGS,
    list_data_files,
    dictionary_frame,
    frame,
    notice_frame,
    raw_frame,
    values,
)
from tests.comparison import assert_same_rows

FIRST_BATCH = [{"notice_id": 1}, {"notice_id": 2, "town": "alder"}]
SECOND_BATCH = [
    {"notice_id": 1},
    {"notice_id": 3, "resale_price": 900e3},
    {"notice_id": 3, "resale_price": 900e3},
]

# Job name -> (job factory, output columns to check, expected rows after both batches).
JOBS = {
    "validation": (
        lambda spark, folder: NoticeValidation(spark, folder, dictionary_frame(spark)),
        ["notice_id", "failed_columns"],
        [(1, ""), (2, "town"), (3, "")],
    ),
    "best prices": (
        BestPrices,
        ["town", "notice_id", "n_notices"],
        [("ALDER", 3, 2), ("alder", 2, 1)],
    ),
    "group means": (
        lambda spark, folder: GroupMeans(spark, folder, SETTINGS.period),
        ["town", "n_notices", "avg_price_digits"],
        [("ALDER", 2, "56"), ("alder", 1, "23")],
    ),
    "alerts": (
        lambda spark, folder: PriceAlerts(
            spark, folder, raw_frame(spark, {"month": "2009-01"}, {"month": "2014-01"})
        ),
        ["notice_id", "fence_year", "side"],
        [(3, 2009, "high")],
    ),
    "health": (
        lambda spark, folder: FeedHealth(spark, folder, dictionary_frame(spark)),
        ["n_deliveries", "n_notices", "n_invalid", "alert"],
        [(5, 3, 1, True)],
    ),
    "hashed zone": (
        lambda spark, folder: HashedZone(
            spark, folder, dictionary_frame(spark), SETTINGS
        ),
        ["notice_id"],
        [(3,)],
    ),
}


def deliver(spark, folder, notices):
    """Append notices to the streaming source directory and return a stream that reads it."""
    notice_frame(spark, *notices).coalesce(1).write.mode("append").parquet(
        str(folder / "arrivals")
    )
    return read_file_stream(spark, str(folder / "arrivals"), NOTICE_SCHEMA)


def backdate_one_month(path):
    os.utime(path, (time.time() - 30 * 86_400,) * 2)


def fail_before_commit(job, stream_df):
    """Fail the job after it writes a batch but before Spark commits it, forcing a replay on restart."""
    original_store_batch = job.store_batch

    def store_and_fail(batch_df, batch_id):
        original_store_batch(batch_df, batch_id)
        raise OSError("stopped for the test")

    job.store_batch = store_and_fail
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job.catch_up(stream_df)


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_is_idempotent(spark, tmp_path, name):
    make_job, columns, expected = JOBS[name]
    job = make_job(spark, str(tmp_path / "job"))
    assert job.read().collect() == []
    job.catch_up(deliver(spark, tmp_path, FIRST_BATCH))
    stream_df = deliver(spark, tmp_path, SECOND_BATCH)
    fail_before_commit(job, stream_df)
    restarted_job = make_job(spark, str(tmp_path / "job"))
    restarted_job.catch_up(stream_df)
    assert_same_rows(restarted_job.read().select(*columns).collect(), expected)
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_deduplicated_row_is_restored_when_identifier_collision_resolves(
    spark, tmp_path
):
    job = HashedZone(spark, str(tmp_path / "job"), dictionary_frame(spark), SETTINGS)
    job.catch_up(
        deliver(
            spark,
            tmp_path,
            [
                {"notice_id": 1},
                {"notice_id": 2, "town": "ASPEN", "resale_price": 239e3},
            ],
        )
    )
    (initial_row,) = job.read().select("notice_id", "resale_identifier").collect()
    assert initial_row.notice_id == 2
    mean_shifting_notice = {
        "notice_id": 3,
        "town": "ASPEN",
        "block": None,
        "resale_price": 500e3,
    }
    job.catch_up(
        deliver(
            spark, tmp_path, [mean_shifting_notice, {"notice_id": 4, "month": None}]
        )
    )
    identifiers = dict(job.read().select("notice_id", "resale_identifier").collect())
    assert (
        set(identifiers) == {1, 2} and identifiers[1] == initial_row.resale_identifier
    )
    assert values(job.failed.read(spark)) == [4]


def test_hashed_table_matches_full_recompute_after_each_batch(spark, tmp_path):
    rng = random.Random(9)
    value_pools = {
        "month": ["2012-01", "2013-01"],
        "town": ["ALDER", "ASPEN", "alder"],
        "block": ["1", "1A", "2", None],
        "resale_price": [None, 200e3, 205e3, 219_999.5, 230e3],
    }
    notices = [
        {
            "notice_id": n,
            **{name: rng.choice(pool) for name, pool in value_pools.items()},
        }
        for n in range(45)
    ]
    job = HashedZone(spark, str(tmp_path / "job"), dictionary_frame(spark), SETTINGS)
    seen = []
    for _ in range(3):
        batch = rng.choices(notices, k=15)
        seen += batch
        job.catch_up(deliver(spark, tmp_path, batch))
        full_run = ResaleFlow(
            notice_frame(spark, *seen).distinct(),
            dictionary_frame(spark),
            SETTINGS,
            "notice_id",
        )
        assert_same_rows(
            job.read().collect(), full_run.hashed.select(*job.read().columns).collect()
        )


def test_landing_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing" / f"{SOURCE}=2"
    landing_dir.parent.mkdir()
    stream_df = read_landing_stream(spark, str(landing_dir.parent))
    job = CsvIngest(spark, str(tmp_path / "job"))
    job.catch_up(stream_df)
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        "month,resale_price,unit\n2012-01,5,U1\n\n2012-02,7,\n"
    )
    job.catch_up(stream_df)
    (landing_dir / "b [1].csv").write_text("resale_price\nwithheld\n")
    backdate_one_month(landing_dir / "b [1].csv")
    fail_before_commit(job, stream_df)
    restarted_job = CsvIngest(spark, job.folder)
    restarted_job.catch_up(stream_df)
    assert sorted(restarted_job.read().collect()) == [
        ("a.csv", 2, 2, 1, 12.0),
        ("b [1].csv", 2, 0, 1, None),
    ]
    loaded_df = restarted_job.raw.read(spark).select("month", "added_fields.unit")
    assert sorted(loaded_df.collect()) == [("2012-01", "U1"), ("2012-02", None)]
    quarantined_df = restarted_job.quarantine.read(spark).select("file_name", "line_no")
    assert sorted(quarantined_df.collect()) == [("a.csv", 3), ("b [1].csv", 2)]


def test_multipart_file_is_ingested_in_one_batch_despite_size_limit(spark, tmp_path):
    lines = [
        (2, "long.csv", n, "resale_price" if n == 1 else "x" if n == 8 else "1")
        for n in range(1, 10)
    ]
    archive_df = frame(
        spark, f"{SOURCE} int, file_name string, line_no long, line_text string", lines
    )
    job = CsvIngest(spark, str(tmp_path / "job"))
    job.catch_up(
        read_landing_stream(
            spark,
            write_landing_files(archive_df, SOURCE, lines_per_part=3),
            batch_bytes=1,
        )
    )
    assert job.read().collect() == [("long.csv", 2, 7, 1, 7.0)]
    assert values(job.quarantine.read(spark), "line_no") == [8]
    assert len({Path(path).parent for path in list_data_files(job.raw.zone.path)}) == 1


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    job = NoticeValidation(spark, str(tmp_path / "job"), dictionary_frame(spark))
    job.catch_up(deliver(spark, tmp_path, FIRST_BATCH))
    files_before = list_data_files(tmp_path / "arrivals")
    stream_df = deliver(spark, tmp_path, SECOND_BATCH)
    for name in list_data_files(tmp_path / "arrivals") - files_before:
        backdate_one_month(tmp_path / "arrivals" / name)
    for _ in range(2):
        job.catch_up(stream_df)
    assert sorted(values(job.read())) == [1, 2, 3]


def test_single_month_batch_does_not_read_or_write_other_partitions(spark, tmp_path):
    job = HashedZone(spark, str(tmp_path / "job"), dictionary_frame(spark), SETTINGS)
    months = ["2012-01", "2013-01", "2012-02"]
    job.catch_up(
        deliver(
            spark,
            tmp_path,
            [{"notice_id": n, "month": month} for n, month in enumerate(months)],
        )
    )
    files_before = list_data_files(job.folder)
    affected_partitions = {"part=2012-01", "part=01"}
    for path in files_before:
        if Path(path).parent.name not in affected_partitions:
            # Corrupt the file so that any attempt to read it fails.
            Path(job.folder, path).write_text("not Parquet")
    job.catch_up(deliver(spark, tmp_path, [{"notice_id": 9, "resale_price": 900e3}]))
    assert {
        Path(path).parent.name for path in list_data_files(job.folder) - files_before
    } == affected_partitions


def test_snapshot_rewrites_only_partitions_due_for_compaction(spark, tmp_path):
    table = LiveTable(
        str(tmp_path),
        StructType.fromDDL("k string, v int"),
        ("k",),
        "k",
        snapshot_every=2,
    )
    for changes in ([("a", 1), ("b", 1)], [("a", 2)]):
        table.apply(frame(spark, table.schema, changes))
    assert_same_rows(table.read(spark).collect(), [("a", 2), ("b", 1)])
    assert [path.name for path in tmp_path.glob("*-snapshot/part=*")] == ["part=a"]


def test_live_table_reads_are_consistent_across_snapshots(spark, tmp_path):
    table = LiveTable(
        str(tmp_path), StructType.fromDDL("k string, v int"), ("k",), snapshot_every=2
    )
    batches = [
        [("a", 1, False), (None, 1, False)],
        [("a", 0, True), ("b", 2, False)],
        [(None, 3, False)],
        [],
    ]
    states = [
        [],
        [("a", 1), (None, 1)],
        [("b", 2), (None, 1)],
        [("b", 2), (None, 3)],
        [("b", 2), (None, 3)],
    ]
    for batch_id, changes in enumerate(batches):
        table.apply(
            frame(spark, "k string, v int, is_deleted boolean", changes), batch_id
        )
    for before_batch_id, expected in enumerate(states):
        assert_same_rows(table.read(spark, before_batch_id).collect(), expected)
    assert all("2-snapshot" in path for path in table.read(spark).inputFiles())
