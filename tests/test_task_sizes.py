"""Check that per-task sort and aggregation input does not grow with input split size. All sales data is synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from recordlake.functions.digests import random_sort_key
from recordlake.operators import audits, dedup, hashing, joins, sampling
from recordlake.operators.groups import top_per_group
from recordlake.operators.joins import BROADCAST_BYTES_SETTING
from recordlake.operators.skew import (
    HOT_KEY_THRESHOLD_CONF,
    ROWS_PER_TASK_CONF,
    estimate_num_partitions,
)
from recordlake.plans.schema import NOTICE_SCHEMA
from recordlake.queries.registry import all_queries, sql_for
from recordlake.streaming.hashed_zone import HashedZone
from recordlake.streaming.replay import replay_table
from tests.builders import (
    SETTINGS,
    list_data_files,
    dictionary_frame,
    notice_frame,
    raw_frame,
    session_with,
    values,
)
from tests.comparison import assert_matches_sql

SALES = [
    {
        "month": f"201{2 + n % 2}-0{1 + n % 3}",
        "block": str(n % 4),
        "street_name": f"LANE {n % 11}",
        "resale_price": 230_000.0 + 1_000 * (n % 7),
    }
    for n in [*range(60), 0, 1, 2]
]
NOTICES = [
    {**sale, "notice_id": n, "resale_price": 300_000.0 + n}
    for n, sale in enumerate(SALES[:50])
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tables")
    dfs = {
        "resale_raw": raw_frame(spark, *SALES),
        "resale_feed": notice_frame(spark, *NOTICES),
        "allowed_values": dictionary_frame(spark),
    }
    for name, df in dfs.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def small_tasks(spark):
    """Return a session targeting five rows per task, where groups of up to 20 rows are not hot keys.

    AQE is disabled so that physical plans are final before execution.
    """
    return session_with(
        spark,
        {
            ROWS_PER_TASK_CONF: "5",
            HOT_KEY_THRESHOLD_CONF: "40",
            "spark.sql.adaptive.enabled": "false",
        },
    )


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed or written to Parquet during a test."""
    captured_plans = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = DataFrameWriter.parquet

    def spy_checkpoint(df):
        captured_plans.append(plan_of(df))
        return original_checkpoint(df)

    def spy_write(writer, path):
        captured_plans.append(plan_of(writer._df))
        return original_write(writer, path)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return captured_plans


@pytest.fixture
def shortlists(monkeypatch):
    """Capture the number of candidate rows sorted by each sampling pass during a test."""
    row_counts = []

    def spy_top_per_group(df, *args):
        row_counts.append(df.count())
        return top_per_group(df, *args)

    monkeypatch.setattr(sampling, "top_per_group", spy_top_per_group)
    return row_counts


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_unshuffled_scans(plans, operator_pattern="Sort |Aggregate"):
    """Return the scans that feed an operator matching `operator_pattern` with no shuffle in between."""
    unshuffled_scans = []
    for plan in plans:
        path = []
        for indent, node in re.findall(
            r"^([ :+-]*)(?:\*\(\d+\) )?(.+)$", plan, re.MULTILINE
        ):
            path = [(depth, name) for depth, name in path if depth < len(indent)]
            path.append((len(indent), re.match(r"\W*\w* ?", node)[0]))
            stage_operators = ",".join(name for _, name in path).rpartition("Exchange")[
                2
            ]
            if re.match("FileScan|Scan ", node) and re.search(
                operator_pattern, stage_operators
            ):
                unshuffled_scans.append(node.partition("]")[0])
    return unshuffled_scans


def test_partition_count_scales_with_row_count(spark):
    assert estimate_num_partitions(spark, 1_000) is None
    assert estimate_num_partitions(spark, 40_000_000) == max(
        160, spark.sparkContext.defaultParallelism
    )
    assert (
        estimate_num_partitions(
            session_with(spark, {"spark.sql.shuffle.partitions": "5000"}), 1_000_000_000
        )
        == 4_000
    )


def test_deduplication_is_correct_when_repartitioned_with_hot_key(small_tasks):
    df = small_tasks.range(120).selectExpr(
        "id", "IF(id < 60, id DIV 2, NULL) AS k", "double(id % 2) AS price"
    )
    deduplicated_df = dedup.deduplicate_by_rank(
        df, ["k"], dedup.descending_rank_key("price", "id")
    )
    assert sorted(values(deduplicated_df)) == list(range(1, 63, 2))


def test_hashed_zone_shuffles_before_sorting(small_tasks, plans, tmp_path):
    job = HashedZone(
        small_tasks, str(tmp_path), dictionary_frame(small_tasks), SETTINGS
    )
    job.store_batch(notice_frame(small_tasks, *NOTICES), 0)
    assert not find_unshuffled_scans([*plans, plan_of(job.read())], "Sort ")
    assert sorted(values(job.read(), "notice_id")) == list(range(38, 50))


def test_micro_batch_writes_one_file_per_month(spark, tmp_path):
    job = HashedZone(spark, str(tmp_path), dictionary_frame(spark), SETTINGS)
    replay_table(job, notice_frame(spark, *NOTICES), NOTICE_SCHEMA, deliveries=1)
    assert len(list_data_files(tmp_path / "sales")) == len(
        {notice["month"] for notice in NOTICES}
    )


def test_month_partitioned_writes_do_not_add_rebalance_shuffle(spark, tables, plans):
    query = all_queries()["roll_out_rule_set"]
    assert_matches_sql(query(spark, tables), sql_for(query), tables)
    assert not re.search("month.*REBALANCE", "".join(plans))


@pytest.mark.parametrize(
    "name",
    [
        "identifier_review_export",
        "identify_resales",
        "row_ratio",
        "stage_reconciliation",
        "identifier_extensions",
        "audit_categoricals",
        "building_segments",
        "identifier_remap_after_feed",
        "profile_columns",
        "identifier_dedup_bias",
        "like_for_like_price_index",
        "hash_lookup",
        "identifier_collisions",
        "attach_columns",
        "digest_reversal_audit",
    ],
)
def test_query_shuffles_sales_before_sorting_or_aggregating(
    small_tasks, tables, plans, name
):
    query = all_queries()[name]
    df = query(small_tasks, tables)
    assert not [
        scan
        for scan in find_unshuffled_scans([*plans, plan_of(df)])
        if re.search("record_id|street_name", scan)
    ]
    if sql := sql_for(query):
        assert_matches_sql(df, sql, tables)


def test_sampling_sorts_only_candidates_and_selects_lowest_sort_keys(spark, shortlists):
    df = spark.range(20_000).selectExpr("id", "IF(id < 2, NULL, id % 2) AS k")
    sample_df = sampling.sample_per_stratum(df, ["k"], 5, 4, ["id"])
    expected_df = top_per_group(df, ["k"], [random_sort_key(4, ["id"])], 5)
    assert set(sample_df.drop("n_candidates").collect()) == set(expected_df.collect())
    assert sum(shortlists) < 400


def test_sampling_expands_candidates_when_many_rows_share_sort_key(spark, shortlists):
    df = spark.range(20_000).selectExpr("id % 2 AS id", "id % 2 AS k")
    sample_df = sampling.sample_stratified(df, ["k"], 6, 4, ["id"])
    assert sorted(sample_df.collect()) == [
        (k, k, draw_no, 10_000) for k in (0, 1) for draw_no in (1, 2, 3)
    ]
    assert shortlists[0] < shortlists[-1]


def test_upsert_does_not_shuffle_target_when_batch_keys_exceed_broadcast_limit(
    spark, tables, plans
):
    query = all_queries()["upsert_feed_into_sales"]
    assert_matches_sql(
        query(session_with(spark, {BROADCAST_BYTES_SETTING: "500"}), tables),
        sql_for(query),
        tables,
    )
    assert set(re.findall(r"(\w+Join) .*LeftSemi", "".join(plans))) == {
        "BroadcastHashJoin"
    }


def test_count_rows_and_keys_repartitions_before_aggregating(
    small_tasks, tables, monkeypatch
):
    count_dfs, original_count_by = [], audits.count_by

    def spy_count_by(*args):
        count_dfs.append(original_count_by(*args))
        return count_dfs[-1]

    monkeypatch.setattr(audits, "count_by", spy_count_by)
    raw_df = small_tasks.read.parquet(f"{tables}/resale_raw.parquet")
    assert audits.count_rows_and_keys(raw_df, ["record_id"]) == (63, 63)
    assert audits.count_rows_and_keys(raw_df, ["street_name", "remaining_lease"]) == (
        63,
        11,
    )
    assert audits.count_rows_and_keys(
        raw_df, ["record_id", "remaining_lease"], nullable=False
    ) == (63, 0)
    assert count_dfs and not find_unshuffled_scans(map(plan_of, count_dfs))


def test_identify_resales_uses_concurrent_writers_for_every_zone(
    spark, tables, monkeypatch
):
    max_writers = {}
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        max_writers[path.rpartition("/")[2]] = int(
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        return original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    query = all_queries()["identify_resales"]
    assert_matches_sql(query(spark, tables), sql_for(query), tables)
    assert all(
        max_writers[zone] > 1 for zone in ("cleaned", "transformed", "identifier")
    )


@pytest.fixture(scope="module")
def crowded_tables(spark, tmp_path_factory):
    """Write SALES plus a skewed group of 60 sales with the same month, town and flat type, two per block."""
    data_dir = tmp_path_factory.mktemp("crowded_tables")
    hot_group = (
        {
            "block": str(n // 2),
            "street_name": f"ROAD {n}",
            "resale_price": 230_000.0 + n % 7,
        }
        for n in range(60)
    )
    pq.write_table(
        raw_frame(spark, *SALES, *hot_group).toArrow(), data_dir / "resale_raw.parquet"
    )
    pq.write_table(
        dictionary_frame(spark).toArrow(), data_dir / "allowed_values.parquet"
    )
    return str(data_dir)


def assert_correct_without_sorting_splits(query_name, spark, data_dir, plans):
    query = all_queries()[query_name]
    df = query(spark, data_dir)
    assert not [
        scan
        for scan in find_unshuffled_scans([*plans, plan_of(df)], "Sort ")
        if "record_id" in scan
    ]
    assert_matches_sql(df, sql_for(query), data_dir)


def test_dedup_bias_handles_skewed_price_group_without_sorting_splits(
    small_tasks, crowded_tables, plans
):
    assert_correct_without_sorting_splits(
        "identifier_dedup_bias", small_tasks, crowded_tables, plans
    )


def test_hash_lookup_repartitions_before_deduplicating(small_tasks, tables):
    raw_df = small_tasks.read.parquet(f"{tables}/resale_raw.parquet")
    lookup_df = hashing.hash_lookup(raw_df, "street_name")
    assert not find_unshuffled_scans([plan_of(lookup_df)])
    assert sorted(values(lookup_df)) == sorted({sale["street_name"] for sale in SALES})
    skewed_df = raw_df.selectExpr(
        "CASE block WHEN '0' THEN NULL WHEN '1' THEN 'rare' ELSE 'hot' END AS code"
    )
    assert sorted(values(hashing.hash_lookup(skewed_df, "code"))) == ["hot", "rare"]


def test_large_lookup_join_sizes_partitions_by_row_count(small_tasks, tables):
    small_tasks.conf.set(BROADCAST_BYTES_SETTING, "-1")
    query = all_queries()["attach_columns"]
    df = query(small_tasks, tables)
    assert df.rdd.getNumPartitions() == estimate_num_partitions(small_tasks, len(SALES))
    assert plan_of(df).count("Exchange") == 2
    assert_matches_sql(df, sql_for(query), tables)


@pytest.mark.parametrize(
    "how, key_type, summary_type",
    [
        ("left", "string", "string"),
        ("inner", "double", "double"),
        ("semi", "int", "int"),
        ("anti", "string", "string"),
        ("left", "int", "bigint"),
    ],
)
def test_repartitioned_join_matches_plain_join_on_null_hot_and_missing_keys(
    small_tasks, how, key_type, summary_type
):
    small_tasks.conf.set(BROADCAST_BYTES_SETTING, "-1")
    key_exprs = (
        f"CAST(IF(id < 60, nullif(id % 10, 0), 1) AS {key_type}) AS a",
        "nullif(id % 3, 0) AS b",
    )
    df = small_tasks.range(150).selectExpr("id", *key_exprs)
    summary_key_exprs = (
        f"CAST(nullif(id DIV 2, 0) AS {summary_type}) AS a",
        "nullif(id % 2, 0) AS b",
    )
    summary_df = small_tasks.range(14).selectExpr(*summary_key_exprs, "id AS figure")
    expected = joins.join_on_keys(df, summary_df, ["a", "b"], how).collect()
    assert expected and sorted(
        joins.join_summary(df, summary_df, ["a", "b"], how).collect()
    ) == sorted(expected)


def test_digest_reversal_handles_skewed_price_group_without_sorting_splits(
    small_tasks, crowded_tables, plans
):
    assert_correct_without_sorting_splits(
        "digest_reversal_audit", small_tasks, crowded_tables, plans
    )


@pytest.fixture(scope="module")
def repetitive_tables(spark, tmp_path_factory):
    """Write SALES plus 90 raw records and 90 notices for one sale, and 60 distinct sales with the same block."""
    data_dir = tmp_path_factory.mktemp("repetitive_tables")
    duplicates = [
        {
            "block": "77",
            "resale_price": {40: 250_000.0, 70: 250_000.0, 9: None}.get(n, 1.0),
        }
        for n in range(90)
    ]
    block_sales = (
        {"block": "88", "street_name": f"ROAD {n}", "resale_price": 230_000.0 + n % 7}
        for n in range(60)
    )
    notices = (
        {**sale, "notice_id": n, "resale_price": 9_000_000.0}
        for n, sale in enumerate(duplicates)
    )
    pq.write_table(
        raw_frame(spark, *SALES, *duplicates, *block_sales).toArrow(),
        data_dir / "resale_raw.parquet",
    )
    pq.write_table(
        notice_frame(spark, *notices).toArrow(), data_dir / "resale_feed.parquet"
    )
    pq.write_table(
        dictionary_frame(spark).toArrow(), data_dir / "allowed_values.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    ["digest_reversal_audit", "identifier_remap_after_feed", "profile_duplicate_rows"],
)
def test_query_handles_hot_sale_and_block_keys_without_sorting_splits(
    small_tasks, repetitive_tables, plans, name
):
    assert_correct_without_sorting_splits(name, small_tasks, repetitive_tables, plans)


@pytest.mark.parametrize("max_listed", [1, 1_000])
def test_hot_key_deduplication_sizes_partitions_by_row_count(
    small_tasks, monkeypatch, max_listed
):
    monkeypatch.setattr("recordlake.operators.skew.MAX_LISTED_GROUPS", max_listed)
    key_expr = "CASE WHEN id < 60 THEN -1 WHEN id >= 100 THEN id END AS k"
    df = small_tasks.range(110).selectExpr("id", key_expr, "double(id % 7) AS price")
    deduplicated_df = dedup.deduplicate_by_rank(
        df, ["k"], dedup.descending_rank_key("price", "id")
    )
    num_partitions = estimate_num_partitions(
        small_tasks, 110 if max_listed == 1 else 100
    )
    assert re.search(
        rf"hashpartitioning\(.*price.*, {num_partitions}\), REPARTITION_BY_NUM",
        plan_of(deduplicated_df),
    )
    assert sorted(values(deduplicated_df)) == [6, 62, *range(100, 110)]
