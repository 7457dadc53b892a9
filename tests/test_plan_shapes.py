"""Test the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id, struct

from recordlake.operators.dedup import dedup_keep_best, descending_rank_key
from recordlake.operators.frames import filter_by_period
from recordlake.operators.joins import (
    BROADCAST_BYTES_SETTING,
    attach_summary,
    broadcast_if_small,
    join_salted,
)
from recordlake.operators.unify import with_record_id
from recordlake.plans.health import health_report
from recordlake.plans.settings import PUBLISHED_PERIOD
from recordlake.queries import (
    coverage,
    duplicates,
    inputs,
    prices,
    profiles,
    samples,
    validation,
)
from recordlake.sources.zones import write_and_read_back
from tests.builders import get_executed_plan, raw_frame, session_with


def skewed(spark, n=300_000):
    """Return a DataFrame in which a third of the rows share one hot key and all other keys are unique."""
    return spark.range(0, n, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, -1, id) AS k", "double(id % 1000) AS price"
    )


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_small_summary_is_broadcast_without_shuffling_input(spark):
    df = skewed(spark, 1_000)
    plan = get_executed_plan(attach_summary(df, df.groupBy("k").count(), ["k"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_summary_broadcasts_only_hot_keys(spark):
    df = skewed(session_with(spark, {BROADCAST_BYTES_SETTING: "1000"}), 600_000)
    joined_df = attach_summary(df, df.groupBy("k").count(), ["k"])
    plan = get_executed_plan(joined_df.groupBy("count").count())
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" in plan
    assert largest_partition_share(joined_df.filter("count = 200000")) < 0.2


def test_large_summary_supports_struct_join_key_read_from_storage(
    crowded_spark, tmp_path
):
    df = skewed(crowded_spark, 90).withColumn("k", struct("k"))
    summary_df = write_and_read_back(df.groupBy("k").count(), str(tmp_path / "summary"))
    assert attach_summary(df, summary_df, ["k"]).filter("count = 30").count() == 30


def test_salted_join_distributes_hot_key_without_duplicating_rows(crowded_spark):
    df = skewed(crowded_spark, 3_000)
    joined_df = join_salted(df, df.groupBy("k").count(), ["k"], spread_by="id")
    assert (
        joined_df.count() == 3_000
        and largest_partition_share(joined_df.filter("count = 1000")) < 0.8
    )


def test_aqe_splits_skewed_join_with_large_materialized_side(spark):
    settings = {
        BROADCAST_BYTES_SETTING: "1000",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    df = skewed(session_with(spark, settings), 30_000)
    plan = get_executed_plan(
        df.join(broadcast_if_small(df.groupBy("k").count()), "k", "left")
    )
    assert "SortMergeJoin(skew=true)" in plan and "Broadcast" not in plan


def test_dedup_distributes_hot_key_across_partitions(spark):
    split = dedup_keep_best(
        skewed(spark, 900_000), ["k"], descending_rank_key("price", "id")
    )
    assert largest_partition_share(split.rejected) < 0.2


def test_record_id_assignment_avoids_single_partition(spark):
    df = spark.range(3_000_000).withColumn("source", lit(2))
    assert (
        largest_partition_share(
            with_record_id(df, "source", ["id"]).filter("record_id LIKE '%7'")
        )
        < 0.6
    )


def test_period_filter_prunes_partitions(spark, tmp_path):
    df = write_and_read_back(raw_frame(spark, {}), str(tmp_path / "zone"), ("month",))
    assert re.search(
        r"PartitionFilters: \[.*>= 2012-01",
        get_executed_plan(filter_by_period(df, "month", PUBLISHED_PERIOD)),
    )


def test_nested_keys_share_one_scan(spark, small_tables):
    assert (
        get_executed_plan(duplicates.key_multiplicity(spark, small_tables)).count(
            "FileScan"
        )
        == 1
    )


def test_health_report_scans_input_twice(spark, small_tables):
    raw_df = inputs.read_raw_sales(spark, small_tables)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    health_report(raw_df.mapInArrow(count_rows, raw_df.schema)).collect()
    assert rows_read.value == 2 * raw_df.count()


@pytest.mark.parametrize(
    "query, present, absent",
    [
        (validation.failure_cases, "Generate", "Exchange"),
        (validation.complete_rows, "PushedFilters: [IsNotNull(", "Exchange"),
        (coverage.monthly_volume_stats, "ReadSchema: struct<month:string>", "Window"),
        (samples.top_priced_sales, "TakeOrderedAndProject", "rangepartitioning"),
        (profiles.profile_values, "row_number(), 10, Partial", "SinglePartition"),
        (prices.flag_price_outliers, "BroadcastHashJoin", "hashpartitioning"),
    ],
)
def test_query_has_expected_physical_plan(spark, small_tables, query, present, absent):
    plan = get_executed_plan(query(spark, small_tables))
    assert present in plan and absent not in plan
    assert not re.search("EvalPython|CartesianProduct|NestedLoop", plan)
