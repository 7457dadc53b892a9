"""Streaming queries. Each replays its full input table in several batches, restarting the job after each one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordlake.plans.schema import NOTICE_SCHEMA, SOURCE
from recordlake.queries import inputs
from recordlake.streaming.hashed_zone import HashedZone
from recordlake.streaming.ingest import CsvIngest
from recordlake.streaming.job import StreamJob
from recordlake.streaming.notices import (
    BestPrices,
    FeedHealth,
    GroupMeans,
    NoticeValidation,
    PriceAlerts,
)
from recordlake.streaming.replay import replay_files, replay_table


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV file exactly once as it lands, and record per-file load statistics."""
    job = CsvIngest(spark, inputs.output_path(spark, "csv_ingest"))
    return replay_files(job, inputs.read_csv_lines(spark, data_dir), SOURCE)


def stream_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate incoming notices, and route each to the validated or failed zone."""
    job = NoticeValidation(
        spark,
        inputs.output_path(spark, "validation"),
        inputs.dictionary(spark, data_dir),
    )
    return _replay_notices(job, data_dir)


def stream_best_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the highest-priced notice for each sale into a live table as restatements arrive."""
    return _replay_notices(
        BestPrices(spark, inputs.output_path(spark, "best_prices")), data_dir
    )


def stream_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the mean price and its two identifier digits for each month, town and flat type."""
    job = GroupMeans(
        spark, inputs.output_path(spark, "group_means"), inputs.SETTINGS.period
    )
    return _replay_notices(job, data_dir)


def stream_hashed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the hashed table, retracting identifiers when late notices change a group's mean."""
    folder = inputs.output_path(spark, "hashed_zone")
    return _replay_notices(
        HashedZone(spark, folder, inputs.dictionary(spark, data_dir), inputs.SETTINGS),
        data_dir,
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a notice's price falls outside the IQR fences computed from historical sales."""
    job = PriceAlerts(
        spark,
        inputs.output_path(spark, "price_alerts"),
        inputs.read_raw_sales(spark, data_dir),
    )
    return _replay_notices(job, data_dir)


def stream_daily_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily feed metrics: duplicate deliveries, late notices and spikes in invalid notices."""
    job = FeedHealth(
        spark,
        inputs.output_path(spark, "feed_health"),
        inputs.dictionary(spark, data_dir),
    )
    return _replay_notices(job, data_dir)


def _replay_notices(job: StreamJob, data_dir: str) -> DataFrame:
    return replay_table(job, inputs.notices(job.spark, data_dir), NOTICE_SCHEMA)
