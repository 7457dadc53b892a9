"""Base class and state store defaults for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordlake.session import temporary_settings

# Defaults, applied unless the session overrides them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and outputs under one folder and resumes on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's incremental, stateful transformations."""
        return stream_df

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `transform` output. Must be idempotent, as a batch may be retried."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def start(
        self,
        stream_df: DataFrame,
        state_partitions: int | None = None,
        **trigger: str | bool,
    ) -> StreamingQuery:
        """Start the query in the background, with an optional trigger such as ``processingTime="1 minute"``.

        ``state_partitions`` defaults to the session's shuffle partitions, and is fixed at the first start.
        """
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_adaptively)
        )
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in STATE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        # A query copies the session's settings at startup, so the originals can be restored afterwards.
        with temporary_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, state_partitions, availableNow=True).awaitTermination()

    def _store_adaptively(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch with the job session's AQE setting, since stateful streams disable AQE.

        Without AQE, writes are not rebalanced and every state partition writes a file to every table partition.
        """
        with temporary_settings(
            batch_df.sparkSession,
            {_AQE_ENABLED_SETTING: self.spark.conf.get(_AQE_ENABLED_SETTING)},
        ):
            self.store_batch(batch_df, batch_id)
