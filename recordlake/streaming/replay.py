"""Replay stored data through a streaming job, to rebuild its tables or test it before deployment.

The data is split into several deliveries. The job stops after each one and resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from recordlake.filesystem import Files
from recordlake.operators.joins import attach_summary
from recordlake.operators.ordering import with_row_index
from recordlake.operators.schemas import require_schema
from recordlake.operators.skew import get_shuffle_partitions
from recordlake.sources.arrivals import read_file_stream
from recordlake.sources.landing import write_landing_files, read_landing_stream
from recordlake.streaming.job import StreamJob
from recordlake.workspace import create_scratch_folder

# Every state partition writes files in every batch, and Spark cannot coalesce those that are nearly empty.
_MIN_ROWS_PER_STATE_PARTITION = 25_000


def split_into_deliveries(df: DataFrame, deliveries: int) -> list[str]:
    """Distribute rows round-robin across Parquet folders to simulate out-of-order arrival and cross-batch duplicates."""
    folder = f"{create_scratch_folder(df.sparkSession, 'deliveries')}/rows"
    with_delivery_df = df.withColumn(
        "delivery", monotonically_increasing_id() % deliveries
    )
    with_delivery_df.write.partitionBy("delivery").parquet(folder)
    return [f"{folder}/{name}" for name in Files(df.sparkSession).names(folder)]


def replay_table(
    job: StreamJob, df: DataFrame, schema: StructType, deliveries: int = 3
) -> DataFrame:
    """Replay ``df`` through a job as a stream with the declared ``schema``, and return the job's output."""
    require_schema(df, schema)
    spark = job.spark
    input_folder = create_scratch_folder(spark, "arrivals")
    state_partitions = min(
        get_shuffle_partitions(spark), 2 + df.count() // _MIN_ROWS_PER_STATE_PARTITION
    )
    for index, delivery in enumerate(
        split_into_deliveries(df.select(*schema.names), deliveries)
    ):
        Files(spark).move(delivery, f"{input_folder}/{index}")
        job.catch_up(read_file_stream(spark, input_folder, schema), state_partitions)
    return job.read()


def replay_files(
    job: StreamJob, numbered_lines: DataFrame, source_column: str, deliveries: int = 3
) -> DataFrame:
    """Replay archived CSV lines as complete files in a landing folder, and return the job's output."""
    spark = job.spark
    landing_folder = create_scratch_folder(spark, "landing")
    indexed_files = with_row_index(
        numbered_lines.select("file_name").distinct(), ["file_name"]
    )
    file_deliveries = indexed_files.select(
        "file_name", (col("row_index") % deliveries).alias("delivery")
    )
    staging_folder = write_landing_files(
        attach_summary(numbered_lines, file_deliveries, ["file_name"]),
        source_column,
        grouped_by=["delivery"],
    )
    for delivery in Files(spark).names(staging_folder):
        Files(spark).move(
            f"{staging_folder}/{delivery}", f"{landing_folder}/{delivery}"
        )
        job.catch_up(read_landing_stream(spark, landing_folder))
    return job.read()
