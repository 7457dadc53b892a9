"""Materialize intermediate results in the cluster's shared folder, where they survive executor loss."""

from __future__ import annotations

import tempfile
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from recordlake.filesystem import Files
from recordlake.functions.columns import quoted

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_folder and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            configured_folder
            or Files(spark).temporary_folder(tempfile.gettempdir(), "recordlake")
        )
    return configured_folder or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder inside the shared folder, kept until the application ends."""
    return Files(spark).temporary_folder(get_shared_folder(spark), label)


def pin(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage with a reliable checkpoint, preserving partitions and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def pin_columnar(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Prefer this to `pin` for wide rows when later reads can prune columns."""
    path = f"{create_scratch_folder(df.sparkSession, 'pinned')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class MeasuredFrame:
    """A checkpointed DataFrame with its size metrics. Task retries can inflate the metrics but never reduce them."""

    frame: DataFrame
    n_rows: int
    n_bytes: int


def pin_and_measure(df: DataFrame) -> MeasuredFrame:
    """Checkpoint ``df`` with `pin` and measure its size in the same pass, so that callers can choose a plan by size."""
    row_bytes_sql = " + ".join(_width_sql(field) for field in df.schema)
    observed_df = df.observe(
        "pinned_size",
        expr("count(*) AS n_rows"),
        expr(f"sum({row_bytes_sql}) AS n_bytes"),
    )
    checkpointed_df = pin(observed_df)
    # An Observation waits for a listener event, and would block forever if a busy application dropped it.
    size_metrics = (
        observed_df._jdf.queryExecution().observedMetrics().apply("pinned_size")
    )
    return MeasuredFrame(checkpointed_df, size_metrics.get(0), size_metrics.get(1) or 0)


def _width_sql(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"8L + coalesce(octet_length(CAST({name} AS STRING)), 0)"
    return "8L"
