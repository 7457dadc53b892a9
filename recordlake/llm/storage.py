"""Stream files from tasks to shared storage, for formats that Spark has no writer for.

Each task attempt writes to unique file names and returns one row per file. Spark commits the rows of one attempt
per task as the folder's manifest, and readers only open files listed there. A lost executor or speculative task can
leave orphaned files, but the dataset never includes partial or duplicate files, and no data file is renamed.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from recordlake.filesystem import Files

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_MANIFEST = "manifest"


def resolve_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder``. Raise FileExistsError if it already has a manifest."""
    fs = Files(spark)
    if fs.exists(f"{folder}/{_MANIFEST}"):
        raise FileExistsError(folder)
    return fs.qualified(folder)


def new_file_name(file_index: int, suffix: str) -> str:
    """Generate a unique file name for the current task. Names sort by partition id, then by ``file_index``."""
    return f"{TaskContext.get().partitionId():07d}-{file_index:06d}-{uuid.uuid4().hex[:12]}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    fs, path = _locate(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _locate(uri)
    return fs.open_input_file(path)


def write_manifest(files_df: DataFrame, folder: str) -> None:
    files_df.write.parquet(f"{folder}/{_MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest and add a ``uri`` for each ``file``. Works even if the folder moved after it was written."""
    uri = concat(lit(f"{Files(spark).qualified(folder)}/"), "file")
    return spark.read.parquet(f"{folder}/{_MANIFEST}").withColumn("uri", uri)


def repartition_by_file(files_df: DataFrame) -> DataFrame:
    """Repartition into as many partitions as files. The rows are so small that Spark would otherwise use one task."""
    return files_df.repartition(max(files_df.count(), 1))


def _locate(uri: str) -> tuple[FileSystem, str]:
    scheme, path = ("file", uri) if uri.startswith("/") else uri.split(":", 1)
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
    )
