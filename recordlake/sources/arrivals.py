"""The streaming file source shared by all file streams in the library."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES = 16 * 2**30
# By default Spark silently skips files a week older than the newest, which often affects moved or restored files.
_MAX_FILE_AGE = "1000000d"


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream all files under ``folder`` regardless of age, reading any backlog at ``batch_bytes`` per micro-batch."""
    options = {
        "maxFileAge": _MAX_FILE_AGE,
        "maxBytesPerTrigger": batch_bytes,
        "recursiveFileLookup": True,
    }
    return spark.readStream.load(folder, file_format, schema, **options)
