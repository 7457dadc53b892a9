"""Landing folder I/O. Each CSV download is one entry in a folder named ``<source column>=<source>``.

An entry is either a single file as published, or a ``download=<name>`` folder of numbered part files that each
start with the header. This module always writes the folder layout, regardless of size. Source folders may be
nested at any depth, so that a whole delivery can be moved in at once.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    url_encode,
    when,
)

from recordlake.filesystem import Files
from recordlake.sources.arrivals import BATCH_BYTES, read_file_stream
from recordlake.workspace import create_scratch_folder

LINES_PER_PART = 500_000

_PART_PATH_PATTERN = r"/download=([^/]*)/part=([0-9]{1,9})/[^/]*\z"
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_landing(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read a landing folder or selected entries as rows of ``uri``, ``split_start`` and ``line_text``.

    A split is a contiguous range of a file read by one task, and ``split_start`` is its byte offset.
    """
    lines_df = spark.read.text(
        paths if isinstance(paths, str) else list(paths), recursiveFileLookup=True
    )
    return lines_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def read_landing_stream(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream each ``entry`` path once for `read_entries`, so that a download never spans micro-batches."""
    uri = col("_metadata.file_path")
    files_df = read_file_stream(
        spark, folder, _LISTING_SCHEMA, "binaryFile", batch_bytes
    )
    return files_df.filter(_extract_part_number(uri) == 0).select(
        regexp_replace(uri, _PART_PATH_PATTERN, "/download=$1").alias("entry")
    )


def read_entries(batch_df: DataFrame) -> DataFrame:
    """Call `read_landing` on a `read_landing_stream` micro-batch, whose byte limit bounds the entries collected."""
    paths = (
        re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(row.entry))
        for row in batch_df.collect()
    )
    return read_landing(batch_df.sparkSession, list(paths))


def parse_file_origin(uri: Column, source_col: str) -> dict[str, Column]:
    """Extract the source (null if there is no source folder), ``file_name`` and ``part`` from a file URI."""
    # Undo three encodings: this module's form encoding, Spark's partition path escaping and URI escaping.
    download_name = try_url_decode(
        _url_decode(_url_decode(regexp_extract(uri, _PART_PATH_PATTERN, 1)))
    )
    return {
        source_col: regexp_extract(
            uri, f".*/{re.escape(source_col)}=([^/]*)/", 1
        ).try_cast("int"),
        "file_name": when(uri.rlike(_PART_PATH_PATTERN), download_name).otherwise(
            _url_decode(substring_index(uri, "/", -1))
        ),
        "part": _extract_part_number(uri),
    }


def list_source_folders(spark: SparkSession, folder: str) -> dict[int, str]:
    """Map source IDs to paths for the source folders directly under a landing folder."""
    return {
        int(name.partition("=")[2]): f"{folder}/{name}"
        for name in Files(spark).names(folder)
    }


def write_landing_files(
    numbered_df: DataFrame,
    source_col: str,
    lines_per_part: int = LINES_PER_PART,
    grouped_by: Sequence[str] = (),
) -> str:
    """Write archived numbered lines as downloads in a new landing folder, and return its path.

    Tasks write part files to their final paths. ``grouped_by`` adds partition columns above the source folders.
    """
    download_key = [*grouped_by, source_col, "download"]
    part = greatest(floor((col("line_no") - 2) / lines_per_part), lit(0))
    lines_df = numbered_df.withColumns(
        {"download": url_encode("file_name"), "part": part}
    )
    lines_df = lines_df.select(*download_key, "part", "line_no", "line_text")
    later_parts_df = (
        lines_df.filter(col("line_no") > lines_per_part + 1)
        .select(*download_key, "part")
        .distinct()
    )
    repeated_headers_df = (
        lines_df.filter("line_no = 1").drop("part").join(later_parts_df, download_key)
    )
    folder = f"{create_scratch_folder(numbered_df.sparkSession, 'landing')}/downloads"
    (
        lines_df.unionByName(repeated_headers_df)
        .repartition(*download_key, "part")
        .sortWithinPartitions(*download_key, "part", "line_no")
        .drop("line_no")
        .write.partitionBy(*download_key, "part")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )
    return folder


def _extract_part_number(uri: Column) -> Column:
    return coalesce(regexp_extract(uri, _PART_PATH_PATTERN, 2).try_cast("int"), lit(0))


def _url_decode(name: Column) -> Column:
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)
