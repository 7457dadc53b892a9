"""Build, read and write WARC 1.1 records (ISO 28500) as DataFrame rows.

A record has three binary columns: ``warc_head``, ``http_head`` (empty unless the block is an HTTP message) and
``payload``. Both headers include their trailing blank line, so concatenating the three reproduces the record exactly.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substring,
    translate,
    url_decode,
)

from recordlake.llm.storage import (
    create_file,
    repartition_by_file,
    new_file_name,
    open_file,
    resolve_output_folder,
    write_manifest,
)

RECORD_COLUMNS = ("warc_head", "http_head", "payload")
PAGE_ID_FIELD = "Page-ID"
FILE_BYTES = 2**30

_CRLF = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
# This encoding maps every byte to a character, so headers round-trip losslessly through string functions.
_HEAD_ENCODING = "ISO-8859-1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets of Spark's conv() and RFC 4648, respectively.
_BASE32_DIGITS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)
_CONTENT_LENGTH = re.compile(rb"\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_BLOCK = re.compile(rb"\nContent-Type:[ \t]*application/http", re.IGNORECASE)
_END_OF_HTTP_HEAD = re.compile(rb"\n\r?\n")
_BYTES_PER_BATCH = 2**22


def build_response_records(pages: DataFrame, fetched_at: datetime) -> DataFrame:
    """Build a response record for each (``page_id``, ``url``, ``html``) row, storing the id in ``Page-ID``.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a null id omits the field. Whitespace
    in URLs is percent-encoded. Record ids are derived from the row, so duplicate rows produce identical records.
    """
    payload = coalesce("html", lit("")).cast("binary")
    uri = coalesce("url", lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    records = pages.select(
        "page_id",
        uri.alias("uri"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    records = records.withColumn(
        "http_head", _build_header("HTTP/1.1 200 OK", http_fields)
    )
    date = lit(fetched_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    warc_fields = {
        "WARC-Type": lit("response"),
        "WARC-Record-ID": _record_id(
            concat_ws(" ", date, "uri", "sha1", col("page_id").cast("string"))
        ),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32(col("sha1"))),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("http_head") + length("payload"),
    }
    return records.withColumn(
        "warc_head", _build_header("WARC/1.1", warc_fields)
    ).select(*RECORD_COLUMNS)


def base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to the 32-character uppercase base32 form used in WARC files."""
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(concat(*groups), *_BASE32_DIGITS)


def get_header_field(header: Column, name: str) -> Column:
    """Return the value of the first header field called ``name``, or null if it is missing or empty."""
    value = regexp_extract(
        decode(header, _HEAD_ENCODING), f"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1
    )
    return nullif(encode(value, _HEAD_ENCODING).cast("string"), lit(""))


def build_revisit_header(
    warc_header: Column, http_header: Column, original_header: Column
) -> Column:
    """Build the revisit header for a response whose payload is already stored in ``original_header``'s record."""
    replaced_lines_pattern = (
        "(?i)^[^\n]*\n|(?<=\n)(WARC-Type|WARC-Block-Digest|Content-Length):[^\n]*\n"
    )
    retained_fields = encode(
        regexp_replace(decode(warc_header, _HEAD_ENCODING), replaced_lines_pattern, ""),
        _HEAD_ENCODING,
    )
    fields = {
        "WARC-Type": lit("revisit"),
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": get_header_field(original_header, "WARC-Record-ID"),
        "WARC-Refers-To-Target-URI": get_header_field(
            original_header, "WARC-Target-URI"
        ),
        "WARC-Refers-To-Date": get_header_field(original_header, "WARC-Date"),
        "Content-Length": length(http_header),
    }
    return concat(_build_header("WARC/1.1", fields, end=""), retained_fields)


def write_warc(records: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> None:
    """Write records to ``.warc.gz`` files in a new ``folder``, one gzip member per record, plus a manifest.

    A task rolls over to a new file once the current one reaches ``file_bytes``. `storage.read_manifest` lists them.
    """
    folder = resolve_output_folder(records.sparkSession, folder)
    write_partition = partial(_write_files, folder=folder, file_bytes=file_bytes)
    write_manifest(
        records.select(*RECORD_COLUMNS).mapInArrow(
            write_partition, "file string, n_bytes bigint"
        ),
        folder,
    )


def list_warc_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``uri`` of each file matching a glob pattern. Use this for externally written archives."""
    paths = spark.read.format("binaryFile").load(pattern).select("_metadata.file_path")
    return paths.select(
        url_decode(replace("file_path", lit("+"), lit("%2B"))).alias("uri")
    )


def read_warc(files: DataFrame) -> DataFrame:
    """Stream records from the gzipped or uncompressed files in the ``uri`` column. A corrupt file raises an error."""
    schema = ", ".join(f"{name} binary" for name in RECORD_COLUMNS)
    return repartition_by_file(files.select("uri")).mapInArrow(_read_files, schema)


def _build_header(
    first_line: str, fields: Mapping[str, Column], end: str = _CRLF
) -> Column:
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_CRLF, lit(first_line), *lines, lit(end)).cast("binary")


def _record_id(name: Column) -> Column:
    """Derive a version 8 UUID from the SHA-256 hash of ``name``."""
    return regexp_replace(
        sha2(name, 256),
        "(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = chain.from_iterable(zip(*batch.columns) for batch in batches)
    for file_index, first_record in enumerate(records):
        file_name = new_file_name(file_index, ".warc.gz")
        n_bytes = 0
        with create_file(f"{folder}/{file_name}") as file:
            for record in chain([first_record], records):
                serialized = b"".join(
                    [*(part.as_py() or b"" for part in record), _BLANK_LINE]
                )
                n_bytes += file.write(
                    gzip.compress(serialized, compresslevel=6, mtime=0)
                )
                if n_bytes >= file_bytes:
                    break
        yield pa.record_batch({"file": [file_name], "n_bytes": [n_bytes]})


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for batch in batches
        for uri in batch["uri"].to_pylist()
        for record in _parse_file(uri)
    )
    for first_record in records:
        buffer, n_bytes = [], 0
        for record in chain([first_record], records):
            buffer.append(record)
            n_bytes += sum(map(len, record))
            if n_bytes >= _BYTES_PER_BATCH:
                break
        yield pa.record_batch(
            [pa.array(parts, pa.binary()) for parts in zip(*buffer)],
            list(RECORD_COLUMNS),
        )


def _parse_file(uri: str) -> Iterator[tuple[bytes, bytes, bytes]]:
    with open_file(uri) as file:
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb")
            if uri.endswith(".gz")
            else io.BufferedReader(file)
        )
        while header := stream.readline():
            if not header.startswith(b"WARC/"):
                raise ValueError(f"{uri}: a record does not begin with a WARC version")
            while not header.endswith(_BLANK_LINE) and (line := stream.readline()):
                header += line
            length_match = _CONTENT_LENGTH.search(header)
            block = stream.read(int(length_match[1])) if length_match else b""
            if not length_match or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
                raise ValueError(
                    f"{uri}: a record does not end where its Content-Length says"
                )
            end_match = _END_OF_HTTP_HEAD.search(block)
            payload_start = (
                (end_match.end() if end_match else len(block))
                if _HTTP_BLOCK.search(header)
                else 0
            )
            yield header, block[:payload_start], block[payload_start:]
