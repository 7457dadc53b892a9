"""A content-addressed web archive that deduplicates payloads and can reconstruct every record byte for byte.

``headers``   Parquet: the raw headers of every record, and the SHA-256 ``address`` of its payload.
``payloads``  WARC files: each distinct payload, stored in one of the responses that contained it.
``revisits``  WARC files: a revisit record for each remaining response, so any WARC tool can replay the archive.

Addresses are verified twice. Writes fail if payloads with the same address differ in size or secondary hash.
Reads recompute each address from the stored bytes, and fail if a record has no matching payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    length,
    lit,
    sha1,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from recordlake.errors import AuditError
from recordlake.llm.storage import read_manifest
from recordlake.llm.warc import (
    base32,
    get_header_field,
    read_warc,
    build_revisit_header,
    write_warc,
)
from recordlake.operators.joins import attach_summary, join_salted, join_summary
from recordlake.workspace import pin


def write_archive(
    records: DataFrame, folder: str, rank: Column, min_payload_bytes: int = 0
) -> None:
    """Write WARC records (see `warc`) to a new ``folder``. Scans the input twice and shuffles payloads once.

    Among responses with identical payloads of at least ``min_payload_bytes``, the one with the highest ``rank`` is
    stored in full and the rest become revisit records. Null ranks lowest, and ties are broken by the headers.
    Smaller responses and other record types are always stored in full. Null headers and payloads are treated as
    empty. Record ids must be unique except for exact duplicates, which are stored once and reconstructed once per
    input row.
    """
    keyed_records = _with_payload_keys(records, rank, min_payload_bytes)
    keyed_records.drop("payload").write.parquet(f"{folder}/headers", compression="zstd")
    headers = records.sparkSession.read.parquet(f"{folder}/headers").filter(
        "stored_apart IS NULL"
    )

    sort_cols = ("rank", "warc_head", "http_head")
    payload_groups = headers.groupBy("address").agg(
        F.max(struct(*sort_cols, "record_id")).alias("response"),
        (F.min("checksum") == F.max("checksum")).alias("verified"),
        count("*").alias("copies"),
    )
    payload_groups = pin(payload_groups.filter("copies > 1"))
    if not payload_groups.filter("NOT verified").isEmpty():
        raise AuditError("different payloads have the same address")

    deduped = keyed_records.groupBy("address", "stored_apart").agg(
        F.max(struct(*sort_cols, "payload")).alias("record")
    )
    write_warc(deduped.select("record.*"), f"{folder}/payloads")

    duplicates = join_summary(headers, payload_groups, ["address"]).filter(
        "record_id <> response.record_id"
    )
    revisit_header = build_revisit_header(
        col("warc_head"), col("http_head"), col("response.warc_head")
    )
    revisits = duplicates.dropDuplicates(["record_id"]).withColumns(
        {"warc_head": revisit_header, "payload": lit(b"")}
    )
    write_warc(revisits, f"{folder}/revisits")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct every record passed to `write_archive` by joining its headers to its stored payload.

    In addition to the three record columns, returns ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) of the
    bytes read, the record's ``stored_type`` in the WARC files and, for revisits, the ``response_head`` of the
    referenced record. Payloads are shuffled only if that last column is used.
    """
    warc_header = col("warc_head")
    payloads = read_warc(read_manifest(spark, f"{folder}/payloads")).select(
        _address().alias("address"),
        get_header_field(warc_header, "WARC-Record-ID").alias("stored_in"),
        warc_header.alias("stored_head"),
        "payload",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("sha1"),
    )
    revisits = read_warc(read_manifest(spark, f"{folder}/revisits")).select(
        get_header_field(warc_header, "WARC-Record-ID").alias("record_id"),
        get_header_field(warc_header, "WARC-Type").alias("revisit_type"),
        get_header_field(warc_header, "WARC-Refers-To").alias("refers_to"),
    )
    headers = spark.read.parquet(f"{folder}/headers").select(
        "record_id", "address", "warc_head", "http_head"
    )
    payload_refs = attach_summary(headers, revisits, ["record_id"])
    payload_refs = payload_refs.withColumn(
        "stored_in", coalesce("refers_to", "record_id")
    )
    # Force a sort-merge join: Spark estimates the payloads' size from their manifest and would broadcast them.
    joined = join_salted(
        payload_refs,
        payloads.hint("merge"),
        ["address", "stored_in"],
        spread_by="record_id",
        how="left",
    )
    error_message = concat_ws(
        " ", lit("the payload is missing or damaged for record"), "record_id"
    )
    return joined.filter(
        assert_true(isnotnull("payload_bytes"), error_message).isNull()
    ).select(
        "warc_head",
        "http_head",
        "payload",
        "payload_bytes",
        base32(col("sha1")).alias("payload_digest"),
        coalesce(
            "revisit_type", get_header_field(col("stored_head"), "WARC-Type")
        ).alias("stored_type"),
        when(isnotnull("refers_to"), col("stored_head")).alias("response_head"),
    )


def _address() -> Column:
    return unhex(sha2("payload", 256))


def _with_payload_keys(
    records: DataFrame, rank: Column, min_payload_bytes: int
) -> DataFrame:
    """Add the deduplication keys. Records excluded from deduplication get their own id as ``stored_apart``."""
    record_cols = (
        coalesce(name, lit(b"")).alias(name)
        for name in ("warc_head", "http_head", "payload")
    )
    ranked = records.select(rank.alias("rank"), *record_cols)
    record_id, record_type = (
        get_header_field(col("warc_head"), name)
        for name in ("WARC-Record-ID", "WARC-Type")
    )
    can_deduplicate = record_type.eqNullSafe("response") & (
        length("payload") >= min_payload_bytes
    )
    return ranked.withColumns(
        {
            "record_id": record_id,
            "address": _address(),
            "checksum": struct(
                length("payload").alias("n_bytes"), xxhash64("payload").alias("xxh64")
            ),
            "stored_apart": when(~can_deduplicate, record_id),
        }
    )
