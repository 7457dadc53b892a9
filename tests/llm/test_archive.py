import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from recordlake.errors import AuditError
from recordlake.llm import archive
from recordlake.llm.archive import read_archive, write_archive
from recordlake.llm.queries import CRAWL_TIME, archived_pages
from recordlake.llm.queries_sql import ARCHIVED_PAGES_SQL
from recordlake.llm.warc import (
    RECORD_COLUMNS,
    get_header_field,
    list_warc_files,
    build_response_records,
    read_warc,
)
from tests.builders import frame
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import random_text, with_conflicting_columns

SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, including a payload that mimics a WARC record and a URL that attempts header injection.
PAGES = [
    (1, "http://a.example/é\x85", "<p>twin é</p>"),
    (9, "http://b.example/", "<p>twin é</p>"),
    (4, None, "<p>twin é</p>"),
    (2, "http://c.example/", None),
    (3, "", ""),
    (
        5,
        "http://d.example/\r\nContent-Length: 1",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
    ),
    (6, "http://e.example/", random_text(0, 900_000)),
    *((n, f"http://hot.example/{n}", "Not found") for n in range(20, 60)),
]


def archive_pages(spark, rows, folder, **options):
    records = build_response_records(
        with_conflicting_columns(frame(spark, SCHEMA, rows)), CRAWL_TIME
    )
    page_id = get_header_field(col("warc_head"), "Page-ID").cast("bigint")
    write_archive(with_conflicting_columns(records), str(folder), page_id, **options)
    return records


def read_records_with_stdlib(folder):
    """Yield each WARC record's headers and payload using only the standard library."""
    for path in folder.rglob("*.warc.gz"):
        data = gzip.decompress(path.read_bytes())
        while data:
            raw_headers, _, data = data.partition(b"\r\n\r\n")
            headers = dict(
                line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
            )
            length = int(headers["Content-Length"])
            assert (
                raw_headers.startswith(b"WARC/1.1\r\n")
                and data[length : length + 4] == b"\r\n\r\n"
            )
            yield headers, data[:length].partition(b"\r\n\r\n")[2]
            data = data[length + 4 :]


def test_records_round_trip_byte_for_byte(either_spark, tmp_path):
    records = archive_pages(
        either_spark,
        [*PAGES, *PAGES[:2], (None, None, None), (None, "x:", "alone")],
        tmp_path,
    )
    assert_same_rows(
        read_archive(either_spark, str(tmp_path)).select(*RECORD_COLUMNS).collect(),
        records.collect(),
    )


def test_writes_valid_warc_with_deduplicated_payloads(spark, tmp_path):
    archive_pages(spark, PAGES + PAGES[:2], tmp_path)
    records = list(read_records_with_stdlib(tmp_path))
    responses = {
        headers["WARC-Record-ID"]: body
        for headers, body in records
        if headers["WARC-Type"] == "response"
    }
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    assert len(records) == len(PAGES) and sorted(responses.values()) == sorted(
        set(payloads.values())
    )
    for headers, body in records:
        payload = payloads[int(headers["Page-ID"])]
        assert (
            headers["WARC-Payload-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert (
            responses[headers.get("WARC-Refers-To", headers["WARC-Record-ID"])]
            == payload
        )
        assert headers["WARC-Type"] == "response" or (
            body == b"" and "WARC-Profile" in headers
        )


def test_payloads_below_min_size_are_not_deduplicated(spark, tmp_path):
    archive_pages(spark, PAGES, tmp_path, min_payload_bytes=10)
    assert (
        Counter(
            row.stored_type for row in read_archive(spark, str(tmp_path)).collect()
        )["revisit"]
        == 2
    )


def test_corrupted_payload_raises_on_read(spark, tmp_path):
    archive_pages(spark, PAGES[:3], tmp_path)
    (path,) = (tmp_path / "payloads").glob("*.warc.gz")
    # Corrupt the payload without changing its length.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"twin", b"twig"))
    )
    with pytest.raises(PySparkException, match="missing or damaged"):
        read_archive(spark, str(tmp_path)).select("warc_head").collect()


def test_payload_hash_collision_raises_audit_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "_address", lambda: lit(b"always the same"))
    with pytest.raises(AuditError):
        archive_pages(spark, PAGES[:5], tmp_path)


def test_third_party_warc_files_round_trip_unchanged(spark, tmp_path):
    def build_record(record_id, warc_type, content_type, block):
        headers = f"warc-type: {warc_type}\r\nWARC-Record-ID: <urn:x:{record_id}>\r\nContent-Type:{content_type}"
        return (
            f"WARC/1.0\r\n{headers}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
            + block
            + b"\r\n\r\n"
        )

    # A synthetic crawl that includes non-text bytes.
    originals = [
        build_record(
            0, "warcinfo", "application/warc-fields", b"software: none\r\n\r\n"
        ),
        build_record(1, "request", "application/http", b"GET / HTTP/1.1\r\n\r\n"),
        build_record(2, "request", "application/http", b"GET /again HTTP/1.1\r\n\r\n"),
        build_record(
            3, "response", "application/http", b"HTTP/1.0 200 \xe9\n\n\xff\x00\xfe"
        ),
        build_record(
            4, "response", "application/http", b"HTTP/1.1 200 OK\r\n\r\n\xff\x00\xfe"
        ),
    ]
    (tmp_path / "a b+.warc").write_bytes(b"".join(originals[:2]))
    (tmp_path / "c.warc.gz").write_bytes(b"".join(map(gzip.compress, originals[2:])))
    write_archive(
        read_warc(list_warc_files(spark, f"{tmp_path}/*.warc*")),
        f"{tmp_path}/archive",
        rank=lit(0),
    )
    restored = read_archive(spark, f"{tmp_path}/archive").collect()
    assert sorted(b"".join(row[:3]) + b"\r\n\r\n" for row in restored) == sorted(
        originals
    )
    assert Counter(row.stored_type for row in restored) == {
        "warcinfo": 1,
        "request": 2,
        "response": 1,
        "revisit": 1,
    }

    (tmp_path / "cut.warc").write_bytes(originals[0][:-6])
    with pytest.raises(PySparkException, match="Content-Length"):
        read_warc(list_warc_files(spark, f"{tmp_path}/cut.warc")).collect()


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_query_matches_sql_on_edge_cases(either_spark, tmp_path, rows):
    frame(either_spark, SCHEMA, rows).write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_sql(
        archived_pages(either_spark, str(tmp_path)), ARCHIVED_PAGES_SQL, str(tmp_path)
    )


def test_query_matches_sql(spark, medium_tables):
    assert_matches_sql(
        archived_pages(spark, medium_tables), ARCHIVED_PAGES_SQL, medium_tables
    )
