"""Tests for CSV ingestion. All malformed lines are synthetic test data."""

import csv
import io
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from recordlake.errors import SchemaError
from recordlake.plans.schema import RAW_SCHEMA
from recordlake.queries import loading
from recordlake.queries.loading_sql import CSV_REJECTED_LINES_SQL, CSV_TO_RAW_ZONE_SQL
from recordlake.sources import csv_lines
from recordlake.sources.csv_files import LINE_ORDER, load_csv, read_csv_typed
from recordlake.sources.landing import write_landing_files, read_landing
from tests.builders import frame, session_with, values
from tests.comparison import assert_same_rows, connect

SCHEMA = StructType().add("name", "string").add("year", "long").add("price", "double")
ARCHIVE_SCHEMA = "source int, file_name string, line_no long, line_text string"
TINY_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "400",
    "spark.sql.files.openCostInBytes": "1",
}


def archive(spark, files):
    rows = [
        (2, name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, start=1)
    ]
    return frame(spark, ARCHIVE_SCHEMA, reversed(rows))


def load(spark, folder):
    return load_csv(read_landing(spark, str(folder)), "source", SCHEMA)


def in_load_order(loaded):
    return loaded.rows.orderBy("source", *LINE_ORDER)


def test_malformed_lines_get_first_matching_reject_reason(spark):
    cases = {
        "1.5,ok,1999": None,
        '"-1","a, ""b""",""': None,
        ',5" pipe,': None,
        "": ("blank", None),
        "price,name,year": ("header", None),
        " ": ("field_count", None),
        "1,too,many,4": ("field_count", None),
        '1,"open,1999': ("field_count", None),
        '1,x,2,"open': ("field_count", None),
        '1,"x""y,2': ("field_count", None),
        "1e3,x,c.1976": ("bad_number", "price"),
        " 1,x,2": ("bad_number", "price"),
        "1.,x,2": ("bad_number", "price"),
        "1,x,2.0": ("bad_number", "year"),
        "1,x," + "9" * 19: ("bad_number", "year"),
        "1,x,１９": ("bad_number", "year"),
    }
    rejected_df = csv_lines.get_rejected_lines(
        archive(spark, {"a.csv": ["price,name,year", *cases]}), SCHEMA
    )
    actual = {
        row.line_text: (row.reason, row.bad_column) for row in rejected_df.collect()
    }
    assert actual == {line: rejection for line, rejection in cases.items() if rejection}


def test_quoted_fields_round_trip(spark, tmp_path):
    rng = random.Random(1)
    names = [
        "".join(rng.choices('a, "\\é🏠', k=rng.randrange(6))) for _ in range(300)
    ] + ['",' * 20_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("name", "year"), *((name, n) for n, name in enumerate(names))]
    )
    (tmp_path / "source=2").mkdir()
    (tmp_path / "source=2" / "a b+c.csv").write_bytes(
        buffer.getvalue().encode("utf-8-sig")
    )
    rows = (
        in_load_order(load(spark, tmp_path))
        .select("file_name", *SCHEMA.names)
        .collect()
    )
    assert rows == [
        ("a b+c.csv", name or None, n, None) for n, name in enumerate(names)
    ]


@pytest.mark.parametrize("lines_per_part", [10_000, 70])
def test_preserves_order_and_line_numbers_across_splits_and_part_files(
    spark, lines_per_part
):
    session = session_with(spark, TINY_SPLITS)
    files = {
        ".first/../é*.csv": [
            "year,name",
            *("" if n % 37 == 0 else f"{n},x" for n in range(300)),
        ],
        "second.csv": ["name,price,year", "y,1.5,300", ""],
    }
    folder = write_landing_files(archive(session, files), "source", lines_per_part)
    assert [
        entry.is_dir()
        for entry in Path(folder.removeprefix("file:"), "source=2").iterdir()
    ] == [True, True]
    loaded = load(session, folder)
    assert loaded.lines.select("part", "split_start").distinct().count() > 3
    assert values(in_load_order(loaded), "year") == [n for n in range(301) if n % 37]
    blank_lines = [
        (name, n)
        for name, lines in files.items()
        for n, text in enumerate(lines, start=1)
        if not text
    ]
    assert_same_rows(
        loaded.malformed().select("file_name", "line_no").collect(), blank_lines
    )


def test_landing_folder_may_be_empty_but_files_require_source_partition(
    spark, tmp_path
):
    assert load(spark, tmp_path).rows.collect() == []
    (tmp_path / "stray.csv").write_text("name\nx\n")
    with pytest.raises(SchemaError, match="source=<number>"):
        load(spark, tmp_path)


def test_preserves_undeclared_fields_with_empty_or_duplicate_names(spark):
    files = {"a.csv": ['"agent",year,,agent', "x,1999,y,"], "b.csv": ["year", "2000"]}
    loaded = load(spark, write_landing_files(archive(spark, files), "source"))
    assert loaded.added_names == ["agent", "agent_4", "column_3"]
    added_fields = {"agent": "x", "column_3": "y", "agent_4": None}
    assert in_load_order(loaded).select("year", "added_fields").collect() == [
        (1999, added_fields),
        (2000, {}),
    ]


def test_rejects_column_name_reserved_by_parser(spark):
    with pytest.raises(SchemaError, match="reason"):
        csv_lines.get_rejected_lines(
            archive(spark, {"a.csv": ["reason"]}), StructType().add("reason", "string")
        )


def test_types_are_inferred_from_every_value(spark):
    lines = [
        "whole,mixed,text,empty,block",
        *["1,1,1,,1"] * 5,
        "-2,2.5,n/a,,2",
        "short",
    ]
    inferred_df = csv_lines.infer_column_types(
        archive(spark, {"a.csv": lines}), ["source"], {"block": "string"}
    )
    assert {
        row.column_name: (row.inferred_type, row.final_type)
        for row in inferred_df.collect()
    } == {
        "whole": ("bigint", "bigint"),
        "mixed": ("double", "double"),
        "text": ("string", "string"),
        "empty": ("string", "string"),
        "block": ("bigint", "string"),
    }


def test_read_csv_typed_applies_overrides_and_keeps_months_as_strings(spark, tmp_path):
    header = "month,block,price,year,street"
    (tmp_path / "a.csv").write_text(
        "\n".join([header, '2012-01,019,5,1986,"A, ""B"""', header])
    )
    df = read_csv_typed(spark, str(tmp_path), {"block": "string", "price": "double"})
    assert [dtype for _, dtype in df.dtypes] == [
        "string",
        "string",
        "double",
        "bigint",
        "string",
    ]
    assert df.collect() == [("2012-01", "019", 5.0, 1986, 'A, "B"')]


def test_read_csv_typed_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_typed(spark, str(tmp_path), {}).collect()


def test_read_csv_typed_includes_all_valid_sample_rows(spark, small_tables):
    permissive_df = loading.read_csv_typed(spark, small_tables)
    assert set(permissive_df.columns) == set(RAW_SCHEMA.names[1:])
    with connect(small_tables) as connection:
        valid_rows = connection.sql(
            f"SELECT {', '.join(permissive_df.columns)} FROM ({CSV_TO_RAW_ZONE_SQL})"
        ).fetchall()
        malformed_rows = connection.sql(
            f"FROM ({CSV_REJECTED_LINES_SQL}) WHERE reason NOT IN ('blank', 'header')"
        ).fetchall()
    cast_df = permissive_df.select(
        *(
            permissive_df[name].try_cast(RAW_SCHEMA[name].dataType)
            for name in permissive_df.columns
        )
    )
    actual = Counter(map(tuple, cast_df.collect()))
    assert Counter(valid_rows) <= actual and actual.total() == len(valid_rows) + len(
        malformed_rows
    )
