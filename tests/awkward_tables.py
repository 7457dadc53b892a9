"""Generate small synthetic test tables containing nulls, ties, duplicates and malformed text."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from recordlake.plans.schema import NOTICE_SCHEMA, RAW_SCHEMA, SALE_SCHEMA
from tests.builders import DICTIONARY, SALE

# Maps each column to (clean values, dirty values).
_COLUMN_VALUES = {
    "month": (
        [
            "2011-12",
            "2012-01",
            "2012-03",
            "2013-01",
            "2013-03",
            "2015-06",
            "2016-01",
            "2016-12",
            "2017-01",
        ],
        [
            "2013-13",
            "2013-1",
            "2012-01\n",
            " 2012-01",
            "2014-05-01",
            "２０１２-01",
            "",
            None,
        ],
    ),
    "town": (
        ["ALDER", "ASPEN", "BIRCH", "ÉGLANTINE"],
        ["alder", "ALDER ", "ÉGLANTINE", "🏠", "￮", "", None],
    ),
    "flat_type": (["3 BED", "4 BED"], ["3 bed", "3", "", None]),
    "block": (["19", "19A", "1234", "7"], ["0019", "ANNEX", "T19-2", "１９", "", None]),
    "street_name": (
        ["MILL LANE", "AVE 1", "AVE 2"],
        ['MILL, "OLD"', "mill  lane", "MIL LANE", "a\tb 🏠", "", None],
    ),
    "storey_range": (["07 TO 09", "09 TO 07"], ["7 TO 9", "07 TO 09\n", None]),
    "floor_area_sqm": ([60.0, 90.0, 90.5], [0.0, -1.0, 969.0, None]),
    "flat_model": (["Slab", "Tower"], ["SLAB", "n/a", None]),
    "lease_commence_date": ([1986, 2001], [1900, 1927, 1928, 2050, None]),
    "remaining_lease": ([70, 73, None], [840, 0]),
    "resale_price": (
        [230e3, 230e3, 299_999.5, 310e3, 455e3],
        [0.0, -660.0, 5.0, 12e6, 100_000.25, None, None],
    ),
}
_MALFORMED_LINES = [
    "",
    "a,b",
    '2012-01,"open',
    ",,,,,,,,,,,,,",
    "2012-01,ALDER,3 BED,1,X,07 TO 09,89 sqm,Slab,c.1976,1",
]


def write_edge_case_tables(folder: Path, n_rows: int = 150, seed: int = 7) -> str:
    """Write tables in which about a third of the sales are identical. With ``n_rows=0``, only the dictionary has rows."""
    rng = random.Random(seed)

    def generate_sales(n: int) -> list[dict]:
        def generate_random_sale() -> dict:
            return {
                name: rng.choice(pools[rng.random() < 0.08])
                for name, pools in _COLUMN_VALUES.items()
            }

        return [
            dict(SALE) if rng.random() < 1 / 3 else generate_random_sale()
            for _ in range(n)
        ]

    def write_table(name: str, schema: pa.Schema, rows: list[dict]) -> None:
        pq.write_table(
            pa.Table.from_pylist(rng.sample(rows, len(rows)), schema),
            folder / f"{name}.parquet",
        )

    def write_source_table(name: str, schema: pa.Schema, rows: list[dict]) -> None:
        indexed_rows = [
            {"row_pos": n * 100_003 - 5, **row} for n, row in enumerate(rows)
        ]
        write_table(
            name, schema.insert(0, pa.field("row_pos", pa.int64())), indexed_rows
        )

    columns = ["field_name", "allowed_value", "value_group"]
    write_table(
        "allowed_values",
        pa.schema(dict.fromkeys(columns, pa.string())),
        [dict(zip(columns, e)) for e in DICTIONARY],
    )
    raw_rows = [
        {"record_id": f"r{n:04}", "tabling_version": 2 + n % 3, **row}
        for n, row in enumerate(generate_sales(n_rows * 3))
    ]
    write_table("resale_raw", to_arrow_schema(RAW_SCHEMA), raw_rows)
    write_table(
        "resale_feed",
        to_arrow_schema(NOTICE_SCHEMA),
        _generate_notices(generate_sales(n_rows), rng),
    )

    full_schema = to_arrow_schema(SALE_SCHEMA)
    base_schema = full_schema.remove(full_schema.get_field_index("remaining_lease"))
    integer_values = {"block": 19, "floor_area_sqm": 90, "resale_price": 80_000}
    legacy_schema = pa.schema(
        field.with_type(pa.int64()) if field.name in integer_values else field
        for field in base_schema
    )
    write_source_table(
        "resale_source_1",
        legacy_schema,
        [row | integer_values for row in generate_sales(n_rows // 10)],
    )
    write_source_table("resale_source_2", base_schema, generate_sales(n_rows))
    write_source_table("resale_source_3", base_schema, generate_sales(n_rows))
    latest_rows = generate_sales(n_rows)
    added_rows = [
        row | {"month": rng.choice(["2013-01", "2017-03"])}
        for row in generate_sales(n_rows // 10)
    ]
    write_source_table("resale_source_4", full_schema, latest_rows)
    write_source_table(
        "resale_source_4_reissue",
        full_schema,
        [row for row in latest_rows[3:] if row["month"] != "2015-06"] + added_rows,
    )

    files = {
        "b.csv": (2, base_schema.names, generate_sales(n_rows)),
        "_a b+%41é@1.csv": (2, base_schema.names[::-1], generate_sales(n_rows)),
        "c.csv": (4, full_schema.names, generate_sales(n_rows)),
    }
    file_lines = [
        (name, source, _generate_csv_lines(header, rows, rng))
        for name, (source, header, rows) in files.items()
        if rows
    ]
    file_lines += (
        [("only_a_header.csv", 3, [",".join(base_schema.names)])] if n_rows else []
    )
    archive_rows = [
        (source, name, n, text)
        for name, source, lines in file_lines
        for n, text in enumerate(lines, start=1)
    ]
    column_types = {
        "line_id": "int64",
        "tabling_version": "int32",
        "file_name": "str",
        "line_no": "int64",
        "line_text": "str",
    }
    write_table(
        "resale_csv_lines",
        pa.schema(column_types),
        [dict(zip(column_types, (n, *row))) for n, row in enumerate(archive_rows)],
    )
    return str(folder)


def _generate_notices(sales: list[dict], rng: random.Random) -> list[dict]:
    delays = [
        timedelta(hours=720),
        timedelta(hours=720, microseconds=1),
        timedelta(days=-1),
        None,
    ]
    notices = []
    for notice_id, sale in enumerate(sales):
        published_at = datetime(2016, 1, 1, tzinfo=timezone.utc) + timedelta(
            hours=rng.randrange(120), microseconds=-1
        )
        delay = rng.choice(delays)
        notice = {
            "notice_id": notice_id,
            "published_at": published_at,
            "registered_at": delay and published_at - delay,
            **sale,
        }
        notices += [notice] * rng.choice([1, 1, 1, 2, 5])
    return notices


def _generate_csv_lines(
    header: list[str], rows: list[dict], rng: random.Random
) -> list[str]:
    def format_line(fields: list) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue().replace("\n", " ")

    body = (
        [format_line([row[name] for name in header]) for row in rows]
        + _MALFORMED_LINES
        + [",".join(header)]
    )
    return [",".join(header), *rng.sample(body, len(body))]
