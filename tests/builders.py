"""DataFrame builders and helpers for tests. All sales, towns and streets are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordlake.operators.joins import BROADCAST_BYTES_SETTING
from recordlake.operators.skew import HOT_KEY_THRESHOLD_CONF
from recordlake.plans.schema import NOTICE_SCHEMA, RAW_SCHEMA
from recordlake.plans.settings import RunSettings

SETTINGS = RunSettings(run_date=date(2026, 7, 17))

# Treat keys with four rows as hot, and disable broadcast joins and partition coalescing.
SKEW_SETTINGS = {
    HOT_KEY_THRESHOLD_CONF: "6",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}

SALE = {
    "month": "2012-01",
    "town": "ALDER",
    "flat_type": "3 BED",
    "block": "19",
    "street_name": "MILL LANE",
    "storey_range": "07 TO 09",
    "floor_area_sqm": 90.0,
    "flat_model": "Slab",
    "lease_commence_date": 1986,
    "remaining_lease": None,
    "resale_price": 230_000.0,
}
DICTIONARY = [
    ("town", "ALDER", None),
    ("town", "ALDER", None),
    ("town", "ASPEN", None),
    ("town", "BIRCH", None),
    ("town", "ÉGLANTINE", None),
    ("town", None, None),
    ("flat_type", "3 BED", None),
    ("flat_type", "4 BED", None),
    ("flat_model", "Slab", "Low"),
    ("flat_model", "Tower", None),
    ("tenure", "alder", None),
]


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def frame(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Using Arrow avoids starting a Python worker for each test."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def single_column_frame(
    spark: SparkSession, data_type: str, values: Iterable, name: str = "v"
) -> DataFrame:
    return frame(spark, f"{name} {data_type}", [(value,) for value in values])


def raw_frame(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build one raw row for each set of overrides to `SALE`, with record IDs r0, r1 and so on."""
    rows = (
        {"record_id": f"r{n}", "tabling_version": 2, **SALE, **override}
        for n, override in enumerate(overrides)
    )
    return frame(spark, RAW_SCHEMA, rows)


def notice_frame(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    published_at = datetime(2016, 3, 1, 12, tzinfo=timezone.utc)
    return frame(
        spark,
        NOTICE_SCHEMA,
        ({"published_at": published_at, **SALE, **override} for override in overrides),
    )


def dictionary_frame(spark: SparkSession) -> DataFrame:
    return frame(
        spark, "field_name string, allowed_value string, value_group string", DICTIONARY
    )


def values(df: DataFrame, column: str | None = None) -> list:
    """Collect a column's values in row order. Defaults to the first column."""
    return [row[column or 0] for row in df.collect()]


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    pairs = df.select(key, value).collect()
    assert len(dict(pairs)) == len(pairs), f"{key} is not unique"
    return dict(pairs)


def list_data_files(folder: Path | str) -> set[str]:
    """List a zone's Parquet files. Spark generates unique file names, so a rewritten file always has a new name."""
    paths = (path.relative_to(folder) for path in Path(folder).rglob("*.parquet"))
    return {
        str(path)
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by AQE."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
