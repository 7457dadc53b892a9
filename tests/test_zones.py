import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from recordlake.errors import SchemaError
from recordlake.operators.frames import split_by
from recordlake.queries.etl import publish_hashed_table
from recordlake.sources import zones
from recordlake.sources.catalog import publish_table
from recordlake.sources.zones import Zone, read_zone, write_split, write_zone
from tests.builders import list_data_files, frame
from tests.comparison import assert_same_rows

ROWS = [("2012-01", 2, 1.0), ("2012-02", 2, -2.0), ("2012-02", 3, None)]


@pytest.fixture
def zone(spark, tmp_path):
    schema = StructType.fromDDL("month string, source int, price double")
    return Zone(
        str(tmp_path / "it's a zone"), schema, ("source", "month"), rebalance=True
    )


@pytest.fixture
def table(spark, zone):
    return frame(spark, zone.schema, ROWS)


@pytest.fixture
def name():
    return f"published_{uuid.uuid4().hex}"


def test_zone_round_trip_preserves_declared_types_and_column_order(spark, zone, table):
    write_zone(table.union(table).repartition(4).withColumn("undeclared", lit(1)), zone)
    stored_df = read_zone(spark, zone)
    assert stored_df.dtypes == table.dtypes
    assert_same_rows(stored_df.collect(), ROWS * 2)
    assert len(list_data_files(zone.path)) == 3


@pytest.mark.parametrize("event_is_lost", [False, True])
def test_write_zone_returns_metrics(zone, table, monkeypatch, event_is_lost):
    if event_is_lost:
        monkeypatch.setattr(zones, "_observed", lambda _: {})
    assert write_zone(table, zone, n=count("*"), total=F.sum("price")) == {
        "n": 3,
        "total": -1.0,
    }
    assert write_zone(table.limit(0), zone, n=count("*")) == {"n": 0}


def test_write_zone_rejects_column_type_mismatch(zone, table):
    with pytest.raises(SchemaError):
        write_zone(table.withColumn("price", lit("dear")), zone)


def test_write_split_overwrites_both_zones_even_with_empty_output(
    spark, zone, table, tmp_path
):
    failed_zone = replace(zone, path=str(tmp_path / "failed")).for_rejects()
    write_split(split_by(table, col("price") > 0, "cheap"), zone, failed_zone)
    assert_same_rows(
        read_zone(spark, failed_zone).collect(), [(*row, "cheap") for row in ROWS[1:]]
    )
    write_split(
        split_by(table.filter("source = 3"), lit(True), "cheap"), zone, failed_zone
    )
    assert read_zone(spark, zone).collect() == ROWS[2:]
    assert read_zone(spark, failed_zone).collect() == []


def test_republishing_refreshes_data_and_partitions(spark, zone, table, name):
    write_zone(table, zone)
    for _ in range(2):
        assert_same_rows(publish_table(spark, zone, name).collect(), ROWS)
    write_zone(frame(spark, zone.schema, [("2016-12", 4, 9.0)]), zone)
    publish_table(spark, zone, name)
    assert spark.sql(f"SHOW PARTITIONS {name}").collect() == [
        ("source=4/month=2016-12",)
    ]
    assert spark.sql(f"SELECT month, price FROM {name}").collect() == [("2016-12", 9.0)]


@pytest.mark.parametrize(
    "columns, keys",
    [
        (["*", "1 AS extra"], ["source", "month"]),
        (["month", "source", "int(price) AS price"], ["source", "month"]),
        (["*"], ["source"]),
        (["*"], ["month", "source"]),
    ],
)
def test_publish_table_rejects_schema_or_partitioning_mismatch(
    spark, zone, table, name, columns, keys
):
    table.selectExpr(*columns).write.partitionBy(*keys).parquet(zone.path)
    with pytest.raises(SchemaError):
        publish_table(spark, zone, name)
    assert not spark.catalog.tableExists(name)


@pytest.mark.parametrize(
    "columns",
    [["1D AS price", "1 AS n", "1 AS extra"], ["'x' AS price", "1 AS n"], ["1 AS n"]],
)
def test_publish_table_rejects_schema_mismatch_in_single_partition(
    spark, zone, table, name, columns
):
    df = table.withColumn("n", lit(1))
    zone = zone.with_fields(*df.schema)
    write_zone(df, zone)
    spark.range(1).selectExpr(*columns).write.parquet(
        f"{zone.path}/source=9/month=2016-12"
    )
    with pytest.raises(SchemaError):
        publish_table(spark, zone, name)
    assert not spark.catalog.tableExists(name)


def test_publish_hashed_table_creates_no_extra_tables_on_rerun(spark, small_tables):
    def publish_and_list_tables():
        publish_hashed_table(spark, small_tables)
        return {table.name for table in spark.catalog.listTables()}

    assert publish_and_list_tables() == publish_and_list_tables()


def test_publish_table_does_not_overwrite_unrelated_table_with_same_name(
    spark, zone, table, name
):
    spark.range(2).write.saveAsTable(name)
    write_zone(table, zone)
    with pytest.raises(SchemaError, match="already exists"):
        publish_table(spark, zone, name)
    assert spark.table(name).count() == 2
