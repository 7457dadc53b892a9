"""Incremental updates of stored sales from reissued downloads and batches of price notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, min_by, struct, when
from pyspark.sql.types import DoubleType, LongType, StringType

from recordlake.filesystem import Files, TempDirectory
from recordlake.functions.digests import key_hash
from recordlake.functions.months import Period, is_valid_month
from recordlake.operators.dedup import deduplicate_by_rank
from recordlake.operators.frames import filter_by_period
from recordlake.operators.groups import group_by_wide_key
from recordlake.plans.cleaning import price_rank
from recordlake.plans.schema import (
    NOTICE_ID,
    PRICE,
    RECORD_ID,
    SALE_KEY,
    SALE_KEY_TYPES,
    SALE_TYPES,
    schema_of,
)
from recordlake.sources.live_table import LiveTable
from recordlake.sources.updates import sync_partitions
from recordlake.sources.zones import Zone, write_zone


class MonthlySnapshot:
    """A sales snapshot partitioned by ``month_key``: the row's month if valid, otherwise ``invalid``.

    When a new snapshot omits a month, its partition is deleted if ``place`` is a `TempDirectory`,
    and left empty if ``place`` is a path.
    """

    def __init__(self, place: TempDirectory | str) -> None:
        self.own_folder, path = (
            (None, place) if isinstance(place, str) else (place, place.path)
        )
        self.zone = Zone(
            path,
            schema_of(SALE_TYPES, {"month_key": StringType()}),
            ("month_key",),
            rebalance=True,
        )

    def create(self, snapshot_df: DataFrame) -> None:
        write_zone(self._keyed(snapshot_df), self.zone)

    def update(self, snapshot_df: DataFrame) -> DataFrame:
        """Overwrite only the partitions that differ in the new snapshot, and return each month's status."""
        return sync_partitions(self.zone, self._keyed(snapshot_df), self.own_folder)

    @staticmethod
    def _keyed(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "month_key",
            when(is_valid_month("month"), col("month")).otherwise("invalid"),
        )


class BestPriceTable:
    """One row per sale in a period, with the highest price reported by the registry or any notice."""

    def __init__(self, path: str, period: Period) -> None:
        schema = schema_of(
            SALE_KEY_TYPES,
            {PRICE: DoubleType(), RECORD_ID: StringType(), NOTICE_ID: LongType()},
        )
        self.table = LiveTable(path, schema, SALE_KEY, partition="month")
        self.period = period

    def create(self, raw: DataFrame) -> None:
        """Run the initial load. The table directory must be new or empty."""
        if Files(raw.sparkSession).names(self.table.path):
            raise FileExistsError(self.table.path)
        sales_df = self._in_period(raw.withColumn(NOTICE_ID, lit(None).cast("bigint")))
        self.table.apply(deduplicate_by_rank(sales_df, SALE_KEY, price_rank(RECORD_ID)))

    def merge(self, notices_df: DataFrame) -> None:
        """Upsert a batch of notices, reading the affected partitions once and writing only changed sales.

        Merges are idempotent and order-independent.
        """
        batch_df = self._in_period(
            notices_df.withColumn(RECORD_ID, lit(None).cast("string"))
        )
        # Key hashes are small enough to broadcast. A row matched only by a hash collision is not rewritten.
        existing_df = self.table.look_up(batch_df, [key_hash(SALE_KEY)]).withColumn(
            "is_held", lit(True)
        )
        self.table.apply(
            self._improvements(
                existing_df.unionByName(batch_df, allowMissingColumns=True)
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the table with a ``status`` marking each sale as unchanged, or updated or inserted by a notice."""
        status = (
            when(isnull(NOTICE_ID), "unchanged")
            .when(isnull(RECORD_ID), "inserted")
            .otherwise("updated")
        )
        return self.table.read(spark).withColumn("status", status)

    def _in_period(self, df: DataFrame) -> DataFrame:
        return filter_by_period(df, "month", self.period).select(
            *self.table.schema.names
        )

    @staticmethod
    def _improvements(df: DataFrame) -> DataFrame:
        # Registry rows win price ties because their null notice ID sorts first.
        # A stored notice takes precedence over an incoming duplicate.
        rank = struct(price_rank(NOTICE_ID), isnull("is_held"))
        best_row = min_by(struct(PRICE, NOTICE_ID, "is_held"), rank)
        merged_df = group_by_wide_key(df, SALE_KEY).agg(
            best_row.alias("winner"), F.max(RECORD_ID).alias(RECORD_ID)
        )
        return merged_df.select(*SALE_KEY, "winner.*", RECORD_ID).filter(
            isnull("is_held")
        )
