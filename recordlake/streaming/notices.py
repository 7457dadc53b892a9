"""Streaming jobs for sale notices. A notice may be delivered many times, always as an exact duplicate."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from recordlake.functions.columns import all_not_null
from recordlake.functions.months import Period, to_utc_date, year_of
from recordlake.functions.numbers import rounded_mean
from recordlake.functions.text import leading_digits
from recordlake.operators.frames import filter_by_period
from recordlake.operators.joins import broadcast_if_small
from recordlake.operators.outliers import (
    cohort_quartiles,
    is_low_outlier,
    is_outlier,
    with_iqr_fences,
)
from recordlake.operators.rules import with_validation_result
from recordlake.plans.cleaning import price_rank
from recordlake.plans.health import PRICE_COHORT
from recordlake.plans.schema import (
    GROUP_MEAN,
    NOTICE_ID,
    PRICE,
    PRICE_GROUP,
    SALE_KEY,
    SALE_KEY_TYPES,
    SALE_TYPES,
    schema_of,
)
from recordlake.plans.validation import build_sale_rules
from recordlake.sources.live_table import LiveTable
from recordlake.sources.zones import Zone
from recordlake.streaming.job import StreamJob
from recordlake.streaming.sinks import AppendOnlyZone
from recordlake.workspace import pin


def deduplicate_notices(notices: DataFrame) -> DataFrame:
    """Deduplicate notices by ID, however late the duplicates arrive. The state holds one ID per notice.

    Stateful deduplication shuffles all duplicates of a notice to one task. Each Arrow batch is therefore
    deduplicated locally first, so that a heavily repeated notice does not skew the shuffle and stall a micro-batch.
    """

    def deduplicate_locally(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            _, first_indices = np.unique(record_batch[NOTICE_ID], return_index=True)
            yield record_batch.take(first_indices)

    return notices.mapInArrow(deduplicate_locally, notices.schema).dropDuplicates(
        [NOTICE_ID]
    )


class NoticeValidation(StreamJob):
    """Deduplicates and validates notices, routing each to the validated or failed zone."""

    schema = schema_of(
        {NOTICE_ID: LongType()},
        SALE_TYPES,
        {"failed_columns": StringType(), "passed": BooleanType()},
    )

    def __init__(self, spark: SparkSession, folder: str, dictionary: DataFrame) -> None:
        super().__init__(spark, folder)
        self.rules = build_sale_rules(dictionary)
        self.validated = AppendOnlyZone(Zone(f"{folder}/validated", self.schema))
        self.failed = AppendOnlyZone(Zone(f"{folder}/failed", self.schema))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_validation_result(
            deduplicate_notices(stream_df.select(NOTICE_ID, *SALE_TYPES)), self.rules
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        validation_results = pin(batch_df)
        self.validated.append(validation_results.filter("passed"), batch_id)
        self.failed.append(validation_results.filter("NOT passed"), batch_id)

    def read(self) -> DataFrame:
        return self.validated.read(self.spark).unionByName(self.failed.read(self.spark))


class PriceAlerts(StreamJob):
    """Emits one alert for each notice priced outside the static IQR fences computed from historical sales.

    Each notice is compared with the latest cohort of its flat type from the same year or earlier.
    """

    schema = schema_of(
        {
            NOTICE_ID: LongType(),
            "month": StringType(),
            "flat_type": StringType(),
            PRICE: DoubleType(),
        },
        {
            "fence_year": IntegerType(),
            "lower_fence": DoubleType(),
            "upper_fence": DoubleType(),
            "side": StringType(),
        },
    )

    def __init__(
        self, spark: SparkSession, folder: str, historical_sales: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.alerts = AppendOnlyZone(Zone(f"{folder}/alerts", self.schema))
        baseline_sales = historical_sales.withColumn("year", year_of("month")).filter(
            all_not_null(*PRICE_COHORT, PRICE)
        )
        fences = with_iqr_fences(
            cohort_quartiles(baseline_sales, PRICE, PRICE_COHORT)
        ).withColumnRenamed("year", "fence_year")
        # Forward-fill the fences for each year until the next cohort, which makes the lookup an equi-join.
        next_year = lead("fence_year").over(
            Window.partitionBy("flat_type").orderBy("fence_year")
        )
        year_ranges = fences.withColumn(
            "last_year", coalesce(next_year - 1, "fence_year")
        )
        self.fences = broadcast_if_small(
            year_ranges.withColumn("year", explode(sequence("fence_year", "last_year")))
        )
        self.newest = broadcast_if_small(
            self.fences.groupBy("flat_type").agg(F.max("year").alias("newest_year"))
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        with_year_df = (
            stream_df.withColumn("year", year_of("month"))
            .filter(all_not_null("year"))
            .join(self.newest, "flat_type")
        )
        with_fences_df = with_year_df.withColumn(
            "year", least("year", "newest_year")
        ).join(self.fences, list(PRICE_COHORT))
        alerts = with_fences_df.filter(is_outlier(PRICE)).withColumn(
            "side", when(is_low_outlier(PRICE), "low").otherwise("high")
        )
        return deduplicate_notices(alerts.select(*self.schema.names))

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read(self.spark)


class LiveAggregate(StreamJob):
    """A streaming aggregate whose changed groups are upserted into a stored table after each micro-batch."""

    output_mode = "update"
    schema: StructType
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        year = (
            coalesce(year_of("month").cast("string"), lit("unknown"))
            if "month" in self.key
            else None
        )
        self.table = LiveTable(f"{folder}/table", self.schema, self.key, partition=year)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.apply(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read(self.spark)


class BestPrices(LiveAggregate):
    """Maintains the highest-priced notice and the distinct notice count for each sale."""

    schema = schema_of(
        SALE_KEY_TYPES,
        {NOTICE_ID: LongType(), PRICE: DoubleType(), "n_notices": LongType()},
    )
    key = SALE_KEY

    def transform(self, stream_df: DataFrame) -> DataFrame:
        top_notice = min_by(struct(NOTICE_ID, PRICE), price_rank(NOTICE_ID))
        notices = deduplicate_notices(stream_df.select(NOTICE_ID, *SALE_KEY, PRICE))
        sales = notices.groupBy(*SALE_KEY).agg(
            top_notice.alias("best"), count("*").alias("n_notices")
        )
        return sales.select(*SALE_KEY, "best.*", "n_notices")


class GroupMeans(LiveAggregate):
    """Maintains the mean price and its two identifier digits per month, town and flat type within a period."""

    schema = schema_of(
        {name: SALE_TYPES[name] for name in PRICE_GROUP},
        {
            "n_notices": LongType(),
            "n_priced": LongType(),
            GROUP_MEAN: LongType(),
            "avg_price_digits": StringType(),
        },
    )
    key = PRICE_GROUP

    def __init__(self, spark: SparkSession, folder: str, period: Period) -> None:
        super().__init__(spark, folder)
        self.period = period

    def transform(self, stream_df: DataFrame) -> DataFrame:
        notices = deduplicate_notices(
            filter_by_period(stream_df, "month", self.period).select(
                NOTICE_ID, *PRICE_GROUP, PRICE
            )
        )
        group_stats = notices.groupBy(*PRICE_GROUP).agg(
            count("*").alias("n_notices"),
            count(PRICE).alias("n_priced"),
            rounded_mean(PRICE).alias(GROUP_MEAN),
        )
        return group_stats.withColumn("avg_price_digits", leading_digits(GROUP_MEAN))


class FeedHealth(LiveAggregate):
    """Counts deliveries and distinct, late and invalid notices for each UTC day of first publication."""

    schema = schema_of(
        {"day": DateType()},
        dict.fromkeys(("n_deliveries", "n_notices", "n_late", "n_invalid"), LongType()),
        {"invalid_share": DoubleType(), "alert": BooleanType()},
    )
    key = ("day",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionary: DataFrame,
        late_after: timedelta = timedelta(days=30),
        alert_share: float = 0.2,
    ) -> None:
        super().__init__(spark, folder)
        self.rules = build_sale_rules(dictionary)
        self.late_after = late_after
        self.alert_share = alert_share

    def transform(self, stream_df: DataFrame) -> DataFrame:
        day = to_utc_date("published_at").alias("day")
        delay_micros = unix_micros("published_at") - unix_micros("registered_at")
        is_late = delay_micros > self.late_after // timedelta(microseconds=1)
        validation_results = with_validation_result(stream_df, self.rules).select(
            NOTICE_ID, day, is_late.alias("is_late"), "passed"
        )
        # Union the deduplicated notices with all deliveries, so that one aggregation can count both.
        events = deduplicate_notices(validation_results).unionByName(
            stream_df.select(day), allowMissingColumns=True
        )
        daily_counts = events.groupBy("day").agg(
            count_if(isnull(NOTICE_ID)).alias("n_deliveries"),
            count(NOTICE_ID).alias("n_notices"),
            count_if("is_late").alias("n_late"),
            count_if(~col("passed")).alias("n_invalid"),
        )
        invalid_share = try_divide("n_invalid", "n_notices")
        return daily_counts.withColumns(
            {"invalid_share": invalid_share, "alert": invalid_share > self.alert_share}
        )
