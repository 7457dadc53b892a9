"""Streaming ingestion of CSV files from the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when
from pyspark.sql.types import DoubleType, IntegerType, LongType, MapType, StringType

from recordlake.plans.schema import (
    MALFORMED_LINE_SCHEMA,
    PRICE,
    SALE_SCHEMA,
    SALE_TYPES,
    SOURCE,
    schema_of,
)
from recordlake.sources.csv_files import load_csv
from recordlake.sources.csv_lines import ADDED_FIELDS
from recordlake.sources.landing import read_entries
from recordlake.sources.zones import Zone
from recordlake.streaming.job import StreamJob
from recordlake.streaming.sinks import AppendOnlyZone
from recordlake.workspace import pin

_FILE_TYPES = {"file_name": StringType(), SOURCE: IntegerType()}
_RAW_SCHEMA = schema_of(
    _FILE_TYPES, SALE_TYPES, {ADDED_FIELDS: MapType(StringType(), StringType())}
)
_FILE_METRIC_TYPES = {
    "n_loaded": LongType(),
    "n_malformed": LongType(),
    "price_sum": DoubleType(),
}


class CsvIngest(StreamJob):
    """Ingests each file from `recordlake.sources.landing.read_landing_stream` once and records its load metrics.

    Fields outside the sale schema are stored by name in a map column, so that all batches share one schema.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.raw = AppendOnlyZone(Zone(f"{folder}/raw", _RAW_SCHEMA, (SOURCE,)))
        self.quarantine = AppendOnlyZone(
            Zone(f"{folder}/quarantine", MALFORMED_LINE_SCHEMA, (SOURCE,))
        )
        self.ledger = AppendOnlyZone(
            Zone(f"{folder}/ledger", schema_of(_FILE_TYPES, _FILE_METRIC_TYPES))
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A checkpoint can be cleaned up while the stream is running, whereas scratch folders remain until it ends.
        load_result = load_csv(read_entries(batch_df), SOURCE, SALE_SCHEMA, keep=pin)
        self.raw.append(load_result.rows, batch_id)
        self.quarantine.append(load_result.malformed(), batch_id)
        is_loaded = isnull("reason")
        # Each file part has one header line, which counts as neither loaded nor malformed.
        part_metrics = load_result.lines.groupBy(*_FILE_TYPES, "part").agg(
            count_if(is_loaded).alias("n_loaded"),
            (count("reason") - 1).alias("n_malformed"),
            F.sum(when(is_loaded, col(PRICE))).alias("price_sum"),
        )
        self.ledger.append(part_metrics, batch_id)

    def read(self) -> DataFrame:
        """Return one row per file with its loaded and malformed line counts and the sum of its loaded prices."""
        part_metrics = self.ledger.read(self.spark)
        return part_metrics.groupBy(*_FILE_TYPES).agg(
            *(F.sum(name).alias(name) for name in _FILE_METRIC_TYPES)
        )
