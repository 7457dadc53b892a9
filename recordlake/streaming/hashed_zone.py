"""Incrementally maintain the hashed table to match the batch pipeline's output for all notices so far.

One notice can change its group's mean price, and therefore the identifier of every sale in the group. Two
state tables let a micro-batch propagate that change without reaggregating the history:

* ``sales`` stores the highest price of each sale, to determine whether a notice changes it and by how much.
* ``blocks`` stores the price total and top-ranked sale for each price group and three-digit block code.
  Its size is bounded by the period and the dictionary, not by the number of notices.

Each step reads its own table as it was before the batch, which makes retries idempotent.
A batch reads and writes only the ``sales`` partitions for its own months. Identifiers can collide across
years, so the two bounded tables are partitioned by month of year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, isnotnull, isnull, lit
from pyspark.sql.types import DoubleType, LongType, StringType

from recordlake.functions.digests import key_hash
from recordlake.functions.months import month_digits
from recordlake.functions.numbers import TOTAL_TYPE
from recordlake.operators.dedup import deduplicate_unskewed, deduplicate_by_rank
from recordlake.operators.hashing import pseudonymize
from recordlake.operators.joins import attach_columns, broadcast_if_small
from recordlake.operators.rule_sets import build_rules
from recordlake.operators.rules import split_valid
from recordlake.plans.cleaning import prepare_sales, price_rank
from recordlake.plans.identifiers import (
    BLOCK_KEY,
    to_block_aggregates,
    merge_block_aggregates,
    resale_identifier,
)
from recordlake.plans.schema import (
    CLEANED_KEY,
    CLEANED_KEY_TYPES,
    CLEANED_SALE_TYPES,
    IDENTIFIER,
    NOTICE_ID,
    NOTICE_SCHEMA,
    PRICE,
    PRICE_GROUP,
    schema_of,
)
from recordlake.plans.settings import RunSettings
from recordlake.sources.live_table import IS_DELETED, LiveTable
from recordlake.sources.zones import Zone
from recordlake.streaming.job import StreamJob
from recordlake.streaming.notices import deduplicate_notices
from recordlake.streaming.sinks import AppendOnlyZone
from recordlake.workspace import pin

_WINNER_TYPES = {NOTICE_ID: LongType(), **CLEANED_SALE_TYPES}
_SALES_SCHEMA = schema_of(
    CLEANED_KEY_TYPES, {NOTICE_ID: LongType(), PRICE: DoubleType()}
)
_HASHED_SCHEMA = schema_of(_WINNER_TYPES, {IDENTIFIER: StringType()})
_BLOCKS_SCHEMA = schema_of(
    _WINNER_TYPES,
    {
        "block_digits": StringType(),
        "price_total": TOTAL_TYPE,
        "n_priced": LongType(),
        IDENTIFIER: StringType(),
    },
)


class HashedZone(StreamJob):
    """Upserts and deletes rows in the hashed table as notices arrive."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionary: DataFrame,
        settings: RunSettings,
    ) -> None:
        super().__init__(spark, folder)
        self.rules = build_rules(settings.rule_set, dictionary)
        self.settings = settings
        self.failed = AppendOnlyZone(
            Zone(f"{folder}/failed", NOTICE_SCHEMA).for_rejects()
        )
        self.sales = LiveTable(
            f"{folder}/sales", _SALES_SCHEMA, CLEANED_KEY, partition="month"
        )
        self.blocks = LiveTable(
            f"{folder}/blocks",
            _BLOCKS_SCHEMA,
            BLOCK_KEY,
            partition=month_digits("month"),
        )
        self.hashed = LiveTable(
            f"{folder}/hashed", _HASHED_SCHEMA, (IDENTIFIER,), partition="month_digits"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_notices(stream_df)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        validation = split_valid(pin(batch_df), self.rules)
        self.failed.append(validation.rejected, batch_id)
        sale_updates = pin(
            self._improved_sales(
                prepare_sales(validation.kept, self.settings), batch_id
            )
        )
        self.sales.apply(sale_updates, batch_id)
        block_updates = pin(self._changed_blocks(sale_updates, batch_id))
        self.blocks.apply(block_updates, batch_id)
        self.hashed.apply(
            pseudonymize(
                self._new_winners(block_updates, batch_id),
                IDENTIFIER,
                self.settings.salt,
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.hashed.read(self.spark)

    def _improved_sales(self, notices: DataFrame, batch_id: int) -> DataFrame:
        """Return the notices that now rank first for their sale, with any previous price as ``beaten_price``."""
        rank = price_rank(NOTICE_ID)
        # Hash collisions are harmless: the join on the full key discards false matches.
        stored_sales = self.sales.look_up(
            notices, [key_hash(CLEANED_KEY)], before=batch_id
        )
        stored_ranks = stored_sales.select(
            *CLEANED_KEY, rank.alias("held_rank"), col(PRICE).alias("beaten_price")
        )
        candidates = deduplicate_by_rank(
            notices.select(*_WINNER_TYPES), CLEANED_KEY, rank
        )
        joined_df = attach_columns(
            candidates, broadcast_if_small(stored_ranks), CLEANED_KEY
        )
        return joined_df.filter(isnull("held_rank") | (rank < col("held_rank"))).drop(
            "held_rank"
        )

    def _changed_blocks(self, sale_updates: DataFrame, batch_id: int) -> DataFrame:
        """Return the blocks with a new or updated sale, or whose identifier differs from ``old_identifier``."""
        increments = to_block_aggregates(sale_updates, col("beaten_price")).withColumn(
            "is_new", lit(True)
        )
        stored_blocks = pin(
            self.blocks.look_up(sale_updates, PRICE_GROUP, before=batch_id)
        )
        partial_aggregates = stored_blocks.unionByName(
            increments, allowMissingColumns=True
        )
        change_exprs = (
            F.max(IDENTIFIER).alias("old_identifier"),
            bool_or("is_new").alias("is_new"),
        )
        blocks = merge_block_aggregates(
            partial_aggregates, _WINNER_TYPES, NOTICE_ID, *change_exprs
        )
        return blocks.filter(f"is_new OR NOT {IDENTIFIER} <=> old_identifier")

    def _new_winners(self, block_updates: DataFrame, batch_id: int) -> DataFrame:
        """Return the top-ranked sale for each updated block's old and new identifier, or a tombstone if none remains."""
        identifiers = explode(array(IDENTIFIER, "old_identifier")).alias(IDENTIFIER)
        exploded_df = block_updates.select(
            identifiers, month_digits("month").alias("month_digits")
        )
        affected_identifiers = exploded_df.filter(isnotnull(IDENTIFIER)).distinct()
        identifier_without_mean = resale_identifier(
            block_digits=col("block_digits"), avg_price_digits=lit("")
        )
        candidates = self.blocks.look_up(
            block_updates, [identifier_without_mean], before=batch_id + 1
        )
        top_sales = deduplicate_unskewed(
            candidates, [IDENTIFIER], price_rank(NOTICE_ID), block_updates.count()
        ).select(_HASHED_SCHEMA.names)
        return affected_identifiers.join(top_sales, IDENTIFIER, "left").withColumn(
            IS_DELETED, isnull(NOTICE_ID)
        )
