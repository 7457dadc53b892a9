"""Mix sources to target weights using prefix sums over a hash-based random order.

Each document gets a pseudorandom key from a hash. Documents are range-partitioned and sorted by source and key,
a distributed running total of word counts is computed, and each source is truncated at its word budget. If the
budget exceeds the source's size, full epochs are taken first. Only keys and sizes are shuffled, never the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    asc_nulls_last,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from recordlake.functions.columns import literal_array
from recordlake.llm.corpus import pack_rows, unpack_rows
from recordlake.operators.joins import attach_summary
from recordlake.operators.ordering import (
    with_row_index,
    with_range_partitioned_running_totals,
)
from recordlake.workspace import pin, pin_columnar


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: target ``share`` times the corpus word count, with at most ``max_epochs`` epochs per source."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError("a mix needs a share of 0 or more, and an epoch or more")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = with_row_index(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = get(
        literal_array(pattern, "double"), (col("row_index") % len(pattern)).cast("int")
    )
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Compute ``taken``, the number of words sampled from each row of ``docs``, including repeats.

    Also returns ``doc_id``, ``source``, ``size`` (word count, split on ASCII whitespace; 0 for null),
    ``source_size`` and the source's ``target``. ``weights`` must have ``source`` and ``weight`` columns.

    A null source is treated like any other, and a source without a positive weight contributes nothing. Budget
    that a source cannot fill within ``max_epochs`` is redistributed to the others by weight. Per source, ``taken``
    sums to the rounded target. Rows with the same id and text share a key and are sampled equally, which can
    leave the source under target by fewer words than there are such rows.
    """
    sizes = _compute_document_sizes(docs, mix)
    plan_df = attach_summary(
        sizes, _compute_source_cutoffs(sizes, weights, mix), ["source"]
    )
    sampled_words = _full_copy_count() * col("size") + _partial_copy_word_count()
    return plan_df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix described by `plan_mix`, with one row per sampled copy and all input columns.

    The copy that exhausts a source's budget has its text truncated to fit. Rows with no words are dropped.
    """
    cutoffs = _compute_source_cutoffs(_compute_document_sizes(docs, mix), weights, mix)
    packed_df = attach_summary(
        pack_rows(docs, "source", _random_key(mix)), cutoffs, ["source"]
    )
    n_copies = _full_copy_count().cast("int")
    n_words = _partial_copy_word_count().cast("int")
    is_partial = concat(
        array_repeat(lit(False), n_copies),
        array_repeat(lit(True), (n_words > 0).cast("int")),
    )
    non_blank_df = packed_df.filter(col("row.text").rlike(r"\S"))
    copies = non_blank_df.select(
        "row", n_words.alias("n"), explode(is_partial).alias("cut")
    )
    truncated_text = array_join(
        F.slice(split("row.text", r"(?<=\S)(?=\s)"), 1, col("n")), ""
    )
    text = when(col("cut"), truncated_text).otherwise(col("row.text"))
    return unpack_rows(copies.select(col("row").withField("text", text).alias("row")))


def _random_key(mix: MixConfig) -> Column:
    return xxhash64(lit(mix.seed), "doc_id", "text").alias("key")


def _compute_document_sizes(docs: DataFrame, mix: MixConfig) -> DataFrame:
    word_count = zeroifnull(regexp_count("text", lit(r"\S+"))).cast("bigint")
    return pin_columnar(
        docs.select("doc_id", "source", _random_key(mix), word_count.alias("size"))
    )


def _full_copy_count() -> Column:
    return expr("epochs + IF(key < cut_key, 1, 0)")


def _partial_copy_word_count() -> Column:
    return expr("IF(key = cut_key, cut_words, 0)")


def _compute_source_cutoffs(
    sizes: DataFrame, weights: DataFrame, mix: MixConfig
) -> DataFrame:
    """Compute each source's full ``epochs`` and where its partial epoch ends: ``cut_words`` into ``cut_key``."""
    budgets = (
        _allocate_word_budgets(sizes, weights, mix)
        .withColumn("budget", F.round("target").cast("bigint"))
        .withColumn("epochs", expr("budget DIV greatest(source_size, 1)"))
        .withColumn("rest", expr("budget - epochs * source_size"))
    )
    key_totals = sizes.groupBy("source", "key").agg(
        F.sum("size").alias("words"), count("*").alias("n_rows")
    )
    running_totals = with_range_partitioned_running_totals(
        key_totals, ["source"], ["key"], ["words"]
    )
    cutoffs = (
        attach_summary(running_totals, budgets.select("source", "rest"), ["source"])
        .filter("running_words - words < rest AND rest <= running_words")
        .selectExpr(
            "source",
            "key AS cut_key",
            "(rest - running_words + words) DIV n_rows AS cut_words",
        )
    )
    return attach_summary(
        budgets.select("source", "source_size", "target", "epochs"), cutoffs, ["source"]
    )


def _allocate_word_budgets(
    sizes: DataFrame, weights: DataFrame, mix: MixConfig
) -> DataFrame:
    """Allocate words by weight, capping sources and redistributing the excess until none exceeds its limit."""
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = attach_summary(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        ["source"],
    )
    sources = pin(sources.withColumn("weight", greatest("weight", lit(0.0))))
    limit = col("source_size") * mix.max_epochs
    is_capped, n_capped = lit(False), -1
    while True:
        totals = sources.agg(
            (
                F.sum("source_size") * mix.share
                - F.sum(when(is_capped, limit).otherwise(0))
            ).alias("words"),
            F.sum(when(~is_capped, col("weight"))).alias("weight"),
            count_if(is_capped).alias("n_full"),
        ).first()
        allocation = (
            col("weight") * totals.words / totals.weight if totals.weight else lit(0.0)
        )
        if totals.n_full <= n_capped or not totals.weight:
            target = when(is_capped, limit).otherwise(least(allocation, limit))
            return sources.withColumn("target", target.cast("double"))
        is_capped = allocation > limit
        n_capped = totals.n_full
