"""Detect benchmark items in training documents with greedy string tiling, even when passages are reordered.

Tokens are lowercased runs of letters and digits, so matching ignores case, punctuation and whitespace. A seed is
an n-gram of ``min_match`` tokens. Documents are scanned once and reduced to excerpts: the tokens covered by seeds
that pass a Bloom filter of the benchmark, since no tile can occur elsewhere. Excerpts and tokenized items are then
deduplicated, so a passage is tiled once however many documents or items contain it. Excerpts and items are joined
on seeds, and each pair that shares enough of them is tiled. Neither side has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    inline,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from recordlake.llm.arrays import (
    list_array,
    concat_ranges,
    struct_array,
    rolling_hashes,
)
from recordlake.llm.bloom import BloomFilter, build_bloom_filter
from recordlake.llm.corpus import document_key, pack_rows, unpack_rows, hash128
from recordlake.llm.string_tiling import greedy_tiles
from recordlake.llm.tasks import map_texts, iter_text_chunks, sanitized_text
from recordlake.llm.text import sorted_unique, split_words, word_hashes
from recordlake.operators.groups import with_group_aggregates
from recordlake.operators.joins import attach_summary, join_summary
from recordlake.operators.skew import repartition_for_fanout
from recordlake.workspace import pin, pin_columnar

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# Seeds with more benchmark occurrences than this are treated as template text, such as a fixed question prefix.
_TEMPLATE_SEED_COUNT = 8
_TILE_FIELDS = ("item_start", "doc_start", "length")
_PAIR_COLUMNS = ("excerpt", "item", "item_id", "n_items")


@dataclass(frozen=True)
class _SearchResult:
    """The ``matches`` between deduplicated excerpts and items, with mappings back to their source rows."""

    matches: DataFrame
    excerpts: DataFrame
    items: DataFrame

    def by_document(self, excerpt_matches: DataFrame) -> DataFrame:
        """Join per-``excerpt`` matches back to each document ``key``, converting tile offsets to document positions."""
        joined = join_summary(
            self.excerpts.select("key", "excerpt", "places"),
            excerpt_matches,
            ["excerpt"],
        )
        tiles = transform(
            "tiles",
            lambda tile: tile.withField("doc_start", get("places", tile["doc_start"])),
        )
        return joined.withColumn("tiles", tiles).drop("excerpt", "places").distinct()


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose ``tiles`` cover at least ``min_coverage`` of the item's tokens.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each tile has a zero-based ``item_start`` and
    ``doc_start``, and a ``length``, all in tokens. Texts are searched in full. Documents and items with fewer than
    ``min_match`` tokens, including null and empty texts, never match. Ids may be null, and duplicate rows in either
    table count once.
    """
    result = _search_benchmark(docs, benchmark, min_match, min_coverage)
    doc_matches = pin(
        result.by_document(
            result.matches.select("excerpt", "item", "coverage", "tiles")
        )
    )
    with_item_ids = join_summary(
        doc_matches, result.items.select("item", "item_id"), ["item"]
    )
    return with_item_ids.select("key.doc_id", "item_id", "coverage", "tiles")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``n_items`` (the `find_benchmark_items` match count) for every row.

    ``coverage``, ``item_id`` and ``tiles`` describe the item with the highest coverage, with ties broken by lowest id.
    For an uncontaminated document, ``coverage`` is 0 and the other two are null.
    """
    best_match = F.min(
        struct((-col("coverage")).alias("order"), "item_id", "coverage", "tiles")
    )
    result = _search_benchmark(docs, benchmark, min_match, min_coverage)
    by_excerpt = result.matches.groupBy("excerpt").agg(
        F.sum("n_items").alias("n_items"), best_match.alias("best")
    )
    doc_matches = result.by_document(by_excerpt.select("excerpt", "n_items", "best.*"))
    return attach_summary(docs.select(document_key()), doc_matches, ["key"]).selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(coverage, 0D) AS coverage",
        "item_id",
        "tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the rows with no `find_benchmark_items` match, preserving all columns."""
    result = _search_benchmark(docs, benchmark, min_match, min_coverage)
    matched_excerpts = result.matches.select("excerpt").distinct()
    contaminated = join_summary(
        result.excerpts.select("key", "excerpt"), matched_excerpts, ["excerpt"], "semi"
    )
    return unpack_rows(
        join_summary(
            pack_rows(docs, document_key()),
            contaminated.select("key").distinct(),
            ["key"],
            "anti",
        )
    )


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> _SearchResult:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a match needs a token or more, and a coverage above 0 and up to 1"
        )
    items = _tokenize_items(benchmark, min_match)
    shared_columns = (any_value(name).alias(name) for name in ("tokens", "seeds"))
    unique_items = pin_columnar(
        items.groupBy("item").agg(
            F.min("item_id").alias("item_id"),
            count("*").alias("n_items"),
            *shared_columns,
        )
    )
    excerpts = _extract_excerpts(
        docs, build_bloom_filter(unique_items.select(explode("seeds"))), min_match
    )
    unique_excerpts = pin_columnar(
        excerpts.drop("key", "places").dropDuplicates(["excerpt"])
    )
    return _SearchResult(
        _find_matches(unique_excerpts, unique_items, min_match, min_coverage),
        excerpts,
        items,
    )


def _find_matches(
    excerpts: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the pairs whose ``tiles`` reach ``min_coverage``. ``doc_start`` is still relative to the excerpt."""
    doc_seeds = excerpts.select(
        "excerpt", explode(array_distinct("seeds")).alias("seed")
    )
    hits = join_summary(
        doc_seeds, _select_join_seeds(items, min_match, min_coverage), ["seed"]
    )
    upper_bound = (count("*") * min_match + F.max("template_tokens")) / F.max(
        "n_tokens"
    )
    pairs = (
        hits.groupBy("excerpt", "item")
        .agg(upper_bound.alias("at_most"))
        .filter(col("at_most") >= min_coverage)
    )

    with_excerpts = join_summary(pin(pairs), excerpts.drop("seeds"), ["excerpt"])
    joined = join_summary(
        with_excerpts,
        items.drop("seeds").withColumnRenamed("tokens", "item_tokens"),
        ["item"],
    )
    tile_type = ", ".join(f"{name}: int" for name in _TILE_FIELDS)
    pair_schema = ", ".join(map(" ".join, joined.select(*_PAIR_COLUMNS).dtypes))
    schema = f"{pair_schema}, coverage double, tiles array<struct<{tile_type}>>"
    tiled = repartition_for_fanout(joined, ["excerpt", "item"]).mapInArrow(
        partial(_tile_pairs, min_match=min_match), schema
    )
    return tiled.filter(col("coverage") >= min_coverage)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return word_hashes(words.vocabulary)[words.numbers], words.bounds


def _tokenize_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return ``tokens`` and ``seeds`` for each ``item_id``. Items with identical tokens share an ``item`` hash."""

    def tokenize_batch(texts: pa.Array) -> pa.StructArray:
        tokens = _tokenize(texts)
        return struct_array(
            tokens=list_array(*tokens),
            seeds=list_array(*rolling_hashes(*tokens, min_match)),
        )

    tokenized = map_texts(
        tokenize_batch, "tokens array<bigint>, seeds array<bigint>"
    ).alias("tokenised")
    items = benchmark.select("item_id", "text").distinct().select("item_id", tokenized)
    return pin_columnar(
        items.select(
            xxhash64("tokenised.tokens").alias("item"), "item_id", "tokenised.*"
        )
    )


def _select_join_seeds(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return each ``seed`` occurrence per ``item``, excluding template seeds that cannot produce a match alone.

    Joining on template seeds would pair every document containing them with every item. When they cover too little
    of an item, any match must also share another seed, so they are only counted, in ``template_tokens``.
    """
    seeds = items.select(
        "item",
        size("tokens").alias("n_tokens"),
        posexplode("seeds").alias("place", "seed"),
    )
    with_counts = with_group_aggregates(seeds, ["seed"], {"count": count("*")})
    in_template = col("count") > _TEMPLATE_SEED_COUNT
    template_positions = when(
        in_template, sequence("place", col("place") + min_match - 1)
    )
    by_item = with_counts.groupBy("item", "n_tokens").agg(
        collect_list(struct("seed", in_template.alias("in_template"))).alias("seeds"),
        size(array_distinct(flatten(collect_list(template_positions)))).alias(
            "template_tokens"
        ),
    )
    required = ~col("in_template") | (
        col("template_tokens") / col("n_tokens") >= min_coverage
    )
    return (
        by_item.select("item", "n_tokens", "template_tokens", inline("seeds"))
        .filter(required)
        .drop("in_template")
    )


def _extract_excerpts(docs: DataFrame, bloom: BloomFilter, min_match: int) -> DataFrame:
    """Extract the ``seeds`` that pass the Bloom filter, the ``tokens`` they cover, and their positions (``places``).

    Documents with no such seeds are dropped. Documents with identical ``tokens`` and ``after_gap`` flags share an
    ``excerpt`` hash.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens, offsets = _tokenize(chunk["text"])
            seeds, seed_offsets = rolling_hashes(tokens, offsets, min_match)
            hits = np.flatnonzero(bloom.contains(seeds))
            hit_offsets = np.searchsorted(hits, seed_offsets)
            starts = hits + np.repeat(
                (offsets - seed_offsets)[:-1], np.diff(hit_offsets)
            )
            covered_indices = sorted_unique(
                concat_ranges(starts, np.full(len(starts), min_match))
            )
            excerpt_offsets = np.searchsorted(covered_indices, offsets)
            positions = covered_indices - np.repeat(
                offsets[:-1], np.diff(excerpt_offsets)
            )
            after_gap = np.append(np.diff(covered_indices, prepend=0) > 1, True)
            after_gap[excerpt_offsets] = True
            columns = {
                "key": chunk["key"],
                "seeds": list_array(seeds[hits], hit_offsets),
                "tokens": list_array(tokens[covered_indices], excerpt_offsets),
                "after_gap": list_array(after_gap[:-1], excerpt_offsets),
                "places": list_array(positions.astype(np.int32), excerpt_offsets),
            }
            yield pa.record_batch(columns).filter(np.diff(hit_offsets) > 0)

    texts = docs.select(document_key(), sanitized_text())
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, seeds array<bigint>, tokens array<bigint>, after_gap array<boolean>, places array<int>"
    return pin_columnar(
        texts.mapInArrow(extract_partition, schema).withColumn(
            "excerpt", hash128("tokens", "after_gap")
        )
    )


def _tile_pairs(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    tiles_type = pa.list_(pa.struct([(name, pa.int32()) for name in _TILE_FIELDS]))
    for batch in batches:
        rows = zip(
            *(
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("item_tokens", "tokens", "after_gap")
            )
        )
        tiles = [_tile_excerpt(*row, min_match) for row in rows]
        n_covered = np.array(
            [sum(length for _, _, length in pair_tiles) for pair_tiles in tiles]
        )
        coverage = pa.array(n_covered / batch["item_tokens"].value_lengths().to_numpy())
        pairs = batch.select(_PAIR_COLUMNS)
        yield pairs.append_column("coverage", coverage).append_column(
            "tiles", pa.array(tiles, tiles_type)
        )


def _tile_excerpt(
    item_tokens: np.ndarray, tokens: np.ndarray, after_gap: np.ndarray, min_match: int
) -> list[tuple]:
    gaps = np.flatnonzero(after_gap)
    text = np.insert(tokens.astype(object), gaps, None)
    offsets = np.insert(np.arange(len(tokens)), gaps, -1)
    tiles = greedy_tiles(item_tokens.tolist(), text, min_match)
    return sorted(
        (item_start, int(offsets[text_start]), length)
        for item_start, text_start, length in tiles
    )
