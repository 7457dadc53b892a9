"""Remove exact and near-duplicate lines using a deletion-neighborhood join.

Two lines are within k edits if and only if deleting up to k characters from each yields the same variant, with both
sets of deletions falling in the same k gaps of it (Bocek, Hunt and Stiller, "FastSS", 2007). Each line therefore
emits every variant, hashed with every choice of k gaps that includes its own deletions. All lines sharing a key are
near-duplicates, so each is compared only with the earliest and no bucket is expanded into all pairs.

Exact duplicates are grouped first. Variants are generated only for lines that share one of k + 1 segments with
another line, as every near-duplicate must. A line of n characters has about (2n)**k / k! keys, so keep k small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, combinations_with_replacement, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_distinct,
    array_join,
    array_repeat,
    array_sort,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    floor,
    get,
    isnull,
    length,
    lit,
    posexplode,
    sha2,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from recordlake.llm.arrays import HASH_BASE
from recordlake.llm.bloom import build_bloom_filter
from recordlake.llm.corpus import document_key, pack_rows
from recordlake.llm.tasks import sanitized_text
from recordlake.llm.text import code_points
from recordlake.operators.joins import attach_summary, join_summary
from recordlake.operators.ordering import with_row_index
from recordlake.operators.skew import repartition_for_fanout
from recordlake.workspace import pin, pin_columnar

MAX_EDITS = 1
_KEYS_PER_BATCH = 2**17


def find_duplicate_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Find every line within Levenshtein distance ``max_edits`` of an earlier line in the corpus.

    Returns ``doc_id`` and zero-based ``line_no``, the earliest match's ``first_doc_id`` and ``first_line_no``,
    and the ``edits`` between the two. Lines are split on line feeds and ordered by id, nulls last, then by line
    number; ties between ids are broken by text hash. An earlier line counts even if it is itself a duplicate.
    Blank lines are never duplicates. Rows with the same id and text are treated as one document.
    """
    return (
        _find_duplicate_positions(docs, max_edits)
        .distinct()
        .selectExpr(
            "place.key.doc_id",
            "place.line_no",
            "first.key.doc_id AS first_doc_id",
            "first.line_no AS first_line_no",
            "edits",
        )
    )


def drop_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Remove the lines found by `find_duplicate_lines` from ``text``, preserving all rows and columns.

    Adds or replaces ``removed_lines`` with the removed line numbers. A null text stays null, and a text with every
    line removed becomes empty. Duplicate rows all get the same result.
    """
    removed = array_sort(collect_set("place.line_no")).alias("removed")
    by_document = (
        _find_duplicate_positions(docs, max_edits)
        .groupBy(col("place.key").alias("key"))
        .agg(removed)
    )
    joined = attach_summary(pack_rows(docs, document_key()), by_document, ["key"])
    text = when(isnull("removed"), col("row.text")).otherwise(
        _remove_lines(col("row.text"), col("removed"))
    )
    row = (
        col("row")
        .withField("text", text)
        .withField("removed_lines", coalesce("removed", array()))
    )
    return joined.select(row.alias("row")).select("row.*")


def generate_variant_keys(line: np.ndarray, max_edits: int) -> Iterator[np.ndarray]:
    """Yield the variant keys for a line of code points in bounded batches. Prefix hashes make each key O(1)."""
    powers = np.cumprod(np.full(len(line), HASH_BASE, np.uint64))
    prefix_hashes = np.append(
        np.uint64(0), np.cumsum(_mix_bits(2 * line.astype(np.uint64) + 1) * powers)
    )
    gap_hashes = _mix_bits(2 * np.arange(1, len(line) + 2, dtype=np.uint64))
    for n_deleted in range(min(max_edits, len(line)) + 1):
        gap_combinations = combinations_with_replacement(
            range(len(line) - n_deleted + 1), max_edits - n_deleted
        )
        # Each deletion shifts later characters left by one position, dividing their hash contribution by the base.
        shifts = np.array(
            [pow(HASH_BASE, -count, 2**64) for count in range(n_deleted + 1)], np.uint64
        )
        for extra_gaps in _batch_as_arrays(gap_combinations, _KEYS_PER_BATCH):
            for deleted in _batch_as_arrays(
                combinations(range(len(line)), n_deleted),
                _KEYS_PER_BATCH // len(extra_gaps),
            ):
                starts = np.insert(deleted + 1, 0, 0, axis=1)
                stops = np.insert(deleted, n_deleted, len(line), axis=1)
                variants = (prefix_hashes[stops] - prefix_hashes[starts]) @ shifts
                deletion_hashes = gap_hashes[deleted - np.arange(n_deleted)].sum(axis=1)
                yield np.add.outer(
                    variants + deletion_hashes, gap_hashes[extra_gaps].sum(axis=1)
                ).ravel().view(np.int64)


def edit_distance(a: np.ndarray, b: np.ndarray, limit: int) -> int:
    """Return the Levenshtein distance between two code point arrays, or some value above ``limit`` if exceeded."""
    min_length = min(len(a), len(b))
    mismatches = np.flatnonzero(a[:min_length] != b[:min_length])
    if not len(mismatches):
        return abs(len(a) - len(b))
    if not limit:
        return 1
    a, b = a[mismatches[0] :], b[mismatches[0] :]
    return 1 + min(
        edit_distance(*suffixes, limit - 1)
        for suffixes in ((a[1:], b[1:]), (a[1:], b), (a, b[1:]))
    )


def _lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` with its position in corpus order (``place``)."""
    texts = docs.select(document_key(), sanitized_text())
    lines = texts.select(
        "key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    non_blank = lines.filter(btrim("line", lit(" \t\r\v\f")) != "")
    return non_blank.select(struct("key", "line_no").alias("place"), "line")


def _get_lines_at_positions(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the distinct `_lines` at ``positions``, using a Bloom filter to avoid shuffling the other lines."""
    bloom = build_bloom_filter(positions.select(xxhash64("place")))
    return (
        _lines(docs)
        .filter(bloom.may_hold(xxhash64("place")))
        .distinct()
        .join(positions.hint("merge"), "place")
    )


def _find_duplicate_positions(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of each duplicate line (``place``) and its earliest match (``first``), with ``edits``."""
    if max_edits < 0:
        raise ValueError("the number of edits cannot be negative")
    digest = unhex(F.left(sha2("line", 256), lit(32))).alias("digest")
    lines = pin_columnar(
        _lines(docs).select("place", digest, _piece_hashes(max_edits).alias("pieces"))
    )
    unique_lines = pin_columnar(
        lines.groupBy("digest").agg(
            F.min("place").alias("place"),
            F.count("*").alias("copies"),
            any_value("pieces").alias("pieces"),
        )
    )
    segments = unique_lines.select("place", explode("pieces").alias("piece"))
    shared_segments = (
        segments.groupBy("piece").count().filter("count > 1").select("piece")
    )
    candidates = pin(
        join_summary(segments, shared_segments, ["piece"], "semi")
        .select("place")
        .distinct()
    )
    matches = _find_near_duplicate_lines(
        _get_lines_at_positions(docs, candidates), max_edits
    )

    duplicates = attach_summary(unique_lines.drop("pieces"), matches, ["place"]).filter(
        "copies > 1 OR first IS NOT NULL"
    )
    first_matches = duplicates.selectExpr(
        "digest", "coalesce(first, place) AS first", "coalesce(edits, 0) AS edits"
    )
    return (
        join_summary(lines.drop("pieces"), first_matches, ["digest"])
        .filter("place <> first")
        .drop("digest")
    )


def _piece_hashes(max_edits: int) -> Column:
    """Build segment hashes such that any two lines within ``max_edits`` share at least one.

    By the pigeonhole principle, some segment of the shorter line is unedited. For each possible length of the
    shorter line, this hashes the prefix, the suffix, and the interior segments at every shift.
    """
    hashes = []
    for shorter_length in (length("line") - delta for delta in range(max_edits + 1)):
        width = floor(shorter_length / (max_edits + 1)).cast("int")
        segments = [
            (0, F.left(col("line"), width)),
            (max_edits, F.right(col("line"), width)),
        ]
        for index in range(1, max_edits):
            starts = (
                index * width + shift + 1 for shift in range(-max_edits, max_edits + 1)
            )
            segments += [(index, substr(col("line"), start, width)) for start in starts]
        hashes += [
            xxhash64(shorter_length, lit(index), segment) for index, segment in segments
        ]
    return array_distinct(array(*hashes))


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Given distinct lines, return each near-duplicate's ``place``, its earliest match (``first``) and ``edits``."""
    ranked = with_row_index(lines, ["place"], "rank")
    texts = repartition_for_fanout(
        ranked.select("rank", col("line").cast("binary")), ["rank"]
    )
    keys = texts.mapInArrow(
        partial(_emit_variants, max_edits=max_edits), "variant bigint, rank bigint"
    )
    # Both sides of the join reuse this shuffle. Lines are distinct, so the alphabet size bounds the bucket size.
    keys = repartition_for_fanout(keys, ["variant"])
    rank_bounds = keys.groupBy("variant").agg(
        F.min("rank").alias("earlier"), F.max("rank").alias("latest")
    )
    joined = keys.join(rank_bounds.filter("earlier < latest").hint("merge"), "variant")
    pairs = pin(joined.select("rank", "earlier").distinct()).filter("earlier < rank")

    earlier_lines = ranked.selectExpr(
        "rank AS earlier", "place AS first", "line AS earlier_line"
    )
    line_pairs = join_summary(pairs, earlier_lines, ["earlier"]).join(ranked, "rank")
    with_distances = line_pairs.withColumn(
        "edits", _edit_distance_column("line", "earlier_line", max_edits)
    )
    first_match = F.min(when(col("edits") <= max_edits, struct("first", "edits")))
    return (
        with_distances.groupBy("place")
        .agg(first_match.alias("best"))
        .select("place", "best.*")
    )


def _edit_distance_column(left: str, right: str, max_edits: int) -> Column:
    """Compute edit distance in a UDF, as Spark's ``levenshtein`` is quadratic in line length even with a threshold."""

    def compute_distances(left_lines: pa.Array, right_lines: pa.Array) -> pa.Array:
        pairs = (
            map(code_points, pair)
            for pair in zip(left_lines.to_pylist(), right_lines.to_pylist())
        )
        return pa.array([edit_distance(*pair, max_edits) for pair in pairs], pa.int32())

    return arrow_udf(compute_distances, "int")(
        col(left).cast("binary"), col(right).cast("binary")
    )


def _emit_variants(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        for rank, line in zip(batch["rank"].to_numpy(), batch["line"]):
            for keys in generate_variant_keys(code_points(line.as_py()), max_edits):
                buffer.append(np.stack([keys, np.full(len(keys), rank)]))
                n_buffered += len(keys)
                if n_buffered >= _KEYS_PER_BATCH:
                    yield pa.record_batch(list(np.hstack(buffer)), ["variant", "rank"])
                    buffer, n_buffered = [], 0
    if buffer:
        yield pa.record_batch(list(np.hstack(buffer)), ["variant", "rank"])


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the sorted ``line_numbers`` from ``text``, in time linear in its line count."""

    def build_mask_segment(line_no: Column, index: Column) -> Column:
        n_kept = line_no - coalesce(get(line_numbers, index - 1), lit(-1)) - 1
        return array_append(array_repeat(lit(True), n_kept), False)

    mask = flatten(transform(line_numbers, build_mask_segment))
    kept_lines = zip_with(
        split(text, "\n"),
        mask,
        lambda line, keep: when(coalesce(keep, lit(True)), line),
    )
    return array_join(kept_lines, "\n")


def _batch_as_arrays(
    rows: Iterator[tuple[int, ...]], batch_size: int
) -> Iterator[np.ndarray]:
    while batch := list(islice(rows, batch_size)):
        yield np.array(batch, np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix small integers across 64 bits to avoid collisions between sums of different values."""
    for _ in range(2):
        values = values * np.uint64(HASH_BASE)
        values ^= values >> np.uint64(31)
    return values
