import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from recordlake.llm.queries import document_near_duplicates
from recordlake.llm.simhash import (
    HammingSearchConfig,
    drop_near_duplicates,
    fingerprint,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from recordlake.llm.tiles import assign_tiles, map_tiles
from recordlake.queries.inputs import table
from recordlake.workspace import pin
from tests.builders import single_column_frame, frame
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    corpus,
    documents,
    random_text,
    reference_connected_components,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return sorted(
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in reference_connected_components(
            fingerprints, edges
        ).items()
    )


@settings(deadline=None)
@given(st.text("abAÉé \t\n\x0b\x1c\x85 "))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize(
    "ring",
    [
        HammingSearchConfig(),
        HammingSearchConfig(3, 4, 2),
        HammingSearchConfig(3, 6, 6),
        HammingSearchConfig(2, 7, 4),
        HammingSearchConfig(0, 1, 1),
    ],
    ids=str,
)
def test_chain_filter_has_no_false_negatives_within_max_distance(ring):
    bit_combinations = combinations(range(64), ring.max_distance)
    xor_masks = np.array(
        [sum(1 << bit for bit in flipped_bits) for flipped_bits in bit_combinations],
        np.uint64,
    )
    budgets = [ring.budget(length + 1) for length in range(ring.chain_length)]
    is_candidate = False
    for key_mask, segment_masks in zip(*ring.chains()):
        prefix_distances = np.bitwise_count(xor_masks[:, None] & segment_masks).cumsum(
            axis=1
        )
        is_candidate |= (xor_masks & key_mask == 0) & (prefix_distances <= budgets).all(
            axis=1
        )
    assert is_candidate.all()


def test_dense_clusters_in_split_buckets_match_brute_force(spark):
    rng, fingerprints = random.Random(0), set()
    for centroid in (rng.getrandbits(64) for _ in range(4)):
        noisy_bits = rng.sample(range(64), 22)
        fingerprints |= {
            centroid
            ^ sum(1 << bit for bit in rng.sample(noisy_bits, rng.randint(0, 7)))
            for _ in range(150)
        }
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    expected_edges = [
        (a, b) for a, b in combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 3
    ]
    edges = find_fingerprint_edges(
        single_column_frame(spark, "bigint", signed), HammingSearchConfig(block_rows=8)
    ).collect()
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected_edges)


def test_tiles_have_bounded_size_and_emit_each_bucket_pair_once(either_spark):
    def list_pairs(tiles):
        members = tiles.rows["member"].to_numpy()
        assert np.diff(tiles.bounds).max() <= 40
        return (
            pa.record_batch({"a": members[left], "b": members[right]})
            for left, right in tiles.pairs()
        )

    rows = [(n, 0 if n < 100 else n // 3) for n in range(130)]
    tiled_df = assign_tiles(
        frame(either_spark, "member bigint, bucket int", rows),
        ["bucket"],
        "member",
        block_rows=10,
    )
    pairs = map_tiles(
        tiled_df, ["bucket"], "member", list_pairs, "a bigint, b bigint"
    ).collect()
    assert sorted(map(sorted, pairs)) == [
        [a, b] for (a, x), (b, y) in combinations(rows, 2) if x == y
    ]


def test_groups_match_brute_force_for_successive_edits(either_spark):
    words = random_text(1, 600).split()
    texts = [None, "", " \n", "One", "one ", random_text(2, 50)]
    for step in range(50):
        words[11 * step] = f"edit{step}"
        texts.append(" ".join(words))
    random.Random(0).shuffle(texts)
    expected = reference_groups(dict(enumerate(texts)))
    assert max(Counter(component_id for _, _, component_id in expected).values()) > 5
    assert (
        sorted(
            map(
                tuple, find_near_duplicate_groups(corpus(either_spark, texts)).collect()
            )
        )
        == expected
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(either_spark):
    long_text = random_text(3, 300_000)
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (None, "a  b"),
        (None, "c"),
        (None, "C"),
        (3, "d"),
        (3, "D"),
        (3, "e"),
    ]
    rows += [(4, None), (5, ""), (6, long_text), (7, long_text + " end")]
    docs = with_conflicting_columns(documents(either_spark, rows))
    groups = Counter(
        (row.doc_id, row.component_id)
        for row in find_near_duplicate_groups(docs).collect()
    )
    assert groups == Counter(
        zip([row[0] for row in rows], [1, 1, 1, 1, None, None, 3, 3, 3, 4, 4, 6, 6])
    )
    deduped_df = drop_near_duplicates(docs)
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        1: 1,
        None: 1,
        3: 2,
        4: 1,
        6: 1,
    }
    assert_conflicting_columns_preserved(deduped_df)


def test_duplicate_row_does_not_shuffle_other_documents(spark):
    rows = [(n, random_text(n, 20)) for n in (0, *range(40))]
    docs = pin(
        documents(spark, rows).repartition(5).withColumn("home", spark_partition_id())
    )
    deduped_rows = (
        drop_near_duplicates(docs)
        .withColumn("moved", spark_partition_id() != col("home"))
        .collect()
    )
    assert sorted(row.doc_id for row in deduped_rows) == list(range(40))
    assert {row.doc_id for row in deduped_rows if row.moved} <= {0}


def test_empty_table(spark):
    assert (
        find_near_duplicate_groups(corpus(spark, [])).collect()
        == drop_near_duplicates(corpus(spark, [])).collect()
        == []
    )


def test_query_matches_brute_force(spark, small_tables):
    texts = dict(
        table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    assert sorted(
        map(tuple, document_near_duplicates(spark, small_tables).collect())
    ) == reference_groups(texts)
