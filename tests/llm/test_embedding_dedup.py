import math

import numpy as np
import pytest

from recordlake.llm.embedding_dedup import near_duplicate_vectors
from recordlake.llm.queries import embedding_near_duplicates
from recordlake.llm.queries_sql import EMBEDDING_NEAR_DUPLICATES_SQL
from recordlake.llm.rotated_codes import Quantiser
from tests.builders import frame, values
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import reference_connected_components, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def normalize_vectors(vectors):
    vectors = np.asarray(vectors, np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_embeddings(dimension):
    """Build rows with many pairs just above or below 0.98 cosine similarity, plus exact and scaled duplicates."""
    rng = np.random.default_rng(0)
    centroids = normalize_vectors(rng.normal(size=(200, dimension)))[
        [0] * 120 + [1] * 30 + list(range(200))
    ]
    vectors = (
        centroids + rng.normal(size=centroids.shape) * math.sqrt(0.021 / dimension)
    ).astype(np.float32)
    vectors = rng.permutation(
        np.vstack([vectors, vectors[[0] * 40 + [125, 300]], 4 * vectors[:5]])
    )
    return [(n, vector.tolist(), int(n % 5 == 0)) for n, vector in enumerate(vectors)]


def reference_dedup(rows, threshold=0.98):
    _, vectors, labels = map(np.array, zip(*rows))
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= threshold
    ) & (labels[:, None] == labels)
    component_ids = reference_connected_components(
        range(len(rows)), np.argwhere(adjacency)
    )
    return [
        (n, int(adjacency[n].sum()) - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(rows))
    ]


def test_estimates_are_unbiased_and_within_error_bounds():
    pair = normalize_vectors([[1.0] * 7, [3, 2, 1, 0, 0, 1, 2]])
    cosine = pair[0] @ pair[1]
    errors = []
    n_violations = 0
    for seed in range(2000):
        quantiser = Quantiser(7, 64, seed)
        codes = quantiser.decode(quantiser.encode(pair))
        slices = (slice(0, 1), slice(1, 2))
        errors.append(codes.estimates(*slices).item() - cosine)
        n_violations += -errors[-1] > codes.margins(*slices, cosine, risk=0.1).item()
    assert abs(np.mean(errors)) < 4 * np.std(errors) / math.sqrt(len(errors)) < 0.01
    assert n_violations < 0.1 * len(errors)


def test_error_bounds_prune_unrelated_pairs():
    quantiser = Quantiser(64, 128, seed=0)
    codes = quantiser.decode(
        quantiser.encode(
            normalize_vectors(np.random.default_rng(1).normal(size=(600, 64)))
        )
    )
    slices = slice(0, 300), slice(300, 600)
    assert (
        codes.estimates(*slices) + codes.margins(*slices, 0.98, risk=1e-7)
    ).max() < 0.98


@pytest.mark.parametrize("dimension, block_rows", [(64, 1024), (33, 16)])
def test_edges_and_components_match_brute_force(either_spark, dimension, block_rows):
    rows = make_clustered_embeddings(dimension)
    result_df = near_duplicate_vectors(
        frame(either_spark, SCHEMA, rows), block_rows=block_rows
    )
    assert_same_rows(result_df.collect(), reference_dedup(rows))


def test_handles_edge_case_rows(either_spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)] + [
        (n, [1.0, 2.0], None) for n in (12, 13)
    ]
    expected = [(n, 0, n, True) for n in range(16)]
    rows += [(14, [1.0, 2.0], 2), (15, [1.0, 2.0, 0.0], 1)]
    rows += [
        (20, [1.0, 2.0], 1),
        (20, [1.0, 2.0], 1),
        (None, [1e-30, 2e-30], 1),
        (21, [1e38, 2e38], 1),
    ]
    rows += [(30, [3.0], 1), (31, [5.0], 1), (None, [-5.0], 1)]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 3, 20, False),
    ]
    expected += [(30, 1, 30, True), (31, 1, 30, False), (None, 0, None, True)]
    vectors = with_conflicting_columns(frame(either_spark, SCHEMA, rows))
    assert_same_rows(near_duplicate_vectors(vectors).collect(), expected)


def test_labels_can_be_ignored(spark):
    vectors = frame(spark, SCHEMA, [(0, [1.0, 2.0], 1), (1, [1.0, 2.1], None)])
    assert values(near_duplicate_vectors(vectors, label=None), "component_id") == [0, 0]


def test_empty_table(spark):
    assert near_duplicate_vectors(frame(spark, SCHEMA, [])).collect() == []


def test_query_matches_sql(spark, small_tables, tmp_path):
    frame(
        spark, SCHEMA, [*make_clustered_embeddings(16), (900, None, 1), (901, [0.0], 1)]
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    for data_dir in (small_tables, str(tmp_path)):
        assert_matches_sql(
            embedding_near_duplicates(spark, data_dir),
            EMBEDDING_NEAR_DUPLICATES_SQL,
            data_dir,
        )
