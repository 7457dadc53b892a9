from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from recordlake.llm.arrays import lengths_to_offsets
from recordlake.llm.chains import compute_marginals
from recordlake.llm.quality import drop_low_quality, score_quality, train_quality_model
from recordlake.llm.queries import document_quality
from recordlake.queries.inputs import table
from tests.builders import frame, values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    corpus,
    documents,
    random_text,
    with_conflicting_columns,
)


def good_line(seed, n_words=12):
    return random_text(seed, n_words).capitalize() + "."


def junk_line(seed, n_words=12):
    # Synthetic text, deliberately corrupted to be low quality.
    return " ".join(f"{word}$$$" for word in random_text(seed, n_words).split())


def labels_frame(spark, rows):
    return frame(spark, "doc_id bigint, quality int", rows)


@pytest.fixture(scope="module")
def model(spark):
    def make_text(n, make_line):
        return "\n".join(
            [
                good_line(n, 3),
                *(make_line(100 * n + i, 3 + (n + i) % 30) for i in range(1 + n % 5)),
            ]
        )

    texts = [make_text(n, good_line if n % 3 else junk_line) for n in range(150)] + [
        None,
        "\n",
    ]
    labels = labels_frame(
        spark,
        [(n, int(n % 3 > 0)) for n in range(152)] + [(None, 0), (1, None), (1, 1)],
    )
    return train_quality_model(
        with_conflicting_columns(corpus(spark, texts)), with_conflicting_columns(labels)
    )


@pytest.mark.parametrize("coupling", [0.0, 1.5, -0.7])
def test_marginals_match_brute_force(coupling):
    offsets = lengths_to_offsets(np.array([1, 9, 2, 5]))
    log_odds = np.random.default_rng(0).normal(0, 2, offsets[-1])
    expected = []
    for chain in np.split(log_odds, offsets[1:-1]):
        labellings = np.array(list(product([0, 1], repeat=len(chain))))
        weights = np.exp(
            labellings @ chain + coupling * (np.diff(labellings) == 0).sum(axis=1)
        )
        expected += list(weights @ labellings / weights.sum())
    assert compute_marginals(log_odds, coupling, offsets) == pytest.approx(expected)


def test_marginals_stay_finite_on_long_chain_with_extreme_log_odds():
    log_odds = np.tile([900.0, -900.0], 100_000)
    assert (
        compute_marginals(log_odds, 5.0, np.array([0, len(log_odds)])).tolist()
        == [1, 0] * 100_000
    )


def test_lines_are_labelled_individually_and_weighted_by_length(spark, model):
    lines = [
        good_line(1, 30),
        good_line(2, 30),
        good_line(3, 30),
        junk_line(4),
        junk_line(5),
        junk_line(6),
    ]
    row = score_quality(corpus(spark, ["\n".join(lines)]), model).first()
    assert {3, 4, 5} <= set(row.bad_lines) <= {2, 3, 4, 5}
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines))), abs=1e-6
    )


def test_line_score_depends_on_adjacent_lines_but_not_other_documents(spark, model):
    texts = [
        f"{context}\n{good_line(7)}\n{context}"
        for context in (good_line(8), junk_line(8))
    ]
    scored_rows = score_quality(corpus(spark, texts).coalesce(1), model).collect()
    assert scored_rows[0].line_scores[1] > scored_rows[1].line_scores[1]
    assert scored_rows[0].score == pytest.approx(
        score_quality(corpus(spark, texts[:1]), model).first().score
    )


def test_handles_edge_case_rows(spark, model):
    long_text = "\n".join(good_line(n) for n in range(30_000))
    rows = [
        (0, None),
        (1, ""),
        (2, "\n\n"),
        (3, junk_line(1)),
        (4, long_text),
        (None, good_line(2)),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, rows[-1]]))
    assert values(score_quality(docs, model), "score")[:3] == [0, 0, 0]
    assert values(drop_low_quality(docs, model)) == [4, None, None]
    assert_conflicting_columns_preserved(drop_low_quality(docs, model))


def test_empty_tables(spark, model):
    assert score_quality(corpus(spark, []), model).collect() == []
    untrained_model = train_quality_model(corpus(spark, []), labels_frame(spark, []))
    assert score_quality(
        corpus(spark, ["Abc.\ndef"]), untrained_model
    ).first().score == pytest.approx(0.5)


def test_held_out_accuracy_meets_threshold_per_class(spark, medium_tables):
    predictions_df = document_quality(spark, medium_tables).join(
        table(spark, medium_tables, "labels"), "doc_id"
    )
    accuracy_df = (
        predictions_df.filter("held_out")
        .groupBy("quality")
        .agg(avg(expr("int(quality = predicted)")))
    )
    assert [accuracy >= 0.9 for _, accuracy in accuracy_df.collect()] == [True, True]
