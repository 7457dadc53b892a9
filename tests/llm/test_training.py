from collections import Counter

import pytest

from recordlake.llm.training import (
    SampleLimits,
    class_weights,
    sample_labelled_documents,
)
from tests.builders import frame, values
from tests.llm.corpora import corpus, documents


def labels_frame(spark, rows):
    return frame(spark, "doc_id bigint, kind int", rows)


def test_minority_class_is_fully_sampled_and_reweighted_to_original_proportion(spark):
    labels = labels_frame(spark, [(n, int(n < 5)) for n in range(400)])
    sample = sample_labelled_documents(
        corpus(spark, ["text"] * 400), labels, "kind", SampleLimits(50, 10**6)
    ).toArrow()
    assert Counter(sample["label"].to_pylist()) == {0: 45, 1: 5}
    assert class_weights(sample) @ sample["label"].to_numpy() / 50 == pytest.approx(
        5 / 400
    )


def test_sample_respects_byte_limit_without_truncation_under_any_partitioning(spark):
    docs = corpus(spark, ["x" * 1000] + ["é" * 5] * 99)
    labels = labels_frame(spark, [(n, 0) for n in range(100)])
    samples = [
        sample_labelled_documents(
            docs.repartition(n), labels, "kind", SampleLimits(100, 205)
        )
        for n in (1, 7)
    ]
    assert values(samples[0], "text") == ["é" * 5] * 20
    assert set(values(samples[0], "doc_id")) == set(values(samples[1], "doc_id"))


def test_sample_drops_null_ids_null_labels_and_duplicates(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d")])
    labels = labels_frame(spark, [(1, 1), (1, 1), (2, 0), (3, None), (None, 1), (9, 1)])
    sample = sample_labelled_documents(docs, labels, "kind", SampleLimits(10, 100))
    assert sorted(map(tuple, sample.select("doc_id", "text").collect())) == [
        (1, "a"),
        (2, ""),
    ]


def test_long_texts_use_only_the_remaining_byte_budget(spark):
    docs = corpus(spark, ["x" * 400] * 50 + ["short"] * 50)
    labels = labels_frame(spark, [(n, 0) for n in range(100)])
    sample = sample_labelled_documents(docs, labels, "kind", SampleLimits(100, 1000))
    assert Counter(values(sample, "text")) == {"short": 50, "x" * 400: 1}
