import numpy as np
import pyarrow as pa
import pytest

from recordlake.llm.queries import document_toxicity
from recordlake.llm.text import word_hashes
from recordlake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from recordlake.queries.inputs import table
from tests.builders import frame, values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    corpus,
    documents,
    random_text,
    with_conflicting_columns,
)

# Synthetic insults, built from letters that appear in no other word of these texts.
INSULTS = ("zrutx", "wyrtz", "vurxy")


def make_text(seed, n_sentences, insult=None, at=0):
    sentences = [
        random_text(seed * 10**6 + n, 8).capitalize() + "." for n in range(n_sentences)
    ]
    if insult:
        sentences[at] = sentences[at].replace(" ", f" {insult} ", 1)
    return " ".join(sentences)


def labels_frame(spark, rows):
    return frame(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_text(n, 6, INSULTS[n % 3] if n < 45 else None, n % 6) for n in range(240)
    ]
    labels = labels_frame(
        spark, [(n, int(n < 45)) for n in range(241)] + [(None, 1), (0, None), (1, 1)]
    )
    return train_toxicity_model(
        with_conflicting_columns(corpus(spark, [*texts, None])),
        with_conflicting_columns(labels),
    )


def test_locates_toxic_sentence_from_document_level_labels(spark, model):
    texts = [
        make_text(500 + n, 9, insult.upper(), at=2 + n)
        for n, insult in enumerate(INSULTS)
    ] + [make_text(600, 9)]
    scored = collect_by_id(
        score_toxicity(corpus(spark, ["Été. " + text for text in texts]), model)
    )
    for n, insult in enumerate(INSULTS):
        (flagged,) = scored[n].sentences
        assert (
            scored[n].score > 0.9
            and insult.upper() in flagged.sentence
            and flagged.sentence.count(".") == 1
        )
        assert ("Été. " + texts[n])[flagged.start :].startswith(flagged.sentence)
    assert scored[3].score < 0.1 and scored[3].sentences == []


def test_noisy_or_applies_across_sentences_but_not_within_them():
    model = ToxicityModel(
        word_hashes(pa.array(["abc", "def"])), np.array([1.0, 2.0]), leak=0.1
    )
    predictions = model.judge(
        pa.array(["", "Abc.", "Def.", "Abc. Ghi. Def.", "Abc def."])
    )
    baseline, first, second, separate, combined = (
        1 - predictions.field("score").to_numpy()
    )
    assert (
        second < first < baseline
        and separate / baseline == pytest.approx(first / baseline * second / baseline)
        and combined < separate
    )


def test_detects_insults_that_always_cooccur_with_a_more_frequent_one_in_training(
    spark,
):
    toxic_texts = [
        f"{make_text(n, 3, 'yzzurwax')} {make_text(300 + n, 3, INSULTS[n % 3])}"
        for n in range(45)
    ]
    texts = toxic_texts + [make_text(n, 6) for n in range(45, 240)]
    model = train_toxicity_model(
        corpus(spark, texts),
        labels_frame(spark, [(n, int(n < 45)) for n in range(240)]),
    )
    rare_insult_text = " ".join(
        make_text(800 + n, 2, insult) for n, insult in enumerate(INSULTS)
    )
    toxic_score, clean_score = (
        model.judge(pa.array([rare_insult_text, make_text(900, 6)]))
        .field("score")
        .to_pylist()
    )
    assert clean_score < 0.1 and toxic_score >= 0.5


def test_long_text_is_not_flagged_for_length_or_truncated(spark, model):
    long_text = make_text(700, 40_000)
    clean, toxic = score_toxicity(
        corpus(spark, [long_text, f"{long_text} A {INSULTS[0]}"]), model
    ).collect()
    assert (
        clean.score < 0.5 <= toxic.score
        and toxic.sentences[0].start == len(long_text) + 1
    )


def test_drop_toxic_preserves_edge_case_rows_and_all_columns(spark, model):
    rows = [
        (0, None),
        (1, ""),
        (None, "abc"),
        (2, "abc"),
        (2, "abc"),
        (3, INSULTS[1]),
        (None, INSULTS[2]),
    ]
    filtered_df = drop_toxic(with_conflicting_columns(documents(spark, rows)), model)
    assert [row[:2] for row in filtered_df.collect()] == rows[:5]
    assert_conflicting_columns_preserved(filtered_df)


@pytest.mark.parametrize(
    "labels, toxic", [([], False), ([(0, 0), (1, 0)], False), ([(0, 1), (1, 1)], True)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, toxic):
    docs = corpus(spark, ["abc def", None])
    model = train_toxicity_model(docs, labels_frame(spark, labels))
    assert [score >= 0.5 for score in values(score_toxicity(docs, model), "score")] == [
        toxic,
        toxic,
    ]
    assert score_toxicity(corpus(spark, []), model).collect() == []


def test_held_out_recall_and_precision_meet_thresholds(spark, large_tables):
    predictions_df = document_toxicity(spark, large_tables).join(
        table(spark, large_tables, "labels"), "doc_id"
    )
    counts = {
        row[:2]: row[2]
        for row in predictions_df.filter("held_out")
        .groupBy("toxic", "predicted")
        .count()
        .collect()
    }
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) >= 0.85
    assert counts[1, 1] / (counts[1, 1] + counts.get((0, 1), 0)) >= 0.9
