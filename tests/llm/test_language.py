import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, lit

from recordlake.llm.language import identify_languages, train_language_model
from recordlake.llm.queries import document_languages
from recordlake.queries.inputs import table
from tests.builders import frame
from tests.llm.corpora import (
    collect_by_id,
    corpus,
    documents,
    random_text,
    with_conflicting_columns,
)

TRAINING = {
    "aa": random_text(1, 300, "abcde") + " shared xyxy",
    "bb": random_text(2, 200, "dexyzé") + " shared shared",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, text, language) for n, (language, text) in enumerate(TRAINING.items())]
    rows += [(7, "qqq qqq", None), (8, None, "aa"), (None, "qqq", "cc")]
    return train_language_model(
        with_conflicting_columns(
            frame(spark, "doc_id bigint, text string, lang string", rows)
        )
    )


def reference_score(word):
    def extract_ngrams(token, n):
        return (
            [f" {token} "[i : i + n] for i in range(len(token) + 3 - n)]
            if n
            else [token]
        )

    for n in (0, 5, 4, 3, 2, 1):
        counters = [
            Counter(
                ngram for token in text.split() for ngram in extract_ngrams(token, n)
            )
            for text in TRAINING.values()
        ]
        unseen_prob = 0.1 / max(counter.total() for counter in counters)
        if ngrams := [
            ngram
            for ngram in extract_ngrams(word, n)
            if any(ngram in counter for counter in counters)
        ]:
            log_ratios = [
                [
                    math.log(
                        (counter[g] / counter.total() or unseen_prob) / unseen_prob
                    )
                    for g in ngrams
                ]
                for counter in counters
            ]
            return [
                sum(language_ratios) / len(ngrams) for language_ratios in log_ratios
            ]


def test_word_scores_match_reference_backoff(model):
    words = [
        "shared",
        "xyxy",
        "q",
        "qéq",
        "zzzzzzzzzz",
        *random_text(3, 200, "abcdexyzéq").split(),
    ]
    for word, scores in zip(words, model.score_words(pa.array(words))):
        assert scores == pytest.approx(reference_score(word), abs=1e-5), word


def test_known_word_takes_precedence_over_character_ngrams(spark, model):
    predictions = collect_by_id(
        identify_languages(corpus(spark, ["XYXY!", "yxyxzyx"]), model)
    )
    assert [predictions[n].language for n in (0, 1)] == ["aa", "bb"]


def test_handles_edge_case_rows(spark, model):
    mostly_bb_text = random_text(4, 1000, "abc") + " " + random_text(5, 400_000, "xyz")
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3 ́"),
        (3, mostly_bb_text),
        (None, "abc"),
        (4, "cab"),
        (4, "cab"),
    ]
    # The 0xFF byte simulates text in a non-UTF-8 encoding.
    invalid_utf8_df = spark.range(5, 6).select(
        col("id").alias("doc_id"), lit(b"abc \xff").cast("string").alias("text")
    )
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows).union(invalid_utf8_df)), model
    ).collect()
    assert [row.language for row in predictions] == [
        "und",
        "und",
        "und",
        "bb",
        "aa",
        "aa",
        "aa",
        "aa",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and all(
        0.5 < row.score <= 1 for row in predictions[3:]
    )


def test_ties_are_broken_alphabetically(spark):
    docs = frame(
        spark,
        "doc_id bigint, text string, lang string",
        [(0, "same", "zz"), (1, "same", "mm")],
    )
    assert tuple(identify_languages(docs, train_language_model(docs)).first()) == (
        0,
        "mm",
        0.5,
        1,
    )


def test_empty_tables(spark, model):
    empty_df = frame(spark, "doc_id bigint, text string, lang string", [])
    assert identify_languages(empty_df, model).collect() == []
    assert (
        identify_languages(corpus(spark, ["abc"]), train_language_model(empty_df))
        .first()
        .language
        == "und"
    )


def test_held_out_accuracy_meets_threshold(spark, medium_tables):
    predictions_df = document_languages(spark, medium_tables).join(
        table(spark, medium_tables, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg(expr("int(lang = lang_pred)")))
        .first()[0]
        >= 0.98
    )


def test_mixed_language_text_has_lower_word_share(spark):
    docs = frame(
        spark,
        "doc_id bigint, text string, lang string",
        [(0, "aba bab", "ab"), (1, "xyx yxy", "xy")],
    )
    texts = ["aba bab", "aba xyx bab aba", "12", None]
    predictions_df = identify_languages(
        corpus(spark, texts), train_language_model(docs)
    ).select("language", "word_share")
    assert predictions_df.collect() == [("ab", 1), ("ab", 0.75), ("und", 0), ("und", 0)]
