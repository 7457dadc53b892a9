"""Toxicity classification with multiple-instance learning: train on document labels, attribute to sentences.

A sentence's toxicity probability is a logistic function of its features (``cues``): words and character n-grams
with non-negative weights. A document is toxic if any of its sentences is (noisy-OR; Viola, Platt and Zhang, 2005),
or for a reason no sentence explains (the leak term). The weights maximise the likelihood of the document labels.
A sentence with no features, or only weak ones, has probability 0, so length alone does not raise the score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, log, zeroifnull

from recordlake.llm.arrays import (
    lengths_to_offsets,
    list_array,
    unpack_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    struct_array,
)
from recordlake.llm.tasks import map_texts
from recordlake.llm.text import WHOLE_WORD, ngram_hashes, split_sentences, split_words
from recordlake.llm.training import (
    SampleLimits,
    class_weights,
    count_ngrams,
    sample_labelled_documents,
    minimize_with_adam,
    sigmoid,
)
from recordlake.workspace import pin_columnar

SAMPLE_LIMITS = SampleLimits(max_rows=10_000, max_bytes=32 * 2**20)
THRESHOLD = 0.5

_NGRAM_LENGTHS = (WHOLE_WORD, 4, 5, 6, 7)
# Feature selection thresholds: minimum toxic-to-clean frequency ratio and minimum log-likelihood ratio (evidence).
_MIN_RATE_RATIO = 3.0
_MIN_EVIDENCE = 6.0
# Intercept of the sentence-level model, in log odds.
_SENTENCE_BIAS = -2.0
# Maximum log-likelihood bonus per unit of feature weight. The bonus is 0 at _MIN_EVIDENCE and grows with evidence.
_MAX_CREDIT = 0.3
# Sentence hazards below this are treated as noise, which would otherwise accumulate over a long text.
_MIN_HAZARD = 0.05
_RESULT_TYPE = "score double, sentences array<struct<start: bigint, sentence: string, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed features (``cues``) and their ``weights``. ``leak`` is the baseline hazard, ``-log P(not toxic)``."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def judge(self, texts: pa.Array, threshold: float = THRESHOLD) -> pa.StructArray:
        sentences, offsets = split_sentences(texts)
        feature_indices, feature_offsets = _extract_features(sentences, self.cues)
        hazards = _hazard(segment_sums(self.weights[feature_indices], feature_offsets))
        hazards[hazards < _MIN_HAZARD] = 0
        scores = -np.expm1(-self.leak - segment_sums(hazards, offsets))
        sentence_scores = -np.expm1(-hazards)

        doc_indices = offsets_to_segment_ids(offsets)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_indices, sentence_scores)
        is_candidate = (
            sentence_scores >= np.minimum(max_scores, threshold)[doc_indices]
        ) & (hazards > 0)
        flagged = np.flatnonzero(is_candidate & (scores >= threshold)[doc_indices])
        starts = lengths_to_offsets(pc.utf8_length(sentences).to_numpy())
        flagged_sentences = struct_array(
            start=starts[flagged] - starts[offsets[doc_indices[flagged]]],
            sentence=pc.utf8_rtrim_whitespace(sentences.take(flagged)).cast(
                pa.string()
            ),
            score=sentence_scores[flagged],
        )
        return struct_array(
            score=scores,
            sentences=list_array(flagged_sentences, np.searchsorted(flagged, offsets)),
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    penalty: float = 0.15,
    limits: SampleLimits = SAMPLE_LIMITS,
) -> ToxicityModel:
    """Fit on `sample_labelled_documents` output. ``labels`` needs ``doc_id`` and a ``label_column`` of 1 (toxic) or 0.

    The weights have a Gaussian (L2) prior with strength ``penalty`` times the square root of the toxic document count.
    Each feature also gets a bonus for its own evidence, so one that only co-occurs with others still counts alone.
    The bonus matters less as labels are added. With no labelled documents, the model scores every text 0.
    """
    sample = sample_labelled_documents(
        docs,
        labels.select("doc_id", col(label_column).cast("int").alias("toxic")),
        "toxic",
        limits,
    )
    features, evidence = _select_features(sample)
    sentence_features = map_texts(
        partial(_features_by_sentence, cues=features),
        "cues array<int>, counts array<bigint>",
    )
    bags = (
        sample.select("doc_id", "label", "class_size", sentence_features.alias("found"))
        .select("*", "found.*")
        .drop("found")
    )
    evidence_bonus = _MAX_CREDIT * (1 - _MIN_EVIDENCE / evidence)
    return _fit(
        bags.toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")]),
        features,
        evidence_bonus,
        penalty,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``sentences`` for every row, including duplicates and rows with a null id.

    The full text is scored; null or empty texts get the baseline (leak) score. For documents that reach
    ``threshold``, ``sentences`` lists the sentences that also reach it, or the highest-scoring ones if none do,
    each with its zero-based character offset as ``start``.
    """
    prediction = map_texts(partial(model.judge, threshold=threshold), _RESULT_TYPE)
    return docs.select("doc_id", prediction.alias("judged")).select(
        "doc_id", "judged.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns. Does not shuffle."""
    return docs.filter(
        map_texts(lambda texts: model.judge(texts).field("score"), "double") < threshold
    )


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, _SENTENCE_BIAS + weight_sums) - np.logaddexp(
        0, _SENTENCE_BIAS
    )


def _extract_features(
    sentences: pa.Array, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index in ``cues`` of every feature occurrence, and the per-sentence offsets into that array."""
    words = split_words(sentences)
    hashes, word_indices = map(
        np.concatenate,
        zip(*(ngram_hashes(words.vocabulary, length) for length in _NGRAM_LENGTHS)),
    )
    feature_indices = pc.index_in(hashes, pa.array(cues)).fill_null(-1).to_numpy()
    feature_indices, word_indices = (
        feature_indices[feature_indices >= 0],
        word_indices[feature_indices >= 0],
    )
    features_per_word = np.bincount(word_indices, minlength=len(words.vocabulary))
    counts = features_per_word[words.numbers]
    occurrences = feature_indices[np.argsort(word_indices, kind="stable")][
        concat_ranges(lengths_to_offsets(features_per_word)[words.numbers], counts)
    ]
    return occurrences, lengths_to_offsets(counts)[words.bounds]


def _features_by_sentence(texts: pa.Array, cues: np.ndarray) -> pa.StructArray:
    """Return each text's feature indices and per-sentence feature counts, skipping sentences with no features."""
    sentences, offsets = split_sentences(texts)
    feature_indices, feature_offsets = _extract_features(sentences, cues)
    matched_sentences = np.flatnonzero(np.diff(feature_offsets))
    counts = list_array(
        np.diff(feature_offsets)[matched_sentences],
        np.searchsorted(matched_sentences, offsets),
    )
    return struct_array(
        cues=list_array(feature_indices, feature_offsets[offsets]), counts=counts
    )


def _select_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed words and n-grams overrepresented in toxic documents, and their log-likelihood ratios."""
    counts = pin_columnar(
        count_ngrams(sample, _NGRAM_LENGTHS, with_digits=True, once_per_text=True)
    )
    class_sums = expr("sum(IF(label = 1, n, 0)) AS toxic"), expr(
        "sum(IF(label = 1, 0, n)) AS clean"
    )
    totals = counts.agg(*class_sums).first()
    if not totals.toxic or not totals.clean:
        return np.empty(0, np.int64), np.empty(0)
    toxic, clean = col("toxic"), col("clean")
    pooled_rate = (toxic + clean) / (totals.toxic + totals.clean)
    toxic_rate = toxic / totals.toxic
    clean_rate = clean / totals.clean
    evidence = toxic * log(toxic_rate / pooled_rate) + zeroifnull(
        clean * log(clean_rate / pooled_rate)
    )
    is_informative = (toxic_rate >= _MIN_RATE_RATIO * clean_rate) & (
        evidence >= _MIN_EVIDENCE
    )
    features = (
        counts.groupBy("ngram")
        .agg(*class_sums)
        .filter(is_informative)
        .select("ngram", evidence.alias("evidence"))
    )
    sorted_features = features.toArrow().sort_by("ngram")
    return sorted_features["ngram"].to_numpy(), sorted_features["evidence"].to_numpy()


def _fit(
    bags: pa.Table, cues: np.ndarray, evidence_bonus: np.ndarray, penalty: float
) -> ToxicityModel:
    if not bags.num_rows:
        return ToxicityModel(cues, np.zeros(len(cues)), 0.0)
    is_toxic = bags["label"].to_numpy() == 1
    sample_weights = class_weights(bags)
    feature_indices, _ = unpack_list_array(bags["cues"])
    counts, offsets = unpack_list_array(bags["counts"])
    feature_offsets = lengths_to_offsets(counts)
    doc_indices = offsets_to_segment_ids(offsets)
    l2_strength = penalty * np.sqrt(sample_weights @ is_toxic)

    def gradient(params: np.ndarray) -> np.ndarray:
        leak = np.exp(-params[-1])
        weight_sums = segment_sums(params[feature_indices], feature_offsets)
        hazards = leak + segment_sums(_hazard(weight_sums), offsets)
        doc_grad = sample_weights * np.where(
            is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0
        )
        sentence_grad = doc_grad[doc_indices] * sigmoid(_SENTENCE_BIAS + weight_sums)
        feature_grad = np.bincount(
            feature_indices, np.repeat(sentence_grad, counts), len(cues)
        )
        return np.append(
            feature_grad + l2_strength * params[:-1] - evidence_bonus,
            -leak * doc_grad.sum(),
        )

    params = minimize_with_adam(
        gradient, np.append(np.zeros(len(cues)), 3.0), steps=150, rate=0.1, floor=0.0
    )
    nonzero = np.flatnonzero(params[:-1])
    return ToxicityModel(cues[nonzero], params[nonzero], float(np.exp(-params[-1])))
