"""Document quality scoring with a linear-chain conditional random field (CRF) over lines (Lafferty et al., 2001).

Each line has a latent label, good or bad. Its potential depends on its own features and those of adjacent lines,
and neighbours tend to share a label. A document's quality is the length-weighted mean of its lines'
forward-backward marginals. Only documents are labelled, so the CRF is trained through that mean, and a bad
document may still contain good lines. Gradients through the marginals are computed by perturbation (Domke, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from recordlake.llm.arrays import (
    unpack_binary_array,
    lengths_to_offsets,
    list_array,
    unpack_list_array,
    offsets_to_segment_ids,
    segment_sums,
    struct_array,
)
from recordlake.llm.chains import compute_marginals
from recordlake.llm.tasks import map_texts
from recordlake.llm.text import (
    KINDS,
    SPACE,
    STOP,
    UPPER,
    is_utf8_start_byte,
    classify_bytes,
    split_words,
)
from recordlake.llm.training import (
    SampleLimits,
    class_weights,
    sample_labelled_documents,
    minimize_with_adam,
)

SAMPLE_LIMITS = SampleLimits(max_rows=4_000, max_bytes=8 * 2**20)
THRESHOLD = 0.7

_N_LINE_FEATURES = len(KINDS) + 7
_SHORT_WORD_LENGTH = 3
_LINES_PER_BATCH = 2**15
_PERTURBATION = 1e-6
_RESULT_TYPE = "score double, line_scores array<float>, bad_lines array<int>"


@dataclass(frozen=True)
class QualityModel:
    """CRF parameters: feature ``weights`` for a line and its two neighbours, and ``coupling`` of adjacent labels."""

    weights: np.ndarray
    bias: float
    coupling: float

    def judge(self, texts: pa.Array) -> pa.StructArray:
        features, lengths, offsets = _featurize_texts(texts)
        # Apply the weights first so only three values per line are copied to neighbours, instead of every feature.
        logit_terms = _add_neighbour_features(
            features @ self.weights.reshape(3, -1).T, offsets
        ).reshape(-1, 3, 3)
        marginals = compute_marginals(
            np.trace(logit_terms, axis1=1, axis2=2) + self.bias, self.coupling, offsets
        )
        bad_indices = np.flatnonzero(marginals < 0.5)
        line_numbers = (
            bad_indices - offsets[offsets_to_segment_ids(offsets)[bad_indices]]
        ).astype(np.int32)
        return struct_array(
            score=np.minimum(
                segment_sums(marginals * _length_weights(lengths, offsets), offsets),
                1.0,
            ),
            line_scores=list_array(marginals.astype(np.float32), offsets),
            bad_lines=list_array(line_numbers, np.searchsorted(bad_indices, offsets)),
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    l2_penalty: float = 0.3,
    limits: SampleLimits = SAMPLE_LIMITS,
) -> QualityModel:
    """Train the model on a sample drawn by `sample_labelled_documents`.

    ``labels`` must have ``doc_id`` and ``label_col``, which is 1 (good) or 0 (bad). ``l2_penalty`` is the strength
    of a Gaussian prior on the standardised weights. Empty texts are ignored. If no labelled documents remain,
    the model scores every line 0.5.
    """
    sample = sample_labelled_documents(
        docs,
        labels.select("doc_id", col(label_col).cast("int").alias("good")),
        "good",
        limits,
    )
    line_features = map_texts(
        _line_features_by_text, "features array<float>, lengths array<bigint>"
    ).alias("lines")
    features_df = sample.filter(col("text").rlike("[^\n]")).select(
        "doc_id", "label", "class_size", line_features
    )
    training_table = features_df.select("*", "lines.*").drop("lines").toArrow()
    return _fit(
        training_table.sort_by([("doc_id", "ascending"), ("label", "ascending")]),
        l2_penalty,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and per-line predictions for every row, including duplicates and null ids.

    ``line_scores`` holds each line's probability of being good, and ``bad_lines`` the zero-based indices of lines
    below 0.5. Each text is a single CRF sequence, regardless of length. Null or newline-only text scores 0.
    """
    return docs.select(
        "doc_id", map_texts(model.judge, _RESULT_TYPE).alias("judged")
    ).select("doc_id", "judged.*")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns. Does not shuffle."""
    return docs.filter(
        map_texts(lambda texts: model.judge(texts).field("score"), "double")
        >= threshold
    )


def _featurize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-line features and lengths, and each text's offsets into the lines."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    batches = (
        _featurize_lines(lines[i : i + _LINES_PER_BATCH])
        for i in range(0, len(lines), _LINES_PER_BATCH)
    )
    features, lengths = map(np.concatenate, zip(*batches))
    return (
        features,
        lengths,
        lengths_to_offsets(lines_by_text.value_lengths().to_numpy()),
    )


def _featurize_lines(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_binary_array(lines)
    kinds = classify_bytes(data)
    bin_indices = (offsets_to_segment_ids(offsets) * len(KINDS) + kinds)[
        is_utf8_start_byte(data)
    ]
    kind_counts = np.bincount(bin_indices, minlength=len(lines) * len(KINDS)).reshape(
        -1, len(KINDS)
    )
    lengths = kind_counts.sum(axis=1)

    words = split_words(lines)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.numbers]
    n_words = np.maximum(np.diff(words.bounds), 1)
    padded_kinds = np.append(kinds, np.uint8(SPACE))
    features = [
        np.sqrt(kind_counts / np.maximum(lengths, 1)[:, None]),
        np.log1p(lengths),
        np.log1p(segment_sums(word_lengths, words.bounds) / n_words),
        segment_sums(word_lengths <= _SHORT_WORD_LENGTH, words.bounds) / n_words,
        np.diff(words.bounds - words.distinct().bounds) / n_words,
        (lengths > 0) & (padded_kinds[offsets[:-1]] == UPPER),
        (lengths > 0) & (padded_kinds[offsets[1:] - 1] == STOP),
        lengths > kind_counts[:, SPACE],
    ]
    return np.column_stack(features).astype(np.float32), lengths


def _line_features_by_text(texts: pa.Array) -> pa.StructArray:
    features, lengths, offsets = _featurize_texts(texts)
    flat_features = list_array(features.ravel(), offsets * _N_LINE_FEATURES)
    return struct_array(features=flat_features, lengths=list_array(lengths, offsets))


def _add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next line's features to each line, zero-padded at document boundaries."""
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    prev_features[offsets[:-1]] = next_features[offsets[1:] - 1] = 0
    return np.hstack([features, prev_features, next_features], dtype=np.float64)


def _length_weights(lengths: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return (
        lengths
        / np.maximum(segment_sums(lengths, offsets), 1)[offsets_to_segment_ids(offsets)]
    )


def _fit(training_table: pa.Table, l2_penalty: float) -> QualityModel:
    if not training_table.num_rows:
        return QualityModel(np.zeros(3 * _N_LINE_FEATURES), 0.0, 0.0)
    is_good = training_table["label"].to_numpy() == 1
    sample_weights = class_weights(training_table)
    lengths, offsets = unpack_list_array(training_table["lengths"])
    line_weights = _length_weights(lengths, offsets)
    doc_indices = offsets_to_segment_ids(offsets)
    features = _add_neighbour_features(
        unpack_list_array(training_table["features"])[0].reshape(-1, _N_LINE_FEATURES),
        offsets,
    )
    # Floor the scale so a feature that is nearly constant in the sample cannot dominate texts where it varies.
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.1)
    features = (features - mean) / scale

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        log_odds = features @ params[:-2] + params[-2]
        coupling = params[-1]
        marginals = compute_marginals(log_odds, coupling, offsets)
        quality = np.clip(
            segment_sums(marginals * line_weights, offsets), 1e-6, 1 - 1e-6
        )
        grad_marginals = (
            sample_weights * np.where(is_good, -1 / quality, 1 / (1 - quality))
        )[doc_indices] * line_weights
        # The marginals' Jacobian is a covariance matrix, hence symmetric, so one finite difference gives the
        # gradient for every potential.
        epsilon = _PERTURBATION / np.abs(grad_marginals).max()
        grad_log_odds = (
            compute_marginals(log_odds + epsilon * grad_marginals, coupling, offsets)
            - marginals
        ) / epsilon
        grad_coupling = (
            grad_marginals
            @ (
                compute_marginals(log_odds, coupling + _PERTURBATION, offsets)
                - marginals
            )
            / _PERTURBATION
        )
        return (
            np.append(grad_log_odds @ features, [grad_log_odds.sum(), grad_coupling])
            + l2_penalty * params
        )

    params = minimize_with_adam(
        compute_gradient, np.zeros(features.shape[1] + 2), steps=80, rate=0.2
    )
    weights = params[:-2] / scale
    return QualityModel(weights, float(params[-2] - mean @ weights), float(params[-1]))
