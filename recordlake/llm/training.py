"""Shared classifier training utilities: bounded sampling of labelled texts, n-gram counts and an optimiser."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, when, xxhash64

from recordlake.llm.arrays import offsets_to_segment_ids
from recordlake.llm.tasks import iter_text_chunks, sanitized_text
from recordlake.llm.text import ngram_hashes, split_words
from recordlake.operators.joins import join_summary
from recordlake.operators.ordering import top_rows
from recordlake.workspace import pin, pin_and_measure

# A text is considered long if it exceeds this fraction of the sample's byte limit.
_LONG_TEXT_SHARE = 1 / 16


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes of a training sample. These also bound the model size."""

    max_rows: int
    max_bytes: int


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, limits: SampleLimits
) -> DataFrame:
    """Return a stratified sample within ``limits``: the full ``text``, its ``label`` and ``class_size`` in ``labels``.

    Classes get equal quotas, and a small class's unused quota goes to the others. Rows are sampled by a hash of
    their id, so the sample is deterministic. Null ids, null labels and texts that individually exceed the byte
    limit are excluded. Long texts only fill the remaining capacity, so that a few of them cannot dominate the
    sample. Rows are deduplicated by id and label.
    """
    valid_labels = labels.select("doc_id", col(label_column).alias("label")).dropna()
    class_sizes = pin_and_measure(
        valid_labels.groupBy("label").agg(count("*").alias("class_size"))
    )
    quota = _compute_class_quota(
        class_sizes.frame.toArrow()["class_size"].to_numpy(), limits.max_rows
    )
    # Expected rank of a row within its class. Taking the lowest ranks overall samples the classes evenly.
    expected_rank = (xxhash64("doc_id") / 2.0**64 + 0.5) * col("class_size")
    # Without a rank cutoff, every task would send its own top-k rows to the final merge.
    rank_cutoff = 2 * quota + 20
    candidates = (
        join_summary(valid_labels, class_sizes, ["label"])
        .withColumn("place", expected_rank)
        .filter(col("place") < rank_cutoff)
    )
    sampled_labels = top_rows(candidates, ["place", "doc_id", "label"], limits.max_rows)
    texts = docs.select("doc_id", sanitized_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy(*sampled_labels.columns).agg(
        F.max("text").alias("text")
    )
    n_bytes = octet_length("text")
    rank_penalty = when(
        n_bytes > limits.max_bytes * _LONG_TEXT_SHARE, rank_cutoff
    ).otherwise(0)
    sample = pin(
        deduplicated.filter(n_bytes <= limits.max_bytes).withColumn(
            "place", col("place") + rank_penalty
        )
    )
    sizes = sample.select("place", n_bytes.alias("n_bytes")).toArrow().sort_by("place")
    over_limit_ranks = sizes["place"].to_numpy()[
        np.cumsum(sizes["n_bytes"].to_numpy(), dtype=np.int64) > limits.max_bytes
    ]
    return sample.filter(
        col("place") < float(over_limit_ranks.min(initial=np.inf))
    ).drop("place")


def class_weights(sample: pa.Table) -> np.ndarray:
    """Return row weights (mean 1) that restore the original class proportions after `sample_labelled_documents`."""
    _, class_indices, sample_counts = np.unique(
        sample["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    weights = sample["class_size"].to_numpy() / sample_counts[class_indices]
    return weights / weights.mean()


def count_ngrams(
    sample: DataFrame, lengths: Sequence[int], with_digits: bool, once_per_text: bool
) -> DataFrame:
    """Count occurrences (``n``) of each hashed ``ngram`` within words, grouped by ``label`` and ``length``.

    Words are aggregated first, so n-grams are extracted only once per word and label.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = split_words(chunk["text"], with_digits)
            words = words.distinct() if once_per_text else words
            labels = chunk["label"].take(offsets_to_segment_ids(words.bounds))
            word_texts = words.vocabulary.take(words.numbers)
            yield from _sum_counts(
                label=labels,
                text=word_texts.cast(pa.string()),
                n=np.ones(len(labels), np.int64),
            )

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            for length in lengths:
                ngrams, word_indices = ngram_hashes(chunk["text"], length)
                labels = chunk["label"].take(word_indices)
                counts = chunk["n"].take(word_indices)
                yield from _sum_counts(
                    label=labels,
                    length=np.full(len(word_indices), length, np.int8),
                    ngram=ngrams,
                    n=counts,
                )

    label_ddl = f"label {sample.schema['label'].dataType.simpleString()}"
    word_counts = sample.select("label", "text").mapInArrow(
        count_words, f"{label_ddl}, text string, n bigint"
    )
    word_counts = word_counts.groupBy("label", "text").agg(F.sum("n").alias("n"))
    ngram_counts = word_counts.mapInArrow(
        extract_ngrams, f"{label_ddl}, length tinyint, ngram bigint, n bigint"
    )
    return ngram_counts.groupBy("label", "length", "ngram").agg(F.sum("n").alias("n"))


def minimize_with_adam(
    gradient: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    floor: float = -np.inf,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with linear learning rate decay, clipping parameters to at least ``floor``."""
    params = initial_params
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        grad = gradient(params)
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
        params = np.maximum(params - rate * (1 - (step - 1) / steps) * direction, floor)
    return params


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _compute_class_quota(class_sizes: np.ndarray, n_rows: int) -> int:
    """Return the smallest per-class quota that yields ``n_rows`` in total, or ``n_rows`` if there are too few rows."""
    return bisect_left(
        range(n_rows), n_rows, key=lambda quota: np.minimum(class_sizes, quota).sum()
    )


def _sum_counts(**columns: np.ndarray | pa.Array) -> list[pa.RecordBatch]:
    """Sum ``n``, grouped by all other columns."""
    keys = [name for name in columns if name != "n"]
    sums = pa.table(columns).group_by(keys, use_threads=False).aggregate([("n", "sum")])
    return sums.select([*keys, "n_sum"]).rename_columns([*keys, "n"]).to_batches()
