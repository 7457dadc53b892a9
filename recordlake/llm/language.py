"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements the method of Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its longest n-grams seen in any language. Scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from recordlake.llm.arrays import (
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    struct_array,
)
from recordlake.llm.tasks import map_texts
from recordlake.llm.text import WHOLE_WORD, ngram_hashes, split_words
from recordlake.llm.training import (
    SampleLimits,
    count_ngrams,
    sample_labelled_documents,
)

UNDETERMINED = "und"
SAMPLE_LIMITS = SampleLimits(max_rows=20_000, max_bytes=32 * 2**20)
# Pseudocount for words and n-grams unseen in a language, relative to the largest language's total count.
_SMOOTHING_COUNT = 0.1


@dataclass(frozen=True)
class FrequencyTable:
    """Words, or n-grams of one length, with an entry for each language they occur in, sorted by hash.

    A gain is a log frequency relative to that of an unseen n-gram, which keeps the table sparse.
    """

    length: int
    ngrams: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def score(self, words: pa.Array, n_languages: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gain per language over its known n-grams, and a mask of words that have any."""
        hashes, word_indices = ngram_hashes(words, self.length)
        starts = np.searchsorted(self.ngrams, hashes)
        n_entries = np.searchsorted(self.ngrams, hashes, side="right") - starts
        entries = concat_ranges(starts, n_entries)
        flat_indices = (
            np.repeat(word_indices, n_entries) * n_languages + self.languages[entries]
        )
        sums = np.bincount(
            flat_indices, self.gains[entries], len(words) * n_languages
        ).reshape(-1, n_languages)
        n_known = np.bincount(word_indices[n_entries > 0], minlength=len(words))
        return sums / np.maximum(n_known, 1)[:, None], n_known > 0


@dataclass(frozen=True)
class LanguageModel:
    """The sorted ``languages`` and their frequency ``tables`` in backoff order."""

    languages: tuple[str, ...]
    tables: tuple[FrequencyTable, ...]

    def score_words(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)))
        unknown = np.arange(len(words))
        for table in self.tables:
            scores[unknown], is_known = table.score(
                words.take(unknown), len(self.languages)
            )
            unknown = unknown[~is_known]
        return scores

    def identify(self, texts: pa.Array) -> pa.StructArray:
        if not self.languages:
            zeros = np.zeros(len(texts))
            return struct_array(
                language=pa.repeat(UNDETERMINED, len(texts)),
                score=zeros,
                word_share=zeros,
            )
        words = split_words(texts, with_digits=False)
        by_language = self.score_words(words.vocabulary).T
        totals = np.stack(
            [
                segment_sums(scores[words.numbers], words.bounds)
                for scores in by_language
            ]
        )
        best = totals.argmax(axis=0)
        posterior = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        is_top_language = (by_language == by_language.max(axis=0)) & (by_language > 0)
        n_votes = segment_sums(
            is_top_language[best[offsets_to_segment_ids(words.bounds)], words.numbers],
            words.bounds,
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return struct_array(
            language=pc.if_else(
                has_letter, pa.array(self.languages).take(best), UNDETERMINED
            ),
            score=pc.if_else(has_letter, posterior, 0.0),
            word_share=pc.if_else(
                has_letter, n_votes / np.maximum(np.diff(words.bounds), 1), 0.0
            ),
        )


def train_language_model(
    docs: DataFrame,
    label: str = "lang",
    max_ngram: int = 5,
    limits: SampleLimits = SAMPLE_LIMITS,
) -> LanguageModel:
    """Train on every word and n-gram from `sample_labelled_documents`. ``label`` names the language column."""
    lengths = (WHOLE_WORD, *range(max_ngram, 0, -1))
    sample = sample_labelled_documents(docs, docs, label, limits)
    counts = count_ngrams(
        sample, lengths, with_digits=False, once_per_text=False
    ).toArrow()
    languages = tuple(sorted(counts["label"].unique().to_pylist()))
    return LanguageModel(
        languages,
        tuple(_build_frequency_table(counts, length, languages) for length in lengths),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``language``, ``score`` and ``word_share`` for every row, including duplicates and null ids.

    The full text is scored. ``score`` is the language's posterior probability, and ties are broken alphabetically.
    It is near 1 for all but short texts, so detect mixed-language texts with ``word_share``, the fraction of words
    that score highest in the predicted language. Texts that are null or have no letters get ``und`` and zeros, as
    do all texts if the model is empty.
    """
    prediction = map_texts(
        model.identify, "language string, score double, word_share double"
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def _build_frequency_table(
    counts: pa.Table, length: int, languages: tuple[str, ...]
) -> FrequencyTable:
    rows = counts.filter(pc.equal(counts["length"], length)).sort_by("ngram")
    language_indices = pc.index_in(
        rows["label"], pa.array(languages, pa.string())
    ).to_numpy()
    ngram_counts = rows["n"].to_numpy()
    totals = np.bincount(language_indices, ngram_counts)
    unseen_frequency = _SMOOTHING_COUNT / totals.max(initial=1)
    gains = np.log(ngram_counts / totals[language_indices] / unseen_frequency).astype(
        np.float32
    )
    return FrequencyTable(length, rows["ngram"].to_numpy(), language_indices, gains)
