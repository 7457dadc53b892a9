import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from recordlake.llm.arrays import slice_by_size
from recordlake.llm.text import ngram_hashes, split_sentences, split_words

TEXTS = st.lists(st.text() | st.text("ab É́ß1.!。 \n "), min_size=1, max_size=6)


def split_at_bounds(values, bounds):
    return [list(values[start:stop]) for start, stop in zip(bounds, bounds[1:])]


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_split_words_returns_lowercase_letter_runs(texts, with_digits):
    def is_word_char(char):
        return unicodedata.category(char)[0] in ("LMN" if with_digits else "LM")

    sliced = pa.array(["not part", *texts])[1:]
    lowercased = pc.utf8_lower(sliced).to_pylist()
    words = split_words(sliced, with_digits)
    expected = [
        ["".join(run) for is_word, run in groupby(text, is_word_char) if is_word]
        for text in lowercased
    ]
    assert (
        split_at_bounds(words.vocabulary.take(words.numbers).to_pylist(), words.bounds)
        == expected
    )
    assert np.diff(words.distinct().bounds).tolist() == [
        len(set(doc_words)) for doc_words in expected
    ]


@settings(deadline=None)
@given(TEXTS)
def test_sentences_concatenate_to_original_text(texts):
    sentences, bounds = split_sentences(pa.array(texts))
    assert [
        "".join(doc_sentences)
        for doc_sentences in split_at_bounds(sentences.to_pylist(), bounds)
    ] == texts


def test_sentences_split_on_terminators_and_newlines_but_not_decimal_points():
    sentences, _ = split_sentences(pa.array(["It is 2.5 m. Really?! Yes\nno。好。"]))
    assert sentences.to_pylist() == [
        "It is 2.5 m. ",
        "Really?! ",
        "Yes\n",
        "no。",
        "好。",
    ]


def test_ngrams_are_character_based_and_respect_word_boundaries():
    hashes, word_indices = ngram_hashes(pa.array(["éa", "x", "béa"]), 3)
    assert word_indices.tolist() == [0, 0, 1, 2, 2, 2]
    assert hashes[1] == hashes[5] and len(set(hashes)) == 5


def test_slice_by_size_isolates_oversized_item():
    assert list(slice_by_size(np.array([2, 2, 9, 0, 1, 3]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
    ]
