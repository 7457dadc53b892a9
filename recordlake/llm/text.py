"""Vectorised splitting of Arrow text arrays into sentences, words and character n-grams."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from recordlake.llm.arrays import (
    binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    rolling_hashes,
)

# Character classes. LOWER through MARK are word characters, and DIGIT is optionally included.
LOWER, UPPER, UNCASED, MARK, DIGIT, SPACE, STOP, PAUSE, PUNCTUATION, SYMBOL, OTHER = (
    KINDS
) = range(11)
# Sentinel n-gram length that selects the whole word.
WHOLE_WORD = 0

# Sentence terminators and clause separators.
_STOPS = ".!?؟।。！？"
_PAUSES = ",;:،、，"
_KIND_OF_CATEGORY = {
    "Ll": LOWER,
    "Lu": UPPER,
    "L": UNCASED,
    "M": MARK,
    "N": DIGIT,
    "P": PUNCTUATION,
    "S": SYMBOL,
}


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    if character in _STOPS or character in _PAUSES:
        return STOP if character in _STOPS else PAUSE
    category = unicodedata.category(character)
    return _KIND_OF_CATEGORY.get(category, _KIND_OF_CATEGORY.get(category[0], OTHER))


_LATIN_KINDS = np.array(
    [_classify_character(chr(codepoint)) for codepoint in range(256)], np.uint8
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``numbers`` indexes into ``vocabulary``, and ``bounds`` holds each text's offsets."""

    vocabulary: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    def distinct(self) -> Words:
        """Deduplicate the words within each text. Word order is not preserved."""
        text_ids, word_ids = np.divmod(
            sorted_unique(offsets_to_segment_ids(self.bounds) << 32 | self.numbers),
            1 << 32,
        )
        return Words(
            self.vocabulary,
            word_ids,
            np.searchsorted(text_ids, np.arange(len(self.bounds))),
        )


def sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))


def code_points(data: np.ndarray | bytes) -> np.ndarray:
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each byte of UTF-8 text to the class of the character it belongs to."""
    kinds = _LATIN_KINDS.take(data)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    if len(non_ascii_indices):
        codepoints = code_points(data[non_ascii_indices])
        unique_codepoints = sorted_unique(codepoints)
        kind_lookup = np.zeros(unique_codepoints[-1] + 1, np.uint8)
        kind_lookup[unique_codepoints] = [
            _classify_character(chr(codepoint)) for codepoint in unique_codepoints
        ]
        kinds[non_ascii_indices] = kind_lookup[codepoints][
            np.cumsum(is_utf8_start_byte(data[non_ascii_indices])) - 1
        ]
    return kinds


def split_words(texts: pa.Array, with_digits: bool = True) -> Words:
    """Split texts into lowercase words: runs of letters, combining marks and, if ``with_digits`` is set, digits."""
    data, offsets = unpack_binary_array(pc.utf8_lower(texts))
    is_word_byte = classify_bytes(data) <= (DIGIT if with_digits else MARK)
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = data[is_word_byte]
    encoded = binary_array(
        word_bytes, np.flatnonzero(np.append(is_word_start[is_word_byte], True))
    ).dictionary_encode()
    vocabulary = encoded.dictionary.view(pa.large_string())
    return Words(
        vocabulary,
        encoded.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_word_start), offsets),
    )


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into sentences, returning the sentences and each text's offsets into them.

    A sentence ends with a newline, a terminator followed by a space, or a non-ASCII terminator.
    """
    data, offsets = unpack_binary_array(texts)
    is_terminator = classify_bytes(data) == STOP
    is_boundary = np.append(True, data == ord("\n"))
    is_boundary[2:] |= is_terminator[:-1] & (data[1:] == ord(" "))
    is_boundary[1:-1] |= (
        is_terminator[:-1]
        & (data[:-1] >= 0x80)
        & ~is_terminator[1:]
        & (data[1:] > ord(" "))
    )
    is_boundary[offsets] = True
    sentence_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, sentence_offsets).view(
        pa.large_string()
    ), np.searchsorted(sentence_offsets, offsets)


def word_hashes(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, word_bytes), np.uint64, len(words)
    ).view(np.int64)


def ngram_hashes(words: pa.Array, ngram_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return character n-gram hashes and the word index of each. Words are padded with a space at both ends."""
    if ngram_length == WHOLE_WORD:
        return word_hashes(words), np.arange(len(words))
    padded = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    codepoints = code_points(unpack_binary_array(padded)[0])
    hashes, offsets = rolling_hashes(
        codepoints, lengths_to_offsets(pc.utf8_length(padded).to_numpy()), ngram_length
    )
    return hashes, offsets_to_segment_ids(offsets)
