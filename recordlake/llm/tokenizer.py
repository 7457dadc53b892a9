"""Encode text arrays as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from recordlake.llm.arrays import (
    binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
)

# The encoder cache is cleared once its text pieces exceed this many bytes.
_MEMORY_BYTES = 32 * 2**20
_BYTES_PER_CALL = 2**12


class Encoder:
    """Caching encoder that returns exactly the tokenizer's ids, without adding special tokens, truncating or padding.

    A special token that appears literally in a text is encoded as that token's id, matching the library default.

    A plain byte-level tokenizer never merges across certain boundaries, such as a space before a word. Texts are
    split at those boundaries and each distinct piece is tokenized once, which is several times faster. Other
    tokenizers receive unsplit texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_safely = _supports_word_splitting(self._tokenizer)
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets into them. Nulls are treated as empty."""
        data, text_offsets = unpack_binary_array(texts)
        is_boundary = (
            _word_starts(data) if self._cuts_safely else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = binary_array(data, piece_offsets).dictionary_encode()
        cache_indices = self._remember(pieces.dictionary)[pieces.indices.to_numpy()]
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any misses. ``pieces`` must be distinct."""
        if self._pieces.nbytes > _MEMORY_BYTES:
            self._forget()
        cache_indices = np.full(len(pieces), -1)
        matches = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(uncached))

        texts = uncached.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        token_ids = []
        end_offsets = []
        for batch_slice in slice_by_size(
            pc.binary_length(uncached).to_numpy(), _BYTES_PER_CALL
        ):
            for encoding in self._tokenizer.encode_batch_fast(
                texts[batch_slice], add_special_tokens=False
            ):
                token_ids += encoding.ids
                end_offsets.append(len(token_ids))
        self._pieces = pa.concat_arrays([self._pieces, uncached])
        self._bounds = np.append(
            self._bounds, len(self._ids) + np.array(end_offsets, np.int64)
        )
        self._ids = np.append(self._ids, np.array(token_ids, np.uint32))
        return cache_indices

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._bounds, self._ids = np.zeros(1, np.int64), np.empty(0, np.uint32)


def make_encoder_factory(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Return a factory that lazily creates one encoder per worker, so its cache is reused across tasks."""
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            # Spark already runs one task per core, and each extra thread would keep its own cache.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer always splits at `_word_starts` and encodes a piece identically in any context."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    preserves_added_tokens = not any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content) & set(" \n,.")
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    is_deterministic = not getattr(tokenizer.model, "dropout", None)
    return (
        is_byte_level
        and preserves_added_tokens
        and is_deterministic
        and tokenizer.normalizer is None
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the byte-level regex is guaranteed to split.

    It splits before a space that is not followed by whitespace, and between an ASCII letter and a line feed,
    comma or full stop. Non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_boundary[:-2] = (
        (before == ord(" "))
        & (after > ord(" "))
        & (after != 0xC2)
        & ((after < 0xE1) | (after > 0xE3))
    )
    is_letter = (before | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter & (
        (after == ord("\n")) | (after == ord(",")) | (after == ord("."))
    )
    return is_boundary
