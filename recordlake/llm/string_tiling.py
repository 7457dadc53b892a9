"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

from recordlake.llm.arrays import HASH_BASE

_MODULUS = 2**64

Tokens = list[int | None]


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[tuple[int, int, int]]:
    """Repeatedly mark the longest common run of unmarked tokens, down to a length of ``min_match``.

    Returns ``(pattern_start, text_start, length)`` for each tile. Tiles never overlap in either sequence and may
    appear in any order. Ties are broken by earliest start in ``pattern``, then in ``text``. None never matches.
    """
    pattern, text, tiles = list(pattern), list(text), []
    window_size = min(len(pattern), len(text))
    while window_size >= min_match:
        heap = list(_find_maximal_matches(pattern, text, window_size))
        heapq.heapify(heap)
        while heap and len(pattern) - pattern.count(None) >= window_size:
            negative_length, pattern_start, text_start = heapq.heappop(heap)
            length = -negative_length
            pattern_span, text_span = slice(
                pattern_start, pattern_start + length
            ), slice(text_start, text_start + length)
            is_unmarked = [
                p is not None and t is not None
                for p, t in zip(pattern[pattern_span], text[text_span])
            ]
            if all(is_unmarked):
                pattern[pattern_span] = text[text_span] = [None] * length
                tiles.append((pattern_start, text_start, length))
                continue
            for offset, run_length in _true_runs(is_unmarked):
                if run_length >= window_size:
                    heapq.heappush(
                        heap, (-run_length, pattern_start + offset, text_start + offset)
                    )
        n_unmarked = len(pattern) - pattern.count(None)
        window_size = min(max(window_size // 2, min_match), window_size - 1, n_unmarked)
    return tiles


def _find_maximal_matches(
    pattern: Tokens, text: Tokens, window_size: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, pattern_start, text_start)`` for maximal unmarked matches of at least ``window_size`` tokens.

    Pattern windows are indexed by hash and preceding token. In repetitive text, nearly all matching windows
    continue an earlier match, and the index lets them be skipped as a group.
    """
    starts_by_hash = defaultdict(dict)
    for start, window_hash in _rolling_hashes(pattern, window_size):
        starts_by_hash[window_hash].setdefault(
            _token_before(pattern, start), []
        ).append(start)
    for text_start, window_hash in _rolling_hashes(text, window_size):
        for prev_token, pattern_starts in starts_by_hash.get(window_hash, {}).items():
            if prev_token is None or prev_token != _token_before(text, text_start):
                for pattern_start in pattern_starts:
                    if (
                        length := _common_prefix_length(
                            pattern, pattern_start, text, text_start, window_size
                        )
                    ) >= window_size:
                        yield -length, pattern_start, text_start


def _rolling_hashes(tokens: Tokens, window_size: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of each window of unmarked tokens."""
    outgoing_weight = pow(HASH_BASE, window_size, _MODULUS)
    window_hash = 0
    run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        outgoing_term = (
            tokens[position - window_size] * outgoing_weight
            if run_length >= window_size
            else 0
        )
        window_hash = (window_hash * HASH_BASE + token - outgoing_term) % _MODULUS
        run_length = run_length + 1
        if run_length >= window_size:
            yield position - window_size + 1, window_hash


def _token_before(tokens: Tokens, position: int) -> int | None:
    return tokens[position - 1] if position else None


def _common_prefix_length(
    pattern: Tokens, pattern_start: int, text: Tokens, text_start: int, step: int
) -> int:
    """Return the unmarked common prefix length, comparing chunks of ``step`` tokens and halving on a mismatch."""
    length = 0
    while step:
        chunk = pattern[pattern_start + length : pattern_start + length + step]
        if (
            chunk
            and chunk == text[text_start + length : text_start + length + len(chunk)]
            and None not in chunk
        ):
            length += len(chunk)
        else:
            step = len(chunk) // 2
    return length


def _true_runs(flags: list[bool]) -> Iterator[tuple[int, int]]:
    start = 0
    for flag, run in groupby(flags):
        length = len(list(run))
        if flag:
            yield start, length
        start += length
