"""Elias-Fano coding of sorted integers, with select (Elias, 1974; Vigna, "Quasi-succinct indices", 2013).

For n values up to u, the low log2(u / n) bits are stored verbatim and the high bits as unary-coded gaps: value i
sets bit i + (its high part). This takes under 2 + log2(u / n) bits per value, rounded up. The position of every
256th set bit is also stored, so reading any value takes one lookup and a short scan.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_SAMPLE_STEP = 256
# Header fields: value count, low bits per value, and size of the high-bit array in bytes.
_HEADER_FORMAT = "<IBI"


@dataclass(frozen=True)
class EliasFano:
    size: int
    low_width: int
    low_bits: np.ndarray
    high_bits: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of fewer than 2**30 unsigned integers."""
        values = np.asarray(values, "<u8")
        if len(values) >= 2**30 or (values[1:] < values[:-1]).any():
            raise ValueError("the values must be sorted, and fewer than 2**30")
        width = max(
            (int(values.max(initial=0)) // max(len(values), 1)).bit_length() - 1, 0
        )
        low = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )[:, :width]
        set_bits = (values >> np.uint64(width)).astype(np.int64) + np.arange(
            len(values)
        )
        high = np.zeros(set_bits.max(initial=-1) + 1, bool)
        high[set_bits] = True
        packed = (np.packbits(bits, bitorder="little") for bits in (low, high))
        return cls(len(values), width, *packed, set_bits[::_SAMPLE_STEP].astype("<u4"))

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        size, width, high_bytes = struct.unpack_from(_HEADER_FORMAT, data)
        low_bytes = (size * width + 7) // 8
        body = np.frombuffer(data, np.uint8)[struct.calcsize(_HEADER_FORMAT) :]
        low, high, samples = np.split(body, [low_bytes, low_bytes + high_bytes])
        return cls(size, width, low, high, samples.view("<u4"))

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT, self.size, self.low_width, len(self.high_bits)
        )
        return b"".join([header, self.low_bits, self.high_bits, self.samples])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices ``start`` to ``stop`` (exclusive), decoding only the nearby bits."""
        if not 0 <= start <= stop <= self.size:
            raise IndexError(f"{start}:{stop} lies outside {self.size} values")
        if start == stop:
            return np.empty(0, np.uint64)
        start_sample = start // _SAMPLE_STEP
        stop_sample = (stop - 1) // _SAMPLE_STEP + 1
        first_bit = int(self.samples[start_sample])
        last_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.high_bits)
        )
        set_bits = first_bit + np.flatnonzero(
            _unpack_bits(self.high_bits, first_bit, last_bit)
        )
        high = set_bits[start % _SAMPLE_STEP :][: stop - start] - np.arange(start, stop)
        low = _unpack_bits(
            self.low_bits, start * self.low_width, stop * self.low_width
        ).reshape(stop - start, self.low_width)
        bit_weights = np.uint64(1) << np.arange(self.low_width, dtype=np.uint64)
        return high.astype(np.uint64) << np.uint64(self.low_width) | low @ bit_weights


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : (stop + 7) // 8], bitorder="little")[
        start % 8 :
    ][: stop - start]
