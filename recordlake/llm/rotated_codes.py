"""Binary quantisation of unit vectors for unbiased inner product estimation (Gao and Long, "RaBitQ", 2024).

Each vector is randomly rotated into one dimension per code bit, and its sign bits form the code. The stored
correction factor is the inner product of the vector with the hypercube vertex that its code represents. The other
vector in a pair is quantised to four bits per component with stochastic rounding, keeping the estimate unbiased.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_LEVELS = 15


@dataclass(frozen=True)
class DecodedVectors:
    """Codes decoded for pairwise comparison. Each error is the scale parameter of a sub-Gaussian tail bound."""

    signs: np.ndarray
    corners: np.ndarray
    code_errors: np.ndarray
    rounded: np.ndarray
    rounding_errors: np.ndarray

    def estimates(self, left: slice, right: slice) -> np.ndarray:
        return self.corners[left] @ self.rounded[right].T

    def margins(
        self, left: slice, right: slice, min_cosine: float, risk: float
    ) -> np.ndarray:
        """Bound how far an estimate can fall below ``min_cosine`` when the true similarity meets that threshold.

        Each bound fails with probability at most ``risk``.
        """
        code_error = self.code_errors[left, None] * math.sqrt(1 - min_cosine**2)
        rounding_error = np.outer(
            np.linalg.norm(self.corners[left], axis=1), self.rounding_errors[right]
        )
        return math.sqrt(2 * math.log(2 / risk)) * (code_error + rounding_error) + 1e-4


class Quantiser:
    """Encode fixed-dimension vectors in at least ``min_bits`` bits. The same arguments give the same rotation."""

    def __init__(self, dimension: int, min_bits: int, seed: int) -> None:
        self.dimension = dimension
        self.bits = 64 * math.ceil(max(dimension, min_bits) / 64)
        rng = np.random.default_rng([seed, dimension])
        basis, upper_triangular = np.linalg.qr(
            rng.standard_normal((self.bits, dimension))
        )
        self._rotation = (basis * np.sign(np.diag(upper_triangular))).astype(np.float32)
        self._dither = rng.random(dimension)
        scalar_fields = [(name, "<f4") for name in ("correction", "lowest", "step")]
        packed_fields = [
            ("signs", "u1", (self.bits // 8,)),
            ("levels", "u1", ((dimension + 1) // 2,)),
        ]
        self.code_type = np.dtype(scalar_fields + packed_fields)

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        codes = np.zeros(len(unit_vectors), self.code_type)
        rotated = unit_vectors @ self._rotation.T
        codes["signs"] = np.packbits(rotated > 0, axis=1)
        codes["correction"] = np.abs(rotated).sum(axis=1) / math.sqrt(self.bits)
        min_values = unit_vectors.min(axis=1)
        step = np.maximum(np.ptp(unit_vectors, axis=1) / _LEVELS, 1e-12)
        levels = np.minimum(
            (unit_vectors - min_values[:, None]) / step[:, None] + self._dither, _LEVELS
        ).astype(np.uint8)
        levels = np.pad(levels, [(0, 0), (0, self.dimension % 2)])
        codes["lowest"], codes["step"], codes["levels"] = (
            min_values,
            step,
            levels[:, ::2] << 4 | levels[:, 1::2],
        )
        return codes

    def decode(self, codes: np.ndarray) -> DecodedVectors:
        signs = np.unpackbits(codes["signs"], axis=1)
        correction = codes["correction"]
        corners = (
            (2 * signs.astype(np.float32) - 1)
            @ self._rotation
            / (math.sqrt(self.bits) * correction[:, None])
        )
        code_errors = np.sqrt(np.maximum(1 / correction**2 - 1, 0) / (self.bits - 1))
        levels = np.stack(np.divmod(codes["levels"], 16), axis=2).reshape(
            len(codes), -1
        )[:, : self.dimension]
        dequantised = codes["lowest"][:, None] + codes["step"][:, None] * levels
        return DecodedVectors(
            signs, corners, code_errors, dequantised, codes["step"] / 2
        )
