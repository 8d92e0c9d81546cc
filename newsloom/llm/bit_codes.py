"""One-bit quantization of randomly rotated vectors, with error bounds (RaBitQ; Gao and Long, 2024).

Each vector's residual from its cell centroid is randomly rotated and encoded as one sign bit per
dimension. Together with two scalars, the residual's norm and its cosine with the sign vector, the
code gives an unbiased estimate of any inner product. The estimation error has a known standard
deviation, because the rotation makes it independent of the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_CELLS = 256

_LLOYD_STEPS = 6
# Lookup table from a byte value to its eight signs.
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
_ROUNDING_TOLERANCE = 1e-12


class QuantizedVectors(NamedTuple):
    """The cell id, packed sign bits and scalar correction factors of each vector."""

    cell: np.ndarray
    bits: np.ndarray
    length: np.ndarray
    cosine: np.ndarray
    centre_product: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    """RaBitQ quantizer.

    `rotation` also pads to a multiple of 64 dimensions. `centres` are mean-centred and rotated.
    """

    mean: np.ndarray
    rotation: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> Quantizer:
        """Draw a random rotation and fit the cell centroids by k-means on a non-empty `sample`."""
        rng = np.random.default_rng(seed)
        dim = sample.shape[1]
        rotation = np.linalg.qr(rng.standard_normal((-(-dim // 64) * 64, dim)))[0].T
        mean = sample.mean(axis=0)
        points = (sample - mean) @ rotation
        n_cells = min(math.isqrt(len(points) // 4) + 1, MAX_CELLS)
        centroids = rng.choice(points, n_cells, replace=False)
        for _ in range(_LLOYD_STEPS):
            cells = _squared_distances(centroids, points).argmin(axis=0)
            membership = np.unique(cells)[:, None] == cells
            centroids = membership @ points / membership.sum(axis=1, keepdims=True)
        return cls(mean, rotation, centroids)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.rotation

    def encode(self, vectors: np.ndarray) -> QuantizedVectors:
        points = self.rotate(vectors)
        cell = _squared_distances(self.centres, points).argmin(axis=0)
        residuals = points - self.centres[cell]
        signs = np.where(residuals > 0, 1.0, -1.0)
        norm = np.linalg.norm(residuals, axis=1)
        sign_projection = np.abs(residuals).sum(axis=1) / math.sqrt(points.shape[1])
        cosine = np.divide(
            sign_projection, norm, out=np.ones_like(norm), where=norm > 0
        )
        centre_product = (signs * self.centres[cell]).sum(axis=1)
        return QuantizedVectors(
            cell, np.packbits(signs > 0, axis=1), norm, cosine, centre_product
        )

    def gaps(
        self, queries: np.ndarray, cells: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Lower-bound each query's distance to any vector within `radii` of the cell centroids."""
        centroids = self.centres[cells] @ self.rotation.T + self.mean
        centroid_dists = np.sqrt(np.maximum(_squared_distances(centroids, queries), 0))
        return (centroid_dists - radii[:, None]).min(axis=0)

    def lower_bounds(
        self, codes: QuantizedVectors, queries: np.ndarray, z_score: float
    ) -> np.ndarray:
        """Lower-bound the squared distances from `codes` (rows) to a few `queries` (columns).

        Each bound is the estimate minus `z_score` standard deviations of its error.
        """
        points = self.rotate(queries)
        n_bits = self.rotation.shape[1]
        bounds = np.zeros((len(codes.bits), len(points)))
        if math.isinf(z_score):
            return bounds
        # Look up the inner product with the signs byte by byte to avoid unpacking the codes.
        for i, byte in enumerate(codes.bits.T):
            bounds += (_SIGNS @ points[:, 8 * i : 8 * i + 8].T).take(byte, axis=0)
        bounds -= codes.centre_product[:, None]
        bounds *= (-2 * codes.length / codes.cosine / math.sqrt(n_bits))[:, None]

        centroid_sq_dists = _squared_distances(self.centres, points)
        bounds += centroid_sq_dists[codes.cell]
        bounds += np.square(codes.length)[:, None]
        error_std = np.sqrt(np.maximum(codes.cosine**-2 - 1, 0) / (n_bits - 1))
        errors = np.sqrt(np.maximum(centroid_sq_dists, 0))[codes.cell]
        errors *= (2 * z_score * error_std * codes.length)[:, None]
        return np.subtract(bounds, errors, out=bounds)


def _squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances from inner products, biased low to cover rounding error."""
    distances = -2 * rows @ columns.T
    distances += (1 - _ROUNDING_TOLERANCE) * np.einsum("ij,ij->i", rows, rows)[:, None]
    distances += (1 - _ROUNDING_TOLERANCE) * np.einsum("ij,ij->i", columns, columns)
    return distances
