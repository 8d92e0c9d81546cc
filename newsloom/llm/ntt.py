"""Batched exact pattern matching using the number-theoretic transform (NTT).

A block p matches a window w at offset d if sum((w[d + j] - p[j]) ** 2) is zero. This expands to
two sums of squares minus twice a cross-correlation, which one convolution gives for all d. The sum
is computed modulo primes whose product exceeds its maximum possible value, so there is no rounding
error, and a sum that is zero modulo every prime is exactly zero.
"""

import numpy as np

# Primes of the form k * 2 ** 26 + 1, each with a generator of its multiplicative group.
PRIMES = ((2013265921, 31), (1811939329, 13), (469762049, 3))
MAX_SIZE = 2**26


def find_occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets (rows) at which each block (column) matches its window.

    Values range from 0 to 2 ** 31. The block length must be a power of two, and each window must be
    twice as long. Offsets range from 0 to the block length minus one.
    """
    if len(windows) > MAX_SIZE:
        raise ValueError(f"a window has at most {MAX_SIZE} values, not {len(windows)}")
    max_sum = len(blocks) * int(max(blocks.max(), windows.max())) ** 2
    matches = np.ones(blocks.shape, bool)
    candidate_cols = slice(None)
    modulus = 1
    for prime, generator in PRIMES:
        field = _PrimeField(prime, generator)
        sums = field.squared_differences(
            blocks[:, candidate_cols], windows[:, candidate_cols]
        )
        matches[:, candidate_cols] &= sums == 0
        candidate_cols = np.flatnonzero(matches.any(axis=0))
        modulus = modulus * prime
        if modulus > max_sum or not len(candidate_cols):
            break
    return matches


class _PrimeField:
    """Column-wise arithmetic on uint64 matrices, modulo a prime below 2 ** 31."""

    def __init__(self, prime: int, generator: int) -> None:
        self._prime, self._generator = prime, generator

    def squared_differences(
        self, blocks: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Return the sum of squared differences between block and window, one row per offset."""
        length, prime = len(blocks), self._prime
        blocks, windows = (
            self._reduce(x.astype(np.uint64, "C")) for x in (blocks, windows)
        )
        squares = self._reduce(windows * windows)
        prefix_sums = np.cumsum(squares, axis=0) - squares
        sums = (
            prefix_sums[length:]
            - prefix_sums[:length]
            + self._reduce(blocks * blocks).sum(axis=0)
        )
        kernels = np.concatenate([blocks[::-1], np.zeros_like(blocks)])
        correlations = self._convolve(kernels, windows)[length - 1 : -1]
        return self._reduce(sums + 2 * (prime - correlations))

    def _convolve(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the cyclic convolution. Both inputs are overwritten by their transforms."""
        size, prime = len(left), self._prime
        root = pow(self._generator, (prime - 1) // size, prime)
        powers, inverse_powers = (
            self._powers(pow(root, sign, prime), size // 2) for sign in (1, -1)
        )
        spectrum = self._reduce(
            self._forward(left, powers) * self._forward(right, powers)
        )
        return self._reduce(
            self._inverse(spectrum, inverse_powers) * pow(size, -1, prime)
        )

    def _forward(self, values: np.ndarray, powers: np.ndarray) -> np.ndarray:
        """Apply Gentleman-Sande butterflies in place, leaving the result in bit-reversed order."""
        for low, high, twiddles in reversed(_butterfly_stages(values, powers)):
            difference = (low + self._prime - high) * twiddles
            self._wrap(low + high, low)
            high[...] = self._reduce(difference)
        return values

    def _inverse(self, values: np.ndarray, powers: np.ndarray) -> np.ndarray:
        """Apply Cooley-Tukey butterflies in place to input in bit-reversed order."""
        for low, high, twiddles in _butterfly_stages(values, powers):
            twiddled = self._reduce(high * twiddles)
            self._wrap(low + self._prime - twiddled, high)
            self._wrap(low + twiddled, low)
        return values

    def _powers(self, base: int, count: int) -> np.ndarray:
        powers = np.ones(1, np.uint64)
        while len(powers) < count:
            next_powers = self._reduce(powers * pow(base, len(powers), self._prime))
            powers = np.concatenate([powers, next_powers])
        return powers

    def _reduce(self, values: np.ndarray) -> np.ndarray:
        """Reduce modulo the prime in place. NumPy's `//` by a constant is far faster than `%`."""
        values -= values // self._prime * self._prime
        return values

    def _wrap(self, values: np.ndarray, out: np.ndarray) -> None:
        """Reduce values below 2 * prime, relying on unsigned wraparound for those below prime."""
        np.minimum(values, values - self._prime, out=out)


def _butterfly_stages(values: np.ndarray, powers: np.ndarray) -> list[tuple]:
    """Return views of both butterfly inputs and the twiddle factors for strides 1, 2, 4, ..."""
    stages, stride = [], 1
    while stride < len(values):
        pairs = values.reshape(-1, 2, stride, values.shape[1])
        stages.append(
            (pairs[:, 0], pairs[:, 1], powers[:: len(powers) // stride, None])
        )
        stride *= 2
    return stages
