"""Weighted sets of word shingles and their DartMinHash signatures (Christiani, 2020).

Each element defines a (weight, rank) plane containing pseudorandom points, called darts, at unit
density. A dart hits a set if its weight coordinate is below the element's weight in that set. Each
dart is hashed to one signature coordinate, which keeps the lowest-ranked hit. The probability that
two signatures collide in a coordinate equals the weighted Jaccard similarity of their sets.

Only darts up to a small rank need to be generated, so a signature of k coordinates costs about
k log k steps plus one per element, whereas standard MinHash costs k per element.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from newsloom.llm import batches
from newsloom.llm.words import GOLDEN_RATIO_64, Words, hash_windows, mix64, salt_hashes

# CDF of a Poisson distribution with mean 1, scaled to 53 bits.
_POISSON_CDF = np.cumsum(
    [2**53 / math.e / math.factorial(n) for n in range(16)]
).astype(np.uint64)
_DART_BATCH_SIZE = 2**16


@dataclass
class WeightedSets:
    """Weighted sets in flat arrays, where set `s` occupies the slice `bounds[s]:bounds[s + 1]`."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Array) -> "WeightedSets":
        """Decode rows of sorted 64-bit elements, weighting each element by 1 + ln(count)."""
        data, byte_bounds = batches.flatten_bytes(packed)
        elements = data.view("<u8")
        bounds = byte_bounds // 8
        is_run_start = np.append(batches.is_run_start(elements), True)
        is_run_start[bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        weights = 1 + np.log(np.diff(run_starts))
        return cls(
            elements[run_starts[:-1]], weights, np.searchsorted(run_starts, bounds)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, key: slice) -> "WeightedSets":
        bounds = self.bounds[key.start : key.stop + 1]
        span = slice(bounds[0], bounds[-1])
        return WeightedSets(self.elements[span], self.weights[span], bounds - bounds[0])

    def set_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def totals(self) -> np.ndarray:
        return np.bincount(self.set_numbers(), self.weights, len(self))


def shingle_sets(texts: pa.Array, width: int) -> WeightedSets:
    """Return each text's shingles of `width` lowercased words, weighted by 1 + ln(count)."""
    return WeightedSets.unpack(packed_shingles(texts, width))


def packed_shingles(texts: pa.Array, width: int) -> pa.Array:
    """Return the sorted hashes of each text's shingles of `width` lowercased words, as bytes.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = Words.lower_cased(texts)
    # Zero-pad each text so that a short one still fills a whole shingle.
    offsets = batches.sizes_to_offsets(words.counts + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[batches.concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = hash_windows(padded, width)[batches.concat_ranges(offsets[:-1], counts)]

    bounds = batches.sizes_to_offsets(counts)
    for text_shingles in np.split(shingles, bounds[1:-1]):
        text_shingles.sort()
    return batches.to_binary_array(
        8 * bounds, shingles.astype("<u8", copy=False).view(np.uint8)
    )


def dart_minhash(sets: WeightedSets, n_coordinates: int) -> np.ndarray:
    """Compute one signature row of dart fingerprints per set. Empty sets get all zeros."""
    # Usually enough darts to fill every coordinate; incomplete sets are retried with twice as many.
    n_darts = n_coordinates * (math.log(n_coordinates) + 2)
    signatures = np.zeros((len(sets), n_coordinates), np.uint64)
    for chunk in batches.slice_by_size(
        np.diff(sets.bounds) + int(n_darts), _DART_BATCH_SIZE
    ):
        _fill_signatures(sets[chunk], n_darts, signatures[chunk])
    return signatures


def _fill_signatures(
    sets: WeightedSets, n_darts: float, signatures: np.ndarray
) -> None:
    n_coordinates = signatures.shape[1]
    set_idx = sets.set_numbers()
    totals = sets.totals()
    min_ranks = np.full(signatures.size, np.inf)
    pending = np.arange(len(set_idx))
    while len(pending):
        for chunk in np.array_split(
            pending, math.ceil(len(pending) / _DART_BATCH_SIZE)
        ):
            max_ranks = n_darts / totals[set_idx[chunk]]
            hit, darts, ranks = _generate_darts(
                sets.elements[chunk], sets.weights[chunk], max_ranks
            )
            coordinates = ((mix64(darts) >> 32) * n_coordinates >> 32).astype(np.int64)
            flat_idx = set_idx[chunk[hit]] * n_coordinates + coordinates
            np.minimum.at(min_ranks, flat_idx, ranks)
            is_min = min_ranks[flat_idx] == ranks
            signatures.flat[flat_idx[is_min]] = darts[is_min]
        is_incomplete = np.isinf(min_ranks).reshape(signatures.shape).any(axis=1)
        pending = np.flatnonzero(is_incomplete[set_idx])
        n_darts = 2 * n_darts


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (element index, fingerprint, rank) for darts below each element's weight and max rank.

    Region v covers the weights from 2**v - 1 to 2**(v + 1) - 1. It is divided along the rank axis
    into unit areas, each containing a Poisson-distributed number of darts.
    """
    element_idx, region = batches.expand_segments(
        np.ceil(np.log2(1 + weights)).astype(np.int64)
    )
    width = (1 << region).astype(np.float64)
    strip, level = batches.expand_segments(
        np.ceil(max_ranks[element_idx] * width).astype(np.int64)
    )
    area_hashes = salt_hashes(salt_hashes(elements[element_idx], region)[strip], level)
    area_idx, dart_idx = batches.expand_segments(
        np.searchsorted(_POISSON_CDF, area_hashes >> 11)
    )
    darts = salt_hashes(area_hashes[area_idx], dart_idx)

    strip = strip[area_idx]
    element_idx = element_idx[strip]
    width = width[strip]
    ranks = (level[area_idx] + (darts >> 32) / 2**32) / width
    dart_weights = width - 1 + width * (darts.astype(np.uint32) / 2**32)
    hits = np.flatnonzero(
        (dart_weights < weights[element_idx]) & (ranks < max_ranks[element_idx])
    )
    return element_idx[hits], darts[hits], ranks[hits]


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per signature and band. Signatures that agree on a band share its key."""
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(signatures), 1))
    for coordinates in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = mix64(keys * GOLDEN_RATIO_64 + coordinates)
    return keys.view(np.int64)
