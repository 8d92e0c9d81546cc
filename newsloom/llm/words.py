"""Vectorized tokenization and word hashing for text batches, with no per-word Python objects."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    expand_segments,
)

# Lookup tables that flag which bytes are word characters. All non-ASCII bytes are included.
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

# SplitMix64 constants: the increment and the two multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Derive an independent hash from each pair of hash and small integer salt."""
    return mix64(hashes + (salts + 1).astype(np.uint64) * GOLDEN_RATIO_64)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    windows = read_uint64_windows(data)
    sizes = ends - starts
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_spans = np.flatnonzero(sizes > 8)
    span_idx, chunk_idx = expand_segments((sizes[long_spans] - 1) // 8)
    span_idx = long_spans[span_idx]
    offsets = starts[span_idx] + 8 * (chunk_idx + 1)
    tail_chunks = (
        windows[offsets] & _LOW_BYTE_MASKS[np.minimum(ends[span_idx] - offsets, 8)]
    )
    np.add.at(hashes, span_idx, salt_hashes(mix64(tail_chunks), chunk_idx))
    return salt_hashes(hashes, sizes)


def hash_windows(values: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """Hash each sliding window of `width` values, with the values spaced `stride` apart."""
    n_windows = max(len(values) - (width - 1) * stride, 0)
    hashes = values[:n_windows].copy()
    for offset in range(stride, width * stride, stride):
        hashes *= GOLDEN_RATIO_64
        hashes += values[offset : offset + n_windows]
    return mix64(hashes)


def byte_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


@dataclass
class Words:
    """Word `i` is `data[starts[i]:ends[i]]`; text `t` spans words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = ALPHANUMERIC) -> "Words":
        data, text_offsets = flatten_bytes(texts)
        in_word = byte_mask(data, word_bytes)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, in_word, starts, ends, np.searchsorted(starts, text_offsets))

    @classmethod
    def lower_cased(cls, texts: pa.Array) -> "Words":
        return cls.of(pc.utf8_lower(texts))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their indices and the vocabulary."""
        words = to_binary_array(
            sizes_to_offsets(self.ends - self.starts), self.data[self.in_word]
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.cast(
            pa.string()
        )
