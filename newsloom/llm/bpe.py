"""Byte-level BPE encoding and decoding with the tokenizers library, one Arrow batch at a time.

The library's model works on characters, so each byte is mapped to a printable character. The
vocabulary and merges are derived from a ranks file. Decoding reverses the mapping and concatenates
all bytes of a text before reading them as UTF-8, because a token may end mid-character.
There is no shuffle, and only the vocabulary is broadcast.
"""

import base64
import functools
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from newsloom.llm import batches
from newsloom.llm.corpus import sanitize_text, with_computed
from newsloom.llm.words import byte_mask
from newsloom.runtime import broadcast_model

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Printable Latin-1 bytes map to themselves; the rest map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_TO_CHAR = {byte: byte for byte in _PRINTABLE} | dict(
    zip(_UNPRINTABLE, range(256, 512))
)
CHAR_TO_BYTE = {char: byte for byte, char in BYTE_TO_CHAR.items()}

# UTF-8 lead bytes that never start a whitespace character.
_STARTS_VISIBLE = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)
_SLICE_BYTES = 2**20
_WORDS_PER_CALL = 1024
_MAX_CACHE_BYTES = 12 * 2**20

_IDS_SCHEMA = "token_ids array<int>"
_OFFSETS_SCHEMA = "token_starts array<int>, token_ends array<int>"
_BYTES_SCHEMA = "decoded_bytes binary"


@dataclass
class ByteBpe:
    """A tokenizer serialized in the tokenizers library's JSON format, loaded once per worker."""

    definition: str

    @classmethod
    def from_ranks(cls, path: str | None = None) -> "ByteBpe":
        """Load a file with one base64 token and rank per line, by default from $TOKENIZER_DIR."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANKS)
        fields = file.read_bytes().split()
        ranks = {
            base64.b64decode(token).decode("latin-1").translate(BYTE_TO_CHAR): int(rank)
            for token, rank in zip(fields[::2], fields[1::2], strict=True)
        }
        if not ranks.keys() >= set(map(chr, CHAR_TO_BYTE)):
            raise ValueError(f"{file} lacks a token for some single bytes")
        merges = [
            (token[:split], token[split:])
            for token in sorted(ranks, key=ranks.get)
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())

    @functools.cached_property
    def codec(self) -> "_Codec":
        return _Codec(Tokenizer.from_str(self.definition))


def encode(docs: DataFrame, bpe: ByteBpe, offsets: bool = False) -> DataFrame:
    """Add token_ids, which is empty for null or empty text. Special tokens are treated as text.

    With `offsets`, also add token_starts and token_ends: the code point span of each token, end
    exclusive. A character split across several tokens is included in the span of each.
    """
    if offsets:
        return _apply_codec(
            docs,
            sanitize_text(),
            f"{_IDS_SCHEMA}, {_OFFSETS_SCHEMA}",
            bpe,
            _Codec.ids_and_offsets,
        )
    return _apply_codec(
        docs,
        sanitize_text(),
        _IDS_SCHEMA,
        bpe,
        lambda codec, texts: [codec.encode(texts)],
    )


def decode(df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode the token_ids column, adding decoded_bytes and decoded_text.

    Null lists are treated as empty, and null or unknown ids decode to U+FFFD. If the ids start or
    end mid-character, the bytes are still exact and the text has U+FFFD at that position.
    """
    decoded_df = _apply_codec(
        df, col("token_ids"), _BYTES_SCHEMA, bpe, lambda codec, ids: [codec.decode(ids)]
    )
    text = make_valid_utf8(col("decoded_bytes").cast("string"))
    return decoded_df.withColumn("decoded_text", text)


def encode_and_decode(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Add token_ids and their decoded_bytes in one pass, for round-trip validation."""
    return _apply_codec(
        docs,
        sanitize_text(),
        f"{_IDS_SCHEMA}, {_BYTES_SCHEMA}",
        bpe,
        _Codec.ids_and_bytes,
    )


def _apply_codec(
    df: DataFrame, input_col: Column, schema_ddl: str, bpe: ByteBpe, func
) -> DataFrame:
    broadcast_bpe = broadcast_model(df.sparkSession, ByteBpe(bpe.definition))
    return with_computed(
        df,
        input_col,
        schema_ddl,
        lambda: functools.partial(func, broadcast_bpe.value.codec),
        _SLICE_BYTES,
    )


class _Codec:
    """A loaded tokenizer and its id-to-bytes table. The entry after the last id is U+FFFD."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        vocabulary = tokenizer.get_vocab()
        tokens = ["�".encode()] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            tokens[token_id] = token.translate(CHAR_TO_BYTE).encode("latin-1")
        self._tokens = pa.array(tokens, pa.large_binary())
        data, offsets = batches.flatten_bytes(self._tokens)
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        self._n_bytes = np.diff(offsets)
        self._n_chars = np.diff(batches.sizes_to_offsets(is_char_start)[offsets])
        self._starts_inside = ~is_char_start[offsets[:-1]]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split the texts into words and encode each distinct word once."""
        data, text_offsets = batches.flatten_bytes(texts)
        is_boundary = _starts_word(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = batches.to_binary_array(word_offsets, data).dictionary_encode()
        encoded = self._recall_or_encode(words.dictionary).take(words.indices)
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return batches.to_list_array(offsets, encoded.values)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids, offsets = batches.flatten_lists(token_ids)
        unknown_id = len(self._tokens) - 1
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, byte_offsets = batches.flatten_bytes(self._tokens.take(ids))
        return batches.to_binary_array(byte_offsets[offsets], data)

    def ids_and_bytes(self, texts: pa.Array) -> tuple:
        token_ids = self.encode(texts)
        return token_ids, self.decode(token_ids)

    def ids_and_offsets(self, texts: pa.Array) -> tuple:
        token_ids = self.encode(texts)
        ids, offsets = batches.flatten_lists(token_ids)
        char_offsets = batches.sizes_to_offsets(self._n_chars[ids])
        text_start = np.repeat(char_offsets[offsets[:-1]], np.diff(offsets))
        starts = char_offsets[:-1] - self._starts_inside[ids] - text_start
        ends = char_offsets[1:] - text_start
        return (
            token_ids,
            batches.to_list_array(offsets, starts),
            batches.to_list_array(offsets, ends),
        )

    def _recall_or_encode(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, caching them until the worker's cache is full."""
        indices = pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        is_new = indices < 0
        indices[is_new] = len(self._known_words) + np.arange(is_new.sum())
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(words.filter(is_new))]
        )
        if self._known_words.nbytes + ids.nbytes < _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays(
                [self._known_words, words.filter(is_new)]
            )
            self._known_ids = ids
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating them where no token changes, as long strings are faster."""
        data, word_offsets = batches.flatten_bytes(words)
        is_boundary = ~_starts_word(data)[word_offsets]
        is_boundary[:-1] |= np.diff(word_offsets) < 2
        is_boundary[::_WORDS_PER_CALL] = True
        id_chunks = [np.zeros(0, np.int32)]
        for chunk in batches.to_binary_array(
            word_offsets[is_boundary], data
        ).to_pylist():
            (encoding,) = self._tokenizer.encode_batch_fast([chunk.decode()])
            id_chunks.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_chunks)
        token_offsets = batches.sizes_to_offsets(self._n_bytes[ids])
        return batches.to_list_array(np.searchsorted(token_offsets, word_offsets), ids)


def _starts_word(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by a visible character, with an extra entry for the end.

    The pre-tokenizer regex always starts a new match there, regardless of the preceding text.
    """
    starts = np.zeros(len(data) + 1, bool)
    starts[:-2] = (data[:-1] == 0x20) & byte_mask(data[1:], _STARTS_VISIBLE)
    return starts
