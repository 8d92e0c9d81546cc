"""Segments out-of-vocabulary runs of Thai text into words with a character n-gram model.

The model estimates the probability of the next character, or of the end of the word, given the
preceding characters in the word. Dynamic programming then finds the most probable segmentation
(Teahan et al., 2000). It handles unseen words and has no maximum word length.

The model combines two views of a word. The shape view maps all consonants to one class and captures
syllable structure even with little data. The letter view captures common character combinations.
"""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    arrow_udf,
    col,
    posexplode,
    regexp_replace,
    reverse,
    split,
    translate,
)

from newsloom.operators.language.segment import Segmenter
from newsloom.runtime import broadcast_model

THAI = "[\u0e01-\u0e4e]"
# Marks the start and end of each word. Words never contain spaces.
BOUNDARY_MARKER = " "
# How often the character `next` follows `context` across the distinct words, for each `view`.
NGRAM_COUNTS_SCHEMA = "view int, context string, next string, n_uses bigint"

# The shape view maps each of these Thai classes to one character, and non-Thai characters to "a".
_CONSONANTS = "".join(map(chr, range(0x0E01, 0x0E2F)))
_TONE_MARKS = "".join(map(chr, range(0x0E48, 0x0E4C)))
_CHAR_CLASS_MAP = {
    char: chars[0] for chars in (_CONSONANTS, _TONE_MARKS) for char in chars
}

# Counts are hashed into a prime number of slots, which caps the model at 140 MB for any corpus.
_N_HASH_BUCKETS = 8_388_593
_CONTEXT_FACTOR = 1_000_003
_NEXT_FACTOR = 7_654_321
_UNSEEN_PROBABILITY = 0.01
_CHARS_PER_BATCH = 2**16


class NgramView(NamedTuple):
    """A view's context length in characters and its weight in the combined score."""

    order: int
    weight: float


SHAPES, LETTERS = VIEWS = NgramView(7, 1.0), NgramView(2, 0.25)


def encode_views(word: Column) -> Column:
    """Return an array with the encoding of `word` for each of `VIEWS`."""
    masked = regexp_replace(word, f"(?s)(?!{THAI}).", "a")
    return array(
        translate(masked, "".join(_CHAR_CLASS_MAP), "".join(_CHAR_CLASS_MAP.values())),
        word,
    )


def _to_char_classes(codes: np.ndarray) -> np.ndarray:
    thai = np.array(
        [
            ord(_CHAR_CLASS_MAP.get(chr(code), chr(code)))
            for code in range(0x0E01, 0x0E4F)
        ]
    )
    is_thai = (codes >= 0x0E01) & (codes <= 0x0E4E)
    return np.where(is_thai, thai.take(codes - 0x0E01, mode="clip"), ord("a"))


class BoundarySegmenter(Segmenter):
    """Segments by `terms`, then splits unmatched tokens containing Thai with an n-gram model.

    Tokens are split without exploding rows, and each distinct token is split only once per batch.
    """

    def __init__(self, terms: DataFrame, ngram_counts: DataFrame) -> None:
        super().__init__(terms)
        self._model = broadcast_model(
            terms.sparkSession, CharNgramModel.of(ngram_counts)
        )

    def segment(
        self,
        docs: DataFrame,
        text: str = "body",
        output: str = "tokens",
        split_blank: bool = False,
    ) -> DataFrame:
        model = self._model

        @arrow_udf("array<string>")
        def split_unknown_tokens(documents: pa.Array, terms: pa.Array) -> pa.Array:
            tokens = documents.flatten()
            is_unknown = pc.and_(
                pc.equal(terms.flatten(), ""), pc.match_substring_regex(tokens, THAI)
            ).to_numpy(zero_copy_only=False)
            runs = tokens.filter(is_unknown).dictionary_encode()
            unsplit = pa.ListArray.from_arrays(
                np.arange(len(tokens) + 1, dtype=np.int32), tokens
            )
            split_runs = pa.array(
                model.value.cut(runs.dictionary.to_pylist()), unsplit.type
            )
            indices = np.arange(len(tokens))
            indices[is_unknown] = len(tokens) + runs.indices.to_numpy()
            words = pa.concat_arrays([unsplit, split_runs]).take(indices)
            bounds = np.append(
                0, documents.value_lengths().fill_null(0).to_numpy().cumsum()
            )
            offsets = words.offsets.take(bounds)
            return pa.ListArray.from_arrays(
                offsets, words.values, mask=documents.is_null()
            )

        terms_col = f"{output}_terms"
        matched = self.segment_with_terms(docs, text, output, terms_col, split_blank)
        # Mark the UDF nondeterministic so that filter pushdown does not rerun the segmentation.
        words = split_unknown_tokens.asNondeterministic()(output, terms_col)
        return matched.withColumn(output, words).drop(terms_col)


class CharNgramModel:
    """Stores the n-gram count and the total and distinct successor counts per used hash slot."""

    def __init__(self, slots: np.ndarray, counts: np.ndarray) -> None:
        # Append a sentinel slot that represents all unused slots.
        self._slots = np.append(slots, _N_HASH_BUCKETS).astype(np.int32)
        self._uses, self._followers, self._kinds = np.pad(
            counts, ((0, 0), (0, 1))
        ).astype("f")

    @classmethod
    def of(cls, ngram_counts: DataFrame) -> CharNgramModel:
        def update_hash(acc: Column, char: Column, factor: int) -> Column:
            return (acc * factor + F.ascii(char)) % _N_HASH_BUCKETS

        rev_chars = array_remove(split(reverse("context"), ""), "")
        seed = (col("view") + 1).cast("bigint")
        context = aggregate(
            rev_chars, seed, lambda acc, c: update_hash(acc, c, _CONTEXT_FACTOR)
        )
        slots = array(update_hash(context, col("next"), _NEXT_FACTOR), context)
        n_uses = col("n_uses")
        is_context = col("is_context")
        hashed = (
            ngram_counts.select("n_uses", posexplode(slots).alias("is_context", "slot"))
            .groupBy("slot")
            .agg(
                F.sum(n_uses * (1 - is_context)),
                F.sum(n_uses * is_context),
                F.sum(is_context),
            )
        )
        slots, *counts = (
            column.to_numpy() for column in hashed.toArrow().sort_by("slot").columns
        )
        return cls(slots, np.stack(counts))

    def cut(self, runs: list[str]) -> list[list[str]]:
        """Return the most probable segmentation of each run. Runs must be non-empty."""
        lengths = np.fromiter(map(len, runs), np.int64, len(runs))
        longest_first = np.argsort(-lengths)
        words = [[] for _ in runs]
        batch_ids = lengths[longest_first].cumsum() // _CHARS_PER_BATCH
        for batch_id in np.unique(batch_ids):
            run_ids = longest_first[batch_ids == batch_id]
            text = "".join(runs[i] for i in run_ids)
            starts = self._word_starts(text, lengths[run_ids]).tolist()
            word_run_ids = run_ids.repeat(lengths[run_ids])[starts]
            for run_id, start, end in zip(
                word_run_ids, starts, [*starts[1:], len(text)]
            ):
                words[run_id].append(text[start:end])
        return words

    def _word_starts(self, text: str, lengths: np.ndarray) -> np.ndarray:
        """Find word start offsets by Viterbi decoding, vectorized over all runs in `text`.

        `lengths` must be in descending order. Each state is the length of the current partial word,
        and the last state also covers all longer lengths.
        """
        codes = np.frombuffer(
            f"{text}{BOUNDARY_MARKER}".encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        char_costs, end_costs = self._costs(0, _to_char_classes(codes)) + self._costs(
            1, codes
        )
        marks = [
            ord(char)
            for char in set(text)
            if unicodedata.category(char).startswith("M")
        ]
        run_starts = lengths.cumsum() - lengths
        cannot_start = np.isin(codes, marks)
        cannot_start[run_starts] = False
        char_costs[0, cannot_start] = np.inf

        costs = np.full((len(char_costs) - 1, len(lengths)), np.inf)
        best_costs = np.zeros(len(lengths))
        starts = np.zeros(costs.shape, np.int64)
        backpointers = np.zeros(len(codes), np.int64)
        for step, n_runs in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            pos = run_starts[:n_runs] + step
            costs = (
                np.vstack([best_costs[:n_runs], costs[:, :n_runs]]) + char_costs[:, pos]
            )
            starts = np.vstack([pos, starts[:, :n_runs]])
            starts[-2] = np.where(costs[-1] < costs[-2], starts[-1], starts[-2])
            costs[-2] = costs[-2:].min(axis=0)
            costs, starts = costs[:-1], starts[:-1]
            total_costs = costs + end_costs[1:, pos + 1]
            best = total_costs.argmin(axis=0), np.arange(n_runs)
            best_costs, backpointers[pos + 1] = total_costs[best], starts[best]

        is_start = np.zeros(len(codes), bool)
        pos = run_starts + lengths
        is_start[run_starts] = True
        while len(pos := backpointers[pos][~is_start[backpointers[pos]]]):
            is_start[pos] = True
        return np.flatnonzero(is_start)

    def _costs(self, view_id: int, codes: np.ndarray) -> np.ndarray:
        """Return the character and end-of-word costs at each position, by partial word length."""
        view = VIEWS[view_id]
        next_codes = np.stack([codes, np.full_like(codes, ord(BOUNDARY_MARKER))])
        context = np.full_like(codes, view_id + 1)
        by_length = []
        probs = self._blend(context, next_codes, _UNSEEN_PROBABILITY)
        for length in range(view.order):
            start_context = (
                context * _CONTEXT_FACTOR + ord(BOUNDARY_MARKER)
            ) % _N_HASH_BUCKETS
            by_length.append(self._blend(start_context, next_codes, probs))
            context = (
                context * _CONTEXT_FACTOR + np.roll(codes, length + 1)
            ) % _N_HASH_BUCKETS
            probs = self._blend(context, next_codes, probs)
        by_length += [probs] * (SHAPES.order + 1 - view.order)
        return -view.weight * np.log(np.stack(by_length, axis=1))

    def _blend(
        self,
        context: np.ndarray,
        next_codes: np.ndarray,
        backoff_probs: np.ndarray | float,
    ) -> np.ndarray:
        """Apply Witten-Bell smoothing: contexts with more distinct successors get less weight."""
        indices = self._places(context)
        n_distinct = np.maximum(self._kinds[indices], 1, dtype=np.float64)
        counts = self._uses[
            self._places((context * _NEXT_FACTOR + next_codes) % _N_HASH_BUCKETS)
        ]
        totals = self._followers[indices]
        return (np.minimum(counts, totals) + n_distinct * backoff_probs) / (
            totals + n_distinct
        )

    def _places(self, slots: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._slots, slots.astype(np.int32))
        return np.where(self._slots[indices] == slots, indices, -1)
