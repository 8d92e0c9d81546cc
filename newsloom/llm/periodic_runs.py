"""Detects and collapses periodic runs, i.e. consecutive repeats of a word sequence in a text.

Each block size b = 1, 2, 4, ... covers periods from b to 2b - 1. The text is split into blocks of
b words, and an exact convolution finds each block's occurrences in the following window. A run of
period q contains several consecutive blocks that all repeat at distance q. Each such chain is a
seed that is extended, by less than one block on either side, to the full run.

A text of n words takes O(n * log(n) ** 2) time regardless of its content. Texts are processed in
batches within their input partitions, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from newsloom.llm import batches, ntt
from newsloom.llm.corpus import sanitize_text, with_computed
from newsloom.llm.words import NOT_SPACE, Words

_COLUMNS = """n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
    collapsed string"""
# Sized so that the transforms fit in the CPU cache.
_WORDS_PER_BATCH = 2**14


@dataclass(frozen=True)
class PeriodicRuns:
    """Detects runs with at least `min_words` words and `min_repeats` repeats of the minimal period.

    A run extends in both directions until a word breaks the period. Runs may overlap and nest.
    Words are split on ASCII whitespace and compared exactly.
    """

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 4:
            raise ValueError("a run must repeat its period at least 4 times")

    def collapse(self, docs: DataFrame) -> DataFrame:
        """Add the n_words, runs and collapsed columns.

        runs lists each run's start (0-based word index), length and period, sorted by start and
        then period. collapsed drops the words of each run after its first period and joins the
        remaining words with single spaces. Null or blank text has no words or runs and collapses to
        an empty string. Rows are processed independently, so duplicates get identical results.
        """
        return with_computed(
            docs, sanitize_text(), _COLUMNS, lambda: self._collapse_texts
        )

    def _collapse_texts(self, texts: pa.Array) -> tuple:
        words = Words.of(texts, NOT_SPACE)
        word_ids, vocabulary = words.numbered()
        starts, ends, periods = self.find(word_ids, words.bounds)

        run_offsets = np.searchsorted(starts, words.bounds)
        relative_starts = starts - np.repeat(words.bounds[:-1], np.diff(run_offsets))
        fields = {"start": relative_starts, "length": ends - starts, "period": periods}
        runs = pa.StructArray.from_arrays(list(fields.values()), list(fields))

        n_boundaries = len(word_ids) + 1
        coverage_deltas = np.bincount(
            starts + periods, None, n_boundaries
        ) - np.bincount(ends, None, n_boundaries)
        retained_idx = np.flatnonzero(np.cumsum(coverage_deltas)[:-1] == 0)
        words_by_text = batches.to_list_array(
            np.searchsorted(retained_idx, words.bounds),
            vocabulary.take(word_ids[retained_idx]),
        )
        return (
            words.counts,
            batches.to_list_array(run_offsets, runs),
            pc.binary_join(words_by_text, " "),
        )

    def find(self, word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return run starts, ends and periods as three rows, for texts delimited by `offsets`."""
        runs, block_size = np.zeros((3, 0), np.int64), 1
        while self._shortest(block_size) <= np.diff(offsets).max(initial=0):
            seeds = self._chains(word_ids, offsets, block_size)
            # Skip seeds inside a run with a shorter period, as their period is a multiple of it.
            candidates = _extend_seeds(
                word_ids,
                offsets,
                seeds[:, ~_is_covered_by_runs(seeds, runs)],
                block_size,
            )
            starts, ends, periods = candidates
            runs = np.hstack(
                [runs, candidates[:, ends - starts >= self._shortest(periods)]]
            )
            runs = runs[:, np.lexsort(runs[[2, 0]])]
            block_size = 2 * block_size
        return runs

    def _chains(
        self, word_ids: np.ndarray, offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Return seeds spanning consecutive blocks with one period, through the last one's repeat."""
        text_lengths = np.diff(offsets)
        text_idx, block_idx = batches.expand_segments(
            (text_lengths >= self._shortest(block_size))
            * (text_lengths // block_size - 1)
        )
        block_starts = offsets[text_idx] + block_size * block_idx
        steps = np.arange(3 * block_size)[:, None]
        matches = np.empty((block_size, len(block_starts)), bool)
        for batch_slice in batches.slice_by_size(
            np.full(len(block_starts), block_size), _WORDS_PER_BATCH
        ):
            segments = word_ids.take(block_starts[batch_slice] + steps, mode="clip")
            matches[:, batch_slice] = ntt.find_occurrences(
                segments[:block_size], segments[block_size:]
            )

        match_offsets, col_idx = matches.nonzero()
        starts = block_starts[col_idx]
        periods = block_size + match_offsets
        in_bounds = starts + periods + block_size <= offsets[text_idx[col_idx] + 1]
        starts = starts[in_bounds]
        periods = periods[in_bounds]
        is_chain_start = batches.is_run_start(periods) | (
            np.diff(starts, prepend=0) != block_size
        )
        ends = starts + periods + block_size
        chains = np.stack(
            [
                starts[is_chain_start],
                ends[np.roll(is_chain_start, -1)],
                periods[is_chain_start],
            ]
        )
        starts, ends, periods = chains
        return chains[
            :, ends - starts + 2 * (block_size - 1) >= self._shortest(periods)
        ]

    def _shortest(self, period: int | np.ndarray) -> int | np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * period)


def most_repeated_run(runs: Column | str) -> Column:
    """Return the first run with the highest length-to-period ratio, or null if there are none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def _is_covered_by_runs(seeds: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Return whether each seed is contained in a run. `runs` must be sorted by start."""
    max_ends = np.maximum.accumulate(np.append(0, runs[1]))
    return max_ends[np.searchsorted(runs[0], seeds[0], "right")] >= seeds[1]


def _extend_seeds(
    word_ids: np.ndarray, offsets: np.ndarray, seeds: np.ndarray, block_size: int
) -> np.ndarray:
    """Extend each seed while its period holds, which is less than one block on either side."""
    starts, ends, periods = seeds
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    steps = np.arange(block_size)[:, None]

    def count_leading_matches(
        positions: np.ndarray, shifts: np.ndarray, max_steps: np.ndarray
    ) -> np.ndarray:
        matches = word_ids.take(positions, mode="clip") == word_ids.take(
            positions + shifts, mode="clip"
        )
        return np.logical_and.accumulate(matches & (steps < max_steps)).sum(axis=0)

    left_extension = count_leading_matches(
        starts - 1 - steps, periods, starts - offsets[text_idx]
    )
    right_extension = count_leading_matches(
        ends + steps, -periods, offsets[text_idx + 1] - ends
    )
    return np.stack([starts - left_extension, ends + right_extension, periods])
