"""Builds the suffix array and longest common prefix (LCP) array of one shard in NumPy."""

import numpy as np

from newsloom.llm.batches import is_run_start

# Two ranks and a position are packed into one 63-bit sort key.
_BITS = 21
MAX_SYMBOLS = 2**_BITS - 1
_SYMBOL_BITS = 9
_FIRST_DEPTH = 4
_COMPARISON_BATCH_SIZE = 64


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the rank of every suffix, using prefix doubling (Larsson and Sadakane, 2007).

    Symbols range from 1 to 511. Suffixes that match up to the current depth form a group, whose rank
    is its first position in the suffix array. Each pass sorts only groups with multiple members, by
    the rank of the suffix `depth` positions later, which doubles the depth.
    """
    n = len(symbols)
    if n > MAX_SYMBOLS:
        raise ValueError(f"a shard has at most {MAX_SYMBOLS} symbols, not {n}")
    padded = np.append(symbols, np.zeros(_FIRST_DEPTH, symbols.dtype))
    keys = np.zeros(n, np.int64)
    for offset in range(_FIRST_DEPTH):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + n]

    # Suffix array positions are 1-based so that the empty suffix at the end has the lowest rank.
    ranks = np.zeros(n + 1, np.int32)
    unsorted = np.arange(n)
    positions = np.arange(1, n + 1, dtype=np.int32)
    depth = _FIRST_DEPTH
    while len(unsorted):
        keys <<= _BITS
        keys |= unsorted
        keys.sort()
        unsorted = keys & MAX_SYMBOLS
        keys >>= _BITS
        is_group_start = is_run_start(keys)
        group_ranks = np.maximum.accumulate(positions * is_group_start)
        ranks[unsorted] = group_ranks
        is_tied = ~is_group_start
        is_tied[:-1] |= is_tied[1:]
        tied = np.flatnonzero(is_tied)
        unsorted = unsorted[tied]
        positions = positions[tied]
        keys = group_ranks[tied].astype(np.int64)
        keys <<= _BITS
        keys |= ranks.take(unsorted + depth, mode="clip")
        depth *= 2
    return ranks[:n] - 1


def compute_lcp_array(
    symbols: np.ndarray,
    ranks: np.ndarray,
    run_starts: np.ndarray,
    run_lengths: np.ndarray,
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor, indexed by rank (Kasai et al., 2001).

    Only suffixes in the runs defined by `run_starts` and `run_lengths` are computed; all others are
    0. Advancing one position in a run shortens the LCP by at most one, so the comparison resumes
    from that length. Each step is vectorized across all runs.
    """
    n = len(symbols)
    predecessors = np.empty(n + 1, np.int64)
    predecessors[0], predecessors[ranks + 1] = n, np.arange(n)
    padded = np.append(symbols, np.zeros(_COMPARISON_BATCH_SIZE + 1, symbols.dtype))
    windows = np.lib.stride_tricks.sliding_window_view(padded, _COMPARISON_BATCH_SIZE)

    longest_first = np.argsort(-run_lengths)
    run_starts = run_starts[longest_first]
    run_lengths = run_lengths[longest_first]
    active_run_counts = np.searchsorted(
        -run_lengths, -np.arange(run_lengths.max(initial=0))
    )
    lcp = np.zeros(len(run_starts), np.int64)
    result = np.zeros(n, np.int32)
    for step, n_runs in enumerate(active_run_counts.tolist()):
        suffix_pos = run_starts[:n_runs] + step
        lcp = np.maximum(lcp[:n_runs] - 1, 0)
        rank = ranks[suffix_pos]
        prev_pos = predecessors[rank]
        active = (padded[suffix_pos + lcp] == padded[prev_pos + lcp]).nonzero()[0]
        while len(active):
            n_matched = lcp[active]
            mismatches = (
                windows[suffix_pos[active] + n_matched]
                != windows[prev_pos[active] + n_matched]
            )
            all_match = ~mismatches.any(axis=1)
            lcp[active] = n_matched + np.where(
                all_match, _COMPARISON_BATCH_SIZE, mismatches.argmax(axis=1)
            )
            active = active[all_match]
        result[rank] = lcp
    return result
