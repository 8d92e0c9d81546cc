"""Rejects texts whose statistics are robust multivariate outliers for their language and source.

Two rule-based filters run first: minimum word count and maximum repetition. The texts that pass
are used to fit a minimum covariance determinant (MCD) estimate per language and source, which is
robust as long as outliers make up less than half of the group. Texts far from it are also rejected.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sqrt,
    to_json,
    when,
    xxhash64,
)

from newsloom.llm import batches
from newsloom.llm.corpus import store, sanitize_text, with_computed
from newsloom.llm.mcd import (
    ROWS_PER_PARTITION,
    McdEstimator,
    chi_square_quantile,
    squared_distance,
)
from newsloom.llm.words import (
    NOT_SPACE,
    Words,
    byte_mask,
    hash_spans,
    hash_windows,
    salt_hashes,
)
from newsloom.operators.joins import LookupTable

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
# Fraction of a normally distributed group that falls within the distance threshold.
KEEP_QUANTILE = 0.9999

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_AUXILIARY_STATISTICS = ("n_lines", "n_capitals", "n_echoes")

# Transforms that make the statistics roughly normal, mapped to the minimum spread assumed for each.
# The smoothing constants in the denominators keep one repeated line from rejecting a short text.
TRANSFORMS = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.035,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_echoes / (n_words + 10))": 0.08,
    "sqrt(n_dup_lines / (n_lines + 5))": 0.12,
    "sqrt(n_repeat_words / (n_words + 100))": 0.12,
}

_GLOBAL_GROUP_ID = ""
_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_IS_CAPITAL = bytes(ord("A") <= byte <= ord("Z") for byte in range(256))
_STARTS_WORD_CHAR = bytes(
    NOT_SPACE[byte] and not 0x80 <= byte < 0xC0 for byte in range(256)
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add word, character and line counts for each text, splitting words on ASCII whitespace.

    word_chars counts code points in words, n_symbols characters in `SYMBOLS`, and n_capitals A-Z.
    n_lines counts lines with at least one word, and n_dup_lines duplicates of an earlier such line.
    n_repeat_words counts words covered by an 8-gram that occurs more than once in the text, and
    n_echoes words that equal the previous word.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTICS + _AUXILIARY_STATISTICS)
    return with_computed(docs, sanitize_text(), schema, lambda: _compute_text_counts)


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    keep_quantile: float = KEEP_QUANTILE,
    part_rows: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Return doc_id, the `STATISTICS`, base_failed, kept and distance for each input row.

    `distance` is the Mahalanobis distance. It is null for texts that fail a rule-based filter,
    including null and empty texts. Null is a regular grouping value in `group_cols`, and rows are
    not deduplicated. Each group's estimate is shrunk towards the global estimate, more strongly for
    smaller groups. Texts exactly at the distance threshold are kept.
    """
    group_id = to_json(array(*[col(name).cast("string") for name in group_cols]))
    stats_df = text_statistics(
        docs.select("doc_id", group_id.alias("group_id"), "text")
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    fails_base_rules = (col("n_words") < MIN_WORDS) | is_repetitive
    stats_df = store(stats_df.drop("text").withColumn("base_failed", fails_base_rules))
    vector = when(~col("base_failed"), array(*map(expr, TRANSFORMS)))
    features_df = stats_df.withColumn("vector", vector)

    training_df = features_df.filter("NOT base_failed").select(
        explode(array("group_id", lit(_GLOBAL_GROUP_ID))).alias("group_id"),
        "vector",
        xxhash64("doc_id", *STATISTICS, *_AUXILIARY_STATISTICS).alias("lot"),
    )
    estimator = McdEstimator(list(TRANSFORMS.values()), part_rows)
    models = estimator.fit(training_df)
    if global_model := models.table.filter(col("group_id") == _GLOBAL_GROUP_ID).first():
        models = LookupTable(estimator.shrink(models.table, global_model))

    joined_df = models.attach(features_df, "group_id", "left")
    scored_df = joined_df.withColumn("squared", squared_distance(len(TRANSFORMS)))
    is_inlier = coalesce("squared", lit(0)) <= chi_square_quantile(
        keep_quantile, len(TRANSFORMS)
    )
    is_kept = (~col("base_failed") & is_inlier).alias("kept")
    distance = sqrt("squared").alias("distance")
    return scored_df.select("doc_id", *STATISTICS, "base_failed", is_kept, distance)


def _compute_text_counts(texts: pa.Array) -> tuple:
    data, bounds = batches.flatten_bytes(texts)
    words = Words.of(texts, NOT_SPACE)

    def count_bytes(lookup_table: bytes) -> np.ndarray:
        mask = np.append(byte_mask(data, lookup_table), False)
        return np.add.reduceat(mask, bounds, dtype=np.int64)[:-1] * (
            np.diff(bounds) > 0
        )

    n_lines, n_dup_lines = _count_lines(words, bounds)
    hashes = words.hashes()
    text_idx = words.text_numbers()
    repeats_previous = ~batches.is_run_start(hashes) & ~batches.is_run_start(text_idx)
    return (
        words.counts,
        count_bytes(_STARTS_WORD_CHAR),
        count_bytes(_IS_SYMBOL),
        n_dup_lines,
        np.bincount(
            text_idx[_in_repeated_window(hashes, text_idx)], minlength=len(texts)
        ),
        n_lines,
        count_bytes(_IS_CAPITAL),
        np.bincount(text_idx[repeats_previous], minlength=len(texts)),
    )


def _count_lines(
    words: Words, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.append(newlines + 1, text_bounds[:-1]))
    ends = np.sort(np.append(newlines, text_bounds[1:]))
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    text_idx = np.searchsorted(text_bounds, starts, "right") - 1
    _, unique_idx = np.unique(
        salt_hashes(hash_spans(words.data, starts, ends), text_idx), return_index=True
    )
    n_lines = np.bincount(text_idx, minlength=len(words.counts))
    return n_lines, n_lines - np.bincount(text_idx[unique_idx], minlength=len(n_lines))


def _in_repeated_window(word_hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    window_hashes = hash_windows(word_hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_idx[: len(window_hashes)] == text_idx[REPEAT_WINDOW - 1 :]
    )
    keys = salt_hashes(window_hashes[starts], text_idx[starts])
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[~batches.is_run_start(sorted_keys)]
    is_covered = np.zeros(len(text_idx), bool)
    if len(duplicate_keys):
        starts = starts[
            duplicate_keys.take(np.searchsorted(duplicate_keys, keys), mode="clip")
            == keys
        ]
        for offset in range(REPEAT_WINDOW):
            is_covered[starts + offset] = True
    return is_covered
