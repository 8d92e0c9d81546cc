"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams (n = 1 to 3) of lowercased, space-padded words.
A text is assigned the language whose profile has the smallest out-of-place distance to its own.
Counts are pre-aggregated within each task, so a dominant language does not become a hot key.
"""

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, desc, lit, struct

from newsloom.llm import batches
from newsloom.llm.corpus import (
    map_batches,
    unique_column_name,
    sanitize_text,
    with_computed,
)
from newsloom.operators.ordering import top_n_per_group
from newsloom.runtime import broadcast_model, collect_within_row_limit

UNDETERMINED = "und"
PROFILE_SIZE = 400
MIN_SCORE = 0.1
# Exceeds the number of real languages, so a label column with higher cardinality is invalid.
MAX_LANGUAGES = 10_000

# An n-gram is packed as three 16-bit characters, most significant first, padded with zeros.
# The remaining high bits hold the index of the text or language it is counted for.
_GRAM_BITS = 48
_SPACE = ord(" ")
_CHARS_PER_BATCH = 2**16
_SLICE_BYTES = 2**18


class LanguageProfiles:
    """The ranked n-grams of each language, indexed by n-gram."""

    def __init__(self, ranked: pa.Table, size: int) -> None:
        ranked = ranked.sort_by("gram")
        self.size = size
        self.languages, self._language = np.unique(
            ranked["lang"].to_numpy(), return_inverse=True
        )
        self._rank = ranked["place"].to_numpy() - 1
        self._bounds = batches.group_offsets(ranked["gram"].to_numpy())
        self._grams = np.append(ranked["gram"].to_numpy(), 2**_GRAM_BITS)[self._bounds]

    def closeness(
        self, n_texts: int, text_idx: np.ndarray, ngrams: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Return 1 minus the normalized out-of-place distance for each text and language.

        An n-gram missing from a language's profile gets the maximum distance, `size`.
        """
        vocab_idx = np.searchsorted(self._grams, ngrams)
        matched_idx = np.flatnonzero(self._grams[vocab_idx] == ngrams)
        ngram_idx, offset = batches.expand_segments(
            np.diff(self._bounds)[vocab_idx[matched_idx]]
        )
        ngram_idx = matched_idx[ngram_idx]
        entry_idx = self._bounds[vocab_idx[ngram_idx]] + offset
        scores = self.size - np.abs(ranks[ngram_idx] - self._rank[entry_idx])
        shape = n_texts, len(self.languages)
        flat_idx = text_idx[ngram_idx] * shape[1] + self._language[entry_idx]
        max_dist = self.size * np.maximum(np.bincount(text_idx, minlength=n_texts), 1)
        return (
            np.bincount(flat_idx, scores, shape[0] * shape[1]).reshape(shape)
            / max_dist[:, None]
        )


def is_held_out() -> Column:
    """Flag the 25% holdout split used to evaluate profiles. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> LanguageProfiles:
    """Build profiles from all rows with a text and a `lang`, breaking count ties by n-gram."""

    def count_ngrams(record_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counter = _NgramCounter()
        for batch in record_batches:
            partial_counts = []
            for chunk in batches.slice_by_bytes(batch, batch["text"], _SLICE_BYTES):
                labels = chunk["lang"].dictionary_encode()
                label_idx, ngrams, counts = counter.count(
                    chunk["text"], labels.indices.to_numpy()
                )
                languages = labels.dictionary.take(label_idx)
                partial_counts.append(
                    pa.table({"lang": languages, "gram": ngrams, "n": counts})
                )
            grouped = pa.concat_tables(partial_counts).group_by(
                ["lang", "gram"], use_threads=False
            )
            yield [
                column.combine_chunks()
                for column in grouped.aggregate([("n", "sum")]).columns
            ]

    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    counts = map_batches(labelled, count_ngrams, "lang string, gram bigint, n bigint")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = top_n_per_group(totals, ["lang"], [desc("n"), "gram"], size).drop("n")
    collected = collect_within_row_limit(ranked, MAX_LANGUAGES * size)
    if collected is None:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(collected, size)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add the columns lang_pred, score (0 to 1, where 1 is an identical ranking) and accepted.

    Ties are broken by language name. Texts with no letters are labelled `und` with score 0 and
    rejected. Texts scoring below `min_score` are also rejected. If `profiles` is empty, all texts
    are `und`, and those containing a letter are accepted since there is no basis to reject them.
    """
    profiles_bc = broadcast_model(docs.sparkSession, profiles)

    def load_kernel():
        counter = _NgramCounter()
        model = profiles_bc.value

        def predict(texts: pa.Array) -> tuple:
            text_idx, ngrams, ranks = counter.rank(texts, model.size)
            has_letter = np.array(
                [any(map(str.isalpha, text)) for text in texts.to_pylist()]
            )
            if not len(model.languages):
                return [UNDETERMINED] * len(texts), np.zeros(len(texts)), has_letter
            similarity = model.closeness(len(texts), text_idx, ngrams, ranks)
            labels = np.where(
                has_letter, model.languages[similarity.argmax(axis=1)], UNDETERMINED
            )
            scores = similarity.max(axis=1) * has_letter
            return labels, scores, has_letter & (scores >= min_score)

        return predict

    schema = "lang_pred string, score double, accepted boolean"
    return with_computed(docs, sanitize_text(), schema, load_kernel, _SLICE_BYTES)


def filter_identified(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs` that `identify_language` accepts, unchanged."""
    row_col = unique_column_name(docs, "_row")
    scored = identify_language(
        docs.select(struct("*").alias(row_col), "text"), profiles, min_score
    )
    return scored.filter("accepted").select(f"{row_col}.*")


class _NgramCounter:
    def __init__(self) -> None:
        """Build a lookup table that lowercases letters and marks and maps the rest to a space."""
        codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        # Letters beyond 16 bits map onto the 2,048 surrogate code points, which never occur in text.
        symbols = np.where(
            np.strings.isalpha(codes.view("U1")), 0xD800 + codes % 2048, _SPACE
        )
        symbols[: 2**16] = [
            ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
            for char in map(chr, range(2**16))
        ]
        self._symbols = symbols.astype(np.uint16)

    def count(self, texts: pa.Array, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return sorted (group id, n-gram, count) arrays. Each text's group id must be < 2**15."""
        padded = [f" {text} " for text in texts.to_pylist()]
        ends = np.cumsum([len(text) for text in padded])
        joined = "".join(padded) + "  "
        char_groups = np.repeat(group_ids.astype(np.int16), np.diff(ends, prepend=0))
        partial_counts = [
            self._count_part(
                joined[i : i + _CHARS_PER_BATCH + 2], char_groups[i:][:_CHARS_PER_BATCH]
            )
            for i in range(0, ends[-1], _CHARS_PER_BATCH)
        ]
        keys, counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(keys, kind="stable")
        run_starts = np.flatnonzero(batches.is_run_start(keys[order]))
        keys = keys[order[run_starts]]
        return (
            keys >> _GRAM_BITS,
            keys % 2**_GRAM_BITS,
            np.add.reduceat(counts[order], run_starts),
        )

    def rank(self, texts: pa.Array, size: int) -> tuple[np.ndarray, ...]:
        """Return (text index, n-gram, rank) for each text's `size` most frequent n-grams."""
        text_idx, ngrams, counts = self.count(texts, np.arange(len(texts)))
        order = np.argsort((text_idx << 32) - counts, kind="stable")
        _, ranks = batches.expand_segments(np.bincount(text_idx))
        top_idx = order[ranks < size]
        return text_idx[top_idx], ngrams[top_idx], ranks[ranks < size]

    def _count_part(
        self, chars: str, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(chars.encode("utf-32-le"), "<u4")
        symbols = self._symbols[codes].astype(np.int64)
        in_word = symbols != _SPACE
        unigrams = group_ids.astype(np.int64) << _GRAM_BITS | symbols[:-2] << 32
        bigrams = unigrams | symbols[1:-1] << 16
        trigrams = bigrams | symbols[2:]
        first_mask = in_word[:-2]
        second_mask = in_word[1:-1]
        keys = np.concatenate(
            [
                unigrams[first_mask],
                bigrams[first_mask | second_mask],
                trigrams[second_mask],
            ]
        )
        return np.unique(keys, return_counts=True)
