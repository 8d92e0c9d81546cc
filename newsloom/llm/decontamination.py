"""Detect benchmark passages in training texts using a positional inverted index.

The index is partitioned by document: each row is a segment holding the postings for a few
megabytes of text. Neither building nor searching shuffles the index, and frequent words cause no
skew because their postings are distributed as evenly as the texts. A search starts from the
postings of a phrase's rarest term and intersects them with those of the other terms, each shifted
by its offset. Phrases are deduplicated within and across items, so each is searched once.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

import functools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from newsloom.llm import batches
from newsloom.llm.corpus import (
    ROW_KEY_TYPE,
    bloom_filter_join,
    map_batches,
    row_key,
    store_and_cleanup,
    sanitize_text,
    new_scratch_path,
)
from newsloom.llm.words import Words
from newsloom.operators.joins import join_aggregate
from newsloom.runtime import broadcast_model

WINDOW_WORDS = 13
# A document is contaminated if at least 1 / WORDS_PER_HIT of its words are matched.
WORDS_PER_HIT = 20
SEGMENT_BYTES = 2 * 2**20
QUERY_BLOCK_BYTES = 8 * 2**20
CANDIDATE_BATCH_SIZE = 2**20

# `steps` stores the segment's delta-encoded word positions, ordered by term. The deltas are split
# into four byte planes; the high-order planes are mostly zeros and compress well.
SEGMENT_SCHEMA = f"""row_keys array<{ROW_KEY_TYPE}>, n_words array<bigint>, terms array<string>,
    n_postings array<int>, steps binary"""
# Segments are wide rows, so the Parquet writer must check its buffer size after every row.
_SEGMENT_WRITE_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted positional index of a corpus, built once and reusable across benchmarks."""

    segments: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index `docs` and write the result to a new `path` (default: a shared scratch path)."""
        path = path or new_scratch_path(docs.sparkSession)

        def index_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Sequence]:
            for batch in record_batches:
                yield from map(
                    _index_segment,
                    batches.slice_by_bytes(batch, batch["text"], segment_bytes),
                )

        texts = docs.select(row_key().alias("row_key"), sanitize_text().alias("text"))
        map_batches(texts, index_partition, SEGMENT_SCHEMA).write.options(
            **_SEGMENT_WRITE_OPTIONS
        ).parquet(path)
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(SEGMENT_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return row_key and n_words for every indexed row."""
        rows = inline(arrays_zip("row_keys", "n_words"))
        return self.segments.select(rows.alias("row_key", "n_words"))

    def search(
        self,
        items: DataFrame,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return the matches (row_key, item_id, start, end) for `items` (item_id, text).

        Every run of `window` consecutive words in an item is a phrase. If the item is shorter or
        `window` is unset, the whole item is one phrase; an item with no words matches nothing. A
        match contains the phrase's words in order, with at most `slop` intervening words in total.
        Positions are word offsets, `end` is exclusive, and an item's overlapping matches are merged.

        Items are broadcast in blocks of about `block_bytes`, with one index scan per block.
        """
        items = items.select("item_id", sanitize_text().alias("text")).distinct()
        n_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
        n_blocks = math.ceil(n_bytes / block_bytes)
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        blocks = (items.filter(block_id == i) for i in range(n_blocks))
        block_matches = (self._search_block(block, window, slop) for block in blocks)
        return functools.reduce(DataFrame.union, block_matches)

    def _search_block(
        self, items: DataFrame, window: int | None, slop: int
    ) -> DataFrame:
        id_type = items.schema["item_id"].dataType.simpleString()
        schema = f"row_key {ROW_KEY_TYPE}, item_id {id_type}, start bigint, end bigint"
        phrases_bc = broadcast_model(
            items.sparkSession, _Phrases(items.toArrow(), window)
        )

        def search_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Sequence]:
            for batch in record_batches:
                for row in batch.to_struct_array():
                    yield _Segment(row, phrases_bc.value).search(slop)

        return map_batches(self.segments, search_partition, schema)


def detect_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return row_key, doc_id, n_words, n_hit, item_ids, spans and contaminated per indexed row.

    A word counts as a hit if it falls within a match of any item's window. A text with no words is
    clean, as is every text if the benchmark is empty. Duplicate rows get the same result. Items
    with a null id contribute hits but are omitted from item_ids, which is deduplicated.
    """
    matches = index.search(benchmark, window, slop)
    hits = matches.groupBy("row_key").agg(
        array_sort(collect_set("item_id")).alias("item_ids"),
        array_sort(collect_set(struct("start", "end"))).alias("spans"),
    )
    report = join_aggregate(index.documents(), hits, ["row_key"], "left").select(
        "row_key",
        "row_key.doc_id",
        "n_words",
        coalesce(_count_covered_positions("spans"), lit(0)).alias("n_hit"),
        *[coalesce(name, array()).alias(name) for name in ("item_ids", "spans")],
    )
    meets_threshold = WORDS_PER_HIT * col("n_hit") >= col("n_words")
    return report.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows of `docs` flagged by `detect_contamination`, with minimal shuffling."""

    def find_contaminated_keys() -> DataFrame:
        report = detect_contamination(
            PositionalIndex.build(docs), benchmark, window, slop
        )
        return report.filter("contaminated").select("row_key").distinct()

    return bloom_filter_join(
        docs,
        row_key(),
        store_and_cleanup(docs.sparkSession, find_contaminated_keys),
        "left_anti",
    )


def _count_covered_positions(sorted_spans: str) -> Column:
    """Count the positions covered by at least one span."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        n_new = max_end - greatest(acc.reach, span.start)
        return struct((acc.n + n_new).alias("n"), max_end.alias("reach"))

    zero = lit(0).cast("bigint")
    return aggregate(
        sorted_spans, struct(zero.alias("n"), zero.alias("reach")), add_span
    ).n


def _index_segment(docs: pa.RecordBatch) -> list:
    words = Words.of(pc.ascii_lower(docs["text"]))
    term_ids, terms = words.numbered()
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<i4")
    n_postings = np.bincount(term_ids)
    deltas = np.diff(positions, prepend=0).astype("<i4")
    term_starts = batches.sizes_to_offsets(n_postings)[:-1]
    deltas[term_starts] = positions[term_starts]
    arrays = docs["row_key"], words.counts, terms, n_postings
    list_columns = [
        batches.to_list_array([0, len(values)], values) for values in arrays
    ]
    return [*list_columns, [deltas.view(np.uint8).reshape(-1, 4).T.tobytes()]]


class _Phrases:
    """The distinct phrases of a block of items. Phrase `p` is `words[firsts[p]:][:sizes[p]]`."""

    def __init__(self, items: pa.Table, window: int | None) -> None:
        words = Words.of(pc.ascii_lower(items["text"].combine_chunks()))
        sizes = np.minimum(words.counts, window) if window else words.counts
        self.item_ids = items["item_id"].combine_chunks()
        self.words, self.terms = words.numbered()
        item_idx, offset = batches.expand_segments(
            np.where(sizes > 0, words.counts - sizes + 1, 0)
        )
        phrase_starts = words.bounds[item_idx] + offset
        class_ids = _window_classes(self.words, words.bounds, sizes.max(initial=0))[
            phrase_starts
        ]
        _, unique_idx, phrase_idx = np.unique(
            class_ids, return_index=True, return_inverse=True
        )
        self.firsts = phrase_starts[unique_idx]
        self.sizes = sizes[item_idx[unique_idx]]
        phrase_idx, self._holders = np.divmod(
            np.unique(phrase_idx << 32 | item_idx), 2**32
        )
        self._holder_bounds = batches.group_offsets(phrase_idx)

    def holders(self, phrases: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches pairing each index into `phrases` with that phrase's items."""
        starts = self._holder_bounds[phrases]
        sizes = self._holder_bounds[phrases + 1] - starts
        for chunk in batches.slice_by_size(sizes, CANDIDATE_BATCH_SIZE):
            idx, offset = batches.expand_segments(sizes[chunk])
            yield chunk.start + idx, self._holders[starts[chunk][idx] + offset]


def _window_classes(words: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Assign equal ids to identical windows of `width` words, truncated at the end of each text."""
    positions = np.arange(len(words))
    ends = np.repeat(bounds[1:], np.diff(bounds))
    class_ids, prefix_len = words, 1
    while prefix_len < width:
        step = min(prefix_len, width - prefix_len)
        next_ids = np.where(
            positions + step < ends,
            class_ids.take(positions + step, mode="clip") + 1,
            0,
        )
        class_ids = np.unique(class_ids << 32 | next_ids, return_inverse=True)[1]
        prefix_len = prefix_len + step
    return class_ids


class _Segment:
    """The decoded postings of one index row, restricted to the terms of the query phrases.

    Each posting packs the query term id into the high bits and the position into the low bits.
    """

    def __init__(self, row: pa.StructScalar, phrases: _Phrases) -> None:
        self.phrases = phrases
        self.row_keys = row["row_keys"].values
        self.doc_bounds = batches.sizes_to_offsets(row["n_words"].values.to_numpy())
        stored_sizes = np.append(row["n_postings"].values.to_numpy(), 0)
        stored_idx = (
            pc.index_in(phrases.terms, row["terms"].values).fill_null(-1).to_numpy()
        )
        self.n_postings = stored_sizes[stored_idx]
        self.term_bounds = batches.sizes_to_offsets(self.n_postings)

        posting_idx = batches.concat_ranges(
            batches.sizes_to_offsets(stored_sizes)[stored_idx], self.n_postings
        )
        byte_planes = np.frombuffer(row["steps"].as_py(), np.uint8).reshape(4, -1)
        deltas = (
            np.column_stack([plane[posting_idx] for plane in byte_planes])
            .view("<i4")
            .ravel()
        )
        prefix_sums = batches.sizes_to_offsets(deltas)
        term_ids = np.repeat(np.arange(len(stored_idx)), self.n_postings)
        self.positions = prefix_sums[1:] - prefix_sums[self.term_bounds][term_ids]
        self.postings = np.append(
            term_ids << 32 | self.positions, len(stored_idx) << 32
        )

    def search(self, slop: int) -> tuple:
        """Return this segment's matches as row_key, item_id, start and end columns."""
        phrases, terms = self.phrases, self.phrases.words
        n_missing = batches.sizes_to_offsets(self.n_postings[terms] == 0)
        candidates = np.flatnonzero(
            n_missing[phrases.firsts] == n_missing[phrases.firsts + phrases.sizes]
        )
        starts = ends = np.zeros(0, np.int64)
        for chunk in batches.slice_by_size(
            phrases.sizes[candidates], CANDIDATE_BATCH_SIZE
        ):
            phrase_ids = candidates[chunk]
            matches = self._match(
                terms, phrases.firsts[phrase_ids], phrases.sizes[phrase_ids], slop
            )
            for phrase_idx, start, end in matches:
                start, end = batches.merge_spans(
                    phrase_idx << 32 | start, phrase_idx << 32 | end
                )
                for span_idx, item_idx in phrases.holders(phrase_ids[start >> 32]):
                    starts, ends = batches.merge_spans(
                        np.append(starts, item_idx << 32 | start[span_idx] % 2**32),
                        np.append(ends, item_idx << 32 | end[span_idx] % 2**32),
                    )
        item_idx, start = np.divmod(starts, 2**32)
        doc_idx = self._document(start)
        start -= self.doc_bounds[doc_idx]
        return (
            self.row_keys.take(doc_idx),
            phrases.item_ids.take(item_idx),
            start,
            start + ends - starts,
        )

    def _match(
        self, terms: np.ndarray, phrase_starts: np.ndarray, sizes: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (phrase index, start, end) for all matches, in bounded batches of candidates."""
        phrase_idx, offsets = batches.expand_segments(sizes)
        offsets = offsets[
            np.lexsort(
                (
                    self.n_postings[terms[phrase_starts[phrase_idx] + offsets]],
                    phrase_idx,
                )
            )
        ]
        rarest_idx = batches.sizes_to_offsets(sizes)[:-1]
        rarest_terms = terms[phrase_starts + offsets[rarest_idx]]
        n_candidates = self.n_postings[rarest_terms] * (slop + 1)
        for chunk in batches.slice_by_size(n_candidates, CANDIDATE_BATCH_SIZE):
            phrase_idx, candidate_idx = batches.expand_segments(n_candidates[chunk])
            phrase_idx += chunk.start
            posting_idx, shift = np.divmod(candidate_idx, slop + 1)
            position = self.positions[
                self.term_bounds[rarest_terms[phrase_idx]] + posting_idx
            ]
            start = position - offsets[rarest_idx[phrase_idx]] - shift
            phrase_idx = phrase_idx[start >= 0]
            start = start[start >= 0]
            rank = 1
            while rank < sizes[phrase_idx].max(initial=0):
                offset = offsets[
                    rarest_idx[phrase_idx] + np.minimum(rank, sizes[phrase_idx] - 1)
                ]
                min_pos = start + offset
                within_slop = (
                    self._next(terms[phrase_starts[phrase_idx] + offset], min_pos)
                    <= min_pos + slop
                )
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]
                rank = rank + 1
            end = start + sizes[phrase_idx]
            if slop:
                end = self._follow(
                    terms, phrase_starts[phrase_idx], sizes[phrase_idx], start
                )
            doc_end = self.doc_bounds[self._document(start) + 1]
            is_match = end <= np.minimum(start + sizes[phrase_idx] + slop, doc_end)
            yield phrase_idx[is_match], start[is_match], end[is_match]

    def _follow(
        self,
        terms: np.ndarray,
        phrase_starts: np.ndarray,
        sizes: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Return the earliest end of an in-order match at each start, or 2**31 if there is none."""
        sentinel = 2**31
        ends = np.where(
            self._next(terms[phrase_starts], starts) == starts, starts + 1, sentinel
        )
        for offset in range(1, sizes.max(initial=0)):
            has_more = sizes > offset
            next_pos = self._next(
                terms[phrase_starts[has_more] + offset], ends[has_more]
            )
            ends[has_more] = np.minimum(next_pos + 1, sentinel)
        return ends

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or >= 2**32 if none."""
        term_bits = terms << 32
        return (
            self.postings[np.searchsorted(self.postings, term_bits | positions)]
            - term_bits
        )

    def _document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_bounds, positions, "right") - 1
