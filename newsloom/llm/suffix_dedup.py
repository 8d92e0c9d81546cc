"""Removes long byte substrings that occur more than once in the corpus, using suffix arrays.

A window is `width` consecutive bytes of a text. Its anchor is its minimizer, the minimum hash of
its shorter substrings, so identical windows have the same anchor. A chunk is a run of consecutive
windows that share an anchor.

1. Drop chunks whose anchor cannot produce a duplicate window, then count and deduplicate identical
   chunks. No text is shuffled up to this point, only numeric metadata.
2. Shard the chunks by anchor. Each shard builds a suffix array and a longest common prefix (LCP)
   array; adjacent suffixes with an LCP of at least `width` are duplicate windows.
3. Split skewed anchors across several shards. Each shard partitions its distinct windows into
   ranges, as runs sorted in suffix array order, and the runs in a range are merged by binary search
   on their bytes. A window found in two runs is also a duplicate. Windows whose hash occurs in no
   other shard are filtered out before the shuffle.

Sharding by content avoids all-pairs shard comparisons, and no task holds more than one shard or
range in memory, however repetitive the corpus is. The query plan is the same at every scale: Bloom
filters keep unique chunks and unaffected texts out of the shuffles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    substring,
    transform,
    xxhash64,
)

from newsloom.llm import batches
from newsloom.llm.corpus import (
    ROW_KEY_TYPE,
    skew_join_with_counts,
    bloom_filter_join,
    map_batches,
    row_key,
    store,
    store_and_cleanup,
    with_computed,
)
from newsloom.llm.suffix_array import compute_lcp_array, sort_suffixes
from newsloom.llm.words import read_uint64_windows, hash_windows
from newsloom.operators.bloom import BloomFilter

WIDTH = 200
SHARD_BYTES = 2**19

_WINDOWS_PER_BATCH = 2**15
_SLICE_BYTES = 2**22
_SEPARATOR = 257
# Once exploded, a shard's windows take many times more memory than the chunks they came from.
_RANGES_PER_SHARD = 32

_CHUNKS_SCHEMA = (
    f"anchor bigint, digest bigint, row_key {ROW_KEY_TYPE}, start int, n_windows int"
)
_CHUNK_COLUMNS = ["anchor", "digest", "n_copies"]
_DUPLICATE_SPANS_SCHEMA = (
    "anchor bigint, digest bigint, n_copies bigint, first int, end int"
)
_SHARD_PAYLOAD_COLUMNS = ["shard_id", "n_shards", "bytes", "windows"]
# A row holds either a chunk's duplicate span (`first` to `end`) or its windows for the merge step.
_SHARD_RESULTS_SCHEMA = f"""{_DUPLICATE_SPANS_SCHEMA}, shard_id bigint, n_shards bigint, bytes binary,
    windows array<struct<offset: bigint, rank: bigint, hash: bigint>>"""


@dataclass(frozen=True)
class SuffixDedup:
    """Finds the bytes covered by any `width`-byte substring that occurs more than once.

    Texts are read as UTF-8 bytes. Occurrences may overlap or be in the same text, and all of them
    are removed, so duplicate rows lose all their content. Texts that are null, empty or shorter
    than `width` have nothing removed. Chunks are treated as identical if their 64-bit anchors and
    digests match. Windows from different chunks are compared byte by byte.
    """

    width: int = WIDTH
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self) -> None:
        if not (
            8 <= self.width <= 4096
            and 2 * self.width <= self.shard_bytes <= SHARD_BYTES
        ):
            raise ValueError(
                "need 8 <= width <= 4096 and 2 * width <= shard_bytes <= SHARD_BYTES"
            )

    def repeated_spans(self, docs: DataFrame) -> DataFrame:
        """Return row_key and merged span `edges` (start, end, ...) for texts with duplicates."""
        texts = docs.select(row_key().alias("row_key"), _text_bytes().alias("bytes"))
        candidates = store(self._candidates(texts))
        shard_results = store(
            self._search_shards(self._distinct_pieces(texts, candidates))
        )
        chunk_spans = shard_results.filter(isnull("shard_id")).drop(
            *_SHARD_PAYLOAD_COLUMNS
        )
        chunk_spans = chunk_spans.union(
            self._merge_runs(shard_results.filter(isnotnull("shard_id")))
        )
        merged_spans = _union_spans(
            chunk_spans, _CHUNK_COLUMNS, col("first"), col("end")
        )

        chunk_key = struct("anchor", "digest").alias("piece")
        chunk_edges = merged_spans.select(chunk_key, "n_copies", "edges")
        joined = skew_join_with_counts(
            candidates, chunk_key, chunk_edges, "inner", "n_copies"
        )
        start_indices = sequence(lit(0), size("edges") - 2, lit(2))
        spans = joined.withColumn("at", explode(start_indices))
        start, end = (col("start") + col("edges")[col("at") + i] for i in (0, 1))
        return _union_spans(spans, ["row_key"], start, end)

    def remove(self, docs: DataFrame) -> DataFrame:
        """Add removed_spans (start and exclusive end, in bytes) and kept_bytes.

        A span may split a multi-byte character, so kept_bytes is not always valid UTF-8.
        """
        spans = store_and_cleanup(docs.sparkSession, lambda: self.repeated_spans(docs))
        spans = spans.withColumnRenamed("edges", "removed_spans")
        edges = coalesce("removed_spans", array())
        kernel_input = struct(_text_bytes().alias("bytes"), edges.alias("edges"))
        joined = bloom_filter_join(docs, row_key(), spans, "left")
        deduped = with_computed(
            joined, kernel_input, "kept_bytes binary", lambda: _remove_spans
        )
        span_structs = transform(
            F.slice(edges, 1, (size(edges) / 2).cast("int")),
            lambda _, i: struct(
                edges[2 * i].alias("start"), edges[2 * i + 1].alias("end")
            ),
        )
        return deduped.withColumn("removed_spans", span_structs)

    def _candidates(self, texts: DataFrame) -> DataFrame:
        """Return the chunks that may contain duplicates, with the shard count for their anchor."""
        counts_schema = "anchor bigint, n_pieces int, n_windows int"

        def count_chunks(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for _, chunks in self._cut_all(rows):
                yield chunks.anchors, *chunks.tallies()

        def fingerprint_chunks(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch, chunks in self._cut_all(rows):
                row_keys = batch["row_key"].take(chunks.text_no)
                yield chunks.anchors, chunks.digests(), row_keys, chunks.starts, chunks.sizes

        n_bytes = F.sum(col("n_windows") + self.width)
        anchors = (
            map_batches(texts.select("bytes"), count_chunks, counts_schema)
            .groupBy("anchor")
            .agg(
                F.sum("n_pieces").alias("n"),
                ceil(n_bytes / self.shard_bytes).alias("n_shards"),
            )
        )
        chunks = map_batches(texts, fingerprint_chunks, _CHUNKS_SCHEMA)
        repeated_anchors = anchors.filter("n > 1")
        return bloom_filter_join(
            chunks, col("anchor"), repeated_anchors, "inner", "n"
        ).drop("n")

    def _cut_all(self, rows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rows:
            for sub_batch in batches.slice_by_bytes(
                batch, batch["bytes"], _SLICE_BYTES
            ):
                yield sub_batch, _Chunks(sub_batch["bytes"], self.width)

    def _distinct_pieces(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Deduplicate the chunks and attach their bytes, occurrence counts and shard IDs."""
        location = struct("row_key", "start", "n_windows", "n_shards")
        distinct_chunks = candidates.groupBy("anchor", "digest").agg(
            count("*").alias("n_copies"), F.min(location).alias("place")
        )
        chunk_metadata = struct(
            "anchor", "digest", "n_copies", "start", "n_windows", "n_shards"
        )
        chunks_by_text = distinct_chunks.select("*", "place.*").groupBy("row_key")
        chunks_by_text = chunks_by_text.agg(
            collect_list(chunk_metadata).alias("orders")
        )
        joined = bloom_filter_join(texts, col("row_key"), chunks_by_text, "inner")

        def attach_bytes(chunk: Column) -> Column:
            content = substring(
                "bytes", chunk.start + 1, chunk.n_windows + self.width - 1
            )
            return chunk.withField("bytes", content).dropFields("start", "n_windows")

        chunks = joined.select(inline(transform("orders", attach_bytes)))
        shard_id = xxhash64("anchor", pmod("digest", "n_shards"))
        return chunks.withColumn("shard_id", shard_id)

    def _search_shards(self, chunks: DataFrame) -> DataFrame:
        def find_duplicates(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches.rebatch_by_group(rows, "shard_id"):
                offsets = batches.group_offsets(batch["shard_id"].to_numpy())
                n_bytes = np.diff(batches.flatten_bytes(batch["bytes"])[1][offsets])
                for groups in batches.slice_by_size(n_bytes, self.shard_bytes):
                    shard = _Shard(
                        batch[offsets[groups.start] : offsets[groups.stop]], self.width
                    )
                    yield shard.marks()
                    yield shard.offers()

        # Duplicate input rows emit the same chunks again. They are already counted, so drop them.
        sharded = chunks.repartition("shard_id").dropDuplicates(["shard_id", "digest"])
        return map_batches(
            sharded.sortWithinPartitions("shard_id", "digest"),
            find_duplicates,
            _SHARD_RESULTS_SCHEMA,
        )

    def _merge_runs(self, shard_windows: DataFrame) -> DataFrame:
        """Return the duplicate spans of windows that occur in more than one shard."""

        def merge_ranges(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches.rebatch_by_group(rows, "range_id"):
                content = batches.flatten_bytes(batch["bytes"])[0].view(
                    f"S{self.width}"
                )
                shard_ids = batch["shard_id"].to_numpy()
                matches = []
                for start, end in pairwise(
                    batches.group_offsets(batch["range_id"].to_numpy())
                ):
                    splits = batches.group_offsets(shard_ids[start:end])[1:-1]
                    matches.append(
                        _windows_in_multiple_runs(
                            content, np.split(np.arange(start, end), splits)
                        )
                    )
                duplicates = batch.take(np.concatenate(matches))
                starts = duplicates["offset"].to_numpy()
                yield *[
                    duplicates[name] for name in _CHUNK_COLUMNS
                ], starts, starts + self.width

        windows = shard_windows.select("*", inline("windows"))
        duplicate_hashes = store(
            windows.groupBy("hash").count().filter("count > 1").drop("count")
        )
        candidates = BloomFilter(duplicate_hashes, duplicate_hashes.count()).likely(
            windows
        )
        range_idx = pmod("hash", _RANGES_PER_SHARD * col("n_shards"))
        partitioned = candidates.select(
            xxhash64("anchor", range_idx).alias("range_id"),
            substring("bytes", col("offset").cast("int") + 1, self.width).alias(
                "bytes"
            ),
            *["shard_id", "rank", "offset", *_CHUNK_COLUMNS],
        ).repartition("range_id")
        sorted_runs = partitioned.sortWithinPartitions("range_id", "shard_id", "rank")
        return map_batches(sorted_runs, merge_ranges, _DUPLICATE_SPANS_SCHEMA)


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _union_spans(
    spans: DataFrame, key_cols: list[str], start: Column, end: Column
) -> DataFrame:
    """Merge overlapping spans per key and return `key_cols` with the sorted span `edges`."""

    def merge_packed_spans(packed: pa.ListArray) -> tuple:
        values, offsets = batches.flatten_lists(packed)
        row_bases = np.repeat(np.arange(len(packed)) << 32, np.diff(offsets))
        starts, ends = batches.merge_spans(
            row_bases + (values >> 32), row_bases + values % 2**32 + 1
        )
        edges = np.column_stack([starts, ends - 1]).ravel() % 2**32
        return [
            batches.to_list_array(
                2 * np.searchsorted(starts >> 32, np.arange(len(offsets))), edges
            )
        ]

    packed = collect_set(shiftleft(start.cast("bigint"), 32) + end).alias("edges")
    grouped = spans.groupBy(*key_cols).agg(packed)
    return with_computed(
        grouped, col("edges"), "edges array<int>", lambda: merge_packed_spans
    )


def _remove_spans(rows: pa.StructArray) -> tuple:
    """Return the bytes of each text with its (start, end) spans removed."""
    texts, edge_lists = rows.flatten()
    data, offsets = batches.flatten_bytes(texts)
    edges, edge_offsets = batches.flatten_lists(edge_lists)
    edges = edges + np.repeat(offsets[:-1], np.diff(edge_offsets))
    sizes = np.diff(edges, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
    n_removed = batches.sizes_to_offsets(sizes[1::2])[edge_offsets // 2]
    return [batches.to_binary_array(offsets - n_removed, data[keep_mask])]


class _Chunks:
    """Splits texts into chunks. Chunk `i` has `sizes[i]` windows from `starts[i]` in its text."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        self._data, offsets = batches.flatten_bytes(texts)
        self._width = width
        changes, anchors, self._doubled = self._anchor_changes()
        run_starts = np.union1d(changes, offsets[:-1])
        text_idx = np.searchsorted(offsets[:-1], run_starts, "right") - 1
        run_ends = np.minimum(
            np.append(run_starts[1:], offsets[-1]), offsets[text_idx + 1] - width + 1
        )
        # Split runs of one anchor that exceed `width`; these only occur in repetitive text.
        run_idx, part_idx = batches.expand_segments(
            np.maximum(-((run_starts - run_ends) // width), 0)
        )
        self._at = run_starts[run_idx] + part_idx * width
        self.text_no, self.starts = (
            text_idx[run_idx],
            self._at - offsets[text_idx[run_idx]],
        )
        self.sizes = np.minimum(run_ends[run_idx] - self._at, width)
        self.anchors = anchors[np.searchsorted(changes, self._at, "right") - 1].view(
            np.int64
        )

    def tallies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's contribution to its anchor's count, and its number of windows.

        Two windows within a chunk can only match if its anchor occurs twice, so such chunks add 2.
        """
        return 1 + np.isin(self.anchors, self._doubled.view(np.int64)), self.sizes

    def digests(self) -> np.ndarray:
        data = memoryview(self._data)
        ends = self._at + self.sizes + self._width - 1
        spans = zip(self._at.tolist(), ends.tolist())
        hashes = [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans]
        return np.array(hashes, np.uint64).view(np.int64)

    def _anchor_changes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor change positions, the new anchors, and anchors that repeat nearby."""
        n_words = max(self._width // 24, 1)
        n_candidates = self._width - 8 * n_words + 1
        uint64_words = read_uint64_windows(self._data)
        n_windows = len(self._data) - self._width + 1
        results = [
            (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
        ]
        for start in range(0, n_windows, _WINDOWS_PER_BATCH):
            # Overlap blocks by the maximum chunk size so every chunk fits entirely in one block.
            overlap = min(start, self._width)
            end = min(start + _WINDOWS_PER_BATCH, n_windows) + self._width - 8
            block = uint64_words[start - overlap : end]
            minima = hashes = hash_windows(block ^ block >> 29, n_words, 8)
            n_covered = 1
            while n_covered < n_candidates:
                step = min(n_covered, n_candidates - n_covered)
                minima = np.minimum(minima[:-step], minima[step:])
                n_covered = n_covered + step
            changes = overlap + np.flatnonzero(batches.is_run_start(minima)[overlap:])
            low_hashes = np.sort(hashes[hashes <= minima.max()])
            results.append(
                (
                    start - overlap + changes,
                    minima[changes],
                    low_hashes[~batches.is_run_start(low_hashes)],
                )
            )
        changes, anchors, repeated_anchors = map(np.concatenate, zip(*results))
        return changes, anchors, np.unique(repeated_anchors)


class _Shard:
    """Groups identical windows across chunks. Outputs are columns of `_SHARD_RESULTS_SCHEMA`."""

    def __init__(self, chunks: pa.RecordBatch, width: int) -> None:
        self._pieces, self._width = chunks, width
        self._data, self._bounds = batches.flatten_bytes(chunks["bytes"])
        symbols = np.insert(
            self._data.astype(np.uint16) + 1, self._bounds[1:], _SEPARATOR
        )
        starts = self._bounds[:-1] + np.arange(len(chunks))
        n_windows = np.diff(self._bounds) - width + 1
        ranks = sort_suffixes(symbols)
        class_by_rank = np.cumsum(
            compute_lcp_array(symbols, ranks, starts, n_windows) < width
        )
        self._piece, self._offset = batches.expand_segments(n_windows)
        self._class = class_by_rank[ranks[starts[self._piece] + self._offset]]

    def marks(self) -> tuple:
        """Return the duplicate spans that can be detected within this shard alone."""
        n_copies = self._pieces["n_copies"].to_numpy()[self._piece]
        is_duplicate = np.bincount(self._class, n_copies)[self._class] > 1
        starts = self._piece[is_duplicate] << 32 | self._offset[is_duplicate]
        starts, ends = batches.merge_spans(starts, starts + self._width)
        chunk_cols = [self._pieces[name].take(starts >> 32) for name in _CHUNK_COLUMNS]
        return (
            *chunk_cols,
            starts % 2**32,
            ends % 2**32,
            *[pa.nulls(len(starts))] * len(_SHARD_PAYLOAD_COLUMNS),
        )

    def offers(self) -> tuple:
        """Return the chunks whose anchor spans several shards, with their windows deduplicated."""
        shared_idx = np.flatnonzero(
            self._pieces["n_shards"].to_numpy()[self._piece] > 1
        )
        shared_idx = np.sort(
            shared_idx[np.unique(self._class[shared_idx], return_index=True)[1]]
        )
        chunk_idx = self._piece[shared_idx]
        offsets = self._offset[shared_idx]
        data = memoryview(self._data)
        starts = (self._bounds[chunk_idx] + offsets).tolist()
        hashes = b"".join(
            [xxhash.xxh3_64_digest(data[pos : pos + self._width]) for pos in starts]
        )
        fields = offsets, self._class[shared_idx], np.frombuffer(hashes, np.int64)
        list_offsets = batches.group_offsets(chunk_idx)
        windows = pa.StructArray.from_arrays(fields, ["offset", "rank", "hash"])
        chunks = self._pieces.take(chunk_idx[list_offsets[:-1]])
        nulls = pa.nulls(len(list_offsets) - 1)
        chunk_cols, payload_cols = (
            chunks.select(names).columns
            for names in (_CHUNK_COLUMNS, _SHARD_PAYLOAD_COLUMNS[:-1])
        )
        return (
            *chunk_cols,
            nulls,
            nulls,
            *payload_cols,
            batches.to_list_array(list_offsets, windows),
        )


def _windows_in_multiple_runs(
    windows: np.ndarray, runs: list[np.ndarray]
) -> np.ndarray:
    """Merge sorted runs of indices into `windows`; return those whose window is in several runs."""
    matches = [np.zeros(0, np.int64)]
    while len(runs) > 1:
        merged = []
        for left, right in zip(runs[::2], runs[1::2]):
            positions = np.searchsorted(windows[left], windows[right])
            is_equal = windows[left.take(positions, mode="clip")] == windows[right]
            matches += [left[positions[is_equal]], right[is_equal]]
            merged.append(np.insert(left, positions[~is_equal], right[~is_equal]))
        runs = merged + runs[2 * len(merged) :]
    return np.concatenate(matches)
