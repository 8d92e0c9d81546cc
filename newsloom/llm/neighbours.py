"""Approximate nearest neighbours by Euclidean distance, using 1-bit codes and exact reranking.

The index is a table that stores each vector with its quantized code, and is never shuffled. Queries
are broadcast in blocks of bounded size. Each task estimates distances from the codes and computes
an exact distance only if the lower bound is within the query's search radius (`reach`): the
distance to its current k-th nearest neighbour. Rows whose cells lie outside that radius are pruned,
as are duplicate vectors that tie-breaking would always exclude.

Rows are randomly partitioned into rounds (the `wave` column), each seven times as large as all
previous rounds combined. A round starts from the search radius set by earlier rounds, so it emits
about 7 * k rows per query regardless of its task count. On unclustered vectors, every code is still
compared with every query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    ceil,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    size,
    xxhash64,
)

from newsloom.llm import batches
from newsloom.llm.bit_codes import QuantizedVectors, Quantizer
from newsloom.llm.corpus import MAX_BROADCAST_BYTES, map_batches, store, with_computed
from newsloom.operators.ordering import top_n_per_group
from newsloom.runtime import broadcast_model, new_work_folder

SAMPLE_ROWS = 2**14
FIRST_ROUND_ROWS = 2**20
# In standard deviations of the estimation error. A true neighbour that is only marginally closer
# than the k-th is missed with probability 1/160, and closer neighbours less often.
CONFIDENCE = 2.5

_CODES_SCHEMA = (
    "cell int, bits binary, length double, cosine double, centre_product double"
)
_RESULTS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_ROUND_GROWTH_FACTOR = 8
# Batch size limits that keep a task's working set in the CPU cache.
_QUERIES_PER_BATCH = 32
_ROWS_PER_BATCH = 2048
_VALUES_PER_BATCH = 2**16
_NO_ID = np.iinfo(np.int64).max


class VectorIndex:
    """A nearest-neighbour index over a table of vec_id and embedding, stored in `folder`.

    Candidate and query rows are dropped if the id is null or the vector is null, empty, all zeros
    or contains a null or non-finite value. Shorter vectors are zero-padded. Other columns are
    ignored. An empty index or an empty query table returns no rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        model = spark.read.parquet(f"{folder}/model").first()
        self._quantizer = Quantizer(
            *map(np.array, (model.mean, model.rotation, model.centres))
        )
        self._n_waves = model.n_waves
        self._vector_type = model.vector_type

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        folder: str | None = None,
        sample_rows: int = SAMPLE_ROWS,
        first_wave_rows: int = FIRST_ROUND_ROWS,
        seed: int = 0,
    ) -> VectorIndex:
        """Index every row in a new `folder`. Only the cells are fitted, on `sample_rows` rows."""
        spark = vectors.sparkSession
        valid_df = _filter_valid_vectors(vectors)
        folder = folder or new_work_folder(spark)
        n_rows, dim = valid_df.agg(count("*"), F.max(size("embedding"))).first()
        # Take the rows with the lowest hashes so that the sample is independent of partitioning.
        sample_df = valid_df.filter(_row_hash_fraction() * n_rows <= sample_rows)
        sample_embeddings = (
            sample_df.orderBy(_row_hash_fraction())
            .limit(sample_rows)
            .toArrow()["embedding"]
            .combine_chunks()
        )
        sample = (
            _to_padded_matrix(sample_embeddings, dim)
            if len(sample_embeddings)
            else np.zeros((1, dim or 1))
        )
        quantizer = Quantizer.fit(sample, seed)
        quantizer_bc = broadcast_model(spark, quantizer)

        def encode(embeddings: pa.Array) -> tuple:
            codes = quantizer_bc.value.encode(_to_padded_matrix(embeddings, dim))
            offsets = np.arange(len(embeddings) + 1) * codes.bits.shape[1]
            return codes._replace(
                bits=batches.to_binary_array(offsets, codes.bits.ravel())
            )

        size_ratio = max(n_rows / first_wave_rows, 1)
        last_round = math.ceil(math.log(size_ratio, _ROUND_GROWTH_FACTOR))
        round_id = ceil(
            log(
                float(_ROUND_GROWTH_FACTOR),
                greatest(_row_hash_fraction() * size_ratio, lit(1)),
            )
        )
        encoded_df = with_computed(
            valid_df, col("embedding"), _CODES_SCHEMA, lambda: encode
        )
        with_round_df = encoded_df.withColumn("wave", least(round_id, lit(last_round)))
        sorted_df = with_round_df.sortWithinPartitions(
            "wave", "cell", xxhash64("embedding"), "vec_id"
        )
        sorted_df.write.parquet(f"{folder}/rows", partitionBy="wave")

        model = {name: array.tolist() for name, array in vars(quantizer).items()}
        model |= {
            "n_waves": last_round + 1,
            "vector_type": dict(valid_df.dtypes)["embedding"],
        }
        spark.createDataFrame(pa.Table.from_pylist([model])).write.parquet(
            f"{folder}/model"
        )
        return cls(spark, folder)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        confidence: float = CONFIDENCE,
        block_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Return up to `k` nearest neighbours per query: query_id, rank (1-based), vec_id, score.

        score is the exact distance in double precision, with ties broken by ascending vec_id. Rows
        with the query's own id are excluded. Duplicate candidates are returned once per occurrence.
        Queries are deduplicated by id, keeping the lexicographically smallest vector.

        An infinite `confidence` disables pruning by estimated distance, so the result is exact.
        """
        grouped_queries = _filter_valid_vectors(queries).groupBy(
            col("vec_id").alias("query_id")
        )
        unique_queries_df = store(
            grouped_queries.agg(F.min("embedding").alias("embedding"))
        )
        n_queries, max_query_dim = unique_queries_df.agg(
            count("*"), F.max(size("embedding"))
        ).first()
        dim = max(max_query_dim or 0, len(self._quantizer.mean))
        n_blocks = max(math.ceil(n_queries * (8 * dim + 16 * k) / block_bytes), 1)
        block_id_col = pmod(xxhash64("query_id"), lit(n_blocks))
        folders = [new_work_folder(self._spark) for _ in range(n_blocks)]
        for block_id, folder in enumerate(folders):
            block = (
                unique_queries_df.filter(block_id_col == block_id)
                .toArrow()
                .sort_by("query_id")
            )
            ids = block["query_id"].to_numpy()
            vectors = _to_padded_matrix(block["embedding"].combine_chunks(), dim)
            self._search_block(
                _QueryBlock(self._quantizer, ids, vectors, k, confidence), folder
            )
        reader = self._spark.read.schema(
            "query_id bigint, rank int, vec_id bigint, score double"
        )
        return reader.parquet(*[f"{folder}/{self._n_waves - 1}" for folder in folders])

    def recall(
        self, queries: DataFrame, k: int = 10, confidence: float = CONFIDENCE
    ) -> float:
        """Return the recall@k of `search` on `queries`, or 1 if there are no true neighbours.

        The exact search may compare every row with every query, so keep the query set small.
        """
        exact_df, approx_df = (
            self.search(queries, k, c).drop("rank") for c in (math.inf, confidence)
        )
        n_exact = exact_df.count()
        return exact_df.intersectAll(approx_df).count() / n_exact if n_exact else 1.0

    def _search_block(self, block: _QueryBlock, folder: str) -> None:
        """Write the cumulative top k after each round to a subfolder named by the round number."""
        schema = (
            f"vec_id bigint, embedding {self._vector_type}, {_CODES_SCHEMA}, wave int"
        )
        index_df, top_k_dfs = (
            self._spark.read.schema(schema).parquet(f"{self._folder}/rows"),
            [],
        )
        for round_id in range(self._n_waves):
            if top_k_dfs:
                block.narrow(top_k_dfs[0].filter(col("rank") == block.k).toArrow())
            block_bc = broadcast_model(self._spark, block)
            round_df = index_df.filter(col("wave") == round_id)
            matches_df = map_batches(
                round_df,
                lambda record_batches, block_bc=block_bc: block_bc.value.scan(
                    record_batches
                ),
                _RESULTS_SCHEMA,
            )
            candidates_df = reduce(
                DataFrame.union,
                [previous_df.drop("rank") for previous_df in top_k_dfs],
                matches_df,
            )
            ranked_df = top_n_per_group(
                candidates_df, ["query_id"], ["score", "vec_id"], block.k
            ).select("query_id", col("place").alias("rank"), "vec_id", "score")
            ranked_df.write.parquet(f"{folder}/{round_id}")
            top_k_dfs = [
                self._spark.read.schema(ranked_df.schema).parquet(
                    f"{folder}/{round_id}"
                )
            ]
            block_bc.destroy()


class _QueryBlock:
    """A block of queries sorted by id, each with its current search radius."""

    def __init__(
        self,
        quantizer: Quantizer,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        confidence: float,
    ) -> None:
        self.quantizer = quantizer
        self.ids = ids
        self.vectors = vectors
        self.k, self.confidence = k, confidence
        self.reach = np.full(len(ids), np.inf)

    def narrow(self, kth_nearest: pa.Table) -> None:
        self.reach[np.searchsorted(self.ids, kth_nearest["query_id"])] = kth_nearest[
            "score"
        ]

    def scan(self, record_batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each query's top k within one partition, as columns of `_RESULTS_SCHEMA`."""
        search = _TopKSearch(self)
        for batch in record_batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                search.visit(batch[start : start + _ROWS_PER_BATCH])
        query_idx, rank_idx = np.isfinite(search.scores).nonzero()
        yield self.ids[query_idx], search.ids[query_idx, rank_idx], search.scores[
            query_idx, rank_idx
        ]


class _TopKSearch:
    """The `ids` and `scores` of each query's current top k, sorted by distance."""

    def __init__(self, block: _QueryBlock) -> None:
        self._block = block
        self._reach = block.reach.copy()
        self.ids = np.full((len(block.ids), block.k), _NO_ID)
        self.scores = np.full(self.ids.shape, np.inf)
        self.n_measured = 0

    def visit(self, batch: pa.RecordBatch) -> None:
        block = self._block
        ids = batch["vec_id"].to_numpy()
        vectors = _to_padded_matrix(batch["embedding"], block.vectors.shape[1])
        bits = batches.flatten_bytes(batch["bits"])[0].reshape(len(batch), -1)
        scalars = {
            name: batch[name].to_numpy()
            for name in QuantizedVectors._fields
            if name != "bits"
        }
        codes = QuantizedVectors(bits=bits, **scalars)
        if not (is_candidate := _tie_candidate_mask(ids, vectors, block.k)).all():
            ids = ids[is_candidate]
            vectors = vectors[is_candidate]
            codes = QuantizedVectors(*(values[is_candidate] for values in codes))
        for query_idx in self._within_reach(codes):
            lower_bounds = block.quantizer.lower_bounds(
                codes, self._coded(query_idx), block.confidence
            )
            # Mask self-matches with NaN, which fails the comparisons below and sorts last.
            lower_bounds[ids[:, None] == block.ids[query_idx]] = np.nan
            if np.isinf(self._reach[query_idx]).any() and len(ids) > 2 * block.k:
                # Rerank the rows with the smallest bounds first to initialize the search radius.
                cutoff = np.partition(lower_bounds, 2 * block.k, axis=0)[2 * block.k]
                row_idx, col_idx = (lower_bounds < cutoff).nonzero()
                self._rerank(query_idx[col_idx], row_idx, ids, vectors)
                lower_bounds[row_idx, col_idx] = np.nan
            row_idx, col_idx = (
                lower_bounds <= np.square(self._reach[query_idx])
            ).nonzero()
            self._rerank(query_idx[col_idx], row_idx, ids, vectors)

    def _within_reach(self, codes: QuantizedVectors) -> Iterator[np.ndarray]:
        """Return batched indices of the queries with a cell of `codes` in their search radius."""
        cell_starts = np.flatnonzero(batches.is_run_start(codes.cell))
        cell_radii = np.maximum.reduceat(codes.length, cell_starts)
        min_distances = self._block.quantizer.gaps(
            self._coded(slice(None)), codes.cell[cell_starts], cell_radii
        )
        query_idx = np.flatnonzero(min_distances <= self._reach)
        return (
            query_idx[start : start + _QUERIES_PER_BATCH]
            for start in range(0, len(query_idx), _QUERIES_PER_BATCH)
        )

    def _coded(self, query_idx: np.ndarray | slice) -> np.ndarray:
        """Truncate queries to the index dimension. The rest only adds distance, so bounds hold."""
        return self._block.vectors[query_idx, : len(self._block.quantizer.mean)]

    def _rerank(
        self,
        query_idx: np.ndarray,
        row_idx: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Compute exact distances for (query, row) pairs and update each query's top k."""
        scores = np.empty(len(query_idx))
        batch_size = max(_VALUES_PER_BATCH // vectors.shape[1], 1)
        for start in range(0, len(query_idx), batch_size):
            batch_slice = slice(start, start + batch_size)
            differences = vectors[row_idx[batch_slice]]
            differences -= self._block.vectors[query_idx[batch_slice]]
            scores[batch_slice] = np.sqrt(
                np.square(differences, out=differences).sum(axis=1)
            )
        self.n_measured += len(scores)

        in_radius = scores <= self._reach[query_idx]
        updated_idx = np.unique(query_idx[in_radius])
        k = self._block.k
        merged_query_idx = np.append(query_idx[in_radius], updated_idx.repeat(k))
        ids = np.append(ids[row_idx[in_radius]], self.ids[updated_idx])
        scores = np.append(scores[in_radius], self.scores[updated_idx])
        order = np.lexsort((ids, scores, merged_query_idx))
        top_k_idx = order[
            np.searchsorted(merged_query_idx[order], updated_idx)[:, None]
            + np.arange(k)
        ]
        self.ids[updated_idx], self.scores[updated_idx] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )
        self._reach[updated_idx] = np.minimum(
            self._reach[updated_idx], self.scores[updated_idx, -1]
        )


def _tie_candidate_mask(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return a mask that is False for duplicate vectors that cannot be in any query's top `k`.

    One id may be the query's own, so `k` + 1 ids are kept, each at most `k` times. Only adjacent
    duplicates sorted by id are compared, which matches the index's storage order.
    """
    is_group_start = np.append(
        True, (vectors[1:] != vectors[:-1]).any(axis=1) | (ids[1:] < ids[:-1])
    )
    is_id_start = is_group_start | batches.is_run_start(ids)
    id_run_idx, duplicate_idx = batches.expand_segments(
        np.diff(np.flatnonzero(is_id_start), append=len(ids))
    )
    n_earlier_ids = id_run_idx - np.maximum.accumulate(id_run_idx * is_group_start)
    return (n_earlier_ids <= k) & (duplicate_idx < k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding")
    if vectors.select(embedding).dtypes[0][1] != "array<float>":
        embedding = embedding.cast("array<double>")
    # Spark orders NaN above infinity. array_contains returns null for an array with nulls but no NaN.
    max_abs = greatest(array_max(embedding), -array_min(embedding))
    is_valid = (
        (max_abs > 0) & (max_abs < math.inf) & ~array_contains(embedding, math.nan)
    )
    return vectors.filter(isnotnull("vec_id") & is_valid).select(
        col("vec_id").cast("bigint"), embedding.alias("embedding")
    )


def _row_hash_fraction() -> Column:
    """Return a deterministic row hash scaled to [0, 1]."""
    return xxhash64("vec_id", "embedding") / 2.0**64 + 0.5


def _to_padded_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    values, offsets = batches.flatten_lists(vectors)
    if len(values) == len(vectors) * dim:
        return values.astype(np.float64).reshape(-1, dim)
    padded = np.zeros((len(vectors), dim))
    padded[batches.expand_segments(np.diff(offsets))] = values
    return padded
