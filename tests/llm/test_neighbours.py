"""Test vector search against brute force, and distance estimates against exact distances."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from newsloom.llm import neighbours, queries
from newsloom.llm.bit_codes import Quantizer
from newsloom.llm.corpus import CORPUS_TABLES
from newsloom.llm.neighbours import VectorIndex
from tests.support.compare import make_df, collect_sorted_tuples


def table(spark, rows):
    return make_df(spark, CORPUS_TABLES["embeddings"], rows)


def make_clustered_vectors(n_rows: int, dim: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(dim)
    centroids = 100 + rng.standard_normal((12, dim))
    return (
        rng.choice(centroids, n_rows) + noise * rng.standard_normal((n_rows, dim))
    ).astype("f")


def brute_force_neighbours(rows, query_ids, k=10) -> list[tuple]:
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([x for _, x in rows], np.float64)
    nearest = []
    for query_id in sorted(query_ids):
        distances = np.linalg.norm(vectors - vectors[ids == query_id][0], axis=1)
        top_k = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id][:k]
        nearest += [
            (query_id, rank, ids[i], distances[i]) for rank, i in enumerate(top_k, 1)
        ]
    return nearest


def recall(actual, rows, query_ids) -> float:
    """Return recall against brute force, asserting results are complete, sorted and exactly scored."""
    actual, expected, vectors = (
        collect_sorted_tuples(actual),
        brute_force_neighbours(rows, query_ids),
        dict(rows),
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_distance_estimates_are_unbiased_and_lower_bounds_hold():
    vectors = np.random.default_rng(1).standard_normal((3000, 100))
    quantizer = Quantizer.fit(vectors[:500], seed=0)
    query_vectors = vectors[-50:]
    codes = quantizer.encode(vectors)
    assert codes.bits.shape == (3000, 16) and codes.bits.dtype == np.uint8
    exact_sq_distances = np.square(vectors[:, None] - query_vectors).sum(axis=2)
    errors = quantizer.lower_bounds(codes, query_vectors, 0) - exact_sq_distances
    assert abs(errors.mean()) < 0.05 * errors.std()
    assert (
        0
        < np.mean(
            quantizer.lower_bounds(codes, query_vectors, neighbours.CONFIDENCE)
            > exact_sq_distances
        )
        < 1 / 160
    )


def test_nearest_vectors_report_meets_recall_target(spark, data_dir, stored):
    rows = [(row["vec_id"], row["embedding"]) for row in stored("embeddings")]
    rows = [
        (vec_id, vector) for vec_id, vector in rows if vector and None not in vector
    ]
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
    assert recall(queries.nearest_vectors(spark, data_dir), rows, query_ids) >= 0.97


@pytest.mark.parametrize(("size", "noise"), [(3, 1), (64, 10), (200, 0.001)])
def test_recall_across_wave_partitions_and_query_blocks(spark, tmp_path, size, noise):
    rows = list(enumerate(make_clustered_vectors(4000, size, noise).tolist()))
    vectors_df = table(spark, rows).repartition(3)
    index_dir = tmp_path / "index"
    VectorIndex.build(vectors_df, str(index_dir), sample_rows=1000, first_wave_rows=100)
    assert len(list(index_dir.glob("rows/wave=*"))) == 3
    assert pq.read_table(index_dir / "rows").num_rows == 4000
    reloaded_index = VectorIndex(spark, str(index_dir))
    result_df = reloaded_index.search(
        vectors_df.filter("vec_id < 100"), block_bytes=60 * (8 * size + 160)
    )
    assert recall(result_df, rows, range(100)) >= 0.98


def test_lower_bounds_prune_most_exact_distance_computations(spark, tmp_path):
    vectors = make_clustered_vectors(20_000, 128, 0.3)
    index = VectorIndex.build(
        table(spark, enumerate(vectors.tolist())), str(tmp_path / "index")
    )
    block = neighbours._QueryBlock(
        index._quantizer, np.arange(50), vectors[:50].astype(float), 10, 2.5
    )
    search = neighbours._TopKSearch(block)
    for batch in pq.read_table(tmp_path / "index" / "rows").to_batches():
        search.visit(batch)
    assert 50 * 10 <= search.n_measured < 0.05 * 50 * 20_000


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors = make_clustered_vectors(3000, 16, 1)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))[::-1]
    vectors_df = table(spark, rows).repartition(4)
    index = VectorIndex.build(vectors_df, first_wave_rows=500)
    result_df = index.search(vectors_df.filter("vec_id % 300 = 0"))
    assert collect_sorted_tuples(result_df) == brute_force_neighbours(
        rows, range(0, 3000, 300)
    )


def test_prunes_duplicate_vectors_that_cannot_enter_top_k(spark, tmp_path):
    vectors = make_clustered_vectors(30_000, 16, 1)
    vectors[::3] = vectors[0]
    rows = [*enumerate(vectors.tolist()), *[(0, vectors[0].tolist())] * 40][::-1]
    index = VectorIndex.build(table(spark, rows).coalesce(1), str(tmp_path / "index"))
    query_ids = np.array([0, 3, 33, 29_997])
    block = neighbours._QueryBlock(
        index._quantizer, query_ids, vectors[query_ids].astype(float), 10, 2.5
    )
    search = neighbours._TopKSearch(block)
    for batch in pq.read_table(tmp_path / "index" / "rows").to_batches(2048):
        search.visit(batch)
    assert search.ids.ravel().tolist() == [
        neighbour_id
        for _, _, neighbour_id, _ in brute_force_neighbours(rows, query_ids)
    ]
    assert search.n_measured < 0.05 * len(query_ids) * 10_000


def test_index_recall_matches_reference_recall(spark):
    rows = list(enumerate(make_clustered_vectors(2000, 64, 10).tolist()))
    index = VectorIndex.build(table(spark, rows))
    query_df = table(spark, rows[:40])
    assert recall(index.search(query_df, confidence=math.inf), rows, range(40)) == 1
    zero_confidence_recall = recall(
        index.search(query_df, confidence=0), rows, range(40)
    )
    assert index.recall(query_df, confidence=0) == zero_confidence_recall < 0.99
    assert index.recall(table(spark, [])) == 1


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf],
    ]
    rows = [
        (0, [3.0, 4.0]),
        (0, [3.0, 4.0]),
        (1, [3.0]),
        (2, [0.0, 8.0]),
        (2, [0.0, 8.0]),
    ]
    rows += [(None, [3.0, 4.0]), *enumerate(invalid_vectors, 3)]
    conflicting_columns = dict.fromkeys(["cell", "wave", "score", "a.b"], lit(1))
    vectors_df = table(spark, rows).withColumns(conflicting_columns)
    index = VectorIndex.build(vectors_df)
    result_df = index.search(
        vectors_df.filter("vec_id NOT IN (1, 2) OR vec_id IS NULL")
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 1, 4.0),
        (0, 2, 2, 5.0),
        (0, 3, 2, 5.0),
    ]
    assert collect_sorted_tuples(
        index.search(table(spark, [(9, [3.0, 0.0, 2.0])]), k=1)
    ) == [(9, 1, 1, 2.0)]
    assert index.search(table(spark, [])).collect() == []
    assert VectorIndex.build(table(spark, [])).search(vectors_df).collect() == []
