import itertools

import numpy as np
import pytest

from newsloom.llm import queries
from newsloom.llm.corpus import CORPUS_TABLES
from newsloom.llm.mcd import McdEstimator, chi_square_quantile
from newsloom.llm.quality import STATISTICS, evaluate_quality
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose
from tests.support.compare import assert_same_rows, make_df, collect_sorted_tuples

BASE_COLUMNS = ("doc_id", *STATISTICS, "base_failed")


def assert_statistics_match(quality_df, rows):
    expected = [
        (doc_id, *plain.text_statistics(text).values()) for doc_id, text, *_ in rows
    ]
    assert sorted(collect_sorted_tuples(quality_df, *BASE_COLUMNS), key=repr) == sorted(
        expected, key=repr
    )


def test_quality_results_match_reference_statistics_and_labels(spark, data_dir, stored):
    quality_df = queries.quality_results(spark, data_dir)
    expected = [row | plain.text_statistics(row["text"]) for row in stored("documents")]
    assert_same_rows(quality_df.select(*BASE_COLUMNS), expected)
    assert quality_df.filter("base_failed AND kept").isEmpty()
    kept_by_id = dict(
        collect_sorted_tuples(quality_df.filter("NOT base_failed"), "doc_id", "kept")
    )
    labels = [row for row in stored("labels") if row["doc_id"] in kept_by_id]
    low_quality_kept, high_quality_kept = (
        [kept_by_id[r["doc_id"]] for r in labels if r["quality"] == label]
        for label in (0, 1)
    )
    assert np.mean(high_quality_kept) > 0.97 and np.mean(low_quality_kept) < 0.1


def test_statistics_at_document_and_line_boundaries(spark):
    texts = [
        "a\na\n \n \n\na \na",
        "a",
        "",
        "\n",
        "a\n",
        "é#|\x0b<\x1c\xa0x",
        "a " * 8,
        "a " * 9,
    ]
    texts += [prose(1, 8), prose(1, 8), f"{prose(1, 9)} x\n{prose(1, 8)}", None]
    assert_statistics_match(
        evaluate_quality(documents(spark, texts).coalesce(1)), enumerate(texts)
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


@pytest.mark.parametrize("part_rows", [100, 10_000])
def test_mcd_fits_most_concentrated_half_of_full_dataset(spark, part_rows):
    rng = np.random.default_rng(1)
    inliers = rng.multivariate_normal([1, 2], [[1, 0.8], [0.8, 1]], 3000)
    points = np.vstack([inliers, rng.normal([9, -9], 2, (2000, 2))])
    rows = [("g", point.tolist(), int(rng.integers(2**62))) for point in points]
    vectors_df = make_df(
        spark, "group_id string, vector array<double>, lot bigint", rows
    )
    (model,) = McdEstimator([1e-3, 1e-3], part_rows).fit(vectors_df).table.collect()
    whitening = np.zeros((2, 2))
    whitening[np.tril_indices(2)] = model.whitening
    support_indices = np.argsort(
        np.square((points - model.center) @ whitening.T).sum(axis=1)
    )[:2501]
    assert support_indices.max() < len(inliers)
    np.testing.assert_allclose(
        model.center, points[support_indices].mean(axis=0), atol=0.02
    )
    covariance = np.linalg.inv(whitening.T @ whitening)
    assert covariance[0, 1] / np.sqrt(
        covariance[0, 0] * covariance[1, 1]
    ) == pytest.approx(0.8, abs=0.03)


def test_detects_outliers_per_source(spark):
    def make_tabular_text(seed):
        return prose(seed, 80 + seed % 50).replace(" ", " | ")

    rows = [(i, prose(i, 80 + i), "aa", "news", 0) for i in range(60)]
    rows += [(i, make_tabular_text(i), "aa", None, 0) for i in range(60, 100)]
    rows += [
        (100, make_tabular_text(100), "aa", "news", 0),
        (101, prose(101, 200), "aa", None, 0),
    ]
    rows += [
        (102, make_tabular_text(102), "aa", "rare", 0),
        (103, prose(103, 90), None, "rare", 0),
    ]
    quality_df = evaluate_quality(make_df(spark, CORPUS_TABLES["documents"], rows))
    assert collect_sorted_tuples(quality_df.filter("NOT kept"), "doc_id") == [
        (100,),
        (101,),
        (102,),
    ]


def test_keeps_homogeneous_sources_of_any_size(spark):
    rows = [(i, prose(i, 80 + i), "aa", "news", 0) for i in range(300)]
    for size in 8, 12, 29, 30:
        tabular_texts = [prose(i, 80 + i).replace(" ", " | ") for i in range(size)]
        rows += [
            (1000 * size + i, text, "aa", f"of {size}", 0)
            for i, text in enumerate(tabular_texts)
        ]
    assert (
        evaluate_quality(make_df(spark, CORPUS_TABLES["documents"], rows))
        .filter("NOT kept")
        .isEmpty()
    )


def test_mcd_matches_brute_force_subset_search(spark):
    rng = np.random.default_rng(2)
    points = np.vstack([rng.normal(0, 1, (8, 2)), rng.normal(0, 30, (5, 2))])
    rows = [("g", point.tolist(), i) for i, point in enumerate(points)]
    vectors_df = make_df(
        spark, "group_id string, vector array<double>, lot bigint", rows
    )
    (model,) = McdEstimator([1e-6, 1e-6]).fit(vectors_df).table.collect()
    subsets = map(np.array, itertools.combinations(points, 8))
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    np.testing.assert_allclose(model.center, best_subset.mean(axis=0))


def test_rejects_repeated_words_but_allows_one_duplicate_line(spark):
    line = prose(1, 9)
    repeated_words = " ".join(word for word in prose(2, 8).split() for _ in range(6))
    texts = [
        repeated_words,
        f"{line}\n{prose(3, 45)}\n{line}",
        *(prose(i, 50 + i) for i in range(60)),
    ]
    assert collect_sorted_tuples(
        evaluate_quality(documents(spark, texts)).filter("NOT kept"), "doc_id"
    ) == [(0,)]


def test_identical_rows_yield_nonsingular_covariance(spark):
    docs = make_df(
        spark, CORPUS_TABLES["documents"], [(1, prose(1, 50), "aa", "web", 0)] * 200
    )
    (row,) = evaluate_quality(docs, part_rows=50).distinct().collect()
    assert row.kept and row.distance == pytest.approx(0, abs=1e-6)


def test_handles_edge_case_rows_and_empty_input(spark):
    quality_df = evaluate_quality(make_edge_case_documents(spark))
    assert_statistics_match(quality_df, EDGE_CASE_ROWS)
    assert all(
        kept != failed
        for kept, failed in collect_sorted_tuples(quality_df, "kept", "base_failed")
    )
    assert evaluate_quality(documents(spark, [])).collect() == []
