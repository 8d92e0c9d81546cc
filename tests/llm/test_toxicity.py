import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from newsloom.llm import queries, toxicity
from newsloom.llm.corpus import read_table
from newsloom.llm.toxicity import fit_severity, score_severity, extract_text_features
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose
from tests.support.compare import make_df, collect_sorted_tuples

# Made-up words representing insults, in order of increasing severity.
CUES = ["", "grumpf", "zorgle", "xyxyxy"]


def make_grades_df(spark, rows):
    return make_df(spark, "doc_id bigint, grade int", rows)


def make_graded_documents(spark, n_docs):
    grades = random.Random(1).choices(range(4), [5, 2, 2, 1], k=n_docs)
    texts = [
        f"{prose(i, 40)} {CUES[grade]} {CUES[grade]}" for i, grade in enumerate(grades)
    ]
    return documents(spark, texts), grades


def test_ordinal_model_predicts_four_grades_from_one_score(spark):
    docs, grades = make_graded_documents(spark, 600)
    model = fit_severity(docs, make_grades_df(spark, enumerate(grades[:400])))
    assert list(model.grades) == [0, 1, 2, 3] and np.all(np.diff(model.thresholds) > 0)
    scored = (
        score_severity(docs.where("doc_id >= 400"), model).orderBy("doc_id").toPandas()
    )
    assert np.mean(scored["grade"] == grades[400:]) > 0.97
    probs = np.stack(scored["grade_probabilities"])
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    np.testing.assert_allclose(probs @ range(4), scored["expected_severity"])
    np.testing.assert_allclose(1 - probs[:, 0], scored["p_toxic"], atol=1e-12)
    assert (
        probs.min() >= 0
        and np.abs(scored["expected_severity"] - grades[400:]).mean() < 0.1
    )


def test_learns_thousands_of_cue_words(spark):
    texts = [
        f"{prose(i, 30)} q{i // 6}" if i % 2 else prose(i, 30) for i in range(18_000)
    ]
    model = fit_severity(
        documents(spark, texts), make_grades_df(spark, enumerate([0, 1] * 9000))
    )
    cue_features = extract_text_features(pa.array([f"q{i}" for i in range(3000)]))[1]
    # Allow for a few hash collisions between cue words and common words.
    assert np.isin(cue_features, model.features[model.weights > 0]).mean() > 0.995


def test_solver_reaches_local_minimum_of_reference_loss():
    rng = np.random.default_rng(0)
    dense = (rng.random((400, 12)) < 0.2).astype(np.float32)
    grades = np.digitize(3 * dense[:, :4].sum(axis=1) + rng.logistic(size=400), [3, 6])
    indices = [np.flatnonzero(row) for row in dense]
    values = [np.ones(len(features), np.float32) for features in indices]
    solver = toxicity._CoordinateDescentSolver(
        pa.table({"grade": grades, "features": indices, "values": values})
    )
    params = np.append(solver.run().thresholds, solver.weights)

    def compute_loss(thresholds, weights):
        cumulative_probs = 1 / (
            1 + np.exp((dense * solver.scales @ weights)[:, None] - thresholds)
        )
        likelihoods = np.diff(cumulative_probs, prepend=0, append=1)[range(400), grades]
        penalties = (
            toxicity.L1_PENALTY * abs(weights) + toxicity.L2_PENALTY * weights**2 / 2
        )
        return penalties.sum() - np.log(likelihoods).sum()

    perturbed = [
        params + sign * step for sign in (0.1, -0.1) for step in np.eye(len(params))
    ]
    assert compute_loss(params[:2], params[2:]) < min(
        compute_loss(p[:2], p[2:]) for p in perturbed
    )


def test_weight_updates_do_not_oscillate_on_strong_feature():
    grades = [1] * 9 + [0] * 991
    features = [[0]] * 10 + [[1]] * 990
    values = pa.array([[3.0]] * 1000, pa.list_(pa.float32()))
    solver = toxicity._CoordinateDescentSolver(
        pa.table({"grade": grades, "features": features, "values": values})
    )
    assert [solver._move_weight(0) for _ in range(30)][-1] < 1e-6


def test_classifies_held_out_documents(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    grades = labels.select("doc_id", col("toxic").alias("grade"))
    model = fit_severity(docs, grades.where("doc_id % 4 != 1"))
    ground_truth = (
        grades.where("doc_id % 4 = 1").dropna().withColumnRenamed("grade", "truth")
    )
    scored = score_severity(docs, model).join(ground_truth, "doc_id").toPandas()
    toxic, non_toxic = (scored[scored["truth"] == grade] for grade in (1, 0))
    assert toxic["toxic"].mean() > 0.6 and non_toxic["toxic"].mean() < 0.03


def test_toxicity_report_covers_all_documents_and_matches_labels(
    spark, data_dir, stored
):
    predictions = dict(
        collect_sorted_tuples(
            queries.toxicity_grades(spark, data_dir), "doc_id", "toxic"
        )
    )
    assert predictions.keys() == {row["doc_id"] for row in stored("documents")}
    labels = [row for row in stored("labels") if row["toxic"] is not None]
    assert (
        np.mean([predictions[row["doc_id"]] == row["toxic"] for row in labels]) > 0.98
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs, grades = make_graded_documents(spark, 200)
    labels = make_grades_df(spark, enumerate(grades))
    single_partition, multi_partition = (
        fit_severity(docs.repartition(n), labels, max_examples=80) for n in (1, 7)
    )
    np.testing.assert_array_equal(single_partition.weights, multi_partition.weights)
    assert len(fit_severity(docs, labels, max_examples=1).grades) == 1
    assert len(fit_severity(docs, labels, max_feature_values=70).grades) == 1


def test_edge_case_rows_and_labels(spark):
    labels = make_grades_df(
        spark, [(None, 1), (1, 0), (2, None), (4, 0), (4, 2), (8, 0), (10, 0), (77, 5)]
    )
    docs = make_edge_case_documents(spark)
    model = fit_severity(docs, labels)
    assert list(model.grades) == [0, 2]
    scored = collect_sorted_tuples(
        score_severity(docs, model), "doc_id", "expected_severity"
    )
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= severity <= 2 for _, severity in scored
    )
    assert dict(scored)[1] == dict(scored)[2] == dict(scored)[3]


def test_predicts_non_toxic_without_training_examples_or_features(spark):
    docs = documents(spark, ["", None, "grumpf"])
    for labels in [], [(0, 0), (1, 1), (2, 0)]:
        model = fit_severity(docs, make_grades_df(spark, labels))
        assert collect_sorted_tuples(
            score_severity(docs.where("doc_id = 2"), model), "toxic"
        ) == [(False,)]
    featureless_model = fit_severity(docs, make_grades_df(spark, [(0, 0), (1, 1)]))
    assert (
        not len(featureless_model.weights)
        and score_severity(docs.limit(0), featureless_model).count() == 0
    )
