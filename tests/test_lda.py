"""Tests comparing batched LDA training with MLlib's implementation on synthetic documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA

from newsloom.learning import lda, topics
from newsloom.runtime import materialize


@pytest.mark.parametrize("n_docs", [302, 1])
def test_topics_match_mllib_without_per_document_inference(
    spark, monkeypatch, tmp_path, n_docs
):
    rng = np.random.default_rng(3)
    rows = [
        (i, [f"w{word_id}" for word_id in rng.integers(60, size=i % 25) + i % 3 * 50])
        for i in range(300)
    ]
    rows += [rows[7], (300, [f"w{word_id}" for word_id in range(900)])]
    schema = "article_id bigint, words array<string>"
    docs = spark.createDataFrame(
        spark.sparkContext.parallelize(rows[-n_docs:], 5), schema
    )
    docs = materialize(docs)
    with monkeypatch.context() as patch:
        patch.setattr(
            LDA, "_fit", lambda *_: pytest.fail("documents are inferred one by one")
        )
        # Simulate a large archive by using fewer tasks than partitions.
        patch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
        topics.train_topics(docs, n_topics=3, iterations=4).save(f"{tmp_path}/model")
    *feature_stages, actual_model = PipelineModel.load(f"{tmp_path}/model").stages

    encoded_docs = PipelineModel(feature_stages).transform(docs)
    params = {
        param.name: value for param, value in actual_model.extractParamMap().items()
    }
    expected_model = LDA(**params).fit(encoded_docs)
    assert (params["k"], params["maxIter"], params["seed"]) == (3, 4, 1)
    matrices = [
        model.topicsMatrix().toArray() for model in (actual_model, expected_model)
    ]
    np.testing.assert_allclose(*matrices, rtol=1e-8)
    distributions = [
        [
            row.topicDistribution.toArray()
            for row in model.transform(encoded_docs).collect()
        ]
        for model in (actual_model, expected_model)
    ]
    np.testing.assert_allclose(*distributions, rtol=1e-8)


def test_padded_batches_are_bounded_and_preserve_all_terms():
    docs = [list(range(i % 90)) for i in range(3000)] + [list(range(50_000))]
    actual = {}
    for rows, terms, term_masks in lda._iter_padded_batches(pa.array(docs)):
        assert len(rows) == 1 or terms.size <= 2**15
        actual |= {
            row: doc_terms[mask].tolist()
            for row, doc_terms, mask in zip(rows, terms, term_masks)
        }
    assert actual == {row: terms for row, terms in enumerate(docs) if terms}


def test_describe_topics_hashes_words_after_aggregation(spark, capsys):
    docs = spark.range(40, numPartitions=1).selectExpr(
        "array('all', string(id % 4)) words"
    )
    model = topics.train_topics(docs, n_topics=2, iterations=1, n_buckets=64)
    topics.describe_topics(model, docs).explain()
    plan = capsys.readouterr().out
    assert "UDF" in plan and "UDF" not in plan.partition("partial_count")[2]
