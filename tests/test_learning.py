"""Training tests on small synthetic corpora with known patterns, including empty and unlabelled rows."""

import random

import pytest

from newsloom.learning import topics
from newsloom.learning.classifier import classify, train_classifier
from tests.support.compare import make_df, settings, collect_sorted_tuples

DOC_SCHEMA = "doc_id bigint, tokens array<string>"


def test_classifier_uses_rare_cue_word_in_large_vocabulary(spark):
    filler_docs = spark.range(27 * 3).selectExpr(
        "transform(sequence(1, 10000), no -> concat('w', id % 27, 'x', no)) tokens",
        "array('good', 'bad', 'plain')[int(id / 27)] mood",
    )
    cue_docs = spark.range(2).selectExpr("array('zzz') tokens", "'good' mood")
    model = train_classifier(filler_docs.union(cue_docs), "mood", iterations=5)
    test_docs = make_df(spark, DOC_SCHEMA, enumerate([["zzz"], []]))
    (_, label, cue_score), (*_, baseline_score) = collect_sorted_tuples(
        classify(test_docs, model)
    )
    assert label == "good" and cue_score > baseline_score


def test_classifier_learns_cue_words(spark):
    rng = random.Random(8)
    label_by_cue = {"rose": "positive", "fell": "negative", "held": None}
    rows = [
        (doc_id, [cue, *rng.sample("abcdefgh", 3)], label_by_cue[cue])
        for doc_id, cue in enumerate(list(label_by_cue) * 20)
    ]
    model = train_classifier(make_df(spark, f"{DOC_SCHEMA}, mood string", rows), "mood")
    test_docs = make_df(
        spark, DOC_SCHEMA, enumerate([["rose", "new"], ["fell"], [], ["new"]])
    )
    rose, fell, empty, unknown = (
        row[1:] for row in collect_sorted_tuples(classify(test_docs, model))
    )
    assert (rose[0], fell[0]) == ("positive", "negative")
    assert empty == unknown and empty[1] < 0.8 < min(rose[1], fell[1])


def test_topics_separate_two_vocabularies(spark):
    rng = random.Random(9)
    rows = [(i, rng.sample("abcdefgh" if i < 30 else "stuvwxyz", 6)) for i in range(60)]
    schema = "article_id bigint, words array<string>"
    docs = make_df(spark, schema, rows).coalesce(1)
    model = topics.train_topics(docs, n_topics=2)
    *known, unknown = collect_sorted_tuples(
        topics.infer_topic_distributions(
            make_df(spark, schema, [*rows, (60, ["?"])]), model
        )
    )
    first_topic = known[0][1]
    assert [topic for _, topic, _ in known] == [first_topic] * 30 + [
        1 - first_topic
    ] * 30
    assert unknown == (60, 0, [0.5, 0.5])
    assert set(
        dict(collect_sorted_tuples(topics.describe_topics(model, docs, 8)))[first_topic]
    ) == set("abcdefgh")


def test_topic_features_include_least_and_most_frequent_words(spark):
    docs = spark.range(300, numPartitions=1).selectExpr(
        "id article_id", "array('everywhere', concat('once', id), string(id % 9)) words"
    )
    model = topics.train_topics(docs, n_topics=2, iterations=2)
    (first_row,) = model.transform(docs.limit(1)).collect()
    assert (
        first_row.features.numNonzeros() == 3
        and model.stages[-1].getSubsamplingRate() == 1
    )
