"""Tests for the shuffle volume of neural network taggers with large vocabularies."""

import numpy as np

from newsloom.functions.tokens import CHAR_IDS
from newsloom.operators.language.network import NetworkTaggers, WindowNetwork
from newsloom.sources.taggers import UNKNOWN_TOKEN
from tests.support.compare import make_df, shuffled_bytes, collect_sorted_tuples


def documents(spark, n_docs):
    return spark.range(n_docs, numPartitions=2).selectExpr(
        "id doc_id",
        "transform(sequence(1, 20), no -> concat('w', pmod(hash(id, no), 50))) tokens",
    )


def test_embeddings_are_not_replicated_per_document(spark):
    rng = np.random.default_rng(0)
    words = [UNKNOWN_TOKEN, *map("w{}".format, range(40))]
    vocab_rows = [
        ("org", word, word_id, rng.normal(size=300))
        for word_id, word in enumerate(words)
    ]
    vocab = make_df(
        spark, "task string, token string, word_id int, vec array<double>", vocab_rows
    )
    shapes = (max(CHAR_IDS.values()) + 1, 2), (3 * 300 + 2, 4), (4, 2)
    models = {"org": WindowNetwork(["O", "B"], *map(rng.standard_normal, shapes))}

    def predict_labels(taggers):
        return collect_sorted_tuples(
            taggers.tag(documents(spark, 500)).select("doc_id", taggers.labels("org"))
        )

    bytes_before = shuffled_bytes(spark)
    joined_labels = predict_labels(NetworkTaggers(vocab, models, max_values=0))
    assert shuffled_bytes(spark) - bytes_before < 2**20
    assert joined_labels == predict_labels(NetworkTaggers(vocab, models))
