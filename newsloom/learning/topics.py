"""Topic modeling of news articles with latent Dirichlet allocation.

Words are hashed into a fixed number of buckets, so the model size does not depend on the
vocabulary. No words are filtered out. Each iteration samples from all articles with replacement,
with a sample size close to the corpus size.
"""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    unwrap_udt,
    when,
)

from newsloom.learning.lda import fit_lda
from newsloom.operators.joins import last_row_per_key
from newsloom.runtime import materialize

N_BUCKETS = 2**16

# Document frequencies at which a word's weight is halved. Very common words act as stop words,
# and very rare words link too few articles to be useful.
_HIGH_DOC_FREQ_RATIO = 0.18
_LOW_DOC_FREQ = 4
# Effective count of the most informative words, which lets a few of them outweigh the priors.
_MAX_WEIGHT = 4


def train_topics(
    docs: DataFrame,
    n_topics: int,
    iterations: int = 20,
    seed: int = 1,
    n_buckets: int = N_BUCKETS,
) -> PipelineModel:
    """Train a topic model on `words`. `docs` is scanned several times, so materialize it first.

    Term frequencies are binary, which keeps a few very long articles from dominating a topic.
    """
    if docs.isEmpty():
        raise ValueError("there are no articles with words to learn topics from")
    hasher = HashingTF(
        inputCol="words", outputCol="present", binary=True, numFeatures=n_buckets
    )
    weights = _bucket_weights(hasher.transform(docs))
    # Drop empty buckets, which would take up most of the topics' prior mass.
    used_buckets = np.flatnonzero(weights)
    feature_stages = [
        hasher,
        VectorSlicer(
            indices=used_buckets.tolist(), inputCol="present", outputCol="used"
        ),
        ElementwiseProduct(
            scalingVec=Vectors.dense(weights[used_buckets]),
            inputCol="used",
            outputCol="features",
        ),
    ]
    lda = LDA(
        k=n_topics,
        maxIter=iterations,
        subsamplingRate=1.0,
        learningOffset=1.0,
        # Mild priors keep short articles from converging on a topic before the topics have formed.
        docConcentration=[2.0],
        topicConcentration=0.5,
        optimizeDocConcentration=False,
        seed=seed,
    )
    terms = unwrap_udt(col("used"))["indices"].alias("terms")
    terms_df = PipelineModel(feature_stages).transform(docs).select(terms)
    return PipelineModel(
        [*feature_stages, fit_lda(lda, terms_df, weights[used_buckets])]
    )


def _bucket_weights(hashed_df: DataFrame) -> np.ndarray:
    """Return bucket weights: positive if non-empty, and `_MAX_WEIGHT` for the most informative."""
    idf_model = IDF(inputCol="present", outputCol="weighted").fit(hashed_df)
    doc_freq = np.rint((idf_model.numDocs + 1) / np.exp(idf_model.idf.toArray()) - 1)
    stop_word_penalty = (doc_freq / idf_model.numDocs / _HIGH_DOC_FREQ_RATIO) ** 8
    weights = doc_freq**2 / (doc_freq**2 + _LOW_DOC_FREQ**2) / (1 + stop_word_penalty)
    return _MAX_WEIGHT * weights / (weights.max() or 1)


def describe_topics(
    model: PipelineModel, docs: DataFrame, n_words: int = 10
) -> DataFrame:
    """Return top_words per topic: the most common word in `docs` for each of its top buckets."""
    hasher, slicer, _, lda = model.stages
    words_df = docs.select(explode(array_distinct("words")).alias("word"))
    # Materialize, or the join's null check on bucket is pushed down and hashes every occurrence.
    doc_freq_df = materialize(words_df.groupBy("word").count())
    bucket = get(unwrap_udt(col("used"))["indices"], 0).alias("bucket")
    hashed_df = PipelineModel([hasher, slicer]).transform(
        doc_freq_df.withColumn("words", array("word"))
    )
    labels_df = last_row_per_key(
        hashed_df.select(bucket, "count", "word"), ["bucket"], ["count", "word"]
    )
    # Small enough to broadcast: exactly n_words rows per topic.
    top_buckets_df = lda.describeTopics(n_words).select(
        "topic", posexplode("termIndices").alias("place", "bucket")
    )
    top_words = sort_array(collect_list(struct("place", "word")))["word"].alias(
        "top_words"
    )
    return (
        labels_df.join(broadcast(top_buckets_df), "bucket")
        .groupBy("topic")
        .agg(top_words)
    )


def infer_topic_distributions(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """Return the dominant topic and topic mixture per article_id (uniform if no word is known)."""
    n_topics = model.stages[-1].getK()
    probs = col("shares")
    mixture = when(array_max(probs) > 0, probs).otherwise(
        lit([1 / n_topics] * n_topics)
    )
    topic = (array_position("mix", array_max("mix")) - 1).cast("int")
    return (
        model.transform(docs)
        .select("article_id", vector_to_array(col("topicDistribution")).alias("shares"))
        .select("article_id", mixture.alias("mix"))
        .select("article_id", topic.alias("topic"), "mix")
    )
