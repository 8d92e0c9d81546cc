"""Batched online variational Bayes for latent Dirichlet allocation.

`LDA.fit` runs inference one document at a time, so small matrix operations dominate its runtime.
Here each task batches documents of similar length and updates them together. The update steps,
convergence criterion and random draws match `LDA.fit`, so the same seed gives the same model.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.mllib import linalg
from pyspark.mllib.common import callJavaFunc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

# Initial values are drawn from a gamma distribution with this shape and mean 1.
_INIT_GAMMA_SHAPE = 100.0
# A document has converged once the mean absolute change in its topic counts is at most this.
_TOLERANCE = 1e-3
# Maximum terms per batch, including padding. A single-document batch may exceed it.
_TERMS_PER_BATCH = 2**15
_TASKS_PER_CORE = 2

_DIGAMMA_SERIES = (-1 / 12, 691 / 32760, -1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12)


def fit_lda(lda: LDA, docs: DataFrame, weights: np.ndarray) -> LocalLDAModel:
    """Fit `lda` on the term indices in the `terms` column, using `weights` as the term counts.

    The document and topic concentrations must both be set, and are not optimized.
    """
    if lda.getOptimizer() != "online" or lda.getOptimizeDocConcentration():
        raise ValueError(
            "only the online optimizer with fixed concentrations is supported"
        )
    spark = docs.sparkSession
    sample_rate = lda.getSubsamplingRate()
    rng = spark._jvm.java.util.Random(lda.getSeed())
    topics = _draw_initial_values(spark, [rng.nextLong()], lda.getK() * len(weights))
    topics = topics.reshape(lda.getK(), -1)
    indexed_df = docs.select(
        spark_partition_id().alias("part"),
        monotonically_increasing_id().alias("no"),
        "terms",
    ).persist()
    try:
        n_partitions, n_steps = indexed_df.rdd.getNumPartitions(), 0
        for _ in range(lda.getMaxIter()):
            sample_df = indexed_df.sample(True, sample_rate, rng.nextLong())
            if sample_df.isEmpty():
                continue
            seed, n_steps = rng.nextLong(), n_steps + 1
            init_counts = _draw_initial_values(
                spark, range(seed, seed + n_partitions), lda.getK()
            )
            counts = _expected_counts(
                sample_df, weights, topics, lda.getDocConcentration(), init_counts
            )
            if counts.any():
                step_size = (
                    lda.getLearningOffset() + n_steps
                ) ** -lda.getLearningDecay()
                topics = (1 - step_size) * topics + step_size * (
                    counts / sample_rate + lda.getTopicConcentration()
                )
    finally:
        indexed_df.unpersist()
    return _to_mllib_model(spark, lda, topics)


def _draw_initial_values(
    spark: SparkSession, seeds: Iterable[int], size: int
) -> np.ndarray:
    """Draw one row of `size` gamma samples per seed, using the same generator as MLlib."""
    distributions = spark._jvm.breeze.stats.distributions
    gamma = distributions.Gamma
    basis = distributions.RandBasis
    twister = getattr(spark._jvm, "org.apache.commons.math3.random.MersenneTwister")
    samplers = (
        gamma(_INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, basis(twister(seed)))
        for seed in seeds
    )
    return np.array(
        [sampler.sample(size).mkString(" ").split() for sampler in samplers], float
    )


def _to_mllib_model(spark: SparkSession, lda: LDA, topics: np.ndarray) -> LocalLDAModel:
    """Build a JVM model from `topics` and the params of `lda`. PySpark has no such constructor."""
    n_topics, n_terms = topics.shape
    package = spark._jvm.org.apache.spark
    mllib_model = callJavaFunc(
        spark.sparkContext,
        package.mllib.clustering.LocalLDAModel,
        linalg.DenseMatrix(n_terms, n_topics, topics.ravel()),
        linalg.DenseVector(np.full(n_topics, lda.getDocConcentration())),
        lda.getTopicConcentration(),
        _INIT_GAMMA_SHAPE,
    )
    model = package.ml.clustering.LocalLDAModel(
        lda.uid, n_terms, mllib_model, spark._jsparkSession
    )
    return lda._copyValues(LocalLDAModel(model)).copy()


def _expected_counts(
    docs: DataFrame,
    weights: np.ndarray,
    topics: np.ndarray,
    prior: list[float],
    init_counts: np.ndarray,
) -> np.ndarray:
    """Compute the expected topic-term counts. Each task's output is bounded by the model size."""
    sc = docs.sparkSession.sparkContext
    likelihoods = _exp_digamma(topics) / _exp_digamma(topics.sum(axis=1, keepdims=True))
    shared = sc.broadcast(
        (weights, np.ascontiguousarray(likelihoods.T), prior, init_counts)
    )
    names = [f"topic_{i}" for i in range(len(topics))]
    schema_ddl = ", ".join(["term bigint", *(f"{name} double" for name in names)])
    sums = (
        docs.coalesce(_TASKS_PER_CORE * sc.defaultParallelism)
        .mapInArrow(partial(_sum_sufficient_stats, shared, names), schema_ddl)
        .groupBy("term")
        .sum(*names)
        .toArrow()
    )
    shared.destroy()
    terms, *per_topic = (column.to_numpy() for column in sums.columns)
    sufficient_stats = np.zeros_like(topics)
    sufficient_stats[:, terms] = per_topic
    return sufficient_stats * likelihoods


def _sum_sufficient_stats(
    shared: Broadcast, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each term's expected counts divided by its likelihoods, summed over the partition."""
    weights, likelihoods, prior, init_counts = shared.value
    sums = np.zeros(likelihoods.shape[::-1])
    for batch in batches:
        # Deduplicate documents sampled more than once, so inference runs once for each.
        _, rows, n_draws = np.unique(
            batch["no"].to_numpy(), return_index=True, return_counts=True
        )
        partition_ids = batch["part"].to_numpy()[rows]
        for doc_indices, terms, is_term in _iter_padded_batches(
            batch["terms"].take(rows)
        ):
            counts = weights[terms] * is_term
            term_probs = np.ascontiguousarray(
                likelihoods.take(terms, axis=0).swapaxes(1, 2)
            )
            mixtures = _infer_topic_mixtures(
                counts,
                term_probs,
                np.array(prior),
                init_counts[partition_ids[doc_indices]],
            )
            ratios = (
                _count_likelihood_ratios(counts, term_probs, mixtures)
                * n_draws[doc_indices, None]
            )
            for topic_sums, topic_weights in zip(sums, mixtures.T):
                contributions = ratios * topic_weights[:, None]
                topic_sums += np.bincount(
                    terms.ravel(), contributions.ravel(), len(weights)
                )
    used_terms = np.flatnonzero(sums.any(axis=0))
    yield pa.record_batch([used_terms, *sums[:, used_terms]], ["term", *names])


def _iter_padded_batches(
    docs: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, padded terms, non-padding mask) per batch of similar-length documents."""
    offsets = docs.offsets.to_numpy()
    terms = docs.values.to_numpy()
    lengths = np.diff(offsets)
    remaining = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(remaining):
        positions = np.arange(lengths[remaining[0]])
        candidates = remaining[: max(_TERMS_PER_BATCH // len(positions), 1)]
        doc_indices, remaining = np.split(
            remaining, [np.count_nonzero(2 * lengths[candidates] > len(positions))]
        )
        is_term = positions < lengths[doc_indices, None]
        yield doc_indices, terms[
            offsets[doc_indices, None] + positions * is_term
        ], is_term


def _infer_topic_mixtures(
    counts: np.ndarray,
    term_probs: np.ndarray,
    prior: np.ndarray,
    topic_counts: np.ndarray,
) -> np.ndarray:
    """Return each document's unnormalized topic mixture from the iteration where it converges.

    `term_probs` has shape (documents, topics, terms).
    """
    result = np.empty_like(topic_counts)
    mixtures = _exp_digamma(topic_counts)
    rows = np.arange(len(counts))
    is_active = np.ones(len(counts), bool)
    uniform = np.full(topic_counts.shape[1], 1 / topic_counts.shape[1])
    while len(rows):
        updated = (
            mixtures
            * (
                term_probs
                @ _count_likelihood_ratios(counts, term_probs, mixtures)[:, :, None]
            )[:, :, 0]
            + prior
        )
        still_active = is_active & (
            np.abs(updated - topic_counts) @ uniform > _TOLERANCE
        )
        topic_counts = updated
        mixtures = _exp_digamma(updated)
        (converged,) = (is_active ^ still_active).nonzero()
        if not len(converged):
            continue
        result[rows[converged]], is_active = mixtures[converged], still_active
        # Dropping documents copies the batch, so wait until a third of them have converged.
        if 3 * np.count_nonzero(still_active) <= 2 * len(rows):
            state = rows, is_active, counts, term_probs, topic_counts, mixtures
            rows, is_active, counts, term_probs, topic_counts, mixtures = (
                x[still_active] for x in state
            )
    return result


def _count_likelihood_ratios(
    counts: np.ndarray, term_probs: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    """Divide each term's count by its likelihood under the document's topic mixture."""
    totals = (mixtures[:, None, :] @ term_probs)[:, 0]
    totals += 1e-100
    return np.divide(counts, totals, out=totals)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) using the asymptotic series at x + 6 and the recurrence back to x."""
    shifted = x + 6
    inverse = 1 / shifted
    inverse_square = inverse * inverse
    correction = np.zeros(x.shape)
    for coefficient in _DIGAMMA_SERIES:
        correction += coefficient
        correction *= inverse_square
    # 1/x + ... + 1/(x + 5), summed in pairs from both ends.
    end_product = x * (x + 5)
    correction -= (2 * x + 5) * (
        1 / end_product + 1 / (end_product + 4) + 1 / (end_product + 6)
    ) + 0.5 * inverse
    # MLlib's digamma is up to 3e-9 too low. Match that bias so a seed reproduces the same model.
    mllib_inv_square = 1 / np.maximum(x, x - np.floor(x) + 49) ** 2
    correction -= (
        mllib_inv_square * mllib_inv_square * (1 / 60 - mllib_inv_square / 126)
    )
    return shifted * np.exp(correction)
