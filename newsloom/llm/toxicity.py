"""Grades toxicity by cumulative-link ordinal regression (McCullagh, 1980) on hashed words.

Each text has a score s, the weighted sum of its features, and P(grade > k) = sigmoid(s - t[k]) for
ascending thresholds t. All thresholds share the weights, so the probabilities never cross. The
model is fitted on a bounded sample of labelled rows, has a fixed size, and scores texts without a
shuffle. During training, each feature is scaled by how overrepresented it is in toxic texts
(Wang and Manning, 2012), so that rare insults outweigh spurious correlations among common words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, size, xxhash64

from newsloom.llm import batches
from newsloom.llm.corpus import store, sanitize_text, with_computed
from newsloom.llm.words import Words, hash_spans, mix64
from newsloom.runtime import broadcast_model

FEATURE_BITS = 22
STEM_BYTES = 6
MAX_EXAMPLES = 20_000
MAX_FEATURE_VALUES = 6_000_000

# Smoothing: each feature gets this many pseudo-examples with the overall grade distribution.
PRIOR_EXAMPLES = 8
L1_PENALTY = 0.2
L2_PENALTY = 1.0
# Each sweep grows the active set by up to this many weights, or half its size if larger, steepest
# gradient first. Sweeps continue until all weights converge.
NEW_WEIGHTS_PER_SWEEP = 40
TOLERANCE = 0.01
# Score changes up to this size less than double the curvature, so a Newton step lowers the loss.
_MAX_SAFE_STEP = 0.5


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending `grades`, the thresholds between them, and the nonzero weights.

    `toxic_share` is the fraction of training examples with a grade above 0.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    toxic_share: float

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return a probability matrix with one row per score and one column per grade."""
        cdf = _sigmoid(self.thresholds - scores[:, None])
        return np.diff(cdf, prepend=0.0, append=1.0)


def fit_severity(
    docs: DataFrame,
    grades: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_feature_values: int = MAX_FEATURE_VALUES,
) -> OrdinalModel:
    """Fit a model on the documents labelled in `grades` (doc_id, grade); grade 0 is non-toxic.

    Documents are sampled by a hash of their ID. The sample has at most `max_examples` documents,
    or fewer if their total feature count exceeds `max_feature_values`. Labels with a null ID or
    grade are ignored, the highest grade per ID is used, and duplicate rows count once. With no
    training examples, the model predicts grade 0 for every text.
    """
    labels = (
        grades.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(labels), "doc_id")
    schema = "features array<int>, values array<float>"
    featurized = with_computed(
        labelled, sanitize_text(), schema, lambda: _build_feature_lists
    )
    sample_key = xxhash64("doc_id", "text").alias("lot")
    examples = store(
        featurized.select(sample_key, "grade", "features", "values").dropDuplicates(
            ["lot"]
        )
    )

    sizes = (
        examples.select("lot", size("features"))
        .orderBy("lot")
        .limit(max_examples)
        .toArrow()
    )
    n_sampled = np.searchsorted(
        np.cumsum(sizes[1].to_numpy()), max_feature_values, "right"
    )
    is_sampled = (
        col("lot") <= sizes["lot"][n_sampled - 1].as_py() if n_sampled else lit(False)
    )
    return _CoordinateDescentSolver(
        examples.filter(is_sampled).toArrow().sort_by("lot")
    ).run()


def score_severity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add expected_severity, grade, grade_probabilities, p_toxic and toxic.

    `grade` is the median of the predicted distribution, with ties going to the lower grade.
    `p_toxic` is the probability of a grade above 0. `toxic` flags texts where it exceeds 0.5 or, if
    lower, the fraction of toxic training examples, which weights both classes' errors equally.
    Texts with no words, or only out-of-vocabulary words, score 0 and are never flagged as toxic.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def load_kernel():
        fitted = model_broadcast.value
        weights = np.zeros(2**FEATURE_BITS, np.float32)
        weights[fitted.features] = fitted.weights

        def predict_batch(texts: pa.Array) -> tuple:
            text_idx, features, values = extract_text_features(texts)
            scores = np.bincount(text_idx, values * weights[features], len(texts))
            probs = fitted.probabilities(scores)
            median = fitted.grades[(probs.cumsum(axis=1) < 0.5).sum(axis=1)]
            prob_lists = batches.to_list_array(
                np.arange(len(texts) + 1) * len(fitted.grades), probs.ravel()
            )
            p_toxic = probs[:, fitted.grades > 0].sum(axis=1)
            is_toxic = (p_toxic > min(fitted.toxic_share, 0.5)) & (scores > 0)
            return probs @ fitted.grades, median, prob_lists, p_toxic, is_toxic

        return predict_batch

    schema = """expected_severity double, grade int, grade_probabilities array<double>,
        p_toxic double, toxic boolean"""
    return with_computed(docs, sanitize_text(), schema, load_kernel)


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, feature, value) per distinct lowercase word and stem, sorted by text."""
    words = Words.lower_cased(texts)
    text_idx = words.text_numbers()
    long_words = np.flatnonzero(words.ends - words.starts >= STEM_BYTES)
    stems = hash_spans(
        words.data, words.starts[long_words], words.starts[long_words] + STEM_BYTES
    )
    buckets = np.append(words.hashes(), mix64(stems)) >> (64 - FEATURE_BITS)
    keys = np.append(text_idx, text_idx[long_words]) << FEATURE_BITS | buckets.astype(
        np.int64
    )
    keys, counts = np.unique(keys, return_counts=True)
    text_idx = keys >> FEATURE_BITS
    features = keys & (2**FEATURE_BITS - 1)
    # Normalize by length: one occurrence has value 1 in a 200-word text, and less in longer ones.
    return text_idx, features, np.sqrt(counts * 300 / (100 + words.counts[text_idx]))


def _build_feature_lists(texts: pa.Array) -> tuple:
    text_idx, features, values = extract_text_features(texts)
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return batches.to_list_array(offsets, features), batches.to_list_array(
        offsets, values.astype(np.float32)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


class _CoordinateDescentSolver:
    """Minimizes the negative log-likelihood with an elastic-net penalty by coordinate descent."""

    def __init__(self, examples: pa.Table) -> None:
        self.grades, self.levels = np.unique(
            examples["grade"].to_numpy(), return_inverse=True
        )
        features, offsets = batches.flatten_lists(examples["features"].combine_chunks())
        order = np.argsort(features, kind="stable")
        self.rows = np.repeat(
            np.arange(len(examples), dtype=np.int32), np.diff(offsets)
        )[order]
        self.values = batches.flatten_lists(examples["values"].combine_chunks())[0][
            order
        ]
        self.bounds = batches.group_offsets(features[order])
        self.features = features[order[self.bounds[:-1]]]
        self.scales = self._scales()
        self.values *= np.repeat(self.scales.astype(np.float32), np.diff(self.bounds))
        self.weights = np.zeros(len(self.features))
        self.scores = np.zeros(len(examples))
        empirical_cdf = np.cumsum(np.bincount(self.levels))[:-1] / len(examples)
        # Level k lies between cutpoints k and k + 1.
        self.cuts = np.concatenate([[-np.inf], _logit(empirical_cdf), [np.inf]])

    def run(self) -> OrdinalModel:
        n_new = NEW_WEIGHTS_PER_SWEEP
        while len(self.grades) > 1:
            active, candidates = np.flatnonzero(self.weights), self._waiting_columns()
            steps = [
                self._move_weight(column) for column in [*active, *candidates[:n_new]]
            ]
            steps += [self._move_cut(cut_idx) for cut_idx in range(1, len(self.grades))]
            if max(steps) < TOLERANCE and len(candidates) <= n_new:
                break
            n_new = (
                len(candidates)
                if max(steps) < TOLERANCE
                else max(n_new, len(active) // 2)
            )
        is_nonzero = self.weights != 0
        return OrdinalModel(
            grades=self.grades if len(self.grades) else np.zeros(1, np.int32),
            thresholds=self.cuts[1:-1],
            features=self.features[is_nonzero],
            weights=(self.weights * self.scales)[is_nonzero],
            toxic_share=np.count_nonzero(self.grades[self.levels] > 0)
            / max(len(self.levels), 1),
        )

    def _scales(self) -> np.ndarray:
        """Return each feature's squared increase in the log odds of a grade above the lowest."""
        is_positive = self.levels > 0
        if not is_positive.any():
            return np.zeros(len(self.features))
        base_rate = is_positive.mean()
        doc_freq = np.diff(self.bounds)
        n_positive = np.add.reduceat(
            is_positive[self.rows], self.bounds[:-1], dtype=np.int64
        )
        smoothed_rate = (n_positive + PRIOR_EXAMPLES * base_rate) / (
            doc_freq + PRIOR_EXAMPLES
        )
        return np.maximum(_logit(smoothed_rate) - _logit(base_rate), 0) ** 2

    def _edges(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted P(grade < label) and P(grade <= label) for each example."""
        levels = self.levels[rows]
        scores = self.scores[rows]
        return _sigmoid(self.cuts[levels] - scores), _sigmoid(
            self.cuts[levels + 1] - scores
        )

    def _waiting_columns(self) -> np.ndarray:
        """Return the zero-weight columns whose gradient exceeds the L1 penalty, steepest first."""
        cdf_low, cdf_high = self._edges(slice(None))
        score_grads = (1 - cdf_low - cdf_high).astype(np.float32)
        abs_grads = np.abs(
            np.add.reduceat(self.values * score_grads[self.rows], self.bounds[:-1])
        )
        norms = np.sqrt(np.add.reduceat(self.values**2, self.bounds[:-1]))
        candidates = np.flatnonzero((abs_grads > L1_PENALTY) & (self.weights == 0))
        order = np.argsort(
            (L1_PENALTY - abs_grads[candidates]) / norms[candidates], kind="stable"
        )
        return candidates[order]

    def _move_weight(self, column: int) -> float:
        """Take a soft-thresholded Newton step with backtracking line search; return its size."""
        entries = slice(self.bounds[column], self.bounds[column + 1])
        rows = self.rows[entries]
        values = self.values[entries]
        weight = self.weights[column]
        cdf_low, cdf_high = self._edges(rows)
        grad = np.sum(values * (1 - cdf_low - cdf_high)) + L2_PENALTY * weight
        hessian = (
            np.sum(values**2 * (cdf_low * (1 - cdf_low) + cdf_high * (1 - cdf_high)))
            + L2_PENALTY
        )
        target = weight - grad / hessian
        target = np.sign(target) * max(abs(target) - L1_PENALTY / hessian, 0.0)
        step = min(max(target - weight, -1.0), 1.0)
        while abs(step) * values.max() > _MAX_SAFE_STEP:
            old_loss = self._loss(rows, 0.0, weight)
            if (
                self._loss(rows, step * values, weight + step)
                <= old_loss - hessian * step**2 / 10
            ):
                break
            step /= 2
        self.weights[column] += step
        self.scores[rows] += step * values
        return abs(step)

    def _loss(
        self, rows: np.ndarray, score_deltas: np.ndarray | float, weight: float
    ) -> float:
        """Return the loss terms that depend on one weight, with `score_deltas` applied."""
        levels = self.levels[rows]
        scores = self.scores[rows] + score_deltas
        neg_margins = np.append(
            self.cuts[levels] - scores, scores - self.cuts[levels + 1]
        )
        penalty = L1_PENALTY * abs(weight) + L2_PENALTY * weight**2 / 2
        return np.logaddexp(0, neg_margins).sum() + penalty

    def _move_cut(self, cut_idx: int) -> float:
        """Optimize a cutpoint by bisection between its neighbours, which preserves their order."""
        old_cut = self.cuts[cut_idx]
        low = max(self.cuts[cut_idx - 1], old_cut - 2)
        high = min(self.cuts[cut_idx + 1], old_cut + 2)
        rows = np.flatnonzero((self.levels == cut_idx - 1) | (self.levels == cut_idx))
        is_above = self.levels[rows] == cut_idx
        for _ in range(12):
            self.cuts[cut_idx] = (low + high) / 2
            cdf_low, cdf_high = self._edges(rows)
            density = np.where(
                is_above, cdf_low * (1 - cdf_low), -cdf_high * (1 - cdf_high)
            )
            grad = np.sum(density / np.maximum(cdf_high - cdf_low, 1e-12))
            low, high = (
                (low, self.cuts[cut_idx]) if grad > 0 else (self.cuts[cut_idx], high)
            )
        return abs(self.cuts[cut_idx] - old_cut)
