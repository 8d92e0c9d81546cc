"""Distributed batch inference with user-supplied neural taggers, one model per task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_or, col, size

from newsloom.functions.tokens import CHAR_IDS, CHARS_PER_TOKEN, char_ids_of_text
from newsloom.operators.language.inference import (
    MAX_BROADCAST_VALUES,
    TokenBatch,
    explode_predictions,
    look_up_entry_indices,
)
from newsloom.operators.language.joined_scoring import with_bucket_scores
from newsloom.operators.language.tagging import Taggers
from newsloom.operators.language.vocabulary import look_up_words
from newsloom.runtime import broadcast_model
from newsloom.sources.taggers import UNKNOWN_TOKEN, TaggerError, TaggerTables

_SCORES_SCHEMA = "struct<label_nos: array<int>, probabilities: array<double>>"


@dataclass(frozen=True)
class ModelInput:
    """A batch of whole documents. Arrays have one row per distinct token, indexed as in `tokens`."""

    tokens: TokenBatch
    word_ids: np.ndarray
    word_vecs: np.ndarray
    char_ids: np.ndarray


class SequenceModel(Protocol):
    """Interface for a user-supplied model, pickled once and cached by each Python worker."""

    labels: Sequence[str]

    def check(self, vec_size: int) -> None:
        """Raise `TaggerError` if parameter shapes are inconsistent with each other or `vec_size`."""

    def predict(self, inputs: ModelInput) -> np.ndarray:
        """Return label probabilities for the batch, with shape (n_tokens, n_labels)."""


@dataclass(frozen=True)
class WindowNetwork:
    """A single-hidden-layer network over a window of word vectors and pooled character vectors.

    The window radius is inferred from the number of rows in `hidden_w` and is at least one.
    """

    labels: Sequence[str]
    char_vecs: np.ndarray
    hidden_w: np.ndarray
    output_w: np.ndarray

    @classmethod
    def load_all(
        cls, tables: TaggerTables, tasks: Sequence[str] | None = None
    ) -> dict[str, WindowNetwork]:
        """Load the network for each of `tasks`, defaulting to every task in `tagger_models`."""
        matrix_names = ("char_vecs", "hidden_w", "output_w")
        networks = {}
        for task, model in tables.fetch_models(tasks, *matrix_names).items():
            if not all(model[name] for name in matrix_names):
                raise TaggerError(
                    f"there are neither linear weights nor a network for {task}"
                )
            try:
                arrays = [np.array(model[name], np.float64) for name in matrix_names]
            except ValueError as error:
                raise TaggerError(
                    f"a matrix of {task} has rows of different lengths"
                ) from error
            networks[task] = cls(model["labels"], *arrays)
        return networks

    def check(self, vec_size: int) -> None:
        char_size = self.char_vecs.shape[-1]
        n_hidden = self.hidden_w.shape[-1]
        expected_shapes = {
            "char_vecs": (max(CHAR_IDS.values()) + 1, char_size),
            "hidden_w": (len(self._shifts(vec_size)) * vec_size + char_size, n_hidden),
            "output_w": (n_hidden, len(self.labels)),
        }
        for name, shape in expected_shapes.items():
            if getattr(self, name).shape != shape:
                raise TaggerError(
                    f"{name} has shape {getattr(self, name).shape}, not {shape}"
                )

    def predict(self, inputs: ModelInput) -> np.ndarray:
        tokens = inputs.tokens
        vec_size = inputs.word_vecs.shape[1]
        pooled = self.char_vecs[inputs.char_ids[:, 0]]
        for column in inputs.char_ids.T[1:]:
            np.maximum(pooled, self.char_vecs[column], out=pooled)

        # The pre-activation is linear in its inputs, so project each input once per distinct token.
        shifts = self._shifts(vec_size)
        *word_weights, char_weights = np.split(
            self.hidden_w, vec_size * np.arange(1, len(shifts) + 1)
        )
        padded_vecs = np.pad(inputs.word_vecs, ((0, 1), (0, 0)))
        projections = {
            shift: padded_vecs @ weights for shift, weights in zip(shifts, word_weights)
        }
        projections[0][:-1] += pooled @ char_weights
        probabilities = np.empty((len(tokens.codes), len(self.labels)))
        for chunk in tokens.chunks():
            hidden = sum(
                proj[tokens.neighbours(shift)[chunk]]
                for shift, proj in projections.items()
            )
            logits = np.tanh(hidden) @ self.output_w
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            probabilities[chunk] = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        return probabilities

    def _shifts(self, vec_size: int) -> range:
        window_size = (len(self.hidden_w) - self.char_vecs.shape[-1]) // max(
            vec_size, 1
        )
        radius = max(window_size // 2, 1)
        return range(-radius, radius + 1)


class NetworkTaggers(Taggers):
    """Taggers backed by user-supplied `models`, keyed by task and validated against `vocab`.

    Vocabularies of up to `max_values` vector values are broadcast with the model. Larger ones are
    joined to buckets of documents, so each bucket receives one copy of only the entries it needs.
    """

    def __init__(
        self,
        vocab: DataFrame,
        models: Mapping[str, SequenceModel],
        max_values: int = MAX_BROADCAST_VALUES,
    ) -> None:
        vocab = vocab.filter(col("task").isin(*models)).select(
            "task", "token", "word_id", "vec"
        )
        can_broadcast = _validate_vocabularies(vocab, models) <= max_values
        self.label_names = {task: model.labels for task, model in models.items()}
        self._joined_vocab = None if can_broadcast else vocab
        self._scorers = {}
        for task, model in models.items():
            # Process one task at a time, since broadcasting makes several copies of the entries.
            entries = (
                vocab.filter(col("task") == task).toArrow() if can_broadcast else None
            )
            self._scorers[task] = broadcast_model(
                vocab.sparkSession, _Scorer(task, model, entries)
            )

    def tag(self, docs: DataFrame) -> DataFrame:
        scorers, vocab = self._scorers, self._joined_vocab
        if vocab is None:
            score_cols = {
                self._column(task): _score_in_batches(scorer)
                for task, scorer in scorers.items()
            }
            return docs.withColumns(score_cols)

        def look_up_entries(tokens: DataFrame) -> DataFrame:
            return look_up_words(tokens, vocab, list(scorers)).drop("form", "matched")

        def score(batch: TokenBatch, entries: pa.Table) -> list[pa.Array]:
            return [
                scorer.value.score(batch, entries.filter(pc.field("task") == task))
                for task, scorer in scorers.items()
            ]

        output_ddl = ", ".join(
            f"{self._column(task)} {_SCORES_SCHEMA}" for task in scorers
        )
        return with_bucket_scores(docs, look_up_entries, score, output_ddl)

    def label_nos(self, task: str) -> Column:
        return col(self._column(task))["label_nos"]

    def probabilities(self, task: str) -> Column:
        """Return the probability of each token's predicted label in a tagged row."""
        return col(self._column(task))["probabilities"]

    def token_details(self, task: str) -> list[Column]:
        return [self.probabilities(task).alias("probability")]

    def _column(self, task: str) -> str:
        return f"scored_{self.tasks.index(task)}"


def score_tokens(
    docs: DataFrame,
    key_cols: Sequence[str],
    vocab: DataFrame,
    models: Mapping[str, SequenceModel],
    max_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Return one row per token and task: `key_cols`, task, pos, label_no, label, probability."""
    taggers = NetworkTaggers(vocab, models, max_values)
    predictions_by_task = {
        task: (names, taggers.label_nos(task), taggers.probabilities(task))
        for task, names in taggers.label_names.items()
    }
    return explode_predictions(
        taggers.tag(docs), key_cols, predictions_by_task, "probability"
    )


def _validate_vocabularies(
    vocab: DataFrame, models: Mapping[str, SequenceModel]
) -> int:
    """Validate each model against its vocabulary and return the total number of vector values."""
    stats = vocab.groupBy("task").agg(
        F.min(size("vec")).alias("shortest"),
        F.max(size("vec")).alias("longest"),
        F.sum(size("vec")).alias("n_values"),
        bool_or(col("token") == UNKNOWN_TOKEN).alias("has_unknown"),
    )
    stats_by_task = {row.task: row for row in stats.collect()}
    for task, model in models.items():
        if task not in stats_by_task or not stats_by_task[task].has_unknown:
            raise TaggerError(f"the vocabulary of {task} has no {UNKNOWN_TOKEN}")
        if stats_by_task[task].shortest != stats_by_task[task].longest:
            raise TaggerError(f"the word vectors of {task} differ in length")
        model.check(stats_by_task[task].longest)
    return sum(row.n_values for row in stats_by_task.values())


def _score_in_batches(scorer: Broadcast) -> Column:
    @arrow_udf(_SCORES_SCHEMA)
    def score(documents: pa.Array) -> pa.Array:
        return scorer.value.score(TokenBatch(documents))

    return score.asNondeterministic()("tokens")


class _Scorer:
    """Wraps a model and its vocabulary. If `vocab` is None, entries must be passed per batch."""

    def __init__(self, task: str, model: SequenceModel, vocab: pa.Table | None) -> None:
        self._task = task
        self._model = model
        self._entries = None
        if vocab is not None:
            self._entries = (
                vocab.select(["word_id", "vec"]).to_struct_array().combine_chunks()
            )
            self._entry_of = {
                token: i for i, token in enumerate(vocab["token"].to_pylist())
            }

    def score(
        self, batch: TokenBatch, batch_entries: pa.Table | None = None
    ) -> pa.Array:
        probabilities = self._probabilities(batch, batch_entries).astype(
            np.float64, copy=False
        )
        predictions = probabilities.argmax(axis=1).astype(np.int32), probabilities.max(
            axis=1
        )
        doc_arrays = [batch.per_document(values) for values in predictions]
        return pa.StructArray.from_arrays(
            doc_arrays, names=["label_nos", "probabilities"]
        )

    def _probabilities(
        self, batch: TokenBatch, batch_entries: pa.Table | None
    ) -> np.ndarray:
        forms = batch.forms(self._task)
        if not forms:
            return np.empty((0, len(self._model.labels)))
        if self._entries is None:
            vocab = batch_entries.to_struct_array().combine_chunks()
            entries = vocab.take(
                pc.index_in(pa.array(batch.distinct), vocab.field("token"))
            )
        else:
            entries = self._entries.take(look_up_entry_indices(forms, self._entry_of))
        vecs = entries.field("vec").flatten().to_numpy(zero_copy_only=False)
        chars = np.frombuffer(b"".join(map(char_ids_of_text, forms)), np.uint8)
        inputs = ModelInput(
            tokens=batch,
            word_ids=entries.field("word_id").to_numpy(),
            word_vecs=vecs.astype(np.float64).reshape(len(forms), -1),
            char_ids=chars.reshape(len(forms), CHARS_PER_TOKEN),
        )
        return self._model.predict(inputs)
