"""Scores tokens with linear taggers that are small enough to be broadcast as arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from newsloom.functions.tokens import Casing, casing_of_text
from newsloom.operators.language.inference import TokenBatch, look_up_entry_indices
from newsloom.sources.taggers import UNKNOWN_TOKEN

_OUTPUT_TYPES = {"label_no": "array<int>", "score": "array<bigint>"}


@dataclass(frozen=True)
class DenseTagger:
    """One task's weights, stored as dense arrays indexed by (shift, word or casing, label)."""

    task: str
    word_rows: dict[str, int]
    shifts: list[int]
    by_word: np.ndarray
    by_casing: np.ndarray
    # A weight with a word and a casing is in both arrays, but must count once when both match.
    # Each row here describes one: shift index, word row, casing, label index and weight.
    in_both: np.ndarray

    @classmethod
    def build(
        cls, task: str, n_labels: int, vocab: pa.Table, weights: pa.Table
    ) -> DenseTagger:
        vocab = vocab.filter(pc.field("task") == task)
        is_valid_label = (pc.field("label_no") >= 0) & (pc.field("label_no") < n_labels)
        weights = weights.filter((pc.field("task") == task) & is_valid_label)
        word_ids = vocab["word_id"].unique()
        shifts = weights["shift"].unique()

        def encode(values: pa.ChunkedArray, categories: pa.Array) -> np.ndarray:
            return pc.index_in(values, categories).fill_null(-1).to_numpy()

        shift_ids = encode(weights["shift"], shifts)
        rows = encode(weights["word_id"], word_ids)
        casings = encode(weights["casing"], pa.array(range(len(Casing)), pa.int32()))
        label_nos = weights["label_no"].to_numpy()
        values = weights["weight"].to_numpy()

        # The extra last row stays zero and is used for tokens with no vocabulary entry.
        by_word = np.zeros((len(shifts), len(word_ids) + 1, n_labels), np.int64)
        by_casing = np.zeros((len(shifts), len(Casing), n_labels), np.int64)
        for table, features in ((by_word, rows), (by_casing, casings)):
            mask = features >= 0
            np.add.at(
                table, (shift_ids[mask], features[mask], label_nos[mask]), values[mask]
            )
        entries = np.column_stack([shift_ids, rows, casings, label_nos, values])
        tokens = vocab["token"].to_pylist()
        token_rows = encode(vocab["word_id"], word_ids)
        return cls(
            task=task,
            word_rows=dict(zip(tokens, token_rows.tolist())),
            shifts=shifts.to_pylist(),
            by_word=by_word,
            by_casing=by_casing,
            in_both=entries[(rows >= 0) & (casings >= 0)],
        )

    @property
    def is_complete(self) -> bool:
        return UNKNOWN_TOKEN in self.word_rows and bool(self.shifts)

    def decide(self, batch: TokenBatch) -> dict[str, np.ndarray]:
        """Return the predicted label_no and its score for each token in the batch."""
        form_scores = self._votes(batch.forms(self.task))
        label_nos = np.zeros(len(batch.codes), np.int32)
        best_scores = np.zeros(len(batch.codes), np.int64)
        for chunk in batch.chunks() if self.shifts else ():
            scores = sum(
                table.take(batch.neighbours(shift)[chunk], axis=0)
                for shift, table in zip(self.shifts, form_scores)
            )
            label_nos[chunk] = best = scores.argmax(axis=1)
            best_scores[chunk] = scores[np.arange(len(best)), best]
        return {"label_no": label_nos, "score": best_scores}

    def _votes(self, forms: list[str]) -> np.ndarray:
        """Return score contributions by (shift, form, label), with a final zero row for padding."""
        rows = look_up_entry_indices(forms, self.word_rows)
        casings = np.fromiter(map(casing_of_text, forms), np.int64, len(forms))
        scores = self.by_word[:, rows] + self.by_casing[:, casings]
        for shift_id, row, casing, label_no, weight in self.in_both:
            scores[shift_id, (rows == row) & (casings == casing), label_no] -= weight
        return np.pad(scores, ((0, 0), (0, 1), (0, 0)))


def prediction_fields(n_taggers: int, outputs: Sequence[str]) -> str:
    """Return the DDL schema of the <output>_<index> arrays produced by `predict_batch`."""
    fields = (
        f"{name}_{i} {_OUTPUT_TYPES[name]}"
        for i in range(n_taggers)
        for name in outputs
    )
    return ", ".join(fields)


def predict_batch(
    taggers: Sequence[DenseTagger], batch: TokenBatch, outputs: Sequence[str]
) -> pa.Array:
    """Run all taggers on the batch and return one struct of `prediction_fields` per document."""
    arrays = {
        f"{name}_{i}": batch.per_document(result[name])
        for i, result in enumerate(tagger.decide(batch) for tagger in taggers)
        for name in outputs
    }
    return pa.StructArray.from_arrays(list(arrays.values()), names=list(arrays))


def predict_dense(taggers: Broadcast, n_taggers: int, outputs: Sequence[str]) -> Column:
    """Score the `tokens` column and return a struct of each tagger's <output>_<index> arrays."""

    @arrow_udf(prediction_fields(n_taggers, outputs))
    def predict(documents: pa.Array) -> pa.Array:
        return predict_batch(taggers.value, TokenBatch(documents), outputs)

    # Mark the UDF nondeterministic so that filter pushdown does not tag every row a second time.
    return predict.asNondeterministic()("tokens")
