"""Shared utilities for scoring Arrow batches of documents with the linear and neural taggers."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    get,
    inline,
    lit,
    posexplode,
    struct,
)

from newsloom.functions.tokens import NORMALIZED_TASKS, normalize_text
from newsloom.sources.taggers import UNKNOWN_TOKEN

# Models above these limits are not broadcast; their tables are joined to the tokens instead.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_VALUES = 32_000_000

_TOKENS_PER_CHUNK = 16_384


class TokenBatch:
    """The flattened tokens of several documents, dictionary-encoded as `codes` into `distinct`.

    Features that depend only on a token's text can then be computed once per distinct token.
    """

    def __init__(self, documents: pa.Array) -> None:
        encoded = documents.flatten().fill_null("").dictionary_encode()
        self.distinct: list[str] = encoded.dictionary.to_pylist()
        self.codes: np.ndarray = encoded.indices.to_numpy()
        lengths = documents.value_lengths().fill_null(0).to_numpy()
        self.offsets: np.ndarray = np.concatenate([[0], np.cumsum(lengths)]).astype(
            np.int32
        )
        self._document_of = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        self._is_null = documents.is_null()
        self._neighbours = {0: self.codes}

    def forms(self, task: str) -> list[str]:
        """Return the distinct tokens, normalized if `task` requires it."""
        return (
            list(map(normalize_text, self.distinct))
            if task in NORMALIZED_TASKS
            else self.distinct
        )

    def neighbours(self, shift: int) -> np.ndarray:
        """Return the token codes at offset `shift`, or len(distinct) outside the document."""
        if shift not in self._neighbours:
            pos = np.arange(len(self.codes)) + shift
            clipped = pos.clip(0, len(self.codes) - 1)
            in_bounds = (pos == clipped) & (
                self._document_of[clipped] == self._document_of
            )
            self._neighbours[shift] = np.where(
                in_bounds, self.codes[clipped], len(self.distinct)
            )
        return self._neighbours[shift]

    def chunks(self) -> Iterator[slice]:
        """Yield token slices small enough for their score matrix to fit in the CPU cache."""
        for start in range(0, len(self.codes), _TOKENS_PER_CHUNK):
            yield slice(start, start + _TOKENS_PER_CHUNK)

    def per_document(self, values: np.ndarray) -> pa.Array:
        """Group per-token values into one list per document. Null documents stay null."""
        return pa.ListArray.from_arrays(self.offsets, values, mask=self._is_null)


def look_up_entry_indices(forms: list[str], vocab: Mapping[str, int]) -> np.ndarray:
    """Look up each form's index, falling back to its lowercase form, `UNKNOWN_TOKEN`, then -1."""
    unknown_index = vocab.get(UNKNOWN_TOKEN, -1)
    indices = (
        vocab[f] if f in vocab else vocab.get(f.lower(), unknown_index) for f in forms
    )
    return np.fromiter(indices, np.int64, len(forms))


def explode_predictions(
    docs: DataFrame,
    key_cols: Sequence[str],
    predictions_by_task: Mapping[str, tuple[Sequence[str], Column, Column]],
    score_col: str,
) -> DataFrame:
    """Explode each task's label names, label indices and scores into one row per task and token."""
    task_structs = [
        struct(
            lit(task).alias("task"),
            lit(list(label_names)).alias("names"),
            arrays_zip(label_nos.alias("label_no"), scores.alias("score")).alias(
                "decided"
            ),
        )
        for task, (label_names, label_nos, scores) in predictions_by_task.items()
    ]
    return (
        docs.select(*key_cols, inline(array(*task_structs)))
        .select(
            *key_cols, "task", "names", posexplode("decided").alias("pos", "decision")
        )
        .select(
            *key_cols,
            "task",
            "pos",
            "decision.label_no",
            get("names", "decision.label_no").alias("label"),
            col("decision.score").alias(score_col),
        )
    )
