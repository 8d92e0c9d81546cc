"""The tagger interface used for annotation, and its linear implementation."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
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
    transform,
)

from newsloom.functions.spans import OUTSIDE, runs
from newsloom.operators.language.dense_scoring import DenseTagger, predict_dense
from newsloom.operators.language.inference import (
    MAX_BROADCAST_ROWS,
    MAX_BROADCAST_VALUES,
    explode_predictions,
)
from newsloom.operators.language.joined_scoring import with_joined_predictions
from newsloom.runtime import broadcast_model, run_concurrently, collect_within_row_limit
from newsloom.sources.taggers import UNKNOWN_TOKEN, TaggerError, TaggerTables


class Taggers(ABC):
    """Labels each row's `tokens` array for every task in `label_names`, without exploding it."""

    label_names: Mapping[str, Sequence[str]]

    @property
    def tasks(self) -> tuple[str, ...]:
        return tuple(self.label_names)

    @abstractmethod
    def tag(self, docs: DataFrame) -> DataFrame:
        """Add prediction columns, to be read through the methods below."""

    @abstractmethod
    def label_nos(self, task: str) -> Column:
        """Return the label index of each token in a tagged row."""

    def label_name(self, task: str, label_no: Column) -> Column:
        return get(lit(list(self.label_names[task])), label_no)

    def labels(self, task: str) -> Column:
        """Return the label of each token in a tagged row."""
        return transform(
            self.label_nos(task), lambda label_no: self.label_name(task, label_no)
        )

    def spans(self, task: str) -> Column:
        """Return the start_pos and end_pos of each run of consecutive tokens not labelled O."""
        outside_nos = [
            i for i, name in enumerate(self.label_names[task]) if name == OUTSIDE
        ]
        return runs(self.label_nos(task), lambda label_no: ~label_no.isin(outside_nos))

    def token_details(self, task: str) -> list[Column]:
        """Return any additional per-token outputs of a tagged row, as named array columns."""
        return []

    def labelled_tokens(self, docs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return one row per token and task: `key_cols`, task, pos, token, label, `token_details`."""

        def build_task_struct(task: str) -> Column:
            base_cols = col("tokens").alias("token"), self.labels(task).alias("label")
            pairs = arrays_zip(*base_cols, *self.token_details(task))
            return struct(lit(task).alias("task"), pairs.alias("pairs"))

        return (
            self.tag(docs)
            .select(*key_cols, inline(array(*map(build_task_struct, self.tasks))))
            .select(*key_cols, "task", posexplode("pairs").alias("pos", "pair"))
            .select(*key_cols, "task", "pos", "pair.*")
        )


class PrecomputedTaggers(Taggers):
    """Reuses the predictions of expensive `taggers` on rows they have already tagged."""

    def __init__(self, taggers: Taggers) -> None:
        self._taggers = taggers
        self.label_names = taggers.label_names

    def tag(self, docs: DataFrame) -> DataFrame:
        return docs

    def label_nos(self, task: str) -> Column:
        return self._taggers.label_nos(task)

    def token_details(self, task: str) -> list[Column]:
        return self._taggers.token_details(task)


class CompositeTaggers(Taggers):
    """Delegates each task to its assigned taggers, e.g. linear for some and neural for others."""

    def __init__(self, by_task: Mapping[str, Taggers]) -> None:
        self._by_task = by_task
        self.label_names = {
            task: taggers.label_names[task] for task, taggers in by_task.items()
        }

    def tag(self, docs: DataFrame) -> DataFrame:
        for taggers in dict.fromkeys(self._by_task.values()):
            tasks = [
                task for task, delegate in self._by_task.items() if delegate is taggers
            ]
            prediction_cols = [
                taggers.label_nos(task).alias(self._column(task)) for task in tasks
            ]
            docs = taggers.tag(docs).select(*docs.columns, *prediction_cols)
        return docs

    def label_nos(self, task: str) -> Column:
        return col(self._column(task))

    def _column(self, task: str) -> str:
        return f"label_nos_{self.tasks.index(task)}"


class LinearTaggers(Taggers):
    """Linear taggers for `tasks`, defaulting to all tasks in the tables.

    A label's score is the sum of its weights for nearby words and their casing. Each token is
    classified independently by highest score, with ties broken by the lowest label index.

    Taggers within the size limits are broadcast and applied to whole documents without a shuffle.
    Larger ones stay distributed and are joined to the documents. Both paths give the same result.
    """

    def __init__(
        self,
        tables: TaggerTables,
        tasks: Sequence[str] | None = None,
        max_rows: int = MAX_BROADCAST_ROWS,
    ) -> None:
        spark = tables.vocab.sparkSession
        task_filter = col("task").isin(*tasks) if tasks else lit(True)
        self._vocab = tables.vocab.filter(task_filter).select(
            "task", "token", "word_id"
        )
        self._weights = tables.weights.filter(task_filter)
        models, vocab, weights = run_concurrently(
            spark,
            lambda: tables.fetch_models(tasks),
            lambda: collect_within_row_limit(self._vocab, max_rows),
            lambda: collect_within_row_limit(self._weights, max_rows),
        )
        self.label_names = {task: model["labels"] for task, model in models.items()}
        self._n_labels = {task: len(names) for task, names in self.label_names.items()}
        self._dense = None
        if vocab is not None and weights is not None:
            n_values = sum(
                _dense_tagger_size(*spec, vocab, weights)
                for spec in self._n_labels.items()
            )
            if n_values <= MAX_BROADCAST_VALUES:
                dense_taggers = [
                    DenseTagger.build(*spec, vocab, weights)
                    for spec in self._n_labels.items()
                ]
                self._dense = broadcast_model(spark, dense_taggers)

    def require_complete(self) -> None:
        """Raise `TaggerError` if any tagger lacks weights or an unknown-token vocabulary entry."""
        if self._dense:
            complete = {
                tagger.task for tagger in self._dense.value if tagger.is_complete
            }
        else:
            tasks_with_unknown = self._vocab.filter(
                col("token") == UNKNOWN_TOKEN
            ).select("task")
            complete_df = tasks_with_unknown.intersect(self._weights.select("task"))
            complete = {row.task for row in complete_df.collect()}
        incomplete = [task for task in self.tasks if task not in complete]
        if incomplete:
            raise TaggerError(
                f"no weights, or no {UNKNOWN_TOKEN} entry, for {', '.join(incomplete)}"
            )

    def tag(self, docs: DataFrame, with_scores: bool = False) -> DataFrame:
        outputs = ("label_no", "score") if with_scores else ("label_no",)
        if not self._dense:
            return with_joined_predictions(
                docs, self._vocab, self._weights, self._n_labels, outputs
            )
        return docs.withColumn(
            "decisions", predict_dense(self._dense, len(self.tasks), outputs)
        )

    def label_nos(self, task: str) -> Column:
        return col(f"decisions.label_no_{self.tasks.index(task)}")

    def token_decisions(self, docs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return one row per token and task: `key_cols`, task, pos, label_no, label, score."""
        predictions_by_task = {
            task: (
                self.label_names[task],
                self.label_nos(task),
                col(f"decisions.score_{i}"),
            )
            for i, task in enumerate(self.tasks)
        }
        return explode_predictions(
            self.tag(docs, with_scores=True), key_cols, predictions_by_task, "score"
        )


def _dense_tagger_size(
    task: str, n_labels: int, vocab: pa.Table, weights: pa.Table
) -> int:
    """Return the size of a task's `DenseTagger`: words x shifts x labels, for that task only."""
    task_filter = pc.field("task") == task
    return (
        len(vocab.filter(task_filter))
        * len(weights.filter(task_filter)["shift"].unique())
        * n_labels
    )
