"""Tagger storage in three tables: vocabularies, linear weights and models (labels and networks)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    when,
)

from newsloom.functions.text import strip
from newsloom.runtime import run_concurrently, collect_within_byte_limit
from newsloom.sources.files import Folder
from newsloom.sources.tables import Tables

PADDING_TOKEN = "PADDING_TOKEN"
UNKNOWN_TOKEN = "UNKNOWN_TOKEN"

# Size limits for collecting a tagger set's label names and network matrices to the driver.
MAX_LABEL_BYTES = 16 * 2**20
MAX_NETWORK_BYTES = 2**30

_VOCAB, _WEIGHTS, _MODELS = _TABLE_NAMES = (
    "tagger_vocab",
    "tagger_weights",
    "tagger_models",
)


class TaggerError(ValueError):
    """Raised when a tagger is missing or its components are inconsistent."""


@dataclass(frozen=True)
class TaggerTables:
    """DataFrames with the `tagger_vocab`, `tagger_weights` and `tagger_models` schemas.

    Neural taggers need no linear weights, so a task directory without that table holds a network.
    """

    vocab: DataFrame
    weights: DataFrame | None
    models: DataFrame

    @classmethod
    def read(cls, tables: Tables) -> TaggerTables:
        return cls(*map(tables.read, _TABLE_NAMES))

    @classmethod
    def read_folder(cls, spark: SparkSession, task: str, folder: str) -> TaggerTables:
        """Read the tagger for `task` from its own directory."""
        tables = Tables(spark, folder)
        existing = [
            name for name in _TABLE_NAMES if Folder(spark, tables.path(name)).exists()
        ]
        if missing := [name for name in (_VOCAB, _MODELS) if name not in existing]:
            raise TaggerError(f"{folder} has no {' and no '.join(missing)} for {task}")
        dfs = {name: tables.read(name).filter(col("task") == task) for name in existing}
        return cls(*map(dfs.get, _TABLE_NAMES))

    @classmethod
    def union(cls, taggers: Sequence[TaggerTables]) -> TaggerTables:
        """Union several tagger sets, which must be either all linear or all neural."""
        tables = zip(
            *[(tagger.vocab, tagger.weights, tagger.models) for tagger in taggers]
        )
        return cls(*[dfs[0] and reduce(DataFrame.union, dfs) for dfs in tables])

    def write_folders(self, folders: Mapping[str, str]) -> None:
        """Write each task's rows to its own directory, where the tables must not exist yet."""
        spark = self.vocab.sparkSession
        dfs = (self.vocab, self.weights, self.models)
        writes = [
            partial(
                df.filter(col("task") == task).write.parquet,
                Tables(spark, path).path(name),
            )
            for task, path in folders.items()
            for name, df in zip(_TABLE_NAMES, dfs)
            if df is not None
        ]
        run_concurrently(spark, *writes)

    def fetch_models(
        self, tasks: Sequence[str] | None, *columns: str
    ) -> dict[str, dict]:
        """Collect the stripped `labels` and `columns` for each of `tasks` (all tasks if None)."""
        labels = transform("label_names", lambda name: strip(name)).alias("labels")
        df = (
            self.models
            if tasks is None
            else self.models.filter(col("task").isin(*tasks))
        )
        max_bytes = MAX_NETWORK_BYTES if columns else MAX_LABEL_BYTES
        collected = collect_within_byte_limit(
            df.select("task", labels, *columns), max_bytes
        )
        if collected is None:
            raise TaggerError(
                f"the wanted rows of tagger_models take more than {max_bytes} bytes"
            )
        models = {row["task"]: row for row in collected.to_pylist()}
        requested = sorted(models) if tasks is None else tasks
        missing = [task for task in requested if not models.get(task, {}).get("labels")]
        if missing or not requested:
            raise TaggerError(
                f"tagger_models has no labels for {', '.join(missing) or 'any task'}"
            )
        return {task: models[task] for task in requested}

    def check(self) -> DataFrame:
        """Report each task's labels, sizes, orphaned weight count and whether it is usable."""
        vocab_stats = self.vocab.groupBy("task").agg(
            count("*").alias("n_words"),
            F.max(when(col("token") == UNKNOWN_TOKEN, col("word_id"))).alias(
                "unknown_id"
            ),
        )
        known_words = self.vocab.select(
            "task", "word_id", lit(True).alias("known")
        ).distinct()
        is_unknown_word = isnotnull("word_id") & isnull("known")
        is_unknown_label = ~col("label_no").between(0, col("n_labels") - 1)
        weight_stats = (
            self.weights.join(known_words, ["task", "word_id"], "left")
            .join(
                self.models.select("task", size("label_names").alias("n_labels")),
                "task",
            )
            .groupBy("task")
            .agg(
                count("*").alias("n_weights"),
                count_if(is_unknown_word | is_unknown_label).alias("n_orphans"),
            )
        )
        return (
            self.models.join(vocab_stats, "task", "left")
            .join(weight_stats, "task", "left")
            .fillna(0, ["n_words", "n_weights", "n_orphans"])
            .select(
                "task",
                transform("label_names", lambda name: strip(name)).alias("labels"),
                "n_words",
                "unknown_id",
                "n_weights",
                "n_orphans",
                (isnotnull("unknown_id") & (size("label_names") > 0)).alias("usable"),
            )
        )
