"""Loaders for the word list, taggers and article views shared by several jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators.language.annotate import Annotator, unpack_labels
from newsloom.operators.language.boundaries import (
    NGRAM_COUNTS_SCHEMA,
    BoundarySegmenter,
)
from newsloom.operators.language.network import NetworkTaggers, WindowNetwork
from newsloom.operators.language.segment import Segmenter
from newsloom.operators.language.tagging import LinearTaggers, CompositeTaggers, Taggers
from newsloom.operators.records import (
    VERSION_ORDER,
    article_records,
    get_current_articles,
)
from newsloom.runtime import run_concurrently
from newsloom.schemas import TASKS
from newsloom.sources.files import Folder, require_path
from newsloom.sources.lexicon import aggregate_terms, parse_terms, read_word_list
from newsloom.sources.tables import Tables
from newsloom.sources.taggers import TaggerTables

SEGMENTER = "segmenter"


def load_terms(tables: Tables) -> DataFrame:
    return aggregate_terms(tables.read("lexicon_lines"))


def load_segmenter(tables: Tables) -> Segmenter:
    return Segmenter(parse_terms(tables.read("lexicon_lines")))


def load_trained_segmenter(spark: SparkSession, folder: str) -> Segmenter:
    """Load a segmenter from `folder`: a word list, or word list and boundary model subfolders."""

    def read_parquet(path: str, schema: str) -> DataFrame:
        require_path(spark, f"{path}/_SUCCESS", "a complete segmenter")
        return spark.read.schema(schema).parquet(path)

    if not Folder(spark, folder).exists("spellings"):
        return Segmenter(read_parquet(folder, "term string"))
    terms = read_parquet(f"{folder}/terms", "term string")
    return BoundarySegmenter(
        terms, read_parquet(f"{folder}/spellings", NGRAM_COUNTS_SCHEMA)
    )


def model_folders(
    root: str, names: Sequence[str] = (SEGMENTER, *TASKS)
) -> dict[str, str]:
    """Map each model name to its folder under `root`, matching the training output layout."""
    return {name: f"{root}/{name}" for name in names}


def load_annotator(
    tables: Tables,
    tasks: Sequence[str] = TASKS,
    folders: Mapping[str, str] | None = None,
    word_list: str | None = None,
) -> Annotator:
    """Load the segmenter and the taggers for `tasks`, raising if any is missing or incomplete.

    `folders` maps tasks to linear or neural tagger folders, and `SEGMENTER` to a trained segmenter,
    which takes precedence over the text file `word_list`. Anything else is loaded from `tables`.
    """
    spark, folders = tables.spark, folders or {}

    def build_segmenter() -> Segmenter:
        if SEGMENTER in folders:
            return load_trained_segmenter(spark, folders[SEGMENTER])
        return (
            Segmenter(read_word_list(spark, word_list))
            if word_list
            else load_segmenter(tables)
        )

    def build_taggers() -> Taggers:
        taggers = load_tagger_folders(
            spark, {t: folders[t] for t in tasks if t in folders}
        )
        if remaining_tasks := [task for task in tasks if task not in folders]:
            taggers.append(
                _load_linear_taggers(TaggerTables.read(tables), remaining_tasks)
            )
        by_task = {
            task: tagger for task in tasks for tagger in taggers if task in tagger.tasks
        }
        return taggers[0] if len(taggers) == 1 else CompositeTaggers(by_task)

    return Annotator(*run_concurrently(spark, build_segmenter, build_taggers))


def load_tagger_folders(
    spark: SparkSession, folders: Mapping[str, str]
) -> list[Taggers]:
    """Load per-task `folders` into one `Taggers` for each model type present (linear or neural)."""
    stored = {
        task: TaggerTables.read_folder(spark, task, path)
        for task, path in folders.items()
    }
    linear_tasks = [
        task for task, tables in stored.items() if tables.weights is not None
    ]
    network_tasks = [task for task in stored if task not in linear_tasks]
    return [
        load(TaggerTables.union([stored[task] for task in tasks]), tasks)
        for load, tasks in (
            (_load_linear_taggers, linear_tasks),
            (_load_network_taggers, network_tasks),
        )
        if tasks
    ]


def _load_linear_taggers(tables: TaggerTables, tasks: Sequence[str]) -> Taggers:
    taggers = LinearTaggers(tables, tasks)
    taggers.require_complete()
    return taggers


def _load_network_taggers(tables: TaggerTables, tasks: Sequence[str]) -> Taggers:
    return NetworkTaggers(tables.vocab, WindowNetwork.load_all(tables, tasks))


def load_records(tables: Tables) -> DataFrame:
    """Load and clean all stored records."""
    return article_records(tables.read_spread("articles"))


def load_current_articles(tables: Tables, *columns: str) -> DataFrame:
    """Load the latest record per URL, shuffling only url, run_date, article_id and `columns`."""
    records = article_records(tables.read("articles"))
    return get_current_articles(records.select("url", *VERSION_ORDER, *columns))


def load_labelled_docs(tables: Tables) -> DataFrame:
    """Load the hand-labelled documents in the format returned by `unpack_labels`."""
    return unpack_labels(tables.read_spread("labelled_docs"))
