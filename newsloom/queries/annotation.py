"""Queries using the pretrained taggers: token labels, entities, evaluation and annotation jobs."""

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsloom.functions.spans import entity_name
from newsloom.operators.language import evaluation
from newsloom.operators.language.annotate import extract_gold_entities
from newsloom.operators.language.network import WindowNetwork, score_tokens
from newsloom.operators.language.tagging import LinearTaggers
from newsloom.operators.records import article_records
from newsloom.plans import annotate, publish
from newsloom.plans.archive import write_snapshots
from newsloom.plans.loading import (
    load_annotator,
    load_current_articles,
    load_labelled_docs,
    load_records,
    model_folders,
)
from newsloom.runtime import run_concurrently, new_work_folder
from newsloom.schemas import ANNOTATION_FIELDS, ENTITY_KINDS, RECORD_FIELDS, TASKS
from newsloom.sources.tables import Tables
from newsloom.sources.taggers import TaggerTables

FIRST_UPDATE_AT = dt.datetime.fromisoformat("2020-02-14T00:00+07:00")


def tagger_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each pretrained tagger's vocabulary, labels and weights are consistent."""
    return TaggerTables.read(Tables(spark, data_dir)).check()


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linear tagger's predicted label and score for every gold token."""
    tables = Tables(spark, data_dir)
    return LinearTaggers(TaggerTables.read(tables)).token_decisions(
        load_labelled_docs(tables), ["doc_id"]
    )


def network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pretrained network's predicted label and probability for every gold token."""
    tables = Tables(spark, data_dir)
    tagger_tables = TaggerTables.read(tables)
    networks = WindowNetwork.load_all(tagger_tables)
    return score_tokens(
        load_labelled_docs(tables), ["doc_id"], tagger_tables.vocab, networks
    )


def entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract entity spans from the gold labels, with their positions and text."""
    return extract_gold_entities(load_labelled_docs(Tables(spark, data_dir)))


def entity_tagger_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for the four entity taggers against the gold labels."""
    tables = Tables(spark, data_dir)
    taggers = LinearTaggers(TaggerTables.read(tables), ENTITY_KINDS)
    return evaluation.entity_scores(load_labelled_docs(tables), taggers)


def pos_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the POS tagger's confusion matrix, including out-of-vocabulary token counts."""
    tables = Tables(spark, data_dir)
    tagger_tables = TaggerTables.read(tables)
    docs = load_labelled_docs(tables)
    return evaluation.pos_confusion(
        docs, LinearTaggers(tagger_tables, ["pos"]), tagger_tables.vocab
    )


def pos_tag_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token in the archive with its normalized form and POS tag."""
    tables = Tables(spark, data_dir)
    return load_annotator(tables, ["pos"]).token_rows(
        load_records(tables), ["article_id"]
    )


def article_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract currency, organization, person and date entities from the archive, with positions."""
    tables = Tables(spark, data_dir)
    entities = load_annotator(tables, ENTITY_KINDS).entity_rows(
        load_records(tables), ["article_id"]
    )
    return entities.withColumn("name", entity_name(col("text")))


def annotate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as snapshots and run the annotation job over all of them."""
    return _annotate_archive(Tables(spark, data_dir), new_work_folder(spark), {})


def annotate_with_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the annotation job with the pretrained networks, each loaded from its own folder."""
    tables = Tables(spark, data_dir)
    output = new_work_folder(spark)
    folders = model_folders(f"{output}/networks", TASKS)
    dataclasses.replace(TaggerTables.read(tables), weights=None).write_folders(folders)
    return _annotate_archive(tables, output, folders).drop("title")


def _annotate_archive(
    tables: Tables, output: str, folders: dict[str, str]
) -> DataFrame:
    annotator, _ = run_concurrently(
        tables.spark,
        lambda: load_annotator(tables, folders=folders),
        lambda: write_snapshots(article_records(tables.read("articles")), output),
    )
    return annotate.annotate_snapshots(tables.spark, annotator, output).select(
        col("doc_no").alias("article_id"),
        "run_date",
        "url",
        "title",
        *ANNOTATION_FIELDS,
    )


def annotate_incremental(
    spark: SparkSession, data_dir: str, first_update_at: dt.datetime = FIRST_UPDATE_AT
) -> DataFrame:
    """Update the annotation table as of `first_update_at`, then with all records, and return it."""
    tables = Tables(spark, data_dir)
    records = load_records(tables)
    annotator = load_annotator(tables, ENTITY_KINDS)
    table = annotate.AnnotationTable(spark, new_work_folder(spark), annotator)
    table.update(records.filter(col("stored_at") < first_update_at))
    table.update(records)
    return table.read()


def annotated_index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export current articles as annotated search documents and read the files back."""
    tables = Tables(spark, data_dir)
    articles = load_current_articles(tables, *RECORD_FIELDS)
    documents = publish.export_annotated(
        articles, load_annotator(tables), new_work_folder(spark)
    )
    return documents.select("url", "index_name", "doc_key", "title", *ANNOTATION_FIELDS)
