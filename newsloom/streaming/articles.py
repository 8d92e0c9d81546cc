"""Streaming jobs that process incoming article records."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from newsloom.operators.insights.mentions import count_sliding_window_mentions
from newsloom.operators.insights.search import first_matches, search_words
from newsloom.operators.joins import LookupTable
from newsloom.operators.language.annotate import Annotator
from newsloom.operators.language.segment import Segmenter
from newsloom.operators.records import (
    VERSION_ORDER,
    article_records,
    get_current_articles,
)
from newsloom.plans.loading import load_annotator, load_segmenter
from newsloom.runtime import materialize
from newsloom.schemas import ANNOTATION_FIELDS, ANNOTATION_SCHEMA
from newsloom.sources.batches import BatchedTable, sum_by_key
from newsloom.sources.dated import DatedTable, in_day_order
from newsloom.streaming.job import StreamJob


class AnnotateArticles(StreamJob):
    """Annotates incoming records and appends them to their run date's partition, however late."""

    source = "articles"

    @cached_property
    def annotator(self) -> Annotator:
        return load_annotator(self.tables)

    @cached_property
    def annotations(self) -> DatedTable:
        return self.dated_table(
            "annotations", f"article_id bigint, url string, {ANNOTATION_SCHEMA}"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return article_records(stream).select("article_id", "run_date", "url", "body")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.annotations.append(
            self.annotator.annotate(in_day_order(batch_df, "article_id")), batch_id
        )

    def result(self) -> DataFrame:
        return self.annotations.read().select(
            "article_id", "run_date", "url", *ANNOTATION_FIELDS
        )


class UpsertArticles(StreamJob):
    """Upserts the latest version of each URL. Late records count but never replace newer ones.

    Streaming state holds only the article_ids seen so far. Versions are merged when the table is
    read or compacted, so bodies stay out of the state store and are shuffled once on ingestion.
    """

    source = "articles"

    @cached_property
    def articles(self) -> BatchedTable:
        schema = """url string, article_id bigint, run_date date, title string, body string,
            news_date date, n_records bigint, last_stored_at timestamp"""
        return self.table("articles", schema, _get_latest_with_totals)

    def transform(self, stream: DataFrame) -> DataFrame:
        records = article_records(stream).select(
            "url",
            *VERSION_ORDER,
            "title",
            "body",
            "news_date",
            lit(1).cast("bigint").alias("n_records"),
            col("stored_at").alias("last_stored_at"),
        )
        return records.dropDuplicates(["article_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.articles.commit(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.articles.read()


def _get_latest_with_totals(versions: DataFrame) -> DataFrame:
    totals = struct(
        F.sum("n_records").alias("n"), F.max("last_stored_at").alias("last")
    )
    return get_current_articles(versions, totals.alias("totals")).withColumns(
        {"n_records": col("totals.n"), "last_stored_at": col("totals.last")}
    )


class EntityWindows(StreamJob):
    """Counts each organisation's mentions in sliding windows of seven run dates.

    Counts are additive, so each batch stores only its own increments and the job is stateless.
    """

    source = "articles"

    @cached_property
    def annotator(self) -> Annotator:
        return load_annotator(self.tables, ["org"])

    @cached_property
    def windows(self) -> BatchedTable:
        schema = "window_start date, name string, n_records bigint, n_mentions bigint"
        return self.table("windows", schema, sum_by_key("window_start", "name"))

    def transform(self, stream: DataFrame) -> DataFrame:
        return article_records(stream).select("article_id", "run_date", "body")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        mentions = self.annotator.name_rows(batch_df, ["article_id", "run_date"])
        self.windows.commit(count_sliding_window_mentions(mentions), batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()


class SearchAlerts(StreamJob):
    """Appends one alert per saved search and URL, for the first matching record."""

    source = "articles"

    @cached_property
    def segmenter(self) -> Segmenter:
        return load_segmenter(self.tables)

    @cached_property
    def wanted(self) -> LookupTable:
        return search_words(self.tables.read("saved_searches"), self.segmenter)

    @cached_property
    def alerts(self) -> BatchedTable:
        schema = """saved_id bigint, url string, article_id bigint, stored_at timestamp,
            title string"""
        return self.table("alerts", schema, ledger="saved_id bigint, url string")

    def transform(self, stream: DataFrame) -> DataFrame:
        return article_records(stream).select(
            "url", "article_id", "stored_at", "title", "body"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        matches = first_matches(self.segmenter.segment(batch_df), self.wanted)
        new_alerts = self.alerts.unseen(materialize(matches))
        self.alerts.commit(new_alerts, batch_id, keys=new_alerts)

    def result(self) -> DataFrame:
        return self.alerts.read()
