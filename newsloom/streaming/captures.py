"""Streaming jobs that process incoming crawler captures."""

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    current_timestamp,
    explode,
    isnotnull,
    isnull,
)

from newsloom.operators.crawl import monitoring
from newsloom.operators.crawl.extract import (
    LISTING,
    parse_articles,
    parse_captures,
    parse_listings,
)
from newsloom.operators.crawl.pages import filter_successful_captures
from newsloom.operators.joins import deduplicate_by_key, join_aggregate
from newsloom.runtime import run_concurrently, materialize
from newsloom.schemas import RECORD_SCHEMA
from newsloom.sources.batches import BatchedTable, upsert_by_key
from newsloom.sources.dated import DatedTable
from newsloom.streaming.job import StreamJob


class ExtractArticles(StreamJob):
    """Appends one record per article capture and quarantines pages that cannot be parsed."""

    source = "captures"
    _CAPTURE = "capture_id bigint, layout string, site string, url string"

    @cached_property
    def records(self) -> BatchedTable:
        return self.table("records", f"{self._CAPTURE}, {RECORD_SCHEMA}")

    @cached_property
    def quarantine(self) -> BatchedTable:
        return self.table("quarantine", f"{self._CAPTURE}, missing string")

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_articles(stream, self.tables.read("sites"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.records.commit(batch_df.filter(isnull("missing")), batch_id),
            lambda: self.quarantine.commit(
                batch_df.filter(isnotnull("missing")), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.records.read()


class NewLinks(StreamJob):
    """Tracks each linked URL's first discovery and adds the URL to a fetch queue exactly once."""

    source = "captures"

    @cached_property
    def links(self) -> BatchedTable:
        schema = "url string, first_seen_at timestamp, first_capture_id bigint, n_listings bigint"
        return self.table("links", schema, upsert_by_key("url"))

    @cached_property
    def queue(self) -> BatchedTable:
        return self.table("fetch_queue", "url string")

    def transform(self, stream: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the batch start time; Spark logs and reuses it on retry.
        discoveries = monitoring.get_link_discoveries(
            parse_listings(stream, self.tables.read("sites"))
        )
        timestamped = discoveries.withColumn("batch_time", current_timestamp())
        is_new = F.min("batch_time") == F.max("batch_time")
        return monitoring.get_first_discoveries(timestamped, is_new.alias("is_new"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.links.commit(batch_df, batch_id),
            lambda: self.queue.commit(batch_df.filter("is_new"), batch_id),
        )

    def result(self) -> DataFrame:
        return self.links.read()


class LinkFetchMatch(StreamJob):
    """Matches each link discovery with the URL's first successful fetch in the following hour.

    Either side may arrive first and arbitrarily late. Both are logged, and each batch recomputes
    matches only for the URLs it affects, on its own and adjacent run dates.
    """

    source = "captures"

    @cached_property
    def log(self) -> DatedTable:
        schema = (
            "capture_id bigint, url string, fetched_at timestamp, links array<string>"
        )
        return self.dated_table("good_captures", schema)

    @cached_property
    def matches(self) -> BatchedTable:
        schema = """listing_id bigint, url string, seen_at timestamp, page_id bigint,
            fetched_at timestamp"""
        return self.table("matches", schema, upsert_by_key("listing_id", "url"))

    def transform(self, stream: DataFrame) -> DataFrame:
        successful = filter_successful_captures(stream)
        sites = self.tables.read("sites")
        parsed = parse_captures(
            successful, sites, kinds=[LISTING], keep_other_sites=True
        )
        return deduplicate_by_key(
            parsed.drop("site", "layout", "kind", "status"), "capture_id"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        self.log.append(batch_df, batch_id)
        affected_days = [
            row.run_date for row in batch_df.select("run_date").distinct().collect()
        ]
        page_and_link_urls = array_append(coalesce("links", array()), col("url"))
        affected_urls = batch_df.select(
            explode(page_and_link_urls).alias("url")
        ).distinct()

        def read_log(*offsets: int) -> DataFrame:
            return self.log.read(
                day + dt.timedelta(n) for day in affected_days for n in offsets
            )

        def filter_affected(df: DataFrame) -> DataFrame:
            return join_aggregate(df, affected_urls, ["url"], "left_semi")

        # Starting from the log runs these joins in the job's session, where skewed keys are split;
        # Spark disables adaptive query execution in the session of a stateful stream.
        discoveries = filter_affected(monitoring.get_link_discoveries(read_log(-1, 0)))
        fetches = filter_affected(
            read_log(-1, 0, 1).withColumnRenamed("capture_id", "page_id")
        )
        self.matches.commit(monitoring.match_fetches(discoveries, fetches), batch_id)

    def result(self) -> DataFrame:
        return self.matches.read()


class CrawlSessions(StreamJob):
    """Groups each site's fetches into sessions. A late capture may merge two sessions."""

    source = "captures"

    @cached_property
    def slots(self) -> BatchedTable:
        schema = """site string, slot bigint, started_at timestamp, ended_at timestamp,
            n_fetches bigint, n_articles bigint, n_failed bigint"""
        return self.table("slots", schema, upsert_by_key("site", "slot"))

    def transform(self, stream: DataFrame) -> DataFrame:
        return monitoring.aggregate_activity_buckets(stream)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.slots.commit(batch_df, batch_id)

    def result(self) -> DataFrame:
        return monitoring.sessionize_crawls(self.slots.read())
