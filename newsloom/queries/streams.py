"""Queries that replay stored tables through the streaming jobs, restarting for each input batch."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.runtime import new_work_folder
from newsloom.sources.tables import Tables
from newsloom.streaming import articles, captures
from newsloom.streaming.job import StreamJob


def _replay(job_cls: type[StreamJob], spark: SparkSession, data_dir: str) -> DataFrame:
    return job_cls(Tables(spark, data_dir), new_work_folder(spark)).replay()


def stream_extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article records for all layouts, deduplicated by capture."""
    return _replay(captures.ExtractArticles, spark, data_dir)


def stream_new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked URL with its first occurrence and the number of listings linking to it."""
    return _replay(captures.NewLinks, spark, data_dir)


def stream_link_fetch_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each link occurrence to its first successful fetch within an hour, if any."""
    return _replay(captures.LinkFetchMatch, spark, data_dir)


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's crawl sessions with fetch, article and failure counts."""
    return _replay(captures.CrawlSessions, spark, data_dir)


def stream_annotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each record with tokens, POS tags and entity lists."""
    return _replay(articles.AnnotateArticles, spark, data_dir)


def stream_article_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current article for each URL, with its record count and latest arrival time."""
    return _replay(articles.UpsertArticles, spark, data_dir)


def stream_entity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and mentions per organization over seven-day sliding windows."""
    return _replay(articles.EntityWindows, spark, data_dir)


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per saved search and URL, for the first record matching all query terms."""
    return _replay(articles.SearchAlerts, spark, data_dir)
