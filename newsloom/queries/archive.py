"""Queries on the article archive: cleaning, revision history, snapshots and exports."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from newsloom.functions.dates import Days
from newsloom.operators import records
from newsloom.operators.ordering import with_batch_no
from newsloom.plans import archive, publish, releases
from newsloom.plans.loading import load_current_articles
from newsloom.runtime import new_work_folder
from newsloom.schemas import RECORD_FIELDS
from newsloom.sources import legacy
from newsloom.sources.bulk import DEFAULT_INDEX
from newsloom.sources.tables import Tables
from newsloom.sources.versions import SNAPSHOTS

PUBLISHED_SINCE = dt.date(2020, 1, 15)
FIRST_RELEASE_AT = dt.datetime.fromisoformat("2020-02-14T00:00+07:00")


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.article_records(Tables(spark, data_dir).read("articles"))


def article_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored records in a common schema, with normalized nulls and dates."""
    return _load_records(spark, data_dir).drop("stored_at")


def same_day_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per site and run date, stale records ingested on a day-of-month match alone."""
    return records.audit_same_day_records(
        _load_records(spark, data_dir), Tables(spark, data_dir).read("sites")
    )


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each article's revision history from its records across snapshots."""
    return records.build_revision_history(_load_records(spark, data_dir))


def snapshot_store(
    spark: SparkSession, data_dir: str, since: dt.date = PUBLISHED_SINCE
) -> DataFrame:
    """Write JSON snapshots, rerun the last day, and read records published on or after `since`."""
    cleaned_records = _load_records(spark, data_dir)
    output = new_work_folder(spark)
    manifest = archive.write_snapshots(cleaned_records, output)
    for last_day in manifest.days(SNAPSHOTS)[-1:]:
        manifest = archive.write_snapshots(
            cleaned_records, output, Days.single(last_day)
        )
    return (
        manifest.read(SNAPSHOTS)
        .filter(col("news_date") >= since)
        .select(
            col("doc_no").alias("article_id"), "run_date", "site", "url", *RECORD_FIELDS
        )
    )


def legacy_snapshot_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy double-encoded daily files to a typed table and return its records."""
    files = legacy.split_into_chunks(Tables(spark, data_dir).read("legacy_snapshots"))
    return archive.import_legacy_files(files, new_work_folder(spark))


def article_upsert(spark: SparkSession, data_dir: str, n_batches: int = 3) -> DataFrame:
    """Upsert batches in arrival order, replay the first batch, and return the current articles."""
    batched_records = with_batch_no(
        _load_records(spark, data_dir), unix_micros("stored_at"), n_batches
    )
    table = archive.ArticleTable(spark, new_work_folder(spark))
    for batch_no in [*range(n_batches), 0]:
        table.merge(batched_records.filter(col("batch_no") == batch_no))
    return table.read()


def article_index_export(
    spark: SparkSession, data_dir: str, index: str = DEFAULT_INDEX
) -> DataFrame:
    """Export current articles as search documents and read the bulk-load files back."""
    articles = load_current_articles(Tables(spark, data_dir), *RECORD_FIELDS)
    documents = publish.export_articles(articles, new_work_folder(spark), index)
    return documents.select("url", "index_name", "doc_key", *RECORD_FIELDS)


def index_change_feed(
    spark: SparkSession, data_dir: str, first_release_at: dt.datetime = FIRST_RELEASE_AT
) -> DataFrame:
    """Return the index changes between an earlier release and one with all non-stale records.

    The second release is prepared without being activated, then rerun, to simulate a restart.
    """
    cleaned_records = _load_records(spark, data_dir)
    output = new_work_folder(spark)
    releases.publish(
        cleaned_records.filter(col("stored_at") < first_release_at), output
    )
    valid_records = records.drop_stale_records(
        cleaned_records, Tables(spark, data_dir).read("sites")
    )
    releases.prepare(valid_records, output)
    return releases.read_changes(releases.publish(valid_records, output))
