"""Jobs for the record archive: snapshots, the current-article table and migrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from newsloom.functions.dates import Days
from newsloom.operators.records import clean_records, get_current_articles
from newsloom.runtime import run_concurrently, materialize
from newsloom.schemas import RECORD_SCHEMA, RECORD_FIELDS
from newsloom.sources import legacy
from newsloom.sources.batches import COMPACT_EVERY, BatchedTable
from newsloom.sources.tables import write_quarantine
from newsloom.sources.versions import SNAPSHOTS, Manifest, Output, publish_days

LEGACY_RECORDS = Output(
    "legacy_records", f"snapshot_id bigint, row_no int, url string, {RECORD_SCHEMA}"
)


def to_snapshot_records(records: DataFrame) -> DataFrame:
    """Conform archive records to the daily job's snapshot schema, using article_id as doc_no."""
    return records.withColumns(
        {"doc_no": col("article_id"), "layout": expr("string(NULL)")}
    )


def write_snapshots(
    records: DataFrame, output: str, days: Days | None = None
) -> Manifest:
    """Write archive records as daily snapshots, overwriting only `days` or the dates present."""
    if days:
        records = records.filter(col("run_date").between(days.first, days.last))
    return publish_days(output, SNAPSHOTS, to_snapshot_records(records), days)


def import_legacy_files(files: DataFrame, output: str) -> DataFrame:
    """Migrate legacy daily files to a table partitioned by run date, and return it.

    `files` has one row per file, like `legacy_snapshots`, or one per chunk, as returned by
    `legacy.read_files` and `legacy.split_into_chunks`. Corrupt files are quarantined.
    """
    decoded = materialize(legacy.decode_files(files))
    records = clean_records(legacy.extract_records(decoded)).select(
        "snapshot_id", "row_no", "run_date", "url", *RECORD_FIELDS
    )
    corrupt_files = legacy.find_corrupt_files(decoded)
    _, manifest = run_concurrently(
        files.sparkSession,
        lambda: write_quarantine(corrupt_files, f"{output}/quarantine/legacy_files"),
        lambda: publish_days(output, LEGACY_RECORDS, records),
    )
    return manifest.read(LEGACY_RECORDS).select(*records.columns)


class ArticleTable:
    """The current version of each article, upserted from batches that may arrive in any order.

    A merge writes one row per URL in its batch and never rewrites the table. A ledger of merged
    article_ids makes replaying records idempotent, regardless of batch boundaries.
    """

    _COLUMNS = f"""url string, article_id bigint, run_date date, site string, {RECORD_SCHEMA},
        first_run_date date, n_records bigint"""

    def __init__(
        self, spark: SparkSession, path: str, compact_every: int = COMPACT_EVERY
    ) -> None:
        self._table = BatchedTable(
            spark,
            path,
            self._COLUMNS,
            _merge_versions,
            compact_every,
            ledger="article_id bigint",
        )

    def merge(self, records: DataFrame) -> None:
        """Upsert `records` by URL. Readers see the previous state until the merge commits."""
        new_records = self._table.unseen(records)
        # Deduplicate and count on a narrow projection so that bodies are shuffled only once.
        distinct_keys = new_records.select("url", "article_id", "run_date").distinct()
        totals = distinct_keys.groupBy("url").agg(
            F.min("run_date").alias("first_run_date"), count("*").alias("n_records")
        )
        versions = get_current_articles(new_records).join(totals.hint("merge"), "url")
        self._table.commit(versions, self._table.next_batch(), keys=distinct_keys)

    def read(self) -> DataFrame:
        return self._table.read()


def _merge_versions(versions: DataFrame) -> DataFrame:
    totals = struct(
        F.min("first_run_date").alias("first"), F.sum("n_records").alias("n")
    )
    return get_current_articles(versions, totals.alias("totals")).withColumns(
        {"first_run_date": col("totals.first"), "n_records": col("totals.n")}
    )
