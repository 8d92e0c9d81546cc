"""Publishes versioned releases of the archive, each with incremental search index updates.

Each version has the following under its output folder:

    snapshots/       records partitioned by run date; unchanged partitions reuse their files
    index/documents/ a digest of each URL's search document
    index/changes/   bulk-load files that update the index from the previous version to this one

One manifest commits all three atomically. Applying the changes of versions 1, 2, ... in order gives
the current index. Within a version each URL has at most one action, so file order does not matter.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from newsloom.operators.joins import LookupTable
from newsloom.operators.records import VERSION_ORDER, get_current_articles
from newsloom.plans.archive import to_snapshot_records
from newsloom.runtime import run_concurrently
from newsloom.sources import bulk
from newsloom.sources.tables import write_and_read
from newsloom.sources.versions import SNAPSHOTS, Draft, Manifest, Output

# A deleted URL is kept for one version as a tombstone with a null digest.
_DOCUMENT_SCHEMA = "url string, article_id bigint, digest binary, differs boolean"
DOCUMENTS = Output("index/documents", _DOCUMENT_SCHEMA, is_dated=False)
CHANGES = Output("index/changes", "value string", "text", is_dated=False)


def publish(
    records: DataFrame,
    output: str,
    index: str = bulk.DEFAULT_INDEX,
    max_file_bytes: int = bulk.MAX_FILE_BYTES,
) -> Manifest:
    """Publish the cleaned archive `records` as the next version. Safe to retry if interrupted."""
    return prepare(records, output, index, max_file_bytes).commit(SNAPSHOTS, DOCUMENTS)


def prepare(
    records: DataFrame,
    output: str,
    index: str = bulk.DEFAULT_INDEX,
    max_file_bytes: int = bulk.MAX_FILE_BYTES,
) -> Draft:
    """Stage the next version's files without committing, so readers still see the current one."""
    draft = Draft(Manifest.load(records.sparkSession, output))
    run_concurrently(
        records.sparkSession,
        lambda: _write_changed_days(draft, records),
        lambda: _write_changes(draft, records, index, max_file_bytes),
    )
    return draft


def read_changes(manifest: Manifest) -> DataFrame:
    """Read a version's bulk actions: url, action, doc_key, record fields, file_name, file_bytes."""
    tombstones = manifest.read(DOCUMENTS).filter(isnull("digest"))
    return bulk.read_changes(manifest.folders(CHANGES), tombstones)


def _write_changed_days(draft: Draft, records: DataFrame) -> None:
    """Rewrite the days whose checksum (row count and hash sum) differs from the manifest's."""
    snapshots = to_snapshot_records(records).select(*SNAPSHOTS.schema.names)
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20)")
    checksums = snapshots.groupBy("run_date").agg(
        concat_ws(" ", count("*"), F.sum(row_hash))
    )
    new = draft.properties["day_checksums"] = {
        str(day): checksum for day, checksum in checksums.collect()
    }
    old = draft.base.properties.get("day_checksums", {})
    changed = [
        dt.date.fromisoformat(day) for day in new | old if new.get(day) != old.get(day)
    ]
    draft.write_days(
        SNAPSHOTS, snapshots.filter(col("run_date").isin(changed)), changed
    )


def _write_changes(
    draft: Draft, records: DataFrame, index: str, max_file_bytes: int
) -> None:
    """Write index upserts and deletes, comparing digests so only changed documents are shuffled."""
    entry = bulk.article_entry(index)
    digests = records.select(
        "url", *VERSION_ORDER, unhex(sha2(entry, 256)).alias("digest")
    )
    old = draft.base.read(DOCUMENTS).select("url", col("digest").alias("old")).dropna()
    is_changed = ~col("digest").eqNullSafe(col("old"))
    diff = (
        get_current_articles(digests)
        .join(old, "url", "full")
        .withColumn("differs", is_changed)
    )
    documents = write_and_read(
        diff.select(*DOCUMENTS.schema.names), draft.replace(DOCUMENTS)
    )

    join_keys = ["url", "article_id"]
    is_deleted = isnull("digest")
    upserts = LookupTable(
        documents.filter(col("differs") & ~is_deleted).select(join_keys)
    )
    entries = upserts.attach_sparse(records, join_keys, "left_semi").select(
        "url", entry
    )
    deletions = documents.filter(is_deleted).select("url", bulk.delete_entry(index))
    actions = entries.union(deletions).dropDuplicates(["url"]).drop("url")
    bulk.write_packed(actions, draft.replace(CHANGES), max_file_bytes)
