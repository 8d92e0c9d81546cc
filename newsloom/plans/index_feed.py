"""Incrementally syncs a search index with the output of a daily job.

The daily jobs partition their bulk-load files by day, and a rerun overwrites a day's files. Simply
reloading them would leave documents removed by the rerun in the index, and would overwrite newer
documents with older ones. A feed computes the required upserts and deletes instead. It stores its
state under `index/feeds/<name>/`:

    sent/     the URL and digest of each document as of the last delivery, partitioned by day
    changed/  the changed URLs of each delivery
    actions/  the bulk-load files of each delivery

A delivery reads the documents of the changed days. For other days it scans only URLs and digests,
and shuffles only the rows whose URL also appears in a changed day.
"""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    get_json_object,
    isnull,
    lit,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)

from newsloom.operators.joins import LookupTable
from newsloom.sources import bulk
from newsloom.sources.tables import write_and_read
from newsloom.sources.versions import Draft, Manifest, Output

_DOCUMENT_KEY = ["index_name", "url"]


class IndexFeed:
    """A change feed for one search server, based on the daily bulk-load files `source` in `output`.

    Each URL uses the document from its latest day. Use a distinct `name` for each extra server.
    """

    def __init__(
        self, spark: SparkSession, output: str, source: Output, name: str | None = None
    ) -> None:
        self._spark = spark
        self._output = output
        self._source = source
        self._name = f"index/feeds/{name or source.name.rpartition('/')[2]}"
        self._sent = Output(
            f"{self._name}/sent", "index_name string, url string, digest binary"
        )
        self._changed = Output(f"{self._name}/changed", "url string", is_dated=False)
        self._actions = Output(
            f"{self._name}/actions", "value string", "text", is_dated=False
        )

    def deliver(self, max_file_bytes: int = bulk.MAX_FILE_BYTES) -> str:
        """Write bulk actions for the changes since the last delivery, and return their folder.

        Each URL has at most one action, so loading the files is idempotent and order-independent.
        An interrupted delivery commits nothing.
        """
        draft = Draft(Manifest.load(self._spark, self._output))
        current = draft.properties[self._name] = draft.base.outputs.get(
            self._source.name, {}
        )
        previous = draft.base.properties.get(self._name, {})
        days = {
            dt.date.fromisoformat(day)
            for day in current
            if current[day] != previous.get(day)
        }
        changed = write_and_read(
            self._compare(draft, days), draft.append(self._changed)
        )

        # A URL removed from one day falls back to its document from an earlier day, if any.
        upserts = LookupTable(
            changed.select("run_date", bulk.doc_key().alias("doc_key")).dropna()
        )
        (upsert_days,) = upserts.table.agg(collect_set("run_date")).first()
        stored = self._entries(draft.base, upsert_days)
        entries = upserts.attach_sparse(
            stored, ["run_date", "doc_key"], "left_semi"
        ).select("value")
        deletions = changed.filter(isnull("run_date"))
        actions = entries.union(deletions.select(bulk.delete_entry(col("index_name"))))
        bulk.write_packed(
            actions, folder := draft.append(self._actions), max_file_bytes
        )
        draft.commit(self._sent, self._actions)
        return folder

    def pending(self) -> list[str]:
        """Return the folders of unacknowledged deliveries, in the order they must be loaded."""
        return Manifest.load(self._spark, self._output).folders(self._actions)

    def acknowledge(self, folder: str) -> None:
        """Mark `folder`, which must be the oldest pending delivery, as loaded."""
        draft = Draft(Manifest.load(self._spark, self._output))
        if draft.base.folders(self._actions)[:1] != [folder]:
            raise ValueError(f"{folder} is not the oldest pending delivery")
        for output in self._changed, self._actions:
            draft.drop_oldest(output)
        draft.commit()

    def read_pending(
        self, field_mapping: bulk.FieldMapping = bulk.ARTICLE_FIELD_MAPPING
    ) -> DataFrame:
        """Read the actions of the pending deliveries, in the format of `bulk.read_changes`."""
        manifest = Manifest.load(self._spark, self._output)
        urls = manifest.read(self._changed).distinct()
        return bulk.read_changes(manifest.folders(self._actions), urls, field_mapping)

    def _compare(self, draft: Draft, days: set[dt.date]) -> DataFrame:
        """Return index_name, url and latest run_date (null if deleted) of each changed document."""
        url = get_json_object(substring_index("value", "\n", -1), "$.url")
        state_cols = {"url": url, "digest": unhex(sha2("value", 256))}
        draft.write_days(
            self._sent, self._entries(draft.base, days).withColumns(state_cols), days
        )

        old, new = (
            state.read(self._sent, days) for state in (draft.base, draft.preview())
        )
        affected_urls = LookupTable(old.union(new).select("url").distinct())
        other_partitions = draft.base.read(
            self._sent, set(draft.base.days(self._sent)) - days
        )
        unchanged = affected_urls.attach_sparse(other_partitions, ["url"], "left_semi")
        combined = (
            old.withColumn("side", lit("old"))
            .union(new.withColumn("side", lit("new")))
            .unionByName(unchanged.withColumn("side", lit("both")))
        )
        document = struct("run_date", "digest")
        side = col("side")
        latest = combined.groupBy(_DOCUMENT_KEY).agg(
            F.max(when(side != "new", document)).alias("old"),
            F.max(when(side != "old", document)).alias("new"),
        )
        changed = latest.filter(~col("old.digest").eqNullSafe(col("new.digest")))
        return changed.select(*_DOCUMENT_KEY, "new.run_date")

    def _entries(self, manifest: Manifest, days: Collection[dt.date]) -> DataFrame:
        return bulk.read_dated_entries(
            self._spark, manifest.folders(self._source, days)
        )
