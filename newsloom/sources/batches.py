"""A table stored as append-only numbered batches, for upserts and exactly-once streaming output.

Each batch attempt writes to a new directory, which becomes visible once its commit marker exists.
Nothing is overwritten, so an interrupted write leaves the table unchanged, a replayed batch ID is
ignored, and write cost scales with the size of the batch rather than the table.
"""

import bisect
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, pmod, struct
from pyspark.sql.types import StructType

from newsloom.operators.joins import LookupTable
from newsloom.runtime import run_concurrently, create_empty_df
from newsloom.sources.files import Folder, generate_unique_name

Combine = Callable[[DataFrame], DataFrame]

COMPACT_EVERY = 16
N_KEY_BUCKETS = 4096

_COMMITTED = "_COMMITTED"


def upsert_by_key(*key_cols: str) -> Combine:
    """Return a combine function that keeps the row from the latest batch for each key."""

    def combine(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in key_cols]
        latest = max_by(struct(*value_cols), "batch").alias("latest")
        return df.groupBy(*key_cols).agg(latest).select(*key_cols, "latest.*")

    return combine


def sum_by_key(*key_cols: str) -> Combine:
    """Return a combine function that sums the per-batch counter increments for each key."""

    def combine(df: DataFrame) -> DataFrame:
        counter_cols = [name for name in df.columns if name not in (*key_cols, "batch")]
        return df.groupBy(*key_cols).agg(
            *[F.sum(name).alias(name) for name in counter_cols]
        )

    return combine


class BatchedTable:
    """A table stored as batches 0, 1, 2, ... under `path`. Without `combine`, rows are appended.

    Compaction is tiered: every `compact_every` batches are merged into one segment, that many
    segments into a larger one, and so on. This limits write amplification and the number of
    segments that readers list and open. Compacted `rows` and `keys` directories may be expired,
    but their commit markers must be kept. Always open a table with the same `compact_every`.

    If a `ledger` schema is given, each batch also records keys, which `unseen` uses to deduplicate
    against earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        combine: Combine | None = None,
        compact_every: int = COMPACT_EVERY,
        ledger: str | None = None,
    ) -> None:
        self._spark = spark
        self._batches = Folder(spark, f"{path}/batches")
        self._merged = Folder(spark, f"{path}/merged")
        self._schema = StructType.fromDDL(f"{schema_ddl}, batch bigint")
        self._names = self._schema.names[:-1]
        self._combine = combine
        self._compact_every = max(compact_every, 2)
        self._ledger = ledger and StructType.fromDDL(
            f"{ledger}, bucket int, batch bigint"
        )
        self._key = self._ledger.names[:-2] if ledger else []

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, found by binary search."""
        upper_bound = 1
        while _find_committed_attempt(self._batches, upper_bound - 1):
            upper_bound *= 2
        return bisect.bisect(
            range(upper_bound),
            False,
            key=lambda i: not _find_committed_attempt(self._batches, i),
        )

    def commit(
        self, df: DataFrame, batch_id: int, keys: DataFrame | None = None
    ) -> None:
        """Write `df` as batch `batch_id`, unless that batch is already committed.

        The ledger columns of `keys` are committed atomically with the batch.
        """
        if _find_committed_attempt(self._batches, batch_id):
            # A stream only commits its state when the batch is consumed, so run a no-op write.
            df.write.save(format="noop", mode="append")
            return
        if batch_id and not _find_committed_attempt(self._batches, batch_id - 1):
            raise ValueError(f"batch {batch_id - 1} is missing in {self._batches.path}")
        datasets = {"rows": df.select(*self._names)}
        if self._ledger:
            datasets["keys"] = keys.select(
                *self._key, self._bucket()
            ).sortWithinPartitions("bucket")
        self._store(self._batches, batch_id, datasets)
        if (span := self._span(batch_id)) > 1:
            self._compact(range(batch_id - span + 1, batch_id + 1))

    def read(self) -> DataFrame:
        return self._rows(range(self.next_batch()))

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in the ledger. Evaluates `df` twice.

        Only the buckets of the incoming keys are read, and small key sets avoid a ledger shuffle.
        """
        if not self.next_batch():
            return df
        incoming_keys = LookupTable(df.select(*self._key).distinct())
        existing_keys = incoming_keys.attach(
            self.ledger_near(incoming_keys.table), self._key, "left_semi"
        )
        return LookupTable(existing_keys.select(*self._key)).attach(
            df, self._key, "left_anti"
        )

    def ledger_near(self, keys: DataFrame) -> DataFrame:
        """Read the ledger entries in the buckets of `keys`, skipping non-matching Parquet pages."""
        buckets = [
            str(bucket)
            for (bucket,) in keys.select(self._bucket()).distinct().collect()
        ]
        entries = self._load(range(self.next_batch()), "keys", self._ledger)
        return entries.filter(f"bucket IN ({', '.join(buckets) or 'NULL'})")

    def _bucket(self) -> Column:
        return pmod(F.hash(*self._key), lit(N_KEY_BUCKETS)).alias("bucket")

    def _span(self, batch_id: int) -> int:
        """Return the number of batches compacted after `batch_id`, or 1 if no compaction is due."""
        span = 1
        while (batch_id + 1) % (span * self._compact_every) == 0:
            span *= self._compact_every
        return span

    def _compact(self, batch_ids: range) -> None:
        df = self._rows(batch_ids)
        datasets = {"rows": df if self._combine else df.hint("rebalance")}
        if self._ledger:
            datasets["keys"] = (
                self._load(batch_ids, "keys", self._ledger).drop("batch").sort("bucket")
            )
        self._store(self._merged, batch_ids[-1], datasets)

    def _rows(self, batch_ids: range) -> DataFrame:
        df = self._load(batch_ids, "rows", self._schema)
        return (self._combine(df) if self._combine else df).select(*self._names)

    def _store(
        self, folder: Folder, batch_id: int, datasets: dict[str, DataFrame]
    ) -> None:
        attempt_dir = f"batch={batch_id}/{generate_unique_name()}"
        writes = [
            partial(df.write.parquet, f"{folder.path}/{attempt_dir}/{name}")
            for name, df in datasets.items()
        ]
        run_concurrently(self._spark, *writes)
        folder.touch(f"{attempt_dir}/{_COMMITTED}")

    def _load(self, batch_ids: range, name: str, schema: StructType) -> DataFrame:
        """Read dataset `name` for `batch_ids`, using compacted segments where committed."""
        paths_by_folder = {self._merged: [], self._batches: []}
        batch_id = batch_ids.stop - 1
        while batch_id in batch_ids:
            span = self._span(batch_id)
            folder = (
                self._merged
                if span > 1 and _find_committed_attempt(self._merged, batch_id)
                else self._batches
            )
            paths_by_folder[folder].append(
                f"{_find_committed_attempt(folder, batch_id)}/{name}"
            )
            batch_id -= span if folder is self._merged else 1
        dfs = [
            self._spark.read.load(paths, "parquet", schema, basePath=folder.path)
            for folder, paths in paths_by_folder.items()
            if paths
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_empty_df(self._spark, schema)
        )


def _find_committed_attempt(folder: Folder, batch_id: int) -> str | None:
    """Return the path of the batch's committed attempt, or None if it has none."""
    markers = folder.find(f"batch={batch_id}/*/{_COMMITTED}")
    return f"{folder.path}/batch={batch_id}/{markers[-1][1]}" if markers else None
