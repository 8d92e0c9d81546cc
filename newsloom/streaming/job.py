"""Base class for streaming jobs: a file source, checkpointing, and replay of a stored table.

No job sets a watermark, because captures and records arrive days late and must still be counted.
Spark keeps the running state by key, and each micro-batch is written under its batch id, so
retrying a batch after a failure is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, unix_micros
from pyspark.sql.streaming import StreamingQuery

from newsloom.operators.ordering import with_batch_no
from newsloom.runtime import is_local, repartition_if_needed
from newsloom.schemas import INPUT_TABLES
from newsloom.sources.batches import COMPACT_EVERY, BatchedTable, Combine
from newsloom.sources.dated import DatedTable
from newsloom.sources.files import Folder
from newsloom.sources.tables import Tables

# State grows with the keys seen, so long-running jobs keep it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_BYTES_PER_BATCH = 16 * 2**30


class StreamJob(ABC):
    """A job over incoming files of the `source` table. Other tables are read from `tables`."""

    source: ClassVar[str]
    compact_every: ClassVar[int] = COMPACT_EVERY

    def __init__(self, tables: Tables, output: str) -> None:
        self.tables = tables
        self.output = output

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each micro-batch gets the new or updated rows."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(
        self, input_path: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH, **trigger
    ) -> StreamingQuery:
        """Stream the Parquet files under `input_path`, resuming from the last checkpoint."""
        stream = self.tables.spark.readStream.load(
            input_path,
            "parquet",
            INPUT_TABLES[self.source],
            recursiveFileLookup=True,
            maxBytesPerTrigger=max_bytes_per_batch,
            # By default Spark skips files that are a week older than the newest one.
            maxFileAge="36500d",
        )
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with _state_settings(self.tables.spark):
            return writer.start(checkpointLocation=f"{self.output}/progress")

    def catch_up(self, input_path: str) -> None:
        """Process the files currently available in `input_path`, then stop."""
        self.start(input_path, availableNow=True).awaitTermination()

    def replay(self, n_batches: int = 3) -> DataFrame:
        """Build the output by replaying the stored `source` table in batches, in arrival order.

        The job stops after each batch and resumes from its checkpoint for the next.
        """
        source_df = self.tables.read(self.source)
        has_stored_at = "stored_at" in source_df.columns
        arrival = (
            unix_micros("stored_at") if has_stored_at else monotonically_increasing_id()
        )
        staging = Folder(self.tables.spark, f"{self.output}/replay")
        batches = repartition_if_needed(
            with_batch_no(source_df, arrival, n_batches), 4 * n_batches
        )
        batches.write.partitionBy("batch_no").parquet(staging.path)
        for batch_no in sorted(map(int, staging.partition_values("batch_no"))):
            staging.move(f"batch_no={batch_no}", f"inbox/{batch_no}")
            self.catch_up(f"{staging.path}/inbox")
        return self.result()

    def table(
        self,
        name: str,
        schema: str,
        combine: Combine | None = None,
        ledger: str | None = None,
    ) -> BatchedTable:
        """Return a batched table under the job's output folder."""
        path = f"{self.output}/{name}"
        return BatchedTable(
            self.tables.spark, path, schema, combine, self.compact_every, ledger
        )

    def dated_table(self, name: str, schema: str) -> DatedTable:
        """Return a table partitioned by run date under the job's output folder."""
        return DatedTable(self.tables.spark, f"{self.output}/{name}", schema)


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset session configs, just long enough for a query to copy them."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
