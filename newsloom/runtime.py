"""Storage for intermediate results, and size checks for collects and broadcasts."""

import atexit
import contextlib
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, struct
from pyspark.sql.types import StructType

MAX_MODEL_BYTES = 2**30

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which defaults to a temp directory removed on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="newsloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, for runs with no explicit output path."""
    return f"{get_shared_folder(spark)}/newsloom-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `rows` once into the shared folder, so that a lost executor loses none of them."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextlib.contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write within the context.

    Otherwise the files remain until the driver runs garbage collection, and accumulate in loops.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextlib.contextmanager
def scanning_in_splits(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily cap input partitions at `n_bytes`, for data that expands after being read."""
    previous_value = spark.conf.get(_SPLIT_BYTES)
    spark.conf.set(_SPLIT_BYTES, str(n_bytes))
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_BYTES, previous_value)


def limit_arrow_batches(spark: SparkSession, n_bytes: int) -> None:
    """Set the Arrow batch size limit to `n_bytes`, unless the session already has one.

    The setting is not restored, because lazy DataFrames and streams read it at execution time.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(n_bytes))


def collect_within_row_limit(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `df` as an Arrow table, or return None if it exceeds `max_rows`."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    return arrow_table if arrow_table.num_rows <= max_rows else None


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the in-memory size of `df` (null if empty)."""
    return F.sum(octet_length(struct("*").cast("string")) + 8 * len(df.columns))


def collect_within_byte_limit(df: DataFrame, max_bytes: int) -> pa.Table | None:
    """Collect `df` as an Arrow table, or return None if its estimated size exceeds `max_bytes`."""
    n_bytes = df.agg(estimate_total_bytes(df)).first()[0] or 0
    return df.toArrow() if n_bytes <= max_bytes else None


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


def broadcast_model(
    spark: SparkSession, model: Any, max_bytes: int = MAX_MODEL_BYTES
) -> Broadcast:
    """Check a model's size and broadcast it with its class definitions, which workers may lack."""
    pickled = cloudpickle.dumps(model)
    if len(pickled) > max_bytes:
        raise ValueError(
            f"a model of {len(pickled)} bytes is too large to broadcast; "
            "let it hold the path of its weights and load them on first use"
        )
    return spark.sparkContext.broadcast(_PickledModel(pickled))


class _PickledModel:
    """Wrapper around cloudpickle bytes that unpickles to the original model.

    Broadcasts use standard pickle, which serializes classes by reference only.
    """

    def __init__(self, pickled: bytes) -> None:
        self._pickled = pickled

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def has_few_partitions(df: DataFrame, partitions_per_core: float = 0.5) -> bool:
    """Return whether `df` has too few partitions to use all cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.rdd.getNumPartitions() <= partitions_per_core * n_cores


def repartition_to_cores(df: DataFrame) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def repartition_if_needed(df: DataFrame, partitions_per_core: float = 0.5) -> DataFrame:
    """Repartition `df` evenly across all cores only if it has at most `partitions_per_core`."""
    return (
        repartition_to_cores(df) if has_few_partitions(df, partitions_per_core) else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    first_action, *other_actions = actions
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        return [first_action(), *(future.result() for future in futures)]
