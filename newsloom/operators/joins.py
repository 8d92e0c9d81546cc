"""Joins and aggregations that handle data skew."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
)

from newsloom.operators.bloom import BloomFilter
from newsloom.runtime import materialize, estimate_total_bytes

MAX_BROADCAST_BYTES = 64 * 2**20
N_SALTS = 128


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` with a per-key aggregate in a way that allows skew join optimization.

    A plain join would reuse the aggregate's partitioning, and adaptive query execution (AQE) splits
    skewed partitions only when both sides come directly from a shuffle. Joining on a struct of the
    key forces that shuffle for `agg_df`. Its runtime size also decides whether it is broadcast.
    The join is null-safe.
    """
    packed_key = struct(*key_cols).alias("packed_key")
    values = [name for name in agg_df.columns if name not in key_cols]
    joined = df.select("*", packed_key).join(
        agg_df.select(packed_key, *values), "packed_key", how
    )
    return joined.drop("packed_key")


def join_salted(
    df: DataFrame,
    key_cols: Sequence[str],
    find_matches: Callable[[DataFrame], DataFrame],
    how: str = "inner",
) -> DataFrame:
    """Join `df` with a table of any size, salting each key to spread it over `N_SALTS` tasks.

    `find_matches` receives the distinct (key, salt) pairs and must join them with the table,
    preserving their columns. It therefore sees each key at most `N_SALTS` times, and table rows are
    replicated only for the salts that occur with their key. The join is null-safe.
    """
    salted = df.withColumn("salt", pmod(F.hash(*df.columns), lit(N_SALTS)))
    matches = find_matches(salted.select(*key_cols, "salt").distinct())
    return join_aggregate(salted, matches.hint("merge"), [*key_cols, "salt"], how).drop(
        "salt"
    )


def group_into_partitions(
    df: DataFrame, group_id_col: str, n_groups: int
) -> GroupedData:
    """Group by a zero-based partition ID so Spark does not coalesce small but expensive groups."""
    return df.repartitionById(n_groups, group_id_col).groupBy(group_id_col)


class LookupTable:
    """A materialized lookup table for joins with much larger DataFrames.

    Spark's size estimates ignore the rows added by an explode, so without a hint it may broadcast a
    token table instead of the vocabulary. This class uses the measured size: the table is broadcast
    up to `max_bytes`. Above that, both sides are shuffled and AQE splits skewed partitions.
    """

    def __init__(self, table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> None:
        size = Observation()
        self.table = materialize(
            table.observe(size, estimate_total_bytes(table).alias("n_bytes"))
        )
        n_bytes = size.get.get("n_bytes")
        self.is_broadcast = (
            self.table.isEmpty() if n_bytes is None else n_bytes <= max_bytes
        )

    def attach(
        self,
        left_df: DataFrame,
        join_key: str | list[str],
        how: str = "inner",
        **renames: str,
    ) -> DataFrame:
        """Join `left_df` with the table on `join_key`, after applying `renames` to the table."""
        strategy = "broadcast" if self.is_broadcast else "merge"
        return left_df.join(
            self.table.withColumnsRenamed(renames).hint(strategy), join_key, how
        )

    def attach_sparse(
        self, left_df: DataFrame, join_key: list[str], how: str = "inner"
    ) -> DataFrame:
        """Join like `attach`, optimized for wide rows with a low match rate.

        Supports inner, left_semi and left_anti joins. If the table is too large to broadcast, a
        Bloom filter of its keys is broadcast instead, and only the rows that pass it are shuffled.
        """
        if self.is_broadcast:
            return self.attach(left_df, join_key, how)
        bloom = BloomFilter(self.table.select(join_key), self.table.count())
        joined = self.attach(bloom.likely(left_df), join_key, how)
        return (
            joined.unionByName(bloom.ruled_out(left_df))
            if how == "left_anti"
            else joined
        )

    def attach_evenly(
        self, left_df: DataFrame, join_key: str, id_col: str, how: str
    ) -> DataFrame:
        """Join like `attach`, salting the key by `id_col` when a shuffle is required.

        Intended for wide rows, and for stateful streams, which do not support AQE.
        """
        if self.is_broadcast:
            return self.attach(left_df, join_key, how)
        replicas = self.table.withColumn(
            "salt", explode(sequence(lit(0), lit(N_SALTS - 1)))
        )
        salted = left_df.withColumn("salt", pmod(F.hash(id_col), lit(N_SALTS)))
        return salted.join(replicas.hint("merge"), [join_key, "salt"], how).drop("salt")


def deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one arbitrary row per key. Streaming queries store previously seen keys as state."""
    if df.isStreaming:
        # Streaming deduplication has no map-side step, so all duplicates would go to a single task.
        @arrow_udf("boolean")
        def is_first_in_batch(keys: pa.Array) -> pa.Array:
            return pa.array(~keys.to_pandas().duplicated())

        df = df.where(is_first_in_batch.asNondeterministic()(key_col))
    return df.dropDuplicates([key_col])


def last_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the last row per key according to `order_by`, plus the aggregates in `aggs`.

    Unlike a ranking window, this aggregates on the map side: a hot key shuffles one row per task.
    """
    return _select_row_per_key(max_by, df, key_cols, order_by, aggs)


def first_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the first row per key according to `order_by`, aggregating like `last_row_per_key`."""
    return _select_row_per_key(min_by, df, key_cols, order_by, aggs)


def _select_row_per_key(
    selector: Callable[[Column, Column], Column],
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    values = [name for name in df.columns if name not in key_cols]
    selected_row = selector(struct(*values), struct(*order_by)).alias("chosen")
    agg_df = df.groupBy(*key_cols).agg(selected_row, *aggs)
    return agg_df.select(
        *[f"{name}.*" if name == "chosen" else name for name in agg_df.columns]
    )
