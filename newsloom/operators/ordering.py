"""Skew-resistant sorting, ranking and row numbering for groups too large for one task.

A window partitioned by site, day or url sends a whole group to a single task. These operators
range-partition the rows instead and compute offsets from one summary row per group and partition,
so the remaining window has at most as many rows per group as there are partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    size,
    spark_partition_id,
)

from newsloom.operators.joins import LookupTable
from newsloom.runtime import materialize


def sort_into_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort `df` by `order_by`, adding slice_no and row_id.

    slice_no is the partition ID and increases with `order_by`; row_id is consecutive within a
    partition. The result is materialised because partition bounds come from sampling and must not
    change between the passes that read it.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        "slice_no": spark_partition_id(),
        "row_id": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_cols))


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number per group, ordered by `order_by`. Group keys must not be null."""
    partitioned = sort_into_range_partitions(df, [*group_by, *order_by])
    running_window = Window.partitionBy(*group_by).orderBy("slice_no")
    n_preceding = F.sum("n_rows").over(running_window) - col("n_rows")
    offsets = (
        partitioned.groupBy(*group_by, "slice_no")
        .agg(count("*").alias("n_rows"), F.min("row_id").alias("first_id"))
        .select(
            *group_by, "slice_no", (n_preceding - col("first_id")).alias("id_shift")
        )
    )
    joined = LookupTable(offsets).attach(partitioned, [*group_by, "slice_no"])
    return joined.select(
        *df.columns, (col("row_id") + col("id_shift")).alias(output_col)
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n_rows: int,
) -> DataFrame:
    """Return the first `n_rows` of each group by `order_by`, with a one-based rank in `place`.

    For limits up to 1,000, Spark applies the limit in every task before the shuffle, so a large
    group is never sent to a single task in full.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n_rows)


def with_batch_no(df: DataFrame, arrival: Column, n_batches: int) -> DataFrame:
    """Add batch_no, splitting `df` into roughly equal batches by the numeric column `arrival`."""
    with_arrival = df.withColumn("arrival", arrival)
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    bounds = with_arrival.agg(percentile_approx("arrival", quantiles)).first()[0] or []
    batch_no = size(F.filter(lit(bounds), lambda bound: bound < col("arrival")))
    return with_arrival.withColumn("batch_no", batch_no).drop("arrival")
