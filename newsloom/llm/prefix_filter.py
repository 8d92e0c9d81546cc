"""Splits a large group of weighted sets into candidate groups using prefix filtering.

Sort every set's elements in the same order. The overlap of two sets is at most either set's suffix
weight from their first common element, so a similar pair must share an element in their prefixes
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). This holds for any
order, so there are no false negatives. With the group's rarest elements first, texts that share
only a template have only unique words in their prefixes and produce no candidate pairs.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from newsloom.llm import batches
from newsloom.llm.corpus import map_batches, store
from newsloom.llm.darts import WeightedSets
from newsloom.llm.linking import node_block_id
from newsloom.operators.joins import join_aggregate

# `reach` is the maximum total weight of a similar set if `element` is the first common element.
_PREFIXES_SCHEMA = "group_id bigint, node bigint, root bigint, element bigint, total double, reach double"
_ROUNDING_TOLERANCE = 1e-4


def regroup_by_prefixes(members: DataFrame, threshold: float) -> DataFrame:
    """Regroup members so that every similar pair with different roots shares a group.

    `members` has group_id, n_blocks, node, root and a packed set as payload. Sets that share a
    prefix element are grouped under the one with the lowest total weight, the group's leader. This
    keeps each set in few groups, however many elements it shares with the same sets.
    """
    prefixes_df = store(_compute_prefixes(members, threshold))
    has_multiple_roots = (F.min("root") < F.max("root")).alias("is_mixed")
    bucket_stats_df = prefixes_df.groupBy("place").agg(
        F.min(struct("total", "node")).alias("lightest"),
        F.max("reach").alias("widest"),
        has_multiple_roots,
    )
    matched_df = join_aggregate(
        prefixes_df, bucket_stats_df.filter("is_mixed"), ["place"]
    )
    candidates_df = matched_df.filter("reach >= lightest.total AND total <= widest")
    assignments_df = store(
        candidates_df.selectExpr("lightest.node AS group_id", "node", "root").distinct()
    )
    multi_root_groups_df = (
        assignments_df.groupBy("group_id").agg(has_multiple_roots).filter("is_mixed")
    )
    regrouped_df = join_aggregate(
        assignments_df, multi_root_groups_df, ["group_id"], "left_semi"
    )
    is_leader = (col("node") == col("group_id")).cast("bigint")
    return regrouped_df.join(members.select("node", "payload"), "node").withColumn(
        "weight", is_leader
    )


def prefix_entries(
    sets: WeightedSets, sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return set index, element, total and reach per prefix entry, using `sample` frequencies."""
    sample = np.sort(sample)
    set_idx = sets.set_numbers()
    frequencies = np.searchsorted(sample, sets.elements, "right") - np.searchsorted(
        sample, sets.elements
    )
    order = np.lexsort((sets.elements, set_idx << 32 | frequencies))
    cum_weights = np.append(0, np.cumsum(sets.weights[order]))
    suffix_weights = cum_weights[sets.bounds[set_idx + 1]] - cum_weights[:-1]
    totals = sets.totals()[set_idx]
    max_match_weights = (suffix_weights + _ROUNDING_TOLERANCE) * (
        1 + threshold
    ) / threshold - totals
    in_prefix = max_match_weights >= threshold * totals
    return (
        set_idx[in_prefix],
        sets.elements[order[in_prefix]].view(np.int64),
        totals[in_prefix],
        max_match_weights[in_prefix],
    )


def _compute_prefixes(members: DataFrame, threshold: float) -> DataFrame:
    """Compute prefixes per block, replicating each group's first block as its frequency sample."""

    def extract_prefixes(record_batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches.rebatch_by_group(record_batches, "tile_id"):
            for start, end in pairwise(
                batches.group_offsets(batch["tile_id"].to_numpy()).tolist()
            ):
                tile = batch[start:end]
                block_rows, sample_rows = (
                    tile.filter(tile[name]) for name in ("is_own", "is_sample")
                )
                sets, sample_sets = (
                    WeightedSets.unpack(rows["payload"])
                    for rows in (block_rows, sample_rows)
                )
                set_idx, *entries = prefix_entries(
                    sets, sample_sets.elements, threshold
                )
                yield *[
                    block_rows[name].take(set_idx)
                    for name in ("group_id", "node", "root")
                ], *entries

    block_id = node_block_id("n_blocks")
    all_block_ids = sequence(lit(0), col("n_blocks") - 1)
    tile = explode(when(block_id == 0, all_block_ids).otherwise(array(block_id)))
    tiles_df = members.withColumn("tile", tile).select(
        xxhash64("group_id", "tile").alias("tile_id"),
        (block_id == col("tile")).alias("is_own"),
        (block_id == 0).alias("is_sample"),
        *["group_id", "node", "root", "payload"],
    )
    partitioned_df = tiles_df.repartition("tile_id").sortWithinPartitions("tile_id")
    entries_df = map_batches(partitioned_df, extract_prefixes, _PREFIXES_SCHEMA)
    bucket_key = xxhash64("group_id", "element").alias("place")
    return entries_df.select(bucket_key, "node", "root", "total", "reach")
