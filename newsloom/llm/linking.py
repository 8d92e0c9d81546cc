"""Single-linkage clustering within groups of any size, without materializing all pairs.

Each group is partitioned into bounded-size blocks, and each task returns only a spanning forest of
the members it compared. Each block is first clustered with the group's leader, which resolves a
group of mutually similar members in linear time. Groups that still have multiple components are
split by the caller, and the subgroups are processed the same way. Only subgroups that remain
unresolved fall back to comparing pairs of blocks (tiles), which ensures no link is missed.
"""

import functools
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    transform,
    when,
    xxhash64,
)

from newsloom.llm import batches
from newsloom.llm.corpus import MAX_BROADCAST_BYTES, map_batches, store
from newsloom.operators.joins import LookupTable

# Takes a member index and candidate indices within a tile; returns which candidates are similar.
Comparison = Callable[[int, np.ndarray], np.ndarray]

_LINKS_SCHEMA = "group_id bigint, node bigint, root bigint"
_ROW_BYTES = 32


def link_small_groups(
    members: DataFrame, make_comparison: Callable[[pa.Array], Comparison]
) -> DataFrame:
    """Return edges like `link_groups`, for groups known to fit in a single block each."""
    single_tile_columns = {"root": col("node"), "tile": lit(0), "waits": lit(False)}
    return _edges(
        _link_tiles(members.withColumns(single_tile_columns), make_comparison)
    )


def link_groups(
    members: DataFrame,
    make_comparison: Callable[[pa.Array], Comparison],
    block_bytes: int,
    split: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return edges (a, b) connecting all similar members of each group, directly or transitively.

    `members` has numeric group_id, node and weight columns, plus a payload for `make_comparison`.
    The highest-weight member is the group's leader; this choice only affects performance. `split`
    receives the members of unresolved groups, with their root and n_blocks, and regroups them.
    """
    singletons = members.withColumn("root", col("node"))
    links, unresolved = _link_blocks(singletons, make_comparison, block_bytes)
    if unresolved is not None:
        subgroup_links, unresolved = _link_blocks(
            split(unresolved), make_comparison, block_bytes
        )
        links = links.union(subgroup_links)
    if unresolved is not None:
        links = links.union(_link_tiles(_remaining_tiles(unresolved), make_comparison))
    return _edges(links)


def node_block_id(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _edges(links: DataFrame) -> DataFrame:
    return links.select(col("node").alias("a"), col("root").alias("b"))


def _link_blocks(
    members: DataFrame,
    make_comparison: Callable[[pa.Array], Comparison],
    block_bytes: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the links within each block, and the members of any unresolved groups (or None)."""
    block_fraction = (octet_length("payload") + _ROW_BYTES) / block_bytes
    members = store(members.withColumn("share", block_fraction))
    groups = members.groupBy("group_id").agg(
        least(ceil(F.sum("share")), count("*") - 1).alias("n_blocks"),
        max_by("node", "weight").alias("leader"),
    )
    large_groups = LookupTable(groups.filter(col("n_blocks") > 1), MAX_BROADCAST_BYTES)
    links = store(
        _link_tiles(
            _assign_blocks(large_groups.attach(members, "group_id", "left")),
            make_comparison,
        )
    )
    if large_groups.table.isEmpty():
        return links, None

    def update_roots(df: DataFrame) -> DataFrame:
        joined = df.join(
            links.withColumnRenamed("root", "new"), ["group_id", "node"], "left"
        )
        return joined.withColumn("root", coalesce("new", "root")).drop("new")

    large_group_members = update_roots(large_groups.attach(members, "group_id"))
    components = large_group_members.groupBy("group_id", "n_blocks", "root").agg(
        F.sum("share").alias("share")
    )
    group_sizes = components.groupBy("group_id", "n_blocks").agg(
        max_by("root", "share").alias("main_root"),
        ceil(F.max("share")).alias("n_main"),
        ceil(F.sum("share") - F.max("share")).alias("n_open"),
    )
    unresolved = LookupTable(group_sizes.filter(col("n_open") > 0), MAX_BROADCAST_BYTES)
    if unresolved.table.isEmpty():
        return links, None
    return links, store(update_roots(unresolved.attach(members, "group_id")))


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one block of its group, and replicate the leader to every block."""
    is_leader = col("node").eqNullSafe(col("leader"))
    n_blocks = coalesce("n_blocks", lit(1))
    block_ids = when(is_leader, sequence(lit(0), n_blocks - 1))
    block_ids = block_ids.otherwise(array(node_block_id(n_blocks)))
    return members.withColumn("waits", ~is_leader).withColumn(
        "tile", explode(block_ids)
    )


def _remaining_tiles(members: DataFrame) -> DataFrame:
    """Pair each block outside a group's largest component with every block in the group."""
    is_main = col("root") == col("main_root")
    n_open = col("n_open")
    block_id = when(is_main, n_open + node_block_id("n_main")).otherwise(
        node_block_id(n_open)
    )
    n_tiles = when(is_main, n_open).otherwise(n_open + col("n_main"))
    tiles = transform(
        sequence(lit(0), n_tiles - 1),
        lambda other: shiftleft(least(block_id, other), 32) + greatest(block_id, other),
    )
    return members.withColumn("tile", explode(tiles)).withColumn("waits", is_main)


def _link_tiles(
    members: DataFrame, make_comparison: Callable[[pa.Array], Comparison]
) -> DataFrame:
    """Cluster each tile and return members whose root changed. Rows with `waits` set sort last."""

    def link_partition(record_batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches.rebatch_by_group(record_batches, "tile_id"):
            old_roots = batch["root"].to_numpy()
            payloads = batch["payload"]
            roots = old_roots.copy()
            for start, end in pairwise(
                batches.group_offsets(batch["tile_id"].to_numpy()).tolist()
            ):
                _union_similar(
                    roots[start:end],
                    functools.partial(make_comparison, payloads[start:end]),
                )
            changed = roots != old_roots
            yield batch["group_id"].filter(changed), batch["node"].filter(
                changed
            ), roots[changed]

    tile_id = xxhash64("group_id", "tile").alias("tile_id")
    tiles = members.select(tile_id, "group_id", "node", "root", "waits", "payload")
    sorted_tiles = tiles.repartition("tile_id").sortWithinPartitions(
        "tile_id", "waits", "node"
    )
    return map_batches(sorted_tiles, link_partition, _LINKS_SCHEMA)


def _union_similar(
    roots: np.ndarray, make_comparison: Callable[[], Comparison]
) -> None:
    """Union similar members in place under the first one's root, skipping connected pairs."""
    is_similar = None
    for member in range(len(roots) - 1):
        candidates = member + np.flatnonzero(roots[member:] != roots[member])
        if not len(candidates):
            return
        is_similar = is_similar or make_comparison()
        matches = candidates[is_similar(member, candidates)]
        if len(matches) == len(roots) - 1:
            roots[:] = roots[0]
        elif len(matches):
            in_component = np.isin(roots, roots[matches]) | (roots == roots[member])
            roots[in_component] = roots[in_component.argmax()]
