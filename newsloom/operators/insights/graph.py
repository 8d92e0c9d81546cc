"""Analyse the co-occurrence graph of names in articles without materializing pairwise edges.

An article with m names implies m * m edges, so the graph is stored as the articles' name sets.
PageRank propagates scores through each set in O(m). Neighbourhoods are merged as 64-bit masks.
Node IDs are assigned by frequency, so the names that co-occur most fall into the same masks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_min,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from newsloom.operators.components import connected_components
from newsloom.operators.joins import LookupTable, join_aggregate
from newsloom.operators.ordering import number_rows
from newsloom.runtime import materialize

MAX_BROADCAST_NODES = 2_000_000

_BITS_PER_BLOCK = 64
_N_SALTS = 1024
_ITERATIONS_PER_CHECKPOINT = 4


class MentionGraph:
    """A co-occurrence graph built from rows of article_id and `names` (may contain duplicates)."""

    def __init__(self, articles: DataFrame) -> None:
        # Collapse articles with the same names, such as duplicates, into one weighted set.
        name_sets = articles.groupBy(
            sort_array(array_distinct("names")).alias("names")
        ).agg(F.min("article_id").alias("set_id"), count("*").alias("n_articles"))
        members = materialize(
            name_sets.select(
                "set_id",
                "n_articles",
                (size("names") - 1).alias("n_others"),
                explode("names").alias("name"),
            )
        )
        name_stats = members.groupBy("name").agg(
            F.sum(col("n_articles") * col("n_others")).alias("strength"),
            F.sum(when(col("n_others") > 0, col("n_articles"))).alias(
                "n_joint_mentions"
            ),
            (-count("*")).alias("rarity"),
        )
        nodes = LookupTable(
            number_rows(name_stats, [], ["rarity", "name"], "node").drop("rarity")
        )
        self._nodes = nodes.table
        self._members = nodes.attach(members.filter(col("n_others") > 0), "name")

    def rank(
        self,
        iterations: int = 20,
        damping: float = 0.85,
        max_broadcast: int = MAX_BROADCAST_NODES,
    ) -> DataFrame:
        """Compute weighted PageRank, returning name, n_neighbors and score.

        The scores of isolated nodes are redistributed uniformly.
        """
        n_nodes, n_isolated = self._nodes.agg(
            count("*"), count_if(col("strength") == 0)
        ).first()
        uniform_score = 1 / max(n_nodes, 1)
        members = materialize(
            self._members.select("set_id", "n_articles", "node", "strength")
        )
        members_by_set = members.repartition("set_id")
        contribution = col("score") / col("strength")
        neighbour_contributions = (
            F.sum(contribution).over(Window.partitionBy("set_id")) - contribution
        )
        incoming_score = (col("n_articles") * neighbour_contributions).alias("received")

        def update_base_score(base_score: float | Column) -> float | Column:
            """Return the next base score, which all nodes receive. Isolated nodes get only this."""
            return (1 - damping + damping * n_isolated * base_score) * uniform_score

        # The base score is a column, not a literal, so all iterations reuse the generated code.
        base_score = update_base_score(F.max("base"))
        score_aggs = base_score.alias("base"), (
            base_score + damping * F.sum("received")
        ).alias("score")
        scored_members = members_by_set.withColumns(
            dict.fromkeys(("base", "score"), lit(uniform_score))
        )
        isolated_score = uniform_score
        for iteration in range(1, iterations + 1):
            isolated_score = update_base_score(isolated_score)
            scores = (
                scored_members.select("node", "base", incoming_score)
                .groupBy("node")
                .agg(*score_aggs)
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = materialize(scores)
            if n_nodes <= max_broadcast:
                scored_members = members_by_set.join(broadcast(scores), "node")
            else:
                scored_members = join_aggregate(members, scores, ["node"])

        degrees = (
            _build_neighbour_masks(members)
            .groupBy("node", "block")
            .agg(bit_or("mask").alias("mask"))
            .groupBy("node")
            .agg((F.sum(bit_count("mask")) - 1).alias("n_neighbors"))
        )
        return (
            self._nodes.join(degrees, "node", "left")
            .join(scores, "node", "left")
            .fillna({"n_neighbors": 0, "score": isolated_score})
            .select("name", "n_neighbors", "score")
        )

    def groups(self) -> DataFrame:
        """Find connected components, returning name, group_name and group_size.

        Two names are connected if they co-occur in at least two articles.
        """
        # Prune names with co-occurrences in only one article, since they cannot meet the threshold.
        candidates = self._members.filter(col("n_joint_mentions") > 1)
        masks = _build_neighbour_masks(candidates).withColumns(
            {
                "repeated": when(col("n_articles") > 1, col("mask")).otherwise(0),
                "salt": pmod(xxhash64("set_id"), lit(_N_SALTS)),
            }
        )
        neighbours = _aggregate_mask_overlap(
            _aggregate_mask_overlap(masks, ["node", "block", "salt"]), ["node", "block"]
        )
        # Link each node and its neighbours to the lowest neighbour ID, which preserves
        # connectivity with fewer edges.
        edges = (
            neighbours.filter(col("repeated") != 0)
            .select("node", _decode_node_mask("repeated").alias("partners"))
            .select(
                array_min("partners").alias("a"),
                explode(array_append("partners", col("node"))).alias("b"),
            )
        )
        assignments = self._nodes.join(
            connected_components(edges), "node", "left"
        ).select("name", coalesce("component", "node").alias("component"))
        groups = assignments.groupBy("component").agg(
            F.min("name").alias("group_name"), count("*").alias("group_size")
        )
        return join_aggregate(assignments, groups, ["component"]).drop("component")


def _decode_node_mask(mask_col: str) -> Column:
    set_bits = F.filter(
        sequence(lit(0), lit(_BITS_PER_BLOCK - 1)),
        lambda bit: getbit(mask_col, bit) == 1,
    )
    return transform(set_bits, lambda bit: col("block") * _BITS_PER_BLOCK + bit)


def _build_neighbour_masks(members: DataFrame) -> DataFrame:
    """For each node in a name set, encode the set's nodes (itself included) as (block, mask) rows.

    Sets are repartitioned by block before being exploded, to avoid skew from very large sets.
    """
    node_bit = expr(f"shiftleft(1L, int(node % {_BITS_PER_BLOCK}))")
    return (
        members.groupBy(
            "set_id", "n_articles", floor(col("node") / _BITS_PER_BLOCK).alias("block")
        )
        .agg(bit_or(node_bit).alias("mask"))
        .groupBy("set_id", "n_articles")
        .agg(collect_list(struct("block", "mask")).alias("masks"))
        .select("*", inline("masks"))
        .repartition("set_id", "block")
        .select(
            "set_id",
            "n_articles",
            "masks",
            explode(_decode_node_mask("mask")).alias("node"),
        )
        .select("set_id", "n_articles", "node", inline("masks"))
    )


def _aggregate_mask_overlap(masks: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate each group's bits into `mask` (set in any row) and `repeated` (set repeatedly)."""
    preceding_rows = (
        Window.partitionBy(*group_keys)
        .orderBy("mask")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap = coalesce(bit_or("mask").over(preceding_rows), lit(0)).bitwiseAND(
        col("mask")
    )
    return (
        masks.withColumn("repeated", col("repeated").bitwiseOR(overlap))
        .groupBy(*group_keys)
        .agg(bit_or("mask").alias("mask"), bit_or("repeated").alias("repeated"))
    )
