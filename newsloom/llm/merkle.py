"""Merkle tree manifest of a corpus that persists every few levels and recomputes the rest.

Each row is a leaf. The leaves of each language form a tree, and the roots of those trees (the
subroots) form a top tree. All trees are built the same way: until one node remains, each chunk of
`arity` nodes (the last may be shorter) is replaced by the SHA-256 of its concatenated hex digests.

Only levels 0, `stride`, 2 * `stride`, ... are stored. The `arity ** stride` stored nodes below a
stored node form an aligned subtree, which is aggregated into one row. Proof generation recomputes
that row's internal nodes, extracts the siblings it needs and discards the rest. As a result, no
task holds more than one subtree regardless of language size, leaf proofs are never shuffled, and
texts are only hashed in the scan stage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    lower,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from newsloom.llm.corpus import store, unique_column_name
from newsloom.operators.joins import join_aggregate
from newsloom.operators.ordering import number_rows
from newsloom.runtime import new_work_folder, create_empty_df
from newsloom.sources.tables import write_and_read

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# One entry per level, from the leaf up: the left and right siblings of the node on the proof path.
PROOF_TYPE = "array<struct<left: array<string>, right: array<string>>>"

_NODES_SCHEMA = "tree string, position bigint, digest binary"
_HEADER_SCHEMA = (
    "arity int, stride int, n_group_levels int, n_top_levels int, root string"
)
_NODE_KEY_COLUMNS = ["tree", "position"]


def leaf_digest() -> Column:
    """Return a row's hex digest, encoding each field as `<byte count>:<value>`, or `-` if null."""

    def encode_field(name: str) -> Column:
        value = col(name).cast("string")
        length_prefixed = concat(octet_length(value).cast("string"), lit(":"), value)
        return coalesce(length_prefixed, lit("-"))

    return sha2(concat(*map(encode_field, LEAF_FIELDS)), 256)


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root from `leaf` and the siblings in `proof`. Return null for a null leaf."""

    def hash_parent(node: Column, step: Column) -> Column:
        left, right = (array_join(step[side], "") for side in ("left", "right"))
        return sha2(concat(left, node, right), 256)

    return aggregate(proof, leaf, hash_parent)


def proof_siblings(proof: Column | str) -> Column:
    """Flatten `proof` into an array of digests, ordered from the leaf up and left to right."""
    return flatten(transform(proof, lambda step: concat(step["left"], step["right"])))


class MerkleManifest:
    """Merkle manifest stored in `folder`. `root` is None for an empty corpus.

    Leaves are sorted by doc_id (nulls first), then by digest; duplicate rows each get a leaf.
    Languages are sorted by their UTF-8 bytes, with null as a separate language that sorts first.
    Null and empty values hash differently, and texts are hashed in full. Columns outside
    `LEAF_FIELDS` are neither hashed nor returned.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        header = spark.read.json(f"{folder}/header", _HEADER_SCHEMA).first()
        if header is None:
            raise FileNotFoundError(
                f"the manifest in {folder} was not written to its end"
            )
        self.root: str | None = header.root
        shape = header.arity, header.stride
        self._groups = _Forest(spark, f"{folder}/groups", *shape, header.n_group_levels)
        self._top = _Forest(spark, f"{folder}/top", *shape, header.n_top_levels)

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str | None = None, arity: int = 8, stride: int = 3
    ) -> MerkleManifest:
        """Write the manifest of `docs` to a new `folder`, by default under the shared folder."""
        if arity < 2 or stride < 1 or arity**stride > 2**16:
            raise ValueError(
                "need arity >= 2, stride >= 1 and arity ** stride <= 65536"
            )
        spark = docs.sparkSession
        folder = folder or new_work_folder(spark)
        # The prefix distinguishes an empty language from null while preserving sort order.
        tree = coalesce(concat(lit("="), "lang"), lit("")).alias("tree")
        leaves = store(docs.select(tree, *_id_and_digest()))
        indexed_leaves = number_rows(leaves, ["tree"], ["doc_id", "digest"], "position")
        groups = _Forest.grow(indexed_leaves, f"{folder}/groups", arity, stride)

        subroots = groups.roots().selectExpr("'' AS tree", "tree AS group", "digest")
        indexed_subroots = number_rows(subroots, ["tree"], ["group"], "position")
        top = _Forest.grow(indexed_subroots, f"{folder}/top", arity, stride)

        sizes = map(lit, (arity, stride, groups.n_levels, top.n_levels))
        root = top.roots().select(_hex("digest")).scalar()
        fields = struct(*sizes, root).cast(f"struct<{_HEADER_SCHEMA}>").alias("fields")
        header = spark.range(1, numPartitions=1).select(fields).select("fields.*")
        header.write.json(f"{folder}/header")
        return cls(spark, folder)

    def prove(self, ids: DataFrame | None = None) -> DataFrame:
        """Return the inclusion proof of each leaf as (doc_id, leaf, subroot, root, proof).

        If `ids` is given, only leaves with a matching doc_id are returned, and only their subtrees
        are recomputed.
        """
        leaves = self._entries()
        if ids is None:
            return self._with_proofs(leaves)
        requested_ids = ids.select(col("doc_id").cast("bigint")).distinct()
        requested_leaves = store(
            join_aggregate(leaves, requested_ids, ["doc_id"], "left_semi")
        )
        return self._with_proofs(requested_leaves, are_few=True)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each leaf against `docs`, adding folded_root and verified to the `prove` output.

        Leaves are matched to rows by digest, falling back to the row with the same doc_id and the
        lowest digest. folded_root is the root recomputed from the matched row, or null if there is
        no match. One intact copy of a duplicated row verifies all of its leaves.
        """
        actual = store(docs.select(*_id_and_digest()))
        by_digest = actual.select("digest", lit(True).alias("is_intact")).distinct()
        by_id = actual.groupBy("doc_id").agg(F.min("digest").alias("offered"))
        joined = join_aggregate(
            self._entries(), by_digest.hint("merge"), ["digest"], "left"
        )
        joined = join_aggregate(joined, by_id.hint("merge"), ["doc_id"], "left")
        actual_digest = when(col("is_intact"), col("leaf")).otherwise(_hex("offered"))
        return (
            self._with_proofs(joined)
            .withColumn("folded_root", root_from_proof(actual_digest, "proof"))
            .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
            .drop("is_intact", "offered")
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` that match no leaf, i.e. added or modified rows."""
        digest_col = unique_column_name(docs, "_digest")
        leaves = self._entries().select(col("digest").alias(digest_col))
        keyed = docs.withColumn(digest_col, unhex(leaf_digest()))
        return keyed.join(leaves, digest_col, "left_anti").drop(digest_col)

    def damaged(self) -> DataFrame:
        """Return (part, lang, level, position) for digests inconsistent with the level below.

        Proofs are recomputed from stored nodes, so one corrupt or missing node fails verification
        for the intact rows of its entire subtree. This check distinguishes manifest corruption from
        modified documents without reading any documents.

        `part` is `groups` within a language tree, `subroots` where that tree's root becomes a leaf
        of the top tree, `top` within the top tree, or `root`. Inapplicable columns are null.
        """
        groups = self._groups
        top = self._top
        key = ["tree", "digest"]
        top_leaves = top.level(0, "group string").select("group", "digest").toDF(*key)
        header_root = (
            top.spark.range(1).select(unhex(lit(self.root)).alias("digest")).dropna()
        )
        diffs_by_part = [
            *(("groups", diff) for diff in groups.contradictions()),
            ("subroots", _symmetric_difference(groups.roots().select(key), top_leaves)),
            *(("top", diff.drop("tree")) for diff in top.contradictions()),
            ("root", _symmetric_difference(top.roots().select("digest"), header_root)),
        ]
        mismatches = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            (diff.withColumn("part", lit(part)) for part, diff in diffs_by_part),
            create_empty_df(
                top.spark, StructType.fromDDL(f"{_NODES_SCHEMA}, level int")
            ),
        )
        lang = when(col("tree") != "", substr("tree", lit(2))).alias("lang")
        return mismatches.select("part", lang, "level", "position").distinct()

    def _entries(self) -> DataFrame:
        return self._groups.level(0, "doc_id bigint")

    def _with_proofs(self, leaves: DataFrame, are_few: bool = False) -> DataFrame:
        empty_proof = array().cast(PROOF_TYPE).alias("proof")
        subroots = self._top.descend(
            self._top.level(0, "group string"),
            self._top.roots().select(*_NODE_KEY_COLUMNS, empty_proof),
        )
        subroot_proofs = subroots.select(
            col("group").alias("tree"),
            lit(0).cast("bigint").alias("position"),
            _hex("digest").alias("subroot"),
            "proof",
        )
        leaf_proofs = self._groups.descend(leaves, subroot_proofs, are_few)
        extra_cols = [
            name
            for name in leaves.columns
            if name not in (*_NODE_KEY_COLUMNS, "digest", "doc_id")
        ]
        leaf = _hex("digest").alias("leaf")
        root = lit(self.root).cast("string").alias("root")
        return leaf_proofs.select("doc_id", leaf, "subroot", root, "proof", *extra_cols)


@dataclass(frozen=True)
class _Forest:
    """Merkle trees with `n_levels` stored levels. A shorter tree's root repeats at upper levels."""

    spark: SparkSession
    folder: str
    arity: int
    stride: int
    n_levels: int

    @classmethod
    def grow(cls, leaves: DataFrame, folder: str, arity: int, stride: int) -> _Forest:
        """Write `leaves` and every `stride`-th level above them until only the roots remain."""
        nodes = write_and_read(leaves, f"{folder}/level=0")
        max_position = nodes.agg(F.max("position")).first()[0]
        n_levels = 1
        while max_position:
            max_position = max_position // arity**stride
            n_levels = n_levels + 1
        forest = cls(leaves.sparkSession, folder, arity, stride, n_levels)
        for i in range(1, n_levels):
            nodes = write_and_read(forest._tops(nodes), f"{folder}/level={i * stride}")
        return forest

    def level(self, index: int, *extra_fields: str) -> DataFrame:
        reader = self.spark.read.schema(", ".join([_NODES_SCHEMA, *extra_fields]))
        return reader.parquet(f"{self.folder}/level={index * self.stride}")

    def roots(self) -> DataFrame:
        return self.level(self.n_levels - 1)

    def contradictions(self) -> Iterator[DataFrame]:
        """Yield the diff of each stored non-leaf level against the nodes recomputed from below."""
        for i in range(1, self.n_levels):
            diff = _symmetric_difference(self._tops(self.level(i - 1)), self.level(i))
            yield diff.withColumn("level", lit(i * self.stride))

    def descend(
        self, leaves: DataFrame, proofs: DataFrame, are_few: bool = False
    ) -> DataFrame:
        """Propagate each root's proof and other columns in `proofs` down to the given `leaves`."""
        if self.n_levels == 1:
            return leaves.join(proofs, _NODE_KEY_COLUMNS)
        for i in reversed(range(1, self.n_levels - 1)):
            proofs = self._step_down(
                self.level(i).select(*_NODE_KEY_COLUMNS), self.level(i), proofs
            )
        level_df = self.level(0)
        if are_few:
            keys = leaves.select("tree", self._subtree()).distinct()
            level_df = level_df.select("*", self._subtree()).join(
                keys, keys.columns, "left_semi"
            )
        return self._step_down(leaves, level_df, proofs)

    def _step_down(
        self, targets: DataFrame, level_df: DataFrame, proofs: DataFrame
    ) -> DataFrame:
        """Prepend each target node's sibling path within its subtree to that subtree's proof."""

        def build_proof_step(height: int) -> Column:
            nodes = col(f"nodes_{height}")
            index = expr(
                f"int(position % {self.arity**self.stride} div {self.arity**height})"
            )
            n_left = index % self.arity
            left = F.slice(nodes, index - n_left + 1, n_left).alias("left")
            right = F.slice(nodes, index + 2, self.arity - 1 - n_left).alias("right")
            return when(_has_parents(nodes), struct(left, right))

        join_keys = ["tree", "subtree"]
        subtrees = self._regenerate(level_df).join(
            proofs.withColumnRenamed("position", "subtree").hint("merge"), join_keys
        )
        steps = array(*map(build_proof_step, range(self.stride)))
        inherited_cols = [
            name for name in proofs.columns if name not in _NODE_KEY_COLUMNS
        ]
        return (
            targets.select("*", self._subtree())
            .join(subtrees.hint("merge"), join_keys)
            .withColumn("proof", concat(array_compact(steps), "proof"))
            .select(*targets.columns, *inherited_cols)
        )

    def _tops(self, level_df: DataFrame) -> DataFrame:
        """Compute the next stored level above `level_df`."""
        digest = unhex(col(f"nodes_{self.stride}")[0]).alias("digest")
        return self._regenerate(level_df).select(
            "tree", col("subtree").alias("position"), digest
        )

    def _regenerate(self, level_df: DataFrame) -> DataFrame:
        """Return one row per (tree, subtree) with hex digests by height: nodes_0, nodes_1, ..."""

        def hash_parents(nodes: Column) -> Column:
            starts = sequence(lit(1), size(nodes), lit(self.arity))
            chunks = transform(
                starts, lambda i: array_join(F.slice(nodes, i, self.arity), "")
            )
            digests = transform(chunks, lambda chunk: sha2(chunk, 256))
            return when(_has_parents(nodes), digests).otherwise(nodes)

        ordered_digests = sort_array(collect_list(struct("position", "digest")))[
            "digest"
        ]
        base_nodes = transform(ordered_digests, lambda digest: _hex(digest)).alias(
            "nodes_0"
        )
        subtrees = level_df.groupBy("tree", self._subtree()).agg(base_nodes)
        for height in range(self.stride):
            subtrees = subtrees.withColumn(
                f"nodes_{height + 1}", hash_parents(col(f"nodes_{height}"))
            )
        return subtrees

    def _subtree(self) -> Column:
        return expr(f"position div {self.arity**self.stride}").alias("subtree")


def _has_parents(nodes: Column) -> Column:
    """Check whether `nodes` are below the root of their tree.

    A single node is the root only in the first subtree, which would be full if a second existed.
    """
    return (col("subtree") > 0) | (size(nodes) > 1)


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between two DataFrames with the same columns."""
    signed = left.withColumn("sign", lit(1)).unionByName(
        right.withColumn("sign", lit(-1))
    )
    count_diffs = signed.groupBy(*left.columns).agg(F.sum("sign").alias("balance"))
    return count_diffs.filter(col("balance") != 0).drop("balance")


def _id_and_digest() -> list[Column]:
    return [col("doc_id").cast("bigint"), unhex(leaf_digest()).alias("digest")]


def _hex(digest: Column | str) -> Column:
    return lower(F.hex(digest))
