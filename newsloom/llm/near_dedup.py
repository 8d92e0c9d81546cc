"""Cluster near-duplicate texts using DartMinHash signatures, LSH banding and exact verification.

Exact duplicates are collapsed first. The remaining texts are bucketed by signature band, and those
in a bucket with sufficiently similar signatures form candidate groups. Only candidates are read a
second time, and they are linked if their exact weighted Jaccard similarity meets the threshold.
Each connected component is a duplicate cluster. Large candidate groups are split (see `linking`
and `prefix_filter`).

Bloom filters avoid shuffling the corpus text. They select the candidates, for which only shingle
hashes are shuffled, and the duplicates to drop.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
)

from newsloom.llm import batches
from newsloom.llm.corpus import (
    skew_join_with_counts,
    bloom_filter_join,
    store,
    store_and_cleanup,
    unique_column_name,
    sanitize_text,
    with_computed,
)
from newsloom.llm.darts import (
    WeightedSets,
    band_keys,
    dart_minhash,
    packed_shingles,
    shingle_sets,
)
from newsloom.llm.linking import Comparison, link_groups, link_small_groups
from newsloom.llm.prefix_filter import regroup_by_prefixes
from newsloom.operators.bloom import BloomFilter
from newsloom.operators.components import connected_components
from newsloom.operators.joins import join_aggregate


@dataclass(frozen=True)
class NearDedup:
    """Finds texts whose `shingle_words`-word shingles have a similarity of at least `threshold`.

    With the default bands, the false negative rate is about 1 in 6,000 at a similarity of 0.8 and
    negligible at 0.9. `block_bytes` limits the size of the hashes a task compares at once. Buckets
    with more than `screened_bucket` texts skip the signature prefilter and go straight to exact
    verification.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_size: int = 5
    block_bytes: int = 2 * 2**20
    screened_bucket: int = 256

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, class_id (the cluster's lowest id), class_size and keep per input row.

        `keep` marks the cluster's canonical row and any exact copies of it. A row with a null id is
        canonical only if the cluster has no non-null id. A text shorter than a shingle is treated
        as one shingle. A text with no words is clustered only with identical texts, and null text
        is treated as empty.
        """
        labeled = store_and_cleanup(docs.sparkSession, lambda: self._judge(docs))
        keep = (col("head") == col("identity")).alias("keep")
        class_id = col("head.doc_id").alias("class_id")
        return labeled.select("identity.doc_id", class_id, "class_size", keep)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return exactly one unmodified row per cluster, from those `classify` marks as `keep`."""
        key = unique_column_name(docs, "identity")
        labeled = store_and_cleanup(docs.sparkSession, lambda: self._judge(docs))
        labeled = labeled.withColumnRenamed("identity", key)
        is_canonical = col(key) == col("head")
        key_counts = labeled.filter(col("class_size") > 1).groupBy(key, "head").count()
        duplicate_keys = store(
            key_counts.filter(~is_canonical | (col("count") > 1)).select(key)
        )
        bloom = BloomFilter(duplicate_keys, duplicate_keys.count())

        # Restore canonical rows that match the filter: false positives and rows with exact copies.
        keyed = docs.withColumn(key, _row_identity())
        canonical_hits = bloom.likely(labeled.filter(is_canonical))
        restored = bloom_filter_join(
            bloom.likely(keyed), col(key), canonical_hits[[key]].distinct(), "inner"
        )
        return bloom.ruled_out(keyed).union(restored.dropDuplicates([key])).drop(key)

    def _judge(self, docs: DataFrame) -> DataFrame:
        """Return each row's identity, its cluster's canonical identity (head) and class_size."""
        sketches = self._sketch(docs)
        clusters = self._classes(docs, sketches)
        digest = col("identity.digest")
        labeled = skew_join_with_counts(
            sketches[["identity"]], digest, clusters, "left", "n_rows"
        )
        canonical = coalesce("head", "identity")
        size = coalesce("class_size", lit(1))
        return labeled.select(
            "identity", canonical.alias("head"), size.alias("class_size")
        )

    def _sketch(self, docs: DataFrame) -> DataFrame:
        """Compute each row's identity, signature (one byte per hash) and LSH band keys."""
        n_hashes = self.n_bands * self.band_size

        def sketch(texts: pa.Array) -> tuple:
            sets = shingle_sets(texts, self.shingle_words)
            signatures = dart_minhash(sets, n_hashes)
            has_words = np.diff(sets.bounds) > 0
            keys = band_keys(signatures[has_words], self.n_bands).ravel()
            low_bytes = signatures.astype(np.uint8).ravel()
            return (
                batches.to_binary_array(np.arange(len(sets) + 1) * n_hashes, low_bytes),
                batches.to_list_array(
                    batches.sizes_to_offsets(has_words * self.n_bands), keys
                ),
            )

        texts = docs.select(
            _row_identity().alias("identity"), sanitize_text().alias("text")
        )
        schema = "signature binary, bands array<bigint>"
        return store(
            with_computed(texts, col("text"), schema, lambda: sketch).drop("text")
        )

    def _classes(self, docs: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return digest, n_rows, head and class_size for each text in a multi-row cluster."""
        distinct_texts = sketches.groupBy("identity.digest").agg(
            F.min("identity").alias("identity"),
            count("*").alias("n_rows"),
            first("signature").alias("signature"),
            first("bands").alias("bands"),
        )
        nodes = store(distinct_texts.withColumn("node", monotonically_increasing_id()))
        components = connected_components(self._links(docs, nodes))
        labeled = nodes.drop("signature", "bands").join(components, "node", "left")
        labeled = labeled.withColumn("component", coalesce("component", "node"))
        clusters = labeled.groupBy("component").agg(
            F.min("identity").alias("head"), F.sum("n_rows").alias("class_size")
        )
        duplicates = join_aggregate(
            labeled, clusters.filter(col("class_size") > 1), ["component"]
        )
        return duplicates.select("digest", "n_rows", "head", "class_size")

    def _links(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return edges that connect nodes with similar texts."""

        def pack(texts: pa.Array) -> tuple:
            return (packed_shingles(texts, self.shingle_words),)

        candidates = store(self._families(nodes))
        bloom = BloomFilter(candidates.select("identity"), candidates.count())
        texts = bloom.likely(
            docs.select(
                _row_identity().alias("identity"), sanitize_text().alias("text")
            )
        )
        hashed = with_computed(texts, col("text"), "payload binary", lambda: pack).drop(
            "text"
        )
        members = hashed.dropDuplicates(["identity"]).join(
            candidates.hint("merge"), "identity"
        )
        comparison_factory = functools.partial(_ExactSimilarity, self.threshold)
        split_groups = functools.partial(regroup_by_prefixes, threshold=self.threshold)
        return link_groups(members, comparison_factory, self.block_bytes, split_groups)

    def _families(self, nodes: DataFrame) -> DataFrame:
        """Return identity, group_id, node and weight for each near-duplicate candidate."""
        banded = nodes.select("node", explode("bands").alias("group_id"))
        buckets = banded.groupBy("group_id").agg(count("*").alias("bucket_size"))
        shared_buckets = buckets.filter(col("bucket_size") > 1)
        collisions = store(
            bloom_filter_join(
                banded, col("group_id"), shared_buckets, "inner", "bucket_size"
            )
        )
        # The text in the largest buckets is likely the original that the others derive from.
        weights = collisions.groupBy("node").agg(F.sum("bucket_size").alias("weight"))
        weighted_nodes = store(
            nodes.select("node", "identity", "signature").join(weights, "node")
        )

        is_small = col("bucket_size") <= self.screened_bucket
        small_buckets = (
            collisions.filter(is_small)
            .join(weighted_nodes, "node")
            .selectExpr("*", "signature AS payload")
        )
        large_buckets = collisions.filter(~is_small)
        min_nodes = large_buckets.groupBy("group_id").agg(F.min("node").alias("first"))
        star_edges = join_aggregate(large_buckets, min_nodes, ["group_id"]).select(
            "node", "first"
        )
        candidate_edges = link_small_groups(small_buckets, self._by_signature).union(
            star_edges
        )

        members = connected_components(candidate_edges).withColumnRenamed(
            "component", "group_id"
        )
        roots = members.select(col("group_id").alias("node"), "group_id").distinct()
        candidates = members.union(roots).join(weighted_nodes, "node")
        return candidates.select("identity", "group_id", "node", "weight")

    def _by_signature(self, signatures: pa.Array) -> Comparison:
        """Build a prefilter allowing signature agreement up to four standard errors below the threshold."""
        low_bytes = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8)
        matrix = low_bytes.reshape(len(signatures), -1)
        expected_matches = self.threshold * matrix.shape[1]
        min_matches = expected_matches - 4 * math.sqrt(
            expected_matches * (1 - self.threshold)
        )
        return (
            lambda member, others: (matrix[others] == matrix[member]).sum(axis=1)
            >= min_matches
        )


def _row_identity() -> Column:
    """Return a key shared only by rows with the same id and text. It sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id").cast("bigint").alias("doc_id"),
        substring(unhex(sha2(sanitize_text(), 256)), 1, 16).alias("digest"),
    )


class _ExactSimilarity:
    """Checks exact weighted Jaccard similarity within a tile using an inverted shingle index."""

    def __init__(self, threshold: float, shingles: pa.Array) -> None:
        sets = WeightedSets.unpack(shingles)
        order = np.argsort(sets.elements)
        self._sets, self._totals = sets, sets.totals()
        self._holders = sets.set_numbers()[order]
        self._weights = sets.weights[order]
        self._list_bounds = batches.group_offsets(sets.elements[order])
        doc_freqs = np.diff(self._list_bounds)
        self._list_of = np.empty(len(order), np.int64)
        self._list_of[order] = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
        is_shared = np.repeat(doc_freqs > 1, doc_freqs)
        self._shared = np.bincount(self._holders, self._weights * is_shared, len(sets))
        # Solve overlap / (a + b - overlap) >= t for the overlap, with a margin for rounding error.
        self._needed_share = threshold / (1 + threshold) * (1 - 1e-12)

    def __call__(self, member: int, others: np.ndarray) -> np.ndarray:
        min_overlap = self._needed_share * (self._totals[member] + self._totals[others])
        can_match = (
            np.minimum(self._shared[member], self._shared[others]) >= min_overlap
        )
        if not can_match.any():
            return can_match
        span = slice(*self._sets.bounds[member : member + 2])
        starts = self._list_bounds[self._list_of[span]]
        sizes = self._list_bounds[self._list_of[span] + 1] - starts
        postings = batches.concat_ranges(starts, sizes)
        overlaps = np.minimum(
            self._weights[postings], np.repeat(self._sets.weights[span], sizes)
        )
        return (
            np.bincount(self._holders[postings], overlaps, len(self._totals))[others]
            >= min_overlap
        )
