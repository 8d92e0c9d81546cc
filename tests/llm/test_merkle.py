"""Test the Merkle manifest against reference trees built entirely in memory."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull, lit, lower, when

from newsloom.llm import queries
from newsloom.llm.corpus import CORPUS_TABLES
from newsloom.llm.merkle import MerkleManifest
from tests.llm import plain
from tests.llm.samples import documents, make_edge_case_documents
from tests.support.compare import get_executed_plan, make_df, collect_sorted_tuples


def assert_proofs(proofs_df, docs, arity=8):
    actual = proofs_df.toArrow()
    reference_proofs = plain.merkle_proofs(docs, arity)
    expected = [
        {name: row[name] for name in actual.column_names} for row in reference_proofs
    ]
    assert sorted(map(str, actual.to_pylist())) == sorted(map(str, expected))


def make_grouped_documents(spark, sizes: dict):
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        (i * 7919 % 10007 - 50, f"Text {i}", lang, "web", i)
        for i, lang in enumerate(langs)
    ]
    return make_df(spark, CORPUS_TABLES["documents"], rows)


def test_inclusion_proofs_match_reference_trees(spark, data_dir, stored):
    assert_proofs(queries.inclusion_proofs(spark, data_dir), stored("documents"))


@pytest.mark.parametrize(
    ("arity", "stride", "sizes"),
    [
        (
            8,
            3,
            {None: 1, "": 8, "a": 9, "B": 64, "é": 65, "￿": 512, "😀": 513, "z": 4097},
        ),
        (2, 2, {f"l{size}": size for size in range(1, 19)}),
        (3, 1, {"only": 10}),
        (8, 3, {"alone": 1}),
    ],
)
def test_proofs_at_arity_and_subtree_size_boundaries(spark, arity, stride, sizes):
    docs = make_grouped_documents(spark, sizes)
    manifest = MerkleManifest.build(docs.repartition(5), arity=arity, stride=stride)
    assert_proofs(manifest.prove(), docs.toArrow().to_pylist(), arity)


def test_stores_every_third_level_and_proves_subset_after_reload(spark, tmp_path):
    docs = make_grouped_documents(spark, {"aa": 5000, "bb": 3})
    MerkleManifest.build(docs, str(tmp_path / "manifest"))
    levels = sorted((tmp_path / "manifest" / "groups").iterdir())
    node_counts = {
        level.name: spark.read.parquet(str(level)).count() for level in levels
    }
    assert node_counts == {"level=0": 5003, "level=3": 11, "level=6": 2}

    manifest = MerkleManifest(spark, str(tmp_path / "manifest"))
    expected = {
        row["doc_id"]: row for row in plain.merkle_proofs(docs.toArrow().to_pylist())
    }
    ids = [*list(expected)[::2501], 10**9]
    actual = (
        manifest.prove(make_df(spark, "doc_id int", zip(ids * 2))).toArrow().to_pylist()
    )
    assert sorted(row["doc_id"] for row in actual) == sorted(ids[:-1])
    assert all(row.items() <= expected[row["doc_id"]].items() for row in actual)
    assert "Python" not in get_executed_plan(manifest.prove())


def test_detects_changed_missing_and_added_rows(spark):
    docs = make_grouped_documents(spark, {"aa": 20, "bb": 3})
    manifest = MerkleManifest.build(docs)
    row_index = col("n_chars")
    changed_df = docs.filter(row_index != 2).withColumns(
        {
            "text": when(row_index == 0, lower("text")).otherwise(col("text")),
            "lang": when(row_index != 1, col("lang")),
        }
    )
    tampered_df = changed_df.union(
        documents(spark, ["a row that was added much later"])
    )
    audit_df = manifest.verify(tampered_df).join(
        docs.select("doc_id", "n_chars"), "doc_id"
    )
    failed_df = audit_df.filter("NOT verified").select("n_chars", isnull("folded_root"))
    assert collect_sorted_tuples(failed_df) == [(0, False), (1, False), (2, True)]
    assert audit_df.filter(col("folded_root") == manifest.root).count() == 20
    assert collect_sorted_tuples(manifest.unlisted(tampered_df), "n_chars") == [
        (0,),
        (1,),
        (31,),
    ]


def test_locates_manifest_corruption_without_source_documents(spark, tmp_path):
    original_dir = tmp_path / "original"
    corrupted_dir = tmp_path / "copy"
    docs = make_grouped_documents(spark, {"aa": 11, None: 6, "": 1})
    manifest = MerkleManifest.build(docs, str(original_dir), arity=2, stride=2)
    assert manifest.damaged().isEmpty()

    # Simulate corruption: alter a leaf and a subroot, delete a leaf, and replace the root.
    altered_keys = {("groups/level=0", "=aa", 9), ("top/level=0", "", 1)}
    deleted_key = "groups/level=0", "", 1
    for level in original_dir.glob("*/level=*"):
        name, nodes = str(level.relative_to(original_dir)), pq.read_table(
            level, partitioning=None
        )
        nodes_by_key = {
            (name, node["tree"], node["position"]): node for node in nodes.to_pylist()
        }
        for key in altered_keys & nodes_by_key.keys():
            nodes_by_key[key]["digest"] = bytes(32)
        nodes_by_key.pop(deleted_key, None)
        (corrupted_dir / name).mkdir(parents=True)
        pq.write_table(
            pa.Table.from_pylist([*nodes_by_key.values()], nodes.schema),
            corrupted_dir / name / "part",
        )
    header = "".join(file.read_text() for file in original_dir.glob("header/part-*"))
    (corrupted_dir / "header").write_text(header.replace(manifest.root, "0" * 64))

    assert collect_sorted_tuples(
        MerkleManifest(spark, str(corrupted_dir)).damaged()
    ) == [
        ("groups", None, 2, 0),
        ("groups", "aa", 2, 2),
        ("root", None, None, None),
        ("subroots", "", None, None),
        ("top", None, 2, 0),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark).withColumns(
        dict.fromkeys(["tree", "position", "proof"], lit(1))
    )
    manifest = MerkleManifest.build(docs)
    assert_proofs(manifest.prove(), docs.toArrow().to_pylist())
    assert collect_sorted_tuples(manifest.verify(docs).groupBy("verified").count()) == [
        (True, docs.count())
    ]
    assert manifest.unlisted(docs).isEmpty()

    empty_manifest = MerkleManifest.build(documents(spark, []))
    assert (
        empty_manifest.root is None
        and empty_manifest.verify(docs).isEmpty()
        and empty_manifest.damaged().isEmpty()
    )
    assert empty_manifest.unlisted(docs).count() == docs.count()
