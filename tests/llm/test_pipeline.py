import random

import duckdb
import pytest

import corpus_pipeline
from newsloom.llm import bpe, queries_sql
from newsloom.llm.__main__ import main
from newsloom.llm.corpus import CORPUS_TABLES, store
from newsloom.runtime import get_shared_folder
from newsloom.sources.files import Folder
from tests.llm import plain
from tests.llm.samples import documents, make_edge_case_documents, prose
from tests.support.compare import (
    assert_same_rows,
    make_df,
    settings,
    shuffled_bytes,
    collect_sorted_tuples,
)

QUESTION = prose(1, 30, "bb")


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_df(
        spark, CORPUS_TABLES["benchmark"], [(1, QUESTION), (None, None)]
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_applies_all_stages_and_cleans_up_intermediate_results(spark, folder):
    # The password is a dummy test value.
    texts = [
        prose(2, 200),
        "1 + 1 = 2",
        prose(2, 200),
        prose(2, 195),
        f"{prose(3, 90)} {QUESTION}",
    ]
    texts += [
        f"{prose(4, 900)} {QUESTION}",
        f"{prose(5, 50)} password: 'q7w2e9r4t6y8'",
        None,
    ]
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    preexisting_df = store(spark.range(3))
    shared_folder = Folder(spark, get_shared_folder(spark))
    n_before = len(shared_folder.find("newsloom-*"))
    encoded_df = corpus_pipeline.run(spark, folder)
    assert (
        len(shared_folder.find("newsloom-*")) == n_before + 1
        and preexisting_df.count() == 3
    )
    decoded_df = bpe.decode(encoded_df.filter("round_trips"), bpe.ByteBpe.from_ranks())
    assert collect_sorted_tuples(decoded_df, "doc_id", "decoded_text") == [
        (0, texts[0]),
        (5, texts[5]),
        (6, f"{prose(5, 50)} password: '[SECRET]'"),
    ]
    redacted_df = corpus_pipeline.redact_secrets(
        spark, documents(spark, texts[6:7]), folder
    )
    assert redacted_df.filter("n_chars = length(text)").count() == 1


def test_removes_duplicates_and_contaminated_texts_from_sample_corpus(
    spark, data_dir, stored
):
    rows = stored("documents")
    texts = {
        row["doc_id"]: row["text"]
        for row in rows
        if any(map(str.isalpha, row["text"] or ""))
    }
    canonical_docs = [
        (doc_id, texts[doc_id])
        for doc_id in set(plain.cluster_duplicates(texts).values())
    ]
    contamination_rows = plain.contamination(
        canonical_docs, [tuple(row.values()) for row in stored("benchmark")]
    )
    expected = sorted(
        (row["doc_id"], True) for row in contamination_rows if not row["contaminated"]
    )
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, data_dir), "doc_id", "round_trips"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("name", "n_kept"),
    list(zip(dict(corpus_pipeline.STAGES), [7, 9, 12, 12, 12], strict=True)),
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, n_kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    empty_df = documents(spark, [])
    result_df = stage(spark, make_edge_case_documents(spark), folder)
    assert len(result_df.collect()) == n_kept
    assert stage(spark, empty_df, folder).collect() == []
    assert name == "byte_bpe" or result_df.dtypes == empty_df.dtypes


@pytest.mark.parametrize("name", ["near_dedup", "decontamination", "secret_scan"])
def test_unflagged_texts_and_dropped_duplicates_are_not_shuffled(spark, folder, name):
    rng = random.Random(1)
    texts = [rng.randbytes(5000).hex(" ", 4) for _ in range(200)]
    # The password is a dummy test value.
    texts += texts[:100] + [QUESTION, "password: 'q7w2e9r4t6y8'"]
    documents(spark, texts).write.parquet(f"{folder}/docs")
    bytes_before = shuffled_bytes(spark)
    stage = dict(corpus_pipeline.STAGES)[name]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        output_rows = stage(
            spark, spark.read.parquet(f"{folder}/docs"), folder
        ).collect()
    assert sorted(row.text for row in output_rows) != sorted(texts)
    assert shuffled_bytes(spark) - bytes_before < sum(map(len, texts)) / 5


def test_cli_report_matches_reference_sql(spark, data_dir, tmp_path):
    main(
        [
            "benchmark_contamination",
            "--tables",
            data_dir,
            "--output",
            f"{tmp_path}/report",
        ]
    )
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(queries_sql.BENCHMARK_CONTAMINATION).to_arrow_table()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/report"), expected)
