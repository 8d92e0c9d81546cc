"""Tests for full-index bulk exports: file size limits, failed writes and reruns."""

import functools
import json
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error
from newsloom.operators.records import article_records
from newsloom.plans import publish
from newsloom.plans.archive import write_snapshots
from newsloom.sources import bulk
from newsloom.sources.versions import Manifest
from tests.support.compare import make_df, replay, collect_sorted_tuples
from tests.support.sites import SITES, make_article, march_date


def documents(spark, path, output_name, max_bytes) -> dict:
    """Return documents by URL after checking file size limits, batching and uniqueness."""
    folders = Manifest.load(spark, str(path)).folders(output_name)
    files = [file for folder in folders for file in Path(folder).rglob("part-*")]
    doc_counts = [len(file.read_bytes().splitlines()) // 2 for file in files]
    assert all(
        file.stat().st_size <= max_bytes or n == 1 for file, n in zip(files, doc_counts)
    )
    index = replay({}, files)
    assert 1 < len(files) < sum(doc_counts) == len(index)
    return {document["url"]: document for document in index.values()}


def test_export_is_atomic_and_reruns_do_not_affect_existing_readers(spark, tmp_path):
    def export(articles):
        return publish.export_articles(articles, str(tmp_path), max_file_bytes=900)

    rows = [make_article(i, f"u{i}", 1, "ก" * 10 * i) for i in range(30)]
    original_df = article_records(make_df(spark, "articles", rows).repartition(2))
    first_export_df = export(original_df)
    with pytest.raises(Exception, match="lost executor"):
        export(
            original_df.withColumn("body", raise_error("lost executor").cast("string"))
        )
    assert len(documents(spark, tmp_path, publish.ARTICLE_EXPORT, 900)) == 30

    assert collect_sorted_tuples(
        export(original_df.filter("article_id = 7")), "url"
    ) == [("u7",)]
    assert collect_sorted_tuples(first_export_df, "url") == collect_sorted_tuples(
        original_df, "url"
    )
    assert collect_sorted_tuples(export(original_df.limit(0))) == []
    manifest = Manifest.load(spark, str(tmp_path))
    assert bulk.read_entries(spark, manifest.folders(publish.ARTICLE_EXPORT)).isEmpty()
