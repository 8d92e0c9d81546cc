"""Test the daily jobs' incremental search index updates against a full replay of their files."""

import datetime as dt
import json
import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import date_sub, explode, expr, lit, sequence

from newsloom.cli import main
from newsloom.operators.records import article_records
from newsloom.plans.archive import write_snapshots
from newsloom.plans.collect import ARTICLE_INDEX
from newsloom.plans.index_feed import IndexFeed
from newsloom.queries import collection
from newsloom.schemas import RECORD_FIELDS
from newsloom.sources import bulk
from newsloom.sources.versions import Draft, Manifest
from tests.support.compare import (
    assert_same_rows,
    make_df,
    replay,
    shuffled_bytes,
    collect_sorted_tuples,
)
from tests.support.crawler import Crawl
from tests.support.sites import make_article, march_date


def list_part_files(*folders) -> list[Path]:
    return [file for folder in folders for file in sorted(Path(folder).rglob("part-*"))]


def records(spark, day, bodies_by_url):
    rows = [
        make_article(i, url, day, body)
        for i, (url, body) in enumerate(bodies_by_url.items(), 100 * day)
    ]
    return article_records(make_df(spark, "articles", rows).coalesce(1))


def collect(output_dir, df, days=None, index="raws"):
    """Publish index files as the daily job does."""
    draft = Draft(Manifest.load(df.sparkSession, output_dir))
    draft.write_days(
        ARTICLE_INDEX, df.select("run_date", bulk.article_entry(index)), days
    )
    return draft.commit()


def test_reruns_deliver_only_required_index_actions(spark, tmp_path):
    output_dir, index = str(tmp_path), {}
    feed = IndexFeed(spark, output_dir, ARTICLE_INDEX)
    # Each entry is (run day, document bodies by URL, expected actions by URL).
    runs = [
        (
            2,
            {"a": "2", "b": "x", "c": None},
            {"a": "index", "b": "index", "c": "index"},
        ),
        (1, {"a": "1", "b": "x", "d": "ก" * 500}, {"d": "index"}),
        (2, {"e": "x"}, {"a": "index", "c": "delete", "e": "index"}),
        (1, {}, {"a": "delete", "b": "delete", "d": "delete"}),
    ]
    for day, bodies_by_url, expected_actions in runs:
        manifest = collect(
            output_dir, records(spark, day, bodies_by_url), [march_date(day)]
        )
        folder = feed.deliver(max_file_bytes=600)
        assert (
            dict(collect_sorted_tuples(feed.read_pending(), "url", "action"))
            == expected_actions
        )
        files = list_part_files(folder)
        assert all(
            f.stat().st_size <= 600 or f.read_bytes().count(b"\n") == 2 for f in files
        )
        index = replay(index, files[::-1] * 2)
        assert index == replay({}, list_part_files(*manifest.folders(ARTICLE_INDEX)))
        feed.acknowledge(folder)
    assert list_part_files(feed.deliver()) == [] and len(feed.pending()) == 1


def test_deliveries_are_fifo_and_do_not_depend_on_superseded_versions(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "first")
    feed = IndexFeed(spark, output_dir, ARTICLE_INDEX)
    collect(output_dir, records(spark, 1, {"a": "old", "b": "x"}), index="news")
    feed.deliver()
    manifest = collect(output_dir, records(spark, 1, {"a": "new"}), index="news")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(bulk, "write_packed", lambda *_: 1 / 0)
        feed.deliver()
    assert Manifest.load(spark, output_dir) == manifest

    def ignore_unused(folder, names):
        return [name for name in names if f"{folder}/{name}" in unused]

    unused = manifest.unused_folders()
    copy_dir = shutil.copytree(
        output_dir, str(tmp_path / "second"), ignore=ignore_unused
    )
    feed = IndexFeed(spark, copy_dir, ARTICLE_INDEX)
    second = feed.deliver()
    index = replay({}, list_part_files(*feed.pending()))
    assert unused and [document["body"] for document in index.values()] == ["new"]
    lines = map(
        json.loads, b"".join(map(Path.read_bytes, list_part_files(second))).splitlines()
    )
    assert [line["delete"]["_index"] for line in lines if "delete" in line] == ["news"]
    with pytest.raises(ValueError, match="oldest"):
        feed.acknowledge(second)
    feed.acknowledge(first := feed.pending()[0])
    assert (
        feed.pending() == [second]
        and first in Manifest.load(spark, copy_dir).unused_folders()
    )


def test_delivery_shuffle_size_does_not_grow_with_history(spark, tmp_path):
    def measure_daily_shuffle_bytes(n_days: int) -> int:
        # Each day has 500 URLs. The last day repeats 5 URLs from the previous day.
        row_ids = explode(sequence(lit(0), lit(500 * n_days + 499)))
        url = expr("string(if(no < 5, no + 500, no))")
        day = date_sub("run_date", expr("int(no div 500)"))
        df = records(spark, 1, {"": "x"}).withColumn("no", row_ids)
        df = df.withColumns({"url": url, "run_date": day})
        output_dir = f"{tmp_path}/{n_days}"
        feed = IndexFeed(spark, output_dir, ARTICLE_INDEX)
        collect(output_dir, df.filter("no >= 500"))
        feed.deliver()
        collect(output_dir, df.filter("no < 500"))
        bytes_before = shuffled_bytes(spark)
        assert len(replay({}, list_part_files(feed.deliver()))) == 495
        return shuffled_bytes(spark) - bytes_before

    assert 0 < measure_daily_shuffle_bytes(60) < 1.1 * measure_daily_shuffle_bytes(2)


def test_changes_since_early_run_match_reference_crawl_diff(spark, data_dir, tmp_path):
    def load_documents(folder):
        crawl = Crawl(folder)
        day = collection.EARLY_RUN_AT.date()
        articles = crawl.snapshot(day - dt.timedelta(1)) + crawl.snapshot(day)
        return {
            record["url"]: {name: record[name] for name in RECORD_FIELDS}
            for record in articles
        }

    for name in "captures", "sites", "category_configs":
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        if name == "captures":
            table = table.filter(pc.less(table["fetched_at"], collection.EARLY_RUN_AT))
        pq.write_table(table, tmp_path / f"{name}.parquet")
    early_docs = load_documents(tmp_path)
    late_docs = load_documents(data_dir)
    expected = [
        {"url": url, "action": "index" if url in late_docs else "delete"}
        | late_docs.get(url, dict.fromkeys(RECORD_FIELDS))
        for url in early_docs | late_docs
        if early_docs.get(url) != late_docs.get(url)
    ]
    assert 0 < len(expected) < len(late_docs)
    changes = collection.daily_index_changes(spark, data_dir)
    assert_same_rows(changes.drop("doc_key", "file_name", "file_bytes"), expected)
