"""Tests for batch job reruns, failure recovery and the CLI."""

import json

import pytest

from newsloom import cli
from newsloom.functions.dates import Days
from newsloom.operators.crawl import html
from newsloom.operators.records import article_records
from newsloom.plans.archive import ArticleTable, write_snapshots
from newsloom.plans.collect import ARTICLE_INDEX, REJECTS, Collector
from newsloom.sources.versions import SNAPSHOTS, Draft
from tests.support.compare import (
    make_df,
    make_tables,
    read_published_lines,
    settings,
    collect_sorted_tuples,
)
from tests.support.sites import (
    BLOG_PAGE,
    LANGUAGE_TABLES,
    SITES,
    make_article,
    make_capture,
    march_date,
    make_notice,
    make_notice_listing,
)

DAILY_OUTPUTS = SNAPSHOTS, ARTICLE_INDEX, REJECTS
CAPTURES = [
    make_notice_listing(1, [1], "01 23:00"),
    make_notice(2, 1, "01 23:59:59"),
    make_notice_listing(3, [2, 1, 3, 2, 4], "02 00:00"),
    make_notice(4, 2),
    make_notice(5, 2, "02 10:00", status=503),
    make_notice(6, 3, html="<p>gone"),
    make_notice(7, 4, "03 00:00"),
]


@pytest.fixture
def tables(spark, tmp_path):
    return make_tables(
        spark,
        tmp_path / "tables",
        captures=CAPTURES * 2,
        sites=SITES,
        category_configs=[(1, "{")],
        articles=[
            make_article(1, "u", 1, "old"),
            make_article(2, "u", 2, "ACME 1,000"),
        ],
        **LANGUAGE_TABLES,
    )


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def read_json_lines(directory):
    files = sorted(directory.rglob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def run(tables, output, *args):
    cli.main(["--tables", tables.folder, "--output", str(output), *args])


def test_cli_runs_daily_jobs(tables, output):
    run(tables, output, "collect", "2020-03-02")
    run(tables, output, "annotate", "2020-03-01..2020-03-02")

    snapshot = read_json_lines(output / "snapshots")
    assert sorted((row["doc_no"], row["url"][-1]) for row in snapshot) == [
        (0, "2"),
        (1, "2"),
    ]
    rejects = read_json_lines(output / "quarantine" / "daily_links")
    assert sorted((row["url"][-1], row["reason"]) for row in rejects) == [
        ("1", "no_page"),
        ("3", "bad_page"),
        ("4", "no_page"),
    ]
    assert [
        row["config_id"] for row in read_json_lines(output / "quarantine" / "configs")
    ] == [1]

    plain_action, plain_doc = read_json_lines(output / "index" / "articles")
    annotated_action, annotated_doc = read_json_lines(output / "index" / "annotated")
    assert (
        plain_action == annotated_action and plain_doc.items() <= annotated_doc.items()
    )
    assert (annotated_doc["NER_org"], annotated_doc["POS"][1]) == (
        ["ACME"],
        [" ", "<space>", "NOUN"],
    )


def test_linked_page_is_parsed_with_link_layout(spark, tmp_path, output):
    def with_site_and_kind(row, site, kind="article"):
        return row[0], site, row[2], kind, *row[4:]

    captures = [
        with_site_and_kind(make_notice_listing(1, [1, 2, 3, 4, 5]), "bourse.example"),
        make_notice(11, 1),
        with_site_and_kind(make_notice(12, 2), "other.example"),
        with_site_and_kind(make_notice(13, 3), "bourse.example", "listing"),
        with_site_and_kind(make_notice(14, 4), "blog.example"),
        make_notice(15, 5),
        with_site_and_kind(
            make_notice(16, 5, "02 11:00", html="<p>gone"), "unlisted.example"
        ),
    ]
    collector = Collector(
        make_tables(spark, tmp_path, captures=captures, sites=SITES), str(output)
    )
    collector.collect(Days.single(march_date(2)))
    assert collect_sorted_tuples(collector.snapshots(), "doc_no", "title") == [
        (n, "Gamma") for n in range(4)
    ]
    assert collect_sorted_tuples(collector.exchange_feed(), "link_pos") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_tuples(
        collector.report_rejects(), "reason", "capture_id"
    ) == [("bad_page", 16)]


def test_superseded_and_unlinked_pages_are_not_parsed(
    spark, tmp_path, output, monkeypatch
):
    class GuardedPage(html.Page):
        def __init__(self, markup):
            if markup == "unwanted":
                raise ValueError("a page was parsed in vain")
            super().__init__(markup)

    monkeypatch.setattr(html, "Page", GuardedPage)
    ignored_captures = [
        make_notice(8, 2, "02 01:00", html="unwanted"),
        make_notice(9, 9, html="unwanted"),
    ]
    tables = make_tables(
        spark, tmp_path, captures=CAPTURES + ignored_captures, sites=SITES
    )
    assert Collector(tables, str(output)).exchange_feed().count() == 3


def test_store_pages_writes_one_file_per_small_daily_partition(spark, tmp_path, output):
    captures = [make_notice(i, i, f"0{1 + i % 2} 09:00") for i in range(200)]
    tables = make_tables(spark, tmp_path, captures=captures)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pages = Collector(tables, str(output)).store_pages()
    assert pages.count() == 200 and len(pages.inputFiles()) == 2


def test_daily_jobs_read_config_and_word_list_files(spark, tmp_path, output):
    page = BLOG_PAGE.replace("2019-08-05", "2020-03-02").replace("One", "Big Bank")
    captures = []
    for i, name in enumerate(["first", "second"]):
        url = f"https://blog.example/{name}"
        listing = f"<h2 class=entry-title><a href={url}></a></h2>"
        listing_url = f"https://blog.example/archives/category/{name}/page/1"
        captures += [
            make_capture(i, listing_url, listing, kind="listing"),
            make_capture(10 + i, url, page),
        ]
    tables = make_tables(
        spark, tmp_path, captures=captures, sites=SITES, **LANGUAGE_TABLES
    )
    (config_dir := tmp_path / "configs").mkdir()
    for name, text in ("10", '{"blog.example": ["second"]}'), (
        "9",
        '{"blog.example": ["first"]}',
    ):
        (config_dir / f"{name}.json").write_text(text)
    (config_dir / "cut.json").write_text("{")
    (word_list_path := tmp_path / "words.txt").write_text("Big Bank\r\n")

    run(
        tables,
        output,
        "--configs",
        str(config_dir),
        "--word-list",
        str(word_list_path),
        "daily",
        "2020-03-02",
    )
    snapshot = sorted(
        (row["doc_no"], row["url"][21:])
        for row in read_json_lines(output / "snapshots")
    )
    assert snapshot == [(0, "first"), (1, "second")]
    assert (
        read_json_lines(output / "index" / "annotated")[1]["tokenized"][0] == "Big Bank"
    )
    (malformed_config,) = read_json_lines(output / "quarantine" / "configs")
    assert malformed_config["file_name"].endswith("cut.json")
    for option in "--configs", "--word-list":
        with pytest.raises(FileNotFoundError, match="not found at .*absent"):
            run(tables, output, option, str(tmp_path / "absent"), "daily", "2020-03-02")


def test_cli_reads_saved_pages_and_phrase_tables(spark, tables, tmp_path, output):
    (tmp_path / "a.html").write_text("<article><h1>Title</h1></article>")
    (tmp_path / "phrases.tsv").write_text('ACME\t"Acme" Ltd\n')
    run(tables, output, "plain-pages", str(tmp_path / "a.html"))
    run(tables, output, "translate", "--phrases", str(tmp_path / "phrases.tsv"))
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output}/plain_pages"), "title"
    ) == [("Title",)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output}/translations"), "body"
    ) == [('"Acme" Ltd 1,000',)]


def test_cli_runs_archive_jobs(spark, tables, output):
    run(tables, output, "update")
    run(tables, output, "export", "api")
    run(tables, output, "report", "article_records")
    current_articles = ArticleTable(spark, f"{output}/current/articles").read()
    assert collect_sorted_tuples(current_articles, "article_id", "n_records") == [
        (2, 2)
    ]
    (document,) = read_json_lines(output / "export" / "api")
    assert document["cln_tokenized"] == ["ACME", " ", "<number>"]
    assert spark.read.parquet(f"{output}/reports/article_records").count() == 2


def test_backfill_reprocesses_only_partially_written_day(tables, output, monkeypatch):
    original_write_days = Draft.write_days

    def fail_on_second_index_write(draft, dataset, rows, days, **options):
        if dataset == ARTICLE_INDEX and march_date(2) in days:
            raise OSError("stopped")
        original_write_days(draft, dataset, rows, days, **options)

    days = Days(march_date(1), march_date(2))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Draft, "write_days", fail_on_second_index_write)
        Collector(tables, str(output)).backfill(days, days_per_pass=1)

    restarted_collector = Collector(tables, str(output))
    assert restarted_collector.backfill(days) == [march_date(2)]
    assert restarted_collector.backfill(days) == []
    assert collect_sorted_tuples(
        restarted_collector.snapshots(), "run_date", "doc_no"
    ) == [
        (march_date(1), 0),
        (march_date(2), 0),
        (march_date(2), 1),
    ]


def test_failed_rerun_preserves_published_outputs(spark, tables, output, monkeypatch):
    day = Days.single(march_date(2))
    original_write_days = Draft.write_days
    Collector(tables, str(output)).collect(day)
    captures = [make_notice_listing(1, [7, 8]), make_notice(2, 7)]
    rerun = Collector(
        make_tables(spark, output / "new", captures=captures, sites=SITES), output
    )
    outputs_before = [
        read_published_lines(rerun.manifest(), dataset) for dataset in DAILY_OUTPUTS
    ]

    def fail_on_index_write(draft, dataset, *args, **options):
        if dataset == ARTICLE_INDEX:
            raise OSError("stopped")
        original_write_days(draft, dataset, *args, **options)

    monkeypatch.setattr(Draft, "write_days", fail_on_index_write)
    with pytest.raises(OSError, match="stopped"):
        rerun.collect(day)
    assert [
        read_published_lines(rerun.manifest(), dataset) for dataset in DAILY_OUTPUTS
    ] == outputs_before
    assert all(outputs_before) and len(rerun.manifest().unused_folders()) == 2


def records(spark, *articles):
    return article_records(make_df(spark, "articles", articles))


def test_merge_handles_overlapping_and_out_of_order_batches(spark, tmp_path):
    old = make_article(9, "u", 1, "old")
    tied = make_article(1, "u", 2, "tied")
    latest = make_article(2, "u", 2, None)
    table = ArticleTable(spark, str(tmp_path))
    table.merge(records(spark, latest, latest))
    table.merge(records(spark, old, latest, make_article(3, "U", 5, "other")))
    table.merge(records(spark, old, tied))
    assert collect_sorted_tuples(
        table.read(), "url", "article_id", "body", "first_run_date", "n_records"
    ) == [
        ("U", 3, "other", march_date(5), 1),
        ("u", 2, None, march_date(1), 3),
    ]


def test_merge_is_idempotent_after_ledger_compaction(spark, tmp_path):
    table = ArticleTable(spark, str(tmp_path), compact_every=2)
    for version in 1, 2, 3, 1, 2:
        table.merge(
            records(spark, make_article(version, "u", version, f"version {version}"))
        )
    assert collect_sorted_tuples(table.read(), "body", "n_records") == [
        ("version 3", 3)
    ]
