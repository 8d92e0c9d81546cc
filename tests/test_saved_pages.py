"""Tests for ingesting saved HTML files instead of captures. All pages and URLs are synthetic."""

import os

from newsloom import cli
from newsloom.functions.dates import Days
from newsloom.plans.collect import Collector
from newsloom.sources.loose_files import own_address, read_page_files
from newsloom.sources.versions import SNAPSHOTS, Manifest
from tests.support.compare import (
    evaluate_column_function,
    make_tables,
    collect_sorted_tuples,
)
from tests.support.sites import SITES, march_date, make_notice, make_notice_listing

CANONICAL_LINK_TAG = '<link rel="canonical" href="https://a.example/1?x=1&amp;y=ข">'
OG_URL_TAG = "<META content='http://a.example/2' Property=og:url>"


def test_extracts_page_url_from_html(spark):
    cases = {
        f"{CANONICAL_LINK_TAG}<!-- saved from url=(0019)https://a.example/0 -->": "https://a.example/0",
        OG_URL_TAG + CANONICAL_LINK_TAG: "https://a.example/1?x=1&y=ข",
        "<link\nhref=https://a.example/3 rel=canonical>": "https://a.example/3",
        f'<link rel="canonical" href="/relative">{OG_URL_TAG}': "http://a.example/2",
        f"<!-- {CANONICAL_LINK_TAG} --><script>'<body>{CANONICAL_LINK_TAG}'</script>{OG_URL_TAG}": "http://a.example/2",
        f"<body>{CANONICAL_LINK_TAG}": None,
        '<link rel="canonical"><link rel="icon" href="https://a.example/icon">': None,
        '<link rel="canonical" data-href="https://a.example/4">': None,
        "<link <meta " * 100_000: None,
        "": None,
        None: None,
    }
    assert evaluate_column_function(spark, own_address, list(cases)) == list(
        cases.values()
    )


def test_saved_pages_produce_same_snapshot_as_captures(spark, tmp_path):
    captures = [
        make_notice_listing(1, [2, 1, 3, 4]),
        make_notice(2, 1),
        make_notice(3, 2),
        make_notice(4, 3, "01 09:00"),
    ]
    captures += [
        make_notice(5, 4, "02 09:00", html="<p>not yet"),
        make_notice(6, 4, "02 10:00"),
    ]
    pages_dir = tmp_path / "saved"
    pages_dir.mkdir()
    (pages_dir / "nameless.html").write_text("<p>from nowhere")
    for capture_id, _, url, _, fetched_at, _, html in captures:
        page_path = pages_dir / f"{capture_id}.html"
        page_path.write_text(f"<!-- saved from url=({len(url):04d}){url} -->{html}")
        os.utime(page_path, (fetched_at.timestamp(),) * 2)

    tables = make_tables(spark, tmp_path / "tables", captures=captures, sites=SITES)
    reference_collector = Collector(tables, f"{tmp_path}/expected")
    reference_collector.collect(Days.single(march_date(2)))
    tables_without_captures = make_tables(spark, tmp_path / "bare", sites=SITES)
    output = tmp_path / "out"
    path_args = ["--tables", tables_without_captures.folder, "--output", str(output)]
    cli.main([*path_args, "--saved-pages", str(pages_dir), "collect", "2020-03-02"])

    snapshot = collect_sorted_tuples(Manifest.load(spark, output).read(SNAPSHOTS))
    assert (
        snapshot == collect_sorted_tuples(reference_collector.snapshots())
        and len(snapshot) == 3
    )
    ((quarantined_file,),) = collect_sorted_tuples(
        spark.read.json(f"{output}/quarantine/saved_pages"), "file_name"
    )
    urls = [quarantined_file, *(url for _, _, url, *_ in captures)]
    assert quarantined_file.endswith("/nameless.html")
    assert collect_sorted_tuples(
        read_page_files(spark, str(pages_dir)), "url"
    ) == sorted(zip(urls))
