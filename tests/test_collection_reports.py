"""Test the HTML reports against a pure-Python reference that uses an independent DOM parser."""

import datetime as dt
from collections import defaultdict

import pytest

from newsloom.queries import annotation_sql, collection, collection_sql, streams
from tests.support import dom
from tests.support.compare import assert_same_rows, write_table
from tests.support.crawler import Crawl, header_rows, next_url, read_rows
from tests.support.language import strip


@pytest.fixture(scope="module")
def crawl(data_dir):
    return Crawl(data_dir)


@pytest.fixture(scope="module")
def result_pages(crawl, sql):
    return list(crawl.result_pages(sql(collection_sql.SEARCH_FRONTIER).to_pylist()))


def get_listed_links(crawl):
    return [
        page | {"link_pos": position, "url": url}
        for page in crawl.good
        for position, url in enumerate(page["links"])
    ]


def group_by_url(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["url"]].append(row)
    return groups


@pytest.mark.parametrize(
    "report, layouts",
    [
        (collection.extract_blog_articles, ["blog"]),
        (collection.extract_newspaper_articles, ["newspaper"]),
        (collection.extract_exchange_notices, ["exchange"]),
        (collection.extract_wire_articles, ["wire"]),
        (streams.stream_extract_articles, ["blog", "newspaper", "exchange", "wire"]),
    ],
)
def test_extracts_records_from_article_pages(spark, data_dir, crawl, report, layouts):
    expected = [
        p | p["record"] for p in crawl.good if p["record"] and p["layout"] in layouts
    ]
    assert_same_rows(report(spark, data_dir), expected)


@pytest.mark.parametrize(
    "report, is_exchange",
    [(collection.heading_links, False), (collection.notice_links, True)],
)
def test_extracts_links_from_listing_pages(spark, data_dir, crawl, report, is_exchange):
    expected = [
        link
        for link in get_listed_links(crawl)
        if (link["layout"] == "exchange") == is_exchange
    ]
    assert_same_rows(report(spark, data_dir), expected)


def test_html_blocks(spark, data_dir, crawl):
    def iter_field_nodes(tree):
        containers = tree.all("div", "entry-content") + tree.all("div", "text-read")
        yield "heading", tree.all("h1 h2 h3")
        yield "paragraph", tree.below(
            containers + tree.all("div", id="story-body"), "p"
        )
        yield "header_row", header_rows(tree)
        yield "link", tree.all("a")

    expected = [
        {
            "capture_id": page["capture_id"],
            "field": field,
            "pos": pos,
            "element": node.tag,
        }
        | {"text": node.text(), "href": node.attributes.get("href")}
        for page in crawl.good
        for field, nodes in iter_field_nodes(page["tree"])
        for pos, node in enumerate(nodes)
    ]
    assert_same_rows(collection.html_blocks(spark, data_dir), expected)


def test_plain_pages(spark, data_dir):
    def parse_page(page):
        article = [*dom.parse(page["html"] or "").all("article"), dom.Node("article")][
            0
        ]
        titles = [strip(node.text()) for node in article.all("h1")]
        texts = [node.text() for node in article.all("p") if node.text()]
        return page | {
            "title": titles[0] if titles else None,
            "subtitle": strip(texts[0]) if texts else None,
            "body": strip("\n".join(texts[1:])) if texts else None,
            "n_paragraphs": len(texts),
        }

    expected = list(map(parse_page, read_rows(data_dir, "pages")))
    assert_same_rows(collection.extract_plain_pages(spark, data_dir), expected)


def test_unreadable_pages(spark, data_dir, crawl):
    failed = [
        p
        for p in crawl.good
        if p["layout"] and p["kind"] == "article" and not p["record"]
    ]
    rows = collection.unreadable_pages(spark, data_dir).collect()
    assert sum(row.n_pages for row in rows) == len(failed)
    examples = {(row.site, row.example_id, row.example_url) for row in rows}
    assert examples <= {
        (page["site"], page["capture_id"], page["url"]) for page in failed
    }


def test_next_page_edges(spark, data_dir, crawl):
    expected = [
        page | {"next_url": next_url(page)}
        for (url, day), page in crawl.pages.items()
        if page["layout"] == "wire" and str(day) in url
    ]
    assert_same_rows(collection.next_page_edges(spark, data_dir), expected)


def test_pagination_traversal(spark, data_dir, crawl):
    expected = [
        visit | {"site": site, "run_date": day}
        for site in crawl.sites("wire")
        for day in crawl.days
        for visit in crawl.walk(site, day)
    ]
    assert_same_rows(collection.next_page_walk(spark, data_dir), expected)


def test_search_pagination(spark, data_dir, result_pages):
    assert_same_rows(collection.search_pagination(spark, data_dir), result_pages)


def test_listing_count(spark, data_dir, crawl, result_pages):
    captured = defaultdict(list)
    for page in result_pages:
        day = page["run_date"]
        captured[page["search_id"], day].append((page["url"], day) in crawl.pages)
    expected = [
        {
            "search_id": search_id,
            "run_date": day,
            "n_pages": len(flags),
            "n_captured": sum(flags),
        }
        for (search_id, day), flags in captured.items()
    ]
    assert_same_rows(collection.listing_count(spark, data_dir), expected)


def test_search_feed(spark, data_dir, crawl, result_pages):
    expected = [
        page | link
        for page in result_pages
        if crawl.layouts.get(page["site"]) == "exchange"
        for link in crawl.links_on(page["site"], page["run_date"], page["url"])
        if link["has_record"]
    ]
    assert_same_rows(collection.collect_exchange_searches(spark, data_dir), expected)


@pytest.mark.parametrize(
    "report, layout, since",
    [
        (collection.collect_blog_feed, "blog", dt.date(2020, 2, 28)),
        (collection.collect_newspaper_feed, "newspaper", dt.date(2020, 2, 28)),
        (collection.collect_exchange_today, "exchange", None),
        (collection.collect_wire_feed, "wire", None),
    ],
)
def test_feeds(spark, data_dir, crawl, report, layout, since):
    expected = [link for link in crawl.links([layout]) if link["has_record"]]
    if since:
        expected = [
            link
            for link in expected
            if link["news_date"] and link["news_date"] >= since
        ]
    assert_same_rows(report(spark, data_dir), expected)


def test_link_export(spark, data_dir, crawl):
    assert_same_rows(collection.link_export(spark, data_dir), list(crawl.links()))


def test_rejected_links(spark, data_dir, crawl):
    expected = [
        link | {"reason": "no_page" if link["capture_id"] is None else "bad_page"}
        for link in crawl.links()
        if not link["has_record"]
    ]
    rejects_with_detail = collection.collect_rejects(spark, data_dir).filter(
        "detail <> ''"
    )
    assert_same_rows(rejects_with_detail.drop("detail"), expected)


def test_daily_job(spark, data_dir, crawl):
    assert_same_rows(
        collection.daily_collect(spark, data_dir), crawl.snapshot(dt.date(2020, 3, 2))
    )


def test_backfill(spark, data_dir, crawl):
    expected = [record for day in crawl.days for record in crawl.snapshot(day)]
    assert_same_rows(collection.collect_backfill(spark, data_dir), expected)


def test_extracts_entities_from_collected_articles(
    spark, data_dir, crawl, sql, tmp_path
):
    records = crawl.snapshot(dt.date(2020, 3, 2))
    path = tmp_path / "snapshot.parquet"
    write_table(
        path,
        "articles",
        [record | {"article_id": record["doc_no"]} for record in records],
    )
    expected = sql(f"""
        WITH articles AS (FROM '{path}')
        SELECT article_id AS doc_no, url, title, kind, start_pos, end_pos, text
        FROM ({annotation_sql.ARTICLE_ENTITIES}) JOIN articles USING (article_id)
    """)
    assert_same_rows(collection.collect_to_entities(spark, data_dir), expected)


def test_finds_urls_to_refetch(spark, data_dir, crawl):
    attempts = group_by_url(crawl.captures)
    expected = [
        {
            "url": url,
            "n_links": len(links),
            "first_linked_at": links[0]["fetched_at"],
            "n_attempts": len(attempts[url]),
            "last_status": attempts[url][-1]["status"] if attempts[url] else None,
        }
        for url, links in group_by_url(get_listed_links(crawl)).items()
        if not any(attempt["tree"] for attempt in attempts[url])
    ]
    assert_same_rows(collection.refetch_list(spark, data_dir), expected)


def test_crawl_health(spark, data_dir, crawl):
    groups = defaultdict(list)
    for capture in crawl.captures:
        key = (capture["layout"] or "unknown", capture["site"], capture["run_date"])
        for depth, level in enumerate(["all", "layout", "site", "day"]):
            groups[level, *key[:depth], *[None] * (3 - depth)].append(capture)

    def compute_metrics(captures):
        successful = [capture for capture in captures if capture["tree"]]
        return {
            "n_fetches": len(captures),
            "n_urls": len(group_by_url(captures)),
            "n_good": len(successful),
            "n_empty_listings": sum(
                c["kind"] == "listing" and not c["links"] for c in successful
            ),
            "n_unreadable": sum(
                c["kind"] == "article" and not c["record"] for c in successful
            ),
        }

    names = ("level", "layout", "site", "run_date")
    expected = [
        dict(zip(names, key)) | compute_metrics(captures)
        for key, captures in groups.items()
    ]
    assert_same_rows(collection.crawl_health(spark, data_dir), expected)


def test_stream_tracks_when_links_are_first_seen(spark, data_dir, crawl):
    expected = [
        {
            "url": url,
            "first_seen_at": links[0]["fetched_at"],
            "first_capture_id": links[0]["capture_id"],
            "n_listings": len({link["capture_id"] for link in links}),
        }
        for url, links in group_by_url(get_listed_links(crawl)).items()
    ]
    assert_same_rows(streams.stream_new_links(spark, data_dir), expected)


def test_stream_matches_links_to_fetches(spark, data_dir, crawl):
    fetches = group_by_url(crawl.good)

    def match_first_fetch(listing, url):
        seen_at = listing["fetched_at"]
        fetches_in_window = [
            f
            for f in fetches[url]
            if 0 <= (f["fetched_at"] - seen_at).total_seconds() <= 3600
        ]
        fetch = fetches_in_window[0] if fetches_in_window else {}
        return {
            **{"listing_id": listing["capture_id"], "url": url, "seen_at": seen_at},
            **{
                "page_id": fetch.get("capture_id"),
                "fetched_at": fetch.get("fetched_at"),
            },
        }

    expected = [
        match_first_fetch(listing, url)
        for listing in crawl.good
        for url in set(listing["links"])
    ]
    assert_same_rows(streams.stream_link_fetch_match(spark, data_dir), expected)
