"""Queries on the crawler's captures: frontiers, links, records and collection jobs."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.dates import Days
from newsloom.operators.crawl import extract, frontier, html, monitoring, walk
from newsloom.operators.crawl.pages import is_successful_capture
from newsloom.plans.annotate import collect_entities
from newsloom.plans.collect import ARTICLE_INDEX, Collector
from newsloom.plans.index_feed import IndexFeed
from newsloom.runtime import new_work_folder
from newsloom.schemas import RECORD_FIELDS
from newsloom.sources.configs import categories
from newsloom.sources.tables import Tables

RUN_DATE = dt.date(2020, 3, 2)
PUBLISHED_SINCE = dt.date(2020, 2, 28)
EARLY_RUN_AT = dt.datetime.fromisoformat("2020-03-02T12:00+07:00")

BLOCK_SELECTORS = {
    "heading": "h1, h2, h3",
    "paragraph": "div.entry-content p, div.text-read p, div#story-body p",
    "header_row": 'div[class="row col-md-offset-3 col-md-7"] div.row',
    "link": "a",
}

_LINKED_RECORD_COLUMNS = ("link_pos", "site", "url", *RECORD_FIELDS)


def _create_collector(spark: SparkSession, data_dir: str) -> Collector:
    return Collector(Tables(spark, data_dir), new_work_folder(spark))


def _load_captures_and_sites(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.read_spread("captures"), tables.read("sites")


def daily_collect(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Run the daily collection job and return its snapshot of numbered articles from all sites."""
    collector = _create_collector(spark, data_dir)
    date_range = Days.single(run_date)
    collector.collect(date_range)
    return collector.snapshots(date_range).drop("run_date")


def collect_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill snapshots for all captured days, simulating a restart after the first day."""
    tables = Tables(spark, data_dir)
    output = new_work_folder(spark)
    collector = Collector(tables, output)
    days = collector.captured_days()
    collector.backfill(days[:1])
    Collector(tables, output).backfill(days)
    return collector.snapshots().select(
        "run_date", "doc_no", "layout", *_LINKED_RECORD_COLUMNS[1:]
    )


def daily_index_changes(
    spark: SparkSession, data_dir: str, early_run_at: dt.datetime = EARLY_RUN_AT
) -> DataFrame:
    """Return the pending search index changes after a partially collected day is rerun in full.

    Before the rerun, the index contains the articles from the previous day and the early run.
    """
    output = new_work_folder(spark)
    run_date = early_run_at.date()
    collector = Collector(Tables(spark, data_dir), output)
    feed = IndexFeed(spark, output, ARTICLE_INDEX)
    collector.collect(Days(run_date - dt.timedelta(1), run_date), as_of=early_run_at)
    feed.acknowledge(feed.deliver())
    collector.collect(Days.single(run_date))
    feed.deliver()
    return feed.read_pending()


def collect_to_entities(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Collect and annotate a day's news; return its amounts, organizations, persons and dates."""
    tables = Tables(spark, data_dir)
    output = new_work_folder(spark)
    return collect_entities(tables, output, Days.single(run_date)).drop("run_date")


def _collect_category_records(
    spark: SparkSession, data_dir: str, layout: str, since: dt.date
) -> DataFrame:
    page_range = frontier.DAILY_PAGE_RANGES[layout]
    records = _create_collector(spark, data_dir).category_feed(
        layout, page_range, since
    )
    return records.select("run_date", "listing_url", *_LINKED_RECORD_COLUMNS)


def collect_blog_feed(
    spark: SparkSession, data_dir: str, since: dt.date = PUBLISHED_SINCE
) -> DataFrame:
    """Collect articles linked from blog category pages and published on or after `since`."""
    return _collect_category_records(spark, data_dir, "blog", since)


def collect_newspaper_feed(
    spark: SparkSession, data_dir: str, since: dt.date = PUBLISHED_SINCE
) -> DataFrame:
    """Collect articles linked from newspaper category pages and published on or after `since`."""
    return _collect_category_records(spark, data_dir, "newspaper", since)


def collect_exchange_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the notices linked from each exchange site's daily listing."""
    return (
        _create_collector(spark, data_dir)
        .exchange_feed()
        .select("run_date", *_LINKED_RECORD_COLUMNS)
    )


def collect_exchange_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the notices from all result pages of each search by ticker and date range."""
    notices = _create_collector(spark, data_dir).search_feed(
        Tables(spark, data_dir).read("notice_searches")
    )
    return notices.select("search_id", "run_date", "page_no", *_LINKED_RECORD_COLUMNS)


def collect_wire_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the stories linked from each wire site's paginated listings for all captured days."""
    collector = _create_collector(spark, data_dir)
    days = collector.captured_days() or [RUN_DATE]
    stories = collector.wire_feed(Days(days[0], days[-1]))
    return stories.select("run_date", "step", *_LINKED_RECORD_COLUMNS)


def collect_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discovered links that produced no article, with the rejection reason."""
    rejects = _create_collector(spark, data_dir).report_rejects()
    return rejects.select(
        "run_date", "site", "link_no", "url", "reason", "capture_id", "detail"
    )


def link_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each site's daily article links to JSON in crawl order and return them."""
    links = _create_collector(spark, data_dir).export_links()
    return links.select("run_date", "site", "link_no", "listing_url", "link_pos", "url")


def daily_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest successful capture per URL and day with its HTML; return the metadata."""
    stored_pages = _create_collector(spark, data_dir).store_pages()
    return stored_pages.select(
        "url",
        "run_date",
        "capture_id",
        "site",
        "kind",
        "fetched_at",
        "n_chars",
        "n_fetches",
    )


def category_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's ordered categories from every parseable configuration file."""
    return _create_collector(spark, data_dir).categories()


def category_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category pages to fetch for every blog and newspaper, numbered per site."""
    tables = Tables(spark, data_dir)
    return frontier.build_category_frontier(
        categories(tables.read("category_configs")), tables.read("sites")
    )


def search_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL of the first result page for each exchange notice search."""
    return frontier.build_search_frontier(
        Tables(spark, data_dir).read("notice_searches")
    )


def search_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each notice search's result pages and page count from its pagination bar."""
    tables = Tables(spark, data_dir)
    pages = frontier.expand_search_pages(
        tables.read("notice_searches"), tables.read("captures")
    )
    return pages.drop("site")


def listing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and captured result pages per notice search and day."""
    tables = Tables(spark, data_dir)
    return frontier.count_result_pages(
        tables.read("notice_searches"), tables.read("captures")
    )


def _links(spark: SparkSession, data_dir: str, *layouts: str) -> DataFrame:
    listings = extract.parse_listings(
        *_load_captures_and_sites(spark, data_dir), layouts
    )
    return monitoring.explode_listing_links(listings).select(
        "capture_id", "link_pos", "site", "url"
    )


def heading_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article links from the headings of all blog, newspaper and wire listings."""
    return _links(spark, data_dir, "blog", "newspaper", "wire")


def notice_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links labelled "details" from the tables of all exchange listings."""
    return _links(spark, data_dir, "exchange")


def next_page_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wire listing's next-page link per day, even if pagination never reaches it."""
    tables = Tables(spark, data_dir)
    edges = walk.build_next_page_edges(tables.read("captures"), tables.read("sites"))
    return edges.select("site", "run_date", "url", "next_url")


def next_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing pages reached by following next-page links, per wire site and day."""
    tables = Tables(spark, data_dir)
    return walk.traverse_pagination(tables.read("captures"), tables.read("sites"))


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawler's retry queue: linked articles that were never fetched successfully."""
    return monitoring.find_urls_to_refetch(*_load_captures_and_sites(spark, data_dir))


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch and parse failures by day, site and layout, with overall totals."""
    return monitoring.summarize_crawl_health(*_load_captures_and_sites(spark, data_dir))


def unreadable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the required elements missing from each site's article pages, with a sample page."""
    return monitoring.count_missing_elements(
        extract.parse_articles(*_load_captures_and_sites(spark, data_dir))
    )


def html_blocks(
    spark: SparkSession, data_dir: str, selectors: Mapping[str, str] = BLOCK_SELECTORS
) -> DataFrame:
    """Extract elements matching `selectors` (a CSS selector per field) from successful captures."""
    pages = (
        Tables(spark, data_dir).read_spread("captures").filter(is_successful_capture())
    )
    return html.extract_html_blocks(pages, ["capture_id"], selectors)


def extract_blog_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a record from each captured blog article, including its publication timestamp."""
    return _create_collector(spark, data_dir).extract("blog")


def extract_newspaper_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a record from each captured newspaper article, removing boilerplate."""
    return _create_collector(spark, data_dir).extract("newspaper").drop("published_at")


def extract_exchange_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a record from the label-value rows of each captured exchange notice."""
    return _create_collector(spark, data_dir).extract("exchange").drop("published_at")


def extract_wire_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each captured wire story, parsing section, agency and date from its dateline."""
    return _create_collector(spark, data_dir).extract("wire").drop("published_at")


def extract_plain_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, lead and body from raw web pages with no known layout."""
    return extract.parse_generic_pages(Tables(spark, data_dir).read_spread("pages"))
