"""Builds the crawl frontier of listing URLs: category pages and exchange search result pages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    count,
    explode,
    lit,
    posexplode,
    replace,
    sequence,
    size,
    when,
)

from newsloom.functions.arrays import first
from newsloom.operators.crawl.html import Rule, select_blocks_with_rules
from newsloom.operators.crawl.pages import (
    FETCH_ORDER,
    PAGE_KEY,
    filter_successful_captures,
    get_latest_daily_captures,
)
from newsloom.operators.joins import first_row_per_key, join_aggregate
from newsloom.operators.ordering import number_rows

# Listing URL templates. Each placeholder names the column whose value is substituted.
CATEGORY_URLS = {
    "blog": "https://{site}/archives/category/{category}/page/{page_no}",
    "newspaper": "http://{site}/{category}/list/{page_no}",
}
TODAY_URL = "https://{site}/set/todaynews.do?period=all&language=th&country=TH"
SEARCH_URL = (
    "https://{site}/set/newslist.do?to={to_date}&headline="
    "&submit=%E0%B8%84%E0%B9%89%E0%B8%99%E0%B8%AB%E0%B8%B2&symbol={company}&source="
    "&newsGroupId=&securityType=&currentpage=0&language=th&from={from_date}&country=TH"
)
WIRE_URL = "https://{site}/stock-latest/{run_date}"

# Page numbers that the daily job crawls for each category.
DAILY_PAGE_RANGES = {"blog": range(1, 4), "newspaper": range(1, 5)}

_PAGE_PARAMETER = "currentpage="
_PAGINATION_BAR = {"bar": Rule("li", within="nav[class='pagination-set text-center']")}


def format_url(template: str) -> Column:
    """Substitute column values into `template` without URL encoding; nulls become empty strings."""
    parts = []
    for segment in template.split("}"):
        literal, _, column = segment.partition("{")
        parts += [lit(literal), column] if column else [lit(literal)]
    return concat_ws("", *parts)


def _distinct_categories(
    categories: DataFrame, sites: DataFrame, page_ranges: Mapping[str, range]
) -> DataFrame:
    unsupported_layouts = set(page_ranges) - set(CATEGORY_URLS)
    if unsupported_layouts:
        raise ValueError(
            f"these layouts have no category pages: {sorted(unsupported_layouts)}"
        )
    configured = categories.join(sites.filter(col("layout").isin(*page_ranges)), "site")
    return first_row_per_key(
        configured, ["site", "layout", "category"], ["config_id", "cat_pos"]
    )


def _explode_pages(
    categories: DataFrame, page_ranges: Mapping[str, range]
) -> DataFrame:
    def select_by_layout(build_expr) -> Column:
        branches = [
            when(col("layout") == name, build_expr(name)) for name in CATEGORY_URLS
        ]
        return coalesce(*branches)

    page_numbers = select_by_layout(
        lambda name: lit(list(page_ranges.get(name, ()))).cast("array<int>")
    )
    return categories.select(
        "*",
        size(page_numbers).alias("n_pages"),
        posexplode(page_numbers).alias("page_pos", "page_no"),
    ).withColumn("url", select_by_layout(lambda name: format_url(CATEGORY_URLS[name])))


def build_category_pages(
    categories: DataFrame,
    sites: DataFrame,
    page_ranges: Mapping[str, range] = DAILY_PAGE_RANGES,
) -> DataFrame:
    """Build one url per distinct site, category and page_no; config_id and cat_pos are sort keys."""
    return _explode_pages(
        _distinct_categories(categories, sites, page_ranges), page_ranges
    ).select("site", "layout", "category", "config_id", "cat_pos", "page_no", "url")


def build_category_frontier(
    categories: DataFrame,
    sites: DataFrame,
    page_ranges: Mapping[str, range] = DAILY_PAGE_RANGES,
) -> DataFrame:
    """Like `build_category_pages`, with list_ord as the zero-based crawl order within each site."""
    distinct_categories = _distinct_categories(categories, sites, page_ranges)
    numbered = number_rows(
        distinct_categories, ["site"], ["config_id", "cat_pos"], "category_no"
    )
    list_ord = col("category_no") * col("n_pages") + col("page_pos")
    return _explode_pages(numbered, page_ranges).select(
        "site",
        "category",
        "page_no",
        "layout",
        list_ord.cast("int").alias("list_ord"),
        "url",
    )


def build_today_pages(sites: DataFrame) -> DataFrame:
    """Build the url of the current day's notice listing for each exchange site."""
    return sites.filter(col("layout") == "exchange").withColumn(
        "url", format_url(TODAY_URL)
    )


def build_search_frontier(searches: DataFrame) -> DataFrame:
    """Return search_id, site and the first result page's url for each notice search."""
    url = when(col("today"), format_url(TODAY_URL)).otherwise(format_url(SEARCH_URL))
    return searches.select("search_id", "site", url.alias("url"))


def expand_search_pages(searches: DataFrame, captures: DataFrame) -> DataFrame:
    """Expand each search into all its result pages, for each day its first page was captured.

    Returns search_id, site, run_date, page_no, url and n_pages. The first page's pagination bar
    has one entry per additional page.
    """
    frontier = build_search_frontier(searches)
    n_entries = array_size(
        first(select_blocks_with_rules(_PAGINATION_BAR, col("html"))["bar"])
    )
    first_pages = get_latest_daily_captures(
        filter_successful_captures(captures)
        # Pre-filter on the suffix shared by all search URLs to keep most HTML out of the join.
        .filter(col("url").endswith(SEARCH_URL.rpartition("}")[2]))
        .join(frontier, "url", "left_semi")
        .select(*PAGE_KEY, *FETCH_ORDER, n_entries.alias("n_entries"))
    )
    first_page_param = lit(f"{_PAGE_PARAMETER}0")
    last_page = coalesce(
        when(contains("url", first_page_param), col("n_entries")), lit(0)
    )
    return (
        join_aggregate(frontier, first_pages, ["url"])
        .select("*", explode(sequence(lit(0), last_page)).alias("page_no"))
        .select(
            "search_id",
            "site",
            "run_date",
            "page_no",
            replace(
                "url", first_page_param, concat(lit(_PAGE_PARAMETER), "page_no")
            ).alias("url"),
            (last_page + 1).alias("n_pages"),
        )
    )


def count_result_pages(searches: DataFrame, captures: DataFrame) -> DataFrame:
    """Count n_pages and n_captured per search_id and run_date; they differ if pages are missing."""
    captured = (
        filter_successful_captures(captures)
        .select(*PAGE_KEY, lit(True).alias("captured"))
        .distinct()
    )
    return (
        join_aggregate(
            expand_search_pages(searches, captures), captured, PAGE_KEY, "left"
        )
        .groupBy("search_id", "run_date")
        .agg(count("*").alias("n_pages"), count("captured").alias("n_captured"))
    )
