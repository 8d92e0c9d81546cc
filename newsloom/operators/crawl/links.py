"""Extracts links from listing pages and resolves them to articles captured on the same day."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    dayofmonth,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from newsloom.operators.crawl.extract import (
    ALL_LAYOUTS,
    ARTICLE,
    LISTING,
    EXTRACTION_KEY,
    parse_requested_captures,
)
from newsloom.operators.crawl.frontier import build_category_pages, build_today_pages
from newsloom.operators.crawl.pages import (
    FETCH_ORDER,
    PAGE_KEY,
    filter_successful_captures,
    get_latest_daily_captures,
)
from newsloom.operators.crawl.walk import traverse_pagination
from newsloom.operators.joins import join_aggregate
from newsloom.operators.ordering import number_rows
from newsloom.runtime import materialize

NO_PAGE, BAD_PAGE = "no_page", "bad_page"

# Category pages list old articles too, so the daily job filters these layouts by date.
DAY_FILTERED_LAYOUTS = ("blog", "newspaper")

_LINK_ORDER = ("config_id", "cat_pos", "page_no", "step", "link_pos")


def get_wire_listings(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the daily listing pages of wire sites: site, layout, run_date, step, url."""
    visits = traverse_pagination(captures, sites)
    return visits.select("site", lit("wire").alias("layout"), "run_date", "step", "url")


def get_daily_listings(
    captures: DataFrame, sites: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the listing pages of all sites. run_date is null for pages crawled every day."""
    return (
        build_category_pages(categories, sites)
        .drop("category")
        .unionByName(get_wire_listings(captures, sites), allowMissingColumns=True)
        .unionByName(build_today_pages(sites), allowMissingColumns=True)
    )


class DailyPages:
    """The latest successful capture per URL and day, parsed on demand.

    A page is parsed with the layout of the site that lists or links to it, one of `layouts`.
    """

    def __init__(
        self, captures: DataFrame, layouts: Collection[str] = ALL_LAYOUTS
    ) -> None:
        self._captures = filter_successful_captures(captures)
        self._layouts = layouts
        fetches = self._captures.select(*PAGE_KEY, *FETCH_ORDER)
        self._chosen = materialize(
            get_latest_daily_captures(fetches).drop("fetched_at")
        )

    def links_on(self, listings: DataFrame) -> DataFrame:
        """Return one row per link in each daily capture of `listings`, which need url and layout.

        Adds run_date, listing_url, link_pos and the link's url to the listing's other columns. A
        listing with a run_date only matches that day's capture.
        """
        matched = listings.join(
            self._chosen.withColumnRenamed("run_date", "page_date"), "url"
        )
        if "run_date" in listings.columns:
            matched = matched.filter(
                coalesce("run_date", "page_date") == col("page_date")
            )
        column_renames = {"url": "listing_url", "page_date": "run_date"}
        matched = materialize(
            matched.drop("run_date").withColumnsRenamed(column_renames)
        )
        parsed = parse_requested_captures(
            self._captures, matched, self._layouts, LISTING
        )
        return (
            join_aggregate(matched, parsed, EXTRACTION_KEY)
            .select("*", posexplode("links").alias("link_pos", "url"))
            .drop("links", "capture_id")
        )

    def resolve(self, links: DataFrame) -> "ResolvedLinks":
        """Join each link to its same-day capture and parse that capture as an article."""
        joined = materialize(links.join(self._chosen, list(PAGE_KEY), "left"))
        records = parse_requested_captures(
            self._captures, joined, self._layouts, ARTICLE
        )
        return ResolvedLinks(joined, materialize(records))


@dataclass(frozen=True)
class ResolvedLinks:
    """Links with their capture_id, and the parsed records, kept separate to avoid duplication."""

    links: DataFrame
    records: DataFrame

    def rejected(self) -> DataFrame:
        """Return the links without a valid record, with the rejection reason and detail."""
        is_unmatched = col("capture_id").isNull()
        missing_message = concat(lit("the page has no "), "missing")
        rejection_cols = {
            "reason": when(is_unmatched, NO_PAGE).otherwise(BAD_PAGE),
            "detail": when(
                is_unmatched, "no successful fetch on the run date"
            ).otherwise(missing_message),
        }
        invalid_records = self.records.select(*EXTRACTION_KEY, "missing").dropna()
        annotated = self.links.join(
            invalid_records, EXTRACTION_KEY, "left"
        ).withColumns(rejection_cols)
        return annotated.filter(isnotnull("detail")).drop("missing")

    def accepted(self) -> DataFrame:
        """Return the links with a valid record, including the record's fields."""
        return self.with_records(self.links)

    def snapshot_links(self) -> DataFrame:
        """Return each daily snapshot's links, with doc_no ordered by layout, site and crawl order."""
        date_filter = (
            ~col("layout").isin(*DAY_FILTERED_LAYOUTS) | published_on_run_date()
        )
        layout_no = array_position(lit(list(ALL_LAYOUTS)), col("layout")).alias(
            "layout_no"
        )
        filtered = (
            self.accepted().filter(date_filter).select(*self.links.columns, layout_no)
        )
        return number_rows(
            filtered, ["run_date"], ["layout_no", "site", *_LINK_ORDER], "doc_no"
        )

    def with_records(self, links: DataFrame) -> DataFrame:
        return links.join(
            self.records.filter(isnull("missing")).drop("missing"), EXTRACTION_KEY
        )


def number_links(links: DataFrame) -> DataFrame:
    """Add link_no, the row number within each run_date and site in crawl order."""
    return number_rows(links, ["run_date", "site"], _LINK_ORDER, "link_no")


def published_on_run_date(day_of_month_only: bool = False) -> Column:
    """Check whether news_date equals run_date; legacy snapshots compared only the day of month."""
    if day_of_month_only:
        return dayofmonth("news_date") == dayofmonth("run_date")
    return col("news_date") == col("run_date")
