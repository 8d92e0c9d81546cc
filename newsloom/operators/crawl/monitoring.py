"""Crawler monitoring reports: link discovery, fetch backlog and fetch outcomes."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    get,
    grouping_id,
    lag,
    lit,
    posexplode,
    struct,
    unix_micros,
    unix_seconds,
)

from newsloom.operators.crawl.extract import (
    ARTICLE,
    LISTING,
    parse_captures,
    parse_listings,
)
from newsloom.operators.crawl.layouts import layout_or_unknown
from newsloom.operators.crawl.pages import (
    FETCH_ORDER,
    is_successful_capture,
    with_run_date,
)
from newsloom.operators.joins import (
    deduplicate_by_key,
    first_row_per_key,
    join_aggregate,
    last_row_per_key,
)

SESSION_GAP = dt.timedelta(minutes=30)
FETCH_DEADLINE = dt.timedelta(hours=1)

_SESSION_COUNTS = ("n_fetches", "n_articles", "n_failed")


def explode_listing_links(listings: DataFrame) -> DataFrame:
    """Explode the output of `parse_listings` into one row per link, with link_pos and url."""
    return listings.select("*", posexplode("links").alias("link_pos", "url")).drop(
        "links"
    )


def get_link_discoveries(listings: DataFrame) -> DataFrame:
    """Return one row (listing_id, url, seen_at) per distinct URL in each listing capture."""
    return listings.select(
        col("capture_id").alias("listing_id"),
        explode(array_distinct("links")).alias("url"),
        col("fetched_at").alias("seen_at"),
    )


def get_first_discoveries(discoveries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each URL's earliest discovery and the number of listings that link to it."""
    n_listings = count("*").alias("n_listings")
    earliest = first_row_per_key(
        discoveries, ["url"], ["seen_at", "listing_id"], n_listings, *extra_aggs
    )
    return earliest.withColumnsRenamed(
        {"seen_at": "first_seen_at", "listing_id": "first_capture_id"}
    )


def find_urls_to_refetch(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """Return linked URLs that have no successful capture, with link and attempt counts."""
    linked_urls = (
        explode_listing_links(parse_listings(captures, sites))
        .groupBy("url")
        .agg(count("*").alias("n_links"), F.min("fetched_at").alias("first_linked_at"))
    )
    attempts = last_row_per_key(
        captures.select(
            "url", *FETCH_ORDER, "status", is_successful_capture().alias("good")
        ).distinct(),
        ["url"],
        FETCH_ORDER,
        count("*").alias("n_attempts"),
        bool_or("good").alias("fetched"),
    )
    return (
        linked_urls.join(attempts, "url", "left")
        .fillna({"n_attempts": 0, "fetched": False})
        .filter(~col("fetched"))
        .select(
            "url",
            "n_links",
            "first_linked_at",
            "n_attempts",
            col("status").alias("last_status"),
        )
    )


def summarize_crawl_health(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """Roll up fetch and parse outcomes at the site-day, site, layout and overall levels."""
    flagged = with_run_date(captures).withColumn("good", is_successful_capture())
    is_successful, kind = col("good"), col("kind")
    has_links = coalesce(array_size("links") > 0, lit(False))
    outcomes = {
        "n_good": is_successful,
        "n_empty_listings": is_successful & (kind == LISTING) & ~has_links,
        "n_unreadable": is_successful & (kind == ARTICLE) & col("missing").isNotNull(),
    }
    fetches = parse_captures(flagged, sites, keep_other_sites=True).select(
        "capture_id",
        layout_or_unknown(),
        "site",
        "run_date",
        "url",
        *[outcome.alias(name) for name, outcome in outcomes.items()],
    )
    level = get(lit(["day", "site", "layout", "all"]), bit_count(grouping_id()))
    return (
        fetches.distinct()
        .rollup("layout", "site", "run_date")
        .agg(
            level.alias("level"),
            count("*").alias("n_fetches"),
            count_distinct("url").alias("n_urls"),
            *[count_if(name).alias(name) for name in outcomes],
        )
        .select("level", "layout", "site", "run_date", "n_fetches", "n_urls", *outcomes)
    )


def count_missing_elements(articles: DataFrame) -> DataFrame:
    """Count parse failures in the output of `parse_articles` by site and missing element."""
    failures = articles.select(
        "layout", "site", "missing", "capture_id", "url"
    ).dropna()
    n_pages = count("*").alias("n_pages")
    counts = last_row_per_key(
        failures, ["layout", "site", "missing"], ["capture_id"], n_pages
    )
    return counts.withColumnsRenamed({"capture_id": "example_id", "url": "example_url"})


def time_bucket(timestamp: Column | str, width: dt.timedelta) -> Column:
    """Return the index of the time bucket of size `width` that contains `timestamp`."""
    return floor(unix_seconds(timestamp) / int(width.total_seconds()))


def aggregate_activity_buckets(
    captures: DataFrame, gap: dt.timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate each site's fetches into time buckets of size `gap`. Supports streaming input.

    A bucket never spans two sessions, so these rows are sufficient for `sessionize_crawls`.
    There is at most one row per site and bucket, regardless of fetch volume.
    """
    fetches = captures.select(
        "capture_id",
        "site",
        "fetched_at",
        "kind",
        is_successful_capture().alias("good"),
    )
    return (
        deduplicate_by_key(fetches, "capture_id")
        .groupBy("site", time_bucket("fetched_at", gap).alias("slot"))
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("n_fetches"),
            count_if(col("kind") == ARTICLE).alias("n_articles"),
            count_if(~col("good")).alias("n_failed"),
        )
    )


def sessionize_crawls(buckets: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Merge the output of `aggregate_activity_buckets` into sessions per site.

    Inactivity longer than `gap` starts a new session.
    """
    site_window = Window.partitionBy("site").orderBy("slot")
    idle_micros = unix_micros("started_at") - unix_micros(
        lag("ended_at").over(site_window)
    )
    return (
        buckets.withColumn(
            "is_start", idle_micros > gap // dt.timedelta(microseconds=1)
        )
        .withColumn("session_no", count_if("is_start").over(site_window))
        .groupBy("site", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *[F.sum(name).alias(name) for name in _SESSION_COUNTS],
        )
        .drop("session_no")
    )


def match_fetches(
    discoveries: DataFrame, fetches: DataFrame, deadline: dt.timedelta = FETCH_DEADLINE
) -> DataFrame:
    """Match each discovery to its next fetch (url, page_id, fetched_at) within `deadline`.

    This is a sort-based as-of join. Discoveries and fetches for each URL and time bucket are merged
    into one timeline of distinct timestamps, so each discovery matches at most one fetch.
    """
    fetch_bucket = time_bucket("fetched_at", deadline)
    fetch_times = fetches.select(
        "url",
        explode(array(fetch_bucket, fetch_bucket - 1)).alias("slot"),
        col("fetched_at").alias("seen_at"),
        struct("fetched_at", "page_id").alias("fetch"),
    )
    discoveries = discoveries.withColumn("slot", time_bucket("seen_at", deadline))
    join_keys = ["url", "slot", "seen_at"]
    lookahead_window = Window.partitionBy("url", "slot").orderBy(desc("seen_at"))
    next_fetches = (
        fetch_times.unionByName(
            discoveries.select(*join_keys), allowMissingColumns=True
        )
        .groupBy(*join_keys)
        .agg(F.min("fetch").alias("fetch"))
        .withColumn("fetch", F.min("fetch").over(lookahead_window))
        .filter(
            unix_micros("fetch.fetched_at") - unix_micros("seen_at")
            <= deadline // dt.timedelta(microseconds=1)
        )
    )
    return join_aggregate(discoveries, next_fetches, join_keys, "left").select(
        "listing_id", "url", "seen_at", "fetch.page_id", "fetch.fetched_at"
    )
