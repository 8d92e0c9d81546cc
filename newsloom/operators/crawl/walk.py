"""Traverse pagination links on wire sites, for all sites and days at once.

A traversal stops at an uncaptured page, a link outside the run date, or a cycle.
There is no depth limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    regexp_extract,
    struct,
    try_element_at,
    when,
)

from newsloom.functions.arrays import first, last
from newsloom.operators.crawl.frontier import WIRE_URL, format_url
from newsloom.operators.crawl.html import Rule, select_blocks_with_rules
from newsloom.operators.crawl.pages import (
    FETCH_ORDER,
    PAGE_KEY,
    filter_successful_captures,
    get_latest_daily_captures,
    with_run_date,
)
from newsloom.operators.joins import join_aggregate
from newsloom.runtime import materialize

MAX_PAGES_IN_ROW = 1000

_WALK_KEY = ["site", "run_date"]
_NEXT_LINK = {"next": Rule("a", within="div.more-news", attribute="href")}


def build_next_page_edges(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """Build the pagination edges of daily wire pages: site, run_date, url, next_url."""
    wire_sites = sites.filter(col("layout") == "wire")
    href = first(first(select_blocks_with_rules(_NEXT_LINK, col("html"))["next"]))[
        "attribute"
    ]
    next_url = concat(lit("https://"), "site", href).alias("next_url")
    return get_latest_daily_captures(
        filter_successful_captures(captures)
        .filter(_contains_run_date("url"))
        .withColumn("site", regexp_extract("url", "^https://([^/?#]*)", 1))
        .join(wire_sites, "site", "left_semi")
        .select("site", *PAGE_KEY, *FETCH_ORDER, next_url)
    ).drop(*FETCH_ORDER)


def traverse_pagination(
    captures: DataFrame, sites: DataFrame, max_pages_in_row: int = MAX_PAGES_IN_ROW
) -> DataFrame:
    """Return one row per visited page: site, run_date, step, url, captured, next_url.

    Site-day groups of up to `max_pages_in_row` pages are traversed within a single row. Larger
    groups use pointer doubling, so n pages take log2(n) join passes with no single-task bottleneck.
    """
    edges = materialize(build_next_page_edges(captures, sites))
    seeds = (
        with_run_date(captures)
        .select(*_WALK_KEY)
        .distinct()
        .join(sites.filter(col("layout") == "wire"), "site", "left_semi")
        .withColumn("url", format_url(WIRE_URL))
    )
    same_day_edges = edges.filter(_contains_run_date("next_url"))
    large_groups = (
        same_day_edges.groupBy(*_WALK_KEY)
        .count()
        .filter(col("count") > max_pages_in_row)
        .drop("count")
    )
    if large_groups.isEmpty():
        visits = _walk_in_row(seeds, same_day_edges)
    else:
        small_inputs = [
            join_aggregate(df, large_groups, _WALK_KEY, "left_anti")
            for df in (seeds, same_day_edges)
        ]
        large_inputs = [
            join_aggregate(df, large_groups, _WALK_KEY, "left_semi")
            for df in (seeds, same_day_edges)
        ]
        visits = _walk_in_row(*small_inputs).unionByName(
            _walk_by_pointer_doubling(*large_inputs)
        )
    return (
        visits.join(
            edges.withColumn("captured", lit(True)), [*_WALK_KEY, "url"], "left"
        )
        .fillna({"captured": False})
        .select(*_WALK_KEY, "step", "url", "captured", "next_url")
    )


def _contains_run_date(url_col: str) -> Column:
    return contains(url_col, col("run_date").cast("string"))


def _walk_in_row(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    links = map_from_entries(collect_list(struct("url", "next_url"))).alias("links")

    def extend_path(path: Column, _: Column) -> Column:
        next_url = try_element_at("links", last(path))
        is_unvisited = ~array_contains(path, next_url)
        return when(is_unvisited, array_append(path, next_url)).otherwise(path)

    initial_path = array("url")
    path = coalesce(
        aggregate(map_keys("links"), initial_path, extend_path), initial_path
    )
    return seeds.join(edges.groupBy(*_WALK_KEY).agg(links), _WALK_KEY, "left").select(
        *_WALK_KEY, posexplode(path).alias("step", "url")
    )


def _walk_by_pointer_doubling(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Traverse `edges` from `seeds`, doubling the stride on each pass.

    Before each pass, `visits` holds the steps below `stride` and each jump spans `stride` links.
    """
    join_keys = [*_WALK_KEY, "url"]
    visits = seeds.withColumn("step", lit(0))
    jumps = edges
    stride = 1
    n_visits = 0
    while True:
        reached = visits.join(jumps, join_keys).select(
            *_WALK_KEY,
            col("next_url").alias("url"),
            (col("step") + stride).alias("step")
        )
        visits = materialize(
            visits.unionByName(reached)
            .groupBy(*join_keys)
            .agg(F.min("step").alias("step"))
        )
        prev_n_visits, n_visits = n_visits, visits.count()
        if n_visits == prev_n_visits:
            return visits
        first_hops = jumps.select(
            *_WALK_KEY, col("url").alias("origin"), col("next_url").alias("url")
        )
        jumps = materialize(
            first_hops.join(jumps, join_keys).select(
                *_WALK_KEY, col("origin").alias("url"), "next_url"
            )
        )
        stride *= 2
