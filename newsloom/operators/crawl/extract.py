"""Parses captured pages using their site's layout: listings into links, articles into records.

Pages are parsed in the scan stage, so only the much smaller results are shuffled.
"""

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    transform,
    when,
)

from newsloom.functions.arrays import first
from newsloom.functions.dates import to_local_date, thai_date
from newsloom.functions.text import strip
from newsloom.operators.crawl.html import Rule, select_blocks, select_blocks_with_rules
from newsloom.operators.crawl.layouts import LAYOUTS, Layout, split_lead_and_body
from newsloom.operators.crawl.pages import is_successful_capture
from newsloom.operators.joins import (
    MAX_BROADCAST_BYTES,
    LookupTable,
    deduplicate_by_key,
)
from newsloom.runtime import has_few_partitions, repartition_to_cores
from newsloom.schemas import RECORD_FIELDS, STRIPPED_FIELDS

LISTING, ARTICLE = ALL_KINDS = ("listing", "article")
ALL_LAYOUTS = tuple(LAYOUTS)
EXTRACTION_KEY = ["capture_id", "layout"]


def parse_captures(
    captures: DataFrame,
    sites: DataFrame,
    layouts: Collection[str] = ALL_LAYOUTS,
    kinds: Collection[str] = ALL_KINDS,
    keep_other_sites: bool = False,
) -> DataFrame:
    """Replace each capture's html column with its layout and parsed fields.

    Listings get `links`, their article URLs in order. Articles get the record fields,
    published_at, and `missing`, which names the first missing required element and is null for a
    valid record. Failed fetches and other page kinds pass through unparsed. If `keep_other_sites`
    is set, so do captures from sites whose layout is not in `layouts`.
    """
    selected_sites = (
        sites if keep_other_sites else sites.filter(col("layout").isin(*layouts))
    )
    join_type = "left" if keep_other_sites else "inner"
    joined = LookupTable(selected_sites, MAX_BROADCAST_BYTES).attach_evenly(
        captures, "site", "capture_id", join_type
    )
    return _read(joined, layouts, kinds)


def parse_requested_captures(
    captures: DataFrame, requests: DataFrame, layouts: Collection[str], kind: str
) -> DataFrame:
    """Parse captures as `kind`, returning one row per capture_id and layout in `requests`.

    The request determines how a page is parsed, regardless of the site and kind it was captured
    under. Unrequested captures are never parsed and rarely shuffled, however large `requests` is.
    """
    request_lookup = LookupTable(
        requests.select(*EXTRACTION_KEY).dropna().distinct(), MAX_BROADCAST_BYTES
    )
    pages = request_lookup.attach_sparse(captures, ["capture_id"]).withColumn(
        "kind", lit(kind)
    )
    if has_few_partitions(captures):
        pages = repartition_to_cores(pages)
    output_cols = ["links"] if kind == LISTING else ["missing", *RECORD_FIELDS]
    return (
        _read(pages, layouts, [kind])
        .select(*EXTRACTION_KEY, *output_cols)
        .dropDuplicates(EXTRACTION_KEY)
    )


def _read(
    captures: DataFrame, layouts: Collection[str], kinds: Collection[str]
) -> DataFrame:
    """Parse captures that already have a layout column. See `parse_captures`."""
    rule_sets = {}
    for name in layouts:
        layout = LAYOUTS[name]
        listing_rules = {
            "links": Rule("a", within=layout.link_holders, attribute="href")
        }
        rules = {LISTING: listing_rules, ARTICLE: layout.article_rules}
        rule_sets.update({f"{name} {kind}": rules[kind] for kind in kinds})

    rule_set_name = concat_ws(" ", "layout", "kind")
    blocks = select_blocks(
        rule_sets, rule_set_name, when(is_successful_capture(), col("html"))
    )
    columns = {}
    if LISTING in kinds:
        columns["links"] = _select_by_layout(
            {name: _links(LAYOUTS[name]) for name in layouts}
        )
    if ARTICLE in kinds:
        columns |= _build_record_columns(layouts)
    return (
        captures.withColumn("blocks", blocks)
        .withColumns(columns)
        .drop("html", "blocks")
    )


def _select_by_layout(
    exprs_by_layout: dict[str, Column], data_type: str = "string"
) -> Column:
    """Select the expression for the row's layout, or null if that layout has none."""
    layout = col("layout")
    branches = [when(layout == name, expr) for name, expr in exprs_by_layout.items()]
    return coalesce(*branches) if branches else lit(None).cast(data_type)


def _links(layout: Layout) -> Column:
    def extract_url(anchors: Column) -> Column:
        anchor = first(anchors)
        url = anchor["attribute"]
        if layout.relative_links:
            url = concat(lit("https://"), "site", url)
        return (
            when(anchor["text"] == layout.link_label, url) if layout.link_label else url
        )

    return array_compact(transform(col("blocks")["links"], extract_url))


def _build_record_columns(layouts: Collection[str]) -> dict[str, Column]:
    blocks = col("blocks")
    field_exprs: dict[str, dict[str, Column]] = defaultdict(dict)
    for name in layouts:
        extraction = LAYOUTS[name].read(blocks, col("site"))
        null_checks = [
            when(isnull(value), element)
            for element, value in extraction.required.items()
        ]
        for field, value in {
            **extraction.fields,
            "missing": coalesce(*null_checks),
        }.items():
            field_exprs[field][name] = value

    published_at = _select_by_layout(field_exprs["published_at"], "timestamp")
    is_parsed_article = blocks.isNotNull() & (col("kind") == ARTICLE)
    return {
        "source": _select_by_layout(field_exprs["source"]),
        **{
            field: strip(_select_by_layout(field_exprs[field]))
            for field in STRIPPED_FIELDS
        },
        "news_date": coalesce(
            to_local_date(published_at),
            thai_date(_select_by_layout(field_exprs["thai_date"])),
        ),
        "published_at": published_at,
        "missing": when(
            is_parsed_article, _select_by_layout(field_exprs["missing"])
        ).otherwise("article content"),
    }


def parse_articles(
    captures: DataFrame, sites: DataFrame, layouts: Collection[str] = ALL_LAYOUTS
) -> DataFrame:
    """Return the record fields and `missing` for each successful article capture_id.

    Also supports streaming input, where previously seen IDs are kept as deduplication state.
    """
    pages = captures.filter(is_successful_capture() & (col("kind") == ARTICLE))
    articles = parse_captures(pages, sites, layouts, [ARTICLE]).select(
        "capture_id", "layout", "site", "url", *RECORD_FIELDS, "published_at", "missing"
    )
    return deduplicate_by_key(articles, "capture_id")


def parse_listings(
    captures: DataFrame, sites: DataFrame, layouts: Collection[str] = ALL_LAYOUTS
) -> DataFrame:
    """Return site, fetched_at and links per successful listing capture_id. Supports streaming."""
    pages = captures.filter(is_successful_capture() & (col("kind") == LISTING))
    listings = parse_captures(pages, sites, layouts, [LISTING])
    return deduplicate_by_key(
        listings.select("capture_id", "site", "fetched_at", "links"), "capture_id"
    )


def parse_generic_pages(pages: DataFrame) -> DataFrame:
    """Extract title, lead and body from the first article element, for sites without a layout."""
    rules = {
        "title": Rule("h1", within="article"),
        "paragraphs": Rule("p", within="article"),
    }
    blocks = col("blocks")
    texts = col("texts")
    lead, body = split_lead_and_body(texts)
    return (
        pages.select(
            "page_id",
            "url",
            select_blocks_with_rules(rules, col("html")).alias("blocks"),
        )
        .withColumn("texts", array_remove(first(blocks["paragraphs"])["text"], ""))
        .select(
            "page_id",
            "url",
            strip(first(first(blocks["title"]))["text"]).alias("title"),
            strip(lead).alias("subtitle"),
            when(lead.isNotNull(), strip(body)).alias("body"),
            coalesce(array_size(texts), lit(0)).alias("n_paragraphs"),
        )
    )
