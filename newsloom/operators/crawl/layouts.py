"""Extraction rules and record parsers for the four page layouts.

To support a new type of site, add a `Layout` to `LAYOUTS` and define its listing URLs in the
frontier module.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    forall,
    get,
    lit,
    size,
    split,
    when,
)

from newsloom.functions.arrays import first, last, array_tail
from newsloom.functions.dates import parse_iso_timestamp
from newsloom.functions.text import remove, split_on_whitespace, strip
from newsloom.operators.crawl.html import Rule

# Literal strings on the sites: a section prefix, two promotional phrases ("don't miss important
# news" and "see all photos") and the anchor text of notice links ("details").
BLOG_SECTION_MARKER = "Breaking News,"
NEWSPAPER_BOILERPLATE = "ไม่พลาดข่าวสำคัญ"
WIRE_BOILERPLATE = "ดูรูปทั้งหมด"
DETAILS_LABEL = "รายละเอียด"

# Labels of a notice's header rows (date, headline, security, source), in order of precedence.
NOTICE_LABELS = {
    "thai_date": "วันที่",
    "title": "หัวข้อข่าว",
    "tag": "หลักทรัพย์",
    "source": "แหล่งข่าว",
}


@dataclass(frozen=True)
class RecordExtraction:
    """Column expressions that build a record from a page's blocks.

    `fields` holds the record's unstripped text fields and either thai_date (a string) or
    published_at. `required` maps the name of each required element to an expression that is null
    when the element is missing.
    """

    fields: Mapping[str, Column]
    required: Mapping[str, Column]


@dataclass(frozen=True)
class Layout:
    """Parsing configuration for one type of site.

    Listing links come from the first anchor in each element matching `link_holders`. If set,
    `link_label` must match the anchor text exactly. `read` takes an article's blocks and its site.
    """

    link_holders: str
    article_rules: Mapping[str, Rule]
    read: Callable[[Column, Column], RecordExtraction]
    link_label: str | None = None
    relative_links: bool = False


def layout_or_unknown() -> Column:
    """Return the layout column with nulls as "unknown", for reports covering unsupported sites."""
    return coalesce("layout", lit("unknown")).alias("layout")


def _get_block_texts(blocks: Column, field: str) -> Column:
    """Return a field's block texts for the whole page, or the first scope of a `within` rule."""
    return first(blocks[field])["text"]


def drop_boilerplate(texts: Column, phrase: str) -> Column:
    """Drop blocks that are empty strings or contain `phrase`."""
    return F.filter(texts, lambda text: (text != "") & ~text.contains(phrase))


def split_lead_and_body(texts: Column) -> tuple[Column, Column]:
    """Return the first block as the lead and the rest, joined by newlines, as the body."""
    return first(texts), array_join(array_tail(texts), "\n")


def get_header_value(rows: Column, field: str) -> Column:
    """Return the value of the last (label, value) row whose label maps to `field`."""

    def matches_field(cells: Column) -> Column:
        label = first(cells)["text"]
        branches = [
            when(label.contains(keyword), name)
            for name, keyword in NOTICE_LABELS.items()
        ]
        return coalesce(*branches) == field

    return get(last(F.filter(rows, matches_field)), 1)["text"]


def split_dateline(dateline: Column) -> dict[str, Column]:
    """Parse "section agency -- weekday day month year ..."; thai_date is null without "--"."""
    parts = split(dateline, "--")
    prefix_tokens = split_on_whitespace(first(parts))
    date_tokens = split_on_whitespace(get(parts, 1))
    return {
        "news_type": coalesce(first(prefix_tokens), lit("")),
        "source": array_join(array_tail(prefix_tokens), " "),
        "thai_date": array_join(F.slice(date_tokens, 2, 3), " "),
    }


def _parse_blog(blocks: Column, site: Column) -> RecordExtraction:
    title, section, tag = (
        first(_get_block_texts(blocks, name)) for name in ("title", "section", "tag")
    )
    lead, body = split_lead_and_body(_get_block_texts(blocks, "paragraphs"))
    time = first(first(blocks["time"]))
    return RecordExtraction(
        fields={
            "source": site,
            "news_type": remove(section, BLOG_SECTION_MARKER),
            "title": title,
            "subtitle": remove(lead, concat(site, lit(">>"))),
            "body": body,
            "tag": tag,
            "published_at": parse_iso_timestamp(time["attribute"]),
        },
        required={
            "title": title,
            "section": section,
            "date": time,
            "paragraph": lead,
            "tag": tag,
        },
    )


def _parse_newspaper(blocks: Column, site: Column) -> RecordExtraction:
    title = first(_get_block_texts(blocks, "title"))
    date = first(_get_block_texts(blocks, "date"))
    section = last(_get_block_texts(blocks, "section"))
    lead, body = split_lead_and_body(
        drop_boilerplate(_get_block_texts(blocks, "paragraphs"), NEWSPAPER_BOILERPLATE)
    )
    return RecordExtraction(
        fields={
            "source": site,
            "news_type": section,
            "title": title,
            "subtitle": lead,
            "body": body,
            "thai_date": remove(date, "\n"),
        },
        required={"title": title, "section": section, "date": date, "paragraph": lead},
    )


def _parse_notice(blocks: Column, site: Column) -> RecordExtraction:
    rows = blocks["header"]
    header = {field: get_header_value(rows, field) for field in NOTICE_LABELS}
    rows_complete = forall(rows, lambda cells: size(cells) >= 2)
    return RecordExtraction(
        fields={
            **header,
            "source": strip(header["source"]),
            "body": first(_get_block_texts(blocks, "body")),
        },
        required={
            "text box": first(blocks["body"]),
            "header value": when(rows_complete, True),
        },
    )


def _parse_wire(blocks: Column, site: Column) -> RecordExtraction:
    title = first(_get_block_texts(blocks, "title"))
    dateline, body = split_lead_and_body(
        drop_boilerplate(_get_block_texts(blocks, "story"), WIRE_BOILERPLATE)
    )
    return RecordExtraction(
        fields={"title": title, "body": body, **split_dateline(dateline)},
        required={"title": title, "dateline": when(dateline.contains("--"), True)},
    )


# Insertion order determines the order of layouts in the daily snapshot.
LAYOUTS = {
    "wire": Layout(
        link_holders="h3",
        article_rules={
            "title": Rule("div#main-story h2"),
            "story": Rule("div#story-body div, div#story-body p", own_text=True),
        },
        read=_parse_wire,
    ),
    "blog": Layout(
        link_holders="h2.entry-title",
        article_rules={
            "title": Rule("h2.main-title"),
            "section": Rule("span.cat-links"),
            "tag": Rule("a", within="span.tags-links"),
            "time": Rule("time", attribute="datetime"),
            "paragraphs": Rule("div.entry-content p"),
        },
        read=_parse_blog,
    ),
    "newspaper": Layout(
        link_holders="h3.post_title",
        article_rules={
            "title": Rule("h1", within="div.section_6"),
            "section": Rule("div[class='col-sm-10 col-xs-5'] span"),
            "date": Rule("div.event_date"),
            "paragraphs": Rule("div.text-read p"),
        },
        read=_parse_newspaper,
    ),
    "exchange": Layout(
        link_holders="tbody td",
        link_label=DETAILS_LABEL,
        relative_links=True,
        article_rules={
            "header": Rule(
                "div", within="div[class='row col-md-offset-3 col-md-7'] div.row"
            ),
            "body": Rule("pre", within="div[class='col-md-offset-3 col-md-7']"),
        },
        read=_parse_notice,
    ),
}
