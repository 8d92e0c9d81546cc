"""Reference implementation of the collection stage, looping over sites, days and pages."""

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq

from tests.support import dom
from tests.support.language import strip, parse_thai_date

LOCAL_ZONE = dt.timezone(dt.timedelta(hours=7))
EMPTY_RECORD = dict.fromkeys(
    "source news_type title subtitle body news_date tag".split()
)
TODAY_PATH = "/set/todaynews.do?period=all&language=th&country=TH"


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def fetch_order(capture):
    return capture["fetched_at"], capture["capture_id"]


def blog_record(page, site):
    texts = [p.text() for p in page.below(page.all("div", "entry-content"), "p")]
    try:
        published_at = dt.datetime.fromisoformat(
            page.all("time")[0].attributes.get("datetime", "")
        )
    except ValueError:
        published_at = None
    return {
        "source": site,
        "title": strip(page.all("h2", "main-title")[0].text()),
        "news_type": strip(
            page.all("span", "cat-links")[0].text().replace("Breaking News,", "")
        ),
        "tag": strip(page.all("span", "tags-links")[0].all("a")[0].text()),
        "subtitle": strip(texts[0].replace(f"{site}>>", "")),
        "body": strip("\n".join(texts[1:])),
        "published_at": published_at,
        "news_date": published_at and published_at.astimezone(LOCAL_ZONE).date(),
    }


def newspaper_record(page, site):
    texts = [p.text() for p in page.below(page.all("div", "text-read"), "p")]
    texts = [text for text in texts if text and "ไม่พลาดข่าวสำคัญ" not in text]
    breadcrumbs = page.below(page.all("div", exact_class="col-sm-10 col-xs-5"), "span")
    return {
        "source": site,
        "title": strip(page.all("div", "section_6")[0].all("h1")[0].text()),
        "news_type": strip(breadcrumbs[-1].text()),
        "subtitle": strip(texts[0]),
        "body": strip("\n".join(texts[1:])),
        "news_date": parse_thai_date(
            page.all("div", "event_date")[0].text().replace("\n", "")
        ),
    }


def header_rows(page):
    headers = page.all("div", exact_class="row col-md-offset-3 col-md-7")
    return page.below(headers, "div", has_class="row")


def notice_record(page, site):
    fields = {
        "วันที่": "news_date",
        "หัวข้อข่าว": "title",
        "หลักทรัพย์": "tag",
        "แหล่งข่าว": "source",
    }
    pre_nodes = page.all("div", exact_class="col-md-offset-3 col-md-7")[0].all("pre")
    record = {"body": strip(pre_nodes[0].text()) if pre_nodes else None}
    for row in header_rows(page):
        label, value = (strip(row.all("div")[cell].text()) for cell in (0, 1))
        for field in [field for keyword, field in fields.items() if keyword in label][
            :1
        ]:
            record[field] = parse_thai_date(value) if field == "news_date" else value
    return record


def wire_record(page, site):
    blocks = page.below(page.all("div", id="story-body"), "div p")
    texts = [block.text(skipping=("div", "p")) for block in blocks]
    texts = [text for text in texts if text and "ดูรูปทั้งหมด" not in text]
    dateline_parts = [part.split() for part in texts[0].split("--")]
    return {
        "title": strip(page.below(page.all("div", id="main-story"), "h2")[0].text()),
        "news_type": "".join(dateline_parts[0][:1]),
        "source": " ".join(dateline_parts[0][1:]),
        "news_date": parse_thai_date(" ".join(dateline_parts[1][1:4])),
        "body": strip("\n".join(texts[1:])),
    }


RECORD_PARSERS = {
    "wire": wire_record,
    "blog": blog_record,
    "newspaper": newspaper_record,
    "exchange": notice_record,
}


def extract_page_links(page, layout, site):
    containers = {
        "blog": page.all("h2", "entry-title"),
        "newspaper": page.all("h3", "post_title"),
        "wire": page.all("h3"),
        "exchange": page.below(page.all("tbody"), "td"),
    }
    anchors = [
        a
        for node in containers[layout]
        for a in node.all("a")[:1]
        if "href" in a.attributes
    ]
    if layout != "exchange":
        return [a.attributes["href"] for a in anchors]
    return [
        f"https://{site}{a.attributes['href']}"
        for a in anchors
        if a.text() == "รายละเอียด"
    ]


def extract_page_record(page, layout, site):
    try:
        return EMPTY_RECORD | RECORD_PARSERS[layout](page, site)
    except IndexError:
        return None


def next_url(capture):
    anchors = [
        a
        for div in capture["tree"].all("div", "more-news")[:1]
        for a in div.all("a")[:1]
    ]
    if anchors and "href" in anchors[0].attributes:
        return f"https://{capture['site']}{anchors[0].attributes['href']}"
    return None


class Crawl:
    """Captures loaded from a data directory, each with its DOM tree, links and parsed record."""

    def __init__(self, data_dir):
        self.layouts = {
            row["site"]: row["layout"] for row in read_rows(data_dir, "sites")
        }
        captures_by_id = {
            row["capture_id"]: row for row in read_rows(data_dir, "captures")
        }
        self.captures = [
            self._read(capture)
            for capture in sorted(captures_by_id.values(), key=fetch_order)
        ]
        self.good = [capture for capture in self.captures if capture["tree"]]
        self.pages = {
            (capture["url"], capture["run_date"]): capture for capture in self.good
        }
        self.days = sorted({capture["run_date"] for capture in self.captures})
        self.active = {
            (capture["site"], capture["run_date"]) for capture in self.captures
        }
        self.categories = defaultdict(dict)
        for config in sorted(
            read_rows(data_dir, "category_configs"), key=lambda c: c["config_id"]
        ):
            try:
                for site, categories in json.loads(config["config_json"] or "").items():
                    self.categories[site].update(dict.fromkeys(categories))
            except ValueError:
                continue

    def _read(self, capture):
        layout = self.layouts.get(capture["site"])
        site = capture["site"]
        is_successful = capture["status"] == 200 and capture["html"] is not None
        tree = dom.parse(capture["html"]) if is_successful else None
        links, record = [], None
        if tree and layout in RECORD_PARSERS and capture["kind"] == "listing":
            links = extract_page_links(tree, layout, site)
        elif tree and layout in RECORD_PARSERS:
            record = extract_page_record(tree, layout, site)
        day = capture["fetched_at"].astimezone(LOCAL_ZONE).date()
        return capture | dict(
            layout=layout, run_date=day, tree=tree, links=links, record=record
        )

    def sites(self, layout):
        return sorted(
            site for site, site_layout in self.layouts.items() if site_layout == layout
        )

    def walk(self, site, day):
        url = f"https://{site}/stock-latest/{day}"
        visited = []
        while (
            (site, day) in self.active
            and url
            and str(day) in url
            and url not in visited
        ):
            page = self.pages.get((url, day))
            next_page_url = page and next_url(page)
            yield dict(
                step=len(visited), url=url, captured=bool(page), next_url=next_page_url
            )
            visited.append(url)
            url = next_page_url

    def listing_urls(self, site, day):
        layout = self.layouts[site]
        categories = self.categories[site]
        if layout == "blog":
            return [
                f"https://{site}/archives/category/{c}/page/{n}"
                for c in categories
                for n in "123"
            ]
        if layout == "newspaper":
            return [f"http://{site}/{c}/list/{n}" for c in categories for n in "1234"]
        if layout == "wire":
            return [visit["url"] for visit in self.walk(site, day)]
        return [f"https://{site}{TODAY_PATH}"]

    def links_on(self, site, day, listing_url):
        """Yield a listing's links for `day`, parsing each linked page with the layout of `site`."""
        layout = self.layouts.get(site)
        listing = self.pages.get((listing_url, day))
        is_parseable = listing and layout in RECORD_PARSERS
        urls = (
            extract_page_links(listing["tree"], layout, listing["site"])
            if is_parseable
            else []
        )
        for position, url in enumerate(urls):
            page = self.pages.get((url, day), {})
            record = (
                page and extract_page_record(page["tree"], layout, page["site"]) or {}
            )
            link = dict(
                run_date=day, listing_url=listing_url, link_pos=position, url=url
            )
            metadata = dict(
                site=site, capture_id=page.get("capture_id"), has_record=bool(record)
            )
            yield link | metadata | record

    def links(self, layouts=tuple(RECORD_PARSERS), days=None):
        """Yield the links for the given layouts and days (all by default) in snapshot order."""
        for day in days or self.days:
            for layout in layouts:
                for site in self.sites(layout):
                    site_links = [
                        link | dict(layout=layout, step=step)
                        for step, listing_url in enumerate(self.listing_urls(site, day))
                        for link in self.links_on(site, day, listing_url)
                    ]
                    yield from (
                        link | dict(link_no=i) for i, link in enumerate(site_links)
                    )

    def snapshot(self, day):
        valid_links = [
            link
            for link in self.links(days=[day])
            if link["has_record"]
            and (link["layout"] in ("wire", "exchange") or link["news_date"] == day)
        ]
        return [link | dict(doc_no=i) for i, link in enumerate(valid_links)]

    def result_pages(self, frontier):
        for search in frontier:
            for day in self.days:
                if page := self.pages.get((search["url"], day)):
                    paginators = page["tree"].all(
                        "nav", exact_class="pagination-set text-center"
                    )
                    is_paginated = paginators and "currentpage=0" in search["url"]
                    n_pages = 1 + (len(paginators[0].all("li")) if is_paginated else 0)
                    for page_no in range(n_pages):
                        url = search["url"].replace(
                            "currentpage=0", f"currentpage={page_no}"
                        )
                        yield search | dict(
                            run_date=day, page_no=page_no, url=url, n_pages=n_pages
                        )
