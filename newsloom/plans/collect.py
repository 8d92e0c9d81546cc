"""Collection jobs that turn captured pages into article records, snapshots and index files.

Everything is written under one output folder:

    snapshots/      each day's numbered records, as JSON Lines
    index/articles/ each day's size-limited bulk-load files
    links/          each day's discovered links, as JSON Lines
    pages/          captures deduplicated to one page per URL and day
    quarantine/     invalid configuration files, pages and links, with the rejection reason
    manifests/      committed files of the date-partitioned tables; a day is complete once listed
    captures/       captures imported from crawl archives and saved pages
"""

import datetime as dt
import functools
import itertools
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from newsloom.functions.dates import Days, to_local_date
from newsloom.operators.crawl import frontier, links
from newsloom.operators.crawl.extract import ALL_LAYOUTS, parse_articles
from newsloom.operators.crawl.pages import PAGE_KEY, get_daily_pages
from newsloom.operators.joins import LookupTable, last_row_per_key
from newsloom.runtime import run_concurrently, materialize, repartition_if_needed
from newsloom.sources import bulk, warc
from newsloom.sources.configs import categories, find_invalid_configs
from newsloom.sources.files import generate_unique_name
from newsloom.sources.loose_files import read_config_files, read_saved_captures
from newsloom.sources.tables import Tables, write_and_read, write_quarantine
from newsloom.sources.versions import SNAPSHOTS, Draft, Manifest, Output, publish_days

_PAGES_SCHEMA = """url string, capture_id bigint, site string, kind string, fetched_at timestamp,
    n_chars int, n_fetches bigint, html string"""
_LINKS_SCHEMA = (
    "site string, link_no bigint, listing_url string, link_pos int, url string"
)

PAGES = Output("pages", _PAGES_SCHEMA)
LINKS = Output("links", _LINKS_SCHEMA, "json")
NUMBERED_REJECTS = Output(
    "quarantine/numbered_links",
    f"{_LINKS_SCHEMA}, reason string, capture_id bigint, detail string",
)
ARTICLE_INDEX = Output("index/articles", "value string", "text")
REJECTS = Output(
    "quarantine/daily_links",
    """site string, layout string, listing_url string, link_pos int, url string, reason string,
    capture_id bigint, detail string""",
    "json",
)

# Returns a job's listing pages, given the captures in its date range.
_ListingsProvider = Callable[[DataFrame], DataFrame]


def import_archives(
    spark: SparkSession,
    paths: Sequence[str],
    output: str,
    range_bytes: int = warc.RANGE_BYTES,
) -> DataFrame:
    """Import the fetches in the WARC files at `paths` into a new captures table, and return it.

    Rows are deduplicated by capture_id. Corrupt records are quarantined with their file and offset.
    """
    records = warc.read_archives(spark, paths, range_bytes=range_bytes)
    error_cols = ["file_name", "offset", "problem"]
    corrupt_records = records.filter(isnotnull("problem")).select(*error_cols, "url")
    fetches = records.filter(isnull("problem")).drop(*error_cols)
    duplicate_ids, _ = run_concurrently(
        spark,
        lambda: LookupTable(
            fetches.groupBy("capture_id").count().filter("count > 1").drop("count")
        ),
        lambda: write_quarantine(
            corrupt_records, f"{output}/quarantine/archive_records"
        ),
    )
    # Shuffle only the captures that have duplicates.
    unique = duplicate_ids.attach_sparse(fetches, ["capture_id"], "left_anti")
    duplicates = duplicate_ids.attach_sparse(fetches, ["capture_id"], "left_semi")
    captures = unique.unionByName(duplicates.dropDuplicates(["capture_id"]))
    return write_and_read(
        captures, f"{output}/captures/import={generate_unique_name()}"
    )


def import_saved_pages(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Import the `.html` files under `folder` into a new captures table, and return it.

    Files that do not declare their URL are quarantined, since they cannot be joined to any link.
    """
    pages = read_saved_captures(spark, folder)
    captures = pages.filter(isnotnull("url")).drop("file_name")
    stored = write_and_read(
        captures, f"{output}/captures/import={generate_unique_name()}"
    )
    # File names and IDs come from the directory listing, so no file is read twice.
    missing_url = pages.select("capture_id", "file_name").join(
        stored, "capture_id", "left_anti"
    )
    problem = lit("the page does not state its address").alias("problem")
    write_quarantine(
        missing_url.select("file_name", problem), f"{output}/quarantine/saved_pages"
    )
    return stored


class Collector:
    """Runs the collection jobs on `tables`. Where `days` is optional, None means all captured days.

    `configs` (a JSON file or a folder of them) overrides the category table. `archives` (paths of
    WARC files or folders) and `saved_pages` (a folder of HTML files) override the captures table.
    An index file exceeds `max_file_bytes` only if it contains a single document.
    """

    def __init__(
        self,
        tables: Tables,
        output: str,
        index: str = bulk.DEFAULT_INDEX,
        configs: str | None = None,
        archives: Sequence[str] = (),
        max_file_bytes: int = bulk.INDEX_FILE_BYTES,
        saved_pages: str | None = None,
    ) -> None:
        self._spark = tables.spark
        self._tables = tables
        self._config_files = configs and read_config_files(self._spark, configs)
        self._sites = tables.read("sites")
        self._output = output
        self._index = index
        self._max_file_bytes = max_file_bytes
        self._imported = (
            [import_archives(self._spark, archives, output)] if archives else []
        )
        if saved_pages:
            self._imported.append(import_saved_pages(self._spark, saved_pages, output))

    def collect(self, days: Days, as_of: dt.datetime | None = None) -> None:
        """Run the daily job: atomically overwrite the snapshots, index files and rejects of `days`.

        If `as_of` is set, only captures fetched before it are used, so a run is reproducible even
        while the crawler is still running.
        """
        discovered_links, pages = self._discover(
            self._daily_listings, days, as_of=as_of
        )
        resolved = pages.resolve(discovered_links)
        draft = Draft(self.manifest())

        def write_snapshots_and_index() -> None:
            numbered = resolved.snapshot_links()
            deduplicated = resolved.with_records(
                last_row_per_key(numbered, PAGE_KEY, ["doc_no"])
            )
            entries = deduplicated.select("run_date", bulk.article_entry(self._index))
            file_no = bulk.file_no(self._max_file_bytes)
            run_concurrently(
                self._spark,
                lambda: draft.write_days(
                    SNAPSHOTS, resolved.with_records(numbered), days
                ),
                lambda: draft.write_days(ARTICLE_INDEX, entries, days, file_no=file_no),
            )

        rejected = resolved.rejected()
        run_concurrently(
            self._spark,
            write_snapshots_and_index,
            lambda: draft.write_days(REJECTS, rejected, days),
        )
        draft.commit()

    def manifest(self) -> Manifest:
        """Load the current manifest of the daily outputs. Later runs do not affect its reads."""
        return Manifest.load(self._spark, self._output)

    def snapshots(self, days: Days | None = None) -> DataFrame:
        return self.manifest().read(SNAPSHOTS, days)

    def collect_each(self, days: Iterable[dt.date], days_per_pass: int = 7) -> None:
        """Run `collect` for arbitrary days, batching consecutive ones to share capture scans."""
        indexed_days = enumerate(sorted(set(days)))
        for _, consecutive in itertools.groupby(
            indexed_days, lambda pair: pair[1].toordinal() - pair[0]
        ):
            for batch in itertools.batched(
                [day for _, day in consecutive], days_per_pass
            ):
                self.collect(Days(batch[0], batch[-1]))

    def backfill(
        self, days: Iterable[dt.date], days_per_pass: int = 7
    ) -> list[dt.date]:
        """Collect the incomplete dates in `days`, and return them.

        An interruption loses at most the current pass; the next call overwrites its partial output.
        """
        pending = sorted(set(days).difference(self.manifest().days(ARTICLE_INDEX)))
        self.collect_each(pending, days_per_pass)
        return pending

    def captured_days(self) -> list[dt.date]:
        """Return the sorted local dates that have at least one capture."""
        days = self._captures(None).select(to_local_date("fetched_at")).distinct()
        return sorted(day for (day,) in days.collect())

    def category_feed(
        self, layout: str, pages: range, since: dt.date, days: Days | None = None
    ) -> DataFrame:
        """Return the records on blog or newspaper listing `pages` published on or after `since`."""

        def get_listings(_: DataFrame) -> DataFrame:
            return frontier.build_category_pages(
                self.categories(), self._sites, {layout: pages}
            )

        return self._feed(layout, layout, get_listings, days).filter(
            col("news_date") >= since
        )

    def exchange_feed(self, days: Days | None = None) -> DataFrame:
        """Return the notices on each exchange site's daily listing."""
        return self._feed(
            "exchange",
            "exchange",
            lambda _: frontier.build_today_pages(self._sites),
            days,
        )

    def search_feed(self, searches: DataFrame, days: Days | None = None) -> DataFrame:
        """Return the notices on all result pages of `searches`, a table like `notice_searches`."""

        def get_listings(captures: DataFrame) -> DataFrame:
            return frontier.expand_search_pages(searches, captures).join(
                self._sites, "site"
            )

        return self._feed("search", "exchange", get_listings, days)

    def wire_feed(self, days: Days) -> DataFrame:
        """Return the stories on each wire site's paginated listings for `days`."""
        return self._feed(
            "wire",
            "wire",
            lambda captures: links.get_wire_listings(captures, self._sites),
            days,
        )

    def categories(self) -> DataFrame:
        """Return the configured categories and quarantine invalid configuration files."""
        configs = self._config_files or self._tables.read("category_configs")
        write_quarantine(
            find_invalid_configs(configs), f"{self._output}/quarantine/configs"
        )
        return categories(configs)

    def extract(self, layout: str) -> DataFrame:
        """Parse each article capture of `layout` into a record, quarantining unparseable pages."""
        pages = materialize(
            parse_articles(
                repartition_if_needed(self._captures(None)), self._sites, [layout]
            )
        )
        invalid_pages = pages.filter(col("missing").isNotNull())
        write_quarantine(
            invalid_pages.select("capture_id", "site", "url", "missing"),
            f"{self._output}/quarantine/{layout}_pages",
        )
        return pages.filter(col("missing").isNull()).drop("missing", "layout")

    def store_pages(self, days: Days | None = None) -> DataFrame:
        """Write one page per URL and day, and read the table back."""
        pages = get_daily_pages(self._captures(days))
        return publish_days(self._output, PAGES, pages, days).read(PAGES, days)

    def export_links(self, days: Days | None = None) -> DataFrame:
        """Write the links, numbered per site and day, as JSON and read them back."""
        discovered_links, _ = self._discover(self._daily_listings, days)
        numbered = links.number_links(discovered_links)
        return publish_days(self._output, LINKS, numbered, days, regroup=False).read(
            LINKS, days
        )

    def report_rejects(self, days: Days | None = None) -> DataFrame:
        """Write the links from `export_links` that produce no record, and read them back."""
        discovered_links, pages = self._discover(self._daily_listings, days)
        rejected = pages.resolve(links.number_links(discovered_links)).rejected()
        manifest = publish_days(self._output, NUMBERED_REJECTS, rejected, days)
        return manifest.read(NUMBERED_REJECTS, days)

    def _captures(self, days: Days | None) -> DataFrame:
        sources = self._imported or [self._tables.read("captures")]
        captures = functools.reduce(DataFrame.unionByName, sources)
        return captures.filter(days.cover(col("fetched_at"))) if days else captures

    def _daily_listings(self, captures: DataFrame) -> DataFrame:
        return links.get_daily_listings(captures, self._sites, self.categories())

    def _discover(
        self,
        get_listings: _ListingsProvider,
        days: Days | None,
        layouts: Collection[str] = ALL_LAYOUTS,
        as_of: dt.datetime | None = None,
    ) -> tuple[DataFrame, links.DailyPages]:
        """Return the links on the listing pages and the candidate pages to resolve them against."""
        captures = self._captures(days)
        if as_of:
            captures = captures.filter(col("fetched_at") < as_of)
        listings, pages = run_concurrently(
            self._spark,
            lambda: get_listings(captures),
            lambda: links.DailyPages(captures, layouts),
        )
        return pages.links_on(listings), pages

    def _feed(
        self, job: str, layout: str, get_listings: _ListingsProvider, days: Days | None
    ) -> DataFrame:
        discovered_links, pages = self._discover(get_listings, days, [layout])
        resolved = pages.resolve(discovered_links)
        self._quarantine_links(resolved, job, days)
        return resolved.accepted()

    def _quarantine_links(
        self, resolved: links.ResolvedLinks, job: str, days: Days | None
    ) -> None:
        rejected = resolved.rejected()
        quarantine = Output.like(f"quarantine/{job}_links", rejected, "json")
        publish_days(self._output, quarantine, rejected, days)
