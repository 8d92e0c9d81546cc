"""Command-line interface: `python -m newsloom --tables DIR --output DIR <job> ...`."""

import argparse
import datetime as dt
import functools
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from newsloom.functions.dates import Days
from newsloom.operators.crawl.extract import parse_generic_pages
from newsloom.operators.crawl.frontier import DAILY_PAGE_RANGES
from newsloom.operators.language import translate
from newsloom.operators.language.annotate import Annotator
from newsloom.operators.records import with_null_placeholders
from newsloom.plans import annotate, archive, publish, releases, train
from newsloom.plans.collect import ARTICLE_INDEX, Collector, import_archives
from newsloom.plans.index_feed import IndexFeed
from newsloom.plans.loading import (
    SEGMENTER,
    load_annotator,
    load_current_articles,
    load_records,
    model_folders,
)
from newsloom.queries import annotation, collection, insights, text
from newsloom.queries import archive as archive_reports
from newsloom.schemas import ENTITY_KINDS, RECORD_FIELDS, TASKS
from newsloom.session import build_session
from newsloom.sources import legacy, warc
from newsloom.sources.bulk import DEFAULT_INDEX, INDEX_FILE_BYTES, MAX_FILE_BYTES
from newsloom.sources.loose_files import read_page_files
from newsloom.sources.tables import Tables
from newsloom.sources.versions import Manifest, Output, publish_days
from newsloom.streaming import articles, captures

STREAMS = {
    "extract": captures.ExtractArticles,
    "new-links": captures.NewLinks,
    "fetch-match": captures.LinkFetchMatch,
    "sessions": captures.CrawlSessions,
    "annotate": articles.AnnotateArticles,
    "upsert": articles.UpsertArticles,
    "entity-windows": articles.EntityWindows,
    "alerts": articles.SearchAlerts,
}
MODELS = {
    "annotator": train.annotator,
    "segmenter": train.word_segmenter,
    "boundaries": train.boundary_model,
    "networks": train.tagger_networks,
    "pos": train.pos_tagger,
    "entities": train.entity_taggers,
    "discourse": train.discourse_splitter,
    "parser": train.dependency_parser,
    "sentiment": functools.partial(train.text_classifier, label="sentiment"),
    "intent": functools.partial(train.text_classifier, label="intent"),
    "company-sentiment": train.company_sentiment,
    "company-names": train.company_names,
    "topics": train.topic_model,
    "vectors": train.word_vectors,
}
INDEXES = {"articles": ARTICLE_INDEX, "annotated": annotate.ANNOTATED_INDEX}
REPORTS = {
    name: function
    for module in (collection, archive_reports, text, annotation, insights)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _build_collector(tables: Tables, options: argparse.Namespace) -> Collector:
    return Collector(
        tables, options.output, **_input_options(options), **_index_options(options)
    )


def _input_options(options: argparse.Namespace) -> dict:
    return {
        name: getattr(options, name) for name in ("configs", "archives", "saved_pages")
    }


def _index_options(options: argparse.Namespace) -> dict:
    return {"index": options.index, "max_file_bytes": options.index_file_bytes}


def _build_annotator(
    tables: Tables, options: argparse.Namespace, tasks: Sequence[str] = TASKS
) -> Annotator:
    folders = (model_folders(options.models) if options.models else {}) | dict(
        options.model
    )
    return load_annotator(tables, tasks, folders, options.word_list)


def _collect(tables: Tables, options: argparse.Namespace) -> None:
    """Build snapshots and index files from the captures in a date range."""
    _build_collector(tables, options).collect(options.days, options.as_of)


def _backfill(tables: Tables, options: argparse.Namespace) -> None:
    """Backfill the incomplete days in a date range."""
    _build_collector(tables, options).backfill(options.days)


def _feed(tables: Tables, options: argparse.Namespace) -> None:
    """Collect the feed for one site type, or for the requests in notice_searches."""
    collector = _build_collector(tables, options)
    name = options.name
    days = options.days
    if name in DAILY_PAGE_RANGES:
        pages = range(*options.pages) if options.pages else DAILY_PAGE_RANGES[name]
        records = collector.category_feed(
            name, pages, options.since or days.first, days
        )
    elif name == "search":
        records = collector.search_feed(tables.read("notice_searches"), days)
    elif name == "exchange":
        records = collector.exchange_feed(days)
    else:
        records = collector.wire_feed(days)
    publish_days(
        options.output, Output.like(f"feeds/{name}", records, "json"), records, days
    )


def _links(tables: Tables, options: argparse.Namespace) -> None:
    """Export the links discovered in a date range and report those that yield no article."""
    collector = _build_collector(tables, options)
    collector.export_links(options.days)
    collector.report_rejects(options.days)


def _annotate(tables: Tables, options: argparse.Namespace) -> None:
    """Annotate the snapshots in a date range and write their index files."""
    annotator = _build_annotator(tables, options)
    kwargs = _index_options(options)
    annotate.annotate_snapshots(
        tables.spark, annotator, options.output, options.days, **kwargs
    )


def _daily(tables: Tables, options: argparse.Namespace) -> None:
    """Collect and annotate the articles in a date range."""
    annotator = _build_annotator(tables, options)
    kwargs = _input_options(options) | _index_options(options)
    annotate.run_daily_jobs(tables, annotator, options.output, options.days, **kwargs)


def _outline(tables: Tables, options: argparse.Namespace) -> None:
    """Write the tokens, POS tags and entities of the whole archive by run date."""
    annotate.outline_archive(
        load_records(tables), _build_annotator(tables, options), options.output
    )


def _plain_pages(tables: Tables, options: argparse.Namespace) -> None:
    """Write the title, lead and body of the saved HTML files in a directory."""
    pages = read_page_files(tables.spark, options.files)
    parse_generic_pages(pages).write.parquet(f"{options.output}/plain_pages")


def _translate(tables: Tables, options: argparse.Namespace) -> None:
    """Translate the current articles with a model or a phrase table."""
    if options.loader:
        translator = translate.make_model_translator(
            pkgutil.resolve_name(options.loader)
        )
    else:
        phrases = tables.spark.read.csv(
            options.phrases, translate.PHRASE_TABLE_SCHEMA, "\t", quote=""
        )
        translator = translate.make_phrase_translator(phrases)
    translated = insights.news_translation(tables.spark, tables.folder, translator)
    translated.write.parquet(f"{options.output}/translations")


def _entities(tables: Tables, options: argparse.Namespace) -> None:
    """Write the entities for a date range, collecting any incomplete days first."""
    collector = _build_collector(tables, options)
    annotator = _build_annotator(tables, options, ENTITY_KINDS)
    annotate.collect_entities(
        tables, options.output, options.days, collector, annotator
    )


def _update(tables: Tables, options: argparse.Namespace) -> None:
    """Merge the archive into the current-article table and annotate the changed articles."""
    article_table = archive.ArticleTable(
        tables.spark, f"{options.output}/current/articles"
    )
    article_table.merge(load_records(tables))
    annotator = _build_annotator(tables, options, ENTITY_KINDS)
    path = f"{options.output}/current/annotations"
    annotate.AnnotationTable(tables.spark, path, annotator).update(article_table.read())


def _import_legacy(tables: Tables, options: argparse.Namespace) -> None:
    """Migrate daily files from the legacy format."""
    if options.files:
        files = legacy.read_files(tables.spark, options.files)
    else:
        files = legacy.split_into_chunks(tables.read("legacy_snapshots"))
    archive.import_legacy_files(files, options.output)


def _import_archives(tables: Tables, options: argparse.Namespace) -> None:
    """Load crawl archives (WARC) into a table of captures."""
    import_archives(tables.spark, options.paths, options.output)


def _export_archives(tables: Tables, options: argparse.Namespace) -> None:
    """Write the captures as crawl archives (WARC)."""
    warc.write_archives(
        tables.read("captures"), f"{options.output}/archives", options.gzip
    )


def _release(tables: Tables, options: argparse.Namespace) -> None:
    """Publish the archive as a new version, with a change set for the search index."""
    output = f"{options.output}/releases"
    version = releases.publish(
        load_records(tables), output, options.index, options.max_file_bytes
    )
    print(*version.folders(releases.CHANGES))


def _changes(tables: Tables, options: argparse.Namespace) -> None:
    """Write search index updates after daily runs and list pending directories in load order."""
    feed = IndexFeed(tables.spark, options.output, INDEXES[options.name], options.feed)
    if not options.loaded:
        feed.deliver(options.max_file_bytes)
    for folder in options.loaded:
        feed.acknowledge(folder)
    for folder in feed.pending():
        print(folder)


def _unused(tables: Tables, options: argparse.Namespace) -> None:
    """List obsolete version directories, for use by a retention policy."""
    for output in options.output, f"{options.output}/releases":
        for folder in Manifest.load(tables.spark, output).unused_folders():
            print(folder)


def _export(tables: Tables, options: argparse.Namespace) -> None:
    """Write the archive's current articles as search or API documents."""
    current = load_current_articles(tables, *RECORD_FIELDS)
    if options.name == "api":
        segmenter = _build_annotator(tables, options, tasks=()).segmenter
        publish.export_api_documents(current, segmenter, options.output)
    elif options.name == "annotated":
        annotator = _build_annotator(tables, options)
        publish.export_annotated(
            current, annotator, options.output, **_index_options(options)
        )
    else:
        documents = with_null_placeholders(current) if options.null_text else current
        publish.export_articles(documents, options.output, **_index_options(options))


def _stream(tables: Tables, options: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that land in a directory."""
    job = STREAMS[options.name](tables, f"{options.output}/streams/{options.name}")
    if options.follow:
        job.start(options.inbox).awaitTermination()
    else:
        job.catch_up(options.inbox)


def _train(tables: Tables, options: argparse.Namespace) -> None:
    """Train a model and save it with its metrics and predictions."""
    model_dir = f"{options.output}/models/{options.name}"
    job = MODELS[options.name]
    if options.name == "networks" and options.vectors:
        job = functools.partial(
            job, start_from=tables.spark.read.parquet(options.vectors)
        )
    job(tables, model_dir).write.parquet(f"{model_dir}/predictions")


def _report(tables: Tables, options: argparse.Namespace) -> None:
    """Write one of the built-in reports as Parquet."""
    report = REPORTS[options.name](tables.spark, tables.folder)
    report.write.parquet(f"{options.output}/reports/{options.name}")


def day_range(written: str) -> Days:
    """Parse a date (2020-03-02) or an inclusive date range (2020-02-28..2020-03-03)."""
    first, _, last = written.partition("..")
    return Days(dt.date.fromisoformat(first), dt.date.fromisoformat(last or first))


def instant(written: str) -> dt.datetime:
    """Parse an ISO timestamp with a required UTC offset, such as 2020-03-02T18:00+07:00."""
    timestamp = dt.datetime.fromisoformat(written)
    if timestamp.tzinfo is None:
        raise argparse.ArgumentTypeError("the time needs an offset, such as +07:00")
    return timestamp


def model_folder(written: str) -> tuple[str, str]:
    """Parse a NAME=FOLDER argument, such as org=/models/org."""
    name, _, folder = written.partition("=")
    if name not in (SEGMENTER, *TASKS) or not folder:
        raise argparse.ArgumentTypeError(
            f"expected {'|'.join((SEGMENTER, *TASKS))}=FOLDER"
        )
    return name, folder


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "newsloom", description="Collect and annotate news on Spark."
    )
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="folder below which jobs write")
    parser.add_argument(
        "--index", default=DEFAULT_INDEX, help="name of the search index"
    )
    parser.add_argument(
        "--index-file-bytes",
        type=int,
        default=INDEX_FILE_BYTES,
        help="the largest bulk-load file of the daily jobs and the exports",
    )
    inputs = parser.add_argument_group("inputs that replace tables")
    inputs.add_argument(
        "--configs", help="a JSON file of categories by site, or a folder of them"
    )
    inputs.add_argument(
        "--archives",
        action="append",
        default=[],
        help="a WARC file or folder; may be repeated",
    )
    inputs.add_argument(
        "--saved-pages", help="a folder of .html files that state their address"
    )
    inputs.add_argument("--word-list", help="a text file with one term per line")
    inputs.add_argument(
        "--models", help="a folder with a subfolder for each of the six models"
    )
    inputs.add_argument(
        "--model",
        type=model_folder,
        action="append",
        default=[],
        metavar="NAME=FOLDER",
        help="the folder of the segmenter or of one task's tagger; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str,
        handler: Callable,
        choices: Sequence[str] = (),
        has_days: bool = False,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument("name", choices=choices)
        if has_days:
            subparser.add_argument("days", type=day_range, help="a day, or FIRST..LAST")
        return subparser

    collect = add_job("collect", _collect, has_days=True)
    collect.add_argument(
        "--as-of", type=instant, help="use only what was fetched before this time"
    )
    add_job("backfill", _backfill, has_days=True)
    add_job("annotate", _annotate, has_days=True)
    add_job("daily", _daily, has_days=True)
    add_job("entities", _entities, has_days=True)
    add_job("links", _links, has_days=True)
    feed = add_job(
        "feed", _feed, [*DAILY_PAGE_RANGES, "exchange", "search", "wire"], has_days=True
    )
    feed.add_argument("--pages", type=int, nargs=2, metavar=("FROM", "BEFORE"))
    feed.add_argument(
        "--since", type=dt.date.fromisoformat, help="earliest date of publication"
    )
    add_job("update", _update)
    add_job("outline", _outline)
    add_job("plain-pages", _plain_pages).add_argument(
        "files", help="folder of .html files"
    )
    backend_group = add_job("translate", _translate).add_mutually_exclusive_group(
        required=True
    )
    backend_group.add_argument(
        "--loader", help="package.module:function that returns the model"
    )
    backend_group.add_argument(
        "--phrases", help="lines of a phrase, a tab and its translation"
    )
    migration = add_job("import-legacy", _import_legacy)
    migration.add_argument(
        "--files", help="read this folder instead of legacy_snapshots"
    )
    add_job("import-archives", _import_archives).add_argument(
        "paths", nargs="+", help="or folders"
    )
    add_job("export-archives", _export_archives).add_argument(
        "--gzip", action="store_true"
    )
    add_job("release", _release).add_argument(
        "--max-file-bytes", type=int, default=MAX_FILE_BYTES
    )
    changes = add_job("changes", _changes, list(INDEXES))
    changes.add_argument(
        "--feed", help="a name for this server's feed, if there are several"
    )
    changes.add_argument("--max-file-bytes", type=int, default=MAX_FILE_BYTES)
    changes.add_argument(
        "--loaded", nargs="+", default=[], help="only tick these folders off"
    )
    add_job("unused", _unused)
    export = add_job("export", _export, ["articles", "annotated", "api"])
    export.add_argument(
        "--null-text", action="store_true", help='articles: "None" for no text'
    )
    stream = add_job("stream", _stream, list(STREAMS))
    stream.add_argument("inbox", help="folder in which the files land")
    stream.add_argument(
        "--follow", action="store_true", help="keep waiting for new files"
    )
    training = add_job("train", _train, list(MODELS))
    training.add_argument(
        "--vectors", help="networks: start from this table of word and vec"
    )
    add_job("report", _report, list(REPORTS))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("newsloom").setLevel(logging.INFO)
    options.run(Tables(build_session(), options.tables), options)
