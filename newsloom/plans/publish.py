"""Jobs that publish current articles as search index files and API documents.

Each job publishes a new version of its export under the output folder and reads it back. Until the
job commits, readers of the manifest see the complete previous export.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format, when

from newsloom.functions.text import paragraphs
from newsloom.functions.tokens import fold_numbers
from newsloom.operators.language.annotate import Annotator
from newsloom.operators.language.segment import Segmenter
from newsloom.sources import bulk
from newsloom.sources.versions import Draft, Manifest, Output

NUMBER_PLACEHOLDER = "<number>"

_API_DOCUMENT_SCHEMA = """url string, source string, date_key int, company string, news_type string,
    paragraphs array<string>, tokenized array<string>, cln_tokenized array<string>"""

ARTICLE_EXPORT = Output("export/articles", "value string", "text", is_dated=False)
ANNOTATED_EXPORT = Output("export/annotated", "value string", "text", is_dated=False)
API_EXPORT = Output("export/api", _API_DOCUMENT_SCHEMA, "json", is_dated=False)


def export_articles(
    articles: DataFrame,
    output: str,
    index: str = bulk.DEFAULT_INDEX,
    max_file_bytes: int = bulk.INDEX_FILE_BYTES,
) -> DataFrame:
    """Write one search document per article. `articles` must have one row per URL."""
    entries = articles.select(bulk.article_entry(index))
    folders = _publish_entries(entries, output, ARTICLE_EXPORT, max_file_bytes)
    return bulk.read_bulk_files(articles.sparkSession, folders)


def export_annotated(
    articles: DataFrame,
    annotator: Annotator,
    output: str,
    index: str = bulk.DEFAULT_INDEX,
    max_file_bytes: int = bulk.INDEX_FILE_BYTES,
) -> DataFrame:
    """Write annotated search documents with the same IDs as `export_articles`."""
    entries = annotator.annotate(articles).select(bulk.annotated_entry(index))
    folders = _publish_entries(entries, output, ANNOTATED_EXPORT, max_file_bytes)
    return bulk.read_bulk_files(
        articles.sparkSession, folders, bulk.ANNOTATED_FIELD_MAPPING
    )


def _publish_entries(
    entries: DataFrame, output: str, export: Output, max_bytes: int
) -> list[str]:
    draft = Draft(Manifest.load(entries.sparkSession, output))
    bulk.write_packed(entries, draft.replace(export), max_bytes)
    return draft.commit().folders(export)


def export_api_documents(
    articles: DataFrame, segmenter: Segmenter, output: str
) -> DataFrame:
    """Write each article as JSON with its company, paragraphs, tokens and number-masked tokens."""
    draft = Draft(Manifest.load(articles.sparkSession, output))
    tokens = col("tokens")
    segmenter.segment(articles).select(
        "url",
        "source",
        date_format("news_date", "yyyyMMdd").cast("int").alias("date_key"),
        col("tag").alias("company"),
        "news_type",
        when(tokens.isNotNull(), paragraphs("body")).alias("paragraphs"),
        tokens.alias("tokenized"),
        fold_numbers(tokens, NUMBER_PLACEHOLDER)["token"].alias("cln_tokenized"),
    ).write.json(draft.replace(API_EXPORT), ignoreNullFields=False)
    return draft.commit().read(API_EXPORT)
