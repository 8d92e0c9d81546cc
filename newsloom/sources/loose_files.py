"""Read input delivered as a directory of UTF-8 files rather than as a table.

Each file becomes one row of the corresponding input table, with a hash of its path as the ID.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    xxhash64,
)

from newsloom.functions.arrays import bind
from newsloom.functions.text import url_host
from newsloom.sources.files import require_path

_URL_PATTERN = r"""(https?://[^\s"'<>]++)"""
_SAVED_FROM_PATTERN = rf"(?i)<!--\s*saved from url=\(\d{{4}}\){_URL_PATTERN}"
# Comments, scripts and the body may contain tags that refer to other pages.
_NON_HEAD_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|<body\b.*"


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved `.html` files as `pages`. url is `own_address`, falling back to the file URI."""
    url = coalesce(own_address(col("text")), "path")
    pages = _read_whole_files(spark, folder, "*.html").select("file_id", url, "text")
    return pages.toDF("page_id", "url", "html")


def read_saved_captures(
    spark: SparkSession, folder: str, kind: str = "article"
) -> DataFrame:
    """Read saved `.html` files as successful `captures` of the given `kind`, adding file_name.

    fetched_at is the file modification time. url and site are null if `own_address` finds no URL.
    """
    files = _read_whole_files(spark, folder, "*.html").withColumn(
        "url", own_address(col("text"))
    )
    return files.select(
        col("file_id").alias("capture_id"),
        url_host(col("url")).alias("site"),
        "url",
        lit(kind).alias("kind"),
        col("modificationTime").alias("fetched_at"),
        lit(200).alias("status"),
        col("text").alias("html"),
        col("path").alias("file_name"),
    )


def own_address(html: Column) -> Column:
    """Extract a page's own absolute URL from its HTML, or return null if none is declared.

    Prefer the browser's "saved from" comment, then the canonical link, then og:url.
    """

    def extract_head_url(head: Column) -> Column:
        canonical_url = _extract_tag_url(head, "link", "rel", "canonical", "href")
        og_url = _extract_tag_url(head, "meta", "property", "og:url", "content")
        return regexp_replace(coalesce(canonical_url, og_url), "&(?:amp|#0*38);", "&")

    head = regexp_replace(html, _NON_HEAD_PATTERN, "")
    return coalesce(
        _first_match(html, _SAVED_FROM_PATTERN), bind(head, extract_head_url)
    )


def _extract_tag_url(
    head: Column, tag: str, key: str, value: str, attribute: str
) -> Column:
    """Extract the first URL found in `attribute` of a `tag` whose `key` attribute is `value`."""
    equals = r"""\s*=\s*["']?\s*"""
    lookahead = rf"""(?=[^<>]*?\s{key}{equals}{value}["'\s/>])"""
    return _first_match(
        head, rf"(?i)<{tag}\b{lookahead}[^<>]*?\s{attribute}{equals}{_URL_PATTERN}"
    )


def _first_match(text: Column, pattern: str) -> Column:
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def read_config_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a category config file or directory as `category_configs`, adding file_name.

    A numeric file name is used as the config_id, so file names can control the ordering.
    """
    raw_files = _read_whole_files(spark, path, "*.json").select(
        "file_id", "path", "text"
    )
    files = raw_files.toDF("config_id", "file_name", "config_json")
    id_from_name = regexp_extract("file_name", r"/(-?\d+)\.json\z", 1).try_cast(
        "bigint"
    )
    return files.withColumn("config_id", coalesce(id_from_name, "config_id"))


def _read_whole_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    require_path(spark, folder, f"{pattern} files")
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    text = make_valid_utf8(col("content").cast("string")).alias("text")
    return files.select(
        xxhash64("path").alias("file_id"), "path", "modificationTime", text
    )
