"""Cleaning, deduplication, auditing and revision history for stored article records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    nullif,
    posexplode,
    regexp_like,
    struct,
    when,
)

from newsloom.functions.dates import (
    calendar_date,
    parse_epoch_millis,
    parse_iso_timestamp,
    to_local_date,
)
from newsloom.functions.text import digest, strip
from newsloom.operators.crawl.links import DAY_FILTERED_LAYOUTS, published_on_run_date
from newsloom.operators.joins import LookupTable, last_row_per_key
from newsloom.operators.ordering import sort_into_range_partitions
from newsloom.schemas import RECORD_FIELDS, STRIPPED_FIELDS

# Null placeholder used by legacy snapshots.
NULL_TEXT = "None"

VERSION_ORDER = ("run_date", "article_id")


def clean_records(raw_records: DataFrame) -> DataFrame:
    """Trim text, convert "None" to null, and replace date_text with news_date and published_at."""
    date_text = col("date_text")
    published_at = coalesce(
        parse_epoch_millis(date_text), parse_iso_timestamp(date_text)
    )
    null_pattern = lit(rf"^\p{{IsWhite_Space}}*+{NULL_TEXT}\p{{IsWhite_Space}}*+\z")
    return raw_records.withColumns(
        {
            **{
                name: when(~regexp_like(name, null_pattern), strip(name))
                for name in STRIPPED_FIELDS
            },
            "source": nullif("source", lit(NULL_TEXT)),
            "news_date": coalesce(
                to_local_date(published_at), calendar_date(date_text)
            ),
            "published_at": published_at,
        }
    ).drop("date_text")


def with_null_placeholders(records: DataFrame) -> DataFrame:
    """Fill null text fields with "None" for readers that expect the legacy snapshot format."""
    return records.fillna(NULL_TEXT, list(STRIPPED_FIELDS))


def article_records(articles: DataFrame) -> DataFrame:
    """Clean the `articles` table, keeping one row per stored record."""
    return clean_records(articles).select(
        "article_id",
        "run_date",
        "stored_at",
        "site",
        "url",
        *RECORD_FIELDS,
        "published_at",
    )


def get_current_articles(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest record per URL by run_date, then article_id. Supports streaming input."""
    return last_row_per_key(records, ["url"], VERSION_ORDER, *extra_aggs)


def drop_stale_records(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Drop the records of day-filtered sites that were not published on their run date."""
    day_filtered_sites = sites.filter(col("layout").isin(*DAY_FILTERED_LAYOUTS))
    flags = LookupTable(
        day_filtered_sites.select("site", lit(True).alias("is_day_filtered"))
    )
    flagged = flags.attach_evenly(records, "site", "article_id", "left")
    is_fresh = isnull("is_day_filtered") | published_on_run_date()
    return flagged.filter(is_fresh).select(records.columns)


def audit_same_day_records(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Count the records published on their run date, per day-filtered site and run_date."""
    same_day = published_on_run_date()
    same_day_of_month = published_on_run_date(True)
    return (
        records.groupBy("site", "run_date")
        .agg(
            count("*").alias("n_records"),
            count_if(same_day).alias("n_same_day"),
            count_if(same_day_of_month & ~same_day).alias("n_day_only"),
            count_if(~same_day_of_month).alias("n_other"),
            count_if(isnull("news_date")).alias("n_undated"),
        )
        .join(
            sites.filter(col("layout").isin(*DAY_FILTERED_LAYOUTS)), "site", "left_semi"
        )
    )


def build_revision_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per URL and version, including its validity period.

    Consecutive records with the same title and body form one version. Bodies are hashed before the
    shuffle, and a URL with many records is spread over several partitions to limit skew.
    """
    hashed = records.select(
        "url", *VERSION_ORDER, "title", digest("title", "body").alias("text")
    )
    partitioned = sort_into_range_partitions(hashed, ["url", *VERSION_ORDER])

    slice_window = Window.partitionBy("url", "slice_no").orderBy("row_id")
    with_edits = partitioned.withColumn(
        "edited", lag("text").over(slice_window) != col("text")
    ).withColumn("n_edits", count_if("edited").over(slice_window))

    url_window = Window.partitionBy("url").orderBy("slice_no")
    is_new_version = ~lag("last_text").over(url_window).eqNullSafe(col("first_text"))
    cumulative_versions = F.sum(col("n_slice_edits") + col("opens_version")).over(
        url_window
    )
    version_offsets = (
        with_edits.groupBy("url", "slice_no")
        .agg(
            min_by("text", "row_id").alias("first_text"),
            max_by("text", "row_id").alias("last_text"),
            F.max("n_edits").alias("n_slice_edits"),
        )
        .withColumn("opens_version", is_new_version.cast("int"))
        .select(
            "url",
            "slice_no",
            (cumulative_versions - col("n_slice_edits")).alias("first_no"),
        )
    )

    # Explode each record into its own version and the previous one, whose valid_to it may set.
    version_no = (col("first_no") + col("n_edits")).cast("int")
    is_own_version = col("distance") == 0
    return (
        with_edits.join(version_offsets, ["url", "slice_no"])
        .select(
            "*",
            posexplode(array(version_no, version_no - 1)).alias(
                "distance", "version_no"
            ),
        )
        .filter(col("version_no") > 0)
        .groupBy("url", "version_no")
        .agg(
            F.min(when(is_own_version, struct(*VERSION_ORDER, "title"))).alias("first"),
            F.min(when(~is_own_version, col("run_date"))).alias("valid_to"),
            count_if(is_own_version).alias("n_records"),
        )
        .select(
            "url",
            "version_no",
            "first.article_id",
            "first.title",
            col("first.run_date").alias("valid_from"),
            "valid_to",
            "n_records",
        )
    )
