"""Incrementally track the latest record per URL, shuffling only the current run's URLs.

The table stores one row of about 40 bytes per URL and day: the URL's search document ID and the
number of its last record that day. It is bucketed by that ID, so rows from earlier runs are
co-partitioned with new rows and can be merged bucket by bucket. A Bloom filter on the run's URLs
drops unaffected URLs during the scan, which also avoids sorting the history.
"""

import contextlib
import datetime as dt
import uuid
from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lower, struct, unhex, when

from newsloom.operators.bloom import BloomFilter
from newsloom.runtime import materialize
from newsloom.sources import bulk
from newsloom.sources.files import Folder
from newsloom.sources.versions import Draft, Output

URL_HISTORY = Output("index/urls", "doc_key binary, doc_no bigint")
MAX_PARTS = 32

# Only takes effect on the first run. Defaults to the number of shuffle partitions.
BUCKETS_SETTING = "spark.newsloom.urlHistory.buckets"


def replace_days(
    draft: Draft, records: DataFrame, days: Collection[dt.date]
) -> DataFrame:
    """Overwrite the history of `days` with `records` (url, run_date, doc_no) and return changes.

    The result has one row per URL whose latest record changed or falls in `days`: doc_key, `old`
    and `new`. The two structs hold that record's run_date and doc_no before and after the update,
    or are null if there is no such record.

    Every `MAX_PARTS` runs, live rows are compacted into one partition, also without a shuffle.
    """
    spark = records.sparkSession
    versions = draft.base.versions(URL_HISTORY)
    configured_buckets = int(
        spark.conf.get(BUCKETS_SETTING, spark.conf.get("spark.sql.shuffle.partitions"))
    )
    n_buckets = draft.properties["url_buckets"] = draft.base.properties.get(
        "url_buckets", configured_buckets
    )
    parts = set(versions.values())
    retained_versions = {
        day: version for day, version in versions.items() if day not in days
    }

    with _temporary_bucketed_table(
        spark, f"{draft.base.path}/{URL_HISTORY.name}", n_buckets, parts
    ) as table:

        def insert_latest(df: DataFrame) -> None:
            daily_latest = df.groupBy("doc_key", "run_date").agg(
                F.max("doc_no").alias("doc_no")
            )
            daily_latest.select(
                *URL_HISTORY.schema.names, lit(draft.version)
            ).write.insertInto(table)

        keyed = records.select(
            unhex(bulk.doc_key()).alias("doc_key"), "run_date", "doc_no"
        )
        # Pre-aggregate so that a frequently linked URL does not cause partition skew.
        deduplicated = keyed.groupBy("doc_key", "run_date").agg(
            F.max("doc_no").alias("doc_no")
        )
        insert_latest(deduplicated.repartition(n_buckets, "doc_key"))
        draft.claim(URL_HISTORY, days)
        if len(parts) >= MAX_PARTS:
            insert_latest(
                spark.table(table).filter(_is_current_version(retained_versions))
            )
            draft.claim(URL_HISTORY, retained_versions)

        history = spark.table(table)
        if retained_versions:
            # Filter on version to prune partitions that contain none of the days.
            version_filter = col("version").isin(
                draft.version, *filter(None, map(versions.get, days))
            )
            affected_keys = history.filter(
                version_filter & col("run_date").isin(*days)
            ).select("doc_key")
            history = BloomFilter(affected_keys, affected_keys.count()).likely(history)

        sort_key = struct("run_date", "doc_no")
        is_live = (col("version") == draft.version) | _is_current_version(
            retained_versions
        )
        latest = history.groupBy("doc_key").agg(
            F.max(when(_is_current_version(versions), sort_key)).alias("old"),
            F.max(when(is_live, sort_key)).alias("new"),
        )
        is_affected = col("new.run_date").isin(*days) | ~col("old").eqNullSafe(
            col("new")
        )
        return materialize(
            latest.filter(is_affected).withColumn("doc_key", lower(F.hex("doc_key")))
        )


def _is_current_version(versions: dict[dt.date, str]) -> Column:
    """Build a predicate matching rows written by the current version for their run date."""
    in_list = ", ".join(f"'{day} {version}'" for day, version in versions.items())
    return expr(
        f"concat_ws(' ', run_date, version) IN ({in_list})" if versions else "false"
    )


@contextlib.contextmanager
def _temporary_bucketed_table(
    spark: SparkSession, path: str, n_buckets: int, parts: Collection[str]
) -> Iterator[str]:
    """Register an external table that exposes the files' bucketing to Spark, and yield its name.

    The table is dropped on exit, but its files are kept.
    """
    table_name = f"newsloom_{uuid.uuid4().hex}"
    location = Folder(spark, path).uri.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"""CREATE TABLE {table_name} ({URL_HISTORY.columns}, run_date date, version string)
        USING parquet PARTITIONED BY (version) CLUSTERED BY (doc_key) INTO {n_buckets} BUCKETS
        LOCATION '{location}'"""
    )
    try:
        if parts:
            partition_specs = " ".join(
                f"PARTITION (version = '{version}')" for version in parts
            )
            spark.sql(f"ALTER TABLE {table_name} ADD {partition_specs}")
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")
