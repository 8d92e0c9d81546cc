"""Read captures from, and write captures to, WARC 1.0 and 1.1 crawl archives.

Files are split into byte ranges and read in parallel, each task starting at the first record it
finds in its range. That boundary is speculative, because a page may embed a complete record, so
each range also reports the offsets where it started and stopped. A range that did not start where
the previous one stopped is discarded and rescanned from there, so the result matches a sequential
read.

Compressed files are split at gzip member boundaries; crawlers write one member per record. A file
compressed as a single member is streamed by one task.
"""

import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    from_json,
    isnotnull,
    isnull,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_csv,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from newsloom.functions.dates import parse_iso_timestamp
from newsloom.functions.text import url_host
from newsloom.runtime import new_work_folder
from newsloom.sources import warc_records
from newsloom.sources.byte_ranges import ByteRange, RangeSource, plan_byte_ranges
from newsloom.sources.tables import write_and_read

RANGE_BYTES = 2**26

# Capture fields with no standard WARC header are stored as JSON in this custom header.
_CAPTURE_HEADER = "Newsloom-Capture"
_CAPTURE_HEADER_SCHEMA = (
    "capture_id bigint, site string, kind string, has_html boolean, exact_url string"
)
_END_OF_FILE = 2**63 - 1

# (file name, range end) -> scan start -> (first record offset, next range's first record offset)
_RangeScans = Mapping[tuple[str, int], Mapping[int, tuple[int | None, int]]]


class CrawlArchiveSource(RangeSource):
    """Emits one row per record or corrupt span, then a summary row per range with next_offset."""

    def schema(self) -> str:
        return """file_name string, range_start bigint, range_end bigint, next_offset bigint,
            offset bigint, problem string, headers map<string, string>, status int, text string"""

    @staticmethod
    def rows(file: BinaryIO, split: ByteRange) -> Iterator[dict]:
        base_row = {
            "file_name": split.file_name,
            "range_start": split.start,
            "range_end": split.end,
        }
        first_offset, next_offset = None, _END_OF_FILE
        for offset, problem, headers, block in warc_records.records(
            file, split.start, split.end
        ):
            if offset >= split.end and not problem:
                next_offset = offset
                break
            first_offset = offset if first_offset is None else first_offset
            row = base_row | {"offset": offset, "problem": problem, "headers": headers}
            if not problem and headers["warc-type"] == "response":
                row |= zip(
                    ("status", "text"), warc_records.parse_http_response(block) or ()
                )
            elif not problem and _CAPTURE_HEADER.lower() in headers:
                row["text"] = block.decode(errors="replace")
            yield row
        yield base_row | {"offset": first_offset, "next_offset": next_offset}


def read_archives(
    spark: SparkSession,
    paths: Iterable[str],
    kind: str = "article",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read WARC archives into one row per fetch or corrupt record.

    The result has the `captures` columns plus file_name, offset and problem, which is null for a
    valid record. `paths` are files or folders, plain or compressed. Records that are not fetches,
    such as requests and crawl metadata, are skipped.

    A response with only the standard headers gets a hash of its record id as capture_id, its host
    as site, and `kind`. Its text is decoded with the charset from its HTTP headers or markup.
    """
    records = _read_records(spark, plan_byte_ranges(paths, range_bytes))

    def get_header(name: str) -> Column:
        return try_element_at("headers", lit(name.lower()))

    metadata = col("own")
    target = regexp_replace(get_header("WARC-Target-URI"), r"^<(.*)>\z", "$1")
    is_http = (get_header("WARC-Type") == "response") & ~target.rlike(
        "(?i)^(?!https?:)[a-z]+:"
    )
    fetched_at = parse_iso_timestamp(get_header("WARC-Date"))
    record_hash = xxhash64(get_header("WARC-Record-ID"), target, fetched_at)
    validation_error = (
        when(isnull(target), "the record has no target URI")
        .when(isnull(fetched_at), "the record has no valid date")
        .when(is_http & isnull("status"), "the record holds no HTTP response")
    )
    is_fetch = isnotnull(metadata) | coalesce(is_http, lit(True))
    return (
        records.withColumn(
            "own", from_json(get_header(_CAPTURE_HEADER), _CAPTURE_HEADER_SCHEMA)
        )
        .filter(isnotnull("problem") | is_fetch)
        .select(
            coalesce(metadata["capture_id"], record_hash).alias("capture_id"),
            coalesce(metadata["site"], url_host(target)).alias("site"),
            coalesce(metadata["exact_url"], target).alias("url"),
            coalesce(metadata["kind"], lit(kind)).alias("kind"),
            fetched_at.alias("fetched_at"),
            "status",
            when(~metadata["has_html"].eqNullSafe(False), col("text")).alias("html"),
            "file_name",
            "offset",
            coalesce("problem", validation_error).alias("problem"),
        )
    )


def write_archives(captures: DataFrame, path: str, compress: bool = False) -> None:
    """Write each capture as a WARC record to the new folder `path`, one file per task."""
    codec = "gzip" if compress else "none"
    captures.select(format_warc_record()).write.text(
        path, compression=codec, lineSep="\r\n\r\n"
    )


def format_warc_record() -> Column:
    """Serialize a capture as a WARC record, without the terminating blank lines.

    A fetch that got no response becomes a metadata record.
    """
    html = coalesce("html", lit(""))
    has_response = isnotnull("status")
    http_header = format_string(
        "HTTP/1.1 %s \r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n",
        "status",
        octet_length(html),
    )
    block = when(has_response, concat(http_header, html)).otherwise(html)
    target = col("url")
    for char in "\t\n\r <>":
        target = replace(target, lit(char), lit(f"%{ord(char):02X}"))
    metadata = struct(
        "capture_id", "site", "kind", isnotnull("html"), nullif("url", target)
    )
    utc_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
    }
    headers = {
        "WARC-Type": when(has_response, "response").otherwise("metadata"),
        "WARC-Record-ID": format_string("<urn:uuid:%s>", expr("uuid()")),
        "WARC-Date": to_csv(struct("fetched_at"), utc_options),
        "WARC-Target-URI": target,
        "WARC-Block-Digest": concat(lit("sha256:"), sha2(block, 256)),
        _CAPTURE_HEADER: to_json(metadata.cast(f"struct<{_CAPTURE_HEADER_SCHEMA}>")),
        "Content-Type": when(has_response, "application/http; msgtype=response"),
        "Content-Length": octet_length(block).cast("string"),
    }
    lines = [concat(lit(f"{name}: "), value) for name, value in headers.items()]
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), block).alias("value")


def _read_records(spark: SparkSession, ranges: Sequence[ByteRange]) -> DataFrame:
    """Read `ranges`, staging records in the shared folder and collecting only range summaries."""
    pass_dfs = []
    scans = {(name, end): {} for name, _, end in ranges}
    pending = ranges
    while pending or not pass_dfs:
        staged = write_and_read(
            CrawlArchiveSource.load(spark, pending), new_work_folder(spark)
        )
        pass_dfs.append(staged.filter(isnull("next_offset")))
        summaries = staged.select(
            "file_name", "range_start", "range_end", "offset", "next_offset"
        )
        for name, start, end, *offsets in summaries.dropna(
            subset="next_offset"
        ).collect():
            scans[name, end][start] = offsets
        accepted, pending = _reconcile_ranges(ranges, scans)

    records = reduce(DataFrame.union, pass_dfs)
    scanned = {(name, start) for (name, _), starts in scans.items() for start in starts}
    if rejected := scanned - accepted:
        rejected_df = spark.createDataFrame(
            list(rejected), "file_name string, range_start bigint"
        )
        records = records.join(broadcast(rejected_df), rejected_df.columns, "left_anti")
    return records


def _reconcile_ranges(
    ranges: Sequence[ByteRange], scans: _RangeScans
) -> tuple[set[tuple[str, int]], list[ByteRange]]:
    """Return the (file name, start) of the contiguous scans, and the ranges to rescan."""
    accepted, pending = set(), []
    for name, file_ranges in itertools.groupby(ranges, lambda split: split.file_name):
        expected = 0
        for _, planned_start, end in file_ranges:
            attempts = scans[name, end]
            is_empty = attempts[planned_start][0] is None
            if is_empty:
                accepted.add((name, planned_start))
            if expected >= end:
                continue
            start = next(
                (
                    pos
                    for pos, (first, _) in attempts.items()
                    if expected in (pos, first)
                ),
                None,
            )
            if start is not None:
                accepted.add((name, start))
            else:
                pending.append(ByteRange(name, expected, end))
            # A misaligned scan usually resyncs with the real records, so check later ranges too.
            expected = attempts[planned_start if start is None else start][1]
    return accepted, pending
