"""Read legacy daily files: double-encoded JSON objects of records keyed by row number."""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    from_json,
    inline,
    lead,
    lit,
    map_entries,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from newsloom.functions.arrays import bind, last_entry_per_key
from newsloom.functions.dates import calendar_date
from newsloom.operators.joins import LookupTable
from newsloom.runtime import repartition_if_needed
from newsloom.sources.byte_ranges import ByteRange, RangeSource, plan_byte_ranges

CHUNK_BYTES = 2**22

_CHUNK_START_COL = "piece_start"
# Match a record boundary in its escaped form within the outer JSON string. Quotes inside values
# are preceded by more backslashes, so field content cannot produce a false match.
_SPACE = rb"(?: |\\[nrt]){0,64}"
_NUMBER = rb'\\"\d{1,10}\\"'
_FIELD = rb'\\"(?:source|url|type|title|subtitle|body|date|tag)\\"'
_NEXT_RECORD = _SPACE.join([b"", _NUMBER, b":", rb"\{", _FIELD])
_BOUNDARY = re.compile(rb"\}%b,(?=%b)" % (_SPACE, _NEXT_RECORD))
_SEARCH_BYTES, _MAX_BOUNDARY_BYTES = 2**16, 2**10
_MAX_TASKS = 2**16

_RECORDS_SCHEMA = """map<string, struct<source: string, url: string, type: string, title: string,
    subtitle: string, body: string, date: string, tag: string>>"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


class LegacyFileSource(RangeSource):
    """Reads the records that start in each range and wraps them as a standalone file payload."""

    def schema(self) -> str:
        return f"file_name string, {_CHUNK_START_COL} bigint, payload string"

    @staticmethod
    def rows(file: BinaryIO, byte_range: ByteRange) -> Iterator[dict]:
        start_boundary = (
            _find_next_boundary(file, byte_range.start, byte_range.end)
            if byte_range.start
            else (0, 0)
        )
        if start_boundary:
            end_boundary = _find_next_boundary(file, byte_range.end, float("inf"))
            start = start_boundary[1]
            file.seek(start)
            data = (
                file.read(end_boundary[0] + 1 - start) + b'}"'
                if end_boundary
                else file.read()
            )
            payload = '"{' * (start > 0) + data.decode(errors="replace")
            yield {
                "file_name": byte_range.file_name,
                _CHUNK_START_COL: start,
                "payload": payload,
            }


def _find_next_boundary(
    file: BinaryIO, pos: int, limit: float
) -> tuple[int, int] | None:
    """Find the first record boundary that starts at or after `pos` and before `limit`.

    Return the offsets of the closing brace and of the byte after the comma, or None.
    """
    while pos < limit and file.seek(pos) == pos:
        data = file.read(_SEARCH_BYTES + _MAX_BOUNDARY_BYTES)
        if match := _BOUNDARY.search(data):
            return (
                (pos + match.start(), pos + match.end())
                if pos + match.start() < limit
                else None
            )
        pos = pos + _SEARCH_BYTES if len(data) > _SEARCH_BYTES else limit
    return None


def read_files(
    spark: SparkSession, path: str, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the `.json` files at `path` as `legacy_snapshots` rows, chunked at record boundaries.

    Chunking lets a file of any size be read in parallel. snapshot_id is a hash of the file name.
    """
    chunks = LegacyFileSource.load(
        spark, plan_byte_ranges([path], piece_bytes, ".json")
    )
    return chunks.withColumn("snapshot_id", xxhash64("file_name"))


def split_into_chunks(files: DataFrame, chunk_chars: int = CHUNK_BYTES) -> DataFrame:
    """Split large payloads in a `legacy_snapshots`-style table into chunks, as `read_files` does.

    Each stored value is still read by a single task, but is decoded in parallel. Only large
    payloads are shuffled, unless the table has too few splits to use all cores.
    """
    is_large = coalesce(octet_length("payload") > chunk_chars, lit(False))
    n_bytes = files.filter(is_large).agg(F.sum(octet_length("payload"))).first()[0]
    if not n_bytes:
        return repartition_if_needed(files)
    # A chunk ends at the first boundary after `chunk_chars` characters, or at the payload's end.
    separator = f"{_SPACE.decode()},(?={_NEXT_RECORD.decode()})"
    chunk_pattern = (
        rf"(?s)\G(.{{{chunk_chars}}}.*?\}}(?={separator})|.+)(?:{separator})?"
    )
    texts = regexp_extract_all("payload", lit(chunk_pattern), 1)

    def wrap_chunks(texts: Column) -> Column:
        return transform(
            texts,
            lambda text, i: concat_ws(
                "", when(i > 0, '"{'), text, when(i < size(texts) - 1, '}"')
            ),
        )

    exploded = posexplode(bind(texts, wrap_chunks)).alias(_CHUNK_START_COL, "payload")
    chunks = files.filter(is_large).select("snapshot_id", "file_name", exploded)
    n_tasks = min(n_bytes // chunk_chars + 1, _MAX_TASKS)
    repartitioned = chunks.repartition(n_tasks, "snapshot_id", _CHUNK_START_COL)
    return (
        repartition_if_needed(files.filter(~is_large))
        .withColumn(_CHUNK_START_COL, lit(0))
        .unionByName(repartitioned)
    )


def _parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse `text` as exactly one complete JSON value of `data_type`, or return null.

    On its own, from_json keeps partial results and ignores trailing text. A wrapper object detects
    both: a partial parse sets `error`, and trailing text prevents `complete` from being read.
    """
    wrapped = concat(lit('{"value":'), text, lit(',"complete":true}'))
    parsed = from_json(
        wrapped,
        f"value {data_type}, complete boolean, error string",
        _STRICT_JSON_OPTIONS,
    )
    return bind(parsed, lambda p: when(p["complete"] & p["error"].isNull(), p["value"]))


def decode_files(files: DataFrame) -> DataFrame:
    """Replace the payload column with run_date and records (null if the payload is corrupt)."""

    def parse_row_number(entry: Column) -> Column:
        row_no = when(entry["key"].rlike(r"^\d+\z"), entry["key"].try_cast("int"))
        return struct(row_no.alias("key"), entry["value"].alias("value"))

    def validate_and_deduplicate(entries: Column) -> Column:
        all_valid = forall(
            entries, lambda e: e["key"].isNotNull() & e["value"].isNotNull()
        )
        return when(all_valid, last_entry_per_key(entries))

    payload = col("payload")
    content = _parse_json_strict(when(payload.rlike(r'^\s*"'), payload), "string")
    entries = transform(
        map_entries(_parse_json_strict(content, _RECORDS_SCHEMA)), parse_row_number
    )
    date_str = regexp_extract("file_name", r"(\d{8})\.json\z", 1)
    return files.select(
        *files.drop("payload").columns,
        calendar_date(regexp_replace(date_str, "(....)(..)(..)", "$1-$2-$3")).alias(
            "run_date"
        ),
        bind(entries, validate_and_deduplicate).alias("records"),
    )


def extract_records(decoded: DataFrame) -> DataFrame:
    """Explode decoded files into raw records, using the column names of `articles`.

    Chunked input gives the same result as whole files: a file is dropped if any of its chunks is
    corrupt, and only the last record for each row number is kept.
    """
    records = (
        decoded.select("*", inline("records").alias("row_no", "record"))
        .select("*", "record.*")
        .drop("file_name", "records", "record")
        .withColumnsRenamed({"type": "news_type", "date": "date_text"})
    )
    if _CHUNK_START_COL not in decoded.columns:
        return records
    corrupt_files = LookupTable(find_corrupt_files(decoded).select("snapshot_id"))
    join_keys = ["snapshot_id", "row_no", _CHUNK_START_COL]
    # Row numbers are unique within a chunk.
    next_chunk = lead(_CHUNK_START_COL).over(
        Window.partitionBy("snapshot_id", "row_no").orderBy(_CHUNK_START_COL)
    )
    superseded = LookupTable(
        records.select(*join_keys, next_chunk.alias("later")).dropna().drop("later")
    )
    valid_records = corrupt_files.attach_sparse(records, ["snapshot_id"], "left_anti")
    return superseded.attach_sparse(valid_records, join_keys, "left_anti").drop(
        _CHUNK_START_COL
    )


def find_corrupt_files(decoded: DataFrame) -> DataFrame:
    """Return the snapshot_id and file_name of files that could not be decoded."""
    corrupt_files = decoded.filter(col("records").isNull()).select(
        "snapshot_id", "file_name"
    )
    return (
        corrupt_files.distinct()
        if _CHUNK_START_COL in decoded.columns
        else corrupt_files
    )
