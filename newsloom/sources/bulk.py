"""Read and write search index bulk files: an action line followed by a document line.

Document IDs are derived only from the URL, so reloading the files or loading the annotated
version of an article overwrites the document instead of creating a duplicate.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    lit,
    map_entries,
    octet_length,
    regexp_extract,
    rtrim,
    sha2,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from newsloom.operators.joins import LookupTable
from newsloom.runtime import create_empty_df
from newsloom.schemas import ENTITY_KINDS

DEFAULT_INDEX = "raws"
# Each file is sent as one request, and the search server limits request size.
MAX_FILE_BYTES = 1_000_000
# Full index loads use larger requests than incremental updates.
INDEX_FILE_BYTES = 16_000_000

# Maps each document field to its column name and data type.
ARTICLE_FIELD_MAPPING = {
    "source": ("source", "string"),
    "url": ("url", "string"),
    "type": ("news_type", "string"),
    "title": ("title", "string"),
    "subtitle": ("subtitle", "string"),
    "body": ("body", "string"),
    "date": ("news_date", "date"),
    "tag": ("tag", "string"),
}
ANNOTATED_FIELD_MAPPING = {
    **ARTICLE_FIELD_MAPPING,
    "tokenized": ("tokenized", "array<string>"),
    "POS": ("pos_tags", "array<array<string>>"),
    **{f"NER_{kind}": (f"ner_{kind}", "array<string>") for kind in ENTITY_KINDS},
}

# Quotes inside JSON strings are escaped, so these prefixes only occur at the start of action lines.
_INDEX_START = '{"index":'
_DELETE_START = '{"delete":'
_ENTRY_SCHEMA = """value string, action string, index_name string, doc_key string, file_name string,
    file_bytes bigint"""
# Captures the file name and parent directory, plus the run_date partition if directly above them.
_FILE_NAME_PATTERN = r"/((?:run_date=[^/]++/)?[^/]++/[^/]++)\z"

FieldMapping = dict[str, tuple[str, str]]


def article_entry(index: str = DEFAULT_INDEX) -> Column:
    """Build an article's action and document lines as one value so they stay in the same file."""
    return _build_entry(
        index, {key: col(column) for key, (column, _) in ARTICLE_FIELD_MAPPING.items()}
    )


def annotated_entry(index: str = DEFAULT_INDEX) -> Column:
    """Build the bulk entry for an annotated record, with POS as [token, norm, tag] arrays."""
    values = {key: col(column) for key, (column, _) in ANNOTATED_FIELD_MAPPING.items()}
    values["POS"] = transform(
        "pos_tags", lambda t: array(t["token"], t["norm"], t["tag"])
    )
    return _build_entry(index, values)


def delete_entry(index: Column | str = DEFAULT_INDEX) -> Column:
    """Build the delete action line for the document identified by a row's URL."""
    return _build_action("delete", index).alias("value")


def doc_key() -> Column:
    """Return the document ID, the SHA-256 hash of the url column."""
    return sha2("url", 256)


def _build_action(name: str, index: Column | str) -> Column:
    metadata = struct(lit(index).alias("_index"), doc_key().alias("_id"))
    return to_json(struct(metadata.alias(name)))


def _build_entry(index: str, values: dict[str, Column]) -> Column:
    document = struct(*[value.alias(key) for key, value in values.items()])
    lines = _build_action("index", index), to_json(
        document, {"ignoreNullFields": "false"}
    )
    return concat_ws("\n", *lines).alias("value")


def write_packed(
    entries: DataFrame, path: str, max_bytes: int = MAX_FILE_BYTES
) -> None:
    """Write `entries` to files of at most `max_bytes`. An oversized entry gets its own file."""
    entries.withColumn("file_no", file_no(max_bytes)).write.partitionBy("file_no").text(
        path
    )


def file_no(max_bytes: int) -> Column:
    """Assign per-partition file numbers so each file fits in `max_bytes` or holds a single entry.

    Each task bin-packs its rows sequentially, so there is no shuffle. Only sizes are sent to Python.
    """

    @arrow_udf("int")
    def assign_file_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_number, remaining_bytes = -1, 0
        for sizes in batches:
            file_numbers = []
            for size in sizes.to_pylist():
                if size > remaining_bytes:
                    file_number = file_number + 1
                    remaining_bytes = max_bytes
                remaining_bytes -= size
                file_numbers.append(file_number)
            yield pa.array(file_numbers, pa.int32())

    return assign_file_numbers.asNondeterministic()(octet_length("value") + 1)


def read_entries(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read bulk files into one row per action.

    The columns are value (the raw lines), action, index_name, doc_key, file_name and file_bytes.
    Records are delimited by index actions rather than newlines, so large files remain splittable.
    """
    if not paths:
        return create_empty_df(spark, StructType.fromDDL(_ENTRY_SCHEMA))
    chunks = spark.read.text(paths, lineSep=_INDEX_START, recursiveFileLookup=True)
    starts_with_delete = col("value").startswith(_DELETE_START)
    lines = when(starts_with_delete, col("value")).otherwise(
        concat(lit(_INDEX_START), "value")
    )
    entries = split(rtrim(lines, lit("\n")), f"\n(?={re.escape(_DELETE_START)})")
    action_line = substring_index("value", "\n", 1)
    action = map_entries(
        from_json(action_line, "map<string, struct<_index: string, _id: string>>")
    )
    return (
        chunks.filter(col("value") != "")
        .select(
            explode(entries).alias("value"),
            "_metadata.file_path",
            "_metadata.file_size",
        )
        .withColumn("action", get(action, 0))
        .select(
            "value",
            col("action.key").alias("action"),
            col("action.value._index").alias("index_name"),
            col("action.value._id").alias("doc_key"),
            regexp_extract("file_path", _FILE_NAME_PATTERN, 1).alias("file_name"),
            col("file_size").alias("file_bytes"),
        )
    )


def read_dated_entries(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read entries from `run_date=<day>` partition directories and add the run_date column."""
    run_date = regexp_extract("file_name", "run_date=([^/]+)", 1).cast("date")
    return read_entries(spark, folders).withColumn("run_date", run_date)


def read_actions(
    spark: SparkSession,
    paths: str | list[str],
    keys: FieldMapping = ARTICLE_FIELD_MAPPING,
) -> DataFrame:
    """Read entries and replace value with the columns mapped in `keys` (null for deletes)."""
    document_schema = ", ".join(
        f"{key} {data_type}" for key, (_, data_type) in keys.items()
    )
    document = from_json(substring_index("value", "\n", -1), document_schema)
    fields = {column: col(f"value.{key}") for key, (column, _) in keys.items()}
    parsed = read_entries(spark, paths).withColumn("value", document)
    return parsed.withColumns(fields).drop("value")


def read_changes(
    paths: list[str], urls: DataFrame, keys: FieldMapping = ARTICLE_FIELD_MAPPING
) -> DataFrame:
    """Read actions as url, action, doc_key, the other `keys` columns, file_name and file_bytes.

    Deletes carry only the document ID, so their URL is looked up in `urls`, which must be distinct.
    """
    url_lookup = LookupTable(
        urls.select(doc_key().alias("doc_key"), col("url").alias("known_url"))
    )
    joined = url_lookup.attach(
        read_actions(urls.sparkSession, paths, keys), "doc_key", "left"
    )
    url = coalesce("url", "known_url").alias("url")
    fields = [column for column, _ in keys.values() if column != "url"]
    return joined.select(url, "action", "doc_key", *fields, "file_name", "file_bytes")


def read_bulk_files(
    spark: SparkSession,
    paths: str | list[str],
    keys: FieldMapping = ARTICLE_FIELD_MAPPING,
) -> DataFrame:
    """Read one row per document, with index_name, doc_key and the columns mapped in `keys`.

    Assumes that the files contain no delete actions.
    """
    return read_actions(spark, paths, keys).drop("action", "file_name", "file_bytes")
