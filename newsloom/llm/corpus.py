"""Corpus table schemas, and helpers for adding operator results to a DataFrame."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.llm.batches import SLICE_BYTES, to_record_batch, slice_by_bytes
from newsloom.operators.bloom import BloomFilter
from newsloom.operators.joins import LookupTable
from newsloom.runtime import materialize, new_work_folder
from newsloom.sources.files import Folder, generate_unique_name
from newsloom.sources.tables import write_and_read

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
MAX_BROADCAST_BYTES = 16 * 2**20
# A skewed key must have more than 1 / MAX_SKEWED_KEYS of all rows, which bounds their number.
MAX_SKEWED_KEYS = 2**18
# Target number of narrow rows per salt value of a skewed key.
ROWS_PER_SALT = 2**18

# A batch is buffered off-heap several times during transfer to Python. Spark's default is 64 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

# Takes a slice of a column and returns one array per output column, with one value per row.
Kernel = Callable[[pa.Array], Sequence]

# Thread-local property holding the scratch directory of the innermost `store_and_cleanup` call.
_SCRATCH_KEY = "newsloom.scratch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(CORPUS_TABLES[name]).parquet(f"{folder}/{name}.parquet")


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused shared storage path. An enclosing `store_and_cleanup` deletes it on exit."""
    scratch = spark.sparkContext.getLocalProperty(_SCRATCH_KEY)
    return f"{scratch}/{generate_unique_name()}" if scratch else new_work_folder(spark)


def store(df: DataFrame) -> DataFrame:
    """`rows` as read back from Parquet in the shared folder, where no lost executor harms them."""
    return write_and_read(df, new_scratch_path(df.sparkSession))


def store_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Store the result of `compute`, then delete the intermediate tables it stored."""
    path = new_scratch_path(spark)
    scratch = _ScratchDir(spark)
    sc = spark.sparkContext
    outer_scratch = sc.getLocalProperty(_SCRATCH_KEY)
    sc.setLocalProperty(_SCRATCH_KEY, scratch.path)
    try:
        return write_and_read(compute(), path)
    finally:
        sc.setLocalProperty(_SCRATCH_KEY, outer_scratch)
        scratch.release()


class _ScratchDir(Folder):
    """A scratch directory with a unique name, so it only contains files written by its owner."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, new_work_folder(spark))

    def release(self) -> None:
        self._file_system.delete(self._resolve(""), True)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def row_key() -> Column:
    """Build a row key that only duplicate rows share, even if ids are null or reused."""
    doc_id = col("doc_id").cast("bigint")
    return F.struct(doc_id.alias("doc_id"), xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column, names: Sequence[str]) -> DataFrame:
    """Add the named fields of `struct` as columns, evaluating the struct only once."""
    temp_col = unique_column_name(df, "_fields")
    fields = {name: col(temp_col)[name] for name in names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def with_computed(
    df: DataFrame,
    input_col: Column,
    schema_ddl: str,
    load_kernel: Callable[[], Kernel],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the `schema_ddl` columns by running a per-task kernel on bounded slices of `input_col`."""
    _limit_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    @arrow_udf(StructType.fromDDL(schema_ddl))
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = load_kernel()
        for batch in batches:
            for chunk in slice_by_bytes(batch, batch, slice_bytes):
                yield to_record_batch(schema, *kernel(chunk)).to_struct_array()
        _release_memory()

    # Mark the UDF nondeterministic, or a filter on its result is pushed down and runs it twice.
    return with_fields(df, compute.asNondeterministic()(input_col), schema.names)


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema_ddl: str
) -> DataFrame:
    """Run `mapInArrow` on small batches, where `func` yields one array per output column."""
    _limit_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrays in func(batches):
            yield to_record_batch(schema, *arrays)
        _release_memory()

    return df.mapInArrow(run, schema_ddl)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def _release_memory() -> None:
    """Release unused Arrow memory, which a reused worker would retain through later stages."""
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


def bloom_filter_join(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    how: str,
    count_col: str | None = None,
) -> DataFrame:
    """Join `df` on `key` to the unique first column of `lookup_df` (inner, left or left_anti).

    A Bloom filter on the keys limits the shuffle to likely matches, so the plan is the same for
    any size of `lookup_df`. With `count_col`, skew is handled as in `skew_join_with_counts`.
    """
    keyed_df, lookup_df = _align_join_key(df, key, lookup_df)
    stored_df = store(lookup_df)
    key_col = lookup_df.columns[0]
    bloom = BloomFilter(stored_df.select(key_col), stored_df.count())
    counts_df = stored_df.select(xxhash64(key_col), count_col) if count_col else None
    joined_df = _salted_join(
        bloom.likely(keyed_df), stored_df, how, counts_df, ROWS_PER_SALT
    )
    if how == "inner":
        return joined_df
    null_cols = [
        lit(None).cast(data_type).alias(name)
        for name, data_type in lookup_df.dtypes[1:]
    ]
    return joined_df.union(
        bloom.ruled_out(keyed_df).drop(key_col).select("*", *null_cols)
    )


def skew_join_with_counts(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str, count_col: str
) -> DataFrame:
    """Join on a possibly skewed key. `count_col` of `lookup_df` is each key's row count in `df`."""
    keyed_df, lookup_df = _align_join_key(df, key, lookup_df)
    stored_df = store(lookup_df)
    counts_df = stored_df.select(xxhash64(lookup_df.columns[0]), count_col)
    return _salted_join(keyed_df, stored_df, how, counts_df, ROWS_PER_SALT)


def adaptive_left_join(
    df: DataFrame, key: Column, lookup_df: DataFrame, rows_per_salt: int
) -> DataFrame:
    """Left join on a possibly skewed key, such as a host.

    Broadcast `lookup_df` if its measured size allows. Otherwise count rows and salt skewed keys.
    """
    keyed_df, lookup_df = _align_join_key(df, key, lookup_df)
    lookup = LookupTable(lookup_df, MAX_BROADCAST_BYTES)
    key_col = lookup_df.columns[0]
    if lookup.is_broadcast:
        return lookup.attach(keyed_df, key_col, "left").drop(key_col)
    counts_df = materialize(keyed_df.groupBy(xxhash64(key_col)).count())
    return _salted_join(keyed_df, lookup.table, "left", counts_df, rows_per_salt)


def _align_join_key(
    df: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    key_col, (lookup_key, *value_cols) = (
        unique_column_name(df, "_key"),
        lookup_df.columns,
    )
    return df.withColumn(key_col, key).drop(*value_cols), lookup_df.withColumnRenamed(
        lookup_key, key_col
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    how: str,
    counts_df: DataFrame | None,
    rows_per_salt: float,
) -> DataFrame:
    """Join on the first column of `lookup_df`. `counts_df` holds each key's hash and row count.

    Skewed keys are salted into groups of about `rows_per_salt` rows, and the lookup row is
    replicated for each salt. The salt is derived from the row's content, so it is deterministic
    across task retries.
    """
    key_col = lookup_df.columns[0]
    hash_col, salt_col = (unique_column_name(df, name) for name in ("_hash", "_part"))
    total_rows = max_count = None
    if counts_df is not None:
        counts_df = counts_df.toDF(hash_col, salt_col)
        total_rows, max_count = counts_df.agg(F.sum(salt_col), F.max(salt_col)).first()
    if not total_rows or max_count <= (
        rows_per_salt := max(rows_per_salt, total_rows / MAX_SKEWED_KEYS)
    ):
        return df.join(lookup_df.hint("merge"), key_col, how).drop(key_col)

    salt_counts_df = counts_df.withColumn(salt_col, ceil(col(salt_col) / rows_per_salt))
    skewed_keys_df = broadcast(salt_counts_df.where(col(salt_col) > 1))
    n_salts = coalesce(salt_col, lit(1))

    def add_salt(keyed_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = keyed_df.withColumn(hash_col, xxhash64(key_col)).join(
            skewed_keys_df, hash_col, "left"
        )
        return joined_df.withColumn(salt_col, salt).drop(hash_col)

    salted_df = add_salt(df, pmod(xxhash64(F.struct("*").cast("string")), n_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [key_col, salt_col], how).drop(
        key_col, salt_col
    )
