"""Corpus pipeline: language ID, near-deduplication, decontamination, redaction and tokenization.

Each stage takes the session, the previous stage's output and the input table directory. All but
the last return the `documents` schema and drop any extra input columns. The first stage filters
out null and empty texts, but every stage accepts them, as well as null ids, duplicate rows and an
empty table (see the operators).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from newsloom.llm import bpe, language_id
from newsloom.llm.corpus import read_table, store_and_cleanup, sanitize_text
from newsloom.llm.decontamination import decontaminate
from newsloom.llm.near_dedup import NearDedup
from newsloom.llm.secret_scan import SecretScan

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's language profiles."""
    profiles = language_id.learn_profiles(docs)
    return language_id.filter_identified(docs.select(*DOCUMENT_COLUMNS), profiles)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id per cluster."""
    return NearDedup().deduplicate(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up 5% or more of the text."""
    return decontaminate(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update n_chars. Copied examples and checksums are left unchanged."""
    with_length = docs.select(*DOCUMENT_COLUMNS, length("text").alias("chars_before"))
    delta = coalesce(length("text") - col("chars_before"), lit(0))
    redacted = (
        SecretScan().redact(with_length).withColumn("n_chars", col("n_chars") + delta)
    )
    return redacted.select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and flag whether they decode back to the exact text."""
    encoded = bpe.encode_and_decode(
        docs.select(*DOCUMENT_COLUMNS), bpe.ByteBpe.from_ranks()
    )
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    round_trips = (col("decoded_bytes") == sanitize_text().cast("binary")).alias(
        "round_trips"
    )
    return encoded.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", round_trips
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`.

    Each stage's output is kept as Parquet in the shared directory until the next one is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return store_and_cleanup(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
