"""Predefined reports, each applying one operator with its default settings to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    sha2,
    size,
    spark_partition_id,
    transform,
    when,
)

from newsloom.llm import bpe, language_id, quality, toxicity
from newsloom.llm.corpus import read_table
from newsloom.llm.decontamination import PositionalIndex, detect_contamination
from newsloom.llm.merkle import MerkleManifest
from newsloom.llm.near_dedup import NearDedup
from newsloom.llm.neighbours import VectorIndex
from newsloom.llm.periodic_runs import PeriodicRuns
from newsloom.llm.pseudonyms import pseudonymize
from newsloom.llm.suffix_dedup import SuffixDedup
from newsloom.llm.templates import extract_main_text
from newsloom.runtime import repartition_to_cores, repartition_if_needed

# Spark redacts settings with "secret" in their name from its logs.
SECRET_SETTING = "spark.newsloom.pseudonyms.secret"
# For trial runs only: this secret is public, so anyone can reverse the resulting pseudonyms.
TRIAL_SECRET = "trial"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    index = PositionalIndex.build(_read_documents(spark, data_dir))
    contamination_df = detect_contamination(
        index, read_table(spark, data_dir, "benchmark")
    )
    item_ids_str = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(item_ids_str, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity on a scale derived from toxicity and quality labels.

    Grade 0 is non-toxic, 1 is toxic but otherwise usable, and 2 is toxic and low quality.
    """
    docs = _read_documents(spark, data_dir)
    grade = col("toxic") * when(col("quality") == 0, 2).otherwise(1)
    grades_df = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    scored_df = toxicity.score_severity(docs, toxicity.fit_severity(docs, grades_df))
    return scored_df.select("doc_id", "toxic", "p_toxic", "expected_severity", "grade")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three quarters of the documents."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", language_id.is_held_out()
    )
    profiles = language_id.learn_profiles(docs.filter("NOT held_out"))
    predictions_df = language_id.identify_language(docs, profiles)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    tokenized_df = bpe.encode_and_decode(
        _read_documents(spark, data_dir), bpe.ByteBpe.from_ranks()
    )
    token_ids_str = array_join(col("token_ids").cast("array<string>"), " ")
    return tokenized_df.select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        sha2(token_ids_str, 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the one to keep."""
    return NearDedup().classify(_read_documents(spark, data_dir))


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether they are typical for its language and source."""
    return quality.evaluate_quality(_read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the host's template boilerplate."""
    extracted_df = extract_main_text(
        repartition_if_needed(read_table(spark, data_dir, "pages"))
    )
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, along with the replaced spans.

    Set `SECRET_SETTING` in the session before producing results that will be shared.
    """
    secret = spark.conf.get(SECRET_SETTING, TRIAL_SECRET)
    pseudonymized_df = pseudonymize(_read_documents(spark, data_dir), secret)
    n_replaced = _array_size("pii").alias("n_replaced")
    return pseudonymized_df.select(
        "doc_id", "text", n_replaced, _format_spans(col("pii")).alias("spans")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is duplicated in the corpus, with a digest of the remainder."""
    deduped_df = SuffixDedup().remove(_read_documents(spark, data_dir))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def inclusion_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's digest and the sibling hashes on its path to the corpus Merkle root."""
    return MerkleManifest.build(read_table(spark, data_dir, "documents")).prove()


def collapsed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's runs of repeated words and its text with those runs collapsed."""
    collapsed_df = PeriodicRuns().collapse(_read_documents(spark, data_dir))
    return collapsed_df.select("doc_id", "n_words", "runs", "collapsed")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose ID is divisible by 100, excluding itself."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors_df).search(
        vectors_df.filter(col("vec_id") % 100 == 0)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if too few partitions have rows."""
    docs = read_table(spark, data_dir, "documents")
    threshold = spark.sparkContext.defaultParallelism / 2
    partition_ids = docs.select(spark_partition_id()).distinct()
    return (
        repartition_to_cores(docs)
        if len(docs.inputFiles()) <= threshold and partition_ids.count() <= threshold
        else docs
    )


def _array_size(values: Column | str) -> Column:
    return size(values).cast("bigint")


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of kind:start:end."""
    return array_join(
        transform(spans, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
    )
