"""Word and token reports covering the lexicon, segmentation and tagger input features."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, get, lit, posexplode

from newsloom.functions import tokens
from newsloom.functions.arrays import with_pushdown_barrier
from newsloom.functions.dates import thai_date
from newsloom.operators.language import evaluation, segment, vocabulary
from newsloom.operators.language.annotate import extract_gold_entities
from newsloom.plans import publish
from newsloom.plans.loading import (
    load_current_articles,
    load_labelled_docs,
    load_records,
    load_segmenter,
    load_terms,
)
from newsloom.runtime import new_work_folder
from newsloom.sources.tables import Tables

OLD_WORD_LIST_DATE = dt.date(2020, 1, 31)


def _load_labelled_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    exploded_tokens = posexplode(with_pushdown_barrier("tokens")).alias("pos", "token")
    return load_labelled_docs(Tables(spark, data_dir)).select("doc_id", exploded_tokens)


def lexicon_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segmentation lexicon as trimmed, deduplicated terms."""
    return load_terms(Tables(spark, data_dir))


def segment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each article body and flag the tokens matched from the lexicon."""
    tables = Tables(spark, data_dir)
    return load_segmenter(tables).flagged_token_rows(
        load_records(tables), ["article_id"]
    )


def segmentation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score lexicon-based segmentation against the gold tokens of each labelled document."""
    tables = Tables(spark, data_dir)
    docs = load_labelled_docs(tables).withColumn("text", array_join("tokens", ""))
    segmented = load_segmenter(tables).segment(docs, "text", "predicted")
    counts = evaluation.segmentation_counts(segmented, "tokens", "predicted")
    return counts.select("*", evaluation.f1())


def lexicon_update_resegment(
    spark: SparkSession, data_dir: str, old_until: dt.date = OLD_WORD_LIST_DATE
) -> DataFrame:
    """Return the articles whose segmentation is changed by terms added after `old_until`."""
    tables = Tables(spark, data_dir)
    terms = load_terms(tables)
    is_old = col("added_on") <= old_until
    old_terms = terms.filter(is_old)
    added_terms = terms.filter(~is_old)
    return segment.find_changed_segmentations(
        load_records(tables), old_terms, added_terms
    )


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that recur in current articles but are missing from the lexicon."""
    tables = Tables(spark, data_dir)
    articles = load_current_articles(tables, "site", "body")
    return segment.find_lexicon_candidates(
        articles, load_terms(tables), load_segmenter(tables)
    )


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold token with the normalized form used by the POS and currency taggers."""
    return _load_labelled_tokens(spark, data_dir).withColumn(
        "norm", tokens.normalize(col("token"))
    )


def numeric_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold tokens with each number, such as 1 , 000, collapsed into one token."""
    collapsed_tokens = posexplode(tokens.fold_numbers(col("tokens"))).alias(
        "out_pos", "folded"
    )
    docs = load_labelled_docs(Tables(spark, data_dir))
    return docs.select("doc_id", collapsed_tokens).select(
        "doc_id", "out_pos", "folded.*"
    )


def token_casing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the casing class and frequency of each distinct gold token."""
    return (
        vocabulary.count_tokens(load_labelled_docs(Tables(spark, data_dir)))
        .withColumnRenamed("count", "n_uses")
        .withColumn("casing", tokens.casing(col("token")))
        .withColumn("casing_name", get(lit(tokens.CASING_NAMES), "casing"))
    )


def char_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each distinct gold token as an array of 70 character IDs."""
    token = col("token")
    distinct_tokens = _load_labelled_tokens(spark, data_dir).select(token).distinct()
    return distinct_tokens.withColumns(
        {"ids": tokens.char_ids(token), "n_unknown": tokens.n_unknown_chars(token)}
    )


def word_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word ID and match type of each gold token in each tagger's vocabulary."""
    vocab = Tables(spark, data_dir).read("tagger_vocab").drop("vec")
    encoded_tokens = vocabulary.look_up_words(
        _load_labelled_tokens(spark, data_dir), vocab
    )
    return encoded_tokens.select("doc_id", "task", "pos", "form", "word_id", "matched")


def sequence_features(
    spark: SparkSession, data_dir: str, task: str = "pos"
) -> DataFrame:
    """Encode each labelled document as aligned word, casing and character arrays for `task`."""
    tables = Tables(spark, data_dir)
    return vocabulary.build_sequence_features(
        load_labelled_docs(tables), tables.read("tagger_vocab"), task
    )


def vocabulary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each tagger's vocabulary from the training set and write it partitioned by task."""
    path = f"{new_work_folder(spark)}/vocabularies"
    train_docs = load_labelled_docs(Tables(spark, data_dir)).filter(
        col("fold") == "train"
    )
    vocab = vocabulary.build_vocabulary(train_docs)
    vocab.write.partitionBy("task").parquet(path)
    return spark.read.schema(vocab.schema).parquet(path).select(*vocab.columns)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tagger's daily vocabulary coverage of the news tokens."""
    tables = Tables(spark, data_dir)
    news_tokens = load_segmenter(tables).token_rows(load_records(tables), ["run_date"])
    return vocabulary.compute_vocabulary_coverage(
        news_tokens, tables.read("tagger_vocab")
    )


def thai_date_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct gold date mention with its parsed date, or null if unparseable."""
    return (
        extract_gold_entities(load_labelled_docs(Tables(spark, data_dir)), ["dat"])
        .groupBy("text")
        .agg(count("*").alias("n_mentions"))
        .withColumn("parsed_date", thai_date("text"))
    )


def api_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each current article as nested JSON with paragraphs and number-masked tokens."""
    tables = Tables(spark, data_dir)
    articles = load_current_articles(
        tables, "source", "news_date", "tag", "news_type", "body"
    )
    return publish.export_api_documents(
        articles, load_segmenter(tables), new_work_folder(spark)
    )
