"""Tests for word lookups against a vocabulary that is too large to broadcast."""

from pyspark.sql.functions import col, format_string, length, spark_partition_id, when

from newsloom.operators.joins import N_SALTS, join_salted
from newsloom.operators.language.vocabulary import look_up_words
from newsloom.sources.taggers import UNKNOWN_TOKEN
from tests.support.compare import make_df

VOCAB_SCHEMA = "task string, token string, word_id bigint"


def test_shuffle_lookup_matches_broadcast_lookup(spark):
    vocab_rows = [
        ("org", UNKNOWN_TOKEN, 1),
        ("org", "acme", 2),
        ("org", "Bank", 3),
        ("per", "Bank", 7),
    ]
    token_rows = [*enumerate(["ACME", "acme", "Bank", "bank", "", None]), (0, "ACME")]
    tokens = make_df(spark, "pos int, token string", token_rows)
    vocab = make_df(spark, VOCAB_SCHEMA, vocab_rows)
    broadcast_df, shuffled_df = (
        look_up_words(tokens, vocab, ["org", "per"], max_bytes).orderBy("task", "pos")
        for max_bytes in (2**20, 0)
    )
    shuffled_rows = shuffled_df.collect()
    assert (shuffled_df.columns, shuffled_rows) == (
        broadcast_df.columns,
        broadcast_df.collect(),
    )
    assert [row.word_id for row in shuffled_rows[:7]] == [2, 2, 2, 3, 1, 1, 1]
    assert [row.word_id for row in shuffled_rows[7:]] == [
        None,
        None,
        None,
        7,
        None,
        None,
        None,
    ]


def test_skewed_token_is_spread_across_partitions_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    token = when(col("id") % 3 == 0, " ").otherwise(
        format_string("w%d", col("id") % 999)
    )
    tokens = session.range(30_000).withColumn("token", token)
    vocab = make_df(session, VOCAB_SCHEMA, [("org", UNKNOWN_TOKEN, 1), ("org", " ", 2)])
    result_df = look_up_words(tokens, vocab, ["org"], max_bytes=0)
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 5


def test_salted_join_replicates_lookup_rows_only_for_used_salts(spark):
    word = when(col("id") > 0, "common").otherwise("rare")
    skewed_df = spark.range(5_000).withColumn("word", word)
    replica_counts = {}

    def with_lengths(salted_keys):
        replica_counts.update(salted_keys.groupBy("word").count().collect())
        return salted_keys.withColumn("length", length("word"))

    joined = join_salted(skewed_df, ["word"], with_lengths)
    assert dict(joined.groupBy("length").count().collect()) == {6: 4_999, 4: 1}
    assert replica_counts == {"common": N_SALTS, "rare": 1}
