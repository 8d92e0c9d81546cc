"""Tests for join-based scoring with linear taggers that are too large to broadcast."""

import itertools

from newsloom.operators.language import joined_scoring
from newsloom.operators.language.tagging import LinearTaggers
from newsloom.sources.taggers import TaggerTables
from tests.support.compare import make_df, shuffled_bytes, collect_sorted_tuples


def make_tagger_tables(spark):
    vocab = [("pos", f"w{word_id}", word_id) for word_id in range(50)]
    weight_keys = itertools.product(range(-2, 3), range(50), [None], range(4))
    weights = [("pos", *key, i**3 % 101) for i, key in enumerate(weight_keys)]
    return TaggerTables(
        make_df(spark, "task string, token string, word_id bigint", vocab),
        make_df(spark, "tagger_weights", weights),
        make_df(spark, "tagger_models", [("pos", list("ABCD"))]),
    )


def test_shuffles_whole_documents_and_preserves_duplicates_and_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(joined_scoring, "TOKENS_PER_BUNDLE", 20_000, raising=False)
    docs = spark.range(200, numPartitions=2).selectExpr(
        "timestamp_seconds(id % 150) stored_at",
        "transform(sequence(1, 500), no -> concat('w', pmod(hash(id % 150, no), 60))) tokens",
    )
    tables = make_tagger_tables(spark)
    bytes_before = shuffled_bytes(spark)
    joined_rows = collect_sorted_tuples(LinearTaggers(tables, max_rows=0).tag(docs))
    assert shuffled_bytes(spark) - bytes_before < 20 * 200 * 500
    assert joined_rows == collect_sorted_tuples(LinearTaggers(tables).tag(docs))


def test_handles_documents_without_tokens_and_empty_input(spark):
    taggers = LinearTaggers(make_tagger_tables(spark), max_rows=0)
    docs = make_df(spark, "no int, tokens array<string>", [(0, None), (1, [])])
    assert collect_sorted_tuples(taggers.tag(docs), "no", "decisions.label_no_0") == [
        (0, None),
        (1, []),
    ]
    assert taggers.tag(docs.limit(0)).collect() == []
