"""Tests for rule-based and approximate operators on small synthetic texts."""

import datetime as dt
import os
import random
import uuid

import numpy as np
import pytest
from newsloom.operators.insights import sketches
from newsloom.operators.insights.companies import aggregate_daily_sentiment
from newsloom.operators.insights.summaries import summarize
from newsloom.operators.language.segment import Segmenter
from newsloom.operators.language.translate import (
    PHRASE_TABLE_SCHEMA,
    make_model_translator,
    make_phrase_translator,
    build_finance_phrase_table,
    translate_articles,
)
from newsloom.queries.insights import parse_scores
from tests.support.compare import make_df, settings, collect_sorted_tuples
from tests.support.sites import SITES, march_date


def test_parser_attachment_scores_exceed_threshold_on_held_out_data(spark, data_dir):
    overall = (
        parse_scores(spark, data_dir)
        .filter("fold = 'test' AND relation IS NULL")
        .first()
    )
    assert overall.unlabelled >= overall.labelled > 0.9


def test_phrase_table_translates_dates_and_amounts_and_preserves_other_text(spark):
    rows = [
        (1, "u", None, "ข่าว5 ล้านบาทข่าว\n \n1 มี.ค. 2563"),
        (2, "v", "บาท", None),
        (3, "w", "", ""),
    ]
    articles = make_df(
        spark, "article_id int, url string, title string, body string", rows
    )
    assert collect_sorted_tuples(
        translate_articles(
            articles, make_phrase_translator(build_finance_phrase_table(spark))
        )
    ) == [
        (1, "u", None, "ข่าว5 million baht ข่าว\n \n1 March 2563", 8 / 18),
        (2, "v", "baht", None, 0),
        (3, "w", "", "", 0),
    ]


def test_phrase_translator_uses_longest_match(spark):
    phrases = [
        ("ตลาด", "market"),
        (" ตลาดหุ้น", "stock market"),
        ("ขึ้น", "up"),
        ("ขึ้น", "rose"),
    ]
    translator = make_phrase_translator(
        make_df(spark, PHRASE_TABLE_SCHEMA, [*phrases, ("", "x"), ("มาก", None)])
    )
    articles = spark.sql(
        "SELECT 1 article_id, 'u' url, 'ตลาดหุ้นขึ้นมาก' title, 'ตลาด' body"
    )
    assert collect_sorted_tuples(
        translate_articles(articles, translator), "title", "body"
    ) == [("stock market rose มาก", "market")]


def test_each_worker_loads_the_translation_model_once(spark):
    def load_model():
        instance_id = f"{os.getpid()} {uuid.uuid4()}"
        return lambda lines: [instance_id] * len(lines)

    articles = spark.sql(
        "SELECT id article_id, 'u' url, string(id) title, '' body FROM range(300)"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        instance_ids = set(
            collect_sorted_tuples(
                translate_articles(articles, make_model_translator(load_model)), "title"
            )
        )
    assert len(instance_ids) == len({title.split()[0] for (title,) in instance_ids})


def test_daily_sentiment_counts_each_article_once_per_ticker(spark):
    rows = [
        (march_date(1), "positive", ["ACME", "ACME", "Zed", "ZED"]),
        (None, "positive", ["ACME"]),
    ]
    rows += [
        (march_date(1), "neutral", ["ACME", "NEW"]),
        (march_date(2), "negative", ["ZED"]),
    ]
    sentiments = make_df(
        spark, "news_date date, sentiment string, names array<string>", rows
    )
    tags = make_df(spark, "tag string", zip(["acme", "ACME", "zed", "", None]))
    assert collect_sorted_tuples(aggregate_daily_sentiment(sentiments, tags)) == [
        ("ACME", march_date(1), 2, 1, 1, 0, 0.5),
        ("ZED", march_date(1), 1, 1, 0, 0, 1),
        ("ZED", march_date(2), 1, 0, 0, 1, -1),
    ]


def test_summarize_handles_edge_cases(spark):
    bodies = ["a b c\na b\n\n d ", "!\n?\ne", "f", "g\ng\ng", "...", None]
    articles = make_df(spark, "article_id int, body string", enumerate(bodies))
    assert collect_sorted_tuples(
        summarize(articles, Segmenter(make_df(spark, "term string", [])))
    ) == [
        (0, 3, "a b c\nd", 1),
        (1, 3, "!\ne", 1),
        (2, 1, "f", 1),
        (3, 3, "g\ng", 1),
    ]


def test_finds_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    token_expr = "if(id % 500 = 0, 'Often', if(id % 1001 = 1, 'seldom', string(id)))"
    tokens = spark.range(300_000).selectExpr(
        "DATE '2020-03-31' AS run_date", f"{token_expr} AS token"
    )
    ((month, word, count, n_words),) = collect_sorted_tuples(
        sketches.find_frequent_words(tokens)
    )
    assert (month, word, n_words) == (march_date(1), "often", 300_000)
    assert count == pytest.approx(600, abs=300)


def test_weekly_rollup_of_daily_sketches_does_not_double_count_names(spark):
    mentions = spark.range(150_000).selectExpr(
        "'org' AS kind",
        "DATE '2020-03-01' + int(id / 50000) AS run_date",
        "string(id % 70000) AS name",
    )
    weekly_counts = sketches.estimate_weekly_distinct_names(
        sketches.build_daily_name_sketches(mentions)
    )
    assert collect_sorted_tuples(
        weekly_counts, "week_start", "n_mentions", "approx_names"
    ) == [
        (None, 150_000, pytest.approx(70_000, rel=0.05)),
        (
            march_date(2) - dt.timedelta(weeks=1),
            50_000,
            pytest.approx(50_000, rel=0.05),
        ),
        (march_date(2), 100_000, pytest.approx(70_000, rel=0.05)),
    ]


def test_length_quantiles_skip_blank_bodies_and_include_unknown_sites(spark):
    rows = [("blog.example", ["x"] * length) for length in range(1, 101)]
    rows += [
        ("blog.example", None),
        ("wire.example", None),
        ("unlisted.example", ["x"]),
    ]
    segmented = make_df(spark, "site string, tokens array<string>", rows)
    assert collect_sorted_tuples(
        sketches.compute_length_quantiles(segmented, make_df(spark, "sites", SITES))
    ) == [
        ("blog", 100, 50, 90, 99, 100),
        ("unknown", 1, 1, 1, 1, 1),
    ]
