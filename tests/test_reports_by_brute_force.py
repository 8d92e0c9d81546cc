"""Compare iterative, numeric and approximate reports with dense-matrix and brute-force references."""

import bisect
import datetime as dt
import itertools
import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from newsloom.operators.language.translate import make_model_translator
from newsloom.queries import (
    annotation,
    annotation_sql,
    archive,
    archive_sql,
    insights,
    insights_sql,
    text_sql,
)
from tests.support import graphs
from tests.support.compare import assert_same_rows, write_table
from tests.support.crawler import read_rows
from tests.support.language import is_tree, strip, words

CURRENT_ARTICLES_SUBQUERY = f"({archive_sql.CURRENT_ARTICLES})"


@pytest.fixture(scope="module")
def name_sets(sql):
    return sql(f"""
        SELECT list(DISTINCT name) AS names
        FROM ({annotation_sql.ARTICLE_ENTITIES}) SEMI JOIN {CURRENT_ARTICLES_SUBQUERY} USING (article_id)
        WHERE kind = 'org' AND name IS NOT NULL GROUP BY article_id
    """)["names"].to_pylist()


@pytest.fixture(scope="module")
def current_tokens(sql):
    rows = sql(f"""
        SELECT id, list(token ORDER BY pos) AS tokens
        FROM ({text_sql.ARTICLE_TOKENS}) SEMI JOIN {CURRENT_ARTICLES_SUBQUERY} ON id = article_id GROUP BY id
    """)
    return {
        row["id"]: row["tokens"] for row in rows.to_pylist() if words(row["tokens"])
    }


def test_legacy_snapshot_import_matches_article_records(spark, data_dir, sql, tmp_path):
    records = []
    for snapshot in read_rows(data_dir, "legacy_snapshots"):
        try:
            records_by_row_no = json.loads(json.loads(snapshot["payload"] or ""))
        except ValueError:
            continue
        run_date = dt.datetime.strptime(snapshot["file_name"][-13:-5], "%Y%m%d").date()
        records += [
            record
            | {
                "article_id": snapshot["snapshot_id"],
                "site": row_no,
                "run_date": run_date,
            }
            | {"news_type": record["type"], "date_text": str(record["date"])}
            for row_no, record in records_by_row_no.items()
        ]
    write_table(tmp_path / "records.parquet", "articles", records)
    expected = sql(f"""
        WITH articles AS (FROM '{tmp_path}/records.parquet')
        SELECT article_id AS snapshot_id, site::INT AS row_no, run_date, url, {archive_sql.RECORD_COLUMNS}
        FROM ({archive_sql.ARTICLE_RECORDS})
    """)
    assert_same_rows(archive.legacy_snapshot_import(spark, data_dir), expected)


def test_network_scores(spark, data_dir, sql):
    embeddings = {
        (row["task"], row["word_id"]): row["vec"]
        for row in read_rows(data_dir, "tagger_vocab")
    }
    models = {row["task"]: row for row in read_rows(data_dir, "tagger_models")}
    docs = sql(f"""
        WITH found AS ({text_sql.WORD_IDS})
        SELECT doc_id, task, list(word_id ORDER BY pos) AS ids, list(chars ORDER BY pos) AS chars
        FROM found
        JOIN (SELECT form, {text_sql.char_ids("form")} AS chars FROM found GROUP BY form)
        USING (form) GROUP BY ALL
    """)
    expected = []
    for doc, chars in zip(docs.drop_columns("chars").to_pylist(), docs["chars"]):
        model = models[doc["task"]]
        word_vectors = np.pad(
            [embeddings[doc["task"], word_id] for word_id in doc["ids"]],
            ((1, 1), (0, 0)),
        )
        char_ids = chars.values.flatten().to_numpy().reshape(-1, 70)
        pooled_chars = np.array(model["char_vecs"])[char_ids].max(axis=1)
        inputs = np.hstack(
            [word_vectors[:-2], word_vectors[1:-1], word_vectors[2:], pooled_chars]
        )
        exp_logits = np.exp(np.tanh(inputs @ model["hidden_w"]) @ model["output_w"])
        expected += [
            {
                "doc_id": doc["doc_id"],
                "task": doc["task"],
                "pos": pos,
                "label_no": int(label_index),
            }
            | {
                "label": model["label_names"][label_index].strip(),
                "probability": probability,
            }
            for pos, (label_index, probability) in enumerate(
                zip(exp_logits.argmax(1), exp_logits.max(1) / exp_logits.sum(1))
            )
        ]
    assert_same_rows(annotation.network_scores(spark, data_dir), expected)


def test_organization_rank(spark, data_dir, name_sets):
    assert_same_rows(
        insights.organization_rank(spark, data_dir), graphs.compute_pagerank(name_sets)
    )


def test_organization_groups(spark, data_dir, name_sets):
    assert_same_rows(
        insights.organization_groups(spark, data_dir), graphs.groups(name_sets)
    )


def test_approx_distinct_entity_counts_are_within_five_percent(spark, data_dir, sql):
    exact_counts = sql(f"""
        SELECT kind, date_trunc('week', run_date)::DATE AS week_start, count(*) AS n_mentions,
            count(DISTINCT name) AS n_names
        FROM ({annotation_sql.ARTICLE_ENTITIES}) JOIN articles USING (article_id)
        WHERE name IS NOT NULL GROUP BY GROUPING SETS ((kind, week_start), (kind))
    """).to_pylist()
    rows = insights.approx_distinct_entities(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    estimates = {(row.kind, row.week_start): row for row in rows}
    for expected in exact_counts:
        estimate = estimates[expected["kind"], expected["week_start"]]
        assert estimate.n_mentions == expected["n_mentions"]
        assert estimate.approx_names == pytest.approx(
            expected["n_names"], rel=0.05, abs=2
        )


def test_approx_frequent_words_includes_frequent_and_excludes_rare(
    spark, data_dir, sql
):
    exact_counts = sql(f"""
        SELECT date_trunc('month', run_date)::DATE AS month_start, word, sum(tf)::BIGINT AS n_uses,
            (sum(sum(tf)) OVER (PARTITION BY month_start))::BIGINT AS n_words
        FROM ({insights_sql.POSTINGS}) JOIN articles USING (article_id) GROUP BY month_start, word
    """).to_pylist()
    estimates = {
        row[:2]: row
        for row in insights.approx_frequent_words(spark, data_dir).collect()
    }
    for expected in exact_counts:
        row, n_words = (
            estimates.pop((expected["month_start"], expected["word"]), None),
            expected["n_words"],
        )
        if row is None:
            assert expected["n_uses"] < 0.002 * n_words
        else:
            assert row.n_words == n_words and expected["n_uses"] >= 0.001 * n_words
            assert abs(row.approx_count - expected["n_uses"]) <= 0.001 * n_words
    assert not estimates


def test_length_quantiles(spark, data_dir, sql):
    exact_lengths = sql(f"""
        SELECT coalesce(layout, 'unknown') AS name, list(n ORDER BY n) AS lengths
        FROM (SELECT id, count(*) AS n FROM ({text_sql.ARTICLE_TOKENS}) GROUP BY id)
        JOIN articles ON id = article_id LEFT JOIN sites USING (site) GROUP BY name
    """)
    lengths_by_layout = dict(zip(*exact_lengths.to_pydict().values()))
    for row in insights.approx_length_quantiles(spark, data_dir).collect():
        lengths = lengths_by_layout.pop(row.layout)
        assert (row.n_articles, row.max_tokens) == (len(lengths), lengths[-1])
        for length, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert length in lengths
            assert (
                bisect.bisect_left(lengths, length) / len(lengths) <= quantile + 0.005
            )
            assert (
                bisect.bisect_right(lengths, length) / len(lengths) >= quantile - 0.005
            )
    assert not lengths_by_layout


def test_related_articles_approximate_exact_nearest_neighbors(
    spark, data_dir, current_tokens
):
    article_index = {article_id: i for i, article_id in enumerate(current_tokens)}
    term_counts = [Counter(words(tokens)) for tokens in current_tokens.values()]
    word_index = {word: i for i, word in enumerate(set().union(*term_counts))}
    vectors = np.zeros((len(term_counts), len(word_index)))
    for vector, counts in zip(vectors, term_counts):
        vector[[word_index[word] for word in counts]] = list(counts.values())
    vectors *= np.log(len(term_counts) / np.count_nonzero(vectors, axis=0))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, 0)

    rows = insights.related_articles(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows)
    assert max(Counter(row.article_id for row in rows).values()) == 5
    actual = np.array([row.similarity for row in rows])
    assert actual.min() > 0
    np.testing.assert_allclose(
        actual, [similarities[article_index[a], article_index[b]] for a, b, _ in rows]
    )
    assert actual.sum() >= 0.9 * np.sort(similarities)[:, -5:].sum()


def test_summary_coverage_approximates_optimal_paragraph_pair(
    spark, data_dir, current_tokens
):
    doc_freq = Counter(
        word for tokens in current_tokens.values() for word in set(words(tokens))
    )
    rows = insights.news_summaries(spark, data_dir).collect()
    assert sorted(row.article_id for row in rows) == sorted(current_tokens)
    for row in rows:
        tokens = current_tokens[row.article_id]
        weights = {
            word: tf * math.log(1 + len(rows) / doc_freq[word])
            for word, tf in Counter(words(tokens)).items()
        }
        lines = [
            list(line)
            for _, line in itertools.groupby(tokens, lambda token: token == "\n")
        ]
        paragraphs = [
            (strip("".join(line)), set(words(line)))
            for line in lines
            if strip("".join(line))
        ]
        summary_scores = {
            "\n".join(text for text, _ in pair): sum(
                map(weights.get, pair[0][1] | pair[-1][1])
            )
            for pair in itertools.combinations(paragraphs, min(2, len(paragraphs)))
        }
        assert row.n_paragraphs == len(paragraphs)
        assert row.coverage == pytest.approx(
            summary_scores[row.summary] / sum(weights.values())
        )
        assert summary_scores[row.summary] >= 0.75 * max(summary_scores.values())


@pytest.mark.parametrize("report", [insights.syntactic_parse, insights.phrase_chunks])
def test_each_clause_forms_a_dependency_tree(spark, data_dir, sql, report):
    parsed = report(spark, data_dir)
    tagged_words = sql(f"""
        SELECT article_id, pos, token, tag FROM ({annotation_sql.ARTICLE_WORD_CLASSES})
        WHERE {archive_sql.strip_sql("token")} <> ''
    """)
    assert_same_rows(parsed.select(*tagged_words.column_names), tagged_words)
    clauses = defaultdict(dict)
    for word in parsed.toArrow().to_pylist():
        assert word.get("phrase", True)
        assert (word["relation"] == "root") == (word["head_pos"] is None)
        clauses[word["article_id"], word["clause_no"]][word["pos"]] = word["head_pos"]
    assert all(map(is_tree, clauses.values()))
    for heads in clauses.values() if report is insights.phrase_chunks else ():
        (root,) = [pos for pos, head in heads.items() if head is None]
        assert all(
            head in (None, root) or heads[head] == root for head in heads.values()
        )


def test_translation_preserves_line_positions(spark, data_dir, sql):
    def reverse_each_line(text):
        return text and "\n".join(
            line[::-1] if strip(line) else line for line in text.split("\n")
        )

    reversing_translator = make_model_translator(
        lambda: lambda lines: [line[::-1] for line in lines]
    )
    translated = insights.news_translation(spark, data_dir, reversing_translator).drop(
        "untranslated_share"
    )
    expected = [
        row
        | {
            "title": row["title"] and row["title"][::-1],
            "body": reverse_each_line(row["body"]),
        }
        for row in sql(archive_sql.CURRENT_ARTICLES).to_pylist()
    ]
    assert_same_rows(translated, expected)
