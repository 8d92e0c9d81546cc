import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from newsloom.llm import queries
from newsloom.llm.corpus import CORPUS_TABLES
from newsloom.llm.language_id import (
    identify_language,
    is_held_out,
    filter_identified,
    learn_profiles,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support.compare import make_df, collect_sorted_tuples


def labelled(spark, n_docs=45):
    languages = list(SYLLABLES) * (n_docs // 3)
    rows = [
        (doc_id, prose(doc_id, 40, lang), lang, "web", 0)
        for doc_id, lang in enumerate(languages)
    ]
    return make_df(spark, CORPUS_TABLES["documents"], rows), rows


def rank_ngrams(texts, profile_size):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", " ".join(texts).lower()):
        padded = f" {word} "
        counts.update(
            padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)
        )
        counts.update(word)
    sorted_ngrams = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))
    return {ngram: rank for rank, ngram in enumerate(sorted_ngrams[:profile_size])}


def test_scores_match_out_of_place_distances(spark):
    docs, rows = labelled(spark)
    lang_profiles = {
        lang: rank_ngrams([row[1] for row in rows if row[2] == lang], 60)
        for lang in SYLLABLES
    }
    texts = [
        prose(99, 30_000, "cc"),
        "Kaki, SCHUNG-7да!",
        "k",
        prose(98, 25, "bb").title(),
    ]
    result_df = identify_language(documents(spark, texts), learn_profiles(docs, 60))
    for text, (_, lang, score) in zip(
        texts, collect_sorted_tuples(result_df, "doc_id", "lang_pred", "score")
    ):
        doc_ranks = rank_ngrams([text], 60)
        distances = {
            name: sum(
                abs(doc_ranks[ngram] - ranks[ngram]) if ngram in ranks else 60
                for ngram in doc_ranks
            )
            for name, ranks in lang_profiles.items()
        }
        assert lang == min(distances, key=distances.get)
        assert score == pytest.approx(1 - distances[lang] / (60 * len(doc_ranks)))


def test_predicts_language_of_held_out_documents(spark, data_dir, stored):
    predictions = {
        row.doc_id: row for row in queries.document_languages(spark, data_dir).collect()
    }
    docs = stored("documents")
    held_out = [row for row in docs if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2]
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        row["doc_id"] for row in held_out
    }
    eval_rows = [row for row in held_out if row["lang"] and row["text"]]
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in eval_rows]
        )
        > 0.95
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    docs, _ = labelled(spark)
    relabelled_df = docs.withColumn(
        "lang", when(is_held_out(), "zz").otherwise(col("lang"))
    )
    results = []
    for name, df in ("true", docs), ("false", relabelled_df):
        df.write.parquet(str(tmp_path / name / "documents.parquet"))
        results.append(
            collect_sorted_tuples(
                queries.document_languages(spark, str(tmp_path / name))
            )
        )
    assert results[0] == results[1]


def test_rejects_unknown_scripts_and_texts_without_letters(spark):
    docs = documents(spark, [prose(7, 3), "ภาษาไทย", "12 ́", None, "𝒜𝒷"])
    profiles = learn_profiles(labelled(spark)[0])
    assert collect_sorted_tuples(filter_identified(docs, profiles), "doc_id") == [(0,)]
    predictions = collect_sorted_tuples(
        identify_language(docs, profiles), "doc_id", "lang_pred"
    )
    assert [lang for _, lang in predictions] == ["aa", "aa", "und", "und", "aa"]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    profiles = learn_profiles(docs)
    predictions = collect_sorted_tuples(
        identify_language(docs, profiles), "doc_id", "lang_pred"
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) and predictions.count((4, "aa")) == 3
    assert [doc_id for doc_id, lang in predictions if lang == "und"] == [
        None,
        1,
        2,
        3,
        8,
    ]
    filtered_df = filter_identified(docs, profiles)
    assert (
        filtered_df.columns == docs.columns
        and collect_sorted_tuples(filtered_df, "score") == [("x",)] * 7
    )


def test_unlabelled_corpus_rejects_only_texts_without_letters(spark):
    docs = documents(spark, ["word", "1"], lang=None)
    for profiles in learn_profiles(docs), learn_profiles(documents(spark, [])):
        predictions = collect_sorted_tuples(
            identify_language(docs, profiles), "doc_id", "lang_pred", "accepted"
        )
        assert predictions == [(0, "und", True), (1, "und", False)]
        assert filter_identified(documents(spark, []), profiles).count() == 0
