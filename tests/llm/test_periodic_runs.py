"""Test periodic run detection and convolution-based pattern matching against brute force."""

import random
import re
import time

import numpy as np
import pytest

from newsloom.llm import ntt, queries
from newsloom.llm.batches import sizes_to_offsets
from newsloom.llm.periodic_runs import PeriodicRuns, most_repeated_run
from tests.llm import plain
from tests.llm.samples import documents, make_edge_case_documents, prose
from tests.support.compare import assert_same_rows, collect_sorted_tuples


def split_words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_row(doc_id, text) -> dict:
    words = split_words(text)
    runs = plain.periodic_runs(words)
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "runs": [dict(zip(("start", "length", "period"), run)) for run in runs],
        "collapsed": plain.collapsed(words, runs),
    }


def make_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    if not depth:
        return rng.choices(range(3), k=rng.randint(0, 3))
    unit = [
        x for _ in range(rng.randint(1, 2)) for x in make_nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[: rng.randint(0, 6 * len(unit))] + make_nested_repeats(rng, 0)


@pytest.mark.parametrize("length", [1, 2, 8, 64])
@pytest.mark.parametrize("values", [(0, 1), (5, 2**31 - 1)])
def test_ntt_occurrences_match_direct_comparison(length, values):
    rng = np.random.default_rng(length)
    windows = rng.choice(values, (2 * length, 300), p=(0.97, 0.03))
    blocks = rng.choice(values, (length, 300), p=(0.99, 0.01))
    expected = [
        (windows[offset : offset + length] == blocks).all(axis=0)
        for offset in range(length)
    ]
    assert np.array_equal(ntt.find_occurrences(blocks, windows), expected) and np.any(
        expected
    )


def test_sum_divisible_by_one_prime_is_not_a_match():
    windows = np.array([[ntt.PRIMES[0][0], 0], [0, 0]])
    assert ntt.find_occurrences(np.zeros((1, 2), np.int64), windows).tolist() == [
        [False, True]
    ]


@pytest.mark.parametrize(("min_words", "min_repeats"), [(6, 4), (1, 4), (30, 5)])
def test_nested_and_overlapping_runs_match_brute_force(min_words, min_repeats):
    rng = random.Random(min_words)
    texts = [make_nested_repeats(rng, rng.randint(0, 4)) for _ in range(600)]
    offsets = sizes_to_offsets(np.array(list(map(len, texts))))
    actual = PeriodicRuns(min_words, min_repeats).find(
        np.concatenate(texts).astype(int), offsets
    )
    expected = [
        [offset + start, offset + start + length, period]
        for offset, text in zip(offsets, texts)
        for start, length, period in plain.periodic_runs(text, min_words, min_repeats)
    ]
    assert actual.T.tolist() == expected and actual[2].max() > 100


def test_avoids_quadratic_runtime_on_highly_repetitive_texts():
    repeated_word = np.zeros(200_000, int)
    long_period = np.tile(np.append(np.zeros(39_999, int), 1), 5)
    start_time = time.process_time()
    runs = PeriodicRuns().find(
        np.append(repeated_word, long_period), np.array([0, 200_000, 400_000])
    )
    assert time.process_time() - start_time < 60
    expected = [[0, 200_000, 1], [200_000, 239_999, 1], [200_000, 400_000, 40_000]]
    assert runs.T.tolist()[:3] == expected and runs.shape[1] == 7


def test_collapsed_texts_match_brute_force(spark, data_dir, stored):
    expected = [expected_row(doc["doc_id"], doc["text"]) for doc in stored("documents")]
    assert_same_rows(queries.collapsed_texts(spark, data_dir), expected)


def test_collapse_respects_thresholds_whitespace_and_document_boundaries(spark):
    texts = [
        "a " * 5,
        "a " * 6,
        "a a a",
        "a\ta\na\r\na\x0ba  a",
        "A a a a a a",
        "a\xa0" * 9,
        None,
    ]
    texts += [
        "x " + "a b " * 3 + "a",
        "x " + "a b " * 4 + "y",
        f"{prose(1, 37)} " * 4,
        "",
    ]
    result_df = PeriodicRuns().collapse(documents(spark, texts).coalesce(1))
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    expected = [expected_row(*id_and_text) for id_and_text in enumerate(texts)]
    assert_same_rows(result_df.select(*expected[0]), expected)
    assert [len(row["runs"]) for row in expected] == [0, 1, 0, 1, 0, 0, 0, 0, 1, 1, 0]


def test_most_repeated_run_breaks_ties_by_earliest_start(spark):
    texts = ["a b " * 6 + "c " * 6, "c " * 6 + "a b " * 6 + "a", "no run"]
    result_df = PeriodicRuns().collapse(documents(spark, texts))
    most_repeated = collect_sorted_tuples(
        result_df.select("doc_id", most_repeated_run("runs"))
    )
    assert most_repeated == [(0, (0, 12, 2)), (1, (6, 13, 2)), (2, None)]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    rows = PeriodicRuns().collapse(docs).collect()
    assert len(rows) == docs.count() and {row["a.b"] for row in rows} == {"x"}
    assert all(row.collapsed == " ".join(split_words(row.text)) for row in rows)
    assert max(row.n_words for row in rows) == 150_000
    assert PeriodicRuns().collapse(documents(spark, [])).collect() == []
