import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsloom.llm import queries
from newsloom.llm.suffix_array import compute_lcp_array, sort_suffixes
from newsloom.llm.suffix_dedup import SuffixDedup
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose
from tests.support.compare import assert_same_rows, collect_sorted_tuples


def assert_matches_brute_force(docs, texts, **options):
    dedup = SuffixDedup(**options)
    actual = collect_sorted_tuples(
        dedup.remove(docs), "text", "removed_spans", "kept_bytes"
    )
    expected = dict(zip(texts, plain.remove_repeated_runs(texts, dedup.width)))
    assert len(actual) == len(texts)
    for text, spans, kept_bytes in actual:
        assert (list(map(tuple, spans)), kept_bytes) == expected[text]


@settings(max_examples=200)
@given(
    st.lists(st.sampled_from([1, 2, 257]), min_size=1, max_size=40), st.integers(1, 9)
)
def test_suffix_ranks_and_lcp_array_match_naive_sort(pattern, n_repeats):
    symbols = pattern * n_repeats
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    ranks = sort_suffixes(np.array(symbols, np.uint16))
    assert [suffixes[rank] for rank in ranks] == [
        symbols[start:] for start in range(len(symbols))
    ]
    runs = np.arange(n_repeats) * len(pattern), np.full(n_repeats, len(pattern))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    assert (
        compute_lcp_array(np.array(symbols, np.uint16), ranks, *runs).tolist()
        == expected_lcp
    )


def test_repeated_passages_report_matches_brute_force(spark, data_dir, stored):
    expected = stored("documents")
    for row, (spans, kept_bytes) in zip(
        expected, plain.remove_repeated_runs([r["text"] for r in expected], 200)
    ):
        row["n_bytes"] = len((row["text"] or "").encode())
        row["n_removed"], row["n_spans"] = row["n_bytes"] - len(kept_bytes), len(spans)
        row["kept_sha256"] = plain.sha256(kept_bytes)
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


def test_matches_respect_exact_width_and_document_boundaries(spark):
    a, b, c = (prose(seed, 90)[:300] for seed in (1, 2, 3))
    texts = [
        f"1{a[:200]}2",
        f"3{a[:200]}4",
        f"5{b[:199]}6",
        f"7{b[:199]}8",
        c[:150],
        c[150:],
        c,
    ]
    texts += [
        "x" * 200,
        "y" * 201,
        "é" * 101,
        "ab" * 4000 + "c",
        f"{prose(4, 50)}|{prose(4, 50)}",
    ]
    assert_matches_brute_force(documents(spark, texts).coalesce(1), texts)


@pytest.mark.parametrize(("width", "shard_bytes"), [(11, 64), (14, 2**19), (50, 400)])
def test_random_repeats_in_small_and_split_shards(spark, width, shard_bytes):
    rng = random.Random(width)
    fragments = (
        ["a", "b"]
        if width < 50
        else [prose(i, i) for i in range(1, 9)] + ["é", "aaaaaaa"]
    )
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(150)]
    assert_matches_brute_force(
        documents(spark, texts), texts, width=width, shard_bytes=shard_bytes
    )


def test_line_shared_by_all_documents_is_merged_across_shards(spark):
    rng = random.Random(1)
    shared_line = prose(1, 60)[:197]
    texts = [
        f"{prose(i, 9)}{rng.randrange(40)}{shared_line}{rng.randrange(500)}."
        for i in range(400)
    ]
    assert_matches_brute_force(documents(spark, texts), texts, shard_bytes=4096)


def test_edge_case_rows_empty_table_and_invalid_width(spark):
    assert_matches_brute_force(
        make_edge_case_documents(spark), [row[1] for row in EDGE_CASE_ROWS]
    )
    assert_matches_brute_force(documents(spark, []), [])
    with pytest.raises(ValueError, match="width"):
        SuffixDedup(width=4)
