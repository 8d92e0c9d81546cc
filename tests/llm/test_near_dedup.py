import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm import queries
from newsloom.llm.darts import WeightedSets, dart_minhash, shingle_sets
from newsloom.llm.near_dedup import NearDedup
from newsloom.llm.prefix_filter import prefix_entries
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose
from tests.support.compare import shuffled_bytes, collect_sorted_tuples


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_near_duplicate_classes_match_brute_force(spark, data_dir, stored):
    expected = plain.cluster_duplicates(
        {row["doc_id"]: row["text"] for row in stored("documents")}
    )
    actual = collect_sorted_tuples(
        queries.near_duplicate_classes(spark, data_dir), "doc_id", "class_id", "keep"
    )
    assert actual == sorted(
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id in expected.items()
    )


@pytest.mark.parametrize("n_elements", [1, 7, 3000])
def test_minhash_collision_rate_matches_weighted_jaccard(n_elements):
    rng = np.random.default_rng(n_elements)
    elements = rng.integers(2**63, size=n_elements, dtype=np.uint64)
    weights_a, weights_b = rng.uniform(0.2, 9, (2, n_elements))
    sets = WeightedSets(
        np.tile(elements, 2), np.append(weights_a, weights_b), np.arange(3) * n_elements
    )
    signature_a, signature_b = dart_minhash(sets, 4000)
    expected = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(expected, abs=0.03)


def test_signatures_are_independent_of_batching():
    texts = [prose(i, 3 * i) for i in range(90)]
    batched = dart_minhash(shingle_sets(pa.array(texts), 5), 125)
    unbatched = [
        dart_minhash(shingle_sets(pa.array([text]), 5), 125)[0] for text in texts
    ]
    np.testing.assert_array_equal(batched, unbatched)
    assert batched[1:].all() and not batched[0].any()


def test_finds_all_duplicates_in_groups_exceeding_block_size(spark):
    variants = [apply_random_edits(prose(1, 120), i, 1 + i % 4) for i in range(150)]
    edit_chain = [prose(2, 120)]
    for i in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1000 + i, 2))
    boilerplate_texts = [f"{prose(3, 100)} {prose(100 + i, 14)}" for i in range(60)]
    texts = (
        variants
        + edit_chain
        + boilerplate_texts
        + [apply_random_edits(text, 5, 1) for text in boilerplate_texts[::6]]
        + variants[:1] * 50
    )
    random.Random(1).shuffle(texts)
    expected = plain.cluster_duplicates(dict(enumerate(texts)))
    assert 50 < len(set(expected.values())) < 200
    classes = NearDedup(block_bytes=24_000, screened_bucket=20).classify(
        documents(spark, texts)
    )
    assert dict(collect_sorted_tuples(classes, "doc_id", "class_id")) == expected


@pytest.mark.parametrize("n_sampled", [0, 5, 80])
def test_prefix_filter_keeps_similar_pairs_for_any_frequency_sample(n_sampled):
    texts = [
        apply_random_edits(f"{prose(1, 40 + i % 9)} {prose(1, 9)}", i, i % 3)
        for i in range(80)
    ]
    sets = shingle_sets(pa.array(texts), 5)
    prefixes = [{} for _ in texts]
    entries = prefix_entries(sets, sets.elements[: sets.bounds[n_sampled]], 0.8)
    for i, element, total_weight, max_candidate_weight in zip(*entries):
        prefixes[i][element] = total_weight, max_candidate_weight
    weights = list(map(plain.shingle_weights, texts))
    pairs = itertools.combinations(zip(weights, prefixes), 2)
    similar_pairs = [
        (a, b) for (x, a), (y, b) in pairs if plain.similarity(x, y) >= 0.8
    ]
    assert len(similar_pairs) > 100 and len(entries[0]) < len(sets.elements) / 4
    for a, b in similar_pairs:
        assert any(
            a[key][0] <= b[key][1] and b[key][0] <= a[key][1]
            for key in a.keys() & b.keys()
        )


def test_shuffle_size_scales_linearly_for_texts_with_shared_boilerplate(spark):
    def measure_shuffle_bytes(n_texts):
        texts = [
            f"{prose(1, 150)} {prose(i + 2, 22, 'bb')} {i}" for i in range(n_texts)
        ]
        texts += [f"{text} again" for text in texts[::10]]
        bytes_before = shuffled_bytes(spark)
        classes = NearDedup(block_bytes=2**16).classify(documents(spark, texts))
        class_ids = [
            class_id
            for _, class_id in collect_sorted_tuples(classes, "doc_id", "class_id")
        ]
        assert class_ids == [*range(n_texts), *range(0, n_texts, 10)]
        return shuffled_bytes(spark) - bytes_before

    assert measure_shuffle_bytes(4000) < 4.5 * measure_shuffle_bytes(1000)


def test_similarity_threshold_is_exact_and_inclusive(spark):
    texts = [
        prose(seed, n_words) for seed, n_words in [(1, 104), (1, 84), (2, 104), (2, 83)]
    ]
    texts += ["Two words", "two, WORDS", "words two", "?", "!"]
    classes = collect_sorted_tuples(
        NearDedup().classify(documents(spark, texts)), "doc_id", "class_id"
    )
    assert [class_id for _, class_id in classes] == [0, 0, 2, 3, 4, 4, 6, 7, 8]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    classes = collect_sorted_tuples(NearDedup().classify(docs))
    assert len(classes) == len(EDGE_CASE_ROWS) and classes.count((4, 4, 2, True)) == 2
    assert {
        (None, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (4, 4, 1, True),
    } < set(classes)
    deduplicated_df = NearDedup().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, None, 1, 3, 4, 4, 8, 9, 10]


def test_handles_empty_input(spark):
    assert NearDedup().deduplicate(documents(spark, [])).count() == 0
