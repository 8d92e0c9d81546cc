"""Compare the compiled and join-based segmenters with a character-by-character reference."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from newsloom.operators.language.segment import MAX_COMPILED_TERMS, Segmenter
from newsloom.sources.lexicon import read_word_list
from tests.support import language
from tests.support.compare import get_executed_plan, make_df, collect_sorted_tuples

parametrize_strategies = pytest.mark.parametrize(
    "max_terms", [MAX_COMPILED_TERMS, 0], ids=["compiled", "joined"]
)


def segmenter(spark, terms, max_terms=MAX_COMPILED_TERMS):
    return Segmenter(make_df(spark, "term string", zip(terms)), max_terms)


def segment(spark, texts, terms, max_terms=MAX_COMPILED_TERMS):
    docs = make_df(spark, "no int, body string", enumerate(texts))
    segmented_docs = segmenter(spark, terms, max_terms).segment(docs)
    return [
        tokens for _, tokens in collect_sorted_tuples(segmented_docs, "no", "tokens")
    ]


@parametrize_strategies
def test_uses_leftmost_longest_match(spark, max_terms):
    terms = [
        "ACME",
        "ACMEX",
        "New Town",
        "ธปท.",
        "คาดว่า",
        "ว่ากำ",
        "ZQ+X",
        "(",
        "\\E",
        "TERM",
    ]
    cases = {
        "ACMEX, ACMEY": ["ACMEX", ",", " ", "ACMEY"],
        "New Town 3.5% 1.2.0. 1..2": "New Town| |3.5|%| |1.2.0|.| |1|.|.|2".split("|"),
        "New Towns": ["New", " ", "Towns"],
        "ธปท.คาดว่ากำไรACME": ["ธปท.", "คาดว่า", "กำไร", "ACME"],
        "ZQ+X(\\E😀​": ["ZQ+X", "(", "\\E", "😀", "​"],
        " \xa0\n": None,
        None: None,
    }
    assert segment(spark, cases, terms, max_terms) == list(cases.values())


@parametrize_strategies
@given(
    terms=st.lists(st.text("aกข𝒵1๑.-", min_size=1, max_size=3), max_size=12),
    texts=st.lists(st.text("abกข้𝒵1๑.- ", min_size=4).filter(str.strip), min_size=100),
)
def test_matches_reference_for_any_word_list(spark, max_terms, terms, texts):
    assert segment(spark, texts, terms, max_terms) == [
        language.segment(text, terms) for text in texts
    ]


def test_handles_many_terms_with_shared_prefix(spark):
    chars = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~กขคง😀𝒵"
    terms = [f"{first}{second}" for first in chars for second in chars[::2]]
    texts = [chars, chars[::-1], chars[::3] + chars[1::2]]
    assert segment(spark, texts, terms) == [
        language.segment(text, terms) for text in texts
    ]


@parametrize_strategies
def test_fallback_token_equal_to_term_is_not_flagged_as_match(spark, max_terms):
    docs = make_df(spark, "no int, body string", [(0, "ACME5 ACME")])
    flagged_tokens = segmenter(spark, ["ACME"], max_terms).flagged_token_rows(
        docs, ["no"]
    )
    assert [row[2:] for row in collect_sorted_tuples(flagged_tokens)] == [
        ("ACME", False),
        ("5", False),
        (" ", False),
        ("ACME", True),
    ]


def test_long_texts_and_terms_are_not_truncated(spark):
    tokens = ["ก" * 300_000, "ข", "1." * 100_000 + "1"]
    assert segment(spark, ["".join(tokens)], ["ข"]) == [tokens]
    assert segment(spark, ["ก" * 2001], ["ก" * 1000]) == [["ก" * 1000, "ก" * 1000, "ก"]]


def test_long_term_does_not_require_join(spark):
    docs = make_df(spark, "body string", [("ก" * 202,)])
    assert "Join" not in get_executed_plan(
        segmenter(spark, ["ข", "ก" * 201]).segment(docs)
    )


def test_handles_hundreds_of_nested_prefix_terms(spark):
    terms = ["ก" * length for length in range(1, 400)]
    assert segment(spark, ["ก" * 500], terms) == [["ก" * 399, "ก" * 101]]


def test_read_word_list_trims_and_deduplicates_terms(spark, tmp_path):
    (tmp_path / "words.txt").write_text(
        "ACME\r\n\n ACME\xa0\nNew Town\n", encoding="utf-8"
    )
    terms = read_word_list(spark, str(tmp_path))
    assert collect_sorted_tuples(terms, "term", "n_chars", "n_lines") == [
        ("ACME", 4, 2),
        ("New Town", 8, 1),
    ]
