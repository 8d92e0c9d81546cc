"""Tests for column expressions on typical, edge-case and malformed inputs."""

import datetime as dt

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, split, struct

from newsloom.functions import dates, spans, text, tokens
from newsloom.functions.money import money
from tests.support import language
from tests.support.compare import evaluate_column_function

# Letters of every case, digits of three scripts, a superscript, marks, punctuation and whitespace.
EDGE_CASE_CHARACTERS = "aZéÉǅ𝒵ก้๕٣7²😀.,-&<“ \t\n\xa0​"


def check(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, column_fn, cases, data_type)))
        == cases
    )


def test_strip_handles_unicode_whitespace(spark):
    cases = {"\xa0 a b\r\n　": "a b", "​a\x1f": "​a\x1f", " \t": "", None: None}
    check(spark, text.strip, cases)


def test_paragraphs_drop_blank_lines(spark):
    check(spark, text.paragraphs, {" a \n\xa0\n\na\n": ["a", "a"], "": [], None: None})


def test_digest_distinguishes_null_from_empty_string(spark):
    assert (
        len(set(evaluate_column_function(spark, text.digest, [None, "", "null", '""'])))
        == 4
    )


def test_parses_thai_dates(spark):
    valid = {
        "5 สิงหาคม 2562": dt.date(2019, 8, 5),
        " 05  ส.ค.\xa02562 17:30:00": dt.date(2019, 8, 5),
        "๒๙ ก.พ. ๒๕๖๓": dt.date(2020, 2, 29),
        "31 ธ.ค. 10542": dt.date(9999, 12, 31),
        "1 มกราคม 544": dt.date(1, 1, 1),
    }
    invalid = [
        "29 ก.พ. 2564",
        "0 ก.พ. 2563",
        "+1 ก.พ. 2563",
        "5 August 2562",
        "5 8 2562",
        "5 ส.ค.",
    ]
    invalid += ["1 ม.ค. 543", "1 ม.ค. 63", "1 ม.ค. 10543", f"1 ม.ค. {10**30}", "", None]
    check(spark, dates.thai_date, valid | dict.fromkeys(invalid))


def test_iso_timestamps_require_timezone_and_convert_to_local_date(spark):
    valid = {
        "2019-08-04T17:00:00Z": dt.date(2019, 8, 5),
        "2019-08-04T16:59:59.999Z": dt.date(2019, 8, 4),
        "2019-08-04T12:00-0500": dt.date(2019, 8, 5),
        "1969-12-30T20:00:00+00:00": dt.date(1969, 12, 31),
    }
    invalid = [
        "2019-08-04T17:00:00",
        "2019-02-30T00:00:00Z",
        "2019-08-04",
        "now",
        "",
        None,
    ]
    check(
        spark,
        lambda v: dates.to_local_date(dates.parse_iso_timestamp(v)),
        valid | dict.fromkeys(invalid),
    )


def test_epoch_milliseconds_never_overflow(spark):
    cases = {"1564963200000": dt.date(2019, 8, 5), "0": dt.date(1970, 1, 1)}
    cases |= dict.fromkeys(["9" * 18, "9" * 30, "-1", "1.5", " 1", "1\n", "๑"])
    check(
        spark, lambda value: dates.to_local_date(dates.parse_epoch_millis(value)), cases
    )


def test_date_range_is_inclusive_and_rejects_end_before_start():
    assert len(list(dates.Days(dt.date(2020, 2, 28), dt.date(2020, 3, 1)))) == 3
    with pytest.raises(ValueError, match="before it starts"):
        dates.Days(dt.date(2020, 3, 2), dt.date(2020, 3, 1))


def test_parses_currency_and_amount(spark):
    cases = {
        "1,250.5 ล้านบาท": {"currency": "THB", "amount": 1_250_500_000},
        "๒๑๕\xa0บาท": {"currency": "THB", "amount": 215},
        "$ 1.1ล้าน": {"currency": "USD", "amount": 1_100_000},
    }
    invalid = ["$5บาท", "5", "1.2.3บาท", "5.บาท", "บาท", "", None]
    check(
        spark, money, cases | dict.fromkeys(invalid, {"currency": None, "amount": None})
    )


def test_normalizes_tokens(spark):
    cases = {
        "000": "num",
        "๕": "num",
        "²": "²",
        "3.5": "3<full_stop>5",
        "A&B": "A<ampersand>B",
    }
    cases |= {" ": "<space>", "“\t": "<quotation><space>", "\n": "\n", "%": "%", "": ""}
    check(spark, tokens.normalize, cases)


def test_casing(spark):
    cases = {
        "2562": 0,
        "๑๒": 0,
        "3.14": 5,
        "news": 1,
        "a1": 1,
        "Q3": 2,
        "Bangkok": 3,
        "ปี62": 6,
    }
    check(spark, tokens.casing, cases | dict.fromkeys(["iPhone", "ข่าว", "²", ""], 4))


def test_char_ids_are_right_padded_and_left_truncated(spark):
    cases = {"PTT": [54, 58, 58], "ก0é😀": [95, 3, 1, 1], "<|๛": [1, 94, 181], "": []}
    cases["xy" + "a" * 69 + "b"] = [13] * 69 + [14]
    check(
        spark,
        tokens.char_ids,
        {t: ids + [0] * (70 - len(ids)) for t, ids in cases.items()},
    )
    check(spark, tokens.n_unknown_chars, {"é" * 80: 80, "a😀<": 2, "": 0})


@given(st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=5), min_size=200, max_size=200))
def test_expressions_match_python_implementations(spark, texts):
    def build_features(token):
        return struct(
            tokens.normalize(token), tokens.casing(token), tokens.char_ids(token)
        )

    expected = [
        [
            tokens.normalize_text(t),
            tokens.casing_of_text(t),
            list(tokens.char_ids_of_text(t)),
        ]
        for t in texts
    ]
    assert [
        list(row.values())
        for row in evaluate_column_function(spark, build_features, texts)
    ] == expected


def test_collapses_numeric_tokens(spark):
    cases = {
        "1|,|000|บาท": "num|บาท",
        "3.5|%|๕": "num|%|num",
        "๑|,|000": "๑|,|000",
        "๑|๒": "num",
        "a|,|b|.|": "a|,|b|.|",
        ",|1|2|,": ",|num|,",
        "5|,|,|19": "num|,|,|num",
    }

    def collapse_numbers(value):
        return array_join(tokens.fold_numbers(split(value, r"\|"))["token"], "|")

    check(spark, collapse_numbers, cases)
    check(spark, tokens.fold_numbers, {(): [], None: None}, "array<string>")


def test_word_positions_count_every_token(spark):
    cases = {
        ("B", " ", "a", "!", "b"): [
            {"word": "a", "positions": [2]},
            {"word": "b", "positions": [0, 4]},
        ],
        ("!",): [],
    }
    check(spark, tokens.word_positions, cases, "array<string>")


@given(
    st.lists(st.lists(st.sampled_from(["B", "I", "O", " O\n", "", None])), min_size=60)
)
def test_runs_are_maximal_spans_of_entity_labels(spark, label_lists):
    actual = evaluate_column_function(spark, spans.runs, label_lists, "array<string>")
    assert [[tuple(run.values()) for run in runs] for runs in actual] == [
        sorted(language.entity_bounds(labels)) for labels in label_lists
    ]
