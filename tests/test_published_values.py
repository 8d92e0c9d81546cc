"""Pin values that stored models and documents rely on, independently of the library's lookup tables."""

import datetime as dt
import string

from newsloom.functions.dates import thai_date
from newsloom.functions.tokens import CASING_NAMES, casing, char_ids, normalize
from tests.support.compare import evaluate_column_function
from tests.support.language import MONTHS

TAGGED_CHARACTERS = {
    "(": "<left_parenthesis>",
    ")": "<right_parenthesis>",
    "-": "<minus>",
    "=": "<equal>",
    ",": "<comma>",
    "&": "<ampersand>",
    ";": "<semi_colon>",
    "+": "<plus>",
    "!": "<exclamation>",
    "?": "<question_mark>",
    "/": "<slash>",
    ":": "<colon>",
    ".": "<full_stop>",
    "$": "<dollar>",
    **dict.fromkeys(" \t", "<space>"),
    **dict.fromkeys("'\"“”‘’", "<quotation>"),
}
CHARACTERS = list(map(chr, range(1, 0x2100)))


def test_normalize_maps_exactly_22_characters_to_tags(spark):
    non_digits = [char for char in CHARACTERS if not char.isdecimal()]
    replacements = {
        char: form
        for char, form in zip(
            non_digits, evaluate_column_function(spark, normalize, non_digits)
        )
        if char != form
    }
    assert replacements == TAGGED_CHARACTERS and len(replacements) == 22


def test_alphabet_maps_to_ids_2_through_181(spark):
    thai_chars = map(chr, [*range(0x0E01, 0x0E3B), *range(0x0E3F, 0x0E5C)])
    punctuation = ".,-_()[]{}!?:;#'\"/\\%$`&=*+@^~|"
    alphabet = [" ", *string.digits, *string.ascii_letters, *punctuation, *thai_chars]
    id_by_char = dict(zip(alphabet, range(2, 182), strict=True))
    actual_ids = [
        encoded[0] for encoded in evaluate_column_function(spark, char_ids, CHARACTERS)
    ]
    assert actual_ids == [id_by_char.get(char, 1) for char in CHARACTERS]


def test_casing_codes_and_names_are_stable(spark):
    examples = {
        "12": (0, "numeric"),
        "a1": (1, "allLower"),
        "Q3": (2, "allUpper"),
        "Bank": (3, "initialUpper"),
        "ข่าว": (4, "other"),
        "3.14": (5, "mainly_numeric"),
        "ข่าว1": (6, "contains_digit"),
    }
    codes = evaluate_column_function(spark, casing, examples)
    assert [(code, CASING_NAMES[code]) for code in codes] == list(examples.values())


def test_thai_date_parses_all_24_month_names(spark):
    dates = evaluate_column_function(
        spark, thai_date, [f"9 {month} 2563" for month in MONTHS]
    )
    assert dates == [dt.date(2020, month, 9) for month in range(1, 13)] * 2
