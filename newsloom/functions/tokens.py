"""What the taggers and the search index see of a token.

Batch inference needs the normal form, the casing and the character ids of each distinct token
inside a task, so these three have a plain Python twin next to their column expression.
"""

import re
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from newsloom.functions.arrays import array_literal, bind, positions, spans_from_starts

NUMBER_FORM = "num"

# The taggers that read normalised tokens; the others read tokens as they are.
NORMALIZED_TASKS = ("pos", "cur")

# The tag that stands for each punctuation character in a normalised token.
PUNCTUATION_TAGS = {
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
    " ": "<space>",
    "\t": "<space>",
    "'": "<quotation>",
    '"': "<quotation>",
    "“": "<quotation>",
    "”": "<quotation>",
    "‘": "<quotation>",
    "’": "<quotation>",
}

# The characters that the taggers know, in the order of their ids, which start at 2. The last line
# is all of Unicode's Thai block.
ALPHABET = (
    " 0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ".,-_()[]{}!?:;#'\"/\\%$`&=*+@^~|"
    "กขฃคฅฆงจฉชซฌญฎฏฐฑฒณดตถทธนบปผฝพฟภมยรฤลฦวศษสหฬอฮฯะัาำิีึืฺุู฿เแโใไๅๆ็่้๊๋์ํ๎๏๐๑๒๓๔๕๖๗๘๙๚๛"
)
PADDING_CHAR_ID = 0
UNKNOWN_CHAR_ID = 1
CHAR_IDS = {char: char_id for char_id, char in enumerate(ALPHABET, start=2)}
CHARS_PER_TOKEN = 70

_TAG_TRANSLATION = str.maketrans(PUNCTUATION_TAGS)
_ALL_DIGITS = r"^\p{Nd}++\z"


class Casing(IntEnum):
    """Shape classes of a token, with the codes that tagger weights refer to."""

    NUMERIC = 0
    ALL_LOWER = 1
    ALL_UPPER = 2
    INITIAL_UPPER = 3
    OTHER = 4
    MAINLY_NUMERIC = 5
    CONTAINS_DIGIT = 6


# The published names of the shape classes, by code.
CASING_NAMES = (
    "numeric allLower allUpper initialUpper other mainly_numeric contains_digit".split()
)


def token_texts(tokens: Column | str) -> Column:
    """`tokens` with every null read as the empty text."""
    return transform(tokens, lambda token: coalesce(token, lit("")))


def normalize(token: Column) -> Column:
    """`num` for a plain number; otherwise the token with its punctuation written as tags."""
    tagged = token
    for char, tag in PUNCTUATION_TAGS.items():
        tagged = replace(tagged, lit(char), lit(tag))
    return (
        when(token == " ", PUNCTUATION_TAGS[" "])
        .when(~token.rlike(rf"[\p{{Nd}}{re.escape(''.join(PUNCTUATION_TAGS))}]"), token)
        .when(token.rlike(_ALL_DIGITS), NUMBER_FORM)
        .otherwise(tagged)
    )


def normalize_text(token: str) -> str:
    """`normalize` for one Python string."""
    return NUMBER_FORM if token.isdecimal() else token.translate(_TAG_TRANSLATION)


def normalize_token(token: Column, task: str) -> Column:
    """The form in which the tagger of `task` reads `token`."""
    return normalize(token) if task in NORMALIZED_TASKS else token


def casing(token: Column) -> Column:
    """The code of the first shape class that fits `token`."""
    lower = r"\p{IsLowercase}"
    upper = r"\p{IsUppercase}"
    title = r"\p{IsTitlecase}"
    uncased = f"[^{lower}{upper}{title}]*+"
    n_digits = regexp_count(token, lit(r"\p{Nd}"))
    return (
        when(~token.rlike(rf"[\p{{Nd}}{lower}{upper}]"), Casing.OTHER.value)
        .when(token.rlike(_ALL_DIGITS), Casing.NUMERIC.value)
        .when(n_digits * 2 > length(token), Casing.MAINLY_NUMERIC.value)
        .when(
            token.rlike(rf"^{uncased}{lower}[^{upper}{title}]*+\z"),
            Casing.ALL_LOWER.value,
        )
        .when(
            token.rlike(rf"^{uncased}{upper}[^{lower}{title}]*+\z"),
            Casing.ALL_UPPER.value,
        )
        .when(token.rlike(f"^{upper}"), Casing.INITIAL_UPPER.value)
        .when(n_digits > 0, Casing.CONTAINS_DIGIT.value)
        .otherwise(Casing.OTHER.value)
    )


def casing_of_text(token: str) -> int:
    """`casing` for one Python string."""
    n_digits = sum(map(str.isdecimal, token))
    if 2 * n_digits > len(token):
        return Casing.NUMERIC if n_digits == len(token) else Casing.MAINLY_NUMERIC
    if token.islower():
        return Casing.ALL_LOWER
    if token.isupper():
        return Casing.ALL_UPPER
    if token[:1].isupper():
        return Casing.INITIAL_UPPER
    return Casing.CONTAINS_DIGIT if n_digits else Casing.OTHER


def char_ids(token: Column) -> Column:
    """The ids of the token's last 70 characters, padded on the right to 70."""
    id_by_code = [
        CHAR_IDS.get(chr(code), UNKNOWN_CHAR_ID)
        for code in range(ord(max(ALPHABET)) + 1)
    ]
    table = array_literal(id_by_code, "int")

    def char_id(char: Column) -> Column:
        # The empty token splits into one empty piece, which is padding.
        known = when(char == "", PADDING_CHAR_ID).otherwise(get(table, F.ascii(char)))
        return coalesce(known, lit(UNKNOWN_CHAR_ID))

    ids = transform(
        split(substring(token, -CHARS_PER_TOKEN, CHARS_PER_TOKEN), ""), char_id
    )
    n_padding = CHARS_PER_TOKEN - greatest(length(token), lit(1))
    return concat(ids, array_repeat(lit(PADDING_CHAR_ID), n_padding))


def char_ids_of_text(token: str) -> bytes:
    """`char_ids` for one Python string, one byte per id."""
    ids = bytes(
        CHAR_IDS.get(char, UNKNOWN_CHAR_ID) for char in token[-CHARS_PER_TOKEN:]
    )
    return ids.ljust(CHARS_PER_TOKEN, bytes([PADDING_CHAR_ID]))


def n_unknown_chars(token: Column) -> Column:
    """How many characters of the whole token are outside the taggers' alphabet."""
    return length(translate(token, ALPHABET, ""))


def is_word(token: Column) -> Column:
    """Whether the search index keeps `token`: it has a letter or a digit."""
    return token.rlike(r"[\p{L}\p{Nd}]")


def words(tokens: Column | str) -> Column:
    """The searchable words among `tokens`, in lower case and in order."""
    return transform(F.filter(tokens, is_word), lambda token: F.lower(token))


def word_positions(tokens: Column | str) -> Column:
    """The distinct `words` as structs of word and its ascending positions among all tokens."""

    def locate(token: Column, position: Column) -> Column:
        return when(
            is_word(token), struct(F.lower(token).alias("word"), position.alias("pos"))
        )

    def group(uses: Column) -> Column:
        def gather(run: Column) -> Column:
            start, end = run["start_pos"], run["end_pos"]
            found = transform(sequence(start, end), lambda at: uses[at]["pos"])
            return struct(uses[start]["word"].alias("word"), found.alias("positions"))

        starts = F.filter(
            positions(uses),
            lambda at: ~uses[at]["word"].eqNullSafe(get(uses, at - 1)["word"]),
        )
        return transform(spans_from_starts(starts, size(uses)), gather)

    return bind(sort_array(array_compact(transform(tokens, locate))), group)


def fold_numbers(tokens: Column, placeholder: str = NUMBER_FORM) -> Column:
    """Merge each number that spans several tokens, such as 1 , 000, into one placeholder.

    Returns structs of token, start_pos and end_pos that cover every input position once. A comma
    belongs to a number only between two numeric tokens. Runs of three or more tokens with a
    non-ASCII digit are left alone.
    """

    def fold(texts: Column, numeric: Column) -> Column:
        def is_numeric(position: Column) -> Column:
            return coalesce(get(numeric, position), lit(False))

        def in_run(position: Column) -> Column:
            between = is_numeric(position - 1) & is_numeric(position + 1)
            return is_numeric(position) | (between & (get(texts, position) == ","))

        def piece(token: Column, start: Column, end: Column) -> Column:
            return struct(
                token.alias("token"), start.alias("start_pos"), end.alias("end_pos")
            )

        def pieces(run: Column) -> Column:
            start, end = run["start_pos"], run["end_pos"]
            covered = sequence(start, end)
            foreign = exists(covered, lambda at: texts[at].rlike(r"\P{ASCII}"))
            return (
                when(~numeric[start], array(piece(texts[start], start, end)))
                .when(
                    (end - start >= 2) & foreign,
                    transform(covered, lambda at: piece(texts[at], at, at)),
                )
                .otherwise(array(piece(lit(placeholder), start, end)))
            )

        starts = F.filter(positions(texts), lambda at: ~(in_run(at) & in_run(at - 1)))
        return flatten(transform(spans_from_starts(starts, size(texts)), pieces))

    def flag(texts: Column) -> Column:
        return transform(texts, lambda token: token.rlike(r"^\.*+\p{Nd}[\p{Nd}.]*+\z"))

    return bind(
        tokens, lambda texts: bind(flag(texts), lambda numeric: fold(texts, numeric))
    )
