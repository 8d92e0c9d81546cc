"""Pseudonymizes personal identifiers, dates and email addresses with a format-preserving cipher.

Each validated value is encoded as mixed-radix digits and permuted by a keyed Feistel network.
The result is a valid value of the same type and format: card numbers pass the Luhn check and dates
are valid calendar dates. Equal values map to the same pseudonym in every document, regardless of
punctuation, and distinct values of one format never collide. Only row-level column expressions are
used, so there is no lookup table, no shuffle and no Python on the executors.
"""

import datetime as dt
import functools
import hashlib
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    decode,
    explode,
    floor,
    format_string,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    position,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from newsloom.functions.arrays import bind, positions
from newsloom.llm.corpus import sanitize_text, with_fields
from newsloom.llm.matches import find_matches, replace_spans

ROUNDS = 10

# Dates are permuted within these two centuries, whose 73,049 days factor into 17 * 4,297.
FIRST_DAY = dt.date(1900, 1, 1)
LAST_DAY = dt.date(2099, 12, 31)
_DAY_RADICES = (17, 4297)
# The first layout that yields a valid date is used, so 03/04/2020 is parsed as day-first.
DATE_LAYOUTS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
}
# Each email character maps to a character of the same alphabet. For letters not listed here, the
# alphabet is the lowercase and caseless letters in the same block of 128 code points.
ALPHABETS = (string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")

# Distinguish scripts that put no space between a word and a number from all other scripts.
_UNSPACED_SCRIPTS = (
    "Thai Lao Khmer Myanmar Tibetan Han Hiragana Katakana Hangul".split()
)
_UNSPACED = "".join(rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS) + "ー"
_UNSPACED_LETTER = rf"[\p{{L}}&&[{_UNSPACED}]]"
_SPACED_LETTER = rf"[\p{{L}}&&[^{_UNSPACED}]]"
_LETTER = f"[A-Za-z{_SPACED_LETTER}]"

# Takes an array of digits and an array of their radices, and returns the permuted digits.
Cipher = Callable[[Column, Column], Column]


def feistel(
    key: bytes, digits: Column, radices: Column, inverse: bool = False
) -> Column:
    """Apply a keyed permutation to `digits`, each of which must be less than its entry in `radices`.

    The two halves of the network are the even and odd indices. Each round hashes one half with the
    key using SHA-256 and adds offsets derived from that hash to the other; the halves alternate.
    """

    def run_rounds(bound_radices: Column) -> Column:
        def apply_round(state: Column, round_idx: Column) -> Column:
            def is_active(idx: Column) -> Column:
                return (idx + round_idx) % 2 == 0

            def shift_digit(digit: Column, idx: Column, digest: Column) -> Column:
                offset = pmod(xxhash64(digest, idx), bound_radices[idx])
                shifted = pmod(
                    digit - offset if inverse else digit + offset, bound_radices[idx]
                )
                return when(is_active(idx), shifted).otherwise(digit)

            fixed_half = F.filter(state, lambda _, idx: ~is_active(idx))
            message = (
                concat(array(round_idx), bound_radices, fixed_half)
                .cast("string")
                .cast("binary")
            )
            digest = sha2(concat(lit(key), message), 256)
            return bind(
                digest,
                lambda d: transform(state, lambda x, idx: shift_digit(x, idx, d)),
            )

        rounds = sorted(range(ROUNDS), reverse=inverse)
        return aggregate(lit(rounds), digits.cast("array<bigint>"), apply_round)

    return bind(radices, run_rounds)


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<int>")


def _permute_decimals(cipher: Cipher, digits: Column) -> Column:
    return bind(digits, lambda d: cipher(d, array_repeat(lit(10), size(d))))


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in `value` with `digits`, preserving all other characters."""
    joined = zip_with(split(value, r"\d"), digits, lambda sep, x: concat_ws("", sep, x))
    return array_join(joined, "")


def _luhn_sum(digits: Column) -> Column:
    def apply_weight(digit: Column, idx: Column) -> Column:
        return when(idx % 2 == 0, digit).otherwise(
            2 * digit - 9 * (digit > 4).cast("int")
        )

    weighted = transform(reverse(digits), apply_weight)
    return aggregate(weighted, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _is_card(value: Column) -> Column:
    return bind(
        _extract_digits(value),
        lambda d: size(d).between(13, 19) & (_luhn_sum(d) % 10 == 0),
    )


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    """Permute a card number, keeping the first (industry) digit and recomputing the check digit."""

    def permute_payload(digits: Column) -> Column:
        inner_digits = _permute_decimals(cipher, F.slice(digits, 2, size(digits) - 2))
        return concat(F.slice(digits, 1, 1), inner_digits)

    def append_check_digit(digits: Column) -> Column:
        check_digit = pmod(-_luhn_sum(concat(digits, lit([0]))), lit(10))
        return concat(digits, array(check_digit))

    return _replace_digits(
        value, bind(bind(_extract_digits(value), permute_payload), append_check_digit)
    )


def _iban_remainder(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = conv(char, 36, 10)
        return concat(remainder.cast("string"), char_value).cast("int") % 97

    rearranged = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rearranged, ""), lit(0), update_remainder)


def _is_iban(value: Column) -> Column:
    return substring(value, 3, 2).between("02", "98") & (_iban_remainder(value) == 1)


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    """Permute an IBAN, keeping the country code and any letters and recomputing the check digits."""

    def build_iban(account: Column) -> Column:
        country = substring(value, 1, 2)
        check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)

    account = substr(value, lit(5))
    return bind(
        _replace_digits(account, _permute_decimals(cipher, _extract_digits(account))),
        build_iban,
    )


def _is_ssn(value: Column) -> Column:
    return value.rlike(r"^(?!000|666|9)\d+-(?!00)\d+-(?!0000)")


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Permute an SSN, keeping the area, group and serial numbers within their valid ranges."""

    def to_ranks(parts: Column) -> Column:
        return array(
            parts[0] - 1 - (parts[0] > 666).cast("int"), parts[1] - 1, parts[2] - 1
        )

    def format_ssn(ranks: Column) -> Column:
        area = ranks[0] + 1 + (ranks[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, ranks[1] + 1, ranks[2] + 1)

    parts = split(value, "-").cast("array<int>")
    return bind(cipher(bind(parts, to_ranks), lit([898, 99, 9999])), format_ssn)


def _is_ipv4(value: Column) -> Column:
    return ~value.rlike(r"\b(0\d|25[6-9]|2[6-9]\d|[3-9]\d\d)")


def _pseudonymize_ipv4(value: Column, cipher: Cipher) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""

    def permute_octets(octets: Column) -> Column:
        def lookup_by_length(*values: int) -> Column:
            return transform(octets, lambda octet: lit(list(values))[length(octet) - 1])

        minimums = lookup_by_length(0, 10, 100)
        ranks = zip_with(octets, minimums, lambda octet, low: octet.cast("int") - low)
        permuted = zip_with(
            cipher(ranks, lookup_by_length(10, 90, 156)),
            minimums,
            lambda x, low: x + low,
        )
        return array_join(permuted.cast("array<string>"), ".")

    return bind(split(value, r"\."), permute_octets)


def _is_phone(value: Column) -> Column:
    return regexp_count(value, lit(r"\d")).between(8, 15)


def _pseudonymize_phone(value: Column, cipher: Cipher) -> Column:
    """Permute the digits after the country code's zone, so +1 and national forms stay consistent."""
    prefix_length = when(
        value.startswith("+"), when(value.rlike(r"^\+[17]"), 2).otherwise(3)
    )
    prefix_length = coalesce(prefix_length, lit(0))
    suffix = substr(value, prefix_length + 1)
    permuted = _replace_digits(
        suffix, _permute_decimals(cipher, _extract_digits(suffix))
    )
    return concat(left(value, prefix_length), permuted)


def _parse_date(value: Column) -> Column:
    """Return the parsed date and its layout, or null if no layout yields a date in range."""

    def try_parse(layout: str, pattern: str) -> Column:
        fields = [
            substring(value, layout.index(f) + 1, len(f)) for f in ("yyyy", "MM", "dd")
        ]
        day = concat_ws("-", *fields).try_cast("date")
        is_valid = value.rlike(pattern) & day.between(FIRST_DAY, LAST_DAY)
        return when(is_valid, struct(day.alias("day"), lit(layout).alias("layout")))

    return coalesce(*[try_parse(*layout) for layout in DATE_LAYOUTS.items()])


def _pseudonymize_date(value: Column, cipher: Cipher) -> Column:
    low_radix = _DAY_RADICES[1]

    def permute_date(parsed: Column) -> Column:
        day_offset = datediff(parsed.day, lit(FIRST_DAY))
        digits = array(floor(day_offset / low_radix), day_offset % low_radix)
        new_offset = bind(
            cipher(digits, lit(list(_DAY_RADICES))), lambda x: x[0] * low_radix + x[1]
        )
        day = date_add(lit(FIRST_DAY), new_offset.cast("int"))
        return call_function("date_format", day.cast("timestamp_ntz"), parsed.layout)

    return bind(_parse_date(value), permute_date)


def _unicode_block_letters(char: Column) -> Column:
    """Return the lowercase and caseless letters in the block of `char`, or null if it is not one."""
    block_start = F.ascii(char) - F.ascii(char) % 128
    codes = transform(
        sequence(block_start, block_start + 127), lambda code: lpad(F.hex(code), 8, "0")
    )
    block = decode(unhex(array_join(codes, "")), "UTF-32")
    exclude_pattern = rf"[^\p{{Ll}}\p{{Lo}}\p{{Lm}}]|[{''.join(ALPHABETS)}]"
    return when(
        ~char.rlike(exclude_pattern), regexp_replace(block, exclude_pattern, "")
    )


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    """Lowercase the local part and permute its letters and digits, leaving the rest unchanged."""

    def permute_chars(chars: Column) -> Column:
        def get_alphabet(char: Column) -> Column:
            matching = F.filter(
                lit(list(ALPHABETS)), lambda alphabet: alphabet.contains(char)
            )
            return coalesce(get(matching, 0), _unicode_block_letters(char), char)

        def permute_in_alphabets(alphabets: Column) -> Column:
            ranks = zip_with(
                chars, alphabets, lambda char, alphabet: position(char, alphabet) - 1
            )
            permuted = cipher(
                ranks, transform(alphabets, lambda alphabet: length(alphabet))
            )
            return zip_with(
                alphabets, permuted, lambda alphabet, x: substr(alphabet, x + 1, lit(1))
            )

        return array_join(
            bind(transform(chars, get_alphabet), permute_in_alphabets), ""
        )

    local_part = split(lower(substring_index(value, "@", 1)), "")
    return concat(
        bind(local_part, permute_chars), lit("@"), substring_index(value, "@", -1)
    )


@dataclass(frozen=True)
class PiiFormat:
    """The regex pattern, validator and permutation function for one PII type."""

    pattern: str
    is_valid: Callable[[Column], Column]
    permute: Callable[[Column, Cipher], Column]


# If several patterns match at the same position, the first takes precedence.
PII_FORMATS = {
    "email": PiiFormat(
        rf"(?=[^\s@]{{1,64}}+@)(?:[{_LETTER}\d][{_LETTER}\d._%+-]*+"
        rf"|{_UNSPACED_LETTER}[{_UNSPACED_LETTER}\p{{M}}\d._%+-]*+)"
        rf"@(?:[\p{{L}}\p{{M}}\d-]{{1,63}}+\.){{1,8}}(?:{_LETTER}{{2,24}}|\p{{L}}{{2,24}})",
        lambda value: ~value.rlike(r"\.[.@]"),
        _pseudonymize_email,
    ),
    "iban": PiiFormat(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)",
        _is_iban,
        _pseudonymize_iban,
    ),
    "card": PiiFormat(
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _is_card,
        _pseudonymize_card,
    ),
    "ssn": PiiFormat(r"\d{3}-\d\d-\d{4}", _is_ssn, _pseudonymize_ssn),
    "ipv4": PiiFormat(r"\d{1,3}(?:\.\d{1,3}){3}", _is_ipv4, _pseudonymize_ipv4),
    "date": PiiFormat(
        "|".join(dict.fromkeys(DATE_LAYOUTS.values())),
        lambda value: _parse_date(value).isNotNull(),
        _pseudonymize_date,
    ),
    "phone": PiiFormat(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+[1-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ -]?\d){6,12}",
        _is_phone,
        _pseudonymize_phone,
    ),
}
# A match must not be part of a longer word, or of a longer number with dots or dashes. The
# exception is a range, where a dash joins two values that contain no dashes themselves.
_UNDASHED = [
    PII_FORMATS["ipv4"].pattern,
    *[pattern for pattern in DATE_LAYOUTS.values() if "-" not in pattern],
]
_ANY_FORMAT = (
    rf"(?:(?<!\d-)(?:{'|'.join(pii_format.pattern for pii_format in PII_FORMATS.values())})(?!-\d)"
    rf"|{'|'.join(_UNDASHED)})(?!\.?\d|(?!T\d\d:){_LETTER})"
)
# Consume only a candidate's first character, so an invalid candidate cannot hide an overlapping one.
_CANDIDATE = rf"(?<![\d{_LETTER}])(?<!\d\.)(?=({_ANY_FORMAT}))."


def _candidates(text: Column) -> Column:
    """Return the start, end and value of every match of a PII pattern. Matches may overlap."""

    def expand_span(span: Column, value: Column) -> Column:
        return span.withField("end", span.start + length(value)).withField(
            "value", value
        )

    def expand_spans(spans: Column) -> Column:
        values = regexp_extract_all(text, lit(_CANDIDATE), 1)
        return when(size(spans) > 0, zip_with(spans, values, expand_span)).otherwise(
            spans
        )

    return bind(find_matches(text, _CANDIDATE), expand_spans)


def _drop_overlapping_spans(spans: Column) -> Column:
    """Scan the sorted `spans` from left to right, dropping any that overlap the last retained span."""

    def scan_span(state: Column, idx: Column) -> Column:
        drop_state = state.withField("dropped", array_append(state.dropped, idx))
        keep_state = state.withField("end", spans[idx].end)
        return when(spans[idx].start < state.end, drop_state).otherwise(keep_state)

    initial_state = struct(lit(0), array()).cast(
        "struct<end: int, dropped: array<int>>"
    )
    dropped_indices = aggregate(positions(spans), initial_state, scan_span).dropped
    return transform(
        array_except(positions(spans), dropped_indices), lambda idx: spans[idx]
    )


def pseudonymize(docs: DataFrame, secret: str, inverse: bool = False) -> DataFrame:
    """Pseudonymize `text` and add `pii` with the kind, start, end and pseudonym of each replacement.

    Text length is preserved, so the code point offsets apply to both input and output. Invalid
    values and null texts are left unchanged and produce no entry. If valid values overlap, the
    first takes precedence. With `inverse`, the same secret restores the original values, with three
    exceptions: uppercase letters in an email address, a month-first date whose pseudonym also parses
    as day-first, and a pseudonym that forms a valid value with the preceding digits.

    The key derived from `secret` appears in the query plan, so treat plans and event logs as secret.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")

    def build_pii_entry(candidate: Column) -> Column:
        case_expr = F
        for name, pii_format in PII_FORMATS.items():
            key = hashlib.sha256(f"{name}:{secret}".encode()).digest()
            pseudonym = pii_format.permute(
                candidate.value, functools.partial(feistel, key, inverse=inverse)
            )
            entry = struct(
                lit(name).alias("kind"),
                candidate.start.alias("start"),
                candidate.end.alias("end"),
                pseudonym.alias("pseudonym"),
            )
            matches_format = candidate.value.rlike(rf"^(?:{pii_format.pattern})\z")
            case_expr = case_expr.when(
                matches_format, when(pii_format.is_valid(candidate.value), entry)
            )
        return case_expr

    def rewrite_text(pii: Column) -> Column:
        text = replace_spans(col("text"), pii, lambda entry: entry.pseudonym)
        return struct(text.alias("text"), pii.alias("pii"))

    search_text = when(col("text").rlike("[0-9@]"), sanitize_text()).otherwise("")
    pii = bind(
        array_compact(transform(_candidates(search_text), build_pii_entry)),
        _drop_overlapping_spans,
    )
    return with_fields(docs, explode(array(bind(pii, rewrite_text))), ["text", "pii"])
