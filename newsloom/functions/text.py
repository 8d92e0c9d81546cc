"""Unicode-aware text expressions for cases where Spark's defaults only handle ASCII."""

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    replace,
    sha2,
    split,
    to_json,
    transform,
    translate,
    unhex,
)

# Unicode White_Space characters. Includes the no-break space but not the zero-width space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Unicode assigns decimal digits in its first two planes only.
_DIGIT_PLANES = range(0x20000)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def has_content(text: Column | str) -> Column:
    """Check whether `text` contains a non-whitespace character; null for null input."""
    return regexp_like(text, lit(r"\P{IsWhite_Space}"))


def split_on_whitespace(text: Column | str) -> Column:
    """Split `text` on runs of whitespace; return an empty array for blank text."""
    return regexp_extract_all(text, lit(r"\P{IsWhite_Space}+"), 0)


def paragraphs(text: Column | str) -> Column:
    """Return the stripped, non-blank lines of `text`, in order."""
    return array_remove(transform(split(text, "\n"), lambda line: strip(line)), "")


def remove(text: Column, substring: Column | str) -> Column:
    """Remove every occurrence of the literal `substring` from `text`."""
    return replace(text, lit(substring))


def digest(*texts: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash of `texts` for comparisons. Null and empty hash differently."""
    return unhex(sha2(to_json(array(*texts)), 256))


def to_ascii_digits(text: Column) -> Column:
    """Convert all Unicode decimal digits, such as Thai digits, to ASCII 0-9."""
    return translate(text, *_digit_values())


@functools.cache
def _digit_values() -> tuple[str, str]:
    digits = "".join(filter(str.isdecimal, map(chr, _DIGIT_PLANES)))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)


def url_host(url: Column) -> Column:
    """Extract the lowercase host from an absolute URL, excluding user info and port."""
    return lower(regexp_extract(url, "^[^/]*//(?:[^/?#]*@)?([^/?#:]*)", 1))
