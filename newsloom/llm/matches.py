"""Column expressions for locating regex matches and replacing the matched spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    element_at,
    get,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from newsloom.functions.arrays import bind, running_sum

_MATCHES_TYPE = "array<struct<start: int, end: int, value: string, before: string>>"
_CHUNK_CHARS = 128


def find_matches(text: Column, pattern: str, n_before: int = 0) -> Column:
    """Return the start, end and value of each leftmost non-overlapping match.

    Offsets are in code points and `end` is exclusive. `before` holds the last `n_before` characters
    between the previous match and this one. `pattern` must not match the empty string.
    """

    def build_matches(gaps: Column, values: Column) -> Column:
        ends = running_sum(
            zip_with(gaps, values, lambda gap, x: length(gap) + length(x))
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(n_before)).alias("before"),
            ),
        )

    def matches_or_empty(bound_text: Column, values: Column) -> Column:
        gaps = F.slice(split(bound_text, pattern), 1, size(values))
        matches = bind(gaps, lambda x: build_matches(x, values))
        return when(size(values) > 0, matches).otherwise(array().cast(_MATCHES_TYPE))

    def search(bound_text: Column) -> Column:
        return bind(
            regexp_extract_all(bound_text, lit(pattern), 0),
            lambda x: matches_or_empty(bound_text, x),
        )

    return bind(text, search)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace the sorted, disjoint `spans` in `text`. Both columns must be cheap to evaluate."""

    def rewrite(chunks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk_ids = sequence(
                *[(pos / _CHUNK_CHARS).cast("int") for pos in (start, end)]
            )
            joined = array_join(transform(chunk_ids, lambda i: get(chunks, i)), "")
            return substr(joined, start % _CHUNK_CHARS + 1, end - start)

        def replace_span(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(spans, i - 1).end, lit(0))
            return concat(slice_text(previous_end, span.start), replacement(span))

        tail = slice_text(element_at(spans, -1).end, size(chunks) * _CHUNK_CHARS)
        return concat(array_join(transform(spans, replace_span), ""), tail)

    # Each substring call scans from the start of the string, so chunk the text to handle many spans.
    chunk_pattern = lit(f"(?s).{{1,{_CHUNK_CHARS}}}")
    rewritten = bind(
        regexp_extract_all(make_valid_utf8(text), chunk_pattern, 0), rewrite
    )
    return when(size(spans) > 0, rewritten).otherwise(text)
