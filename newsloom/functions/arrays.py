"""Array helpers for processing each document within a single row."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    call_function,
    coalesce,
    flatten,
    floor,
    from_json,
    get,
    lit,
    log2,
    reverse,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call (`lit` makes one per element)."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if a lambda in `func` reuses it."""
    return transform(array(value), lambda bound: func(bound))[0]


def with_pushdown_barrier(values: Column | str) -> Column:
    """Wrap an expensive array so that exploding it does not recompute it.

    Exploding a bare column makes Spark add an "is not empty" filter and push it below the
    projection, which computes the array two more times. No filter is added for an expression.
    """
    return flatten(array(values))


def positions(values: Column) -> Column:
    """Return the zero-based index of each element; empty for an empty array."""
    return transform(values, lambda _, position: position)


def first(values: Column) -> Column:
    """Return the first element, or null if the array is empty."""
    return get(values, 0)


def last(values: Column) -> Column:
    """Return the last element, or null if the array is empty."""
    return try_element_at(values, lit(-1))


def array_tail(values: Column) -> Column:
    """Return all elements except the first."""
    return F.filter(values, lambda _, position: position > 0)


def running_sum(numbers: Column) -> Column:
    """Compute inclusive prefix sums in O(n log n) by doubling the offset on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = call_function("shiftleft", lit(1), exponent.cast("int"))
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - offset), lit(0)))

    def compute_prefix_sums(values: Column) -> Column:
        exponents = sequence(lit(0), floor(log2(size(values) + 1)))
        return aggregate(exponents, values, scan_step)

    return bind(numbers, compute_prefix_sums)


def spans_from_starts(starts: Column, length: Column) -> Column:
    """Split 0..length-1 at the ascending `starts` into inclusive (start_pos, end_pos) structs."""

    def build_spans(bound_starts: Column) -> Column:
        return transform(
            bound_starts,
            lambda start, index: struct(
                start.alias("start_pos"),
                (coalesce(get(bound_starts, index + 1), length) - 1).alias("end_pos"),
            ),
        )

    return bind(starts, build_spans)


def last_entry_per_key(entries: Column) -> Column:
    """Deduplicate (key, value) structs by key, keeping the last occurrence as JSON parsers do."""

    def deduplicate(bound_entries: Column) -> Column:
        deduplicated = bind(
            reverse(bound_entries["key"]),
            lambda keys: F.filter(
                bound_entries,
                lambda entry, index: size(keys) - array_position(keys, entry["key"])
                == index,
            ),
        )
        has_unique_keys = size(array_distinct(bound_entries["key"])) == size(
            bound_entries
        )
        return when(has_unique_keys, bound_entries).otherwise(deduplicated)

    return bind(entries, deduplicate)
