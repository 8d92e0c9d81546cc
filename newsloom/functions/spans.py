"""Entity span extraction from token labels, computed per row without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    get,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from newsloom.functions.arrays import bind
from newsloom.functions.text import strip

BEGINS, INSIDE, OUTSIDE = "B", "I", "O"


def is_inside(label: Column) -> Column:
    """Check whether `label` marks a token as part of an entity. B and I are treated the same."""
    return label.isNotNull() & (label != OUTSIDE) & (strip(label) != OUTSIDE)


def runs(labels: Column, inside: Callable[[Column], Column] = is_inside) -> Column:
    """Find maximal runs of labels matching `inside`, as inclusive (start_pos, end_pos) structs."""

    def build_spans(indices: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                indices, lambda x, i: ~get(indices, i + step).eqNullSafe(x + step)
            )

        return zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda start, end: struct(start.alias("start_pos"), end.alias("end_pos")),
        )

    inside_indices = transform(
        labels, lambda label, position: when(inside(label), position)
    )
    return bind(array_compact(inside_indices), build_spans)


def with_texts(spans: Column, tokens: Column) -> Column:
    """Add each span's concatenated token text, returning (start_pos, end_pos, text) structs."""

    def add_text(span: Column, texts: Column) -> Column:
        start, end = span["start_pos"], span["end_pos"]
        # Indexing is O(span length), whereas slice() copies the whole document.
        text = array_join(transform(sequence(start, end), lambda i: texts[i]), "")
        return struct(
            start.alias("start_pos"), end.alias("end_pos"), text.alias("text")
        )

    return bind(
        tokens, lambda texts: transform(spans, lambda span: add_text(span, texts))
    )


def entity_name(text: Column) -> Column:
    """Return the stripped entity text, or null if it is blank."""
    name = strip(text)
    return when(name != "", name)


def entity_names(entities: Column | str) -> Column:
    """Return the non-blank entity names in text order, including duplicates."""
    return array_remove(transform(entities, lambda entity: strip(entity["text"])), "")
