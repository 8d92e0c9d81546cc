"""Splits token lists into elementary discourse units, using a tagger that predicts unit starts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_prepend,
    col,
    inline,
    size,
    transform,
    when,
)

from newsloom.functions.arrays import spans_from_starts
from newsloom.functions.spans import BEGINS, INSIDE, with_texts
from newsloom.operators.language.evaluation import COUNTS
from newsloom.operators.language.tagging import Taggers

UNIT_TASK = "unit"


def unit_labels(unit_starts: Column | str) -> Column:
    """Convert gold start flags to `BEGINS` or `INSIDE` labels, preserving nulls."""
    return transform(unit_starts, lambda flag: when(flag, BEGINS).when(~flag, INSIDE))


def split_units(
    docs: DataFrame, key_cols: Sequence[str], taggers: Taggers
) -> DataFrame:
    """Return one row per unit: `key_cols`, start_pos, end_pos, text. Units cover all `tokens`."""
    tokens = col("tokens")
    starts = array_prepend(_non_initial_starts(taggers.labels(UNIT_TASK)), 0)
    units = with_texts(spans_from_starts(starts, size(tokens)), tokens)
    return taggers.tag(docs).select(*key_cols, inline(when(size(tokens) > 0, units)))


def count_unit_starts(docs: DataFrame, taggers: Taggers) -> DataFrame:
    """Return per-document `COUNTS` of gold, predicted and matching starts, excluding position 0."""
    starts = taggers.tag(docs).select(
        _non_initial_starts(unit_labels("unit_starts")).alias("gold"),
        _non_initial_starts(taggers.labels(UNIT_TASK)).alias("predicted"),
    )
    start_arrays = ("gold", "predicted", array_intersect("gold", "predicted"))
    return starts.select(*map(size, start_arrays)).toDF(*COUNTS)


def _non_initial_starts(labels: Column) -> Column:
    starts = transform(
        labels, lambda label, pos: when((pos > 0) & (label == BEGINS), pos)
    )
    return array_compact(starts)
