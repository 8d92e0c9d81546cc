"""Scores tokens with taggers of any size by joining their tables to buckets of whole documents.

Each bucket receives the entries for its distinct tokens once, and is then scored in a single task
as if that subset of the taggers had been broadcast. Documents are shuffled once, as whole rows
rather than exploded tokens.
"""

import itertools
import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    struct,
    try_mod,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.functions.arrays import array_literal
from newsloom.functions.tokens import Casing, casing
from newsloom.operators.joins import group_into_partitions, join_aggregate
from newsloom.operators.language.dense_scoring import (
    DenseTagger,
    predict_batch,
    prediction_fields,
)
from newsloom.operators.language.inference import TokenBatch
from newsloom.operators.language.vocabulary import look_up_words
from newsloom.sources.tables import materialize_compressed

TOKENS_PER_BUNDLE = 2**19

_WEIGHT_FIELDS = ("shift", "label_no", "weight")


def with_bucket_scores(
    docs: DataFrame,
    look_up_entries: Callable[[DataFrame], DataFrame],
    score: Callable[[TokenBatch, pa.Table], Sequence[pa.Array]],
    output_ddl: str,
) -> DataFrame:
    """Add the `output_ddl` columns by applying `score` to each bucket's `tokens` and entries.

    `look_up_entries` takes the distinct tokens and returns their entries, keyed by `token`.
    """
    bucketed, n_buckets = _assign_buckets(docs)
    exploded = bucketed.select(
        col("bundle").alias("for_bundle"), explode("tokens").alias("token")
    )
    tokens = materialize_compressed(exploded.fillna({"token": ""}).distinct())
    entries = join_aggregate(
        tokens, look_up_entries(tokens.select("token").distinct()), ["token"]
    )
    input_cols = docs.columns
    schema = StructType(
        [*bucketed.drop("bundle").schema, *StructType.fromDDL(output_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def score_bucket(bucket_docs: pa.Table, bucket_entries: pa.Table) -> pa.Table:
        scores = score(
            TokenBatch(bucket_docs["tokens"].combine_chunks()), bucket_entries
        )
        return pa.table(
            [*bucket_docs.select(input_cols).columns, *scores], schema=arrow_schema
        )

    grouped_entries = group_into_partitions(entries, "for_bundle", n_buckets)
    cogrouped = group_into_partitions(bucketed, "bundle", n_buckets).cogroup(
        grouped_entries
    )
    return cogrouped.applyInArrow(score_bucket, schema)


def _assign_buckets(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return `docs` with a bucket ID in the `bundle` column, and the number of buckets.

    Rows need no key and may be duplicates. Each partition is distributed round-robin over its own
    buckets, so any existing clustering by day is preserved.
    """
    position_cols = {
        "text_part": spark_partition_id(),
        "text_no": monotonically_increasing_id(),
    }
    materialized = materialize_compressed(docs.withColumns(position_cols))
    n_tokens = F.sum(greatest(size("tokens"), lit(1)))
    token_counts = dict(materialized.groupBy("text_part").agg(n_tokens).collect())
    partition_ids = range(max(token_counts, default=0) + 1)
    bucket_counts = [
        math.ceil(token_counts.get(i, 0) / TOKENS_PER_BUNDLE) for i in partition_ids
    ]
    bucket_offset, bucket_count = (
        get(array_literal(values, "int"), "text_part")
        for values in (itertools.accumulate(bucket_counts, initial=0), bucket_counts)
    )
    bucket_id = (bucket_offset + try_mod("text_no", bucket_count)).cast("int")
    return materialized.withColumn("bundle", bucket_id).drop(*position_cols), max(
        sum(bucket_counts), 1
    )


def with_joined_predictions(
    docs: DataFrame,
    vocab: DataFrame,
    weights: DataFrame,
    n_labels: Mapping[str, int],
    outputs: Sequence[str],
) -> DataFrame:
    """Add `decisions`, a struct of <output>_<task index> arrays for the tasks in `n_labels`."""
    # Safe to collect: casing weights do not grow with the vocabulary, and every bucket needs them.
    casing_weights = (
        weights.where(col("casing").between(0, len(Casing) - 1))
        .groupBy("task", "casing", "shift", "label_no")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )

    def score(batch: TokenBatch, entries: pa.Table) -> list[pa.Array]:
        word_ids = np.arange(len(entries))
        bucket_vocab = pa.table(
            {"task": entries["task"], "token": entries["form"], "word_id": word_ids}
        )
        parent_ids = word_ids.repeat(
            pc.list_value_length(entries["shift"]).fill_null(0).to_numpy()
        )
        weight_cols = {name: pc.list_flatten(entries[name]) for name in _WEIGHT_FIELDS}
        word_weights = pa.table(
            {
                "task": entries["task"].take(parent_ids),
                "word_id": parent_ids,
                **weight_cols,
            }
        )
        bucket_weights = pa.concat_tables(
            [casing_weights, word_weights], promote_options="permissive"
        )
        taggers = [
            DenseTagger.build(*spec, bucket_vocab, bucket_weights)
            for spec in n_labels.items()
        ]
        return [predict_batch(taggers, batch, outputs)]

    def look_up_entries(tokens: DataFrame) -> DataFrame:
        return _with_word_weights(look_up_words(tokens, vocab, list(n_labels)), weights)

    output_ddl = f"decisions struct<{prediction_fields(len(n_labels), outputs)}>"
    return with_bucket_scores(docs, look_up_entries, score, output_ddl)


def _with_word_weights(entries: DataFrame, weights: DataFrame) -> DataFrame:
    """Return token, task, form and each word's weights as shift, label_no and weight arrays."""
    join_keys = ["task", "word_id"]
    weight_list = collect_list(struct("casing", *_WEIGHT_FIELDS)).alias("cells")
    weights_by_word = (
        weights.dropna(subset=join_keys).groupBy(*join_keys).agg(weight_list)
    )
    # Exclude weights that also match the form's casing; the casing weights already count them.
    word_only_weights = F.filter(
        "cells", lambda w: ~w["casing"].eqNullSafe(col("shape"))
    )
    return (
        join_aggregate(
            entries.withColumn("shape", casing(col("form"))),
            weights_by_word,
            join_keys,
            "left",
        )
        .withColumn("cells", word_only_weights)
        .select(
            "token",
            "task",
            "form",
            *[col("cells")[name].alias(name) for name in _WEIGHT_FIELDS],
        )
    )
