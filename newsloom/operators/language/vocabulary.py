"""Tagger vocabularies: construction, token lookup and coverage monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from newsloom.functions.arrays import with_pushdown_barrier
from newsloom.functions.tokens import NORMALIZED_TASKS, casing, char_ids, normalize
from newsloom.operators.joins import MAX_BROADCAST_BYTES, LookupTable, join_salted
from newsloom.operators.ordering import number_rows
from newsloom.schemas import TASKS
from newsloom.sources.taggers import PADDING_TOKEN, UNKNOWN_TOKEN

RESERVED_TOKENS = (PADDING_TOKEN, UNKNOWN_TOKEN)
EXACT = "exact"
LOWER = "lower"
UNKNOWN = "unknown"


def with_forms(tokens: DataFrame, tasks: Sequence[str] = TASKS) -> DataFrame:
    """Explode each row by task and add `form`, the raw or normalized token that the task uses."""
    form = when(col("task").isin(*NORMALIZED_TASKS), col("norm")).otherwise(
        col("token")
    )
    return (
        tokens.withColumn("norm", normalize(col("token")))
        .withColumn("task", explode(lit(list(tasks))))
        .withColumn("form", form)
        .drop("norm")
    )


def look_up_words(
    tokens: DataFrame,
    vocab: DataFrame,
    tasks: Sequence[str] = TASKS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Apply `with_forms` and look up each form, falling back to lowercase, then the unknown token.

    Adds all `vocab` columns except task and token, plus the match type in `matched`.
    A vocabulary of up to `max_bytes` is broadcast. Otherwise, tokens are shuffled once in a salted
    join to handle skew, since the space token alone can account for a third of the rows.
    """
    lookup = LookupTable(vocab.filter(col("task").isin(*tasks)), max_bytes)
    if lookup.is_broadcast:
        return _with_entries(tokens, broadcast(lookup.table), tasks)
    return join_salted(
        tokens, ["token"], lambda keys: _with_entries(keys, lookup.table, tasks)
    )


def _with_entries(
    tokens: DataFrame, vocab: DataFrame, tasks: Sequence[str]
) -> DataFrame:
    value_cols = [name for name in vocab.columns if name not in ("task", "token")]

    def select_entries(key_col: str, name: str) -> DataFrame:
        return vocab.select(
            "task", col("token").alias(key_col), struct(*value_cols).alias(name)
        )

    fallbacks = (
        select_entries("token", UNKNOWN)
        .filter(col("token") == UNKNOWN_TOKEN)
        .drop("token")
    )
    entry = coalesce(EXACT, LOWER, UNKNOWN)
    match_type = (
        when(isnotnull(EXACT), EXACT).when(isnotnull(LOWER), LOWER).otherwise(UNKNOWN)
    )
    return (
        with_forms(tokens, tasks)
        .join(select_entries("form", EXACT), ["task", "form"], "left")
        .withColumn(
            "lower_form", when(isnull(EXACT), lower("form")).otherwise(col("form"))
        )
        .join(select_entries("lower_form", LOWER), ["task", "lower_form"], "left")
        .join(broadcast(fallbacks), "task", "left")
        .select(
            *tokens.columns,
            "task",
            "form",
            *[entry[name].alias(name) for name in value_cols],
            match_type.alias("matched"),
        )
    )


def build_sequence_features(docs: DataFrame, vocab: DataFrame, task: str) -> DataFrame:
    """Build aligned word_ids, case_ids and char_ids per doc_id from the token forms for `task`.

    The 70 character IDs per token are computed last to keep them out of the shuffle.
    """
    tokens = docs.select("doc_id", posexplode_outer("tokens").alias("pos", "token"))
    item = struct("pos", "word_id", casing(col("form")).alias("casing"), "form")
    items = col("items")
    return (
        look_up_words(tokens, vocab.select("task", "token", "word_id"), [task])
        .select("doc_id", when(isnotnull("pos"), item).alias("item"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select(
            "doc_id",
            size(items).alias("n_tokens"),
            items["word_id"].alias("word_ids"),
            items["casing"].alias("case_ids"),
            transform(items["form"], char_ids).alias("char_ids"),
        )
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct token in the `tokens` arrays."""
    return (
        docs.select(explode(with_pushdown_barrier("tokens")).alias("token"))
        .groupBy("token")
        .count()
    )


def count_forms(token_counts: DataFrame, tasks: Sequence[str]) -> DataFrame:
    """Aggregate `count_tokens` output by task and form, returning task, token and n_uses."""
    return (
        with_forms(token_counts, tasks)
        .filter(~col("token").isin(*RESERVED_TOKENS))
        .groupBy("task", col("form").alias("token"))
        .agg(F.sum("count").alias("n_uses"))
    )


def build_vocabulary(docs: DataFrame, tasks: Sequence[str] = TASKS) -> DataFrame:
    """Return `count_forms` with a word_id: reserved tokens first, then by descending frequency."""
    forms = count_forms(count_tokens(docs), tasks).withColumn("rarity", -col("n_uses"))
    ranked = number_rows(forms, ["task"], ["rarity", "token"], "rank").select(
        "task", "token", (col("rank") + len(RESERVED_TOKENS)).alias("word_id"), "n_uses"
    )
    reserved = reserved_entries(docs.sparkSession, tasks).withColumn("n_uses", lit(0))
    return ranked.unionByName(reserved)


def reserved_entries(spark: SparkSession, tasks: Sequence[str]) -> DataFrame:
    """Return task, word_id and token for the reserved entries at the start of every vocabulary."""
    return (
        spark.range(1, numPartitions=1)
        .select(explode(lit(list(tasks))).alias("task"))
        .select("*", posexplode(lit(list(RESERVED_TOKENS))).alias("word_id", "token"))
    )


def compute_vocabulary_coverage(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """Compute the vocabulary coverage of `tokens` per task and run_date.

    Tokens are pre-aggregated, so each distinct token is looked up once per day.
    """
    token_counts = tokens.groupBy("run_date", "token").count()
    match_type = col("matched")
    return (
        look_up_words(token_counts, vocab.select("task", "token", "word_id"))
        .groupBy("task", "run_date")
        .agg(
            F.sum("count").alias("n_tokens"),
            *[
                F.sum(when(match_type == kind, col("count")).otherwise(0)).alias(
                    f"n_{kind}"
                )
                for kind in (EXACT, LOWER, UNKNOWN)
            ],
            count_distinct(when(match_type == UNKNOWN, col("form"))).alias(
                "n_unknown_forms"
            ),
        )
        .withColumn("unknown_share", col("n_unknown") / col("n_tokens"))
    )
