"""Extractive summarization that selects two paragraphs per article by TF-IDF coverage."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    ln,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from newsloom.functions.text import paragraphs
from newsloom.functions.tokens import words
from newsloom.operators.joins import LookupTable
from newsloom.operators.language.segment import Segmenter
from newsloom.runtime import materialize

# Weights are fixed-point integers, so equal paragraphs tie regardless of summation order.
_WEIGHT_SCALE = 2**32


def summarize(articles: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Return n_paragraphs, summary and word weight coverage for each article that has words.

    A word's weight is tf * ln(1 + N / df). The highest-weighted paragraph is selected first, then
    the one with the largest marginal gain. This greedy selection achieves at least 75% of the
    optimal pair's coverage, in time linear in the article's length.
    """
    lines = articles.select(
        "article_id", posexplode(paragraphs("body")).alias("line_no", "line")
    )
    lines = materialize(
        segmenter.segment(lines, "line").select(
            *lines.columns, words("tokens").alias("words")
        )
    )
    occurrences = lines.select("article_id", "line_no", explode("words").alias("word"))
    n_articles = (
        lines.filter(size("words") > 0).agg(count_distinct("article_id")).scalar()
    )
    doc_freq = occurrences.groupBy("word").agg(count_distinct("article_id").alias("df"))
    idf = (ln(1 + n_articles / col("df")) * _WEIGHT_SCALE).cast("bigint")
    weighted = LookupTable(doc_freq.select("word", idf.alias("rarity"))).attach(
        occurrences, "word"
    )
    selections = _select_summary_lines(weighted)

    is_first = col("line_no") == col("first.line_no")
    fallback_line_no = (col("first.line_no") == 0).cast("int")
    is_selected = is_first | (
        col("line_no") == coalesce("second.line_no", fallback_line_no)
    )
    covered_weight = col("first.weight") + coalesce("second.weight", lit(0))
    summary_lines = sort_array(
        collect_list(when(is_selected, struct("line_no", "line")))
    )
    return (
        lines.join(selections.hint("merge"), "article_id")
        .groupBy("article_id")
        .agg(
            count("*").cast("int").alias("n_paragraphs"),
            array_join(summary_lines["line"], "\n").alias("summary"),
            F.max(covered_weight / col("total")).alias("coverage"),
        )
    )


def _select_summary_lines(occurrences: DataFrame) -> DataFrame:
    """Return each article's total weight and the line_no and gain of its two selected lines."""

    def line_sort_key(weight_col: str) -> Column:
        return struct(col(weight_col).alias("weight"), -col("line_no"), "line_no")

    def article_window(*key_cols: str) -> WindowSpec:
        return Window.partitionBy("article_id", *key_cols)

    # Words that occur in the same lines are always covered together, so merge them into one group.
    word_groups = (
        occurrences.repartition("article_id")
        .groupBy("article_id", "word")
        .agg(
            sort_array(collect_set("line_no")).alias("lines"),
            F.sum("rarity").alias("weight"),
        )
        .groupBy("article_id", "lines")
        .agg(F.min(xxhash64("word")).alias("word"), F.sum("weight").alias("weight"))
        .select(
            "article_id",
            "word",
            "weight",
            posexplode("lines").alias("use_no", "line_no"),
        )
    )
    weight = col("weight")
    is_first = col("line_no") == col("first.line_no")
    return (
        word_groups.withColumn(
            "line_weight", F.sum(weight).over(article_window("line_no"))
        )
        .withColumn("first", F.max(line_sort_key("line_weight")).over(article_window()))
        .withColumn("is_covered", bool_or(is_first).over(article_window("word")))
        .groupBy("article_id", "first", "line_no")
        .agg(
            F.sum(when(col("use_no") == 0, weight)).alias("introduced"),
            F.sum(when(col("is_covered"), 0).otherwise(weight)).alias("gain"),
        )
        .groupBy("article_id", "first")
        .agg(
            F.sum("introduced").alias("total"),
            F.max(when(~is_first, line_sort_key("gain"))).alias("second"),
        )
    )
