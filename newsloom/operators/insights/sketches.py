"""Approximate dashboard metrics from mergeable sketches whose size is independent of the input."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    trunc,
)

from newsloom.functions.tokens import is_word
from newsloom.operators.crawl.layouts import layout_or_unknown

# 2 ** 14 HyperLogLog registers give a standard error of 0.8 percent.
_LOG2_REGISTERS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_name_sketches(mentions: DataFrame) -> DataFrame:
    """Return n_mentions and a HyperLogLog sketch of the names for each kind and run_date."""
    return mentions.groupBy("kind", "run_date").agg(
        count("*").alias("n_mentions"),
        hll_sketch_agg("name", _LOG2_REGISTERS).alias("sketch"),
    )


def estimate_weekly_distinct_names(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches by kind and week. Rows with a null week_start hold all-time totals."""
    return (
        sketches.withColumn("week_start", trunc("run_date", "week"))
        .groupingSets([["kind", "week_start"], ["kind"]], "kind", "week_start")
        .agg(
            F.sum("n_mentions").alias("n_mentions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_names"),
        )
    )


def find_frequent_words(tokens: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the words that account for at least `min_share` of each month's word occurrences.

    Words below half that share are never returned. A frequent-items sketch that tracks
    20 / min_share words has an error of at most 0.14 * min_share of the occurrences, so a
    threshold of 0.75 * min_share separates the two groups.
    """
    top_k = math.ceil(2 / min_share)
    n_tracked = math.ceil(20 / min_share)
    top_words = call_function("approx_top_k", col("word"), lit(top_k), lit(n_tracked))
    return (
        tokens.filter(is_word(col("token")))
        .select(
            trunc("run_date", "month").alias("month_start"),
            lower("token").alias("word"),
        )
        .groupBy("month_start")
        .agg(top_words.alias("top"), count("*").alias("n_words"))
        .select("month_start", inline("top").alias("word", "approx_count"), "n_words")
        .filter(col("approx_count") >= 0.75 * min_share * col("n_words"))
    )


def compute_length_quantiles(segmented: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the number of tokenized articles and their token count `QUANTILES` per layout."""
    # Drop nulls with a generator: a filter would be pushed down and rerun the segmentation.
    token_count = explode(array_compact(array(array_size("tokens")))).alias("n_tokens")
    return (
        segmented.select("site", token_count)
        .join(sites, "site", "left")
        .groupBy(layout_or_unknown())
        .agg(
            count("*").alias("n_articles"),
            percentile_approx("n_tokens", list(QUANTILES.values())).alias("quantiles"),
            F.max("n_tokens").alias("max_tokens"),
        )
        .select(
            "layout",
            "n_articles",
            *[col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)],
            "max_tokens",
        )
    )
