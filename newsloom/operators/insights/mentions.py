"""Entity mention analytics: trends, co-occurrence, and press coverage of exchange notices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    explode,
    isnotnull,
    lit,
    ln,
    sequence,
    size,
    sort_array,
    transform,
    unix_date,
    upper,
)

from newsloom.functions.text import has_content
from newsloom.operators.joins import LookupTable, join_aggregate
from newsloom.operators.language.annotate import Annotator
from newsloom.operators.ordering import top_n_per_group
from newsloom.runtime import materialize

DAYS_PER_WEEK = 7
PRESS_LAYOUTS = ("blog", "newspaper", "wire")

_NAMES_PER_TILE = 128


def find_trending_names(mentions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top names per run_date and kind by article count lift over the previous week.

    `mentions` has one row per article, kind and name.
    """
    previous_week = (
        Window.partitionBy("kind", "name")
        .orderBy(unix_date("run_date"))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    lift = DAYS_PER_WEEK * col("n_articles") / (DAYS_PER_WEEK + col("n_before"))
    daily_counts = (
        mentions.groupBy("run_date", "kind", "name")
        .agg(count("*").alias("n_articles"))
        .withColumn(
            "n_before", coalesce(F.sum("n_articles").over(previous_week), lit(0))
        )
        .withColumn("lift", lift)
    )
    ranked = top_n_per_group(
        daily_counts, ["run_date", "kind"], [desc("lift"), "name"], top_n
    )
    return ranked.select(
        "run_date", "kind", "place", "name", "n_articles", "n_before", "lift"
    )


def count_sliding_window_mentions(
    mentions: DataFrame, n_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Count records and mentions per name in each sliding window of `n_days` run dates.

    `mentions` has one row per entity. Counts are pre-aggregated by day, then exploded to windows.
    """
    window_starts = sequence(date_sub("run_date", n_days - 1), col("run_date"))
    return (
        mentions.groupBy("run_date", "name")
        .agg(
            count_distinct("article_id").alias("n_records"),
            count("*").alias("n_mentions"),
        )
        .withColumn("window_start", explode(window_starts))
        .groupBy("window_start", "name")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sum("n_mentions").alias("n_mentions"),
        )
    )


def compute_person_organization_pmi(
    articles: DataFrame, annotator: Annotator
) -> DataFrame:
    """Compute pointwise mutual information for person-organization pairs that share an article.

    Every pair is in the output, so the cross product is unavoidable. Before generating pairs, long
    name lists are split into tiles that are shuffled across tasks, and identical tiles are merged.
    """

    def distinct_names(kind: str) -> Column:
        return sort_array(array_distinct(annotator.names(kind)))

    def explode_tiles(names: str) -> Column:
        starts = sequence(lit(1), size(names), lit(_NAMES_PER_TILE))
        return explode(
            transform(starts, lambda start: F.slice(names, start, _NAMES_PER_TILE))
        )

    def count_articles(array_col: str, name_col: str) -> DataFrame:
        mentions = article_names.select(explode(array_col).alias(name_col))
        return mentions.groupBy(name_col).agg(count("*").alias(f"n_{name_col}"))

    article_names = materialize(
        annotator.tag(articles).select(
            "run_date",
            distinct_names("per").alias("persons"),
            distinct_names("org").alias("orgs"),
        )
    )
    pair_aggs = [
        F.sum("n_articles").alias("n_articles"),
        F.max("last_run_date").alias("last_run_date"),
    ]
    pairs = (
        article_names.filter((size("persons") > 0) & (size("orgs") > 0))
        .withColumn("persons", explode_tiles("persons"))
        .withColumn("orgs", explode_tiles("orgs"))
        .groupBy("persons", "orgs")
        .agg(count("*").alias("n_articles"), F.max("run_date").alias("last_run_date"))
        .withColumn("person", explode("persons"))
        .withColumn("organization", explode("orgs"))
        .groupBy("person", "organization")
        .agg(*pair_aggs)
    )
    for array_col, name_col in (("persons", "person"), ("orgs", "organization")):
        pairs = LookupTable(count_articles(array_col, name_col)).attach(pairs, name_col)
    expected_count = col("n_person") / article_names.count() * col("n_organization")
    pmi = ln(col("n_articles") / expected_count).alias("pmi")
    return pairs.select("person", "organization", "n_articles", "last_run_date", pmi)


def compute_notice_press_lag(
    articles: DataFrame,
    sites: DataFrame,
    annotator: Annotator,
    max_lag: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Count the press articles that mention each exchange notice's ticker within `max_lag` days.

    Coverage is aggregated by ticker and day before the join with the notices, which avoids a
    many-to-many join for frequently mentioned companies.
    """
    dated_articles = articles.filter(isnotnull("news_date")).join(sites, "site")
    notices = dated_articles.filter(
        (col("layout") == "exchange") & has_content("tag")
    ).select("article_id", upper("tag").alias("ticker"), "news_date")
    press = annotator.tag(dated_articles.filter(col("layout").isin(*PRESS_LAYOUTS)))
    coverage = (
        press.select(
            "news_date", "site", explode(array_distinct(annotator.names("org")))
        )
        .groupBy(col("col").alias("ticker"), "news_date", "site")
        .count()
        .withColumn("lag", explode(lit(list(range(max_lag + 1)))))
        .groupBy("ticker", date_sub("news_date", "lag").alias("news_date"))
        .agg(
            F.sum("count").alias("n_press"),
            count_distinct("site").alias("n_sites"),
            F.min("lag").alias("lag_days"),
        )
    )
    notice_coverage = join_aggregate(notices, coverage, ["ticker", "news_date"], "left")
    return notice_coverage.fillna(0, ["n_press", "n_sites"])
