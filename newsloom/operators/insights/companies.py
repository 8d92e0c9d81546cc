"""Link articles to listed companies using tickers and aliases learned from exchange notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    posexplode,
    struct,
    try_divide,
    upper,
    when,
)

from newsloom.functions.text import has_content, strip
from newsloom.operators.joins import (
    LookupTable,
    first_row_per_key,
    join_aggregate,
    last_row_per_key,
)
from newsloom.operators.language.annotate import Annotator
from newsloom.runtime import materialize

PRESS_LAYOUTS = ("blog", "newspaper", "wire")

# Weight of a mention in each part of an article.
PART_WEIGHTS = {"title": 2.0, "subtitle": 1.0, "body": 1.0}
# Aliases below this threshold are ambiguous across several companies' notices and are dropped.
MIN_CONFIDENCE = 0.4


def ticker() -> Column:
    """Return the article's tag in upper case, or null if it is blank."""
    return when(has_content("tag"), upper("tag"))


def aggregate_daily_sentiment(
    article_sentiments: DataFrame, articles: DataFrame
) -> DataFrame:
    """Count articles by sentiment and compute net sentiment per mentioned ticker and news_date.

    `article_sentiments` has the news_date, sentiment and organisation `names` of each article.
    Only tickers that appear as a tag in `articles` are included.
    """
    tickers = LookupTable(articles.select(ticker().alias("ticker")).dropna().distinct())
    mentions = article_sentiments.filter(isnotnull("news_date")).select(
        explode(array_distinct("names")).alias("ticker"), "news_date", "sentiment"
    )
    n_articles = count("*")
    n_positive, n_negative = (
        count_if(col("sentiment") == s) for s in ("positive", "negative")
    )
    return (
        tickers.attach(mentions, "ticker", "left_semi")
        .groupBy("ticker", "news_date")
        .agg(
            n_articles.alias("n_articles"),
            n_positive.alias("n_positive"),
            (n_articles - n_positive - n_negative).alias("n_neutral"),
            n_negative.alias("n_negative"),
            ((n_positive - n_negative) / n_articles).alias("balance"),
        )
    )


class CompanyLinker:
    """Links each press article to a company, using the tickers in exchange notices as candidates.

    A ticker maps to its own company. Any other organisation name maps to the company whose notices
    use it most often, as a mention or the sender, and is weighted by that company's share of uses.
    """

    def __init__(
        self, articles: DataFrame, sites: DataFrame, annotator: Annotator
    ) -> None:
        enriched = (
            LookupTable(sites).attach(articles, "site").withColumn("ticker", ticker())
        )
        is_notice = (col("layout") == "exchange") & isnotnull("ticker")
        eligible = enriched.filter(is_notice | col("layout").isin(*PRESS_LAYOUTS))
        article_cols = ["article_id", "url", "layout", "ticker", "source"]
        parts = eligible.select(
            *article_cols, posexplode(array(*PART_WEIGHTS)).alias("part_no", "body")
        )
        org_names = annotator.names("org").alias("names")
        annotated = materialize(
            annotator.tag(parts).select(*article_cols, "part_no", org_names)
        )
        self._notices = annotated.filter(is_notice)
        self._press = annotated.filter(~is_notice)

    def names(self) -> DataFrame:
        """Return each known alias with its company and a confidence score from 0 to 1."""
        # The sender is counted once per part of a notice, so it outweighs a mention.
        part_names = array_distinct(
            array_append(coalesce("names", array()), strip("source"))
        )
        occurrences = self._notices.select(
            explode(part_names).alias("name"), "ticker"
        ).dropna()
        counts = occurrences.groupBy("name", "ticker").count()
        best_matches = last_row_per_key(
            counts, ["name"], ["count", "ticker"], F.sum("count").alias("n_uses")
        )
        learned_aliases = best_matches.select(
            "name", "ticker", col("count") / (col("n_uses") + 1)
        )
        ticker_aliases = self._notices.select("ticker", "ticker", lit(1.0))
        aliases = ticker_aliases.union(learned_aliases).toDF(
            "name", "company", "surety"
        )
        return last_row_per_key(
            aliases.filter(col("surety") >= MIN_CONFIDENCE), ["name"], ["surety"]
        )

    def companies(self, aliases: DataFrame) -> DataFrame:
        """Return article_id, url and the top-scoring company for each press article.

        Mentions are resolved using `aliases`. Ties are broken by earliest mention.
        """
        mentions = self._press.select(
            "article_id", "part_no", posexplode("names").alias("mention_no", "name")
        )
        weight = lit(list(PART_WEIGHTS.values()))[col("part_no")] * col("surety")
        scores = (
            LookupTable(aliases)
            .attach(mentions, "name")
            .groupBy("article_id", "company")
            .agg(
                (-F.round(F.sum(weight), 6)).alias("doubt"),
                F.min(struct("part_no", "mention_no")).alias("first_mention"),
            )
        )
        best_matches = first_row_per_key(
            scores, ["article_id"], ["doubt", "first_mention"]
        )
        linked = self._articles().join(best_matches, "article_id", "left")
        return linked.select("article_id", "url", "company")

    def quality(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the F1 score of `predictions` on press articles that have a tag."""
        known_tickers = self._notices.select(
            "ticker", lit(True).alias("is_known")
        ).distinct()
        labelled = join_aggregate(
            self._articles().dropna(subset="ticker"), known_tickers, ["ticker"], "left"
        )
        n_correct = count_if(col("company") == col("ticker"))
        return labelled.join(predictions, "article_id").agg(
            n_correct.alias("n_right"),
            count("company").alias("n_predicted"),
            count("is_known").alias("n_known"),
            try_divide(2 * n_correct, count("company") + count("is_known")).alias("f1"),
        )

    def _articles(self) -> DataFrame:
        return self._press.filter(col("part_no") == 0).select(
            "article_id", "url", "ticker"
        )
