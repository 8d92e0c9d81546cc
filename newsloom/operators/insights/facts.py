"""Extract amounts, organisation-verb-amount triples and upcoming dates from article entities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from newsloom.functions.arrays import first
from newsloom.functions.dates import thai_date
from newsloom.functions.money import money
from newsloom.functions.spans import entity_name
from newsloom.operators.language.annotate import Annotator

# Event types, in tie-breaking order for events at the same token position.
_AMOUNT_STARTS, _VERB, _NEWLINE, _ORGANIZATION_ENDS = range(4)


def extract_money_amounts(articles: DataFrame, annotator: Annotator) -> DataFrame:
    """Return each currency entity with its currency and amount, both null if parsing fails."""
    return (
        annotator.tag(articles)
        .select("article_id", inline(annotator.entities("cur")))
        .withColumn("money", money(col("text")))
        .select("article_id", "start_pos", "text", "money.*")
    )


def extract_amount_facts(articles: DataFrame, annotator: Annotator) -> DataFrame:
    """Extract (organisation, verb, amount) triples that occur in that order on one line.

    Each article's events are scanned once in order, starting a new segment at each organisation.
    An amount yields a fact if it is preceded in its segment by a verb and no newline.
    """

    def build_event(position: Column, event_type: int, text: Column) -> Column:
        return struct(
            position.alias("pos"), lit(event_type).alias("event"), text.alias("text")
        )

    def build_entity_events(
        entity_type: str, position_field: str, event_type: int
    ) -> Column:
        return transform(
            annotator.entities(entity_type),
            lambda e: build_event(
                e[position_field], event_type, entity_name(e["text"])
            ),
        )

    tokens = col("tokens")
    events = concat(
        build_entity_events("cur", "start_pos", _AMOUNT_STARTS),
        build_entity_events("org", "end_pos", _ORGANIZATION_ENDS),
        transform(
            tokens, lambda t, pos: when(t == "\n", build_event(pos, _NEWLINE, t))
        ),
        transform(
            annotator.taggers.labels("pos"),
            lambda tag, pos: when(tag == "VERB", build_event(pos, _VERB, tokens[pos])),
        ),
    )
    article_window = Window.partitionBy("article_id").orderBy("pos", "event")
    segment_window = Window.partitionBy("article_id", "stretch").orderBy("pos", "event")

    def get_first_text(event_type: int) -> Column:
        return F.first(when(col("event") == event_type, col("text")), True).over(
            segment_window
        )

    return (
        annotator.tag(articles)
        .select("article_id", inline(events))
        .filter(isnotnull("text"))
        .withColumn(
            "stretch", count_if(col("event") == _ORGANIZATION_ENDS).over(article_window)
        )
        .withColumns(
            {
                "organization": get_first_text(_ORGANIZATION_ENDS),
                "verb": get_first_text(_VERB),
                "newline": get_first_text(_NEWLINE),
            }
        )
        .filter((col("event") == _AMOUNT_STARTS) & isnull("newline"))
        .dropna(subset=["organization", "verb"])
        .select(
            "article_id",
            col("pos").alias("amount_pos"),
            "organization",
            "verb",
            col("text").alias("amount_text"),
        )
    )


def build_event_calendar(articles: DataFrame, annotator: Annotator) -> DataFrame:
    """Aggregate mentions of post-publication dates by each article's first organisation."""
    dates = array_distinct(
        transform(annotator.names("dat"), lambda text: thai_date(text))
    )
    future_dates = F.filter(dates, lambda date: date > col("news_date"))
    events = struct(
        first(annotator.names("org")).alias("organization"), future_dates.alias("dates")
    )
    return (
        annotator.tag(articles.filter(isnotnull("news_date")))
        .select("news_date", inline(array(events)))
        .filter(isnotnull("organization"))
        .withColumn("event_date", explode("dates"))
        .groupBy("organization", "event_date")
        .agg(
            count("*").alias("n_articles"),
            F.min("news_date").alias("first_reported"),
            F.max("news_date").alias("last_reported"),
        )
    )
