"""Analytics queries on annotated news: facts, trends, co-mention graphs, search and summaries."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators.insights import facts, mentions, related, search, sketches
from newsloom.operators.insights.graph import MentionGraph
from newsloom.operators.insights.summaries import summarize
from newsloom.operators.language import translate
from newsloom.operators.language.syntax import parse_clauses, with_tags
from newsloom.plans import train
from newsloom.plans.loading import (
    load_annotator,
    load_current_articles,
    load_records,
    load_segmenter,
)
from newsloom.runtime import new_work_folder
from newsloom.schemas import ENTITY_KINDS
from newsloom.sources.tables import Tables, write_and_read


def money_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the currency entities in current articles into numeric amounts."""
    tables = Tables(spark, data_dir)
    return facts.extract_money_amounts(
        load_current_articles(tables, "body"), load_annotator(tables, ["cur"])
    )


def information_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract (organization, verb, amount) triples from current articles."""
    tables = Tables(spark, data_dir)
    annotator = load_annotator(tables, ["pos", "cur", "org"])
    return facts.extract_amount_facts(load_current_articles(tables, "body"), annotator)


def event_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the future dates mentioned in the news for each organization."""
    tables = Tables(spark, data_dir)
    articles = load_current_articles(tables, "news_date", "body")
    return facts.build_event_calendar(articles, load_annotator(tables, ["org", "dat"]))


def trending_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten organizations and top ten persons by lift over the prior week."""
    tables = Tables(spark, data_dir)
    annotator = load_annotator(tables, ["org", "per"])
    entity_names = annotator.name_rows(
        load_current_articles(tables, "body"), ["run_date"], distinct=True
    )
    return mentions.find_trending_names(entity_names)


def person_organization_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score person-organization co-mentions by pointwise mutual information (PMI)."""
    tables = Tables(spark, data_dir)
    annotator = load_annotator(tables, ["org", "per"])
    return mentions.compute_person_organization_pmi(
        load_current_articles(tables, "body"), annotator
    )


def notice_press_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag and volume of the company's press coverage for each exchange notice."""
    tables = Tables(spark, data_dir)
    articles = load_current_articles(tables, "site", "tag", "news_date", "body")
    return mentions.compute_notice_press_lag(
        articles, tables.read("sites"), load_annotator(tables, ["org"])
    )


def _build_organization_graph(spark: SparkSession, data_dir: str) -> MentionGraph:
    tables = Tables(spark, data_dir)
    annotator = load_annotator(tables, ["org"])
    tagged = annotator.tag(load_current_articles(tables, "body"))
    return MentionGraph(
        tagged.select("article_id", annotator.names("org").alias("names"))
    )


def organization_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank organizations by PageRank in the co-mention graph."""
    return _build_organization_graph(spark, data_dir).rank()


def organization_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of repeatedly co-mentioned organizations."""
    return _build_organization_graph(spark, data_dir).groups()


def search_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a positional inverted index of current articles and read it back."""
    tables = Tables(spark, data_dir)
    segmented = load_segmenter(tables).segment(load_current_articles(tables, "body"))
    return write_and_read(
        search.postings(segmented), f"{new_work_folder(spark)}/postings"
    )


def saved_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten current articles by BM25 score for each saved search."""
    tables = Tables(spark, data_dir)
    segmenter = load_segmenter(tables)
    query_terms = search.search_words(tables.read("saved_searches"), segmenter)
    return search.best_hits(
        segmenter.segment(load_current_articles(tables, "body")), query_terms
    )


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five related articles per current article, with exact similarity scores."""
    tables = Tables(spark, data_dir)
    segmented = load_segmenter(tables).segment(load_current_articles(tables, "body"))
    return related.related_articles(search.postings(segmented))


def syntactic_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a dependency parser on the gold trees and parse every clause of every article."""
    tables = Tables(spark, data_dir)
    annotator = load_annotator(tables, ["pos"])
    parser = train.train_and_reload_parser(
        tables, annotator.taggers, new_work_folder(spark)
    )
    segmented = annotator.segmenter.segment(load_records(tables))
    return parser.parse(with_tags(segmented, annotator.taggers), ["article_id"])


def parse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the parser's attachment scores against the gold trees, per dependency relation."""
    return train.dependency_parser(Tables(spark, data_dir), new_work_folder(spark))


def phrase_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk every article into clauses and phrases using rule-based shallow parsing."""
    tables = Tables(spark, data_dir)
    tokens = load_annotator(tables, ["pos"]).token_rows(
        load_records(tables), ["article_id"]
    )
    return parse_clauses(tokens)


def news_translation(
    spark: SparkSession, data_dir: str, translator: translate.Translator | None = None
) -> DataFrame:
    """Translate each current article's title and body, and report how much remains in Thai.

    Create `translator` with `translate.make_model_translator` or
    `translate.make_phrase_translator`. The default phrase table covers only date and amount terms.
    """
    articles = load_current_articles(Tables(spark, data_dir), "title", "body")
    translator = translator or translate.make_phrase_translator(
        translate.build_finance_phrase_table(spark)
    )
    return translate.translate_articles(articles, translator)


def news_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each current article by extracting two paragraphs that cover its key terms."""
    tables = Tables(spark, data_dir)
    return summarize(load_current_articles(tables, "body"), load_segmenter(tables))


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct entity counts per week and overall from stored sketches."""
    tables = Tables(spark, data_dir)
    entity_names = load_annotator(tables, ENTITY_KINDS).name_rows(
        load_records(tables), ["run_date"]
    )
    daily_sketches = write_and_read(
        sketches.build_daily_name_sketches(entity_names),
        f"{new_work_folder(spark)}/sketches",
    )
    return sketches.estimate_weekly_distinct_names(daily_sketches)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's most frequent words in current articles using bounded memory."""
    tables = Tables(spark, data_dir)
    tokens = load_segmenter(tables).token_rows(
        load_current_articles(tables, "body"), ["run_date"]
    )
    return sketches.find_frequent_words(tokens)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of article length in tokens, per layout."""
    tables = Tables(spark, data_dir)
    segmented = load_segmenter(tables).segment(load_records(tables))
    return sketches.compute_length_quantiles(segmented, tables.read("sites"))
