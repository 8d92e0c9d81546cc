"""Compare each report that can be expressed in SQL with its DuckDB reference query."""

import pytest

from newsloom.queries import (
    annotation,
    annotation_sql,
    archive,
    archive_sql,
    collection,
    collection_sql,
    insights,
    insights_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)
from tests.support.compare import assert_same_rows

STATEMENTS = {
    collection.daily_pages: collection_sql.DAILY_PAGES,
    collection.category_scan: collection_sql.CATEGORIES,
    collection.category_frontier: collection_sql.CATEGORY_FRONTIER,
    collection.search_frontier: collection_sql.SEARCH_FRONTIER,
    archive.article_records: archive_sql.ARTICLE_RECORDS,
    archive.same_day_audit: archive_sql.SAME_DAY_AUDIT,
    archive.article_revisions: archive_sql.ARTICLE_REVISIONS,
    archive.snapshot_store: archive_sql.RECENT_SNAPSHOT_RECORDS,
    archive.article_upsert: archive_sql.CURRENT_ARTICLES,
    archive.article_index_export: archive_sql.ARTICLE_DOCUMENTS,
    text.lexicon_load: text_sql.LEXICON,
    text.segment_words: text_sql.SEGMENTED_ARTICLES,
    text.segmentation_scores: text_sql.SEGMENTATION_SCORES,
    text.lexicon_update_resegment: text_sql.CHANGED_SEGMENTATIONS,
    text.lexicon_candidates: text_sql.LEXICON_CANDIDATES,
    text.normalize_tokens: text_sql.NORMALIZED_TOKENS,
    text.numeric_fold: text_sql.COLLAPSED_NUMBERS,
    text.token_casing: text_sql.TOKEN_CASING,
    text.char_ids: text_sql.CHAR_IDS,
    text.word_ids: text_sql.WORD_IDS,
    text.sequence_features: text_sql.SEQUENCE_FEATURES,
    text.vocabulary_build: text_sql.VOCABULARIES,
    text.vocabulary_coverage: text_sql.VOCABULARY_COVERAGE,
    text.thai_date_normalize: text_sql.THAI_DATES,
    text.api_documents: text_sql.API_DOCUMENTS,
    annotation.tagger_model_check: annotation_sql.TAGGER_CHECK,
    annotation.tag_tokens: annotation_sql.TAGGED_TOKENS,
    annotation.entity_spans: annotation_sql.GOLD_ENTITIES,
    annotation.entity_tagger_scores: annotation_sql.ENTITY_SCORES,
    annotation.pos_confusion: annotation_sql.POS_CONFUSION,
    annotation.pos_tag_articles: annotation_sql.ARTICLE_WORD_CLASSES,
    annotation.article_entities: annotation_sql.ARTICLE_ENTITIES,
    annotation.annotate_snapshots: annotation_sql.ANNOTATED_RECORDS,
    annotation.annotate_incremental: annotation_sql.UPDATED_ANNOTATIONS,
    annotation.annotated_index_export: annotation_sql.ANNOTATED_DOCUMENTS,
    insights.money_amounts: insights_sql.MONEY_AMOUNTS,
    insights.information_extraction: insights_sql.AMOUNT_FACTS,
    insights.event_calendar: insights_sql.EVENT_CALENDAR,
    insights.trending_entities: insights_sql.TRENDING_NAMES,
    insights.person_organization_links: insights_sql.PERSON_ORGANIZATION_LINKS,
    insights.notice_press_lag: insights_sql.NOTICE_PRESS_LAG,
    insights.search_postings: insights_sql.POSTINGS,
    insights.saved_search_hits: insights_sql.TOP_SEARCH_HITS,
    streams.stream_annotate: streams_sql.ANNOTATED_ARRIVALS,
    streams.stream_article_upsert: streams_sql.UPSERTED_ARTICLES,
    streams.stream_crawl_sessions: streams_sql.CRAWL_SESSIONS,
    streams.stream_entity_windows: streams_sql.ENTITY_WINDOWS,
    streams.stream_search_alerts: streams_sql.SEARCH_ALERTS,
}


@pytest.mark.parametrize("report", STATEMENTS, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, data_dir, sql, report):
    expected = sql(STATEMENTS[report])
    assert_same_rows(report(spark, data_dir), expected)
