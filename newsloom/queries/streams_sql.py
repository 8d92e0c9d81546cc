"""Independent DuckDB reference SQL for the final output of streaming jobs that read no HTML."""

from newsloom.queries.annotation_sql import ANNOTATED_RECORDS, ARTICLE_ENTITIES
from newsloom.queries.archive_sql import ARTICLE_RECORDS, CURRENT_ARTICLES
from newsloom.queries.insights_sql import SEARCH_WORDS, words
from newsloom.queries.text_sql import ARTICLE_TOKENS

ANNOTATED_ARRIVALS = f"SELECT * EXCLUDE (title) FROM ({ANNOTATED_RECORDS})"

UPSERTED_ARTICLES = f"""
SELECT url, article_id, run_date, title, body, news_date, n_records, last_stored_at
FROM ({CURRENT_ARTICLES})
JOIN (SELECT url, max(stored_at) AS last_stored_at FROM articles GROUP BY url) USING (url)
"""

CRAWL_SESSIONS = """
WITH paused AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER in_time > 1800000000 AS is_start
    FROM (SELECT DISTINCT * FROM captures)
    WINDOW in_time AS (PARTITION BY site ORDER BY fetched_at)
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY site ORDER BY fetched_at) AS session_no
    FROM paused
)
SELECT site, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_fetches,
    count(*) FILTER (kind = 'article') AS n_articles,
    count(*) FILTER (status IS DISTINCT FROM 200 OR html IS NULL) AS n_failed
FROM numbered GROUP BY site, session_no
"""

ENTITY_WINDOWS = f"""
SELECT window_start, name, count(DISTINCT article_id) AS n_records, count(*) AS n_mentions
FROM (
    SELECT article_id, name, run_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM ({ARTICLE_ENTITIES}) JOIN articles USING (article_id)
    WHERE kind = 'org' AND name IS NOT NULL
) GROUP BY ALL
"""

SEARCH_ALERTS = f"""
WITH wanted AS (SELECT *, count(*) OVER (PARTITION BY saved_id) AS n FROM ({SEARCH_WORDS})),
matched_records AS (
    SELECT saved_id, id AS article_id FROM wanted JOIN ({words(ARTICLE_TOKENS)}) USING (word)
    GROUP BY saved_id, id, n HAVING count(DISTINCT word) = n
)
SELECT saved_id, records.url, article_id, stored_at, records.title
FROM matched_records JOIN articles USING (article_id)
JOIN ({ARTICLE_RECORDS}) records USING (article_id)
QUALIFY row_number() OVER (PARTITION BY saved_id, records.url ORDER BY stored_at, article_id) = 1
"""
