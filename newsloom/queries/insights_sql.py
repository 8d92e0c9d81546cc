"""Independent reference implementations of the exact analytics queries in DuckDB SQL."""

from newsloom.queries.annotation_sql import ARTICLE_ENTITIES, ARTICLE_WORD_CLASSES
from newsloom.queries.archive_sql import CURRENT_ARTICLES, WHITESPACE_PATTERN, strip_sql
from newsloom.queries.text_sql import (
    ARTICLE_TOKENS,
    ascii_digits,
    segment_texts,
    thai_date,
)

_WITH_ENTITIES = f"""
WITH latest AS ({CURRENT_ARTICLES}),
entities AS (
    SELECT found.*, run_date, news_date, site
    FROM ({ARTICLE_ENTITIES}) found JOIN latest USING (article_id)
), mentions AS (
    SELECT DISTINCT article_id, run_date, news_date, site, kind, name
    FROM entities WHERE name IS NOT NULL
)"""

_QUANTITY = r"\d+(\.\d+)?(ล้าน)?"

MONEY_AMOUNTS = rf"""{_WITH_ENTITIES},
compacted AS (
    SELECT *, {ascii_digits(f"regexp_replace(text, '{WHITESPACE_PATTERN}|,', '', 'g')")} AS compact
    FROM entities WHERE kind = 'cur'
)
SELECT article_id, start_pos, text,
    CASE WHEN regexp_full_match(compact, '\${_QUANTITY}') THEN 'USD'
        WHEN regexp_full_match(compact, '{_QUANTITY}บาท') THEN 'THB' END AS currency,
    CASE WHEN currency IS NOT NULL THEN regexp_extract(compact, '[\d.]+')::DOUBLE
        * if(contains(compact, 'ล้าน'), 1000000, 1) END AS amount
FROM compacted
"""

AMOUNT_FACTS = f"""{_WITH_ENTITIES},
paired AS (
    SELECT amount.article_id, amount.start_pos AS amount_pos, org.end_pos AS org_end,
        org.name AS organization, amount.name AS amount_text
    FROM (FROM entities WHERE kind = 'cur' AND name IS NOT NULL) amount
    ASOF JOIN (FROM entities WHERE kind = 'org' AND name IS NOT NULL) org
        ON amount.article_id = org.article_id AND amount.start_pos > org.end_pos
)
SELECT article_id, amount_pos, organization, arg_min(token, pos) FILTER (tag = 'VERB') AS verb,
    amount_text
FROM paired JOIN ({ARTICLE_WORD_CLASSES}) USING (article_id)
WHERE pos > org_end AND pos < amount_pos
GROUP BY ALL HAVING verb IS NOT NULL AND NOT bool_or(token = chr(10))
"""

EVENT_CALENDAR = f"""{_WITH_ENTITIES},
subjects AS (
    SELECT article_id, arg_min(name, start_pos) AS organization
    FROM entities WHERE kind = 'org' AND name IS NOT NULL GROUP BY ALL
), dates AS (SELECT *, {thai_date("text")} AS event_date FROM entities WHERE kind = 'dat')
SELECT organization, event_date, count(DISTINCT article_id) AS n_articles,
    min(news_date) AS first_reported, max(news_date) AS last_reported
FROM dates JOIN subjects USING (article_id) WHERE event_date > news_date GROUP BY ALL
"""

TRENDING_NAMES = f"""{_WITH_ENTITIES},
daily AS (
    SELECT run_date, kind, name, count(*) AS n_articles
    FROM mentions WHERE kind IN ('org', 'per') GROUP BY ALL
), compared AS (
    SELECT today.*, coalesce(sum(past.n_articles), 0)::BIGINT AS n_before
    FROM daily today LEFT JOIN daily past ON past.kind = today.kind AND past.name = today.name
        AND past.run_date BETWEEN today.run_date - 7 AND today.run_date - 1
    GROUP BY ALL
), lifted AS (SELECT *, 7 * n_articles / (7 + n_before) AS lift FROM compared)
SELECT run_date, kind,
    (row_number() OVER (PARTITION BY run_date, kind ORDER BY lift DESC, name))::INT AS place,
    name, n_articles, n_before, lift
FROM lifted QUALIFY place <= 10
"""

PERSON_ORGANIZATION_LINKS = f"""{_WITH_ENTITIES},
counted AS (SELECT *, count(*) OVER (PARTITION BY kind, name) AS n FROM mentions)
SELECT per.name AS person, org.name AS organization, count(*) AS n_articles,
    max(per.run_date) AS last_run_date,
    ln(count(*) * (SELECT count(*) FROM latest) / (per.n * org.n)) AS pmi
FROM counted per JOIN counted org USING (article_id)
WHERE per.kind = 'per' AND org.kind = 'org' GROUP BY per.name, org.name, per.n, org.n
"""

NOTICE_PRESS_LAG = f"""{_WITH_ENTITIES},
notices AS (
    SELECT article_id, upper(tag) AS ticker, news_date FROM latest JOIN sites USING (site)
    WHERE layout = 'exchange' AND news_date IS NOT NULL AND {strip_sql("tag")} <> ''
), press AS (
    FROM mentions JOIN sites USING (site)
    WHERE kind = 'org' AND layout IN ('blog', 'newspaper', 'wire')
)
SELECT notices.*, count(press.article_id) AS n_press, count(DISTINCT site) AS n_sites,
    min(press.news_date - notices.news_date)::INT AS lag_days
FROM notices LEFT JOIN press
    ON name = ticker AND press.news_date BETWEEN notices.news_date AND notices.news_date + 7
GROUP BY ALL
"""


def words(tokens_sql: str) -> str:
    """Build SQL that selects searchable tokens, lowercased, as (id, pos, word) rows."""
    return rf"""
SELECT id, pos, lower(token) AS word FROM ({tokens_sql}) WHERE regexp_matches(token, '[\pL\p{{Nd}}]')
"""


POSTINGS = f"""
SELECT word, id AS article_id, count(*)::INT AS tf, list(pos ORDER BY pos) AS positions,
    count(*) OVER (PARTITION BY word) AS df
FROM ({words(ARTICLE_TOKENS)}) SEMI JOIN ({CURRENT_ARTICLES}) ON id = article_id
GROUP BY word, id
"""

SEARCH_WORDS = f"""
SELECT DISTINCT id AS saved_id, word
FROM ({words(segment_texts("SELECT saved_id AS id, phrase AS text FROM saved_searches"))})
"""

TOP_SEARCH_HITS = f"""
WITH postings AS (SELECT *, sum(tf) OVER (PARTITION BY article_id) AS n_words FROM ({POSTINGS})),
weighted AS (
    SELECT *, (SELECT count(DISTINCT article_id) FROM postings) AS n,
        (SELECT sum(tf) / count(DISTINCT article_id) FROM postings) AS mean_words
    FROM postings JOIN ({SEARCH_WORDS}) USING (word)
), scored AS (
    SELECT saved_id, article_id, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf
        / (tf + 1.2 * (0.25 + 0.75 * n_words / mean_words))) AS score
    FROM weighted GROUP BY ALL
)
SELECT saved_id, (row_number() OVER by_score)::INT AS place, article_id, score
FROM scored WINDOW by_score AS (PARTITION BY saved_id ORDER BY round(score, 6) DESC, article_id)
QUALIFY place <= 10
"""
