"""Independent reference implementations of the archive queries in DuckDB SQL."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
RECORD_COLUMNS = "source, news_type, title, subtitle, body, news_date, tag"


def strip_sql(text_expr: str) -> str:
    return f"regexp_replace({text_expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def local_day(timestamp_expr: str) -> str:
    return f"(make_timestamp(epoch_us({timestamp_expr})) + INTERVAL 7 HOUR)::DATE"


def _clean_columns_sql(*column_names: str) -> str:
    return ", ".join(
        f"nullif({strip_sql(name)}, 'None') AS {name}" for name in column_names
    )


ARTICLE_RECORDS = rf"""
WITH dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(date_text, '\d{{1,14}}')
            THEN make_timestamptz(date_text::BIGINT * 1000)
        WHEN regexp_full_match(date_text, '\d{{4}}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
            THEN try_cast(date_text AS TIMESTAMPTZ)
    END AS published_at
    FROM articles
)
SELECT article_id, run_date, site, url, nullif(source, 'None') AS source,
    {_clean_columns_sql("news_type", "title", "subtitle", "body")},
    CASE WHEN regexp_full_match(date_text, '\d{{4}}-\d\d?-\d\d?') THEN try_cast(date_text AS DATE)
        ELSE {local_day("published_at")} END AS news_date,
    {_clean_columns_sql("tag")}, published_at
FROM dated
"""

CURRENT_ARTICLES = f"""
SELECT url, article_id, run_date, site, {RECORD_COLUMNS},
    min(run_date) OVER (PARTITION BY url) AS first_run_date,
    count(*) OVER (PARTITION BY url) AS n_records
FROM ({ARTICLE_RECORDS})
QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_date DESC, article_id DESC) = 1
"""

RECENT_SNAPSHOT_RECORDS = f"""
SELECT article_id, run_date, site, url, {RECORD_COLUMNS}
FROM ({ARTICLE_RECORDS}) WHERE news_date >= DATE '2020-01-15'
"""

ARTICLE_DOCUMENTS = f"""
SELECT url, 'raws' AS index_name, sha256(url) AS doc_key, {RECORD_COLUMNS} FROM ({CURRENT_ARTICLES})
"""

INDEX_CHANGES = f"""
WITH records AS ({ARTICLE_RECORDS}), versions AS (
    SELECT 1 AS version, records.* FROM records JOIN articles USING (article_id)
    WHERE epoch_us(stored_at) < epoch_us(TIMESTAMPTZ '2020-02-14 00:00:00+07')
    UNION ALL
    SELECT 2, records.* FROM records LEFT JOIN sites USING (site)
    WHERE coalesce(layout, '') NOT IN ('blog', 'newspaper') OR news_date = run_date
), documents AS (
    SELECT version, url, {RECORD_COLUMNS} FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY version, url ORDER BY run_date DESC, article_id DESC) = 1
), earlier AS (SELECT url, {RECORD_COLUMNS} FROM documents WHERE version = 1
), later AS (SELECT url, {RECORD_COLUMNS} FROM documents WHERE version = 2)
SELECT url, 'index' AS action, sha256(url) AS doc_key, {RECORD_COLUMNS}
FROM (FROM later EXCEPT FROM earlier)
UNION ALL BY NAME
SELECT url, 'delete' AS action, sha256(url) AS doc_key FROM earlier ANTI JOIN later USING (url)
"""

SAME_DAY_AUDIT = f"""
SELECT site, run_date, count(*) AS n_records,
    count(*) FILTER (news_date = run_date) AS n_same_day,
    count(*) FILTER (news_date <> run_date AND day(news_date) = day(run_date)) AS n_day_only,
    count(*) FILTER (day(news_date) <> day(run_date)) AS n_other,
    count(*) FILTER (news_date IS NULL) AS n_undated
FROM ({ARTICLE_RECORDS}) JOIN sites USING (site)
WHERE layout IN ('blog', 'newspaper')
GROUP BY ALL
"""

ARTICLE_REVISIONS = f"""
WITH compared AS (
    SELECT *, row_number() OVER history AS place, count(*) OVER (PARTITION BY url) AS n_all,
        lag(title) OVER history IS DISTINCT FROM title
            OR lag(body) OVER history IS DISTINCT FROM body AS edited
    FROM ({ARTICLE_RECORDS})
    WINDOW history AS (PARTITION BY url ORDER BY run_date, article_id)
)
SELECT url, (row_number() OVER versions)::INT AS version_no, article_id, title,
    run_date AS valid_from, lead(run_date) OVER versions AS valid_to,
    coalesce(lead(place) OVER versions, n_all + 1) - place AS n_records
FROM compared WHERE place = 1 OR edited
WINDOW versions AS (PARTITION BY url ORDER BY place)
"""
