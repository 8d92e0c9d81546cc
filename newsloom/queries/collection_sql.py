"""Independent DuckDB SQL reference implementations of collection queries that don't parse HTML."""

from newsloom.queries.archive_sql import local_day

DAILY_PAGES = f"""
WITH fetches AS (SELECT DISTINCT *, {local_day("fetched_at")} AS run_date FROM captures),
counted AS (SELECT *, count(*) OVER (PARTITION BY url, run_date) AS n_fetches FROM fetches)
SELECT url, run_date, capture_id, site, kind, fetched_at, length(html)::INT AS n_chars, n_fetches
FROM counted WHERE status = 200 AND html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url, run_date ORDER BY fetched_at DESC, capture_id DESC) = 1
"""

CATEGORIES = """
WITH lists AS (
    SELECT config_id, unnest(
        map_entries(try_cast(try_cast(config_json AS JSON) AS MAP(VARCHAR, VARCHAR[])))
    ) AS entry
    FROM category_configs
)
SELECT config_id, entry.key AS site, (generate_subscripts(entry.value, 1) - 1)::INT AS cat_pos,
    unnest(entry.value) AS category
FROM lists
"""

CATEGORY_FRONTIER = f"""
WITH distinct_categories AS (
    SELECT site, layout, category, min([config_id, cat_pos]) AS first_seen
    FROM ({CATEGORIES}) JOIN sites USING (site)
    WHERE layout IN ('blog', 'newspaper')
    GROUP BY ALL
), paged AS (
    SELECT *, unnest(if(layout = 'blog', [1, 2, 3], [1, 2, 3, 4])) AS page_no
    FROM distinct_categories
)
SELECT site, category, page_no, layout,
    (row_number() OVER (PARTITION BY site ORDER BY first_seen, page_no) - 1)::INT AS list_ord,
    if(layout = 'blog',
        'https://' || site || '/archives/category/' || category || '/page/' || page_no,
        'http://' || site || '/' || category || '/list/' || page_no) AS url
FROM paged
"""

SEARCH_FRONTIER = """
SELECT search_id, site, if(today,
    concat('https://', site, '/set/todaynews.do?period=all&language=th&country=TH'),
    concat('https://', site, '/set/newslist.do?to=', to_date, '&headline=',
        '&submit=%E0%B8%84%E0%B9%89%E0%B8%99%E0%B8%AB%E0%B8%B2&symbol=', company,
        '&source=&newsGroupId=&securityType=&currentpage=0&language=th&from=', from_date,
        '&country=TH')) AS url
FROM notice_searches
"""
