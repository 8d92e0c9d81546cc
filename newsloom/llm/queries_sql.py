"""DuckDB reference queries that the tests use to verify the reports."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), items AS (
    SELECT id, words, least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0
), wanted AS (
    SELECT id AS item_id, unnest([
        array_to_string(words[start:start + width - 1], ' ')
        FOR start IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM items
), offered AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS first_word, unnest([
        array_to_string(words[start:start + width - 1], ' ')
        FOR start IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM split, (SELECT DISTINCT width FROM items)
    WHERE NOT is_item
), hit_words AS (
    SELECT id, item_id, unnest(range(first_word, first_word + width)) AS word_no
    FROM offered JOIN wanted USING (phrase)
), hits AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
"""
