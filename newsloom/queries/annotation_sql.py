"""Independent reference implementations of the annotation queries in DuckDB SQL."""

from newsloom.queries.archive_sql import ARTICLE_RECORDS, CURRENT_ARTICLES, strip_sql
from newsloom.queries.text_sql import (
    ARTICLE_TOKENS,
    GOLD_LABELS,
    LABELLED_TOKENS,
    casing,
    lookup_word_ids,
    spans,
)
from newsloom.schemas import ENTITY_KINDS, ENTITY_LISTS


def _tagged_tokens_sql(tokens_sql: str) -> str:
    """Build SQL for one row per token and task.

    Each row includes norm, matched and the predicted label_no, label and score.
    """
    return f"""
WITH features AS (
    SELECT id, task, pos, token, norm, matched, word_id, {casing("form")} AS casing
    FROM ({lookup_word_ids(tokens_sql)})
), votes AS (
    SELECT id, task, pos - shift AS pos, label_no, weight
    FROM features JOIN tagger_weights USING (task, word_id)
    UNION ALL
    SELECT id, task, pos - shift, label_no, weight
    FROM features JOIN tagger_weights USING (task, casing)
    WHERE (features.word_id = tagger_weights.word_id) IS NOT TRUE
), totals AS (SELECT id, task, pos, label_no, sum(weight) AS total FROM votes GROUP BY ALL),
candidates AS (
    SELECT task, (generate_subscripts(label_names, 1) - 1)::INT AS label_no FROM tagger_models
), winners AS (
    SELECT id, task, pos, max(coalesce(total, 0))::BIGINT AS score,
        arg_max(label_no, coalesce(total, 0) * 1000 - label_no) AS label_no
    FROM features JOIN candidates USING (task) LEFT JOIN totals USING (id, task, pos, label_no)
    GROUP BY id, task, pos
)
SELECT features.*, label_no, {strip_sql("label_names[label_no + 1]")} AS label, score
FROM features JOIN winners USING (id, task, pos) JOIN tagger_models USING (task)
"""


TAGGER_CHECK = f"""
SELECT task, [{strip_sql("name")} FOR name IN label_names] AS labels,
    (SELECT count(*) FROM tagger_vocab v WHERE v.task = m.task) AS n_words,
    (SELECT word_id FROM tagger_vocab v WHERE v.task = m.task AND token = 'UNKNOWN_TOKEN')
        AS unknown_id,
    (SELECT count(*) FROM tagger_weights w WHERE w.task = m.task) AS n_weights,
    (SELECT count(*) FROM tagger_weights w WHERE w.task = m.task AND (
        label_no NOT BETWEEN 0 AND len(label_names) - 1
        OR w.word_id NOT IN (SELECT word_id FROM tagger_vocab v WHERE v.task = m.task)
    )) AS n_orphans,
    len(label_names) > 0
        AND task IN (SELECT task FROM tagger_vocab WHERE token = 'UNKNOWN_TOKEN') AS usable
FROM tagger_models m
"""

TAGGED_TOKENS = f"""
SELECT id AS doc_id, task, pos, label_no, label, score FROM ({_tagged_tokens_sql(LABELLED_TOKENS)})
"""

GOLD_ENTITIES = f"SELECT * RENAME (id AS doc_id) FROM ({spans(GOLD_LABELS)})"

ENTITY_SCORES = f"""
WITH complete AS (
    SELECT id, task AS kind FROM ({GOLD_LABELS}) GROUP BY ALL HAVING count(label) = count(*)
), counts AS (
    SELECT kind, count(gold.text) AS n_gold, count(predicted.text) AS n_predicted,
        count(gold.text || predicted.text) AS n_correct
    FROM ({spans(GOLD_LABELS)}) gold
    FULL JOIN ({spans(_tagged_tokens_sql(LABELLED_TOKENS))}) predicted USING (id, kind, start_pos, end_pos)
    JOIN complete USING (id, kind)
    RIGHT JOIN (SELECT unnest({list(ENTITY_KINDS)}) AS kind) USING (kind)
    GROUP BY kind
)
SELECT kind, (SELECT count(*) FROM complete WHERE complete.kind = counts.kind) AS n_docs,
    n_gold, n_predicted, n_correct, n_correct / nullif(n_predicted, 0) AS span_precision,
    n_correct / nullif(n_gold, 0) AS span_recall,
    2 * n_correct / nullif(n_gold + n_predicted, 0) AS f1
FROM counts
"""

POS_CONFUSION = f"""
SELECT item.pos_tag AS gold, label AS predicted, count(*) AS n_tokens,
    count(*) FILTER (matched = 'unknown') AS n_unknown,
    count(*) / sum(count(*)) OVER (PARTITION BY gold) AS gold_share
FROM ({_tagged_tokens_sql(LABELLED_TOKENS)}) JOIN ({LABELLED_TOKENS}) USING (id, pos)
WHERE task = 'pos' AND gold IS NOT NULL GROUP BY gold, predicted
"""

TAGGED_ARTICLES = _tagged_tokens_sql(ARTICLE_TOKENS)

ARTICLE_WORD_CLASSES = f"""
SELECT id AS article_id, pos, token, norm, label AS tag FROM ({TAGGED_ARTICLES}) WHERE task = 'pos'
"""

ARTICLE_ENTITIES = f"""
SELECT * RENAME (id AS article_id), nullif({strip_sql("text")}, '') AS name
FROM ({spans(TAGGED_ARTICLES)})
"""

_LISTS = ", ".join(ENTITY_LISTS)
_LISTS_BY_KIND = ", ".join(
    f"[e.text FOR e IN coalesce(found, []) IF e.kind = '{kind}'] AS ner_{kind}"
    for kind in ENTITY_KINDS
)

ANNOTATED_RECORDS = f"""
WITH tagged AS ({TAGGED_ARTICLES}),
words AS (
    SELECT id, list(token ORDER BY pos) AS tokenized,
        list({{'token': token, 'norm': norm, 'tag': label}} ORDER BY pos) AS pos_tags
    FROM tagged WHERE task = 'pos' GROUP BY id
), entities AS (
    SELECT id, list({{'kind': kind, 'text': text}} ORDER BY start_pos) AS found
    FROM ({spans("FROM tagged")}) GROUP BY id
), annotations AS (SELECT words.*, {_LISTS_BY_KIND} FROM words LEFT JOIN entities USING (id))
SELECT article_id, run_date, url, title, tokenized, pos_tags, {_LISTS}
FROM ({ARTICLE_RECORDS}) LEFT JOIN annotations ON id = article_id
"""

ANNOTATED_DOCUMENTS = f"""
SELECT url, 'raws' AS index_name, sha256(url) AS doc_key, title, tokenized,
    [[t.token, t.norm, t.tag] FOR t IN pos_tags] AS pos_tags, {_LISTS}
FROM ({ANNOTATED_RECORDS}) SEMI JOIN ({CURRENT_ARTICLES}) USING (article_id)
"""

UPDATED_ANNOTATIONS = f"""
WITH earlier AS (
    SELECT records.url, records.body
    FROM ({ARTICLE_RECORDS}) records JOIN articles USING (article_id)
    WHERE stored_at < TIMESTAMPTZ '2020-02-14 00:00:00+07'
    QUALIFY row_number() OVER (
        PARTITION BY records.url ORDER BY records.run_date DESC, article_id DESC) = 1
)
SELECT later.url, article_id, later.title,
    CASE WHEN earlier.url IS NULL THEN 'inserted'
        WHEN earlier.body IS DISTINCT FROM later.body THEN 'reannotated' ELSE 'kept' END AS outcome,
    len(tokenized)::INT AS n_tokens, {_LISTS}
FROM ({CURRENT_ARTICLES}) later JOIN ({ANNOTATED_RECORDS}) USING (article_id)
LEFT JOIN earlier ON earlier.url = later.url
"""
