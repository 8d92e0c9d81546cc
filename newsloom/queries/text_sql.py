"""Independent DuckDB reference SQL for the word and token reports.

These functions take and return SQL strings. Token rows have the columns id, pos and token.
"""

from newsloom.functions.dates import THAI_MONTHS, THAI_MONTHS_SHORT
from newsloom.functions.tokens import ALPHABET, CASING_NAMES, PUNCTUATION_TAGS
from newsloom.queries.archive_sql import (
    ARTICLE_RECORDS,
    CURRENT_ARTICLES,
    WHITESPACE_PATTERN,
    strip_sql,
)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def ascii_digits(text: str) -> str:
    return f"translate({text}, '๐๑๒๓๔๕๖๗๘๙', '0123456789')"


def thai_date(text: str) -> str:
    parts = f"regexp_split_to_array({ascii_digits(strip_sql(text))}, '{WHITESPACE_PATTERN}+')"
    day, year = (rf"regexp_extract({parts}[{index}], '^\d+$')::INT" for index in (1, 3))
    month = (
        f"(list_position({THAI_MONTHS + THAI_MONTHS_SHORT}, {parts}[2]) - 1) % 12 + 1"
    )
    return f"try(if({year} BETWEEN 544 AND 10542, make_date({year} - 543, {month}, {day}), NULL))"


def normalize_token(token: str) -> str:
    tagged = token
    for char, tag in PUNCTUATION_TAGS.items():
        tagged = f"replace({tagged}, {_quote_literal(char)}, '{tag}')"
    return rf"if(regexp_full_match({token}, '\p{{Nd}}+'), 'num', {tagged})"


def casing(token: str) -> str:
    n_digits = rf"len(regexp_extract_all({token}, '\p{{Nd}}'))"
    has_lower, has_upper = (
        rf"regexp_matches({token}, '\p{{{category}}}')" for category in ("Ll", "Lu")
    )
    return rf"""CASE WHEN {token} = '' THEN 4 WHEN {n_digits} = length({token}) THEN 0
        WHEN {n_digits} > length({token}) / 2 THEN 5
        WHEN {has_lower} AND NOT {has_upper} THEN 1 WHEN {has_upper} AND NOT {has_lower} THEN 2
        WHEN regexp_matches({token}, '^\p{{Lu}}') THEN 3 WHEN {n_digits} > 0 THEN 6 ELSE 4 END"""


def _all_char_ids(token: str) -> str:
    return f"[instr({_quote_literal(ALPHABET)}, c)::INT + 1 FOR c IN regexp_extract_all({token}, '(?s).')]"


def char_ids(token: str) -> str:
    return f"list_resize({_all_char_ids(f'right({token}, 70)')}, 70, 0)"


LEXICON = f"""
SELECT term, length(term)::INT AS n_chars, count(*) AS n_lines, min(added_on) AS added_on
FROM (SELECT {strip_sql("line_text")} AS term, added_on FROM lexicon_lines)
WHERE term <> '' GROUP BY term
"""


def segment_texts(texts_sql: str, terms_sql: str = LEXICON) -> str:
    """Build SQL that segments `texts_sql` (id, text) into token rows with an in_lexicon flag."""
    return rf"""
WITH RECURSIVE texts AS (SELECT id, text FROM ({texts_sql}) WHERE {strip_sql("text")} <> ''),
terms AS (SELECT term, length(term) AS n FROM ({terms_sql})),
chars AS (
    SELECT id, generate_subscripts(found, 1) AS start, unnest(found) AS c
    FROM (SELECT id, regexp_extract_all(text, '(?s).') AS found FROM texts)
), places AS (
    SELECT id, start, lag(c, 1, ' ') OVER doc AS behind,
        string_agg(c, '') OVER (doc ROWS BETWEEN CURRENT ROW AND longest FOLLOWING) AS ahead
    FROM (SELECT *, (SELECT coalesce(max(n), 0) FROM terms) AS longest FROM chars)
    WINDOW doc AS (PARTITION BY id ORDER BY start)
), matches AS (
    SELECT id, start, start + max(n) AS stop, arg_max(term, n) AS term
    FROM (SELECT *, unnest([left(ahead, 1), left(ahead, 2)]) AS head FROM places)
    JOIN terms ON head = left(term, 2) AND starts_with(ahead, term)
    WHERE NOT regexp_full_match(behind || left(term, 1), '[A-Za-z0-9]{{2}}')
        AND NOT regexp_full_match(substring(ahead, n, 2), '[A-Za-z0-9]{{2}}')
    GROUP BY id, start
), chained AS (
    SELECT own.*, later.start AS next_start,
        max(own.stop) OVER (PARTITION BY own.id ORDER BY own.start
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM matches own ASOF LEFT JOIN matches later ON own.id = later.id AND own.stop <= later.start
), chosen AS (
    SELECT id, start FROM chained WHERE reach IS NULL OR reach <= start
    UNION SELECT id, next_start FROM chosen JOIN chained USING (id, start)
), cuts AS (
    SELECT *, lag(stop, 1, 1) OVER (PARTITION BY id ORDER BY start) AS gap_start
    FROM (
        SELECT id, start, stop, term FROM matches SEMI JOIN chosen USING (id, start)
        UNION ALL SELECT id, length(text) + 1, NULL, NULL FROM texts
    )
), pieces AS (
    SELECT id, start, list_append(regexp_extract_all(substring(text, gap_start, start - gap_start),
        '[\p{{L}}\p{{M}}]+|\p{{Nd}}+(?:\.\p{{Nd}}+)*|(?s:.)'), term) AS found
    FROM cuts JOIN texts USING (id)
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY start, place) - 1)::INT AS pos, token,
    place = n_found AS in_lexicon
FROM (
    SELECT id, start, len(found) AS n_found, generate_subscripts(found, 1) AS place,
        unnest(found) AS token
    FROM pieces
) WHERE token IS NOT NULL
"""


def with_forms(tokens_sql: str) -> str:
    """Build SQL that returns one row per token and task, with the form used by that task."""
    return f"""
SELECT *, if(task IN ('pos', 'cur'), norm, token) AS form
FROM (
    SELECT *, unnest(['pos', 'cur', 'org', 'per', 'dat']) AS task
    FROM (SELECT *, {normalize_token("token")} AS norm FROM ({tokens_sql}))
)
"""


def lookup_word_ids(tokens_sql: str) -> str:
    """Build SQL that adds word_id and the match type to the output of `with_forms`."""
    return f"""
SELECT forms.*, coalesce(same.word_id, lowered.word_id, unlisted.word_id) AS word_id,
    CASE WHEN same.word_id IS NOT NULL THEN 'exact' WHEN lowered.word_id IS NOT NULL THEN 'lower'
        ELSE 'unknown' END AS matched
FROM ({with_forms(tokens_sql)}) forms
LEFT JOIN tagger_vocab same ON same.task = forms.task AND same.token = form
LEFT JOIN tagger_vocab lowered ON lowered.task = forms.task AND lowered.token = lower(form)
LEFT JOIN tagger_vocab unlisted ON unlisted.task = forms.task AND unlisted.token = 'UNKNOWN_TOKEN'
"""


def _collapse_numbers(tokens_sql: str, placeholder: str) -> str:
    return rf"""
WITH flagged AS (
    SELECT *, regexp_full_match(replace(token, '.', ''), '\p{{Nd}}+') AS is_number FROM ({tokens_sql})
), marked AS (
    SELECT *, is_number OR (token = ',' AND lag(is_number, 1, false) OVER doc
        AND lead(is_number, 1, false) OVER doc) AS in_run
    FROM flagged WINDOW doc AS (PARTITION BY id ORDER BY pos)
), numbered AS (
    SELECT *, pos - row_number() OVER (PARTITION BY id, in_run ORDER BY pos) AS run FROM marked
), decided AS (
    SELECT *, min(pos) OVER same_run AS run_start, in_run AND NOT (count(*) OVER same_run >= 3
        AND bool_or(regexp_matches(token, '[^0-9.,]')) OVER same_run) AS folds
    FROM numbered WINDOW same_run AS (PARTITION BY id, in_run, run)
), merged AS (
    SELECT id, if(folds, '{placeholder}', token) AS piece, if(folds, run_start, pos) AS start_pos,
        max(pos) AS end_pos
    FROM decided GROUP BY ALL
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY start_pos) - 1)::INT AS out_pos,
    piece AS token, start_pos, end_pos
FROM merged
"""


_BODIES = f"SELECT article_id AS id, body AS text FROM ({ARTICLE_RECORDS})"
ARTICLE_TOKENS = segment_texts(_BODIES)

LABELLED_TOKENS = """
SELECT id, fold, pos, coalesce(item.token, '') AS token, item
FROM (
    SELECT doc_id AS id, fold, (generate_subscripts(tokens, 1) - 1)::INT AS pos,
        unnest(tokens) AS item
    FROM labelled_docs
)
"""


def spans(labels_sql: str) -> str:
    """Build SQL that extracts entity spans from token rows with task and label columns.

    The output columns are id, kind, start_pos, end_pos and text.
    """
    return f"""
SELECT id, task AS kind, min(pos) AS start_pos, max(pos) AS end_pos,
    string_agg(token, '' ORDER BY pos) AS text
FROM (
    SELECT *, pos - row_number() OVER (PARTITION BY id, task ORDER BY pos) AS run
    FROM ({labels_sql}) WHERE task <> 'pos' AND {strip_sql("label")} <> 'O'
) GROUP BY id, task, run
"""


GOLD_LABELS = f"""
SELECT id, pos, token, unnest(['cur', 'org', 'per', 'dat']) AS task,
    unnest([item.cur_tag, item.org_tag, item.per_tag, item.dat_tag]) AS label
FROM ({LABELLED_TOKENS})
"""

THAI_DATES = f"""
SELECT text, count(*) AS n_mentions, {thai_date("text")} AS parsed_date
FROM ({spans(GOLD_LABELS)}) WHERE kind = 'dat' GROUP BY text
"""

SEGMENTED_ARTICLES = (
    f"SELECT id AS article_id, pos, token, in_lexicon FROM ({ARTICLE_TOKENS})"
)

NORMALIZED_TOKENS = f"""
SELECT id AS doc_id, pos, token, {normalize_token("token")} AS norm FROM ({LABELLED_TOKENS})
"""

COLLAPSED_NUMBERS = (
    f"SELECT * RENAME (id AS doc_id) FROM ({_collapse_numbers(LABELLED_TOKENS, 'num')})"
)

TOKEN_CASING = f"""
SELECT *, {CASING_NAMES}[casing + 1] AS casing_name
FROM (
    SELECT token, count(*) AS n_uses, {casing("token")} AS casing
    FROM ({LABELLED_TOKENS}) GROUP BY token
)
"""

CHAR_IDS = f"""
SELECT token, {char_ids("token")} AS ids,
    len(list_filter({_all_char_ids("token")}, lambda char_id: char_id = 1))::INT AS n_unknown
FROM (SELECT DISTINCT token FROM ({LABELLED_TOKENS}))
"""

WORD_IDS = f"""
SELECT id AS doc_id, task, pos, form, word_id, matched FROM ({lookup_word_ids(LABELLED_TOKENS)})
"""

SEQUENCE_FEATURES = f"""
WITH features AS (
    SELECT id AS doc_id, list(word_id ORDER BY pos) AS word_ids,
        list({casing("form")} ORDER BY pos) AS case_ids, list(form ORDER BY pos) AS forms
    FROM ({lookup_word_ids(LABELLED_TOKENS)}) WHERE task = 'pos' GROUP BY id
)
SELECT doc_id, len(tokens)::INT AS n_tokens, coalesce(word_ids, []) AS word_ids,
    coalesce(case_ids, []) AS case_ids,
    [{char_ids("form")} FOR form IN coalesce(forms, [])] AS char_ids
FROM labelled_docs LEFT JOIN features USING (doc_id)
"""

VOCABULARIES = f"""
SELECT task, form AS token,
    row_number() OVER (PARTITION BY task ORDER BY count(*) DESC, form) + 1 AS word_id,
    count(*) AS n_uses
FROM ({with_forms(LABELLED_TOKENS)})
WHERE fold = 'train' AND form NOT IN ('PADDING_TOKEN', 'UNKNOWN_TOKEN') GROUP BY task, form
UNION ALL
SELECT unnest(['pos', 'cur', 'org', 'per', 'dat']), *, 0
FROM (VALUES ('PADDING_TOKEN', 0), ('UNKNOWN_TOKEN', 1))
"""

VOCABULARY_COVERAGE = f"""
SELECT task, run_date, count(*) AS n_tokens, count(*) FILTER (matched = 'exact') AS n_exact,
    count(*) FILTER (matched = 'lower') AS n_lower,
    count(*) FILTER (matched = 'unknown') AS n_unknown,
    count(DISTINCT form) FILTER (matched = 'unknown') AS n_unknown_forms,
    n_unknown / n_tokens AS unknown_share
FROM ({lookup_word_ids(ARTICLE_TOKENS)}) JOIN articles ON id = article_id
GROUP BY task, run_date
"""

_LABELLED_TEXTS = f"""
SELECT id, string_agg(token, '' ORDER BY pos) AS text FROM ({LABELLED_TOKENS}) GROUP BY id
"""
_END_OFFSET = "sum(length(token)) OVER (PARTITION BY id ORDER BY pos) AS stop"

SEGMENTATION_SCORES = f"""
WITH gold AS (SELECT id, token, {_END_OFFSET} FROM ({LABELLED_TOKENS}) WHERE token <> ''),
predicted AS (SELECT id, token, {_END_OFFSET} FROM ({segment_texts(_LABELLED_TEXTS)}))
SELECT id AS doc_id, count(gold.stop)::INT AS n_gold, count(predicted.stop)::INT AS n_predicted,
    count(gold.stop + predicted.stop)::INT AS n_correct,
    2 * n_correct / (n_gold + n_predicted) AS f1
FROM gold FULL JOIN predicted USING (id, token, stop)
GROUP BY id HAVING n_predicted > 0
"""

_OLD_TERMS = f"SELECT * FROM ({LEXICON}) WHERE added_on <= DATE '2020-01-31'"

CHANGED_SEGMENTATIONS = f"""
SELECT id AS article_id, count(earlier.token)::INT AS n_old, count(later.token)::INT AS n_new,
    min(pos) FILTER (earlier.token IS DISTINCT FROM later.token) AS first_diff_pos,
    list(later.token ORDER BY pos) FILTER (later.token IS NOT NULL) AS new_tokens
FROM ({segment_texts(_BODIES, _OLD_TERMS)}) earlier FULL JOIN ({ARTICLE_TOKENS}) later USING (id, pos)
GROUP BY id HAVING first_diff_pos IS NOT NULL
"""

LEXICON_CANDIDATES = rf"""
SELECT token, count(DISTINCT id) AS n_articles, count(DISTINCT site) AS n_sites,
    count(*) AS n_uses, min(run_date) AS first_run_date
FROM ({ARTICLE_TOKENS}) JOIN ({CURRENT_ARTICLES}) ON id = article_id
WHERE regexp_matches(token, '^\p{{L}}') AND length(token) >= 2
    AND token NOT IN (SELECT term FROM ({LEXICON}))
GROUP BY token HAVING n_articles >= 2
"""

API_DOCUMENTS = f"""
WITH tokens AS ({ARTICLE_TOKENS}),
plain AS (SELECT id, list(token ORDER BY pos) AS tokenized FROM tokens GROUP BY id),
masked AS (
    SELECT id, list(token ORDER BY out_pos) AS cln_tokenized
    FROM ({_collapse_numbers("FROM tokens", "<number>")}) GROUP BY id
)
SELECT url, source, strftime(news_date, '%Y%m%d')::INT AS date_key, tag AS company, news_type,
    [{strip_sql("line")} FOR line IN string_split(nullif(body, ''), chr(10))
        IF {strip_sql("line")} <> ''] AS paragraphs,
    tokenized, cln_tokenized
FROM ({CURRENT_ARTICLES}) LEFT JOIN (plain JOIN masked USING (id)) ON id = article_id
"""
