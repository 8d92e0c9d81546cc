"""Explicit schemas for the input tables and article records. Schema inference is never used."""

INPUT_TABLES = {
    "captures": """capture_id bigint, site string, url string, kind string,
        fetched_at timestamp, status int, html string""",
    "sites": "site string, layout string",
    "category_configs": "config_id bigint, config_json string",
    "notice_searches": """search_id bigint, site string, today boolean, company string,
        from_date string, to_date string""",
    "pages": "page_id bigint, url string, html string",
    "articles": """article_id bigint, run_date date, stored_at timestamp, site string,
        source string, url string, news_type string, title string, subtitle string,
        body string, date_text string, tag string""",
    "legacy_snapshots": "snapshot_id bigint, file_name string, payload string",
    "labelled_docs": """doc_id bigint, fold string,
        tokens array<struct<token: string, pos_tag: string, cur_tag: string, org_tag: string,
            per_tag: string, dat_tag: string, unit_start: boolean>>,
        sentiment string, intent string""",
    "parsed_docs": """parsed_id bigint, fold string,
        tokens array<struct<token: string, pos_tag: string, clause_no: int, head_pos: int,
            relation: string>>""",
    "lexicon_lines": "line_no bigint, line_text string, added_on date",
    "saved_searches": "saved_id bigint, phrase string",
    "tagger_vocab": "task string, token string, word_id bigint, vec array<float>",
    "tagger_models": """task string, label_names array<string>, char_vecs array<array<float>>,
        hidden_w array<array<float>>, output_w array<array<float>>""",
    "tagger_weights": """task string, shift int, word_id bigint, casing int, label_no int,
        weight int""",
}

# Common schema that every page layout is parsed into, in addition to the page's site and url.
RECORD_SCHEMA = """source string, news_type string, title string, subtitle string, body string,
    news_date date, tag string"""
RECORD_FIELDS = ("source", "news_type", "title", "subtitle", "body", "news_date", "tag")

# Record fields that are stripped of leading and trailing whitespace.
STRIPPED_FIELDS = ("news_type", "title", "subtitle", "body", "tag")

# Tagger tasks: part of speech, plus NER for currency amounts, organisations, persons and dates.
ENTITY_KINDS = ("cur", "org", "per", "dat")
TASKS = ("pos", *ENTITY_KINDS)

ENTITY_LISTS = tuple(f"ner_{kind}" for kind in ENTITY_KINDS)
ANNOTATION_SCHEMA = """tokenized array<string>,
    pos_tags array<struct<token: string, norm: string, tag: string>>,
    ner_cur array<string>, ner_org array<string>, ner_per array<string>, ner_dat array<string>"""
ANNOTATION_FIELDS = ("tokenized", "pos_tags", *ENTITY_LISTS)
