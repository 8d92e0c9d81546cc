"""Small test corpora. All texts, numbers and credentials in these tests are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from newsloom.llm.corpus import CORPUS_TABLES
from tests.support.compare import make_df

SYLLABLES = {
    "aa": "ka ki ku ta ti tu ma mi mu na".split(),
    "bb": "sch ber ung lich ver gen ein ach".split(),
    "cc": "да не ло ри ст ов ен ка".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    """row_key _key _fields _row _spans identity node n_kept contaminated score accepted
    lang_pred grade features values token_ids kept n_words vector group_id template host findings
    pii bytes edges removed_spans digest signature owner chars_before head filter_page
    filter_words""".split()
)


def prose(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def documents(spark, texts, lang: str | None = "aa") -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    rows = [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, CORPUS_TABLES["documents"], rows)


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "aa", "web", 0),
    (3, " \n\t ", "aa", None, 4),
    (4, prose(4, 60), "aa", "web", None),
    (4, prose(4, 60), "aa", "web", None),
    (4, prose(5, 60), None, "web", 7),
    (None, prose(6, 60), "aa", "web", 1),
    (None, prose(7, 60, "cc"), "cc", "web", 1),
    (None, None, None, None, None),
    (8, "12 34 !!", "bb", "web", 8),
    (9, "ภาษาไทย 👩‍👩‍👧 naïve\x00İß x\r\n", "bb", "web", 25),
    (10, prose(10, 150_000), "aa", "web", 900_000),
]


def make_edge_case_documents(spark) -> DataFrame:
    """Build documents with nulls, blank and long texts, duplicates and conflicting column names."""
    docs = make_df(spark, CORPUS_TABLES["documents"], EDGE_CASE_ROWS)
    return docs.withColumns({name: lit("x") for name in [*CONFLICTING_COLUMNS, "a.b"]})
