import html
import re

import pytest
from pyspark.sql.functions import lit

from newsloom.llm import queries
from newsloom.llm.corpus import CORPUS_TABLES
from newsloom.llm.templates import deduce_templates, extract_main_text
from tests.llm.samples import CONFLICTING_COLUMNS, prose
from tests.support.compare import assert_same_rows, make_df, collect_sorted_tuples

# Three layouts: generic divs, semantic tags and class names, and an HTML table.
LAYOUTS = {
    "plain": """<div class=a><div>Daily Example</div><div><a href=/>{menu}</a></div></div>
        <div class=b><div class=c><h1>{title}</h1>{body}<p>Tell a friend</p></div>
        <div class=d><p>Also today</p><p>{teaser}</p></div></div><div class=e>All rights</div>""",
    "named": """<body class="post-{no} has-sidebar"><header><h1>{menu}</h1></header>
        <div id=cookie-notice>{teaser}</div><div class="wrap with-sidebar"><main><article>
        <header><h1>{title}</h1></header><div class=adSlot>{teaser}</div>{body}
        <script>var p = "<p>{menu}";</script><form><p>{menu}<input></p></form>
        <footer>{menu}</footer></article><section id=comments><article><p>{comment}</p></article>
        </section></main><aside>{comment}</aside></div>""",
    "table": """<title>{title}</title><h1>{title}</h1><table><tr><td class=l><a href=/>{menu}</a>
        <td class=m>{body}<td class=r>{teaser}</table><p>Call the desk""",
}


def make_page(layout, page_id, host=None):
    title = prose(page_id, 4)
    paragraphs = [prose(100 * page_id + n + 50, 30) for n in range(1 + page_id % 4)]
    markup = LAYOUTS[layout].format(
        no=page_id,
        title=title,
        body="".join(f"<p>{text}</p>" for text in paragraphs),
        menu=prose(page_id, 3, "bb"),
        teaser=prose(page_id, 8, "cc"),
        comment=prose(page_id, 400, "bb"),
    )
    return (page_id, f"https://{host or layout}.example/{page_id}", markup), "\n".join(
        [title, *paragraphs]
    )


def pages(spark, rows):
    return make_df(spark, CORPUS_TABLES["pages"], rows)


def extract_texts(pages_df, templates=None):
    return [
        text
        for _, text in collect_sorted_tuples(
            extract_main_text(pages_df, templates), "page_id", "text"
        )
    ]


def test_page_texts_report_matches_article_blocks(spark, data_dir, stored):
    expected = stored("pages")
    for row in expected:
        article = (
            (row["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = [
            re.sub("<[^>]*>", "", part) for part in re.split("<p>|<br>|</h1>", article)
        ]
        blocks = [" ".join(html.unescape(block).split()) for block in blocks]
        row["text"] = "\n".join(filter(None, blocks))
        row["n_chars"] = len(row["text"])
    assert_same_rows(queries.page_texts(spark, data_dir), expected)


def test_each_host_gets_its_own_template(spark):
    rows, expected = zip(
        *(make_page(layout, i) for i, layout in enumerate(list(LAYOUTS) * 9))
    )
    assert extract_texts(pages(spark, rows)) == list(expected)


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    rows = [make_page("plain", i)[0] for i in range(12)]
    templates = [deduce_templates(pages(spark, rows).repartition(n)) for n in (1, 5)]
    (first,), (second,) = (df.collect() for df in templates)
    class_ids = [entry.class_id for entry in first.template]
    # Six elements and four static texts occur once per page, two elements twice, and one varies.
    assert [class_ids.count(class_id) for class_id in dict.fromkeys(class_ids)] == [
        6 * 2 + 4,
        2 * 2,
        2,
    ]
    assert first == second and sum(entry.is_text for entry in first.template) == 4
    new_row, text = make_page("plain", 50)
    assert extract_texts(pages(spark, [new_row]), templates[0]) == [text]


def test_keeps_lines_shared_by_only_some_articles(spark):
    rows, expected = map(list, zip(*(make_page("plain", i) for i in range(20))))
    for i in range(0, 20, 2):
        rows[i] = (*rows[i][:2], rows[i][2].replace("</h1>", "</h1><p>Shared line</p>"))
        expected[i] = expected[i].replace("\n", "\nShared line\n", 1)
    assert extract_texts(pages(spark, rows)) == expected


@pytest.mark.parametrize(
    ("last_page", "expected"),
    [
        ("<h2>One</h2><h3>Two</h3>", "own"),
        ("<h3>Two</h3><h2>One</h2>", "own\nTwo\nOne"),
    ],
)
def test_equivalence_class_matches_only_when_tokens_are_in_order(
    spark, last_page, expected
):
    optional_blocks = ["", "<h2>One</h2><h3>Two</h3>"] * 8
    bodies = [f"<p>{prose(i, 9)}</p>{block}" for i, block in enumerate(optional_blocks)]
    bodies.append(f"<p>own</p>{last_page}")
    rows = [
        (i, "//a.example", f"<article>{body}</article>")
        for i, body in enumerate(bodies)
    ]
    assert extract_texts(pages(spark, rows))[-1] == expected


def test_template_excludes_improperly_nested_equivalence_class(spark):
    def make_row(page_id, first, second):
        body = f"<div class=a><h1>{prose(page_id, 9)}</h1>{first}</div><div class=b>{second}</div>"
        return page_id, "//a.example", f"<article>{body}</article>"

    heading_pairs = [("", ""), ("<h2>One</h2>", "<h3>Two</h3>")] * 8
    rows = [make_row(i, *headings) for i, headings in enumerate(heading_pairs)]
    assert extract_texts(pages(spark, rows))[-1] == f"{prose(15, 9)}\nOne\nTwo"


@pytest.mark.parametrize(
    "markup",
    [
        "<form><div class=with-sidebar><h1>Head</h1><p>Story</div><div class=ad>x</div></form>",
        "<header><h1>Site</h1></header><article><header><h2>Head</h2></header><p>Story</article>",
    ],
)
def test_extracts_article_inside_boilerplate_like_markup(spark, markup):
    assert extract_texts(pages(spark, [(1, "//a.example", markup)])) == ["Head\nStory"]


# Each {} is a placeholder for page-specific text. All visible text here is article content.
ARTICLES = [
    '<article class="post category-social"><h2>{}</h2><p>{}</article>',
    "<form><div><h2>{}</h2><p>{}<p>{}</div></form>",
    '<article><h1>{}</h1><svg width="9"/><p>{}<p>{}</article>',
    "<article><p>{}<section id=social-impact><p>{}<span class=share-price>7</span></article>",
    "<article><p>{}<ul><li><a href=a>{}</a><li><a href=b>{}</a></ul></article>",
    "<div><p>{}<ul><li><a href=a>{}</a><li><a href=b>{}</a></ul><p>{}</div>",
    "<article><h1>{}</h1><h2>Ingredients</h2><p>{}<h2>Method</h2><p>{}</article>",
    "<div><p>{}</p><div class=body><p>{}<p>{}<p>{}<p>{}<p>{}<p>{}<p>{}</div><p>{}</div>",
    "<main><article><p>{}<p>{}</article><article><p>{}</article></main>",
]


def test_keeps_all_article_text_and_removes_boilerplate(spark):
    rows, expected = [], []
    for i in range(8 * len(ARTICLES)):
        host = i % len(ARTICLES)
        article = ARTICLES[host].format(
            *[prose(10 * i + part, 30) for part in range(9)]
        )
        boilerplate = (
            f"<nav>{i}</nav><div class=share-buttons>{i}</div><div class=adSlot>x</div>"
        )
        rows.append(
            (i, f"//{host if i > host else f'only{i}'}.example", boilerplate + article)
        )
        blocks = re.split("<[^>]*>", re.sub("</?span[^>]*>", "", article))
        expected.append("\n".join(filter(None, blocks)))
    assert extract_texts(pages(spark, rows)) == expected


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=a><h1>{}</h1><p>{}<p>{}</div><div class=b><article><p>{teaser}</article></div>",
        "<div>Daily Example</div><div class='widget blog'><h3>{}</h3><p>{}<p>{}</div>",
        "<div class=modal><h2>{}</h2><div><p>{}<p>{}</div></div><div class=ad><p>{teaser}</div>",
    ],
)
def test_template_slots_override_misleading_tags_and_class_names(spark, layout):
    texts = [
        [prose(3 * i, 4), prose(3 * i + 1, 40), prose(3 * i + 2, 40)] for i in range(8)
    ]
    html_pages = [
        layout.format(*text, teaser=prose(i, 9, "bb")) for i, text in enumerate(texts)
    ]
    rows = [(i, "//a.example", markup) for i, markup in enumerate(html_pages)]
    assert extract_texts(pages(spark, rows)) == ["\n".join(text) for text in texts]


def test_boilerplate_only_page_is_empty_and_ties_resolve_to_first_block(spark):
    boilerplate = "<aside><h2>More</h2><p>Teaser</aside><div class=ad><p>Buy</div>"
    tied_blocks = "<div class=a><article><p>one</article></div><div class=b><article><p>two</article></div>"
    assert extract_texts(
        pages(spark, [(1, None, boilerplate), (2, None, tied_blocks)])
    ) == ["", "one"]


def test_repeated_captures_of_one_article_are_not_treated_as_template(spark):
    texts = [["Head", prose(1, 40), prose(2, 30), f"Read {i} times"] for i in range(30)]
    markup = "<article><h1>{}</h1><p>{}<p>{}<p>{}</article>"
    hosts = "a" * 4 + "b" * 5 + "c" * 21
    rows = [
        (i, f"//{hosts[i]}.example", markup.format(*text))
        for i, text in enumerate(texts)
    ]
    assert extract_texts(pages(spark, rows)) == ["\n".join(text) for text in texts]


def test_html_entities_whitespace_and_inline_markup(spark):
    body = """<article><h1> A &amp; B </h1><p>un<b>bro</b>ken\n <a href=x>link</a>&#x21;<!-- no -->
        <span hidden>no</span><ul><li>one<li>two</ul>tail<style>p {}</style> end</article>"""
    actual = extract_texts(pages(spark, [(1, "https://a.example", body)]))
    assert actual == ["A & B\nunbroken link!\none\ntwo\ntail end"]


def test_edge_case_rows_and_empty_table(spark):
    (_, url, markup), text = make_page("named", 1)
    long_text = prose(1, 150_000)
    rows = [
        (None, None, None),
        (1, url, ""),
        (2, None, markup),
        (3, "no host", "bare text"),
    ]
    rows += [(4, "//long.example", "<div>" * 3000 + f"<p>{long_text}")] + [
        (5, url, markup)
    ] * 7
    edge_case_df = pages(spark, rows).withColumns(
        {name: lit(0) for name in [*CONFLICTING_COLUMNS, "text"]}
    )
    assert (
        extract_texts(edge_case_df)
        == ["", "", text, "bare text", long_text] + [text] * 7
    )
    assert extract_main_text(edge_case_df).columns == edge_case_df.columns
    assert extract_texts(pages(spark, [])) == []
