"""Extracts the main text of pages by inferring each host's template from equivalence classes.

Implements Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). A token's
occurrence vector holds its count on each of the host's pages. Frequent tokens with the same vector
form an equivalence class, since the same part of the template generated them. A class is valid on
a page if its tokens appear in a consistent order and its span nests with those of larger classes.
The valid classes make up the template, and the remaining text nodes are its slots.

The article is the part of the template whose slots contain most of the host's prose. Boilerplate
such as ads and comments also varies between pages, so it is excluded by its name in the markup.
Content takes precedence over markup, though: a `main` or `article` tag is used only if its slots
support it, and a boilerplate name is ignored if it would leave the page with no body text.

Vectors are compared by a sum of hashes, which can be aggregated over any partitioning of the pages.
A large host's pages are therefore never collected in one task. Only its frequent tokens are, and
there are about as many of those as there are tokens on one page.
"""

import functools
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bit_count,
    bit_or,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract,
    reverse,
    struct,
    transform,
    xxhash64,
)

from newsloom.llm import batches
from newsloom.llm.corpus import (
    adaptive_left_join,
    map_batches,
    store,
    unique_column_name,
    sanitize_text,
    with_computed,
)
from newsloom.llm.page_tokens import (
    TEXT_BLOCKS,
    Block,
    Text,
    TokenizedPage,
    is_heading,
    prose_of,
)

# A token is frequent if it occurs on at least this fraction of a host's pages, and on two or more.
MIN_SUPPORT = 0.25
# Articles can share lines by chance, so template text must occur with this many distinct articles.
# All captures of a page set the same bit in a 63-bit mask, so they count once.
MIN_TEXT_ARTICLES = 5
# The article search descends into a block with more than this fraction of its parent's prose.
DOMINANT_SHARE = 0.7
# A `main` or `article` block qualifies with this fraction, or if it contains the headline.
TAGGED_SHARE = 0.25
# Approximate partition sizes for when a host's pages or tokens have to be shuffled.
PAGES_PER_PARTITION = 1_000
TOKENS_PER_PARTITION = 500_000

_SLICE_BYTES = 4 * 2**20
_WHOLE_PAGE = 0
_TOKEN_COUNTS_SCHEMA = """host string, token bigint, parent bigint, is_text boolean, n_pages bigint,
    vector bigint, place bigint, prose bigint, articles bigint"""


def extract_host(url_col: str = "url") -> Column:
    """Return the lowercase host name, or an empty string if the URL is null or has no host."""
    pattern = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
    return lower(regexp_extract(sanitize_text(url_col), pattern, 1))


def deduce_templates(pages: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Return (host, template) for each host whose pages share some structure.

    A template lists the tokens of its equivalence classes, largest class first and by mean position
    within a class. Each entry has token, parent, class_id, is_text and its subtree's mean prose.
    """

    def count_tokens(record_batches: Iterator[pa.RecordBatch]) -> Iterator:
        tag_cache = {}
        for batch in record_batches:
            for sub_batch in batches.slice_by_bytes(batch, batch["html"], _SLICE_BYTES):
                yield _aggregate_token_counts(sub_batch, tag_cache)

    host_html = pages.select(
        extract_host().alias("host"), sanitize_text("html").alias("html")
    )
    host_html = host_html.filter((col("host") != "") & (col("html") != ""))
    partial_counts = map_batches(host_html, count_tokens, _TOKEN_COUNTS_SCHEMA)
    sums = [F.sum(name).alias(name) for name in ("n_pages", "vector", "place", "prose")]
    n_articles = bit_count(bit_or("articles")).alias("n_articles")
    totals = partial_counts.groupBy("host", "token", "parent", "is_text").agg(
        *sums, n_articles
    )
    shared_tokens = store(totals.filter(col("n_pages") > 1))

    is_host = col("token") == _WHOLE_PAGE
    hosts = shared_tokens.filter(is_host).select(
        "host", col("n_pages").alias("host_pages")
    )
    frequent_tokens = adaptive_left_join(
        shared_tokens.filter(~is_host), col("host"), hosts, TOKENS_PER_PARTITION
    ).filter(
        (col("n_pages") >= min_support * col("host_pages"))
        & (~col("is_text") | (col("n_articles") >= MIN_TEXT_ARTICLES))
    )
    entry = struct(
        "token",
        "parent",
        xxhash64("n_pages", "vector").alias("class_id"),
        "is_text",
        (col("prose") / col("n_pages")).alias("prose"),
    )
    classes = frequent_tokens.groupBy("host", "n_pages", "vector").agg(
        array_sort(collect_list(struct("place", entry.alias("it"))))["it"].alias(
            "members"
        ),
        bool_and("is_text").alias("lacks_markup"),
    )
    # Repeated text with no markup of its own is shared article content, not part of the template.
    sort_key = struct(F.size("members"), "n_pages", "members")
    sorted_classes = reverse(array_sort(collect_list(sort_key)))["members"]
    markup_classes = classes.filter("NOT lacks_markup")
    return markup_classes.groupBy("host").agg(flatten(sorted_classes).alias("template"))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a `text` column with each page's article blocks in document order, one per line.

    `templates` is inferred from `pages` by default. Null or empty HTML yields empty text. A page
    without a template (it has no host, or is its host's only page) is scored on its own prose.
    Duplicate and near-duplicate pages keep their article, however many there are. If two blocks tie
    on prose, the first is selected as the article, along with its sibling entries of the same kind.
    """
    template_col = unique_column_name(pages, "template")
    host_templates = deduce_templates(pages) if templates is None else templates
    # Serialized as one string, a template is cheap to send to Python and is parsed once per task.
    fields = "token", "parent", "class_id", "is_text", "prose"
    lines = transform(
        "template", lambda entry: concat_ws(" ", *[entry[f] for f in fields])
    )
    serialized = host_templates.select(
        "host", array_join(lines, "\n").alias(template_col)
    )
    kernel_input = struct(
        sanitize_text("html").alias("html"),
        coalesce(template_col, lit("")).alias("template"),
    )

    def load_kernel():
        tag_cache = {}
        parse_template = functools.lru_cache(256)(_HostTemplate)

        def extract_batch(rows: pa.StructArray) -> tuple:
            pairs = zip(*(column.to_pylist() for column in rows.flatten()))
            return [
                [
                    parse_template(template).extract(TokenizedPage(html, tag_cache))
                    for html, template in pairs
                ]
            ]

        return extract_batch

    joined = adaptive_left_join(pages, extract_host(), serialized, PAGES_PER_PARTITION)
    return with_computed(joined, kernel_input, "text string", load_kernel).drop(
        template_col
    )


def _aggregate_token_counts(pages: pa.RecordBatch, tag_cache: dict) -> Iterator[tuple]:
    """Aggregate token statistics for a batch of pages into `_TOKEN_COUNTS_SCHEMA` columns."""
    totals = defaultdict(lambda: [0, 0, 0, 0, 0])
    for host, html in zip(pages["host"].to_pylist(), pages["html"].to_pylist()):
        page, page_hash = TokenizedPage(html, tag_cache), xxhash.xxh3_64_intdigest(html)
        # Token -> [parent, is_text, first position, prose in its subtree].
        token_stats = {_WHOLE_PAGE: [0, False, 0, 0]}
        for block in page.blocks:
            parent = block.parent.token
            token_stats.setdefault(block.token, [parent, False, block.first, 0])[
                3
            ] += block.prose
            token_stats.setdefault(-block.token, [parent, False, block.last, 0])
        for text in page.texts:
            parent = text.block.token
            token_stats.setdefault(text.token, [parent, True, text.place, 0])[
                3
            ] += prose_of(text)
        counts, article_bit = Counter(page.tokens), 1 << page.signature() % 63
        # Use one signed 32-bit hash per (page, count) so the sums cannot overflow in practice.
        count_hashes = {
            n: xxhash.xxh32_intdigest(str(n), page_hash) - 2**31
            for n in set(counts.values())
        }
        for token, (parent, is_text, position, prose) in token_stats.items():
            total = totals[host, token, parent, is_text]
            total[0] += 1
            total[1] += count_hashes.get(counts[token], 0)
            total[2] += position
            total[3] += prose
            total[4] |= article_bit
    return zip(*((*key, *total) for key, total in totals.items()))


class _HostTemplate:
    """A host's equivalence classes and the mean amount of slot prose under each of its tags."""

    def __init__(self, serialized: str) -> None:
        self._classes: dict[str, list[int]] = defaultdict(list)
        self._class_of: dict[int, str] = {}
        self._prose: dict[int, float] = {}
        parents, static_text_tokens = {}, []
        for raw_token, parent, class_id, is_text, prose in map(
            str.split, serialized.splitlines()
        ):
            token = int(raw_token)
            self._classes[class_id].append(token)
            self._class_of[token], self._prose[token] = class_id, float(prose)
            parents[token] = int(parent)
            if is_text == "true":
                static_text_tokens.append(token)
        for text_token in static_text_tokens:
            ancestor = parents[text_token]
            while ancestor in parents:
                self._prose[ancestor] -= self._prose[text_token]
                ancestor = parents[ancestor]

    def extract(self, page: TokenizedPage) -> str:
        slots = self._article(page, self._valid_tokens(page)) or self._article(
            page, set()
        )
        return "\n".join([text.content for text in slots])

    def _valid_tokens(self, page: TokenizedPage) -> set[int]:
        """Return the tokens of classes that are ordered on this page and nest with larger ones."""
        positions_by_class = defaultdict(list)
        for position, token in enumerate(page.tokens):
            if token in self._class_of:
                positions_by_class[self._class_of[token]].append(position)

        # Token position -> (class rank, starts a class instance, ends a class instance).
        occurrences: dict[int, tuple[int, bool, bool]] = {}
        ordered_classes = []
        for class_id, members in self._classes.items():
            positions, size = positions_by_class[class_id], len(members)
            if positions and [page.tokens[pos] for pos in positions] == members * (
                len(positions) // size
            ):
                for i, pos in enumerate(positions):
                    occurrences[pos] = (
                        len(ordered_classes),
                        i % size == 0,
                        i % size == size - 1,
                    )
                ordered_classes.append(members)

        invalid, open_classes = set(), []
        for _, (rank, is_start, is_end) in sorted(occurrences.items()):
            if is_start and rank not in invalid:
                open_classes.append(rank)
            # An instance must start and end in the same gap. If classes cross, keep the larger.
            while rank not in invalid and open_classes[-1] != rank:
                inner = open_classes[-1]
                invalid.add(
                    open_classes.pop() if inner > rank or inner in invalid else rank
                )
            if is_end and rank not in invalid:
                open_classes.pop()
        return set().union(
            *[
                tokens
                for rank, tokens in enumerate(ordered_classes)
                if rank not in invalid
            ]
        )

    def _article(self, page: TokenizedPage, template: set[int]) -> list[Text]:
        """Return the slots in the article block, preceded by the page's headline."""
        slots = [
            t
            for t in page.texts
            if t.token not in template and not t.block.is_furniture
        ]
        direct_prose = Counter()
        for text in slots:
            direct_prose[text.block] += prose_of(text)
        subtree_prose = Counter(direct_prose)
        for block in reversed(page.blocks):
            subtree_prose[block.parent] += subtree_prose[block]
        token_counts = Counter(block.token for block in page.blocks)

        def score(block: Block) -> float:
            """Return the host's mean prose for a unique template block, else the block's own."""
            use_host_mean = (
                block.token in template
                and token_counts[block.token] == 1
                and subtree_prose[block]
            )
            return (
                max(self._prose[block.token], 1.0)
                if use_host_mean
                else subtree_prose[block]
            )

        root = page.root
        headline_pos = next(
            (text.place for text in slots if text.block.name == "h1"), -1
        )
        for tag in "main", "article":
            min_score = TAGGED_SHARE * (
                direct_prose[root] + sum(map(score, root.children))
            )
            tagged = [
                b for b in page.blocks if b.name == tag and _is_inside(b.first, root)
            ]
            candidates = [
                b
                for b in tagged
                if score(b) >= min_score or _is_inside(headline_pos, b)
            ]
            root = max(filter(score, candidates), key=score, default=root)
        while root.name != "article" and root.children:
            best = max(root.children, key=score)
            total_score = direct_prose[root] + sum(map(score, root.children))
            is_repeated = sum(child.token == best.token for child in root.children) > 1
            if best.name in TEXT_BLOCKS or not best.children or is_repeated:
                break
            # If the body has sibling paragraphs, such as a lead, the current block is the article.
            has_paragraphs = any(
                subtree_prose[child] for child in root.children if _is_paragraph(child)
            )
            if has_paragraphs or score(best) <= DOMINANT_SHARE * total_score:
                break
            root = best

        entries = root.parent.children if root.name == "article" else [root]
        article_blocks = {entry for entry in entries if entry.token == root.token}
        for block in page.blocks:
            if block.parent in article_blocks:
                article_blocks.add(block)
        content, keep_text = [], False
        for text in reversed([t for t in page.texts if t.block in article_blocks]):
            # Keep a heading that precedes a slot, even if the heading is part of the template.
            if not text.block.is_furniture:
                keep_text = text.token not in template or (
                    keep_text and is_heading(text)
                )
                content += [text] * keep_text
        content = (
            content[::-1]
            if root.name == "article"
            else _drop_navigation_links(content[::-1], root)
        )
        if content and not any(text.block.name == "h1" for text in content):
            preceding_headlines = [
                t for t in slots if t.block.name == "h1" and t.place < root.first
            ]
            content = [
                text for text in preceding_headlines[-1:] if prose_of(text)
            ] + content
        return content


def _is_inside(position: int, block: Block) -> bool:
    return block.first <= position <= block.last


def _is_paragraph(block: Block) -> bool:
    """Return whether the block is a text block other than h1, or a leaf div below the top level."""
    is_leaf_div = (
        block.name == "div" and not block.children and block.parent.parent is not None
    )
    return is_leaf_div or (block.name in TEXT_BLOCKS and block.name != "h1")


def _drop_navigation_links(texts: list[Text], root: Block) -> list[Text]:
    """Strip leading and trailing link lists, keeping those in the middle of the article."""
    content_idx = [i for i, text in enumerate(texts) if not _is_link_list(text, root)]
    return texts[content_idx[0] : content_idx[-1] + 1] if content_idx else []


def _is_link_list(text: Text, root: Block) -> bool:
    """Return whether the text is one of several links in a block that contains only links."""
    parent = text.block.parent
    return bool(
        parent and parent is not root and len(parent.children) > 1 and not parent.prose
    )
