"""Selects HTML elements using CSS selector rules, one Arrow batch of pages at a time.

Only selection runs in Python. The selected blocks are interpreted downstream by column expressions
(taking the first or last, filtering, splitting lead from body).
"""

import functools
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    inline,
    lit,
    make_valid_utf8,
    map_entries,
    posexplode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from newsloom.operators.crawl.markup import AncestorFinder, Element, Page
from newsloom.runtime import limit_arrow_batches

# Keep batches small: a worker holds several copies of each batch and its blocks in memory.
BATCH_BYTES = 2 * 2**20
# Approximate limit on how much of a batch's HTML is held as Python objects at once.
SLICE_BYTES = 2**20

_BLOCK = pa.struct(
    {"element": pa.string(), "text": pa.string(), "attribute": pa.string()}
)
_FIELDS = pa.map_(pa.string(), pa.list_(pa.list_(_BLOCK)))

_SIMPLE_SELECTOR_PATTERN = r"""\.([\w-]+)|#([\w-]+)|\[([\w-]+)=["']([^"']*)["']\]"""
_COMPOUND_SELECTOR_PATTERN = (
    rf"(?=[^\s,])([\w-]*|\*)((?:{_SIMPLE_SELECTOR_PATTERN})*)(?![^\s,])"
)


@dataclass(frozen=True)
class _CompoundSelector:
    """A CSS compound selector: a tag name, class names and exact attribute values."""

    name: str
    classes: tuple[str, ...]
    attributes: tuple[tuple[str, str], ...]

    def find(self, page: Page) -> list[Element]:
        matches = page.by_name.get(self.name, []) if self.name else page.elements
        # Only parse attributes if the raw tag contains the value or entities that could encode it.
        for class_name in self.classes:
            candidates = [
                e for e in matches if class_name in e.tag_body or "&" in e.tag_body
            ]
            matches = [
                e
                for e in candidates
                if class_name in (e.attribute("class") or "").split()
            ]
        for name, value in self.attributes:
            candidates = [
                e for e in matches if value in e.tag_body or "&" in e.tag_body
            ]
            matches = [e for e in candidates if e.attribute(name) == value]
        return matches


class Selector:
    """A CSS selector supporting tag, .class, #id, [name='value'], descendants and selector lists."""

    def __init__(self, css: str) -> None:
        if not re.fullmatch(
            rf"\s*(?:{_COMPOUND_SELECTOR_PATTERN}\s*)+(?:,\s*(?:{_COMPOUND_SELECTOR_PATTERN}\s*)+)*",
            css,
        ):
            raise ValueError(f"unsupported selector: {css!r}")
        self._chains: list[list[_CompoundSelector]] = [[]]
        for token in re.finditer(f",|{_COMPOUND_SELECTOR_PATTERN}", css):
            if token[0] == ",":
                self._chains.append([])
                continue
            simple_selectors = re.findall(_SIMPLE_SELECTOR_PATTERN, token[2])
            classes = tuple(
                class_name for class_name, *_ in simple_selectors if class_name
            )
            attributes = tuple(
                (name or "id", id_ or value)
                for cls, id_, name, value in simple_selectors
                if not cls
            )
            self._chains[-1].append(
                _CompoundSelector(token[1].lower().strip("*"), classes, attributes)
            )

    def find(self, page: Page) -> list[Element]:
        """Return the distinct matching elements in document order."""
        matches: list[Element] = []
        for root_selector, *descendant_selectors in self._chains:
            found = root_selector.find(page)
            for selector in descendant_selectors:
                found = found and list(
                    filter(AncestorFinder(set(found)).nearest, selector.find(page))
                )
            matches += found
        if len(self._chains) == 1:
            return matches
        unique_matches = set(matches)
        return [element for element in page.elements if element in unique_matches]


@dataclass
class Rule:
    """The extraction rule for one field.

    The result has one list of blocks per element matching `within`, or a single list for the whole
    page if `within` is unset. Each block includes the value of `attribute`. With `own_text`, an
    element's text excludes the text of nested matches.
    """

    css: str
    within: str | None = None
    attribute: str | None = None
    own_text: bool = False
    _targets: Selector = field(init=False, repr=False)
    _scopes: Selector | None = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self._targets = Selector(self.css)
        self._scopes = Selector(self.within) if self.within else None

    def apply(self, page: Page) -> list[list[tuple]]:
        targets = self._targets.find(page)
        nested_matches = defaultdict(list)
        if self.own_text:
            ancestor_finder = AncestorFinder(set(targets))
            for target in targets:
                nested_matches[ancestor_finder.nearest(target)].append(target)

        def to_block(element: Element) -> tuple:
            value = element.attribute(self.attribute) if self.attribute else None
            return element.name, page.text(element, nested_matches.get(element)), value

        if self._scopes is None:
            return [[to_block(target) for target in targets]]
        blocks_by_scope = {scope: [] for scope in self._scopes.find(page)}
        scope_finder = AncestorFinder(blocks_by_scope)
        for target in targets:
            scope = target
            while scope := scope_finder.nearest(scope):
                blocks_by_scope[scope].append(to_block(target))
        return list(blocks_by_scope.values())


def select_blocks(
    rule_sets: Mapping[str, Mapping[str, Rule]], rule_set_name: Column, html: Column
) -> Column:
    """Parse each page once, applying the rule set given by the row's `rule_set_name`.

    Returns a map from field to lists of blocks (element, text, attribute). Rows with null `html` or
    an unknown rule set yield null, and their HTML is not sent to Python. As a side effect, sets the
    session's Arrow batch byte limit to `BATCH_BYTES` if it has none.
    """
    limit_arrow_batches(SparkSession.active(), BATCH_BYTES)

    def parse_page(name: str, markup: str | None) -> list[tuple] | None:
        if markup is None:
            return None
        page = Page(markup)
        return [
            (field_name, rule.apply(page))
            for field_name, rule in rule_sets[name].items()
        ]

    def parse_slice(names: pa.Array, pages: pa.Array) -> pa.Array:
        parse_cached = functools.cache(parse_page)
        return pa.array(
            list(map(parse_cached, names.to_pylist(), pages.to_pylist())), _FIELDS
        )

    @arrow_udf(from_arrow_type(_FIELDS))
    def parse_pages(names: pa.Array, pages: pa.Array) -> pa.Array:
        fields = pa.concat_arrays(
            [parse_slice(names[part], pages[part]) for part in _slices(pages)]
        )
        # Workers are reused across tasks, so the pool would retain freed memory in later stages.
        pa.default_memory_pool().release_unused()
        return fields

    html_to_parse = when(rule_set_name.isin(*rule_sets), make_valid_utf8(html))
    # Mark the UDF nondeterministic, or predicate pushdown on its result would re-parse every page.
    return parse_pages.asNondeterministic()(rule_set_name, html_to_parse)


def _slices(pages: pa.Array) -> list[slice]:
    """Split `pages` into slices of at most `SLICE_BYTES`, not counting each slice's first page."""
    end_offsets = pc.binary_length(pages).fill_null(0).to_numpy().cumsum()
    boundaries = (np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1).tolist()
    return list(map(slice, [0, *boundaries], [*boundaries, len(pages)]))


def select_blocks_with_rules(rules: Mapping[str, Rule], html: Column) -> Column:
    """Apply `select_blocks` with the same rules for every page."""
    return select_blocks({"all": rules}, lit("all"), html)


def extract_html_blocks(
    pages: DataFrame, key: Sequence[str], selectors: Mapping[str, str]
) -> DataFrame:
    """Return one row per page, field and matching element: `key`, field, pos, element, text, href.

    Rows with the same `key` are duplicates. They are dropped after parsing, so no HTML is shuffled.
    """
    rules = {name: Rule(css, attribute="href") for name, css in selectors.items()}
    return (
        pages.select(*key, select_blocks_with_rules(rules, col("html")).alias("fields"))
        .select(*key, map_entries("fields").alias("fields"))
        .dropDuplicates(list(key))
        .select(*key, inline("fields").alias("field", "blocks"))
        .select(*key, "field", posexplode(col("blocks")[0]).alias("pos", "block"))
        .select(*key, "field", "pos", "block.*")
        .withColumnRenamed("attribute", "href")
    )
