"""Tests for the listing-page crawl frontier and pagination traversal."""

import pytest

from newsloom.operators.crawl import frontier, walk
from tests.support import sites
from tests.support.compare import make_df, collect_sorted_tuples

CATEGORY_SCHEMA = "config_id bigint, site string, cat_pos int, category string"


def test_page_ranges_are_half_open_and_may_be_empty(spark):
    category_rows = [
        (2, "blog.example", 0, "a"),
        (1, "blog.example", 0, "b%s"),
        (1, "blog.example", 1, "b%s"),
        (1, "paper.example", 0, "c"),
        (1, "unlisted.example", 0, "d"),
    ]
    pages = frontier.build_category_frontier(
        make_df(spark, CATEGORY_SCHEMA, category_rows),
        make_df(spark, "sites", sites.SITES),
        {"blog": range(2, 4), "newspaper": range(1, 1)},
    )
    prefix = "https://blog.example/archives/category"
    assert collect_sorted_tuples(pages, "list_ord", "url") == [
        (0, f"{prefix}/b%s/page/2"),
        (1, f"{prefix}/b%s/page/3"),
        (2, f"{prefix}/a/page/2"),
        (3, f"{prefix}/a/page/3"),
    ]


def test_rejects_page_range_for_layout_without_categories(spark):
    with pytest.raises(ValueError, match="wire"):
        frontier.build_category_pages(
            make_df(spark, CATEGORY_SCHEMA, []),
            make_df(spark, "sites", []),
            {"wire": range(1, 2)},
        )


@pytest.mark.parametrize(
    "max_pages_in_row", [1000, 2], ids=["in a row", "partly by doubling"]
)
def test_pagination_stops_at_missing_pages_cycles_and_date_boundaries(
    spark, max_pages_in_row
):
    def make_path(day, page_number):
        return f"/stock-latest/2020-03-0{day}" + (
            f"/{page_number}" if page_number else ""
        )

    def make_edges(day, *page_numbers):
        return [
            (day, make_path(day, a), make_path(day, b))
            for a, b in zip(page_numbers, page_numbers[1:])
        ]

    links = [
        *make_edges(1, *range(131)),
        *make_edges(2, 0, 1, 2, 3, 4, 2),
        *make_edges(2, 7, 8, 1),
        *make_edges(3, 0, 0),
        (4, make_path(4, 0), make_path(3, 0)),
        (5, make_path(1, 0), make_path(1, 1)),
    ]
    captures = [
        sites.make_capture(
            i,
            f"https://wire.example{src}",
            f"<div class=more-news><a href={dst}>",
            f"0{day} 00:00",
        )
        for i, (day, src, dst) in enumerate(links)
    ]
    visits = walk.traverse_pagination(
        make_df(spark, "captures", captures),
        make_df(spark, "sites", sites.SITES),
        max_pages_in_row,
    )
    expected = [(1, n, n < 130) for n in range(131)] + [(2, n, True) for n in range(5)]
    expected += [(3, 0, True), (4, 0, True), (5, 0, False)]
    assert collect_sorted_tuples(visits, "run_date", "step", "url", "captured") == [
        (
            sites.march_date(day),
            step,
            f"https://wire.example{make_path(day, step)}",
            captured,
        )
        for day, step, captured in expected
    ]
