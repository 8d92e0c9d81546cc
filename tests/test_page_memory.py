"""Tests for Python worker memory usage during collection, using synthetic pages."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from newsloom.operators.crawl import html
from newsloom.operators.crawl.html import Rule, select_blocks_with_rules
from tests.support.compare import settings

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_page_batch_is_not_fully_materialized_as_python_objects(spark, monkeypatch):
    arrow_udf, captured_funcs = F.arrow_udf, []
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda f: captured_funcs.append(f)
        or arrow_udf(f, return_type),
    )
    select_blocks_with_rules({"text": Rule("p")}, col("html"))
    texts = [f"{i} " + "x" * 20_000 for i in range(1000)]
    pages = pa.array([None, *map("<p>{}</p>".format, texts)])
    tracemalloc.start()
    try:
        fields = captured_funcs[0](pa.repeat("all", len(pages)), pages)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < pages.nbytes / 4
    assert [row and dict(row)["text"][0][0]["text"] for row in fields.to_pylist()] == [
        None,
        *texts,
    ]


def test_arrow_batches_are_bounded_without_truncating_oversized_pages(
    spark, monkeypatch
):
    original_slices = html._slices

    def slice_with_size_check(pages):
        if pages[:-1].nbytes > 3 * 2**20:
            raise MemoryError(f"a batch of {pages.nbytes} bytes")
        return original_slices(pages)

    monkeypatch.setattr(html, "_slices", slice_with_size_check)
    markup = expr("concat('<p>', repeat('x', if(id = 500, 5000000, 20000)), '</p>')")
    with settings(spark, {BATCH_SETTING: "64m"}):
        spark.conf.unset(BATCH_SETTING)
        text = select_blocks_with_rules({"text": Rule("p")}, markup)["text"][0][0][
            "text"
        ]
        lengths = spark.range(1000, numPartitions=1).select(F.length(text)).collect()
    assert [length for (length,) in lengths] == [20_000] * 500 + [5_000_000] + [
        20_000
    ] * 499


def test_page_parsing_preserves_session_batch_limit(spark):
    with settings(spark, {BATCH_SETTING: "16m"}):
        select_blocks_with_rules({"text": Rule("p")}, col("html"))
        assert spark.conf.get(BATCH_SETTING) == "16m"
