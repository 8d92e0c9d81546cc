"""Tests for readers and writers: round trips, reruns, and synthetic malformed input."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import length, raise_error, spark_partition_id

from newsloom.operators.records import article_records, with_null_placeholders
from newsloom.plans.archive import import_legacy_files
from newsloom.plans.publish import ARTICLE_EXPORT, export_articles
from newsloom.schemas import RECORD_SCHEMA, RECORD_FIELDS
from newsloom.sources import configs, legacy
from newsloom.sources.batches import BatchedTable, upsert_by_key, sum_by_key
from newsloom.sources.loose_files import read_config_files
from newsloom.sources.versions import Manifest, Output, publish_days
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    settings,
    collect_sorted_tuples,
)
from tests.support.sites import make_article, march_date

EDGE_CASE_TEXTS = [
    None,
    "",
    "null",
    ' "q" \\ \n\r\t',
    "ข่าว😀 ",
    '{"index":{"_id":"x"}}\n',
    "\x00",
]


def test_records_are_cleaned(spark):
    raw_articles = [
        make_article(
            1,
            "u",
            1,
            "\xa0None\n",
            source=" None",
            title=" ",
            tag="none",
            date_text="2020-3-1",
        ),
        make_article(2, "u", 1, " a  b ", source="None", date_text="2020-2-30"),
    ]
    records = article_records(make_df(spark, "articles", raw_articles))
    assert collect_sorted_tuples(
        records, "article_id", "source", "title", "body", "tag", "news_date"
    ) == [
        (1, " None", "", None, "none", march_date(1)),
        (2, None, None, "a  b", None, None),
    ]
    assert collect_sorted_tuples(
        with_null_placeholders(records), "article_id", "body"
    ) == [(1, "None"), (2, "a  b")]


def test_categories_are_parsed_only_from_valid_configs(spark):
    valid = [
        '\n{ "a" : [ "x" ,"\\u0e01\\"" ], "b": ["old"], "c": [], "b": ["y", "y"] } ',
        "{}",
    ]
    invalid = [
        None,
        "",
        "[]",
        "null",
        '{"a": ["x"]',
        '{"a": ["x"]} x',
        "{'a': ['x']}",
        '{"a": ["x",]}',
    ]
    invalid += [
        '{"a": ["x"], "b": [1]}',
        '{"a": "x"}',
        '{"a": [null]}',
        '{"a": null}',
        '[{"a": ["x"]}]',
    ]
    files = make_df(spark, "category_configs", enumerate(valid + invalid))
    assert collect_sorted_tuples(
        configs.categories(files), "site", "cat_pos", "category"
    ) == [
        ("a", 0, "x"),
        ("a", 1, 'ก"'),
        ("b", 0, "y"),
        ("b", 1, "y"),
    ]
    assert [
        text
        for _, text, _ in collect_sorted_tuples(configs.find_invalid_configs(files))
    ] == invalid


def test_legacy_files_are_fully_imported_or_quarantined(spark, tmp_path):
    valid_json = """{"0": {"title": "old"}, "1": {"title": " B ", "date": 1564963200000, "extra": [1]},
        "0": {"title": "None", "date": "2019-8-5"}, "7": {}}"""
    invalid_inner_json = [
        '{"0": {}',
        '{"0": {}} x',
        '{"0": {}}}',
        '{"x": {}}',
        '{"0": {}, "1": 5}',
        "[]",
    ]
    invalid_inner_json += [
        '{"0": {}, "1": null}',
        '{"0": {}, "1": []}',
        "{'0': {}}",
        "null",
        '""',
        "",
    ]
    invalid_payloads = [
        None,
        "",
        '{"0": {}}',
        json.dumps(valid_json) + "x",
        *map(json.dumps, invalid_inner_json),
    ]
    files = [
        (0, "a_20190805.json", json.dumps(valid_json)),
        (1, "b_20190806.json", '"{}"'),
    ]
    files += [(2, "c_20190231.json", json.dumps('{"3": {"title": "C"}}'))]
    files += [
        (i, f"bad{i}_20190807.json", payload)
        for i, payload in enumerate(invalid_payloads, start=3)
    ]

    records = import_legacy_files(
        make_df(spark, "legacy_snapshots", files), str(tmp_path)
    )
    day = dt.date(2019, 8, 5)
    assert collect_sorted_tuples(
        records, "snapshot_id", "row_no", "run_date", "title", "news_date"
    ) == [
        (0, 0, day, None, day),
        (0, 1, day, "B", day),
        (0, 7, day, None, None),
        (2, 3, None, "C", None),
    ]
    quarantined = spark.read.json(f"{tmp_path}/quarantine/legacy_files")
    assert collect_sorted_tuples(quarantined, "snapshot_id", "file_name") == [
        file[:2] for file in files[3:]
    ]


def test_config_and_legacy_files_are_read_from_directories(spark, tmp_path):
    for folder in ("configs", "old"):
        (tmp_path / folder).mkdir()
    (tmp_path / "configs" / "sites.json").write_text('{\n"a": ["x",\n"y"]}')
    (tmp_path / "old" / "news_20200301.json").write_text(
        json.dumps('{"0": {"title": "T"}}')
    )

    categories = configs.categories(read_config_files(spark, f"{tmp_path}/configs"))
    assert collect_sorted_tuples(categories, "site", "cat_pos", "category") == [
        ("a", 0, "x"),
        ("a", 1, "y"),
    ]
    records = import_legacy_files(
        legacy.read_files(spark, f"{tmp_path}/old"), f"{tmp_path}/out"
    )
    assert collect_sorted_tuples(records, "run_date", "title") == [(march_date(1), "T")]


def test_parallel_chunked_legacy_read_matches_whole_file_read(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        '},"5":{"source":"x"',
        "},",
        "\\",
        json.dumps('},"5":{"url":"'),
    ]
    json_records = [
        json.dumps({"url": str(i), "body": text}) for i, text in enumerate(texts * 6)
    ]
    valid_json = (
        "{"
        + ",\n".join(f'"{i % 50}": {record}' for i, record in enumerate(json_records))
        + "}"
    )
    payloads = [
        json.dumps(valid_json),
        json.dumps(json.dumps(json.loads(valid_json), separators=",:")),
    ]
    payloads += [
        payloads[0][:-40],
        json.dumps(valid_json.replace('"33"', "33", 1)),
        "",
        '"{}"',
    ]
    payloads += [
        json.dumps(valid_json + valid_json),
        json.dumps("{," + valid_json[1:]),
        valid_json,
    ]
    files = [
        (i, f"{tmp_path}/old/{i}_20200301.json", text)
        for i, text in enumerate(payloads)
    ]
    (tmp_path / "old").mkdir()
    for _, name, text in files:
        Path(name).write_text(text)

    def import_and_collect(df, output_dir):
        records = import_legacy_files(df, output_dir).drop("snapshot_id")
        quarantined = spark.read.json(f"{output_dir}/quarantine/legacy_files")
        return collect_sorted_tuples(records), collect_sorted_tuples(
            quarantined, "file_name"
        )

    chunks = legacy.read_files(spark, f"{tmp_path}/old", piece_bytes=150)
    records, quarantined = import_and_collect(chunks, f"{tmp_path}/split")
    whole_files = make_df(spark, "legacy_snapshots", files)
    assert (records, quarantined) == import_and_collect(
        whole_files, f"{tmp_path}/whole"
    )
    assert (len(records), len(quarantined)) == (100, 6)
    assert (records, quarantined) == import_and_collect(
        legacy.split_into_chunks(whole_files, 900), f"{tmp_path}/cut"
    )

    single_file_chunks = legacy.read_files(spark, files[0][1], piece_bytes=150)
    for chunked_df in single_file_chunks, legacy.split_into_chunks(
        whole_files.filter("snapshot_id = 0"), 150
    ):
        partition_ids, sizes = zip(
            *collect_sorted_tuples(
                chunked_df.select(spark_partition_id(), length("payload"))
            )
        )
        assert len(set(partition_ids)) > 1 and max(sizes) < 300


def test_large_stored_payload_is_split_at_record_boundaries(spark):
    records = {str(i): {"url": str(i), "body": "ข่าว😀}, " * 500} for i in range(2500)}
    payload = json.dumps(json.dumps(records, ensure_ascii=False), ensure_ascii=False)
    files = make_df(
        spark, "legacy_snapshots", [(1, "a.json", payload), (2, "b.json", None)]
    )
    *chunks, null_payload_row = collect_sorted_tuples(
        legacy.split_into_chunks(files), "snapshot_id", "piece_start", "payload"
    )
    decoded = [json.loads(json.loads(text)) for *_, text in chunks]
    assert [entry for chunk in decoded for entry in chunk.items()] == list(
        records.items()
    )
    assert len(chunks) == 3 and null_payload_row == (2, 0, None)


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_rerun_overwrites_only_its_own_date_partitions(spark, tmp_path, file_format):
    def to_df(*rows):
        return make_df(spark, "text string, run_date date", rows)

    path = str(tmp_path)
    table = Output("table", "text string", file_format)
    assert collect_sorted_tuples(Manifest.load(spark, path).read(table)) == []
    unchanged_df = to_df(
        *[(text, march_date(1)) for text in EDGE_CASE_TEXTS], ("of no day", None)
    )
    initial_df = unchanged_df.union(
        to_df(("old", march_date(2)), ("old", march_date(3)))
    )
    initial_snapshot = publish_days(path, table, initial_df).read(table)
    rerun = publish_days(
        path, table, to_df(("new", march_date(2))), days=[march_date(2), march_date(3)]
    )
    assert collect_sorted_tuples(rerun.read(table)) == collect_sorted_tuples(
        unchanged_df.union(to_df(("new", march_date(2))))
    )
    pruned_df = rerun.read(table, [march_date(2), march_date(9)])
    assert all("2020-03-02" in file for file in pruned_df.inputFiles())
    assert collect_sorted_tuples(initial_snapshot) == collect_sorted_tuples(initial_df)


def test_bulk_files_round_trip_regardless_of_input_splits(spark, tmp_path):
    records = [
        (f"u{i}", text, text, text, text, text, march_date(1) if i else None, text)
        for i, text in enumerate(EDGE_CASE_TEXTS * 3)
    ]
    articles = make_df(spark, f"url string, {RECORD_SCHEMA}", records).coalesce(1)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "97"}):
        documents = export_articles(articles, str(tmp_path), "news")
        assert_same_rows(documents.select("url", *RECORD_FIELDS), articles.toArrow())

    export_articles(articles, str(tmp_path), "news")
    (file,) = Path(*Manifest.load(spark, tmp_path).folders(ARTICLE_EXPORT)).rglob(
        "part-*"
    )
    lines = [json.loads(line) for line in file.read_bytes().splitlines()]
    assert {action["index"]["_index"] for action in lines[::2]} == {"news"}
    assert (
        len({action["index"]["_id"] for action in lines[::2]})
        == len(records)
        == len(lines) / 2
    )
    assert lines[1] == dict.fromkeys(
        "source type title subtitle body date tag".split()
    ) | {"url": "u0"}


@pytest.mark.parametrize(
    "combine, expected",
    [
        (upsert_by_key("key"), [("a", 5), ("b", 3)]),
        (sum_by_key("key"), [("a", 6), ("b", 5)]),
    ],
    ids=["upserts", "counters"],
)
def test_batches_survive_replays_failures_and_compaction(
    spark, tmp_path, combine, expected
):
    def to_df(*rows):
        return make_df(spark, "key string, n bigint", rows)

    table = BatchedTable(
        spark, str(tmp_path), "key string, n bigint", combine, compact_every=2
    )
    table.commit(to_df(("a", 1), ("b", 2)), 0)
    with pytest.raises(Exception, match="lost executor"):
        table.commit(to_df(("b", 3)).filter(raise_error("lost executor").isNull()), 1)
    assert (table.next_batch(), collect_sorted_tuples(table.read())) == (
        1,
        [("a", 1), ("b", 2)],
    )
    table.commit(to_df(("b", 3)), 1)
    table.commit(to_df(("b", 3)), 1)
    table.commit(to_df(("a", 5)), 2)
    assert collect_sorted_tuples(table.read()) == expected
    assert not [path for path in table.read().inputFiles() if "batches/batch=0" in path]


def test_reads_use_compacted_batches_and_key_lookups_filter_by_bucket(spark, tmp_path):
    table = BatchedTable(
        spark, str(tmp_path), "id bigint", compact_every=3, ledger="id bigint"
    )
    for batch_id in range(13):
        batch_df = spark.range(10 * batch_id, 10 * batch_id + 10, numPartitions=1)
        table.commit(batch_df, batch_id, keys=batch_df)
    assert table.next_batch() == 13 and collect_sorted_tuples(
        table.read()
    ) == collect_sorted_tuples(spark.range(130))
    assert collect_sorted_tuples(
        table.unseen(spark.range(5, 140, 2))
    ) == collect_sorted_tuples(spark.range(131, 140, 2))

    bucket_keys = table.ledger_near(spark.range(1))
    assert collect_sorted_tuples(bucket_keys, "id") == [
        (0,)
    ] and "EqualTo(bucket" in get_executed_plan(bucket_keys.distinct())
    for stored_df in table.read(), bucket_keys:
        batch_dirs = {tuple(path.split("/")[-5:-3]) for path in stored_df.inputFiles()}
        assert batch_dirs == {
            ("merged", "batch=8"),
            ("merged", "batch=11"),
            ("batches", "batch=12"),
        }
    with pytest.raises(ValueError, match="batch 13 is missing"):
        table.commit(batch_df, 14, keys=batch_df)
