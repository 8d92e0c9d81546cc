"""Tests for split, compressed and corrupt WARC archives. All pages are synthetic."""

import base64
import datetime as dt
import gzip
import hashlib
import io
import random

import pytest

from newsloom.functions.dates import Days
from newsloom.plans.collect import Collector, import_archives
from newsloom.sources import warc
from newsloom.sources.byte_ranges import ByteRange, plan_byte_ranges
from newsloom.sources.warc_records import parse_http_response
from tests.support.compare import make_df, make_tables, collect_sorted_tuples
from tests.support.sites import SITES, march_timestamp, make_notice, make_notice_listing


def make_warc_record(
    url: str, block: bytes, record_type: str = "response", extra_headers: str = ""
) -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:{url}>\r\n{extra_headers}"
        f"WARC-Date: 2020-03-02T02:00:00Z\r\nWARC-Target-URI: <{url}>\r\n"
        f"content-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def make_response_record(url: str, body: bytes, headers: bytes = b"") -> bytes:
    return make_warc_record(url, b"HTTP/1.1 200 OK\r\n" + headers + b"\r\n" + body)


def read_in_ranges(data: bytes, range_bytes: int) -> list[tuple]:
    """Read and reconcile the byte ranges, returning (offset, URL or error) for each record."""
    starts = range(0, len(data), range_bytes)
    pending = ranges = [
        ByteRange("f", start, min(start + range_bytes, len(data))) for start in starts
    ]
    rows = {}
    scan_offsets = {("f", split.end): {} for split in ranges}
    while pending:
        for split in pending:
            file = io.BufferedReader(io.BytesIO(data))
            *rows["f", split.start], trailer = warc.CrawlArchiveSource.rows(file, split)
            scan_offsets["f", split.end][split.start] = (
                trailer["offset"],
                trailer["next_offset"],
            )
        accepted, pending = warc._reconcile_ranges(ranges, scan_offsets)
    accepted_rows = [row for key in sorted(accepted) for row in rows[key]]
    return [
        (row["offset"], row["problem"] or row["headers"]["warc-target-uri"])
        for row in accepted_rows
    ]


def stored_as_is(data: bytes) -> bytes:
    return gzip.compress(data, compresslevel=0, mtime=0)


@pytest.mark.parametrize("pack", [bytes, gzip.compress, stored_as_is])
def test_ignores_embedded_records_regardless_of_range_boundaries(pack):
    embedded = pack(make_response_record("quoted", b"x")) * 3
    last = make_response_record("c", b"\r\n\r\n" + embedded + b"the end")
    # This header's content length extends to the end of the following record.
    overlapping_header = (
        make_warc_record(
            "greedy", b"\r\n\r\n" + make_response_record("b", b"")[:-4]
        ).split(b"\r\n\r\n")[0]
        + b"\r\n\r\n"
    )
    parts = list(
        map(
            pack,
            [
                make_response_record("a", embedded + overlapping_header),
                make_response_record("b", b""),
                last,
            ],
        )
    )
    expected = [(len(b"".join(parts[:i])), f"<{url}>") for i, url in enumerate("abc")]
    for range_bytes in [*range(7, 400, 3), 10**6]:
        assert read_in_ranges(b"".join(parts), range_bytes) == expected


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_truncated_record_does_not_affect_other_records(pack):
    first, second, *rest = [
        pack(make_response_record(url, url.encode() * 40)) for url in "abcd"
    ]
    for length in range(1, len(second) - 12):
        data = b"".join([first, second[:length], *rest])
        actual = read_in_ranges(data, 10**6)
        assert [result for _, result in actual if result[0] == "<"] == [
            "<a>",
            "<c>",
            "<d>",
        ]
        assert {offset for offset, result in actual if result[0] != "<"} == {len(first)}
        assert read_in_ranges(data, 97) == actual


def test_reads_gzip_members_with_multiple_or_partial_records():
    rng = random.Random(0)
    data = b"".join(
        make_response_record(str(i), rng.randbytes(rng.randrange(60_000)))
        for i in range(120)
    )
    members = [
        gzip.compress(data[start : start + 65_000], 1)
        for start in range(0, len(data), 65_000)
    ]
    urls = [f"<{i}>" for i in range(120)]
    single_member = gzip.compress(data, 1)
    for compressed in single_member, b"".join(members):
        assert [url for _, url in read_in_ranges(compressed, 900_000)] == urls
    *intact, (_, error) = read_in_ranges(single_member[:-500], 900_000)
    assert [url for _, url in intact] == urls[:-1] and error == "the record is cut off"


def test_corrupt_block_fails_digest_check():
    digest = base64.b32encode(hashlib.sha1(b"intact").digest()).decode()
    valid_record = make_warc_record(
        "a", b"intact", "resource", f"WARC-Block-Digest:\r\n sha1:{digest}\r\n"
    )
    actual = read_in_ranges(
        valid_record.replace(b"intact", b"broken") + valid_record, 10**6
    )
    assert actual == [(0, "the record fails its checksum"), (len(valid_record), "<a>")]


def test_decodes_responses_using_declared_encodings():
    compressed = gzip.compress("<meta charset=TIS-620>ข่าว".encode("cp874"))
    chunks = b"".join(
        b"%x\r\n%b\r\n" % (len(part), part)
        for part in (compressed[:9], compressed[9:], b"")
    )
    header = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    assert parse_http_response(header + chunks) == (404, "<meta charset=TIS-620>ข่าว")
    assert parse_http_response(header + b"<p charset=rot13>\xff") == (
        404,
        "<p charset=rot13>�",
    )
    assert parse_http_response(
        b"HTTP/2 200\r\ncontent-type: image/png\r\n\r\n\x89PNG"
    ) == (200, None)
    assert parse_http_response(b"no response") is None


def test_captures_round_trip_through_plain_and_compressed_archives(spark, tmp_path):
    texts = [None, "", "﻿ ข่าว😀\r\n\r\n\x00\n", "<meta charset=tis-620>ก"]
    texts.append(make_response_record("quoted", b"").decode() * 9)
    urls = ["https://a.example/", " https://a.example/ก\r\nWARC-Type: <x>\x85\t", ""]
    rows = [
        (
            i,
            ' a"\n',
            urls[i % 3],
            "listing",
            march_timestamp("08 16:59:59.000001"),
            status,
            text,
        )
        for i, (status, text) in enumerate(
            (s, t) for s in (200, 503, None) for t in texts
        )
    ]
    captures = make_df(spark, "captures", rows).coalesce(1)
    warc.write_archives(captures, f"{tmp_path}/crawl/plain")
    warc.write_archives(
        captures.filter("status = 200"), f"{tmp_path}/crawl/gzip", compress=True
    )
    external_records = make_warc_record("urn:x", b"", "warcinfo") + make_warc_record(
        "dns:b.example", b"192.0.2.1"
    )
    external_records += make_response_record(
        "https://user@B.example:8080/x", b"<p>"
    ) + make_warc_record("http://c.example", b"?")
    (tmp_path / "other crawler.warc").write_bytes(
        external_records + make_response_record("cut", b"...")[:-6]
    )

    paths = [f"file:{tmp_path}/crawl", f"{tmp_path}/other crawler.warc"]
    assert (
        warc.CrawlArchiveSource.load(
            spark, plan_byte_ranges(paths, 500)
        ).rdd.getNumPartitions()
        > 1
    )
    imported = import_archives(
        spark, paths, f"{tmp_path}/out", range_bytes=500
    ).toArrow()
    rows_by_id = {
        row[0]: row for row in (tuple(row.values()) for row in imported.to_pylist())
    }
    assert [rows_by_id.pop(row[0]) for row in rows] == rows and len(imported) == len(
        rows
    ) + 1
    assert [row[1:] for row in rows_by_id.values()] == [
        (
            "b.example",
            "https://user@B.example:8080/x",
            "article",
            march_timestamp("02 09:00"),
            200,
            "<p>",
        )
    ]
    quarantined = spark.read.json(f"{tmp_path}/out/quarantine/archive_records")
    assert collect_sorted_tuples(quarantined, "file_name", "offset", "problem")[1:] == [
        (paths[1], len(external_records), "the record is cut off")
    ]
    assert collect_sorted_tuples(quarantined, "url") == [
        ("cut",),
        ("http://c.example",),
    ]
    with pytest.raises(FileNotFoundError, match="not found at .*absent"):
        import_archives(spark, [f"{tmp_path}/absent"], f"{tmp_path}/out")


def test_daily_job_output_matches_for_table_and_archive_sources(spark, tmp_path):
    captures = [
        make_notice_listing(1, [1, 2, 3, 1]),
        make_notice(2, 1),
        make_notice(3, 2),
        make_notice(4, 3, status=None),
    ]
    tables = make_tables(spark, tmp_path / "all", captures=captures * 2, sites=SITES)
    warc.write_archives(tables.read("captures"), f"{tmp_path}/crawl", compress=True)
    without_captures = make_tables(spark, tmp_path / "sites", sites=SITES)
    table_collector = Collector(tables, f"{tmp_path}/a")
    archive_collector = Collector(
        without_captures, f"{tmp_path}/b", archives=[f"{tmp_path}/crawl"]
    )
    for collector in table_collector, archive_collector:
        collector.collect(Days.single(dt.date(2020, 3, 2)))
    assert len(rows := collect_sorted_tuples(archive_collector.snapshots())) == 3
    assert rows == collect_sorted_tuples(table_collector.snapshots())
