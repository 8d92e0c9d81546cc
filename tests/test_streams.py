"""Tests for streaming jobs: late data, duplicates, and crashes between write and checkpoint."""

import pytest
from pyspark.errors import StreamingQueryException

from newsloom.streaming import articles, captures
from tests.support.compare import (
    make_tables,
    settings,
    collect_sorted_tuples,
    write_table,
)
from tests.support.sites import (
    LANGUAGE_TABLES,
    SITES,
    make_article,
    march_date,
    make_notice,
    make_notice_listing,
)


@pytest.fixture
def run(spark, tmp_path):
    """Yield a job runner that processes input files one at a time.

    The second batch crashes after its write, before the checkpoint commit, and is replayed.
    """
    searches = [(1, "acme, Rose"), (2, "!"), (3, None)]
    tables = make_tables(
        spark, tmp_path / "t", sites=SITES, saved_searches=searches, **LANGUAGE_TABLES
    )

    def run_job(job_class, *input_batches):
        class CrashingJob(job_class):
            def store(self, changes, batch_id):
                super().store(changes, batch_id)
                raise OSError("stopped before the progress was saved")

        input_dir = tmp_path / "inbox"
        output_dir = str(tmp_path / "output")
        for i, rows in enumerate(input_batches):
            write_table(input_dir / f"{i}.parquet", job_class.source, rows)
            if i == 1:
                with pytest.raises(StreamingQueryException, match="stopped before"):
                    CrashingJob(tables, output_dir).catch_up(str(input_dir))
            job_class(tables, output_dir).catch_up(str(input_dir))
        return job_class(tables, output_dir)

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_job


def test_each_capture_is_extracted_or_quarantined_once(run):
    malformed = make_notice(3, 3, html="<p>gone")
    job = run(
        captures.ExtractArticles,
        [make_notice(1, 1)],
        [make_notice(1, 1), make_notice(2, 1), malformed, malformed],
    )
    assert collect_sorted_tuples(job.result(), "capture_id") == [(1,), (2,)]
    assert collect_sorted_tuples(job.quarantine.read(), "capture_id", "missing") == [
        (3, "text box")
    ]


def test_each_url_is_queued_once_when_earlier_listing_arrives_late(run):
    first = make_notice_listing(5, [1, 1])
    late = make_notice_listing(9, [1, 2], "01 09:00")
    job = run(
        captures.NewLinks,
        [first],
        [first, late],
        [late, make_notice_listing(7, [2, 3])],
    )
    queued = [url[-1] for (url,) in collect_sorted_tuples(job.queue.read())]
    assert queued == ["1", "2", "3"]
    links = collect_sorted_tuples(job.result(), "url", "first_capture_id", "n_listings")
    assert [link[1:] for link in links] == [(9, 2), (9, 2), (7, 1)]


def test_links_and_fetches_match_in_either_order_and_across_midnight(run):
    job = run(
        captures.LinkFetchMatch,
        [
            make_notice(11, 1, "02 00:30:00"),
            make_notice(12, 2, "02 00:30:01"),
            make_notice(13, 3, "02 00:10"),
        ],
        [
            make_notice_listing(1, [1, 2, 3, 4, 4], "01 23:30"),
            make_notice(14, 4, "01 23:29:59.999999"),
        ],
        [
            make_notice(16, 3, "02 00:05"),
            make_notice(15, 3, "02 00:05"),
            make_notice(17, 2, "02 00:00", status=404),
        ],
    )
    assert [
        page_id for _, page_id in collect_sorted_tuples(job.result(), "url", "page_id")
    ] == [11, None, 15, None]


def test_late_capture_merges_two_sessions(run):
    initial_batch = [
        make_notice(1, 1, "01 23:40"),
        make_notice(2, 1, "02 00:40"),
        make_notice(3, 1, "02 01:10:00.000001"),
    ]
    job = run(
        captures.CrawlSessions,
        initial_batch,
        [*initial_batch, make_notice(4, 1, "02 00:10", status=None)],
    )
    sessions = collect_sorted_tuples(
        job.result(), "started_at", "n_fetches", "n_failed"
    )
    assert [session[1:] for session in sessions] == [(3, 1), (1, 0)]


def test_late_record_is_counted_without_overwriting_newer_record(run):
    newer = make_article(1, "u", 5, None)
    older = make_article(2, "u", 1, "older")
    job = run(articles.UpsertArticles, [newer], [newer, older])
    assert collect_sorted_tuples(job.result(), "article_id", "body", "n_records") == [
        (1, None, 2)
    ]


def test_upsert_state_store_contains_ids_but_not_bodies(run):
    job = run(articles.UpsertArticles, [make_article(7, "u", 1, "a long body")])
    state = job.tables.spark.read.load(f"{job.output}/progress", "statestore").collect()
    assert [row.key.asDict() for row in state] == [
        {"article_id": 7}
    ] and "body" not in str(state)


def test_alert_is_not_duplicated_after_compaction(run):
    class FrequentlyCompactedAlerts(articles.SearchAlerts):
        compact_every = 2

    job = run(
        FrequentlyCompactedAlerts,
        *[[make_article(i, "uvwu"[i], 1, "ACME rose")] for i in range(4)],
    )
    assert collect_sorted_tuples(job.result(), "url", "article_id") == [
        ("u", 0),
        ("v", 1),
        ("w", 2),
    ]
    assert all("merged/batch=3" in path for path in job.result().inputFiles())


def test_late_records_are_annotated_under_their_own_run_date(run):
    job = run(
        articles.AnnotateArticles,
        [make_article(1, "u", 1, "ACME")],
        [make_article(2, "u", 1, "None")],
    )
    assert collect_sorted_tuples(job.result(), "article_id", "run_date", "ner_org") == [
        (1, march_date(1), ["ACME"]),
        (2, march_date(1), None),
    ]


def test_late_mentions_are_counted_in_their_event_time_windows(run):
    job = run(
        articles.EntityWindows,
        [make_article(1, "u", 9, "ACME")],
        [make_article(2, "u", 8, "ACME ACME")],
    )
    assert collect_sorted_tuples(
        job.result(), "window_start", "n_records", "n_mentions"
    ) == [
        (march_date(2), 1, 2),
        *[(march_date(day), 2, 3) for day in range(3, 9)],
        (march_date(9), 1, 1),
    ]


def test_article_updates_do_not_duplicate_or_retract_alerts(run):
    job = run(
        articles.SearchAlerts,
        [make_article(1, "u", 1, "rose ACME"), make_article(2, "v", 1, "ACME ACME")],
        [
            make_article(3, "u", 2, "fell"),
            make_article(4, "u", 3, "ACME rose"),
            make_article(5, "v", 2, "Acme ROSE"),
        ],
    )
    assert collect_sorted_tuples(job.result(), "saved_id", "url", "article_id") == [
        (1, "u", 1),
        (1, "v", 5),
    ]
