"""Test that streams produce the same tables regardless of batching and recover after a crash."""

import random
import uuid
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from landfall.model.dimensions import cast_arrivals
from landfall.model.star import RawStar
from landfall.model.versions import CURRENT_ARRIVALS, CURRENT_NEWS
from landfall.plain_sql import get_plain_sql
from landfall.quality.file_audit import source_file_audit
from landfall.sources.deliveries import read_arrival_files
from landfall.sources.files import stream_files
from landfall.storage.lake import Lake
from landfall.streaming import file_intake
from landfall.streaming.feed_quality import FEED_QUALITY, start_feed_quality
from landfall.streaming.feeds import await_all, open_feed
from landfall.streaming.notifications import LIVE_OUTBOX, Bulletin, start_notifications
from landfall.streaming.port_counts import LATE_ARRIVALS, PORT_COUNTS, start_port_counts
from landfall.streaming.presence import VISITORS_PRESENT, start_visitors_present
from landfall.streaming.same_day import SAME_DAY_MATCHES, start_same_day_matches
from landfall.streaming.sinks import StreamSink
from landfall.streaming.updates import start_arrival_updates, start_news_updates
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.faults import inject_crash
from tests.support.records import APRIL_1, make_arrival, make_arrow_table, make_article
from tests.support.sas_writer import build_sas_file


class LandingZone:
    """A landing directory that exposes batches of one raw table as a streaming source."""

    def __init__(self, spark, parent, name):
        self.folder, self.name = parent / name, name
        self.folder.mkdir()
        self.stream = open_feed(spark, str(self.folder), name)

    def deliver(self, rows):
        pq.write_table(
            make_arrow_table(self.name, rows),
            self.folder / f"{uuid.uuid4().hex}.parquet",
        )


@pytest.fixture
def arrivals(spark, tmp_path):
    return LandingZone(spark, tmp_path, "arrivals")


@pytest.fixture
def articles(spark, tmp_path):
    return LandingZone(spark, tmp_path, "articles")


# Job name -> (start function, star schema input getter, output table, Lake method to crash after).
JOBS = {
    "stream_arrival_updates": (start_arrival_updates, None, CURRENT_ARRIVALS, "append"),
    "stream_feed_quality": (
        start_feed_quality,
        lambda star: star.labels,
        FEED_QUALITY,
        "update",
    ),
    "stream_notifications": (start_notifications, Bulletin.of, LIVE_OUTBOX, "append"),
    "stream_port_daily_counts": (start_port_counts, None, PORT_COUNTS, "update"),
    "stream_visitors_present": (
        start_visitors_present,
        lambda star: star.labels,
        VISITORS_PRESENT,
        "replace_partitions",
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, awkward_root, arrivals, lake, name
):
    start_job, get_static_input, table, crash_method = JOBS[name]
    static_inputs = (
        [get_static_input(RawStar.at(spark, awkward_root))] if get_static_input else []
    )
    rows = (
        pq.read_table(f"{awkward_root}/arrivals.parquet")
        .sort_by("received_at")
        .to_pylist()
    )
    random.Random(5).shuffle(rows)

    def ingest_batch(batch):
        arrivals.deliver(batch)
        await_all(start_job(arrivals.stream, *static_inputs, StreamSink(lake)))

    ingest_batch(rows[:400])
    with inject_crash(Lake, crash_method, after=True), pytest.raises(
        StreamingQueryException
    ):
        ingest_batch(rows[400:600])
    ingest_batch(rows[600:])
    actual_df = lake.read(table).drop("arrival_month", "publish_month")
    assert_matches_sql(actual_df, awkward_root, get_plain_sql(name))


def test_port_counts_use_no_state_store_and_quarantine_late_records(arrivals, lake):
    future_arrival = make_arrival(9, arrdate=APRIL_1 + 200)
    batches = [
        [make_arrival(1), future_arrival],
        [
            make_arrival(1),
            make_arrival(2, received_at=datetime(2016, 4, 3, 23, 59, 59)),
        ],
        [
            make_arrival(3, received_at=datetime(2016, 4, 4)),
            future_arrival | {"received_at": datetime(2016, 6, 1)},
        ],
        [future_arrival | {"received_at": datetime(2016, 8, 1)}],
    ]
    for batch in batches:
        arrivals.deliver(batch)
        queries = start_port_counts(arrivals.stream, StreamSink(lake))
        await_all(queries)

    counts = collect_sorted_rows(
        lake.read(PORT_COUNTS), "imm_arrival_date", "travellers"
    )
    assert counts == [(date(2016, 4, 1), 2), (date(2016, 10, 18), 1)]
    assert collect_sorted_rows(lake.read(LATE_ARRIVALS), "imm_main_cic_id") == [(3,)]
    assert not queries[0].lastProgress.stateOperators


def test_port_counts_include_pre_epoch_dates_and_on_time_out_of_order_rows(
    arrivals, lake
):
    pre_epoch_batch = [
        make_arrival(1, arrdate=day, received_at=datetime(1960, 1, 2)) for day in (0, 1)
    ]
    july_batch = [
        make_arrival(2, arrdate=APRIL_1 + 91, received_at=datetime(2016, 7, 1))
    ]
    for batch in (pre_epoch_batch, july_batch, july_batch, [make_arrival(3)]):
        arrivals.deliver(batch)
        await_all(start_port_counts(arrivals.stream, StreamSink(lake)))
    days = [date(1960, 1, 1), date(1960, 1, 2), date(2016, 4, 1), date(2016, 7, 1)]
    counts = collect_sorted_rows(
        lake.read(PORT_COUNTS), "imm_arrival_date", "travellers"
    )
    assert counts == [(day, 1) for day in days]


def test_same_day_join_is_order_independent_and_ignores_duplicates(
    arrivals, articles, lake
):
    on_time = datetime(2016, 4, 3, 23)
    too_late = datetime(2016, 4, 4)
    batches = [
        (
            [make_arrival(1)],
            [make_article("early", received_at=datetime(2016, 3, 31, 23))],
        ),
        (
            [make_arrival(5, arrdate=APRIL_1 + 2, received_at=on_time)],
            [make_article("a", received_at=on_time)],
        ),
        (
            [make_arrival(n, received_at=on_time) for n in (1, 2)],
            [make_article("a", received_at=on_time)],
        ),
        (
            [make_arrival(3, received_at=too_late)],
            [make_article("late", received_at=too_late)],
        ),
    ]
    for arrival_rows, article_rows in batches:
        arrivals.deliver(arrival_rows)
        articles.deliver(article_rows)
        await_all(
            start_same_day_matches(arrivals.stream, articles.stream, StreamSink(lake))
        )
    assert collect_sorted_rows(lake.read(SAME_DAY_MATCHES)) == [
        (n, "a", date(2016, 4, 1)) for n in (1, 2)
    ]


def test_replayed_batch_and_out_of_order_rows_match_exactly_once(
    arrivals, articles, lake
):
    def ingest_batch(arrival_rows, article_rows):
        arrivals.deliver(arrival_rows)
        articles.deliver(article_rows)
        await_all(
            start_same_day_matches(arrivals.stream, articles.stream, StreamSink(lake))
        )

    july_overrides = {"received_at": datetime(2016, 7, 1)}
    with inject_crash(Lake, "append", after=True), pytest.raises(
        StreamingQueryException
    ):
        ingest_batch(
            [make_arrival(1), make_arrival(2, arrdate=APRIL_1 + 91, **july_overrides)],
            [
                make_article("a"),
                make_article("b", publish_time="2016-07-01", **july_overrides),
            ],
        )
    ingest_batch([make_arrival(3)], [make_article("c")])
    matches = collect_sorted_rows(lake.read(SAME_DAY_MATCHES).drop("match_date"))
    assert matches == [(1, "a"), (1, "c"), (2, "b"), (3, "a"), (3, "c")]


def test_replayed_revision_batch_keeps_one_row_per_article(articles, lake):
    def ingest_batch(*article_rows):
        articles.deliver(article_rows)
        await_all(start_news_updates(articles.stream, StreamSink(lake)))

    ingest_batch(make_article("a"), make_article("b"), make_article(None))
    with inject_crash(Lake, "append", after=True), pytest.raises(
        StreamingQueryException
    ):
        ingest_batch(
            make_article("a", publish_time="2016", received_at=datetime(2016, 5, 1))
        )
    ingest_batch(
        make_article("a", title="Older"), make_article("b", title="A tie, and smaller")
    )
    assert collect_sorted_rows(
        lake.read(CURRENT_NEWS), "news_cord_uid", "news_title", "news_publish_time"
    ) == [
        ("a", "On covid", None),
        ("b", "A tie, and smaller", date(2016, 4, 1)),
    ]


def test_drains_backlog_in_bounded_batches(spark, arrivals, lake):
    for key in range(3):
        arrivals.deliver([make_arrival(key)])
    stream_df = open_feed(spark, str(arrivals.folder), "arrivals", batch_bytes=1)
    (query,) = start_arrival_updates(stream_df, StreamSink(lake))
    await_all([query])
    assert query.lastProgress.batchId == 2 and lake.read(CURRENT_ARRIVALS).count() == 3


@pytest.mark.parametrize("stop_in", ["replace_partitions", "append"])
def test_ingests_landing_files_exactly_once(spark, tmp_path, lake, stop_in):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    april_content = build_sas_file(
        [make_arrival(1), make_arrival(1), make_arrival(None)]
    )
    may_content = build_sas_file([make_arrival(2, i94mon=5)])

    def ingest_files(**contents):
        for name, content in contents.items():
            (landing_dir / name).write_bytes(content)
        await_all(
            file_intake.start_file_intake(
                stream_files(spark, str(landing_dir)), StreamSink(lake)
            )
        )

    with inject_crash(Lake, stop_in, after=True), pytest.raises(
        StreamingQueryException
    ):
        ingest_files(a=april_content, b=april_content, cut=may_content[:-1])
    ingest_files(c=april_content, d=may_content)

    monthly_summary_df = file_intake.summarize_staged_by_month(
        lake.read(file_intake.STAGED_ARRIVALS)
    )
    assert collect_sorted_rows(monthly_summary_df) == [
        (2016, 4, 3, 1, 1),
        (2016, 5, 1, 1, 1),
    ]
    assert collect_sorted_rows(
        lake.read(file_intake.INGESTED_FILES).dropna(), "file_name"
    ) == [("cut",)]


@pytest.mark.parametrize("tables", ["sample_root", "empty_root"])
def test_file_replay_matches_batch_read_of_deduplicated_files(spark, request, tables):
    root = request.getfixturevalue(tables)
    distinct_files_df = source_file_audit(spark, root).filter(
        "source_name = 'arrival_files' AND copy_of IS NULL"
    )
    records_df = read_arrival_files(spark, root).join(
        distinct_files_df, "file_id", "left_semi"
    )
    expected_df = file_intake.summarize_staged_by_month(
        cast_arrivals(records_df, "file_id")
    )
    assert collect_sorted_rows(
        file_intake.stream_arrival_file_intake(spark, root)
    ) == collect_sorted_rows(expected_df)
