"""Tests that table maintenance jobs are idempotent, order-independent and safe to retry."""

from datetime import date, datetime

import pytest

from landfall.model.tables import DEMOGRAPHICS, NOTIFICATIONS, PERSONAL
from landfall.model.versions import CURRENT_ARRIVALS, CURRENT_PERSONAL
from landfall.plans.city_revisions import UNMATCHED_REVISIONS, merge_revisions
from landfall.plans.corrections import merge_delivery
from landfall.plans.daily_run import DAILY_OUTBOX, run_daily
from landfall.plans.dimensions import store_dimensions
from landfall.plans.facts import backfill, store_fact
from landfall.plans.label_refresh import CURRENT_LABELS, LABEL_CHANGES, refresh_labels
from landfall.plans.monthly_load import MONTHLY_ARRIVALS, load_months
from landfall.plans.personal_refresh import REFRESH_LOG, refresh_personal
from landfall.storage.lake import Lake
from tests.support.compare import collect_sorted_rows
from tests.support.faults import SimulatedCrash, inject_crash
from tests.support.records import (
    APRIL_1,
    make_arrival,
    make_article,
    make_code_book,
    city,
    make_raw_df,
    make_revision,
    make_raw_star,
)

MAY = datetime(2016, 5, 9)
JUNE = datetime(2016, 6, 9)


def test_load_months_overwrites_only_requested_partitions(spark, lake):
    first_batch = [make_arrival(1, i94mon=month) for month in (3, 4, 5, None)]
    load_months(make_raw_df(spark, "arrivals", first_batch), lake)
    second_batch = [make_arrival(2, i94mon=month) for month in (3, 4.5, None)]
    load_months(
        make_raw_df(spark, "arrivals", second_batch),
        lake,
        [(2016, 4), (2016, 5), (2016, None)],
    )
    stored = collect_sorted_rows(
        lake.read(MONTHLY_ARRIVALS), "imm_month", "imm_main_cic_id"
    )
    assert stored == [(None, 2), (3, 1), (4, 2)]


def test_merge_moves_corrected_record_across_partitions_and_is_idempotent(spark, lake):
    initial_rows = [
        make_arrival(1, i94mon=3),
        make_arrival(2),
        make_arrival(3, received_at=JUNE),
    ]
    merge_delivery(make_raw_df(spark, "arrivals", initial_rows), lake)
    changes = {1: {"i94mon": 5}, 2: {}, 3: {"i94mon": 1}, 4: {}, None: {}}
    rows = [
        make_arrival(key, received_at=MAY, **change) for key, change in changes.items()
    ]
    delivery_df = make_raw_df(spark, "arrivals", rows)

    assert collect_sorted_rows(merge_delivery(delivery_df, lake)) == [
        (1, "updated"),
        (4, "inserted"),
    ]
    assert collect_sorted_rows(merge_delivery(delivery_df, lake)) == []
    stored = collect_sorted_rows(
        lake.read(CURRENT_ARRIVALS), "imm_main_cic_id", "imm_month", "received_at"
    )
    assert stored == [(1, 5, MAY), (2, 4, MAY), (3, 4, JUNE), (4, 4, MAY)]


def test_interrupted_merge_loses_no_rows_and_completes_on_retry(spark, lake):
    merge_delivery(
        make_raw_df(spark, "arrivals", [make_arrival(1), make_arrival(2)]), lake
    )
    delivery_df = make_raw_df(
        spark, "arrivals", [make_arrival(1, i94mon=5, received_at=MAY)]
    )
    with inject_crash(Lake, "replace_partitions"), pytest.raises(SimulatedCrash):
        merge_delivery(delivery_df, lake)
    assert lake.read(CURRENT_ARRIVALS).count() == 2
    merge_delivery(delivery_df, lake)
    parquet_df = spark.read.parquet(lake.path(CURRENT_ARRIVALS).uri)
    assert collect_sorted_rows(parquet_df, "imm_main_cic_id", "imm_month") == [
        (1, 5),
        (2, 4),
    ]


def test_refresh_personal_applies_and_logs_changes_by_month(spark, lake):
    april = [make_arrival(1, biryear=1950), make_arrival(2, gender=None)]
    june = [make_arrival(key, gender=None, received_at=JUNE) for key in (1, 2, 3)]
    for rows in (april, april + june, june, april):
        refresh_personal(make_raw_df(spark, "arrivals", rows), lake)
    expected_log = [(date(2016, 4, 1), 2, 0, 0, 2), (date(2016, 6, 1), 1, 1, 1, 3)]
    assert collect_sorted_rows(lake.read(REFRESH_LOG)) == expected_log
    assert collect_sorted_rows(lake.read(PERSONAL)) == [
        (f"{n}.0", 1980, None, "B2") for n in (1, 2, 3)
    ]


def test_refresh_split_mid_month_matches_single_refresh(spark, lake):
    early = datetime(2016, 5, 1, 6)
    late = datetime(2016, 5, 30)
    deliveries = [
        [
            make_arrival(1),
            make_arrival(1, biryear=1950, received_at=early),
            make_arrival(2, received_at=early),
        ],
        [make_arrival(key, received_at=late) for key in (1, 2, 3)]
        + [make_arrival(4, received_at=JUNE)],
    ]
    for rows in deliveries:
        refresh_personal(make_raw_df(spark, "arrivals", rows), lake)
    assert collect_sorted_rows(lake.read(REFRESH_LOG)) == [
        (date(2016, 4, 1), 1, 0, 0, 1),
        (date(2016, 5, 1), 2, 0, 1, 3),
        (date(2016, 6, 1), 1, 0, 0, 4),
    ]
    assert (
        collect_sorted_rows(lake.read(CURRENT_PERSONAL), "imm_person_birth_year")
        == [(1980,)] * 4
    )


def test_refresh_labels_keeps_latest_edition_and_logs_changes(spark, lake):
    code_books = [
        make_code_book(2, date(2015, 12, 1), "value f\n1 = 'a'\n2 = 'b'\n3 = 'c';"),
        make_code_book(
            1,
            date(2016, 1, 1),
            "value F\r\n\t1='a  ' /* same */\r\n2 = 'B'\r\n4 = 'd';",
        ),
    ]
    refresh_labels(make_raw_df(spark, "code_books", code_books), lake)
    assert collect_sorted_rows(lake.read(CURRENT_LABELS), "code", "label") == [
        ("1", "a"),
        ("2", "B"),
        ("4", "d"),
    ]
    assert collect_sorted_rows(lake.read(LABEL_CHANGES).filter("edition_id = 1")) == [
        (1, "f", "2", "relabelled", "b", "B"),
        (1, "f", "3", "removed", "c", None),
        (1, "f", "4", "added", None, "d"),
    ]


def test_merge_revisions_preserves_keys_and_reports_unmatched_cities(spark, lake):
    cities = [city(), city(total_population=None)]
    store_dimensions(
        make_raw_star(spark, city_demographics=cities), lake, [DEMOGRAPHICS]
    )
    original_keys = collect_sorted_rows(lake.read(DEMOGRAPHICS), "cidemo_id")
    revisions = [
        make_revision(1, median_age="40", total_population="7"),
        make_revision(2, median_age="41", total_population="n/a"),
        make_revision(3, median_age="9", effective_on=date(2015, 1, 1)),
        make_revision(4, city="Atlantis", median_age="9"),
        make_revision(5, state_code=None, median_age="9"),
    ]
    for batch in (revisions[:2], revisions[2:]):
        merge_revisions(make_raw_df(spark, "demographic_revisions", batch), lake)
    stored_df = lake.read(DEMOGRAPHICS)
    assert (
        collect_sorted_rows(stored_df, "cidemo_median_age", "cidemo_total_population")
        == [(41.0, 7)] * 2
    )
    assert collect_sorted_rows(stored_df, "cidemo_id") == original_keys
    assert collect_sorted_rows(lake.read(UNMATCHED_REVISIONS), "revision_id") == [
        (4,),
        (5,),
    ]


def test_backfill_clears_stale_partitions_and_preserves_days_outside_range(spark, lake):
    articles = [
        make_article(f"a{day}", publish_time=f"2016-04-0{day}") for day in (1, 2, 3)
    ]
    initial_arrivals = [make_arrival(1), make_arrival(2, arrdate=APRIL_1 + 1)]
    store_fact(make_raw_star(spark, arrivals=initial_arrivals, articles=articles), lake)
    updated_star = make_raw_star(
        spark,
        arrivals=[make_arrival(9), make_arrival(2, arrdate=APRIL_1 + 2)],
        articles=articles,
    )
    for _ in range(2):
        backfill(updated_star, lake, date(2016, 4, 2), date(2016, 4, 7))
        stored = collect_sorted_rows(
            lake.read(NOTIFICATIONS), "imm_main_cic_id", "news_cord_uid"
        )
        assert stored == [(1, "a1"), (2, "a3")]


def test_daily_run_sends_late_records_once_without_retractions(spark, lake):
    late_received_at = datetime(2016, 4, 2, 7)
    arrivals = [
        make_arrival(1),
        make_arrival(1, i94mon=3, received_at=late_received_at),
        make_arrival(2, received_at=late_received_at),
    ]
    star = make_raw_star(spark, arrivals=arrivals, articles=[make_article(None)])
    april_2 = date(2016, 4, 2)
    april_3 = date(2016, 4, 3)
    with inject_crash(Lake, "append", after=True), pytest.raises(SimulatedCrash):
        run_daily(star, lake, april_2)
    for run_date in (april_2, april_3, april_3):
        run_daily(star, lake, run_date)
    assert collect_sorted_rows(
        lake.read(DAILY_OUTBOX), "imm_main_cic_id", "run_date"
    ) == [(1, april_2), (2, april_3)]
