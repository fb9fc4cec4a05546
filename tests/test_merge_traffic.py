"""Tests that merges shuffle only keys and records with multiple versions, not every row."""

import random
from datetime import date, datetime

import pytest

from landfall.model.tables import ARRIVAL_ID
from landfall.model.versions import CURRENT_ARRIVALS, get_arrival_versions
from landfall.operators import joins
from landfall.plans.build import build_star
from landfall.plans.corrections import arrival_corrections_merge
from landfall.plans.incremental import refresh_lake
from landfall.storage.lake import Lake
from landfall.storage.upserts import compact, upsert_newest
from landfall.streaming.presence import stream_visitors_present
from landfall.streaming.updates import stream_arrival_updates
from tests.support.compare import collect_sorted_rows
from tests.support.faults import SimulatedCrash, inject_crash
from tests.support.records import (
    APRIL_1,
    make_arrival,
    make_raw_df,
    make_raw_star,
    write_sources,
)
from tests.support.traffic import measure_shuffle_bytes

RECORDS, RECORD_BYTES = 600, 8_000
TOTAL_BYTES = RECORDS * RECORD_BYTES


def version(key, month, **fields):
    """Build an arrival dated after the fact's date range, since the fact shuffles its own rows."""
    received_at = datetime(2016, month, 9)
    return make_arrival(
        key, i94mon=month, arrdate=APRIL_1 + 5, received_at=received_at, **fields
    )


def make_wide_arrivals():
    # Use long random flight numbers so that any full-row shuffle stands out in the metrics.
    rng = random.Random(1)
    records = [
        version(key, key % 11 + 1, fltno=rng.randbytes(RECORD_BYTES // 2).hex())
        for key in range(RECORDS)
    ]
    return records + [version(key, 12, i94addr=None) for key in range(11)]


def expected_latest_months():
    return [(key, 12 if key < 11 else key % 11 + 1) for key in range(RECORDS)]


def run_on_wide_arrivals(spark, source_dir, job, *columns):
    root = write_sources(source_dir, arrivals=make_wide_arrivals())
    rows = []
    return rows, measure_shuffle_bytes(
        spark, lambda: rows.extend(collect_sorted_rows(job(spark, root), *columns))
    )


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)


def test_refresh_shuffles_only_arrivals_with_multiple_versions(spark, lake):
    build_star(make_raw_star(spark, arrivals=[make_arrival(20)]), lake)

    def read_delivery(name):
        return make_raw_df(
            spark, name, make_wide_arrivals() if name == "arrivals" else []
        )

    assert (
        0
        < measure_shuffle_bytes(spark, lambda: refresh_lake(lake, read_delivery))
        < TOTAL_BYTES / 5
    )
    assert (
        collect_sorted_rows(lake.read(CURRENT_ARRIVALS), ARRIVAL_ID, "imm_month")
        == expected_latest_months()
    )


def test_saturated_filter_and_interrupted_compaction_keep_one_version_per_key(
    spark, lake, monkeypatch
):
    def read_stored_rows():
        return collect_sorted_rows(lake.read(CURRENT_ARRIVALS), ARRIVAL_ID, "imm_month")

    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    deliveries = {1: range(40), 3: range(30, 70), 5: range(60, 100), 4: range(50, 65)}
    for month, keys in deliveries.items():
        raw_df = make_raw_df(
            spark, "arrivals", [version(key, month) for key in (*keys, keys[-1])]
        )
        upsert_newest(lake, CURRENT_ARRIVALS, get_arrival_versions(raw_df))
    latest_month_by_key = {
        key: month for month in sorted(deliveries) for key in deliveries[month]
    }
    assert read_stored_rows() == sorted(latest_month_by_key.items())
    with inject_crash(Lake, "_copy_in"), pytest.raises(SimulatedCrash):
        compact(lake, CURRENT_ARRIVALS)
    assert read_stored_rows() == sorted(latest_month_by_key.items())
    compact(lake, CURRENT_ARRIVALS)
    assert read_stored_rows() == sorted(latest_month_by_key.items())


def test_initial_load_and_merge_avoid_shuffling_most_rows(spark, tmp_path):
    columns = ARRIVAL_ID, "imm_month", "merge_action"
    rows, shuffle_bytes = run_on_wide_arrivals(
        spark, tmp_path, arrival_corrections_merge, *columns
    )
    assert rows == [
        (
            key,
            month,
            "updated" if key < 9 else "inserted" if month >= 10 else "unchanged",
        )
        for key, month in expected_latest_months()
    ]
    assert 0 < shuffle_bytes < TOTAL_BYTES / 2


def test_streaming_updates_shuffle_only_arrivals_with_multiple_versions(
    spark, tmp_path
):
    columns = ARRIVAL_ID, "imm_month"
    rows, shuffle_bytes = run_on_wide_arrivals(
        spark, tmp_path, stream_arrival_updates, *columns
    )
    assert rows == expected_latest_months()
    assert 0 < shuffle_bytes < TOTAL_BYTES / 5


def test_visitor_count_shuffles_only_arrivals_with_multiple_versions(spark, tmp_path):
    rows, shuffle_bytes = run_on_wide_arrivals(spark, tmp_path, stream_visitors_present)
    assert rows == [("AK", date(2016, 4, day), RECORDS - 11) for day in range(6, 12)]
    assert 0 < shuffle_bytes < TOTAL_BYTES / 5
