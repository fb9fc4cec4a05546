"""Tests that merges and incremental refreshes are visible to readers of an existing lake."""

from datetime import date, datetime

import pytest

from landfall.model.star import open_star
from landfall.model.tables import DEMOGRAPHICS, NEWS, NOTIFICATIONS
from landfall.plans.build import build_star
from landfall.plans.incremental import refresh_lake, summarize_travellers
from landfall.plans.label_refresh import refresh_labels
from landfall.plans.personal_refresh import REFRESH_LOG, refresh_personal
from landfall.storage.lake import Lake
from tests.support.compare import collect_sorted_rows
from tests.support.faults import SimulatedCrash, inject_crash
from tests.support.records import (
    APRIL_1,
    CODE_BOOK,
    make_arrival,
    make_article,
    make_code_book,
    city,
    make_raw_df,
    make_revision,
    make_raw_star,
)

RECEIVED_IN_MAY = {"received_at": datetime(2016, 5, 9)}
INCREMENTAL_RECORDS = {
    "arrivals": [
        make_arrival(2, arrdate=APRIL_1 + 1, biryear=1990, **RECEIVED_IN_MAY),
        make_arrival(3, **RECEIVED_IN_MAY),
    ],
    "articles": [
        make_article("moved", publish_time="2016-04-02", **RECEIVED_IN_MAY),
        make_article(None, **RECEIVED_IN_MAY),
    ],
    "code_books": [
        make_code_book(2, date(2016, 5, 1), CODE_BOOK.replace("ALCAN", "NEW ALCAN"))
    ],
    "demographic_revisions": [make_revision(1, city="Nome", median_age="31")],
}


@pytest.fixture
def built(spark, lake):
    initial_star = make_raw_star(
        spark,
        arrivals=[make_arrival(1), make_arrival(2)],
        articles=[make_article("kept"), make_article("moved")],
        city_demographics=[city(), city("Nome", median_age="50")],
    )
    build_star(initial_star, lake)
    return lake


def test_interrupted_refresh_preserves_data_and_retry_updates_all_tables(spark, built):
    def read_updates(name):
        return make_raw_df(spark, name, INCREMENTAL_RECORDS[name])

    demographic_keys = collect_sorted_rows(built.read(DEMOGRAPHICS), "cidemo_id")
    with inject_crash(
        Lake, "_copy_in", lambda staged: staged.table == NEWS
    ), pytest.raises(SimulatedCrash):
        refresh_lake(built, read_updates)
    assert built.read(NEWS).count() == 2 and built.read(NOTIFICATIONS).count() == 4

    refresh_lake(built, read_updates)
    assert collect_sorted_rows(summarize_travellers(built)) == [
        (1, date(2016, 4, 1), 1980, "NEW ALCAN", 1, 2),
        (2, date(2016, 4, 2), 1990, "NEW ALCAN", 1, 2),
        (3, date(2016, 4, 1), 1980, "NEW ALCAN", 1, 2),
    ]
    assert (
        collect_sorted_rows(built.read(NOTIFICATIONS).select("cidemo_id").distinct())
        == demographic_keys
    )


def test_monthly_refreshes_update_existing_dimensions(spark, built):
    refresh_personal(
        make_raw_df(spark, "arrivals", INCREMENTAL_RECORDS["arrivals"]), built
    )
    refresh_labels(
        make_raw_df(spark, "code_books", INCREMENTAL_RECORDS["code_books"]), built
    )
    assert collect_sorted_rows(built.read(REFRESH_LOG)) == [
        (date(2016, 5, 1), 1, 1, 0, 3)
    ]
    star = open_star(spark, built.root.uri)
    actual = collect_sorted_rows(
        star.labels.with_port(star.travellers()), "imm_person_birth_year", "port_city"
    )
    assert actual == [(1980, "NEW ALCAN"), (1990, "NEW ALCAN")]
