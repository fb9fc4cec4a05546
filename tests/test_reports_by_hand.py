"""Boundary-case tests for reports, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta
from itertools import count
from math import nan

import pytest

from landfall.catalog import discover_entry_points
from tests.support.compare import collect_sorted_rows
from tests.support.records import (
    APRIL_1,
    CODE_BOOK,
    make_arrival,
    make_article,
    make_code_book,
    city,
    write_sources,
)


def day(offset):
    return date(2016, 4, 1) + timedelta(offset)


def make_arrival_on_day(offset, key, **overrides):
    return make_arrival(key, arrdate=APRIL_1 + offset, **overrides)


def news(offset, key, **overrides):
    return make_article(key, publish_time=str(day(offset)), **overrides)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, condition="true", **tables):
        return collect_sorted_rows(
            discover_entry_points()[name](
                spark, write_sources(tmp_path, **tables)
            ).filter(condition)
        )

    return run_report


def test_decodes_unknown_codes_to_null_and_origins_to_first_full_name(report):
    unknown_codes_arrival = make_arrival(
        2, i94port="OHR", i94addr="ak", i94mode=4, i94visa=None, i94cit=7
    )
    origin = "SOUTHLAND, and Not Reported"
    assert report(
        "arrivals_decoded",
        arrivals=[make_arrival(None, i94cit=582), unknown_codes_arrival],
    ) == [
        (None, day(0), "ALCAN", "ALASKA", "ALASKA", "Air", "Pleasure", origin),
        (2, day(0), "OHARE", None, None, None, None, None),
    ]


def test_code_book_edition_is_effective_from_issue_date(report):
    code_books = [
        make_code_book(1, day(0)),
        make_code_book(2, day(2)),
        make_code_book(3, day(2), CODE_BOOK.replace("'ALC'", "'NEW'")),
    ]
    arrivals = [make_arrival_on_day(offset, offset) for offset in (-1, 1, 2)]
    assert report("arrival_ports_as_of", arrivals=arrivals, code_books=code_books) == [
        (-1, day(-1), "ALC", None, None, None),
        (1, day(1), "ALC", 1, "ALCAN", "AK"),
        (2, day(2), "ALC", 3, None, None),
    ]


def test_rolling_window_spans_seven_calendar_days(report):
    arrivals = [
        make_arrival_on_day(0, 1),
        make_arrival_on_day(0, 2),
        make_arrival_on_day(6, 3),
        make_arrival_on_day(7, 4),
        make_arrival_on_day(7, 5, i94mode=4),
    ]
    assert report("spread_daily_counts", arrivals=arrivals) == [
        (day(0), "AK", 1, "ALASKA", "Air", 2, 2),
        (day(6), "AK", 1, "ALASKA", "Air", 1, 3),
        (day(7), "AK", 1, "ALASKA", "Air", 1, 2),
    ]


def test_state_flow_shares_exclude_unknown_addresses(report):
    addresses = ["AK", "AL", "AL", "AL", "al", None]
    arrivals = [
        make_arrival(key, i94addr=state, arrdate=None)
        for key, state in enumerate(addresses)
    ]
    flows = report("state_flows", arrivals=arrivals)
    assert flows == [("AK", "AK", 1, 0.25), ("AK", "AL", 3, 0.75)]


def test_presence_includes_departure_date_and_is_open_ended_without_one(report):
    arrivals = [
        make_arrival_on_day(0, 1, depdate=APRIL_1 + 1),
        make_arrival_on_day(-400, 2, depdate=None),
        make_arrival_on_day(1, 3, depdate=APRIL_1),
    ]
    condition = (
        "state_code = 'AK' AND calendar_day BETWEEN '2016-04-01' AND '2016-04-03'"
    )
    assert report("visitors_present_daily", condition, arrivals=arrivals) == [
        ("AK", day(0), 1, 0, 2),
        ("AK", day(1), 0, 1, 2),
        ("AK", day(2), 0, 0, 1),
    ]


def test_deduplicates_cities_by_max_population(report):
    cities = [
        city(),
        city(total_population="150000"),
        city("Nome", total_population="50000"),
    ]
    cities.append(city(None))
    arrivals = [
        make_arrival_on_day(0, 1),
        make_arrival_on_day(29, 2),
        make_arrival_on_day(30, 3, i94addr="WY"),
    ]
    actual = report(
        "arrivals_per_resident", arrivals=arrivals, city_demographics=cities
    )
    assert actual == [("AK", day(0), 2, 200_000, 1.0), ("WY", day(30), 1, None, None)]


def test_top_origins_breaks_ties_by_code_and_computes_shares_over_all_origins(report):
    arrivals = [
        make_arrival(key, i94cit=origin)
        for key, origin in enumerate([9, 9, 5, 4, 3, None])
    ]
    assert report("top_origins_per_port", arrivals=arrivals) == [
        ("ALC", day(0), 1, 9, 2, 0.4),
        ("ALC", day(0), 2, 3, 1, 0.2),
        ("ALC", day(0), 3, 4, 1, 0.2),
    ]


def test_surge_requires_28_days_of_history_and_threshold_is_inclusive(report):
    keys = count()
    daily_counts = {0: 25, 27: 3, 28: 3, 57: 3, 90: 2}
    arrivals = [
        make_arrival_on_day(offset, next(keys))
        for offset, num_arrivals in daily_counts.items()
        for _ in range(num_arrivals)
    ]
    assert report("port_surge_days", arrivals=arrivals) == [
        ("ALC", day(28), 3, 1.0, 3.0),
        ("ALC", day(57), 3, 0.0, None),
    ]


def test_flight_grouping_ignores_leading_zeros(report):
    arrivals = [
        make_arrival(1),
        make_arrival(2, fltno="93", i94addr="AL"),
        make_arrival(None),
    ]
    arrivals += [make_arrival(3, fltno="00", i94addr="x"), make_arrival(4, i94mode=2)]
    assert report("flight_companions", arrivals=arrivals) == [
        (1, "OS", "93", "ALC", day(0), 1, 2),
        (2, "OS", "93", "ALC", day(0), 1, 2),
        (3, "OS", "0", "ALC", day(0), 0, 0),
    ]


AUDIENCE_SOURCES = {
    "arrivals": [
        *(
            make_arrival_on_day(0, key, i94port=port)
            for key, port in enumerate(["ALC", "MOB", "OHR", "XXX"])
        ),
        *(
            make_arrival_on_day(0, None),
            make_arrival_on_day(0, 4, i94mon=None),
            make_arrival_on_day(1, 5),
            make_arrival_on_day(2, 6),
        ),
    ],
    "articles": [news(0, "b"), news(0, "B"), news(0, None), news(3, "unread")],
    "city_demographics": [city(), city(median_age="29.5"), city(median_age="31.5")],
}


def test_inbox_deduplicates_articles_regardless_of_month_and_city_rows(report):
    expected = [(key, day(0), "ALCAN", ["B", "b"], 2) for key in (0, 4)]
    assert report("traveller_inbox", **AUDIENCE_SOURCES) == expected


def test_notification_volume_multiplies_articles_by_city_rows(report):
    assert report("notification_volume_by_day", **AUDIENCE_SOURCES) == [
        (day(0), 5, 3, 2, 12),
        (day(1), 1, 0, 1, 0),
        (day(2), 1, 0, 1, 0),
    ]


def test_dropout_is_attributed_to_first_failed_condition(report):
    assert report("notification_dropout", **AUDIENCE_SOURCES) == [
        (1, "no_id", 1),
        (2, "other_month", 1),
        (3, "outside_window", 1),
        (4, "no_article", 1),
        (5, "unknown_port", 1),
        (6, "no_city_rows", 2),
        (7, "notified", 1),
    ]


def test_reach_counts_all_travellers_but_only_known_states(report):
    reached = [(key, day(0), 5, 2) for key in (None, "B", "b")]
    assert report("article_reach", **AUDIENCE_SOURCES) == [
        *reached,
        ("unread", day(3), 0, 0),
    ]


def test_latest_covid_article_has_unbounded_lookback_and_breaks_ties_by_id(report):
    articles = [
        news(-900, "b"),
        news(-900, "a"),
        news(0, "c", title="COVID"),
        news(1, "d"),
    ]
    arrivals = [
        make_arrival_on_day(offset, offset, i94addr="AL") for offset in (-901, 0, 1)
    ] + [make_arrival(9)]
    assert report("latest_covid_article", arrivals=arrivals, articles=articles) == [
        (-901, day(-901), "AK", "AL", None, None, None),
        (0, day(0), "AK", "AL", "a", "On covid", day(-900)),
        (1, day(1), "AK", "AL", "d", "On covid", day(1)),
    ]


def test_articles_during_stay_uses_inclusive_date_range(report):
    articles = [news(-1, "a"), news(0, "b", title=None), news(10, None), news(11, "c")]
    arrivals = [
        make_arrival_on_day(0, 1),
        make_arrival_on_day(5, 2, depdate=APRIL_1 + 5),
        make_arrival_on_day(11, 3),
        make_arrival_on_day(0, 4, depdate=None),
    ]
    assert report("articles_during_stay", arrivals=arrivals, articles=articles) == [
        (1, day(0), day(10), 2, 1, day(10)),
        (2, day(5), day(5), 0, 0, None),
    ]


def test_counts_article_once_per_publisher(report):
    articles = [
        news(0, "a", source_x="one; two ;one"),
        news(29, "b", source_x="one", title="COVID-19"),
        news(30, "c", source_x=" ; ", title=None),
    ]
    assert report("news_monthly_trend", articles=articles) == [
        (day(0), "one", 2, 1, 2, 1.0),
        (day(0), "two", 1, 1, 1, 1.0),
        (day(30), None, 1, 0, 0, 0.0),
    ]


def test_tokenization_splits_on_hyphens_and_apostrophes(report):
    articles = [
        make_article("a", abstract="Über-all's ÜBER\n2"),
        make_article("b", abstract="über_2²"),
    ]
    assert report(
        "abstract_word_counts", articles=[*articles, make_article("c", title="Flu")]
    ) == [
        ("2", 2, 2),
        ("all", 1, 1),
        ("s", 1, 1),
        ("über", 3, 2),
    ]


def test_valid_age_range_is_0_to_110(report):
    travellers = [(2016, "M"), (2017, "m"), (1906, "F"), (1905, None)]
    arrivals = [
        make_arrival(key, biryear=birth_year, gender=gender)
        for key, (birth_year, gender) in enumerate(travellers)
    ]
    assert report("traveller_age_profile", arrivals=arrivals) == [
        ("AK", None, 0, 0, 2, 0.5),
        ("AK", 0, 1, 0, 0, 0.25),
        ("AK", 110, 0, 1, 0, 0.25),
    ]


def test_duplicate_keys_conflict_only_when_values_differ(report):
    duplicates = [make_arrival(1), make_arrival(1, received_at=datetime(2016, 5, 1))]
    arrivals = [
        *duplicates,
        make_arrival(2),
        make_arrival(2, gender=None),
        make_arrival(None),
        make_arrival(nan),
    ]
    other_sources = {"articles": [], "city_demographics": [city(), city(race=None)]}
    assert report("source_assessment", arrivals=arrivals, **other_sources) == [
        ("arrivals", 6, 4, 2, 2, 2, 1),
        ("articles", 0, 0, 0, 0, 0, 0),
        ("city_demographics", 2, 2, 1, 1, 0, 0),
    ]


def test_null_lookup_code_does_not_mask_orphan_keys(report):
    arrivals = [
        make_arrival(1),
        make_arrival(2, i94port="XXX"),
        make_arrival(3, i94cit=582, i94addr=None),
    ]
    assert report("check_foreign_keys", arrivals=arrivals) == [
        ("cidemo_state_code", 1, 0, 0, 0),
        ("imm_address", 3, 1, 0, 0),
        ("imm_cntyl", 3, 0, 2, 1),
        ("imm_model", 3, 0, 0, 0),
        ("imm_port", 3, 0, 1, 1),
        ("imm_visa", 3, 0, 0, 0),
        ("value_of_alias_imm_destination_city", 4, 0, 1, 1),
    ]


def test_revision_without_valid_date_has_null_label(report):
    revised = make_article("a", publish_time="2016", received_at=datetime(2016, 5, 1))
    articles = [
        make_article("a"),
        revised,
        make_article("b"),
        make_article("c", title="Flu"),
        make_article(None),
    ]
    actual = report("stream_news_updates", articles=articles)
    assert [(row[0], row[-1]) for row in actual] == [
        ("a", None),
        ("b", "Covid_News_Abstract_Null"),
        ("c", "Covid_News_Abstract"),
    ]


def test_receipt_delays_use_calendar_days_and_include_duplicates(report):
    delays = [0] * 10 + [1] * 9 + [40]
    arrivals = [
        make_arrival(1, received_at=datetime(2016, 4, 1) + timedelta(days))
        for days in delays
    ]
    assert report("arrival_receipt_delays", arrivals=arrivals) == [
        (day(0), 20, 0, 1, 40, 40)
    ]


def test_corrections_fill_clear_and_change_values(report):
    corrected = make_arrival(
        1, i94mon=5, airline=None, received_at=datetime(2016, 5, 1)
    )
    arrivals = [make_arrival(1, fltno=None), corrected, make_arrival(2)]
    condition = "filled + cleared + changed > 0"
    assert report("arrival_version_disagreements", condition, arrivals=arrivals) == [
        ("imm_airline", 0, 1, 0),
        ("imm_flight_no", 1, 0, 0),
        ("imm_month", 0, 0, 1),
    ]


def test_lists_only_codes_repairable_by_trimming_and_uppercasing(report):
    arrivals = [
        make_arrival(1, i94port=" alc", i94addr="ak"),
        make_arrival(2, i94port="zzz", i94addr="ak"),
    ]
    assert report("repairable_codes", arrivals=[*arrivals, make_arrival(3)]) == [
        ("imm_address", "ak", "AK", 2),
        ("imm_port", " alc", "ALC", 1),
    ]
