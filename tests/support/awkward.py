"""Generate synthetic raw tables with boundary values, nulls, duplicates and conflicting records."""

import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

from tests.support.records import (
    APRIL_1,
    CODE_BOOK,
    make_arrival,
    make_article,
    make_code_book,
    make_case_report,
    city,
    opening,
    make_revision,
    write_sources,
)

# U+FF5E sorts before U+1F600 by code point, but after it in UTF-16.
_EDGE_CASE_TEXT = [None, "", " ", "～", "\U0001f600", "é"]
_EDGE_CASE_NUMBERS = [
    None,
    nan,
    inf,
    -inf,
    -0.5,
    2.0**31,
    2.0**31 - 0.5,
    -(2.0**31) - 0.5,
]
_EDGE_CASE_IDS = [
    None,
    nan,
    inf,
    2.0**63,
    -(2.0**63),
    2.0**53,
    1e7,
    5e9,
    -0.5,
    0.0,
    6.9,
    -7.0,
]
_EDGE_CASE_SAS_DATES = [
    None,
    nan,
    inf,
    -0.5,
    -715509.0,
    -715509.5,
    2936549.9,
    2936550.0,
    -137770.0,
]
_EDGE_CASE_COUNTS = [
    None,
    "",
    "n/a",
    "1,200",
    " 30000 ",
    "29999.9",
    "+30000",
    "-5",
    "12.",
    "2147483648",
]
_EDGE_CASE_AGES = [
    None,
    "",
    "29.4",
    "29.5",
    "31.4",
    "31.5",
    "60.4",
    " 30 ",
    "3e1",
    "NaN",
    "9" * 50,
    "30\n",
]
_EDGE_CASE_DATES = [
    *[
        None,
        "",
        "2016",
        "2016-04",
        "2016 Apr 1",
        " 2016-04-01",
        "2016-02-30",
        "0000-01-01",
    ],
    *[
        "2016-4-1",
        "2016-04-02 junk",
        "2016-04-011",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ],
]
_DAYS_FROM_APRIL_1 = [
    0,
    0,
    0,
    1,
    1,
    1,
    2,
    6,
    7,
    -1,
    28,
    30,
    31,
    -91,
    -92,
    182,
    198,
    250,
    274,
    275,
]
_RECEIPT_DELAY_HOURS = [0, 5, 5, 30, 31, 55, 71.999, 72, 79, -0.001, -2400, 2000, 4400]


def write_edge_case_sources(output_dir: Path, seed: int = 7) -> str:
    """Write the raw source tables and return their directory."""
    rng = random.Random(seed)

    def sample_value(typical_values: list, edge_cases: list) -> object:
        return rng.choice(edge_cases if rng.random() < 0.15 else typical_values)

    def generate_received_at(days: int) -> datetime:
        return datetime(2016, 4, 1) + timedelta(
            days, hours=rng.choice(_RECEIPT_DELAY_HOURS)
        )

    def generate_arrival() -> dict:
        days = rng.choice(_DAYS_FROM_APRIL_1)
        return make_arrival(
            sample_value(range(1, 700), _EDGE_CASE_IDS),
            i94yr=sample_value([2016], [2015, *_EDGE_CASE_NUMBERS[:3]]),
            i94mon=sample_value([4, 4, 4, 4.5, 5], [13, -1, *_EDGE_CASE_NUMBERS[:2]]),
            i94cit=sample_value([101, 582, 103, 104], _EDGE_CASE_NUMBERS),
            i94visa=sample_value([1, 2, 3], [4, *_EDGE_CASE_NUMBERS]),
            i94port=sample_value(
                ["ALC", "ALC", "MOB", "PHO", "OHR"],
                ["XXX", "alc", "ALC ", *_EDGE_CASE_TEXT],
            ),
            arrdate=sample_value(
                [APRIL_1 + days, APRIL_1 + days + 0.75], _EDGE_CASE_SAS_DATES
            ),
            depdate=sample_value(
                [APRIL_1 + days + n for n in (-1, 0, 1, 9, 365, 366)],
                _EDGE_CASE_SAS_DATES,
            ),
            i94mode=sample_value([1, 1, 1, 2, 3, 9], [0, *_EDGE_CASE_NUMBERS]),
            i94addr=sample_value(["AK", "AL", "AZ"], ["ak", "FIELD", *_EDGE_CASE_TEXT]),
            airline=sample_value(["OS", "LH"], _EDGE_CASE_TEXT),
            fltno=sample_value(
                ["93", "00093", "930"], ["000", "0", "LAND", *_EDGE_CASE_TEXT]
            ),
            biryear=sample_value(
                [1950, 1980.5, 2016, 1906], [1905, 2017, *_EDGE_CASE_NUMBERS]
            ),
            gender=sample_value(["M", "F"], ["m", *_EDGE_CASE_TEXT]),
            visatype=sample_value(["B1", "B2"], _EDGE_CASE_TEXT),
            received_at=generate_received_at(days),
        )

    def generate_article() -> dict:
        days = rng.choice(_DAYS_FROM_APRIL_1)
        urls = [
            f"https://example.org/{rng.randrange(250)}" for _ in range(rng.randrange(3))
        ]
        return make_article(
            sample_value(
                [f"a{number}" for number in range(90)], ["A1", "a1 ", *_EDGE_CASE_TEXT]
            ),
            source_x=sample_value(
                ["one", "two", "one; two"], ["one;one", " ; ", "One", *_EDGE_CASE_TEXT]
            ),
            title=sample_value(
                ["post-covid", "COVID-19", "Flu"], ["x\ncovid", *_EDGE_CASE_TEXT]
            ),
            abstract=sample_value(
                ["It's a co-op, a CO-OP", "Über 9 Äpfel\nüber_all ²"], _EDGE_CASE_TEXT
            ),
            publish_time=rng.choice(
                [str(date(2016, 4, 1) + timedelta(days))] * 28 + _EDGE_CASE_DATES
            ),
            authors=sample_value(["Writer, A"], _EDGE_CASE_TEXT),
            url=sample_value([" ; ".join(urls)], [None, ";"]),
            received_at=generate_received_at(days),
        )

    def generate_city_fields() -> dict:
        return {
            "city": sample_value(["Alcan", "Nome", "Mobile"], ["alcan", None, ""]),
            "state_code": sample_value(["AK", "AL"], ["FIELD", "ak", None]),
            "median_age": rng.choice(["30.2"] * 6 + _EDGE_CASE_AGES),
            "total_population": rng.choice(["100000"] * 6 + _EDGE_CASE_COUNTS),
        }

    def generate_case_report(report_id: int) -> dict:
        return make_case_report(
            report_id,
            sample_value(range(50), [None, -1]),
            state_code=sample_value(["AK", "AL", "AZ"], ["ak", *_EDGE_CASE_TEXT]),
            origin_code=sample_value([101, 582, 103], [None, -7, 2**40]),
            population=sample_value([1000, 70_000], [None, 0, -1]),
            week_start=date(2016, 3, 28) + timedelta(weeks=rng.randrange(-1, 6)),
            received_at=generate_received_at(7),
        )

    def generate_open_event() -> dict:
        return opening(
            sample_value(range(1, 700), [None, 6, 6, 6]),
            sample_value(
                [f"a{number}" for number in range(90)], ["A1", *_EDGE_CASE_TEXT]
            ),
            action=rng.choice(["open", "click", "Click", None]),
            received_at=generate_received_at(0),
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 10)

    cities = [
        city(
            **generate_city_fields(),
            race_count=sample_value(["40000"], _EDGE_CASE_COUNTS),
        )
        for _ in range(40)
    ]
    effective_dates = [date(2016, 1, 4), date(2016, 1, 11)]
    return write_sources(
        output_dir,
        arrivals=with_duplicates([generate_arrival() for _ in range(1500)]),
        articles=with_duplicates(
            [generate_article() for _ in range(130)] + [make_article(None, source_x="")]
        ),
        city_demographics=with_duplicates(cities),
        demographic_revisions=[
            make_revision(
                number,
                **generate_city_fields(),
                effective_on=rng.choice(effective_dates),
            )
            for number in range(25)
        ],
        code_books=[
            make_code_book(
                9, date(2016, 1, 1), CODE_BOOK.replace("ALCAN, AK", "OLD ALCAN, AL")
            ),
            make_code_book(
                5, date(2016, 4, 3), "value i94prtl\n 'ALC' = 'NEVER CLOSED, AK'\n"
            ),
            make_code_book(1, date(2016, 4, 7), CODE_BOOK.replace("'PHO'", "'PHX'")),
            make_code_book(
                3, date(2016, 4, 7), CODE_BOOK.replace("\n", "\r\n").replace("  ", "\t")
            ),
        ],
        state_cases=map(generate_case_report, range(60)),
        origin_cases=map(generate_case_report, range(60)),
        local_articles=with_duplicates(
            [generate_article() | {"title": "covid in Nome"} for _ in range(20)]
        ),
        article_opens=with_duplicates([generate_open_event() for _ in range(5000)]),
    )
