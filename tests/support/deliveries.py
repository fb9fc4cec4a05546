"""Write test source files in the formats and directory layout of an upstream delivery."""

import csv
from collections.abc import Iterable, Mapping
from pathlib import Path

from landfall.sources.tables import ARTICLE_FIELDS, DEMOGRAPHIC_HEADERS
from tests.support.records import APRIL_1, CODE_BOOK, make_arrival, make_article, city
from tests.support.sas_writer import build_sas_file

# Expected (row count, partition count) for each table built from these files.
EXPECTED_SIZES = {
    "df_immigration_personal": (5, 2),
    "immigration_main_information": (5, 3),
    "news_article_data": (3, 2),
    "us_cities_demographics_data": (4, 0),
    "imm_city_res_label": (2, 0),
    "imm_destination_city": (4, 0),
    "imm_travel_code": (4, 0),
    "imm_address": (4, 0),
    "imm_visa": (3, 0),
    "notification": (12, 1),
}


def write_delivered_files(root: Path) -> str:
    """Write sources with two travellers to notify, two same-day articles and three eligible city rows."""
    april_arrivals = [
        make_arrival(6),
        make_arrival(5e9),
        make_arrival(7, i94port="XXX"),
        make_arrival(None, i94mon=None),
    ]
    may_arrivals = [make_arrival(8, i94mon=5, arrdate=APRIL_1 + 30, biryear=None)]
    immigration_dir = root / "immigration_data"
    immigration_dir.mkdir(parents=True)
    (immigration_dir / "april.sas7bdat").write_bytes(build_sas_file(april_arrivals))
    (immigration_dir / "april_again.sas7bdat").write_bytes(
        build_sas_file(april_arrivals)
    )
    (immigration_dir / "may.sas7bdat").write_bytes(build_sas_file(may_arrivals))
    # Truncate the file to simulate a failed upload.
    (immigration_dir / "june.sas7bdat").write_bytes(
        build_sas_file([make_arrival(9)])[:-1]
    )
    (immigration_dir / "labels.SAS").write_text(CODE_BOOK, "utf-8")

    articles = [
        make_article("a1"),
        make_article("a2", abstract='"A",\nb'),
        make_article("a3", publish_time="2016"),
    ]
    headers = {name: name for name in ARTICLE_FIELDS}
    _write_csv(root / "news_data" / "metadata.csv", ",", headers, articles)
    _write_csv(root / "news_data" / "none.csv", ",", headers, [])
    _write_csv(root / "news_data" / "keyless.csv", ",", {"title": "title"}, articles)
    cities = [
        city(),
        city(race="Group B"),
        city("Nome"),
        city("Sitka"),
        city(race_count="n/a"),
    ]
    _write_csv(
        root / "usCitiesDemographics_data" / "cities.csv",
        ";",
        DEMOGRAPHIC_HEADERS,
        cities,
    )
    return str(root)


def _write_csv(
    path: Path, separator: str, headers: Mapping, rows: Iterable[Mapping]
) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, delimiter=separator)
        writer.writerow(headers.values())
        writer.writerows([row.get(name) for name in headers] for row in rows)
