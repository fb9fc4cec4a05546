"""Factories for raw records with default values, and helpers to write them as source tables.

All people, places and articles here are synthetic test data.
"""

from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from landfall.model.star import RawStar
from landfall.sources.tables import SOURCE_COLUMNS

APRIL_1 = 20545.0

CODE_BOOK = """\
/* Don't edit; the block value $i94prtl is named here on purpose. */
value i94cntyl
  101 = 'NORTHLAND'
  0582 = 'SOUTHLAND, and Not Reported'
  582 = 'SOUTHLAND, withdrawn'
  other = 'ELSEWHERE, any' ;
VALUE $i94prtl
  'ALC' = 'ALCAN, AK      '
  'MOB' = 'Closed post'
  'MOB' = 'MOBILE /* OLD */, AL' /* was 'MBL' = 'MOBILE, AL'; */
  'OHR' = 'O''HARE, FIELD, IL'
  'PHO' = 'PHOENIX; GATE=2, AZ'
  ---- later additions ----
  'XXX' = 'No code; a=b'
;
value i94model
  1 = 'Air'
  2 = 'Sea'
  3 = 'Land'
  9 = 'Not reported' ;
value i94addrl
  'AL'='ALABAMA'
  'AK'='ALASKA'
  'AZ'='ARIZONA'
  'WY'='WYOMING' ;
"""

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrival(cicid: float | None = 6, **overrides: object) -> dict:
    """Build an arrival record: by default, by air at Alcan, AK, on 2016-04-01 for ten days."""
    return {
        "cicid": cicid,
        "i94yr": 2016,
        "i94mon": 4,
        "i94cit": 101,
        "i94visa": 2,
        "i94port": "ALC",
        "arrdate": APRIL_1,
        "depdate": APRIL_1 + 10,
        "i94mode": 1,
        "i94addr": "AK",
        "airline": "OS",
        "fltno": "00093",
        "biryear": 1980,
        "gender": "F",
        "visatype": "B2",
        "received_at": datetime(2016, 4, 1, 12),
    } | overrides


def make_article(cord_uid: str | None = "a1", **overrides: object) -> dict:
    """Build an article record: by default, an outbreak article published on 2016-04-01."""
    return {
        "cord_uid": cord_uid,
        "source_x": "preprints",
        "title": "On covid",
        "license": "open",
        "abstract": "Some findings.",
        "publish_time": "2016-04-01",
        "authors": "Writer, A",
        "url": f"https://example.org/{cord_uid}",
        "received_at": datetime(2016, 4, 1, 12),
    } | overrides


def city(name: str | None = "Alcan", **overrides: object) -> dict:
    """Build a demographics record: by default, an Alaskan city eligible for notifications."""
    return {
        "city": name,
        "state_name": "Alaska",
        "median_age": "30.2",
        "total_population": "100000",
        "state_code": "AK",
        "race": "Group A",
        "race_count": "40000",
    } | overrides


def make_revision(revision_id: int, **overrides: object) -> dict:
    """Build a demographic revision record: by default, a no-op update for Alcan."""
    return {
        "revision_id": revision_id,
        "city": "Alcan",
        "state_code": "AK",
        "effective_on": date(2016, 1, 4),
        "received_at": datetime(2016, 1, 5),
    } | overrides


def make_code_book(
    edition_id: int = 1, issued_on: date = date(2016, 1, 1), content: str = CODE_BOOK
) -> dict:
    """Build a record for one code book edition."""
    file_name = f"formats_{edition_id}.sas"
    return {
        "edition_id": edition_id,
        "file_name": file_name,
        "issued_on": issued_on,
        "content": content,
    }


def make_case_report(
    report_id: int, new_cases: int | None, **overrides: object
) -> dict:
    """Build a case report for the week of 2016-04-01, for Alaska or an origin of 1,000 people."""
    return {
        "report_id": report_id,
        "state_code": "AK",
        "origin_code": 101,
        "population": 1000,
        "week_start": date(2016, 3, 28),
        "new_cases": new_cases,
        "received_at": datetime(2016, 4, 3, 20),
    } | overrides


def opening(cicid: int | None, cord_uid: str | None, **overrides: object) -> dict:
    """Build an article open event, received on 2016-04-02 by default."""
    defaults = {"open_id": 0, "action": "open", "received_at": datetime(2016, 4, 2)}
    return {"cicid": cicid, "cord_uid": cord_uid} | defaults | overrides


def make_delivery(file_id: int, content: str | bytes) -> dict:
    """Build a file delivery record. Higher file IDs get later `received_at` timestamps."""
    received_at = datetime(2016, 5, 1, file_id)
    return {
        "file_id": file_id,
        "file_name": f"f{file_id}",
        "received_at": received_at,
        "content": content,
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Convert records to an Arrow table with the named raw table's schema."""
    schema = pa.schema(
        [(c, _ARROW_TYPES[dtype]) for c, dtype in SOURCE_COLUMNS[name].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_raw_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Convert records to a DataFrame with the named raw table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_raw_star(spark: SparkSession, **tables: Iterable[dict]) -> RawStar:
    """Build a RawStar from the given raw tables, with one default row per omitted core table."""
    dfs = {
        name: make_raw_df(spark, name, rows)
        for name, rows in (_make_default_tables() | tables).items()
    }
    return RawStar(dfs.__getitem__)


def write_sources(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the given raw tables as Parquet, with one default row per omitted core table."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in (_make_default_tables() | tables).items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def _make_default_tables() -> dict[str, list[dict]]:
    return {
        "arrivals": [make_arrival()],
        "articles": [make_article()],
        "city_demographics": [city()],
        "code_books": [make_code_book()],
    }
