"""Boundary-value tests for column conversion functions."""

from datetime import date
from math import inf, nan

import pytest
from pyspark.sql.functions import explode, lit

from landfall.functions.dates import leading_date, sas_date
from landfall.functions.numbers import (
    parse_code,
    parse_float,
    parse_int,
    to_bigint,
    to_int,
)
from landfall.functions.text import list_items, without_leading_zeros, words
from landfall.model.dimensions import person_key

CASES = {
    "to_int": (
        to_int,
        "double",
        {1.9: 1, -1.9: -1, 2**31 - 0.5: 2**31 - 1, -(2**31) - 0.5: -(2**31)},
        [2.0**31, -(2.0**31) - 1, nan, inf],
    ),
    "to_bigint": (
        to_bigint,
        "double",
        {5e9: 5 * 10**9, -(2.0**63): -(2**63)},
        [2.0**63, nan, -inf],
    ),
    "person_key": (
        lambda col_name: person_key(to_bigint(col_name)),
        "double",
        {6.0: "6.0", 1e7: "10000000.0", -0.5: "0.0"},
        [nan],
    ),
    "sas_date": (
        sas_date,
        "double",
        {
            20545.75: date(2016, 4, 1),
            -0.5: date(1959, 12, 31),
            -715509.0: date.min,
            2936549.9: date.max,
        },
        [-715509.1, 2936550.0, nan, 1e300],
    ),
    "leading_date": (
        leading_date,
        "string",
        dict.fromkeys(
            ["2020-04-01", "2020-4-1", "2020-04-01 junk", "2020-04-015"],
            date(2020, 4, 1),
        ),
        [
            "",
            "2020",
            "2020-04",
            "2020 Apr 1",
            "2020-02-30",
            " 2020-04-01",
            "0000-01-01",
            "٢٠٢٠-٠٤-٠١",
        ],
    ),
    "parse_int": (
        parse_int,
        "string",
        {
            "12": 12,
            " 12.7 ": 12,
            "-0.9": 0,
            "+007": 7,
            "0" * 30 + "1": 1,
            "2147483647.9": 2**31 - 1,
        },
        ["", "n/a", "1,200", "12.", ".5", "1e3", "12\n", "\t12", "2147483648"],
    ),
    "parse_float": (
        parse_float,
        "string",
        {" 30.5": 30.5, "-2": -2.0},
        ["NaN", "1e3", "9" * 40],
    ),
    "parse_code": (
        parse_code,
        "string",
        {"007": 7, "9999999": 9999999},
        ["", "-1", "12345678"],
    ),
    "words": (
        words,
        "string",
        {
            "It's A-1\nÜBER_ΟΔΟΣ x²": ["it", "s", "a", "1", "über", "οδος", "x"],
            "": [],
            "İ": ["i̇"],
        },
        [],
    ),
    "list_items": (
        list_items,
        "string",
        {" a; b ;;a;A": ["a", "b", "A"], " ; ": []},
        [],
    ),
    "without_leading_zeros": (
        without_leading_zeros,
        "string",
        {"00930": "930", "000": "0", "": "", " 01": " 01"},
        [],
    ),
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("function", "kind", "results", "rejected"), CASES.values(), ids=CASES
)
def test_conversion(spark, ansi, function, kind, results, rejected):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    inputs = [*results, *rejected, None]
    input_df = session.range(1).select(
        explode(lit(inputs).cast(f"array<{kind}>")).alias("value")
    )
    converted = [row[0] for row in input_df.select(function("value")).collect()]
    assert converted == [*results.values(), *[None] * len(rejected), None]
