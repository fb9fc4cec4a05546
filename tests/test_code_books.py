"""Tests for code book parsing and the derived lookup tables."""

from datetime import date

import pytest

from landfall.model.labels import CodeBook, IncompleteCodeBookError
from landfall.model.tables import MODES, ORIGIN_NAMES, ORIGINS, PORTS, VISAS
from landfall.sources.code_books import parse_entries
from landfall.sources.files import load_code_books
from tests.support.compare import collect_sorted_rows
from tests.support.records import CODE_BOOK, make_code_book, make_raw_df, make_raw_star


def entries_of(spark, content):
    entries_df = parse_entries(
        make_raw_df(spark, "code_books", [make_code_book(content=content)])
    )
    return [entry[2:] for entry in collect_sorted_rows(entries_df)]


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (
            "VALUE\n$Fmt 1 = 'on the heading'\n' a '=' it''s;\tok '\r\n;",
            [("fmt", "a", "its;ok")],
        ),
        (
            "value f\n1 = 'a' /* ;\n 2 = 'b' */\n'='='/* c */';",
            [("f", "1", "a"), ("f", "=", "/* c */")],
        ),
        ("value f\ndon't mind me\n = 'no code'\n1 = bare\n2 = '';", [("f", "2", "")]),
        ("/* value f\n1 = 'a'; */ invalue g\n1 = 'a'; value h\n1 = 'no end;'", []),
    ],
)
def test_parses_entries_only_from_complete_blocks(spark, content, expected):
    assert entries_of(spark, content) == expected


def test_parses_large_block_without_truncation(spark):
    lines = "".join(f"{code} = 'label {code}'\n" for code in range(30_000))
    entries = entries_of(spark, f"value big\n{lines};")
    assert (len(entries), entries[-1]) == (30_000, ("big", "29999", "label 29999"))


def test_lookups_use_first_valid_entry(spark):
    star = make_raw_star(spark)
    assert collect_sorted_rows(star.dimension(PORTS)) == [
        ("ALC", "ALCAN", "AK"),
        ("MOB", "MOBILE /* OLD */", "AL"),
        ("OHR", "OHARE", "FIELD"),
        ("PHO", "PHOENIX; GATE=2", "AZ"),
    ]
    assert collect_sorted_rows(star.dimension(ORIGINS)) == [
        (None, "any"),
        (582, "and Not Reported"),
    ]
    assert collect_sorted_rows(star.dimension(MODES))[0] == (1.0, "Air")
    assert collect_sorted_rows(star.dimension(VISAS)) == [
        (1, "Business"),
        (2, "Pleasure"),
        (3, "Student"),
    ]
    assert collect_sorted_rows(star.dimension(ORIGIN_NAMES))[0] == (101, "NORTHLAND")


def test_raises_when_current_code_book_lacks_required_block(spark):
    incomplete_edition = make_code_book(
        2, date(2016, 2, 1), CODE_BOOK.replace("i94model", "renamed")
    )
    with pytest.raises(IncompleteCodeBookError, match="i94model"):
        CodeBook.current(
            make_raw_df(spark, "code_books", [make_code_book(3), incomplete_edition])
        )
    with pytest.raises(IncompleteCodeBookError):
        CodeBook.current(make_raw_df(spark, "code_books", []))


def test_parses_issue_date_from_file_name(spark, tmp_path):
    (tmp_path / "formats_2016_10.sas").write_text(
        CODE_BOOK.replace("ALCAN", "ÁLCAN"), "utf-8"
    )
    (tmp_path / "formats_2016_09.sas").write_text(CODE_BOOK, "utf-8")
    code_books_df = load_code_books(spark, str(tmp_path))
    assert collect_sorted_rows(code_books_df, "issued_on") == [
        (date(2016, 9, 1),),
        (date(2016, 10, 1),),
    ]
    assert collect_sorted_rows(CodeBook.current(code_books_df).lookup(PORTS))[0] == (
        "ALC",
        "ÁLCAN",
        "AK",
    )
