"""Tests for delimited file parsing, using Python's csv module as the reference."""

import csv
import io
import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from landfall.sources.delimited import DelimitedFormat
from landfall.sources.deliveries import (
    ARTICLE_FORMAT,
    DEMOGRAPHICS_FORMAT,
    read_article_files,
    read_demographics_files,
)
from landfall.sources.files import load_files
from landfall.sources.text_ranges import read_record_splits
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.records import make_delivery, make_raw_df

FORMAT = DelimitedFormat(",", {"id": "Id", "text": "Long-Text"}, "Id")

# Maps synthetic file content, often deliberately malformed, to its expected records.
CASES = {
    'id,long-text\n1,"a,""b""\r\nc"\r\n\r\n\n2, d \\\n': [
        ("1", 'a,"b"\r\nc'),
        ("2", " d \\"),
    ],
    'other,"LONG-TEXT",ID\nx,y,1,surplus\nx\n': [("1", "y"), (None, None)],
    '\n\nid\n""\n \n': [(None, None), (" ", None)],
    'id,long-text\n,""\n1,5" disk\n2,""""': [
        (None, None),
        ("1", '5" disk'),
        ("2", '"'),
    ],
    'id,long-text\n1,"never\n2,closed\n': [("1", "never\n2,closed\n")],
    "\N{BYTE ORDER MARK}id,long-text\n1,a\rb\N{LINE SEPARATOR}": [
        ("1", "a\rb\N{LINE SEPARATOR}")
    ],
    "id,long-text": [],
    "long-text\nthe header lacks its key\n": None,
    "": None,
}


def make_article_files_df(spark, contents):
    return make_raw_df(
        spark, "article_files", [make_delivery(*file) for file in enumerate(contents)]
    )


def test_parses_quotes_line_endings_and_headers(spark):
    files_df = make_article_files_df(spark, CASES)
    expected = [
        (file_id, *record)
        for file_id, records in enumerate(CASES.values())
        for record in records or []
    ]
    assert_same_rows(FORMAT.read(files_df).collect(), expected)
    counts = [
        count
        for _, count in collect_sorted_rows(
            FORMAT.inspect(files_df), "file_id", "record_count"
        )
    ]
    assert counts == [
        None if records is None else len(records) for records in CASES.values()
    ]


@pytest.mark.parametrize("range_bytes", [1, 7, 2**20])
def test_split_reads_match_whole_file_reads_for_any_split_size(
    spark, tmp_path, range_bytes
):
    rng = random.Random(range_bytes)
    fuzz_cases = [
        "id,long-text\n" + "".join(rng.choices('a,""\n\n\ré', k=60)) for _ in range(25)
    ]
    for i, text in enumerate([*CASES, *fuzz_cases]):
        (tmp_path / f"{i} %20.csv").write_bytes(text.encode())
    paths_df = load_files(spark, str(tmp_path))
    file_format = replace(FORMAT, range_bytes=range_bytes)
    contents_df = spark.read.format("binaryFile").load(str(tmp_path))
    contents_df = contents_df.selectExpr("xxhash64(path) AS file_id", "content")
    assert collect_sorted_rows(file_format.read(paths_df)) == collect_sorted_rows(
        file_format.read(contents_df)
    )
    audit_cols = "file_id", "record_count", "problem"
    assert collect_sorted_rows(
        file_format.inspect(paths_df), *audit_cols
    ) == collect_sorted_rows(file_format.inspect(contents_df), *audit_cols)


def test_large_file_splits_stay_close_to_range_bytes(spark, tmp_path):
    (tmp_path / "large.csv").write_text("id,long-text\n" + '1,"two\nlines"\n' * 50_000)
    splits_df = read_record_splits(
        load_files(spark, str(tmp_path)), ",", range_bytes=10_000
    )
    assert splits_df.selectExpr("max(length(content))").first()[0] < 10_100


def test_arbitrary_text_round_trips(spark, tmp_path):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices('a,;"\\ \n\r\té😀', k=rng.randint(1, 9)))
        for _ in range(3_000)
    ]
    records = [(str(i), text) for i, text in enumerate([*texts, '"long",\n' * 200_000])]
    with open(tmp_path / "any.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("id", "long-text"), *records])
    actual_df = FORMAT.read(load_files(spark, str(tmp_path))).drop("file_id")
    assert_same_rows(actual_df.collect(), records)


@pytest.mark.parametrize(
    ("table", "layout", "read"),
    [
        ("article_files", ARTICLE_FORMAT, read_article_files),
        ("demographics_files", DEMOGRAPHICS_FORMAT, read_demographics_files),
    ],
)
def test_source_readers_match_python_csv_reader(
    spark, sample_root, table, layout, read
):
    expected = []
    for file in pq.read_table(f"{sample_root}/{table}.parquet").to_pylist():
        reader = csv.DictReader(
            io.StringIO(file["content"], newline=""), delimiter=layout.separator
        )
        reader.fieldnames = [name.lower() for name in reader.fieldnames]
        for record in reader:
            fields = [
                record.get(header.lower()) or None for header in layout.headers.values()
            ]
            expected.append((file["file_id"], *fields))
    assert expected
    assert_same_rows(read(spark, sample_root).collect(), expected)
