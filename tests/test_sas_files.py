"""Test that SAS files round-trip correctly and corrupt files yield no records."""

import io
import random
import struct

import pandas as pd
import pyarrow.parquet as pq
import pytest

from landfall.sources.deliveries import read_arrival_files
from landfall.sources.files import load_files
from landfall.sources.sas import inspect_sas, scan_sas
from landfall.sources.tables import ARRIVAL_FIELDS
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.records import (
    make_arrival,
    make_delivery,
    make_raw_df,
    write_sources,
)
from tests.support.sas_writer import PAGE_BYTES, build_sas_file

RECORDS = [make_arrival(key, depdate=None, i94port=" é") for key in range(500)]
LAYOUTS = [{}, {"rows_on_first_page": 20}, {"compressed": True}]


def make_arrival_files_df(spark, *contents):
    return make_raw_df(
        spark, "arrival_files", [make_delivery(*file) for file in enumerate(contents)]
    )


@pytest.mark.parametrize("layout", LAYOUTS, ids=str)
@pytest.mark.parametrize("segment_bytes", [1, 3 * PAGE_BYTES, 2**30])
def test_reads_each_record_once_regardless_of_segment_size(
    spark, layout, segment_bytes
):
    files_df = make_arrival_files_df(spark, build_sas_file(RECORDS, **layout))
    scanned_df = scan_sas(files_df, ARRIVAL_FIELDS, segment_bytes)
    expected = [[record[name] for name in ARRIVAL_FIELDS] for record in RECORDS]
    assert_same_rows(collect_sorted_rows(scanned_df, *ARRIVAL_FIELDS), expected)


@pytest.mark.parametrize("layout", LAYOUTS, ids=str)
def test_path_based_scan_splits_pages_across_tasks(spark, tmp_path, layout):
    (tmp_path / "april.sas7bdat").write_bytes(
        build_sas_file(RECORDS, **layout) + b"padding"
    )
    files_df = load_files(spark, str(tmp_path))
    scanned_df = scan_sas(files_df, ARRIVAL_FIELDS, PAGE_BYTES)
    record_ids, partition_ids = zip(
        *collect_sorted_rows(scanned_df.selectExpr("cicid", "spark_partition_id()"))
    )
    assert "content" not in files_df.columns and list(record_ids) == list(range(500))
    assert len(set(partition_ids)) > 1 or "compressed" in layout


def test_resolves_columns_by_name_and_type_with_per_file_encoding(spark):
    columns = {
        "extra": "double",
        "FLTNO": "string",
        "i94mon": "string",
        "CicId": "double",
    }
    rows = [{"extra": 1, "FLTNO": "00é", "i94mon": "4", "CicId": 7}, {"FLTNO": "  "}]
    files_df = make_arrival_files_df(
        spark,
        build_sas_file(rows, columns),
        build_sas_file(rows, columns, encoding="latin1"),
    )
    actual = collect_sorted_rows(
        scan_sas(files_df, ARRIVAL_FIELDS), "cicid", "fltno", "i94mon", "gender"
    )
    assert actual == [(None, None, None, None)] * 2 + [(7.0, "00é", None, None)] * 2


def test_corrupt_files_yield_no_records_and_do_not_fail_scan(spark):
    valid_content = build_sas_file(RECORDS)
    # All of these corruption cases are synthetic.
    corrupt_files = [
        b"",
        b"not a SAS file",
        valid_content[:100],
        valid_content[:PAGE_BYTES],
        valid_content[:-PAGE_BYTES],
        valid_content[:-1],
        valid_content[:PAGE_BYTES] + bytes(len(valid_content)),
        valid_content.replace(
            struct.pack("<Q", len(RECORDS)), struct.pack("<Q", 10**12), 1
        ),
    ]
    valid_files = [valid_content, build_sas_file([]), build_sas_file(RECORDS[:3])]
    files_df = make_arrival_files_df(
        spark, *[content + b"padding" for content in valid_files], *corrupt_files
    )

    counts = [
        count
        for _, count in collect_sorted_rows(
            inspect_sas(files_df), "file_id", "record_count"
        )
    ]
    assert counts == [500, 0, 3, *[None] * len(corrupt_files)]
    scanned_df = scan_sas(files_df, ARRIVAL_FIELDS, segment_bytes=PAGE_BYTES)
    records_df = scanned_df.where("problem IS NULL")
    assert collect_sorted_rows(records_df.groupBy("file_id").count()) == [
        (0, 500),
        (2, 3),
    ]
    assert scanned_df.where("problem IS NOT NULL").count() == len(corrupt_files)


def test_single_byte_corruption_yields_all_declared_records_or_none(spark):
    rng, files = random.Random(6), []
    for layout in LAYOUTS:
        valid_content = build_sas_file(RECORDS[:100], **layout)
        nonzero_offsets = [
            offset for offset in range(2 * PAGE_BYTES + 40) if valid_content[offset]
        ]
        for _ in range(300):
            corrupt_content = bytearray(valid_content)
            corrupt_content[rng.choice(nonzero_offsets)] = rng.choice(
                [0, 1, 2, 121, 255]
            )
            files.append(
                make_delivery(0, bytes(corrupt_content)) | {"file_id": len(files)}
            )
    files = make_raw_df(spark, "arrival_files", files)
    metadata_df = inspect_sas(files).where("record_count > 0")
    records_df = scan_sas(files, ARRIVAL_FIELDS, PAGE_BYTES).where("problem IS NULL")
    counts = collect_sorted_rows(records_df.groupBy("file_id").count())
    assert counts == collect_sorted_rows(metadata_df, "file_id", "record_count")


def test_logs_names_of_unreadable_files(spark, tmp_path, caplog):
    root = write_sources(
        tmp_path,
        arrival_files=[
            make_delivery(1, build_sas_file(RECORDS)),
            make_delivery(2, b"?"),
        ],
    )
    assert read_arrival_files(spark, root).count() == len(RECORDS)
    assert "file f2" in caplog.text and "file f1" not in caplog.text


def test_loads_files_from_directory_or_path_list(spark, tmp_path):
    paths = [tmp_path / f"{month}.sas7bdat" for month in ("april", "may", "june")]
    for path in paths:
        path.write_bytes(build_sas_file(RECORDS))
    assert scan_sas(load_files(spark, str(tmp_path)), ARRIVAL_FIELDS).count() == 1500
    scanned_df = scan_sas(
        load_files(spark, [str(path) for path in paths[:2]]), ARRIVAL_FIELDS
    )
    assert collect_sorted_rows(scanned_df.groupBy("file_name").count()) == [
        (p.name, 500) for p in paths[:2]
    ]


def test_read_arrival_files_matches_pandas_full_read(spark, sample_root):
    expected = []
    for file in pq.read_table(f"{sample_root}/arrival_files.parquet").to_pylist():
        try:
            reader = pd.read_sas(
                io.BytesIO(file["content"]),
                format="sas7bdat",
                encoding="infer",
                iterator=True,
            )
            reader.convert_dates = False
            pandas_df = reader.read().rename(columns=str.lower)[list(ARRIVAL_FIELDS)]
        except ValueError:
            continue
        records = (
            pandas_df.astype(object)
            .where(pandas_df.notna(), None)
            .itertuples(index=False)
        )
        expected += [(file["file_id"], *record) for record in records]
    assert expected
    assert_same_rows(read_arrival_files(spark, sample_root).collect(), expected)
