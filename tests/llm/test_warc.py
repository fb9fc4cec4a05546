"""Test WARC round trips, including payloads that look like WARC records."""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException

from landfall.llm.queries import archived_pages
from landfall.llm.warc_reader import read_warc
from landfall.llm.warc_records import encode_record
from landfall.llm.warc_writer import write_warc
from landfall.operators import joins
from tests.llm.support import generate_random_text, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_sorted_rows

COLUMNS = "page_id long, url string, html string"


def record(block, compress=False):
    uncompressed = encode_record({"WARC-Type": "resource"}, block, compress=False)
    # Use gzip level 0 so that any fake record headers in the block appear verbatim in the file.
    return gzip.compress(uncompressed, compresslevel=0) if compress else uncompressed


def test_duplicate_and_edge_case_pages_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    pages = [
        (1, None, None, None),
        (2, "http://a.example/\r\n\r\nWARC/1.1", "", 1),
        (5, "http://b.example/" + "é" * 9000, "<p>😀</p>", 3),
        (3, "", "<p>😀</p>", None),
        (3, "", "<p>😀</p>", None),
        (None, "x", "<p>😀</p>", 3),
        (6, "x", "\r\n\r\n" + record(b"inner").decode() * 2, None),
        (7, "x", generate_random_text(7, 200_000), None),
    ]
    pages_df = spark.createDataFrame([page[:3] for page in pages], COLUMNS).coalesce(2)
    with_conflicting_columns(pages_df).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html, original_id in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if original_id else "response",
                original_id,
            )
        )
    assert_same_rows(archived_pages(spark, str(tmp_path)).collect(), expected)


def test_ignores_records_embedded_in_payloads_across_byte_ranges(spark, tmp_path):
    rng, expected = random.Random(0), []
    for name, compress in (("a b%20.warc", False), ("c.warc.gz", True)):
        fake_records = [
            record(b"inner" * 9, compress) * 12,
            b"WARC/1.0\r\nContent-Length: 999999999999\r\n\r\n",
            # Ends at the same offset as the enclosing record, so it chains into the real records.
            b"WARC/1.0\r\nContent-Length: 3\r\n\r\nabc",
            b"WARC/\x1f\x8b\x08" * 200,
        ]
        blocks = fake_records + [rng.randbytes(rng.randrange(150)) for _ in range(12)]
        rng.shuffle(blocks)
        (tmp_path / name).write_bytes(
            b"".join(record(block, compress) for block in blocks)
        )
        expected += blocks
    (tmp_path / "empty.warc").write_bytes(b"")
    records_df = read_warc(spark, str(tmp_path), range_bytes=701)
    assert sorted(bytes(row.payload) for row in records_df.collect()) == sorted(
        expected
    )


def test_corruption_raises_in_strict_mode_and_otherwise_skips_rest_of_file(
    spark, tmp_path
):
    # The archives are deliberately truncated and corrupted.
    (tmp_path / "cut.warc").write_bytes(
        record(b"one") + record(record(b"inner") * 2)[:-30]
    )
    (tmp_path / "junk.warc").write_bytes(b"junk" + record(b"two"))
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), strict=False), "payload"
    ) == [(b"one",)]
    with pytest.raises(PythonException, match="no readable record at byte"):
        read_warc(
            spark, f"{tmp_path}/cut.warc", range_bytes=len(record(b"one"))
        ).collect()


def test_small_payloads_are_not_revisits_and_archives_are_not_overwritten(
    spark, tmp_path
):
    rows = [
        (n, "http://a.example/", html)
        for n, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    pages_df = spark.createDataFrame(rows, COLUMNS).coalesce(1)
    assert write_warc(pages_df, str(tmp_path), min_revisit_bytes=3, compress=False) == 4
    content = b"".join(file.read_bytes() for file in tmp_path.glob("*.warc"))
    assert (
        content.count(b"WARC-Type: revisit")
        == content.count(b"\r\n\r\nabc\r\n\r\n")
        == 1
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_handles_empty_table(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).isEmpty()
