"""Write web pages to WARC archives with payload deduplication."""

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    length,
    lit,
    lpad,
    make_valid_utf8,
    sha1,
    sha2,
    substring,
    translate,
    unhex,
)

from landfall.llm.text_batches import iter_text_slices
from landfall.llm.warc_records import encode_record
from landfall.operators.batches import map_batches
from landfall.operators.joins import join_group_aggregates
from landfall.storage.paths import StoragePath
from landfall.storage.scratch import Scratch
from landfall.storage.task_files import create_file

PAGE_ID_FIELD = "Page-ID"
# Standard WARC profile for a revisit record whose payload is identical to an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new or empty directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID becomes
    a response record and its duplicates become revisit records. Each task writes one archive, and
    `_SUCCESS` marks the output as complete. Returns the number of records written.

    Null HTML becomes an empty payload and a null URL becomes `about:blank`. Payloads are never
    truncated. A page with a null ID has no `Page-ID` field and sorts after all other IDs. Rows with
    the same ID and payload are all written and share a record type and record ID. Other columns
    are ignored, and an empty DataFrame produces a directory with no archives.
    """
    spark = pages_df.sparkSession
    output_path = StoragePath(spark, output_dir)
    if output_path.names():
        raise FileExistsError(f"{output_dir} is not empty")
    prefix = f"{output_path.qualified()}/part-"
    suffix = ".warc.gz" if compress else ".warc"
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in iter_text_slices(batches, "payload")
            for row in batch.to_pylist()
        )
        if first_row := next(rows, None):
            with create_file(
                f"{prefix}{TaskContext.get().partitionId():05d}{suffix}"
            ) as file:
                for num_written, row in enumerate(chain([first_row], rows), 1):
                    file.write(encode_record(*_build_record(date, **row), compress))
            yield pa.record_batch({"records": [num_written]})

    payload = coalesce(col("html").cast("binary"), lit(b""))
    # Deduplicate on SHA-256, since the SHA-1 digest that WARC uses has known collisions.
    payloads_df = pages_df.select(
        "page_id",
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    with Scratch(spark) as scratch:
        duplicates_df = scratch.keep(
            payloads_df.filter(length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.min("page_id").alias("first_id"), count("*").alias("copies"))
            .filter("copies > 1")
        )
        joined_df = join_group_aggregates(
            payloads_df, duplicates_df, ["content"], "left", size="copies"
        ).drop("copies")
        num_records = (
            map_batches(joined_df, write_partition, "records long")
            .agg(F.sum("records"))
            .first()[0]
        )
    (output_path / "_SUCCESS").write_text("")
    return num_records or 0


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in uppercase Base32, as used in WARC archives and indexes."""
    digest = sha1(payload)
    groups = (conv(substring(digest, start, 10), 16, 32) for start in range(1, 40, 10))
    digits = concat(*(lpad(group, 8, "0") for group in groups))
    return translate(digits, _RADIX_DIGITS, _BASE32_DIGITS)


def _build_record(
    date: str,
    page_id: object,
    first_id: object,
    url: str | None,
    payload: bytes,
    content: bytes,
) -> tuple[dict[str, object], bytes]:
    """Build a page's header fields and content block. Revisits have HTTP headers but no body."""

    def make_record_id(target_page_id: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {target_page_id} {content.hex()}').urn}>"

    is_revisit = first_id not in (None, page_id)
    digest = base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(first_id) if is_revisit else None,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return fields, _HTTP_HEADER_TEMPLATE % len(payload) + (
        b"" if is_revisit else payload
    )
