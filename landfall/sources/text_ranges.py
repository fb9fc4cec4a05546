"""Split delimited files on record boundaries without reading any file in full.

A newline inside a quoted field does not end a record, so the offset of the first record in a byte
range depends on all preceding bytes. However, a line can only start inside or outside quotes. Each
task scans its range under both assumptions, and a fold over each file's few scan results then
selects the correct ones.
"""

import codecs
import io
import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    arrays_zip,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from landfall.operators.batches import map_batches
from landfall.sources.files import iter_rows, get_read_task_count
from landfall.storage.task_files import open_file

RANGE_BYTES = 8 * 1024 * 1024
# The offset of a range's first record, if any, and whether the range ends inside quotes.
_SCAN_RESULT_ARROW_TYPE = pa.struct(
    {"first_record": pa.int64(), "ends_quoted": pa.bool_()}
)
_SCAN_RESULT_TYPE = "struct<first_record: bigint, ends_quoted: boolean>"
_RANGE_ARROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "path": pa.string(),
        "start": pa.int64(),
        "if_plain": _SCAN_RESULT_ARROW_TYPE,
        "if_quoted": _SCAN_RESULT_ARROW_TYPE,
    }
)


def read_record_splits(
    files_df: DataFrame, separator: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return `file_id` and `content` for each split: the file's header plus consecutive records."""
    num_tasks = get_read_task_count(files_df, range_bytes)
    start_offsets = sequence(
        lit(0), greatest(col("length") - 1, lit(0)), lit(range_bytes)
    )
    ranges_df = files_df.select(
        "file_id", "path", explode(start_offsets).alias("start")
    )
    scan_results_df = map_batches(
        ranges_df.repartition(num_tasks, "file_id", "start"),
        partial(_scan_both_quote_states, separator, range_bytes),
        "file_id long, path string, start long, "
        f"if_plain {_SCAN_RESULT_TYPE}, if_quoted {_SCAN_RESULT_TYPE}",
    )
    sorted_results = sort_array(collect_list(struct("start", "if_plain", "if_quoted")))
    initial_state = expr(
        "named_struct('is_quoted', false, 'cuts', CAST(array() AS array<bigint>))"
    )
    split_offsets = array_compact(
        aggregate(sorted_results, initial_state, _advance_quote_state)["cuts"]
    )
    end_offsets = F.slice("cuts", 2, size("cuts")).alias("end")
    splits_df = (
        scan_results_df.groupBy("file_id", "path")
        .agg(split_offsets.alias("cuts"))
        .select(
            "file_id",
            "path",
            inline(arrays_zip(col("cuts").alias("start"), end_offsets)),
        )
        .repartition(num_tasks, "file_id", "start")
    )
    return map_batches(
        splits_df, partial(_read_splits, separator), "file_id long, content binary"
    )


def read_headers(files_df: DataFrame, separator: str) -> DataFrame:
    """Return each file's `file_id`, with only its header as `content`."""
    empty_splits_df = files_df.selectExpr("file_id", "path", "0L AS start", "0L AS end")
    return map_batches(
        empty_splits_df,
        partial(_read_splits, separator),
        "file_id long, content binary",
    )


def _advance_quote_state(state: Column, outcomes: Column) -> Column:
    outcome = when(state["is_quoted"], outcomes["if_quoted"]).otherwise(
        outcomes["if_plain"]
    )
    split_offsets = array_append(state["cuts"], outcome["first_record"])
    return struct(
        outcome["ends_quoted"].alias("is_quoted"), split_offsets.alias("cuts")
    )


def _build_record_pattern(separator: str) -> bytes:
    """Build a regex for a newline-terminated record or blank line with all quotes closed."""
    escaped_sep = re.escape(separator)
    field_pattern = rf'(?:"(?:[^"]++|"")*+"|(?!"))[^{escaped_sep}\n]*+'
    return rf"{field_pattern}(?:{escaped_sep}{field_pattern})*+\n".encode()


def _scan_both_quote_states(
    separator: str, range_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan the lines that start within each range, once for each initial quote state."""
    record_pattern = re.compile(_build_record_pattern(separator))
    multi_record_pattern = re.compile(b"(?:%s)*+" % record_pattern.pattern)
    for row in iter_rows(batches):
        with _open_text(row["path"]) as file:
            if row["start"] > file.tell():
                file.seek(row["start"] - 1)
                file.readline(range_bytes + 1)
            line_start = file.tell()
            lines = file.read(max(row["start"] + range_bytes - line_start, 0))
            if lines and not lines.endswith(b"\n"):
                lines += file.readline()
        continuation_match = record_pattern.match(b'"' + lines)
        offsets_by_state = {
            "if_plain": 0,
            "if_quoted": continuation_match and continuation_match.end() - 1,
        }
        for quote_state, offset in offsets_by_state.items():
            has_record_start = offset is not None and (lines or not row["start"])
            row[quote_state] = {
                "first_record": line_start + offset if has_record_start else None,
                "ends_quoted": offset is None
                or multi_record_pattern.match(lines, offset).end() < len(lines),
            }
        yield pa.RecordBatch.from_pylist([row], _RANGE_ARROW_SCHEMA)


def _read_splits(
    separator: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    header_pattern = re.compile(rb"(?:\r?\n)*+" + _build_record_pattern(separator))
    for row in iter_rows(batches):
        with _open_text(row["path"]) as file:
            header_start, buffer = file.tell(), b""
            while not (header_match := header_pattern.match(buffer)) and file.peek():
                buffer += file.read(len(buffer) + io.DEFAULT_BUFFER_SIZE)
            header = header_match[0] if header_match else buffer
            start = file.seek(max(row["start"], header_start + len(header)))
            records = file.read(
                None if row["end"] is None else max(row["end"] - start, 0)
            )
        yield pa.record_batch(
            {"file_id": [row["file_id"]], "content": [header + records]}
        )


def _open_text(path: str) -> io.BufferedReader:
    """Open a file and skip its UTF-8 byte order mark, if present."""
    file = io.BufferedReader(open_file(path))
    if file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        file.seek(0)
    return file
