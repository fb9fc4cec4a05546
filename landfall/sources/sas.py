"""Read SAS7BDAT files into a single DataFrame.

The first stage validates each file's header and page headers, and plans page-aligned segments.
Spark distributes the segments across the cluster and the second stage decodes them with pandas,
so a single large monthly file is processed in parallel. For path-based files, each task reads
only its own pages and never loads the whole file.
"""

import codecs
import io
import struct
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pandas.io.sas import sas_constants as sas
from pandas.io.sas.sas7bdat import SAS7BDATReader
from pyspark.sql import DataFrame

from landfall.operators.batches import map_batches
from landfall.operators.frames import to_ddl_schema
from landfall.sources.files import (
    is_path_based,
    iter_rows,
    open_source_file,
    get_read_task_count,
)

SEGMENT_BYTES = 8 * 1024 * 1024
_CHUNK_ROWS = 100_000
_FILE_HEADER_BYTES = 288
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "string": pa.string(),
}
_FILE_COLUMNS = {"file_id": "bigint", "file_name": "string", "problem": "string"}
_SEGMENT_COLUMNS = _FILE_COLUMNS | {
    "segment_no": "bigint",
    "skip_rows": "bigint",
    "row_count": "bigint",
    "preamble_bytes": "bigint",
    "start": "bigint",
    "end": "bigint",
    "path": "string",
    "content": "binary",
}


def scan_sas(
    files: DataFrame, fields: Mapping[str, str], segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Decode records into `file_id`, `file_name`, `problem` and the `fields` (double or string).

    Fields are matched by name, case-insensitively. Absent fields, type mismatches, missing
    numbers and blank strings become null. An unreadable file produces no records, only a single
    row with the error in `problem`.
    """
    columns = _FILE_COLUMNS | dict(fields)

    def split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _to_arrow_schema(_SEGMENT_COLUMNS)
        for row in iter_rows(batches):
            with open_source_file(row) as file:
                for segment in _plan_segments(_try_read_layout(file), segment_bytes):
                    yield pa.RecordBatch.from_pylist(
                        [_attach_segment_source(row, segment)], schema
                    )

    def decode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _to_arrow_schema(columns)
        for segment in iter_rows(batches):
            with open_source_file(segment) as file:
                yield from _decode_segment(file, segment, schema)

    source_col = "path" if is_path_based(files) else "content"
    partition_args = (
        [get_read_task_count(files, segment_bytes)] if is_path_based(files) else []
    )
    files = files.select("file_id", "file_name", source_col)
    segments = map_batches(files, split_files, to_ddl_schema(_SEGMENT_COLUMNS))
    repartitioned_df = segments.repartition(*partition_args, "file_id", "segment_no")
    return map_batches(repartitioned_df, decode_segments, to_ddl_schema(columns))


def inspect_sas(files: DataFrame) -> DataFrame:
    """Add `record_count` for readable files and `problem` for unreadable ones; drop `content`."""
    passthrough_cols = dict(files.drop("content").dtypes)
    summary_cols = {"record_count": "bigint", "problem": "string"}

    def summarize_file(row: dict) -> dict:
        with open_source_file(row) as file:
            layout = _try_read_layout(file)
        return {"record_count": layout.row_count, "problem": layout.problem}

    def inspect_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [summarize_file(row) for row in iter_rows([batch])]
            summary_batch = pa.RecordBatch.from_pylist(
                summaries, _to_arrow_schema(summary_cols)
            )
            yield pa.record_batch(
                [*batch.select(list(passthrough_cols)), *summary_batch],
                [*passthrough_cols, *summary_cols],
            )

    return map_batches(
        files, inspect_batches, to_ddl_schema(passthrough_cols | summary_cols)
    )


class _SegmentStream(io.RawIOBase):
    """A stream over a file's first `preamble_bytes`, followed by the range `start` to `end`."""

    def __init__(self, file: pa.NativeFile, preamble_bytes: int, start: int, end: int):
        self._file = file
        self._preamble_bytes = preamble_bytes
        self._end = end
        self._skipped = start - preamble_bytes
        self._place = 0

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._place = offset + (self._place if whence == io.SEEK_CUR else 0)
        return self._place

    def read(self, size: int) -> bytes:
        """Read up to `size` bytes.

        The decoder requests whole pages, so a read never crosses the end of the preamble.
        """
        offset = self._place + (
            self._skipped if self._place >= self._preamble_bytes else 0
        )
        content = self._file.read_at(min(size, self._end - offset), offset)
        self._place += len(content)
        return content


class _Layout(NamedTuple):
    """The page layout of a file. A file without `page_rows` must be decoded as one segment."""

    problem: str | None = None
    row_count: int | None = None
    preamble_bytes: int = 0
    page_bytes: int = 0
    page_rows: tuple[int, ...] = ()
    end: int = 0


def _try_read_layout(file: pa.NativeFile) -> _Layout:
    try:
        return _read_layout(file)
    except OSError:
        # A storage error does not mean the file is corrupt, so let Spark retry the task.
        raise
    except Exception as error:
        # The decoder can raise any exception on corrupt data, and a bad file must not fail the job.
        return _Layout(problem=str(error) or type(error).__name__)


def _parse_header_sizes(content: bytes) -> tuple[int, int]:
    """Return the page size and total file size in bytes, as declared in the header."""
    if not content.startswith(sas.magic):
        raise ValueError("the file is not SAS7BDAT")
    byte_order = "<" if content[sas.endianness_offset] == 1 else ">"
    is_64_bit = content.startswith(sas.u64_byte_checker_value, sas.align_1_offset)
    is_padded = content.startswith(sas.align_1_checker_value, sas.align_2_offset)
    header_bytes, page_bytes, page_count = struct.unpack_from(
        byte_order + ("IIQ" if is_64_bit else "III"),
        content,
        sas.header_size_offset + (sas.align_2_value if is_padded else 0),
    )
    return page_bytes, header_bytes + page_bytes * page_count


def _read_layout(file: pa.NativeFile) -> _Layout:
    page_bytes, end = _parse_header_sizes(file.read(_FILE_HEADER_BYTES))
    if file.size() < end:
        raise ValueError(f"the file ends after {file.size()} of its {end} bytes")
    stream = _SegmentStream(file, 0, 0, end)
    reader = _open_reader(stream)
    # The reader has consumed the column metadata and the first page that contains rows.
    preamble_bytes = stream.tell()
    page_offsets = range(preamble_bytes - page_bytes, end, page_bytes)
    row_counts = [
        _read_page_row_count(
            file, offset, page_bytes, reader, is_first=offset < preamble_bytes
        )
        for offset in page_offsets
    ]
    if (
        _has_uncompressed_rows(reader)
        and None not in row_counts
        and sum(row_counts) == reader.row_count
    ):
        return _Layout(
            None,
            reader.row_count,
            preamble_bytes,
            page_bytes,
            tuple(row_counts[1:]),
            end,
        )
    # The headers cannot confirm the row count, so decode the file to verify that it is complete.
    return _Layout(
        row_count=sum(map(len, _iter_chunks(reader, reader.row_count))), end=end
    )


def _has_uncompressed_rows(reader: SAS7BDATReader) -> bool:
    """Return whether rows are uncompressed and every column has metadata and fits in the row."""
    offsets = reader.column_data_offsets()
    widths = reader.column_data_lengths()
    return (
        not reader.compression
        and 0 < reader.column_count == len(widths) <= len(reader.column_names)
        and (offsets <= reader.row_length - widths).all()
        and (widths[reader.column_types() == b"d"] <= 8).all()
    )


def _read_page_row_count(
    file: pa.NativeFile,
    start: int,
    page_bytes: int,
    reader: SAS7BDATReader,
    is_first: bool,
) -> int | None:
    """Return the row count declared in a page header, or None if the header fails sanity checks."""
    header_offset = sas.page_bit_offset_x64 if reader.U64 else sas.page_bit_offset_x86
    header_struct = struct.Struct(reader.byte_order + "HHH")
    page_type, block_count, subheader_count = header_struct.unpack(
        file.read_at(header_struct.size, start + header_offset)
    )
    page_type &= sas.page_type_mask2
    row_count = block_count - subheader_count
    pointers_end = (
        header_offset
        + sas.subheader_pointers_offset
        + subheader_count * _pointer_bytes(reader)
    )
    rows_fit = (
        row_count > 0 and pointers_end + row_count * reader.row_length <= page_bytes
    )
    if page_type == sas.page_data_type:
        return row_count if rows_fit and not subheader_count else None
    if page_type == sas.page_mix_type:
        expected_rows = min(reader.row_count, reader._mix_page_row_count)
        return (
            row_count if rows_fit and is_first and row_count == expected_rows else None
        )
    return 0 if is_first or page_type not in sas.page_meta_types else None


def _pointer_bytes(reader: SAS7BDATReader) -> int:
    return (
        sas.subheader_pointer_length_x64
        if reader.U64
        else sas.subheader_pointer_length_x86
    )


def _plan_segments(layout: _Layout, segment_bytes: int) -> Iterator[dict]:
    """Plan independently decodable segments, each the preamble plus a contiguous page range."""
    if not layout.page_rows:
        whole_file = {
            "preamble_bytes": 0,
            "start": 0,
            "end": layout.end,
            "skip_rows": 0,
        }
        yield whole_file | {"problem": layout.problem, "row_count": layout.row_count}
        return
    preamble_rows = layout.row_count - sum(layout.page_rows)
    pages_per_segment = max(1, segment_bytes // layout.page_bytes)
    for first_page in range(0, len(layout.page_rows), pages_per_segment):
        row_counts = layout.page_rows[first_page : first_page + pages_per_segment]
        start = layout.preamble_bytes + first_page * layout.page_bytes
        skip_rows = preamble_rows if first_page else 0
        yield {
            "segment_no": first_page // pages_per_segment,
            "skip_rows": skip_rows,
            "row_count": preamble_rows + sum(row_counts) - skip_rows,
            "preamble_bytes": layout.preamble_bytes,
            "start": start,
            "end": start + len(row_counts) * layout.page_bytes,
        }


def _attach_segment_source(file: dict, segment: dict) -> dict:
    """Attach the file's path to a segment or, for inline content, the segment's own bytes."""
    if "path" in file:
        return file | segment
    preamble_bytes = segment["preamble_bytes"]
    content = (
        file["content"][:preamble_bytes]
        + file["content"][segment["start"] : segment["end"]]
    )
    return (
        file
        | segment
        | {"content": content, "start": preamble_bytes, "end": len(content)}
    )


def _decode_segment(
    file: pa.NativeFile, segment: dict, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    if segment["problem"]:
        yield pa.RecordBatch.from_pylist(
            [{name: segment[name] for name in _FILE_COLUMNS}], schema
        )
        return
    reader = _open_reader(
        _SegmentStream(
            file, segment["preamble_bytes"], segment["start"], segment["end"]
        )
    )
    encoding = _get_encoding(reader)
    source_cols = {}
    for name, sas_type in zip(reader.column_names, reader.column_types()):
        source_cols.setdefault(
            (name.lower(), pa.float64() if sas_type == b"d" else pa.string()), name
        )

    def build_column(chunk: pd.DataFrame, field: pa.Field) -> pa.Array:
        if field.name in _FILE_COLUMNS:
            return pa.repeat(pa.scalar(segment[field.name], field.type), len(chunk))
        name = source_cols.get((field.name.lower(), field.type))
        if name is None:
            return pa.nulls(len(chunk), field.type)
        values = chunk.iloc[:, reader.column_names.index(name)].to_numpy()
        if field.type == pa.float64():
            return pa.array(values.astype(float), from_pandas=True)
        dict_array = pa.array(values, pa.binary(), from_pandas=True).dictionary_encode()
        decoded_values = [
            value.decode(encoding, "replace")
            for value in dict_array.dictionary.to_pylist()
        ]
        return pa.array(decoded_values, pa.string()).take(dict_array.indices)

    if segment["skip_rows"]:
        reader.read(segment["skip_rows"])
    for chunk in _iter_chunks(reader, segment["row_count"]):
        yield pa.RecordBatch.from_arrays(
            [build_column(chunk, field) for field in schema], schema=schema
        )


def _open_reader(stream: _SegmentStream) -> SAS7BDATReader:
    return SAS7BDATReader(
        stream, convert_dates=False, convert_text=False, compression=None
    )


def _get_encoding(reader: SAS7BDATReader) -> str:
    try:
        return codecs.lookup(reader.inferred_encoding).name
    except LookupError:
        return reader.default_encoding


def _iter_chunks(reader: SAS7BDATReader, row_count: int) -> Iterator[pd.DataFrame]:
    for rows_read in range(0, row_count, _CHUNK_ROWS):
        yield reader.read(min(_CHUNK_ROWS, row_count - rows_read))


def _to_arrow_schema(columns: Mapping[str, str]) -> pa.Schema:
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
