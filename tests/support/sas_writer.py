"""Minimal SAS7BDAT writer for tests, since no installed package can write the format."""

import struct
from collections.abc import Mapping, Sequence
from itertools import batched
from math import nan

from pandas.io.sas import sas_constants as sas

from landfall.sources.tables import ARRIVAL_FIELDS

PAGE_BYTES = 8192
_PAGE_HEADER_BYTES = 40
_POINTER_BYTES = 24
_CELL_BYTES = 8
_COMPRESSED_ROW = bytes([sas.compressed_subheader_id, sas.compressed_subheader_type])
_ENCODING_CODES = {name: code for code, name in sas.encoding_names.items()}


def build_sas_file(
    rows: Sequence[Mapping],
    columns: Mapping[str, str] = ARRIVAL_FIELDS,
    encoding: str = "utf-8",
    rows_on_first_page: int = 0,
    compressed: bool = False,
) -> bytes:
    """Build a 64-bit little-endian SAS7BDAT file with double and short string columns.

    `rows_on_first_page` sets how many rows share a page with the metadata subheaders, as in
    files written by SAS itself. `compressed` applies run-length encoding (RLE) to each row.
    """

    def encode_cell(value: object, dtype: str) -> bytes:
        if dtype == "double":
            return struct.pack("<d", nan if value is None else value)
        return (value or "").encode(encoding).ljust(_CELL_BYTES)

    records = [
        b"".join(encode_cell(row.get(name), dtype) for name, dtype in columns.items())
        for row in rows
    ]
    rows_per_page = (PAGE_BYTES - _PAGE_HEADER_BYTES) // (_CELL_BYTES * len(columns))
    subheaders = _build_subheaders(columns, len(rows), rows_on_first_page, compressed)
    first_page_type = sas.page_mix_type if rows_on_first_page else sas.page_meta_type
    pages = [_build_page(first_page_type, subheaders, records[:rows_on_first_page])]
    if compressed:
        batches = batched(map(_run_length_encode, records), rows_per_page // 2)
        pages += [
            _build_page(sas.page_meta_type, batch, [], _COMPRESSED_ROW)
            for batch in batches
        ]
    else:
        batches = batched(records[rows_on_first_page:], rows_per_page)
        pages += [_build_page(sas.page_data_type, [], batch) for batch in batches]

    header = bytearray(sas.magic.ljust(PAGE_BYTES, b"\0"))
    header[sas.align_1_offset] = header[sas.align_2_offset] = ord("3")
    header[sas.endianness_offset] = 1
    header[sas.encoding_offset] = _ENCODING_CODES[encoding]
    sizes_offset = sas.header_size_offset + sas.align_2_value
    struct.pack_into("<IIQ", header, sizes_offset, PAGE_BYTES, PAGE_BYTES, len(pages))
    return bytes(header) + b"".join(pages)


def _run_length_encode(record: bytes) -> bytes:
    """Encode each cell as RLE commands that copy its literal bytes and repeat trailing spaces."""
    encoded = b""
    for cell in map(bytes, batched(record, _CELL_BYTES)):
        literal = cell.rstrip(b" ") if cell.endswith(b"  ") else cell
        if literal:
            encoded += bytes([0x80 + len(literal) - 1]) + literal
        if literal != cell:
            encoded += bytes([0xE0 + len(cell) - len(literal) - 2])
    return encoded


def _build_subheaders(
    columns: Mapping[str, str],
    row_count: int,
    rows_on_first_page: int,
    compressed: bool,
) -> list[bytes]:
    column_count = len(columns)
    encoded_names = "".join(columns).encode()
    name_pointers = b""
    attributes = b""
    name_offset = 64
    for index, (name, dtype) in enumerate(columns.items()):
        name_pointers += struct.pack("<HHH2x", 0, name_offset, len(name))
        type_code = 1 if dtype == "double" else 2
        attributes += struct.pack(
            "<QI2xBx", index * _CELL_BYTES, _CELL_BYTES, type_code
        )
        name_offset += len(name)
    row_bytes = column_count * _CELL_BYTES
    # Each subheader starts with a signature that identifies its type.
    row_size = struct.pack(
        "<Q32xQQ16xQ40xQ680x",
        0xF7F7F7F7,
        row_bytes,
        row_count,
        column_count,
        rows_on_first_page,
    )
    column_size = struct.pack("<QQ8x", 0xF6F6F6F6, column_count)
    column_text = (
        struct.pack("<qH10x52s", -3, name_offset, sas.rle_compression * compressed)
        + encoded_names
    )
    column_names = struct.pack("<q8x", -1) + name_pointers + bytes(12)
    column_attributes = struct.pack("<q8x", -4) + attributes + bytes(12)
    formats = [struct.pack("<q56x", -1026)] * column_count
    return [
        row_size,
        column_size,
        column_text,
        column_names,
        column_attributes,
        *formats,
    ]


def _build_page(
    page_type: int,
    subheaders: Sequence[bytes],
    records: Sequence[bytes],
    flags: bytes = b"",
) -> bytes:
    block_count = len(subheaders) + len(records)
    header = struct.pack("<32xHHH2x", page_type, block_count, len(subheaders))
    subheader_data = b""
    for subheader in subheaders:
        subheader_data = subheader + subheader_data
        pointer = (
            struct.pack("<QQ", PAGE_BYTES - len(subheader_data), len(subheader)) + flags
        )
        header += pointer.ljust(_POINTER_BYTES, b"\0")
    return (header + b"".join(records)).ljust(
        PAGE_BYTES - len(subheader_data), b"\0"
    ) + subheader_data
