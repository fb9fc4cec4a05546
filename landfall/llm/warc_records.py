"""Encode and parse WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

# `read(offset, size)` returns up to `size` bytes of an archive, starting at `offset`.
Reader = Callable[[int, int], bytes]

PLAIN_MAGIC = b"WARC/"
GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_GZIP_LEVEL = 3
_CHUNK_BYTES = 8192
_HEADER_PATTERN = re.compile(
    rb"WARC/\d+\.\d+\r\n((?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n)*+)"
)
_LINE_FOLDING_PATTERN = re.compile(r"\r\n[ \t]+")
_HTTP_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:[^\n]*chunked", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15})[ \t]*+(?:;[^\r\n]*+)?\r?\n"
)
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")


class Record(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block offsets."""

    fields: dict[str, str]
    block_start: int
    block_end: int

    @property
    def end(self) -> int:
        """The offset at which the next record starts."""
        return self.block_end + len(_BLANK_LINE)


def encode_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting None fields and percent-encoding control characters in values."""
    lines = [
        f"{name}: {_CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    ]
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS) if compress else record


def next_record_offset(read: Reader, offset: int, compressed: bool) -> int | None:
    """Return the end offset of the record at `offset`, or None if no record starts there."""
    if not compressed:
        record = _parse_record(read, offset)
        return record and record.end
    prefix = bytearray()
    end = _inflate(read, offset, lambda chunk: prefix.extend(chunk[: len(PLAIN_MAGIC)]))
    return end if prefix.startswith(PLAIN_MAGIC) else None


def iter_records(
    read: Reader, offset: int, stop: int, compressed: bool
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield (start, end, fields, payload) for each record that starts in [`offset`, `stop`).

    The payload of an HTTP message is its body. Iteration stops at the first malformed record.
    """
    while offset < stop:
        if compressed:
            member = bytearray()
            end = _inflate(read, offset, member.extend)
            record_reader = _make_bytes_reader(member)
            record = _parse_record(record_reader, 0)
            if end is None or record is None or record.end != len(member):
                return
        else:
            record_reader = read
            record = _parse_record(read, offset)
            if record is None:
                return
            end = record.end
        block = record_reader(record.block_start, record.block_end - record.block_start)
        is_http = record.fields.get("content-type", "").startswith("application/http")
        yield offset, end, record.fields, (
            _extract_http_body(block) if is_http else block
        )
        offset = end


def _extract_http_body(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding any chunked transfer encoding.

    Some crawlers decode the body but keep the Transfer-Encoding header, so a body that is not a
    complete sequence of chunks is returned unchanged.
    """
    headers, *rest = _HTTP_HEADER_END_PATTERN.split(message, maxsplit=1)
    body, chunks, offset = b"".join(rest), [], 0
    if _CHUNKED_ENCODING_PATTERN.search(headers):
        while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
            if not (size := int(size_match[1], 16)):
                return b"".join(chunks)
            offset = size_match.end() + size
            chunks.append(body[size_match.end() : offset])
    return body


def _make_bytes_reader(content: bytearray) -> Reader:
    return lambda start, size: bytes(memoryview(content)[start : start + size])


def _parse_record(read: Reader, offset: int) -> Record | None:
    read_size = 1024
    while header := _HEADER_PATTERN.match(buffer := read(offset, read_size)):
        if buffer.startswith(b"\r\n", header.end()):
            lines = _LINE_FOLDING_PATTERN.sub(
                " ", header[1].decode(errors="replace")
            ).split("\r\n")[:-1]
            pairs = (line.partition(":") for line in lines)
            fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
            if not re.fullmatch(
                r"[0-9]{1,18}", length := fields.get("content-length", "")
            ):
                return None
            start = offset + header.end() + 2
            record = Record(fields, start, start + int(length))
            return (
                record
                if read(record.block_end, len(_BLANK_LINE)) == _BLANK_LINE
                else None
            )
        if len(buffer) < read_size or b"\n" in buffer[header.end() :]:
            return None
        read_size *= 8
    return None


def _inflate(
    read: Reader, offset: int, on_chunk: Callable[[bytes], None]
) -> int | None:
    """Decompress a gzip member to `on_chunk`. Return its end offset, or None if it is corrupt."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof and (chunk := read(offset, _CHUNK_BYTES)):
        offset += len(chunk)
        try:
            on_chunk(decompressor.decompress(chunk))
        except zlib.error:
            return None
    return offset - len(decompressor.unused_data) if decompressor.eof else None
