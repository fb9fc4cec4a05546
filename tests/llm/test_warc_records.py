"""Test payload extraction from HTTP messages as stored by crawlers."""

import pytest

from landfall.llm.warc_records import encode_record, iter_records

CHUNKED = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"


@pytest.mark.parametrize("compressed", [False, True])
@pytest.mark.parametrize(
    "message, payload",
    [
        (
            CHUNKED + b"3\r\n<p>\r\nA;n=1\r\nab\r\n0\r\n\r\nc\r\n0\r\n\r\n",
            b"<p>ab\r\n0\r\n\r\nc",
        ),
        (CHUNKED + b"0\r\nExpires: never\r\n\r\n", b""),
        (CHUNKED + b"<p>already joined", b"<p>already joined"),
        (CHUNKED + b"ff\r\ncut short", b"ff\r\ncut short"),
        (b"HTTP/1.1 200 OK\r\n\r\n1\r\na\r\n0\r\n\r\n", b"1\r\na\r\n0\r\n\r\n"),
        (b"HTTP/1.0 200 OK\nServer: old\n\n<p>a\r\n\r\nb", b"<p>a\r\n\r\nb"),
        (b"HTTP/1.1 200 OK\r\n\r\n\r\n\n", b"\r\n\n"),
        (b"HTTP/1.1 304 Not Modified\r\n", b""),
    ],
)
def test_payload_is_http_body_without_transfer_encoding(message, payload, compressed):
    archive = encode_record({"Content-Type": "application/http"}, message, compressed)
    records = iter_records(
        lambda offset, size: archive[offset : offset + size],
        0,
        len(archive),
        compressed,
    )
    assert [actual for *_, actual in records] == [payload]
