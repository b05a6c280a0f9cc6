"""Test HTTP response body decoding. All bodies, including malformed ones, are synthetic."""

import gzip
import zlib

import pytest

from trailhouse.llm.http_bodies import decode_body_to_utf8

CHUNKED_HEADERS = {"transfer-encoding": "Chunked"}
KOI8_HTML = "<META charset='koi8-r'>да"


@pytest.mark.parametrize(
    ("headers", "body", "page"),
    [
        ({}, "é".encode(), "é"),
        (
            CHUNKED_HEADERS,
            b"2\r\nab\r\nA;name=x\r\n1\r\n3456789\r\n0\r\n\r\n",
            "ab1\r\n3456789",
        ),
        (CHUNKED_HEADERS, b"2\r\nab\r\n" + b"F" * 30 + b"\r\ncut", "abcut"),
        (CHUNKED_HEADERS, b"<p>joined\r\n", "<p>joined\r\n"),
        ({"content-encoding": "gzip"}, gzip.compress(b"ab", mtime=0), "ab"),
        ({"content-encoding": "deflate"}, zlib.compress(b"ab"), "ab"),
        ({"content-type": 'text/html; Charset="ISO-8859-1"'}, b"\x93\xe9\x94", "“é”"),
        ({"content-type": "text/html"}, KOI8_HTML.encode("koi8-r"), KOI8_HTML),
        ({"content-type": "text/html; charset=utf-8"}, KOI8_HTML.encode(), KOI8_HTML),
        ({"content-type": "text/html; charset=unheard-of"}, b"ab", "ab"),
        ({"content-type": "text/html; charset=hex"}, b"ab", "ab"),
    ],
)
def test_decodes_body_to_utf8(headers, body, page):
    assert decode_body_to_utf8(headers, body) == page.encode()


@pytest.mark.parametrize("encoding", ["br", "gzip"])
def test_returns_none_when_body_cannot_be_decompressed(encoding):
    assert decode_body_to_utf8({"content-encoding": encoding}, b"\x1b\x03") is None
