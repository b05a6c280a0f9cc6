"""Encode and decode WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 15
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A parsed WARC record with lowercase header names."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def digest(content: bytes) -> str:
    """Return the base32-encoded SHA-1 digest used by web archives and their indexes."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def to_target_uri(url: str | None) -> str:
    """Escape a URL for the required target URI header, falling back to ``about:blank``."""
    return (
        _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def build_http_headers(payload_bytes: int) -> bytes:
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return _encode_headers("HTTP/1.1 200 OK", fields)


def encode(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, omitting ``fields`` whose value is None."""
    header = _encode_headers("WARC/1.1", {**fields, "Content-Length": len(block)})
    return zlib.compress(header + block + _BLANK_LINE, wbits=_GZIP_WBITS)


def decode(member: bytes) -> Record:
    """Decode a single record. Raises ``ValueError`` if it is corrupt."""
    try:
        return _parse_record(zlib.decompress(member, _GZIP_WBITS))
    except zlib.error as error:
        raise ValueError("not one whole gzip member") from error


def scan(file: BinaryIO) -> Iterator[tuple[int, Record]]:
    """Yield ``(compressed_length, record)`` pairs. Raises ``ValueError`` if the file is corrupt."""
    buffer = b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (chunk := buffer or file.read(_READ_BYTES)):
                raise ValueError("the file ends inside a record")
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise ValueError("not one whole gzip member") from error
            buffer = decompressor.unused_data
            length += len(chunk) - len(buffer)
        yield length, _parse_record(b"".join(parts))


def _parse_record(content: bytes) -> Record:
    header, _, rest = content.partition(_BLANK_LINE)
    fields = _fields(header)
    length = int(fields.get("content-length", -1))
    if not header.startswith(b"WARC/1.") or rest[length:] != _BLANK_LINE:
        raise ValueError("not one whole WARC record")
    http_header, _, payload = rest[:length].partition(_BLANK_LINE)
    return Record(fields, _fields(http_header), payload)


def _encode_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}
