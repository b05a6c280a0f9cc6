"""Decode HTTP response bodies: chunked transfer encoding, compression and charset."""

import codecs
import re
import zlib
from collections.abc import Mapping

_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r\n)?([0-9a-fA-F]+)(?:[ \t;][^\r\n]*)?\r\n")
_CHARSET_PATTERN = r"""charset\s*=\s*["']?([\w-]+)"""
_HEADER_CHARSET_PATTERN = re.compile(_CHARSET_PATTERN, re.ASCII | re.IGNORECASE)
_META_CHARSET_PATTERN = re.compile(
    f"<meta[^>]*?{_CHARSET_PATTERN}", re.ASCII | re.IGNORECASE
)
# The HTML spec requires the charset declaration to appear within this many bytes.
_CHARSET_PRESCAN_BYTES = 1024
_ZLIB_OR_GZIP_WBITS = 32 + zlib.MAX_WBITS


def decode_body_to_utf8(headers: Mapping[str, str], body: bytes) -> bytes | None:
    """Return the body as UTF-8, or None if its compression is unsupported or corrupt.

    Header names must be lowercase. If the charset is missing or unknown, UTF-8 is assumed.
    """
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    if headers.get("content-encoding", "").lower() not in ("", "identity"):
        try:
            body = zlib.decompress(body, _ZLIB_OR_GZIP_WBITS)
        except zlib.error:
            return None
    match = _HEADER_CHARSET_PATTERN.search(headers.get("content-type", ""))
    match = match or _META_CHARSET_PATTERN.search(
        body[:_CHARSET_PRESCAN_BYTES].decode("latin-1")
    )
    try:
        charset = codecs.lookup(match[1] if match else "utf-8").name
        if charset in (
            "ascii",
            "iso8859-1",
        ):  # Browsers treat both as Windows-1252, a superset.
            charset = "cp1252"
        return body if charset == "utf-8" else body.decode(charset, "replace").encode()
    except (LookupError, UnicodeError):
        return body


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so a body with no chunks is returned as is.
    """
    chunks, position = [], 0
    while match := _CHUNK_SIZE_PATTERN.match(body, position):
        position = min(match.end() + int(match[1], 16), len(body))
        chunks.append(body[match.end() : position])
    return b"".join(chunks) if chunks else body
