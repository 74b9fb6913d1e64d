"""Decodes archived HTTP response bodies: chunked transfer encoding, compression and charset."""

import codecs
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

# Prevents decompression bombs from exhausting a task's memory.
MAX_INFLATED_BYTES = 128 << 20

_STEP_BYTES = 1 << 14
_GZIP_MAGIC = b"\x1f\x8b"
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,16})[ \t]*(?:;[^\n]*|\r)?\n")
_CHUNK_END = re.compile(rb"\r?(?:\n|\Z)")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.I)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
# Browsers decode these charsets using a superset, and pages rely on that behaviour.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "shift_jis": "cp932",
}


def decode_chunked(body: bytes) -> bytes:
    """Decodes chunked transfer encoding, tolerating truncated captures.

    Some crawlers decode the body but keep the header, so a body without valid chunk framing is
    returned unchanged.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        end = min(size_match.end() + size, len(body))
        if not (end_match := _CHUNK_END.match(body, end)):
            return body
        chunks.append(body[size_match.end() : end])
        position = end_match.end()
    is_truncated = chunks and body.find(b"\n", position) < 0
    return b"".join(chunks) if is_truncated else body


def _zlib_parts(payload: bytes) -> Iterator[bytes]:
    """Decompresses single- or multi-member gzip, or raw or zlib-wrapped deflate."""
    header = int.from_bytes(payload[:2], "big")
    has_wrapper = payload.startswith(_GZIP_MAGIC) or (
        header & 0x0F00 == 0x0800 and header % 31 == 0
    )
    position = 0
    while position == 0 or payload.startswith(_GZIP_MAGIC, position):
        decompressor = zlib.decompressobj(
            32 + zlib.MAX_WBITS if has_wrapper else -zlib.MAX_WBITS
        )
        while not decompressor.eof:
            if not (chunk := payload[position : position + _STEP_BYTES]):
                raise ValueError("the compressed payload is cut short")
            yield decompressor.decompress(chunk)
            position += len(chunk) - len(decompressor.unused_data)


def _inflated_parts(payload: bytes, encoding: str) -> Iterator[bytes]:
    if encoding in ("gzip", "x-gzip", "deflate"):
        yield from _zlib_parts(payload)
    elif encoding in _ARROW_CODECS:
        with pa.CompressedInputStream(
            pa.BufferReader(payload), _ARROW_CODECS[encoding]
        ) as stream:
            while chunk := stream.read(_STEP_BYTES):
                yield chunk
    else:
        raise ValueError(f"unsupported content encoding {encoding}")


def inflate(
    payload: bytes, content_encoding: str, max_bytes: int = MAX_INFLATED_BYTES
) -> bytes:
    """Decodes the listed content encodings in reverse order. Raises `ValueError` on failure."""
    for encoding in reversed(content_encoding.lower().replace(",", " ").split()):
        if encoding == "identity" or not payload:
            continue
        inflated = bytearray()
        try:
            for chunk in _inflated_parts(payload, encoding):
                inflated += chunk
                if len(inflated) > max_bytes:
                    raise ValueError(
                        f"the payload inflates to more than {max_bytes} bytes"
                    )
        except (OSError, zlib.error) as error:
            raise ValueError(f"damaged {encoding} payload: {error}") from error
        payload = bytes(inflated)
    return payload


def decode_text(payload: bytes, content_type: str) -> str:
    """Decodes text using the charset from the byte-order mark, header or markup, in that order.

    Falls back to UTF-8. Undecodable bytes are replaced with U+FFFD.
    """
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if payload.startswith(bom):
            return payload[len(bom) :].decode(charset, "replace")
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        payload[:2048]
    )
    try:
        charset = codecs.lookup(
            charset_match[1].decode() if charset_match else "utf-8"
        ).name
        text = payload.decode(_CHARSET_SUPERSETS.get(charset, charset), "replace")
        text.encode()
    except (LookupError, UnicodeError):
        return payload.decode("utf-8", "replace")
    return text
