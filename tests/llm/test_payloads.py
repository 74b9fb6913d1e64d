"""Test that HTTP bodies decode to their original bytes and text.

All bodies, including the corrupted ones, are synthetic.
"""

import gzip
import random
import zlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linesift.llm.payloads import decode_text, inflate, decode_chunked

CONTENT = random.Random(0).randbytes(40_000) + b"word " * 40_000


def deflate(content: bytes, window_bits: int) -> bytes:
    compressor = zlib.compressobj(wbits=window_bits)
    return compressor.compress(content) + compressor.flush()


COMPRESSED_PAYLOADS = {
    "gzip": ("GZIP", gzip.compress(CONTENT)),
    "members": (
        "gzip",
        gzip.compress(CONTENT[:20_000]) + gzip.compress(CONTENT[20_000:]) + b"\n",
    ),
    "wrapped": ("deflate", deflate(CONTENT, 15)),
    "small window": ("deflate", deflate(CONTENT, 10)),
    "bare": ("deflate", deflate(CONTENT, -15)),
    "brotli": ("br", pa.compress(CONTENT, "brotli", True)),
    "zstandard": ("zstd", pa.compress(CONTENT, "zstd", True)),
    "stacked": (
        "identity, zstd,gzip",
        gzip.compress(pa.compress(CONTENT, "zstd", True)),
    ),
}


@given(
    st.lists(st.binary(min_size=1), min_size=1, max_size=5),
    st.sampled_from([b"\r\n", b"\n", b" ;name=value\r\n"]),
)
def test_decodes_complete_and_truncated_chunked_bodies(chunks, size_suffix):
    body = b"".join(
        b"%x%b%b\r\n" % (len(chunk), size_suffix, chunk) for chunk in chunks
    )
    content = b"".join(chunks)
    assert (
        decode_chunked(body + b"0\r\nExpires: 0\r\n\r\n")
        == decode_chunked(body)
        == content
    )
    for length in range(body.index(b"\n") + 1, len(body)):
        assert content.startswith(decode_chunked(body[:length]))


def test_non_chunked_body_is_unchanged():
    bodies = [
        b"",
        b"Dear reader,\nwelcome\n",
        b"0 results\nfound",
        b"1\ntwo\n",
        b"1\n2\nthree\n",
    ]
    for body in [*bodies, b"ab" * 1_000_000]:
        assert decode_chunked(body) == body


@pytest.mark.parametrize("name", COMPRESSED_PAYLOADS)
def test_inflate_decompresses_fully_or_raises(name):
    encoding, compressed = COMPRESSED_PAYLOADS[name]
    assert inflate(compressed, encoding) == CONTENT
    assert inflate(b"", encoding) == b""
    with pytest.raises(ValueError, match="cut short|damaged"):
        inflate(compressed[:-20], encoding)
    with pytest.raises(ValueError, match="more than"):
        inflate(compressed, encoding, max_bytes=len(CONTENT) - 1)


def test_unsupported_encoding_is_named_in_error():
    with pytest.raises(ValueError, match="unsupported content encoding compress"):
        inflate(b"x", "compress")


@pytest.mark.parametrize(
    ("payload", "content_type", "text"),
    [
        ("\ufeffé".encode("utf-16-le"), "text/html", "é"),
        ("\ufeffé".encode("utf-16-be"), "text/html; charset=utf-8", "é"),
        ("\ufeffé".encode(), "text/html; charset=latin1", "é"),
        ("“é” €".encode("cp1252"), "text/html; charset=ISO-8859-1", "“é” €"),
        ("<meta charset=koi8-r>да".encode("koi8-r"), "", "<meta charset=koi8-r>да"),
        ("é".encode() + b"\xff", "text/html; charset=unheard-of", "é\ufffd"),
    ],
)
def test_text_decoding_follows_browser_charset_rules(payload, content_type, text):
    assert decode_text(payload, content_type) == text
