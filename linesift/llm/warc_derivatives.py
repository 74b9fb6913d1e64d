"""Build the two standard web archive derivatives: metadata (WAT) and plain text (WET) records.

Each response is converted within its partition, without a shuffle. A derivative references its
source response in WARC-Refers-To, and the metadata retains the response's headers and digests, so
derivatives can be traced and verified after the archive itself has moved to cold storage.
"""

import hashlib
import json
import re
from base64 import b32encode
from collections.abc import Iterator

from pyspark.sql import DataFrame

from linesift.llm.markup import Page, parse_page
from linesift.llm.payloads import decode_text, inflate, decode_chunked
from linesift.llm.warc import (
    fields_to_dict,
    format_header,
    header_field,
    labelled_digest,
    map_rows,
    parse_fields,
    record_id,
)

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS = re.compile(r"HTTP/\S+\s+(\d{3})")
_MARKUP_TYPES = {"", "text/html", "application/xhtml+xml"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}


def _digest_matches(expected_digest: str | None, content: bytes) -> bool | None:
    """Verify a labelled base32 or hex digest. Return None if it is missing or unsupported."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        digest.hex(),
        b32encode(digest).decode().lower().rstrip("="),
    )


def _read_payload(payload: bytes, http_headers: dict[str, str]) -> Page | None:
    """Decode a payload into a Page, or return None if it is not text."""
    content_type = http_headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in _MARKUP_TYPES and not media_type.startswith("text/"):
        return None
    text = decode_text(
        inflate(payload, http_headers.get("content-encoding", "")), content_type
    )
    return (
        parse_page(text)
        if media_type in _MARKUP_TYPES
        else Page(text, None, None, [], [])
    )


def _derive_records(header: str, block: bytes | None) -> Iterator[tuple]:
    block = block or b""
    warc_fields = parse_fields(header)
    warc_headers = fields_to_dict(warc_fields)
    source_id = warc_headers.get("warc-record-id") or record_id(
        header + labelled_digest(block)
    )

    head, *rest = (
        _BLANK_LINE.split(block, 1) if block.startswith(b"HTTP/") else (b"", block)
    )
    head = head.decode("latin-1")
    body = b"".join(rest)
    status = _STATUS.match(head)
    http_fields = parse_fields(head)
    http_headers = fields_to_dict(http_fields)
    payload = (
        decode_chunked(body)
        if "chunked" in http_headers.get("transfer-encoding", "").lower()
        else body
    )
    try:
        page, problem = _read_payload(payload, http_headers), None
    except ValueError as error:
        page, problem = None, str(error)

    # Crawlers differ on whether the payload digest is computed before or after chunked decoding.
    declared_digest = warc_headers.get("warc-payload-digest")
    checks = {
        "block": _digest_matches(warc_headers.get("warc-block-digest"), block),
        "payload": _digest_matches(declared_digest, payload)
        or _digest_matches(declared_digest, body),
    }
    verified = None if set(checks.values()) == {None} else False not in checks.values()
    payload_digest = declared_digest or labelled_digest(payload)
    metadata = {
        "warc_headers": warc_fields,
        "http_status": int(status[1]) if status else None,
        "http_headers": http_fields,
        "payload_length": len(payload),
        "payload_digest": payload_digest,
        "digests_verified": checks,
        "page": page
        and {name: value for name, value in page._asdict().items() if name != "text"},
        "problem": problem,
    }

    blocks = {"metadata": ("application/json", json.dumps(metadata).encode())}
    if page:
        blocks["conversion"] = "text/plain; charset=utf-8", page.text.encode()
    ids = {warc_type: record_id(f"{warc_type} {source_id}") for warc_type in blocks}
    target_uri = warc_headers.get("warc-target-uri")
    date = warc_headers.get("warc-date")
    for warc_type, (content_type, content) in blocks.items():
        derived_fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", ids[warc_type]),
            ("WARC-Refers-To", source_id),
            (
                "WARC-Concurrent-To",
                ids.get("conversion") if warc_type == "metadata" else None,
            ),
            ("WARC-Target-URI", target_uri),
            ("WARC-Date", date),
            (
                "WARC-Truncated",
                (
                    warc_headers.get("warc-truncated")
                    if warc_type == "conversion"
                    else None
                ),
            ),
            ("Content-Type", content_type),
        ]
        lineage = (
            ids[warc_type],
            warc_type,
            source_id,
            target_uri,
            payload_digest,
            verified,
            problem,
        )
        yield *lineage, format_header(derived_fields, content), content


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a metadata record for each response, plus a conversion record for text payloads.

    Records have header and block columns, as in `read_warc` and `write_warc`. The output also has
    record_id, warc_type, refers_to, target_uri, source_digest, source_verified (whether the
    response's declared digests match; null if it declares none) and problem (why a payload could
    not be decoded, in which case there is no conversion record). Metadata is JSON containing the
    ordered WARC and HTTP headers, digests, and the page's title, language, meta tags and links.

    Other record types and null headers are skipped, and a null block is treated as empty. IDs are
    derived from the response's ID, or from its content if it has none, and dates are the capture
    dates. The output is therefore deterministic, and duplicate responses yield duplicate
    derivatives.
    """
    responses = records.select("header", "block").filter(
        header_field("WARC-Type").ilike("response")
    )
    return map_rows(
        responses,
        _derive_records,
        "record_id string, warc_type string, refers_to string, target_uri string, "
        "source_digest string, source_verified boolean, problem string, "
        "header string, block binary",
    )
