"""Tests for WARC round trips and for linking derived records to their source responses.

All captures, including the corrupted ones, are synthetic.
"""

import gzip
import json

import pyarrow as pa
import pytest

from linesift.llm.markup import parse_page
from linesift.llm.warc import (
    fields_to_dict,
    format_header,
    labelled_digest,
    parse_fields,
    read_warc,
    write_warc,
)
from linesift.llm.warc_derivatives import build_derivatives
from tests.llm.samples import get_physical_plan

HTML = (
    '<!DOCTYPE html><html lang="fr"><title>Caf&eacute;</title><meta name=robots content=all>'
    '<script>var t="</p>";</script><!-- <p>no --><p>1 &lt; 2 <b>é</b>t\n é<br>3 < 4 '
    "<a title='a > b' href=\"/x?a=1&amp;b\">next</a>"
)
TEXT = "Café\n1 < 2 ét é\n3 < 4 next"


def response(
    name: str, body: bytes, *http_headers: str, digest: str | None = None
) -> tuple[str, bytes]:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    fields = [
        ("WARC-Type", "response"),
        ("WARC-Record-ID", f"<urn:{name}>"),
        ("WARC-Target-URI", f"https://example.org/{name}"),
        ("WARC-Date", "2020-01-02T03:04:05Z"),
        ("WARC-Payload-Digest", digest or labelled_digest(body)),
    ]
    return format_header(fields, block), block


def make_warc_dataframe(spark, records):
    rows = [(*record, "other", "other") for record in records]
    schema = "header string, block binary, problem string, content string"
    return spark.createDataFrame(rows, schema)


def derive_records_by_key(spark, records) -> dict:
    rows = build_derivatives(make_warc_dataframe(spark, records)).collect()
    return {(row.refers_to[5:-1], row.warc_type): row for row in rows}


def test_derivatives_reference_source_response_and_preserve_headers(spark):
    http_headers = "Content-Type: text/html", "Vary: a", "Vary: b,\r\n c"
    header, block = response("a", HTML.encode(), *http_headers)
    assert "Exchange" not in get_physical_plan(
        build_derivatives(make_warc_dataframe(spark, [(header, block)]))
    )
    derivatives = derive_records_by_key(spark, [(header, block)])
    metadata = derivatives["a", "metadata"]
    conversion = derivatives["a", "conversion"]
    assert bytes(conversion.block) == TEXT.encode()
    for row in (metadata, conversion):
        fields = fields_to_dict(parse_fields(row.header))
        assert (fields["warc-refers-to"], fields["warc-record-id"]) == (
            "<urn:a>",
            row.record_id,
        )
        assert fields["warc-block-digest"] == labelled_digest(row.block)
        assert int(fields["content-length"]) == len(row.block)
        assert (row.source_digest, row.source_verified) == (
            labelled_digest(HTML.encode()),
            True,
        )
    assert (
        fields_to_dict(parse_fields(metadata.header))["warc-concurrent-to"]
        == conversion.record_id
    )

    parsed_metadata = json.loads(metadata.block)
    assert parsed_metadata["warc_headers"] == list(map(list, parse_fields(header)))
    assert parsed_metadata["http_headers"][1:] == [["Vary", "a"], ["Vary", "b, c"]]
    assert parsed_metadata["page"] == {
        "title": "Café",
        "language": "fr",
        "metas": [{"name": "robots", "content": "all"}],
        "links": [{"element": "a", "url": "/x?a=1&b", "text": "next"}],
    }


def test_derivatives_handle_encodings_and_edge_case_records(spark):
    gzipped = gzip.compress(HTML.encode("latin-1"))
    chunked = b"5\r\n%b\r\n%x;x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    encoding_headers = "Transfer-Encoding: chunked", "Content-Encoding: gzip"
    records = [
        response(
            "packed",
            chunked,
            "Content-Type: text/html; charset=ISO-8859-1",
            *encoding_headers,
        ),
        response("cut", gzipped[:20], "Content-Encoding: gzip"),
        response("image", b"\x89PNG", "Content-Type: image/png", digest="sha1:WRONG"),
        response("plain", b"a <b>\xff", "Content-Type: text/plain; charset=hex"),
        response("long", b"<p>word " * 200_000),
        (response("null", b"")[0], None),
        ("WARC/1.1\r\nWARC-Type: request", b"GET /"),
        (None, b"no header"),
    ]
    derivatives = derive_records_by_key(spark, records)
    texts = {
        name: derivatives[name, warc_type].block.decode()
        for name, warc_type in derivatives
        if warc_type == "conversion"
    }
    long_text = "\n".join(["word"] * 200_000)
    assert texts == {
        "packed": TEXT,
        "plain": "a <b>\ufffd",
        "long": long_text,
        "null": "",
    }
    assert len(derivatives) == 10
    assert "cut short" in derivatives["cut", "metadata"].problem
    assert derivatives["image", "metadata"].source_verified is False


def test_text_extraction_handles_stale_chunked_header_and_brotli(spark):
    records = [
        response("stale", b"Dear reader,\nwelcome", "Transfer-Encoding: chunked"),
        response(
            "br",
            pa.compress(HTML.encode("utf-16"), "brotli", True),
            "Content-Encoding: br",
        ),
    ]
    derivatives = derive_records_by_key(spark, records)
    assert derivatives["stale", "conversion"].block.decode() == "Dear reader, welcome"
    assert derivatives["br", "conversion"].block.decode() == TEXT


def test_derivatives_are_identical_for_duplicates_and_empty_for_empty_input(spark):
    minimal_record = "WARC/1.0\nwarc-type: response", b"x"
    rows = build_derivatives(
        make_warc_dataframe(spark, [minimal_record, minimal_record])
    ).collect()
    assert (len(rows), len({(row.header, bytes(row.block)) for row in rows})) == (4, 2)
    assert derive_records_by_key(spark, []) == {}


@pytest.mark.parametrize("compress", [True, False])
def test_files_round_trip(spark, tmp_path, compress):
    records = [
        response(str(i), bytes(range(256)) * i + b"\r\n\r\nWARC/1.1\r\n")
        for i in range(5)
    ]
    write_warc(
        make_warc_dataframe(spark, records).coalesce(1), str(tmp_path / "out"), compress
    )
    [content] = [path.read_bytes() for path in (tmp_path / "out").glob("part-*")]
    expected = b"".join(
        b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block) for header, block in records
    )
    assert (gzip.decompress(content) if compress else content) == expected
    rows = read_warc(spark, str(tmp_path / "out")).orderBy("position").collect()
    assert [(row.header, row.block, row.problem) for row in rows] == [
        (*r, None) for r in records
    ]


def test_streamed_read_matches_whole_file_read(spark, tmp_path):
    record = (
        b"WARC/1.1\r\nContent-Length: 3000000\r\n\r\n" + bytes(3_000_000) + b"\r\n\r\n"
    )
    # Simulate corruption with junk bytes and a truncated gzip member.
    files = {
        "plain 100%25 é.warc": record + b"junk\n" + record,
        "packed#1.warc.gz": gzip.compress(record) * 2,
        "cut.warc.gz": gzip.compress(record) + gzip.compress(record)[:40],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    whole_file_rows, streamed_rows = (
        read_warc(spark, str(tmp_path), streamed).orderBy("file", "position").collect()
        for streamed in (False, True)
    )
    assert len(streamed_rows) == 7 and streamed_rows == whole_file_rows


def test_streamed_read_handles_file_exceeding_max_length(spark, tmp_path, configure):
    (tmp_path / "large.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n" * 500
    )
    configure({"spark.sql.sources.binaryFile.maxLength": "1000"})
    assert (
        read_warc(spark, str(tmp_path), streamed=True).filter("problem IS NULL").count()
        == 500
    )


def test_reader_reports_corruption_and_continues(spark, tmp_path):
    header, block = response("a", b"body")
    record = header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(
        b"junk\nmore\n" + record + b"WARC/1.1\n\nx\n" + record[:-6]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(record) + gzip.compress(record)[:30]
    )
    rows = read_warc(spark, str(tmp_path)).orderBy("file", "position").collect()
    assert [row.problem and row.problem.split(":")[0] for row in rows] == [
        "bytes outside a record",
        None,
        "no valid Content-Length",
        "truncated block",
        None,
        "damaged compression",
    ]


def test_unterminated_header_is_not_buffered_in_memory(spark, tmp_path):
    unterminated_header = b"WARC/1.1\r\nNote: " + b"x" * (40 << 20)
    record = b"\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\ny\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(unterminated_header + record, 1))
    rows = (
        read_warc(spark, str(tmp_path))
        .orderBy("position")
        .select("block", "problem")
        .collect()
    )
    assert rows == [(None, "header without an end"), (b"y", None)]


@pytest.mark.parametrize(
    "html",
    [
        "<style-box>one two</style-box>",
        '<script src="a.js"/>one two',
        '<b title="<script>">one</b> <i title="<!--">two</i>',
        "o<SCRIPT>'</scripts>'</script id=x>ne t<!-- <style> -->wo",
    ],
)
def test_strips_only_actual_scripts_styles_and_comments(html):
    assert parse_page(html).text == "one two"


def test_link_text_includes_nested_elements():
    page = parse_page("<a href=x><img src=y><b>one</b> two</a> three <a href=z>four")
    links = [(link["url"], link["text"]) for link in page.links]
    assert links == [("x", "one two"), ("y", ""), ("z", "four")]


def test_out_of_range_character_reference_is_replaced():
    reference = "&#" + "9" * 5000 + ";"
    page = parse_page(f"<a href='{reference}'>a{reference}&amp;")
    assert page.text == "a\N{REPLACEMENT CHARACTER}&"


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<script>", "<style ", "<a b='", "<a b= ", "<"]
)
def test_unclosed_markup_parses_in_linear_time(opening):
    assert parse_page("text" + opening * 100_000).text.startswith("text")
