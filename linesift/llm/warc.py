"""Read and write WARC files (ISO 28500) as DataFrames of records.

Each record has a `header` (the version line and named fields, verbatim) and a binary `block`.
By default all file I/O goes through Spark's built-in readers and writers, so any file system is
supported and a lost executor leaves no partial files behind.
"""

import gzip
import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, regexp_extract, rtrim
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 1000
_END_OF_RECORD = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20

Fields = list[tuple[str, str]]


def map_rows(df: DataFrame, func, schema: str) -> DataFrame:
    """Flat-map each row to the tuples yielded by `func(*row)`, in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for values in zip(*batch.columns):
                for row in func(*[value.as_py() for value in values]):
                    rows.append(row)
                    buffered_bytes += sum(
                        [len(value) for value in row if isinstance(value, bytes)]
                    )
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def parse_fields(header: str) -> Fields:
    """Parse the fields after a WARC or HTTP header's first line, keeping order and duplicates."""
    fields = []
    for line in header.split("\n")[1:]:
        if fields and line.startswith((" ", "\t")):
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def fields_to_dict(fields: Fields) -> dict[str, str]:
    """Map each lowercased field name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def header_field(name: str) -> Column:
    """Extract a field's first value from the `header` column, or null if missing or empty."""
    value = regexp_extract("header", rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return nullif(rtrim(value), lit(""))


def labelled_digest(content: bytes) -> str:
    """Return the content digest in the `sha1:<base32>` format used by web archives."""
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def record_id(name: str) -> str:
    """Derive a deterministic record ID from `name`, so that IDs are stable across reruns."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>"


def format_header(fields: Iterable[tuple[str, str | None]], block: bytes) -> str:
    """Build a WARC header from the non-null fields plus the block's digest and length."""
    fields = (
        *fields,
        ("WARC-Block-Digest", labelled_digest(block)),
        ("Content-Length", len(block)),
    )
    lines = [f"{name}: {value}" for name, value in fields if value is not None]
    escaped = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    return "\r\n".join(["WARC/1.1", *escaped])


def _read_header(stream: BinaryIO, version_line: bytes) -> str | None:
    """Read a header up to its terminating blank line. Return None if it hits the size limit."""
    header = bytearray(version_line)
    while len(header) < _MAX_HEADER_BYTES:
        if not (line := stream.readline(_MAX_HEADER_BYTES)).strip():
            return header.rstrip(b"\r\n").decode(errors="replace")
        header += line
    return None


def _read_records(
    stream: BinaryIO,
) -> Iterator[tuple[str | None, bytes | None, str | None]]:
    resyncing = False
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.startswith(b"WARC/"):
            if line.strip() and not resyncing:
                resyncing = True
                yield None, None, "bytes outside a record"
            continue
        header = _read_header(stream, line)
        if resyncing := header is None:
            yield None, None, "header without an end"
            continue
        length = fields_to_dict(parse_fields(header)).get("content-length", "")
        if not (length.isdecimal() and len(length) <= 10):
            resyncing = True
            yield header, None, "no valid Content-Length"
            continue
        block = io.BytesIO()
        while chunk := stream.read(min(int(length) - block.tell(), _BATCH_BYTES)):
            block.write(chunk)
        yield header, block.getvalue(), (
            "truncated block" if block.tell() < int(length) else None
        )


def _read_file(path: str, content: bytes | None = None) -> Iterator[tuple]:
    """Yield a file's records with their positions, opening `path` unless `content` is given."""
    if content is None:
        file_system, fs_path = FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", path), ":/@")
        )
        source = file_system.open_input_stream(fs_path, compression=None)
    else:
        source = io.BytesIO(content)
    position = -1
    with io.BufferedReader(source, _BATCH_BYTES) as stream:
        is_compressed = stream.peek(2).startswith(b"\x1f\x8b")
        try:
            records = _read_records(gzip.open(stream) if is_compressed else stream)
            for position, record in enumerate(records):
                yield path, position, *record
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield path, position + 1, None, None, f"damaged compression: {error}"


def read_warc(spark: SparkSession, path: str, streamed: bool = False) -> DataFrame:
    """Read plain or gzipped WARC files into rows of file, position, header, block and problem.

    Corrupt data produces a row with the error in `problem`. Reading resumes at the next record,
    unless the gzip stream itself is corrupt. By default a task loads a whole file as stored, which
    Spark limits to 2 GB. With `streamed`, a task buffers only a few records and files can be any
    size, but PyArrow must be able to open them on the executors using its own credentials rather
    than Hadoop's.
    """
    files = spark.read.format("binaryFile").load(path)
    schema = "file string, position bigint, header string, block binary, problem string"
    return map_rows(
        files.select(["path"] if streamed else ["path", "content"]), _read_file, schema
    )


def _gzip_member(header: str, block: bytes) -> Iterator[tuple[bytes]]:
    """Gzip a record and strip the final zero byte, which the text writer's separator restores."""
    member = gzip.compress(
        header.encode() + b"\r\n\r\n" + block + _END_OF_RECORD, 6, mtime=0
    )
    if member[-1]:
        member += gzip.compress(b"", mtime=0)
    yield (member[:-1],)


def write_warc(
    records: DataFrame, path: str, compress: bool = True, records_per_file: int = 20_000
) -> None:
    """Write rows with a non-null header and block to a new directory of WARC files.

    With `compress`, each record is a separate gzip member. Files keep Spark's part file names.
    """
    records = records.select("header", "block").dropna()
    if compress:
        content = map_rows(records, _gzip_member, "content binary")
        separator = "\0"
    else:
        content = records.selectExpr(
            r"concat(binary(header), binary('\r\n\r\n'), block) content"
        )
        separator = _END_OF_RECORD.decode()
    writer = content.selectExpr("string(content)").write
    writer.option("maxRecordsPerFile", records_per_file).text(path, "none", separator)
