"""Read and write WARC 1.1 archives (ISO 28500).

Each record is a separate gzip member, which allows random access by offset. I/O goes through
Spark's built-in writer and reader, so it works on any file system and failed tasks leave no
partial output.
"""

import gzip
import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    date_format,
    lit,
    nullif,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.llm.steps import stored_steps
from assayer.llm.words import BATCH_BYTES, map_texts
from assayer.operators.skew import look_up
from assayer.sources.sinks import Materializer
from assayer.sources.storage import Folder

# Each task loads an entire archive, so this also bounds memory usage on read.
RECORDS_PER_FILE = 5_000
SUFFIX = ".warc.gz"

RECORDS_SCHEMA = (
    "file string, offset long, length long, page_id long, record_type string, url string, "
    "date string, payload_bytes long, payload_digest string, refers_to long, payload binary"
)

_UNKNOWN_URL = "about:blank"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DOUBLE_CRLF = b"\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7F]")
_READ_BYTES = 1 << 14


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes
    a ``response``, and the rest become ``revisit`` records that refer to it and omit the payload.
    Record dates come from the optional ``fetched_at`` timestamp and default to the Unix epoch.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Spaces and
    control characters in URLs are percent-encoded. Duplicate rows produce duplicate records, and
    rows with a null id are dropped. Payloads are never truncated.
    """
    fetched_at = (
        col("fetched_at") if ("fetched_at", "timestamp") in pages.dtypes else lit(None)
    )
    fetched_at_utc = convert_timezone(
        None, lit("UTC"), fetched_at.cast("timestamp_ntz")
    )
    date = date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    captures = pages.select(
        col("page_id").cast("long"),
        coalesce(nullif("url", lit("")), lit(_UNKNOWN_URL)).alias("url"),
        coalesce(date, lit(_UNKNOWN_DATE)).alias("date"),
        coalesce("html", lit("")).alias("text"),
    ).where("page_id IS NOT NULL")
    # Compare payloads by SHA-256 because SHA-1 is vulnerable to collision attacks.
    captures = captures.withColumn("content", unhex(sha2("text", 256)))

    with stored_steps(pages.sparkSession) as materialize:
        revisits = materialize(_find_revisits(captures, min_revisit_bytes, materialize))
        records = captures.join(revisits, ["page_id", "content"], "left").drop(
            "content"
        )
        members = map_texts(records, _build_gzip_members, "member binary").selectExpr(
            "string(member)"
        )
        members.write.option("maxRecordsPerFile", records_per_file).text(
            path, "none", lineSep="\0"
        )
    Folder(pages.sparkSession, path).change_suffix(".txt", SUFFIX)


def read_archives(
    spark: SparkSession, path: str, with_payload: bool = True
) -> DataFrame:
    """Read ``response`` and ``revisit`` records from a directory of archives as ``RECORDS_SCHEMA``.

    ``offset`` and ``length`` locate a record's gzip member in its ``file``. The size and unprefixed
    base32 SHA-1 describe the full payload, even for revisits, whose ``payload`` is null. Reading
    fails on a truncated archive or a payload digest mismatch.
    """
    schema = StructType.fromDDL(RECORDS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                buffer, buffered_bytes = [], 0
                for offset, length, member in _read_members(
                    memoryview(content.as_buffer())
                ):
                    if record := _parse_record(member, with_payload):
                        buffer.append(
                            record | {"file": file, "offset": offset, "length": length}
                        )
                        buffered_bytes += len(member)
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(parse_archives, schema)


def _find_revisits(
    captures: DataFrame, min_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return the pages with a duplicate payload, each with the ``original`` it refers to."""
    candidates = materialize(
        captures.where(octet_length("text") >= min_bytes).drop("text")
    )
    originals = candidates.groupBy("content").agg(
        F.max(struct("page_id", "url", "date")).alias("original"),
        F.min("page_id").alias("least"),
    )
    duplicate_groups = materialize(
        originals.where("least < original.page_id").drop("least")
    )
    duplicates = look_up(
        candidates.select("page_id", "content"), duplicate_groups, ["content"]
    )
    return duplicates.where("page_id < original.page_id").distinct()


def _build_gzip_members(batch: pa.RecordBatch) -> list:
    """Gzip each record and strip the trailing zero byte, which the writer restores as a line separator.

    A gzip member ends with its uncompressed size, so the last byte is zero below 16 MiB. Larger
    records are padded with an empty member.
    """
    members = (
        gzip.compress(_serialize_record(**row), 6, mtime=0) for row in batch.to_pylist()
    )
    empty_member = gzip.compress(b"", mtime=0)
    return [
        [(member + empty_member if member[-1] else member)[:-1] for member in members]
    ]


def _serialize_record(
    page_id: int, url: str, date: str, text: str, original: dict | None
) -> bytes:
    payload = text.encode()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "Page-ID": page_id,
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(**original),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", warc_headers) + block + _DOUBLE_CRLF


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _DOUBLE_CRLF


def _record_id(page_id: int, url: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id}').urn}>"


def _escape_uri(url: str) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)


def _sha1(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _read_members(data: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    pos = 0
    while pos < len(data):
        offset = pos
        parts = []
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        while not decompressor.eof:
            if pos == len(data):
                raise ValueError(
                    f"the archive ends inside the record at offset {offset}"
                )
            chunk = data[pos : pos + _READ_BYTES]
            parts.append(decompressor.decompress(chunk))
            pos += len(chunk) - len(decompressor.unused_data)
        yield offset, pos - offset, b"".join(parts)


def _parse_record(record: bytes, with_payload: bool) -> dict | None:
    warc_headers, body = _parse_headers(record)
    record_type = warc_headers.get("warc-type")
    if record_type not in ("response", "revisit"):
        return None
    http_headers, payload = _parse_headers(body[: int(warc_headers["content-length"])])
    algorithm, _, expected = warc_headers.get("warc-payload-digest", "").partition(":")
    size = _parse_optional_int(http_headers.get("content-length"))
    digest = expected if algorithm == "sha1" else None
    if record_type == "response":
        size = len(payload)
        expected = digest
        digest = _sha1(payload)
        if expected not in (None, digest):
            raise ValueError(
                f"the payload of {warc_headers['warc-record-id']} contradicts its digest"
            )
    return {
        "page_id": _parse_optional_int(warc_headers.get("page-id")),
        "record_type": record_type,
        "url": warc_headers["warc-target-uri"],
        "date": warc_headers["warc-date"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_optional_int(warc_headers.get("refers-to-page-id")),
        "payload": payload if with_payload and record_type == "response" else None,
    }


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return the headers, keyed by lowercase name, and the body. The start line is skipped."""
    head, _, body = message.partition(_DOUBLE_CRLF)
    pairs = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, body


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text else None
