"""Read and write web pages as WARC 1.1 archives, deduplicating payloads with revisit records."""

import gzip
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    make_valid_utf8,
    md5,
    sha2,
    struct,
    to_json,
)

from tillhouse.llm.corpus import coalesce_text
from tillhouse.llm.tasks import Rows, map_rows, materialize_and_free_shuffles
from tillhouse.operators.groups import first_per_key
from tillhouse.operators.joins import salted_lookup_join
from tillhouse.sources.files import HadoopFileSystem

UNKNOWN_URL = "about:invalid"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string, payload binary, "
    "payload_bytes long, payload_digest string, refers_to long, refers_to_record string, "
    "archive string, offset long, length long"
)
_BLANK_LINE = b"\r\n\r\n"
_HEADER_BYTES = 400
_READ_BYTES = 8192


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 128 << 20,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    time_col: str | None = None,
) -> None:
    """Write one record per row to `*.warc.gz` files in a new folder.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the row with the lowest ID becomes a response record and the rest become revisits.
    Each archive holds up to roughly `archive_bytes` of records. Every record is a separate gzip
    member, allowing random access by offset. Files are written through Spark's commit protocol, so
    task retries do not create duplicates.

    Null HTML is written as an empty payload and a null URL as `about:invalid`. Whitespace and control
    characters in URLs are percent-encoded. `time_col` holds timezone-naive UTC timestamps; without it,
    dates default to the Unix epoch. Null IDs sort last, and exact duplicate rows produce identical records.
    """
    spark = pages.sparkSession
    capture = struct(
        pages[id_col].cast("long").alias("page_id"),
        coalesce(
            make_valid_utf8(pages[url_col].cast("string")), lit(UNKNOWN_URL)
        ).alias("url"),
        _iso_date(pages[time_col] if time_col else lit(None)).alias("date"),
    )
    rows = (
        pages.select(
            capture.alias("capture"),
            coalesce_text(pages[html_col]).cast("binary").alias("payload"),
        )
        .withColumn("digest", sha2("payload", 256))
        .withColumn("record", md5(concat(to_json("capture"), "digest")))
    )
    sizes = materialize_and_free_shuffles(
        rows.select("record", "capture", "digest", F.length("payload").alias("bytes"))
    )
    revisits = _find_revisits(sizes.filter(col("bytes") >= min_revisit_bytes))
    records = rows.join(revisits.hint("shuffle_hash"), "record", "left")
    members = map_rows(
        records.select("record", "capture", "payload", "digest", "original"),
        _compress_records,
        "value binary",
    )

    avg_record_bytes = (sizes.agg(avg("bytes")).first()[0] or 0) + _HEADER_BYTES
    writer = members.select(col("value").cast("string")).write
    # The text writer passes bytes through unchanged. The NUL separator restores each gzip member's last byte.
    writer.option(
        "maxRecordsPerFile", math.ceil(archive_bytes / avg_record_bytes)
    ).text(folder, "none", lineSep="\0")
    fs = HadoopFileSystem(spark)
    for index, name in enumerate(
        name for name in fs.names_in(folder) if name.startswith("part-")
    ):
        fs.move(f"{folder}/{name}", f"{folder}/pages-{index:06}.warc.gz")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from the `*.warc.gz` files in a folder.

    The columns are `record_id, record_type, page_id, url, date, payload, payload_bytes,
    payload_digest, refers_to, refers_to_record, archive, offset, length`. For responses, the size and
    SHA-256 digest are computed from the payload. Revisits have no payload and report the referenced
    record's size and digest from their headers, or null if missing or unparseable. For records without
    HTTP headers, such as DNS responses, the entire content block is the payload.

    Each task holds one compressed archive, which must be under 2 GB, and one record in memory.
    A corrupt archive or digest mismatch raises an error with the file path and byte offset.
    """

    def parse_archives(files: Rows) -> Rows:
        for path, content in files:
            for offset, length, record in _iter_gzip_members(path, content):
                if fields := _parse_record(
                    record, payloads, f"{path} at byte {offset}"
                ):
                    yield *fields, path, offset, length

    archives = spark.read.load(folder, format="binaryFile", pathGlobFilter="*.warc.gz")
    return map_rows(archives.select("path", "content"), parse_archives, _RECORD_SCHEMA)


def restore_pages(records: DataFrame) -> DataFrame:
    """Return `page_id, url, date, html` for every record, resolving revisits to their original payloads."""
    records = materialize_and_free_shuffles(records)
    responses = records.filter(col("record_type") == "response")
    originals = responses.select(
        col("record_id").alias("refers_to_record"), "payload"
    ).distinct()
    revisits = records.filter(col("record_type") == "revisit").drop("payload")
    resolved = salted_lookup_join(
        revisits, originals, ["refers_to_record"], ["record_id"], "left"
    )
    html = col("payload").cast("string").alias("html")
    return responses.unionByName(resolved).select("page_id", "url", "date", html)


def _iso_date(timestamp: Column) -> Column:
    text = timestamp.cast("timestamp_ntz").cast("string")
    return coalesce(
        concat(text.substr(1, 10), lit("T"), text.substr(12, 8), lit("Z")),
        lit(UNKNOWN_DATE),
    )


def _find_revisits(rows: DataFrame) -> DataFrame:
    """Return `record, original`, mapping each duplicate to the first record with the same payload."""
    candidates = rows.select("digest", struct("record", "capture").alias("original"))
    originals = first_per_key(
        candidates, ["digest"], [isnull("original.capture.page_id"), "original.capture"]
    )
    matched = salted_lookup_join(
        rows.select("record", "digest"), originals, ["digest"], ["record"]
    )
    return (
        matched.filter(col("record") != col("original.record"))
        .select("record", "original")
        .distinct()
    )


def _compress_records(rows: Rows) -> Rows:
    """Yield each record as a gzip member minus its last byte, the high byte of the uncompressed size."""
    for row in rows:
        member = gzip.compress(_format_record(*row), compresslevel=6, mtime=0)
        if member[-1]:
            # The last byte is zero below 16 MiB. For larger records, append an empty member to end in zero.
            member += gzip.compress(b"", mtime=0)
        yield (member[:-1],)


def _format_record(
    record_hash: str, capture: dict, payload: bytes, digest: str, original: dict | None
) -> bytes:
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if original else http_headers + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_uri(record_hash),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _escape_url(capture["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_uri(original["record"]),
            "WARC-Refers-To-Target-URI": _escape_url(original["capture"]["url"]),
            "WARC-Refers-To-Date": original["capture"]["date"],
            "Refers-To-Page-ID": original["capture"]["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _record_uri(record_hash: str) -> str:
    return f"<{uuid.UUID(record_hash, version=3).urn}>"


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _iter_gzip_members(path: str, content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each non-empty gzip member."""
    view, start = memoryview(content), 0
    while start < len(view):
        decompressor = zlib.decompressobj(wbits=31)
        parts = []
        end = start
        try:
            while not decompressor.eof and end < len(view):
                parts.append(decompressor.decompress(view[end : end + _READ_BYTES]))
                end = min(end + _READ_BYTES, len(view))
        except zlib.error as error:
            raise ValueError(f"Damaged record in {path} at byte {start}") from error
        if not decompressor.eof:
            raise ValueError(f"Cut-off record in {path} at byte {start}")
        end -= len(decompressor.unused_data)
        if record := b"".join(parts):
            yield start, end - start, record
        start = end


def _parse_record(record: bytes, include_payload: bool, location: str) -> tuple | None:
    fields, body = _parse_head(record)
    if not record.startswith(b"WARC/") or fields.get("content-length") != str(
        len(body) - len(_BLANK_LINE)
    ):
        raise ValueError(f"Not one WARC record in {location}")
    record_type = fields.get("warc-type")
    url = fields.get("warc-target-uri")
    if record_type not in ("response", "revisit"):
        return None
    # Some WARC 1.0 writers wrap the target URI in angle brackets.
    if url and record.startswith(b"WARC/1.0"):
        url = url.removeprefix("<").removesuffix(">")
    block = body[: -len(_BLANK_LINE)]
    http_headers, payload = (
        _parse_head(block) if block.startswith(b"HTTP/") else ({}, block)
    )
    digest_match = re.fullmatch(
        "sha256:([0-9a-f]{64})", fields.get("warc-payload-digest", "")
    )
    if record_type == "revisit":
        payload = None
        size = _parse_int64(http_headers.get("content-length"))
        digest = digest_match and digest_match[1]
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
        if digest_match and digest_match[1] != digest:
            raise ValueError(f"Wrong payload digest in {location}")
    return (
        fields.get("warc-record-id"),
        record_type,
        _parse_int64(fields.get("page-id")),
        None if url == UNKNOWN_URL else url,
        fields.get("warc-date"),
        payload if include_payload else None,
        size,
        digest,
        _parse_int64(fields.get("refers-to-page-id")),
        fields.get("warc-refers-to"),
    )


def _parse_head(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text or "") and -(2**63) <= int(text) < 2**63
        else None
    )
