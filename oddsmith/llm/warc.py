"""Write pages to WARC 1.1 archives with payload deduplication, and read archives back.

Each record is a separate gzip member, so it can be fetched by offset and length. Tasks stream their files
through PyArrow filesystems. Every task attempt writes to unique file names, and an archive is visible only once
it is listed in ``manifest/``, which Spark commits. Orphaned files from a lost executor are therefore never read.
"""

import base64
import datetime
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    sha1,
    struct,
    unhex,
    unix_micros,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmith.operators.lookups import join_lookup
from oddsmith.sources.files import qualify_path
from oddsmith.workspace import get_parallelism

ARCHIVE_BYTES = 256 * 1024**2
# The profile that the WARC standard defines for a revisit with an unchanged payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 16 * 1024
_BUFFER_BYTES = 4 * 1024**2
_EPOCH = datetime.datetime(1970, 1, 1)
_RECORD_SCHEMA = (
    "page_id long, url string, captured_at timestamp, record_type string, record_id string, refers_to long,"
    "payload_bytes long, payload_digest string, archive string, offset long, length long"
)


def write_archives(
    pages: DataFrame,
    path: str,
    time_column: str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``); ``path`` must have no manifest yet.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id and any
    exact duplicates of its row become response records, and the rest become revisit records. Null html is treated
    as empty, a null URL becomes ``PLACEHOLDER_URL``, and null ids sort first. Characters that are invalid in a URI
    are percent-encoded. The capture time is read from ``time_column`` and defaults to the Unix epoch if that is
    omitted or null. Other columns are ignored, and an empty DataFrame produces no records.

    Finding duplicates shuffles only digests. Payloads are shuffled only if the duplicate lookup table is large.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        col("page_id").cast("long").alias("page_id"),
        coalesce(col("url").cast("binary"), lit(PLACEHOLDER_URL.encode())).alias("url"),
        coalesce(
            unix_micros(time_column) if time_column else lit(None), lit(0).cast("long")
        ).alias("micros"),
        unhex(sha1(payload)).alias("digest"),
        payload.alias("payload"),
    )
    duplicates = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url", "micros")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .select(
            "digest",
            *(
                col("original")[name].alias(f"original_{name}")
                for name in ("page_id", "url", "micros")
            ),
        )
    )
    base_uri = qualify_path(pages.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        members = (
            zlib.compress(_serialize_record(**row), 3, _GZIP_WBITS)
            for rows in slices
            for row in rows.to_pylist()
        )
        for first in members:
            name = f"archives/{uuid.uuid4().hex}.warc.gz"
            n_records, size = _write_archive_file(
                f"{base_uri}/{name}", chain([first], members), archive_bytes
            )
            yield pa.record_batch(
                {"name": [name], "n_records": [n_records], "size": [size]}
            )

    joined_df = join_lookup(
        captures, duplicates, ["digest"], spread_by=["page_id", "url"]
    )
    joined_df.mapInArrow(
        write_partition, "name string, n_records long, size long"
    ).write.parquet(f"{path}/manifest")


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``archive`` path, ``n_records`` and ``size`` of each file committed by :func:`write_archives`."""
    manifest = spark.read.parquet(f"{path}/manifest")
    return manifest.select(
        concat(lit(f"{qualify_path(spark, path)}/"), "name").alias("archive"),
        "n_records",
        "size",
    )


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Return one row per response or revisit record in the ``.warc.gz`` files listed in the ``archive`` column.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) always describe the full payload. For a revisit,
    ``payload`` is null and ``refers_to`` holds the page id of the original response. ``offset`` and ``length``
    locate the record in its file. A truncated file or a payload digest mismatch raises an error.
    """
    schema = StructType.fromDDL(
        _RECORD_SCHEMA + (", payload binary" if with_payload else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            rows, buffered_bytes = [], 0
            for offset, length, record in _read_gzip_members(archive):
                if capture := _parse_record(record):
                    rows.append(
                        capture
                        | {"archive": archive, "offset": offset, "length": length}
                    )
                    buffered_bytes += len(record)
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    n_partitions = max(
        min(archives.count(), 16 * get_parallelism(archives.sparkSession)), 1
    )
    return (
        archives.select("archive")
        .repartition(n_partitions)
        .mapInArrow(read_partition, schema)
    )


def _serialize_record(
    page_id: int | None,
    url: bytes,
    micros: int,
    digest: bytes,
    payload: bytes,
    original_page_id: int | None,
    original_url: bytes | None,
    original_micros: int | None,
) -> bytes:
    block = _HTTP_HEADER % len(payload)
    original = (original_page_id, original_url, original_micros)
    is_revisit = original_url is not None and original != (page_id, url, micros)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, url, micros, digest),
        "WARC-Date": _format_date(micros),
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(*original, digest),
            "WARC-Refers-To-Date": _format_date(original_micros),
            "WARC-Refers-To-Target-URI": _encode_uri(original_url),
            "WARC-Refers-To-Page-ID": original_page_id,
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_date(micros: int) -> str:
    return f"{(_EPOCH + datetime.timedelta(microseconds=micros)).isoformat()}Z"


def _encode_uri(url: bytes) -> str:
    return quote(url.strip(), safe="%:/?#[]@!$&'()*+,;=") or PLACEHOLDER_URL


def _parse_record(record: bytes) -> dict | None:
    """Parse a response or revisit record into a dict. Return ``None`` for other record types."""
    fields, body = _split_header(record)
    if fields.get("warc-type") not in ("response", "revisit"):
        return None
    size = int(fields["content-length"])
    if body[size:] != b"\r\n\r\n":
        raise ValueError(
            f"record {fields['warc-record-id']} doesn't fill its gzip member"
        )
    is_http = fields.get("content-type", "").startswith("application/http")
    http, payload = _split_header(body[:size]) if is_http else ({}, body[:size])

    algorithm, _, expected = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "revisit":
        payload = None
        n_bytes = _parse_int(http.get("content-length"))
        digest = expected if algorithm == "sha1" else None
    else:
        n_bytes = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (
            algorithm == "sha1"
            and len(expected) == len(digest)
            and expected.upper() != digest
        ):
            raise ValueError(
                f"the payload of record {fields['warc-record-id']} doesn't match its digest"
            )
    return {
        "page_id": _parse_int(fields.get("warc-page-id")),
        "url": fields["warc-target-uri"].strip("<>"),
        "captured_at": datetime.datetime.fromisoformat(fields["warc-date"]),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": _parse_int(fields.get("warc-refers-to-page-id")),
        "payload_bytes": n_bytes,
        "payload_digest": digest,
        "payload": payload,
    }


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_archive_file(
    uri: str, members: Iterable[bytes], archive_bytes: int
) -> tuple[int, int]:
    """Write members up to the target file size, leaving the rest unconsumed. Return the record and byte counts."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    n_records = size = 0
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for member in members:
            n_records, size = n_records + 1, size + file.write(member)
            if size >= archive_bytes:
                break
    return n_records, size


def _read_gzip_members(uri: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        offset, pending = 0, b""
        while pending := pending or file.read(_READ_BYTES):
            decompressor, length = zlib.decompressobj(_GZIP_WBITS), len(pending)
            parts = [decompressor.decompress(pending)]
            while not decompressor.eof:
                if not (pending := file.read(_READ_BYTES)):
                    raise ValueError(
                        f"{uri} is cut off in the record at offset {offset}"
                    )
                length += len(pending)
                parts.append(decompressor.decompress(pending))
            pending = decompressor.unused_data
            yield offset, length - len(pending), b"".join(parts)
            offset += length - len(pending)
