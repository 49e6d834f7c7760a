"""Write and read WARC 1.1 archives (ISO 28500) using a table of payload chunks.

A record has one row (``record_id``, ``chunk_no``, ``data``) per chunk. The writer and the reader
hold one chunk at a time and compute the SHA-1 incrementally, so they stream records of any size in
constant memory. A page stored as a single value is still loaded in full by Spark's scan, and is
then split into chunks sequentially.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pathcredit.llm.batches import iter_slices, sanitize_text
from pathcredit.llm.spread import (
    salted_join,
    split_by_bitmap_filter,
    with_key_aggregates,
)
from pathcredit.llm.storage import (
    unique_attempt_filename,
    create_file,
    manifest_path,
    repartition_by_file,
    open_file,
    workspace,
)
from pathcredit.sources.files import StorageFolder
from pathcredit.sources.scratch import materialize

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "stated_digest": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "data": pa.binary(),
    }
)

_MANIFEST_SCHEMA = "file string, records bigint, bytes bigint"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7F]")
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_MAX_HEADER_BYTES = 1 << 24
_BATCH_BYTES = 1 << 22


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    date: datetime | None = None,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder of archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id, with
    ties broken by greatest url, is the response, and the others are revisits of it. Nulls sort
    lowest. Each record is a separate gzip member, and a task rolls over to a new archive after
    ``archive_bytes``.

    Null html becomes an empty payload and a null url becomes ``about:blank``. Spaces and control
    characters in a url are percent-encoded. Exact duplicate rows each produce an identical record.
    Other columns are not read, and an empty table produces a folder without archives.
    """
    spark = pages.sparkSession
    folder = StorageFolder(spark, folder).path
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumns({"size": F.length("payload"), "sha1": F.sha1("payload")})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[span].to_pylist()
            for batch in batches
            for span in iter_slices(batch["data"])
        )
        chunks = chain.from_iterable(slices)
        for first_chunk in chunks:
            yield _write_archive(
                chain([first_chunk], chunks), folder, warc_date, archive_bytes
            )

    with workspace(spark, "warc") as materializer:
        revisits = materializer(
            _find_revisits(materializer(payloads.drop("payload")), min_revisit_bytes)
        )
        candidates, non_candidates = split_by_bitmap_filter(
            payloads, revisits, "page_id"
        )
        candidate_records = candidates.withColumn(
            "record_id", _record_id("page_id", "url")
        )
        records = (
            non_candidates.withColumn("record_id", _record_id("page_id", "url"))
            .unionByName(candidate_records.join(revisits, "record_id", "left_anti"))
            .unionByName(
                revisits.withColumn("payload", F.lit(b"")), allowMissingColumns=True
            )
        )
        manifest = _cut(records, chunk_bytes).mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        )
        manifest.write.parquet(manifest_path(folder))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URI (``file``) of every archive that ``write_pages`` committed to a folder."""
    folder = StorageFolder(spark, folder).path
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path(folder))
    return manifest.withColumn("file", F.concat(F.lit(f"{folder}/"), "file"))


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the plain or gzipped archives at the URIs in ``file`` as ``CHUNK_SCHEMA`` rows.

    ``data`` is one payload chunk, excluding HTTP headers. ``bytes_so_far`` and the base32
    ``digest_so_far`` cover the payload up to and including that chunk. A record without a payload
    has one empty chunk. A truncated or malformed archive raises an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with io.BufferedReader(open_file(uri), 1 << 18) as stream:
                yield from _to_record_batches(_read_archive(stream, chunk_bytes))

    files = repartition_by_file(archives.select("file"))
    return files.mapInArrow(read_partition, from_arrow_schema(CHUNK_SCHEMA))


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with the size and digest of its full payload.

    A revisit inherits both from the response it references, whose ``page_id`` becomes
    ``refers_to``. ``intact`` indicates whether the computed digest matches the declared one.
    """
    last_chunks = chunks.where("is_last AND record_type IN ('response', 'revisit')")
    records = materialize(last_chunks.drop("data", "url"))
    responses = records.where("record_type = 'response'")
    payload_exprs = ["bytes_so_far AS payload_bytes", "digest_so_far AS payload_digest"]
    targets = responses.selectExpr(
        "record_id AS refers_to", "page_id AS target", *payload_exprs
    )
    revisits = records.where("record_type = 'revisit'")
    resolved = salted_join(
        revisits, targets.distinct(), "refers_to", "record_id", "left"
    )
    return resolved.unionByName(
        responses.selectExpr("*", *payload_exprs), True
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "target AS refers_to",
        "stated_digest = concat('sha1:', payload_digest) AS intact",
    )


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Build a deterministic, name-based UUID so task retries and revisits derive the same id."""
    digest = F.expr(
        f"md5(concat_ws(' ', sha1, coalesce(string({page_id_col}), ''), {url_col}))"
    )
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_revisits(digests: DataFrame, min_bytes: int) -> DataFrame:
    canonical = F.max(F.struct("page_id", "url")).alias("keeper")
    eligible = digests.where(F.col("size") >= min_bytes)
    duplicates = with_key_aggregates(
        eligible, "sha1", "page_id", canonical, F.count("*").alias("n"), having="n > 1"
    )
    id_cols = {
        "record_id": _record_id("page_id", "url"),
        "refers_to": _record_id("keeper.page_id", "keeper.url"),
    }
    return (
        duplicates.withColumns(id_cols)
        .where("record_id != refers_to")
        .drop("keeper", "n")
    )


def _cut(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode each record into chunk rows, which are emitted contiguously and in order."""
    last_chunk_expr = f"int(greatest(length(payload) - 1, 0) DIV {chunk_bytes})"
    data_expr = (
        f"substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes}) AS data"
    )
    return (
        records.withColumn("last", F.expr(last_chunk_expr))
        .withColumn("chunk_no", F.expr("explode(sequence(0, last))"))
        .selectExpr("* EXCEPT (payload)", data_expr)
    )


def _write_archive(
    chunks: Iterator[dict], folder: str, date: str, archive_bytes: int
) -> pa.RecordBatch:
    """Write records until the archive reaches ``archive_bytes``, and return its manifest row."""
    name = unique_attempt_filename(".warc.gz")
    n_records = 0
    n_bytes = 0
    with create_file(f"{folder}/{name}") as archive:
        for chunk in chunks:
            data = chunk["data"]
            if chunk["chunk_no"] == 0:
                compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WINDOW)
                digest = hashlib.sha1()
                data = _build_record_headers(chunk, date) + data
            digest.update(chunk["data"])
            if chunk["chunk_no"] < chunk["last"]:
                n_bytes += archive.write(compressor.compress(data))
                continue
            if chunk["refers_to"] is None and digest.hexdigest() != chunk["sha1"]:
                raise ValueError(
                    f"the chunks of {chunk['record_id']} do not add up to its digest"
                )
            n_bytes += archive.write(
                compressor.compress(data + b"\r\n\r\n") + compressor.flush()
            )
            n_records += 1
            if n_bytes >= archive_bytes:
                break
    return pa.record_batch({"file": [name], "records": [n_records], "bytes": [n_bytes]})


def _build_record_headers(record: dict, date: str) -> bytes:
    """Build the WARC and HTTP headers that precede a payload."""
    is_revisit = record["refers_to"] is not None
    http_header = _HTTP_HEADER_TEMPLATE % record["size"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_URL_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), record["url"]
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(record['sha1'])).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": record["refers_to"],
        "Page-ID": record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if is_revisit else record["size"]),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http_header


def _read_archive(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record and found {line[:40]!r}")
        fields, _ = _read_header_fields(stream, _MAX_HEADER_BYTES)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a WARC record has no Content-Length")
        remaining = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            remaining -= _read_header_fields(stream, min(remaining, _MAX_HEADER_BYTES))[
                1
            ]
        metadata = (
            fields.get("warc-record-id"),
            fields.get("warc-type"),
            int(fields["page-id"]) if "page-id" in fields else None,
            fields.get("warc-target-uri"),
            fields.get("warc-refers-to"),
            fields.get("warc-payload-digest"),
        )
        for chunk in _read_payload(stream, remaining, chunk_bytes):
            yield metadata + chunk


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line; return the fields by lowercase name and the byte count."""
    fields, bytes_read, name = {}, 0, ""
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace").strip(" \t\r\n")
        if not text:
            break
        if line.startswith((b" ", b"\t")) and name:
            fields[name] = f"{fields[name]} {text}".lstrip(" ")
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.lstrip(" \t")
    return fields, bytes_read


def _read_payload(stream: BinaryIO, size: int, chunk_bytes: int) -> Iterator[tuple]:
    digest, bytes_read = hashlib.sha1(), 0
    for chunk_no in count():
        data = stream.read(min(chunk_bytes, size - bytes_read))
        if not data and size:
            raise ValueError("a WARC record ends before its Content-Length")
        digest.update(data)
        bytes_read += len(data)
        yield chunk_no, bytes_read == size, bytes_read, base64.b32encode(
            digest.digest()
        ).decode(), data
        if bytes_read == size:
            return


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    batch, estimated_bytes = [], 0
    for row in rows:
        batch.append(row)
        estimated_bytes += len(row[-1]) + 512
        if estimated_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*batch)), CHUNK_SCHEMA)
            batch, estimated_bytes = [], 0
    if batch:
        yield pa.record_batch(list(zip(*batch)), CHUNK_SCHEMA)
