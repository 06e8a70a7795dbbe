"""Writing web pages to WARC archives, and reading them back.

Pages are dealt to shards by ranges of their id and sorted within them, so the
same pages always give the same files.  Each record is its own gzip member.  A
shard starts a new file when the current one reaches its compressed size.
Pages whose payload an earlier page already has become revisit records that
name that page.

Tasks write under temporary names and report each finished file to a manifest.
Only files of the manifest are then given their final names, so what a lost or
repeated task leaves behind is never read.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.llm.texts import stored

MANIFEST = "manifest.parquet"
_FILES = "shard bigint, part int, name string, temporary string, records bigint, bytes bigint, sha256 string"
_RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the path in it."""
    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}')}>"


def _member(page: dict, captured: str) -> bytes:
    """One WARC record as a gzip member, with all headers derived from the page."""
    payload: bytes = page["payload"]
    digest = page["digest"]
    original = page["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": captured,
        "WARC-Target-URI": " ".join((page["url"] or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "X-Page-ID": "" if page["page_id"] is None else page["page_id"],
    }
    if original is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = _record_id(original, digest)
        headers["X-Refers-To-Page-ID"] = original
    headers["Content-Type"] = "application/http;msgtype=response"
    headers["Content-Length"] = len(block)
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def with_originals(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Pages as (page_id, url, payload, digest, refers_to): the smallest id with an equal payload, if not its own."""
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    # Stored first, so that the planner knows the size of this table: when few payloads repeat, the
    # pages need not be shuffled to find them.
    shared = stored(
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
        .select("digest", "first"),
        "warc-payloads",
    )
    linked = rows.join(shared, "digest", "left")
    return linked.select(
        "page_id", "url", F.col("payload").cast("binary").alias("payload"), "digest",
        F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to"),
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    ids_per_shard: int = 2_000,
    file_bytes: int = 256 << 20,
    least_bytes: int = 100,
    captured: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write pages (page_id, url, html) as WARC files in ``folder``; returns the manifest.

    ``folder`` must be new and reachable from every executor.  A null html is an
    empty payload, a null url an empty one, and pages with a null id form a
    shard of their own.  Repeated rows are written each; equal payloads of one
    id do not revisit each other.  Payloads under ``least_bytes`` are always
    written out.  An empty table writes an empty manifest.  Other columns are
    not read.  All records carry the capture time ``captured``.
    """
    shard = F.floor(F.col("page_id") / F.lit(ids_per_shard)).cast("long")
    dealt = with_originals(pages, least_bytes).withColumn("shard", shard)
    ordered = dealt.repartition("shard").sortWithinPartitions("shard", "page_id", "digest", "url")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        system.create_dir(f"{root}/temporary", recursive=True)
        current: dict = {}
        sink: BinaryIO | None = None

        def close() -> pa.RecordBatch:
            sink.close()
            row = current | {"sha256": current["sha256"].hexdigest()}
            return pa.RecordBatch.from_pylist([row], schema=manifest_schema)

        for batch in batches:
            for page in (row for i in range(0, batch.num_rows, 64) for row in batch.slice(i, 64).to_pylist()):
                if sink and (page["shard"] != current["shard"] or current["bytes"] >= file_bytes):
                    part = current["part"] + 1 if page["shard"] == current["shard"] else 0
                    yield close()
                    sink = None
                else:
                    part = 0
                if not sink:
                    label = "none" if page["shard"] is None else f"{page['shard']:012d}"
                    name = f"pages-{label}-{part:05d}.warc.gz"
                    temporary = f"temporary/{name}.{uuid.uuid4().hex}"
                    sink = system.open_output_stream(f"{root}/{temporary}", compression=None)
                    current = {"shard": page["shard"], "part": part, "name": name, "temporary": temporary, "records": 0, "bytes": 0, "sha256": hashlib.sha256()}
                member = _member(page, captured)
                sink.write(member)
                current["sha256"].update(member)
                current["records"] += 1
                current["bytes"] += len(member)
        if sink:
            yield close()

    manifest_schema = pa.schema([
        ("shard", pa.int64()), ("part", pa.int32()), ("name", pa.string()), ("temporary", pa.string()),
        ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string()),
    ])

    def commit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        for batch in batches:
            for row in batch.to_pylist():
                # A repeated task finds the file already under its final name.
                if system.get_file_info(f"{root}/{row['temporary']}").type != fs.FileType.NotFound:
                    system.move(f"{root}/{row['temporary']}", f"{root}/{row['name']}")
            yield batch

    spark = pages.sparkSession
    ordered.mapInArrow(write, _FILES).write.parquet(f"{folder}/written.parquet")
    written = spark.read.schema(_FILES).parquet(f"{folder}/written.parquet")
    written.mapInArrow(commit, _FILES).write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.schema(_FILES).parquet(f"{folder}/{MANIFEST}")


def _records(stream: BinaryIO) -> Iterator[dict]:
    """The records of a WARC file, one at a time."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} is not closed")
        http, _, payload = block.partition(b"\r\n\r\n")
        length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
        digest = headers["warc-payload-digest"].removeprefix("sha256:")
        if headers["warc-type"] == "response" and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"record {headers['warc-record-id']} does not match its digest")
        yield {
            "page_id": int(headers["x-page-id"]) if headers["x-page-id"] else None,
            "url": headers["warc-target-uri"],
            "payload_bytes": length,
            "payload_digest": digest,
            "record_type": headers["warc-type"],
            "refers_to": int(headers["x-refers-to-page-id"]) if "x-refers-to-page-id" in headers else None,
            "payload": payload if headers["warc-type"] == "response" else None,
        }


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives that a folder's manifest names, one row per record.

    Returns page_id, url, payload_bytes, payload_digest, record_type, refers_to
    and payload (null for revisits).  Payloads are checked against their digests.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        for name in (name for batch in batches for name in batch.column("name").to_pylist()):
            with system.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(io.BufferedReader(raw)) as stream:
                held, size = [], 0
                for record in _records(stream):
                    held.append(record)
                    size += len(record["payload"] or b"")
                    if size > 4 << 20 or len(held) == 1000:
                        yield pa.RecordBatch.from_pylist(held, schema=schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema=schema)

    files = spark.read.schema(_FILES).parquet(f"{folder}/{MANIFEST}").select("name")
    # About one file to a task.  The number is given, as Spark would merge so small a table of names into one task.
    return files.repartition(max(1, files.count())).mapInArrow(read, _RECORDS)
