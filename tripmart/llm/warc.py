"""Web pages in WARC archives: one compressed record per page, equal pages stored once."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.storage import storage

_READ_BYTES = 1 << 16
_ROWS_HELD_BYTES = 8 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID = re.compile(r"<urn:page:(-?[0-9]*)>")


class Record(NamedTuple):
    """One record of an archive: its headers by lower-case name, and its block."""

    headers: dict[str, str]
    block: bytes


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _named(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _numbered(name: str | None) -> int | None:
    number = _PAGE_ID.fullmatch(name)[1] if name else ""
    return int(number) if number else None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None = None) -> bytes:
    """A page as one gzip member; with ``refers_to`` as a revisit that leaves out the payload."""
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _named(page_id)),
        ("WARC-Date", date),
        ("Content-Type", "application/http;msgtype=response"),
        ("WARC-Payload-Digest", f"sha1:{_sha1(payload)}"),
        ("WARC-Block-Digest", f"sha1:{_sha1(block)}"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        # characters that would end the header line are no part of a URL
        plain = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
        headers.append(("WARC-Target-URI", plain))
    if revisit:
        headers += [("WARC-Refers-To", _named(refers_to)), ("WARC-Profile", _REVISIT_PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _members(source: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member of a file, read from start to end in small pieces."""
    data = source.read(_READ_BYTES)
    while data:
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(data))
            data = member.unused_data if member.eof else source.read(_READ_BYTES)
        yield b"".join(parts)
        data = data or source.read(_READ_BYTES)


def read_records(source: BinaryIO) -> Iterator[Record]:
    """All records of an archive in order, each checked against its length and digests.

    Raises ValueError where a record is cut off, longer or shorter than it says, or damaged.
    """
    for member in _members(source):
        head, _, rest = member.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = int(headers.get("content-length", -1))
        block = rest[:length]
        if not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n" or len(block) != length:
            raise ValueError(f"record {headers.get('warc-record-id')} does not have its stated length")
        payload = block.partition(b"\r\n\r\n")[2]
        checks = [("warc-block-digest", block)]
        if headers["warc-type"] == "response":
            checks.append(("warc-payload-digest", payload))
        for name, data in checks:
            if name in headers and headers[name] != f"sha1:{_sha1(data)}":
                raise ValueError(f"record {headers.get('warc-record-id')} does not match its {name}")
        yield Record(headers, block)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write a record for every page under ``folder``, with the payload once for equal pages.

    ``pages`` has ``page_id``, ``url`` and ``html`` (NULL: an empty page); other columns are
    ignored. Of pages with equal content of at least ``min_revisit_bytes`` bytes, the one with
    the largest ``page_id`` is stored as response and the others as revisits that refer to it.
    Rows that repeat that page are responses too. A page without id is never referred to. An
    empty table gives an empty list of archives.

    Each task writes one archive under a new name and reports it. The table ``archives``, stored
    once all tasks have finished, says which files belong to the result, so that repeated or
    failed attempts leave no trace in it. ``folder`` is a path or URI that executors can write to.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    known = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    known = known.withColumn("digest", F.sha1("html"))
    originals = (
        known.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select("digest", "original")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    # Spark divides the pages of a very common content among tasks, as this join keeps them all
    records = known.join(originals, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        name, sink, n_records = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for page_id, url, html, original in zip(*batch.columns, strict=True):
                if sink is None:
                    store.create_dir(root, recursive=True)
                    sink = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = html.as_buffer().to_pybytes()
                sink.write(record_bytes(page_id.as_py(), url.as_py(), payload, date, original.as_py()))
                n_records += 1
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [n_records]})

    records.mapInArrow(write, "file string, n_records long").write.parquet(f"{folder}/archives")


_STORED = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def _stored(record: Record, payloads: bool) -> tuple:
    http, _, payload = record.block.partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)
    headers, response = record.headers, record.headers["warc-type"] == "response"
    return (
        _numbered(headers["warc-record-id"]),
        headers.get("warc-target-uri"),
        headers["warc-type"],
        _numbered(headers.get("warc-refers-to")),
        int(length[1]),
        headers["warc-payload-digest"].removeprefix("sha1:"),
        payload if payloads and response else None,
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The pages stored under ``folder`` by :func:`write_archives`, one row per record.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in base 32) describe the whole page, for
    revisits too; ``payload`` is NULL for revisits, and for all pages if ``payloads`` is off.
    Every archive is read by one task from start to end, and every record is checked.
    """
    archives = spark.read.parquet(f"{folder}/archives").select("file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        rows, held = [], 0

        def packed() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(_STORED)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _STORED, strict=True)], schema=_STORED)

        for batch in batches:
            for name in batch["file"].to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as source:
                    for record in read_records(source):
                        rows.append(_stored(record, payloads))
                        held += 500 + len(rows[-1][-1] or b"")
                        if held >= _ROWS_HELD_BYTES:
                            yield packed()
                            rows, held = [], 0
        yield packed()

    # a number of its own keeps Spark from merging these tiny partitions into one task
    return archives.repartition(max(archives.count(), 1)).mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long,"
        " payload_digest string, payload binary",
    )
