"""Web archives in WARC 1.1: a distributed writer and a sequential reader.

An archive file is a series of gzip members, one for each record, so that a
record can be read without the ones before it. The reader takes a file as a
stream: it inflates a little at a time, finds the end of the header, and then
takes exactly as many bytes as ``Content-Length`` frames. Only one record is
in memory. Payload and block digests are computed anew and compared; a
mismatch, a truncated member or trailing data is an error.

A payload that was archived before under the same digest is written as a
``revisit``, which refers to the first record instead of repeating the bytes.

Defined results: null html is an empty payload; an empty table gives no
files; rows that repeat a page id are written each; a page without an id has
a record without one, and never stands for others. Files go to any store that
``pyarrow.fs`` reaches from all executors.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partgraph.llm.text import written
from partgraph.session import scratch_path
from partgraph.sources.tables import read_table

# Below this size a reference costs as much as the payload.
SMALLEST_REVISIT = 100
READ_BYTES = 1 << 18
# A new file is begun beyond this size, as archives commonly do.
FILE_BYTES = 1 << 30
ARCHIVED_AT = "1970-01-01T00:00:00Z"
HEADER_END = b"\r\n\r\n"

RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path within it."""
    return fs.FileSystem.from_uri(path if "://" in path or not path.startswith("file:") else f"file://{path[5:]}")


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, archived_at: str = ARCHIVED_AT) -> bytes:
    """One record as its own gzip member."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": archived_at,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%"),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = _record_id(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(head.encode() + block + HEADER_END) + deflate.flush()


class _Member:
    """One gzip member, inflated only as far as it is asked for."""

    def __init__(self, stream, waiting: bytes):
        self.stream, self.waiting = stream, waiting
        self.inflate, self.ready = zlib.decompressobj(31), bytearray()

    def fill(self) -> bool:
        """Inflate some more; False at the member's end."""
        if self.inflate.eof:
            return False
        data = self.waiting or self.stream.read(READ_BYTES)
        if not data:
            raise ValueError("the archive ends within a record")
        self.ready += self.inflate.decompress(data, READ_BYTES)
        self.waiting = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        """What stands before a mark, which is passed over."""
        start = 0
        while (at := self.ready.find(mark, start)) < 0:
            start = max(0, len(self.ready) - len(mark))
            if not self.fill():
                raise ValueError("a record has no end of header")
        found = bytes(self.ready[:at])
        del self.ready[: at + len(mark)]
        return found

    def take(self, length: int) -> bytes:
        while len(self.ready) < length:
            if not self.fill():
                raise ValueError("a record is shorter than its Content-Length")
        found = bytes(self.ready[:length])
        del self.ready[:length]
        return found


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _verified(data: bytes, digest: str | None) -> None:
    if digest != f"sha256:{hashlib.sha256(data).hexdigest()}":
        raise ValueError(f"a record's bytes don't match its digest {digest}")


def read_records(stream) -> Iterator[tuple]:
    """The records of an archive stream, as rows of ``RECORDS``."""
    waiting = stream.read(READ_BYTES)
    while waiting:
        member = _Member(stream, waiting)
        fields = _fields(member.until(HEADER_END))
        block = member.take(int(fields["content-length"]))
        if member.take(len(HEADER_END)) != HEADER_END:
            raise ValueError("a record doesn't end where its Content-Length says")
        while member.fill():
            pass
        if member.ready:
            raise ValueError("a gzip member holds more than one record")
        _verified(block, fields.get("warc-block-digest"))
        http, _, payload = block.partition(HEADER_END)
        response = fields["warc-type"] == "response"
        if response:
            _verified(payload, fields.get("warc-payload-digest"))
        yield (
            _page_id(fields["warc-record-id"]), int(_fields(http)["content-length"]),
            fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"],
            None if response else _page_id(fields["warc-refers-to"]), fields["warc-target-uri"],
            payload if response else None,
        )
        waiting = member.waiting or stream.read(READ_BYTES)


def revisited_pages(pages: DataFrame, smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload another page, with
    a smaller id, has already. Only digests are shuffled. Pages that share an id
    are told apart by their payload's ``digest``."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    digests = pages.filter((F.octet_length(payload) >= smallest) & F.col("page_id").isNotNull()).select(
        "page_id", F.sha2(payload, 256).alias("digest")
    )
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    repeated = written(firsts.filter("refers_to < last").drop("last"), "repeated-payloads")
    return digests.join(repeated, "digest").filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as archive files into a folder that all
    executors reach; returns (path, records) of the files. A task that runs
    again writes new files, and only those of the one that counts are listed."""
    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        store.create_dir(base, recursive=True)
        name, sink, size, records = "", None, 0, 0

        def closed() -> pa.RecordBatch:
            sink.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(4))):
                page_id, url, html, refers_to = (value.as_py() for value in row)
                if sink is None:
                    name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    sink = store.open_output_stream(f"{base}/{name}", compression=None)
                record = format_record(page_id, url, (html or "").encode("utf-8", "surrogatepass"), refers_to)
                sink.write(record)
                size, records = size + len(record), records + 1
                if size >= FILE_BYTES:
                    yield closed()
                    sink = None
        if sink is not None:
            yield closed()

    revisits = written(revisited_pages(pages), "revisited-pages")
    digest = F.sha2(F.coalesce(F.col("html"), F.lit("")), 256).alias("digest")
    named = pages.select("page_id", "url", "html", digest)
    rows = named.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    return written(rows.mapInArrow(archived, "path string, records long"), "archive-files")


def read_archives(files: DataFrame) -> DataFrame:
    """The records of archive files named by a ``path`` column; each file is
    read from start to end by one task."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
            ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, base = _store(path)
                with store.open_input_stream(base, compression=None) as stream:
                    rows, size = [], 0
                    for row in read_records(stream):
                        rows.append(row)
                        size += row[1]
                        if len(rows) == 1000 or size > 1 << 23:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    tasks = max(1, files.count())
    return files.select("path").repartition(tasks).mapInArrow(records, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then read the archives back and list their records."""
    files = write_archives(read_table(spark, tables_dir, "pages"), scratch_path(spark, "archives"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
