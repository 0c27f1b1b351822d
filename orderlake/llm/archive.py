"""Write pages to WARC archives, and read them back.

Records are sorted by page id into ranges of near equal bytes, and each range is
written by one task as a row of files that end at a compressed size. Headers and
digests are made anew from the payload. Of equal payloads of some length, one is
stored; the others are revisit records that refer to it.

A task writes under a name of its own and renames a finished file. The manifest
lists the finished files and is written last, so files of a lost task are never
read. Names and contents depend on the pages alone: a second try or a second
run writes the same bytes.

Defined results for odd input: null pages have an empty payload, and null URLs no
target header. A null page id has an empty record name and comes first in order.
Rows that repeat a page id are written each; payloads are told apart by digest, so
different pages under one id keep their own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.grouped import Group, stream_groups
from orderlake.llm.sharding import range_of, splitters
from orderlake.llm.tables import read, store
from orderlake.session import run_dir

RANGE_BYTES = 1 << 25  # payload of a range
RANGES = 4096  # at most; beyond that ranges grow, and have more files
FILE_BYTES = 1 << 28  # compressed size at which the next file begins
LEAST_REVISIT = 1000  # bytes of payload
NAME = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it. Names that only Spark
    has for a store are put in the form that Arrow knows."""
    for spark_name, own in (("^file:/+", "/"), ("^dbfs:/+", "/dbfs/"), ("^s3[an]://", "s3://")):
        folder = re.sub(spark_name, own, folder)
    return fs.FileSystem.from_uri(folder)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A WARC record without compression."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    kind = "response" if refers_to is None else "revisit"
    if refers_to is None:
        block += payload
    sha1 = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{NAME}{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{NAME}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{sha1(payload)}", f"WARC-Block-Digest: sha1:{sha1(block)}",
              "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Writer(Group):
    """Writes the files of a range."""

    def __init__(self, folder: str, file_bytes: int, date: str):
        self.fs, self.folder = open_folder(folder)
        self.file_bytes, self.date, self.refers = file_bytes, date, {}
        self.out, self.files = None, []

    def head(self, rows):
        self.refers.update(zip(zip(rows["page_id"].to_pylist(), rows["digest"].to_pylist()), rows["refers_to"].to_pylist()))

    def rows(self, rows):
        for page_id, url, html, part in zip(*(rows[c].to_pylist() for c in ("page_id", "url", "html", "part"))):
            if self.out is None:
                self.name, self.temporary = f"{part:06d}-{len(self.files):06d}.warc.gz", f"{self.folder}/{uuid.uuid4().hex}.open"
                self.out, self.size, self.records = self.fs.open_output_stream(self.temporary, compression=None), 0, 0
            packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # each record is a gzip member, without a time
            payload = (html or "").encode()
            first = self.refers.get((page_id, hashlib.sha1(payload).hexdigest()))
            data = packer.compress(record(page_id, url, payload, first, self.date)) + packer.flush()
            self.out.write(data)
            self.size, self.records = self.size + len(data), self.records + 1
            if self.size >= self.file_bytes:
                self._commit()

    def _commit(self):
        self.out.close()
        self.fs.move(self.temporary, f"{self.folder}/{self.name}")
        self.files.append((self.name, self.size, self.records))
        self.out = None

    def end(self):
        if self.out is not None:
            self._commit()
        return pa.table(list(zip(*self.files)) or [[]] * 3, schema=pa.schema([("file", pa.string()), ("bytes", pa.int64()), ("records", pa.int64())]))


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, range_bytes: int = RANGE_BYTES,
                   date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id, url, html)`` to the shared ``folder``. Returns the
    manifest ``(file, bytes, records)``, stored beside the files."""
    where, path = open_folder(folder)
    where.create_dir(path, recursive=True)
    payload = F.coalesce("html", F.lit(""))
    thin = store(pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).cast("bigint").alias("size")), "payload_digests")
    equal = thin.filter(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    revisits = thin.join(equal.filter("n > 1"), "digest").filter("page_id <> refers_to").select("page_id", "digest", "refers_to")

    total = thin.agg(F.sum(F.col("size") + 1)).first()[0] or 0
    cuts = splitters(thin.select("page_id", (F.col("size") + 1).alias("size")), "page_id", "size", min(RANGES, total // range_bytes + 1))
    part = F.coalesce(range_of(F.col("page_id"), cuts), F.lit(0)).cast("bigint")
    files = stream_groups(revisits.withColumn("range", part), pages.select("page_id", "url", "html", part.alias("part"), part.alias("range")),
                          "range", lambda: _Writer(folder, file_bytes, date), "file string, bytes bigint, records bigint", order="page_id")
    files.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(files.schema).parquet(f"{folder}/manifest")


def records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in an open, unpacked archive."""
    while source.readline():
        headers = {}
        while line := source.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name.lower()] = value
        block = source.read(int(headers["content-length"]))
        assert source.read(4) == b"\r\n\r\n", "a record has another length than its header says"
        yield headers, block


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to, payload)``
    for each record of the manifest's files. A revisit has no payload. Stored
    payloads are held against their digests."""

    def row(headers, block):
        head, _, payload = block.partition(b"\r\n\r\n")
        digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
        page = lambda name: int(own) if (own := headers.get(name, "").removeprefix(f"<{NAME}").removesuffix(">")) else None
        kind = headers["warc-type"]
        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {headers['warc-record-id']} is damaged")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        return page("warc-record-id"), size, digest, kind, page("warc-refers-to"), payload if kind == "response" else None

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def run(batches):
        where, path = open_folder(folder)
        for name in (x for batch in batches for x in batch.column(0).to_pylist()):
            with where.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
                rows, held = [], 0
                for headers, block in records(source):
                    rows.append(row(headers, block))
                    held += len(block)
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(
        run, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary")


def report(spark: SparkSession, root: str) -> DataFrame:
    """What the archives of all pages hold for each page."""
    pages = read(spark, root, "pages")
    folder = f"{run_dir(spark, 'archives')}/warc"
    return read_archives(write_archives(pages, folder), folder).drop("payload")
