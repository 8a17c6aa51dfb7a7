"""Web pages written to WARC files, and read back through a two-level capture index.

Each page becomes one compressed record. Of pages with equal content, one is stored whole and
the others refer to it. The index lists every capture under its URL with the host reversed, so
that pages of a site lie together. Sorted captures are cut into compressed blocks; a sparse
directory keeps the first key of each block, and a table of one row per index file says which
directory to search. A lookup is thus two binary searches, one block and one range read.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.arrow import open_folder, record_batches, shared_run_uri

#: Payloads of at least so many bytes are stored once and referred to by their copies.
SHARED_BYTES = 100
#: Captures in a block of the index.
BLOCK = 1000

_URL = re.compile(r"(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)(.*)", re.S)
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")

_CAPTURE = pa.schema([("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_CAPTURE_SQL = "key string, file string, offset long, length long"
_PAGE = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def safe_url(url: str | None) -> str:
    """The URL without characters that would break a header line; empty for null."""
    return _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url or "")


def capture_key(url: str | None, page_id: int | None) -> str:
    """The page's place in the index: its URL with the host's parts reversed, then its id."""
    url = safe_url(url)
    m = _URL.match(url)
    return f"{','.join(reversed(m[1].lower().split('.')))}){m[2] or '/'} {page_id}" if m else f"{url} {page_id}"


def record(page: dict) -> bytes:
    """One WARC record, compressed by itself. A revisit keeps the HTTP headers, with the payload's length."""
    payload = (page["html"] or "").encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    body = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page['page_id']}>", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {safe_url(page['url'])}", f"WARC-Payload-Digest: sha256:{page['digest']}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}",
    ]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    return gzip.compress("\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def parsed(raw: bytes) -> tuple:
    """page_id, payload_bytes, payload_digest, record_type, refers_to and payload of a record."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: None if (m := re.fullmatch(r"<urn:page:(-?\d+)>", headers.get(name, ""))) is None else int(m[1])
    kind = headers["WARC-Type"]
    if kind == "response":
        return number("WARC-Record-ID"), len(payload), hashlib.sha256(payload).hexdigest(), kind, None, payload
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return number("WARC-Record-ID"), size, headers["WARC-Payload-Digest"].removeprefix("sha256:"), kind, number("WARC-Refers-To"), None


def _records(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[tuple]:
    """Writes a task's pages as one file; a task run again writes a file of another name."""
    system, root = open_folder(folder)
    name, out, offset = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
    for batch in batches:
        for page in batch.to_pylist():
            if out is None:
                system.create_dir(root, recursive=True)
                out = system.open_output_stream(f"{root}/{name}", compression=None)
            raw = record(page)
            out.write(raw)
            yield capture_key(page["url"], page["page_id"]), name, offset, len(raw)
            offset += len(raw)
    if out is not None:
        out.close()


def _index_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[tuple]:
    """Writes a task's sorted captures as blocks, then their directory and its length."""
    system, root = open_folder(folder)
    name, out, directory, held, offset = f"captures-{uuid.uuid4().hex}.idx", None, [], [], 0

    def block() -> bytes:
        return gzip.compress("\n".join(map(json.dumps, held)).encode(), 6, mtime=0)

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if out is None:
                system.create_dir(root, recursive=True)
                out = system.open_output_stream(f"{root}/{name}", compression=None)
            held.append(row)
            if len(held) == BLOCK:
                directory.append((held[0][0], offset, offset + out.write(raw := block())))
                held, offset = [], offset + len(raw)
    if out is None:
        return
    if held:
        directory.append((held[0][0], offset, offset + out.write(raw := block())))
    raw = gzip.compress(json.dumps(directory).encode(), 6, mtime=0)
    out.write(raw + len(raw).to_bytes(8, "little"))
    out.close()
    yield directory[0][0], name


class _IndexFile:
    """One index file: its directory in memory, and the last block read."""

    def __init__(self, system, path: str):
        self.source, self.last = system.open_input_file(path), (None, [])
        end = self.source.size() - 8
        size = int.from_bytes(self.source.read_at(8, end), "little")
        self.directory = json.loads(gzip.decompress(self.source.read_at(size, end - size)))
        self.firsts = [d[0] for d in self.directory]

    def captures(self, key: str) -> Iterator[list]:
        at = max(0, bisect_left(self.firsts, key) - 1)
        while at < len(self.firsts) and self.firsts[at] <= key:
            if self.last[0] != at:
                _, start, end = self.directory[at]
                self.last = at, [json.loads(x) for x in gzip.decompress(self.source.read_at(end - start, start)).split(b"\n")]
            rows = self.last[1]
            first = bisect_left(rows, key, key=lambda r: r[0])
            yield from rows[first : bisect_right(rows, key, key=lambda r: r[0])]
            at += 1


@dataclass
class WebArchive:
    """WARC files and their capture index under ``folder``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(cls, pages: DataFrame, folder: str | None = None) -> WebArchive:
        """Writes one record for each row of ``pages`` (page_id, url, html); other columns are ignored.

        A null html is an empty payload. Among rows with equal payloads of ``SHARED_BYTES`` or
        more, those with the smallest page_id are stored whole, the rest as revisits of it; a row
        without an id is stored whole only if no equal row has one. Repeated rows give a record
        each. An empty table makes an archive without files.
        """
        spark = pages.sparkSession
        archive = cls(spark, folder or shared_run_uri(spark, "web-archive"))
        warcs, index = f"{archive.folder}/warc", f"{archive.folder}/index"
        rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
        shared = rows.filter(F.octet_length("html") >= SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
        rows = rows.join(shared, "digest", "left").withColumn("refers_to", F.expr("if(first is null or page_id <=> first, null, first)")).drop("first", "n")
        rows.mapInArrow(lambda b: record_batches(_records(b, warcs), _CAPTURE), _CAPTURE_SQL).write.parquet(f"{archive.folder}/captures")
        captures = spark.read.schema(_CAPTURE_SQL).parquet(f"{archive.folder}/captures").repartitionByRange("key").sortWithinPartitions("key")
        files = pa.schema([("first", pa.string()), ("file", pa.string())])
        captures.mapInArrow(lambda b: record_batches(_index_files(b, index), files), "first string, file string").write.parquet(f"{archive.folder}/index-files")
        return archive

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Where the records of the given pages (page_id, url) lie: key, file, offset, length.

        A page that the archive lacks gives no row, one that it holds more than once gives all.
        """
        # One row per index file, that is per task which wrote one.
        files = sorted((r["first"], r["file"]) for r in self.spark.read.schema("first string, file string").parquet(f"{self.folder}/index-files").collect())
        firsts, index = [f[0] for f in files], f"{self.folder}/index"

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [capture_key(u, p) for u, p in zip(batch.column("url").to_pylist(), batch.column("page_id").to_pylist(), strict=True)]
                at = [bisect_right(firsts, k) - 1 for k in found]
                yield pa.RecordBatch.from_pydict({"key": found, "file": [files[i][1] if i >= 0 else None for i in at]})

        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            system, root = open_folder(index)
            name, file = None, None
            for batch in batches:
                for key, wanted in zip(batch.column("key").to_pylist(), batch.column("file").to_pylist(), strict=True):
                    if wanted != name:
                        name, file = wanted, _IndexFile(system, f"{root}/{wanted}")
                    yield from file.captures(key)

        wanted = keys.select(F.col("page_id").cast("long"), "url").distinct().mapInArrow(placed, "key string, file string").filter("file is not null")
        return wanted.repartition("file").sortWithinPartitions("file", "key").mapInArrow(lambda b: record_batches(searched(b), _CAPTURE), _CAPTURE_SQL)

    def read(self, keys: DataFrame) -> DataFrame:
        """The records of the given pages: page_id, payload_bytes, payload_digest, record_type
        (response or revisit), refers_to (the page stored whole) and payload (null for revisits)."""
        warcs = f"{self.folder}/warc"

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            system, root = open_folder(warcs)
            name, source = None, None
            for batch in batches:
                for r in batch.to_pylist():
                    if r["file"] != name:
                        name, source = r["file"], system.open_input_file(f"{root}/{r['file']}")
                    yield parsed(source.read_at(r["length"], r["offset"]))

        found = self.lookup(keys).repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
        return found.mapInArrow(lambda b: record_batches(read(b), _PAGE, 256), "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
