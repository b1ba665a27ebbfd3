"""WARC archives with a two-level capture index.

Pages are sorted by URL with the host's labels reversed, so that a domain's
captures lie together.  Each task writes one archive and its index: sorted keys
in compressed blocks, and a directory with the first key of each block.  A
lookup finds the archive, then the block, then the capture by binary search,
and reads only that range.  Of pages with equal payloads, one is stored and
the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.storage import new_file, read_file
from tidewell.session import run_folder

#: Captures of an index block.
BLOCK = 1000
PAGE = "<urn:x-page:%s>"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Rows that a task hands on at a time.
ROWS = 2000
KINDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: str):
    """``http://www.Example.com/a?b`` as ``com,example,www)/a?b``; a null URL is empty."""
    parts = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#]*)(.*)$"
    given = F.coalesce(F.col(url), F.lit(""))
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(given, parts, 1)), r"\.")), ",")
    return F.when(given.rlike(parts), F.concat(host, F.lit(")"), F.regexp_extract(given, parts, 2))).otherwise(given)


def _record(kind: str, page: int | None, url: str, date: str, digest: str, size: int, payload: bytes, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    address = re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url)
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": PAGE % ("" if page is None else page),
        "WARC-Date": date,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + len(payload),
    }
    if refers_to is not None:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": PAGE % refers_to}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + http + payload + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write (page_id, url, html) to ``folder``; returns a row for each archive.

    Of pages whose payloads are equal and hold at least ``least_bytes`` bytes,
    the one with the smallest id (then URL) is stored as a response and the
    others as revisits of it.  Pages without an id are always responses.  A
    null html is an empty payload.  The list of archives, each with its first
    key, is also stored as ``folder/archives``.
    """
    spark = pages.sparkSession
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    page = F.col("page_id").cast("long").alias("page_id")
    rows = pages.select(url_key("url").alias("key"), page, F.sha1(html).alias("digest"), F.coalesce("url", F.lit("")).alias("url"), html.alias("html"))
    light = rows.where(F.length("html") >= least_bytes).where("page_id is not null").select("digest", "page_id", "key")
    first = light.groupBy("digest").agg(F.min(F.struct("page_id", "key")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = light.join(first.select("digest", "first"), "digest").where(F.struct("page_id", "key") != F.col("first"))
    none = F.lit(None)
    marks = again.select("key", "page_id", "digest", none.cast("string").alias("url"), none.cast("binary").alias("html"), F.col("first.page_id").alias("refers_to"))
    both = marks.distinct().unionByName(rows.withColumn("refers_to", none.cast("long")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A mark goes right before the page that it makes a revisit.
    ordered = both.repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id", "digest", F.col("url").isNotNull())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        name = f"part-{TaskContext.get().partitionId():06d}"
        entries: list[tuple[str, int | None, int, int]] = []
        directory: list[tuple[str, int | None, int, int]] = []
        at = index_at = count = 0
        mark, refers_to, before = None, None, None
        with new_file(folder, f"{name}.warc.gz") as archive, new_file(folder, f"{name}.idx") as index:

            def close_block() -> None:
                nonlocal index_at
                data = zlib.compress(json.dumps(entries).encode(), 6)
                directory.append((entries[0][0], entries[0][1], index_at, len(data)))
                index.write(data)
                index_at += len(data)
                entries.clear()

            while first is not None:
                for key, page, digest, url, payload, target in zip(*(c.to_pylist() for c in first.columns)):
                    own = (key, page, digest)
                    if url is None:
                        mark, refers_to = own, target
                        continue
                    # A repeated row revisits the one before it.
                    same = page is not None and own == before and len(payload) >= least_bytes
                    goal = refers_to if own == mark else page if same else None
                    before = own
                    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
                    data = _record("revisit" if goal is not None else "response", page, url, date, sha1, len(payload), b"" if goal is not None else payload, goal)
                    archive.write(data)
                    entries.append((key, page, at, len(data)))
                    at += len(data)
                    count += 1
                    if len(entries) == BLOCK:
                        close_block()
                first = next((b for b in batches if len(b)), None)
            if entries:
                close_block()
            data = zlib.compress(json.dumps(directory).encode(), 6)
            index.write(data)
        if directory:
            yield pa.RecordBatch.from_pylist(
                [{"archive": name, "first_key": directory[0][0], "first_page": directory[0][1], "directory_at": index_at, "directory_bytes": len(data), "captures": count}]
            )

    ordered.mapInArrow(write, "archive string, first_key string, first_page long, directory_at long, directory_bytes long, captures long").write.parquet(f"{folder}/archives")
    return spark.read.parquet(f"{folder}/archives")


def _order(key: str, page: int | None) -> tuple[bytes, int]:
    """Order of captures: by the bytes of the key, then by id with nulls first."""
    return key.encode(), -(1 << 63) if page is None else page


class CaptureIndex:
    """Finds captures in a folder of archives; holds one directory and one block."""

    def __init__(self, folder: str, archives: list[tuple[str, str, int | None, int, int]]):
        self.folder = folder
        self.archives = sorted(archives, key=lambda a: _order(a[1], a[2]))
        self.firsts = [_order(a[1], a[2]) for a in self.archives]
        self.open = lru_cache(4)(lambda name: read_file(f"{folder}/{name}"))
        self.directory = lru_cache(1)(self._directory)
        self.block = lru_cache(1)(self._block)

    def _read(self, name: str, at: int, size: int) -> bytes:
        file = self.open(name)
        file.seek(at)
        return file.read(size)

    def _directory(self, archive: int) -> tuple[list[tuple[bytes, int]], list[list]]:
        name, _, _, at, size = self.archives[archive]
        blocks = json.loads(zlib.decompress(self._read(f"{name}.idx", at, size)))
        return [_order(b[0], b[1]) for b in blocks], blocks

    def _block(self, archive: int, at: int, size: int) -> tuple[list[tuple[bytes, int]], list[list]]:
        rows = json.loads(zlib.decompress(self._read(f"{self.archives[archive][0]}.idx", at, size)))
        return [_order(r[0], r[1]) for r in rows], rows

    def find(self, key: str, page: int | None) -> Iterator[bytes]:
        """Records of all captures of a page under this key."""
        wanted = _order(key, page)
        # Captures of one page lie in one archive, but may go over several blocks.
        archive = bisect_right(self.firsts, wanted) - 1
        if archive < 0:
            return
        firsts, blocks = self.directory(archive)
        last = bisect_right(firsts, wanted) - 1
        start = last
        while start > 0 and firsts[start] == wanted:
            start -= 1
        for number in range(max(start, 0), last + 1):
            keys, rows = self.block(archive, *blocks[number][2:])
            stop = bisect_right(keys, wanted)
            begin = bisect_right(keys, (wanted[0], wanted[1] - 1))
            for _, _, at, size in rows[begin:stop]:
                yield self._read(f"{self.archives[archive][0]}.warc.gz", at, size)


def parse_record(data: bytes) -> dict:
    """Fields of a stored page; the payload's size and digest are those of the full payload."""
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")
    payload = payload[:-4]
    page = lambda name: int(m[1]) if (m := re.search(r"(-?\d+)>$", fields.get(name, ""))) else None
    if fields["WARC-Type"] == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return {
        "page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "url": fields["WARC-Target-URI"], "payload": payload,
    }


def read_captures(wanted: DataFrame, folder: str, payload: bool = False) -> DataFrame:
    """Look up (page_id, url) rows in the archives of ``folder``; with ``payload``, also url and payload.

    A page that was stored several times gives as many rows, and one that was
    never stored gives none.  Repeated rows of ``wanted`` count once.
    """
    spark = wanted.sparkSession
    # One row per archive.
    archives = [tuple(r)[:5] for r in spark.read.parquet(f"{folder}/archives").collect()]
    kinds = KINDS + (", url string, payload binary" if payload else "")
    names = [k.split()[0] for k in kinds.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(folder, archives)
        schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[k.split()[1]]) for n, k in zip(names, kinds.split(", "))])
        found: list[dict] = []
        for batch in batches:
            for key, page in zip(*(c.to_pylist() for c in batch.columns)):
                for data in index.find(key, page):
                    row = parse_record(data)
                    found.append({n: row[n] for n in names})
                    if len(found) == ROWS:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    keys = wanted.select(url_key("url").alias("key"), F.col("page_id").cast("long").alias("page_id")).distinct()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # In order of the archives, so that each task reads on from where it is.
    return keys.repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(run, kinds)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages in the shared folder and read every one back through the index."""
    folder = run_folder(pages.sparkSession, "web_archive")
    write_archives(pages, folder)
    return read_captures(pages, folder)
