"""Writing pages as WARC archives, reading them back, and ordering their captures.

Archives are standard ``warc.gz`` files: one gzip member per record.  Spark's
text writer stores them with an empty gzip member as the line separator,
which decompresses to nothing, so any WARC reader accepts the files while
Spark can still split them at record borders and read each record alone.

Of pages with equal payloads the one with the largest id is stored as a
response; the others become revisit records, which keep their HTTP headers
and point to that response instead of repeating the payload.

The capture index is an external merge sort.  Each task that reads archives
writes its captures as one sorted run.  The runs are dealt out by ranges of
(URL key, time, id), and each range merges the pieces it received with a
loser tree, so the partitions together list every URL's history in order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import run_dir
from .common import map_batches, staged

EMPTY_MEMBER = gzip.compress(b"", mtime=0).decode("latin-1")
FILE_OPTIONS = {"lineSep": EMPTY_MEMBER, "encoding": "ISO-8859-1"}
UNKNOWN_TIME = "1970-01-01T00:00:00Z"
RUN_ROWS = 1 << 19
CHUNK_ROWS = 1000  # of a run, in memory while runs are merged
CAPTURE = "url_key string, captured_at string, id long, record_type string, refers_to long, digest string, bytes long"
FIELDS = [part.split()[0] for part in CAPTURE.split(", ")]


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top domain down, then path and query, in lower case."""
    try:
        parts = urlsplit(url.strip())
        labels = (parts.hostname or "").removeprefix("www.").split(".")
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url.lower()
    return f"{','.join(reversed(labels))}{port}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}".lower()


def make_record(ident: int, url: str, time: str, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member; a revisit holds the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:capture:{ident}>", f"WARC-Date: {time}",
            f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}",
            f"WARC-Payload-Digest: sha1:{_base32(hashlib.sha1(payload).digest())}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:capture:{refers_to}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(head).encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers (names in lower case) and payload of one gzip member."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    warc = _headers(head)
    block = rest[:int(warc["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return warc, _headers(http), payload


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in pairs}


def _ident(uri: str | None) -> int | None:
    return None if uri is None else int(uri.strip("<>").rpartition(":")[2])


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("id", "url", "time", "payload", "refers_to"))
        members = [make_record(*row) for row in zip(*columns, strict=True)]
        yield pa.record_batch([pa.array(members, pa.binary())], names=["member"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Captures of this task's archives, as sorted runs."""
    run: list[tuple] = []
    for batch in batches:
        for member in batch["member"].to_pylist():
            warc, http, payload = parse_record(member)
            digest, kind = warc["warc-payload-digest"].removeprefix("sha1:"), warc["warc-type"]
            if kind == "response" and digest != _base32(hashlib.sha1(payload).digest()):
                raise ValueError(f"payload of {warc['warc-record-id']} does not match its digest")
            run.append((url_key(warc["warc-target-uri"]), warc["warc-date"], _ident(warc["warc-record-id"]), kind,
                        _ident(warc.get("warc-refers-to")), digest, int(http["content-length"])))
        if len(run) >= RUN_ROWS:
            yield _captures(sorted(run, key=_order))
            run = []
    yield _captures(sorted(run, key=_order))


def _order(capture: tuple) -> tuple:
    return capture[:3]


def _captures(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=FIELDS)


class Pieces:
    """Sorted runs kept in a temporary file, each read back a chunk at a time."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self.chunks: list[list[tuple[int, int]]] = []

    def add(self, rows: list[tuple], new_run: bool) -> None:
        """Append rows to the last run, or begin another one with them."""
        if new_run:
            self.chunks.append([])
        start = self.file.seek(0, 2)
        pickle.dump(rows, self.file)
        self.chunks[-1].append((start, self.file.tell() - start))

    def runs(self) -> list[Iterator[tuple]]:
        return [self._read(chunks) for chunks in self.chunks]

    def _read(self, chunks: list[tuple[int, int]]) -> Iterator[tuple]:
        for start, size in chunks:
            self.file.seek(start)
            yield from pickle.loads(self.file.read(size))


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its last match."""
    streams = [iter(run) for run in runs]
    size = len(streams)
    heads = [next(stream, None) for stream in streams]

    def before(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return (_order(heads[a]), a) < (_order(heads[b]), b)

    losers = [-1] * size
    winner = -1
    for leaf in range(size):  # a node's first visitor waits there for the winner of the other side
        player, node = leaf, (leaf + size) // 2
        while node and losers[node] != -1:
            if before(losers[node], player):
                losers[node], player = player, losers[node]
            node //= 2
        losers[node] = player
        winner = player if node == 0 else winner
    while size and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(streams[winner], None)
        node = (winner + size) // 2
        while node:
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted pieces of one range; a piece ends where the order steps back.

    Pieces wait in a temporary file, so a range need not fit in memory.
    """
    with tempfile.TemporaryFile() as file:
        pieces, last, rows = Pieces(file), None, []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in FIELDS), strict=True):
                steps_back = last is not None and _order(row) < last
                if rows and (steps_back or len(rows) == CHUNK_ROWS):
                    pieces.add(rows, begins)
                    rows = []
                if not rows:
                    begins = last is None or steps_back
                last = _order(row)
                rows.append(row)
        if rows:
            pieces.add(rows, begins)
        part: list[tuple] = []
        for row in merge_runs(pieces.runs()):
            part.append(row)
            if len(part) == 10_000:
                yield _captures(part)
                part = []
        yield _captures(part)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", time_col: str | None = None, min_bytes: int = 0) -> None:
    """Write one WARC record per page into a new folder.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the largest
    id is a response and the rest revisit it.  NULL html is an empty payload,
    a NULL URL an empty one, a missing time the start of 1970.  Pages without
    an id are left out, as a record must be named.  An id that recurs names as
    many records.
    """
    time = F.lit(None) if time_col is None else F.date_format(pages[time_col], "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = pages.select(pages[id_col].cast("long").alias("id"), F.coalesce(pages[url_col], F.lit("")).alias("url"),
                        F.coalesce(time, F.lit(UNKNOWN_TIME)).alias("time"),
                        F.coalesce(pages[html_col].cast("binary"), F.lit(b"")).alias("payload")).where("id IS NOT NULL")
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    digests = rows.select(F.col("id").alias("copy"), "digest", F.octet_length("payload").alias("bytes")).where(
        F.col("bytes") >= min_bytes)
    groups = (digests.groupBy("digest", "bytes").agg(F.max("copy").alias("refers_to"), F.min("copy").alias("least"))
                     .where("least < refers_to").drop("least"))
    revisits = digests.join(groups, ["digest", "bytes"]).where("copy < refers_to").select(
        F.col("copy").alias("id"), "digest", "refers_to").distinct()
    full = rows.join(revisits, ["id", "digest"], "left").drop("digest")
    members = map_batches(full, _write, "member binary")
    members.select(F.col("member").cast("string")).write.options(**FILE_OPTIONS).text(folder)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of archives written here, ordered by URL key, time and id across all partitions.

    Columns: url_key, captured_at, id, record_type, refers_to, digest (base32
    SHA-1 of the full payload) and bytes (its length).
    """
    members = spark.read.options(**FILE_OPTIONS).text(folder).select(F.col("value").cast("binary").alias("member"))
    runs = staged(map_batches(members, _read, CAPTURE), "capture_runs")
    return map_batches(runs.repartitionByRange("url_key", "captured_at", "id"), _merge, CAPTURE)


def archive_pages(pages: DataFrame, **columns) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and return their ordered captures."""
    folder = run_dir(pages.sparkSession, "archives")
    write_archives(pages, folder, **columns)
    return read_captures(pages.sparkSession, folder)
