"""Removing long byte strings that occur more than once, by expanding suffix intervals.

Every byte of a string of ``length`` bytes that also starts anywhere else,
in the same document or another, is removed.

1. Every window of ``length`` bytes holds an anchor chosen by its content
   (see ``anchors``).  Windows can only be equal where their anchors are, so
   the surroundings of an anchor meet by the anchor's hash.  Equal
   surroundings are recognised by hash and stand for each other.
2. Different surroundings of one anchor are put in suffix order, starting at
   the anchor, with the common prefixes of neighbours.  The bytes before the
   suffixes, in that order, are their Burrows-Wheeler transform.  One breadth-
   first round extends all intervals by one byte to the left: suffixes with
   equal bytes stay together in their order, and the common prefix of new
   neighbours is one more than the least between them before.  Suffixes whose
   common prefix has reached ``length`` start a repeated string, and no prefix
   is followed beyond it.
3. An anchor with very many different surroundings is split: the windows that
   start in the earlier and in the later half of its range share a longer
   string, whose hash becomes the new meeting key.  In the end a key stands for
   one window only, where all surroundings are equal, so no group grows
   without bound and nothing is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .anchors import GRAM, Rolling, anchors
from .common import id_text, map_batches, staged, texts

GROUP_ROWS = 20_000
BLOCK_ROWS = 20_000
PLACE = "anchor long, area long, id long, start int, size int, before int"
AREA = "key long, anchor long, area long, before int, near int, text binary"
SPLIT = AREA.replace("near int,", "near int, far int,")
REPEATED = "anchor long, area long, far int, close int"
KINDS = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def _record(schema: str, columns) -> pa.RecordBatch:
    fields = [part.split() for part in schema.split(", ")]
    return pa.record_batch([pa.array(c, KINDS[kind]) for c, (_, kind) in zip(columns, fields, strict=True)],
                           names=[name for name, _ in fields])


def _rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    return _record(schema, zip(*rows, strict=True) if rows else [[]] * (schema.count(",") + 1))


def _places(length: int):
    """Every anchor with a hash of its surroundings: up to ``length`` bytes from it on and what windows add before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for ident, text in zip(batch["id"].to_pylist(), texts(batch["text"]), strict=True):
                if len(text) < length:
                    continue
                rolling = Rolling(text)
                at, keys = anchors(rolling, length)
                start, end = np.maximum(at - (length - GRAM), 0), np.minimum(at + length, len(text))
                areas = rolling.of(start, end) + (at - start).astype(np.uint64)
                parts.append((keys.view(np.int64), areas.view(np.int64), np.full(len(at), ident), start, end - start,
                              at - start))
            if parts:
                yield _record(PLACE, map(np.concatenate, zip(*parts, strict=True)))
    return run


def _cut_areas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the surroundings that have to be compared out of their documents."""
    for batch in batches:
        out = []
        for text, wanted in zip(texts(batch["text"]), batch["wanted"].to_pylist(), strict=True):
            out += [(w["anchor"], w["anchor"], w["area"], w["before"], 0, text[w["start"]:w["start"] + w["size"]])
                    for w in wanted]
        yield _rows(AREA, out)


def _split(length: int):
    """Give the windows that start far from the anchor and those that start near it keys of their own.

    A row stands for the windows that start ``near`` to ``before`` bytes ahead
    of the anchor.  Each half's windows share the bytes from its latest start
    to its earliest end.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, anchor, area, before, near, far, text in zip(
                    *(batch[c].to_pylist() for c in ("key", "anchor", "area", "before", "near", "far", "text")), strict=True):
                middle = (near + far) // 2
                for low, high in ((near, middle), (middle + 1, far)):
                    first = before - min(before, high)  # the earliest start that the text has
                    if low > min(before, high) or first + length > len(text):
                        continue
                    shared = text[before - low:before - high + length]
                    digest = blake2b(shared, digest_size=8, key=b"%d,%d,%d" % (key, low, high)).digest()
                    out.append((int.from_bytes(digest, "little", signed=True), anchor, area, before - first, low, high,
                                text[first:before - low + length]))
            yield _rows(SPLIT, out)
    return run


def repeats(groups: np.ndarray, before: np.ndarray, near: np.ndarray, data: list[bytes],
            length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far and how near ahead of its anchor each text starts a string that another text of its group has.

    ``far`` is -1 where it starts none.
    """
    count = len(data)
    far, close = np.full(count, -1), np.full(count, 1 << 30)
    ahead = [text[b:b + length] for text, b in zip(data, before.tolist(), strict=True)]
    order = np.array(sorted(range(count), key=lambda n: (groups[n], ahead[n])), np.int64)
    table = np.frombuffer(b"".join(ahead[n].ljust(length, b"\0") for n in order), np.uint8).reshape(count, length)
    sizes = np.array([len(ahead[n]) for n in order])
    differ = table[1:] != table[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
    common = np.minimum(common, np.minimum(sizes[1:], sizes[:-1])) * (groups[order[1:]] == groups[order[:-1]])
    common = np.concatenate([[0], common, [0]])  # common[n] lies between suffixes n-1 and n
    flat = np.frombuffer(b"".join(data), np.uint8)
    origin = np.cumsum([0, *map(len, data)])[:-1] + before
    deepest = int(before.max(initial=0))
    for step in range(deepest + 1):
        full = np.flatnonzero(common >= length)
        if len(full):
            hit = order[np.union1d(full - 1, full)]
            hit = hit[near[hit] <= step]
            far[hit] = step
            close[hit] = np.minimum(close[hit], step)
        # An interval lives on while its common prefix can still reach the length.
        best = np.maximum(common[:-1], common[1:])
        live = np.flatnonzero((best + deepest - step >= length) & (before[order] > step))
        if len(live) < 2:
            break
        letters = groups[order[live]] * 256 + flat[origin[order[live]] - step - 1]
        live = live[np.argsort(letters, kind="stable")]
        letters = np.sort(letters)
        same = np.flatnonzero(letters[1:] == letters[:-1])
        between = np.zeros(len(live) + 1, common.dtype)
        if len(same):
            spans = np.stack([live[same] + 1, live[same + 1] + 1], axis=1).ravel()
            between[same + 1] = np.minimum(np.minimum.reduceat(common, spans)[::2] + 1, length)
        order, common = order[live], between
    return far, close


def _compare(length: int):
    """Compare the areas of each key; rows arrive by key and are taken in blocks of whole keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("key", "anchor", "area", "before", "near", "text")), strict=True):
                if len(rows) >= BLOCK_ROWS and row[0] != rows[-1][0]:
                    yield _repeated(rows, length)
                    rows = []
                rows.append(row)
        yield _repeated(rows, length)
    return run


def _repeated(rows: list[tuple], length: int) -> pa.RecordBatch:
    if not rows:
        return _rows(REPEATED, [])
    keys, anchor, area, before, near, data = zip(*rows, strict=True)
    groups = np.unique(np.array(keys, np.int64), return_inverse=True)[1]
    far, close = repeats(groups, np.array(before), np.array(near), list(data), length)
    hit = np.flatnonzero(far >= 0)
    return _record(REPEATED, (np.array(anchor, np.int64)[hit], np.array(area, np.int64)[hit], far[hit], close[hit]))


def _shared_keys(areas: DataFrame) -> DataFrame:
    """Areas whose key has others, with the number of areas of the key."""
    counts = areas.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return areas.join(counts, "key")


def _compared(areas: DataFrame, length: int, group_rows: int) -> DataFrame:
    """Repeated strings among the areas of each key, splitting keys with more than ``group_rows`` areas."""
    found = []
    areas = areas.withColumn("far", F.lit(length - GRAM))
    while True:
        areas = staged(_shared_keys(areas), "areas")
        small = areas.where(F.col("n") <= group_rows).drop("n", "far")
        dealt = small.repartition("key").sortWithinPartitions("key")
        found.append(map_batches(dealt, _compare(length), REPEATED))
        large = areas.where(F.col("n") > group_rows)
        if large.isEmpty():
            return reduce(DataFrame.unionByName, found)
        halves = staged(map_batches(large.drop("n"), _split(length), SPLIT).withColumn("digest", F.md5("text")), "halves")
        same = halves.groupBy("key", "digest", "before").agg(F.count("*").alias("copies"), F.min("area").alias("first"))
        halves = halves.join(same, ["key", "digest", "before"])
        # Equal texts repeat each other's windows; one of them stays to be compared with different texts.
        close = F.greatest("near", F.col("before") + length - F.octet_length("text")).cast("int")
        found.append(halves.where("copies > 1").select("anchor", "area", F.col("before").alias("far"), close.alias("close")))
        areas = halves.where("area = first").drop("digest", "copies", "first")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        kept, spans = [], []
        for text, found in zip(texts(batch["text"]), batch["found"].to_pylist(), strict=True):
            runs: list[list[int]] = []
            for start, end in sorted((f["start"], f["end"]) for f in found or ()):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], end)
                else:
                    runs.append([start, end])
            edges = [0, *(edge for run in runs for edge in run), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            spans.append([{"start": a, "end": b} for a, b in runs])
        yield pa.record_batch([batch["id"], pa.array(kept, pa.binary()), pa.array(spans, kinds)],
                              names=["id", "kept", "spans"])


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                          group_rows: int = GROUP_ROWS) -> DataFrame:
    """One row per document: (id, kept, spans), ``kept`` being the bytes that are left of the UTF-8 text.

    ``spans`` are the removed runs as byte offsets in the original text.
    Repeats are judged on the input, so all copies of a string go, and
    matches never cross documents.  NULL text is empty text.  Documents
    without an id are left out; rows that repeat an id repeat each other's
    text.  An empty table gives no rows.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    rows = id_text(docs, id_col, text_col)
    places = map_batches(rows, _places(length), PLACE)
    first = F.min(F.struct("id", "start", "size", "before")).alias("first")
    areas = staged(places.groupBy("anchor", "area").agg(F.count("*").alias("n"), first), "anchors")
    several = areas.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = (areas.join(several, "anchor").select("anchor", "area", "first.*").groupBy("id")
                   .agg(F.collect_list(F.struct("anchor", "area", "start", "size", "before")).alias("wanted")))
    cut = map_batches(rows.dropDuplicates(["id"]).join(wanted, "id"), _cut_areas, AREA)
    partly = _compared(cut, length, group_rows)
    close = F.greatest(F.lit(0), F.col("first.before") + length - F.col("first.size"))
    wholly = (areas.where("n > 1").select("anchor", "area", F.col("first.before").alias("far"), close.alias("close"))
                   .where("close <= far"))
    at = F.col("start") + F.col("before")
    found = (places.join(partly.union(wholly), ["anchor", "area"])
                   .select("id", (at - F.col("far")).alias("start"), (at - F.col("close") + length).alias("end"))
                   .groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("found")))
    return map_batches(rows.join(found, "id", "left"), _remove,
                       "id long, kept binary, spans array<struct<start: int, end: int>>")
