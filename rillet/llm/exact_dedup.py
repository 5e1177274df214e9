"""Exact duplicates found by radix tries that hold whole texts.

Two texts are equal when their bytes are equal after lower-casing A-Z.
Texts are dealt out by length and content hash, so equal texts meet in one
task.  That task, their owner, inserts each full byte string into a
compressed radix (Patricia) trie whose terminal nodes hold the smallest
identifier and the number of rows.

Before the shuffle each scan task inserts its own rows into a trie and
forwards one row per distinct text, so a text that fills a third of the
table reaches its owner once per scan task.  Owners read their rows in
(length, hash) order: once that prefix changes, the subtree below it is
complete, and when the trie outgrows its budget the completed subtrees are
written out and released.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import id_text, map_batches, texts, without

TRIE_BYTES = 32 << 20


class RadixTrie:
    """Byte strings with the smallest identifier and row count of each."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        # A node is [edge bytes, children by first byte, smallest id or None, rows].
        self.root: list = [b"", {}, None, 0]
        self.bytes = 0

    def insert(self, key: bytes, ident: int, rows: int = 1) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node[1].get(key[at])
            if child is None:
                node[1][key[at]] = [key[at:], {}, ident, rows]
                self.bytes += len(key) - at + 200
                return
            edge = child[0]
            if not key.startswith(edge, at):
                shared = _common(edge, key, at)
                lower = [edge[shared:], child[1], child[2], child[3]]
                child[:] = [edge[:shared], {edge[shared]: lower}, None, 0]
                self.bytes += 200
                edge = child[0]
            node, at = child, at + len(edge)
        node[2] = ident if node[2] is None else min(node[2], ident)
        node[3] += rows

    def items(self) -> Iterator[tuple[bytes, int, int]]:
        """(text, smallest id, rows) of every terminal node."""
        stack = [(b"", self.root)]
        while stack:
            above, node = stack.pop()
            text = above + node[0]
            if node[2] is not None:
                yield text, node[2], node[3]
            stack += [(text, child) for child in node[1].values()]


def _common(edge: bytes, key: bytes, at: int) -> int:
    """Length of the longest prefix of ``edge`` found in ``key`` at ``at``, by bisection."""
    low, high = 0, min(len(edge), len(key) - at)
    while low < high:
        mid = (low + high + 1) // 2
        if edge[low:mid] == key[at + low:at + mid]:
            low = mid
        else:
            high = mid - 1
    return low


def _batches(rows: Iterator[tuple[bytes, int, int]], limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    keys, ids, counts, size = [], [], [], 0
    for text, ident, n in rows:
        keys.append(text)
        ids.append(ident)
        counts.append(n)
        size += len(text) + 16
        if size >= limit:
            yield _record(keys, ids, counts)
            keys, ids, counts, size = [], [], [], 0
    if ids:
        yield _record(keys, ids, counts)


def _record(keys: list[bytes], ids: list[int], counts: list[int]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(keys, pa.binary()), pa.array(ids, pa.int64()), pa.array(counts, pa.int64())],
                           names=["key", "rank", "n"])


def _local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of this task (or of each filling of the trie)."""
    trie = RadixTrie()
    for batch in batches:
        for ident, text in zip(batch["rank"].to_pylist(), texts(batch["text"]), strict=True):
            trie.insert(text.lower(), ident)
        if trie.bytes > TRIE_BYTES:
            yield from _batches(trie.items())
            trie.clear()
    yield from _batches(trie.items())


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest, smallest identifier and rows of each distinct text; rows arrive by (length, hash)."""
    trie, last = RadixTrie(), None
    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("length", "hash", "key", "rank", "n"))
        for length, value, key, rank, n in zip(*columns, strict=True):
            if (length, value) != last:
                if trie.bytes > TRIE_BYTES:
                    yield _digests(trie)
                    trie.clear()
                last = length, value
            trie.insert(key, rank, n)
    yield _digests(trie)


def _digests(trie: RadixTrie) -> pa.RecordBatch:
    rows = [(hashlib.sha256(text).digest(), ident, n) for text, ident, n in trie.items()]
    return pa.record_batch([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64()),
                            pa.array([r[2] for r in rows], pa.int64())], names=["digest", "rank", "n"])


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(t.lower()).digest() for t in texts(batch["text"])]
        yield pa.record_batch([batch["id"], pa.array(digests, pa.binary())], names=["id", "digest"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "first") -> DataFrame:
    """One row per document: (id, digest, keep_id, group_size).

    ``keep_id`` is the smallest id of the group with ``keep="first"`` and the
    largest with ``keep="last"``.  NULL text equals empty text.  Documents
    without an id are left out; a repeated row counts as often as it occurs
    and all its copies get the same answer.  An empty table gives no rows.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    rows = id_text(docs, id_col, text_col)
    # Bitwise NOT reverses the order of all 64-bit integers, so the smallest rank is the largest id.
    rank = F.col("id") if keep == "first" else F.bitwise_not("id")
    local = map_batches(rows.select(rank.alias("rank"), "text"), _local, "key binary, rank long, n long")
    dealt = (local.select(F.octet_length("key").alias("length"), F.xxhash64("key").alias("hash"), "key", "rank", "n")
                  .repartition("length", "hash").sortWithinPartitions("length", "hash"))
    owners = map_batches(dealt, _owners, "digest binary, rank long, n long")
    owner = F.col("rank") if keep == "first" else F.bitwise_not("rank")
    owners = owners.select(F.col("digest"), owner.alias("keep_id"), F.col("n").alias("group_size"))
    return map_batches(rows, _hash_texts, "id long, digest binary").join(owners, "digest")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "first") -> DataFrame:
    """``docs`` with one document of each group of equal texts; rows without an id stay."""
    found = exact_duplicates(docs, id_col, text_col, keep)
    return without(docs, found.where("id <> keep_id"), id_col)
