"""Removing passages that repeat across or within documents, by hashing runs of normalised words.

Words are lower-cased and everything but letters and digits is dropped.  A
passage repeats if ``min_words`` words in a row also stand elsewhere.  The
earliest occurrence, by (id, position), stays and the others go, from their
first shared word to the last.

To find them without comparing every run of words, a run is named by its
anchor: the shorter word group in it with the smallest hash.  The anchor
depends on the run's words alone, so equal runs have equal anchors wherever
they stand.  Neighbouring runs with one anchor form a stretch, and most
repeats are settled by whole stretches.  Only where an anchor occurs in
different stretches, as at the ends of a passage, are single runs compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .anchors import mix
from .common import id_text, map_batches, staged
from .token_files import portions

UNIT = re.compile(r"([^\W_]+)([^\w\s]*\s*)")
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BASE = 0x9E3779B97F4A7C15
TEXT_BYTES = 1 << 20  # bytes of text whose words are looked up together
STRETCHES = "id long, at int, stop int, start long, end long, anchor long, digest long"
NAMES = ["id", "at", "stop", "start", "end", "anchor", "digest"]
KINDS = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]


class _Hashes(dict):
    """Hashes of words in any letter case, remembered while they are few."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 1 << 18:
            self.clear()
        self[word] = found = int.from_bytes(blake2b(word.lower().encode(), digest_size=8).digest(), "little")
        return found


_HASHES = _Hashes()


def _split(text: str) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Starts, ends and words of the text's units."""
    parts = UNIT.split(text)
    reach = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
    return reach[:-1:3], reach[2::3], parts[1::3]


def units(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, word) of each word with the marks and blanks that follow it."""
    return zip(*_split(text), strict=True)


def _groups(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` words in a row, joined from groups of 1, 2, 4, ... words."""
    out, covered, width = np.zeros(len(words) - size + 1, np.uint64), 0, 1
    while True:
        power = np.uint64(pow(BASE, width, 1 << 64))
        if size & width:
            out = out * power + words[covered:covered + len(out)]
            covered += width
        if 2 * width > size:
            return mix(out)
        words = words[:-width] * power + words[width:]
        width *= 2


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` values in a row."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


class _Words:
    """The words of several texts, with their places in characters.

    Texts are cut at every space, and each distinct piece is searched for
    words once, however often it occurs.  ``hashes`` has every word's hash and
    ``text`` the number of the text that it stands in.
    """

    def __init__(self, texts: pa.Array):
        cut = pc.split_pattern(texts, " ")
        coded = cut.flatten().dictionary_encode()
        self.kind = kind = coded.indices.to_numpy()
        kinds = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.length = length = np.fromiter(map(len, kinds), np.int64, len(kinds))

        # The words of each distinct piece, with their places in it.
        starts, ends, words = _split(" ".join([*kinds, ""]))
        kind_start = np.cumsum(length + 1) - length - 1
        owner = np.searchsorted(kind_start, starts, "right") - 1
        self.starts, self.ends = starts - kind_start[owner], ends - kind_start[owner]
        held = np.bincount(owner, minlength=len(kinds))

        # The words of all pieces: ``word`` is a word's number among those of the distinct pieces.
        count = held[kind]
        self.piece = np.repeat(np.arange(len(kind)), count)
        self.word = np.arange(len(self.piece)) + np.repeat((np.cumsum(held) - held)[kind] - np.cumsum(count) + count, count)
        self.hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))[self.word]
        pieces = pc.list_value_length(cut).to_numpy()
        self.text = np.repeat(np.arange(len(texts)), pieces)[self.piece]

        # Pieces and texts follow one another with one character between them.
        self.piece_start = np.cumsum(length[kind] + 1) - length[kind] - 1
        self.text_start = np.append(self.piece_start[np.cumsum(pieces) - pieces], np.sum(length[kind] + 1))
        blank = length - np.fromiter(map(len, map(str.lstrip, kinds)), np.int64, len(kinds))
        self.solid = np.flatnonzero((blank < length)[kind])  # pieces that are not blank, and where their blanks end
        self.solid_start = np.append((self.piece_start + blank[kind])[self.solid], self.text_start[-1])

    def start(self, at: np.ndarray) -> np.ndarray:
        """Where the words numbered ``at`` start in their texts."""
        return self.piece_start[self.piece[at]] + self.starts[self.word[at]] - self.text_start[self.text[at]]

    def end(self, at: np.ndarray) -> np.ndarray:
        """Where they end, with the marks and blanks that follow, also those in later pieces."""
        piece, text, inside = self.piece[at], self.text[at], self.ends[self.word[at]]
        beyond = np.minimum(self.solid_start[np.searchsorted(self.solid, piece, "right")], self.text_start[text + 1] - 1)
        end = np.where(inside > self.length[self.kind[piece]], beyond, self.piece_start[piece] + inside)
        return end - self.text_start[text]


def stretches(ids: np.ndarray, texts: pa.Array, min_words: int, insides: list[list[int]] | None = None) -> list[np.ndarray]:
    """Columns id, at, stop (in words), start, end (in characters), anchor and digest of the texts' stretches.

    With ``insides``, every single run of the stretches that begin at these words of each text instead.
    """
    words = _Words(texts)
    text, size = words.text, max(1, min_words // 3)
    whole = np.flatnonzero(text[min_words - 1:] == text[:max(0, len(text) - min_words + 1)])  # runs that stay in one text
    if not len(whole):
        return [np.zeros(0, np.int64)] * len(NAMES)
    groups, runs = _groups(words.hashes, size), _groups(words.hashes, min_words)
    # The last of equal smallest hashes is the anchor: low bits count down with the position.
    low = np.uint64(0xFFFFFFFF)
    ranked = (groups | low) - np.arange(len(groups), dtype=np.uint64)
    least = _least(ranked, min_words - size + 1)[whole]
    place = (low - (least & low)).astype(np.int64)
    first, last = np.flatnonzero(np.diff(place, prepend=-1)), np.flatnonzero(np.diff(place, append=-1))
    text_word = np.searchsorted(text, np.arange(len(texts) + 1))  # each text's first word
    if insides is not None:
        of = np.repeat(np.arange(len(texts)), list(map(len, insides)))
        inside = text_word[of] + np.concatenate(insides).astype(np.int64)
        inside = inside[inside < text_word[of + 1]]  # rows that share an id may differ in length
        first = last = np.flatnonzero(np.repeat(np.isin(whole[first], inside), last - first + 1))
    anchor, first, last = groups[place[first]], whole[first], whole[last]
    stop, text = last + min_words, text[first]
    digest = mix(runs[first] * np.uint64(BASE) + runs[last])
    return [ids[text], first - text_word[text], stop - text_word[text], words.start(first), words.end(stop - 1),
            anchor.view(np.int64), digest.view(np.int64)]


def _stretches(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in portions(pc.binary_length(batch["text"]).to_numpy(), TEXT_BYTES):
                part = batch.slice(start, end - start)
                insides = part["inside"].to_pylist() if "inside" in part.schema.names else None
                columns = stretches(part["id"].to_numpy(), part["text"], min_words, insides)
                yield pa.record_batch([pa.array(c).cast(k) for c, k in zip(columns, KINDS, strict=True)], names=NAMES)
    return run


def _settled(df: DataFrame, job: str) -> DataFrame:
    """``staged``, with the shuffle files that led there deleted once the table is written."""
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        return staged(df, job)
    finally:
        conf.set(CLEANUP, before)


def _with_first(found: DataFrame) -> DataFrame:
    """``found`` with the earliest place of the same words as ``keep``, NULL if there is only one."""
    first = (found.groupBy("anchor", "digest").agg(F.min(F.struct("id", "at")).alias("keep"), F.count("*").alias("n"))
                  .where("n > 1").drop("n"))
    return found.join(first, ["anchor", "digest"], "left")


def _stays(min_words: int) -> Column:
    """Whether a place is the earliest one of its words or overlaps it."""
    near = (F.col("id") == F.col("keep.id")) & (F.col("at") - F.col("keep.at") < min_words)
    return F.col("keep").isNull() | near


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 25) -> DataFrame:
    """One row per removed passage: (id, start, end, words, keep_ids).

    ``start`` and ``end`` are character offsets in the original text, and
    ``keep_ids`` the documents where the passage's words stand first.  NULL
    and empty texts have no words.  Documents without an id are left out.
    Rows that repeat an id and text count as one document; empty tables give
    no rows.
    """
    rows = id_text(docs, id_col, text_col)
    found = staged(map_batches(rows, _stretches(min_words), STRETCHES), "stretches")
    often = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = _settled(found.join(often, "anchor"), "shared_stretches")
    varied = (shared.groupBy("anchor").agg((F.min("digest") != F.max("digest")).alias("varied"))
                    .where("varied"))
    whole = _settled(_with_first(shared).join(varied, "anchor", "left"), "whole_stretches")
    inside = (whole.where(F.col("varied") & _stays(min_words))
                   .groupBy("id").agg(F.collect_set("at").alias("inside")))
    single = _settled(map_batches(rows.join(inside, "id"), _stretches(min_words), STRETCHES), "single_runs")
    columns = ["id", "at", "stop", "start", "end", F.col("keep.id").alias("keep_id")]
    gone = (whole.where(~_stays(min_words)).select(*columns)
                 .unionByName(_with_first(single).where(~_stays(min_words)).select(*columns)))
    earlier = Window.partitionBy("id").orderBy("at", "stop")
    reach = F.max("stop").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    passages = (gone.withColumn("new", F.coalesce(F.col("at") > reach, F.lit(True)).cast("int"))
                    .withColumn("run", F.sum("new").over(earlier.rowsBetween(Window.unboundedPreceding, 0))))
    return passages.groupBy("id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        (F.max("stop") - F.min("at")).cast("long").alias("words"),
        F.sort_array(F.collect_set("keep_id")).alias("keep_ids")).drop("run")


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = 25) -> DataFrame:
    """(id, text) of every document with an id, its repeated passages cut out."""
    spans = (repeated_passages(docs, id_col, text_col, min_words)
             .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))
    return map_batches(id_text(docs, id_col, text_col).join(spans, "id", "left"), _cut, "id long, text string")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            at, parts = 0, []
            for span in spans or ():
                parts.append(text[at:span["start"]])
                at = span["end"]
            out.append("".join([*parts, text[at:]]))
        yield pa.record_batch([batch["id"], pa.array(out, pa.string())], names=["id", "text"])
