"""Token ids of documents in ORC files, written in order of document id.

Documents are dealt out by id range and sorted, encoded once, and written as
stripes.  ORC stores integers run-length encoded, keeps the smallest and
largest id of every stripe and row group, and here a Bloom filter on ids as
well.  So readers take stripes in parallel, and a search for some ids skips
all row groups that cannot hold them.

Byte-level vocabularies split a text before every space that a word follows, and
between letters and stops, so each distinct word of many texts is encoded once.

A document's place in the whole sequence of tokens is its place in the part
that one task wrote, plus the tokens of all earlier parts.  The parts' sums
are a table of their own with one row per written part.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import id_text, map_batches

ENCODED = "id long, part_start long, n_tokens long, ids array<int>"
ROW_GROUP = 1000                    # documents per row group, the unit that a search can skip; ORC's least
TEXT_BYTES, WORD_BYTES = 6 << 20, 1 << 20  # bytes cut into words together, and encoded together
KNOWN_BYTES = 8 << 20               # bytes of words whose ids are remembered, save those of the last texts
CUT = "\U0010ffff"                  # no character of any text; texts that hold it all the same are not cut
# Tokens never cross the border before a space and what begins a word, nor that between a letter and a stop.
BORDER = r" [!-~\p{L}]"
BORDERS = rf"({BORDER})|([A-Za-zÀ-ÖØ-öø-ÿ])([.,\n])"
LETTER = " a"


def portions(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring items, each of some ``limit`` bytes or less, or with one longer item."""
    part = np.cumsum(sizes) // limit
    return pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)])


class WordEncoder:
    """A tokenizer that encodes each distinct word of many texts once, and remembers recent ones for the next texts."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = splits_at_spaces(json.loads(definition))
        # Byte-level tokens are spelt with one character per byte.
        self.width = np.array([len(self.tokenizer.id_to_token(n) or "") for n in range(self.tokenizer.get_vocab_size())])
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids = pa.array([], pa.string()), np.zeros(0, np.int32)
        self.starts, self.sizes = np.zeros((2, 0), np.int64)  # of each known word's ids

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def _encode_joined(self, words: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Ids of words that start at a border, and where each word's ids start and how many they are.

        The words are one text, cut again where each ends.  A stop is put behind a letter, as only that is a border.
        """
        led = pc.replace_substring_regex(words, r"\A([.,\n])", rf"{LETTER}\1")
        sizes = pc.binary_length(led).to_numpy()
        found, counts = [], [np.zeros(0, np.int64)]
        for start, end in portions(sizes, WORD_BYTES):
            text = pc.binary_join(pa.ListArray.from_arrays([0, end - start], led[start:end]), "")
            ids = self._ids(text[0].as_py())
            ends = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum(sizes[start:end]), "right")
            found.append(ids)
            counts.append(np.diff(ends, prepend=0))
        counts = np.concatenate(counts)
        letter = np.where(sizes > pc.binary_length(words).to_numpy(), len(self._ids(LETTER)), 0)
        return found, np.cumsum(counts) - counts + letter, counts - letter

    def _learn(self, words: pa.Array) -> None:
        """Encode new words and put them behind the known ones."""
        joined = pc.and_(pc.match_substring_regex(words, rf"\A({BORDER}|[.,\n])"), self.by_word)
        found, *inner = self._encode_joined(words.filter(joined))
        single = [self._ids(word) for word in words.filter(pc.invert(joined)).to_pylist()]
        joined = joined.to_numpy(zero_copy_only=False)
        starts, sizes = np.zeros((2, len(words)), np.int64)
        starts[joined], sizes[joined] = inner
        sizes[~joined] = [len(ids) for ids in single]
        starts[~joined] = sum(map(len, found)) + np.cumsum(sizes[~joined]) - sizes[~joined]
        self.starts, self.sizes = np.append(self.starts, starts + len(self.ids)), np.append(self.sizes, sizes)
        self.ids = np.concatenate([self.ids, *found, *single])
        self.known = pa.concat_arrays([self.known, words])

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where distinct words stand among the known ones, after learning those that are new."""
        if self.known.nbytes > KNOWN_BYTES:
            self._forget()
        words, before = words.cast(pa.string()), len(self.known)
        place = pc.index_in(words, self.known)
        new = place.is_null()
        if new.true_count:
            self._learn(words.filter(new))
        place, new = place.fill_null(0).to_numpy().astype(np.int64), new.to_numpy(zero_copy_only=False)
        place[new] = before + np.arange(new.sum())
        return place

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts laid end to end, and the number of ids of each text."""
        if self.by_word and not pc.any(pc.match_substring(texts, CUT)).as_py():
            cut = pc.split_pattern(pc.replace_substring_regex(texts, BORDERS, rf"\2{CUT}\1\3"), CUT)
        else:
            cut = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), texts)
        coded = cut.flatten().dictionary_encode()
        places = self._places(coded.dictionary)[coded.indices.to_numpy()]
        lengths = self.sizes[places]
        before = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(before[-1], dtype=np.int32)
        at += np.repeat((self.starts[places] - before[:-1]).astype(np.int32), lengths)
        borders = np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy())])
        return self.ids[at], np.diff(before[borders])


def splits_at_spaces(definition: dict) -> bool:
    """Whether encoding a text equals encoding its parts, cut at each border."""
    split = definition.get("pre_tokenizer") or {}
    marks = definition.get("added_tokens") or []
    return (definition.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
            and not any(mark["lstrip"] or mark["rstrip"] or mark["single_word"] or set(" .,\n") & set(mark["content"])
                        for mark in marks))


@lru_cache(maxsize=1)
def _encoder(shared) -> WordEncoder:
    """The encoder of a broadcast tokenizer, built once per worker."""
    return WordEncoder(shared.value)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode documents with a tokenizer's JSON file, add ``end_id`` to each, and write them under ``path``.

    ``path`` must not exist yet.  NULL text is empty text and has only the
    end id.  Documents without an id are left out; of repeated ids all rows
    are written, in a fixed order of their texts' hashes.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = _encoder(shared), 0
        for batch in batches:
            lengths = pc.binary_length(batch["text"]).to_numpy()
            parts = [encoder.encode(batch["text"][start:end]) for start, end in portions(lengths, TEXT_BYTES)]
            ids, sizes = map(np.concatenate, zip(*parts, strict=True))
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            ends = np.concatenate([[0], np.cumsum(sizes + 1)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.record_batch([batch["id"], pa.array(before + ends[:-1]), pa.array(np.diff(ends)), lists],
                                  names=["id", "part_start", "n_tokens", "ids"])
            before += int(ends[-1])

    order = ["id", F.xxhash64("text")]
    sorted_docs = id_text(docs, id_col, text_col).repartitionByRange(*order).sortWithinPartitions(*order)
    encoded = map_batches(sorted_docs, run, ENCODED).withColumn("part", F.spark_partition_id())
    (encoded.write.option("orc.bloom.filter.columns", "id").option("orc.bloom.filter.fpp", "0.01")
            .option("orc.row.index.stride", str(ROW_GROUP)).option("compression", "snappy")
            .orc(f"{path}/tokens"))
    tokens = docs.sparkSession.read.schema(encoded.schema).orc(f"{path}/tokens")
    sums = tokens.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (sums.withColumn("start", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)))
         .write.orc(f"{path}/parts"))


def read_token_files(spark: SparkSession, path: str, ids: list[int] | None = None) -> DataFrame:
    """Documents as (id, start, n_tokens, ids); ``start`` counts the tokens of all documents before one.

    With ``ids`` only those documents are read: the files' statistics and
    Bloom filters rule out the rest.
    """
    tokens = spark.read.schema(f"{ENCODED}, part int").orc(f"{path}/tokens")
    if ids is not None:
        tokens = tokens.where(F.col("id").isin(ids))
    parts = spark.read.schema("part int, part_tokens long, start long").orc(f"{path}/parts")
    # One row per writing task, so never more rows than shuffle partitions.
    return tokens.join(F.broadcast(parts.select("part", "start")), "part").select(
        "id", (F.col("start") + F.col("part_start")).alias("start"), "n_tokens", "ids")
