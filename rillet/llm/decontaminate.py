"""Finding benchmark items in documents, small edits included.

An item found with at most ``k`` edits must contain at least one of its
``k + 1`` equal pieces unchanged (the pigeonhole principle).  So every item is
cut into that many pieces, one Aho-Corasick automaton finds all exact piece
hits in a document, and each hit's surroundings are verified with Myers'
bit-parallel edit distance, which handles a whole item column per step in
one big integer.

The benchmark is a stated set of queries.  It is taken in blocks of bounded
size, each of which passes over all documents once, so neither side has to
fit anywhere as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import id_text, map_batches, without

BLOCK_CHARS = 16 << 20
BLANKS = str.maketrans("\t\n\x0b\f\r\xa0", " " * 6)


def plain(text: str) -> str:
    """Lower case with every blank as a space; positions stay those of the original."""
    low = text.lower()
    if len(low) != len(text):  # a few characters grow in lower case
        low = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
    return low.translate(BLANKS) if not low.isascii() or not low.isprintable() else low


def edit_search(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """(distance, end) of the best match of the whole pattern inside ``text``, within ``budget`` edits."""
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    masks: dict[str, int] = {}
    for n, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << n
    plus, minus, score, best = full, 0, size, None
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        across = equal | minus
        diagonal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | ~(diagonal | plus) & full
        down = plus & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(across | up) & full
        minus = up & across
        if score <= budget and (best is None or score < best[0]):
            best = score, end
    return best


def _cut_letters(text: str, start: int, end: int) -> tuple[int, int]:
    """How many characters of a word of ``text`` lie before ``start`` and after ``end``."""
    before, after = start, end
    if start < end and text[start].isalnum():
        while before > 0 and text[before - 1].isalnum():
            before -= 1
    if start < end and text[end - 1].isalnum():
        while after < len(text) and text[after].isalnum():
            after += 1
    return start - before, after - end


class Items:
    """Pieces of a block of benchmark items and the automaton that finds them."""

    def __init__(self, items: list[tuple[int, str]], error_percent: int):
        import ahocorasick

        self.items = [(ident, text.strip(), len(text.strip()) * error_percent // 100) for ident, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            edges = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(edges, edges[1:], strict=False):
                pieces.setdefault(text[start:end], []).append((n, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item id, edits, start, end) of each place where an item occurs."""
        if not len(self.automaton):
            return
        starts: dict[int, set[int]] = {}
        for end, (size, places) in self.automaton.iter(text):
            for n, offset in places:
                starts.setdefault(n, set()).add(end + 1 - size - offset)
        for n, places in starts.items():
            ident, item, budget = self.items[n]
            covered = -1
            for start in sorted(places):
                if start < covered:
                    continue
                hit = self._verify(item, text, start, budget)
                if hit:
                    covered = hit[2]
                    yield ident, *hit

    @staticmethod
    def _verify(item: str, text: str, start: int, budget: int) -> tuple[int, int, int] | None:
        if start >= 0 and text.startswith(item, start):
            return Items._whole_words(text, (0, start, start + len(item)), budget)
        low = max(0, start - budget)
        window = text[low:start + len(item) + 2 * budget]
        ahead = edit_search(item, window, budget)
        if ahead is None:
            return None
        back = edit_search(item[::-1], window[:ahead[1]][::-1], ahead[0])
        return Items._whole_words(text, (ahead[0], low + ahead[1] - back[1], low + ahead[1]), budget)

    @staticmethod
    def _whole_words(text: str, hit: tuple[int, int, int], budget: int) -> tuple[int, int, int] | None:
        """The match with the words that it cuts made whole, each added character being an edit."""
        edits, start, end = hit
        before, after = _cut_letters(text, start, end)
        return (edits + before + after, start - before, end + after) if edits + before + after <= budget else None


@lru_cache(maxsize=1)
def _items(shared) -> Items:
    return Items(*shared.value)


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", error_percent: int = 5) -> DataFrame:
    """One row per occurrence: (id, item_id, edits, start, end), in characters of the original text.

    A match may differ in letter case, in the kind of blanks, and by edits up
    to ``error_percent`` of the item's length, rounded down.  It covers whole words: the rest of a
    word that it would cut counts as edits.  Items and documents without an id are not
    searched.  NULL and blank texts match nothing.
    Repeated rows are reported each; empty tables give no rows.
    """
    spark = docs.sparkSession
    items = id_text(benchmark, item_col, item_text_col).where(F.col("text").rlike(r"[^\s\x0b\u00a0]")).distinct()
    rows = id_text(docs, id_col, text_col)
    total = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    schema = "id long, item_id long, edits int, start long, end long"
    found = []
    for n in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == n).orderBy("id", "text").collect()
        shared = spark.sparkContext.broadcast(([(i, plain(t)) for i, t in block], error_percent))
        found.append(map_batches(rows, _search(shared), schema))
    return reduce(DataFrame.unionByName, found)


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _items(shared)
        for batch in batches:
            out = [(ident, *hit) for ident, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True)
                   for hit in items.find(plain(text))]
            columns = zip(*out, strict=True) if out else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  names=["id", "item_id", "edits", "start", "end"])
    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    found = find_items(docs, benchmark, id_col, text_col, **options)
    return without(docs, found.select("id").distinct(), id_col)
