"""Encoding and decoding with a merge-type (BPE) SentencePiece vocabulary.

A text's encoding is the one sequence of pieces in which every neighbouring
pair survives merging: merging the characters of both again must end in the
same two pieces.  So no merge queue is needed.  An Aho-Corasick automaton
lists every vocabulary match of a word; the encoder takes the longest match
at each position, checks it against the piece before it, tries shorter
matches when they do not fit, and steps back when none fits, marking the
position as failed in a bitfield so that it is never tried again.  The work
is linear in the text, also for very long runs without a space.

Whether two pieces fit is decided from how each was merged (its split
table), and remembered per worker, as are the encodings of whole words.
Pieces never continue across a space, so words are encoded one at a time.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .common import id_text, map_batches

SPACE = "▁"
CACHED_WORDS, CACHED_LETTERS = 1 << 19, 32  # remembered words are short, which bounds their size
CACHED_PAIRS = 1 << 21
NEVER = float("inf")


class Vocabulary:
    """Pieces, merge ranks and split table of a model file; small, made once and sent to the workers."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.bytes = {int(model.id_to_piece(i)[3:-1], 16): i for i in range(size) if model.is_byte(i)}
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.ids = {model.id_to_piece(i): i for i in range(size) if not model.is_byte(i) and i not in special}
        self.rank = {i: -model.get_score(i) for i in self.ids.values()}
        self.surface = [b""] * size
        for piece, i in self.ids.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.surface[i] = bytes([value])
        self.spaces = {len(p): i for p, i in self.ids.items() if set(p) == {SPACE}}
        self.split = {}
        for piece, i in self.ids.items():
            if len(piece) > 1 and i not in self.spaces.values():
                parts = self.merge(piece)
                if parts:
                    self.split[i] = parts
        self._check(model)

    def merge(self, piece: str) -> tuple[int, int] | None:
        """The last merge that makes ``piece`` from its characters; None if merging ends elsewhere."""
        parts = list(piece)
        last = None
        while len(parts) > 1:
            best = min(((self.rank[self.ids[a + b]], n) for n, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                        if a + b in self.ids), default=None)
            if best is None:
                return None
            n = best[1]
            last = parts[n], parts[n + 1]
            parts[n:n + 2] = [parts[n] + parts[n + 1]]
        return self.ids[last[0]], self.ids[last[1]]

    def _check(self, model) -> None:
        """Refuse models whose rules differ from the ones relied on here."""
        letters = {c for p in self.ids for c in p}
        if len(self.bytes) != 256 or any(c not in self.ids for c in letters):
            raise ValueError("the model needs byte fallback and a piece for every character of its pieces")
        if any(SPACE in p.lstrip(SPACE) or (p[:2] == SPACE * 2 and i not in self.spaces.values())
               for p, i in self.ids.items()):
            raise ValueError("the model has pieces that continue across a space")
        encoder = Encoder(self)
        for probe in ("", " ", "a", "  Two  spaces ", "line\nbreak\tand\r\n", "ﬁ Ångström é \U0001f600\x00"):
            if list(encoder.encode(probe)) != model.encode(probe):
                raise ValueError("the model normalises text or merges pieces in another way")


class _Words(dict):
    """Encodings of words as packed 32-bit ids, made on first use."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, word: str) -> bytes:
        found = array("i", self.make(word)).tobytes()
        if len(word) <= CACHED_LETTERS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.v = vocabulary
        self.automaton = ahocorasick.Automaton()
        self.length = {}
        for piece, i in vocabulary.ids.items():
            if len(piece) == 1 or i in vocabulary.split:
                self.automaton.add_word(piece, (i, len(piece)))
                self.length[i] = len(piece)
        self.automaton.make_automaton()
        self.letters = {p for p in vocabulary.ids if len(p) == 1}
        self.text = {i: p for p, i in vocabulary.ids.items()}
        self.above: dict[int, bool] = {}
        self.space = vocabulary.ids[SPACE]
        self.inner = _Words(lambda w: self._word(w))
        self.spaced = _Words(lambda w: self._word(SPACE + w))
        self.runs = [self._merge_spaces(n) for n in range(max(vocabulary.spaces) + 1)]
        self.newline = self._bytes("\n") if "\n" not in self.letters else None

    def encode(self, text: str) -> array:
        """The ids of a text, with the leading space that the model adds."""
        ids = array("i")
        ids.frombytes(self.packed(text))
        return ids

    def packed(self, text: str) -> bytes:
        if not text:
            return b""
        lines = text.replace(SPACE, " ").split("\n") if self.newline else [text.replace(SPACE, " ")]
        return (self.newline or b"").join([self._line(line, n == 0) for n, line in enumerate(lines)])

    def _line(self, line: str, first: bool) -> bytes:
        words = line.split(" ")
        head = b"" if first else self.inner[words.pop(0)]
        if "" not in words:
            return head + b"".join(map(self.spaced.__getitem__, words))
        out, run = [head], 0
        for word in words:
            run += 1
            if word:
                ids = self.spaced[word]
                if ids[:4] == array("i", [self.space]).tobytes():  # the last space stays free for the run
                    out += [self._spaces(run), ids[4:]]
                else:
                    out += [self._spaces(run - 1), ids]
                run = 0
        return b"".join([*out, self._spaces(run)])

    def _spaces(self, run: int) -> bytes:
        """Spaces merge from the left into the longest piece, over and over; the rest merges by itself."""
        longest = len(self.runs) - 1
        return array("i", self.runs[longest] * (run // longest) + self.runs[run % longest]).tobytes()

    def _merge_spaces(self, run: int) -> list[int]:
        """All these merges rank alike, so the leftmost possible one comes first."""
        parts = [1] * run
        while True:
            at = next((n for n in range(len(parts) - 1) if parts[n] + parts[n + 1] in self.v.spaces), None)
            if at is None:
                return [self.v.spaces[n] for n in parts]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _bytes(self, char: str) -> bytes:
        return array("i", [self.v.bytes[b] for b in char.encode()]).tobytes()

    def _word(self, word: str) -> list[int]:
        if self.letters.issuperset(word):
            return self._known(word)
        out: list[int] = []
        start = 0
        for at, char in enumerate(word):  # characters without a piece never merge: they part the word
            if char not in self.letters:
                out += self._known(word[start:at])
                out += [self.v.bytes[b] for b in char.encode()]
                start = at + 1
        return out + self._known(word[start:])

    def _known(self, word: str) -> list[int]:
        if not word:
            return []
        size = len(word)
        matches: list[list[int]] = [[] for _ in range(size)]
        for end, (i, length) in self.automaton.iter(word):
            matches[end - length + 1].append(i)
        failed = bytearray(size + 1)
        ids: list[int] = []
        tried: list[tuple[int, int]] = []
        at, choice, fits, length = 0, len(matches[0]) - 1, self.fits, self.length
        for m in matches:
            m.sort(key=length.__getitem__)
        while at < size:
            options = matches[at]
            while choice >= 0:
                piece = options[choice]
                end = at + length[piece]
                if not failed[end] and (not ids or fits(ids[-1], piece)):
                    ids.append(piece)
                    tried.append((at, choice))
                    at = end
                    choice = len(matches[at]) - 1 if at < size else 0
                    break
                choice -= 1
            else:
                failed[at] = 1
                at, choice = tried.pop()
                ids.pop()
                choice -= 1
        return ids

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces again leaves the same two pieces."""
        pair = left << 20 | right
        known = self.above.get(pair)
        if known is None:
            if len(self.above) >= CACHED_PAIRS:
                self.above.clear()
            known = self.above[pair] = self._merge_again(left, right)
        return known

    def _merge_again(self, left: int, right: int) -> bool:
        """Walk both pieces from the characters at the border up to the whole piece, in merge order."""
        split, rank, ids, text = self.v.split, self.v.rank, self.v.ids, self.text
        lefts, rights = [left], [right]
        while lefts[-1] in split:
            lefts.append(split[lefts[-1]][1])
        while rights[-1] in split:
            rights.append(split[rights[-1]][0])
        while True:
            x, y = lefts[-1], rights[-1]
            x_goes = rank[lefts[-2]] if len(lefts) > 1 else NEVER
            y_goes = rank[rights[-2]] if len(rights) > 1 else NEVER
            both = ids.get(text[x] + text[y])
            # Of equal merges the leftmost comes first: x's own, then the one across the border, then y's.
            if both is not None and rank[both] < x_goes and rank[both] <= y_goes:
                return False
            if x_goes == NEVER and y_goes == NEVER:
                return True
            (lefts if x_goes <= y_goes else rights).pop()


class Decoder:
    def __init__(self, vocabulary: Vocabulary):
        self.surface = pa.array(vocabulary.surface, pa.large_binary())

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Texts of many id sequences laid end to end; ``ends`` are their borders, starting with 0."""
        joined = pc.take(self.surface, pa.array(ids, pa.int32()))
        _, offsets, data = joined.buffers()
        at = np.frombuffer(offsets, np.int64, len(ids) + 1)[ends].tolist()
        data = memoryview(data) if data else memoryview(b"")
        # The model puts one space before every text; decoding takes it away.
        texts = [bytes(data[a + (data[a:a + 1] == b" "):b]) for a, b in zip(at, at[1:], strict=False)]
        try:
            return pa.array(texts, pa.binary()).cast(pa.string())
        except pa.ArrowInvalid:  # ids that do not come from a text can hold parts of characters
            return pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())


@lru_cache(maxsize=1)
def _codec(shared) -> tuple[Encoder, Decoder]:
    """Tables of a broadcast vocabulary, built once per worker."""
    return Encoder(shared.value), Decoder(shared.value)


def encode_and_decode(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document: (id, ids, decoded), ids without begin or end marks.

    ``model_file`` is a file on the driver and reaches the workers as a
    broadcast of its vocabulary, whose size the model fixes.  NULL text is
    empty text and has no ids.  Documents without an id are left out, repeated
    rows are encoded each, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _codec(shared)
        for batch in batches:
            packed = [encoder.packed(t) for t in batch["text"].to_pylist()]
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
            ids = np.frombuffer(b"".join(packed), np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.record_batch([batch["id"], lists, decoder.decode(ids, ends)], names=["id", "ids", "decoded"])

    return map_batches(id_text(docs, id_col, text_col), run, "id long, ids array<int>, decoded string")
