"""Language identification with a bidirectional gated recurrent network over bytes.

Texts are read as windows of ``WINDOW`` bytes.  One gated recurrent layer runs
forwards and one backwards over each window; together their states label every
byte with a language, and the average over all bytes of a text is its
language distribution.  The network is trained with numpy by backpropagation
through time on windows of a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import id_text, map_batches, texts

WINDOW = 32
UNITS = 8
BLOCK = 2048
SAMPLE_ROWS = 1000
SAMPLE_WINDOWS = 8
LETTER = re.compile(r"[^\W\d_]")  # also finds numbers such as ½
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in LETTER.finditer(text))


def windows(text: bytes) -> np.ndarray:
    """The text as rows of ``WINDOW`` bytes, the last one filled up with zeros."""
    rows = -(-len(text) // WINDOW)
    return np.frombuffer(text.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _run(table: np.ndarray, turn: np.ndarray, data: np.ndarray, real: np.ndarray, steps: range,
         trace: list | None = None) -> np.ndarray:
    """States after each byte of one direction: (step, window, unit).

    ``table`` holds each byte's contribution to the gates and ``turn`` that of
    the last state.  ``real`` counts the windows that have a byte at each step;
    windows are sorted by length, and the others keep a zero state.
    """
    states = np.zeros((data.shape[0], data.shape[1], UNITS), np.float32)
    last = np.zeros((data.shape[1], UNITS), np.float32)
    for step in steps:
        count = real[step]
        before = last[:count]
        seen, carried = table.take(data[step, :count], axis=0), before @ turn
        gates = _sigmoid(seen[:, :2 * UNITS] + carried[:, :2 * UNITS])
        keep, use = gates[:, :UNITS], gates[:, UNITS:]
        fresh = np.tanh(seen[:, 2 * UNITS:] + use * carried[:, 2 * UNITS:])
        if trace is not None:
            trace.append((step, before, carried, gates, fresh))
        last = states[step]
        np.add(fresh, keep * (before - fresh), out=last[:count])
    return states


@dataclass
class Network:
    """Learnt weights and the languages that its outputs stand for."""

    languages: list[str]
    weights: list[np.ndarray]

    def positions(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte: (step, window, language); ``sizes`` descend."""
        ahead, ahead_turn, back, back_turn, out, bias = self.weights
        data, real = np.ascontiguousarray(rows.T), (sizes > np.arange(WINDOW)[:, None]).sum(axis=1)
        scores = _run(ahead, ahead_turn, data, real, range(WINDOW)) @ out[:UNITS]
        scores += _run(back, back_turn, data, real, range(WINDOW - 1, -1, -1)) @ out[UNITS:]
        scores += bias
        np.exp(scores - scores.max(axis=2, keepdims=True), out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores * (sizes > np.arange(WINDOW)[:, None])[:, :, None]

    def label(self, data: list[bytes]) -> np.ndarray:
        """Average language probabilities of each text."""
        parts = [windows(text) for text in data]
        owner = np.repeat(np.arange(len(data)), [len(p) for p in parts])
        lengths = np.array([max(1, len(text)) for text in data])
        total = np.zeros((len(data), len(self.languages)))
        if not len(owner):
            return total
        rows = np.concatenate(parts)
        sizes = np.full(len(rows), WINDOW)
        last = np.flatnonzero(np.diff(owner, append=len(data)))
        sizes[last] = (lengths[owner[last]] - 1) % WINDOW + 1
        order = np.argsort(-sizes, kind="stable")
        for start in range(0, len(order), BLOCK):
            part = order[start:start + BLOCK]
            sums = self.positions(rows[part], sizes[part]).sum(axis=0)
            for n in range(len(self.languages)):
                total[:, n] += np.bincount(owner[part], sums[:, n], len(data))
        return total / lengths[:, None]


def _slopes(weights: list[np.ndarray], rows: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    """Derivatives of the mean cross-entropy over all bytes, by backpropagation through time."""
    ahead, ahead_turn, back, back_turn, out, bias = weights
    data, real = np.ascontiguousarray(rows.T), (sizes > np.arange(WINDOW)[:, None]).sum(axis=1)
    traces: tuple[list, list] = ([], [])
    states = np.concatenate([_run(ahead, ahead_turn, data, real, range(WINDOW), traces[0]),
                             _run(back, back_turn, data, real, range(WINDOW - 1, -1, -1), traces[1])], axis=2)
    scores = states @ out + bias
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    scores /= scores.sum(axis=2, keepdims=True)
    scores[:, np.arange(len(wanted)), wanted] -= 1
    scores *= (sizes > np.arange(WINDOW)[:, None])[:, :, None] / sizes.sum()
    into = scores @ out.T
    found = []
    for table, turn, trace, part in ((ahead, ahead_turn, traces[0], into[:, :, :UNITS]),
                                     (back, back_turn, traces[1], into[:, :, UNITS:])):
        table_slope, turn_slope = np.zeros_like(table), np.zeros_like(turn)
        later = np.zeros((len(rows), UNITS), np.float32)
        for step, before, carried, gates, fresh in reversed(trace):
            count = len(before)
            push = part[step, :count] + later[:count]
            keep, use = gates[:, :UNITS], gates[:, UNITS:]
            inner = push * (1 - keep) * (1 - fresh ** 2)
            by_gate = np.concatenate([push * (before - fresh) * keep * (1 - keep),
                                      inner * carried[:, 2 * UNITS:] * use * (1 - use)], axis=1)
            np.add.at(table_slope, data[step, :count], np.concatenate([by_gate, inner], axis=1))
            by_turn = np.concatenate([by_gate, inner * use], axis=1)
            turn_slope += before.T @ by_turn
            later = np.zeros_like(later)
            later[:count] = push * keep + by_turn @ turn.T
        found += [table_slope, turn_slope]
    return [*found, np.tensordot(states, scores, ([0, 1], [0, 1])), scores.sum(axis=(0, 1))]


def train(rows: np.ndarray, sizes: np.ndarray, wanted: np.ndarray, languages: list[str], rounds: int = 300,
          batch: int = 256) -> Network:
    """Fit a network to labelled windows with Adam."""
    random = np.random.default_rng(11)
    shapes = [(256, 3 * UNITS), (UNITS, 3 * UNITS)] * 2 + [(2 * UNITS, len(languages)), (len(languages),)]
    weights = [random.normal(0, 0.3, shape).astype(np.float32) for shape in shapes]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        picked = random.integers(0, len(rows), batch)
        picked = picked[np.argsort(-sizes[picked], kind="stable")]
        for n, slope in enumerate(_slopes(weights, rows[picked], sizes[picked], wanted[picked])):
            first[n] = 0.9 * first[n] + 0.1 * slope
            second[n] = 0.99 * second[n] + 0.01 * slope ** 2
            rate = 0.03 * (1 - step / (rounds + 1))
            weights[n] -= (rate * (first[n] / (1 - 0.9 ** step))
                           / (np.sqrt(second[n] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return Network(languages, weights)


def _pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few windows of each text, evenly spread over its whole length."""
    for batch in batches:
        out = []
        for text, lang in zip(texts(batch["text"]), batch["lang"].to_pylist(), strict=True):
            rows = -(-len(text) // WINDOW)
            for n in {rows * i // SAMPLE_WINDOWS for i in range(SAMPLE_WINDOWS)} if rows else ():
                out.append((text[n * WINDOW:(n + 1) * WINDOW], lang))
        yield pa.record_batch([pa.array([w for w, _ in out], pa.binary()), pa.array([x for _, x in out], pa.string())],
                              names=["window", "lang"])


def learn_languages(examples: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    sample_rows: int = SAMPLE_ROWS) -> Network | None:
    """Train on about ``sample_rows`` texts of each language, picked by a hash of their id.

    Texts without a language or an id are not used.  Returns None when no text
    is left.
    """
    rows = examples.select(examples[id_col].alias("id"), F.coalesce(examples[text_col], F.lit("")).alias("text"),
                           examples[lang_col].alias("lang")).where("id IS NOT NULL AND lang IS NOT NULL AND text <> ''")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_rows / n))))
    sample = map_batches(rows.where(draw < share[F.col("lang")]), _pick, "window binary, lang string").collect()
    sample = sorted((r["lang"], bytes(r["window"])) for r in sample)
    if not sample:
        return None
    languages = sorted(counts)
    wanted = np.array([languages.index(lang) for lang, _ in sample])
    return train(np.concatenate([windows(w) for _, w in sample]), np.array([len(w) for _, w in sample]), wanted, languages)


def identify_languages(docs: DataFrame, network: Network | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(id, lang, score) of every document, from its whole text.

    ``score`` is the share of the text's bytes that speak for the language.
    Texts that are NULL or have no letter are ``und`` with a score of 0, as is
    everything without a network.  Documents without an id are left out,
    repeated rows are labelled each, and an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = texts(batch["text"])
            known = np.array([network is not None and has_letter(t) for t in batch["text"].to_pylist()], bool)
            langs, scores = np.full(len(data), UNKNOWN, object), np.zeros(len(data))
            if known.any():
                found = network.label([data[n] for n in np.flatnonzero(known)])
                langs[known] = np.array(network.languages, object)[found.argmax(axis=1)]
                scores[known] = np.clip(found.max(axis=1), 0, 1)
            yield pa.record_batch([batch["id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                  names=["id", "lang", "score"])
    return map_batches(id_text(docs, id_col, text_col), run, "id long, lang string, score double")
