"""Runs: stretches of a text in which the same few words repeat again and again.

A run has a smallest period q and at least four periods.  Looking at every
period costs time with the square of the text, so periods are proposed by
string synchronising sets, one per scale t = 4, 8, 16...  A position belongs
to the set when the smallest hash among the windows of t words that start in
its neighbourhood is at either end of it.  That depends only on the 2t words
from the position on, so a run with t <= q < 2t repeats its chosen positions
at distance q.  Neighbouring positions with equal contexts therefore propose
the period, and comparing words confirms the run and finds its ends.

Windows inside a run of a period up to t/4 would all tie, so they are left
out of the choice.  Nothing is lost: such runs were found at smaller scales,
and periods under 4 by comparing each word with its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .common import id_text, map_batches, texts

PERIODS = 4               # a run's least length in periods; the choice of positions relies on it
BATCH_WORDS = 1 << 18     # words searched at once; a longer text is searched alone
NONE = np.uint64(2 ** 64 - 1)
RUNS = "array<struct<start: long, length: long, period: long>>"


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each pair."""
    x = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + np.uint64(0xD1B54A32D192ED03))
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _short_periods(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs of period 1, 2 and 3 as (start, end, period)."""
    for period in (1, 2, 3):
        same = np.concatenate([[False], words[:-period] == words[period:], [False]])
        borders = np.flatnonzero(same[1:] != same[:-1])
        starts, ends = borders[::2], borders[1::2] + period
        long = ends - starts >= PERIODS * period
        for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            if period == 1 or len(set(words[start:start + period].tolist())) > 1:
                yield start, end, period


def _extent(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``period`` apart are equal."""
    start, step = at, 64
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, 2 * step
    end, step = at, 64
    while end < len(words) - period:
        high = min(len(words) - period, end + step)
        differ = np.flatnonzero(words[end:high] != words[end + period:high + period])
        if len(differ):
            end += int(differ[0])
            break
        end, step = high, 2 * step
    return start, end + period


def _proposals(names: np.ndarray, scale: int, runs: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """(period, position) of neighbouring chosen positions with equal contexts; ``names`` hash windows of ``scale`` words."""
    periodic = np.zeros(len(names) + 1, np.int32)
    for start, end, period in runs:
        if PERIODS * period <= scale <= end - start:
            periodic[start] += 1
            periodic[end - scale + 1] -= 1
    ranked = np.where(np.cumsum(periodic[:-1]) > 0, NONE, names)
    least, width = ranked, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    places = len(ranked) - scale
    least = np.minimum(least[:places], ranked[scale:])
    chosen = np.flatnonzero((least != NONE) & ((ranked[:places] == least) | (ranked[scale:] == least)))
    context = _mixed(names[chosen], names[chosen + scale])
    order = np.argsort(context, kind="stable")
    at, context = chosen[order], context[order]
    distance = np.diff(at)
    hit = np.flatnonzero((context[1:] == context[:-1]) & (distance >= scale) & (distance < 2 * scale))
    return sorted(zip(distance[hit].tolist(), at[hit].tolist(), strict=True))


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """All runs (start, end, period) in a sequence of word numbers, by start and period.

    Texts may be laid end to end with a number of its own between two;
    ``longest`` is then the length of the longest text.
    """
    longest = len(words) if longest is None else longest
    runs = list(_short_periods(words)) if len(words) > 3 else []
    names, scale = words.astype(np.uint64), 1
    while 2 * PERIODS * scale <= longest:
        names, scale = _mixed(names[:-scale], names[scale:]), 2 * scale
        if scale < 4:
            continue
        known, reach = 0, 0
        for period, at in _proposals(names, scale, runs):
            if period == known and at + period < reach:
                continue
            start, reach = _extent(words, at, period)
            known = period
            if reach - start >= PERIODS * period:
                runs.append((start, reach, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _groups(found: list[bytes]) -> Iterator[tuple[list[list[bytes]], np.ndarray]]:
    """Texts as lists of words, with the numbers of their words laid end to end, some texts at a time."""
    split, numbers, coded = [], {}, []
    for text in found:
        split.append(text.split())
        coded += [numbers.setdefault(word, len(numbers)) for word in split[-1]]
        coded.append(-len(split))
        if len(coded) >= BATCH_WORDS:
            yield split, np.array(coded, np.int64)
            split, numbers, coded = [], {}, []
    if split:
        yield split, np.array(coded, np.int64)


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of each run only its first period."""
    if runs:
        dropped = np.zeros(len(words) + 1, np.int32)
        for start, length, period in runs:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        words = [words[n] for n in np.flatnonzero(np.cumsum(dropped[:-1]) == 0).tolist()]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, least_words: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, runs, collapsed).

    Words are separated by blanks (space, tab, line ends, form feed).  ``runs``
    lists every run of at least four periods and ``least_words`` words by
    start and period, counted in words from 0.  ``collapsed`` is the text's words joined by
    single spaces, without the words that repeat a run's first period.  NULL
    text is empty text and has no runs; documents without an id are left out,
    repeated rows are reported each, and an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed, collapsed = [], []
            for split, coded in _groups(texts(batch["text"])):
                ends = np.flatnonzero(coded < 0)
                starts = np.concatenate([[0], ends[:-1] + 1])
                of_text: list[list] = [[] for _ in split]
                for start, end, period in find_runs(coded, int((ends - starts).max())):
                    if end - start >= least_words:
                        text = int(np.searchsorted(ends, start))
                        of_text[text].append((start - int(starts[text]), end - start, period))
                listed += [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs in of_text]
                collapsed += map(_collapsed, split, of_text)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.record_batch([batch["id"], pa.array(listed, kind), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                  names=["id", "runs", "collapsed"])

    return map_batches(id_text(docs, id_col, text_col), run, f"id long, runs {RUNS}, collapsed string")
