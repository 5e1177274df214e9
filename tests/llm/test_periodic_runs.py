"""Runs of repeated words against a comparison of all words at every distance."""

from __future__ import annotations

import random

import numpy as np

from rillet.llm.periodic_runs import collapse_runs, find_runs

from .samples import odd_texts, table, with_ids


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            part = words[start:end + period]
            if len(part) >= 4 * period and not any(part[p:] == part[:-p] for p in range(1, period)):
                found.append((start, end + period, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(rng: random.Random, size: int) -> list[int]:
    """Words with repeated stretches inside one another."""
    words = [rng.randrange(rng.choice((1, 2, 3, 50))) for _ in range(size)]
    for _ in range(rng.randint(0, 4) if size > 4 else 0):
        start, period = rng.randrange(size), rng.randint(1, size // 4 + 1)
        part = words[start:start + period]
        if rng.random() < 0.4:
            part = [part[n % 3 % len(part)] for n in range(len(part))] + [99]
        for n in range(start, min(size, start + rng.randint(2, 7) * period)):
            words[n] = part[(n - start) % len(part)]
    return words


def test_every_run_is_found():
    rng = random.Random(5)
    for _ in range(1500):
        words = repetitive(rng, rng.randint(0, 200))
        assert find_runs(np.array(words, np.int64)) == all_runs(words)


def test_collapsed_texts(spark):
    rng = random.Random(6)
    rows = [*odd_texts(), (50, "la " * 5000), (51, "a b\ta\nb a b a b  tail"), (52, "x x x x x"), (53, " ".join("abc" * 9) + " d")]
    rows += [(100 + n, " ".join(map(str, repetitive(rng, 300)))) for n in range(40)]
    found = {}
    for r in collapse_runs(table(spark, rows)).collect():
        found.setdefault(r["id"], []).append(([tuple(run) for run in r["runs"]], r["collapsed"]))
    for ident, text in with_ids(rows):
        words = text.encode().split()
        runs = [(start, end - start, period) for start, end, period in all_runs(words) if end - start >= 6] \
            if len(words) < 2000 else [(0, 5000, 1)] if ident == 50 else []
        dropped = {n for start, length, period in runs for n in range(start + period, start + length)}
        kept = b" ".join(word for n, word in enumerate(words) if n not in dropped).decode()
        assert found[ident][0] == (runs, kept)
    assert sum(map(len, found.values())) == len(with_ids(rows)) and found[52][0][0] == []
    assert collapse_runs(table(spark, [])).isEmpty()
