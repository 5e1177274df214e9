"""Pairs and offers of lists of items against brute force, with lists cut over several Arrow batches."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from rillet.operators import baskets as bk

DRAW = random.Random(5)
BASKETS = {user: DRAW.sample(range(-5, 40), DRAW.choice([1, 2, 3, 30])) for user in range(60)}


@pytest.mark.parametrize("at_once", [1, 50, 1 << 22])
def test_pairs_in_portions(monkeypatch, at_once):
    """However few pairs are held at once, all are counted, also when later batches bring new items."""
    monkeypatch.setattr(bk, "PAIRS_AT_ONCE", at_once)
    lists = list(BASKETS.values())
    batches = [pa.record_batch([pa.array(part, pa.list_(pa.int64()))], ["items"]) for part in (lists[:7], [], [[3]], lists[7:])]
    got = Counter()
    for batch in bk._pairs(iter(batches)):
        for row in batch.to_pylist():
            got[row["item"], row["other"]] += row["lists"]
    assert got == Counter(pair for items in lists for pair in combinations(sorted(items), 2))


@pytest.mark.parametrize("rows", [1, 7, 10000])
def test_best_offers(spark, rows):
    """Each list is weighed as a whole where it lies, wherever Arrow cuts its rows."""
    strength = {pair: DRAW.randint(1, 4) for pair in combinations(range(-5, 40), 2) if DRAW.random() < 0.3}
    strength |= {(b, a): n for (a, b), n in strength.items()}
    want = set()
    for user, items in BASKETS.items():
        weights = Counter()
        for (item, offer), n in strength.items():
            if item in items and offer not in items:
                weights[offer] += n
        best = sorted(weights.items(), key=lambda w: (-w[1], w[0]))[:3]
        want |= {(user, rank, *found) for rank, found in enumerate(best, 1)}
    lists = spark.createDataFrame(list(BASKETS.items()), "user BIGINT, items ARRAY<BIGINT>")
    links = spark.createDataFrame([(*pair, n) for pair, n in strength.items()], "item BIGINT, offer BIGINT, strength BIGINT")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    try:
        found = bk.best_offers(lists, "user", "items", links, 3).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(found) == len(want) and set(map(tuple, found)) == want
