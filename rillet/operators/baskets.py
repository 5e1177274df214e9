"""What lists of items have in common: pairs that occur together, and the items that fit a list best.

Spark groups, joins and adds up; numpy does the arithmetic inside a batch of
rows, so neither the pairs of a list nor its candidates become rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import ensure_shipped

# Pairs that are held at once while a batch is counted.
PAIRS_AT_ONCE = 1 << 22


def _lists(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The length of each list and the elements of all."""
    return np.diff(column.offsets.to_numpy()), column.flatten()


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts, starts)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of items shares a list; a pair comes again only if a task meets very many pairs."""
    items = keys = counts = np.empty(0, np.int64)  # a key is two positions in the sorted items

    def found() -> pa.RecordBatch:
        columns = [items[keys // len(items)], items[keys % len(items)], counts]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "other", "lists"])

    for batch in batches:
        lengths, values = _lists(batch.column(0))
        known = np.union1d(items, values.to_numpy())
        if len(keys):
            place = np.searchsorted(known, items)
            keys = place[keys // len(items)] * len(known) + place[keys % len(items)]
        items, code = known, np.searchsorted(known, values.to_numpy())
        after = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(code)) - 1  # items behind each one in its list
        ends, start = np.cumsum(after), 0
        while start < len(code):
            done = ends[start] - after[start]
            stop = max(start + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
            left = np.repeat(np.arange(start, stop), after[start:stop])
            right = left + 1 + np.arange(len(left)) - (ends - after)[left] + done
            left, right, start = code[left], code[right], stop
            new, times = np.unique(np.minimum(left, right) * len(items) + np.maximum(left, right), return_counts=True)
            if len(new):
                keys, counts = _added(np.append(keys, new), np.append(counts, times))
            if len(keys) > PAIRS_AT_ONCE:
                yield found()
                keys = counts = np.empty(0, np.int64)
    if len(keys):
        yield found()


def pair_counts(baskets: DataFrame, items: str) -> DataFrame:
    """In how many lists of the column ``items`` two 64-bit integers occur together, as (item, other, lists).

    A list names an item once and has no NULLs.  Each pair comes once, the smaller item first.
    """
    ensure_shipped(baskets.sparkSession)
    found = baskets.select(items).mapInArrow(_pairs, "item BIGINT, other BIGINT, lists BIGINT")
    return found.groupBy("item", "other").agg(F.sum("lists").alias("lists"))


def _whole_baskets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, cut only between the rows of two baskets."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        other = np.flatnonzero(keys != keys[-1])
        last = int(other[-1]) + 1 if len(other) else 0  # where the batch's last basket starts
        if held and (last or held[-1].column(0)[-1].as_py() != keys[0]):
            first = int(np.argmax(keys != held[-1].column(0)[-1].as_py())) if last else 0
            yield pa.concat_batches([*held, batch.slice(0, first)])
            held, batch, last = [], batch.slice(first), last - first
        if last:
            yield batch.slice(0, last)
        held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)


def _best(k: int):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_baskets(batches):
            baskets, links = batch.column(0).to_numpy(), batch.column(2)
            number = np.cumsum(np.append(0, baskets[1:] != baskets[:-1]))  # of the basket that a row belongs to
            lengths, offered = _lists(links)
            offers, code = np.unique(offered.field("offer").to_numpy(), return_inverse=True)
            key = np.repeat(number, lengths) * len(offers) + code
            key, weight = _added(key, offered.field("strength").to_numpy())
            item = batch.column(1).to_numpy()
            at = np.minimum(np.searchsorted(offers, item), len(offers) - 1)
            new = ~np.isin(key, (number * len(offers) + at)[offers[at] == item])
            key, weight = key[new], weight[new]
            order = np.lexsort((-weight, key // len(offers)))  # stable, so ties stay in the order of items
            key, weight = key[order], weight[order]
            owner = key // len(offers)
            rank = np.arange(len(key)) - np.searchsorted(owner, owner) + 1
            top = rank <= k
            names = baskets[np.searchsorted(number, owner[top])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), pa.array(rank[top]), pa.array(offers[key[top] % len(offers)]), pa.array(weight[top])],
                ["basket", "rank", "item", "weight"])
    return best


def best_offers(baskets: DataFrame, basket: str, items: str, links: DataFrame, k: int) -> DataFrame:
    """The ``k`` items with the strongest links to what a list has, as (basket, rank, item, weight).

    ``links`` has (item, offer, strength), all 64-bit integers, each link both
    ways.  An item's weight is the sum of its links to the list's items; items
    that the list has are left out, and ties go to the smaller item.  The links
    go to every task, and each list is weighed where it lies.
    """
    ensure_shipped(baskets.sparkSession)
    offers = links.groupBy("item").agg(F.collect_list(F.struct("offer", "strength")).alias("links"))
    # One list's items stay neighbours: a broadcast join keeps the order of rows.
    rows = baskets.select(F.col(basket).alias("basket"), F.explode(items).alias("item")).join(F.broadcast(offers), "item")
    return rows.select("basket", "item", "links").mapInArrow(
        _best(k), "basket BIGINT, rank BIGINT, item BIGINT, weight BIGINT")
