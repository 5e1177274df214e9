"""Encoded topic messages parse back to exactly the source rows."""

from __future__ import annotations

import json
import os
from collections import Counter
from decimal import Decimal

import pytest

from rillet.plans import batch

from . import brute_force as ref


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_topic_encode_round_trip(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = Counter()
    for r in batch.topic_encode(spark, tables_dir).collect():
        msg = json.loads(r.value, parse_float=Decimal)
        assert list(msg) == ["order_number", "price", "buyer", "order_time"]
        buyer = msg["buyer"]
        got[(msg["order_number"], None if msg["price"] is None else Decimal(msg["price"]),
             None if buyer is None else (buyer["first_name"], buyer["last_name"]), msg["order_time"])] += 1
    want = Counter()
    for r in ref.rows(tables_dir, "buyer_orders"):
        t = r["order_time"]
        b = r["buyer"]
        want[(r["order_number"], r["price"],
              None if b is None else (b["first_name"], b["last_name"]),
              None if t is None else t.strftime("%Y-%m-%d %H:%M:%S.") + f"{t.microsecond // 1000:03d}")] += 1
    assert got == want
