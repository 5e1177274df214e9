"""Brute-force, single-process versions of the JSON queries, used as test oracles.

They read the Parquet tables with pyarrow and apply Python's strict JSON
parser row by row, which is slow but obviously correct on small tables.
"""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _no_constants(name):
    raise ValueError(name)


def parse_object(text):
    """(reason, object) for one payload text."""
    if text is None:
        return "null", None
    if len(text) == 0:
        return "empty", None
    try:
        value = json.loads(text, parse_constant=_no_constants, parse_float=Written)
    except ValueError:
        return "malformed", None
    if not isinstance(value, dict):
        return "not_object", None
    return None, value


class Written(float):
    """A number that remembers its text."""

    def __new__(cls, text: str):
        self = super().__new__(cls, text)
        self.text = text
        return self


def spelled(v):
    """Strings as they are; other values as compact JSON, numbers as written."""
    return v if isinstance(v, str) else _compact(v)


def _compact(v):
    if isinstance(v, Written):
        return v.text
    if isinstance(v, dict):
        return "{" + ",".join(f"{_compact(k)}:{_compact(x)}" for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(map(_compact, v)) + "]"
    return json.dumps(v, ensure_ascii=False)


def content_map(obj: dict) -> dict:
    out = {}
    if "item_id" in obj:
        out["item_id"] = "None" if obj["item_id"] is None else spelled(obj["item_id"])
    if "tag" in obj:
        out["tag"] = None if obj["tag"] is None else spelled(obj["tag"])
    return out


def json_attrs(tables_dir: str) -> Counter:
    out = Counter()
    for r in rows(tables_dir, "payloads"):
        reason, obj = parse_object(r["contentstr"])
        if reason is None:
            out[(r["id"], tuple(sorted(content_map(obj).items())))] += 1
    return out


def attr_filter(tables_dir: str, value: str) -> Counter:
    out = Counter()
    for r in rows(tables_dir, "payloads"):
        reason, obj = parse_object(r["contentstr"])
        if reason is None and "item_id" in obj and obj.get("tag") == value:
            out[(r["id"],)] += 1
    return out


def quarantine(tables_dir: str) -> Counter:
    out = Counter()
    for r in rows(tables_dir, "payloads"):
        reason, _obj = parse_object(r["contentstr"])
        if reason is not None:
            out[(r["id"], r["contentstr"], reason)] += 1
    return out


def tag_counts(tables_dir: str) -> Counter:
    out = Counter()
    for r in rows(tables_dir, "payloads"):
        reason, obj = parse_object(r["contentstr"])
        if reason is None:
            out[content_map(obj).get("tag")] += 1
    return Counter({(k, v): 1 for k, v in out.items()})


def decode_message(value: bytes | None):
    """(reason, a, b) for one message value."""
    if value is None:
        return "null", None, None
    if len(value) == 0:
        return "empty", None, None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None, None
    reason, obj = parse_object(text)
    if reason is not None:
        return reason, None, None
    a = obj.get("a")
    a = None if a is None else spelled(a)
    b = obj.get("b")
    b = b if isinstance(b, int) and not isinstance(b, bool) and -2**31 <= b < 2**31 else None
    return None, a, b


def topic_decode(tables_dir: str, with_time: bool = False) -> Counter:
    out = Counter()
    for r in rows(tables_dir, "topic_messages"):
        if r["topic"] != "source_topic":
            continue
        reason, a, b = decode_message(r["value"])
        if reason is None:
            out[(r["partition"], r["offset"], *([r["timestamp"]] if with_time else []), a, b)] += 1
    return out


def dead_letters(tables_dir: str) -> Counter:
    out = Counter()
    for r in rows(tables_dir, "topic_messages"):
        if r["topic"] != "source_topic":
            continue
        reason, _a, _b = decode_message(r["value"])
        if reason not in (None, "null"):
            out[(r["partition"], r["offset"], reason, r["value"])] += 1
    return out


def relay_values(tables_dir: str, dedupe: bool) -> Counter:
    out = Counter()
    seen = set()
    for r in rows(tables_dir, "topic_messages"):
        if r["topic"] != "source_topic":
            continue
        ident = (r["partition"], r["offset"])
        if dedupe and ident in seen:
            continue
        seen.add(ident)
        reason, a, _b = decode_message(r["value"])
        if reason is None:
            out[(ident, a) if dedupe else a] += 1
    return out
