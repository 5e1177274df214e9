"""Filter audits and token files against brute force and the tokenizers library."""

from __future__ import annotations

import os
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from rillet.llm.filter_audit import TEXT_FILTERS, audit_filters, survivors, text_failures
from rillet.llm.token_files import WordEncoder, read_token_files, splits_at_spaces, write_token_files
from rillet.workspace import run_dir

from .samples import odd_texts, prose, table, with_ids


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_survivors_of_every_subset():
    cells = np.random.default_rng(1).integers(0, 99, (32, 3))
    left = survivors(cells)
    for on in range(32):
        assert (left[on] == cells[[mask for mask in range(32) if not mask & on]].sum(axis=0)).all()


def failed_filters(rows) -> list[set[str]]:
    """The filters that each row fails, worked out one text at a time."""
    out = []
    for ident, text in rows:
        words = text.encode().split()
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text),
                 "E": any(i < ident and t == text for i, t in rows)}
        out.append({name for name, fail in fails.items() if fail})
    return out


def test_filter_audit(spark):
    rows = [*odd_texts(), *((100 + n, prose(40, 150)) for n in range(30)), (99, prose(41, 150)), (140, "A# " * 120)]
    labels = spark.createDataFrame([(100, 1, 0), (101, 1, 1), (102, 0, 1), (140, None, 1), (4, 1, None), (4, 1, 0)],
                                   "doc_id BIGINT, quality INT, toxic INT")
    known = with_ids(rows)
    fails, good, toxic = failed_filters(known), {100, 101, 4}, {101, 102, 140}
    want, shares = {}, dict.fromkeys(TEXT_FILTERS, 0)
    for order in permutations(TEXT_FILTERS):
        left = list(range(len(known)))
        for step, name in enumerate(order, 1):
            gone = [n for n in left if name in fails[n]]
            left = [n for n in left if name not in fails[n]]
            shares[name] += len(gone)
            want["".join(order), step] = (len(left), len(gone), sum(name in f for f in fails) - len(gone), fails.count({name}),
                                          sum(known[n][0] in good for n in gone), sum(known[n][0] in toxic for n in gone))
    cells = text_failures(table(spark, rows), labels)
    found = audit_filters(cells, TEXT_FILTERS).collect()
    assert {(r[1], r[2]): tuple(r)[3:9] for r in found} == want and len(found) == 600
    assert all(r["shapley"] == shares[r["filter_order"][r["step"] - 1]] and r["part"] == "" for r in found)
    assert audit_filters(text_failures(table(spark, []), labels), TEXT_FILTERS).isEmpty()


def test_words_encode_like_whole_texts():
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    assert encoder.by_word and not splits_at_spaces({"normalizer": {"type": "NFC"}})
    rng = np.random.default_rng(4)
    parts = [" ", "  ", "\n", "\t", "\xa0", "\x1c", "　", "a", "it's", "'ll", "12", "½", "é", "<|endoftext|>", "!", "中", "word", " Two", " words.", "\nLine", " end,",
             '".', "é.", "Ж,", ",\n"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(8000)]
    for some in (texts[:4000], texts[4000:], ["a \U0010ffff b", " c d"], [" e" * 50, "x" * 99], [""], []):
        ids, sizes = encoder.encode(pa.array(some, pa.string()))
        assert len(sizes) == len(some)
        for text, found in zip(some, np.split(ids, np.cumsum(sizes))[:-1], strict=True):
            assert found.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_known_words_are_not_encoded_again(monkeypatch, limit):
    """Later texts reuse the ids of earlier words until those exceed their limit; the ids are the same either way."""
    monkeypatch.setattr("rillet.llm.token_files.KNOWN_BYTES", limit)
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    encoded, encode = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: encoded.append(text) or encode(text))
    for text, new in (("one two, three", True), ("one three two, two,", limit == 0), ("one four", True)):
        encoded.clear()
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert any("two" in part or "four" in part for part in encoded) == new


@pytest.fixture(scope="module")
def token_folder(spark):
    """Documents in shuffled order and many parts, every second id missing."""
    rows = [(2 * n, prose(n, n % 9)) for n in range(12000)]
    path = run_dir(spark, "tests_tokens")
    write_token_files(table(spark, [*rows, *odd_texts()]).repartition(7), tokenizer_file(), path, end_id=2)
    return path, rows


def test_token_files_round_trip(spark, token_folder):
    from tokenizers import Tokenizer

    path, rows = token_folder
    tokenizer, at = Tokenizer.from_file(tokenizer_file()), 0
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: (r["id"], r["start"]))
    texts = sorted(with_ids([*rows, *odd_texts()]))
    for r in found:
        assert r["start"] == at and r["n_tokens"] == len(r["ids"]) and r["ids"][-1] == 2
        at += len(r["ids"])
    decoded = [(r["id"], tokenizer.decode(r["ids"][:-1], skip_special_tokens=False)) for r in found]
    assert sorted(decoded) == texts


def rows_read(df) -> int:
    """Rows that the file scan of an executed query handed on."""
    df.collect()
    plan, total = df._jdf.queryExecution().executedPlan(), 0
    leaves = plan.collectLeaves()
    for n in range(leaves.size()):
        leaf = leaves.apply(n)
        if leaf.nodeName() == "AdaptiveSparkPlan":
            leaf = leaf.executedPlan().collectLeaves().apply(0)
        if leaf.metrics().contains("numOutputRows"):
            total += leaf.metrics().apply("numOutputRows").value()
    return total


def test_searches_skip_row_groups(spark, token_folder):
    path, rows = token_folder
    tokens = spark.read.schema("id long, ids array<int>").orc(f"{path}/tokens")
    assert [r["id"] for r in read_token_files(spark, path, [4000]).collect()] == [4000]
    assert 0 < rows_read(tokens.where("id = 4000")) <= 1000 < 12000 <= rows_read(tokens.where("ids IS NOT NULL"))
    # Within the range of ids but in no Bloom filter, so (nearly) nothing is read.
    assert sum(rows_read(tokens.where(f"id = {odd}")) for odd in range(4001, 4021, 2)) <= 2000


def test_empty_token_files(spark):
    path = run_dir(spark, "tests_tokens")
    write_token_files(table(spark, []), tokenizer_file(), path, end_id=2)
    assert read_token_files(spark, path).isEmpty()
