"""The columns that the named text queries report, worked out independently over a small folder of made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest

from rillet.llm import queries

from .samples import odd_texts, prose


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def documents() -> dict[int, str | None]:
    """Odd rows, copies, repeated lines, and 40 passages of 400 to 900 bytes that two documents share."""
    rng, rows = random.Random(9), {i: t for i, t in odd_texts() if i is not None}
    line = "A line of boilerplate that is long enough to count."
    for n in range(40):
        passage = prose(3000 + n, 200)[:rng.randint(400, 900)]
        for side in (0, 1):
            rows[100 + 2 * n + side] = f"{prose(2000 + 2 * n + side, 30)}\n{line}\n{passage}|{prose(4000 + 2 * n + side, 20)}"
    return rows | {300: rows[100], 301: rows[100].upper(), 302: rows[101] + " end"}


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en" if i % 3 else None) for i, t in documents.items()]
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING").repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2, 0) for i in documents]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{path}/labels.parquet")
    return path


def rows_of(df) -> dict[int, tuple]:
    rows = df.collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_dedup(spark, folder, documents):
    groups = defaultdict(list)
    for i, t in documents.items():
        groups[(t or "").encode().lower()].append(i)
    want = {i: (max(ids), len(ids), i == max(ids), sha(key)) for key, ids in groups.items() for i in ids}
    assert rows_of(queries.exact_dedup(spark, folder)) == want


def test_line_dedup(spark, folder, documents):
    def key(line):
        return line.encode().strip(b" \t\n\x0b\f\r").lower()

    owners = defaultdict(set)
    for i, t in documents.items():
        for line in (t or "").split("\n"):
            if len(key(line).decode()) >= 40:
                owners[key(line)].add(i)
    last = {k: max(ids) for k, ids in owners.items() if len(ids) >= 5}
    want = {}
    for i, t in documents.items():
        lines = (t or "").split("\n")
        kept = [line for line in lines if last.get(key(line), i) == i]
        want[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert rows_of(queries.line_dedup(spark, folder)) == want and any(w[1] for w in want.values())


def test_suffix_array_dedup(spark, folder, documents):
    size, counts = 400, Counter()
    data = {i: (t or "").encode() for i, t in documents.items()}
    for text in data.values():
        counts.update(text[n:n + size] for n in range(len(text) - size + 1))
    want = {}
    for i, text in data.items():
        gone = bytearray(len(text))
        for n in range(len(text) - size + 1):
            if counts[text[n:n + size]] > 1:
                gone[n:n + size] = b"\1" * size
        spans = sum(1 for n, g in enumerate(gone) if g and not (n and gone[n - 1]))
        want[i] = (len(text), sum(gone), spans, sha(bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    found = rows_of(queries.suffix_array_dedup(spark, folder))
    assert found == want
    assert all(found[100 + n][1] >= 400 for n in range(80))  # every planted passage went from both documents


def test_near_dedup(spark, folder, documents):
    sets = {}
    for i, t in documents.items():
        words = (t or "").encode().lower().split()
        sets[i] = set(zip(words, words[1:], strict=False)) or ({tuple(words)} if words else set())
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in links:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    want = {i: (len(sets[i]), least[i], i == least[i]) for i in sets}
    assert rows_of(queries.near_dedup(spark, folder)) == want


def test_sentencepiece(spark, folder, documents):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = {}
    for i, t in documents.items():
        ids = model.encode(t or "")
        want[i] = (len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids)))
    assert rows_of(queries.sentencepiece(spark, folder)) == want


def test_token_files(spark, folder, documents):
    import numpy as np
    from tokenizers import Tokenizer

    tokenizer, at, want = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0, {}
    for i, t in sorted(documents.items()):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        want[i] = (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert rows_of(queries.token_files(spark, folder)) == want


def test_held_out_parts_and_scores(spark, folder, documents):
    for query, parts, part in ((queries.quality, 3, 1), (queries.language_id, 4, 2)):
        found = query(spark, folder).collect()
        assert {r["doc_id"]: r["held_out"] for r in found} == {i: zlib.crc32(str(i).encode()) % parts == part for i in documents}
        assert all(0 <= r["score"] <= 1 for r in found)
        if query is queries.quality:
            assert all(r["predicted"] == (r["score"] >= 0.5) for r in found)


def test_run_report(spark):
    docs = spark.createDataFrame([(1, "a " * 8 + "x " + "b c " * 4), (2, "p q r"), (3, None)], "doc_id BIGINT, text STRING")
    assert rows_of(queries.run_report(docs)) == {
        1: (2, 0, 8, 1, 8000, sha("0,8,1\n9,8,2\n"), sha("a x b c")),
        2: (0, None, None, None, None, sha(""), sha("p q r")), 3: (0, None, None, None, None, sha(""), sha(""))}
