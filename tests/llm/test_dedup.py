"""De-duplication operators against brute force, odd rows included."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rillet.llm import passage_dedup
from rillet.llm.components import components
from rillet.llm.exact_dedup import RadixTrie, drop_exact_duplicates, exact_duplicates
from rillet.llm.line_dedup import drop_repeated_lines
from rillet.llm.near_dedup import drop_near_duplicates, near_duplicates
from rillet.llm.passage_dedup import drop_repeated_passages, repeated_passages, units
from rillet.llm.suffix_dedup import drop_repeated_strings

from .samples import odd_texts, prose, table, with_ids

BLANKS = b" \t\n\x0b\f\r"


def test_trie_keeps_the_smallest_id_and_counts():
    rng, trie, want = random.Random(1), RadixTrie(), {}
    for n in range(3000):
        key = bytes(rng.choices(b"ab", k=rng.randint(0, 9)))
        ident = rng.randint(-50, 50)
        trie.insert(key, ident)
        least, rows = want.get(key, (ident, 0))
        want[key] = min(least, ident), rows + 1
    assert {key: (ident, rows) for key, ident, rows in trie.items()} == want


@pytest.mark.parametrize("keep", ["first", "last"])
def test_exact_duplicates(spark, keep):
    rows = odd_texts()
    groups = defaultdict(list)
    for ident, text in with_ids(rows):
        groups[text.encode().lower()].append(ident)
    pick = min if keep == "first" else max
    want = sorted((i, pick(ids), len(ids), hashlib.sha256(text).digest()) for text, ids in groups.items() for i in ids)
    found = exact_duplicates(table(spark, rows), keep=keep).select("id", "keep_id", "group_size", "digest").collect()
    assert sorted((*r[:3], bytes(r[3])) for r in found) == want


def test_dropping_exact_duplicates_keeps_columns_and_rows_without_an_id(spark):
    docs = table(spark, odd_texts())
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(
        [1, 3, 4, 6, 8, 8, 9, 10, 11, None, 12, 13, 14], key=str)
    assert drop_exact_duplicates(docs.limit(0)).isEmpty()


def test_repeated_lines(spark):
    line = "A line of boilerplate that is long enough to count."
    rows = [*odd_texts(), *((n, f"{prose(n, 9)}\n {line.upper()}\t\n{line}\nshort") for n in range(20, 26))]
    owners = defaultdict(set)
    for ident, text in with_ids(rows):
        for part in text.split("\n"):
            key = part.encode().strip(BLANKS).lower()
            if len(key.decode()) >= 40:
                owners[key].add(ident)
    last = {key: max(ids) for key, ids in owners.items() if len(ids) >= 5}
    want = []
    for ident, text in with_ids(rows):
        parts = text.split("\n")
        kept = [p for p in parts if last.get(p.encode().strip(BLANKS).lower(), ident) == ident]
        want.append((ident, "\n".join(kept), len(parts), len(parts) - len(kept)))
    assert sorted(tuple(r) for r in drop_repeated_lines(table(spark, rows)).collect()) == sorted(want)
    assert any(dropped for *_, dropped in want)
    assert drop_repeated_lines(table(spark, rows[:0])).isEmpty()


def test_repeated_ids_with_different_texts_lose_their_own_lines(spark):
    line, other = "A line of boilerplate that is long enough to count.", "Another line of its own, long enough to count too."
    rows = [*((n, line) for n in range(1, 7)), (1, other)]
    found = sorted((r.id, r.kept) for r in drop_repeated_lines(table(spark, rows)).collect())
    assert found == [(1, ""), (1, other), (2, ""), (3, ""), (4, ""), (5, ""), (6, line)]


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randint(0, 80), rng.randint(0, 80)) for _ in range(45)] + [(n, n + 1) for n in range(100, 120)]
    least = {n: n for pair in links for n in pair}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()}
    assert found == {n: c for n, c in least.items() if (n in found or c != n)}


def _variants(count: int) -> list[tuple[int, str]]:
    """Copies of one text with words replaced, many of them just above or below the threshold."""
    rng, base = random.Random(4), [f"w{n}" for n in range(120)]
    rows = []
    for ident in range(100, 100 + count):
        words = list(base)
        for n in rng.sample(range(120), rng.choice((1, 5, 6, 7, 8))):
            words[n] = f"x{rng.randrange(10**6)}"
        rows.append((ident, " ".join(words)))
    return rows


def test_near_duplicates_lose_no_link(spark):
    rows = [*odd_texts(), *_variants(250)]
    sets = {}
    for ident, text in with_ids(rows):
        words = text.encode().lower().split()
        sets[ident] = set(zip(words, words[1:], strict=False)) or ({tuple(words)} if words else set())
    least = {ident: ident for ident in sets}
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    found = near_duplicates(table(spark, rows), shingle=2).collect()
    assert {r.id: (r.n_shingles, r.component) for r in found} == {i: (len(sets[i]), least[i]) for i in sets}
    assert len(found) == len(with_ids(rows))


def test_dropping_near_duplicates(spark):
    text = prose(5, 200)
    docs = table(spark, [(3, text), (2, text + " end"), (1, prose(6, 200)), (None, text), (4, None), (5, None)])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 2, 4, 5, None]


def test_units_cover_the_text():
    text = "One two. Three four five six seven eight nine! A\n\nb c. d.e f? 3.5 is\n"
    assert "".join(text[a:b] for a, b, _ in units(text)) == text


def test_distinct_words_of_many_texts_are_searched_once(monkeypatch):
    """Also with odd blanks, joined words, marks and empty texts, every word has the place that its own text gives it."""
    texts = ["", " ", "a", " a  b ", "well-known_word, \n\t next ", "A ,b", "É\u3000é\u2003 .", "..", "a" * 50, *["la la, la"] * 90]
    searched, split = [], passage_dedup._split
    monkeypatch.setattr(passage_dedup, "_split", lambda text: searched.append(text) or split(text))
    words = passage_dedup._Words(pa.array(texts))
    assert sum(map(len, searched)) < 150
    monkeypatch.undo()
    every = np.arange(len(words.hashes))
    want = [(n, start, end, word.lower()) for n, text in enumerate(texts) for start, end, word in units(text)]
    assert list(zip(words.text, words.start(every), words.end(every), strict=True)) == [w[:3] for w in want]
    assert len(set(zip(words.hashes, (w[3] for w in want)))) == len(set(words.hashes)) == len({w[3] for w in want})


@pytest.mark.parametrize("insides", [None, [[0, 40], [0, 40], [3]]])
def test_texts_searched_together_give_what_each_gives_alone(insides):
    """Texts of one id may differ in length, so a place may lie beyond the shorter one."""
    ids, texts = np.array([5, 5, 6]), pa.array([prose(20, 30), prose(21, 90), prose(22, 9)])
    together = passage_dedup.stretches(ids, texts, 4, insides)
    alone = [passage_dedup.stretches(ids[n:n + 1], texts[n:n + 1], 4, insides and insides[n:n + 1]) for n in range(3)]
    assert [column.tolist() for column in together] == [np.concatenate(columns).tolist() for columns in zip(*alone)]
    assert not len(passage_dedup.stretches(ids, texts, 95, insides)[0])


def test_repeated_passages(spark):
    passage = prose(7, 70)
    rows = [*odd_texts(), (30, f"{prose(8, 40)} {passage} {prose(9, 40)}"), (31, f"{prose(10, 40)} {passage.lower()}"),
            (32, prose(11, 200))]
    found = repeated_passages(table(spark, rows)).collect()
    spans = {r.id: (r.start, r.end, r.keep_ids) for r in found if r.id >= 30}
    assert set(spans) == {31} and spans[31][2] == [30]
    texts = dict(with_ids(rows))
    assert texts[31][spans[31][0]:spans[31][1]].strip() in passage.lower()
    assert 32 not in {r.id for r in found} and 7 in {r.id for r in found}
    left = {r.id: r.text for r in drop_repeated_passages(table(spark, rows)).collect()}
    assert left[32] == texts[32] and len(left[31]) < len(texts[31]) - 300


def test_passages_go_whole_wherever_they_stand(spark):
    """Against brute force: passages of 51 to 60 words after different lead-ins, cut sentences, overlaps and loops."""
    size, rows = 25, odd_texts()
    for n in range(10):
        words = prose(600 + n, 51 + n).replace(".", "").split()
        passage = ". ".join(" ".join(words[k:k + 6]) for k in range(0, len(words), 6))
        rows += [(100 + 3 * n + k, f"{prose(700 + 3 * n + k, 30 + 4 * k + n)} {passage} {prose(800 + 3 * n + k, 40)}")
                 for k in range(3)]
    loop = " ".join(prose(900, 9).split())
    rows += [(200, prose(901, 25)), (201, f"x {prose(901, 25)} y"), (202, f"x {prose(902, 24)} y"), (203, prose(902, 24)),
             (204, " ".join([loop] * 12)), (205, f"{loop} {loop} {loop} z"), (206, " ".join(["la"] * 90))]
    first, want = {}, defaultdict(set)
    for ident, text in sorted(dict(with_ids(rows)).items()):
        words = [word.lower() for *_, word in units(text)]
        for at in range(len(words) - size + 1):
            keep = first.setdefault(tuple(words[at:at + size]), (ident, at))
            if keep[0] != ident or at - keep[1] >= size:
                want[ident].update(range(at, at + size))
    texts, found = dict(with_ids(rows)), defaultdict(set)
    for r in repeated_passages(table(spark, rows), min_words=size).collect():
        inside = {n for n, (start, end, _) in enumerate(units(texts[r.id])) if r.start <= start and end <= r.end}
        assert len(inside) == r.words and not inside & found[r.id]
        found[r.id] |= inside
    assert found == want
    assert all(len(want[100 + 3 * n + k]) > 50 for n in range(10) for k in (1, 2)) and 203 not in want


@pytest.mark.parametrize("group_rows", [20_000, 1])
def test_repeated_strings(spark, group_rows):
    shared, length = prose(12, 150), 400
    rows = [*odd_texts(), (40, prose(13, 60) + shared + "é" + prose(14, 60)), (41, "ü" + shared + prose(15, 80)),
            (42, shared[100:499]), (43, shared[100:500]), (44, prose(16, 90) + shared[:450])]
    seen = defaultdict(set)
    data = [(ident, text.encode()) for ident, text in with_ids(rows)]
    for n, (_, text) in enumerate(data):
        for at in range(len(text) - length + 1):
            seen[text[at:at + length]].add((n, at))
    covered = [np.zeros(len(text), bool) for _, text in data]
    for places in seen.values():
        for n, at in places if len(places) > 1 else ():
            covered[n][at:at + length] = True
    want = sorted((ident, bytes(np.frombuffer(text, np.uint8)[~covered[n]])) for n, (ident, text) in enumerate(data))
    found = drop_repeated_strings(table(spark, rows), length=length, group_rows=group_rows).collect()
    assert sorted((r.id, bytes(r.kept)) for r in found) == want
    assert all(s.start < s.end for r in found for s in r.spans)
