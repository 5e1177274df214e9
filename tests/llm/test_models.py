"""Classifiers by held-out accuracy, the tokenizer by the library it must equal, archives by round trip."""

from __future__ import annotations

import gzip
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import language, warc
from rillet.llm.decontaminate import drop_contaminated, edit_search, find_items
from rillet.llm.piece_tokenizer import Encoder, Vocabulary, encode_and_decode
from rillet.llm.quality import fit, learn_quality, score_quality
from rillet.llm.warc import archive_pages, merge_runs, parse_record, url_key, write_archives
from rillet.workspace import run_dir

from .samples import odd_texts, prose, table, with_ids


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_file())


def test_encoder_equals_the_library(library):
    encoder, rng = Encoder(Vocabulary(model_file())), random.Random(3)
    letters = "abcde the in aeiouß éñ\n  ▁\tXYZ0123\U0001f600ﬁ"
    for _ in range(5000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 40)))
        assert list(encoder.encode(text)) == library.encode(text), text
    for run in range(50):
        assert list(encoder.encode("q" + " " * run + "a")) == library.encode("q" + " " * run + "a")


def test_encoding_round_trip(spark, library):
    rows = odd_texts()
    found = encode_and_decode(table(spark, rows), model_file()).collect()
    texts = dict(with_ids(rows))
    assert len(found) == len(with_ids(rows))
    for r in found:
        assert r.ids == library.encode(texts[r.id]) and r.decoded == library.decode(r.ids)
    assert encode_and_decode(table(spark, []), model_file()).isEmpty()


def test_edit_search_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(1500):
        item = "".join(rng.choices("abc", k=rng.randint(1, 9)))
        text = "".join(rng.choices("abc", k=rng.randint(1, 14)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        best = min(row[1:])
        found = edit_search(item, text, 99)
        assert found == (best, row.index(best, 1))
        assert (edit_search(item, text, 1) is not None) == (best <= 1)


def test_benchmark_items_with_edits(spark):
    item = prose(20, 40)
    edited = item.upper().replace(" ", "\n", 2)[:90] + item[92:]
    rows = [*odd_texts(), (50, f"{prose(21)} {item} {prose(22)}"), (51, f"{prose(23)} {edited}"), (52, item[:100])]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short"), (None, item), (1, item)],
                                      "item_id BIGINT, text STRING")
    found = {r.id: r for r in find_items(table(spark, rows), benchmark).collect()}
    assert set(found) == {50, 51} and found[50].edits == 0 and 0 < found[51].edits <= 4
    assert dict(with_ids(rows))[50][found[50].start:found[50].end] == item
    kept = drop_contaminated(table(spark, rows), benchmark)
    assert kept.count() == len(rows) - 2 and kept.columns == table(spark, rows).columns
    assert find_items(table(spark, rows), benchmark.limit(0)).isEmpty()


def test_short_benchmark_items_match_as_whole_words(spark):
    """One edit is allowed from 20 characters on, also one that lengthens a word; two are not."""
    rows = [(1, "So: what is\tTWO plus two? Four."), (2, "what is two plus twos"), (3, "somewhat is two plus two"),
            (4, "what is two plus tow"), (5, "twos, then what is two plus two"), (6, None), (7, "what is 2plus two"),
            (8, "what is tvo plus two."), (9, "two and two"), (10, "two and twos"), (11, "what is two plus twofold")]
    benchmark = spark.createDataFrame([(1, " What is two plus two "), (2, " \t"), (3, ""), (4, "two and two")],
                                      "item_id BIGINT, text STRING")
    found = find_items(table(spark, rows), benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 0, 4, 24), (2, 1, 1, 0, 21), (5, 1, 0, 11, 31), (8, 1, 1, 0, 20),
                                               (9, 4, 0, 0, 11)]


def test_network_slopes_match_differences():
    rng = np.random.default_rng(0)
    shapes = [(256, 3 * language.UNITS), (language.UNITS, 3 * language.UNITS)] * 2 + [(2 * language.UNITS, 3), (3,)]
    weights = [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes]
    rows, sizes = rng.integers(0, 256, (5, language.WINDOW)).astype(np.uint8), np.array([32, 32, 20, 5, 1])
    wanted = np.array([0, 1, 2, 1, 0])

    def loss(changed):
        chances = language.Network(list("abc"), changed).positions(rows, sizes)[:, np.arange(5), wanted]
        return -np.log(chances[chances > 0]).sum() / sizes.sum()

    slopes = language._slopes(weights, rows, sizes, wanted)
    for n, at in ((1, (1, 17)), (3, (3, 9)), (4, (4, 1)), (5, (2,))):
        up, down = [w.copy() for w in weights], [w.copy() for w in weights]
        up[n][at] += 1e-2
        down[n][at] -= 1e-2
        assert slopes[n][at] == pytest.approx((loss(up) - loss(down)) / 2e-2, rel=0.05, abs=1e-4)


def test_languages_on_held_out_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    network = language.learn_languages(docs.where("doc_id % 4 <> 2"))
    held_out = docs.where("doc_id % 4 = 2 AND lang IS NOT NULL")
    found = language.identify_languages(held_out, network).withColumnRenamed("lang", "found")
    right = found.join(held_out, F.col("id") == F.col("doc_id")).agg(F.avg((F.col("lang") == F.col("found")).cast("int")))
    assert right.first()[0] > 0.97
    odd = {r.id: r for r in language.identify_languages(table(spark, [*odd_texts(), (60, "12 !")]), network).collect()}
    assert all(odd[n].lang == "und" for n in (1, 2, 3, 60)) and odd[9].lang in network.languages
    assert all(0 <= r.score <= 1 for r in odd.values())


def test_quality_learns_from_good_and_unlabelled_rows():
    rng = np.random.default_rng(1)
    width = 18
    good, bad = rng.normal(1, 1, (3000, width)), rng.normal(-1, 1, (1000, width))
    scorer = fit(good[:1000], np.concatenate([good[1000:2000], bad[:500]]))
    assert (scorer.scores(good[2000:]) >= 0.5).mean() > 0.95 and (scorer.scores(bad[500:]) < 0.5).mean() > 0.95


def test_quality_on_held_out_documents(spark):
    """Good and bad texts apart, since most labelled texts are good."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scorer = learn_quality(docs.where("doc_id % 3 <> 1"), labels.where("quality = 1").select(F.col("doc_id").alias("id")))
    scores = score_quality(docs.where("doc_id % 3 = 1"), scorer).join(labels, F.col("id") == F.col("doc_id"))
    right = scores.groupBy("quality").agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int")))
    assert all(share > 0.95 for _, share in right.collect()) and right.count() == 2


def test_letters():
    assert language.has_letter("1 é") and language.has_letter("½中") and not language.has_letter("½ ² Ⅷ ① 12_!")


def test_quality_of_odd_rows(spark):
    good = spark.createDataFrame([(6,), (8,), (9,), (12,)], "id BIGINT")
    docs = table(spark, odd_texts())
    scorer = learn_quality(docs, good)
    assert learn_quality(docs, good.limit(0)) is None
    for model in (scorer, None):
        scores = score_quality(docs, model).collect()
        assert len(scores) == len(with_ids(odd_texts())) and all(0 <= r.score <= 1 for r in scores)


def test_loser_tree_merges_like_sorting():
    rng = random.Random(2)
    for _ in range(500):
        runs = [sorted((str(rng.randint(0, 9)), "", n) for n in range(rng.randint(0, 6))) for _ in range(rng.randint(0, 9))]
        assert list(merge_runs(runs)) == sorted(row for run in runs for row in run)


def test_pieces_come_back_in_chunks(tmp_path, monkeypatch):
    """The merge of one range, with runs longer and shorter than a chunk and equal rows at their borders."""
    monkeypatch.setattr(warc, "CHUNK_ROWS", 3)
    rng = random.Random(8)
    for _ in range(60):
        runs = [sorted((str(rng.randint(0, 9)), "", n, "response", None, "", 0) for n in rng.choices(range(5), k=rng.randint(1, 12)))
                for _ in range(rng.randint(0, 6))]
        rows = [row for run in runs for row in run]
        found = [tuple(r.values()) for part in warc._merge(iter([warc._captures(rows)])) for r in part.to_pylist()]
        assert found == sorted(rows, key=lambda row: row[:3])


def test_repeated_page_ids_keep_their_payloads(spark):
    pages = spark.createDataFrame([(1, "u", "same"), (1, "u", "own"), (2, "v", "same")], "page_id BIGINT, url STRING, html STRING")
    found = archive_pages(pages).collect()
    assert sorted((r.id, r.bytes, r.record_type) for r in found) == [(1, 3, "response"), (1, 4, "revisit"), (2, 4, "response")]


def test_archives_round_trip_in_order(spark):
    schema = "page_id BIGINT, url STRING, html STRING, seen TIMESTAMP, digest STRING"
    rows = [(1, "http://www.b.example/x?Q=1", "<p>é</p>"), (2, "https://a.example:8080/", "<p>é</p>"), (3, None, None),
            (4, "http://a.example/\r\nX: y", ""), (5, "no url", "WARC/1.1\r\n\r\n"), (None, "http://c.example/", "lost")]
    pages = spark.createDataFrame([(*r, None, "x") for r in rows], schema)
    found = archive_pages(pages, time_col="seen").collect()
    assert [(r.url_key, r.id) for r in found] == sorted((r.url_key, r.id) for r in found)
    assert {r.id: (r.record_type, r.refers_to, r.bytes) for r in found} == {
        1: ("revisit", 2, 9), 2: ("response", None, 9), 3: ("revisit", 4, 0), 4: ("response", None, 0),
        5: ("response", None, 12)}
    assert url_key("http://www.B.example/x?Q=1") == "example,b)/x?q=1"


def test_archives_are_plain_gzip_files(spark):
    folder = run_dir(spark, "tests_archives")
    write_archives(spark.createDataFrame([(1, "http://a.example/", "<p>")], "page_id BIGINT, url STRING, html STRING"), folder)
    data = b"".join(open(os.path.join(folder, f), "rb").read() for f in os.listdir(folder) if f.startswith("part-"))
    assert gzip.decompress(data).startswith(b"WARC/1.1\r\n") and gzip.decompress(data).endswith(b"<p>\r\n\r\n")
    warc, http, payload = parse_record(data)
    assert warc["warc-type"] == "response" and http["content-length"] == "3" and payload == b"<p>"
