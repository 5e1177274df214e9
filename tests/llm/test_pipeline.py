"""The corpus pipeline keeps clean documents and drops the planted ones."""

from __future__ import annotations

import corpus_pipeline

from .samples import prose


def test_stages_take_effect(spark, tmp_path):
    clean = [(n, prose(1000 + n, 150)) for n in range(300)]
    item = prose(99, 40)
    junk = [(2000 + n, " ".join(f"{w}###" for w in prose(3000 + n, 60).split())) for n in range(60)]
    planted = [(500, clean[0][1].swapcase()), (501, clean[1][1] + " more"), (502, f"{prose(98)} {item}")]
    rows = [(i, t, "en", "web", len(t)) for i, t in (*clean, *planted, *junk)]
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(n, 1, 0) for n in range(0, 300, 2)] + [(2000 + n, 0, 0) for n in range(20)]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not {500, 501, 502} & set(kept)
    assert not {i for i, _ in junk} & set(kept)
    assert len(set(range(300)) & set(kept)) >= 280
    assert all(r.text == dict(clean)[i] and len(r.ids) > 50 for i, r in kept.items())
