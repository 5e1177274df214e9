"""A text quality score learnt from trusted good texts and unlabelled web text.

Only good examples are trusted; everything else is unlabelled and may be good
or bad.  The classifier minimises the non-negative unbiased risk of
positive-unlabelled learning: with ``p`` the share of good texts among the
unlabelled ones, the loss of "bad" over the unlabelled sample, less ``p`` times
that loss over the good sample, estimates the loss on bad texts.  Where a
mini-batch makes that estimate negative, the model has begun to memorise the
sample, and the step goes the other way.

``p`` itself is estimated from a first classifier that tells good from
unlabelled texts (see ``class_prior``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import id_text, map_batches, texts

SAMPLE_ROWS = 5_000
HIDDEN = 16
BUCKETS = 128  # of hashed trigrams
# Small letters, capitals and digits are one kind each, so that trigrams show how a text is written in any language.
KINDS = np.arange(256, dtype=np.uint32)
KINDS[[*range(97, 123), *range(128, 256)]] = ord("a")
KINDS[65:91], KINDS[48:58] = ord("A"), ord("0")


def features(text: bytes) -> np.ndarray:
    """How a whole text is written: trigrams of the kinds of its bytes, hashed, and its length, repetition and lines."""
    kinds = KINDS[np.frombuffer(text, np.uint8)]
    grams = kinds[:-2] << np.uint32(16) | kinds[1:-1] << np.uint32(8) | kinds[2:]
    counts = np.bincount(grams * np.uint32(2654435761) >> np.uint32(25), minlength=BUCKETS)
    words = text.split()
    total = max(1, len(words))
    shape = [np.log1p(len(text)), np.log1p(total), len(set(words)) / total, len(set(words)) / total ** 0.8,
             sum(map(bytes.__eq__, words, words[1:])) / total, len(text) / total, (text.count(b"\n") + 1) / total]
    return np.concatenate([shape, np.sqrt(counts / max(1, len(text)))]).astype(np.float32)


@dataclass
class Scorer:
    """A small network over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return _forward(self.weights, np.clip((rows - self.mean) / self.scale, -6, 6))[1]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows), -30, 30)))


def _forward(weights: list[np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner = np.tanh(rows @ weights[0] + weights[1])
    return inner, inner @ weights[2] + weights[3][0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _train(good: np.ndarray, rest: np.ndarray, prior: float | None, rounds: int = 2000,
           batch: int = 256) -> list[np.ndarray]:
    """Adam on the non-negative risk; without a prior, on plain good-against-unlabelled loss."""
    random = np.random.default_rng(5)
    width = good.shape[1]
    weights = [random.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.3, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        p, u = good[random.integers(0, len(good), batch)], rest[random.integers(0, len(rest), batch)]
        rows = np.concatenate([p, u])
        inner, logit = _forward(weights, rows)
        score = _sigmoid(logit)
        push = np.zeros(len(rows))  # derivative of the risk by each logit
        if prior is None:
            push[:batch], push[batch:] = (score[:batch] - 1) / batch, score[batch:] / batch
        else:
            # The logistic loss of calling a text bad is log(1 + exp(logit)); its derivative is the score.
            bad = np.logaddexp(0, logit)
            risk = bad[batch:].mean() - prior * bad[:batch].mean()
            push[:batch], push[batch:] = -prior * score[:batch] / batch, score[batch:] / batch
            if risk < 0:
                push = -push
            else:
                push[:batch] += prior * (score[:batch] - 1) / batch
        back = np.outer(push, weights[2]) * (1 - inner ** 2)
        slopes = [rows.T @ back, back.sum(axis=0), inner.T @ push, np.array([push.sum()])]
        for n, slope in enumerate(slopes):
            slope = slope + 1e-4 * weights[n]
            first[n] = 0.9 * first[n] + 0.1 * slope
            second[n] = 0.999 * second[n] + 0.001 * slope ** 2
            rate = 0.01 * (1 - step / rounds) + 1e-4
            weights[n] -= rate * (first[n] / (1 - 0.9 ** step)) / (np.sqrt(second[n] / (1 - 0.999 ** step)) + 1e-8)
    return weights


def class_prior(good: np.ndarray, rest: np.ndarray) -> float:
    """Share of good texts among unlabelled ones, from scores that good texts should have more of.

    Above any threshold, unlabelled texts are at least as frequent as the good
    ones among them.  Few texts make that ratio uncertain, so the threshold
    with the smallest upper confidence bound decides.
    """
    edges = np.quantile(good, np.linspace(0.0, 0.8, 41))
    good_share = np.array([(good >= edge).mean() for edge in edges])
    rest_share = np.array([(rest >= edge).mean() for edge in edges])
    doubt = np.sqrt(np.log(40) / 2) * (len(good) ** -0.5 + len(rest) ** -0.5)
    best = np.argmin((rest_share + doubt) / good_share)
    return float(np.clip(rest_share[best] / good_share[best], 0.05, 0.98))


def fit(good: np.ndarray, rest: np.ndarray) -> Scorer:
    """Learn a scorer from the features of good and of unlabelled texts, in any order."""
    random = np.random.default_rng(3)
    good, rest = random.permutation(good), random.permutation(rest)
    every = np.concatenate([good, rest])
    mean, scale = every.mean(axis=0), every.std(axis=0) + 1e-6
    good, rest = (np.clip((x - mean) / scale, -6, 6) for x in (good, rest))
    half_good, half_rest = len(good) // 2 or 1, len(rest) // 2 or 1
    first = _train(good[:half_good], rest[:half_rest], None)
    prior = class_prior(_forward(first, good[-half_good:])[1], _forward(first, rest[-half_rest:])[1])
    return Scorer(mean, scale, _train(good, rest, prior))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [features(text).tobytes() for text in texts(batch["text"])]
        yield pa.record_batch([batch["good"], pa.array(found, pa.binary())], names=["good", "features"])


def learn_quality(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  sample_rows: int = SAMPLE_ROWS) -> Scorer | None:
    """Fit a scorer to ``docs``, of which those in ``good.id`` are trusted and the others unlabelled.

    About ``sample_rows`` documents of each kind are used at most, picked by a
    hash of the id, so the model is the same for any partitioning.  Returns
    None when either kind is missing.
    """
    rows = id_text(docs, id_col, text_col)
    trusted = good.select(F.col("id"), F.lit(True).alias("good")).distinct()
    marks = rows.select("id").distinct().join(trusted, "id", "left").select("id", F.coalesce("good", F.lit(False)).alias("good"))
    counts = {r["good"]: r["count"] for r in marks.groupBy("good").count().collect()}
    if len(counts) < 2:
        return None
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    share = F.when(F.col("good"), min(1.0, sample_rows / counts[True])).otherwise(min(1.0, sample_rows / counts[False]))
    picked = F.broadcast(marks.where(draw < share))  # bounded by sample_rows
    sample = map_batches(rows.join(picked, "id"), _measure, "good boolean, features binary").collect()
    kinds = [sorted(bytes(r["features"]) for r in sample if r["good"] == kind) for kind in (True, False)]
    if not all(kinds):
        return None
    return fit(*(np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), -1) for rows in kinds))


def score_quality(docs: DataFrame, scorer: Scorer | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every document, 0 to 1, higher for better texts; 0.5 without a scorer.

    NULL text is scored as empty text.  Documents without an id are left out,
    repeated rows are scored each, and an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if scorer is None or not batch.num_rows:
                scores = np.full(batch.num_rows, 0.5)
            else:
                scores = scorer.scores(np.array([features(text) for text in texts(batch["text"])]))
            yield pa.record_batch([batch["id"], pa.array(scores, pa.float64())], names=["id", "score"])
    return map_batches(id_text(docs, id_col, text_col), run, "id long, score double")
