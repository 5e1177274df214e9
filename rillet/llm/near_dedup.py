"""Near duplicates: documents whose word-shingle sets have a Jaccard similarity of at least ``threshold``.

1. Equal sets are one group at once; one document, the smallest id, stands
   for each set from here on.
2. One-permutation MinHash signatures are cut into bands, and each band key
   is a bucket.  A bucket proposes a star: its smallest id against each other
   member, so the number of candidate pairs never exceeds the memberships.
3. Candidates are confirmed on the full sets, and links joined to components.
4. A member that is not similar to the centre of its star can still be
   similar to another member.  Documents of buckets that hold more than one
   component are therefore dealt out to pens, a few hundred to a pen, and pens
   that share such a bucket are compared inside tasks.  Rows are written per
   document and pair of pens, never per pair of documents.

With 54 bands of 6 bins, two documents at a similarity of 0.8 share no
bucket with a probability of 1e-7.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import minhash
from .common import id_text, map_batches, staged, texts, without
from .components import components

PEN = 256


def _similar(shared, first, second, percent: int):
    return 100 * shared >= percent * (first + second - shared)


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys = [], [], []
            for text in texts(batch["text"]):
                found = minhash.shingles(text, size)
                counts.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                keys.append(minhash.bands(minhash.signature(found)) if len(found) else None)
            yield pa.record_batch([batch["id"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                                   pa.array(keys, pa.list_(pa.int64()))], names=["id", "n", "content", "bands"])
    return run


def _confirm(size: int, percent: int):
    """Keep the candidate pairs (a, b) that are similar; rows of one centre tend to follow each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, centre = None, None
        for batch in batches:
            out = []
            columns = (batch["a"].to_pylist(), batch["b"].to_pylist(), texts(batch["text_a"]), texts(batch["text_b"]))
            for a, b, text_a, text_b in zip(*columns, strict=True):
                if a != last:
                    last, centre = a, minhash.shingles(text_a, size)
                other = minhash.shingles(text_b, size)
                shared = len(np.intersect1d(centre, other, assume_unique=True))
                if _similar(shared, len(centre), len(other), percent):
                    out.append((a, b))
            yield _links(out)
    return run


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _compare_pens(size: int, percent: int):
    """Links across components between the guests and the hosts of one pair of pens.

    A pen that is compared with itself has hosts only.
    """
    def run(block: pa.Table) -> pa.Table:
        ids, groups = (block[c].to_numpy() for c in ("id", "component"))
        guest = np.array(block["guest"].to_pylist(), bool)
        sets = [minhash.shingles(text, size) for text in texts(block["text"].combine_chunks())]
        hosts = np.flatnonzero(~guest)
        guests, pairs = (np.flatnonzero(guest) if guest.any() else hosts), []
        if not len(hosts):
            return pa.Table.from_batches([_links([])])
        counts = np.array([len(sets[h]) for h in hosts])
        values, owners = np.concatenate([sets[h] for h in hosts]), np.repeat(np.arange(len(hosts)), counts)
        order = np.argsort(values, kind="stable")
        values, owners = values[order], owners[order]
        for n in guests:
            low, high = np.searchsorted(values, sets[n]), np.searchsorted(values, sets[n], "right")
            hits = high - low
            at = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
            shared = np.bincount(owners[at], minlength=len(hosts))
            alike = _similar(shared, counts, len(sets[n]), percent) & (groups[hosts] != groups[n])
            pairs += [(int(ids[n]), int(ids[hosts[h]])) for h in np.flatnonzero(alike)]
        return pa.Table.from_batches([_links(pairs)])
    return run


def _star_links(buckets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links between each bucket's smallest id and its other members."""
    pairs = (buckets.where("id <> centre")
                    .where(F.least("n", "centre_n") * 100 >= F.greatest("n", "centre_n") * percent)
                    .select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct())
    left = docs.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = docs.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return map_batches(pairs.join(right, "b").join(left, "a"), _confirm(size, percent), "a long, b long")


def _rest_links(buckets: DataFrame, docs: DataFrame, found: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links between different components that share a bucket."""
    placed = staged(buckets.select("key", "id").join(found, "id", "left")
                           .select("key", "id", F.coalesce("component", "id").alias("component")), "placed")
    mixed = (placed.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"),
                                       F.max("component").alias("high")).where("low <> high").select("key", "n"))
    placed = staged(placed.join(mixed, "key"), "mixed")
    # A document's home is its fullest bucket.  Homes whose buckets overlap with a fuller home join that one, so
    # that documents alike live together, and each home is divided into pens of about PEN documents.
    fullest = F.max(F.struct("n", "key")).over(Window.partitionBy("id"))
    homes = placed.withColumn("home", fullest)
    fuller = staged(homes.groupBy(F.col("key").alias("of")).agg(F.max("home").alias("fuller")), "homes")
    living = homes.select("id", "component", "home").distinct()
    for _ in range(2):
        living = living.join(fuller, F.col("home.key") == F.col("of")).select("id", "component", F.col("fuller").alias("home"))
    sizes = living.groupBy("home").agg(F.ceil(F.count("*") / PEN).alias("pens"))
    pen = F.struct("home.key", F.pmod(F.xxhash64("id"), F.col("pens")).alias("part")).alias("pen")
    members = staged(living.join(sizes, "home").select("id", "component", pen), "pens")
    sides = (placed.join(members.select("id", "pen"), "id").groupBy("key", "pen")
                   .agg(F.min("component").alias("low"), F.max("component").alias("high")))
    hosts, guests = (sides.select("key", *(F.col(c).alias(f"{side}_{c}") for c in ("pen", "low", "high")))
                     for side in ("host", "guest"))
    pairs = staged(hosts.join(guests, "key").where(F.col("host_pen") <= F.col("guest_pen"))
                        .where(F.least("host_low", "guest_low") < F.greatest("host_high", "guest_high"))
                        .select("host_pen", "guest_pen").distinct(), "pen_pairs")
    hosting = pairs.withColumn("pen", F.col("host_pen")).withColumn("guest", F.lit(False))
    visiting = pairs.where("host_pen <> guest_pen").withColumn("pen", F.col("guest_pen")).withColumn("guest", F.lit(True))
    blocks = hosting.union(visiting).join(members, "pen").join(docs, "id")
    return (blocks.select("host_pen", "guest_pen", "guest", "id", "component", "text")
                  .groupBy("host_pen", "guest_pen").applyInArrow(_compare_pens(size, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: (id, n_shingles, component).

    Documents are linked when ``100 * shared >= percent * union`` holds for
    their sets of distinct ``shingle``-word runs (A-Z lower-cased); a
    component is everything reachable over links, named by its smallest id.
    A text with fewer words is one shingle.  NULL, empty or blank texts have
    no shingles and are linked with nothing.  Documents without an id are
    left out; repeated rows share their component.  ``percent`` below 80
    needs more bands than the signatures have and is refused.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    rows = id_text(docs, id_col, text_col)
    signed = staged(map_batches(rows, _sign(shingle), "id long, n long, content binary, bands array<long>"), "signatures")
    same = signed.where("n > 0").groupBy("content").agg(F.min("id").alias("first"))
    sets = staged(signed.select("id", "n", "content").join(same, "content", "left")
                        .select("id", "n", F.coalesce("first", "id").alias("first")), "sets")
    firsts = sets.where("n > 0 AND id = first").select("id").distinct()
    keys = signed.join(firsts, "id", "left_semi").select("id", "n", F.explode("bands").alias("key"))
    centres = (keys.groupBy("key").agg(F.min(F.struct("id", "n")).alias("least"), F.max("id").alias("last"))
                   .where("least.id < last").select("key", F.col("least.id").alias("centre"), F.col("least.n").alias("centre_n")))
    buckets = staged(keys.join(centres, "key"), "buckets")
    involved = buckets.select("id").distinct()
    candidates = staged(rows.join(involved, "id", "left_semi").dropDuplicates(["id"]), "candidates")
    links = staged(_star_links(buckets, candidates, shingle, percent), "star_links")
    rest = _rest_links(buckets, candidates, components(links), shingle, percent)
    found = components(links.union(rest)).select(F.col("id").alias("first"), "component")
    return sets.join(found, "first", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                         percent: int = 80) -> DataFrame:
    """``docs`` with the smallest id of each component; rows without an id stay."""
    found = near_duplicates(docs, id_col, text_col, shingle, percent)
    return without(docs, found.where("id <> component"), id_col)
