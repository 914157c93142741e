"""Near-duplicate documents by MinHash.

Every text becomes its set of five-word shingles.  Many universal hash
functions each keep their smallest value over the set; bands of these minima
name buckets, and texts that share a bucket are candidates.  Candidate groups
are then searched exactly: signatures rule out distant texts, full shingle
sets decide, and alternating large-star and small-star joins the links into
groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.components import connected_components, paired_blocks
from transitlake.llm.tables import stored, text_slices, whole_rows
from transitlake.llm.words import mixed, shingle_sets

BANDS, ROWS = 48, 6
"""A pair at similarity 0.75 shares none of 48 bands of 6 minima once in 12,000 times."""

BLOCK_DOCS, BLOCK_SHINGLES = 4096, 4_000_000
"""Largest block of one candidate group that a task compares at once."""

_rng = np.random.default_rng(7)
_FACTOR = _rng.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_BAND = _rng.integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SKETCH = "doc_id long, hash long, n_shingles long, set_a long, set_b long, bands array<long>"


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function a*x+b over a non-empty set."""
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    x = shingles.astype(np.uint32)
    for i in range(0, len(x), 512):
        least = np.minimum(least, (x[i:i + 512, None] * _FACTOR + _SHIFT).min(0))
    return least


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            sets = shingle_sets(part.column("text"))
            sizes = np.array([len(s) for s in sets], np.int64)
            sums = np.array([[s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)] for s in sets],
                            np.uint64).reshape(-1, 2)
            minima = np.array([signature(s) for s in sets if len(s)], np.uint64).reshape(-1, BANDS, ROWS)
            keys = mixed((minima * _BAND).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            ends = np.concatenate([[0], np.cumsum(sizes > 0) * BANDS]).astype(np.int32)
            yield pa.record_batch([
                part.column("doc_id"), part.column("hash"), pa.array(sizes), pa.array(sums[:, 0].view(np.int64)),
                pa.array(sums[:, 1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))],
                names=["doc_id", "hash", "n_shingles", "set_a", "set_b", "bands"])


def similar_forest(ids: np.ndarray, sets: list[np.ndarray], min_percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the texts which similar pairs connect.

    Walks from text to text and compares each with all that no walk has
    reached yet, so a group of copies is done after a few comparisons per
    text.  Signatures five standard errors below the limit are ruled out; the
    full sets decide the rest.
    """
    signs = np.array([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    limit = min_percent / 100
    agree = limit - 5 * np.sqrt(limit * (1 - limit) / signs.shape[1])
    left, links = np.arange(len(sets)), []
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            at = reached.pop()
            near = (np.minimum(sizes[left], sizes[at]) * 100 >= min_percent * np.maximum(sizes[left], sizes[at]))
            near[near] = (signs[left[near]] == signs[at]).mean(1) >= agree
            chosen = np.flatnonzero(near)
            hit = np.zeros(len(left), bool)
            for i in chosen:
                shared = len(np.intersect1d(sets[at], sets[left[i]], assume_unique=True))
                hit[i] = 100 * shared >= min_percent * (sizes[at] + sizes[left[i]] - shared)
            links += [(int(ids[root]), int(ids[i])) for i in left[hit]]
            reached += left[hit].tolist()
            left = left[~hit]
    return links


def _text_groups(docs: DataFrame, min_percent: int) -> tuple[DataFrame, DataFrame]:
    """Sketches of all rows, and the distinct texts with the first row of their group.

    Every distinct set of shingles is a node of its own, whatever ids its rows
    have.  ``least`` is the smallest doc_id of a group with its text's hash."""
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("hash"))
    sketches = stored(rows.mapInArrow(_sketches, SKETCH))
    classes = stored(sketches.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
                     .agg(F.min(F.struct("doc_id", "hash")).alias("head"), F.first("bands").alias("bands"))
                     .withColumn("node", F.monotonically_increasing_id()))
    # least nodes are pre-aggregated and joined back, so a bucket of any size can be split
    buckets = classes.select("node", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("node").alias("other"), F.max("node").alias("last")).where("other < last")
    links = (buckets.join(shared, "band").where("node <> other")
             .select(F.col("node").alias("a"), F.col("other").alias("b")))
    candidates = connected_components(links)

    members = candidates.join(classes.select("node", "head.*", F.col("n_shingles").alias("n")), "node")
    groups = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    members = paired_blocks(members.join(groups, "component"), "component", "node", F.col("blocks"))

    def compare(table: pa.Table) -> pa.Table:
        sets, ids = [], []
        for batch in table.select(["node", "text"]).to_batches():
            for part in text_slices(batch, "text"):
                found = shingle_sets(part.column("text"))
                sets += [s for s in found if len(s)]
                ids += [i for i, s in zip(part.column("node").to_pylist(), found, strict=True) if len(s)]
        pairs = np.array(similar_forest(np.array(ids), sets, min_percent), np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    confirmed = (rows.where("text IS NOT NULL")
                 .join(members.select("doc_id", "hash", "node", "component", "first", "second"), ["doc_id", "hash"])
                 .groupBy("component", "first", "second").applyInArrow(compare, "a long, b long"))
    known = classes.drop("bands").join(connected_components(confirmed), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = known.groupBy("component").agg(F.min("head").alias("least"))
    return sketches, known.join(least, "component").select("set_a", "set_b", "n_shingles", "least")


def minhash_groups(docs: DataFrame, min_percent: int = 75) -> DataFrame:
    """Groups of documents linked by a shingle-set similarity of at least ``min_percent``.

    ``docs`` has doc_id and text.  Returns one row per input row: doc_id,
    n_shingles, component_id (smallest doc_id reachable by links, itself
    included) and kept (doc_id = component_id).  Exact copies are merged
    before the search.  Texts that are null or without words have no shingles
    and link with nothing.  Only texts link rows: different texts under one
    doc_id are different documents.  A row without doc_id links with nothing:
    its component_id is null and it is kept.
    """
    sketches, texts = _text_groups(docs, min_percent)
    final = sketches.drop("bands").join(texts, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("least.doc_id")).otherwise(F.col("doc_id"))
    return (final.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, min_percent: int = 75) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    Rows without doc_id or without words are in no group and stay."""
    sketches, texts = _text_groups(docs, min_percent)
    wordless = sketches.where("doc_id IS NOT NULL AND n_shingles = 0").select("doc_id", "hash", F.lit(True).alias("all"))
    kept = texts.select("least.*", F.lit(False).alias("all")).unionByName(wordless).distinct()
    rows = whole_rows(docs, F.col("doc_id").cast("long"), F.xxhash64("text").alias("hash"))
    copy = F.row_number().over(Window.partitionBy("doc_id", "hash").orderBy("all"))
    one = rows.join(kept, ["doc_id", "hash"]).withColumn("copy", copy).where("copy = 1 OR all")
    return one.select("_doc.*").unionByName(docs.where("doc_id IS NULL"))


def near_duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return minhash_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
