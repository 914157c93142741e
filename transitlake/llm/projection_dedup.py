"""Near-duplicate embeddings by sorted projection passes.

Each pass draws random hyperplanes through the centre of the vectors, writes
the sides a vector lies on as one long hash and sorts all vectors by it, so
similar vectors tend to lie close together.  Every vector is compared with a
bounded window of its followers.  A sample of the vectors tells how crowded
their surroundings are and so how many passes it takes.  A few passes run at a
time, so that no more copies of the vectors than that are on their way at once,
and only verified links are kept.  These are joined into groups, and links
inside a group are then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.components import connected_components, paired_blocks
from transitlake.llm.tables import stored

WINDOW = 1024
RUN_ROWS = 8192
"""Sorted rows that a task gathers before it compares them."""

PASSES_AT_ONCE = 4
PARTITION_ROWS = 50_000
BLOCK_ROWS = 4096
SAMPLE_ROWS = 2048
HASH_BITS = 64


def usable(vector: Column) -> Column:
    """Whether a vector is there, finite throughout and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def passes_needed(sample: np.ndarray, rows: int, min_cosine: float, recall: float, window: int) -> int:
    """Passes after which isolated pairs at exactly ``min_cosine`` have met with probability ``recall``.

    ``sample`` holds some of the ``rows`` vectors, at length one.  Two vectors
    lie on the same side of a hyperplane with a probability that follows from
    their angle at the centre.  This gives the number of leading sides after
    which those still beside a vector fit into one ``window``, and the chance that
    a partner drawn at random is among them.
    """
    centre = sample.mean(0)

    def centred(x: np.ndarray) -> np.ndarray:
        x = x - centre
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)

    def same_side(cosine: np.ndarray) -> np.ndarray:
        return 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi

    aside = np.random.default_rng(0).standard_normal(sample.shape)
    aside -= (aside * sample).sum(1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partners = min_cosine * sample + max(0.0, 1 - min_cosine**2) ** 0.5 * aside
    x = centred(sample)
    together = same_side((x * centred(partners)).sum(1))

    each = same_side(x @ x.T)
    beside = (sample @ sample.T < min_cosine) * (rows / len(sample))
    sides = np.zeros(len(sample))
    for _ in range(HASH_BITS):
        crowded = beside.sum(1) > window / 2
        if not crowded.any():
            break
        sides += crowded
        beside *= each
    meet, missed, passes = together**sides, np.ones(len(sample)), 0
    while missed.mean() > 1 - recall:
        missed *= 1 - meet
        passes += 1
    return max(passes, 1)


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length one, in double precision."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spanning_links(near: np.ndarray) -> np.ndarray:
    """Some true cells (row, column) that join the same rows and columns as all of them."""
    rows, columns = near.any(1), near.any(0)
    links = []
    for root in np.flatnonzero(rows).tolist():
        reached = [root] if rows[root] else []
        rows[root] = False
        while reached:
            row = reached.pop()
            for column in np.flatnonzero(near[row] & columns).tolist():
                columns[column] = False
                more = np.flatnonzero(near[:, column] & rows).tolist()
                rows[more] = False
                reached += more
                links += [(row, column), *((other, column) for other in more)]
    return np.array(links, np.int64).reshape(-1, 2)


def _hashed(plans: dict[int, tuple[int, np.ndarray]], numbers: range):
    """Hashes of the passes in ``numbers`` for the vector lengths in ``plans``, which has
    the passes they take and their centres."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                passes, centre = plans[length]
                same = batch.filter(pa.array(lengths == length))
                x = unit_rows(same.column("vector")) - centre
                for k in range(numbers.start, min(numbers.stop, passes)):
                    planes = np.random.default_rng([k, length]).standard_normal((length, HASH_BITS))
                    bits = np.packbits(x @ planes > 0, axis=1).view(">u8").astype(np.int64).ravel()
                    yield pa.record_batch([pa.array(np.full(len(x), k, np.int32)), same.column("length"),
                                           pa.array(bits), same.column("head"), same.column("vector")],
                                          names=["pass", "length", "hash", "head", "vector"])
    return hashes


def near_links(heads: np.ndarray, x: np.ndarray, others: np.ndarray, y: np.ndarray, min_cosine: float) -> np.ndarray:
    """Links (head, other head) that join all rows of ``x`` and ``y`` with a cosine of at
    least ``min_cosine``; ``y`` begins with the rows of ``x``."""
    near = x @ y.T >= min_cosine
    np.fill_diagonal(near, False)
    cells = spanning_links(near)
    return np.stack([heads[cells[:, 0]], others[cells[:, 1]]], 1)


def _compared(min_cosine: float, window: int, run_rows: int):
    """Links between each of the sorted rows and its followers within a window.

    Windows end with a partition, whose borders fall elsewhere in every pass."""
    def compare(rows: pa.Table) -> pa.RecordBatch:
        group = np.stack([rows[c].to_numpy() for c in ("pass", "length")])
        cuts = (np.flatnonzero((group[:, 1:] != group[:, :-1]).any(0)) + 1).tolist()
        pairs = [np.zeros((0, 2), np.int64)]
        for i, j in zip([0, *cuts], [*cuts, rows.num_rows], strict=True):
            heads = rows["head"].to_numpy()[i:j]
            x = unit_rows(rows["vector"].slice(i, j - i).combine_chunks())
            for at in range(0, j - i, window):
                ahead = slice(at, at + 2 * window)
                pairs.append(near_links(heads[at:at + window], x[at:at + window], heads[ahead], x[ahead], min_cosine))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, new = [], 0
        for batch in batches:
            held.append(batch)
            new += batch.num_rows
            if new >= run_rows:
                rows = pa.Table.from_batches(held)
                yield compare(rows)
                held, new = rows.slice(max(rows.num_rows - window, 0)).to_batches(), 0
        if new:
            yield compare(pa.Table.from_batches(held))
    return neighbours


def projection_groups(vectors: DataFrame, min_cosine: float = 0.9, recall: float = 0.999) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine``, whatever their labels.

    A pair that no other vector links is found with probability ``recall`` at
    exactly ``min_cosine``, and more surely above it.

    ``vectors`` has vec_id and embedding.  Returns one row per input row:
    vec_id, n_links (other rows linked directly), component_id (smallest vec_id
    reachable, itself included) and kept (vec_id = component_id).  Equal
    vectors are searched once and counted as often as they occur.  Vectors
    that are null, empty, zero or hold null or non-finite components link
    with nothing, and neither do vectors of different lengths.  A row without
    vec_id also links with nothing: its component_id is null and it is kept.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    fit = rows.where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    classes = stored(fit.groupBy("vector").agg(F.min("vec_id").alias("head"), F.count("*").alias("copies"))
                     .withColumn("length", F.size("vector")))
    totals = classes.groupBy("length").agg(F.count("*").alias("total"))
    sample = classes.join(totals, "length").where(
        F.pmod(F.xxhash64("head"), F.ceil(F.col("total") / SAMPLE_ROWS)) == 0)

    def plan(table: pa.Table) -> pa.Table:
        x, total = unit_rows(table["vector"].combine_chunks()), table["total"][0].as_py()
        passes = passes_needed(x, total, min_cosine, recall, WINDOW)
        return pa.table({"length": table["length"][:1], "total": [total], "passes": [passes],
                         "centre": [x.mean(0)]})

    plans = sample.groupBy("length").applyInArrow(plan, "length int, total long, passes long, centre array<double>").collect()
    vector_type = classes.schema["vector"].dataType.simpleString()
    order = ["pass", "length", "hash", "head"]
    found = classes.select(F.col("head").alias("a"), F.col("head").alias("b")).limit(0)
    for first in range(0, max((p.passes for p in plans), default=0), PASSES_AT_ONCE):
        numbers = range(first, first + PASSES_AT_ONCE)
        hashed = classes.mapInArrow(_hashed({p.length: (p.passes, np.array(p.centre)) for p in plans}, numbers),
                                    f"pass int, length int, hash long, head long, vector {vector_type}")
        parts = ceil(sum(p.total * len(range(first, min(numbers.stop, p.passes))) for p in plans) / PARTITION_ROWS)
        in_order = hashed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        links = in_order.mapInArrow(_compared(min_cosine, WINDOW, RUN_ROWS), "a long, b long")
        found = found.unionByName(stored(links))
    groups = connected_components(found).withColumnRenamed("node", "head")

    def count_links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block, first = table["block"].to_numpy(), table["first"][0].as_py()
        heads, copies, lengths = (table[c].to_numpy() for c in ("head", "copies", "length"))
        sides = [np.flatnonzero(block == first), np.flatnonzero(block != first)]
        n = np.zeros(len(heads), np.int64)
        for length in np.unique(lengths):
            left, right = (side[lengths[side] == length] for side in sides)
            x = unit_rows(table["vector"].take(pa.array(left)).combine_chunks()) if len(left) else None
            if table["second"][0].as_py() == first:
                near = x @ x.T >= min_cosine
                np.fill_diagonal(near, False)
                n[left] += near @ copies[left]
            elif len(left) and len(right):
                near = x @ unit_rows(table["vector"].take(pa.array(right)).combine_chunks()).T >= min_cosine
                n[left] += near @ copies[right]
                n[right] += copies[left] @ near
        return pa.table({"head": heads, "n": n})

    members = groups.join(classes, "head")
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    counts = (paired_blocks(members.join(sizes, "component"), "component", "head", F.col("blocks"))
              .groupBy("component", "first", "second").applyInArrow(count_links, "head long, n long")
              .groupBy("head").agg(F.sum("n").alias("n")))

    known = classes.select("vector", "head", "copies").join(groups, "head", "left").join(counts, "head", "left")
    known = known.select("vector", F.coalesce("component", "head").alias("component"),
                         (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("links"))
    linked = fit.join(known, "vector").select("vec_id", F.col("links").alias("n_links"),
                                              F.col("component").alias("component_id"))
    others = rows.where(~usable(F.col("vector")) | F.col("vec_id").isNull()).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(others).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_embeddings(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return projection_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
