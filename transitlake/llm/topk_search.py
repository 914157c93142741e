"""Exact top-k inner-product search with a uniform threshold in three phases.

The dimensions are split into a few lists, each giving every vector a partial
score.  Phase one gathers the best entries of all lists where the vectors lie
and derives, per query, a score that k vectors surely reach.  Phase two sends
this cutoff out: a vector that reaches it must reach the cutoff divided by the
number of lists in at least one list, so all other entries stay where they
are.  Phase three resolves the full scores of what is left, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.components import union_all

LISTS = 4
QUERY_BLOCK = 2048
"""Queries searched at once; their vectors and cutoffs are sent to every task."""

BATCH_ROWS = 1024
RESULT = "query long, vec_id long, score long"


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) for each component, or null for a vector that is null
    or has a null or non-finite component."""
    fit = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(vector.isNotNull() & fit, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _partial_scores(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Each list's scores, queries by rows, in exact whole numbers."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64
    cuts = np.linspace(0, queries.shape[1], LISTS + 1).astype(int)
    return [queries[:, i:j].astype(kind) @ rows[:, i:j].T.astype(kind)
            for i, j in zip(cuts[:-1], cuts[1:], strict=True)]


def _batches(sent, batches: Iterator[pa.RecordBatch]):
    """For runs of rows of the same length: the length, the queries' numbers, the
    rows' ids, each list's scores and which entries are a query's own row."""
    numbers, ids, vectors = sent.value
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(start, BATCH_ROWS)
            lengths = part.column("vector").value_lengths().to_numpy()
            for length in set(lengths.tolist()) & set(vectors):
                same = part.filter(pa.array(lengths == length))
                rows = same.column("vector").flatten().to_numpy().reshape(-1, length)
                row_ids = same.column("vec_id").to_numpy()
                own = ids[length][:, None] == row_ids
                yield length, numbers[length], row_ids, _partial_scores(vectors[length], rows), own


def _gather(sent, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phase one: the k best full scores among the k best entries of each list."""
    best: dict[int, np.ndarray] = {}
    for length, _, _, scores, own in _batches(sent, batches):
        listed = np.zeros(own.shape, bool)
        for one in scores:
            top = np.argpartition(-one, min(k, one.shape[1] - 1), axis=1)[:, :k + 1]
            np.put_along_axis(listed, top, True, axis=1)
        totals = np.where(listed & ~own, sum(scores).astype(float), -np.inf)
        totals = np.concatenate([best.get(length, totals[:, :0]), totals], axis=1)
        best[length] = -np.sort(-totals, axis=1)[:, :k]
    for length, scores in best.items():
        query, place = np.nonzero(scores > -np.inf)
        yield pa.record_batch([pa.array(sent.value[0][length][query]), pa.array(scores[query, place])],
                              names=["query", "score"])


def _resolve(sent, cutoffs: dict[int, float], k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phases two and three: full scores of the entries that may reach the cutoff."""
    held = np.zeros((0, 3), np.int64)
    for _, queries, ids, scores, own in _batches(sent, batches):
        least = np.array([cutoffs.get(q, -np.inf) for q in queries.tolist()])[:, None]
        enough = np.zeros(own.shape, bool)
        for one in scores:
            enough |= one >= least / LISTS
        query, row = np.nonzero(enough & ~own)
        total = sum(one[query, row] for one in scores)
        reached = total >= least[query, 0]
        new = np.stack([queries[query], ids[row], total.astype(np.int64)], axis=1)[reached]
        held = _best(np.concatenate([held, new]), k)
    yield pa.record_batch([pa.array(held[:, i]) for i in range(3)], names=["query", "vec_id", "score"])


def _best(rows: np.ndarray, k: int) -> np.ndarray:
    """The k best rows of each query; ties go to the smaller id."""
    rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
    starts = np.flatnonzero(np.diff(rows[:, 0], prepend=rows[:1, 0] - 1))
    place = np.arange(len(rows)) - np.repeat(starts, np.diff([*starts, len(rows)]))
    return rows[place < k]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    Both frames have vec_id and vector, an array of whole numbers (see
    ``whole_numbers``); scores must fit 64 bits.  A query's own vec_id is no
    candidate.  Returns query_id, rank (from 1), vec_id and score, ties ranked
    by the smaller vec_id, and fewer than k rows where there are fewer
    candidates.  Null vectors, null ids and vectors of another length than the
    query's take no part.  Repeated query rows are searched once; repeated
    candidate rows each count.  Queries are searched in blocks of bounded size,
    so any number of them may be asked.
    """
    spark = vectors.sparkSession
    usable = "vec_id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0"
    vectors = vectors.where(usable).select("vec_id", "vector")
    queries = queries.where(usable).select("vec_id", "vector").distinct()
    blocks = ceil(queries.count() / QUERY_BLOCK) or 1
    found = []
    for block in range(blocks):
        rows = (queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
                .orderBy("vec_id", "vector").toArrow().combine_chunks())
        ids, lengths = rows["vec_id"].to_numpy(), np.array([len(v) for v in rows["vector"]], int)
        numbers = {n: np.flatnonzero(lengths == n) for n in set(lengths.tolist())}
        matrix = {n: np.array(rows["vector"].take(pa.array(at)).to_pylist(), np.int64) for n, at in numbers.items()}
        sent = spark.sparkContext.broadcast((numbers, {n: ids[at] for n, at in numbers.items()}, matrix))
        gathered = vectors.mapInArrow(partial(_gather, sent, k), "query long, score double")
        highest = F.sort_array(F.collect_list("score"), asc=False)
        cutoffs = {r[0]: r[1] for r in gathered.groupBy("query").agg(F.get(highest, F.lit(k - 1))).collect()
                   if r[1] is not None}
        entries = vectors.mapInArrow(partial(_resolve, sent, cutoffs, k), RESULT)
        names = spark.createDataFrame(pa.table({"query": np.arange(len(ids)), "query_id": ids}))
        found.append(entries.join(F.broadcast(names), "query"))
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    ranked = union_all(found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, sf_dir: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding among all others."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    vectors = table.select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
