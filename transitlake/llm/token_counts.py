"""Token counts of documents in flat token files without an index.

A flat file holds nothing but token ids of fixed width; an end-of-document id
closes each document.  Blocks of the files are searched in parallel for that
id.  A prefix scan over the blocks then carries the last document end and the
number of documents from block to block, which stitches documents that cross
block boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.llm.tables import stored
from transitlake.sources.paths import filesystem

BLOCK_BYTES = 16 << 20


def document_token_counts(spark: SparkSession, files: str, end_id: int, id_bytes: int = 2) -> DataFrame:
    """Length of every document in the token files under ``files``.

    Ids are little-endian unsigned numbers of ``id_bytes`` bytes.  Returns file,
    document (its number in the file, from 0), start (ids before it) and
    n_tokens, without the end.  Ids behind a file's last end form a last
    document; empty files have none.  Documents without tokens count 0.  A file
    that ends within an id is an error.
    """
    cut_off = F.raise_error(F.concat(F.col("path"), F.lit(" ends within a token id")))
    listed = spark.read.format("binaryFile").load(files).select(
        F.col("path").alias("file"),
        F.when(F.col("length") % id_bytes != 0, cut_off).otherwise(F.floor(F.col("length") / id_bytes)).alias("ids"))
    step = BLOCK_BYTES // id_bytes
    blocks = listed.where("ids > 0").select("file", "ids", F.explode(F.expr(f"sequence(0L, ids - 1, {step}L)")).alias("at"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = filesystem(row["file"])
                with system.open_input_file(path) as source:
                    source.seek(row["at"] * id_bytes)
                    size = min(step, row["ids"] - row["at"])
                    ids = np.frombuffer(source.read(size * id_bytes), f"<u{id_bytes}")
                ends = np.flatnonzero(ids == end_id) + row["at"]
                yield pa.record_batch([pa.array([row["file"]] * len(ends), pa.string()), np.full(len(ends), row["at"]),
                                       np.arange(len(ends)), ends, pa.array([None, *ends[:-1].tolist()][:len(ends)], pa.int64())],
                                      names=["file", "at", "place", "end", "before"])

    spread = blocks.repartition(F.col("file"), F.col("at"))
    ends = stored(spread.mapInArrow(search, "file string, at long, place long, end long, before long"))

    earlier = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.groupBy("file", "at").agg(F.max("end").alias("last"), F.count("*").alias("n")).select(
        "file", "at", F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("carried"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"))
    start = F.coalesce("before", "carried") + 1
    closed = ends.join(carried, ["file", "at"]).select(
        "file", (F.col("documents") + F.col("place")).alias("document"), start.alias("start"),
        (F.col("end") - start).alias("n_tokens"))
    totals = ends.groupBy("file").agg(F.max("end").alias("last"), F.count("*").alias("n"))
    start = F.coalesce("last", F.lit(-1)) + 1
    open_end = listed.join(totals, "file", "left").where(F.col("ids") > start).select(
        "file", F.coalesce("n", F.lit(0)).alias("document"), start.alias("start"), (F.col("ids") - start).alias("n_tokens"))
    return closed.unionByName(open_end)
