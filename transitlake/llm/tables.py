"""Tables written once to shared storage, so that later steps read them back
instead of recomputing them and a lost executor costs no more than its tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.session import checkpoint_table_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return it as read back."""
    path = checkpoint_table_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_rows(docs: DataFrame, *columns) -> DataFrame:
    """Each row as one column ``_doc`` beside the given columns, so that no column
    of ``docs`` clashes with a working column; ``select("_doc.*")`` gives it back."""
    return docs.select(F.struct("*").alias("_doc"), *columns)


def text_runs(offsets: np.ndarray, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Cut texts into runs (first, end) of about ``max_bytes``, so that working
    memory follows the text and not the number of rows.  A single longer text
    forms a run of its own."""
    start = 0
    while start < len(offsets) - 1:
        end = int(offsets.searchsorted(offsets[start] + max_bytes, side="right")) - 1
        end = max(end, start + 1)
        yield start, end
        start = end


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows holding about ``max_bytes`` of text.

    Behind the last run, memory that Arrow keeps for later goes back to the
    system: Python workers outlive their tasks, and what they keep adds up."""
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    for start, end in text_runs(offsets, max_bytes):
        yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()
