"""Deal rows out by ranges of some columns, a bounded number to each task.

Adaptive execution merges small shuffle partitions by their compressed size.
Stop visits compress so well that one merged partition would take gigabytes of
memory to reduce and sort, so their partitions follow the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

MOST_ROWS, FEW_ROWS = 500_000, 50_000


def dealt_by_range(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` in partitions of consecutive ranges of ``columns``, with about ``MOST_ROWS`` rows at most.

    Smaller tables use the session's cores as long as each gets ``FEW_ROWS`` rows.
    Counting a file scan reads no columns.  Equal values are never parted."""
    rows = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(max(1, min(cores, rows // FEW_ROWS), -(-rows // MOST_ROWS)), *columns)
