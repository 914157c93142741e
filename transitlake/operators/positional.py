"""Patch a value chosen by row position.

The n-th position is found with uncorrelated scalar subqueries (smallest
position, then the smallest above it, …), so no window pulls the table into a
single partition.  ``n`` is small, so the chain of subqueries is short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.sources.feed import POSITION


def nth_position(df: DataFrame, n: int, order: str = POSITION) -> Column:
    """Scalar: the ``n``-th smallest value of ``order`` (null if fewer rows)."""
    if n < 1:
        raise ValueError("positions start at 1")
    current = df.select(F.min(order)).scalar()
    for _ in range(n - 1):
        current = df.where(F.col(order) > current).select(F.min(order)).scalar()
    return current


def patch_nth_row(df: DataFrame, n: int, col: str, value, order: str = POSITION) -> DataFrame:
    """Set ``col`` to ``value`` on the ``n``-th row by ``order``; other rows unchanged."""
    target = nth_position(df, n, order)
    return df.withColumn(col, F.when(F.col(order) == target, F.lit(value))
                         .otherwise(F.col(col)).cast(dict(df.dtypes)[col]))
