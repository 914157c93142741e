"""Keep the first row per key, "first" meaning first in export order.

The export order is captured as ``_pos`` at the scan (see
``transitlake.sources.feed``).  ``min_by`` over it is an ordinary aggregate, so
Spark combines map-side before the shuffle on the key and the result does not
depend on partitioning.  ``dropDuplicates(keys)`` would keep an arbitrary row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.sources.feed import POSITION


def keep_first(df: DataFrame, keys: list[str], values: list[str],
               order: str = POSITION) -> DataFrame:
    """One row per distinct ``keys`` (nulls group together) with the ``values``
    of the row that comes first by ``order``."""
    aggs = [F.min_by(F.col(v), F.col(order)).alias(v) for v in values]
    return df.groupBy(*keys).agg(*aggs)
