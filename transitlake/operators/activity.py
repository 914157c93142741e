"""Count parent keys by whether any child row refers to them.

Both sides are reduced to distinct keys first (partial aggregation runs before
the shuffle, so a hot key such as a hub stop costs one row per task), then
joined on the key.  The two distinct aggregates are hash-partitioned on the
same key, so the join reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def activity_counts(parents: DataFrame, parent_key: str, children: DataFrame,
                    child_key: str, label_col: str, active: str, inactive: str,
                    count_col: str = "quantidade") -> DataFrame:
    """One row per label with at least one parent key: the distinct key count."""
    keys = parents.select(F.col(parent_key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    used = children.select(F.col(child_key).alias("_used")).where(F.col("_used").isNotNull()).distinct()
    labelled = keys.join(used, keys["_key"] == used["_used"], "left").select(
        F.when(F.col("_used").isNotNull(), F.lit(active)).otherwise(F.lit(inactive)).alias(label_col))
    return labelled.groupBy(label_col).agg(F.count(F.lit(1)).alias(count_col))
