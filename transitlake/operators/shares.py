"""Each group's share of a total, as the dashboard's charts show it.

The total is an uncorrelated scalar subquery, so no window moves all rows into
one partition and no join is needed to attach it.  Shares are rounded half up
to one decimal in exact integer arithmetic: tenths of a percent are
``(2000·n + s) div (2·s)`` for a count ``n`` out of a total ``s``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_percent_of_total(df: DataFrame, count_col: str,
                          out: str = "percentual") -> DataFrame:
    """Add ``out`` = 100 × count / sum(count), rounded half up to one decimal.

    Null when the sum is zero or there are no rows.
    """
    total = df.select(F.sum(F.col(count_col)).cast("bigint")).scalar()
    n = F.col(count_col).cast("bigint")
    num, den = F.lit(2000) * n + total, F.lit(2) * total
    tenths = (num - F.pmod(num, den)) / den
    share = F.when(total > 0, tenths / F.lit(10))
    return df.withColumn(out, share.cast("double"))
