"""Rows are dealt out by their number, not by their compressed size."""

from pyspark.sql import functions as F

from transitlake.operators.ranges import MOST_ROWS, dealt_by_range


def test_no_task_gets_many_more_rows_than_the_bound(spark):
    rows = 12 * MOST_ROWS
    dealt = dealt_by_range(spark.range(rows), "id").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in dealt) == rows
    assert max(r["count"] for r in dealt) < 2 * MOST_ROWS
