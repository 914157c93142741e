"""JSON records: one object per row, null fields written as ``null``.

This is the form the dashboard serves reports in.  Spark's JSON writer drops
null fields unless ``ignoreNullFields`` is off, and text is written as UTF-8
with accents and spaces intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_counted(df: DataFrame, path: str, fmt: str = "parquet",
                  options: dict | None = None, partition_by: list[str] | None = None) -> int:
    """Write ``df`` to a new folder and return the number of rows written.

    The count is an observed metric gathered by the write job itself, so the
    output is not read back; Spark applies each task's metric once."""
    observation = Observation()
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(observation.get["rows"])


RECORD_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8"}


def export_records(df: DataFrame, path: str) -> int:
    """Write ``df`` as JSON lines with every field present; returns the row count."""
    return write_counted(df, path, "json", RECORD_OPTIONS)


def read_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON records back with an explicit schema (no inference)."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
