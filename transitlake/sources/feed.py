"""Reading the raw transit feed.

A feed is a folder with one table per raw file.  Landed exports are headed
comma-separated text (``agency.txt`` … ``itinerario.csv``); curated copies are
Parquet (``agency.parquet`` …).  Either way tables are read by column name, so
extra columns and any column order are accepted, and only the columns a job
needs reach the scan.

Some jobs depend on the order rows appear in the export ("first in the file").
Spark has no row order, so that order is captured at the scan as a ``_pos``
column, before any shuffle can lose it:

* Parquet: one ``bigint``, ``file ordinal << 40 | _metadata.row_index``.  The
  ordinal is the file's rank among the table's files in path order, taken
  from the file listing Spark already holds on the driver and attached with a
  join on the file path.  Spark knows the listing's size and broadcasts it if it
  is small enough.  A single
  ``bigint`` keeps "first by position" a plain hash aggregate.
* CSV: one ``decimal(38,0)`` built from the file ordinal, the split's start
  offset and ``monotonically_increasing_id()``, which increases along each
  split.

``_pos`` is only ever compared, never shown.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.schema import RAW_TABLES, RAW_TYPES
from transitlake.sources.csv import read_csv_table

POSITION = "_pos"
ROW_BITS = 40


def _same_path_form(path: str) -> str:
    """``file:///x`` and ``file:/x`` name the same file; use the short form."""
    return re.sub(r"^([A-Za-z][A-Za-z0-9+.-]*):///", r"\1:/", path)


def _file_ordinals(scan: DataFrame, files: list[str]) -> DataFrame:
    """``scan`` (which carries ``_path``) with ``_file_ord``, the rank of its
    file among ``files`` in path order."""
    if len(files) <= 1:
        return scan.withColumn("_file_ord", F.lit(0).cast("bigint"))
    ordered = sorted({_same_path_form(f) for f in files})
    # an Arrow table becomes a local relation, whose size the planner knows
    ordinals = scan.sparkSession.createDataFrame(pa.table({"_file": ordered, "_file_ord": range(len(ordered))}))
    joined = scan.join(ordinals, scan["_path"] == ordinals["_file"], "left")
    return joined.withColumn("_file_ord", F.when(
        F.col("_file_ord").isNull(),
        F.raise_error(F.concat(F.lit("unlisted file "), F.col("_path")))).otherwise(F.col("_file_ord")))


def _path_column() -> Column:
    return F.regexp_replace(F.col("_metadata.file_path"),
                            r"^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/").alias("_path")


def with_position(df: DataFrame, columns: list[str], fmt: str) -> DataFrame:
    """``columns`` of a file scan plus its file-order key ``_pos``.

    Parquet: ``bigint`` file ordinal << 40 | row index in the file.
    CSV: ``decimal(38,0)`` ((file ordinal << 40) + split offset) << 33 | row in
    the split's partition, the low bits of ``monotonically_increasing_id()``,
    which is taken in the projection right above the scan."""
    files = df.inputFiles()
    if fmt == "parquet":
        if len(files) <= 1:
            return df.select(*columns, F.col("_metadata.row_index").alias(POSITION))
        scan = df.select(*columns, _path_column(), F.col("_metadata.row_index").alias("_row"))
        numbered = _file_ordinals(scan, files)
        position = F.shiftleft(F.col("_file_ord"), ROW_BITS) + F.col("_row")
        return numbered.select(*columns, position.alias(POSITION))
    scan = df.select(*columns, _path_column(),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_mono"))
    numbered = _file_ordinals(scan, files)
    split = (F.shiftleft(F.col("_file_ord"), ROW_BITS) + F.col("_block")).cast("decimal(38,0)")
    row = F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1)).cast("decimal(38,0)")
    position = (split * F.lit(1 << 33).cast("decimal(38,0)") + row).cast("decimal(38,0)")
    return numbered.select(*columns, position.alias(POSITION))


class Feed:
    """One raw feed snapshot in a folder.

    ``fmt`` is ``"parquet"`` for ``<name>.parquet`` tables or ``"csv"`` for the
    exported text files named in ``RAW_TABLES``.  Where ``path`` holds
    ``{file}``, the file's name goes there instead of behind the path.
    """

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet",
                 multiline: bool = False):
        if fmt not in ("parquet", "csv"):
            raise ValueError(f"unknown feed format {fmt!r}")
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt
        self.multiline = multiline

    def location(self, name: str) -> str:
        file = f"{name}.parquet" if self.fmt == "parquet" else RAW_TABLES[name][0]
        return self.path.replace("{file}", file) if "{file}" in self.path else f"{self.path}/{file}"

    def raw(self, name: str) -> DataFrame:
        """The whole raw table as exported, all columns."""
        if self.fmt == "parquet":
            return self.spark.read.parquet(self.location(name))
        return read_csv_table(self.spark, self.location(name), multiline=self.multiline)

    def table(self, name: str, columns: list[str] | None = None,
              position: bool = False) -> DataFrame:
        """Selected columns of a raw table, typed, optionally with ``_pos``.

        Text columns keep their text exactly; numeric codes are cast to the
        declared types.
        """
        columns = list(columns or RAW_TABLES[name][1])
        df = self.raw(name)
        if position:
            df = with_position(df, columns, self.fmt)
        else:
            df = df.select(*columns)
        if self.fmt == "csv":
            df = df.select(*[
                F.col(c).cast(RAW_TYPES[c]).alias(c) if c in RAW_TYPES else F.col(c)
                for c in df.columns])
        else:
            df = df.select(*[
                F.col(c).cast(RAW_TYPES[c]).alias(c)
                if c in RAW_TYPES and dict(df.dtypes)[c] != RAW_TYPES[c] else F.col(c)
                for c in df.columns])
        return df
