"""Building viagem incrementally as service-window files land.

The trips table is fixed; service windows (``frequencies``) arrive as files in
a landing folder.  Each window is joined to its trip rows as it arrives
(a stream-static inner join) and appended through Spark's file sink, whose
checkpoint and commit log make the output exactly-once across restarts.

Trips with no window cannot be known until every window is in, so they are
emitted by :func:`finish_trips` once the stream has drained: every trips row
whose trip id appears in no emitted row, written in one go to a folder of its
own, so each finishing pass returns one complete table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.plans.network import trip_columns, window_clock
from transitlake.schema import NETWORK_SCHEMAS

VIAGEM = NETWORK_SCHEMAS["viagem"]
WINDOW_SCHEMA = "trip_id string, start_time string, end_time string"


def windowed_trips(trips: DataFrame, windows: DataFrame) -> DataFrame:
    """viagem rows of trips that have windows: one per (trips row, window).

    Streaming joins get no adaptive skew splitting, so repeated trips rows
    (exact copies) are first collapsed into one row with a copy count; the
    copies are restored after the join by a generator, and the output is
    spread round-robin before it is written."""
    t = trip_columns(trips)
    distinct_trips = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("_copies"))
    w = window_clock(windows)
    joined = w.join(distinct_trips, w["_window_trip"] == distinct_trips["id_viagem"], "inner")
    restored = joined.select(*VIAGEM.fieldNames(),
                             F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"))
    return restored.select(*VIAGEM.fieldNames()).repartition(
        max(1, joined.sparkSession.sparkContext.defaultParallelism))


def start_trip_stream(spark: SparkSession, trips: DataFrame, landing_dir: str, out_dir: str,
                      checkpoint_dir: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None):
    """Process every window file landed so far and stop (``availableNow``).

    Run it again after more files land: the checkpoint makes it resume where
    it stopped, without losing or repeating a row.  Returns the finished
    streaming query."""
    reader = spark.readStream.schema(WINDOW_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    windows = reader.format(fmt).option("header", "true").load(landing_dir) if fmt == "csv" \
        else reader.format(fmt).load(landing_dir)
    query = (windowed_trips(trips, windows).writeStream
             .format("parquet")
             .option("path", f"{out_dir.rstrip('/')}/windowed")
             .option("checkpointLocation", checkpoint_dir)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def windowed_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows committed by the stream so far (the file sink's log decides)."""
    return spark.read.schema(VIAGEM).parquet(f"{out_dir.rstrip('/')}/windowed")


def finish_trips(spark: SparkSession, trips: DataFrame, out_dir: str) -> DataFrame:
    """Once all windows are in: emit the trips rows without any window, and
    return the complete viagem (windowed rows plus window-less ones)."""
    out = out_dir.rstrip("/")
    seen = windowed_output(spark, out).select(F.col("id_viagem").alias("_seen")).distinct()
    t = trip_columns(trips)
    lonely = t.join(seen, t["id_viagem"] == seen["_seen"], "left_anti").select(
        *[c for c in t.columns], F.lit("00:00").alias("hora_inicio"), F.lit("00:00").alias("hora_fim"))
    final = f"{out}/windowless/{uuid.uuid4().hex}"
    lonely.select(*VIAGEM.fieldNames()).write.mode("errorifexists").parquet(final)
    return windowed_output(spark, out).unionByName(spark.read.schema(VIAGEM).parquet(final))


def stream_build_trips(spark: SparkSession, trips: DataFrame, landing_dir: str, out_dir: str,
                       checkpoint_dir: str, fmt: str = "parquet") -> DataFrame:
    """Drain the landing folder into viagem and complete it with the
    window-less trips."""
    start_trip_stream(spark, trips, landing_dir, out_dir, checkpoint_dir, fmt)
    return finish_trips(spark, trips, out_dir)
