"""Keeping the visited / unvisited stop counts current while stop times stream in.

Each micro-batch reduces its stop times to the distinct stop ids visited by a
non-null trip (a partial aggregate, so a hub stop costs one row per task),
drops ids stored by earlier batches, and appends the new ones.  The visited
set only grows, so a stop once counted as visited stays visited.  The counts
are the stop table checked against that set, recomputed on demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitlake.operators.activity import activity_counts
from transitlake.plans.network import build_stops
from transitlake.plans.reports import ACTIVE_STOP, INACTIVE_STOP
from transitlake.streaming.batches import read_batches, write_batch_once
from transitlake.streaming.stop_visits import STOP_TIME_SCHEMA

VISITED = StructType().add("fk_id_ponto", "string")


def new_visited_stops(spark: SparkSession, batch: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    ids = batch.where(F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull()) \
        .select(F.col("stop_id").alias("fk_id_ponto")).distinct()
    stored = read_batches(spark, out_dir, VISITED, before=batch_id).select(
        F.col("fk_id_ponto").alias("_s")).hint("merge")  # files far smaller than their rows in memory
    return ids.join(stored, ids["fk_id_ponto"] == stored["_s"], "left_anti")


def current_stop_status(spark: SparkSession, stops: DataFrame, out_dir: str,
                        active: str = ACTIVE_STOP, inactive: str = INACTIVE_STOP) -> DataFrame:
    """Counts of distinct stop ids visited so far and not."""
    visited = read_batches(spark, out_dir, VISITED)
    return activity_counts(build_stops(stops), "id_ponto", visited, "fk_id_ponto",
                           "status_ponto", active, inactive)


def stream_stop_status(spark: SparkSession, stops: DataFrame, landing_dir: str, out_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the landing folder of Parquet stop-time files (``availableNow``)
    and return the current stop status counts."""
    reader = spark.readStream.schema(STOP_TIME_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(landing_dir).select("trip_id", "stop_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(new_visited_stops(spark, batch, out_dir, batch_id), out_dir, batch_id)

    query = (rows.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_stop_status(spark, stops, out_dir)
