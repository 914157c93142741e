"""Loading stop visits incrementally as stop-time files land.

Stop-time files land in export order and Spark's file source takes them
oldest first, so micro-batches follow the export.  Each micro-batch is reduced
to its first row per (trip, stop) -- by file modification time, file path, then
row index in the file -- with an ordinary aggregate that combines before the
shuffle.  Pairs that an earlier batch kept are then removed with an anti-join,
so a kept visit is never replaced.  The stored visits are sorted by trip and
read only in the batch's range of trips.

The visits are appended to ``pontos_de_parada`` in the snapshot store, each
batch as a slice of its own.  A slice becomes visible with the manifest that
also records its name, and a slice already recorded is not appended again:
stopping the job at any point and running it again neither loses nor repeats a
visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.plans.snapshot import append_rows
from transitlake.sources.store import SnapshotStore

VISITS = "pontos_de_parada"
STOP_TIME_SCHEMA = "trip_id string, stop_id string, stop_sequence int"


def first_visits(rows: DataFrame) -> DataFrame:
    """The first row of every (trip, stop) pair in ``rows``, as pontos_de_parada."""
    place = F.struct("_mtime", "_file", "_row")
    return rows.groupBy(F.col("trip_id").alias("fk_id_viagem"), F.col("stop_id").alias("fk_id_ponto")).agg(
        F.min_by("stop_sequence", place).alias("sequencia"))


def not_stored(visits: DataFrame, stored: DataFrame) -> DataFrame:
    """``visits`` whose (trip, stop) pair ``stored`` does not hold.

    Sorted visits take little room in their files and many times that in
    memory, so the merge hint keeps them from being broadcast."""
    low, high = visits.agg(F.min("fk_id_viagem"), F.max("fk_id_viagem")).first()
    near = stored.where(F.col("fk_id_viagem").isNull() | F.col("fk_id_viagem").between(F.lit(low), F.lit(high)))
    near = near.select(F.col("fk_id_viagem").alias("_trip"), F.col("fk_id_ponto").alias("_stop")).hint("merge")
    return visits.join(near, visits["fk_id_viagem"].eqNullSafe(near["_trip"])
                       & visits["fk_id_ponto"].eqNullSafe(near["_stop"]), "left_anti")


def stream_load_stop_visits(spark: SparkSession, landing_dir: str, store_root: str,
                            checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the landing folder of Parquet stop-time files into the visits
    stored at ``store_root`` (``availableNow``), then return every stored visit.

    Run it again after more files land or after a stop: the checkpoint resumes
    at the first unprocessed file."""
    reader = spark.readStream.schema(STOP_TIME_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(landing_dir).select(
        "trip_id", "stop_id", "stop_sequence",
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"))

    def keep_new(batch: DataFrame, batch_id: int) -> None:
        store = SnapshotStore(batch.sparkSession, store_root)
        append_rows(store, VISITS, lambda stored: not_stored(first_visits(batch), stored),
                    f"{checkpoint_dir.rstrip('/')}#{batch_id}")

    query = (rows.writeStream.foreachBatch(keep_new)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return SnapshotStore(spark, store_root).read(VISITS)
