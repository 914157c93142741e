"""Shortest travel times through the network, changing buses as often as it pays.

Rides are relaxed in rounds.  A round takes the stops whose time fell in the
last one, works out how cheaply each trip can have been boarded by every moment
of its run (a running minimum over the trip's times) and reads off what leaving
it at each later stop costs.  Pairs of stops of a trip are never listed, and
the rounds end when no stop improves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.times import service_seconds
from transitlake.session import bucketed_table, stored_table
from transitlake.sources.feed import Feed

HUB_SHARES = 8
"""Parts that the boardings at a stop are dealt over, so that a hub's are no single task."""


def travel_times_from_stop(feed: Feed, start: str, wait: int = 300) -> DataFrame:
    """Least seconds from ``start`` to every stop that buses reach from it.

    Boarding costs ``wait`` seconds; a ride then lasts from the departure where
    it boards to an arrival of the same trip that is not earlier.  Missing and
    malformed times allow no boarding or leaving there.  The start itself takes
    0 seconds; if no trip calls at it, there are no rows."""
    times = feed.table("stop_times", ["trip_id", "stop_id", "arrival_time", "departure_time"]).where(
        "trip_id IS NOT NULL AND stop_id IS NOT NULL")
    best = stored_table(times.where(F.col("stop_id") == start).select("stop_id").distinct().select(
        "stop_id", F.lit(0).cast("bigint").alias("seconds"), F.lit(True).alias("improved")))
    timed = times.select("trip_id", "stop_id", service_seconds("arrival_time").alias("arrival"),
                         service_seconds("departure_time").alias("departure"))
    with (bucketed_table(timed.where("arrival IS NOT NULL OR departure IS NOT NULL"), "trip_id") as calls,
          bucketed_table(calls.where("departure IS NOT NULL").select(
              "stop_id", F.pmod(F.hash("trip_id"), F.lit(HUB_SHARES)).alias("share"), "trip_id", "departure"),
              "stop_id", "share") as boardings):
        while not best.where("improved").isEmpty():
            best = _ride_once(calls, boardings, best, wait)
    return best.select(F.col("stop_id").alias("id_ponto"), F.col("seconds").alias("segundos"))


def _ride_once(calls: DataFrame, boardings: DataFrame, best: DataFrame, wait: int) -> DataFrame:
    """``best`` after one more ride from the stops that improved last."""
    improved = best.where("improved").select(
        "stop_id", "seconds", F.explode(F.sequence(F.lit(0), F.lit(HUB_SHARES - 1))).alias("share"))
    aboard = boardings.join(improved, ["stop_id", "share"]).select(
        "trip_id", F.col("departure").alias("moment"), F.lit(None).cast("string").alias("stop_id"),
        (F.col("seconds") + wait - F.col("departure")).alias("ahead"))
    leavings = calls.where("arrival IS NOT NULL").select(
        "trip_id", F.col("arrival").alias("moment"), "stop_id", F.lit(None).cast("bigint").alias("ahead"))
    # all boardings of a moment come before the arrivals of that moment
    so_far = Window.partitionBy("trip_id").orderBy("moment", F.col("stop_id").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    buckets = int(calls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = aboard.repartition(buckets, "trip_id").unionByName(leavings)
    reached = (events.withColumn("seconds", F.min("ahead").over(so_far) + F.col("moment"))
               .where("stop_id IS NOT NULL AND seconds IS NOT NULL")
               .groupBy("stop_id").agg(F.min("seconds").alias("found")))
    better = F.col("found").isNotNull() & (F.col("seconds").isNull() | (F.col("found") < F.col("seconds")))
    return stored_table(best.drop("improved").join(reached, "stop_id", "full").select(
        "stop_id", F.when(better, F.col("found")).otherwise(F.col("seconds")).alias("seconds"),
        better.alias("improved")))
