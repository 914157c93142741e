"""Stop timetables without gaps.

Exports leave out the times of many middle stops.  They are estimated from the
trip's nearest stops that have one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.times import service_seconds
from transitlake.sources.feed import Feed


def complete_stop_times(feed: Feed) -> DataFrame:
    """Arrival and departure, in seconds, of every trip at each of its stops.

    All rows of one trip and sequence number are one call: earliest arrival,
    latest departure, greatest distance.  A call with one time uses it for
    both.  One with neither lies between the last timed call before it and the
    first after it, at its share of their distance where all three distances
    allow that, else at its share of the calls in between.  Without timed calls
    on both sides its times stay null.  Malformed times count as missing, and
    repeated rows change nothing.

    Rows are reduced to one per trip, sequence number and stop before they are
    brought together by trip, so a trip's group is as long as the trip.  The
    next timed call is looked up in descending order, because a frame that
    reaches to the end of the trip would be evaluated anew for each row."""
    visits = feed.table("stop_times", ["trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time",
                                       "shape_dist_traveled"]).groupBy("trip_id", "stop_sequence", "stop_id").agg(
        F.min(service_seconds("arrival_time")).alias("arrival"),
        F.max(service_seconds("departure_time")).alias("departure"),
        F.max("shape_dist_traveled").alias("metres"))
    trip = Window.partitionBy("trip_id")
    call = Window.partitionBy("trip_id", "stop_sequence")
    calls = visits.withColumn("number", F.dense_rank().over(trip.orderBy("stop_sequence"))).withColumns({
        "arrival": F.min("arrival").over(call), "departure": F.max("departure").over(call),
        "metres": F.max("metres").over(call)})
    timed = calls.withColumns({"arrival": F.coalesce("arrival", "departure"),
                               "departure": F.coalesce("departure", "arrival")})
    point = F.when(F.col("arrival").isNotNull(), F.struct("number", "arrival", "departure", "metres"))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    between = timed.withColumn("point", point).withColumns({
        "before": F.last("point", ignorenulls=True).over(trip.orderBy("stop_sequence").rowsBetween(*so_far)),
        "after": F.last("point", ignorenulls=True).over(trip.orderBy(F.desc("stop_sequence")).rowsBetween(*so_far))})
    by_distance = F.expr("before.metres <> after.metres AND metres BETWEEN least(before.metres, after.metres) "
                         "AND greatest(before.metres, after.metres)")
    share = F.when(by_distance, F.expr("(metres - before.metres) / (after.metres - before.metres)")).otherwise(
        F.expr("(number - before.number) / (after.number - before.number)"))
    estimate = F.col("before.departure") + share * (F.col("after.arrival") - F.col("before.departure"))
    untimed = F.col("point").isNull()
    return between.select(
        F.col("trip_id").alias("id_viagem"), F.col("stop_sequence").cast("int").alias("sequencia"),
        F.col("stop_id").alias("id_ponto"),
        F.when(untimed, estimate).otherwise(F.col("arrival")).cast("double").alias("chegada"),
        F.when(untimed, estimate).otherwise(F.col("departure")).cast("double").alias("partida"),
        untimed.alias("sem_horario"))
