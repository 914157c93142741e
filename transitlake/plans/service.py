"""Reports on the service that a feed schedules: calls, buses and running times.

A trip's service windows stand for runs: one bus leaves at the window's start
and another after each headway until the window ends.  A trip without any
window runs once, at its earliest departure.  Runs are kept as (first start,
headway, number of runs) for as long as possible and counted by arithmetic.
All times are seconds on the service clock, whose hours run past 23.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.times import padded_service_clock, service_seconds
from transitlake.sources.feed import Feed

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def distinct_trips(feed: Feed, columns: list[str]) -> DataFrame:
    """One row per trip_id with ``columns``; rows that share an id are copies."""
    trips = feed.table("trips", ["trip_id", *columns])
    return trips.groupBy("trip_id").agg(F.min(F.struct(*columns)).alias("_trip")).select("trip_id", "_trip.*")


def trips_with_operator(feed: Feed) -> DataFrame:
    """Distinct trips with their calendar and the operator of their line (null if unknown)."""
    routes = feed.table("routes", ["route_id", "agency_id"]).groupBy("route_id").agg(F.min("agency_id").alias("agency_id"))
    return distinct_trips(feed, ["route_id", "service_id"]).join(routes, "route_id", "left")


def trip_spans(feed: Feed) -> DataFrame:
    """Each trip's earliest departure, running time and distance in metres.

    The running time ends at the latest arrival.  It is null unless it is above
    zero.  Missing and malformed times are ignored."""
    times = feed.table("stop_times", ["trip_id", "arrival_time", "departure_time", "shape_dist_traveled"])
    spans = times.groupBy("trip_id").agg(
        F.min(service_seconds("departure_time")).alias("earliest"),
        F.max(service_seconds("arrival_time")).alias("latest"),
        (F.max("shape_dist_traveled") - F.min("shape_dist_traveled")).alias("metres"))
    running = F.col("latest") - F.col("earliest")
    return spans.select("trip_id", "earliest", F.when(running > 0, running).alias("running"), "metres")


def trip_runs(feed: Feed, trips: DataFrame, spans: DataFrame) -> DataFrame:
    """``trips`` with their ``spans`` and runs: one row per distinct window, with
    ``first`` (start of its first run), ``headway`` and ``runs``.

    Windows with a malformed time or a headway below one second have no runs."""
    windows = feed.table("frequencies", ["trip_id", "start_time", "end_time", "headway_secs"]).select(
        F.col("trip_id").alias("_window_trip"), service_seconds("start_time").alias("start"),
        service_seconds("end_time").alias("until"), F.col("headway_secs").cast("bigint").alias("headway")).distinct()
    joined = trips.join(spans, "trip_id", "left").join(windows, F.col("trip_id") == F.col("_window_trip"), "left")
    single = F.col("_window_trip").isNull()
    in_window = F.when((F.col("headway") >= 1) & (F.col("until") > F.col("start")),
                       F.expr("(until - start + headway - 1) div headway"))
    return joined.select(
        *trips.columns, *[c for c in spans.columns if c != "trip_id"],
        F.when(single, F.col("earliest")).otherwise(F.col("start")).alias("first"),
        F.when(single, F.lit(1)).otherwise(F.col("headway")).cast("bigint").alias("headway"),
        F.when(single, F.lit(1)).otherwise(in_window).cast("bigint").alias("runs")).where("runs > 0")


def stop_calls_by_hour(feed: Feed) -> DataFrame:
    """Scheduled bus calls at every stop by service calendar and hour.

    Every run calls once at each distinct (stop, sequence, departure) of its
    trip; a call without a departure time has no hour.  Equal series of calls
    are counted first, then each is split over the hours that it spans, so no
    row ever stands for a single call."""
    calls = feed.table("stop_times", ["trip_id", "stop_id", "stop_sequence", "departure_time"]).select(
        "trip_id", "stop_id", "stop_sequence", service_seconds("departure_time").alias("departure")).distinct()
    runs = trip_runs(feed, distinct_trips(feed, ["service_id"]), trip_spans(feed).select("trip_id", "earliest"))
    series = (calls.join(runs, "trip_id")
              .withColumn("at", F.col("departure") - F.col("earliest") + F.col("first"))
              .groupBy("stop_id", "service_id", "at", "headway", "runs").agg(F.count("*").alias("n")))
    hours = F.when(F.col("at").isNotNull(), F.sequence(
        F.expr("at div 3600"), F.expr("(at + (runs - 1) * headway) div 3600"))).otherwise(
            F.array(F.lit(None).cast("bigint")))
    before = F.expr("least(runs, greatest(0, (hour * 3600 - at + headway - 1) div headway))")
    until = F.expr("least(runs, greatest(0, ((hour + 1) * 3600 - at + headway - 1) div headway))")
    counted = series.withColumn("hour", F.explode(hours)).withColumn(
        "calls", F.col("n") * F.when(F.col("hour").isNull(), F.col("runs")).otherwise(until - before))
    return counted.where("calls > 0").groupBy("stop_id", "service_id", "hour").agg(F.sum("calls").alias("calls")).select(
        F.col("stop_id").alias("id_ponto"), F.col("service_id").alias("id_escala"),
        F.col("hour").cast("int").alias("hora"), F.col("calls").cast("bigint").alias("chamadas"))


def fleet_requirement(feed: Feed) -> DataFrame:
    """The most buses each operator has on the road at once, per service calendar.

    A run is on the road from its start until its trip's running time is over.
    Departures and returns are summed per second before the running total, so
    a window over one operator and calendar holds at most one row for each
    second of the service day, however many buses run."""
    trips = trips_with_operator(feed)
    group = ["agency_id", "service_id"]
    runs = (trip_runs(feed, trips, trip_spans(feed)).where("running IS NOT NULL AND first IS NOT NULL")
            .groupBy(*group, "first", "headway", "runs", "running").agg(F.count("*").alias("n")))
    starts = F.sequence("first", F.expr("first + (runs - 1) * headway"), "headway")
    changes = runs.withColumn("start", F.explode(starts)).select(*group, F.explode(F.array(
        F.struct(F.col("start").alias("moment"), F.col("n").alias("change")),
        F.struct((F.col("start") + F.col("running")).alias("moment"), (-F.col("n")).alias("change")))).alias("e"))
    moments = changes.groupBy(*group, "e.moment").agg(F.sum("e.change").alias("change"))
    on_road = F.sum("change").over(Window.partitionBy(*group).orderBy("moment"))
    peak = F.max(F.struct("buses", (-F.col("moment")).alias("sooner"))).alias("peak")
    return moments.withColumn("buses", on_road).groupBy(*group).agg(peak).select(
        F.col("agency_id").cast("bigint").alias("fk_id_consorcio"), F.col("service_id").alias("fk_id_escala"),
        F.col("peak.buses").cast("bigint").alias("veiculos"),
        padded_service_clock(-F.col("peak.sooner")).alias("pico"))


def line_running_times(feed: Feed) -> DataFrame:
    """How long each line's trips take in each direction and how fast they run.

    Every distinct trip weighs the same.  Trips without a running time are
    counted apart; the speed is total distance by total running time over the
    timed trips that have a distance."""
    trips = distinct_trips(feed, ["route_id", "direction_id"]).join(trip_spans(feed), "trip_id", "left")
    measured = F.col("running").isNotNull() & F.col("metres").isNotNull()

    def total(column: str) -> Column:
        return F.sum(F.when(measured, F.col(column)))

    return trips.groupBy("route_id", "direction_id").agg(
        F.count("*").alias("viagens"), F.count_if(F.col("running").isNull()).alias("viagens_sem_tempo"),
        (F.min("running") / 60).alias("minutos_min"), (F.avg("running") / 60).alias("minutos_medio"),
        (F.max("running") / 60).alias("minutos_max"),
        (total("metres") / total("running") * 3.6).alias("velocidade_kmh")).select(
            F.col("route_id").alias("id_linha"), F.col("direction_id").cast("int").alias("sentido"),
            "viagens", "viagens_sem_tempo", "minutos_min", "minutos_medio", "minutos_max", "velocidade_kmh")


def service_dates(feed: Feed, first: str, last: str) -> DataFrame:
    """Dates from ``first`` to ``last`` on which each calendar runs.

    A calendar runs from its start date to its end date (none: for good) on the
    weekdays it flags.  One with a malformed date never runs."""
    calendar = feed.table("calendar", ["service_id", "start_date", "end_date", *WEEKDAYS])

    def day(column: str) -> Column:
        return F.when(F.col(column).rlike(r"^[0-9]{8}\z"), F.try_to_date(column, "yyyyMMdd"))

    opened = F.greatest(day("start_date"), F.lit(first).cast("date"))
    until = F.when(F.col("end_date").isNull(), F.lit(last).cast("date")).when(
        day("end_date").isNotNull(), F.least(day("end_date"), F.lit(last).cast("date")))
    spans = calendar.where(day("start_date").isNotNull()).withColumns({"opened": opened, "until": until}).where(
        "opened <= until")
    dates = spans.withColumn("date", F.explode(F.sequence("opened", "until")))
    return dates.where(F.get(F.array(*WEEKDAYS), F.weekday("date")) == 1).select("service_id", "date").distinct()


def scheduled_kilometres(feed: Feed, first: str = "2026-01-01", last: str = "2026-12-31") -> DataFrame:
    """Bus departures and kilometres that each operator is scheduled to run on
    each date from ``first`` to ``last``.

    A trip is as long as its stops' distances reach.  Runs of trips without any
    distance are counted apart; the kilometres are null if there are no others.
    A run after midnight belongs to the date its service began.  Runs are summed
    per operator and calendar before they meet the calendar's dates."""
    runs = trip_runs(feed, trips_with_operator(feed), trip_spans(feed).select("trip_id", "earliest", "metres"))
    daily = runs.groupBy("agency_id", "service_id").agg(
        F.sum("runs").alias("runs"), F.sum(F.when(F.col("metres").isNull(), F.col("runs")).otherwise(0)).alias("unmeasured"),
        F.sum(F.col("runs") * F.col("metres")).alias("metres"))
    return daily.join(service_dates(feed, first, last), "service_id").groupBy(
        F.col("agency_id").cast("bigint").alias("fk_id_consorcio"), F.col("date").alias("data")).agg(
            F.sum("runs").alias("partidas"), F.sum("unmeasured").alias("partidas_sem_distancia"),
            (F.sum("metres") / 1000).alias("quilometros"))
