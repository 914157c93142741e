"""A feed of its own for every operator.

Each raw table is written once, split by operator, as headed text::

    <out>/<file>/id_consorcio=<id>/part-...

A feed path may hold ``{file}`` where the raw files' names belong, so
:func:`operator_feed_path` gives a path that every job reads like a whole feed
with ``fmt="csv"``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.schema import RAW_TABLES
from transitlake.session import stored_table
from transitlake.sources.csv import write_options
from transitlake.sources.feed import POSITION, Feed, with_position

OPERATOR = "id_consorcio"


def operator_feed_path(out: str, operator: int) -> str:
    """The feed path of one operator below ``out``."""
    return f"{out.rstrip('/')}/{{file}}/{OPERATOR}={operator}"


def _needed_by(feed: Feed, table: str, column: str, owners: DataFrame, key: str, wanted: str) -> DataFrame:
    """Distinct (operator, ``wanted``) of the rows of ``table`` whose ``column`` an operator has as ``key``."""
    rows = feed.raw(table).select(F.col(column).alias(key), F.col(wanted).alias("_wanted"))
    return rows.join(owners, key).select(OPERATOR, F.col("_wanted").alias(wanted)).where(
        F.col(wanted).isNotNull()).distinct()


def _with_parents(feed: Feed, stops: DataFrame) -> DataFrame:
    """(operator, stop_id) pairs with all stations above them, one level a round."""
    parents = feed.raw("stops").select("stop_id", "parent_station").where("parent_station IS NOT NULL").distinct()
    level = known = stored_table(stops)
    while True:
        above = level.join(parents, "stop_id").select(OPERATOR, F.col("parent_station").alias("stop_id")).distinct()
        level = stored_table(above.join(known, [OPERATOR, "stop_id"], "left_anti"))
        if level.isEmpty():
            return known
        known = known.unionByName(level)


def needed_rows(feed: Feed) -> dict[str, tuple[str, DataFrame]]:
    """Per raw table but the calendar: its key column and the (operator, key) pairs that are needed."""
    operators = feed.raw("agency").select(F.col("agency_id").cast("bigint").alias(OPERATOR)).where(
        F.col(OPERATOR).isNotNull()).distinct()
    own = operators.withColumn("agency_id", F.col(OPERATOR))
    routes = stored_table(_needed_by(feed, "routes", "agency_id", own, "agency_id", "route_id"))
    numbers = _needed_by(feed, "routes", "agency_id", own, "agency_id", "route_short_name")
    trips = stored_table(_needed_by(feed, "trips", "route_id", routes, "route_id", "trip_id"))
    fares = stored_table(_needed_by(feed, "fare_rules", "route_id", routes, "route_id", "fare_id"))
    sellers = _needed_by(feed, "fare_attributes", "fare_id", fares, "fare_id", "agency_id")
    stops = _with_parents(feed, _needed_by(feed, "stop_times", "trip_id", trips, "trip_id", "stop_id"))
    return {"agency": ("agency_id", own.unionByName(sellers.withColumn("agency_id", F.col("agency_id").cast("bigint")))
                       .distinct()),
            "routes": ("agency_id", own), "fare_rules": ("route_id", routes),
            "itinerario": ("servico", numbers.withColumnRenamed("route_short_name", "servico")),
            "stops": ("stop_id", stops), "stop_times": ("trip_id", trips), "fare_attributes": ("fare_id", fares),
            "trips": ("route_id", routes), "frequencies": ("trip_id", trips)}


def split_feed_by_agency(spark: SparkSession, feed: Feed, out: str) -> DataFrame:
    """Write for every operator the raw rows that its lines need, unchanged and in order.

    These are its routes, their fare rules, trips and itineraries, the trips'
    windows and stop times, the stops visited with all stations above them, the
    rules' fares, the operators that sell these, and the whole calendar, whose
    rows count by position.  Rows needed by several operators go to each.
    Returns one row per operator and raw table: id_consorcio, table_name and
    row_count, zeros included."""
    needed = needed_rows(feed)
    operators = stored_table(needed["routes"][1].select(OPERATOR))
    counts = []
    for table, (file, _) in RAW_TABLES.items():
        raw = feed.raw(table)

        def dealt(rows: DataFrame) -> DataFrame:
            """``rows``, which hold at least the table's key, once for each operator that needs them."""
            if table == "calendar":
                everyone = operators.agg(F.collect_set(OPERATOR)).scalar()
                return rows.withColumn(OPERATOR, F.explode(everyone))
            key, owners = needed[table]
            owners = owners.withColumnRenamed(key, "_needed")
            return rows.join(owners, rows[key] == owners["_needed"]).drop("_needed")

        path = f"{out.rstrip('/')}/{file}"
        in_order = dealt(with_position(raw, raw.columns, feed.fmt)).orderBy(OPERATOR, POSITION).drop(POSITION)
        in_order.write.partitionBy(OPERATOR).options(**write_options()).csv(path)
        # counted per key first, so that no more than the keys are shuffled again
        keys = [needed[table][0]] if table in needed else []
        found = dealt(raw.groupBy(*keys).agg(F.count("*").alias("_rows"))).groupBy(OPERATOR).agg(
            F.sum("_rows").alias("row_count"))
        count = stored_table(operators.join(found, OPERATOR, "left").select(
            OPERATOR, F.lit(table).alias("table_name"), F.coalesce("row_count", F.lit(0)).alias("row_count")))
        # an operator without rows still gets the table's header
        (count.where("row_count = 0").select(OPERATOR, F.lit(",".join(raw.columns)).alias("value"))
         .write.partitionBy(OPERATOR).mode("append").text(path))
        counts.append(count)
    return reduce(DataFrame.unionByName, counts)
