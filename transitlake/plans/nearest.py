"""The nearest other stop of every stop, exact anywhere on the globe.

Stops are put on the unit sphere and dealt into cubes.  Two points closer than
a cube's edge lie in the same or in touching cubes, across the date line and at
the poles as anywhere else, so a stop whose nearest candidate is closer than
the edge is done.  The others go on to cubes four times as wide.  They lie more
than an edge apart from everything, so few of them share a cube and each stop
is compared with few of them, however crowded its cube is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.session import stored_table
from transitlake.sources.feed import Feed

EARTH_RADIUS_M = 6_371_000.0
EDGES = [2.0 ** -k for k in range(25, -2, -2)]
"""Cube edges from 19 cm to the whole sphere, in earth radii."""

CROWD = 32
"""The search begins with the widest cubes that hold no more places than this."""

_PRECISE = 1 - 2.0 ** -20
"""Keeps rounding errors from passing a distance just beyond an edge as within it."""


def _cube(axis: str, edge: Column) -> Column:
    return F.floor((F.col(axis) + 1) / edge)


def _half_chord_squared(a: str, b: str) -> Column:
    """The haversine of the angle between places ``a`` and ``b``."""
    def half(angle: str) -> Column:
        return F.pow(F.sin((F.col(f"{a}.{angle}") - F.col(f"{b}.{angle}")) / 2), 2)

    return F.least(F.lit(1.0), half("phi") + F.cos(f"{a}.phi") * F.cos(f"{b}.phi") * half("lam"))


def nearest_stops(feed: Feed) -> DataFrame:
    """Every stop's nearest other stop and its great-circle distance in metres.

    Rows that share a stop_id are copies.  Stops without a latitude in -90 to
    90 and a longitude in -180 to 180 are left out.  Stops at one place have
    distance 0; a stop that is alone in the table has none."""
    lat, lon = F.col("stop_lat"), F.col("stop_lon")
    stops = (feed.table("stops", ["stop_id", "stop_lat", "stop_lon"])
             .where(F.col("stop_id").isNotNull() & lat.between(-90, 90) & lon.between(-180, 180))
             .groupBy("stop_id").agg(F.min(F.struct("stop_lat", "stop_lon")).alias("at")).select("stop_id", "at.*"))
    # one spelling for each place: the date line has two longitudes, a pole has all of them
    stops = stops.withColumn("stop_lon", F.when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon + 0.0))
    stops = stops.withColumn("stop_lat", lat + 0.0)
    places = stored_table(stops.groupBy("stop_lat", "stop_lon").agg(
        F.min("stop_id").alias("id"), F.max("stop_id").alias("last_id")).select(
            "*", F.radians("stop_lat").alias("phi"), F.radians("stop_lon").alias("lam")).select(
                "*", (F.cos("phi") * F.cos("lam")).alias("x"), (F.cos("phi") * F.sin("lam")).alias("y"),
                F.sin("phi").alias("z")))
    shared = stops.join(places.where("id <> last_id"), ["stop_lat", "stop_lon"]).select(
        F.col("stop_id").alias("id_ponto"),
        F.when(F.col("stop_id") == F.col("id"), F.col("last_id")).otherwise(F.col("id")).alias("ponto_mais_proximo"),
        F.lit(0.0).alias("distancia_m"))
    return shared.unionByName(_nearest_places(places))


def _nearest_places(places: DataFrame) -> DataFrame:
    """The nearest other place of every place that holds a single stop."""
    found = []
    open_places = places.where("id = last_id").select("id", "phi", "lam", "x", "y", "z")
    for edge in _edges_from(places):
        cube = [_cube(axis, F.lit(edge)).alias(f"c{axis}") for axis in "xyz"]
        steps = F.array(*[F.lit(step) for step in (-1, 0, 1)])
        searching = open_places.select(F.struct("id", "phi", "lam").alias("a"), "x", "y", "z", *cube)
        for axis in "xyz":
            searching = searching.withColumn("step", F.explode(steps)).withColumn(
                f"c{axis}", F.col(f"c{axis}") + F.col("step")).drop("step")
        others = places.select(F.struct("id", "phi", "lam").alias("b"), *cube)
        near = (searching.join(others, ["cx", "cy", "cz"]).where("a.id <> b.id")
                .groupBy(F.col("a.id").alias("id")).agg(F.min(F.struct(
                    _half_chord_squared("a", "b").alias("h"), F.col("b.id").alias("other"))).alias("best")))
        judged = stored_table(open_places.join(near, "id", "left"))
        sure = F.lit(edge == EDGES[-1]) | F.coalesce(2 * F.sqrt("best.h") <= edge * _PRECISE, F.lit(False))
        found.append(judged.where(sure).select(
            F.col("id").alias("id_ponto"), F.col("best.other").alias("ponto_mais_proximo"),
            (2 * EARTH_RADIUS_M * F.asin(F.sqrt("best.h"))).alias("distancia_m")))
        open_places = judged.where(~sure).drop("best")
        if open_places.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def _edges_from(places: DataFrame) -> list[float]:
    """The cube edges to search with, beginning where no cube is crowded."""
    levels = places.select("x", "y", "z", F.explode(F.array(*map(F.lit, EDGES))).alias("edge"))
    crowds = levels.groupBy("edge", *[_cube(axis, F.col("edge")).alias(f"c{axis}") for axis in "xyz"]).count()
    most = {row["edge"]: row["most"] for row in crowds.groupBy("edge").agg(F.max("count").alias("most")).collect()}
    calm = [k for k, edge in enumerate(EDGES) if most.get(edge, 0) <= CROWD]
    return EDGES[max(calm, default=0):]
