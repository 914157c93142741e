"""Lines whose stops another line already serves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.session import stored_table
from transitlake.sources.feed import Feed


def served_stops(feed: Feed) -> DataFrame:
    """Distinct (line, stop) over all trips of each line."""
    trips = feed.table("trips", ["trip_id", "route_id"]).distinct()
    visits = feed.table("stop_times", ["trip_id", "stop_id"]).distinct()
    return trips.join(visits, "trip_id").select(F.col("route_id").alias("line"), F.col("stop_id").alias("stop")).where(
        "line IS NOT NULL AND stop IS NOT NULL").distinct()


def lines_covered_by_others(feed: Feed, share: float = 0.8) -> DataFrame:
    """Ordered pairs of lines where the second serves at least ``share`` of the
    first one's stops, with the number of stops and of common stops.

    Comparing all lines that meet at a stop would pair nearly all lines at a hub.
    Instead a line is looked up only at its rarest stops: another line that
    serves enough of its n stops misses at most n - ceil(share * n) of them, so
    it serves one of the rarest n - ceil(share * n) + 1.  The pairs found there
    are then counted in full.  Lines with the same stops are compared once and
    listed each by each only in the result."""
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    served = stored_table(served_stops(feed))
    # 128 bits of an order-free digest tell sets of stops apart
    digest = [F.sum(F.xxhash64(F.lit(salt), "stop").cast("decimal(38,0)")).alias(f"digest{salt}") for salt in (1, 2)]
    sets = served.groupBy("line").agg(F.count("*").alias("stops"), *digest)
    alike = ["stops", "digest1", "digest2"]
    groups = sets.groupBy(*alike).agg(F.min("line").alias("group"))
    members = stored_table(sets.join(groups, alike).select("line", "group", "stops"))

    firsts = members.where("line = group").select("line", "stops")
    visits = stored_table(served.join(firsts, "line"))
    needed = F.greatest(F.lit(1), F.ceil(F.col("stops") * F.lit(float(share)) - 1e-6))
    crowd = visits.groupBy("stop").agg(F.count("*").alias("lines"))
    rank = F.row_number().over(Window.partitionBy("line").orderBy("lines", "stop"))
    rarest = (visits.join(crowd, "stop").withColumn("rank", rank).withColumn("needed", needed)
              .where("rank <= stops - needed + 1").select("line", "stops", "needed", "stop"))
    others = visits.select(F.col("line").alias("other"), F.col("stops").alias("other_stops"), "stop")
    found = rarest.join(others, "stop").where("line <> other AND other_stops >= needed").select(
        "line", "stops", "other").distinct()
    common = (found.join(visits.select("line", "stop"), "line").join(others.select("other", "stop"), ["other", "stop"])
              .groupBy("line", "other", "stops").agg(F.count("*").alias("common")))
    pairs = common.where(F.col("common") / F.col("stops") >= F.lit(float(share))).unionByName(
        firsts.select("line", F.col("line").alias("other"), "stops", F.col("stops").alias("common")))

    first = members.select(F.col("line").alias("id_linha"), F.col("group").alias("line"))
    second = members.select(F.col("line").alias("id_linha_cobertura"), F.col("group").alias("other"))
    return pairs.join(first, "line").join(second, "other").where("id_linha <> id_linha_cobertura").select(
        "id_linha", "id_linha_cobertura", F.col("stops").alias("pontos"), F.col("common").alias("pontos_comuns"),
        (F.col("common") / F.col("stops")).alias("cobertura"))
