"""Travel times, nearest stops, scheduled service and releases against brute force.

All feeds here are made up for the tests."""

import heapq
import math
import os
import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from transitlake import jobs
from transitlake.operators import ranges
from transitlake.plans import nearest, releases
from transitlake.plans.network import Network
from transitlake.session import bucketed_table
from transitlake.sources.feed import Feed

from conftest import feed_dir
from rows import as_multiset


def seconds(text):
    parts = (text or "").split(":")
    if len(parts) != 3 or not all(p.isascii() and p.isdigit() for p in parts):
        return None
    h, m, s = map(int, parts)
    return h * 3600 + m * 60 + s if len(parts[1]) == len(parts[2]) == 2 and m < 60 and s < 60 else None


def shortest(times, start, wait):
    trips, at_stop = {}, {}
    for r in times:
        trips.setdefault(r["trip_id"], []).append((r["stop_id"], seconds(r["arrival_time"])))
        at_stop.setdefault(r["stop_id"], []).append((r["trip_id"], seconds(r["departure_time"])))
    best, heap = {}, [(0, start)] if start in at_stop else []
    while heap:
        cost, stop = heapq.heappop(heap)
        if stop in best:
            continue
        best[stop] = cost
        for trip, departure in at_stop[stop]:
            for other, arrival in trips[trip]:
                if None not in (departure, arrival) and arrival >= departure and other not in best:
                    heapq.heappush(heap, (cost + wait + arrival - departure, other))
    return best


@pytest.mark.parametrize("scale,start,wait", [("sf0.001", "C0001", 300), ("odd", "C0001", 30), ("odd", "nowhere", 300)])
def test_travel_times(spark, scale, start, wait):
    times = pd.read_parquet(os.path.join(feed_dir(scale), "stop_times.parquet"))[
        ["trip_id", "stop_id", "arrival_time", "departure_time"]].drop_duplicates().to_dict("records")
    found = jobs.travel_times_from_stop(spark, feed_dir(scale), start, wait).collect()
    assert {r.id_ponto: r.segundos for r in found} == shortest(times, start, wait)
    assert len({r.id_ponto for r in found}) == len(found)


class StopsFeed(Feed):
    """A feed that has nothing but the given stops."""

    def __init__(self, stops):
        super().__init__(stops.sparkSession, "")
        self.stops = stops

    def raw(self, name):
        return self.stops


def metres(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * nearest.EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h)))


def test_nearest_stops_anywhere_on_the_globe(spark):
    rng = random.Random(4)
    at = {"pole": (90.0, 10.0), "same pole": (90.0, -170.0), "near pole": (89.99, 100.0),
          "west": (0.0, -179.999), "east": (0.0, 179.999), "date line": (50.0, 180.0), "same line": (50.0, -180.0),
          "far": (-60.0, 20.0), "twin": (10.0, 10.0), "other twin": (10.0, 10.0), "third": (10.0, 10.0)}
    at |= {f"city {i}": (-22.9 + rng.gauss(0, 0.02), -43.2 + rng.gauss(0, 0.02)) for i in range(300)}
    at |= {f"platform {i}": (-22.9 + i * 1e-6, -43.2) for i in range(80)}
    at |= {f"world {i}": (rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)}
    rows = [(i, *p) for i, p in at.items()]
    odd = [("off", 91.0, 0.0), ("nan", float("nan"), 0.0), ("none", None, 0.0), (None, 1.0, 1.0)]
    stops = spark.createDataFrame([*rows, *rows[:20], *odd], "stop_id string, stop_lat double, stop_lon double")
    found = {r.id_ponto: r for r in nearest.nearest_stops(StopsFeed(stops)).collect()}
    assert found.keys() == at.keys()
    for stop, place in at.items():
        least = min(metres(place, other) for name, other in at.items() if name != stop)
        row = found[stop]
        assert row.ponto_mais_proximo != stop
        assert row.distancia_m == pytest.approx(least, rel=1e-6, abs=1e-6)
        assert metres(place, at[row.ponto_mais_proximo]) == pytest.approx(least, rel=1e-6, abs=1e-6)


@pytest.mark.parametrize("rows", [[], [("only", 1.0, 2.0)]])
def test_a_stop_without_another(spark, rows):
    stops = spark.createDataFrame(rows, "stop_id string, stop_lat double, stop_lon double")
    assert [tuple(r) for r in nearest.nearest_stops(StopsFeed(stops)).collect()] == [(r[0], None, None) for r in rows]


def test_compared_releases(spark):
    columns = "id string, a string, b int"
    earlier = spark.createDataFrame([("same", "x", None), ("same", "y", 1), ("same", "y", 1), ("gone", "x", 1),
                                     ("other", "x", None), ("fewer", "x", 1), ("fewer", "y", 1)], columns)
    later = spark.createDataFrame([("same", "y", 1), ("same", "x", None), ("new", None, None), ("other", None, None),
                                   ("fewer", "x", 1)], columns)
    found = {tuple(r) for r in releases.changed_ids(earlier, later, "id").collect()}
    assert found == {("gone", "removed"), ("new", "added"), ("other", "changed"), ("fewer", "changed")}
    swapped = {tuple(r) for r in releases.changed_ids(later, earlier, "id").collect()}
    assert swapped == {("gone", "added"), ("new", "removed"), ("other", "changed"), ("fewer", "changed")}


def test_a_feed_compared_with_itself_has_no_changes(spark):
    net = Network.from_feed(spark, feed_dir("odd"))
    assert releases.compare_releases(net.tables(), net.tables()).isEmpty()


@pytest.mark.parametrize("job", [jobs.stop_calls_by_hour, jobs.fleet_requirement, jobs.line_running_times])
def test_repeated_rows_change_nothing(spark, scratch, job):
    feed = feed_dir("sf0.001")
    for name in ["trips", "routes", "frequencies", "stop_times"]:
        rows = spark.read.parquet(f"{feed}/{name}.parquet")
        rows.unionByName(rows).orderBy(F.rand(3)).write.parquet(f"{scratch}/{name}.parquet")
    assert as_multiset(job(spark, scratch).collect()) == as_multiset(job(spark, feed).collect())


def test_bucketed_tables_are_not_shuffled_again(spark):
    rows = spark.range(100).select((F.col("id") % 7).alias("k"), "id")
    with bucketed_table(rows, "k") as table:
        largest = table.groupBy("k").agg(F.max("id").alias("id"))
        assert "Exchange" not in largest._jdf.queryExecution().executedPlan().toString()
        assert dict(largest.collect()) == {k: max(range(k, 100, 7)) for k in range(7)}
        name = table.inputFiles() and [t.name for t in spark.catalog.listTables() if t.name.startswith("transitlake_")]
    assert name and not any(spark.catalog.tableExists(n) for n in name)


def test_releases_are_compared_with_a_bounded_number_of_rows_in_each_task(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MOST_ROWS", 100)
    earlier = spark.range(1000).selectExpr("id AS id_ponto", "'Centro' AS nome_ponto")
    later = earlier.selectExpr("id_ponto + 1 AS id_ponto", "IF(id_ponto = 6, 'Porto', nome_ponto) AS nome_ponto")
    changes = releases.changed_ids(earlier, later, "id_ponto")
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"rangepartitioning\(id_ponto#\d+L ASC NULLS FIRST, 20\)", plan) and plan.count("Exchange ") == 1
    assert sorted(map(tuple, changes.collect())) == [(0, "removed"), (7, "changed"), (1000, "added")]
