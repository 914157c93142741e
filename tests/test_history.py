"""The dated history of the network against a plain list of releases.

All rows are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from transitlake.operators import ranges
from transitlake.plans import history, reports
from transitlake.plans.network import Network
from transitlake.schema import NETWORK_SCHEMAS

from conftest import feed_dir
from rows import as_multiset

DATES = ["2026-01-01", "2026-02-01", "2026-03-01"]


def network(spark, operators):
    tables = {name: spark.createDataFrame([], schema) for name, schema in NETWORK_SCHEMAS.items()}
    tables["consorcio"] = spark.createDataFrame(operators, NETWORK_SCHEMAS["consorcio"])
    return Network.from_tables(spark, tables)


def test_any_day_can_be_read_back(spark, scratch):
    rng = random.Random(5)
    rows = [(i, name, site) for i in (1, 2, None) for name in ("A", "a ", None) for site in ("x", None)]
    releases = [[r for r in rows if rng.random() < 0.5] for _ in DATES]
    for date, release in zip(DATES, releases):
        history.add_release(spark, network(spark, release + release[:2]), scratch, date)
    history.add_release(spark, network(spark, rows), scratch, DATES[-1])  # known already: changes nothing
    days = ["2025-12-31", "2026-01-01", "2026-02-28", "2026-03-01", "2026-05-05"]
    for day in days:
        found = history.network_on(spark, scratch, day).consorcio.collect()
        expected = [r for date, release in zip(DATES, releases) if date <= day for r in [release]][-1:]
        assert len(found) == len(set(found))
        assert {tuple(r) for r in found} == set(expected[0] if expected else [])
    runs = sum(r in now and r not in before for before, now in zip([[], *releases], releases) for r in rows)
    periods = history.history_periods(spark, scratch).collect()
    assert sum(p.row_count for p in periods) == runs
    assert len({p[:3] for p in periods}) == len(periods)
    assert reports.lines_per_agency(history.network_on(spark, scratch, "2026-02-01")).isEmpty()


def test_releases_are_added_in_order(spark, scratch):
    history.add_release(spark, network(spark, []), scratch, "2026-02-01")
    with pytest.raises(ValueError):
        history.add_release(spark, network(spark, []), scratch, "2026-01-01")
    assert history.history_periods(spark, scratch).isEmpty()


def test_a_release_shuffles_its_stop_times_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(ranges, "FEW_ROWS", 1000)  # several partitions even for a small feed
    net = Network.from_feed(spark, feed_dir("sf0.001"))
    visits = net.pontos_de_parada
    stored = visits.limit(50).withColumn("valido_de", F.lit("2026-01-01").cast("date"))
    stored.write.parquet(scratch + "/stored")
    both = history._with_stored(net, "pontos_de_parada", spark.read.parquet(scratch + "/stored"))
    rows = both.groupBy(*visits.columns).agg(F.bool_or(F.col("valido_de").isNull()).alias("released"))
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange rangepartitioning") == 1
    assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
    assert as_multiset(rows.where("released").drop("released").collect()) == as_multiset(visits.collect())
