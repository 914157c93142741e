"""Streaming jobs end equal to their batch builds, across a stop and restart."""

import os

import pytest
from pyspark.sql import functions as F

from transitlake.plans import reports
from transitlake.plans.network import Network
from transitlake.plans.snapshot import append_rows, stored_network
from transitlake.sources.store import SnapshotStore
from transitlake.streaming import batches, stop_status, stop_visits, trips

from conftest import feed_dir
from rows import as_multiset


def land(spark, src_table, landing, parts, pieces=4):
    """Cut a table into consecutive row ranges and land the chosen pieces, in order."""
    df = spark.read.parquet(src_table).select("*", F.col("_metadata.row_index").alias("_row"))
    total = df.count()
    step = -(-total // pieces)
    for i in parts:
        (df.where((F.col("_row") >= i * step) & (F.col("_row") < (i + 1) * step))
         .drop("_row").coalesce(1).write.parquet(os.path.join(landing, f"part-{i:05d}")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_stop_visits_equals_batch(spark, scratch, scale):
    feed = feed_dir(scale)
    landing, store, ckpt = (os.path.join(scratch, n) for n in ("landing", "store", "ckpt"))
    land(spark, f"{feed}/stop_times.parquet", landing, [0, 1])
    stop_visits.stream_load_stop_visits(spark, landing, store, ckpt, max_files_per_trigger=1)
    land(spark, f"{feed}/stop_times.parquet", landing, [2, 3])
    got = stop_visits.stream_load_stop_visits(spark, landing, store, ckpt, max_files_per_trigger=1)
    expected = as_multiset(Network.from_feed(spark, feed).pontos_de_parada.collect())
    assert as_multiset(got.collect()) == expected
    assert as_multiset(stored_network(spark, store).pontos_de_parada.collect()) == expected


def test_replayed_batch_of_visits_is_stored_once(spark, scratch):
    store = SnapshotStore(spark, scratch)
    new = spark.createDataFrame([("T1", "S1", 1)], store.read_or_empty("pontos_de_parada").schema)
    for _ in range(2):
        append_rows(store, "pontos_de_parada", lambda stored: new, "stream#0")
    append_rows(store, "pontos_de_parada", lambda stored: stop_visits.not_stored(new, stored), "stream#1")
    assert store.read("pontos_de_parada").count() == 1


def test_stored_visits_are_never_broadcast(spark, scratch):
    rows = spark.createDataFrame([("T1", "S1", 1)], SnapshotStore(spark, scratch).schemas["pontos_de_parada"])
    rows.write.parquet(f"{scratch}/visits")
    kept = stop_visits.not_stored(rows, spark.read.parquet(f"{scratch}/visits"))
    assert kept.isEmpty()
    assert "BroadcastHashJoin" not in kept._jdf.queryExecution().executedPlan().toString()


def test_replayed_batch_is_written_once(spark, scratch):
    df = spark.createDataFrame([("T1", "S1", 1)], "fk_id_viagem string, fk_id_ponto string, sequencia int")
    assert batches.write_batch_once(df, scratch, 0)
    assert not batches.write_batch_once(df, scratch, 0)
    assert batches.read_batches(spark, scratch, df.schema).count() == 1


def test_stream_build_trips_equals_batch(spark, scratch):
    feed = feed_dir("odd")
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    trips_df = spark.read.parquet(f"{feed}/trips.parquet")
    land(spark, f"{feed}/frequencies.parquet", landing, [0, 1])
    trips.start_trip_stream(spark, trips_df, landing, out, ckpt, max_files_per_trigger=1)
    land(spark, f"{feed}/frequencies.parquet", landing, [2, 3])
    trips.start_trip_stream(spark, trips_df, landing, out, ckpt, max_files_per_trigger=1)
    got = trips.finish_trips(spark, trips_df, out)
    expected = Network.from_feed(spark, feed).viagem
    assert as_multiset(got.collect()) == as_multiset(expected.collect())


def test_stream_stop_status_equals_batch(spark, scratch):
    feed = feed_dir("odd")
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    stops = spark.read.parquet(f"{feed}/stops.parquet")
    land(spark, f"{feed}/stop_times.parquet", landing, [0])
    stop_status.stream_stop_status(spark, stops, landing, out, ckpt)
    land(spark, f"{feed}/stop_times.parquet", landing, [1, 2, 3])
    got = stop_status.stream_stop_status(spark, stops, landing, out, ckpt)
    expected = reports.stop_status(Network.from_feed(spark, feed))
    assert as_multiset(got.collect()) == as_multiset(expected.collect())
