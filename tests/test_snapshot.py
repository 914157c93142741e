"""Snapshot loads, interrupted loads, slice appends and the publishing jobs."""

import json
import os

import pytest
from pyspark.sql import functions as F

from transitlake import jobs
from transitlake.plans import publish, reports, snapshot
from transitlake.plans.network import Network
from transitlake.schema import LOAD_ORDER, RAW_TABLES
from transitlake.sources.feed import Feed
from transitlake.sources.store import SnapshotStore

from conftest import feed_dir
from rows import as_multiset


def test_load_writes_the_built_tables(spark, scratch):
    feed = feed_dir("sf0.001")
    store = os.path.join(scratch, "store")
    manifest = [tuple(r) for r in snapshot.load_feed_snapshot(spark, feed, store).collect()]
    net = Network.from_feed(spark, feed)
    assert [m[0] for m in manifest] == LOAD_ORDER
    stored = SnapshotStore(spark, store)
    for name, count in manifest:
        built = net.table(name)
        kept = stored.read(name)
        assert kept.schema == built.schema or kept.columns == built.columns
        assert count == built.count()
        assert as_multiset(kept.collect()) == as_multiset(built.collect())
    again = [tuple(r) for r in snapshot.load_feed_snapshot(spark, feed, store).collect()]
    assert again == manifest
    assert stored.version() == 2


def test_interrupted_load_leaves_no_trace(spark, scratch):
    store_root = os.path.join(scratch, "store")
    snapshot.load_feed_snapshot(spark, feed_dir("odd"), store_root)
    store = SnapshotStore(spark, store_root)
    before = {n: store.read(n).count() for n in LOAD_ORDER}
    # A run over another feed that stops after two tables: nothing visible changes.
    snapshot.write_tables(store, Network.from_feed(spark, feed_dir("sf0.001")), ["consorcio", "escala"])
    assert {n: store.read(n).count() for n in LOAD_ORDER} == before
    rerun = dict(snapshot.load_feed_snapshot(spark, feed_dir("sf0.001"), store_root).collect())
    net = Network.from_feed(spark, feed_dir("sf0.001"))
    for name in LOAD_ORDER:
        assert rerun[name] == store.read(name).count() == net.table(name).count()
        assert as_multiset(store.read(name).collect()) == as_multiset(net.table(name).collect())


def test_a_stop_while_the_manifest_is_written_blocks_no_later_load(spark, scratch):
    root = os.path.join(scratch, "store")
    feed = feed_dir("odd")
    snapshot.load_feed_snapshot(spark, feed, root)
    os.makedirs(os.path.join(root, "_manifests", f"v{2:020d}-stopped", "_temporary", "0"))
    snapshot.load_feed_snapshot(spark, feed, root)
    os.makedirs(os.path.join(root, "_manifests", f"v{3:020d}-stopped", "_temporary", "0"))
    assert SnapshotStore(spark, root).version() == 2
    assert snapshot.append_feed_slice(spark, feed, root, "more").count() > 0
    assert SnapshotStore(spark, root).version() == 3


def test_a_folder_without_a_snapshot_is_refused(spark, scratch):
    with pytest.raises(FileNotFoundError):
        snapshot.stored_network(spark, os.path.join(scratch, "nothing"))


def test_tables_come_from_one_version(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "store")
    snapshot.load_feed_snapshot(spark, feed_dir("odd"), root)
    store = SnapshotStore(spark, root)
    before = {name: df.count() for name, df in store.tables().items()}
    read = SnapshotStore._read

    def load_between(self, rows, table):
        if table == "linha" and self is store:
            snapshot.load_feed_snapshot(spark, feed_dir("sf0.001"), root)
        return read(self, rows, table)

    monkeypatch.setattr(SnapshotStore, "_read", load_between)
    assert {name: df.count() for name, df in store.tables().items()} == before


def _write_ordered(df, path):
    """Write rows as one file in their export order."""
    df.orderBy("_row").drop("_row").coalesce(1).write.parquet(path)


def _slice(spark, src, out, in_slice, trip_ids_of_other=None):
    """A feed folder with the routes matching ``in_slice``, their fare rules,
    trips, windows and stop times; agency, calendar and the itinerary list whole."""
    def read(name):
        return spark.read.parquet(f"{src}/{name}.parquet").select(
            "*", F.col("_metadata.row_index").alias("_row"))

    for name in ["agency", "calendar", "itinerario"]:
        _write_ordered(read(name), f"{out}/{name}.parquet")
    for name in ["routes", "fare_rules", "trips"]:
        _write_ordered(read(name).where(in_slice), f"{out}/{name}.parquet")
    mine = spark.read.parquet(f"{out}/trips.parquet").select("trip_id").distinct()
    for name in ["frequencies", "stop_times"]:
        rows = read(name)
        if trip_ids_of_other is None:
            rows = rows.join(mine, "trip_id", "left_semi")
        else:
            rows = rows.join(trip_ids_of_other, "trip_id", "left_anti")
        _write_ordered(rows, f"{out}/{name}.parquet")
    low = out.endswith("a")
    _write_ordered(read("stops").where((F.col("stop_id") < "5") == F.lit(low)), f"{out}/stops.parquet")
    _write_ordered(read("fare_attributes").where((F.col("fare_id") < "TR0000003") == F.lit(low)),
                   f"{out}/fare_attributes.parquet")
    return mine


def test_appended_slices_equal_one_load(spark, scratch):
    src = feed_dir("sf0.001")
    # Slice a: routes whose id sorts low, with their trips; slice b: the rest.
    cut = "O00000050"
    a, b = os.path.join(scratch, "slice-a"), os.path.join(scratch, "slice-b")
    trips_a = _slice(spark, src, a, F.col("route_id") < cut)
    _slice(spark, src, b, (F.col("route_id") >= cut) | F.col("route_id").isNull(), trips_a)
    store = os.path.join(scratch, "store")
    first = dict(snapshot.append_feed_slice(spark, a, store, "a").collect())
    assert set(first) == set(LOAD_ORDER)
    second = dict(snapshot.append_feed_slice(spark, b, store, "b").collect())
    assert "consorcio" not in second and "escala" not in second
    assert snapshot.append_feed_slice(spark, b, store, "b").count() == 0
    stored = SnapshotStore(spark, store)
    for name in LOAD_ORDER:
        whole = Network.from_feed(spark, src).table(name)
        assert as_multiset(stored.read(name).collect()) == as_multiset(whole.collect()), name
        assert second.get(name, first[name]) == whole.count()


def test_adhoc_sql_binds_parameters(spark, scratch):
    store = os.path.join(scratch, "store")
    snapshot.load_feed_snapshot(spark, feed_dir("sf0.001"), store)
    got = snapshot.run_sql(spark, store, "SELECT count(*) FROM linha WHERE tipo = :t",
                           {"t": "regular"}).collect()[0][0]
    net = Network.from_feed(spark, feed_dir("sf0.001"))
    assert got == net.linha.where(F.col("tipo") == "regular").count()


def test_export_keeps_null_fields(spark, scratch):
    net = Network.from_feed(spark, feed_dir("sf0.01"))
    df = reports.unserved_stops(net)
    path = os.path.join(scratch, "records")
    back = publish.export_query_records(spark, df, path)
    assert as_multiset(back.collect()) == as_multiset(df.collect())
    first = next(f for f in sorted(os.listdir(path)) if f.endswith(".json"))
    with open(os.path.join(path, first), encoding="utf-8") as fh:
        record = json.loads(fh.readline())
    assert set(record) == {"id_ponto", "nome_ponto", "fk_id_viagem"}
    assert record["fk_id_viagem"] is None


def test_dashboard_snapshot(spark, scratch):
    net = Network.from_feed(spark, feed_dir("sf0.01"))
    out = os.path.join(scratch, "dash")
    counts = dict(publish.dashboard_snapshot(spark, net, out).collect())
    assert list(counts) == list(publish.DASHBOARD_REPORTS)
    assert counts["line_status"] == reports.line_status(net).count()
    shares = spark.read.json(os.path.join(out, "lines_per_agency"))
    assert {"percentual", "share_label"} <= set(shares.columns)


def test_validate_feed_quarantines_offenders(spark, scratch):
    feed = feed_dir("odd")
    net = Network.from_feed(spark, feed)
    out = os.path.join(scratch, "validation")
    findings = dict(publish.validate_feed(spark, net, Feed(spark, feed), out).collect())
    assert list(findings) == ["audit_primary_keys", "audit_unique_agency_names",
                              "audit_foreign_keys", "audit_types"]
    assert findings["audit_types"] == 27
    q = publish.quarantine(spark, out)
    assert q.where(F.col("audit") == "audit_unique_agency_names").count() >= 2 * findings["audit_unique_agency_names"]
    bad_prices = spark.read.parquet(f"{feed}/fare_attributes.parquet").count() - \
        net.tarifa.where(F.col("valor").isNotNull()).count()
    typed = q.where((F.col("audit") == "audit_types") & (F.col("table_name") == "fare_attributes")).count()
    assert typed >= bad_prices - spark.read.parquet(f"{feed}/fare_attributes.parquet").where(
        F.col("price").isNull()).count()


def test_quarantined_rows_are_raw_rows(spark, scratch):
    """A made-up feed with one repeated fare and one route of an unknown operator."""
    source, feed = feed_dir("sf0.001"), os.path.join(scratch, "feed")
    tables = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in RAW_TABLES}
    fares, routes = tables["fare_attributes"], tables["routes"]
    twice = fares.orderBy("fare_id").limit(1)
    fare_id = twice.first()["fare_id"]
    tables["fare_attributes"] = fares.unionByName(twice)
    stray = routes.limit(1).withColumn("route_id", F.lit("stray")).withColumn("agency_id", F.lit(7777).cast(
        routes.schema["agency_id"].dataType))
    tables["routes"] = routes.unionByName(stray)
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{feed}/{name}.parquet")
    out, store = os.path.join(scratch, "validation"), os.path.join(scratch, "store")
    jobs.validate_feed(spark, feed, out, store_root=store).collect()
    assert SnapshotStore(spark, store).version() == 1
    rows = [(r["audit"], r["table_name"], json.loads(r["row"])) for r in publish.quarantine(spark, out).collect()]
    repeated = [row for audit, table, row in rows if (audit, table) == ("audit_primary_keys", "fare_attributes")
                and row["fare_id"] == fare_id]
    assert len(repeated) >= 2 and all(set(row) == set(fares.columns) and row["price"] for row in repeated)
    assert [set(row) for audit, table, row in rows if (audit, table) == ("audit_foreign_keys", "routes")
            and row["route_id"] == "stray"] == [set(routes.columns)]


@pytest.mark.parametrize("rows_in,expected", [(["4.70"], "R$ 4,70"), (["1234.5"], "R$ 1234,50")])
def test_price_label(spark, rows_in, expected):
    from transitlake.functions.money import brl_label, parse_price
    df = spark.createDataFrame([(r,) for r in rows_in], "p string")
    assert df.select(brl_label(parse_price("p"))).first()[0] == expected


def test_reports_over_a_stored_snapshot_match_the_feed(spark, scratch):
    from transitlake.plans import lookups
    feed = feed_dir("odd")
    store = os.path.join(scratch, "store")
    snapshot.load_feed_snapshot(spark, feed, store)
    stored = snapshot.stored_network(spark, store)
    raw = Network.from_feed(spark, feed)
    for job in [reports.line_status, reports.stop_status, reports.unserved_stops, reports.weekend_lines,
                reports.lines_without_weekend, reports.lines_with_unscheduled_trips,
                reports.trips_per_agency, reports.busiest_stops, lookups.lines_at_stop,
                lookups.itinerary, lookups.destinations]:
        assert as_multiset(job(stored).collect()) == as_multiset(job(raw).collect()), job.__name__
