"""Enforced loads, clean-ups of the store and text feeds with line breaks.

The small feeds are made up for the tests."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from transitlake import jobs
from transitlake.operators import ranges
from transitlake.plans import dashboard, enforcement, snapshot
from transitlake.plans.network import Network
from transitlake.schema import FOREIGN_KEYS, LOAD_ORDER, PRIMARY_KEYS, RAW_TABLES
from transitlake.sources.store import SnapshotStore

from conftest import feed_dir
from rows import as_multiset


def enforced(tables):
    """Accepted rows and counts, one row at a time; a later key is refused."""
    accepted, counts = {}, {}
    for name in LOAD_ORDER:
        references = [(c, parent, key) for child, c, parent, key in FOREIGN_KEYS if child == name]
        known = {(parent, key): {r[key] for r in accepted[parent]} for _, parent, key in references}
        keys, names, kept, missing = set(), set(), [], 0
        for row in tables[name]:
            key = tuple(row[k] for k in PRIMARY_KEYS[name])
            agency = row.get("nome_consorcio")
            if any(row[c] is not None and row[c] not in known[parent, k] for c, parent, k in references):
                missing += 1
            elif None not in key and key not in keys and (agency is None or agency not in names):
                keys.add(key)
                names.add(agency)
                kept.append(row)
        accepted[name], counts[name] = kept, (len(kept), missing, len(tables[name]) - len(kept) - missing)
    return accepted, counts


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_enforced_load(spark, scratch, scale):
    net = Network.from_feed(spark, feed_dir(scale))
    built = {name: [r.asDict() for r in df.collect()] for name, df in net.tables().items()}
    _, counts = enforced(built)
    store, quarantine = f"{scratch}/store", f"{scratch}/quarantine"
    found = jobs.load_enforced_snapshot(spark, feed_dir(scale), store, quarantine).collect()
    assert {r.table_name: tuple(r)[1:] for r in found} == counts
    kept = snapshot.stored_network(spark, store).tables()
    for name, keys in PRIMARY_KEYS.items():
        assert kept[name].count() == kept[name].select(*keys).distinct().dropna().count() == counts[name][0]
    refused = enforcement.refused_rows(spark, quarantine).groupBy("table_name", "reason").count().collect()
    assert {(r[0], r[1]): r[2] for r in refused} == {
        (name, reason): n for name, (_, *numbers) in counts.items()
        for reason, n in zip((enforcement.MISSING_REFERENCE, enforcement.KEY), numbers) if n}


def test_judging_stop_visits_shuffles_them_once(spark, monkeypatch):
    monkeypatch.setattr(ranges, "FEW_ROWS", 1000)  # several partitions even for a small feed
    net = Network.from_feed(spark, feed_dir("sf0.001"))
    accepted = {"viagem": net.viagem, "pontos_de_onibus": net.pontos_de_onibus}
    plan = enforcement._judged(net, "pontos_de_parada", accepted)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan


def test_agencies_are_accepted_in_order(spark):
    rows = [(1, "A"), (2, "A"), (2, "B"), (1, "C"), (3, "C"), (4, None), (5, None), (None, "D"), (6, "D"), (3, "E")]
    df = spark.createDataFrame([(*row, i) for i, row in enumerate(rows)],
                               "id_consorcio long, nome_consorcio string, _id long").repartition(3)
    assert sorted(r[0] for r in enforcement.first_of_each_agency(df).collect()) == [0, 2, 4, 5, 6, 8]
    assert enforcement.first_of_each_agency(df.limit(0)).isEmpty()


def test_clean_up_keeps_the_current_snapshot(spark, scratch, monkeypatch):
    root, feed = f"{scratch}/store", feed_dir("odd")
    sizes = {r[0]: r[1] for r in snapshot.load_feed_snapshot(spark, feed, root).collect()}
    store = SnapshotStore(spark, root)
    snapshot.write_tables(store, Network.from_feed(spark, feed), ["consorcio", "escala"])  # a load that stops
    snapshot.load_feed_snapshot(spark, feed, root)
    snapshot.append_feed_slice(spark, feed, root, "more")
    foreign = f"{root}/data/by-another-process/linha"
    store.read("linha").write.parquet(foreign)
    before = {name: as_multiset(df.collect()) for name, df in store.tables().items()}

    from transitlake.sources import store as store_module
    delete, deleted = store_module._delete_folder, []

    def stop_halfway(spark, path):
        if len(deleted) == 5:
            raise InterruptedError
        deleted.append(path)
        delete(spark, path)

    monkeypatch.setattr(store_module, "_delete_folder", stop_halfway)
    with pytest.raises(InterruptedError):
        store.clean_up()
    monkeypatch.undo()
    assert {name: as_multiset(df.collect()) for name, df in store.tables().items()} == before
    found = {r[0]: tuple(r)[1:] for r in snapshot.clean_up_snapshots(spark, root).collect()}
    assert found["tarifa_consorcio"] == (2 * sizes["tarifa_consorcio"], sizes["tarifa_consorcio"])
    assert {name: as_multiset(df.collect()) for name, df in store.tables().items()} == before
    assert os.path.isdir(foreign)
    assert len(os.listdir(f"{root}/data")) == 3  # the load, its slice and the other process
    again = snapshot.clean_up_snapshots(spark, root).collect()
    assert [(r.table_name, r.row_count, r.removed_rows) for r in again] == [(n, found[n][0], 0) for n in LOAD_ORDER]


def field(value):
    quoted = str(value).replace('"', '""')
    return "" if value is None else f'"{quoted}"' if isinstance(value, str) else quoted


def test_a_text_feed_may_hold_line_breaks(spark, scratch):
    # made-up names with quotes, commas and line breaks
    names = ['Norte\nSul', 'a "b", c', "  spaced ", "", "São\r\nJoão", "plain"]
    os.makedirs(f"{scratch}/text")
    os.makedirs(f"{scratch}/raw")
    for name, (member, _) in RAW_TABLES.items():
        table = pq.read_table(f"{feed_dir('sf0.001')}/{name}.parquet")
        if name == "agency":
            named = [names[i] if i < len(names) else f"more {i}" for i in range(len(table))]
            table = table.set_column(table.schema.get_field_index("agency_name"), "agency_name", pa.array(named))
        pq.write_table(table, f"{scratch}/raw/{name}.parquet")
        with open(f"{scratch}/text/{member}", "w", encoding="utf-8", newline="") as out:
            out.write(",".join(table.column_names) + "\n")
            for row in table.to_pylist():
                out.write(",".join(field(value) for value in row.values()) + "\n")
    found = jobs.dashboard_from_text_feed(spark, f"{scratch}/text", f"{scratch}/store").collect()
    expected = dashboard.headline_numbers(Network.from_feed(spark, f"{scratch}/raw")).collect()
    assert as_multiset(found) == as_multiset(expected)
    assert {r.nome_consorcio for r in SnapshotStore(spark, f"{scratch}/store").read("consorcio").collect()} == {
        r.nome_consorcio for r in Network.from_feed(spark, f"{scratch}/raw").consorcio.collect()}
