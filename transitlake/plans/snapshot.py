"""Loading network snapshots into the store.

* :func:`load_feed_snapshot` — full refresh: build the eight tables from a raw
  feed and publish them as the new current snapshot, parents before children.
* :func:`append_feed_slice` — add one slice of a feed to the current snapshot
  without reloading what is already stored.
* :func:`clean_up_snapshots` — free the storage that earlier loads still take up.
* :func:`run_sql` — run a user's parameterised SQL over the stored tables.

A load that stops part way publishes nothing (see
:mod:`transitlake.sources.store`), so rerunning it from the beginning leaves
exactly the tables a clean load writes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from transitlake.plans.network import Network
from transitlake.schema import LOAD_ORDER
from transitlake.sources.store import RESULT_SCHEMA, SnapshotStore

# Written once per store: the operator and calendar tables are shared by all slices.
SHARED_TABLES = ["consorcio", "escala"]
# Each file of the large tables holds one range of trips or lines, so that
# lookups by them skip the other files.  The further columns split a hot key.
SORT_KEYS = {"pontos_de_parada": ["fk_id_viagem", "fk_id_ponto"],
             "viagem": ["fk_id_linha", "id_viagem", "hora_inicio"]}


def write_tables(store: SnapshotStore, net: Network, tables: list[str]):
    """Write ``tables`` of ``net`` into a new (uncommitted) run, in load order."""
    run = store.begin()
    written = {}
    for name in [t for t in LOAD_ORDER if t in tables]:
        written[name] = run.write(name, net.table_to_store(name), SORT_KEYS.get(name))
    return run, written


def load_network(spark: SparkSession, net: Network, store_root: str) -> DataFrame:
    """Replace the store's current snapshot with the eight tables of ``net``.

    Returns one row per written table: table_name and row_count."""
    store = SnapshotStore(spark, store_root)
    run, written = write_tables(store, net, LOAD_ORDER)
    entries = {name: ([path], count) for name, (path, count) in written.items()}
    store.commit(run, entries, slices=[])
    return spark.createDataFrame([(n, entries[n][1]) for n in LOAD_ORDER], RESULT_SCHEMA)


def load_feed_snapshot(spark: SparkSession, feed_dir: str, store_root: str,
                       fmt: str = "parquet", multiline: bool = False) -> DataFrame:
    """Full refresh from a raw feed folder into the store at ``store_root``."""
    return load_network(spark, Network.from_feed(spark, feed_dir, fmt, multiline=multiline), store_root)


def append_feed_slice(spark: SparkSession, slice_dir: str, store_root: str, slice_id: str,
                      fmt: str = "parquet") -> DataFrame:
    """Append one feed slice to the current snapshot.

    A slice's rows refer only to its own rows, the shared operator and calendar
    tables and the hub stop, so building it alone and appending gives the
    same tables as one load of all slices together.  Operators and calendars
    are shared: they are written once, by the first slice that carries them.  A slice id already appended is
    refused: nothing is written and no rows are returned.  Otherwise returns
    one row per changed table (one that received rows) with its stored total
    after the append.
    """
    store = SnapshotStore(spark, store_root)
    current = store.manifest()
    slices = list(next(iter(current.values()))["slices"]) if current else []
    if slice_id in slices:
        return spark.createDataFrame([], RESULT_SCHEMA)
    shared_missing = [t for t in SHARED_TABLES if t not in current or not current[t]["row_count"]]
    tables = [t for t in LOAD_ORDER if t not in SHARED_TABLES or t in shared_missing]
    run, written = write_tables(store, Network.from_feed(spark, slice_dir, fmt), tables)
    entries = {name: (list(row["paths"]), row["row_count"]) for name, row in current.items()}
    changed = []
    for name, (path, count) in written.items():
        paths, total = entries.get(name, ([], 0))
        if name in SHARED_TABLES:
            if count or name not in entries:
                entries[name] = ([path], count)
        elif count or name not in entries:
            entries[name] = (paths + [path], total + count)
        if count:
            changed.append(name)
    store.commit(run, entries, slices + [slice_id])
    return spark.createDataFrame([(n, entries[n][1]) for n in LOAD_ORDER if n in changed],
                                 RESULT_SCHEMA)


def append_rows(store: SnapshotStore, table: str, new_rows: Callable[[DataFrame], DataFrame], slice_id: str) -> None:
    """Append the rows that ``new_rows`` makes of one stored table to that table,
    unless a slice of this name is already part of the snapshot."""
    current = store.manifest()
    slices = list(next(iter(current.values()))["slices"]) if current else []
    if slice_id in slices:
        return
    run = store.begin()
    entries = {name: (list(row["paths"]), row["row_count"]) for name, row in current.items()}
    path, count = run.write(table, new_rows(store.read_or_empty(table)), SORT_KEYS.get(table))
    paths, total = entries.get(table, ([], 0))
    entries[table] = (paths + [path], total + count)
    store.commit(run, entries, slices + [slice_id])


def clean_up_snapshots(spark: SparkSession, store_root: str) -> DataFrame:
    """Delete what this process stored and the current snapshot does not use.

    Returns one row per table: table_name, row_count (rows of the current
    snapshot, read afterwards) and removed_rows."""
    store = SnapshotStore(spark, store_root)
    removed = store.clean_up()
    return spark.createDataFrame([(name, df.count(), removed[name]) for name, df in store.tables().items()],
                                 "table_name string, row_count bigint, removed_rows bigint")


def stored_network(spark: SparkSession, store_root: str) -> Network:
    """The current snapshot of the store as a :class:`Network`."""
    return Network.from_tables(spark, SnapshotStore(spark, store_root).tables())


def run_sql(spark: SparkSession, store_root: str, statement: str,
            args: dict | None = None) -> DataFrame:
    """Run a parameterised SQL statement over the current snapshot, whose
    eight tables are registered as temporary views under their own names.

    Parameters are bound by Spark (``:name`` markers), never pasted into the
    text."""
    for name, df in SnapshotStore(spark, store_root).tables().items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=args or {})
