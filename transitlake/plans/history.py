"""A dated history of the network, so that any past day can be read back.

Each release of a feed is in force from its date until the next one.  The history
holds every distinct row of the eight network tables once for each unbroken run
of releases that contain it, with ``valido_de``, the date of the run's first
release, and ``valido_ate``, the date of the first release without the row (null
while it is in force).  A row that returns starts a new run.

Rows in force and rows that ended are stored apart: a release replaces the
first and adds to the second, so it is compared with the rows in force alone and
neither earlier releases nor ended rows are read again.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.operators.ranges import dealt_by_range
from transitlake.plans.network import Network
from transitlake.plans.snapshot import SORT_KEYS
from transitlake.schema import LOAD_ORDER, NETWORK_SCHEMAS
from transitlake.sources.feed import POSITION
from transitlake.sources.store import SnapshotStore

PERIOD = [T.StructField("valido_de", T.DateType()), T.StructField("valido_ate", T.DateType())]


def _in_force(table: str) -> str:
    return f"{table}_em_vigor"


def _ended(table: str) -> str:
    return f"{table}_encerrado"


HISTORY_SCHEMAS = {part(table): T.StructType([*schema.fields, *PERIOD])
                   for table, schema in NETWORK_SCHEMAS.items() for part in (_in_force, _ended)}


def _store(spark: SparkSession, history_root: str) -> SnapshotStore:
    return SnapshotStore(spark, history_root, HISTORY_SCHEMAS)


def _with_stored(net: Network, table: str, stored: DataFrame) -> DataFrame:
    """The rows of a release and those in force; rows of the release carry no date
    yet, which tells them from stored ones.

    Tables that are stored in order are dealt out by it here, once for all later steps.
    Stop times are so before they are reduced to first visits, as they are the largest table."""
    fields, keys = NETWORK_SCHEMAS[table].fields, SORT_KEYS.get(table)
    stop_times = net.stop_times() if table == "pontos_de_parada" else None
    if stop_times is None:
        release = net.table(table).select(*[F.col(f.name).cast(f.dataType) for f in fields])
        both = stored.unionByName(release.withColumn("valido_de", F.lit(None).cast("date")))
        return both.repartitionByRange(*keys) if keys else both
    visits = stop_times.select(F.col("trip_id").alias("fk_id_viagem"), F.col("stop_id").alias("fk_id_ponto"),
                               F.col("stop_sequence").cast("int").alias("sequencia"), POSITION)
    both = stored.withColumn("_stored", F.struct("sequencia")).unionByName(visits, allowMissingColumns=True)
    first = F.min_by("sequencia", POSITION)
    return dealt_by_range(both, *keys).groupBy(*keys, "_stored", "valido_de").agg(first.alias("_first")).select(
        *keys, F.when(F.col("_stored").isNull(), F.col("_first")).otherwise(F.col("_stored.sequencia"))
        .alias("sequencia"), "valido_de")


def add_release(spark: SparkSession, net: Network, history_root: str, since: str) -> None:
    """Add the network of a release in force from ``since`` (``YYYY-MM-DD``).

    Releases are added in order of their dates; one that is already part of the
    history changes nothing, so a stopped job can run again."""
    since = datetime.date.fromisoformat(since).isoformat()
    store = _store(spark, history_root)
    current = store.manifest()
    releases = list(next(iter(current.values()))["slices"]) if current else []
    if since in releases:
        return
    if releases and since < max(releases):
        raise ValueError(f"a release of {max(releases)} is already part of the history")
    start = F.lit(since).cast("date")
    run = store.begin()
    entries = {name: (list(row["paths"]), row["row_count"]) for name, row in current.items()}
    for table in LOAD_ORDER:
        columns = NETWORK_SCHEMAS[table].names
        in_force, ended = _in_force(table), _ended(table)
        stored = store.read_or_empty(in_force).select(*columns, "valido_de")
        rows = _with_stored(net, table, stored).groupBy(*columns).agg(
            F.min("valido_de").alias("valido_de"), F.bool_or(F.col("valido_de").isNull()).alias("_released"))
        written = run.write_parts(rows.select(
            *columns, F.coalesce("valido_de", start).alias("valido_de"),
            F.when(~F.col("_released"), start).alias("valido_ate"),
            F.when(F.col("_released"), in_force).otherwise(ended).alias("parte")),
            "parte", [in_force, ended], SORT_KEYS.get(table))
        entries[in_force] = written[in_force]
        paths, total = entries.get(ended, ([], 0))
        entries[ended] = (paths + written[ended][0], total + written[ended][1])
    store.commit(run, entries, [*releases, since])


def dated_tables(spark: SparkSession, history_root: str) -> dict[str, DataFrame]:
    """Every table with all its dated rows."""
    parts = _store(spark, history_root).tables()
    return {table: parts[_in_force(table)].unionByName(parts[_ended(table)]) for table in LOAD_ORDER}


def network_on(spark: SparkSession, history_root: str, day: str) -> Network:
    """The network in force on a day, for any report; empty before the first release."""
    date = F.lit(datetime.date.fromisoformat(day))
    valid = (F.col("valido_de") <= date) & (F.col("valido_ate").isNull() | (F.col("valido_ate") > date))
    return Network.from_tables(spark, {
        table: rows.where(valid).drop("valido_de", "valido_ate")
        for table, rows in dated_tables(spark, history_root).items()})


def history_periods(spark: SparkSession, history_root: str) -> DataFrame:
    """Number of rows per table and period: table_name, valido_de, valido_ate, row_count."""
    return reduce(DataFrame.unionByName, [
        rows.groupBy("valido_de", "valido_ate").agg(F.count("*").alias("row_count"))
        .select(F.lit(table).alias("table_name"), "valido_de", "valido_ate", "row_count")
        for table, rows in dated_tables(spark, history_root).items()])
