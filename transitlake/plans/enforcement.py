"""Loading a snapshot with the declared keys and references in force.

Tables are offered parents first.  A row is refused when it references a row
that was not accepted, so refusals reach everything that hangs on them, and
else when its key is incomplete or taken.  Accepted rows become the current
snapshot; refused rows go to a quarantine with their table and reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.plans.network import Network, build_agencies
from transitlake.plans.snapshot import SORT_KEYS
from transitlake.schema import FOREIGN_KEYS, LOAD_ORDER, NETWORK_SCHEMAS, PRIMARY_KEYS
from transitlake.session import stored_table
from transitlake.sources.feed import POSITION
from transitlake.sources.store import SnapshotStore

MISSING_REFERENCE, KEY = "missing reference", "key"
RESULT_SCHEMA = "table_name string, accepted_rows bigint, missing_reference_rows bigint, key_rows bigint"


def _unknown(net: Network, table: str, column: str, known: DataFrame) -> DataFrame:
    """The distinct values of a reference that name no accepted row.

    They are few unless the feed is broken, so they are found and stored first:
    joining them then moves no row of the table."""
    if table == "pontos_de_parada":
        rows = net.visit_pairs()
    else:
        rows = net.trip_rows() if table == "viagem" else net.table(table)
    named = rows.select(F.col(column).alias("_unknown")).where("_unknown IS NOT NULL").distinct()
    return stored_table(named.join(known, named["_unknown"] == known[known.columns[0]], "left_anti"))


def _with_missing(net: Network, rows: DataFrame, table: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``_missing``: whether a reference that is not null names no accepted row."""
    missing = F.lit(False)
    for number, (child, column, parent, key) in enumerate(FOREIGN_KEYS):
        if child == table:
            unknown = _unknown(net, table, column, accepted[parent].select(key)).toDF(f"_unknown_{number}")
            rows = rows.join(unknown, rows[column] == unknown[f"_unknown_{number}"], "left")
            missing = missing | F.col(f"_unknown_{number}").isNotNull()
    return rows.withColumn("_missing", missing)


def _judged_agencies(net: Network) -> DataFrame:
    """The operators with ``_missing`` and ``_first``, whether they are accepted in the feed's row order."""
    rows = stored_table(build_agencies(net.feed.table("agency", position=True)).withColumnRenamed(POSITION, "_id"))
    first = first_of_each_agency(rows).withColumn("_first", F.lit(True))
    return rows.join(first, "_id", "left").withColumns(
        {"_missing": F.lit(False), "_first": F.coalesce("_first", F.lit(False))})


def _judged(net: Network, table: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """The built rows of a table with ``_missing`` and ``_first``, whether they are the first of a complete key."""
    keys, order = PRIMARY_KEYS[table], SORT_KEYS.get(table)
    rows = _with_missing(net, net.table_to_store(table), table, accepted)
    complete = reduce(Column.__and__, [F.col(key).isNotNull() for key in keys])
    number = F.row_number().over(Window.partitionBy(*keys, "_missing").orderBy(*keys))
    judged = rows.withColumn("_first", complete & (number == 1))
    # stop visits are dealt out by their key already
    return judged.repartitionByRange(*order) if order and order != keys else judged


def first_of_each_agency(rows: DataFrame) -> DataFrame:
    """The ``_id`` of the operators accepted when they are offered in order, each
    if no operator accepted before it has its id or its name (null names never clash).

    A round accepts every row that comes first for both its id and its name and
    refuses the rows that clash with it; those left decide among themselves."""
    left = rows.where("id_consorcio IS NOT NULL").select("id_consorcio", "nome_consorcio", "_id")
    accepted = []
    while not accepted or not left.isEmpty():
        of_id = left.groupBy("id_consorcio").agg(F.min("_id").alias("_first_id"))
        of_name = left.groupBy("nome_consorcio").agg(F.min("_id").alias("_first_name"))
        ranked = left.join(of_id, "id_consorcio").join(of_name, "nome_consorcio", "left")
        accepted.append(stored_table(ranked.where(
            (F.col("_id") == F.col("_first_id"))
            & (F.col("nome_consorcio").isNull() | (F.col("_id") == F.col("_first_name")))).select(*left.columns)))
        left = stored_table(left.join(accepted[-1], "id_consorcio", "left_anti")
                            .join(accepted[-1], "nome_consorcio", "left_anti"))
    return reduce(DataFrame.unionByName, accepted).select("_id")


def _rows(spark: SparkSession, table: str, paths: list[str]) -> DataFrame:
    schema = NETWORK_SCHEMAS[table]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def load_enforced_snapshot(spark: SparkSession, net: Network, store_root: str, quarantine_dir: str) -> DataFrame:
    """Load the network of a feed into the store, refusing rows that break a key or reference.

    Refused rows are written to ``quarantine_dir`` (see :func:`refused_rows`).
    Returns one row per table with the numbers of accepted rows, rows with a
    missing reference and rows refused for their key."""
    store = SnapshotStore(spark, store_root)
    run, entries, accepted, counts = store.begin(), {}, {}, []
    for table in LOAD_ORDER:
        judged = _judged_agencies(net) if table == "consorcio" else _judged(net, table, accepted)
        schema, orphans, clashes = NETWORK_SCHEMAS[table], f"{table}_sem_referencia", f"{table}_sem_chave"
        parts = run.write_parts(judged.select(
            *[F.col(f.name).cast(f.dataType) for f in schema.fields],
            F.when(F.col("_missing"), orphans).when(F.col("_first"), table).otherwise(clashes).alias("parte")),
            "parte", [table, orphans, clashes], SORT_KEYS.get(table))
        entries[table] = parts[table]
        accepted[table] = _rows(spark, table, parts[table][0])
        reduce(DataFrame.unionByName, [
            _rows(spark, table, parts[part][0]).select(
                F.lit(table).alias("table_name"), F.lit(reason).alias("reason"),
                F.to_json(F.struct(*schema.names), {"ignoreNullFields": "false"}).alias("row"))
            for part, reason in [(orphans, MISSING_REFERENCE), (clashes, KEY)]
        ]).write.mode("errorifexists").parquet(f"{quarantine_dir.rstrip('/')}/{table}")
        for part in (orphans, clashes):
            if parts[part][1]:
                run.discard(part)
        counts.append((table, *[parts[part][1] for part in (table, orphans, clashes)]))
    store.commit(run, entries, slices=[])
    return spark.createDataFrame(counts, RESULT_SCHEMA)


def refused_rows(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The refused rows of a load: table_name, reason and the row as JSON text."""
    return spark.read.parquet(*[f"{quarantine_dir.rstrip('/')}/{table}" for table in LOAD_ORDER])
