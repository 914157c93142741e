"""Integrity audits: the declared keys, references and types, as reports.

A snapshot load never stops on a constraint violation (exports repeat keys
and reference rows that do not exist); instead these jobs return the
violations.  Each audit groups the checked column first, so the shuffle
carries one row per distinct value, and a hot value is combined map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.money import is_plain_price
from transitlake.functions.times import is_service_time
from transitlake.plans.network import Network
from transitlake.schema import (DECIMAL_CHECKED, FOREIGN_KEYS, LENGTH_CHECKED,
                                MAX_TEXT_LENGTH, PRIMARY_KEYS, RAW_ORIGINS, RAW_TYPES,
                                TIME_CHECKED)
from transitlake.session import stored_table
from transitlake.sources.feed import Feed

AUDITS = ["audit_primary_keys", "audit_unique_agency_names", "audit_foreign_keys", "audit_types"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_has_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def primary_key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values on more than one row, and key values with a null part."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where((F.col("occurrences") > 1) | _key_has_null(keys))


def audit_primary_keys(net: Network) -> DataFrame:
    """Repeated or null declared keys of the eight tables."""
    frames = []
    for table, keys in PRIMARY_KEYS.items():
        bad = primary_key_violations(net.table(table), keys)
        frames.append(bad.select(
            F.lit(table).alias("table_name"),
            F.col(keys[0]).cast("string").alias("key_1"),
            (F.col(keys[1]).cast("string") if len(keys) > 1
             else F.lit(None).cast("string")).alias("key_2"),
            F.col("occurrences").cast("bigint").alias("occurrences")))
    return _union(frames)


def audit_unique_agency_names(net: Network) -> DataFrame:
    """Operator names used by two or more operator rows (null names may repeat)."""
    names = net.consorcio.where(F.col("nome_consorcio").isNotNull())
    return names.groupBy("nome_consorcio").agg(F.count(F.lit(1)).alias("occurrences")) \
        .where(F.col("occurrences") > 1) \
        .select("nome_consorcio", F.col("occurrences").cast("bigint").alias("occurrences"))


def missing_references(child: DataFrame, child_col: str, parent: DataFrame,
                       parent_col: str) -> DataFrame:
    """Non-null child values equal to no parent value, with their row counts."""
    values = child.where(F.col(child_col).isNotNull()).groupBy(child_col) \
        .agg(F.count(F.lit(1)).alias("occurrences"))
    keys = parent.select(F.col(parent_col).alias("_parent")).where(
        F.col("_parent").isNotNull()).distinct()
    return values.join(keys, values[child_col] == keys["_parent"], "left_anti")


def _dangling_references(net: Network, child: str, child_col: str, parent: str, parent_col: str) -> DataFrame:
    """:func:`missing_references` between two tables of the network.

    The rows that trips and stop visits are built from tell the missing values.
    These are stored, so that only the rows that hold one are joined to their
    windows or reduced to first visits, in order to be counted."""
    parents = net.trip_rows() if parent == "viagem" else net.table(parent)
    if child not in ("viagem", "pontos_de_parada"):
        return missing_references(net.table(child), child_col, parents, parent_col)
    rows = net.trip_rows() if child == "viagem" else net.visit_pairs()
    # stored first, as the search for missing ones could else be moved to where every row is shuffled
    used = stored_table(rows.select(child_col).distinct())
    values = stored_table(missing_references(used, child_col, parents, parent_col).select(
        F.col(child_col).alias("_missing")))

    def dangling(rows: DataFrame) -> DataFrame:
        return rows.join(values, rows[child_col] == values["_missing"], "left_semi")

    found = net.trips_where(dangling) if child == "viagem" else dangling(net.table(child))
    return found.groupBy(child_col).agg(F.count(F.lit(1)).alias("occurrences"))


def audit_foreign_keys(net: Network) -> DataFrame:
    """References between the eight tables that point at nothing."""
    frames = []
    for child, child_col, parent, parent_col in FOREIGN_KEYS:
        missing = _dangling_references(net, child, child_col, parent, parent_col)
        frames.append(missing.select(
            F.lit(f"{child}.{child_col}").alias("child"),
            F.col(child_col).cast("string").alias("missing_value"),
            F.col("occurrences").cast("bigint").alias("occurrences")))
    return _union(frames)


def _type_checks() -> dict[str, list[tuple[str, Column]]]:
    """Per raw table: (column, is-bad condition) for every checked column."""
    checks: dict[str, list[tuple[str, Column]]] = {}
    for table, col in LENGTH_CHECKED:
        checks.setdefault(table, []).append(
            (col, F.col(col).isNotNull() & (F.length(F.col(col)) > MAX_TEXT_LENGTH)))
    for table, col in DECIMAL_CHECKED:
        checks.setdefault(table, []).append(
            (col, F.col(col).isNotNull() & ~F.coalesce(is_plain_price(col), F.lit(False))))
    for table, col in TIME_CHECKED:
        checks.setdefault(table, []).append(
            (col, F.col(col).isNotNull() & ~F.coalesce(is_service_time(col), F.lit(False))))
    return checks


def audit_types(feed: Feed) -> DataFrame:
    """Raw values that do not fit the declared types and lengths, zero counts
    included; one pass over each raw table."""
    frames = []
    for table, checks in _type_checks().items():
        raw = feed.raw(table).select(*sorted({c for c, _ in checks}))
        counts = raw.agg(*[F.count_if(bad).alias(col) for col, bad in checks])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.col(col).cast("bigint").alias("bad_values"))
            for col, _ in checks])).alias("c"))
        frames.append(stacked.select(F.lit(table).alias("table_name"), "c.column_name",
                                     "c.bad_values"))
    return _union(frames)


def _as_json(df: DataFrame) -> Column:
    return F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row")


def _rows_with(feed: Feed, columns: list[str], values: DataFrame) -> tuple[str, DataFrame]:
    """The raw table behind ``columns`` of a network table (written
    ``table.column``) and its rows that hold one of ``values``, null included."""
    origins = [RAW_ORIGINS[column] for column in columns]
    table = origins[0][0]
    raw = feed.raw(table)
    values = values.toDF(*[f"_value_{i}" for i in range(len(columns))])
    same = [raw[name].cast(RAW_TYPES.get(name, "string")).cast("string").eqNullSafe(values[f"_value_{i}"])
            for i, (_, name) in enumerate(origins)]
    return table, raw.join(values, reduce(lambda a, b: a & b, same), "left_semi")


def quarantine_rows(feed: Feed, primary_keys: DataFrame, agency_names: DataFrame,
                    foreign_keys: DataFrame) -> DataFrame:
    """The raw rows behind the audits' findings, whole and as JSON text, tagged
    with the audit and their raw table: rows that hold a repeated or null key,
    a repeated agency name, a dangling reference or an ill-typed value.

    The first three audits are given by their results, for example as written."""
    found = []
    for table, keys in PRIMARY_KEYS.items():
        bad = primary_keys.where(F.col("table_name") == table).select(*["key_1", "key_2"][:len(keys)])
        found.append(("audit_primary_keys", *_rows_with(feed, [f"{table}.{key}" for key in keys], bad)))
    found.append(("audit_unique_agency_names", *_rows_with(
        feed, ["consorcio.nome_consorcio"], agency_names.select("nome_consorcio"))))
    for child, child_col, _, _ in FOREIGN_KEYS:
        missing = foreign_keys.where(F.col("child") == f"{child}.{child_col}").select("missing_value")
        found.append(("audit_foreign_keys", *_rows_with(feed, [f"{child}.{child_col}"], missing)))
    for table, checks in _type_checks().items():
        any_bad = reduce(lambda a, b: a | b, [bad for _, bad in checks])
        found.append(("audit_types", table, feed.raw(table).where(any_bad)))
    return _union([rows.select(F.lit(audit).alias("audit"), F.lit(table).alias("table_name"), _as_json(rows))
                   for audit, table, rows in found])
