"""What a new release of a feed adds to the network, removes from it and changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.ranges import dealt_by_range

COMPARED = {"linha": "id_linha", "viagem": "id_viagem", "pontos_de_onibus": "id_ponto"}
"""Compared tables and the id that their rows are matched by."""

EARLIER, LATER = 1, 2


def changed_ids(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """Ids whose sets of distinct rows differ, with added, removed or changed.

    Equal rows of both releases fall together in one aggregate over all columns
    (null equal to null), which notes the releases that have them; a second one
    per id then sees whether any row is missing on a side.  Neither order nor
    repeats matter, and no row is joined with another.  Both aggregates run where
    the rows are dealt to, a bounded number in each task."""
    sides = earlier.withColumn("_side", F.lit(EARLIER)).unionByName(later.withColumn("_side", F.lit(LATER)))
    rows = dealt_by_range(sides, key).groupBy(*earlier.columns).agg(F.bit_or("_side").alias("_sides"))
    ids = rows.groupBy(F.col(key).alias("id")).agg(
        F.bit_or("_sides").alias("_any"), F.bit_and("_sides").alias("_every"))
    both = EARLIER | LATER
    return ids.where(F.col("_every") != both).select("id", F.when(F.col("_any") == LATER, "added").when(
        F.col("_any") == EARLIER, "removed").otherwise("changed").alias("change"))


def compare_releases(earlier: dict[str, DataFrame], later: dict[str, DataFrame]) -> DataFrame:
    """Lines, trips and stops that differ between two releases of the network.

    Both hold at least the tables in ``COMPARED``.  Returns table_name, id and
    change; ids with the same rows in both are left out."""
    return reduce(DataFrame.unionByName, [
        changed_ids(earlier[table], later[table], key).select(F.lit(table).alias("table_name"), "id", "change")
        for table, key in COMPARED.items()])
