"""Connected components and block-wise work inside large groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph by alternating large-star and small-star.

    ``edges`` has long columns ``a`` and ``b``.  Returns (node, component) for
    every node with an edge to another node, where component is the smallest
    node reachable.  Large-star links each node's larger neighbours to its
    smallest neighbour, small-star links the smaller ones; both keep the
    components and flatten them to stars within a few rounds.  Smallest
    neighbours are found by a combinable aggregate and joined back, so a node
    with very many edges is split like any skewed join key.
    """
    current = stored(_tidy(edges))
    state = _state(current)
    while state[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(_tidy(large))
        # large's edges point from the larger node a to the smaller node b
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
        current = stored(_tidy(small))
        previous, state = state, _state(current)
        if state == previous:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _tidy(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return (edges.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _state(edges: DataFrame) -> tuple:
    """A count and checksum of the edges: unchanged once the stars are final."""
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), total).first())


def paired_blocks(members: DataFrame, group: str, key: str, blocks: Column) -> DataFrame:
    """Deal each group's rows into ``blocks`` blocks and meet every two blocks once.

    Adds ``block``, and ``first`` and ``second``, the two blocks that meet; a
    row appears once for each block of its group.  Grouping by (group, first,
    second) then lets bounded tasks see every pair of rows of a group of any
    size together.
    """
    dealt = members.withColumn("_blocks", blocks.cast("int")).withColumn(
        "block", F.pmod(F.xxhash64(key), F.col("_blocks")).cast("int"))
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return (met.withColumn("first", F.least("block", "_other"))
            .withColumn("second", F.greatest("block", "_other")).drop("_blocks", "_other"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
