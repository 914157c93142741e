"""Mixing sources to target weights by pivotal rounding.

Every source gets a target number of words.  Dividing it by the source's size
gives each document a fractional number of copies.  Documents then meet in
pairs: words move from one to the other at random, without changing the sum
or any document's expected share, until one of the two is taken a whole
number of times; the other meets the next document.  Blocks of documents leave
one open document each, and these meet again in a reduction tree until a
source has a single one left.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.components import union_all
from transitlake.llm.tables import stored, whole_rows

BLOCK = 256
"""Documents that meet in one block of the reduction tree."""


def word_count(text: Column) -> Column:
    """Number of runs between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_repeats: int) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source with its total ``source_size``.  Sources
    in code-point order, null last, take the weights in turn and divide
    ``share`` of all words by them.  No target passes ``max_repeats`` times its
    source's size; what lies above is divided again among the others.  Adds
    ``place`` and ``target``.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    limits = (sizes.withColumn("place", place).withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats))))
    # sources reach their limit in the order of limit per weight; the level is
    # what one unit of weight gets once all full sources are set aside
    order = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    level = F.max("level").over(Window.partitionBy())
    return (limits.withColumn("level", (total - before) / onward)
            .withColumn("target", F.least("limit", level * F.col("weight")))
            .select("source", "place", "source_size", "target"))


def _chance(*columns: Column) -> Column:
    """A number from 0 to 1 that depends on the given values alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _meet(state: Column, other: Column) -> Column:
    """Move words between the open document and the next until one of them is settled."""
    held = state["held"]
    s, p, t, q = held["words"], held["part"], other["words"], other["part"]
    gain, loss = F.least(s * (1 - p), t * q), F.least(s * p, t * (1 - q))
    gains = _chance(held["doc_id"], held["hash"], other["doc_id"], other["hash"], s, t) * (gain + loss) < loss
    filled, emptied = s * (1 - p) <= t * q, s * p <= t * (1 - q)
    settled = F.when(gains, filled).otherwise(emptied)
    held_part = F.when(gains, F.when(filled, 1.0).otherwise(p + gain / s)).otherwise(
        F.when(emptied, 0.0).otherwise(p - loss / s))
    other_part = F.when(gains, F.when(filled, q - gain / t).otherwise(0.0)).otherwise(
        F.when(emptied, q + loss / t).otherwise(1.0))
    held, other = held.withField("part", held_part), other.withField("part", other_part)
    return F.struct(F.when(settled, other).otherwise(held).alias("held"),
                    F.array_append(state["done"], F.when(settled, held).otherwise(other)).alias("done"))


def _row_key() -> list[Column]:
    """What tells rows apart; those that agree in all of it are repeats of one document."""
    return [F.col("doc_id").cast("long"), F.col("source"), word_count(F.col("text")).alias("size"),
            F.xxhash64("text").alias("hash")]


def _decisions(docs: DataFrame, weights: tuple[int, ...], share: float, max_repeats: int) -> DataFrame:
    """How often the mix takes each document and its repeats.

    Of the ``rows`` equal rows, the first ``more`` are taken ``whole`` + 1
    times and the others ``whole`` times."""
    sized = stored(docs.select(*_row_key()))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, share, max_repeats))

    units = (sized.groupBy("source", "doc_id", "size", "hash").agg(F.count("*").alias("rows"))
             .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("each", F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)))
             .withColumn("due", (F.col("each") - F.floor("each")) * F.col("rows"))
             # only a single row is left to chance, whatever the number of repeats
             .select("place", "doc_id", "size", "hash", "rows", F.floor("each").alias("whole"),
                     F.floor("due").alias("more"), (F.col("due") - F.floor("due")).alias("part"),
                     F.col("size").cast("double").alias("words")))
    units = stored(units)
    # nothing to balance: whole shares, and documents without words
    plain = units.where("part = 0 OR words = 0").withColumn(
        "part", (_chance(F.col("doc_id"), F.col("hash"), F.col("place")) < F.col("part")).cast("double"))
    unit = F.struct((-F.col("words")).alias("order"), "doc_id", "size", "hash", "rows", "whole", "more", "words", "part")
    current = units.where("part > 0 AND words > 0").select("place", unit.alias("unit"))
    counts = current.groupBy("place").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    current = current.join(counts, "place")
    blocks = counts.agg(F.max("blocks")).first()[0] or 0

    done = [plain.select("place", "doc_id", "size", "hash", "rows", "whole", "more", "part")]
    while blocks:
        block = F.pmod(F.xxhash64("unit.doc_id", "unit.size", "unit.hash"), F.col("blocks"))
        gathered = current.groupBy("place", "blocks", block.alias("block")).agg(
            F.sort_array(F.collect_list("unit")).alias("units"))
        units_type = gathered.schema["units"].dataType
        start = F.struct(F.get("units", F.lit(0)).alias("held"), F.array().cast(units_type).alias("done"))
        met = F.aggregate(F.slice("units", 2, F.greatest(F.size("units") - 1, F.lit(0))), start, _meet)
        met = stored(gathered.select("place", "blocks", met.alias("met")))
        done.append(met.select("place", F.inline("met.done")).select(*done[0].columns))
        current = met.select("place", F.ceil(F.col("blocks") / BLOCK).alias("blocks"), F.col("met.held").alias("unit"))
        if blocks == 1:
            last = current.select("place", "unit.*")
            done.append(last.withColumn("part", (_chance(F.col("doc_id"), F.col("hash"), F.col("words")) < F.col("part")).cast("double"))
                        .select(*done[0].columns))
        blocks = ceil(blocks / BLOCK) if blocks > 1 else 0
    return union_all(done).withColumn("more", F.col("more") + F.col("part").cast("long")).join(targets, "place")


def _copies(row: str) -> Column:
    """Copies of the row with this number, from 1, among its repeats."""
    return (F.col("whole") + (F.col(row) <= F.col("more")).cast("int")).cast("int")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                max_repeats: int = 2) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs`` has doc_id, source and text.  Returns one row per input row:
    doc_id, source, size (words; 0 for null text), source_size, target (words
    to take from its source) and copies, 0 to ``max_repeats``.  Expected copies
    are target / source_size for every document of a source, and a source's
    taken words miss its target by less than one document.  Decisions depend
    only on the rows, so a rerun repeats them.
    """
    each = _decisions(docs, weights, share, max_repeats).withColumn(
        "_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
    return each.select("doc_id", "source", "size", "source_size", "target", _copies("_row").alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                    max_repeats: int = 2) -> DataFrame:
    """The mix itself: every document, with all its columns, as often as it is taken."""
    key = ["doc_id", "source", "size", "hash"]
    mix = stored(_decisions(docs, weights, share, max_repeats).select(*key, "rows", "whole", "more"))
    rows = whole_rows(docs, *_row_key())

    def taken(rows: DataFrame, mix: DataFrame, copies: Column) -> DataFrame:
        same = [F.col(f"each.{name}").eqNullSafe(F.col(f"mix.{name}")) for name in key]
        found = rows.alias("each").join(mix.alias("mix"), same).withColumn("_copies", copies).where("_copies > 0")
        return found.select("_doc", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_doc.*")

    split = mix.where("more > 0 AND more < rows")
    alike = taken(rows, mix.where("(more = 0 OR more = rows) AND whole + more > 0"), _copies("rows"))
    if split.isEmpty():
        return alike
    # only repeats that are not all taken equally often need numbers
    numbered = rows.withColumn("row", F.row_number().over(Window.partitionBy(*key).orderBy("hash")))
    return alike.unionByName(taken(numbered, split, _copies("row")))


def mixed_words(spark, sf_dir: str) -> DataFrame:
    """Words that the mix takes from each row of the ``documents`` table."""
    mix = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
