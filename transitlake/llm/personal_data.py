"""Personal data in texts, found by shape and by bootstrapped context.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their shape.  They then seed a search by context: the field labels they follow
("contact:", "client_ref=") and the one to three words before or after them
("call me on _", "_ is my login") become lexical patterns, patterns and the
values they go with form a graph, and both sides are scored in turn.  Values in
patterns that reliably go with personal data are reported too, even where their
own shape gives nothing away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.tables import stored, whole_rows

KINDS = ("email", "ip", "card", "phone")
CONTEXT = "context"
"""Kind of the spans found by context alone."""

# The quantifiers are possessive and starts are anchored, so that no text makes
# the search backtrack; \G lets a match begin right behind the last one.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
FIELD = r"(?<![\p{L}_-])\p{L}[\p{L}_-]{1,39}+\x20?[:=#]\x20?[\"']?[^\s\"',;]++"
# What may be an identifier in prose: a number or a word with digits or inner signs.
IDENTIFIER = (r"(?<![\p{L}\p{N}_])(?=[\p{L}_-]*+[0-9]|\p{L}++[._@][\p{L}\p{N}])"
              r"[\p{L}\p{N}][\p{L}\p{N}_@%+/-]*+(?:\.[\p{L}\p{N}_@%+/-]++)*+")
SEED = "\ue000"
"""Stands for each character of a known value, so that contexts are searched in texts
of the same length in which no such value can be mistaken for words."""

UNIT = f"{SEED}++|{IDENTIFIER}"
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|(?<=0))"

ROUNDS = 3
_BLOCK = 1024
MIN_SEEDS = 3
MIN_CONFIDENCE = 0.6
MIN_DEVIATIONS = 5
"""How far the words around personal data must stand out from those around any identifier."""

CONTEXT_WORDS, CONTEXT_CHARS = 3, 80
MIN_LENGTH = 4
"""Shorter identifiers are not looked at in prose."""

_STEP = 64


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine, zero: Column) -> Column:
    """For each value, all values before it combined.

    A value goes through those of its own block of 64 only; what lies before the
    block is combined once per block, so that long arrays stay fast."""
    def total(part: Column) -> Column:
        return F.aggregate(part, zero, combine)

    def inside(v: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / _STEP).cast("int")),
                             lambda b: total(F.slice(v, b * _STEP + 1, F.lit(_STEP))))
        before = bound(blocks, lambda t: F.transform(t, lambda _, b: total(F.slice(t, F.lit(1), b))))
        return bound(before, lambda t: F.transform(v, lambda _, i: combine(
            F.get(t, F.floor(i / _STEP).cast("int")), total(F.slice(v, i - i % _STEP + 1, i % _STEP)))))

    return bound(values, inside)


def matches(text: Column, pattern: str) -> Column:
    """All matches, left to right, with start and end in code points (end exclusive)
    and the text between them and their neighbours."""
    kind = "array<struct<start:int,end:int,value:string,before:string,after:string>>"

    def placed(found: Column, gaps: Column) -> Column:
        lengths = F.transform(found, lambda value, i: F.length(F.get(gaps, i)) + F.length(value))
        return bound(running(lengths, lambda a, b: a + b, F.lit(0)), lambda before: F.transform(found, lambda value, i: F.struct(
            (F.get(before, i) + F.length(F.get(gaps, i))).alias("start"),
            (F.get(before, i) + F.length(F.get(gaps, i)) + F.length(value)).alias("end"), value.alias("value"),
            F.get(gaps, i).alias("before"), F.get(gaps, i + 1).alias("after"))))

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, bound(F.split(text, pattern, -1), lambda gaps: placed(found, gaps))).otherwise(F.array()).cast(kind))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(places, F.lit(0), lambda a, b: a + b) % 10 == 0


def shaped_spans(text: Column) -> Column:
    """Spans (start, kind as its place in KINDS, end) found by shape, in order."""
    checks = (
        (EMAIL, text.contains("@"), lambda v: F.lit(True)),
        (IP, text.contains("."), lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        (CARD, F.lit(True), lambda v: F.length(_digits(v)).between(14, 19) & passes_luhn(_digits(v))),
        (PHONE, text.contains("+"), lambda v: F.length(_digits(v)).between(10, 15)),
    )

    def spans(place: int, pattern: str, possible: Column, right) -> Column:
        found = matches(F.when(possible, text).otherwise(""), pattern)
        return F.transform(F.filter(found, lambda m: right(m["value"])), lambda m: F.struct(
            m["start"].alias("start"), F.lit(place).alias("kind"), m["end"].alias("end")))

    return F.sort_array(F.concat(*(spans(place, *check) for place, check in enumerate(checks))))


def ends_before(spans: Column) -> Column:
    """For each of some spans in order, the furthest end of those before it."""
    return running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b), F.lit(0))


def without_overlaps(spans: Column) -> Column:
    """Spans in order without those that begin inside an earlier one."""
    return bound(spans, lambda s: bound(ends_before(s), lambda ends: F.filter(s, lambda x, i: x["start"] >= F.get(ends, i))))


def in_blocks(text: Column) -> Column:
    """A text as an array of equally long parts, for :func:`cut`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))


def cut(blocks: Column, start: Column, end: Column) -> Column:
    """The text from start to end, put together from the blocks it lies in."""
    first = F.floor(start / _BLOCK).cast("int")
    parts = F.slice(blocks, first + 1, F.floor(end / _BLOCK).cast("int") - first + 1)
    return F.substring(F.array_join(parts, ""), start % _BLOCK + 1, end - start)


def replaced(text: Column, spans: Column, replacement) -> Column:
    """A text with each span replaced; one that begins inside an earlier one only takes its text away."""
    def joined(blocks: Column, ends: Column) -> Column:
        pieces = F.transform(spans, lambda s, i: F.when(s["start"] < F.get(ends, i), "").otherwise(
            F.concat(cut(blocks, F.get(ends, i), s["start"]), replacement(s))))
        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(pieces, ""), cut(blocks, last, F.length(text)))

    return bound(in_blocks(text), lambda blocks: bound(ends_before(spans), lambda ends: joined(blocks, ends)))


def values_in_context(text: Column, known: Column) -> Column:
    """What may be personal data, once for each pattern it is in, with whether it holds a
    ``known`` span and whether the pattern is prose or a label: (label, value, start, end, seed, prose)."""
    known = without_overlaps(known)
    hidden = F.when(F.size(known) > 0, bound(known, lambda spans: replaced(
        text, spans, lambda s: F.repeat(F.lit(SEED), s["end"] - s["start"])))).otherwise(text)
    found = bound(hidden, lambda t: F.concat(labelled_values(t), prose_values(t)))
    return bound(in_blocks(text), lambda blocks: F.transform(found, lambda m: F.struct(
        m["label"].alias("label"),
        F.when(m["value"].contains(SEED), cut(blocks, m["start"], m["end"])).otherwise(m["value"]).alias("value"),
        m["start"].alias("start"), m["end"].alias("end"), m["value"].contains(SEED).alias("seed"),
        m["prose"].alias("prose"))))


def labelled_values(text: Column) -> Column:
    """Values that follow a field label: the lower-cased label with its sign, the value and its span."""
    value = lambda m: F.regexp_extract(m["value"], r"[:=#]\x20?[\"']?([^\s\"',;]+)$", 1)
    return F.transform(matches(text, FIELD), lambda m: F.struct(
        F.lower(F.regexp_replace(F.regexp_extract(m["value"], r"^[^:=#]+[:=#]", 0), " ", "")).alias("label"),
        value(m).alias("value"), (m["end"] - F.length(value(m))).alias("start"), m["end"].alias("end"),
        F.lit(False).alias("prose")))


def prose_values(text: Column) -> Column:
    """Identifiers in prose, once for each pattern they are in: the one to three words
    before them or after them, in lower case."""
    def patterns(m: Column) -> Column:
        before = F.array_remove(F.split(F.lower(F.substring(m["before"], -CONTEXT_CHARS, CONTEXT_CHARS)), r"\s+"), "")
        after = F.array_remove(F.split(F.lower(F.substring(m["after"], 1, CONTEXT_CHARS)), r"\s+"), "")
        return F.concat(
            bound(before, lambda w: F.transform(F.filter(F.lit(_WIDTHS), lambda k: k <= F.size(w)), lambda k: F.concat(
                F.array_join(F.slice(w, F.size(w) - k + 1, k), " "), F.lit(" _")))),
            bound(after, lambda w: F.transform(F.filter(F.lit(_WIDTHS), lambda k: k <= F.size(w)), lambda k: F.concat(
                F.lit("_ "), F.array_join(F.slice(w, F.lit(1), k), " ")))))

    found = F.filter(matches(text, UNIT), lambda m: F.length(m["value"]) >= MIN_LENGTH)
    return F.flatten(F.transform(found, lambda m: F.transform(patterns(m), lambda pattern: F.struct(
        pattern.alias("label"), m["value"].alias("value"), m["start"].alias("start"), m["end"].alias("end"),
        F.lit(True).alias("prose")))))


_WIDTHS = list(range(1, CONTEXT_WORDS + 1))


def reliable_labels(fields: DataFrame) -> DataFrame:
    """Labels and other patterns that mostly go with personal data.

    ``fields`` has label, value, seed (whether the value holds a span found by
    shape) and prose (whether the label is words of prose).  A label's confidence is the mean score of its distinct values;
    a value scores 1 as a seed, else the best confidence among its labels with
    enough support.  Both are updated in turn, so that a label seen only with
    values known from other labels is learned too.  Words of prose stand
    beside identifiers by chance as well, so their confidence must also exceed
    the share of seeds among all identifiers, clearly and by half of what is
    missing to certainty.
    """
    edges = stored(fields.groupBy("prose", "label", "value").agg(F.max("seed").cast("double").alias("seed")))
    usual = F.lit(edges.where("prose").agg(F.avg("seed")).first()[0] or 0.0)
    stands_out = (F.col("confidence") >= (1 + usual) / 2) & (
        (F.col("confidence") - usual) * F.sqrt("distinct") >= MIN_DEVIATIONS * F.sqrt(usual * (1 - usual)))
    scored = edges.withColumn("score", F.col("seed"))
    unsure, sure = edges.where("seed = 0"), scored.where("seed = 1")
    for _ in range(ROUNDS):
        labels = scored.groupBy("prose", "label").agg(
            F.avg("score").alias("confidence"), F.sum("score").alias("support"), F.count("*").alias("distinct"))
        labels = stored(labels.where((F.col("support") >= MIN_SEEDS) & (F.col("confidence") >= MIN_CONFIDENCE)
                                     & (~F.col("prose") | stands_out)).select("prose", "label", "confidence"))
        values = unsure.join(labels, ["prose", "label"]).groupBy("value").agg(F.max("confidence").alias("known"))
        scored = unsure.join(values, "value", "left").select(
            *edges.columns, F.coalesce("known", F.lit(0.0)).alias("score")).unionByName(sure)
    return labels.select("prose", "label")


def find_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Find personal data in every whole text.

    ``docs`` has text (null counts as empty); ``keep`` names the columns to
    return.  Adds ``_base``, the spans found by shape, and ``_spans``, these and
    the spans found by context.  Both are arrays of (start, kind, end), ordered
    by start and kind, with positions in code points; kind counts through KINDS
    and then CONTEXT.  Within a kind, spans never overlap.  A value found by
    context overlaps no span found by shape; of overlapping ones, the first counts.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = docs.select(F.monotonically_increasing_id().alias("_row"), *keep, text.alias("_whole"),
                          shaped_spans(text).alias("_base"))
    scanned = stored(scanned.withColumn("_fields", values_in_context(F.col("_whole"), F.col("_base"))).drop("_whole"))
    fields = scanned.select("_row", F.explode("_fields").alias("field")).select("_row", "field.*")
    found = fields.where(~F.col("seed")).join(reliable_labels(fields), ["prose", "label"])
    span = F.struct("start", F.lit(len(KINDS)).alias("kind"), "end")
    found = found.groupBy("_row").agg(without_overlaps(F.sort_array(F.collect_set(span))).alias("_more"))
    more = F.coalesce("_more", F.array().cast(scanned.schema["_base"].dataType))
    return (scanned.join(found, "_row", "left").withColumn("_spans", F.sort_array(F.concat("_base", more)))
            .select(*keep, "_base", "_spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, (*KINDS, CONTEXT)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each span replaced by its kind, such as ``[email]``; null texts stay null."""
    names = F.array(*map(F.lit, (*KINDS, CONTEXT)))
    found = find_personal_data(whole_rows(docs, "text"), ["_doc"]).withColumn("text", F.col("_doc.text"))

    masked = replaced(F.col("text"), F.col("_spans"), lambda s: F.concat(F.lit("["), F.get(names, s["kind"]), F.lit("]")))
    text = F.when(F.size("_spans") > 0, masked).otherwise(F.col("text"))
    return found.select(F.col("_doc").withField("text", text).alias("_doc")).select("_doc.*")


def personal_data_spans(spark, sf_dir: str) -> DataFrame:
    """Counts and positions of personal data in the ``documents`` table."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"])

    def count(kind: int) -> Column:
        return F.size(F.filter("_base", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("_base")), 256).alias("base_sha256"),
                        spans_text(F.col("_spans")).alias("spans"))
