"""Periodic runs in texts: stretches of words that repeat with a fixed period.

Short periods are read off by comparing each word with those a few places on.
Longer ones are found scale by scale with string synchronising sets.  A scale
selects the positions whose nearby blocks have the lowest hash; the selection
depends on nothing but the words around a position, so both copies of a
repeated stretch select the same places.  Two selected positions with equal
context propose their distance as a period, which is then extended both ways.
Blocks that are themselves highly periodic are left out of the selection, as
they would select every position.  What that omits lies where two such regions
with the same root meet, and is read off the regions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitlake.llm.tables import text_slices
from transitlake.llm.words import mixed

MIN_WORDS = 12
"""Shorter runs are not reported."""

FIRST_SCALE = 4
"""Periods from three times this on are found by synchronising sets."""

HIGHEST_STEP = 12
"""Stretches are compared in steps of at most 2**12 words."""

_NONE = np.uint64(2**64 - 1)


class Runs(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def where(self, keep: np.ndarray) -> Runs:
        return Runs(*(column[keep] for column in self))


def _merged(parts: list[Runs]) -> Runs:
    """All runs in order, each stretch once and with its smallest period."""
    start, end, period = (np.concatenate(columns) for columns in zip(*parts, strict=True))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return Runs(start, end, period).where(new)


class Blocks:
    """Hashes of all blocks of 2**k words, which tell how far two stretches agree."""

    def __init__(self, words: np.ndarray):
        self.hashes = [mixed(words.astype(np.uint64) + np.uint64(1))]
        self.size = len(words)
        for k in range(HIGHEST_STEP):
            if 2 << k > self.size:
                break
            self.hashes.append(self.doubled(self.hashes[-1], 1 << k))

    @staticmethod
    def doubled(hashes: np.ndarray, width: int) -> np.ndarray:
        """Hashes of blocks twice as wide."""
        return mixed(hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + mixed(hashes[width:]))

    def common(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many words agree from positions a < b on, or before them."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self.hashes) - 1, -1, -1):
            hashes, width = self.hashes[k], 1 << k
            left = np.arange(len(a))
            while len(left):
                i, j = (side[left] + total[left] if forward else side[left] - total[left] - width for side in (a, b))
                inside = j < len(hashes) if forward else i >= 0
                left, i, j = left[inside], i[inside], j[inside]
                left = left[hashes[i] == hashes[j]]
                total[left] += width
                if k < len(self.hashes) - 1:
                    break
        return total

    def extended(self, a: np.ndarray, b: np.ndarray) -> Runs:
        """The runs with period b - a around equal positions a < b."""
        found = Runs(a - self.common(a, b, False), b + self.common(a, b, True), b - a)
        return found.where(found.end - found.start >= 2 * found.period)


def short_period_runs(words: np.ndarray, period: int) -> Runs:
    """Runs of one given period, which need not be their smallest."""
    same = np.zeros(max(len(words) - period, 0) + 2, np.int8)
    same[1:-1] = words[period:] == words[:len(same) - 2]
    edges = np.flatnonzero(np.diff(same))
    start, end = edges[::2], edges[1::2] + period
    return Runs(start, end, np.full(len(start), period)).where(end - start >= 2 * period)


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` values in a row."""
    padded = np.full(-(-len(values) // width) * width, _NONE)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def synchronised_pairs(hashes: np.ndarray, contexts: np.ndarray, scale: int, known: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Selected positions a < b with equal context and a distance of three to six times ``scale``.

    ``hashes`` are those of blocks of ``scale`` words, ``contexts`` those of twice as many."""
    regions = known.where((3 * known.period <= scale) & (known.end - known.start >= scale))
    periodic = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(periodic, regions.start, 1)
    np.add.at(periodic, regions.end - scale + 1, -1)
    keys = np.where(np.cumsum(periodic)[:-1] > 0, _NONE, hashes)
    least = lowest(keys, scale + 1)
    chosen = np.flatnonzero((least != _NONE) & ((keys[:len(least)] == least) | (keys[scale:] == least)))
    chosen = chosen[np.argsort(contexts[chosen], kind="stable")]
    context = contexts[chosen]
    pairs = [(chosen[:0], chosen[:0])]
    for lag in range(1, len(chosen)):
        a, b = chosen[:-lag], chosen[lag:]
        near = (context[:-lag] == context[lag:]) & (b - a < 6 * scale)
        if not near.any():
            break
        near &= b - a >= 3 * scale
        pairs.append((a[near], b[near]))
    a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
    return a, b


def runs_between_regions(blocks: Blocks, known: Runs) -> Runs:
    """Runs whose halves are highly periodic themselves: the end of one region and
    the start of the next, with the same root but out of step."""
    regions = known.where(known.end - known.start >= 9 * known.period)
    order = np.lexsort((regions.start, regions.period))
    first, second = regions.where(order[:-1]), regions.where(order[1:])
    meet = (first.period == second.period) & (second.start <= first.end)
    first, second = first.where(meet), second.where(meet)
    # the root before the second region comes back within it after one to two periods
    pair = np.repeat(np.arange(len(first.period)), first.period)
    shift = np.arange(len(pair)) - np.repeat(np.cumsum(first.period) - first.period, first.period)
    root = first.period[pair]
    at = second.start[pair] - root
    fits = blocks.common(at, at + root + shift, True) >= root
    pair, shift, root = pair[fits], shift[fits], root[fits]
    # every further period of the root gives one more run around the same place
    longest = np.minimum(second.end[pair] - second.start[pair], first.end[pair] - first.start[pair])
    times = np.maximum((longest - shift) // root, 0)
    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + 1
    a = np.repeat(second.start[pair] - 1, times)
    return blocks.extended(a, a + np.repeat(shift, times) + step * np.repeat(root, times))


def find_runs(words: np.ndarray, longest: int) -> Runs:
    """All maximal runs of at least two periods, in order, each with its smallest period.

    ``words`` are numbers; ``longest`` bounds the length of a run."""
    found = [short_period_runs(words, period) for period in range(1, 3 * FIRST_SCALE)]
    blocks = Blocks(words)
    hashes, scale = blocks.hashes[0], 1
    while 6 * scale <= longest:
        contexts = blocks.doubled(hashes, scale)
        if scale >= FIRST_SCALE:
            found.append(blocks.extended(*synchronised_pairs(hashes, contexts, scale, _merged(found))))
        hashes, scale = contexts, 2 * scale
    found.append(runs_between_regions(blocks, _merged(found)))
    return _merged(found)


def _numbered(texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All words, their numbers with a number of its own behind every text, and the texts' starts in it."""
    split = [(text or "").encode().split() for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    words = [word for text in split for word in text]
    ends = np.cumsum(sizes + 1) - 1
    numbers = np.zeros(len(words) + len(texts), np.int64)
    behind = np.zeros(len(numbers), bool)
    behind[ends] = True
    numbers[~behind] = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()
    numbers[behind] = len(words) + np.arange(len(texts))
    return words, numbers, ends - sizes


def periodic_runs(docs: DataFrame, keep: list[str], min_words: int = MIN_WORDS) -> DataFrame:
    """Find every periodic run in every whole text.

    ``docs`` has text (null counts as empty); ``keep`` names the columns to
    return.  Words are what lies between ASCII white space, compared exactly and
    numbered from 0.  A run is a stretch of at least ``min_words`` words and two
    periods that no neighbouring word extends.  Adds ``_runs``, the runs as
    (start, length, period) in that order, and ``_collapsed``, the words that no
    run repeats from its first period, joined by single spaces.  A text is
    worked on whole, with about 200 bytes of memory for each of its words."""
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text", 1 << 20):
                words, numbers, starts = _numbered(part.column("_text").to_pylist())
                ends = np.append(starts[1:], len(numbers)) - 1
                runs = find_runs(numbers, int((ends - starts).max(initial=0)))
                runs = runs.where(runs.end - runs.start >= min_words)
                dropped = np.zeros(len(numbers) + 1, np.int64)
                np.add.at(dropped, runs.start + runs.period, 1)
                np.add.at(dropped, runs.end, -1)
                dropped = np.cumsum(dropped)[:-1] > 0
                collapsed = []
                for doc, (start, end) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
                    text = words[start - doc:end - doc]  # one number behind each earlier text
                    if dropped[start:end].any():
                        text = [text[k] for k in np.flatnonzero(~dropped[start:end]).tolist()]
                    collapsed.append(b" ".join(text).decode())
                doc = np.searchsorted(starts, runs.start, side="right") - 1
                found = pa.StructArray.from_arrays(
                    [pa.array(runs.start - starts[doc]), pa.array(runs.end - runs.start), pa.array(runs.period)],
                    fields=list(run_type.value_type))
                offsets = np.searchsorted(doc, np.arange(len(starts) + 1)).astype(np.int32)
                yield pa.record_batch([part.column("_kept"), pa.ListArray.from_arrays(pa.array(offsets), found, type=run_type),
                                       pa.array(collapsed, pa.string())], names=["_kept", "_runs", "_collapsed"])

    rows = docs.select(F.struct(*keep).alias("_kept"), F.col("text").alias("_text"))
    found = StructType.fromDDL("_runs array<struct<start:long,length:long,period:long>>, _collapsed string")
    schema = StructType([rows.schema["_kept"], *found])
    return rows.mapInArrow(search, schema).select("_kept.*", "_runs", "_collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, its longest one (the first of equal
    length), and digests of all its runs and of its collapsed text."""
    found = periodic_runs(docs, ["doc_id"])
    longest = F.array_max(F.transform("_runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("_runs", lambda r: F.concat(F.concat_ws(",", *(
        r[name].cast("string") for name in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("_runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("_collapsed", 256).alias("collapsed_sha256"))
