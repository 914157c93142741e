"""Document log-likelihood under a gated recurrent language model.

The model reads words one by one and predicts the next word in two steps: its
class, by a softmax over classes, then the word within the class.  The most
frequent words have classes with a softmax of their own.  All other words are
grouped by their last letter, and within a group they are as likely as their
counts in the training texts say, so every word of any vocabulary has a
probability.  Training is truncated backpropagation through time over all
training texts, in parallel, with the networks averaged between rounds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.tables import stored, text_slices
from transitlake.llm.words import hash_words

CLASSES, SLOTS, GROUPS = 32, 32, 32
OWN = CLASSES * SLOTS
"""Most frequent words (the end of a text among them) with a place in the network."""

STATE = 16
LANES, STEPS = 256, 16
"""Texts read side by side in training, and words between two updates."""

RATE = 0.01
SENT_WORDS = 1 << 18
"""Largest number of word counts sent to every task; rarer words are joined instead."""

SLICE_BYTES = 12 << 20
END = np.uint64(0)
"""Stands for the end of a text among the word hashes."""

_GROUP = np.array([26 + b % 2 if b >= 128 else b - 97 if 97 <= b < 123 else b - 65 if 65 <= b < 91 else
                   28 if 48 <= b < 58 else 29 + b % 3 for b in range(256)], np.uint8)


@dataclass
class Vocabulary:
    """Counts of the training texts: the commonest words and totals over all."""

    words: np.ndarray  # hashes, the network's own words first
    counts: np.ndarray
    tokens: int
    distinct: int
    group_tokens: np.ndarray  # of the words without a place of their own
    group_distinct: np.ndarray

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Smoothed log10 frequency among all tokens."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))

    def within_group(self, counts: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Smoothed log10 frequency among the words of a group."""
        return np.log10((counts + 0.5) / (self.group_tokens[group] + 0.5 * (self.group_distinct[group] + 1)))


class Network:
    """A gated recurrent unit with a class-factored output."""

    def __init__(self, values: list[np.ndarray]):
        self.values = values

    @classmethod
    def fresh(cls, words: Vocabulary) -> Network:
        """Small random weights; output biases start at the words' frequencies."""
        rng = np.random.default_rng(11)
        own = np.zeros(OWN)
        own[:min(OWN, len(words.counts))] = words.counts[:OWN]
        slots = np.log(own.reshape(CLASSES, SLOTS) + 0.5)
        classes = np.log(np.concatenate([own.reshape(CLASSES, SLOTS).sum(1), words.group_tokens]) + 0.5)
        random = lambda *shape: rng.normal(0, 0.1, shape)
        values = [random(OWN + GROUPS, 3 * STATE), random(STATE, 3 * STATE), random(STATE, CLASSES + GROUPS),
                  classes - classes.max(), random(CLASSES, STATE, SLOTS), slots - slots.max(1, keepdims=True)]
        return cls([v.astype(np.float32) for v in values])

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.values])

    def filled(self, flat: np.ndarray) -> Network:
        cuts = np.cumsum([v.size for v in self.values])[:-1]
        return Network([part.reshape(v.shape).astype(np.float32)
                        for part, v in zip(np.split(flat, cuts), self.values, strict=True)])

    def step(self, symbols: np.ndarray, state: np.ndarray):
        """Read one word in every lane; returns the new state and what led to it."""
        inputs, recurrent = self.values[0][symbols], state @ self.values[1]
        gates = 0.5 + 0.5 * np.tanh(0.5 * (inputs[:, :2 * STATE] + recurrent[:, :2 * STATE]))
        keep, reset = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(inputs[:, 2 * STATE:] + reset * recurrent[:, 2 * STATE:])
        return new + keep * (state - new), (state, keep, reset, new, recurrent[:, 2 * STATE:])

    def log_chances(self, states: np.ndarray, targets: np.ndarray, gradients: list | None = None):
        """Natural log probability of each target symbol, without the share within a group.

        With ``gradients``, also adds the output's gradients of the mean log loss
        there and returns those of the states."""
        classes = np.where(targets < OWN, targets // SLOTS, targets - OWN + CLASSES)
        rows = np.arange(len(targets))
        logits = states @ self.values[2] + self.values[3]
        logits -= logits.max(1, keepdims=True)
        shares = np.exp(logits)
        sums = shares.sum(1)
        found = logits[rows, classes] - np.log(sums)
        back = None
        if gradients is not None:
            shares /= sums[:, None]
            shares[rows, classes] -= 1
            shares /= len(targets)
            gradients[2] += states.T @ shares
            gradients[3] += shares.sum(0)
            back = shares @ self.values[2].T
        order = np.argsort(classes.astype(np.uint8), kind="stable")
        edges = np.searchsorted(classes[order], np.arange(CLASSES + 1))
        for k in range(CLASSES):
            at = order[edges[k]:edges[k + 1]]
            if not len(at):
                continue
            inner = states[at] @ self.values[4][k] + self.values[5][k]
            inner -= inner.max(1, keepdims=True)
            shares, slot = np.exp(inner), targets[at] % SLOTS
            sums = shares.sum(1)
            found[at] += inner[np.arange(len(at)), slot] - np.log(sums)
            if gradients is not None:
                shares /= sums[:, None]
                shares[np.arange(len(at)), slot] -= 1
                shares /= len(targets)
                gradients[4][k] += states[at].T @ shares
                gradients[5][k] += shares.sum(0)
                back[at] += shares @ self.values[4][k].T
        return found, back

    def gradients(self, symbols: np.ndarray, state: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Backpropagate through one window (words x lanes, the last row is only predicted)."""
        found = [np.zeros_like(v) for v in self.values]
        states, traces = [], []
        for row in symbols[:-1]:
            state, trace = self.step(row, state)
            states.append(state)
            traces.append(trace)
        _, back = self.log_chances(np.concatenate(states), symbols[1:].ravel(), found)
        back, carried, inputs = back.reshape(len(traces), -1, STATE), 0, []
        for at in range(len(traces) - 1, -1, -1):
            before, keep, reset, new, recurrent = traces[at]
            total = back[at] + carried
            d_new = total * (1 - keep) * (1 - new * new)
            d_keep = total * (before - new) * keep * (1 - keep)
            d_reset = d_new * recurrent * reset * (1 - reset)
            through = np.hstack([d_keep, d_reset, d_new * reset])
            found[1] += before.T @ through
            carried = total * keep + through @ self.values[1].T
            inputs.append(np.hstack([d_keep, d_reset, d_new]))
        read = symbols[-2::-1].ravel()
        order = np.argsort(read, kind="stable")
        firsts = np.flatnonzero(np.diff(read[order], prepend=-1))
        found[0][read[order[firsts]]] = np.add.reduceat(np.concatenate(inputs)[order], firsts)
        return found, state


class Trainer:
    """Adaptive gradient steps over one long stream of words, cut into lanes."""

    def __init__(self, network: Network):
        self.network, self.updates = network, 0
        self.means, self.squares = ([np.zeros_like(v) for v in network.values] for _ in range(2))

    def read(self, stream: np.ndarray) -> None:
        lanes = max(1, min(LANES, len(stream) // (4 * STEPS)))
        length = len(stream) // lanes
        grid = stream[:lanes * length].reshape(lanes, length).T
        state = np.zeros((lanes, STATE), np.float32)
        for at in range(0, length - 1, STEPS):
            found, state = self.network.gradients(grid[at:at + STEPS + 1], state)
            self.updates += 1
            for value, gradient, mean, square in zip(self.network.values, found, self.means, self.squares, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient * gradient - square)
                value -= RATE * (mean / (1 - 0.9**self.updates)) / (np.sqrt(square / (1 - 0.99**self.updates)) + 1e-6)


class Reader:
    """Turns texts into the network's symbols and the words' counts."""

    def __init__(self, words: Vocabulary):
        self.words, self.index = words, pd.Index(words.words)

    def read(self, texts: pa.Array):
        """For all tokens, each text closed by its end: symbol, group, count
        (-1 where it was not sent) and hash; and the texts' offsets."""
        found = hash_words(texts)
        at = found.first[1:]
        hashes = np.insert(found.hashes, at, END)
        group = np.insert(_GROUP[found.last_byte], at, 0)
        place = self.index.get_indexer(hashes)
        symbols = np.where((place >= 0) & (place < OWN), place, OWN + group.astype(int)).astype(np.int32)
        counts = np.where(place >= 0, self.words.counts[place], -1)
        return symbols, group, counts, hashes, found.first + np.arange(len(found.first))


def _lanes(lengths: np.ndarray) -> list[list[int]]:
    """Deal texts to lanes of about equal length, the longest text first."""
    order = np.argsort(-lengths, kind="stable").tolist()
    count = int(np.clip(lengths.sum() // max(lengths.max(initial=1), 4096), 1, 1024)) if len(order) else 0
    lanes, heap = [[] for _ in range(count)], [(0, i) for i in range(count)]
    for text in order:
        filled, lane = heap[0]
        lanes[lane].append(text)
        heapq.heapreplace(heap, (filled + int(lengths[text]), lane))
    return lanes


def text_scores(network: Network, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Natural log probability of each whole text's symbols.

    Lanes read text after text, carrying the state from window to window and
    clearing it where a text begins."""
    lengths = np.diff(offsets)
    lanes = _lanes(lengths)
    chances = np.zeros(len(symbols))
    tokens = [np.concatenate([np.arange(offsets[t], offsets[t + 1]) for t in lane]) for lane in lanes]
    tokens.sort(key=len, reverse=True)
    sizes = np.array([len(t) for t in tokens])
    begins = np.zeros(len(symbols) + 1, bool)
    begins[offsets[:-1]] = True
    before = np.concatenate([[0], symbols[:-1]])
    before[offsets[:-1]] = 0  # a text begins after an end, the network's first symbol
    state = np.zeros((len(tokens), STATE), np.float32)
    for start in range(0, int(sizes.max(initial=0)), 64):
        seen, states = [], []
        grid = np.full((min(64, sizes[0] - start), int((sizes > start).sum())), -1)
        for lane in range(grid.shape[1]):
            part = tokens[lane][start:start + 64]
            grid[:len(part), lane] = part
        for row in grid:
            row = row[:int((row >= 0).sum())]
            state = state[:len(row)]
            new = begins[row]
            if new.any():
                state = np.where(new[:, None], np.float32(0), state)
            state, _ = network.step(before[row], state)
            seen.append(row)
            states.append(state)
        seen = np.concatenate(seen)
        chances[seen] = network.log_chances(np.concatenate(states), symbols[seen])[0]
    return np.add.reduceat(chances, offsets[:-1]) if len(lengths) else np.zeros(0)


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in a column of texts: word (its hash), group and n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def merged() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).group_by("word").aggregate([("group", "min"), ("n", "sum")])
            return table.rename_columns(["word", "group", "n"]).combine_chunks().to_batches()[0]

        for batch in batches:
            for part in text_slices(batch, "text"):
                found = hash_words(part.column("text"))
                words, first, n = np.unique(found.hashes, return_index=True, return_counts=True)
                if not len(words):
                    continue
                held.append(pa.record_batch([words.view(np.int64), _GROUP[found.last_byte[first]].astype(int), n],
                                            names=["word", "group", "n"]))
                rows += len(words)
                if rows > 2_000_000:
                    yield merged()
                    held, rows = [], 0
        if held:
            yield merged()

    return texts.mapInArrow(count, "word long, group long, n long").groupBy("word").agg(
        F.min("group").alias("group"), F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Collect the commonest words' counts, as many as SENT_WORDS allows, and all totals."""
    size = F.floor(F.log2("n") * 8)
    levels = counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).orderBy(F.desc("size")).collect()
    least, room = None, SENT_WORDS
    for level in levels:
        room -= level.words
        if room < 0:
            break
        least = level["size"]
    rows = counts.where(size >= least if least is not None else F.lit(False)).toPandas()
    rows = rows.sort_values(["n", "word"], ascending=[False, True])
    totals = np.zeros((2, GROUPS), np.int64)
    for row in counts.groupBy("group").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        totals[:, row["group"]] = row.n, row.words
    tokens, distinct = int(totals[0].sum()) + texts, int(totals[1].sum()) + (texts > 0)
    own = rows[:OWN - 1]
    np.subtract.at(totals, (0, own["group"].to_numpy()), own["n"].to_numpy())
    np.subtract.at(totals, (1, own["group"].to_numpy()), 1)
    words = np.concatenate([[END], rows["word"].to_numpy().view(np.uint64)])
    return Vocabulary(words, np.concatenate([[texts], rows["n"].to_numpy()]).astype(np.int64), tokens, distinct, *totals)


def train(texts: DataFrame, words: Vocabulary) -> Network:
    """Read every training text once: a quarter, then the rest from the averaged network."""
    spark = texts.sparkSession
    network = Network.fresh(words)
    sent_words = spark.sparkContext.broadcast(words)
    quarter = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    for chosen in (quarter, ~quarter):
        sent = spark.sparkContext.broadcast(network.values)

        def fit(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            reader, trainer, read = Reader(sent_words.value), Trainer(Network([v.copy() for v in sent.value])), 0
            for batch in batches:
                for part in text_slices(batch, "text", SLICE_BYTES):
                    symbols = reader.read(part.column("text"))[0]
                    trainer.read(symbols)
                    read += len(symbols)
            if read:
                flat = trainer.network.flat().astype(float)
                yield pa.record_batch([np.arange(len(flat)), flat * read, np.full(len(flat), read)],
                                      names=["place", "value", "weight"])

        fitted = texts.where(F.col("text").isNotNull() & chosen).mapInArrow(fit, "place long, value double, weight long")
        mean = fitted.groupBy("place").agg((F.sum("value") / F.sum("weight")).alias("value")).toPandas()
        if len(mean):
            network = network.filled(mean.sort_values("place")["value"].to_numpy())
    return network


def document_likelihood(docs: DataFrame) -> DataFrame:
    """Score every whole text by a model of those whose crc32(doc_id as text) mod 5 is not 1.

    ``docs`` has doc_id and text; null texts are empty, and rows without doc_id
    count as training texts.  Every text is closed by an end, which counts as a
    token.  Returns one row per input row: doc_id, held_out, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (log10 of smoothed word
    frequencies) and score (the model's log10 probability of the text).
    """
    held_out = F.coalesce(F.expr("crc32(string(doc_id)) % 5 = 1"), F.lit(False))
    docs = docs.select("doc_id", held_out.alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    training = docs.where(~F.col("held_out")).select("text")
    counts = stored(word_counts(training))
    words = vocabulary(counts, training.count())
    network = train(training, words)
    sent = docs.sparkSession.sparkContext.broadcast((words, network.values))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, values = sent.value
        reader, model = Reader(words), Network(values)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                symbols, group, seen, hashes, offsets = reader.read(part.column("text"))
                known = seen >= 0
                base = np.where(known, words.base(np.maximum(seen, 0)), 0)
                inner = np.where(known & (symbols >= OWN), words.within_group(np.maximum(seen, 0), group), 0)
                total = np.add.reduceat(inner, offsets[:-1]) + text_scores(model, symbols, offsets) / np.log(10)
                rare = np.flatnonzero(~known)
                edges = np.searchsorted(rare, offsets).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(edges), pa.array(x[rare].astype(np.int64)))
                         for x in (hashes.view(np.int64), group)]
                yield pa.record_batch([
                    part.column("doc_id"), part.column("held_out"), pa.array(np.diff(offsets)),
                    pa.array(np.add.reduceat((seen > 0).astype(np.int64), offsets[:-1])),
                    pa.array(np.add.reduceat(base, offsets[:-1])), pa.array(total), *lists],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare", "groups"])

    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
              "base_score double, score double, rare array<long>, groups array<long>")
    scored = stored(docs.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()))

    # the words whose counts were not sent
    rare = scored.select("row", F.inline(F.arrays_zip("rare", "groups"))).groupBy("row", "rare", "groups").agg(
        F.count("*").alias("times"))
    n = F.coalesce("n", F.lit(0))
    totals = F.element_at(F.array(*(F.lit(float(t + 0.5 * (d + 1))) for t, d in zip(
        words.group_tokens, words.group_distinct, strict=True))), (F.col("groups") + 1).cast("int"))
    total = F.lit(float(words.tokens + 0.5 * (words.distinct + 1)))
    joined = rare.join(counts.select(F.col("word").alias("rare"), "n"), "rare", "left").groupBy("row").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10((n + 0.5) / total)).alias("more_base"),
        F.sum(F.col("times") * F.log10((n + 0.5) / totals)).alias("more_score"))
    add = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return scored.join(joined, "row", "left").select(
        "doc_id", "held_out", "n_tokens", add("n_known", "more_known"), F.lit(words.tokens).cast("long").alias("train_tokens"),
        add("base_score", "more_base"), add("score", "more_score"))


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Language-model scores of the ``documents`` table."""
    return document_likelihood(spark.read.parquet(f"{sf_dir}/documents.parquet"))
