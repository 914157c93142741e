"""Text quality by a convolutional network over bytes.

A text is read in chunks that overlap by one filter width less one byte, so
every byte window of the whole text is seen.  Learned filters slide over each
chunk and keep their highest response; the mean and the maximum over all
chunks give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.tables import text_slices, whole_rows
from transitlake.llm.words import text_bytes

CHUNK, WIDTH, FILTERS = 256, 5, 16
CHUNKS_AT_ONCE = 256
SAMPLE_ROWS = 4096
"""Largest number of labelled documents that the network is fitted on."""

SAMPLE_CHARS = 16_384
"""Of a longer text, the network is fitted on a stretch of so many characters."""

STEPS, BATCH_DOCS, RATE = 800, 32, 0.01
KEEP_FROM = 0.3


@dataclass
class ByteNetwork:
    """``filters[j, b]`` is what byte b at place j of a window adds to each filter."""

    filters: np.ndarray
    floor: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls) -> ByteNetwork:
        rng = np.random.default_rng(3)
        return cls(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                   rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32), np.zeros(1, np.float32))

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Every filter at every place of some chunks: chunks x places x filters."""
        total = self.filters[0][windows[:, :CHUNK]]
        for j in range(1, WIDTH):
            total += self.filters[j][windows[:, j:j + CHUNK]]
        return total

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of good quality for each text."""
        data, starts, ends, first = chunks(texts)
        peaks = [self.responses(chunk_bytes(data, starts[i:i + CHUNKS_AT_ONCE], ends[i:i + CHUNKS_AT_ONCE])).max(1)
                 for i in range(0, len(starts), CHUNKS_AT_ONCE)]
        return self._combined(np.concatenate(peaks), first)[0]

    def _combined(self, peaks: np.ndarray, first: np.ndarray):
        active = np.maximum(peaks + self.floor, 0)
        counts = np.diff([*first, len(peaks)])[:, None]
        features = np.hstack([np.add.reduceat(active, first) / counts, np.maximum.reduceat(active, first)])
        return 1 / (1 + np.exp(-(features @ self.weights + self.bias[0]).astype(float))), features, active, counts

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss for filters, floor, weights and bias."""
        data, starts, ends, first = chunks(texts)
        peaks, bytes_at = [], []
        for i in range(0, len(starts), CHUNKS_AT_ONCE):
            windows = chunk_bytes(data, starts[i:i + CHUNKS_AT_ONCE], ends[i:i + CHUNKS_AT_ONCE])
            found = self.responses(windows)
            place = found.argmax(1)
            peaks.append(np.take_along_axis(found, place[:, None], 1)[:, 0])
            bytes_at.append(np.stack([np.take_along_axis(windows, place + j, 1) for j in range(WIDTH)]))
        chance, features, active, counts = self._combined(np.concatenate(peaks), first)
        error = ((chance - labels) / len(labels)).astype(np.float32)
        doc = np.repeat(np.arange(len(first)), counts[:, 0])
        highest = active == features[doc, FILTERS:]
        back = error[doc, None] * (self.weights[:FILTERS] / counts[doc] + self.weights[FILTERS:] * highest)
        back = back * (active > 0)
        columns = np.arange(FILTERS)
        filters = np.stack([np.bincount((at.astype(int) * FILTERS + columns).ravel(), back.ravel(), 256 * FILTERS)
                            for at in np.concatenate(bytes_at, axis=1)]).reshape(self.filters.shape)
        return [filters, back.sum(0), features.T @ error, error.sum(keepdims=True)]


def chunks(texts: pa.Array):
    """All bytes, each chunk's start and its text's end, and each text's first chunk."""
    data, offsets = text_bytes(texts)
    counts = np.maximum(-(-np.diff(offsets) // CHUNK), 1)
    first = np.cumsum(counts) - counts
    within = np.arange(counts.sum()) - np.repeat(first, counts)
    return data, np.repeat(offsets[:-1], counts) + within * CHUNK, np.repeat(offsets[1:], counts), first


def chunk_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of each chunk and the start of the next, with zeros behind the text."""
    at = starts[:, None] + np.arange(CHUNK + WIDTH - 1)
    inside = at < ends[:, None]
    return np.where(inside, data[np.where(inside, at, 0)], 0) if len(data) else np.zeros(at.shape, np.uint8)


def fit(texts: pa.Array, labels: np.ndarray) -> ByteNetwork:
    """Train the network by stochastic gradient descent with adaptive steps."""
    network = ByteNetwork.fresh()
    if not len(labels):
        return network
    share = np.clip(labels.mean(), 0.01, 0.99)
    network.bias[:] = np.log(share / (1 - share))
    rng = np.random.default_rng(5)
    values = [network.filters, network.floor, network.weights, network.bias]
    means, squares = [[np.zeros(v.shape) for v in values] for _ in range(2)]
    for step in range(1, STEPS + 1):
        rows = np.sort(rng.choice(len(labels), min(BATCH_DOCS, len(labels)), replace=False))
        found = network.gradients(texts.take(pa.array(rows)), labels[rows])
        rate = RATE * (1 - 0.9 * step / STEPS)
        for value, gradient, mean, square in zip(values, found, means, squares, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            value -= (rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def train(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Fit the network on at most SAMPLE_ROWS documents with a quality label.

    Labels count only where crc32(doc_id as text) mod 5 is not 0; the rest stay
    held out.  The sample is the labelled documents with the lowest hash, each
    with a stretch of at most SAMPLE_CHARS characters from anywhere in its text."""
    usable = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL AND crc32(string(doc_id)) % 5 <> 0")
    chosen = (usable.groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    spare = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    at = F.pmod(F.xxhash64(F.lit("stretch"), "doc_id"), spare).cast("int") + 1
    rows = (docs.select("doc_id", F.substring("text", at, F.lit(SAMPLE_CHARS)).alias("text")).join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text")
            .limit(SAMPLE_ROWS).toArrow().combine_chunks())
    return fit(pa.concat_arrays(rows["text"].chunks or [pa.array([], pa.string())]),
               rows["quality"].to_numpy().astype(float))


def quality_scores(docs: DataFrame, network: ByteNetwork, keep: list[str]) -> DataFrame:
    """Score every whole text from 0 (poor) to 1 (good), as ``_score`` beside the columns in ``keep``.

    Null and empty texts get the score of a text without bytes."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                found = pa.array(network.scores(part.column("_text")))
                yield pa.record_batch([*(part.column(k) for k in range(len(keep))), found], names=[*keep, "_score"])

    schema = docs.select(*keep).schema.add("_score", "double")
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(score, schema)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches KEEP_FROM, with all their columns."""
    scored = quality_scores(whole_rows(docs, "text"), train(docs, labels), ["_doc"])
    return scored.where(F.col("_score") >= KEEP_FROM).select("_doc.*")


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Quality scores of the ``documents`` table, learned from ``labels``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    network = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_scores(docs, network, ["doc_id"]).select(
        "doc_id", F.coalesce(F.expr("crc32(string(doc_id)) % 5 = 0"), F.lit(False)).alias("held_out"),
        F.col("_score").alias("score"), (F.col("_score") >= KEEP_FROM).cast("int").alias("predicted"))
