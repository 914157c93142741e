"""Packing documents into training sequences by best-fit decreasing.

Overlong documents are first cut into full windows.  What remains is placed
from the longest piece to the shortest, each into the open window that it
fills most tightly, found by a segment tree over the remaining capacities.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.tables import text_slices
from transitlake.llm.token_ids import read_text, shared_encoder, tokenizer_file

WINDOW = 4096
END_ID = 2
GROUP_BYTES = 16 << 20
"""Text that is packed together in one task."""

MOST_PADDING = 256
"""A window with more padding is cut into sequences of a power of two, which need none."""

PIECES = "doc_id long, start long, ids binary, doc_tokens long, pack int"
PACKED = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Windows by remaining capacity; a segment tree finds the least capacity that suffices."""

    def __init__(self, window: int = WINDOW):
        self.leaves = 1 << window.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        self._count(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, window) of the tightest window for ``length``."""
        node = length + self.leaves
        if not self.open[node]:
            while node & 1 or not self.open[node + 1]:  # up until a filled subtree lies to the right
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return capacity, self.windows[capacity].pop()


def best_fit(lengths: list[int], window: int = WINDOW) -> list[list[int]]:
    """Place pieces, given from the longest to the shortest; returns each window's pieces."""
    tree, windows = OpenWindows(window), []
    for piece, length in enumerate(lengths):
        found = tree.take(length)
        capacity, at = found or (window, len(windows))
        if not found:
            windows.append([])
        windows[at].append(piece)
        if capacity > length:
            tree.add(capacity - length, at)
    return windows


def sequence_lengths(filled: int, window: int = WINDOW) -> list[int]:
    """The sequences that a window's tokens form: one, or powers of two if it has much padding."""
    if window - filled <= MOST_PADDING:
        return [filled]
    return [1 << k for k in reversed(range(filled.bit_length())) if filled >> k & 1]


def _pack(table: pa.Table) -> pa.Table:
    """Pack the pieces of one group."""
    group = table["pack"][0].as_py()
    doc, start, ids, total = (table[c].to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens"))
    order = sorted(range(len(ids)), key=lambda i: (-len(ids[i]), doc[i] is None, doc[i] or 0, start[i]))
    rows, sequence = [], group << 32
    for window in best_fit([len(ids[i]) // 4 for i in order]):
        pieces = [order[k] for k in window]
        left = sequence_lengths(sum(len(ids[i]) // 4 for i in pieces))
        offset = 0
        for i in pieces:
            at, size = 0, len(ids[i]) // 4
            while at < size:
                n = min(size - at, left[0] - offset)
                rows.append((doc[i], start[i] + at, ids[i][4 * at:4 * (at + n)], total[i], sequence, offset))
                at, offset = at + n, offset + n
                if offset == left[0]:
                    left, offset, sequence = left[1:], 0, sequence + 1
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack all documents into sequences of at most WINDOW tokens.

    ``docs`` has doc_id and text, ``tokenizer`` is the path of a tokenizer file.
    A document's ids are those of its text (none for null) and END_ID.  Returns
    one row per piece: doc_id, start (ids of the document before it), ids
    (little-endian 32-bit numbers), doc_tokens, sequence_id and offset, the
    piece's place in its sequence.  Every id lies in exactly one piece.  Rows
    that repeat a doc_id are packed each.
    """
    text_size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = ceil(text_size / GROUP_BYTES) or 1
    sent = docs.sparkSession.sparkContext.broadcast(read_text(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, turn = shared_encoder(sent), TaskContext.get().partitionId()
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, ends = encoder.encode(part.column("text"))
                ids = np.insert(ids, ends[1:], END_ID).astype("<u4").tobytes()
                sizes = np.diff(ends) + 1
                pieces = -(-sizes // WINDOW)
                row = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * WINDOW
                at = (np.cumsum(sizes) - sizes)[row] + start
                length = np.minimum(sizes[row] - start, WINDOW)
                edges = np.concatenate([at, at[-1:] + length[-1:]]).astype(np.int32) * 4
                yield pa.record_batch([
                    part.column("doc_id").take(pa.array(row)), pa.array(start),
                    pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(edges), pa.py_buffer(ids)]),
                    pa.array(sizes[row]), pa.array((turn + np.arange(len(row))) % groups, pa.int32())],
                    names=["doc_id", "start", "ids", "doc_tokens", "pack"])
                turn += len(row)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)
    # as many tasks as groups, so that a task's share does not grow with the input
    return pieces.repartition(groups, "pack").groupBy("pack").applyInArrow(_pack, PACKED)


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """Where each piece of the ``documents`` table lies in the packed sequences."""
    return piece_digests(pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file()))


def piece_digests(packed: DataFrame) -> DataFrame:
    """The pieces with their ids' number and checksum instead of the ids."""
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
