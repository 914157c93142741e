"""Whitening of embeddings from exact sums over bit slices.

Entries are scaled to whole numbers.  Each block of vectors is shifted to start
at zero, and every bit of every dimension is packed across the rows into
machine words.  The number of rows in which two bits are both set is then a
popcount of two words' AND, and these counts, weighted by the bits' values, sum
to the exact cross-products.  They are centred as whole numbers before the
eigenvectors are taken, so nothing is lost by subtracting large products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.tables import stored

SCALE, ORIGIN = 64, 1_000_000
COMPONENTS = 16
BLOCK_ROWS = 4096
NO_VARIANCE = 1e-12
"""Components with less than this share of the largest variance have none."""


@dataclass
class Whitening:
    """What was learned from ``n`` distinct vectors of one length.

    ``sums`` has the exact sum of every dimension, ``axes`` one component a column."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n times the vectors less the sums: exact, as Python integers where a long may overflow."""
        if int(np.abs(x).max(initial=0)) * self.n < 2**62 and max(map(abs, self.sums)) < 2**62:
            return x * self.n - self.sums.astype(np.int64)
        return x.astype(object) * self.n - self.sums

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact squared length of every centred vector, None where it exceeds a long."""
        centred = self.centred(x)
        if int(np.abs(centred).max(initial=0)) ** 2 * len(self.sums) < 2**63:
            return (centred**2).sum(1).tolist()
        return [int(v) if v < 2**63 else None for v in (centred.astype(object) ** 2).sum(1)]

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """The vectors on the components, each with variance one; NaN for a component without any."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.variances > 0, 1 / np.sqrt(self.variances), np.nan)
        return (self.centred(x).astype(float) / self.n) @ self.axes * scale


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite."""
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))


def scaled(vector: Column) -> Column:
    """Entries as whole numbers: floor(64 * c) + 1,000,000."""
    return F.transform(vector, lambda c: (F.floor(c.cast("double") * SCALE) + ORIGIN).cast("long"))


def rows_of(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of whole numbers."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sums over all rows of the products of every two columns, for entries of zero or more."""
    rows, size = x.shape
    bits = max(int(x.max(initial=0)).bit_length(), 1)
    planes = np.zeros((size * bits, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((x >> bit & 1).astype(np.uint8), axis=0).T
        planes[bit::bits, :packed.shape[1]] = packed
    words = planes.view(np.uint64)
    both = np.zeros((len(words), len(words)), np.int64)
    for k in range(len(words)):
        both[k, k:] = np.bitwise_count(words[k] & words[k:]).sum(1, dtype=np.int64)
    both = np.triu(both) + np.triu(both, 1).T
    both = both.reshape(size, bits, size, bits)
    weights = [1 << bit for bit in range(bits)]
    if rows << 2 * bits < 2**62:
        return np.einsum("iajb,a,b->ij", both, weights, weights).astype(object)
    return sum(both[:, a, :, b].astype(object) * (weights[a] * weights[b]) for a in range(bits) for b in range(bits))


def _block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, sums and cross-products of this task's vectors, per length; cells are numbered
    row by row, with the sums behind the products and the number of rows last."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        vectors = batch.column("x")
        lengths = vectors.value_lengths().to_numpy()
        for length in np.unique(lengths).tolist():
            same = rows_of(vectors.filter(pa.array(lengths == length)))
            for at in range(0, len(same), BLOCK_ROWS):
                x = same[at:at + BLOCK_ROWS] - ORIGIN
                low = x.min(0)
                shifted, low = x - low, low.astype(object)
                part = shifted.astype(object).sum(0)
                products = cross_products(shifted) + np.outer(low, part) + np.outer(part, low) + len(x) * np.outer(low, low)
                found = np.concatenate([products.ravel(), part + len(x) * low, [len(x)]])
                totals[length] = totals.get(length, 0) + found
    for length, found in totals.items():
        yield pa.record_batch([pa.array(np.full(len(found), length, np.int32)), pa.array(np.arange(len(found))),
                               pa.array([Decimal(int(v)) for v in found], pa.decimal128(38, 0))],
                              names=["length", "cell", "total"])


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Learn a whitening for each length among the distinct vectors ``x``.

    The driver receives one number for every two dimensions, however many
    vectors there are."""
    sums = distinct.mapInArrow(_block_sums, "length int, cell long, total decimal(38,0)")
    table = sums.groupBy("length", "cell").agg(F.sum("total").alias("total")).orderBy("length", "cell").toArrow()
    found = {}
    for length in table["length"].unique().to_pylist():
        cells = np.array([int(v) for v in table.filter(pa.compute.equal(table["length"], length))["total"].to_pylist()],
                         object)
        n, sums = cells[-1], cells[-1 - length:-1]
        scatter = n * cells[:length * length].reshape(length, length) - np.outer(sums, sums)
        variances, axes = np.linalg.eigh(scatter.astype(float) / float(n) ** 2)
        order = np.argsort(-variances, kind="stable")
        total = float(np.trace(scatter)) / float(n) ** 2
        variances = np.where(variances > NO_VARIANCE * max(variances.max(), 0), variances, 0)[order][:components]
        found[length] = Whitening(n, sums + n * ORIGIN, axes[:, order][:, :components], variances,
                                  variances / total if total else np.full(len(variances), np.nan))
    return found


def identity_error(distinct: DataFrame, fits: dict[int, Whitening]) -> dict[int, float]:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column("x").value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                z = fits[length].whiten(rows_of(batch.column("x").filter(pa.array(lengths == length))))
                z = np.hstack([z[:, fits[length].variances > 0], np.ones((len(z), 1))])
                totals[length] = totals.get(length, 0) + z.T @ z
        for length, found in totals.items():
            yield pa.record_batch([pa.array(np.full(found.size, length, np.int32)), pa.array(np.arange(found.size)),
                                   pa.array(found.ravel())], names=["length", "cell", "total"])

    sums = distinct.mapInArrow(moments, "length int, cell long, total double")
    rows = sums.groupBy("length", "cell").agg(F.sum("total").alias("total")).orderBy("length", "cell").toPandas()
    errors = {}
    for length, cells in rows.groupby("length")["total"]:
        size = int(len(cells) ** 0.5)
        z = cells.to_numpy().reshape(size, size) / fits[length].n
        covariance = z[:-1, :-1] - np.outer(z[-1, :-1], z[-1, :-1])
        errors[length] = float(np.abs(covariance - np.eye(size - 1)).max(initial=0.0))
    return errors


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten ``embedding`` and return one row per vector and component.

    The fit takes each distinct scaled vector once.  Rows whose vector is null
    or empty, or holds null or non-finite entries, are left out; vectors of different
    lengths are whitened apart.  Returns vec_id, component (from 1, by falling
    variance), n (vectors in the fit), deviation (squared distance of n times
    the scaled vector from the sums; null if it exceeds a long), whitened (null for
    a component without variance), explained (share of the variance) and
    identity_error of the whole fit.  Entries must stay below 2**53 once scaled."""
    usable = vectors.where(is_finite(F.col("embedding")) & (F.size("embedding") > 0))
    rows = usable.select("vec_id", scaled(F.col("embedding")).alias("x"))
    distinct = stored(rows.select("x").distinct())
    fits = fit_whitening(distinct, components)
    errors = identity_error(distinct, fits)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            lengths = whole.column("x").value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                batch, fit = whole.filter(pa.array(lengths == length)), fits[length]
                x, k = rows_of(batch.column("x")), len(fit.variances)
                deviation = pa.array(fit.deviations(x), pa.int64())
                every = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.record_batch([
                    batch.column("vec_id").take(every), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * k, fit.n, np.int64)), deviation.take(every),
                    pa.array(fit.whiten(x).ravel(), from_pandas=True),
                    pa.array(np.tile(fit.explained, len(x)), from_pandas=True),
                    pa.array(np.full(len(x) * k, errors[length]))], schema=names)

    names = pa.schema([("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64()),
                       ("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64())])
    return rows.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(
        project, "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                 "identity_error double")


def whitened_embeddings(spark, sf_dir: str) -> DataFrame:
    """The ``embeddings`` table, whitened."""
    return whitened_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
