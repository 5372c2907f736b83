"""Whitening of vectors of whole numbers by exact cross-products.

The vectors are shifted to start at 0 in each dimension and written as bit
planes: one bit of one dimension for 64 vectors makes a word. The number of
vectors in which two bits are both set is a population count, and these counts,
weighted by the bits' values, add up to the exact cross-products of the
dimensions. They are centred as whole numbers too, so no digit is lost before
the eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpflow.llm.storage import stored
from perpflow.llm.workers import share_package

COMPONENTS = 16
# Vectors whose bit planes are held at once, a multiple of 64; and the most bits
# that a dimension may span, so that their cross-products fit 64 bits.
ROWS, MOST_BITS = 4096, 25
# Eigenvalues under this share of all variance can't be told from 0.
LEAST_SHARE = 1e-11


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cross_products(vectors: np.ndarray, bits: int) -> np.ndarray:
    """The sums over all rows of the products of every two columns.
    ``vectors`` are whole numbers from 0 to under ``2**bits``."""
    size = vectors.shape[1]
    padded = np.zeros((-(-len(vectors) // 64) * 64, size), dtype=np.int64)
    padded[: len(vectors)] = vectors
    planes = (padded.T[:, None, :] >> np.arange(bits)[None, :, None]) & 1
    words = np.ascontiguousarray(np.packbits(planes.astype(np.uint8), axis=2)).view(np.uint64)
    values = np.int64(1) << np.arange(bits)
    products = np.zeros((size, size), dtype=np.int64)
    for i in range(size):
        for bit in range(bits):
            both = np.bitwise_count(words[i:] & words[i, bit]).sum(axis=2, dtype=np.int64)
            products[i, i:] += (both @ values) << bit
    return np.maximum(products, products.T)


def _extent(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest number in each dimension."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(m.min(axis=0), m.max(axis=0)) for m in (_matrix(batch["vector"]) for batch in batches if len(batch))]
        if found:
            least, greatest = np.min([f[0] for f in found], axis=0), np.max([f[1] for f in found], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(least))), pa.array(least), pa.array(greatest)], names=["i", "low", "high"])

    tasks = vectors.select("vector").mapInArrow(ends, "i long, low long, high long")
    rows = sorted(tasks.groupBy("i").agg(F.min("low"), F.max("high")).collect())
    return np.array([row[1] for row in rows], dtype=np.int64), np.array([row[2] for row in rows], dtype=np.int64)


def _moments(vectors: DataFrame, low: np.ndarray, bits: int) -> tuple[int, list[int], list[list[int]]]:
    """The number of vectors, the sums of the shifted dimensions and of their
    products, as exact whole numbers. A product with dimension -1 is a sum."""
    size = len(low)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shifted = _matrix(batch["vector"]) - low
            total = np.zeros((size + 1, size + 1), dtype=np.int64)
            for at in range(0, len(shifted), ROWS):
                total[1:, 1:] += cross_products(shifted[at : at + ROWS], bits)
            total[0, 0], total[0, 1:] = len(shifted), shifted.sum(axis=0)
            i, j = np.triu_indices(size + 1)
            yield pa.RecordBatch.from_arrays([pa.array(i - 1), pa.array(j - 1), pa.array(total[i, j])], names=["i", "j", "product"])

    tasks = vectors.select("vector").mapInArrow(count, "i long, j long, product long")
    sums = {(row.i, row.j): int(row.total) for row in tasks.groupBy("i", "j").agg(F.sum(F.col("product").cast("decimal(38,0)")).alias("total")).collect()}
    products = [[sums[min(i, j), max(i, j)] for j in range(size)] for i in range(size)]
    return sums[-1, -1], [sums[-1, j] for j in range(size)], products


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector on the principal components of all distinct vectors, each
    scaled to a variance of 1.

    ``rows`` have a ``vec_id`` and a ``vector`` of whole numbers, which span
    less than ``2**25`` in each dimension. Returns a row for each vector and
    ``component``, from 1 by falling variance: ``n`` distinct vectors;
    ``deviation``, the exact squared distance of ``n`` times the vector from the
    sum of all; ``whitened``; ``explained``, the component's share of all
    variance; and ``identity_error``, by how much the covariance of the result
    differs from the identity.

    Repeated vectors count once in the fit. Rows whose vector is NULL, has a
    NULL or is shorter than the longest are left out. Components without
    variance don't exist, so equal vectors or an empty table give no rows.
    Other columns are ignored.
    """
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    whole = rows.select("vec_id", "vector").where(F.forall("vector", lambda entry: entry.isNotNull()))
    longest = whole.agg(F.max(F.size("vector"))).first()[0]
    whole = whole.where(F.size("vector") == (longest or 0))
    nothing = rows.sparkSession.createDataFrame([], schema)
    if not longest:
        return nothing
    share_package(rows.sparkSession)
    distinct = stored(whole.select("vector").distinct(), "distinct-vectors")
    low, high = _extent(distinct)
    bits = max(int((high - low).max()).bit_length(), 1)
    if bits > MOST_BITS:
        raise ValueError(f"a dimension spans {bits} bits; at most {MOST_BITS} can be whitened exactly")
    n, sums, products = _moments(distinct, low, bits)
    centred = [[(n * products[i][j] - sums[i] * sums[j]) / n**2 for j in range(longest)] for i in range(longest)]
    covariance = np.array(centred)
    variances, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > LEAST_SHARE * np.trace(covariance)]
    if not len(order):
        return nothing
    project = vectors[:, order] / np.sqrt(variances[order])
    explained = variances[order] / np.trace(covariance)
    error = float(np.abs(project.T @ covariance @ project - np.eye(len(order))).max())
    # Squared distances fit 64 bits, or are summed as Python's whole numbers.
    exact = np.int64 if longest * (n << bits) ** 2 < 2**63 else object
    total = np.array(sums, dtype=exact)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = (_matrix(batch["vector"]) - low).astype(exact) * n - total
            deviation = pa.array((apart**2).sum(axis=1).tolist(), pa.decimal128(38, 0))
            whitened = (apart.astype(np.float64) / n) @ project
            each, k = np.repeat(np.arange(len(batch)), len(order)), len(batch)
            columns = [
                batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, len(order) + 1, dtype=np.int32), k)),
                pa.array(np.full(len(each), n)), deviation.take(pa.array(each)), pa.array(whitened.ravel()),
                pa.array(np.tile(explained, k)), pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(apply, schema)
