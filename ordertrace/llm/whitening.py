"""Whiten embeddings: uncorrelated components of unit variance, from exact sums.

Entries are counted in steps of 1/1024, as whole numbers. Each dimension's numbers, less
their smallest, are cut into bit planes over many rows, 64 rows to a word. The product sum
of two dimensions is then a sum of popcounts of ANDed planes, weighted by powers of two.
All tasks add whole numbers, so the covariance is exact and no order of rows or tasks can
change it; only its eigenvectors are floating-point numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps a unit is divided into.
STEPS = 1024
#: Entries from this size on count as infinite.
LARGEST = 2.0**29
#: Rows whose planes are held at a time.
BLOCK = 1 << 14
#: A component counts as constant if its variance is below this share of the greatest.
FLAT = 1e-12


class Whitening(NamedTuple):
    """n rows were fitted. low: each dimension's smallest entry, in steps; above: its sum of what exceeds that; spread: the
    widest range of a dimension. components: one in each column; scales: their standard deviations."""

    n: int
    low: np.ndarray
    above: list[int]
    components: np.ndarray
    scales: np.ndarray
    explained: np.ndarray
    identity_error: float
    spread: int


def _usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (as doubles) of rows that have a vector of finite entries."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.filter(F.size("embedding") > 0).filter(F.forall("embedding", lambda e: e.isNotNull() & (F.abs(e) < LARGEST)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole steps."""
    return np.floor(STEPS * column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)).astype(np.int64)


def product_sums(x: np.ndarray, bits: int) -> np.ndarray:
    """x.T @ x of whole numbers from 0 to 2 ** bits - 1, by popcounts; the upper triangle only."""
    rows, width = x.shape
    x = np.concatenate([x, np.zeros((-rows % 64, width), np.int64)])
    columns = np.ascontiguousarray(x.T)
    planes = np.stack([np.packbits((columns >> b & 1).astype(np.uint8), axis=1).view(np.uint64) for b in range(bits)])
    exact = np.int64 if 2 * bits + rows.bit_length() < 63 else object
    weights = np.array([1 << b for b in range(bits)], exact)[:, None]
    sums = np.zeros((width, width), exact)
    for i in range(width):
        for a in range(bits):
            shared = np.bitwise_count(planes[:, i:] & planes[a, i]).sum(axis=2, dtype=np.int64)
            sums[i, i:] += (shared.astype(exact) * weights).sum(axis=0) * (1 << a)
    return sums


def fit_whitening(vectors: DataFrame, most: int = 8) -> Whitening | None:
    """Learn the `most` components of greatest variance from all usable vectors; None if nothing varies.

    Vectors of another length than most have (the longest, if lengths tie) are not used. The
    driver gets sums for pairs of dimensions only.
    """
    rows = _usable(vectors)
    sizes = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).limit(1).collect()
    if not sizes:
        return None
    width, n = sizes[0]
    fitted = rows.filter(F.size("embedding") == width).select("embedding")
    steps = F.floor(F.col("entry") * STEPS).cast("decimal(38,0)")
    sides = fitted.select(F.posexplode("embedding").alias("at", "entry")).groupBy("at").agg(F.min(steps), F.max(steps), F.sum(steps)).orderBy("at").collect()
    low = np.array([int(r[1]) for r in sides])
    spread = max(int(r[2]) - int(r[1]) for r in sides)
    bits = max(1, spread.bit_length())
    upper = np.triu_indices(width)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width), object)
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK):
                total += product_sums(_matrix(batch.column(0).slice(begin, BLOCK), width) - low, bits)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(upper[0]))), pa.array([int(v) for v in total[upper]], pa.decimal128(38))], ["cell", "products"])

    cells = fitted.mapInArrow(add, "cell long, products decimal(38,0)").groupBy("cell").agg(F.sum("products")).orderBy("cell").collect()
    products = np.zeros((width, width), object)
    products[upper] = [int(r[1]) for r in cells]
    products = products + np.triu(products, 1).T
    above = np.array([int(r[3]) - n * int(r[1]) for r in sides], object)
    scatter = n * products - np.outer(above, above)
    covariance = (scatter / (n * n)).astype(float)
    values, vectors_ = np.linalg.eigh(covariance)
    values, vectors_ = values[::-1][:most], vectors_[:, ::-1][:, :most]
    varied = values > FLAT * max(values[0], 0)
    if not varied.any():
        return None
    values, vectors_ = values[varied], vectors_[:, varied]
    scaled = vectors_ / np.sqrt(values)
    off = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max()
    return Whitening(n, low, above.tolist(), vectors_, np.sqrt(values), values / np.trace(covariance), float(off), spread)


def whiten(vectors: DataFrame, most: int = 8) -> DataFrame:
    """Every usable vector's place on the `most` components of greatest variance, scaled to unit variance.

    Rows whose vector is null, empty or of an unusual length, or holds null, infinite or
    not-a-number entries, are left out, from the fit too; repeated rows count as often as they
    stand there. Components that don't vary are left out, so a table without two different
    vectors gives an empty result. Returns a row for each vec_id and component: n (rows
    fitted), deviation (n * n times the squared distance from the mean, in steps, exact),
    whitened, explained (the component's share of all variance) and identity_error (how far
    the covariance of the whitened values is from the identity). Other columns are left out.
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    fit = fit_whitening(vectors, most)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, count = fit.components.shape
    exact = np.int64 if (fit.n * fit.spread) ** 2 * width < 1 << 63 else object
    mean = np.array([s / fit.n for s in fit.above])
    above = np.array(fit.above, exact)
    scaled = fit.components / fit.scales

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width) - fit.low
            away = fit.n * x.astype(exact) - above
            deviation = pa.array([int(v) for v in (away * away).sum(axis=1)], pa.decimal128(38))
            row = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays(
                [
                    pc.take(batch.column(0), row),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(row), fit.n)),
                    pc.take(deviation, row),
                    pa.array(((x - mean) @ scaled).reshape(-1)),
                    pa.array(np.tile(fit.explained, len(x))),
                    pa.array(np.full(len(row), fit.identity_error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return _usable(vectors).filter(F.size("embedding") == width).mapInArrow(place, schema)
