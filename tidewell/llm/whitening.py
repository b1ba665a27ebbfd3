"""Whiten embeddings with an exact covariance matrix counted from bits.

Entries are fixed-point integers.  A task packs each bit of each dimension
over its rows into machine words, a bit plane; the ANDed planes of two
dimensions, with their set bits counted and weighted, give the sum of products
without a rounding error.  Tasks return one such matrix each, so the result
doesn't depend on how rows are spread over them, and only sums over all rows,
a matrix of dimensions by dimensions, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.session import run_folder

#: Fixed-point units in 1, and the number that is added to all entries.
UNITS, SHIFT = 1024, 100_000
#: Entries beyond this many units are cut to it, so that all arithmetic is exact.
MOST_UNITS = float(1 << 52)
#: Rows whose bit planes are held at a time.
ROWS = 8192
#: Components with less than this share of the variance come from rounding alone.
NO_VARIANCE = 1e-12


def usable(vectors: DataFrame, dimensions: int | None = None) -> DataFrame:
    """Rows whose embedding isn't null or empty and has only finite entries."""
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    size = F.size("embedding") > 0 if dimensions is None else F.size("embedding") == dimensions
    return vectors.where(F.col("embedding").isNotNull() & size & ~bad)


def fixed_point(column: pa.Array) -> np.ndarray:
    """Entries of a column of equally long vectors as integers, a row per vector."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * UNITS), -MOST_UNITS, MOST_UNITS).astype(np.int64).reshape(len(column), -1) + SHIFT


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of each column and of the products of each two columns, as Python integers."""
    least = x.min(0)
    y = (x - least).astype(np.uint64)
    bits = [max(int(v).bit_length(), 1) for v in y.max(0)]
    dimension = np.repeat(np.arange(len(bits)), bits)
    bit = np.concatenate([np.arange(b) for b in bits])
    set_bits = ((y[:, dimension] >> bit.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)
    packed = np.packbits(np.pad(set_bits, ((0, -len(x) % 64), (0, 0))), axis=0)
    planes = np.ascontiguousarray(packed.T).view(np.uint64)
    both = np.zeros((len(bit), len(bit)), np.int64)
    for i, plane in enumerate(planes):
        both[i, i:] = np.bitwise_count(planes[i:] & plane).sum(1, dtype=np.int64)
    both += np.triu(both, 1).T
    exact = np.int64 if 2 * max(bits) + len(x).bit_length() < 62 else object
    weight = np.array([1 << int(b) for b in bit], exact)
    first = np.concatenate(([0], np.cumsum(bits)[:-1]))
    products = np.add.reduceat(np.add.reduceat(both.astype(exact) * weight * weight[:, None], first, 0), first, 1).astype(object)
    sums = np.add.reduceat(np.diag(both).astype(exact) * weight, first).astype(object)
    low = least.astype(object)
    products = products + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)
    return sums + len(x) * low, products


@dataclass(frozen=True)
class Whitening:
    """Number of vectors, sums per dimension, and eigenvectors with their eigenvalues and shares of the variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit_whitening(vectors: DataFrame, dimensions: int, components: int) -> Whitening:
    """Principal axes of all ``vectors``, which have ``dimensions`` finite entries each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, products, n = np.zeros(dimensions, object), np.zeros((dimensions, dimensions), object), 0
        for batch in batches:
            for a in range(0, len(batch), ROWS):
                x = fixed_point(batch.column(0).slice(a, ROWS))
                s, p = cross_products(x)
                sums, products, n = sums + s, products + p, n + len(x)
        if n:
            # Row i holds the products of dimension i; the last one holds the sums and the number of vectors.
            values = [[str(v) for v in row] for row in [*products, [*sums, n]]]
            yield pa.RecordBatch.from_arrays([pa.array(range(dimensions + 1), pa.int32()), pa.array(values, pa.list_(pa.string()))], names=["line", "parts"])

    parts = vectors.select("embedding").mapInArrow(run, "line int, parts array<string>").select("line", F.posexplode("parts").alias("at", "part"))
    total = F.sum(F.col("part").cast("decimal(38,0)"))
    cells = {(r.line, r["at"]): int(r.total) for r in parts.groupBy("line", "at").agg(total.alias("total")).collect()}
    n = cells[dimensions, dimensions]
    sums = np.array([cells[dimensions, j] for j in range(dimensions)], object)
    products = np.array([[cells[i, j] for j in range(dimensions)] for i in range(dimensions)], object)
    # Centred as integers: n times the products less the products of the sums is n * n times the covariance.
    covariance = ((n * products - np.outer(sums, sums)) / (n * n)).astype(np.float64)
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    trace = float(np.trace(covariance))
    return Whitening(n, sums, axes[:, order], values[order], values[order] / trace if trace else np.full(len(order), np.nan))


def _deviations(x: np.ndarray, fit: Whitening) -> list[int | None]:
    """Sum of squares of n * x - sums, exact; none where it exceeds a 64-bit integer."""
    away = np.max(np.abs(x - np.array([int(s) // fit.n for s in fit.sums], np.int64)), initial=0) + 1
    exact = np.int64 if (fit.n * int(away)) ** 2 * x.shape[1] < 1 << 62 and max(map(abs, fit.sums)) + fit.n * int(away) < 1 << 62 else object
    offset = x.astype(exact) * exact(fit.n) - fit.sums.astype(exact) if exact is np.int64 else x.astype(object) * fit.n - fit.sums
    return [int(v) if v < 1 << 63 else None for v in (offset * offset).sum(1).tolist()]


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project embeddings on their first principal components, each scaled to variance 1.

    ``vectors`` has vec_id and embedding; other columns don't count.  Rows
    with a null or empty embedding, or a null or non-finite entry, are left
    out, as are those whose length isn't the most common one (the longest of
    equally common ones).  Repeated rows count each.

    Returns a row per vector and component: vec_id, component (from 1), n,
    deviation (squared distance from the mean times n squared; null beyond 64
    bits), whitened, explained (share of the variance) and identity_error, the
    largest difference between the covariance of the results and the identity.
    Where no variance is left for a component, whitened is null.
    """
    spark = vectors.sparkSession
    finite = usable(vectors.select("vec_id", "embedding"))
    schema = "vec_id long, deviation long, whitened array<double>"
    sizes = finite.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    if not sizes:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    same = usable(vectors.select(F.col("vec_id").cast("long"), "embedding"), sizes[0]["size"])
    fit = fit_whitening(same, sizes[0]["size"], components)
    real = [bool(v > NO_VARIANCE * max(fit.variances[0], 1)) for v in fit.variances]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.array([int(s) // fit.n for s in fit.sums], np.int64)
        rest = np.array([int(s) % fit.n / fit.n for s in fit.sums])
        scale = np.sqrt(np.where(real, fit.variances, 1.0))
        for batch in batches:
            for a in range(0, len(batch), ROWS):
                part = batch.slice(a, ROWS)
                x = fixed_point(part.column(1))
                scores = (x - whole - rest) @ fit.axes / scale
                values = [[v if r else None for v, r in zip(row, real)] for row in scores.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(_deviations(x, fit), pa.int64()), pa.array(values, pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"])

    folder = run_folder(spark, "whitening")
    same.mapInArrow(project, schema).write.parquet(folder)
    stored = spark.read.parquet(folder)
    kept = [i for i, r in enumerate(real) if r]
    error = None
    if kept:
        means = stored.agg(*[F.avg(F.col("whitened")[i]) for i in kept]).first()
        centred = {i: F.col("whitened")[i] - m for i, m in zip(kept, means)}
        pairs = [(i, j) for i in kept for j in kept if i <= j]
        found = stored.agg(*[F.avg(centred[i] * centred[j]) for i, j in pairs]).first()
        error = max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs))
    explained = F.array(*[F.lit(None if np.isnan(v) else float(v)).cast("double") for v in fit.explained])
    rows = stored.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                       explained[F.col("at")].alias("explained"), F.lit(error).cast("double").alias("identity_error"))
