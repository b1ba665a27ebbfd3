"""Feature scaling, encoding and principal components.

Scalers take their statistics from one aggregate pass and apply them as
column expressions.  Principal components come from the covariance matrix,
itself one distributed Gram aggregate; only the d x d eigen-decomposition
runs on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


def min_max_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min); 0 for a constant column; NULL stays NULL."""
    stats = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols])
    out = {}
    for c in cols:
        lo = stats.select(f"lo_{c}").scalar()
        hi = stats.select(f"hi_{c}").scalar()
        out[c] = F.when(F.col(c).isNull(), F.lit(None)).when(hi == lo, F.lit(0.0)) \
            .otherwise((F.col(c) - lo) / (hi - lo))
    return df.withColumns(out)


def standardize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - mean) / population std; 0 for a constant column; NULL stays NULL."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    out = {}
    for c in cols:
        m = stats.select(f"m_{c}").scalar()
        s = stats.select(f"s_{c}").scalar()
        out[c] = F.when(F.col(c).isNull(), F.lit(None)).when(s == 0, F.lit(0.0)) \
            .otherwise((F.col(c) - m) / s)
    return df.withColumns(out)


def one_hot(df: DataFrame, col: str, levels: Sequence[str]) -> DataFrame:
    """A boolean ``<col>_<level>`` per level (exact match), source column removed."""
    return df.withColumns({f"{col}_{lv}": F.coalesce(F.col(col) == F.lit(lv), F.lit(False))
                           for lv in levels}).drop(col)


def covariance(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Means and population covariance matrix of ``cols`` in one pass."""
    cols = list(cols)
    first = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    n = int(first["n"])
    means = np.array([float(first[f"m{i}"] or 0.0) for i in range(len(cols))])
    centred = [F.col(c) - F.lit(float(m)) for c, m in zip(cols, means)]
    aggs = [F.sum(centred[i] * centred[j]).alias(f"c{i}_{j}") for i in range(len(cols)) for j in range(i, len(cols))]
    row = df.agg(*aggs).first()
    d = len(cols)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = float(row[f"c{i}_{j}"] or 0.0) / max(n, 1)
    return means, cov, n


def principal_axes(cov: np.ndarray, k: int) -> np.ndarray:
    """Top-k unit eigenvectors (columns), each signed so its largest |entry| is positive."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    axes = vecs[:, order]
    for j in range(axes.shape[1]):
        idx = int(np.argmax(np.abs(axes[:, j])))
        if axes[idx, j] < 0:
            axes[:, j] = -axes[:, j]
    return axes


def projection(cols: Sequence[str], means: np.ndarray, axis: np.ndarray) -> Column:
    """Score of the centred row on one axis, as a column expression."""
    out = F.lit(0.0)
    for c, m, w in zip(cols, means, axis):
        out = out + (F.col(c) - F.lit(float(m))) * F.lit(float(w))
    return out


def pca_scores(df: DataFrame, cols: Sequence[str], k: int = 2, prefix: str = "pc") -> DataFrame:
    """Centred, unscaled principal-component scores ``pc1..pck``."""
    means, cov, _ = covariance(df, cols)
    axes = principal_axes(cov, k)
    return df.withColumns({f"{prefix}{j + 1}": projection(cols, means, axes[:, j]) for j in range(axes.shape[1])})


def reconstruction_error(df: DataFrame, cols: Sequence[str], k: int = 5, out: str = "error") -> DataFrame:
    """Squared error of the rank-k reconstruction mean + sum(score * axis)."""
    means, cov, _ = covariance(df, cols)
    axes = principal_axes(cov, k)
    scores = [projection(cols, means, axes[:, j]) for j in range(axes.shape[1])]
    scored = df.withColumns({f"__s{j}": s for j, s in enumerate(scores)})
    err = F.lit(0.0)
    for i, c in enumerate(cols):
        recon = F.lit(float(means[i]))
        for j in range(axes.shape[1]):
            recon = recon + F.col(f"__s{j}") * F.lit(float(axes[i, j]))
        err = err + (F.col(c) - recon) ** 2
    return scored.withColumn(out, err).drop(*[f"__s{j}" for j in range(axes.shape[1])])
