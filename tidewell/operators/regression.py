"""Least squares through one distributed Gram aggregate.

Spark sums X'X and X'y over all rows in a single pass (partial sums per
task, then a d x d merge); only the small d x d solve runs on the driver.
Features are centred by their means first for numerical stability, and the
pseudo-inverse handles singular designs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


def gram(df: DataFrame, features: Sequence[str], label: str) -> dict:
    """Means, centred X'X, X'y, y'y and n over rows (callers drop NULLs)."""
    feats = list(features)
    means = df.agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("my"),
                   *[F.avg(f).alias(f"m_{i}") for i, f in enumerate(feats)]).first()
    n = int(means["n"])
    if n == 0:
        return {"n": 0}
    mx = [float(means[f"m_{i}"]) for i in range(len(feats))]
    my = float(means["my"])
    xc = [F.col(f) - F.lit(m) for f, m in zip(feats, mx)]
    yc = F.col(label) - F.lit(my)
    aggs = []
    for i in range(len(feats)):
        for j in range(i, len(feats)):
            aggs.append(F.sum(xc[i] * xc[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(xc[i] * yc).alias(f"xy_{i}"))
    aggs.append(F.sum(yc * yc).alias("yy"))
    row = df.agg(*aggs).first()
    d = len(feats)
    xtx = np.zeros((d, d))
    xty = np.zeros(d)
    for i in range(d):
        for j in range(i, d):
            xtx[i, j] = xtx[j, i] = float(row[f"xx_{i}_{j}"])
        xty[i] = float(row[f"xy_{i}"])
    return {"n": n, "mx": np.array(mx), "my": my, "xtx": xtx, "xty": xty, "yy": float(row["yy"])}


def solve_ols(g: dict) -> tuple[float, np.ndarray] | None:
    """Intercept and weights from a Gram summary (pseudo-inverse)."""
    if g.get("n", 0) == 0:
        return None
    w = np.linalg.pinv(g["xtx"]) @ g["xty"]
    b = g["my"] - float(g["mx"] @ w)
    return b, w


def ols(df: DataFrame, features: Sequence[str], label: str) -> tuple[float, np.ndarray] | None:
    """Least squares with intercept of ``label`` on ``features``."""
    return solve_ols(gram(df, features, label))


def prediction(features: Sequence[str], intercept: float, weights: Sequence[float]) -> Column:
    """The fitted value as a column expression."""
    out = F.lit(float(intercept))
    for f, w in zip(features, weights):
        out = out + F.lit(float(w)) * F.col(f)
    return out
