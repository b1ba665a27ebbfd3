"""k-means as the best of several seeded starts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, functions as F


def best_kmeans(data: DataFrame, k: int, seed: int, starts: int, features: str = "features") -> tuple[KMeansModel, float]:
    """The fit of ``starts`` ones with the least sum of squared distances, and that sum.

    The starts are independent fits on the cached rows, submitted as concurrent
    Spark jobs so that the executors stay busy between iterations.
    """
    data = data.cache()

    def fit(s: int):
        model = KMeans(k=k, seed=s, maxIter=100, tol=1e-9, initMode="k-means||", featuresCol=features).fit(data)
        return model.summary.trainingCost, s, model

    try:
        with ThreadPoolExecutor(max_workers=min(starts, 5)) as pool:
            fits = list(pool.map(fit, range(seed, seed + starts)))
    finally:
        data.unpersist()
    cost, _, model = min(fits, key=lambda f: (f[0], f[1]))
    return model, cost


def centre_distance(point: Column, cluster: Column, centres: list[list[float]]) -> Column:
    """Euclidean distance of an array ``point`` to the centre of its ``cluster`` (from 0)."""
    table = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    squares = F.zip_with(point, F.element_at(table, cluster + 1), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, v: total + v))
