"""Risk-observation jobs: imputation, scaling, models and model selection.

Input table: ``risk_factors`` -- ten numeric risk features (about 1.5%
missing each, rare extreme liquidity), a skewed sector label and the
training labels ``risk_score`` and ``defaulted``.

Train and test rows come from one exact, reproducible split (a hashed
order of obs_id, not ``randomSplit``), so every model job sees the same
rows on any cluster.  Linear models are solved from distributed Gram sums;
logistic regression, the perceptron and k-means use MLlib.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewell.operators.cleaning import drop_missing, impute
from tidewell.operators.clusters import best_kmeans, centre_distance
from tidewell.operators.features import min_max_scale, one_hot, pca_scores, reconstruction_error, standardize
from tidewell.operators.forests import forest_nodes, forest_predictions
from tidewell.operators.models import (
    bayesian_ridge, contiguous_folds, dbscan_2d, exact_split, isolation_forest_scores,
    recursive_elimination, stratified_folds,
)
from tidewell.operators.ranking import rank_within
from tidewell.plans.outputs import RunOutputs
from tidewell.session import read_table

FEATURES = ["volatility", "debt_ratio", "inflation", "rate_change", "liquidity", "leverage",
            "growth", "spread", "beta", "momentum"]
# "Unlimited" for random forests.
MAX_TREE_DEPTH = 30


def _risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_factors")


def _complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with every feature present (NaN counts as missing)."""
    return drop_missing(_risk(spark, data_dir), FEATURES)


def _split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return exact_split(_complete(spark, data_dir), "obs_id", 0.2, seed)


def _assembled(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    return VectorAssembler(inputCols=cols or FEATURES, outputCol="features").transform(df)


# --------------------------------------------------------------------------
# Cleaning and scaling
# --------------------------------------------------------------------------

def impute_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill for volatility, debt ratio, inflation; mean fill for liquidity."""
    r = _risk(spark, data_dir).select("obs_id", "volatility", "debt_ratio", "inflation", "liquidity")
    return impute(r, {"volatility": "median", "debt_ratio": "median", "inflation": "median",
                      "liquidity": "mean"})


IMPUTE_RISK_FEATURES_SQL = """
SELECT obs_id, coalesce(volatility, (SELECT quantile_cont(volatility, 0.5) FROM risk_factors)) AS volatility,
       coalesce(debt_ratio, (SELECT quantile_cont(debt_ratio, 0.5) FROM risk_factors)) AS debt_ratio,
       coalesce(inflation, (SELECT quantile_cont(inflation, 0.5) FROM risk_factors)) AS inflation,
       coalesce(liquidity, (SELECT avg(liquidity) FROM risk_factors)) AS liquidity
FROM risk_factors
"""


def drop_incomplete_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk observations with no missing value in any column."""
    return drop_missing(_risk(spark, data_dir))


DROP_INCOMPLETE_RISK_SQL = "SELECT * FROM risk_factors WHERE " + " AND ".join(
    [f"{c} IS NOT NULL AND NOT isnan({c})" for c in FEATURES + ["risk_score"]]
    + ["obs_id IS NOT NULL", "sector IS NOT NULL", "defaulted IS NOT NULL"])


def min_max_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility, debt ratio and liquidity scaled to [0, 1]."""
    cols = ["volatility", "debt_ratio", "liquidity"]
    return min_max_scale(_risk(spark, data_dir).select("obs_id", *cols), cols)


MIN_MAX_SCALE_SQL = "SELECT obs_id, " + ", ".join(
    f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 ELSE ({c} - min({c}) OVER ()) / "
    f"(max({c}) OVER () - min({c}) OVER ()) END * CASE WHEN {c} IS NULL THEN NULL ELSE 1 END AS {c}"
    for c in ["volatility", "debt_ratio", "liquidity"]) + " FROM risk_factors"


def standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility, debt ratio and liquidity standardised with the population std."""
    cols = ["volatility", "debt_ratio", "liquidity"]
    return standardize(_risk(spark, data_dir).select("obs_id", *cols), cols)


STANDARDIZE_SQL = "SELECT obs_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
    for c in ["volatility", "debt_ratio", "liquidity"]) + " FROM risk_factors"

SECTOR_LEVELS = ["agriculture", "energy", "retail", "services", "transport"]


def one_hot_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boolean column per sector level, none dropped, sector removed."""
    return one_hot(_risk(spark, data_dir).select("obs_id", "sector"), "sector", SECTOR_LEVELS)


ONE_HOT_SECTOR_SQL = "SELECT obs_id, " + ", ".join(
    f"coalesce(sector = '{lv}', false) AS sector_{lv}" for lv in SECTOR_LEVELS) + " FROM risk_factors"


# --------------------------------------------------------------------------
# Splits and linear models
# --------------------------------------------------------------------------

def train_test_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Exact 80/20 split of complete observations, reproducible on any layout."""
    return exact_split(_complete(spark, data_dir).select("obs_id"), "obs_id", test_size, seed)


def cross_validate_risk(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold MSE of OLS of risk score on three features, contiguous folds.

    One Gram aggregate per fold; each fold's model is the total minus that
    fold's sums, so the data is read twice in all (sums, then errors).
    """
    feats = ["volatility", "debt_ratio", "inflation"]
    rows = _risk(spark, data_dir).where(" AND ".join(f"{c} IS NOT NULL" for c in feats)) \
        .select("obs_id", *feats, "risk_score")
    foldded = contiguous_folds(rows, "obs_id", folds)
    parts = [F.count(F.lit(1)).alias("n"), F.sum("risk_score").alias("sy"),
             F.sum(F.col("risk_score") ** 2).alias("syy")]
    for i, a in enumerate(feats):
        parts.append(F.sum(a).alias(f"s{i}"))
        parts.append(F.sum(F.col(a) * F.col("risk_score")).alias(f"sy{i}"))
        for j in range(i, len(feats)):
            parts.append(F.sum(F.col(a) * F.col(feats[j])).alias(f"s{i}_{j}"))
    sums = {r["fold"]: r for r in foldded.groupBy("fold").agg(*parts).collect()}
    d = len(feats) + 1

    def raw_gram(keys):
        xtx = np.zeros((d, d))
        xty = np.zeros(d)
        for k in keys:
            r = sums[k]
            xtx[0, 0] += r["n"]
            xty[0] += r["sy"]
            for i in range(len(feats)):
                xtx[0, i + 1] += r[f"s{i}"]
                xty[i + 1] += r[f"sy{i}"]
                for j in range(i, len(feats)):
                    xtx[i + 1, j + 1] += r[f"s{i}_{j}"]
        return np.triu(xtx) + np.triu(xtx, 1).T, xty

    coefs = {}
    for k in sums:
        xtx, xty = raw_gram([f for f in sums if f != k])
        coefs[k] = np.linalg.pinv(xtx) @ xty
    pred = None
    for k, w in coefs.items():
        expr = F.lit(float(w[0]))
        for i, a in enumerate(feats):
            expr = expr + F.lit(float(w[i + 1])) * F.col(a)
        pred = F.when(F.col("fold") == k, expr) if pred is None else pred.when(F.col("fold") == k, expr)
    scored = foldded.withColumn("__err", (F.col("risk_score") - pred) ** 2)
    return scored.groupBy("fold").agg(F.count(F.lit(1)).alias("rows"), (-F.avg("__err")).alias("neg_mse"))


def bayesian_ridge_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bayesian ridge regression of risk score on three features."""
    feats = ["volatility", "debt_ratio", "inflation"]
    rows = _risk(spark, data_dir).where(" AND ".join(f"{c} IS NOT NULL" for c in feats))
    fit = bayesian_ridge(rows, feats, "risk_score")
    data = [("intercept", float(fit["intercept"]))] + [(f, float(w)) for f, w in zip(feats, fit["coef"])]
    return spark.createDataFrame([(t, c, float(fit["alpha"]), float(fit["lambda"])) for t, c in data],
                                 "term string, coef double, alpha double, lambda double")


def rfe_risk(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Recursive feature elimination with least squares, keeping three."""
    ranks = recursive_elimination(_complete(spark, data_dir), FEATURES, "risk_score", keep)
    return spark.createDataFrame([(f, int(r), r == 1) for f, r in ranks], "feature string, rank int, kept boolean")


def pca_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal-component scores of the centred, unscaled features."""
    return pca_scores(_complete(spark, data_dir), FEATURES, 2).select("obs_id", "pc1", "pc2")


def rank_k_reconstruction(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per-row squared error of the rank-5 principal-component reconstruction."""
    return reconstruction_error(_complete(spark, data_dir), FEATURES, k).select("obs_id", "error")


# --------------------------------------------------------------------------
# MLlib models
# --------------------------------------------------------------------------

def logistic_default(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """L2 logistic regression of default on the ten features (C = 1, unscaled).

    The objective 0.5 |w|^2 + C * sum(log-loss) equals MLlib's mean log-loss
    plus regParam / 2 |w|^2 with regParam = 1 / (C * n); the intercept is
    not penalised and features are not standardised.
    """
    data = _assembled(_split(spark, data_dir)).withColumn("label", F.col("defaulted").cast("double")).cache()
    try:
        train = data.where(F.col("split") == "train")
        n = train.count()
        model = LogisticRegression(regParam=1.0 / (c * max(n, 1)), elasticNetParam=0.0, standardization=False,
                                   maxIter=500, tol=1e-10).fit(train)
        test = model.transform(data.where(F.col("split") == "test"))
        prob = vector_to_array("probability")[1]
        acc = test.agg(F.avg(((prob >= 0.5).cast("int") == F.col("defaulted")).cast("double"))).first()[0]
        coefs = [("intercept", float(model.intercept))] + \
            [(f, float(w)) for f, w in zip(FEATURES, model.coefficients.toArray())]
    finally:
        data.unpersist()
    return spark.createDataFrame([(t, w, acc) for t, w in coefs], "term string, coef double, test_accuracy double")


def _root(n: int) -> int:
    """How many of ``n`` features a node of a classifier's tree tries."""
    return math.ceil(math.sqrt(n))


def forest_default_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Random-forest classifier of default; predictions for the test rows."""
    held = F.when(F.col("split") == "test", 0).otherwise(-1)
    rows = _split(spark, data_dir).select("obs_id", *FEATURES, "defaulted", "split")
    pred = forest_predictions(rows, FEATURES, "defaulted", held, [100], [MAX_TREE_DEPTH], _root(len(FEATURES)), seed)
    prob = F.col(f"p_100_{MAX_TREE_DEPTH}")
    return pred.select("obs_id", prob.alias("probability"), (prob >= 0.5).cast("int").alias("predicted"))


def forest_risk_regressor(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Random-forest regression of risk score; predictions for the test rows."""
    held = F.when(F.col("split") == "test", 0).otherwise(-1)
    rows = _split(spark, data_dir).select("obs_id", *FEATURES, "risk_score", "split")
    pred = forest_predictions(rows, FEATURES, "risk_score", held, [100], [MAX_TREE_DEPTH], len(FEATURES), seed)
    return pred.select("obs_id", F.col(f"p_100_{MAX_TREE_DEPTH}").alias("prediction"))


def risk_feature_importance(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Impurity importance of volatility, debt ratio and inflation for risk score."""
    feats = ["volatility", "debt_ratio", "inflation"]
    rows = drop_missing(_risk(spark, data_dir), feats).select("obs_id", *feats, "risk_score")
    nodes = forest_nodes(rows, feats, "risk_score", 100, MAX_TREE_DEPTH, len(feats), seed)
    gains = {r["feature"]: r["gain"] for r in nodes.where("feature IS NOT NULL").groupBy("feature").agg(F.sum("gain").alias("gain")).collect()}
    total = sum(gains.values()) or 1.0
    return spark.createDataFrame([(f, gains.get(f, 0.0) / total) for f in feats], "feature string, importance double")


def mlp_default_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """10-64-32-2 perceptron classifier of default on standardised features."""
    data = _assembled(_split(spark, data_dir)).withColumn("label", F.col("defaulted").cast("double"))
    pipe = Pipeline(stages=[
        StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
        MultilayerPerceptronClassifier(featuresCol="scaled", labelCol="label", layers=[len(FEATURES), 64, 32, 2],
                                       maxIter=300, seed=seed, blockSize=128),
    ])
    model = pipe.fit(data.where(F.col("split") == "train"))
    pred = model.transform(data.where(F.col("split") == "test"))
    prob = vector_to_array("probability")[1]
    return pred.select("obs_id", prob.alias("probability"), (prob >= 0.5).cast("int").alias("predicted"))


def kmeans_risk(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 42, starts: int = 10,
                out_dir: str | None = None) -> DataFrame:
    """k-means (k = 4) on four unscaled features, best of ten seeded starts."""
    out = RunOutputs(spark, "kmeans_risk", out_dir)
    feats = ["volatility", "debt_ratio", "liquidity", "leverage"]
    data = _assembled(drop_missing(_risk(spark, data_dir), feats).select("obs_id", *feats), feats)
    model, cost = best_kmeans(data, k, seed, starts)
    centres = [c.tolist() for c in model.clusterCenters()]
    out.metric("centres", centres)
    out.metric("total_cost", cost)
    out.flush()
    dist = centre_distance(vector_to_array("features"), F.col("prediction"), centres)
    return model.transform(data).select(
        "obs_id", F.col("prediction").cast("int").alias("cluster"), dist.alias("distance"))


def dbscan_risk(spark: SparkSession, data_dir: str, eps: float = 0.01, min_samples: int = 5) -> DataFrame:
    """Density clusters on (debt_ratio, volatility); noise is -1."""
    rows = _risk(spark, data_dir).where(F.col("debt_ratio").isNotNull() & F.col("volatility").isNotNull())
    return dbscan_2d(rows, "obs_id", "debt_ratio", "volatility", eps, min_samples)


def isolation_forest_risk(spark: SparkSession, data_dir: str, contamination: float = 0.01,
                          seed: int = 42) -> DataFrame:
    """Isolation-forest scores; the most isolated 1% flagged -1."""
    scores = isolation_forest_scores(_complete(spark, data_dir), "obs_id", FEATURES, 100, 256, seed)
    ranked = rank_within(scores, [], [F.col("score").desc(), F.col("obs_id").asc()],
                         rank_col="__pos", size_col="__n")
    flag = F.when(F.col("__pos") < F.round(F.col("__n") * F.lit(contamination)), F.lit(-1)).otherwise(F.lit(1))
    return ranked.select("obs_id", "score", flag.cast("int").alias("flag"))


def grid_search_forest(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Forest size x depth grid by 3-fold stratified accuracy; refit and save the best.

    The refitted forest is saved as a table of nodes, ``best_model``.
    """
    out = RunOutputs(spark, "grid_search_forest", out_dir)
    rows = stratified_folds(_complete(spark, data_dir), "obs_id", "defaulted", 3, seed).select("obs_id", *FEATURES, "defaulted", "fold")
    sizes, depths = [10, 50, 100], [5, 10, MAX_TREE_DEPTH]
    pred = forest_predictions(rows, FEATURES, "defaulted", F.col("fold"), sizes, depths, _root(len(FEATURES)), seed, folds=3)
    grid = [(t, d) for t in sizes for d in depths]
    right = {g: ((F.col("p_%d_%d" % g) > 0.5).cast("int") == F.col("defaulted")).cast("double") for g in grid}
    means = pred.groupBy("fold").agg(*[F.avg(right[g]).alias("a_%d_%d" % g) for g in grid]).agg(*[F.avg("a_%d_%d" % g) for g in grid]).first()
    results = [(t, d, a or 0.0) for (t, d), a in zip(grid, means)]
    best = sorted(results, key=lambda r: (-r[2], r[0], r[1]))[0]
    out.table("best_model", forest_nodes(rows.drop("fold"), FEATURES, "defaulted", best[0], best[1], _root(len(FEATURES)), seed))
    out.metric("best", {"trees": best[0], "max_depth": best[1], "mean_accuracy": best[2]})
    out.flush()
    return spark.createDataFrame([(t, d, a, (t, d) == best[:2]) for t, d, a in results],
                                 "trees int, max_depth int, mean_accuracy double, best boolean")
