"""Model jobs on a made-up risk table whose labels follow a known rule."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewell.plans import risk

ROWS = 600


@pytest.fixture(scope="module")
def planted():
    """Four clusters in four features; the score is linear, and a high score means default."""
    rng = np.random.default_rng(11)
    x = pd.DataFrame(rng.normal(size=(ROWS, len(risk.FEATURES))), columns=risk.FEATURES)
    x["cluster"] = np.arange(ROWS) % 4
    x["liquidity"] += 40 * (x["cluster"] % 2)
    x["leverage"] += 40 * (x["cluster"] // 2)
    x["risk_score"] = 5 * x["debt_ratio"] + 2 * x["volatility"] + 0.5 * x["inflation"]
    x["defaulted"] = (x["risk_score"] > 0).astype("int32")
    x["obs_id"] = np.arange(ROWS)
    return x


@pytest.fixture(scope="module")
def tables(spark, planted, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("risk"))
    spark.createDataFrame(planted.drop(columns="cluster").assign(sector="retail")).write.parquet(f"{folder}/risk_factors.parquet")
    return folder


def accuracy(df, planted):
    got = df.toPandas().set_index("obs_id")
    assert len(got) == ROWS // 5 and got["probability"].between(0, 1).all()
    return (got["predicted"] == planted.loc[got.index, "defaulted"]).mean()


def test_logistic_regression_solves_its_equations(spark, tables, planted):
    """At the optimum, w = sum of (y - p) x, and the (y - p) sum to 0."""
    got = {r.term: r for r in risk.logistic_default(spark, tables).collect()}
    split = risk.train_test_split(spark, tables).toPandas()
    train = planted.loc[split.loc[split["split"] == "train", "obs_id"]]
    w = np.array([got[f].coef for f in risk.FEATURES])
    left = train["defaulted"] - 1 / (1 + np.exp(-(train[risk.FEATURES] @ w + got["intercept"].coef)))
    assert abs(left.sum()) < 1e-3 and np.allclose(train[risk.FEATURES].T @ left, w, atol=1e-2)
    assert got["intercept"].test_accuracy > 0.9


def test_classifiers_learn_the_rule(spark, tables, planted):
    assert accuracy(risk.forest_default_classifier(spark, tables), planted) > 0.85
    assert accuracy(risk.mlp_default_classifier(spark, tables), planted) > 0.85


def test_forest_regressor_explains_the_score(spark, tables, planted):
    got = risk.forest_risk_regressor(spark, tables).toPandas().set_index("obs_id")["prediction"]
    truth = planted.loc[got.index, "risk_score"]
    assert 1 - ((truth - got) ** 2).sum() / ((truth - truth.mean()) ** 2).sum() > 0.8


def test_importance_follows_the_weights(spark, tables):
    got = {r.feature: r.importance for r in risk.risk_feature_importance(spark, tables).collect()}
    assert got["debt_ratio"] > got["volatility"] > got["inflation"] and np.isclose(sum(got.values()), 1)


def test_kmeans_finds_the_planted_clusters(spark, tables, planted):
    got = risk.kmeans_risk(spark, tables).toPandas().set_index("obs_id").sort_index()
    names = ["volatility", "debt_ratio", "liquidity", "leverage"]
    assert (got.groupby(planted["cluster"])["cluster"].nunique() == 1).all() and got["cluster"].nunique() == 4
    centre = planted[names].groupby(planted["cluster"]).transform("mean")
    assert np.allclose(got["distance"], np.sqrt(((planted[names] - centre) ** 2).sum(axis=1)))


def test_reconstruction_error_is_what_the_kept_components_miss(spark, tables, planted):
    x = planted[risk.FEATURES].to_numpy()
    x = x - x.mean(axis=0)
    _, _, v = np.linalg.svd(x, full_matrices=False)
    missed = x - x @ v[:5].T @ v[:5]
    got = risk.rank_k_reconstruction(spark, tables).toPandas().sort_values("obs_id")["error"].to_numpy()
    ratio = got / (missed ** 2).sum(axis=1)
    assert np.allclose(ratio, ratio[0])  # a sum or a mean over the features


def test_grid_search_names_one_best_setting(spark, tables):
    got = risk.grid_search_forest(spark, tables).toPandas()
    assert len(got) == 9 and got["best"].sum() == 1 and got["mean_accuracy"].between(0.8, 1).all()
    assert got.loc[got["best"], "mean_accuracy"].iloc[0] == got["mean_accuracy"].max()


def test_incomplete_rows_are_dropped(spark, tmp_path):
    from tidewell.operators.cleaning import drop_missing
    df = spark.createDataFrame([(1, 1.0, "a"), (2, float("nan"), "a"), (3, None, "a"), (4, 2.0, None)], "i int, v double, s string")
    assert [r.i for r in drop_missing(df).orderBy("i").collect()] == [1]
    assert [r.i for r in drop_missing(df, ["v"]).orderBy(F.col("i")).collect()] == [1, 4]
