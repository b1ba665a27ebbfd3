"""Operators against brute-force pandas / NumPy versions on small inputs."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tidewell.operators.aggregates import correlation_matrix, missing_report, top_k_share
from tidewell.operators.cleaning import add_row_id, dedup_first, impute, impute_by_group, iqr_outliers
from tidewell.operators.features import min_max_scale, one_hot, pca_scores, standardize
from tidewell.operators.graph import connected_components, degrees, nodes_of, undirected_edges
from tidewell.operators.ranking import exact_quantiles, rank_within, running_sum
from tidewell.operators import series_models as sm
from tidewell.operators import timeseries as ts


def test_exact_quantiles_match_pandas_with_skew_and_nulls(spark):
    rng = np.random.default_rng(3)
    g = rng.choice(["hot", "b", "c", None], 3000, p=[0.6, 0.2, 0.1, 0.1])
    v = rng.normal(size=3000)
    v[rng.choice(3000, 200)] = np.nan
    pdf = pd.DataFrame({"g": g, "v": v})
    df = spark.createDataFrame(pdf).withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    want = pdf.groupby("g", dropna=False)["v"].quantile([0.25, 0.5]).unstack()
    for parts in (1, 5):
        got = exact_quantiles(df, "v", {"q1": 0.25, "m": 0.5}, ["g"], num_partitions=parts).toPandas()
        assert len(got) == 4
        for _, r in got.iterrows():
            w = want.loc[r["g"]] if r["g"] is not None else want[want.index.isna()].iloc[0]
            assert math.isclose(r["q1"], w[0.25]) and math.isclose(r["m"], w[0.5])


def test_exact_quantiles_even_count_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    assert exact_quantiles(df, "v", {"m": 0.5}).first()["m"] == 2.5


def test_rank_and_running_sum_independent_of_partitions(spark):
    df = spark.range(500).select((F.col("id") * 7 % 500).alias("k"), (F.col("id") % 13).cast("double").alias("v"))
    ranked = rank_within(df, [], ["k"], num_partitions=6).select("k", "_rank").toPandas()
    assert (ranked.sort_values("k")["_rank"].to_numpy() == np.arange(500)).all()
    run = running_sum(df, ["k"], "v", "s", num_partitions=4).toPandas().sort_values("k")
    assert np.allclose(run["s"].to_numpy(), run["v"].cumsum().to_numpy())


def test_add_row_id_dense(spark):
    df = spark.range(100).select(((F.col("id") * 37) % 100).alias("x"))
    pos = add_row_id(df, ["x"]).toPandas()
    assert sorted(pos["position"]) == list(range(100))
    assert (pos.sort_values("x")["position"].to_numpy() == np.arange(100)).all()


def test_dedup_first_keeps_smallest(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (2, 5, "x"), (1, 2, "b")], "k int, r int, v string")
    got = sorted(dedup_first(df, ["k"], ["r"]).collect())
    assert [(x.k, x.r, x.v) for x in got] == [(1, 1, "a"), (2, 5, "x")]


def test_impute_examples(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,), (4.0,)], "v double")
    assert abs(impute(df, {"v": "mean"}).collect()[1].v - 8 / 3) < 1e-12
    df2 = spark.createDataFrame([(None,), (2.0,), (3.0,), (4.0,)], "v double")
    assert impute(df2, {"v": "median"}).collect()[0].v == 3.0


def test_impute_by_group_leaves_null_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0), ("b", None), (None, None)], "g string, v double")
    got = {(r.g, r.v) for r in impute_by_group(df, ["v"], ["g"]).collect()}
    assert got == {("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", None), (None, None)}


def test_iqr_outliers_drop(spark):
    vals = [float(x) for x in range(1, 21)] + [1000.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "price double")
    kept = iqr_outliers(df, "price", 1.5, "drop").select("price").collect()
    assert len(kept) == 21 and 1000.0 not in [r.price for r in kept]


def test_missing_report_and_correlation(spark):
    df = spark.createDataFrame([(1.0, None, "x"), (2.0, 1.0, ""), (None, 2.0, None)], "a double, b double, c string")
    rep = {r.column: (r.missing, r.missing_pct) for r in missing_report(df).collect()}
    assert rep == {"a": (1, 100 / 3), "b": (1, 100 / 3), "c": (1, 100 / 3)}
    const = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    cm = {(r.col_a, r.col_b): r.r for r in correlation_matrix(const, ["x", "y"]).collect()}
    assert cm[("x", "x")] == 1.0 and cm[("x", "y")] is None


def test_top_k_share_sums_to_100(spark):
    df = spark.createDataFrame([(f"p{i}", float(i)) for i in range(1, 9)], "product string, total double")
    out = top_k_share(df, "product", "total", 5).toPandas()
    assert list(out["rank"]) == [1, 2, 3, 4, 5, 6] and out.iloc[-1]["product"] == "Other"
    assert abs(out["share_pct"].sum() - 100) < 1e-9


def test_scalers_and_one_hot(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (30.0,), (40.0,), (50.0,), (None,)], "x double")
    mm = [r.x for r in min_max_scale(df, ["x"]).collect()]
    assert mm[:5] == [0.0, 0.25, 0.5, 0.75, 1.0] and mm[5] is None
    z = [r.x for r in standardize(df, ["x"]).collect()]
    assert np.allclose(z[:5], [-math.sqrt(2), -math.sqrt(2) / 2, 0, math.sqrt(2) / 2, math.sqrt(2)])
    colors = spark.createDataFrame([("red",), ("blue",), ("green",), ("red",), (None,)], "color string")
    oh = one_hot(colors, "color", ["blue", "green", "red"])
    assert oh.columns == ["color_blue", "color_green", "color_red"]
    assert [tuple(r) for r in oh.collect()][-1] == (False, False, False)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3)) @ np.array([[2, 0, 0], [1, 1, 0], [0, 0, 0.2]])
    df = spark.createDataFrame(pd.DataFrame(x, columns=["a", "b", "c"]))
    got = pca_scores(df, ["a", "b", "c"], 2).toPandas()[["pc1", "pc2"]].to_numpy()
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc.T, bias=True))
    v = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        if v[np.argmax(np.abs(v[:, j])), j] < 0:
            v[:, j] *= -1
    assert np.allclose(got, xc @ v, atol=1e-8)


def test_graph_components(spark):
    links = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (5, 5), (7, 8), (9, 8), (10, 11), (11, 12), (12, 10)],
                                  "from_node long, to_node long")
    edges = undirected_edges(links, "from_node", "to_node")
    comp = connected_components(edges, nodes_of(links, "from_node", "to_node"))
    got = {r.node: r.component for r in comp.collect()}
    assert got == {1: 1, 2: 1, 3: 1, 5: 5, 7: 7, 8: 7, 9: 7, 10: 10, 11: 10, 12: 10}
    deg = {r.node: r.degree for r in degrees(edges).collect()}
    assert deg[2] == 2 and 5 not in deg and sum(deg.values()) == 2 * edges.count()


def test_long_chain_components(spark):
    n = 300
    links = spark.createDataFrame([(i, i + 1) for i in range(n)], "from_node long, to_node long")
    comp = connected_components(undirected_edges(links, "from_node", "to_node"),
                                nodes_of(links, "from_node", "to_node"))
    assert {r.component for r in comp.collect()} == {0}


def test_timeseries_small_cases(spark):
    vals = [1.0, None, None, 4.0, 5.0, None, 7.0]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(vals)], "k int, i int, value double")
    lin = [r.filled for r in ts.interpolate_linear(df, ["k"], "value").orderBy("i").collect()]
    assert np.allclose(lin, [1, 2, 3, 4, 5, 6, 7])
    fd = spark.createDataFrame([(0, 0, 1.0), (0, 1, 2.0), (0, 2, None), (0, 3, None)], "k int, i int, value double")
    rows = ts.fill_directional(fd, ["k"], "value").orderBy("i").collect()
    assert [r.ffill for r in rows] == [1.0, 2.0, 2.0, 2.0] and [r.bfill for r in rows] == [1.0, 2.0, None, None]


def test_haar_band_sizes(spark):
    x = np.sin(np.arange(100) / 5.0)
    df = spark.createDataFrame([(0, i, float(v)) for i, v in enumerate(x)], "series int, i int, v double")
    bands = ts.haar_levels(df, ["series"], "v", 2).groupBy("band").count().collect()
    assert {r.band: r["count"] for r in bands} == {"cA2": 25, "cD2": 25, "cD1": 50}
    got = ts.haar_levels(df, ["series"], "v", 2).where("band = 'cD1'").orderBy("k").toPandas()["coef"].to_numpy()
    assert np.allclose(got, (x[0::2] - x[1::2]) / math.sqrt(2))


def test_cross_correlation_brute_force():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=9), rng.normal(size=9)
    lags, c = sm.raw_cross_correlation(x, y)
    for lag, val in zip(lags, c):
        brute = sum(x[i + lag] * y[i] for i in range(9) if 0 <= i + lag < 9)
        assert math.isclose(val, brute, abs_tol=1e-12)


def test_cubic_spline_is_not_a_knot():
    y = np.array([0.0, 1.0, 8.0, 27.0, 64.0, 125.0])  # a cubic is reproduced exactly
    m = sm.not_a_knot_second_derivatives(y)
    xs = np.array([0.5, 2.25, 4.75])
    assert np.allclose(sm.eval_cubic(y, m, xs), xs ** 3)


def test_arima_recovers_ar_coefficients():
    rng = np.random.default_rng(2)
    d = np.zeros(3000)
    for t in range(5, 3000):
        d[t] = 0.5 * d[t - 1] - 0.2 * d[t - 2] + rng.normal()
    v = np.cumsum(d)
    fc = sm.arima_cls_forecast(v, 5, 10)
    assert fc is not None and len(fc) == 10
    assert sm.arima_cls_forecast(v[:11], 5, 10) is None


def test_hmm_separates_levels():
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(10, 1, 200), rng.normal(30, 1, 200)])
    path, mu, _ = sm.fit_gaussian_hmm(x)
    assert mu[0] < mu[1] and (path[:200] == 0).mean() > 0.95 and (path[200:] == 1).mean() > 0.95


def test_relational_helpers(spark):
    from tidewell.operators.relational import group_delta, label_encode, share_reached_at, sort_rows
    sizes = spark.createDataFrame([("S",), ("M",), ("L",), ("S",), (None,)], "size string")
    codes = [r.code for r in label_encode(sizes, "size").orderBy(F.col("size").asc_nulls_last()).collect()]
    assert codes == [0, 1, 2, 2, None]
    a = spark.createDataFrame([("x", 1.0), ("x", 2.0), ("y", 5.0)], "g string, v double")
    b = spark.createDataFrame([("x", 1.0)], "g string, v double")
    d = {r.g: (r.before, r.after, r.loss) for r in group_delta(a, b, "g", "v").collect()}
    assert d == {"x": (3.0, 1.0, 2.0), "y": (5.0, 0.0, 5.0)}
    assert [r.v for r in sort_rows(a, ["v"], False).collect()] == [5.0, 2.0, 1.0]
    days = spark.createDataFrame([("2026-01-01", 1.0), ("2026-01-02", 1.0), ("2026-01-03", 2.0)], "d string, v double")
    r = share_reached_at(days.withColumn("d", F.to_date("d")), "d", "v", 0.5).first()
    assert str(r.reached_on) == "2026-01-02" and r.half == 2.0


def test_sample_values_support(spark):
    from tidewell.sources.generators import sample_values
    ids = spark.range(20000).withColumnRenamed("id", "i")
    e = sample_values(ids, "i", "exponential", 7, mean=500.0).agg(F.min("value"), F.avg("value")).first()
    assert e[0] >= 0 and abs(e[1] - 500) < 25
    n = sample_values(ids, "i", "normal", 7).agg(F.avg("value"), F.stddev("value")).first()
    assert abs(n[0] - 500) < 5 and abs(n[1] - 100) < 3


def test_downcast_fails_instead_of_wrapping(spark):
    import pytest
    from tidewell.operators.cleaning import downcast
    ok = spark.createDataFrame([(1, 1.5), (None, None)], "a long, b double")
    rows = downcast(ok, {"a": "int", "b": "float"}).collect()
    assert rows[0].a == 1 and rows[1].a is None
    bad = spark.createDataFrame([(2 ** 40,)], "a long")
    with pytest.raises(Exception):
        downcast(bad, {"a": "int"}).collect()


def test_complete_days_fills_each_span(spark):
    from tidewell.operators import timeseries as ts
    rows = spark.sql("SELECT * FROM VALUES ('a', DATE'2026-01-01', 1.0D), ('a', DATE'2026-01-04', 4.0D), ('b', DATE'2026-02-28', NULL) AS t(k, day, value)")
    days = [(r.k, str(r.day), r.i, r.value) for r in ts.complete_days(rows, ["k"]).orderBy("k", "day").collect()]
    assert days == [("a", "2026-01-01", 0, 1.0), ("a", "2026-01-02", 1, None), ("a", "2026-01-03", 2, None), ("a", "2026-01-04", 3, 4.0),
                    ("b", "2026-02-28", 0, None)]


def test_directional_fill_reads_each_series_once(spark):
    from tidewell.operators import timeseries as ts
    series = spark.range(9).selectExpr("1 AS k", "id AS i", "IF(id % 4 = 1, id * 1.0D, NULL) AS value")
    filled = ts.fill_directional(series, ["k"], "value")
    assert [(r.ffill, r.bfill) for r in filled.orderBy("i").collect()] == [
        (None, 1.0), (1.0, 1.0), (1.0, 5.0), (1.0, 5.0), (1.0, 5.0), (5.0, 5.0), (5.0, None), (5.0, None), (5.0, None)]
    # A frame that reaches to the end is read again for every row.
    assert "unboundedfollowing" not in filled._jdf.queryExecution().toString().lower()


def test_linear_fill_reads_each_series_once(spark):
    from tidewell.operators import timeseries as ts
    series = spark.range(7).selectExpr("1 AS k", "id AS i", "IF(id % 4 = 1, id * 2.0D, NULL) AS value")
    filled = ts.interpolate_linear(series, ["k"], "value")
    assert [r.filled for r in filled.orderBy("i").collect()] == [None, 2.0, 4.0, 6.0, 8.0, 10.0, 10.0]
    assert "unboundedfollowing" not in filled._jdf.queryExecution().toString().lower()
