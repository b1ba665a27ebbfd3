"""Default scoring and replayed forecasts against plain loops; all figures are made up."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tidewell.operators.series_models import arima_cls_forecast, replay_forecasts
from tidewell.plans import risk, scoring


def test_area_under_roc_with_ties(spark):
    rng = np.random.default_rng(1)
    score, label = rng.integers(0, 20, 300) / 20, rng.integers(0, 2, 300)
    df = spark.createDataFrame([(float(s), int(y)) for s, y in zip(score, label)], "s double, y int").repartition(5)
    wins = [(a > b) + (a == b) / 2 for a in score[label == 1] for b in score[label == 0]]
    assert np.isclose(scoring.area_under_roc(df, "s", F.col("y") == 1), np.mean(wins))
    assert scoring.area_under_roc(df.where("y = 1"), "s", F.col("y") == 1) is None


@pytest.fixture(scope="module")
def observations():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 10))
    y = (x[:, 0] - x[:, 3] + rng.normal(size=400) / 3 > 0).astype(int)
    x[rng.random(x.shape) < 0.1] = np.nan
    return [(i, int(t), *[None if np.isnan(v) and i % 2 else float(v) for v in r]) for i, (r, t) in enumerate(zip(x, y))]


def run(spark, rows, folder):
    kind = "obs_id long, defaulted int, " + ", ".join(f"{f} double" for f in risk.FEATURES)
    spark.createDataFrame(rows, kind).repartition(3).write.parquet(f"{folder}/risk_factors.parquet")
    return {r.obs_id: r for r in scoring.score_default_risk(spark, str(folder), f"{folder}/out").collect()}


def test_held_out_rows_do_not_touch_the_model(spark, observations, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    first = run(spark, observations, tmp_path / "a")
    test = {i for i, r in first.items() if r.split == "test"}
    changed = [(i, 1 - y, *[1e6] * 10) if i in test else (i, y, *x) for i, y, *x in observations]
    second = run(spark, changed, tmp_path / "b")
    assert len(first) == 400 and len(test) == 80
    assert all(first[i] == second[i] for i in first if i not in test)
    statement = [PipelineModel.load(f"{tmp_path}/{k}/out/model").stages[0].getStatement() for k in "ab"]
    assert statement[0] == statement[1]
    known = {i: y for i, y, *_ in observations}
    assert np.mean([first[i].predicted == known[i] for i in test]) > 0.8
    train = [i for i in first if i not in test]
    assert abs(np.mean([first[i].probability for i in train]) - np.mean([known[i] for i in train])) < 0.001


@pytest.mark.parametrize("days", [27, 37, 38, 143])
def test_replayed_forecasts_equal_new_fits(days):
    rng = np.random.default_rng(days)
    v = 50 + 10 * np.sin(np.arange(days) * 2 * np.pi / 7) + rng.normal(size=days).cumsum()
    want = {"arima": [], "lag": [], "last_week": []}
    for start in [s for s in range(days - 10, -1, -10) if s >= 28][::-1]:
        past, truth = v[:start], v[start : start + 10]
        want["arima"].append(arima_cls_forecast(past, 5, 10) - truth)
        slope, base = np.polyfit(past[:-1], past[1:], 1)
        line, week = [past[-1]], list(past)
        for _ in range(10):
            line.append(base + slope * line[-1])
            week.append(week[-7])
        want["lag"].append(np.array(line[1:]) - truth)
        want["last_week"].append(np.array(week[start:]) - truth)
    got = replay_forecasts(v)
    assert all(len(got[m]) == len(want[m]) == max(days - 28, 0) // 10 for m in want)
    assert all(np.allclose(got[m], np.array(want[m]).reshape(-1, 10)) for m in want)


def test_a_constant_past_has_no_line():
    got = replay_forecasts(np.full(50, 3.0))
    assert [len(got[m]) for m in ("arima", "lag", "last_week")] == [2, 0, 2] and np.allclose(got["arima"], 0)
