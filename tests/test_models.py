"""Models and text scoring on small inputs built by the tests."""

import datetime as dt
import math

import numpy as np
import pandas as pd
from tidewell.operators.regression import ols
from tidewell.operators.series_models import hidden_state_days


def _frame(spark, x, y, names):
    return spark.createDataFrame(pd.DataFrame(np.column_stack([x, y]), columns=[*names, "y"]))


def test_ols_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 3))
    y = 1.0 + 3 * x[:, 0] + 1.5 * x[:, 2] + rng.normal(scale=0.01, size=500)
    b, w = ols(_frame(spark, x, y, ["a", "b", "c"]), ["a", "b", "c"], "y")
    assert abs(b - 1) < 0.01 and np.allclose(w, [3, 0, 1.5], atol=0.01)


def test_hidden_states_of_series_with_different_lengths(spark):
    levels = {1: [10.0, 11.0] * 20 + [50.0, 51.0] * 20, 2: [5.0, 5.5, 90.0, 91.0] * 5, None: [1.0]}
    rows = [(k, dt.date(2026, 1, 1) + dt.timedelta(days=i), v) for k, values in levels.items() for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, day date, value double").repartition(3)
    got = hidden_state_days(df, "id").collect()
    assert sorted((str(r.id), r.day, r.value) for r in got) == sorted((str(k), d, v) for k, d, v in rows)
    assert all(r.state == (r.value > 30) for r in got if r.id is not None)
