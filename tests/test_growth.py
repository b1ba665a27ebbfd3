"""Jobs whose tasks stay small as tables grow."""

import datetime as dt
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

from tidewell.operators.relational import count_distinct_rows
from tidewell.operators.series_models import additive_forecast_frame
from tidewell.plans.energy import readings_quality_index
from tidewell.plans.segments import in_fixed_places


@contextmanager
def _setting(spark, key, value):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_forecast_of_one_series_in_any_row_order():
    days = np.arange(np.datetime64("2026-01-05"), np.datetime64("2026-03-02"))
    # Every Monday is higher by 7.
    values = 10.0 + 7.0 * (np.arange(len(days)) % 7 == 0)
    shuffled = np.random.default_rng(1).permutation(len(days))
    series = pa.table({"k": np.full(len(days), 3), "day": days[shuffled], "value": values[shuffled]})
    rows = additive_forecast_frame(["k"], 7)(series).to_pylist()
    assert [r["day"] for r in rows] == [dt.date(2026, 1, 5) + dt.timedelta(days=i) for i in range(len(days) + 7)]
    assert [r["y"] for r in rows] == [*values, *[None] * 7] and {r["k"] for r in rows} == {3}
    ahead = [r["yhat"] for r in rows if r["is_forecast"]]
    assert len(ahead) == 7 and max(ahead) == ahead[0] > 15


def test_few_profiles_lie_in_few_tasks(spark):
    profiles = spark.range(500).withColumnRenamed("id", "consumer_id")
    with _setting(spark, "spark.sql.shuffle.partitions", "60"):
        placed = in_fixed_places(profiles)
    assert placed.rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism and placed.count() == 500


def test_distinct_rows_are_counted_without_copies_of_the_table(spark, sf001):
    rows = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, None), (None, 2)], "a int, b int")
    assert count_distinct_rows(rows, ["a", "b"], "n").first().n == 2 and count_distinct_rows(rows, ["a"], "n").first().n == 2
    assert "Expand" not in _plan(readings_quality_index(spark, sf001))
