"""Cases at the edge of what an operator promises, on small invented rows."""

import datetime as dt

import numpy as np
import pytest
from tidewell.operators.ranking import exact_quantiles
from tidewell.operators.relational import seasonal_spread
from tidewell.operators.series_models import quadratic_spline_fill
from tidewell.operators.timeseries import lag_regression
from tidewell.streaming.ingest import hourly_consumption, latest_windows
from tidewell.streaming.merge import latest_rows, number_ranges, upsert_batch


def test_quantiles_when_one_value_fills_most_rows(spark):
    values = [3.0] * 900 + [float(i) for i in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(6)
    row = exact_quantiles(df, "v", {"a": 0.02, "m": 0.5, "z": 0.97}).first()
    want = np.quantile(values, [0.02, 0.5, 0.97])
    assert row["n"] == 1000 and np.allclose([row["a"], row["m"], row["z"]], want)


def test_lag_regression_keeps_a_key_with_one_day(spark):
    df = spark.createDataFrame([("a", 0, 1.0), ("a", 1, 3.0), ("a", 2, 7.0), ("b", 0, 5.0)], "k string, i int, value double")
    got = {r.k: r for r in lag_regression(df, ["k"], "value").collect()}
    assert (got["a"].n, got["a"].slope, got["a"].intercept) == (2, 2.0, 1.0)
    assert (got["b"].n, got["b"].slope) == (0, None)


def test_month_without_totals_counts_as_zero(spark):
    rows = [("x", dt.date(2025, 1, 5), 10.0), ("x", dt.date(2025, 2, 5), None)]
    df = spark.createDataFrame(rows, "city string, day date, total double")
    assert seasonal_spread(df, "city", "day", "total").first()["spread"] == 10.0


def test_spline_follows_the_end_of_a_series_with_gaps():
    i = np.arange(700.0)
    truth = 20 * np.sin(i / 60)
    y = np.where(np.arange(700) % 5 == 0, truth, np.nan)
    error = np.abs(quadratic_spline_fill(i, y) - truth)
    assert error[350:].max() < 3


def test_batches_in_any_order_leave_the_latest_rows(spark, tmp_path):
    first = spark.createDataFrame([(k, 1) for k in range(50)] + [(None, 1)], "k int, v int")
    second = spark.createDataFrame([(7, 0), (7, 3), (7, 2), (500, 1)], first.schema)
    want = {**{k: 1 for k in range(50)}, None: 1, 7: 3, 500: 1}
    for name, batches in (("a", [first, second]), ("b", [second, first.limit(0), first])):
        for number, batch in enumerate(batches):
            assert upsert_batch(f"{tmp_path}/{name}", number, batch, ["k"], ["v"])
        # A repeated batch changes nothing.
        assert not upsert_batch(f"{tmp_path}/{name}", 0, first, ["k"], ["v"])
        assert {r.k: r.v for r in latest_rows(spark, f"{tmp_path}/{name}", ["k"], ["v"]).collect()} == want


def test_batch_that_was_cut_off_is_written_again(spark, tmp_path):
    df = spark.createDataFrame([(1, 1), (2, 1)], "k int, v int")
    df.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_path}/t/batch=0")
    assert upsert_batch(f"{tmp_path}/t", 0, df, ["k"], ["v"])
    assert latest_rows(spark, f"{tmp_path}/t", ["k"], ["v"]).count() == 2


@pytest.mark.parametrize("numbers", [[], [5], [-3, 0, 9, 10, 11, 400]])
def test_number_ranges_hold_every_row_once(spark, numbers):
    parts = [[r.n for r in p.collect()] for p in number_ranges(spark.createDataFrame([(n,) for n in numbers], "n long"), "n", 3)]
    assert len(parts) == 3 and [n for p in parts for n in sorted(p)] == numbers


def test_windows_do_not_depend_on_the_batches_of_a_feed(spark, tmp_path):
    """A feed split by meter arrives with old hours after new ones; all readings are on time."""
    kind = "reading_id long, consumer_id long, reading_ts timestamp_ntz, received_ts timestamp_ntz, power_kw double"
    start = dt.datetime(2026, 1, 1)
    rows = [(100 * m + h, m % 2, start + dt.timedelta(hours=h), start + dt.timedelta(hours=h + 1), float(h)) for m in range(4) for h in range(60)]
    for meter in range(4):
        df = spark.createDataFrame(rows[60 * meter : 60 * meter + 60], kind).coalesce(1)
        df.write.mode("append").parquet(f"{tmp_path}/feed")
        hourly_consumption(spark, f"{tmp_path}/feed", f"{tmp_path}/w", f"{tmp_path}/late", f"{tmp_path}/c", df.schema)
    got = latest_windows(spark, f"{tmp_path}/w").collect()
    assert len(got) == 120 and all((r.readings, r.sum_kw, r.max_kw) == (2, 2.0 * h, float(h)) for r in got for h in [(r.window_start - start).total_seconds() / 3600])


def test_late_readings_are_stored_once(spark, tmp_path):
    start = dt.datetime(2026, 1, 1)
    late = (1, 7, start, start + dt.timedelta(days=30), 2.0)
    kind = "reading_id long, consumer_id long, reading_ts timestamp_ntz, received_ts timestamp_ntz, power_kw double"
    df = spark.createDataFrame([late, late, (2, 7, start, start, 4.0)], kind)
    df.repartition(3).write.parquet(f"{tmp_path}/feed")
    hourly_consumption(spark, f"{tmp_path}/feed", f"{tmp_path}/w", f"{tmp_path}/late", f"{tmp_path}/c", df.schema)
    assert spark.read.parquet(f"{tmp_path}/late").count() == 1
    assert spark.read.parquet(f"{tmp_path}/w").select("readings", "sum_kw").first() == (1, 4.0)
