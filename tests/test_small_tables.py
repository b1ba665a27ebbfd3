"""Whole jobs on tables of a few rows, with results worked out by hand.

All rows are made up for the tests.
"""

import datetime as dt

import numpy as np
import pytest

from tidewell.operators.aggregates import summarize
from tidewell.operators.cleaning import zscore
from tidewell.plans import energy, orders, upserts
from tidewell.streaming.ingest import hourly_consumption, latest_windows

D = dt.date
T = dt.datetime
NAN = float("nan")

READINGS = [
    (1, 1, 1, T(2025, 12, 31), 2.0, 10.0, "home"),
    (1, 1, 1, T(2025, 12, 31), 2.0, 10.0, "home"),  # sent twice
    (2, 1, 1, T(2026, 1, 1), 4.0, 20.0, "home"),
    (3, 2, 2, T(2026, 1, 1, 1), 10.0, 30.0, "home"),
    (4, 2, 2, T(2026, 1, 3), NAN, 25.0, "home"),
    (5, 3, 3, T(2026, 1, 3), 6.0, 20.0, "home"),
    (6, 4, 9, T(2026, 1, 1), 1.0, None, "shop"),  # a consumer that no table knows
]
CONSUMERS = [
    (1, "Ada", "person", "North", 10, D(2020, 2, 3)),
    (2, "Mill", "company", "North", 30, D(2021, 5, 6)),
    (3, "Bo", "person", "Harbour", 5, D(2022, 7, 8)),
    (4, "Cy", "person", "South", 7, None),
]
ORDERS = [
    (1, 1, "2026-01-05", " marrowby ", "tablet", 10.0),
    (2, 1, "2026-02-05", "Marrowby", "Tablet", 20.0),
    (3, 2, "no date", "Kelvindale", "Gizmo", 10.0),
    (4, 3, "2026-02-09", "Kelvindale", "TABLET", 40.0),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    readings = [(*r[:4], r[3] + dt.timedelta(minutes=5), *r[4:]) for r in READINGS]
    for name, rows, kind in (
        ("meter_readings", readings, "reading_id long, meter_id long, consumer_id long, reading_ts timestamp_ntz, "
         "received_ts timestamp_ntz, power_kw double, temperature_c double, category string"),
        ("consumers", CONSUMERS, "consumer_id long, name string, kind string, district string, contracted_kw long, signup_date date"),
        ("shop_orders", [(*r[:5], 1.0, r[5], 0.0, 5, r[5], None) for r in ORDERS],
         "row_no long, order_id long, order_date string, city string, product string, quantity double, price double, "
         "discount double, rating long, total double, note string"),
        ("product_catalog", [("Tablet", 7)], "product string, cost long"),
    ):
        spark.createDataFrame(rows, kind).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_demand_and_cost_of_a_reading(spark, tables):
    got = {r.reading_id: (r.demand, r.total_cost) for r in energy.energy_demand(spark, tables).collect()}
    assert len(got) == 6 and got[3] == (15.0, 18.0)
    assert got[4] == (None, None) and got[6] == (None, None)


def test_readings_above_both_medians(spark, tables):
    assert [r.reading_id for r in energy.readings_above_median(spark, tables).collect()] == [3]


def test_sample_keeps_all_or_nothing_of_a_reading(spark, tables):
    assert energy.sample_readings(spark, tables, 1.0).count() == 6
    assert energy.sample_readings(spark, tables, 0.0).count() == 0


def test_consumer_totals(spark, tables):
    assert rows_of(energy.balance_load(spark, tables)) == [(1, 6.0, 5.75, -0.25), (2, 10.0, 5.75, -4.25), (3, 6.0, 5.75, -0.25), (9, 1.0, 5.75, 4.75)]
    assert rows_of(energy.top_consumers_by_energy(spark, tables, 3)) == [
        (1, 2, 10.0, "Mill", "company"), (2, 1, 6.0, "Ada", "person"), (3, 3, 6.0, "Bo", "person")]
    assert rows_of(energy.consumer_features(spark, tables)) == [
        (1, "person", 2020, 2, 2, 1, 6.0, 3.0, 4.0), (2, "company", 2021, 5, 2, 1, 10.0, 10.0, 10.0),
        (3, "person", 2022, 7, 1, 1, 6.0, 6.0, 6.0), (4, "person", None, None, 0, 0, None, None, None)]


def test_district_figures(spark, tables):
    got = {r.district: (r.readings, round(r.efficiency, 9)) for r in energy.district_efficiency(spark, tables).collect()}
    assert got == {"North": (3, 4.8), "Harbour": (1, 5.4)}
    assert rows_of(energy.district_kw_per_consumer(spark, tables)) == [("North", 2, 40, 20.0), ("South", 1, 7, 7.0)]


def test_category_figures(spark, tables):
    got = {r.category: (r.mean_before, r.mean_after, r.delta) for r in energy.event_impact(spark, tables).collect()}
    assert got["shop"] == (None, 1.0, None) and np.allclose(got["home"], (2, 20 / 3, 14 / 3))
    assert rows_of(energy.monthly_category_energy(spark, tables)) == [(2025, 12, "home", 1, 2.0), (2026, 1, "home", 4, 20.0), (2026, 1, "shop", 1, 1.0)]


def test_daily_series(spark, tables):
    """The days of category home hold 2, 14, 0 and 6 kW."""
    def home(df, *cols):
        return [tuple(r) for r in df.where("category = 'home'").orderBy(df.columns[1]).select(*cols).collect()]

    assert home(energy.daily_energy_totals(spark, tables), "total_kw") == [(2.0,), (14.0,), (0.0,), (6.0,)]
    assert home(energy.daily_lags(spark, tables, (1, 3)), "lag_1", "lag_3") == [(None, None), (2.0, None), (14.0, None), (0.0, 2.0)]
    assert home(energy.decimate_daily(spark, tables), "i", "total_kw") == [(0, 2.0), (3, 6.0)]
    assert home(energy.weekly_energy_mean(spark, tables), "week_end", "days", "mean_kw") == [(D(2026, 1, 4), 4, 5.5)]
    assert home(energy.interpolate_at_times(spark, tables), "value")[:6] == [(2.0,), (5.0,), (8.0,), (11.0,), (14.0,), (10.5,)]
    r = home(energy.lag1_autocorrelation(spark, tables), "r")[0][0]
    assert np.isclose(r, np.corrcoef([2, 14, 0], [14, 0, 6])[0, 1])


def test_forecast_follows_trend_and_week(spark, tmp_path):
    """A series that is exactly a line plus a weekly pattern goes on as such."""
    week = [0, 5, 1, 0, 2, 9, 4]
    rows = [(i, 1, 1, T(2026, 1, 1) + dt.timedelta(days=i), 100.0 + i + week[i % 7]) for i in range(140)]
    kind = "reading_id long, meter_id long, consumer_id long, reading_ts timestamp_ntz, power_kw double"
    spark.createDataFrame(rows, kind).write.parquet(f"{tmp_path}/meter_readings.parquet")
    got = energy.additive_forecast(spark, str(tmp_path)).orderBy("day").collect()
    ahead = [r for r in got if r.is_forecast]
    assert len(got) == 150 and len(ahead) == 10 and all(r.y is None for r in ahead)
    assert np.allclose([r.yhat for r in ahead], [100 + i + week[i % 7] for i in range(140, 150)], atol=2)
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in got)


def test_orders_with_and_without_catalogue_entry(spark, tables):
    assert rows_of(orders.enrich_orders_catalog(spark, tables)) == [
        (1, 1, "Tablet", 7, True), (2, 1, "Tablet", 7, True), (3, 2, "Gizmo", None, False), (4, 3, "Tablet", 7, True)]
    assert rows_of(orders.catalog_unmatched_share(spark, tables)) == [("Gizmo", 1, 25.0)]


def test_best_month(spark, tables):
    assert rows_of(orders.best_month_for_cities(spark, tables)) == [(D(2026, 2, 1), 30.0)]


def test_rolling_mean_counts_observed_days(spark):
    from tidewell.operators.relational import rolling_mean
    df = spark.createDataFrame([(D(2026, 1, 1), 3.0), (D(2026, 1, 1), 3.0), (D(2026, 1, 5), None), (D(2026, 1, 9), 9.0)], "d date, v double")
    assert [r.rolling_2 for r in rolling_mean(df, "d", "v", 2).orderBy("d").collect()] == [6.0, 3.0, 4.5]


def test_latest_record_of_an_order_wins(spark, tables):
    got = {r.order_id: r.row_no for r in upserts.upsert_orders_latest(spark, tables).collect()}
    assert got == {1: 2, 2: 3, 3: 4}


def test_hourly_windows_over_several_feeds(spark, tmp_path):
    """A window that readings of a later run change has one final value."""
    kind = "reading_id long, consumer_id long, reading_ts timestamp_ntz, received_ts timestamp_ntz, power_kw double"
    hour = T(2026, 1, 1, 5)
    for part, rows in enumerate(([(1, 7, hour, hour, 2.0), (2, 7, hour, hour, NAN)], [(1, 7, hour, hour, 2.0), (3, 7, hour, hour, 5.0)])):
        df = spark.createDataFrame(rows, kind)
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        hourly_consumption(spark, f"{tmp_path}/feed", f"{tmp_path}/w", f"{tmp_path}/late", f"{tmp_path}/c", df.schema)
    assert rows_of(latest_windows(spark, f"{tmp_path}/w")) == [(7, hour, 3, 7.0, 5.0)]


def test_summary_of_a_column(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (6.0,)], "v double")
    assert [tuple(r) for r in summarize(df, ["v"]).collect()] == [("v", 3, 9.0, 3.0, 1.0, 6.0, 7 ** 0.5)]


def test_zscore_uses_the_population_deviation(spark):
    df = spark.createDataFrame([(2.0, 5.0), (4.0, 5.0), (None, 5.0)], "v double, same double")
    assert [r.z for r in zscore(df, "v").collect()] == [-1.0, 1.0, None]
    assert [r.z for r in zscore(df, "same").collect()] == [None] * 3
