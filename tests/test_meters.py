"""Cleaned meter readings, bills, overruns and order versions, worked out by hand on made-up rows."""

import datetime as dt

import pytest

from tidewell.plans import orders, upserts

T = dt.datetime
NAN = float("nan")
KIND = ("reading_id long, meter_id long, consumer_id long, reading_ts timestamp_ntz, received_ts timestamp_ntz, "
        "power_kw double, temperature_c double, category string")


def at(hour):
    return T(2026, 1, 31, hour)


@pytest.fixture(scope="module")
def feed(spark):
    """Two meters of consumer 1, one of an unknown consumer."""
    power = [(0, None), (1, 2.0), (2, NAN), (3, -1.0), (5, 6.0), (6, 500.0), (7, 3.0), (8, None)]
    rows = [(h, 1, 1, at(h), at(h), p, 10.0 if h == 1 else None, "home") for h, p in power]
    rows += [rows[1], (50, 1, 1, at(1), at(9), 3.0, 20.0, "home")]  # sent twice, then corrected
    rows += [(60 + h, 2, 1, at(h), at(h), 6.0 if h % 2 else 2.0, 0.0, "home") for h in range(20)]
    rows += [(90, 3, 9, at(0), at(0), 5.0, float("inf"), None)]
    return spark.createDataFrame(rows, KIND).repartition(4)


@pytest.fixture(scope="module")
def tables(spark, feed, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    feed.write.parquet(f"{folder}/meter_readings.parquet")
    spark.createDataFrame([(1, "Ada", 5), (2, "Bo", None)], "consumer_id long, name string, contracted_kw long").write.parquet(f"{folder}/consumers.parquet")
    return folder


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_order_versions(spark, tmp_path, batches):
    values = [(1, 2.0), (1, 2.0), (2, 2.0), (1, 3.0), (1, None), (1, NAN), (1, 2.0), (2, 2.0)]
    rows = [(n, order, q, 1.0, 0.0) for n, (order, q) in enumerate(values, 10)]
    spark.createDataFrame(rows, "row_no long, order_id long, quantity double, price double, discount double").write.parquet(f"{tmp_path}/shop_orders.parquet")
    got = upserts.order_version_history(spark, str(tmp_path), batches, f"{tmp_path}/o").collect()
    assert sorted((r.order_id, r.version, r.quantity, r.valid_from, r.valid_to, r.received) for r in got) == [
        (1, 1, 2.0, 10, 13, 2), (1, 2, 3.0, 13, 14, 1), (1, 3, None, 14, 16, 2), (1, 4, 2.0, 16, None, 1), (2, 1, 2.0, 12, None, 2)]


def test_sorted_table_keeps_its_order_over_files(spark, tmp_path, monkeypatch):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i * 7 % 90) for i in range(300)]
    clean = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "order_id long, order_date date").repartition(6)
    monkeypatch.setattr(orders, "clean_orders", lambda *_: clean)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = [tuple(r) for r in orders.orders_by_date(spark, "", f"{tmp_path}/o").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted((tmp_path / "o" / "orders_by_date").glob("*.parquet"))
    stored = [tuple(r) for f in files for r in spark.read.parquet(str(f)).collect()]
    assert len(files) > 2 and got == stored == sorted(((i, d) for i, d in enumerate(days)), key=lambda r: (r[1], r[0]))


CLEAN = "order_id long, order_date date, city string, product string, quantity double, rating double, total double, cost long"


def test_months_and_cities_that_never_meet(spark):
    day = dt.date
    clean = spark.createDataFrame([(1, day(2025, 3, 1), "A", "x", 1.0, 5.0, 10.0, 1), (2, day(2026, 3, 9), "A", "x", 1.0, 5.0, 5.0, 1), (3, day(2026, 4, 1), "B", "x", 1.0, 5.0, None, 1),
                                   (4, day(2026, 5, 1), None, "x", 1.0, 5.0, 7.0, 1)], CLEAN)
    got = {(r.month, r.city): (r.orders, r.revenue) for r in orders.month_city_table(clean).collect()}
    assert got == {(3, "A"): (2, 15.0), (4, "A"): (0, None), (5, "A"): (0, None), (3, "B"): (0, None), (4, "B"): (1, 0.0), (5, "B"): (0, None)}


def test_scorecard(spark):
    day = dt.date(2026, 1, 1)
    clean = spark.createDataFrame([(1, day, "A", "Tablet", 2.0, 4.0, 30.0, 10), (2, day, "A", "Tablet", 1.0, None, 12.0, None), (3, day, "A", None, 1.0, 1.0, 9.0, None)], CLEAN)
    catalog = spark.createDataFrame([("Tablet",), ("Router",)], "product string")
    reviews = spark.createDataFrame([("Tablet", 0.5), ("Tablet", None), ("Gizmo", -1.0)], "product string, polarity double")
    assert sorted(map(tuple, orders.scorecard(clean, catalog, reviews).collect())) == [
        ("Gizmo", 0, 0.0, None, None, 1, -1.0), ("Router", 0, 0.0, None, None, 0, None), ("Tablet", 2, 42.0, 10.0, 4.0, 2, 0.25)]
