"""Consumer segments on made-up loads with three kinds of days."""

import datetime as dt

import pytest

from tidewell.plans import segments

CLEAN = "consumer_id long, reading_ts timestamp_ntz, power_kw double"


def hours(consumer, power):
    return [(consumer, dt.datetime(2026, 3, 1 + h // 24, h % 24), p) for h, p in enumerate(power)]


def test_profiles_are_relative_to_the_mean(spark):
    rows = hours(1, [2.0, 6.0] + [None] * 22 + [4.0]) + hours(2, [0.0, 0.0]) + hours(3, [None]) + hours(9, [1.0])
    known = spark.createDataFrame([(1,), (2,), (3,)], "consumer_id long")
    got = {r.consumer_id: (r.mean_kw, r.profile) for r in segments.day_profiles(spark.createDataFrame(rows, CLEAN), known).collect()}
    assert got == {1: (4.0, [0.75, 1.5] + [1.0] * 22), 2: (0.0, [1.0] * 24)}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Ten consumers each that use their energy by day, by night or evenly, of very different size."""
    folder, kinds = str(tmp_path_factory.mktemp("segments")), [lambda h: 8 <= h < 16, lambda h: h < 8, lambda h: True]
    rows = [(c * 24 + h, c, c, dt.datetime(2026, 3, 1, h), dt.datetime(2026, 3, 1, h), float((c + 1) * (3 + kinds[c % 3](h) * 5)), 10.0, f"group {c}")
            for c in range(30) for h in range(24)]
    spark.createDataFrame(rows, "reading_id long, meter_id long, consumer_id long, reading_ts timestamp_ntz, received_ts timestamp_ntz, "
                                "power_kw double, temperature_c double, category string").write.parquet(f"{folder}/meter_readings.parquet")
    spark.range(30).withColumnRenamed("id", "consumer_id").write.parquet(f"{folder}/consumers.parquet")
    return folder


def test_segments_follow_the_shape_of_the_day(spark, tables, tmp_path):
    got = segments.consumer_segments(spark, tables, out_dir=f"{tmp_path}/a").collect()
    assert len({(r.consumer_id % 3, r.segment) for r in got}) == 3 and len({r.segment for r in got}) == 3
    assert max(r.distance for r in got) < 1e-9
    assert [r.consumers for r in spark.read.parquet(f"{tmp_path}/a/segments").collect()] == [10, 10, 10]
    again = segments.consumer_segments(spark, tables, out_dir=f"{tmp_path}/b").collect()
    assert sorted(got) == sorted(again)


def test_no_readings_no_segments(spark, tables, tmp_path):
    for name in ("meter_readings", "consumers"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert segments.consumer_segments(spark, str(tmp_path), out_dir=f"{tmp_path}/o").collect() == []
