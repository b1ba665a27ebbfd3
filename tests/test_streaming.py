import datetime as dt

from pyspark.sql import functions as F

from tidewell.streaming.ingest import ingest_readings, ingest_readings_stream, stream_hourly_consumption

SCHEMA = ("reading_id long, meter_id long, consumer_id long, reading_ts timestamp_ntz, "
          "received_ts timestamp_ntz, power_kw double, temperature_c double, category string")


def _readings(spark, ids):
    # Made-up meter readings: one row per id, the same content whenever an id is re-sent.
    base = dt.datetime(2026, 1, 1)
    rows = [(i, i % 3, i % 2, base + dt.timedelta(hours=i), base + dt.timedelta(hours=i, minutes=5),
             float("nan") if i == 4 else float(i), 20.0, "home") for i in ids]
    return spark.createDataFrame(rows, SCHEMA)


def test_ingest_keeps_each_id_once_across_batches_and_restarts(spark, tmp_path):
    feed, table, ckpt = str(tmp_path / "feed"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    # Each file is one micro-batch; ids 2, 3 and 5 are re-sent in later files, 1 twice in one file.
    first = [[1, 1, 2, 3], [3, 4, 5], [2, 5, 6]]
    for n, ids in enumerate(first):
        _readings(spark, ids).coalesce(1).write.parquet(f"{feed}/part={n}")
    schema = spark.read.parquet(f"{feed}/part=0").schema
    source = f"{feed}/part=*"
    ingest_readings(spark, source, table, ckpt, schema)
    after_first = spark.read.parquet(table)
    assert sorted(r.reading_id for r in after_first.collect()) == [1, 2, 3, 4, 5, 6]

    # A restart from the checkpoint with more files: old ids are still dropped.
    _readings(spark, [6, 7, 1, 8]).coalesce(1).write.parquet(f"{feed}/part=3")
    ingest_readings(spark, source, table, ckpt, schema)
    # Starting again with nothing new leaves the table as it is.
    ingest_readings(spark, source, table, ckpt, schema)
    stored = spark.read.parquet(table)
    assert sorted(r.reading_id for r in stored.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert stored.where(F.col("reading_id") == 4).first().power_kw is None


def test_streams_read_a_table_of_many_files(spark, tmp_path):
    _readings(spark, [1, 2, 3, 4, 5, 5]).repartition(3).write.parquet(str(tmp_path / "meter_readings.parquet"))
    ingested = ingest_readings_stream(spark, str(tmp_path), str(tmp_path / "ingested"))
    assert sorted(r.reading_id for r in ingested.collect()) == [1, 2, 3, 4, 5]
    hourly = stream_hourly_consumption(spark, str(tmp_path), str(tmp_path / "hourly"))
    assert sorted((r.consumer_id, r.window_start.hour, r.readings, r.sum_kw) for r in hourly.collect()) == [
        (0, 2, 1, 2.0), (0, 4, 1, None), (1, 1, 1, 1.0), (1, 3, 1, 3.0), (1, 5, 1, 5.0)]
