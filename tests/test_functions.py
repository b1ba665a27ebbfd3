"""Column functions on small hand-made inputs, including odd rows."""

import datetime

from tidewell.functions import (
    energy_demand, magnitude, normalize_label, parse_date_text,
    
)


def test_normalize_label(spark):
    rows = [("\tzelen-hora ",), ("ŁOMŻA WIELKA ",), ("  ",), (None,), ("1abc o'neil",), ("",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.n for r in df.select(normalize_label("s").alias("n")).collect()]
    assert got == ["Zelen-Hora", "Łomża Wielka", "", None, "1Abc O'Neil", ""]


def test_normalize_label_is_idempotent(spark):
    df = spark.createDataFrame([(" kYIV ",), ("saint-BREVIN\t",)], "s string")
    once = df.select(normalize_label("s").alias("s"))
    twice = once.select(normalize_label("s").alias("s"))
    assert once.collect() == twice.collect()


def test_parse_date_text(spark):
    rows = [("2025-02-30",), ("2025-02-28",), ("2026-13-05",), ("31.01.2026",), (" 2026-01-09 00:00:00",),
            ("",), (None,), ("2024-02-29",), ("n/a",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.d for r in df.select(parse_date_text("s").alias("d")).collect()]
    assert got == [None, datetime.date(2025, 2, 28), None, None, datetime.date(2026, 1, 9), None, None,
                   datetime.date(2024, 2, 29), None]


def test_numeric_helpers(spark):
    df = spark.createDataFrame([(2.0, 25.0, 1.0, 2.0, 2.0), (float("nan"), 20.0, None, 1.0, 1.0)],
                               "p double, t double, x double, y double, z double")
    rows = df.select(energy_demand("p", "t").alias("d"), magnitude("x", "y", "z").alias("m")).collect()
    assert abs(rows[0].d - 2.5) < 1e-12 and abs(rows[0].m - 3.0) < 1e-12
    assert rows[1].d is None and rows[1].m is None
