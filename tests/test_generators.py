"""Synthetic generators: exact sizes, reproducibility and target shares."""

from pyspark.sql import functions as F

from tidewell.functions.labels import normalize_label
from tidewell.sources import generators as gen

# Made-up catalogue names for the test.
PRODUCTS = ["Tablet", "Router", "Smart Lamp", "E-Reader"]


def test_generate_orders_shares(spark):
    n = 100_000
    df = gen.generate_orders(spark, PRODUCTS, n, 42).cache()
    assert df.count() == n
    assert df.agg(F.min("row_id"), F.max("row_id")).first() == (0, n - 1)
    share = lambda cond: df.agg(F.avg(F.coalesce(cond, F.lit(False)).cast("double"))).first()[0]
    assert abs(share(F.col("quantity") == 1) - 0.5) < 0.01
    assert abs(share(F.col("quantity").isNull()) - 0.1) < 0.01
    assert abs(share(F.col("discount").isNull()) - 0.25) < 0.01
    assert abs(share(F.col("rating") == 8) - 1 / 6) < 0.01
    assert df.agg(F.min("order_id"), F.max("order_id")).first() == (1000, 4999)
    prices = df.agg(F.min("price"), F.max("price")).first()
    assert prices[0] >= 10 and prices[1] < 2000
    canon = df.select(normalize_label("product").alias("p")).distinct().collect()
    assert {r.p for r in canon} == {p.title() if "-" not in p else "E-Reader" for p in PRODUCTS}
    expected = F.col("quantity") * F.col("price") * (1 - F.coalesce("discount", F.lit(0.0)))
    off = df.where(F.abs(F.col("total") - expected) > 1e-6).count()
    assert 0 < off <= 100
    again = gen.generate_orders(spark, PRODUCTS, n, 42).repartition(3)
    assert again.exceptAll(df).count() == 0
    df.unpersist()


def test_generate_orders_clean(spark):
    df = gen.generate_orders(spark, PRODUCTS, 5000, 1, clean=True)
    assert df.where(F.col("quantity").isNull() | F.col("discount").isNull()).count() == 0
    assert df.where(~F.col("product").isin(PRODUCTS)).count() == 0


def test_generate_readings(spark):
    consumers = spark.range(1, 51).withColumnRenamed("id", "consumer_id")
    df = gen.generate_readings(spark, consumers, 100_000, 42).cache()
    stats = df.agg(F.count("*"), F.avg("power_kw"), F.avg("temperature_c"), F.count_distinct("consumer_id"),
                   F.count_distinct("timestamp"), F.min("timestamp")).first()
    assert stats[0] == 100_000 and stats[4] == 100_000 and stats[3] == 50
    assert abs(stats[1] - 5.25) < 0.05 and abs(stats[2] - 12.5) < 0.2
    for c in ["household", "enterprise", "industrial"]:
        assert abs(df.agg(F.avg((F.col("category") == c).cast("double"))).first()[0] - 1 / 3) < 0.01
    df.unpersist()


def test_generate_sensor(spark):
    locs = ["Office", "Kitchen", "Garage"]
    params = {"Office": (45.0, 5.0), "Kitchen": (150.0, 30.0), "Garage": (80.0, 15.0)}
    df = gen.generate_sensor(spark, locs, 10_000, params, "Kitchen", 42)
    per = {r.Location: (r.n, r.z) for r in df.groupBy("Location").agg(
        F.count("*").alias("n"), F.avg("Magnetic_Field_Z").alias("z")).collect()}
    for loc, (mean, _) in params.items():
        n, z = per[loc]
        assert n == 10_000 and abs(z - 0.7 * mean) <= 0.02 * 0.7 * mean
    first = df.orderBy("Time").first()
    assert first.Location == "Garage" and first.Time == 0.0


def test_generate_profiles_uses_every_word(spark):
    # Made-up word lists for the test.
    words = {"first": ["Ann", "Bo"], "last": ["Lee", "Moe"], "domain": ["example.com"],
             "street": ["Oak", "Elm"], "town": ["Avon", "Bree"]}
    ids = spark.range(10_000).withColumnRenamed("id", "consumer_id")
    df = gen.generate_profiles(spark, ids, "person", words, 3)
    names = {r.name for r in df.select("name").distinct().collect()}
    assert names == {f"{a} {b}" for a in words["first"] for b in words["last"]}
    assert df.where(F.col("email").isNull() | (F.col("email") == "")).count() == 0
