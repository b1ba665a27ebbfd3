"""Synthetic tables drawn reproducibly on a cluster.

Every value is a function of (seed, stream, row index) through hashed
uniform draws, so the same parameters give the same rows whatever the
number of executors or partitions.  Rows are produced by ``spark.range``
in parallel; nothing is generated on the driver except small parameter
lists.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewell.functions.draws import normal_draw, uniform_draw
from tidewell.operators.ranking import rank_within


def _pick(options: Sequence, u: Column) -> Column:
    """options[floor(u * len)] for a uniform u in [0, 1)."""
    arr = F.array(*[F.lit(o) for o in options])
    return F.element_at(arr, (F.floor(u * len(options)) + 1).cast("int"))


def _messy(label: Column, u_case: Column, u_pad: Column) -> Column:
    """Random case (lower, upper or as is) and stray spaces or tabs around a label."""
    cased = F.when(u_case < 1 / 3, F.lower(label)).when(u_case < 2 / 3, F.upper(label)).otherwise(label)
    pads = F.array(F.lit(""), F.lit(" "), F.lit("  "), F.lit("\t"))
    left = F.element_at(pads, (F.floor(u_pad * 4) + 1).cast("int"))
    right = F.element_at(pads, (F.floor(F.pmod(u_pad * 16, F.lit(4.0))) + 1).cast("int"))
    return F.concat(left, cased, right)


def generate_orders(spark: SparkSession, products: Sequence[str], n: int, seed: int = 42,
                    clean: bool = False, cities: Sequence[str] = ("Marrowby", "Kelvindale", "Port Aldis", "Saint-Brevin")) -> DataFrame:
    """Dirty (or clean) order rows for the given catalogue product names."""
    ids = spark.range(n).withColumnRenamed("id", "row_id")
    u = lambda s: uniform_draw("row_id", seed, s)
    qty = F.when(u("q") < 0.5, 1.0).when(u("q") < 0.7, 2.0).when(u("q") < 0.8, 3.0).when(u("q") < 0.9, 5.0)
    disc = F.when(u("d") < 0.25, 0.0).when(u("d") < 0.5, 0.1).when(u("d") < 0.75, 0.2)
    if clean:
        qty = F.when(u("q") < 0.5 / 0.9, 1.0).when(u("q") < 0.7 / 0.9, 2.0).when(u("q") < 0.8 / 0.9, 3.0) \
            .otherwise(5.0)
        disc = _pick([0.0, 0.1, 0.2], u("d"))
    city = _pick(list(cities), u("city"))
    product = _pick(list(products), u("product"))
    if not clean:
        city = _messy(city, u("city_case"), u("city_pad"))
        product = _messy(product, u("product_case"), u("product_pad"))
    month = (F.floor(u("month") * 12) + 1).cast("int")
    day = (F.floor(u("day") * 27) + 1).cast("int")
    df = ids.select(
        "row_id",
        (F.floor(u("order") * 4000) + 1000).cast("long").alias("order_id"),
        F.format_string("2026-%02d-%02d", month, day).alias("order_date"),
        city.alias("city"), product.alias("product"),
        qty.cast("double").alias("quantity"),
        (F.lit(10.0) + u("price") * F.lit(1990.0)).alias("price"),
        disc.cast("double").alias("discount"),
        _pick([-1, 0, 3, 4, 5, 8], u("rating")).cast("long").alias("rating"))
    total = F.col("quantity") * F.col("price") * (F.lit(1.0) - F.coalesce("discount", F.lit(0.0)))
    if not clean:
        # At most 100 rows carry a +500 error: a small, seeded set of row ids.
        wrong = random.Random(seed).sample(range(n), min(100, n))
        total = total + F.when(F.col("row_id").isin(wrong), F.lit(500.0)).otherwise(F.lit(0.0))
    return df.withColumn("total", total)


def generate_readings(spark: SparkSession, consumers: DataFrame, n: int, seed: int = 42,
                      categories: Sequence[str] = ("household", "enterprise", "industrial")) -> DataFrame:
    """Hourly readings from 2020-01-01 for the given consumers, uniform values."""
    ids = consumers.select("consumer_id").distinct()
    indexed = rank_within(ids, [], ["consumer_id"], rank_col="__k", size_col="__size")
    k = indexed.agg(F.max("__size")).scalar()
    rows = spark.range(n).select(
        F.col("id"),
        (F.lit("2020-01-01 00:00:00").cast("timestamp_ntz") + F.make_interval(hours=F.col("id").cast("int")))
        .alias("timestamp"),
        uniform_draw("id", seed, "consumer").alias("__u"),
        (F.lit(0.5) + uniform_draw("id", seed, "power") * F.lit(9.5)).alias("power_kw"),
        (F.lit(-10.0) + uniform_draw("id", seed, "temp") * F.lit(45.0)).alias("temperature_c"),
        _pick(list(categories), uniform_draw("id", seed, "category")).alias("category"))
    rows = rows.withColumn("__k", F.floor(F.col("__u") * k).cast("long"))
    return rows.join(indexed.select("__k", "consumer_id"), "__k") \
        .select("timestamp", "consumer_id", "power_kw", "temperature_c", "category")


def generate_sensor(spark: SparkSession, locations: Sequence[str], m: int,
                    params: Mapping[str, tuple[float, float]], spike_location: str,
                    seed: int = 42, spikes: int = 5, spike: float = 200.0, noise: float = 2.0) -> DataFrame:
    """m three-axis samples per location (byte order of name), with spikes at one."""
    locs = sorted(locations, key=lambda s: s.encode("utf-8"))
    means = F.array(*[F.lit(float(params[l][0])) for l in locs])
    stds = F.array(*[F.lit(float(params[l][1])) for l in locs])
    spike_ix = locs.index(spike_location)
    spiked = [spike_ix * m + j for j in random.Random(seed).sample(range(m), min(spikes, m))]
    rows = spark.range(len(locs) * m).withColumn("__l", (F.col("id") / m).cast("int"))
    base = F.element_at(means, F.col("__l") + 1) + F.element_at(stds, F.col("__l") + 1) * normal_draw("id", seed, stream="b")
    base = base + F.when(F.col("id").isin(spiked), F.lit(spike)).otherwise(F.lit(0.0))
    rows = rows.withColumn("__b", base)
    return rows.select(
        (F.col("id") * F.lit(0.1)).alias("Time"),
        (F.lit(0.5) * F.col("__b") + normal_draw("id", seed, 0.0, noise, "ex")).alias("Magnetic_Field_X"),
        (F.lit(0.5) * F.col("__b") + normal_draw("id", seed, 0.0, noise, "ey")).alias("Magnetic_Field_Y"),
        (F.lit(0.7) * F.col("__b") + normal_draw("id", seed, 0.0, noise, "ez")).alias("Magnetic_Field_Z"),
        F.element_at(F.array(*[F.lit(l) for l in locs]), F.col("__l") + 1).alias("Location"))


def generate_profiles(spark: SparkSession, ids: DataFrame, kind: str, words: Mapping[str, Sequence[str]],
                      seed: int = 42) -> DataFrame:
    """A fake person or company profile per id, from caller-supplied word lists.

    person: ``first``, ``last``, ``domain``, ``street``, ``town`` lists;
    company: ``company``, ``suffix``, ``type`` lists.
    """
    base = ids.select(F.col("consumer_id").alias("profile_id")).distinct()
    u = lambda s: uniform_draw("profile_id", seed, s)
    if kind == "person":
        first = _pick(words["first"], u("first"))
        last = _pick(words["last"], u("last"))
        return base.select(
            "profile_id", F.concat_ws(" ", first, last).alias("name"),
            F.concat(F.lower(first), F.lit("."), F.lower(last), F.lit("@"), _pick(words["domain"], u("domain")))
            .alias("email"),
            F.concat_ws(" ", (F.floor(u("number") * 200) + 1).cast("string"), _pick(words["street"], u("street")),
                        _pick(words["town"], u("town"))).alias("address"),
            F.lit(None).cast("string").alias("type"), F.lit(None).cast("long").alias("consumption"))
    if kind == "company":
        return base.select(
            "profile_id",
            F.concat_ws(" ", _pick(words["company"], u("company")), _pick(words["suffix"], u("suffix"))).alias("name"),
            F.lit(None).cast("string").alias("email"), F.lit(None).cast("string").alias("address"),
            _pick(words["type"], u("type")).alias("type"),
            (F.floor(u("consumption") * 99001) + 1000).cast("long").alias("consumption"))
    raise ValueError(f"unknown profile kind {kind!r}")


def sample_values(ids: DataFrame, id_col: str, dist: str = "normal", seed: int = 42, **params: float) -> DataFrame:
    """One reproducible draw per id: 'normal' (mean, std), 'exponential' (mean) or 'uniform'."""
    from tidewell.functions.draws import exponential_draw
    if dist == "normal":
        value = normal_draw(id_col, seed, params.get("mean", 500.0), params.get("std", 100.0))
    elif dist == "exponential":
        value = exponential_draw(id_col, seed, params.get("mean", 500.0))
    elif dist == "uniform":
        value = uniform_draw(id_col, seed, "uniform")
    else:
        raise ValueError(f"unknown distribution {dist!r}")
    return ids.select(id_col, value.alias("value"))
