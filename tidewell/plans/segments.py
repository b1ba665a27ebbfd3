"""Groups of consumers by when they use their energy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewell.operators.clusters import best_kmeans, centre_distance
from tidewell.plans.meters import clean_readings
from tidewell.plans.outputs import RunOutputs
from tidewell.session import cut_lineage, read_table

HOURS = range(24)
#: Profiles that one task compares with the centres; a fit runs each task dozens of times.
TASK_PROFILES = 50_000


def day_profiles(clean: DataFrame, consumers: DataFrame) -> DataFrame:
    """Mean power of each known consumer, and its ``profile``: the mean of each hour of the day relative to that.

    An hour without readings counts as average, and so does every hour of a
    consumer that draws nothing.
    """
    hourly = clean.where(F.col("power_kw").isNotNull()).groupBy("consumer_id", F.hour("reading_ts").alias("hour")).agg(
        F.sum("power_kw").alias("kw"), F.count(F.lit(1)).alias("n"))
    mean = F.sum("kw") / F.sum("n")
    shape = F.array(*[F.coalesce(F.max(F.when(F.col("hour") == h, F.col("kw") / F.col("n"))) / F.nullif(mean, F.lit(0.0)), F.lit(1.0)) for h in HOURS])
    return hourly.join(consumers.select("consumer_id"), "consumer_id", "left_semi").groupBy("consumer_id").agg(mean.alias("mean_kw"), shape.alias("profile"))


def in_fixed_places(profiles: DataFrame) -> DataFrame:
    """A fixed place for every row, so that seeded starts pick the same ones in every run.

    The rows are few compared with the readings behind them: there are tasks
    for all cores, and more only if these would get too many rows.
    """
    spark, profiles = profiles.sparkSession, cut_lineage(profiles)
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = min(most, max(2 * spark.sparkContext.defaultParallelism, profiles.count() // TASK_PROFILES))
    return cut_lineage(profiles.repartition(tasks, "consumer_id").sortWithinPartitions("consumer_id"))


def consumer_segments(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42, starts: int = 10, out_dir: str | None = None) -> DataFrame:
    """Segment consumers by the shape of their day, whatever their size.

    k-means on the profiles, best of ``starts`` seeded starts.  Writes each
    segment's mean profile and number of consumers as the table ``segments``.
    """
    out = RunOutputs(spark, "consumer_segments", out_dir)
    profiles = in_fixed_places(day_profiles(clean_readings(spark, data_dir, out.path("cleaning")), read_table(spark, data_dir, "consumers")))
    if profiles.isEmpty():
        placed = profiles.withColumns({"segment": F.lit(0), "distance": F.lit(0.0)})
    else:
        model, cost = best_kmeans(profiles, k, seed, starts, "profile")
        out.metric("total_cost", cost)
        distance = centre_distance(F.col("profile"), F.col("prediction"), [c.tolist() for c in model.clusterCenters()])
        placed = model.transform(profiles).withColumn("distance", distance).withColumnRenamed("prediction", "segment")
    out.table("consumers", placed)
    placed = out.read("consumers")
    out.table("segments", placed.groupBy("segment").agg(F.count(F.lit(1)).alias("consumers"), F.array(*[F.avg(F.col("profile")[h]) for h in HOURS]).alias("profile")))
    out.flush()
    return placed.select("consumer_id", "mean_kw", "segment", "distance")
