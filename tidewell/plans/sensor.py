"""Magnetometer jobs: field magnitude, anomalies, box statistics, floor grid.

Input tables: ``magnetometer_samples`` (10 Hz three-axis samples; about
0.5% re-sent as identical copies, about 1% NULL per axis, rare large
spikes at one location) and the small fixed ``room_layout``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewell.functions.numeric import magnitude
from tidewell.operators.ranking import exact_quantiles
from tidewell.plans.outputs import RunOutputs
from tidewell.session import read_table

AXES = ["magnetic_field_x", "magnetic_field_y", "magnetic_field_z"]


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    # Copies share the sample_id and are identical: keep one.
    return read_table(spark, data_dir, "magnetometer_samples").dropDuplicates(["sample_id"])


def add_magnitude(df: DataFrame, axes: list[str] = AXES, out: str = "magnitude") -> DataFrame:
    """Add sqrt(x^2 + y^2 + z^2) unless the column already exists."""
    if out in df.columns:
        return df
    return df.withColumn(out, magnitude(*axes))


def box_statistics(df: DataFrame, by: str = "location", value: str = "magnitude", k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts per group, as a box plot shows."""
    known = df.where(F.col(value).isNotNull())
    q = exact_quantiles(known, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, [by]) \
        .withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - F.lit(k) * F.col("iqr")
    hi = F.col("q3") + F.lit(k) * F.col("iqr")
    # q has one row per group; the join back adds the fences to every value.
    j = known.select(by, value).join(q, by)
    v = F.col(value)
    stats = j.groupBy(by).agg(
        F.min(F.when(v >= lo, v)).alias("low_whisker"),
        F.max(F.when(v <= hi, v)).alias("high_whisker"),
        F.count_if((v < lo) | (v > hi)).alias("outliers"))
    return q.join(stats, by).select(by, "n", "q1", "median", "q3", "iqr", "low_whisker",
                                    "high_whisker", "outliers")


def layout_grid_frame(means: DataFrame, layout: DataFrame, rows: int = 3, cols: int = 3) -> DataFrame:
    """Place each location's mean on a rows x cols grid; empty cells are NULL."""
    cells = means.sparkSession.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("grid_row"), F.lit(c).alias("grid_col"))
        for r in range(rows) for c in range(cols)])).alias("cell")).select("cell.*")
    placed = cells.join(layout.select("location", "grid_row", "grid_col"),
                        ["grid_row", "grid_col"], "left")
    return placed.join(means, "location", "left").select(
        F.col("grid_row").cast("int"), F.col("grid_col").cast("int"), "location", "mean_magnitude")


def _location_means(samples: DataFrame) -> DataFrame:
    return samples.groupBy("location").agg(F.avg("magnitude").alias("mean_magnitude"))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of field magnitude per location."""
    return box_statistics(add_magnitude(_samples(spark, data_dir)))


_MAG_CTE = """
WITH m AS (SELECT sample_id, device_id, location, time_s,
                  sqrt(magnetic_field_x ^ 2 + magnetic_field_y ^ 2 + magnetic_field_z ^ 2) AS magnitude
           FROM (SELECT DISTINCT ON (sample_id) * FROM magnetometer_samples))
"""

BOX_STATS_SQL = _MAG_CTE + """
, q AS (SELECT location, count(*) AS n, quantile_cont(magnitude, 0.25) AS q1, quantile_cont(magnitude, 0.5) AS median,
               quantile_cont(magnitude, 0.75) AS q3 FROM m WHERE magnitude IS NOT NULL GROUP BY location)
SELECT q.location, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(CASE WHEN m.magnitude >= q.q1 - 1.5 * (q.q3 - q.q1) THEN m.magnitude END) AS low_whisker,
       max(CASE WHEN m.magnitude <= q.q3 + 1.5 * (q.q3 - q.q1) THEN m.magnitude END) AS high_whisker,
       count(*) FILTER (WHERE m.magnitude < q.q1 - 1.5 * (q.q3 - q.q1) OR m.magnitude > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN m ON q.location = m.location WHERE m.magnitude IS NOT NULL
GROUP BY q.location, q.n, q.q1, q.median, q.q3
"""


def layout_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean magnitude per location on the 3x3 floor grid."""
    means = _location_means(add_magnitude(_samples(spark, data_dir)))
    return layout_grid_frame(means, read_table(spark, data_dir, "room_layout"))


LAYOUT_GRID_SQL = _MAG_CTE + """
, cells AS (SELECT r AS grid_row, c AS grid_col FROM range(3) t1(r), range(3) t2(c)),
mm AS (SELECT location, avg(magnitude) AS mean_magnitude FROM m GROUP BY location)
SELECT cells.grid_row::INT AS grid_row, cells.grid_col::INT AS grid_col, l.location, mm.mean_magnitude
FROM cells LEFT JOIN room_layout l ON l.grid_row = cells.grid_row AND l.grid_col = cells.grid_col
LEFT JOIN mm ON mm.location = l.location
"""


def sensor_anomaly_report(spark: SparkSession, data_dir: str, threshold: float = 3.0,
                          out_dir: str | None = None) -> DataFrame:
    """Whole magnetometer report: anomalies by global z-score plus side tables.

    Writes per-location box statistics and the 3x3 grid of mean magnitude
    and reports the anomaly count.  The z-score uses the mean and
    population standard deviation over all locations together.
    """
    out = RunOutputs(spark, "sensor_anomaly_report", out_dir)
    samples = add_magnitude(_samples(spark, data_dir)).where(F.col("magnitude").isNotNull()) \
        .select("sample_id", "device_id", "location", "time_s", "magnitude")
    # Every output reads the distinct samples: store them once.
    out.table("magnitudes", samples)
    samples = out.read("magnitudes")
    stats = samples.agg(F.avg("magnitude").alias("m"), F.stddev_pop("magnitude").alias("s"))
    mean, std = stats.select("m").scalar(), stats.select("s").scalar()
    z = F.try_divide(F.abs(F.col("magnitude") - mean), F.when(std > 0, std))
    anomalies = samples.withColumn("z_score", z).where(F.col("z_score") > threshold)
    out.table("box_stats", box_statistics(samples))
    out.table("layout_grid", layout_grid_frame(_location_means(samples), read_table(spark, data_dir, "room_layout")))
    out.table("anomalies", anomalies)
    result = out.read("anomalies")
    out.metric("anomalies", result.count())
    out.flush()
    return result


SENSOR_ANOMALY_REPORT_SQL = _MAG_CTE + """
, k AS (SELECT * FROM m WHERE magnitude IS NOT NULL),
s AS (SELECT avg(magnitude) AS mu, stddev_pop(magnitude) AS sd FROM k)
SELECT sample_id, device_id, location, time_s, magnitude, abs(magnitude - mu) / sd AS z_score
FROM k, s WHERE sd > 0 AND abs(magnitude - mu) / sd > 3
"""
