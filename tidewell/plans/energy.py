"""Meter-reading jobs: consumption, time series, forecasts and feed quality.

Input tables: ``meter_readings`` (hourly messages; about 1% re-sent as
identical copies, rare NaN power, spikes, a hot industrial consumer with
about 10% of all rows) and ``consumers``.

Every job that counts readings first keeps one row per ``reading_id``
(copies are identical, so any copy will do) and turns NaN power into NULL.
Per-consumer work is pre-aggregated to one row per consumer (or consumer
and day) before any join, so the hot consumer costs one row per task in
the shuffle rather than a tenth of the table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewell.functions.numeric import clean_double, energy_demand as demand_expr
from tidewell.operators.cleaning import add_row_id, downcast, sample_rows
from tidewell.operators.relational import count_distinct_rows, filter_above_median, first_n, per_capita
from tidewell.sources.generators import sample_values
from tidewell.operators import series_models as sm
from tidewell.operators import timeseries as ts
from tidewell.plans.outputs import RunOutputs
from tidewell.session import cut_lineage, read_table

READING_COLUMNS = ["reading_id", "meter_id", "consumer_id", "reading_ts", "received_ts",
                   "power_kw", "temperature_c", "category"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def distinct_readings(raw: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per reading_id with NaN power as NULL, projected to ``cols``.

    Re-sent messages are identical copies, so keeping any one is exact.
    Projecting first keeps the dedup shuffle narrow.
    """
    cols = cols or READING_COLUMNS
    if "reading_id" not in cols:
        cols = ["reading_id", *cols]
    out = raw.select(*cols).dropDuplicates(["reading_id"])
    if "power_kw" in cols:
        out = out.withColumn("power_kw", clean_double("power_kw"))
    return out


def _readings(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    return distinct_readings(_raw(spark, data_dir), cols)


_R_CTE = """
WITH r AS (SELECT reading_id, meter_id, consumer_id, reading_ts, received_ts,
                  CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS power_kw,
                  temperature_c, category
           FROM (SELECT DISTINCT ON (reading_id) * FROM meter_readings))
"""

_DAILY_CTE = _R_CTE + """
, s AS (SELECT category, reading_ts::DATE AS day, sum(power_kw) AS t FROM r GROUP BY 1, 2),
span AS (SELECT category, min(day) AS d0, max(day) AS d1 FROM s GROUP BY 1),
g AS (SELECT category, d0, unnest(generate_series(d0, d1, INTERVAL 1 DAY))::DATE AS day FROM span),
v AS (SELECT g.category, g.day, datediff('day', g.d0, g.day)::INT AS i, coalesce(s.t, 0)::DOUBLE AS total_kw
      FROM g LEFT JOIN s ON g.category = s.category AND g.day = s.day)
"""


# --------------------------------------------------------------------------
# Scans and per-reading columns
# --------------------------------------------------------------------------

def scan_total_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass over the raw file: rows, rows with power, total and mean power."""
    p = clean_double("power_kw")
    return _raw(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"), F.count(p).alias("power_rows"),
        F.sum(p).alias("total_kw"), F.avg(p).alias("mean_kw"))


SCAN_TOTAL_POWER_SQL = """
SELECT count(*) AS rows, count(CASE WHEN NOT isnan(power_kw) THEN power_kw END) AS power_rows,
       sum(CASE WHEN NOT isnan(power_kw) THEN power_kw END) AS total_kw,
       avg(CASE WHEN NOT isnan(power_kw) THEN power_kw END) AS mean_kw
FROM meter_readings
"""


def energy_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature-adjusted demand and a linear cost per distinct reading."""
    r = _readings(spark, data_dir, ["reading_id", "power_kw", "temperature_c"])
    return r.select("reading_id", "power_kw", "temperature_c",
                    demand_expr("power_kw", "temperature_c").alias("demand"),
                    (clean_double("power_kw") * 1.5 + clean_double("temperature_c") * 0.1).alias("total_cost"))


ENERGY_DEMAND_SQL = _R_CTE + """
SELECT reading_id, power_kw, temperature_c, power_kw * (1 + 0.05 * abs(temperature_c - 20)) AS demand,
       power_kw * 1.5 + temperature_c * 0.1 AS total_cost FROM r
"""


def readings_above_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose power and temperature both exceed their exact medians."""
    r = _readings(spark, data_dir, ["reading_id", "power_kw", "temperature_c"])
    # Both medians and the filter read the distinct readings: find them once.
    return filter_above_median(cut_lineage(r), ["power_kw", "temperature_c"])


READINGS_ABOVE_MEDIAN_SQL = _R_CTE + """
SELECT reading_id, power_kw, temperature_c FROM r
WHERE power_kw > (SELECT quantile_cont(power_kw, 0.5) FROM r)
  AND temperature_c > (SELECT quantile_cont(temperature_c, 0.5) FROM r)
"""


def sample_readings(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Reproducible sample: each reading_id kept as a pure function of (id, seed)."""
    raw = _raw(spark, data_dir).select("reading_id", "meter_id", "consumer_id", "reading_ts",
                                        "power_kw", "temperature_c", "category")
    # Filter before dedup: copies share the id, so they are kept or dropped together.
    return sample_rows(raw, "reading_id", fraction, seed).dropDuplicates(["reading_id"])


def add_row_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based position of every reading in (time, meter, id) order."""
    r = _readings(spark, data_dir, ["reading_id", "reading_ts", "meter_id"])
    return add_row_id(r, ["reading_ts", "meter_id", "reading_id"], "position") \
        .select("reading_id", "reading_ts", "meter_id", "position")


ADD_ROW_POSITION_SQL = _R_CTE + """
SELECT reading_id, reading_ts, meter_id,
       row_number() OVER (ORDER BY reading_ts, meter_id, reading_id) - 1 AS position FROM r
"""


def downcast_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Narrow reading columns (float power and temperature, int consumer id).

    An id outside the 32-bit range raises instead of wrapping.  The report
    records the mean power before and after narrowing.
    """
    out = RunOutputs(spark, "downcast_readings", out_dir)
    raw = _raw(spark, data_dir).select("reading_id", "consumer_id", "power_kw", "temperature_c", "category")
    narrow = downcast(raw, {"consumer_id": "int", "power_kw": "float", "temperature_c": "float"})
    before = raw.agg(F.avg(clean_double("power_kw")).alias("b")).first()["b"]
    after = narrow.agg(F.avg(clean_double(F.col("power_kw").cast("double"))).alias("a")).first()["a"]
    out.metric("mean_power_before", before)
    out.metric("mean_power_after", after)
    out.metric("relative_change", abs(after - before) / abs(before) if before else 0.0)
    out.flush()
    return narrow


def sample_distribution(spark: SparkSession, data_dir: str, dist: str = "normal", seed: int = 42,
                        mean: float | None = None, std: float | None = None) -> DataFrame:
    """One reproducible draw per distinct reading_id from a named distribution."""
    ids = _raw(spark, data_dir).select(F.col("reading_id").alias("i")).distinct()
    params = {k: v for k, v in (("mean", mean), ("std", std)) if v is not None}
    return sample_values(ids, "i", dist, seed, **params)


# --------------------------------------------------------------------------
# Per consumer, district and category
# --------------------------------------------------------------------------

def _per_consumer(r: DataFrame) -> DataFrame:
    """Partial aggregate per consumer: the skew-safe unit for later joins."""
    return r.groupBy("consumer_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count("power_kw").alias("power_rows"),
        F.sum("power_kw").alias("power_sum"), F.max("power_kw").alias("power_max"),
        F.count_distinct("meter_id").alias("meters"))


def district_efficiency(spark: SparkSession, data_dir: str, factor: float = 0.9) -> DataFrame:
    """0.9 times the mean power of each district's consumers' readings."""
    per = _per_consumer(_readings(spark, data_dir, ["reading_id", "consumer_id", "meter_id", "power_kw"]))
    consumers = read_table(spark, data_dir, "consumers").select("consumer_id", "district") \
        .where(F.col("district").isNotNull())
    joined = per.join(consumers, "consumer_id")
    return joined.groupBy("district").agg(
        F.sum("power_rows").alias("readings"),
        (F.lit(factor) * F.try_divide(F.sum("power_sum"), F.sum("power_rows"))).alias("efficiency")) \
        .where(F.col("readings") > 0)


DISTRICT_EFFICIENCY_SQL = _R_CTE + """
SELECT c.district, count(r.power_kw) AS readings, 0.9 * avg(r.power_kw) AS efficiency
FROM r JOIN consumers c ON r.consumer_id = c.consumer_id
WHERE c.district IS NOT NULL GROUP BY c.district HAVING count(r.power_kw) > 0
"""


def balance_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer each consumer node needs to reach the mean load."""
    r = _readings(spark, data_dir, ["reading_id", "consumer_id", "power_kw"])
    load = r.groupBy("consumer_id").agg(F.coalesce(F.sum("power_kw"), F.lit(0.0)).alias("load"))
    target = load.agg(F.avg("load")).scalar()
    return load.select("consumer_id", "load", target.alias("target"),
                       (target - F.col("load")).alias("transfer"))


BALANCE_LOAD_SQL = _R_CTE + """
, l AS (SELECT consumer_id, coalesce(sum(power_kw), 0)::DOUBLE AS load FROM r GROUP BY consumer_id)
SELECT consumer_id, load, (SELECT avg(load) FROM l) AS target, (SELECT avg(load) FROM l) - load AS transfer FROM l
"""


def event_impact(spark: SparkSession, data_dir: str, at: str = "2026-01-01 00:00:00") -> DataFrame:
    """Mean power before and from an event time, per category."""
    r = _readings(spark, data_dir, ["reading_id", "category", "reading_ts", "power_kw"])
    cut = F.lit(at).cast("timestamp_ntz")
    out = r.groupBy("category").agg(
        F.avg(F.when(F.col("reading_ts") < cut, F.col("power_kw"))).alias("mean_before"),
        F.avg(F.when(F.col("reading_ts") >= cut, F.col("power_kw"))).alias("mean_after"))
    return out.withColumn("delta", F.col("mean_after") - F.col("mean_before"))


EVENT_IMPACT_SQL = _R_CTE + """
SELECT category, avg(CASE WHEN reading_ts < TIMESTAMP '2026-01-01' THEN power_kw END) AS mean_before,
       avg(CASE WHEN reading_ts >= TIMESTAMP '2026-01-01' THEN power_kw END) AS mean_after,
       avg(CASE WHEN reading_ts >= TIMESTAMP '2026-01-01' THEN power_kw END)
         - avg(CASE WHEN reading_ts < TIMESTAMP '2026-01-01' THEN power_kw END) AS delta
FROM r GROUP BY category
"""


def top_consumers_by_energy(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten consumers with the most energy, with name and kind."""
    r = _readings(spark, data_dir, ["reading_id", "consumer_id", "power_kw"])
    energy = r.groupBy("consumer_id").agg(F.sum("power_kw").alias("energy"))
    top = first_n(energy, [F.col("energy").desc_nulls_last(), F.col("consumer_id").asc()], k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("energy").desc_nulls_last(), F.col("consumer_id").asc())).cast("int"))
    consumers = read_table(spark, data_dir, "consumers").select("consumer_id", "name", "kind")
    return ranked.join(consumers, "consumer_id", "left").select("rank", "consumer_id", "energy", "name", "kind")


TOP_CONSUMERS_BY_ENERGY_SQL = _R_CTE + """
, e AS (SELECT consumer_id, sum(power_kw) AS energy FROM r GROUP BY consumer_id),
t AS (SELECT consumer_id, energy, row_number() OVER (ORDER BY energy DESC NULLS LAST, consumer_id)::INT AS rank FROM e)
SELECT t.rank, t.consumer_id, t.energy, c.name, c.kind FROM t LEFT JOIN consumers c USING (consumer_id)
WHERE t.rank <= 10
"""


def district_kw_per_consumer(spark: SparkSession, data_dir: str,
                             exclude: tuple[str, ...] = ("Harbour",)) -> DataFrame:
    """Contracted power per consumer for each district, excluding named ones."""
    return per_capita(read_table(spark, data_dir, "consumers"), "district", "contracted_kw", exclude)


DISTRICT_KW_PER_CONSUMER_SQL = """
SELECT district, count(*) AS population, sum(contracted_kw)::BIGINT AS amount,
       sum(contracted_kw) / count(*) AS per_consumer
FROM consumers WHERE district IS NOT NULL AND district NOT IN ('Harbour') GROUP BY district
"""


def consumer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per consumer: signup date parts and reading aggregates."""
    per = _per_consumer(_readings(spark, data_dir, ["reading_id", "consumer_id", "meter_id", "power_kw"]))
    c = read_table(spark, data_dir, "consumers").select("consumer_id", "kind", "signup_date")
    j = c.join(per, "consumer_id", "left")
    return j.select(
        "consumer_id", "kind", F.year("signup_date").alias("signup_year"),
        F.month("signup_date").alias("signup_month"),
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        F.coalesce("meters", F.lit(0)).cast("long").alias("meters"),
        "power_sum", F.try_divide(F.col("power_sum"), F.col("power_rows")).alias("power_mean"), "power_max")


CONSUMER_FEATURES_SQL = _R_CTE + """
, p AS (SELECT consumer_id, count(*) AS readings, count(DISTINCT meter_id) AS meters, sum(power_kw) AS power_sum,
               avg(power_kw) AS power_mean, max(power_kw) AS power_max FROM r GROUP BY consumer_id)
SELECT c.consumer_id, c.kind, year(c.signup_date)::INT AS signup_year, month(c.signup_date)::INT AS signup_month,
       coalesce(p.readings, 0) AS readings, coalesce(p.meters, 0) AS meters, p.power_sum, p.power_mean, p.power_max
FROM consumers c LEFT JOIN p ON c.consumer_id = p.consumer_id
"""


def monthly_category_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and energy by year, month and category."""
    r = _readings(spark, data_dir, ["reading_id", "reading_ts", "category", "power_kw"])
    return r.groupBy(F.year("reading_ts").alias("year"), F.month("reading_ts").alias("month"), "category") \
        .agg(F.count(F.lit(1)).alias("readings"), F.coalesce(F.sum("power_kw"), F.lit(0.0)).alias("power_sum"))


MONTHLY_CATEGORY_ENERGY_SQL = _R_CTE + """
SELECT year(reading_ts)::INT AS year, month(reading_ts)::INT AS month, category, count(*) AS readings,
       coalesce(sum(power_kw), 0)::DOUBLE AS power_sum FROM r GROUP BY 1, 2, 3
"""


def daily_energy_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Consumer-days whose energy is > 3 population std from the consumer's mean."""
    r = _readings(spark, data_dir, ["reading_id", "consumer_id", "reading_ts", "power_kw"]) \
        .where(F.col("power_kw").isNotNull())
    daily = r.groupBy("consumer_id", F.to_date("reading_ts").alias("day")).agg(F.sum("power_kw").alias("energy"))
    stats = daily.groupBy("consumer_id").agg(F.avg("energy").alias("m"), F.stddev_pop("energy").alias("s"))
    z = daily.join(stats, "consumer_id").where(F.col("s") > 0) \
        .withColumn("z", (F.col("energy") - F.col("m")) / F.col("s"))
    return z.where(F.abs("z") > threshold).select("consumer_id", "day", "energy", "z")


DAILY_ENERGY_OUTLIERS_SQL = _R_CTE + """
, d AS (SELECT consumer_id, reading_ts::DATE AS day, sum(power_kw) AS energy FROM r
        WHERE power_kw IS NOT NULL GROUP BY 1, 2),
s AS (SELECT consumer_id, avg(energy) AS m, stddev_pop(energy) AS sd FROM d GROUP BY 1)
SELECT d.consumer_id, d.day, d.energy, (d.energy - s.m) / s.sd AS z
FROM d JOIN s USING (consumer_id) WHERE s.sd > 0 AND abs((d.energy - s.m) / s.sd) > 3
"""


def readings_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the raw feed: missing, re-sent, colliding, invalid and late shares."""
    raw = _raw(spark, data_dir)
    nulls = sum((F.col(c).isNull().cast("long") for c in READING_COLUMNS), F.lit(0)) \
        + F.coalesce(F.isnan("power_kw").cast("long"), F.lit(0)) \
        + F.coalesce(F.isnan("temperature_c").cast("long"), F.lit(0))
    late = F.col("received_ts") > F.col("reading_ts") + F.expr("INTERVAL 2 HOURS")
    a = raw.agg(F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("__nulls"),
                F.count_if(F.col("power_kw") < 0).alias("__neg"),
                F.count_if(late).alias("__late")) \
        .crossJoin(count_distinct_rows(raw, ["reading_id"], "__ids")) \
        .crossJoin(count_distinct_rows(raw, ["meter_id", "reading_ts"], "__slots"))
    rows = F.col("rows")
    out = a.select(
        "rows",
        (F.col("__nulls") / (rows * F.lit(len(READING_COLUMNS)))).alias("missing_share"),
        (F.lit(1.0) - F.col("__ids") / rows).alias("duplicate_share"),
        (F.lit(1.0) - F.col("__slots") / F.col("__ids")).alias("collision_share"),
        (F.col("__neg") / rows).alias("invalid_share"),
        (F.col("__late") / rows).alias("late_share"))
    return out.withColumn("dqi", F.lit(1.0) - (F.col("missing_share") + F.col("duplicate_share")
                                               + F.col("invalid_share") + F.col("late_share")) / 4)


READINGS_QUALITY_INDEX_SQL = """
WITH a AS (
  SELECT count(*) AS rows,
         sum((reading_id IS NULL)::INT + (meter_id IS NULL)::INT + (consumer_id IS NULL)::INT
             + (reading_ts IS NULL)::INT + (received_ts IS NULL)::INT
             + (power_kw IS NULL OR isnan(power_kw))::INT + (temperature_c IS NULL OR isnan(temperature_c))::INT
             + (category IS NULL)::INT) AS nulls,
         count(DISTINCT reading_id) AS ids, count(DISTINCT (meter_id, reading_ts)) AS slots,
         count(*) FILTER (WHERE power_kw < 0) AS neg,
         count(*) FILTER (WHERE received_ts > reading_ts + INTERVAL 2 HOUR) AS late
  FROM meter_readings)
SELECT rows, nulls / (rows * 8) AS missing_share, 1 - ids / rows AS duplicate_share,
       1 - slots / ids AS collision_share, neg / rows AS invalid_share, late / rows AS late_share,
       1 - (nulls / (rows * 8) + 1 - ids / rows + neg / rows + late / rows) / 4 AS dqi
FROM a
"""


# --------------------------------------------------------------------------
# Daily series per category
# --------------------------------------------------------------------------

def category_daily(readings: DataFrame) -> DataFrame:
    """Complete daily energy per category (empty days 0) with day index ``i``."""
    sums = ts.daily_aggregate(readings, ["category"], "reading_ts", F.col("power_kw"), "sum", "total_kw")
    return ts.complete_days(sums, ["category"], "day", "total_kw", fill=0.0)


def _category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_daily(_readings(spark, data_dir, ["reading_id", "category", "reading_ts", "power_kw"]))


def daily_energy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy per category, every day from first to last, empty days 0."""
    return _category_daily(spark, data_dir).select("category", "day", "total_kw")


DAILY_ENERGY_TOTALS_SQL = _DAILY_CTE + "SELECT category, day, total_kw FROM v"


def weekly_energy_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean of daily category energy, Monday-Sunday weeks labelled by Sunday."""
    return ts.weekly_mean(_category_daily(spark, data_dir), ["category"], "day", "total_kw")


WEEKLY_ENERGY_MEAN_SQL = _DAILY_CTE + """
SELECT category, (date_trunc('week', day) + INTERVAL 6 DAY)::DATE AS week_end, count(*)::INT AS days,
       avg(total_kw) AS mean_kw FROM v GROUP BY 1, 2
"""


def daily_lags(spark: SparkSession, data_dir: str, lags: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Previous-day and previous-week values beside each day's category energy."""
    s = ts.add_lags(_category_daily(spark, data_dir), ["category"], "total_kw", lags)
    return s.select("category", "day", "total_kw", *[f"lag_{k}" for k in lags])


DAILY_LAGS_SQL = _DAILY_CTE + """
SELECT category, day, total_kw, lag(total_kw, 1) OVER w AS lag_1, lag(total_kw, 7) OVER w AS lag_7
FROM v WINDOW w AS (PARTITION BY category ORDER BY day)
"""


def decimate_daily(spark: SparkSession, data_dir: str, step: int = 3) -> DataFrame:
    """Every third day of each category's daily series."""
    return ts.decimate(_category_daily(spark, data_dir), step).select("category", "day", "i", "total_kw")


DECIMATE_DAILY_SQL = _DAILY_CTE + "SELECT category, day, i, total_kw FROM v WHERE i % 3 = 0"


def seasonal_decompose_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive weekly decomposition of each category's daily energy."""
    s = ts.seasonal_decompose(_category_daily(spark, data_dir), ["category"], "total_kw", 7)
    return s.select("category", "day", F.col("total_kw").alias("value"), "trend", "seasonal", "residual")


SEASONAL_DECOMPOSE_BY_CATEGORY_SQL = _DAILY_CTE + """
, n AS (SELECT category, count(*) AS n FROM v GROUP BY 1),
t AS (SELECT v.*, CASE WHEN i >= 3 AND i < n.n - 3 THEN avg(total_kw) OVER (PARTITION BY v.category ORDER BY i
        ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS trend FROM v JOIN n USING (category)),
ph AS (SELECT category, i % 7 AS ph, avg(total_kw - trend) AS pm FROM t WHERE trend IS NOT NULL GROUP BY 1, 2),
se AS (SELECT category, ph, pm - avg(pm) OVER (PARTITION BY category) AS seasonal FROM ph)
SELECT t.category, t.day, t.total_kw AS value, t.trend, se.seasonal, t.total_kw - t.trend - se.seasonal AS residual
FROM t LEFT JOIN se ON t.category = se.category AND t.i % 7 = se.ph
"""


def cusum_change_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative-sum change point in each category's daily energy."""
    return ts.cusum_change_point(_category_daily(spark, data_dir), ["category"], "day", "total_kw")


CUSUM_CHANGE_POINT_SQL = _DAILY_CTE + """
, d AS (SELECT category, day, i, total_kw - avg(total_kw) OVER (PARTITION BY category) AS dev FROM v),
c AS (SELECT category, day, i, abs(sum(dev) OVER (PARTITION BY category ORDER BY i
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS s FROM d),
p AS (SELECT category, day AS peak_day, s AS max_abs_cusum,
             row_number() OVER (PARTITION BY category ORDER BY s DESC, i) AS rn FROM c),
l AS (SELECT category, max(day) AS last_day FROM v GROUP BY 1)
SELECT p.category, p.peak_day, CASE WHEN p.peak_day < l.last_day THEN (p.peak_day + 1)::DATE END AS change_day,
       p.max_abs_cusum FROM p JOIN l USING (category) WHERE rn = 1
"""


def lag1_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag-one autocorrelation of each category's daily energy."""
    return ts.autocorrelation(_category_daily(spark, data_dir), ["category"], "total_kw")


LAG1_AUTOCORRELATION_SQL = _DAILY_CTE + """
, p AS (SELECT category, lag(total_kw) OVER (PARTITION BY category ORDER BY i) AS x, total_kw AS y FROM v)
SELECT category, count(*) AS n,
       CASE WHEN count(*) >= 3 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r
FROM p GROUP BY category
"""


def lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each category's daily energy on the previous day's."""
    return ts.lag_regression(_category_daily(spark, data_dir), ["category"], "total_kw")


LAG_REGRESSION_SQL = _DAILY_CTE + """
, p AS (SELECT category, lag(total_kw) OVER (PARTITION BY category ORDER BY i) AS x, total_kw AS y FROM v)
SELECT category, count(*) AS n,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM p WHERE x IS NOT NULL GROUP BY category
"""


def interpolate_at_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear interpolation of each category's daily energy at quarter days."""
    return ts.interpolate_at_quarters(_category_daily(spark, data_dir), ["category"], "total_kw", 4)


INTERPOLATE_AT_TIMES_SQL = _DAILY_CTE + """
, nx AS (SELECT category, i, total_kw AS y0, lead(total_kw) OVER (PARTITION BY category ORDER BY i) AS y1 FROM v),
q AS (SELECT nx.*, unnest(CASE WHEN y1 IS NULL THEN [0.0] ELSE [0.0, 0.25, 0.5, 0.75] END) AS f FROM nx)
SELECT category, i + f AS x, CASE WHEN f = 0 THEN y0 ELSE y0 + (y1 - y0) * f END AS value FROM q
"""


def haar_wavelet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-level Haar wavelet coefficients of each category's daily energy."""
    return ts.haar_levels(_category_daily(spark, data_dir), ["category"], "total_kw", 2)


def cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cross-correlation of daily energy and daily mean temperature at all lags."""
    r = _readings(spark, data_dir, ["reading_id", "category", "reading_ts", "power_kw", "temperature_c"])
    daily = r.groupBy("category", F.to_date("reading_ts").alias("day")).agg(
        F.sum("power_kw").alias("x"), F.avg("temperature_c").alias("y"))
    full = ts.complete_days(daily.select("category", "day", F.struct("x", "y").alias("v")),
                            ["category"], "day", "v")
    series = full.select("category", "i", F.coalesce("v.x", F.lit(0.0)).alias("x"),
                         F.coalesce("v.y", F.lit(0.0)).alias("y"))
    # One group per category holds one row per day of its span (calendar-bounded).
    return sm.per_series(series, ["category"],
        sm.cross_correlation_frame(["category"]), "category string, lag int, c double")


CROSS_CORRELATION_SQL = _R_CTE + """
, d AS (SELECT category, reading_ts::DATE AS day, coalesce(sum(power_kw), 0) AS x, coalesce(avg(temperature_c), 0) AS y
        FROM r GROUP BY 1, 2),
span AS (SELECT category, min(day) AS d0, max(day) AS d1 FROM d GROUP BY 1),
g AS (SELECT category, d0, unnest(generate_series(d0, d1, INTERVAL 1 DAY))::DATE AS day FROM span),
v AS (SELECT g.category, datediff('day', g.d0, g.day) AS i, coalesce(d.x, 0) AS x, coalesce(d.y, 0) AS y
      FROM g LEFT JOIN d ON g.category = d.category AND g.day = d.day),
n AS (SELECT category, count(*) AS n FROM v GROUP BY 1),
l AS (SELECT category, unnest(generate_series(-(n - 1), n - 1)) AS lag FROM n)
SELECT l.category, l.lag::INT AS lag, coalesce(sum(a.x * b.y), 0)::DOUBLE AS c
FROM l JOIN v b ON b.category = l.category JOIN v a ON a.category = l.category AND a.i = b.i + l.lag
GROUP BY 1, 2
"""


def cubic_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-a-knot cubic spline through each category's daily energy at quarter days."""
    s = _category_daily(spark, data_dir).select("category", "i", F.col("total_kw").alias("value"))
    return sm.per_series(s, ["category"],
        sm.cubic_spline_frame(["category"], 4), "category string, x double, value double")


def arima_forecast(spark: SparkSession, data_dir: str, p: int = 5, steps: int = 10) -> DataFrame:
    """Ten-day ARIMA(5,1,0) forecast per category by conditional least squares."""
    s = _category_daily(spark, data_dir).select("category", "day", F.col("total_kw").alias("value"))
    return sm.per_series(s, ["category"],
        sm.arima_frame(["category"], p, steps), "category string, day date, step int, forecast double")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of ten-day forecasts of each category's daily energy, replayed over its history."""
    s = _category_daily(spark, data_dir).select("category", "i", F.col("total_kw").alias("value"))
    return sm.per_series(s, ["category"], sm.backtest_frame, "category string, method string, tests long, mae double, rmse double, best boolean")


# --------------------------------------------------------------------------
# Daily series per consumer and per meter
# --------------------------------------------------------------------------

def _consumer_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _readings(spark, data_dir, ["reading_id", "consumer_id", "reading_ts", "power_kw"])
    sums = ts.daily_aggregate(r, ["consumer_id"], "reading_ts", F.col("power_kw"), "sum", "value")
    return ts.complete_days(sums, ["consumer_id"], "day", "value", fill=0.0)


def additive_forecast(spark: SparkSession, data_dir: str, periods: int = 10) -> DataFrame:
    """Trend plus weekly season forecast with bands, per consumer, history included."""
    s = _consumer_daily(spark, data_dir)
    return sm.per_series(s, ["consumer_id"],
        sm.additive_forecast_frame(["consumer_id"], periods),
        "consumer_id long, day date, y double, yhat double, yhat_lower double, yhat_upper double, "
        "is_forecast boolean", arrow=True)


def hidden_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-state Gaussian HMM of each consumer's daily energy, Viterbi state per day."""
    return sm.hidden_state_days(_consumer_daily(spark, data_dir), "consumer_id", 2)


def meter_daily_mean(readings: DataFrame) -> DataFrame:
    """Every day of each meter's span; value = mean known power that day or NULL."""
    means = ts.daily_aggregate(readings, ["meter_id"], "reading_ts", F.col("power_kw"), "mean", "value")
    return ts.complete_days(means, ["meter_id"], "day", "value")


def _meter_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return meter_daily_mean(_readings(spark, data_dir, ["reading_id", "meter_id", "reading_ts", "power_kw"]))


_METER_CTE = _R_CTE + """
, s AS (SELECT meter_id, reading_ts::DATE AS day, avg(power_kw) AS value FROM r GROUP BY 1, 2),
span AS (SELECT meter_id, min(day) AS d0, max(day) AS d1 FROM s GROUP BY 1),
g AS (SELECT meter_id, d0, unnest(generate_series(d0, d1, INTERVAL 1 DAY))::DATE AS day FROM span),
v AS (SELECT g.meter_id, g.day, datediff('day', g.d0, g.day) AS i, s.value
      FROM g LEFT JOIN s ON g.meter_id = s.meter_id AND g.day = s.day)
"""


def fill_directional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward and backward fill of gaps in each meter's daily mean power."""
    return ts.fill_directional(_meter_daily(spark, data_dir), ["meter_id"], "value") \
        .select("meter_id", "day", "value", "ffill", "bfill")


FILL_DIRECTIONAL_SQL = _METER_CTE + """
SELECT meter_id, day, value,
       last_value(value IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ffill,
       first_value(value IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS bfill
FROM v
"""


def interpolate_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear interpolation of gaps in each meter's daily mean power."""
    return ts.interpolate_linear(_meter_daily(spark, data_dir), ["meter_id"], "value", "filled") \
        .select("meter_id", "day", "value", "filled")


INTERPOLATE_DAILY_GAPS_SQL = _METER_CTE + """
, k AS (SELECT v.*,
       last_value(CASE WHEN value IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS i0,
       last_value(value IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
       first_value(CASE WHEN value IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS i1,
       first_value(value IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1
       FROM v)
SELECT meter_id, day, value,
       CASE WHEN value IS NOT NULL THEN value WHEN v0 IS NULL THEN NULL WHEN v1 IS NULL THEN v0
            ELSE v0 + (v1 - v0) * (i - i0) / (i1 - i0) END AS filled
FROM k
"""


def meter_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter, the gaps that daily interpolation has to fill.

    A gap is a run of consecutive days, strictly between two days with a
    known (non-NULL, non-NaN) power value, on which the meter has no known
    value.  Returns the first and last known day, the number of known days,
    the number of gaps, the missing days in them and the longest gap (0 when
    there is none).  Meters without any known value have no row.

    Re-sent copies are identical, so known (meter, day) pairs need no
    de-duplication by id; the distinct runs map-side first, which reduces
    even the hottest meter to one row per day before the shuffle, and the
    lag window then sees at most one row per calendar day and meter.
    """
    known = _raw(spark, data_dir) \
        .where(F.col("power_kw").isNotNull() & F.col("reading_ts").isNotNull()
               & clean_double("power_kw").isNotNull()) \
        .select("meter_id", F.to_date("reading_ts").alias("day")).distinct()
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("meter_id").orderBy("day"))) - 1
    return known.withColumn("gap", gap).groupBy("meter_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("known_days"),
        F.count_if(F.col("gap") > 0).alias("gaps"),
        F.coalesce(F.sum(F.when(F.col("gap") > 0, F.col("gap"))), F.lit(0)).cast("long").alias("missing_days"),
        F.coalesce(F.max(F.when(F.col("gap") > 0, F.col("gap"))), F.lit(0)).cast("long").alias("longest_gap"))


METER_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT meter_id, reading_ts::DATE AS day FROM meter_readings
           WHERE power_kw IS NOT NULL AND NOT isnan(power_kw) AND reading_ts IS NOT NULL),
g AS (SELECT meter_id, day,
             datediff('day', lag(day) OVER (PARTITION BY meter_id ORDER BY day), day) - 1 AS gap FROM d)
SELECT meter_id, min(day) AS first_day, max(day) AS last_day, count(*) AS known_days,
       count(*) FILTER (WHERE gap > 0) AS gaps,
       coalesce(sum(gap) FILTER (WHERE gap > 0), 0)::BIGINT AS missing_days,
       coalesce(max(gap) FILTER (WHERE gap > 0), 0)::BIGINT AS longest_gap
FROM g GROUP BY meter_id
"""


def spline_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each meter's daily mean power from a quadratic LS spline."""
    s = _meter_daily(spark, data_dir)
    return sm.per_series(s, ["meter_id"],
        sm.spline_fill_frame(["meter_id"]), "meter_id long, day date, value double, filled double")


# --------------------------------------------------------------------------
# The whole daily energy report
# --------------------------------------------------------------------------

def energy_daily_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily consumption, gap filling, weekly means and weekly decomposition.

    Writes the daily table, the Monday-Sunday weekly means of the filled
    series (labelled by Sunday) and every third day, and returns the daily
    table read back.  The series has one row per calendar day, so its
    windows are small whatever the number of readings.
    """
    out = RunOutputs(spark, "energy_daily_report", out_dir)
    r = _readings(spark, data_dir, ["reading_id", "reading_ts", "power_kw"])
    sums = ts.daily_aggregate(r, [], "reading_ts", F.col("power_kw"), "sum", "total_kw")
    days = ts.complete_days(sums, [], "day", "total_kw")
    filled = ts.interpolate_linear(days, [], "total_kw", "filled_kw")
    dec = ts.seasonal_decompose(filled, [], "filled_kw", 7)
    daily = dec.select("day", "i", "total_kw", "filled_kw", "trend", "seasonal", "residual")
    out.table("daily", daily.drop("i"))
    stored = out.read("daily")
    out.table("weekly_mean", ts.weekly_mean(stored, [], "day", "filled_kw"))
    first_day = stored.agg(F.min("day")).scalar()
    out.table("every_third_day", stored.where(F.datediff(F.col("day"), first_day) % 3 == 0))
    out.flush()
    return stored


ENERGY_DAILY_REPORT_SQL = _R_CTE + """
, s AS (SELECT reading_ts::DATE AS day, sum(power_kw) AS t FROM r GROUP BY 1),
g AS (SELECT unnest(generate_series((SELECT min(day) FROM s), (SELECT max(day) FROM s), INTERVAL 1 DAY))::DATE AS day),
v AS (SELECT g.day, datediff('day', (SELECT min(day) FROM s), g.day) AS i, s.t AS total_kw FROM g LEFT JOIN s USING (day)),
k AS (SELECT v.*,
       last_value(CASE WHEN total_kw IS NOT NULL THEN i END IGNORE NULLS) OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS i0,
       last_value(total_kw IGNORE NULLS) OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
       first_value(CASE WHEN total_kw IS NOT NULL THEN i END IGNORE NULLS) OVER (ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS i1,
       first_value(total_kw IGNORE NULLS) OVER (ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1
       FROM v),
f AS (SELECT day, i, total_kw, CASE WHEN total_kw IS NOT NULL THEN total_kw WHEN v0 IS NULL THEN NULL WHEN v1 IS NULL THEN v0
             ELSE v0 + (v1 - v0) * (i - i0) / (i1 - i0) END AS filled_kw FROM k),
t AS (SELECT f.*, CASE WHEN i >= 3 AND i < (SELECT count(*) FROM f) - 3 THEN avg(filled_kw) OVER (ORDER BY i
        ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS trend FROM f),
ph AS (SELECT i % 7 AS ph, avg(filled_kw - trend) AS pm FROM t WHERE trend IS NOT NULL GROUP BY 1),
se AS (SELECT ph, pm - avg(pm) OVER () AS seasonal FROM ph)
SELECT t.day, t.total_kw, t.filled_kw, t.trend, se.seasonal, t.filled_kw - t.trend - se.seasonal AS residual
FROM t LEFT JOIN se ON t.i % 7 = se.ph
"""


HAAR_WAVELET_SQL = _DAILY_CTE + """
, n1 AS (SELECT category, count(*) AS n FROM v GROUP BY 1),
p1 AS (SELECT category, i, total_kw AS a FROM v
       UNION ALL SELECT v.category, n1.n, v.total_kw FROM v JOIN n1 USING (category)
       WHERE n1.n % 2 = 1 AND v.i = n1.n - 1),
l1 AS (SELECT category, i // 2 AS k, max(CASE WHEN i % 2 = 0 THEN a END) AS x0,
              max(CASE WHEN i % 2 = 1 THEN a END) AS x1 FROM p1 GROUP BY 1, 2),
a1 AS (SELECT category, k AS i, (x0 + x1) / sqrt(2) AS a FROM l1),
n2 AS (SELECT category, count(*) AS n FROM a1 GROUP BY 1),
p2 AS (SELECT category, i, a FROM a1
       UNION ALL SELECT a1.category, n2.n, a1.a FROM a1 JOIN n2 USING (category)
       WHERE n2.n % 2 = 1 AND a1.i = n2.n - 1),
l2 AS (SELECT category, i // 2 AS k, max(CASE WHEN i % 2 = 0 THEN a END) AS x0,
              max(CASE WHEN i % 2 = 1 THEN a END) AS x1 FROM p2 GROUP BY 1, 2)
SELECT category, 'cA2' AS band, k::INT AS k, (x0 + x1) / sqrt(2) AS coef FROM l2
UNION ALL SELECT category, 'cD2', k::INT, (x0 - x1) / sqrt(2) FROM l2
UNION ALL SELECT category, 'cD1', k::INT, (x0 - x1) / sqrt(2) FROM l1
"""
