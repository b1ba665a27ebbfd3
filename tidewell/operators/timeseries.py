"""Time-series operators over long tables ``(keys..., day, value)``.

Readings are first reduced to one value per key and calendar day, so every
window below runs over a series whose length is bounded by the calendar
(days between the first and last reading), never by the number of raw
rows.  A hot key that holds a third of all readings still yields one row
per day here; the reduction itself is a partial (map-side) aggregate.

Positions ``i`` are day offsets from the key's first day.  What lies ahead of
a day is looked up backwards, in descending order: a frame that reaches to the
end of a series is read again for every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def _keyed_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def complete_days(values: DataFrame, keys: Sequence[str], day: str = "day",
                  value: str = "value", fill: float | None = None) -> DataFrame:
    """Every day from each key's first to last day, with the day index ``i``.

    ``values`` holds at most one row per (keys, day).  Each row makes the days
    up to the key's next one, so the work grows with the number of days.  Days
    without a row get ``fill`` (NULL by default).
    """
    keys = list(keys)
    w = _keyed_window(keys).orderBy(day)
    if keys:
        # The size of the rows says nothing about the days between them, so tasks aren't merged by it.
        values = values.repartition(int(values.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), *keys)
    spans = values.where(F.col(day).isNotNull()).select(
        *keys, value, F.col(day).alias("__at"), F.min(day).over(w).alias("__d0"),
        F.coalesce(F.date_sub(F.lead(day).over(w), 1), F.col(day)).alias("__until"))
    grid = spans.select("*", F.explode(F.sequence("__at", "__until", F.expr("INTERVAL 1 DAY"))).alias(day))
    v = F.when(F.col(day) == F.col("__at"), F.col(value))
    if fill is not None:
        v = F.coalesce(v, F.lit(float(fill)))
    return grid.select(*keys, day, F.date_diff(day, "__d0").alias("i"), v.alias(value))


def daily_aggregate(readings: DataFrame, keys: Sequence[str], ts: str, value: Column,
                    how: str = "sum", out: str = "value") -> DataFrame:
    """One row per (keys, calendar day of ``ts``) with the sum or mean of ``value``."""
    agg = {"sum": F.sum, "mean": F.avg, "avg": F.avg}[how]
    return readings.groupBy(*keys, F.to_date(ts).alias("day")).agg(agg(value).alias(out))


def add_lags(series: DataFrame, keys: Sequence[str], value: str,
             lags: Sequence[int] = (1,), order: str = "i") -> DataFrame:
    """Previous values ``lag_k`` of a complete daily series (NULL before its start)."""
    w = _keyed_window(keys).orderBy(order)
    return series.withColumns({f"lag_{k}": F.lag(value, k).over(w) for k in lags})


def fill_directional(series: DataFrame, keys: Sequence[str], value: str,
                     order: str = "i") -> DataFrame:
    """Forward fill (``ffill``) and backward fill (``bfill``) of NULL gaps."""
    so_far = (Window.unboundedPreceding, Window.currentRow)
    nearest = F.last(value, ignorenulls=True)
    return series.withColumns({
        "ffill": nearest.over(_keyed_window(keys).orderBy(order).rowsBetween(*so_far)),
        "bfill": nearest.over(_keyed_window(keys).orderBy(F.desc(order)).rowsBetween(*so_far)),
    })


def interpolate_linear(series: DataFrame, keys: Sequence[str], value: str,
                       out: str = "filled", order: str = "i") -> DataFrame:
    """Fill gaps linearly by position between the nearest known neighbours.

    Leading gaps stay NULL; trailing gaps repeat the last known value.
    """
    so_far = (Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("x"), F.col(value).alias("y")))
    prev = F.last(known, ignorenulls=True).over(_keyed_window(keys).orderBy(order).rowsBetween(*so_far))
    nxt = F.last(known, ignorenulls=True).over(_keyed_window(keys).orderBy(F.desc(order)).rowsBetween(*so_far))
    s = series.withColumns({"__p": prev, "__n": nxt})
    interp = F.col("__p.y") + (F.col("__n.y") - F.col("__p.y")) * \
        (F.col(order) - F.col("__p.x")) / (F.col("__n.x") - F.col("__p.x"))
    filled = (F.when(F.col(value).isNotNull(), F.col(value))
              .when(F.col("__p").isNull(), F.lit(None))
              .when(F.col("__n").isNull(), F.col("__p.y"))
              .otherwise(interp))
    return s.withColumn(out, filled.cast("double")).drop("__p", "__n")


def weekly_mean(series: DataFrame, keys: Sequence[str], day: str, value: str) -> DataFrame:
    """Mean per Monday-to-Sunday week, labelled by the week's Sunday."""
    week_end = F.date_add(F.to_date(F.date_trunc("week", F.col(day))), 6)
    return series.groupBy(*keys, week_end.alias("week_end")).agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.avg(value).alias("mean_kw"))


def decimate(series: DataFrame, step: int = 3, order: str = "i") -> DataFrame:
    """Every ``step``-th position (0, step, 2*step, ...), with no smoothing."""
    return series.where(F.col(order) % step == 0)


def seasonal_decompose(series: DataFrame, keys: Sequence[str], value: str,
                       period: int = 7, order: str = "i") -> DataFrame:
    """Additive decomposition: centred moving-average trend, phase-mean seasonal.

    trend = mean of the ``period`` values centred on the day (odd period),
    NULL where the window is incomplete; seasonal = mean detrended value of
    the same phase (i mod period) minus the mean of the phase means;
    residual = value - trend - seasonal.
    """
    half = period // 2
    keys = list(keys)
    w = _keyed_window(keys).orderBy(order)
    size = F.count(F.lit(1)).over(_keyed_window(keys))
    trend = F.when((F.col(order) >= half) & (F.col(order) < size - half),
                   F.avg(value).over(w.rowsBetween(-half, half)))
    s = series.withColumn("trend", trend).withColumn("__phase", F.col(order) % period)
    phases = s.where(F.col("trend").isNotNull()).groupBy(*keys, "__phase") \
        .agg(F.avg(F.col(value) - F.col("trend")).alias("__pm"))
    centred = phases.withColumn("seasonal", F.col("__pm") - F.avg("__pm").over(_keyed_window(keys)))
    out = s.join(centred.select(*keys, "__phase", "seasonal"), [*keys, "__phase"], "left")
    return out.withColumn("residual", F.col(value) - F.col("trend") - F.col("seasonal")).drop("__phase")


def cusum_change_point(series: DataFrame, keys: Sequence[str], day: str, value: str,
                       order: str = "i") -> DataFrame:
    """Largest |cumulative sum of deviations from the mean| and the day after it."""
    keys = list(keys)
    w = _keyed_window(keys).orderBy(order)
    s = series.withColumn("__dev", F.col(value) - F.avg(value).over(_keyed_window(keys))) \
        .withColumn("__s", F.abs(F.sum("__dev").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    agg = s.groupBy(*keys).agg(
        F.min_by(F.col(day), F.struct(-F.col("__s"), F.col(order))).alias("peak_day"),
        F.max("__s").alias("max_abs_cusum"),
        F.max(day).alias("__last"))
    return agg.select(*keys, "peak_day",
                      F.when(F.col("peak_day") < F.col("__last"), F.date_add("peak_day", 1)).alias("change_day"),
                      "max_abs_cusum")


def _pearson(x: Column, y: Column) -> Column:
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def lag_pairs(series: DataFrame, keys: Sequence[str], value: str, order: str = "i") -> DataFrame:
    """Pairs (previous, current) of a complete series."""
    w = _keyed_window(keys).orderBy(order)
    return series.withColumn("__prev", F.lag(value, 1).over(w))


def autocorrelation(series: DataFrame, keys: Sequence[str], value: str, order: str = "i") -> DataFrame:
    """Lag-one Pearson correlation, each part with its own mean (n >= 3)."""
    p = lag_pairs(series, keys, value, order)
    return p.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                _pearson(F.col("__prev"), F.col(value)).alias("__r")) \
        .withColumn("r", F.when(F.col("n") >= 3, F.col("__r"))).drop("__r")


def lag_regression(series: DataFrame, keys: Sequence[str], value: str, order: str = "i") -> DataFrame:
    """Least-squares line value_i = intercept + slope * value_(i-1) per key.

    A key with one value has no pair: n is 0 and the line is NULL.
    """
    p = lag_pairs(series, keys, value, order)
    x, y = F.col("__prev"), F.when(F.col("__prev").isNotNull(), F.col(value))
    agg = p.groupBy(*keys).agg(F.count(x).alias("n"), F.regr_sxx(y, x).alias("sxx"),
                               F.regr_sxy(y, x).alias("sxy"), F.avg(x).alias("mx"), F.avg(y).alias("my"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return agg.select(*keys, "n", slope.alias("slope"),
                      F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"))


def interpolate_at_quarters(series: DataFrame, keys: Sequence[str], value: str,
                            steps: int = 4, order: str = "i") -> DataFrame:
    """Linear interpolation at x = i + k/steps between consecutive knots.

    Each knot emits its own point and the points up to the next knot, so
    the grid is produced without any join; the last knot emits only x = i.
    """
    w = _keyed_window(keys).orderBy(order)
    nxt = F.lead(value, 1).over(w)
    s = series.withColumn("__next", nxt)
    fracs = F.when(F.col("__next").isNull(), F.array(F.lit(0.0))) \
        .otherwise(F.array(*[F.lit(k / steps) for k in range(steps)]))
    e = s.select(*keys, order, value, "__next", F.explode(fracs).alias("__f"))
    v = F.when(F.col("__f") == 0, F.col(value)).otherwise(
        F.col(value) + (F.col("__next") - F.col(value)) * F.col("__f"))
    return e.select(*keys, (F.col(order) + F.col("__f")).alias("x"), v.alias("value"))


def haar_levels(series: DataFrame, keys: Sequence[str], value: str, levels: int = 2,
                order: str = "i") -> DataFrame:
    """Multi-level Haar wavelet bands (cA<levels>, cD<levels>..cD1).

    One level pairs positions (2k, 2k+1): approximation (a + b)/sqrt 2 and
    detail (a - b)/sqrt 2; an odd length first repeats its last value.
    Each key's series (one value per calendar day) is gathered into an
    array once and every level is array arithmetic inside that row.
    """
    keys = list(keys)
    root2 = F.lit(2 ** 0.5)
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order).alias("p"), F.col(value).alias("v"))))
    arrays = series.groupBy(*keys).agg(F.transform(ordered, lambda e: e["v"]).alias("__a0"))

    def padded(a):
        return F.when(F.size(a) % 2 == 1, F.concat(a, F.array(F.element_at(a, -1)))).otherwise(a)

    def half_range(a):
        return F.sequence(F.lit(0), F.ceil(F.size(a) / 2).cast("int") - 1)

    cur = "__a0"
    bands = []
    for level in range(1, levels + 1):
        p = padded(F.col(cur))
        pairs = half_range(F.col(cur))
        approx = F.when(F.size(F.col(cur)) > 0, F.transform(pairs, lambda k: (F.get(p, 2 * k) + F.get(p, 2 * k + 1)) / root2)) \
            .otherwise(F.array().cast("array<double>"))
        detail = F.when(F.size(F.col(cur)) > 0, F.transform(pairs, lambda k: (F.get(p, 2 * k) - F.get(p, 2 * k + 1)) / root2)) \
            .otherwise(F.array().cast("array<double>"))
        arrays = arrays.withColumns({f"__a{level}": approx, f"__d{level}": detail})
        bands.append((f"cD{level}", f"__d{level}"))
        cur = f"__a{level}"
    bands.append((f"cA{levels}", cur))
    stacked = F.array(*[F.struct(F.lit(name).alias("band"), F.col(col).alias("coefs")) for name, col in reversed(bands)])
    out = arrays.select(*keys, F.explode(stacked).alias("__b")) \
        .select(*keys, F.col("__b.band").alias("band"), F.posexplode("__b.coefs").alias("k", "coef"))
    return out.withColumn("k", F.col("k").cast("int"))
