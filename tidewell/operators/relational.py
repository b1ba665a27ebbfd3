"""General relational operators: ordering, top rows, unions, group deltas,
periods, running shares and per-capita ratios.

Each is written for tables of any size: orderings use range-partitioned
sorts, top rows use the distributed top-k, and per-group statistics are
aggregated before they are joined.  Windows without a partition key only
appear on tables that are already reduced to one row per calendar date
(bounded by the calendar, not by the data).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewell.functions.dates import parse_date_text
from tidewell.operators.ranking import exact_quantiles, rank_within


def sort_rows(df: DataFrame, by: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Total order with NULLs last; remaining ties broken by every other column."""
    flags = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    keys = [F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in zip(by, flags)]
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in by]
    return df.orderBy(*keys, *rest)


def first_n(df: DataFrame, order_by: Sequence[str | Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` (distributed top-k, no full sort)."""
    return df.orderBy(*order_by).limit(n)


def unmatched_share(df: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Each value of ``on`` that ``dim`` lacks, its rows, and the percentage of all rows that lack a match.

    Rows are counted per value first, so the join and the total read one row
    per value.
    """
    counts = df.groupBy(on).agg(F.count(F.lit(1)).alias("rows"))
    missing = counts.join(dim.select(on).distinct(), on, "left_anti")
    share = F.try_divide(F.lit(100.0) * missing.agg(F.sum("rows")).scalar(), counts.agg(F.sum("rows")).scalar())
    return missing.select(on, "rows", share.alias("unmatched_pct"))


def group_delta(before: DataFrame, after: DataFrame, by: str, value: str) -> DataFrame:
    """Per group: sum before, sum after and the loss (before - after)."""
    b = before.groupBy(by).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("before"))
    a = after.groupBy(by).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("after"))
    j = b.join(a, by, "full").fillna(0.0, ["before", "after"])
    return j.withColumn("loss", F.col("before") - F.col("after"))


def best_period(df: DataFrame, ts: str, value: str, unit: str = "month") -> DataFrame:
    """The period with the highest mean value; the earliest wins a tie."""
    per = df.groupBy(F.trunc(ts, unit).alias("period_start")).agg(F.avg(value).alias("mean_value")) \
        .where(F.col("mean_value").isNotNull())
    return per.orderBy(F.col("mean_value").desc(), F.col("period_start").asc()).limit(1)


def seasonal_spread(df: DataFrame, by: str, ts: str, value: str) -> DataFrame:
    """Per group: max minus min of month-of-year sums; flag the largest spread.

    A month whose values are all NULL counts as 0.
    """
    monthly = df.where(F.col(by).isNotNull()).groupBy(by, F.month(ts).alias("__m")) \
        .agg(F.coalesce(F.sum(value), F.lit(0)).alias("__s"))
    spread = monthly.groupBy(by).agg((F.max("__s") - F.min("__s")).alias("spread"))
    top = spread.orderBy(F.col("spread").desc_nulls_last(), F.col(by).asc()).limit(1) \
        .select(by, F.lit(True).alias("most_seasonal"))
    return spread.join(top, by, "left").withColumn("most_seasonal", F.coalesce("most_seasonal", F.lit(False)))


def label_encode(df: DataFrame, col: str, out: str = "code") -> DataFrame:
    """0-based codes of the distinct non-NULL values in byte order; NULL stays NULL."""
    levels = df.where(F.col(col).isNotNull()).select(col).distinct()
    coded = rank_within(levels, [], [col], rank_col=out, size_col="__levels") \
        .select(col, F.col(out).cast("int").alias(out))
    return df.join(coded, col, "left")


def daily_totals(df: DataFrame, day: str, value: str) -> DataFrame:
    """Sum of non-NULL values per observed date (NULL when all are NULL)."""
    return df.groupBy(day).agg(F.sum(value).alias("revenue"))


def share_reached_at(df: DataFrame, day: str, value: str, share: float = 0.5) -> DataFrame:
    """Earliest date whose running total reaches ``share`` of the grand total."""
    daily = daily_totals(df, day, value)
    threshold = daily.agg((F.lit(share) * F.sum("revenue")).alias("h")).select("h").scalar()
    # One row per date: the running total over dates is a calendar-sized window.
    w = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = daily.withColumn("__run", F.sum(F.coalesce("revenue", F.lit(0.0))).over(w))
    return run.where(threshold.isNotNull() & (F.col("__run") >= threshold)) \
        .agg(F.min(day).alias("reached_on")).where(F.col("reached_on").isNotNull()) \
        .select("reached_on", threshold.alias("half"))


def rolling_mean(df: DataFrame, day: str, value: str, n: int = 7) -> DataFrame:
    """Trailing mean of daily sums over the last ``n`` observed dates."""
    daily = daily_totals(df, day, value).withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    # One row per observed date, so a frame without a partition key is small.
    w = Window.orderBy(day).rowsBetween(-(n - 1), Window.currentRow)
    return daily.withColumn(f"rolling_{n}", F.avg("revenue").over(w))


def filter_above_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows strictly above the exact median of every one of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        med = exact_quantiles(df, c, {"m": 0.5}).select("m").scalar()
        cond = cond & (F.col(c) > med)
    return df.where(cond)


def date_parts(df: DataFrame, col: str, prefix: str = "order") -> DataFrame:
    """Parsed date (NULL for bad text), year, month and month start."""
    d = parse_date_text(col)
    return df.withColumn(f"{prefix}_day", d).withColumns({
        "year": F.year(f"{prefix}_day"), "month": F.month(f"{prefix}_day"),
        "month_start": F.trunc(f"{prefix}_day", "month")})


def per_capita(df: DataFrame, by: str, amount: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Per group: population (rows), summed amount and amount per member."""
    kept = df.where(F.col(by).isNotNull() & ~F.col(by).isin(list(exclude)))
    out = kept.groupBy(by).agg(F.count(F.lit(1)).alias("population"), F.sum(amount).alias("amount"))
    return out.where(F.col("population") > 0) \
        .withColumn("per_consumer", F.try_divide(F.col("amount"), F.col("population")))


def count_distinct_rows(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """One row: the number of distinct values of ``cols`` without a NULL.

    For values that seldom repeat.  They are moved to their tasks first, as
    gathering the distinct ones of each input file would hold nearly all rows
    in memory and move as many.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    known = df.select(*cols).where(" AND ".join(f"`{c}` IS NOT NULL" for c in cols))
    return known.repartition(n, *cols).distinct().agg(F.count(F.lit(1)).alias(out))
