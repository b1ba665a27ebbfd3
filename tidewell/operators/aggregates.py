"""Aggregations: profiles, shares, pivots, correlations and quality scores.

All of them are single ``agg`` passes or ``groupBy`` aggregates, so Spark
runs partial aggregation on the map side and shuffles one row per group
per task at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tidewell.operators.ranking import exact_quantiles, null_safe_join


def missing_report(df: DataFrame, cols: Sequence[str] | None = None,
                   nan_as_missing: bool = False) -> DataFrame:
    """Missing count and percentage per column, columns with >= 1 missing.

    One pass counts the NULL cells of every column; the one-row result is
    unpivoted to (column, missing, missing_pct).
    """
    cols = list(cols) if cols is not None else df.columns
    types = dict(df.dtypes)
    counts = []
    for c in cols:
        miss = F.col(c).isNull()
        if nan_as_missing and types[c] in ("double", "float"):
            miss = miss | F.isnan(c)
        counts.append(F.count_if(miss).alias(c))
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *counts)
    long = wide.unpivot("__rows", cols, "column", "missing")
    return (long.where(F.col("missing") > 0)
            .select("column", "missing",
                    (F.lit(100.0) * F.col("missing") / F.col("__rows")).alias("missing_pct")))


def summarize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, sum, mean, min, max and sample std of each column, one row each."""
    parts = []
    for c in cols:
        x = F.col(c).cast("double")
        parts += [F.count(x).alias(f"{c}__n"), F.sum(x).alias(f"{c}__sum"),
                  F.avg(x).alias(f"{c}__mean"), F.min(x).alias(f"{c}__min"),
                  F.max(x).alias(f"{c}__max"), F.stddev_samp(x).alias(f"{c}__std")]
    wide = df.agg(*parts)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("n"),
                 F.col(f"{c}__sum").alias("total_sum"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
                 F.col(f"{c}__std").alias("std"))
        for c in cols]))
    return wide.select(stack.alias("s")).select("s.*")


def duplicate_share(df: DataFrame, key: str) -> DataFrame:
    """rows, distinct keys and the share of rows repeating an earlier key."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_ids")) \
        .withColumn("duplicate_share", F.lit(1.0) - F.try_divide(F.col("distinct_ids"), F.col("rows")))


def quality_index(df: DataFrame, key: str, cols: Sequence[str],
                  invalid_share: float = 0.05, outlier_share: float = 0.05) -> DataFrame:
    """Data-quality index: 1 - mean(missing, duplicate, invalid, outlier shares).

    missing share = NULL cells / (rows * columns); duplicate share = 1 -
    distinct key / rows.  Empty input gives NULL shares and index.
    """
    nulls = sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0))
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("__null_cells"),
                 F.count_distinct(key).alias("__distinct"))
    rows = F.col("rows")
    nonempty = rows > 0
    missing = F.when(nonempty, F.col("__null_cells") / (rows * F.lit(len(cols))))
    dup = F.when(nonempty, F.lit(1.0) - F.col("__distinct") / rows)
    dqi = F.lit(1.0) - (missing + dup + F.lit(invalid_share) + F.lit(outlier_share)) / F.lit(4.0)
    return agg.select("rows", missing.alias("missing_share"), dup.alias("duplicate_share"),
                      dqi.alias("dqi"))


def group_profile(df: DataFrame, by: str, value: str) -> DataFrame:
    """Per group: rows, sum, mean, exact median, sample std and share of total."""
    aggs = [
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("revenue"),
        F.avg(value).alias("mean_total"),
        F.stddev_samp(value).alias("std_total"),
    ]
    med = exact_quantiles(df, value, {"median_total": 0.5}, [by]).drop("n")
    prof = null_safe_join(df.groupBy(by).agg(*aggs), med, [by], "left")
    grand = prof.agg(F.sum("revenue").alias("g")).select("g").scalar()
    return prof.withColumn("share_pct", F.try_divide(F.lit(100.0) * F.col("revenue"), F.when(grand != 0, grand)))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are non-NULL.

    NULL when fewer than two such rows or a zero variance.  One aggregate
    pass computes all pairwise co-moments with ``regr_*`` functions, which
    already restrict themselves to complete pairs.
    """
    cols = list(cols)
    aggs = []
    for a in cols:
        for b in cols:
            y, x = F.col(a).cast("double"), F.col(b).cast("double")
            sxy = F.regr_sxy(y, x)
            sxx = F.regr_sxx(y, x)
            syy = F.regr_syy(y, x)
            n = F.regr_count(y, x)
            r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
            aggs.append(r.alias(f"{a}__{b}"))
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 # greatest/least skip NULLs, so clip only defined values.
                 F.when(F.col(f"{a}__{b}").isNotNull(),
                        F.least(F.greatest(F.col(f"{a}__{b}"), F.lit(-1.0)), F.lit(1.0))).alias("r"))
        for a in cols for b in cols]))
    return wide.select(stack.alias("s")).select("s.*")


def pivot_sum(df: DataFrame, index: str, columns: str, value: str,
              levels: Sequence[str]) -> DataFrame:
    """Cross table of sums; absent or all-NULL cells are NULL.

    ``levels`` fixes the output columns (and skips Spark's extra job that
    would otherwise collect the distinct pivot values).
    """
    return df.groupBy(index).pivot(columns, list(levels)).agg(F.sum(value))


def top_k_share(df: DataFrame, by: str, value: str, k: int = 5,
                other_label: str = "Other") -> DataFrame:
    """Top ``k`` groups by summed value with shares, plus one row for the rest.

    Ties go to the smaller group name.  The ranking runs over the grouped
    table (one row per group), not over the raw rows.
    """
    sums = df.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("revenue"))
    # Distributed top-k (TakeOrderedAndProject): only k rows leave each task.
    top = sums.orderBy(F.col("revenue").desc(), F.col(by).asc()).limit(k)
    top = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col(by).asc())))
    total = sums.agg(F.sum("revenue").alias("t")).select("t").scalar()
    rest = sums.join(top.select(by), by, "left_anti") \
        .agg(F.count(F.lit(1)).alias("c"), F.sum("revenue").alias("revenue")) \
        .where(F.col("c") > 0) \
        .select(F.lit(k + 1).alias("rank"), F.lit(other_label).alias("product"), "revenue")
    out = top.select("rank", F.col(by).alias("product"), "revenue").unionByName(rest)
    return out.withColumn("share_pct", F.try_divide(F.lit(100.0) * F.col("revenue"), F.when(total != 0, total))) \
        .withColumn("rank", F.col("rank").cast("int"))
