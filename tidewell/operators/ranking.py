"""Exact positions and quantiles without funnelling a group into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY v)`` sends every row
of a group to a single task; with a key that holds a third of the data
that task becomes the whole job.  Here rows are instead range-partitioned
on (group keys, order keys), so a hot group is split over many tasks.
Each task numbers its rows locally (``monotonically_increasing_id`` packs
the partition id into the upper bits), a small table of per-(partition,
group) counts gives every block its offset, and position = offset + local
index.  The counts table has at most (partitions + groups) rows.

Exact quantiles do the same with counts of distinct values, so no group ever
holds all of its values in one aggregation buffer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewell.session import cut_lineage

_LOCAL_BITS = 33


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, keeping the left columns."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                num_partitions: int | None = None,
                rank_col: str = "_rank", size_col: str = "_n") -> DataFrame:
    """Add a 0-based position within each ``by`` group, in ``order``.

    ``order`` is a list of column names (ascending, NULLs first) or sort
    expressions.  If the order is not total, tied rows get distinct but
    arbitrary positions.  ``size_col`` receives the group's row count.
    """
    by = list(by)
    sort_exprs = [F.col(c).asc_nulls_first() for c in by]
    for o in order:
        sort_exprs.append(F.col(o).asc_nulls_first() if isinstance(o, str) else o)
    n = _partitions(df, num_partitions)

    # The numbered rows are read twice (block counts, then the join), so
    # they are checkpointed: range bounds are sampled from the input, and an
    # input that comes out of a shuffle has no fixed row order, so a second
    # evaluation could cut different ranges.  The checkpoint also means a
    # lost executor never renumbers rows that were already counted.
    tagged = cut_lineage(
        df.repartitionByRange(n, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn("__mid", F.monotonically_increasing_id())
        .withColumn("__pid", F.shiftright(F.col("__mid"), _LOCAL_BITS))
        .withColumn("__loc", F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    blocks = tagged.groupBy("__pid", *by).agg(
        F.count(F.lit(1)).alias("__cnt"), F.min("__loc").alias("__first"))
    in_group = Window.partitionBy(*by).orderBy("__pid") if by else Window.orderBy("__pid")
    whole_group = Window.partitionBy(*by) if by else Window.partitionBy()
    blocks = blocks.select(
        "__pid", *by,
        (F.coalesce(F.sum("__cnt").over(in_group.rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0)) - F.col("__first")).alias("__base"),
        F.sum("__cnt").over(whole_group).alias(size_col),
    )
    if not by:
        # One row per partition: a size bound known before running.
        blocks = F.broadcast(blocks)
    ranked = null_safe_join(tagged, blocks, ["__pid", *by])
    return (
        ranked.withColumn(rank_col, F.col("__base") + F.col("__loc"))
        .drop("__mid", "__pid", "__loc", "__base")
    )


def exact_quantiles(df: DataFrame, value: str, probs: Mapping[str, float],
                    by: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group, linear interpolation.

    For each name -> p in ``probs`` the quantile is the value at position
    p * (n - 1) of the sorted non-NULL values (0-based), interpolated
    between the two neighbouring order statistics.  Returns one row per
    group with at least one non-NULL value: the ``by`` columns, ``n`` and
    one column per name.

    Equal values of a group are counted before anything is moved, so a value
    that fills most rows is one row from there on.  The counts are
    range-partitioned on (group, value), and running counts give each value
    the positions it covers.
    """
    by = list(by)
    tally = df.select(*by, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull()) \
        .groupBy(*by, "__v").agg(F.count(F.lit(1)).alias("__c"))
    order = [F.col(c).asc_nulls_first() for c in [*by, "__v"]]
    part = cut_lineage(tally.repartitionByRange(_partitions(df, num_partitions), *order)
                       .withColumn("__pid", F.spark_partition_id()))
    earlier = Window.partitionBy(*by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = part.groupBy("__pid", *by).agg(F.sum("__c").alias("__t")).select(
        "__pid", *by, F.coalesce(F.sum("__t").over(earlier), F.lit(0)).alias("__base"),
        F.sum("__t").over(Window.partitionBy(*by)).alias("n"))
    local = part.withColumn("__end", F.sum("__c").over(Window.partitionBy("__pid", *by).orderBy("__v")))
    ranked = null_safe_join(local, blocks, ["__pid", *by])
    end = F.col("__base") + F.col("__end")
    covers = lambda r: (r >= end - F.col("__c")) & (r < end)
    places = {name: (F.col("n") - 1) * F.lit(float(p)) for name, p in probs.items()}
    ends = [F.max(F.when(covers(f(pos)), F.col("__v"))).alias(f"__{side}_{name}")
            for name, pos in places.items() for side, f in (("lo", F.floor), ("hi", F.ceil))]
    found = ranked.groupBy(*by).agg(F.max("n").alias("n"), *ends)
    return found.select(*by, "n", *[
        (F.col(f"__lo_{name}") + (F.col(f"__hi_{name}") - F.col(f"__lo_{name}")) * (pos - F.floor(pos))).alias(name)
        for name, pos in places.items()])


def running_sum(df: DataFrame, order: Sequence[str], value: str, out: str,
                num_partitions: int | None = None) -> DataFrame:
    """Running sum of non-NULL ``value`` in a global ``order``, inclusive.

    Range partitions are summed locally (a window per partition), and each
    partition adds the total of all earlier partitions, taken from a table
    with one row per partition.  No step puts all rows in one task.
    """
    sort_exprs = [F.col(c).asc_nulls_first() for c in order]
    n = _partitions(df, num_partitions)
    part = cut_lineage(df.repartitionByRange(n, *sort_exprs).sortWithinPartitions(*sort_exprs)
                       .withColumn("__pid", F.spark_partition_id()))
    v = F.coalesce(F.col(value).cast("double"), F.lit(0.0))
    local_w = Window.partitionBy("__pid").orderBy(*sort_exprs) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = part.withColumn("__local", F.sum(v).over(local_w))
    totals = part.groupBy("__pid").agg(F.sum(v).alias("__t"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", F.coalesce(F.sum("__t").over(before), F.lit(0.0)).alias("__off"))
    # One row per partition: a size bound known before running.
    return local.join(F.broadcast(offsets), "__pid") \
        .withColumn(out, F.col("__off") + F.col("__local")).drop("__pid", "__off", "__local")
