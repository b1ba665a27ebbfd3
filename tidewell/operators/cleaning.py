"""Row and column clean-up operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tidewell.functions.labels import normalize_label
from tidewell.functions.draws import uniform_draw
from tidewell.operators.ranking import exact_quantiles, rank_within


def normalize_labels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Trim Unicode white space and title-case each of ``cols``."""
    return df.withColumns({c: normalize_label(c) for c in cols})


def dedup_first(df: DataFrame, subset: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``subset`` key: the first in ``order_by`` (ascending).

    Written as an aggregate (``min_by`` over a struct of the row) rather
    than a window: partial aggregation collapses repeats on the map side,
    so a key with millions of repeats costs one row per task in the shuffle.
    """
    subset = list(subset)
    others = [c for c in df.columns if c not in subset]
    order_key = F.struct(*[F.col(c) for c in order_by])
    best = df.groupBy(*subset).agg(F.min_by(F.struct(*others), order_key).alias("__row"))
    return best.select(*subset, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*df.columns)


def dedup_latest(df: DataFrame, subset: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``subset`` key: the last in ``order_by``."""
    subset = list(subset)
    others = [c for c in df.columns if c not in subset]
    order_key = F.struct(*[F.col(c) for c in order_by])
    best = df.groupBy(*subset).agg(F.max_by(F.struct(*others), order_key).alias("__row"))
    return best.select(*subset, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*df.columns)


def group_medians(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Exact median of each of ``cols`` per ``by`` group (NULL keys dropped).

    All columns are ranked together, as values of (group, column).
    """
    by = list(by)
    keyed = df.dropna(subset=by) if by else df
    cells = F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).cast("double").alias("v")) for c in cols])
    long = keyed.select(*by, F.explode(cells).alias("__cell")).select(*by, "__cell.col", "__cell.v")
    medians = exact_quantiles(long, "v", {"median": 0.5}, [*by, "col"])
    return medians.groupBy(*by).agg(*[F.max(F.when(F.col("col") == c, F.col("median"))).alias(f"__med_{c}") for c in cols])


def impute_by_group(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Fill NULLs in ``cols`` with the median of the same ``by`` group.

    Rows with a NULL group key, and groups with no known value, stay NULL.
    The medians table has one row per group and is joined back.
    """
    by = list(by)
    meds = group_medians(df, cols, by)
    joined = df.join(meds, by, "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"__med_{c}")) for c in cols}) \
        .select(*df.columns)


def impute(df: DataFrame, strategies: Mapping[str, str], value: float = 0.0) -> DataFrame:
    """Fill NULLs per column with its 'mean', 'median' or a 'constant'.

    Statistics are over the column's non-NULL values of the whole table and
    enter the plan as scalar subqueries.
    """
    fills = {}
    for c, how in strategies.items():
        if how == "mean":
            stat = df.select(F.avg(c)).scalar()
        elif how == "median":
            stat = exact_quantiles(df, c, {"m": 0.5}).select("m").scalar()
        elif how == "constant":
            stat = F.lit(value)
        else:
            raise ValueError(f"unknown strategy {how!r}")
        fills[c] = F.coalesce(F.col(c), stat.cast(df.schema[c].dataType))
    return df.withColumns(fills)


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``cols`` (default: all)."""
    cols = list(cols) if cols is not None else df.columns
    cond = F.lit(True)
    types = dict(df.dtypes)
    for c in cols:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return df.where(cond)


def sample_rows(df: DataFrame, id_col: str, frac: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep each id with probability ``frac``, as a pure function of (id, seed)."""
    return df.where(uniform_draw(id_col, seed, "sample") < F.lit(float(frac)))


def add_row_id(df: DataFrame, order_by: Sequence[str], name: str = "position") -> DataFrame:
    """Dense 0-based position in a global order, without a single partition."""
    return rank_within(df, [], order_by, rank_col=name, size_col="__size").drop("__size")


_INT_RANGES = {"byte": (-2 ** 7, 2 ** 7 - 1), "tinyint": (-2 ** 7, 2 ** 7 - 1),
               "short": (-2 ** 15, 2 ** 15 - 1), "smallint": (-2 ** 15, 2 ** 15 - 1),
               "int": (-2 ** 31, 2 ** 31 - 1), "integer": (-2 ** 31, 2 ** 31 - 1)}


def downcast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to narrower types.

    Integer narrowing checks the target range explicitly and fails the job
    on a value that does not fit, whatever the session's ANSI setting, so a
    value never wraps; floating-point narrowing rounds to nearest.
    """
    out = {}
    for c, t in types.items():
        rng = _INT_RANGES.get(t.lower())
        if rng is None:
            out[c] = F.col(c).cast(t)
        else:
            lo, hi = rng
            fits = F.col(c).isNull() | F.col(c).between(lo, hi)
            out[c] = F.when(fits, F.col(c).cast(t)).otherwise(
                F.raise_error(F.concat(F.lit(f"{c} does not fit {t}: "), F.col(c).cast("string"))).cast(t))
    return df.withColumns(out)


def iqr_fences(df: DataFrame, col: str, k: float = 1.5) -> tuple[Column, Column]:
    """Scalar-subquery columns for the lower and upper IQR fences of ``col``."""
    q = exact_quantiles(df, col, {"q1": 0.25, "q3": 0.75})
    fences = q.select(
        (F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))).alias("lo"),
        (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("hi"),
    )
    return fences.select("lo").scalar(), fences.select("hi").scalar()


def iqr_fence_values(df: DataFrame, col: str, k: float = 1.5) -> tuple[float | None, float | None]:
    """The two IQR fences as numbers (one small aggregate collected)."""
    q = exact_quantiles(df, col, {"q1": 0.25, "q3": 0.75}).first()
    if q is None or q["q1"] is None:
        return None, None
    iqr = q["q3"] - q["q1"]
    return q["q1"] - k * iqr, q["q3"] + k * iqr


def iqr_outliers(df: DataFrame, col: str, k: float = 1.5, mode: str = "flag") -> DataFrame:
    """Mark values strictly outside the IQR fences.

    mode 'flag' adds a boolean ``outlier``; 'drop' keeps non-outliers (NULL
    values included); 'list' keeps only outliers.  ``lo`` and ``hi`` are
    added to every row.
    """
    lo, hi = iqr_fences(df, col, k)
    marked = df.withColumns({"lo": lo, "hi": hi})
    flag = F.coalesce((F.col(col) < F.col("lo")) | (F.col(col) > F.col("hi")), F.lit(False))
    if mode == "flag":
        return marked.withColumn("outlier", flag)
    if mode == "drop":
        return marked.where(~flag)
    if mode == "list":
        return marked.where(flag)
    raise ValueError(f"unknown mode {mode!r}")


def zscore(df: DataFrame, col: str, out: str = "z", absolute: bool = False) -> DataFrame:
    """z = (x - mean) / population std over the whole table (NULL if std 0)."""
    stats = df.agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("s"))
    m = stats.select("m").scalar()
    s = stats.select("s").scalar()
    z = F.try_divide(F.col(col) - m, F.when(s != 0, s))
    return df.withColumn(out, F.abs(z) if absolute else z)
