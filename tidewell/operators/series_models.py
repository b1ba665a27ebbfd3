"""Per-series numerics run with ``groupBy(keys).applyInPandas``.

Spark first reduces the raw readings to one value per key and day; each
function here then receives one complete daily series -- at most a few
thousand rows however large the input -- as an Arrow batch and returns
its rows.  Hidden Markov models are fitted for many series at once.  Only the small dense linear algebra (spline systems, ARIMA and
trend fits, HMM recursions) runs in NumPy; grouping, shuffling and the
daily reduction stay in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def per_series(df: DataFrame, keys: list[str], fn, schema: str, arrow: bool = False) -> DataFrame:
    """Run ``fn`` once per series with ``applyInPandas``, or on Arrow tables with ``applyInArrow``.

    Arrow tables cost much less per series, which counts where there are many.

    The explicit hash repartition on the keys fixes the task count at the
    shuffle-partition setting: adaptive execution would otherwise merge the
    small daily table into very few tasks and run every series in one
    Python worker.  The following groupBy reuses this partitioning.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    groups = df.repartition(n, *keys).groupBy(*keys)
    return groups.applyInArrow(fn, schema) if arrow else groups.applyInPandas(fn, schema)


# --------------------------------------------------------------------------
# Cross-correlation
# --------------------------------------------------------------------------

def raw_cross_correlation(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """c(lag) = sum_i x[i + lag] * y[i] for lag in -(n-1)..(n-1)."""
    n = len(x)
    full = np.correlate(x, y, mode="full")  # index k <-> lag k - (n - 1)
    lags = np.arange(-(n - 1), n)
    return lags, full


def cross_correlation_frame(keys: list[str]):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("i")
        x = pdf["x"].to_numpy(dtype=float)
        y = pdf["y"].to_numpy(dtype=float)
        lags, c = raw_cross_correlation(x, y)
        out = pd.DataFrame({"lag": lags.astype("int32"), "c": c})
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out
    return fn


# --------------------------------------------------------------------------
# Not-a-knot cubic spline on unit-spaced knots
# --------------------------------------------------------------------------

def not_a_knot_second_derivatives(y: np.ndarray) -> np.ndarray:
    """Second derivatives M of the not-a-knot cubic spline through (i, y_i)."""
    n = len(y)
    a = np.zeros((n, n))
    b = np.zeros(n)
    # Third derivative continuous at the second and second-to-last knot.
    a[0, 0], a[0, 1], a[0, 2] = 1.0, -2.0, 1.0
    a[n - 1, n - 3], a[n - 1, n - 2], a[n - 1, n - 1] = 1.0, -2.0, 1.0
    for i in range(1, n - 1):
        a[i, i - 1], a[i, i], a[i, i + 1] = 1.0, 4.0, 1.0
        b[i] = 6.0 * (y[i + 1] - 2.0 * y[i] + y[i - 1])
    return np.linalg.solve(a, b)


def eval_cubic(y: np.ndarray, m: np.ndarray, x: np.ndarray) -> np.ndarray:
    n = len(y)
    i = np.clip(np.floor(x).astype(int), 0, n - 2)
    t1 = (i + 1) - x
    t0 = x - i
    return (m[i] * t1 ** 3 / 6.0 + m[i + 1] * t0 ** 3 / 6.0
            + (y[i] - m[i] / 6.0) * t1 + (y[i + 1] - m[i + 1] / 6.0) * t0)


def cubic_spline_frame(keys: list[str], steps: int = 4):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("i")
        y = pdf["value"].to_numpy(dtype=float)
        n = len(y)
        x = np.arange(0, (n - 1) * steps + 1) / steps if n > 0 else np.array([])
        if n >= 4:
            vals = eval_cubic(y, not_a_knot_second_derivatives(y), x)
            # Exact knot values at whole x.
            whole = x == np.floor(x)
            vals[whole] = y[x[whole].astype(int)]
        else:
            vals = np.full(len(x), np.nan)
        out = pd.DataFrame({"x": x, "value": vals})
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out
    return fn


# --------------------------------------------------------------------------
# ARIMA(p, 1, 0) by conditional least squares
# --------------------------------------------------------------------------

def arima_cls_forecast(v: np.ndarray, p: int = 5, steps: int = 10) -> np.ndarray | None:
    """Forecast ``steps`` values of an ARIMA(p,1,0) without constant."""
    n = len(v)
    if n < 2 * p + 2:
        return None
    d = np.diff(v)  # d[j] = v[j+1] - v[j]
    rows = [d[t - p:t][::-1] for t in range(p, len(d))]
    x = np.array(rows)
    y = d[p:]
    coef = np.linalg.pinv(x) @ y
    hist = list(d)
    level = v[-1]
    out = []
    for _ in range(steps):
        nxt = float(np.dot(coef, np.array(hist[-p:][::-1])))
        hist.append(nxt)
        level = level + nxt
        out.append(level)
    return np.array(out)


def arima_frame(keys: list[str], p: int = 5, steps: int = 10):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        v = pdf["value"].to_numpy(dtype=float)
        last = pd.Timestamp(pdf["day"].iloc[-1])
        fc = arima_cls_forecast(v, p, steps)
        days = [(last + pd.Timedelta(days=s)).date() for s in range(1, steps + 1)]
        out = pd.DataFrame({"day": days, "step": np.arange(1, steps + 1, dtype="int32"),
                            "forecast": fc if fc is not None else np.full(steps, np.nan)})
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out
    return fn


# --------------------------------------------------------------------------
# Replaying forecasts over the past
# --------------------------------------------------------------------------

class RunningFit:
    """Least squares over a growing number of rows.

    Only the triangular factor of all rows so far is kept, so more rows cost
    their own number and the fit is as exact as one from scratch.
    """

    def __init__(self, terms: int):
        self.factor = np.zeros((0, terms + 1))

    def add(self, x: np.ndarray, y: np.ndarray) -> None:
        self.factor = np.linalg.qr(np.vstack([self.factor, np.column_stack([x, y])]), mode="r")

    def coefficients(self) -> np.ndarray:
        return np.linalg.pinv(self.factor[:, :-1]) @ self.factor[:, -1]


def replay_forecasts(v: np.ndarray, p: int = 5, block: int = 10, history: int = 28) -> dict[str, np.ndarray]:
    """Errors of three forecasts of each block of days, made from all days before it.

    Blocks are counted back from the end and have ``history`` days before them
    at least.  Returns an array (blocks, days) per method: ``arima`` is
    ARIMA(p, 1, 0), ``lag`` a line from one day to the next, ``last_week``
    the value of seven days earlier.  A constant past has no line.
    """
    steps, arima, lag = np.diff(v), RunningFit(p), RunningFit(2)
    errors: dict[str, list[np.ndarray]] = {"arima": [], "lag": [], "last_week": []}
    done = 0
    for start in range(len(v) - (len(v) - history) // block * block, len(v), block):
        new = np.arange(max(done, p + 1), start)
        arima.add(np.column_stack([steps[new - 1 - k] for k in range(1, p + 1)]), steps[new - 1])
        new = np.arange(max(done, 1), start)
        lag.add(np.column_stack([np.ones(len(new)), v[new - 1]]), v[new])
        done = start
        truth = v[start : start + block]
        if start >= 2 * p + 2:
            recent, weights = list(steps[start - 1 - p : start - 1]), arima.coefficients()
            for _ in range(block):
                recent.append(float(weights @ recent[: -p - 1 : -1]))
            errors["arima"].append(v[start - 1] + np.cumsum(recent[p:]) - truth)
        if np.ptp(v[: start - 1]) > 0:
            (base, slope), ahead = lag.coefficients(), [v[start - 1]]
            for _ in range(block):
                ahead.append(base + slope * ahead[-1])
            errors["lag"].append(np.array(ahead[1:]) - truth)
        errors["last_week"].append(np.resize(v[start - 7 : start], block) - truth)
    return {method: np.array(found).reshape(-1, block) for method, found in errors.items()}


def backtest_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    """Number of blocks, mean absolute and root mean squared error of each method for one category."""
    errors = replay_forecasts(pdf.sort_values("i")["value"].to_numpy(dtype=float))
    mae = {m: float(np.abs(e).mean()) for m, e in errors.items() if len(e)}
    best = min(mae, key=lambda m: (mae[m], m), default=None)
    rows = [(pdf["category"].iloc[0], m, len(e), mae.get(m), float(np.sqrt((e**2).mean())) if len(e) else None, m == best) for m, e in errors.items()]
    return pd.DataFrame(rows, columns=["category", "method", "tests", "mae", "rmse", "best"])


# --------------------------------------------------------------------------
# Additive trend + weekly season forecast
# --------------------------------------------------------------------------

def _additive_design(t: np.ndarray, dow: np.ndarray, knots: np.ndarray, orders: int = 3) -> np.ndarray:
    cols = [np.ones_like(t), t]
    cols += [np.maximum(t - k, 0.0) for k in knots]
    for j in range(1, orders + 1):
        cols.append(np.sin(2 * np.pi * j * dow / 7.0))
        cols.append(np.cos(2 * np.pi * j * dow / 7.0))
    return np.column_stack(cols)


def additive_forecast_frame(keys: list[str], periods: int = 10, changepoints: int = 10,
                            ridge: float = 1.0, z: float = 1.2816):
    """Piecewise-linear trend plus weekly Fourier terms, ridge-fitted.

    Bands are +/- z residual standard deviations (80% for a normal noise).
    """
    def fn(series: pa.Table) -> pa.Table:
        days, y = series["day"].to_numpy(), series["value"].to_numpy()
        order = np.argsort(days)
        days, y = days[order].astype("datetime64[D]"), y[order].astype(float)
        t = (days - days[0]).astype(float)
        horizon = t[-1] if len(t) else 0.0
        scale = max(horizon, 1.0)
        knots = np.linspace(0, horizon * 0.8, changepoints + 2)[1:-1] / scale
        future = np.arange(1, periods + 1, dtype=float) + horizon
        all_t = np.concatenate([t, future])
        all_days = days[0] + all_t.astype("timedelta64[D]")
        # Days count from 1970-01-01, a Thursday.
        dow = ((all_days.astype(int) + 3) % 7).astype(float)
        x = _additive_design(all_t / scale, dow, knots)
        xh = x[: len(t)]
        penalty = ridge * np.eye(x.shape[1])
        penalty[0, 0] = 0.0
        coef = np.linalg.solve(xh.T @ xh + penalty, xh.T @ y) if len(t) else np.zeros(x.shape[1])
        yhat = x @ coef
        resid = y - yhat[: len(t)]
        sd = float(np.std(resid)) if len(t) > 1 else 0.0
        return pa.table({
            **{k: pa.repeat(series[k][0], len(all_t)) for k in keys},
            "day": all_days,
            # Days to come have no value yet: NaN becomes NULL.
            "y": pa.array(np.concatenate([y, np.full(periods, np.nan)]), from_pandas=True),
            "yhat": yhat,
            "yhat_lower": yhat - z * sd,
            "yhat_upper": yhat + z * sd,
            "is_forecast": np.arange(len(all_t)) >= len(t),
        })
    return fn


# --------------------------------------------------------------------------
# Two-state Gaussian hidden Markov model
# --------------------------------------------------------------------------

def _gauss_logpdf(x: np.ndarray, mu: np.ndarray, var: np.ndarray) -> np.ndarray:
    """Log densities by day, series and state from values by day and series."""
    return -0.5 * (np.log(2 * np.pi * var) + (x[:, :, None] - mu) ** 2 / var)


def fit_gaussian_hmms(x: np.ndarray, lengths: np.ndarray, states: int = 2, iters: int = 30, tol: float = 1e-5):
    """Baum-Welch fits and Viterbi paths of many series at once.

    ``x`` has a row per day and a column per series; what lies beyond a
    series' length is ignored.  The recursions step through the days once for
    all series.  States start at quantiles of their series and are numbered by
    mean.  Returns the paths (as ``x``), means and variances (series by state).
    """
    days, m = x.shape
    known = np.arange(days)[:, None] < lengths
    x = np.where(known, x, np.nan)
    mu = np.nanquantile(x, np.linspace(0.25, 0.75, states), axis=0).T
    var = np.repeat(np.maximum(np.nanvar(x, axis=0), 1e-6)[:, None], states, axis=1)
    x = np.where(known, x, 0.0)
    off = 0.1 / max(states - 1, 1)
    trans = np.tile(np.full((states, states), off) + np.eye(states) * (0.9 - off), (m, 1, 1))
    start = np.full((m, states), 1.0 / states)
    likelihood = np.full(m, -np.inf)
    live = np.arange(m)
    for _ in range(iters):
        values, here, tr = x[:, live], known[:, live], trans[live]
        logb = _gauss_logpdf(values, mu[live], var[live])
        shift = logb.max(axis=2)
        b = np.exp(logb - shift[:, :, None])
        alpha, beta = np.empty_like(b), np.ones_like(b)
        scale = np.ones((days, len(live)))
        step = start[live] * b[0]
        for t in range(days):
            if t:
                step = (alpha[t - 1][:, :, None] * tr).sum(axis=1) * b[t]
            scale[t] = np.maximum(step.sum(axis=1), 1e-300)
            alpha[t] = step / scale[t][:, None]
        moves = np.zeros_like(tr)
        for t in range(days - 2, -1, -1):
            ahead = (b[t + 1] * beta[t + 1] / scale[t + 1][:, None])[:, None, :] * tr
            ahead[~here[t + 1]] = 0.0
            moves += alpha[t][:, :, None] * ahead
            beta[t] = np.where(here[t + 1][:, None], ahead.sum(axis=2), 1.0)
        share = alpha * beta
        share /= np.maximum(share.sum(axis=2, keepdims=True), 1e-300)
        share *= here[:, :, None]
        now = np.where(here, np.log(scale) + shift, 0.0).sum(axis=0)
        start[live] = share[0]
        trans[live] = moves / np.maximum(moves.sum(axis=2, keepdims=True), 1e-300)
        weight = np.maximum(share.sum(axis=0), 1e-300)
        mu[live] = (share * values[:, :, None]).sum(axis=0) / weight
        var[live] = np.maximum((share * (values[:, :, None] - mu[live]) ** 2).sum(axis=0) / weight, 1e-6)
        going = ~(np.abs(now - likelihood[live]) < tol * np.maximum(1.0, np.abs(now)))
        likelihood[live] = now
        live = live[going]
        if not len(live):
            break
    order = np.argsort(mu, axis=1)
    mu, var, start = (np.take_along_axis(v, order, axis=1) for v in (mu, var, start))
    trans = np.take_along_axis(np.take_along_axis(trans, order[:, :, None], axis=1), order[:, None, :], axis=2)
    logb, logt = _gauss_logpdf(x, mu, var), np.log(np.maximum(trans, 1e-300))
    best = np.log(np.maximum(start, 1e-300)) + logb[0]
    back = np.tile(np.arange(states), (days, m, 1))
    for t in range(1, days):
        scores = best[:, :, None] + logt
        at = known[t]
        back[t, at] = scores[at].argmax(axis=1)
        best = np.where(at[:, None], scores.max(axis=1) + logb[t], best)
    path = np.empty((days, m), dtype=int)
    path[-1] = best.argmax(axis=1)
    for t in range(days - 1, 0, -1):
        path[t - 1] = back[t, np.arange(m), path[t]]
    return path, mu, var


def fit_gaussian_hmm(x: np.ndarray, states: int = 2):
    """Path, means and variances of one series."""
    path, mu, var = fit_gaussian_hmms(np.asarray(x, dtype=float)[:, None], np.array([len(x)]), states)
    return path[:, 0], mu[0], var[0]


#: Rows of whole series that are fitted together, about.
FIT_ROWS = 100_000


def hidden_state_days(df: DataFrame, key: str, states: int = 2) -> DataFrame:
    """Most likely state of each day, with its mean and deviation, per series of (key, day, value).

    Each task reads its series in order and fits those of some ``FIT_ROWS``
    rows together.
    """
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        series = pdf.groupby(key, dropna=False, sort=False).ngroup().to_numpy()
        day = pdf.groupby(series).cumcount().to_numpy()
        lengths = np.bincount(series)
        x = np.zeros((lengths.max(), len(lengths)))
        x[day, series] = pdf["value"]
        path, mu, var = fit_gaussian_hmms(x, lengths, states)
        state = path[day, series]
        return pdf.assign(state=state.astype("int32"), state_mean=mu[series, state], state_std=np.sqrt(var[series, state]))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for pdf in frames:
            held.append(pdf)
            if sum(map(len, held)) >= FIT_ROWS:
                rows = pd.concat(held, ignore_index=True)
                # The last series may go on in the next frame.
                last = rows[key].isna() if pd.isna(rows[key].iloc[-1]) else rows[key] == rows[key].iloc[-1]
                if not last.all():
                    yield fit(rows[~last])
                held = [rows[last]]
        if sum(map(len, held)):
            yield fit(pd.concat(held, ignore_index=True))

    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    kind = dict(df.dtypes)[key]
    ordered = df.select(key, "day", "value").repartition(n, key).sortWithinPartitions(key, "day")
    return ordered.mapInPandas(run, f"{key} {kind}, day date, value double, state int, state_mean double, state_std double")


# --------------------------------------------------------------------------
# Quadratic least-squares spline for gap filling
# --------------------------------------------------------------------------

def quadratic_spline_fill(i: np.ndarray, y: np.ndarray, knot_every: int = 14,
                          ridge: float = 1e-6) -> np.ndarray:
    """Fit a quadratic spline (truncated power basis, fixed knots) to the
    known points and evaluate it at every position."""
    known = ~np.isnan(y)
    if known.sum() == 0:
        return np.full(len(y), np.nan)
    lo, hi = i.min(), i.max()
    knots = np.arange(lo + knot_every, hi, knot_every, dtype=float)
    # Keep the system determined: at most one knot per three known points.
    max_knots = max(int(known.sum() // 3) - 3, 0)
    if len(knots) > max_knots:
        # Fewer knots, spread so that as many known points lie between any two.
        knots = np.quantile(i[known], np.arange(1, max_knots + 1) / (max_knots + 1))
    scale = max(hi - lo, 1.0)
    t = (i - lo) / scale
    k = (knots - lo) / scale
    basis = np.column_stack([np.ones_like(t), t, t ** 2] + [np.maximum(t - kk, 0.0) ** 2 for kk in k])
    bk = basis[known]
    coef = np.linalg.solve(bk.T @ bk + ridge * np.eye(basis.shape[1]), bk.T @ y[known])
    return basis @ coef


def spline_fill_frame(keys: list[str]):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("i")
        i = pdf["i"].to_numpy(dtype=float)
        y = pdf["value"].to_numpy(dtype=float)
        fit = quadratic_spline_fill(i, y)
        filled = np.where(np.isnan(y), fit, y)
        out = pd.DataFrame({"day": pdf["day"].to_numpy(), "value": y, "filled": filled})
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out
    return fn
