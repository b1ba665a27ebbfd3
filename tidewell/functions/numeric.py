"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: Column | str) -> Column:
    """NaN becomes NULL, so aggregates skip it the way missing data is skipped."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def energy_demand(power: Column | str, temp: Column | str,
                  k: float = 0.05, base: float = 20.0) -> Column:
    """Temperature-adjusted demand: power * (1 + k * |temp - base|)."""
    p = clean_double(power)
    t = clean_double(temp)
    return p * (F.lit(1.0) + F.lit(k) * F.abs(t - F.lit(base)))


def magnitude(*axes: Column | str) -> Column:
    """Euclidean length of the axis columns; NULL if any axis is NULL."""
    total = None
    for a in axes:
        sq = _col(a) * _col(a)
        total = sq if total is None else total + sq
    return F.sqrt(total)
