"""Statistical column expressions shared by the analytics operators.

Spark's ``corr`` raises ``DIVIDE_BY_ZERO`` on a constant column under ANSI
mode, so correlations here divide with ``try_divide`` and give null on a
zero variance.  Normal tail probabilities are a closed-form column
expression; Student t quantiles run as an Arrow-batched pandas UDF over
already-aggregated rows (one row per test), never over raw rows.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def paired(x: Column, y: Column) -> tuple[Column, Column]:
    """Both columns masked to the rows where both are present."""
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x), F.when(both, y)


def corr(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are present.

    Null with fewer than two pairs or when either variance is zero.
    """
    px, py = paired(x, y)
    return F.try_divide(F.covar_samp(px, py), F.stddev_samp(px) * F.stddev_samp(py))


def corr_over(x: Column, y: Column, frame) -> Column:
    """Correlation over a window frame from population moments; null on a zero variance."""
    px, py = paired(x, y)
    return F.try_divide(
        F.covar_pop(px, py).over(frame), F.stddev_pop(px).over(frame) * F.stddev_pop(py).over(frame)
    )


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function.

    Zelen and Severo's polynomial (Abramowitz and Stegun 26.2.17), absolute
    error below 7.5e-8, evaluated for |z| and reflected for negative z.
    """
    a = F.abs(z)
    k = 1.0 / (1.0 + 0.2316419 * a)
    poly = k * (0.319381530 + k * (-0.356563782 + k * (1.781477937 + k * (-1.821255978 + k * 1.330274429))))
    upper = F.exp(-a * a / 2.0) / math.sqrt(2.0 * math.pi) * poly
    return F.when(z >= 0, 1.0 - upper).otherwise(upper)


def two_sided_p(stat: Column) -> Column:
    """Two-sided normal p-value, ``2 * (1 - Phi(|stat|))``."""
    return 2.0 * (1.0 - normal_cdf(F.abs(stat)))


def verdict(p: Column, alpha: float = 0.05) -> Column:
    """``REJECT H0`` when p is below ``alpha``; otherwise, null p included, fail to reject."""
    return F.when(p < alpha, F.lit("REJECT H0")).otherwise(F.lit("fail to reject H0"))


def _betacf(a: float, b: float, x: float) -> float:
    # Continued fraction for the regularized incomplete beta (modified Lentz).
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def _betainc(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1.0 - x)
    front = math.exp(ln)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_cdf(t: float, df: float) -> float:
    """Student t distribution function with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    tail = 0.5 * _betainc(df / 2.0, 0.5, x)
    return 1.0 - tail if t >= 0 else tail


def t_quantile(p: float, df: float) -> float:
    """Inverse of :func:`t_cdf` by bisection on a bracketing interval."""
    if not 0.0 < p < 1.0 or df <= 0:
        return float("nan")
    lo, hi = -1.0, 1.0
    while t_cdf(lo, df) > p:
        lo *= 2.0
    while t_cdf(hi, df) < p:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, abs(mid)):
            break
    return (lo + hi) / 2.0


@F.pandas_udf(DoubleType())
def t_quantile_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    """Vectorised Student t quantile for aggregated rows; null where undefined."""
    out = [
        None if pd.isna(pi) or pd.isna(di) or di <= 0 else t_quantile(float(pi), float(di))
        for pi, di in zip(p, df)
    ]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(DoubleType())
def t_two_sided_p_udf(stat: pd.Series, df: pd.Series) -> pd.Series:
    """Vectorised two-sided Student t p-value for aggregated rows."""
    out = [
        None if pd.isna(s) or pd.isna(d) or d <= 0 else 2.0 * (1.0 - t_cdf(abs(float(s)), float(d)))
        for s, d in zip(stat, df)
    ]
    return pd.Series(out, dtype="float64")
