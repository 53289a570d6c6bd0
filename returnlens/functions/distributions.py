"""Tail probabilities of the chi-square, Student t and normal distributions.

Degrees of freedom are whole numbers here, so the chi-square tail is a finite
sum of positive terms; the t tail is an integral over an angle. Both are wrapped
as Arrow-batched pandas UDFs that run on small per-test tables (one row per
variable or feature), never per data row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(120)
_NEGLIGIBLE = 45.0  # the integral stops where its integrand has fallen by exp(-45)


def chi2_upper(stat: float, df: float) -> float:
    """P(X >= stat) for X ~ chi-square with a whole number ``df`` of degrees of freedom.

    The tail for df is that for df - 2 plus one term, down to exp(-x/2) for 2 or erfc for 1.
    """
    if stat is None or df is None or math.isnan(stat) or df <= 0:
        return float("nan")
    if stat <= 0:
        return 1.0
    half, odd = stat / 2.0, int(df) % 2
    powers = np.arange(int(df) // 2) + odd / 2.0
    log_gamma = np.cumsum(np.log(np.maximum(powers, 0.5))) if odd else np.cumsum(np.log(np.maximum(powers, 1.0)))
    if odd:
        log_gamma += math.log(math.pi) / 2  # gamma(1/2 + 1) = 1/2 * sqrt(pi)
    total = float(np.exp(powers * math.log(half) - half - log_gamma).sum())
    return min(1.0, total + (math.erfc(math.sqrt(half)) if odd else 0.0))


def t_two_sided(t: float, df: float) -> float:
    """Two-sided p value of Student t with ``df`` degrees of freedom.

    With t = sqrt(df) * tan(angle) the density is proportional to cos(angle) ** (df - 1).
    """
    if t is None or df is None or math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    slope, power = abs(t) / math.sqrt(df), df - 1.0
    width = math.atan2(1.0, slope)
    if power > 0:
        width = min(width, 2 * _NEGLIGIBLE / power / (slope + math.sqrt(slope * slope + 2 * _NEGLIGIBLE / power)))
    angle = (_NODES + 1) * width / 2
    fall = np.log1p(np.maximum(-2 * np.sin(angle / 2) ** 2 - slope * np.sin(angle), -1 + 1e-300))
    tail = float((_WEIGHTS * np.exp(power * fall)).sum()) * width / 2 * math.exp(-power / 2 * math.log1p(slope * slope))
    if df > 1e5:
        ratio = math.sqrt(df / 2) * (1 - 1 / (4 * df))
    else:
        ratio = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2))
    return min(1.0, 2 * tail * ratio / math.sqrt(math.pi))


def normal_two_sided(z: float) -> float:
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def _nan_to_none(s: pd.Series) -> pd.Series:
    return s.astype("float64")


@F.pandas_udf(T.DoubleType())
def chi2_p_value(stat: pd.Series, df: pd.Series) -> pd.Series:
    return _nan_to_none(pd.Series([chi2_upper(float(s), float(d)) if pd.notna(s) and pd.notna(d) else float("nan")
                                   for s, d in zip(stat, df)]))


@F.pandas_udf(T.DoubleType())
def t_p_value(t: pd.Series, df: pd.Series) -> pd.Series:
    return _nan_to_none(pd.Series([t_two_sided(float(a), float(d)) if pd.notna(a) and pd.notna(d) else float("nan")
                                   for a, d in zip(t, df)]))


def nan_to_null(col):
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)
