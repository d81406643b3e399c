"""Tail probabilities and quantiles of the test distributions.

The statistics of this library are computed by Spark aggregations; what is
left is one distribution value per test row (a p-value or a critical
value). These small NumPy routines supply them. They are applied through
Arrow-batched pandas UDFs to aggregated rows only, never to observation
rows, and upper tails are computed directly so that small p-values keep
their precision.

Methods: the regularized incomplete gamma function by its series and continued
fraction (modified Lentz), Student's t and the studentized range by
Gauss-Legendre quadrature. Tails of the studentized range are tabulated once for
each number of means and degrees of freedom, and interpolated.
"""

from __future__ import annotations

import functools
import itertools
import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark import cloudpickle

# Ship this module's code with the UDFs that use it, so Python workers do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TINY = 1e-300
_EPS = 1e-15

def lgamma(x):
    x = np.asarray(x, dtype=float)
    return np.asarray(np.frompyfunc(math.lgamma, 1, 1)(x), dtype=float)


def erfc(x):
    x = np.asarray(x, dtype=float)
    return np.asarray(np.frompyfunc(math.erfc, 1, 1)(x), dtype=float)


def norm_cdf(x):
    return 0.5 * erfc(-np.asarray(x, dtype=float) / math.sqrt(2.0))


def gammaincc(a, x):
    """Regularized upper incomplete gamma Q(a, x)."""
    a, x = np.broadcast_arrays(np.asarray(a, float), np.asarray(x, float))
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(x) & (a > 0)
    out[ok & (x <= 0)] = 1.0
    pos = ok & (x > 0)
    series = pos & (x < a + 1.0)
    frac = pos & ~series
    if series.any():
        aa, xx = a[series], x[series]
        term = 1.0 / aa
        total = term.copy()
        ap = aa.copy()
        while True:
            ap = ap + 1.0
            term = term * xx / ap
            total = total + term
            if (np.abs(term) < np.abs(total) * _EPS).all():
                break
        p = total * np.exp(-xx + aa * np.log(xx) - lgamma(aa))
        out[series] = np.clip(1.0 - p, 0.0, 1.0)
    if frac.any():
        aa, xx = a[frac], x[frac]
        b = xx + 1.0 - aa
        c = np.full(xx.shape, 1.0 / _TINY)
        d = 1.0 / b
        h = d.copy()
        done = np.zeros(xx.shape, dtype=bool)
        for i in itertools.count(1):
            an = -i * (i - aa)
            b = b + 2.0
            d = an * d + b
            d = np.where(np.abs(d) < _TINY, _TINY, d)
            c = b + an / c
            c = np.where(np.abs(c) < _TINY, _TINY, c)
            d = 1.0 / d
            delta = d * c
            h = np.where(done, h, h * delta)
            done |= np.abs(delta - 1.0) < _EPS
            if done.all():
                break
        out[frac] = np.clip(np.exp(-xx + aa * np.log(xx) - lgamma(aa)) * h, 0.0, 1.0)
    return out


def t_ppf(p, df, iterations=100):
    """Quantile of Student's t at probability ``p`` (0.5 < p < 1).

    With t = sqrt(df) tan(angle) the density becomes a power of a cosine, whose
    integral is smooth at every ``df``; the angle is found by bisection.
    """
    p, df = np.broadcast_arrays(np.asarray(p, float), np.asarray(df, float))
    ok = np.isfinite(p) & np.isfinite(df) & (df > 0) & (p > 0.5) & (p < 1)
    dfs, target = np.where(ok, df, 1.0), np.where(ok, p, 0.75) - 0.5
    # Gamma((df + 1) / 2) / (Gamma(df / 2) sqrt(pi)); large arguments take the series of the ratio,
    # because a difference of two log-gammas would lose its digits.
    a = dfs / 2.0
    series = 0.5 * np.log(a) - 1 / (8 * a) + 1 / (192 * a**3) - 1 / (640 * a**5)
    scale = np.exp(np.where(a > 50, series, lgamma(a + 0.5) - lgamma(a))) / math.sqrt(math.pi)
    lo, hi = np.zeros(p.shape), np.minimum(math.pi / 2, 40.0 / np.sqrt(dfs))
    for _ in range(iterations):
        mid = 0.5 * (lo + hi)
        angle = mid[..., None] * (_S_NODES + 1.0) / 2.0
        power = np.exp((dfs[..., None] - 1.0) * 0.5 * np.log1p(-np.sin(angle) ** 2))
        below = scale * mid / 2.0 * (power @ _S_WEIGHTS) < target
        lo, hi = np.where(below, mid, lo), np.where(below, hi, mid)
    return np.where(ok, np.sqrt(dfs) * np.tan(0.5 * (lo + hi)), np.nan)


def chi2_sf(x, dof):
    """Upper tail of the chi-square distribution."""
    x, dof = np.broadcast_arrays(np.asarray(x, float), np.asarray(dof, float))
    out = gammaincc(dof / 2.0, x / 2.0)
    return np.where((dof > 0) & np.isfinite(x), out, np.nan)


# Quadrature grids for the studentized range.
_Z_NODES, _Z_WEIGHTS = np.polynomial.legendre.leggauss(160)
_S_NODES, _S_WEIGHTS = np.polynomial.legendre.leggauss(96)
_Z = 8.0 * _Z_NODES
_ZW = 8.0 * _Z_WEIGHTS
_PHI_Z = np.exp(-0.5 * _Z * _Z) / math.sqrt(2.0 * math.pi)
_CDF_Z = norm_cdf(_Z)


def _chi_grid(nu: float):
    """Nodes and normalised weights for s = sqrt(chi2_nu / nu).

    The density is written in s - 1, so that it keeps its digits at any ``nu``.
    """
    if not np.isfinite(nu):
        return np.array([1.0]), np.array([1.0])
    half = 9.0 / math.sqrt(2.0 * nu)
    lo, hi = max(-1.0, -half), half
    if nu < 30:
        hi = max(hi, 12.0 / math.sqrt(nu))
    u = lo + (hi - lo) * (_S_NODES + 1.0) / 2.0
    logf = nu * (np.log1p(u) - u - u * u / 2.0) - np.log1p(u)
    weights = _S_WEIGHTS * np.exp(logf - logf.max())
    return 1.0 + u, weights / weights.sum()


def srange_sf(q, k, nu):
    """Upper tail P(Q > q) of the studentized range of ``k`` means.

    ``nu`` is the error degrees of freedom. The conditional tail given the
    chi scale s is k * integral of phi(z) (Phi(z)^(k-1) - (Phi(z) -
    Phi(z - q s))^(k-1)) dz, written with expm1/log1p so it does not
    cancel; it is then averaged over s.
    """
    q = np.atleast_1d(np.asarray(q, float))
    k = float(k)
    out = np.full(q.shape, np.nan)
    ok = np.isfinite(q) & (q >= 0) & (k >= 2) & (nu > 0)
    if not ok.any():
        return out
    s, ws = _chi_grid(float(nu))
    qq = q[ok]
    m = k - 1.0
    a = _CDF_Z[None, None, :]
    base = a ** m
    res = np.zeros(qq.shape)
    for chunk in range(0, qq.size, 256):
        qc = qq[chunk:chunk + 256]
        w = qc[:, None, None] * s[None, :, None]
        b = norm_cdf(_Z[None, None, :] - w)
        ratio = np.clip(b / np.maximum(a, _TINY), 0.0, 1.0)
        inner = -base * np.expm1(m * np.log1p(-np.minimum(ratio, 1 - 1e-16)))
        inner = np.where(ratio >= 1.0, base, inner)
        cond = k * np.sum(_ZW * _PHI_Z * inner, axis=2)
        res[chunk:chunk + 256] = cond @ ws
    out[ok] = np.clip(res, 0.0, 1.0)
    return out


_PIECE_NODES = 32


@functools.lru_cache(maxsize=1024)
def _srange_piece(k: float, nu: float, piece: int) -> np.ndarray:
    """Chebyshev coefficients of the log tail for q from 2^piece to 2^(piece + 1), or from 0 to 1 for piece -1."""
    lo, hi = (0.0, 1.0) if piece < 0 else (2.0 ** piece, 2.0 ** (piece + 1))
    x = np.cos(np.pi * (np.arange(_PIECE_NODES) + 0.5) / _PIECE_NODES)
    tail = srange_sf(lo + (hi - lo) * (x + 1.0) / 2.0, k, nu)
    return np.polynomial.chebyshev.chebfit(x, np.log(np.maximum(tail, _TINY)), _PIECE_NODES - 1)


def srange_tail(q: np.ndarray, k: float, nu: float) -> np.ndarray:
    """:func:`srange_sf` for many values of q, interpolated."""
    out = np.full(q.shape, np.nan)
    out[q == np.inf] = 0.0
    known = np.flatnonzero(np.isfinite(q) & (q >= 0))
    piece = np.where(q[known] < 1, -1, np.floor(np.log2(np.maximum(q[known], 1.0)))).astype(int)
    for i in np.unique(piece):
        at = known[piece == i]
        lo, hi = (0.0, 1.0) if i < 0 else (2.0 ** i, 2.0 ** (i + 1))
        x = 2.0 * (q[at] - lo) / (hi - lo) - 1.0
        out[at] = np.exp(np.polynomial.chebyshev.chebval(x, _srange_piece(k, nu, int(i))))
    return np.clip(out, 0.0, 1.0)


def srange_isf(alpha, k, nu, iterations=80):
    """Critical value q with P(Q > q) = ``alpha`` for k means and nu dof."""
    lo, hi = 0.0, 1.0
    while srange_sf(hi, k, nu)[0] > alpha:
        hi *= 2.0
    for _ in range(iterations):
        mid = 0.5 * (lo + hi)
        if srange_sf(mid, k, nu)[0] > alpha:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


# ---------------------------------------------------------------------------
# Column versions, evaluated on aggregated rows through pandas UDFs.


def _series(values) -> pd.Series:
    return pd.Series(np.asarray(values, dtype=float))


@F.pandas_udf(DoubleType())
def _t_ppf_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    return _series(t_ppf(p.to_numpy(float, na_value=np.nan),
                         df.to_numpy(float, na_value=np.nan)))


@F.pandas_udf(DoubleType())
def _srange_sf_udf(q: pd.Series, k: pd.Series, nu: pd.Series) -> pd.Series:
    qv = q.to_numpy(float, na_value=np.nan)
    kv = k.to_numpy(float, na_value=np.nan)
    nv = nu.to_numpy(float, na_value=np.nan)
    out = np.full(qv.shape, np.nan)
    for key in {(a, b) for a, b in zip(kv, nv) if np.isfinite(a) and np.isfinite(b)}:
        sel = (kv == key[0]) & (nv == key[1])
        out[sel] = srange_tail(qv[sel], key[0], key[1])
    return _series(out)


@F.pandas_udf(DoubleType())
def _srange_isf_udf(alpha: pd.Series, k: pd.Series, nu: pd.Series) -> pd.Series:
    av = alpha.to_numpy(float, na_value=np.nan)
    kv = k.to_numpy(float, na_value=np.nan)
    nv = nu.to_numpy(float, na_value=np.nan)
    cache: dict = {}
    out = []
    for a, kk, n in zip(av, kv, nv):
        if not (np.isfinite(a) and np.isfinite(kk) and np.isfinite(n)):
            out.append(np.nan)
            continue
        if (a, kk, n) not in cache:
            cache[(a, kk, n)] = srange_isf(a, kk, n)
        out.append(cache[(a, kk, n)])
    return _series(out)


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def _guard(value: Column, *inputs: Column) -> Column:
    cond = None
    for c in inputs:
        ok = c.isNotNull() & ~F.isnan(c)
        cond = ok if cond is None else cond & ok
    return F.when(cond, value)


_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _jvm(cls: str, method: str, *args: Column) -> Column:
    """Call a static special function of commons-math3 (shipped with Spark).

    It runs in the JVM next to the data, so p-value columns need no Python
    worker; the result comes back as text and is cast to double.
    """
    return F.java_method(F.lit(cls), F.lit(method), *args).cast("double")


def t_two_sided_p(t, df) -> Column:
    """Column: two-sided Student t p-value, I_{df/(df+t^2)}(df/2, 1/2)."""
    t, df = _c(t).cast("double"), _c(df).cast("double")
    x = df / (df + t * t)
    value = _jvm(_BETA, "regularizedBeta", x, df / 2.0, F.lit(0.5))
    return _guard(F.when(df > 0, value), t, df)


def t_quantile(p, df) -> Column:
    """Column: Student t quantile at probability p (above one half)."""
    p, df = _c(p).cast("double"), _c(df).cast("double")
    return _guard(_t_ppf_udf(p, df), p, df)


def chi2_upper(x, dof) -> Column:
    """Column: chi-square upper tail, Q(dof/2, x/2)."""
    x, dof = _c(x).cast("double"), _c(dof).cast("double")
    value = _jvm(_GAMMA, "regularizedGammaQ", dof / 2.0, F.greatest(x, F.lit(0.0)) / 2.0)
    return _guard(F.when(dof > 0, value), x, dof)


def f_upper(f, d1, d2) -> Column:
    """Column: F upper tail, I_{d2/(d2+d1 f)}(d2/2, d1/2)."""
    f, d1, d2 = _c(f).cast("double"), _c(d1).cast("double"), _c(d2).cast("double")
    x = d2 / (d2 + d1 * F.greatest(f, F.lit(0.0)))
    value = _jvm(_BETA, "regularizedBeta", x, d2 / 2.0, d1 / 2.0)
    return _guard(F.when((d1 > 0) & (d2 > 0), value), f, d1, d2)


def srange_upper(q, k, nu) -> Column:
    """Column: studentized range upper tail P(Q > q)."""
    q, k, nu = _c(q).cast("double"), _c(k).cast("double"), _c(nu).cast("double")
    return _guard(_srange_sf_udf(q, k, nu), q, k, nu)


def srange_critical(alpha, k, nu) -> Column:
    """Column: studentized range critical value at level alpha."""
    a, k, nu = _c(alpha).cast("double"), _c(k).cast("double"), _c(nu).cast("double")
    return _guard(_srange_isf_udf(a, k, nu), a, k, nu)
