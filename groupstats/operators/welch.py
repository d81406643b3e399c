"""Welch's unequal-variance t-test, its interval and Cohen's d, as columns.

The test needs only (n, mean, var) of the two arms, so every variant of it
in this library is an aggregation followed by these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from groupstats.functions.distributions import t_quantile, t_two_sided_p


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def welch_columns(na, ma, va, nb, mb, vb, confidence: float = 0.95) -> dict[str, Column]:
    """Welch test of arm a against arm b.

    Rules: with fewer than two values in an arm everything but the counts is
    null. When both variances are zero, d is 0 and t, df, p and the interval
    are null. Swapping the arms negates diff, t and d.
    """
    na, ma, va, nb, mb, vb = map(_c, (na, ma, va, nb, mb, vb))
    valid = (na >= 2) & (nb >= 2)
    both_flat = (va == 0) & (vb == 0)
    tested = valid & ~both_flat
    ua, ub = va / na, vb / nb
    se = F.sqrt(ua + ub)
    diff = F.when(valid, ma - mb)
    dof = F.when(tested, (ua + ub) * (ua + ub)
                 / (ua * ua / (na - 1) + ub * ub / (nb - 1)))
    t = F.when(tested, (ma - mb) / se)
    p = t_two_sided_p(t, dof)
    q = t_quantile(F.lit(1.0 - (1.0 - confidence) / 2.0), dof)
    d = F.when(valid, F.when(both_flat, F.lit(0.0))
               .otherwise((ma - mb) / F.sqrt((va + vb) / 2.0)))
    return {
        "mean_a": F.when(valid, ma), "mean_b": F.when(valid, mb),
        "diff": diff, "se": F.when(tested, se), "df": dof, "t_stat": t,
        "p_value": p,
        "ci95_low": F.when(tested, (ma - mb) - q * se),
        "ci95_high": F.when(tested, (ma - mb) + q * se),
        "cohens_d": d,
    }
