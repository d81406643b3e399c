"""Count, mean and variance per group: the statistics every test needs.

Spark's ``avg`` and ``var_samp`` merge partial results with the stable
pairwise update of Chan, Golub and LeVeque, so the moments are computed with
map-side partial aggregation and never by the cancelling sum-of-squares
formula. Hot groups are therefore harmless: each task pre-aggregates its
share before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def moment_aggs(value, prefix: str = "", when: Column | None = None) -> list[Column]:
    """Aggregates n, mean and var (sample) of ``value``, optionally masked.

    ``value`` is a column of rows, or :class:`Merged` for a table of moments.
    """
    if isinstance(value, Merged):
        return value.aggs(prefix, when)
    v = _c(value)
    if when is not None:
        v = F.when(when, v)
    return [F.count(v).alias(f"{prefix}n"),
            F.avg(v).alias(f"{prefix}mean"),
            F.var_samp(v).alias(f"{prefix}var")]


def moment_table(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per key combination, missing keys included: what any test of its rows needs.

    ``rows`` counts all of them, ``n`` those with a value; ``mean``, ``ss`` (centred
    sum of squares), ``low`` and ``high`` describe the values.
    """
    v = F.when(~F.isnan(value), F.col(value))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count(v).alias("n"), F.avg(v).alias("mean"),
        centred_ss(F.count(v), F.var_samp(v)).alias("ss"), F.min(v).alias("low"), F.max(v).alias("high"))


@dataclass(frozen=True)
class Merged:
    """Stands for a value column where the rows are those of a :func:`moment_table`.

    Sums of squares are taken around ``centre``, which should lie among the
    means; so merging stays exact enough, and equal values have no variance.
    """
    centre: float

    @classmethod
    def of(cls, table: DataFrame) -> Merged:
        """Centred on the mean of all values of the table."""
        return cls(table.agg(F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum("n"))).first()[0] or 0.0)

    def aggs(self, prefix: str, when: Column | None) -> list[Column]:
        pick = lambda c: c if when is None else F.when(when, c)
        n = F.coalesce(F.sum(pick(F.col("n"))), F.lit(0))
        off = F.col("mean") - self.centre
        shift = F.sum(pick(F.col("n") * off)) / n
        ss = F.sum(pick(F.col("ss") + F.col("n") * off * off)) - n * shift * shift
        low, high = F.min(pick(F.col("low"))), F.max(pick(F.col("high")))
        one = low == high
        return [n.alias(f"{prefix}n"), F.when(n > 0, F.when(one, low).otherwise(self.centre + shift)).alias(f"{prefix}mean"),
                F.when(n > 1, F.when(one, 0.0).otherwise(F.greatest(ss, F.lit(0.0)) / (n - 1))).alias(f"{prefix}var")]


def with_value(df: DataFrame, value: str | Merged) -> DataFrame:
    """The rows that have a value."""
    return df.where("n > 0") if isinstance(value, Merged) else df.where(F.col(value).isNotNull() & ~F.isnan(value))


def centred_ss(n, var) -> Column:
    """Centred sum of squares from n and sample variance (0 for one value)."""
    return F.coalesce(_c(var) * (_c(n) - 1), F.lit(0.0))


def rest_moments(n_all, mean_all, ss_all, n, mean, var) -> dict[str, Column]:
    """Moments of 'everything else' given the totals and one group's moments.

    n_r = N - n, m_r = (N M - n m) / n_r and the centred sums of squares are
    split with the pairwise merge formula run backwards.
    """
    n_all, mean_all, ss_all = _c(n_all), _c(mean_all), _c(ss_all)
    n, mean = _c(n), _c(mean)
    n_r = n_all - n
    m_r = F.try_divide(n_all * mean_all - n * mean, n_r)
    ss_r = (ss_all - centred_ss(n, var)
            - (mean - m_r) * (mean - m_r) * n * n_r / n_all)
    v_r = F.when(n_r >= 2, F.greatest(ss_r, F.lit(0.0)) / (n_r - 1))
    return {"n": n_r, "mean": F.when(n_r >= 1, m_r), "var": v_r}
