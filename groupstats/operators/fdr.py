"""Benjamini-Hochberg false-discovery control.

Within a family of K valid p-values sorted ascending, the adjusted value at
1-based position i is min over j >= i of p(j) K / j, capped at 1. Tied
p-values share one adjusted value: the minimum for a tie group is reached at
its last position, so each distinct value v needs only r(v), the count of
valid p-values <= v, and adj(v) = min over v' >= v of v' K / r(v').

Two forms are given. :func:`bh_adjust` is for result tables with one row per
group (a few thousand tests at most): a window sorts each family. For
families of any size, :func:`bh_adjust_distributed` reduces rows to distinct
p-values, finds r(v) with the bucketed running counts used for exact ranks,
and takes the suffix minimum inside value buckets plus a small table of
per-bucket minima, so no task sorts a whole family.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groupstats.operators.ranks import value_positions


def valid_p(p: Column) -> Column:
    """A p-value is usable when non-null, not NaN and within [0, 1]."""
    return p.isNotNull() & ~F.isnan(p) & (p >= 0) & (p <= 1)


def _finish(df: DataFrame, ok: Column, adj: Column, alpha: float,
            adjusted: str, reject: str) -> DataFrame:
    capped = F.least(adj, F.lit(1.0))
    return (df.withColumn(adjusted, F.when(ok, capped))
              .withColumn(reject, F.when(ok, F.col(adjusted) <= F.lit(alpha))))


def bh_adjust(df: DataFrame, p: str, by: list[str] | None = None,
              alpha: float = 0.05, adjusted: str = "p_adj",
              reject: str = "reject") -> DataFrame:
    """Add Benjamini-Hochberg adjusted p-values and reject flags.

    For tables of test results (one row per tested group): each family is
    sorted by one window task. Invalid p-values get null and do not count
    in K.
    """
    by = by or []
    pc = F.col(p)
    ok = valid_p(pc)
    fam = Window.partitionBy(*by) if by else Window.partitionBy()
    order = fam.orderBy(F.when(ok, F.lit(0)).otherwise(F.lit(1)), pc.asc_nulls_last())
    out = (df.withColumn("_ok", ok)
             .withColumn("_k", F.sum(F.col("_ok").cast("long")).over(fam))
             .withColumn("_j", F.row_number().over(order))
             .withColumn("_q", F.when(F.col("_ok"), pc * (F.col("_k") / F.col("_j")))))
    suffix = fam.orderBy(F.col("_j").desc()).rowsBetween(Window.unboundedPreceding,
                                                          Window.currentRow)
    out = out.withColumn("_adj", F.min("_q").over(suffix))
    return (_finish(out, F.col("_ok"), F.col("_adj"), alpha, adjusted, reject)
            .drop("_ok", "_k", "_j", "_q", "_adj"))


def bh_adjust_distributed(df: DataFrame, p: str, by: list[str] | None = None,
                          alpha: float = 0.05, adjusted: str = "p_adj",
                          reject: str = "reject", buckets: int | None = None) -> DataFrame:
    """Benjamini-Hochberg for families of any size, one of which may hold
    most of the rows.

    Distinct valid p-values per family get exact positions from
    :func:`value_positions`; q(v) = v K / r(v). The suffix minimum of q runs
    inside each (family, value bucket) partition, and the minimum over later
    buckets comes from a table of family x bucket minima. The adjusted
    values join back to the rows on (family, p-value), which spreads a hot
    family over its distinct values.
    """
    by = list(by or [])
    pc = F.col(p)
    valid = df.where(valid_p(pc)).select(*by, p)
    pos = value_positions(valid, p, by, buckets=buckets, keep_bucket=True)
    pos = pos.withColumn("_q", pc * (F.col("n") / (F.col("before") + F.col("c"))))
    fam = Window.partitionBy(*by) if by else Window.partitionBy()
    later = (pos.groupBy(*by, "_b").agg(F.min("_q").alias("_bq"))
                .withColumn("_later", F.min("_bq").over(
                    fam.orderBy("_b").rowsBetween(1, Window.unboundedFollowing)))
                .drop("_bq"))
    inside = Window.partitionBy(*by, "_b").orderBy(pc.desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    adj = (pos.withColumn("_in", F.min("_q").over(inside))
              .join(later, on=by + ["_b"], how="inner")
              .select(*[F.col(k).alias(f"_by{i}") for i, k in enumerate(by)],
                      F.col(p).alias("_pv"),
                      F.least(F.col("_in"), F.coalesce(F.col("_later"), F.col("_in"))).alias("_adj")))
    cond = F.col(p) == F.col("_pv")
    for i, k in enumerate(by):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_by{i}"))
    out = df.join(adj, on=cond, how="left").drop(*[f"_by{i}" for i in range(len(by))])
    return (_finish(out, valid_p(pc), F.col("_adj"), alpha, adjusted, reject)
            .drop("_pv", "_adj"))
