"""Exact quantiles, average ranks and brackets without sorting all rows.

Rows are first reduced to one row per distinct value (with its count), with
map-side partial aggregation. Running counts over the sorted distinct values
are then computed in parallel: values are cut into buckets at approximate
split points, each bucket gets the total of the buckets before it (a small
table of groups x buckets), and a window inside each bucket adds its own
running sum. The positions are exact; only the bucket boundaries are
approximate, which affects the balance of the work, not the answer.

Positions use integer arithmetic throughout, so no rounding can move a value
across a quantile edge.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groupstats.session import cut_lineage

# Value buckets: one bucket of the largest group holds at most about
# VALUES_PER_BUCKET distinct values for the window that runs inside it. Up
# to that many distinct values in all, one bucket is enough and no split
# points are computed.
MAX_BUCKETS = 8192
VALUES_PER_BUCKET = 1_000_000


def bucket_count(n_distinct: int) -> int:
    """Buckets for a counts table of ``n_distinct`` (group, value) rows."""
    return int(min(MAX_BUCKETS, max(1, -(-n_distinct // VALUES_PER_BUCKET))))


def with_value_bucket(df: DataFrame, value: str, splits: list[float],
                      name: str = "_b") -> DataFrame:
    """Add the bucket of ``value``: how many split points are <= the value.

    Spark ML's Bucketizer finds it by binary search in the JVM, so the cost
    per row grows with the log of the number of splits.
    """
    edges = [float("-inf")] + [float(x) for x in splits] + [float("inf")]
    tmp = f"{name}_tmp"
    bucketed = Bucketizer(splits=edges, inputCol=value, outputCol=tmp).transform(df)
    return bucketed.withColumn(name, F.col(tmp).cast("int")).drop(tmp)


def value_positions(df: DataFrame, value: str, by: list[str] | None = None,
                    buckets: int | None = None, keep_bucket: bool = False) -> DataFrame:
    """Distinct values with their counts and exact positions in sorted order.

    Returns ``by..., value, c, before, n``: ``c`` rows hold the value,
    ``before`` rows of the same group hold a smaller value and ``n`` is the
    group's count of non-null values. Sorted 0-based positions of the value
    are ``before`` to ``before + c - 1``. With ``keep_bucket`` the value
    bucket ``_b`` (increasing with the value) is kept for later windows.
    ``buckets`` defaults to :func:`bucket_count` of the distinct values.
    """
    by = list(by or [])
    counts = (df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
                .groupBy(*by, value).agg(F.count(F.lit(1)).alias("c")))
    counts = cut_lineage(counts)
    if buckets is None:
        buckets = bucket_count(counts.count())
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        error = min(0.001, 0.25 / buckets)
        splits = sorted(set(x for x in counts.approxQuantile(value, probs, error)
                            if x is not None and math.isfinite(x)))
        counts = with_value_bucket(counts, value, splits)
    else:
        counts = counts.withColumn("_b", F.lit(0))
    group = Window.partitionBy(*by) if by else Window.partitionBy()
    totals = (counts.groupBy(*by, "_b").agg(F.sum("c").alias("_bc"))
                    .withColumn("_off", F.coalesce(
                        F.sum("_bc").over(group.orderBy("_b").rowsBetween(
                            Window.unboundedPreceding, -1)), F.lit(0)))
                    .withColumn("n", F.sum("_bc").over(group))
                    .drop("_bc"))
    inside = Window.partitionBy(*by, "_b").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (counts.join(totals, on=by + ["_b"], how="inner")
                  .withColumn("before", F.col("_off") + F.sum("c").over(inside) - F.col("c"))
                  .select(*by, value, "c", "before", "n", *(["_b"] if keep_bucket else [])))


def _position_parts(n: Column, q: Fraction) -> tuple[Column, Column, Fraction]:
    num, den = q.numerator, q.denominator
    scaled = (n - 1) * F.lit(num)
    lo = F.floor(scaled / F.lit(den)).cast("long")
    rem = (scaled - lo * F.lit(den)).cast("long")
    return lo, rem, Fraction(1, den)


def quantile_aggs(value: str, qs: dict[str, Fraction]) -> list[Column]:
    """Aggregates over a positions table giving each exact quantile.

    The quantile at q is the value at 0-based position (n - 1) q, linearly
    interpolated between the neighbouring order statistics.
    """
    v = F.col(value)
    start, stop = F.col("before"), F.col("before") + F.col("c")
    out = []
    for name, q in qs.items():
        lo, rem, _ = _position_parts(F.col("n"), Fraction(q))
        hi = F.when(rem > 0, lo + 1).otherwise(lo)
        out.append(F.max(F.when((start <= lo) & (lo < stop), v)).alias(f"_{name}_lo"))
        out.append(F.max(F.when((start <= hi) & (hi < stop), v)).alias(f"_{name}_hi"))
        out.append(F.max(rem).alias(f"_{name}_rem"))
    return out


def finish_quantiles(df: DataFrame, qs: dict[str, Fraction]) -> DataFrame:
    """Interpolate the columns made by :func:`quantile_aggs`."""
    for name, q in qs.items():
        den = Fraction(q).denominator
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        t = F.col(f"_{name}_rem") / F.lit(float(den))
        # Same two-sided form as NumPy's linear interpolation.
        value = F.when(t >= 0.5, hi - (hi - lo) * (F.lit(1.0) - t)).otherwise(lo + (hi - lo) * t)
        df = (df.withColumn(name, F.when(lo == hi, lo).otherwise(value))
                .drop(f"_{name}_lo", f"_{name}_hi", f"_{name}_rem"))
    return df


def exact_quantiles(df: DataFrame, value: str, qs: dict[str, Fraction],
                    by: list[str] | None = None,
                    positions: DataFrame | None = None) -> DataFrame:
    """One row per group with the exact quantiles ``qs`` of ``value``."""
    by = list(by or [])
    pos = positions if positions is not None else value_positions(df, value, by)
    agg = pos.groupBy(*by).agg(F.max("n").alias("n"), *quantile_aggs(value, qs))
    return finish_quantiles(agg, qs)


def average_rank_fraction(before: Column, c: Column, n: Column) -> Column:
    """Average 1-based rank of a tied value over n: (before + (c + 1) / 2) / n."""
    return (before.cast("double") + (c.cast("double") + 1.0) / 2.0) / n.cast("double")


TERTILES = {"e0": Fraction(0), "e1": Fraction(1, 3), "e2": Fraction(2, 3), "e3": Fraction(1)}
QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}


def bracket_rule(positions: DataFrame, value: str, by_rank: bool = False) -> dict:
    """Decide how to bracket ``value`` into thirds; returns value thresholds.

    Tertile edges at 0, 1/3, 2/3 and 1 are computed exactly. If all four
    differ, Low is up to the 1/3 edge and Medium up to the 2/3 edge.
    Otherwise, and always with ``by_rank``, the rank rule applies; since the
    average rank grows with the value, it also reduces to two value thresholds. The result is a single
    aggregated row, so only two numbers reach the driver.
    """
    before, c, n = F.col("before"), F.col("c"), F.col("n")
    lhs = F.lit(3) * (F.lit(2) * before + c + F.lit(1))
    row = (positions.agg(F.max("n").alias("n"), *quantile_aggs(value, TERTILES),
                         F.max(F.when(lhs <= F.lit(2) * n, F.col(value))).alias("r1"),
                         F.max(F.when(lhs <= F.lit(4) * n, F.col(value))).alias("r2"))
                    .transform(lambda d: finish_quantiles(d, TERTILES))
                    .first())
    if row is None or row["n"] is None:
        return {"mode": "empty", "low_max": None, "medium_max": None}
    edges = [row["e0"], row["e1"], row["e2"], row["e3"]]
    if len(set(edges)) == 4 and not by_rank:
        return {"mode": "tertiles", "low_max": edges[1], "medium_max": edges[2], "edges": edges}
    return {"mode": "ranks", "low_max": row["r1"], "medium_max": row["r2"], "edges": edges}


def bracket_column(value: Column, rule: dict,
                   labels: tuple[str, str, str] = ("Low", "Medium", "High")) -> Column:
    """Label values with the thresholds found by :func:`bracket_rule`."""
    low, med = rule["low_max"], rule["medium_max"]
    ok = value.isNotNull() & ~F.isnan(value)
    expr = F.lit(labels[2])
    if med is not None:
        expr = F.when(value <= F.lit(med), F.lit(labels[1])).otherwise(expr)
    if low is not None:
        expr = F.when(value <= F.lit(low), F.lit(labels[0])).otherwise(expr)
    if rule["mode"] == "empty":
        expr = F.lit(None).cast("string")
    return F.when(ok, expr)
