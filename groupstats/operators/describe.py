"""Counts, shares, pivots, top-k, stacked shares and box-plot numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groupstats.operators.moments import Merged, moment_aggs
from groupstats.operators.ranks import QUARTILES, exact_quantiles, value_positions
from groupstats.session import cut_lineage


def group_counts(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Row count per observed key combination; rows missing a key are left out."""
    return df.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def share_of_group(counts: DataFrame, key: list[str], n: str = "n",
                   total: str = "total", pct: str = "pct_row") -> DataFrame:
    """Add each key's total and the row percent 100 n / total."""
    w = Window.partitionBy(*key)
    return (counts.withColumn(total, F.sum(n).over(w))
                  .withColumn(pct, 100.0 * F.col(n) / F.col(total)))


def top_k(counts: DataFrame, key: str, n: str, k: int | None,
          min_n: int | None = None, rank: str = "rank") -> DataFrame:
    """Largest groups first (ties by ascending key), with a 1-based rank.

    ``min_n`` drops small groups; ``k`` of None or at most 0 keeps all.
    With a limit the plan is a top-k (TakeOrderedAndProject), not a sort.
    """
    if min_n is not None:
        counts = counts.where(F.col(n) >= min_n)
    order = [F.col(n).desc(), F.col(key).asc()]
    if k is not None and k > 0:
        counts = counts.orderBy(*order).limit(k)
    return counts.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def pivot_levels(long: DataFrame, key: list[str], category: str, value: str,
                 levels: list[str], names: list[str], fill=None) -> DataFrame:
    """Long (key, category, value) cells to one column per declared level.

    Every declared level becomes a column even when it never occurs; absent
    cells get ``fill``.
    """
    aggs = []
    for level, name in zip(levels, names):
        cell = F.max(F.when(F.col(category) == level, F.col(value)))
        if fill is not None:
            cell = F.coalesce(cell, F.lit(fill))
        aggs.append(cell.alias(name))
    return long.groupBy(*key).agg(*aggs)


def stacked_shares(shares: DataFrame, key: list[str], category: str, pct: str,
                   levels: list[str]) -> DataFrame:
    """Start and stop of each category inside a 100% stack, in level order."""
    order = F.array_position(F.array(*[F.lit(x) for x in levels]), F.col(category))
    w = (Window.partitionBy(*key).orderBy(order)
               .rowsBetween(Window.unboundedPreceding, -1))
    return (shares.withColumn("start", F.coalesce(F.sum(pct).over(w), F.lit(0.0)))
                  .withColumn("stop", F.col("start") + F.col(pct)))


def mean_interval_normal(df: DataFrame, key: str, value: str | Merged, z: float = 1.96) -> DataFrame:
    """Per group: rows, mean, sample sd and the half-width z sd / sqrt(n).

    ``n`` counts every row of the group, missing values included, as the
    interval's denominator; mean and sd use the non-missing values.
    """
    rows = F.sum("rows") if isinstance(value, Merged) else F.count(F.lit(1))
    return (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(rows.alias("n"), *moment_aggs(value, "_"))
              .withColumnRenamed("_mean", "mean_salary")
              .withColumn("sd_salary", F.when(F.col("_n") >= 2, F.sqrt("_var")))
              .withColumn("half_width", z * F.col("sd_salary") / F.sqrt(F.col("n")))
              .drop("_n", "_var"))


def box_summary(df: DataFrame, group: str, value: str) -> DataFrame:
    """Box-plot numbers per group from exact quartiles.

    Quartiles interpolate linearly at position (n - 1) q. Whiskers are the
    most extreme values within 1.5 IQR of the box, never inside it; values
    beyond them are outliers. Everything is read off the distinct-value
    table, so rows are scanned once.
    """
    pos = cut_lineage(value_positions(df, value, [group]))
    q = exact_quantiles(df, value, QUARTILES, [group], positions=pos)
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(group, "n", "q1", "median", "q3",
                      (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    v = F.col(value)
    joined = pos.drop("n").join(fences, on=group, how="inner")
    stats = joined.groupBy(group).agg(
        F.first("n").alias("n"),
        (F.sum(v * F.col("c")) / F.sum("c")).alias("mean"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("_lo"), v)).alias("_wl"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("_wh"),
        F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("c")).otherwise(0)).alias("n_outliers"))
    stats = (stats.withColumn("whisker_low", F.least(F.col("_wl"), F.col("q1")))
                  .withColumn("whisker_high", F.greatest(F.col("_wh"), F.col("q3"))))
    return stats.select(group, "n", "mean", "q1", "median", "q3",
                        "whisker_low", "whisker_high", "n_outliers")


def order_number(order: list[Column], name: str) -> Column:
    """1-based display order over a small result table."""
    return F.row_number().over(Window.orderBy(*order)).cast("int").alias(name)
