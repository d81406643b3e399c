"""Contingency tables and Pearson's chi-square test of independence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groupstats.functions.distributions import chi2_upper
from groupstats.session import cut_lineage


def crosstab_cells(df: DataFrame, row: str, col: str,
                   strata: list[str] | None = None) -> DataFrame:
    """Zero-filled cell counts over the observed levels of each stratum.

    Rows missing either label are left out. The grid of levels is made by
    exploding each stratum's level sets (bounded by its label counts), and
    the observed counts are joined onto it; empty cells get n = 0. The counts
    are materialised once, since both sides of that join read them.
    """
    strata = list(strata or [])
    observed = cut_lineage(df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
                             .groupBy(*strata, row, col).agg(F.count(F.lit(1)).alias("n")))
    levels = (observed.groupBy(*strata)
                      .agg(F.collect_set(row).alias("_rows"), F.collect_set(col).alias("_cols")))
    grid = (levels.select(*strata, F.explode("_rows").alias(row), "_cols")
                  .select(*strata, row, F.explode("_cols").alias(col)))
    return (grid.join(observed, on=strata + [row, col], how="left")
                .select(*strata, row, col, F.coalesce(F.col("n"), F.lit(0)).alias("n")))


def chi_square(cells: DataFrame, row: str, col: str,
               strata: list[str] | None = None) -> DataFrame:
    """Pearson chi-square per stratum from zero-filled cells.

    E = row total x column total / N over every cell, empty ones included;
    dof = (r - 1)(c - 1); at dof = 1 the Yates correction replaces |O - E|
    with max(|O - E| - 0.5, 0); at dof = 0 the statistic is 0 and p is 1.
    Also returns r, c and the smallest cell, for density guards.
    """
    strata = list(strata or [])
    by = Window.partitionBy(*strata) if strata else Window.partitionBy()
    with_e = (cells
              .withColumn("_row_total", F.sum("n").over(Window.partitionBy(*strata, row)))
              .withColumn("_col_total", F.sum("n").over(Window.partitionBy(*strata, col)))
              .withColumn("_grand", F.sum("n").over(by))
              .withColumn("_n_rows", F.size(F.collect_set(row).over(by)))
              .withColumn("_n_cols", F.size(F.collect_set(col).over(by))))
    e = F.col("_row_total") * F.col("_col_total") / F.col("_grand")
    dev = F.abs(F.col("n") - e)
    yates = (F.col("_n_rows") - 1) * (F.col("_n_cols") - 1) == 1
    dev = F.when(yates, F.greatest(dev - 0.5, F.lit(0.0))).otherwise(dev)
    stats = (with_e.withColumn("_term", dev * dev / e)
                   .groupBy(*strata)
                   .agg(F.sum("n").alias("n"), F.first("_n_rows").alias("r"),
                        F.first("_n_cols").alias("c"), F.min("n").alias("min_cell"),
                        F.sum("_term").alias("_chi2")))
    dof = ((F.col("r") - 1) * (F.col("c") - 1)).cast("long")
    chi2 = F.when(dof == 0, F.lit(0.0)).otherwise(F.col("_chi2"))
    return (stats.withColumn("dof", dof).withColumn("chi2", chi2)
                 .withColumn("p_value", F.when(F.col("dof") == 0, F.lit(1.0))
                             .otherwise(chi2_upper(F.col("chi2"), F.col("dof"))))
                 .drop("_chi2"))
