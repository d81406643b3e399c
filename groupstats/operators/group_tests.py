"""Tests across many groups: Welch per stratum or against the rest,
one-way ANOVA and Tukey-Kramer.

All of them start from one aggregation of (n, mean, var) per group. The
number of Spark jobs does not grow with the number of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from groupstats.functions.distributions import f_upper, srange_critical, srange_upper
from groupstats.operators.fdr import bh_adjust
from groupstats.operators.moments import Merged, centred_ss, moment_aggs, rest_moments, with_value
from groupstats.operators.welch import welch_columns
from groupstats.session import cut_lineage

WELCH_OUTPUT = ["t_stat", "p_value_raw", "ci95_low", "ci95_high", "cohens_d"]


def _welch_select(w: dict, names: dict[str, str]) -> list:
    out = [w["diff"].alias(names.get("diff", "diff")),
           w["t_stat"].alias("t_stat"), w["p_value"].alias("p_value_raw"),
           w["ci95_low"].alias("ci95_low"), w["ci95_high"].alias("ci95_high"),
           w["cohens_d"].alias("cohens_d")]
    return out


def stratified_welch(df: DataFrame, value: str | Merged, arm, strata: list[str],
                     a_label: str = "a", b_label: str = "b", min_n: int = 2,
                     alpha: float = 0.05) -> DataFrame:
    """Welch test of arm a against arm b inside each stratum, then BH.

    ``arm`` is a pair of boolean columns (in_a, in_b). Strata where either
    arm has fewer than ``min_n`` values are left out before the
    false-discovery step. One shuffle: both arms' moments are conditional
    aggregates of the same grouping.
    """
    in_a, in_b = arm
    keyed = with_value(df, value)
    for s in strata:
        keyed = keyed.where(F.col(s).isNotNull())
    m = keyed.groupBy(*strata).agg(*moment_aggs(value, "a_", in_a), *moment_aggs(value, "b_", in_b))
    m = m.where((F.col("a_n") >= min_n) & (F.col("b_n") >= min_n))
    w = welch_columns("a_n", "a_mean", "a_var", "b_n", "b_mean", "b_var")
    out = m.select(*strata,
                   F.col("a_n").alias(f"n_{a_label}"), F.col("b_n").alias(f"n_{b_label}"),
                   F.col("a_mean").alias(f"mean_{a_label}"), F.col("b_mean").alias(f"mean_{b_label}"),
                   *_welch_select(w, {}))
    return bh_adjust(out, "p_value_raw", alpha=alpha, adjusted="p_value_fdr_bh", reject="reject")


def one_vs_rest(df: DataFrame, value: str | Merged, group: str, min_n: int = 2,
                alpha: float = 0.05) -> DataFrame:
    """Welch test of each group against all other rows, then BH.

    Rows with a missing group label belong to every group's rest. Per-group
    moments come from one aggregation; their totals are two aggregated rows,
    and each rest is the totals minus the group. A rest
    that holds a single value has exactly that mean and no variance, which a
    difference of totals would miss by rounding.
    """
    merged = isinstance(value, Merged)
    low, high = ("low", "high") if merged else (value, value)
    m = cut_lineage(with_value(df, value).groupBy(group).agg(
        *moment_aggs(value), F.min(low).alias("_low"), F.max(high).alias("_high")))
    first = m.agg(F.sum("n").alias("n"), F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum("n")).alias("mean"),
                  F.min("_low").alias("low"), F.max("_high").alias("high")).first()
    if not first.n:
        first = Row(n=0, mean=0.0, low=0.0, high=0.0)
    # The bound of a rest is the outermost one, or the next if only the group itself reaches that.
    at_low, at_high = F.col("_low") == first.low, F.col("_high") == first.high
    second = m.agg(F.sum(centred_ss(F.col("n"), F.col("var")) + F.col("n") * (F.col("mean") - first.mean) ** 2).alias("ss"),
                   F.count_if(at_low).alias("n_low"), F.min(F.when(~at_low, F.col("_low"))).alias("low"),
                   F.count_if(at_high).alias("n_high"), F.max(F.when(~at_high, F.col("_high"))).alias("high")).first()
    number = lambda x: F.lit(x).cast("double")
    m = (m.withColumn("_rest_low", F.when(at_low & F.lit(second.n_low == 1), number(second.low)).otherwise(number(first.low)))
          .withColumn("_rest_high", F.when(at_high & F.lit(second.n_high == 1), number(second.high)).otherwise(number(first.high)))
          .withColumns({"_N": F.lit(first.n).cast("long"), "_M": number(first.mean), "_SS": number(second.ss)}))
    r = rest_moments("_N", "_M", "_SS", "n", "mean", "var")
    one_value = F.col("_rest_low") == F.col("_rest_high")
    m = (m.where(F.col(group).isNotNull())
          .select(F.col(group), "n", "mean", "var", r["n"].alias("r_n"),
                  F.when(one_value, F.col("_rest_low")).otherwise(r["mean"]).alias("r_mean"),
                  F.when(one_value, F.lit(0.0)).otherwise(r["var"]).alias("r_var"))
          .where((F.col("n") >= min_n) & (F.col("r_n") >= min_n)))
    w = welch_columns("n", "mean", "var", "r_n", "r_mean", "r_var")
    out = m.select(F.col(group), F.col("n").alias("n_country"), F.col("r_n").alias("n_rest"),
                   F.col("mean").alias("mean_country"), F.col("r_mean").alias("mean_rest"),
                   *_welch_select(w, {}))
    return bh_adjust(out, "p_value_raw", alpha=alpha, adjusted="p_value_fdr_bh", reject="reject")


def one_way_anova(df: DataFrame, value: str | Merged, group: str, term: str | None = None) -> DataFrame:
    """Classical one-way ANOVA table (two rows: the factor and Residual).

    SSB = sum n (m - M)^2, SSW = sum (n - 1) v; single-row groups count in
    k and add nothing to SSW. Rows missing the label or value are dropped.
    """
    m = (with_value(df, value).where(F.col(group).isNotNull())
           .groupBy(group).agg(*moment_aggs(value)))
    everything = Window.partitionBy()
    m = m.withColumn("_M", F.sum(F.col("n") * F.col("mean")).over(everything)
                     / F.sum("n").over(everything))
    t = m.agg(F.sum("n").alias("N"), F.count(F.lit(1)).alias("k"),
              F.sum(F.col("n") * (F.col("mean") - F.col("_M")) ** 2).alias("ssb"),
              F.sum(centred_ss(F.col("n"), F.col("var"))).alias("ssw"))
    df1 = (F.col("k") - 1).cast("double")
    df2 = (F.col("N") - F.col("k")).cast("double")
    fval = F.try_divide(F.col("ssb") / df1, F.col("ssw") / df2)
    label = term or f"C({group})"
    rows = F.array(
        F.struct(F.lit(label).alias("term"), F.col("ssb").alias("sum_sq"), df1.alias("df"),
                 fval.alias("f_value"), f_upper(fval, df1, df2).alias("p_value")),
        F.struct(F.lit("Residual").alias("term"), F.col("ssw").alias("sum_sq"), df2.alias("df"),
                 F.lit(None).cast("double").alias("f_value"),
                 F.lit(None).cast("double").alias("p_value")))
    return t.select(F.inline(rows))


def tukey_hsd(df: DataFrame, value: str | Merged, group: str, min_per_group: int = 20,
              alpha: float = 0.05, parallelism: int = 8) -> DataFrame:
    """All-pairs Tukey-Kramer comparison of group means.

    Groups with fewer than ``min_per_group`` values are dropped first; k, N
    and MSE come from the retained groups only. For labels g1 < g2:
    meandiff = m2 - m1, se = sqrt(MSE/2 (1/n1 + 1/n2)), p_adj is the
    studentized range tail at |meandiff|/se, and the interval uses its
    1 - alpha quantile, computed once on the group table.
    """
    g = (with_value(df, value).where(F.col(group).isNotNull())
           .groupBy(group).agg(*moment_aggs(value))
           .where(F.col("n") >= min_per_group))
    everything = Window.partitionBy()
    g = (g.withColumn("_k", F.count(F.lit(1)).over(everything))
          .withColumn("_N", F.sum("n").over(everything))
          .withColumn("_mse", F.sum(centred_ss(F.col("n"), F.col("var"))).over(everything)
                      / (F.col("_N") - F.col("_k")))
          .withColumn("_nu", (F.col("_N") - F.col("_k")).cast("double")))
    g = g.withColumn("_q95", srange_critical(F.lit(alpha), F.col("_k"), F.col("_nu")))
    a = g.select(F.col(group).alias("group1"), F.col("n").alias("_n1"),
                 F.col("mean").alias("_m1"), "_k", "_nu", "_mse", "_q95")
    b = g.select(F.col(group).alias("group2"), F.col("n").alias("_n2"), F.col("mean").alias("_m2"))
    pairs = a.join(b, F.col("group1") < F.col("group2"))
    pairs = pairs.repartition(parallelism, "group1", "group2")
    se = F.sqrt(F.col("_mse") / 2.0 * (1.0 / F.col("_n1") + 1.0 / F.col("_n2")))
    diff = F.col("_m2") - F.col("_m1")
    out = (pairs.withColumn("meandiff", diff).withColumn("_se", se)
                .withColumn("p_adj", srange_upper(F.abs(F.col("meandiff")) / F.col("_se"),
                                                  F.col("_k"), F.col("_nu")))
                .withColumn("lower", F.col("meandiff") - F.col("_q95") * F.col("_se"))
                .withColumn("upper", F.col("meandiff") + F.col("_q95") * F.col("_se")))
    return out.select("group1", "group2", "meandiff", "p_adj", "lower", "upper",
                      ((F.col("lower") > 0) | (F.col("upper") < 0)).alias("reject"))
