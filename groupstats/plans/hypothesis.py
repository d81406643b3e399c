"""The hypothesis study: tests on the uncleaned survey table.

It reads the raw table with missing tokens nulled and salary and ratio as
numbers, and asks whether salaries differ between remote and on-site work,
between countries, and whether salary brackets depend on company size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupstats.functions.text import label_arms
from groupstats.operators.contingency import chi_square, crosstab_cells
from groupstats.operators.describe import (box_summary, group_counts, mean_interval_normal,
                                           order_number, top_k)
from groupstats.operators.group_tests import (one_vs_rest, one_way_anova, stratified_welch,
                                              tukey_hsd)
from groupstats.operators.moments import Merged, moment_aggs, moment_table, with_value
from groupstats.operators.ranks import (average_rank_fraction, bracket_column, bracket_rule,
                                        value_positions)
from groupstats.operators.welch import welch_columns
from groupstats.plans.prepare import raw_study
from groupstats.sources.tables import read_survey

REMOTE_ARM, ONSITE_ARM = "Remote (100%)", "On-site (0%)"
WELCH_COLUMNS = ["t_stat", "p_value_raw", "ci95_low", "ci95_high", "cohens_d",
                 "p_value_fdr_bh", "reject"]


def _raw(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    return raw_study(read_survey(spark, data_dir), extra=extra)


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw survey table as loaded."""
    raw = read_survey(spark, data_dir)
    return raw.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.lit(len(raw.columns)).cast("int").alias("n_columns"))


def top_residences(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent residences with their row counts."""
    counts = group_counts(_raw(spark, data_dir), ["employee_residence"])
    return top_k(counts, "employee_residence", "n", k)


def distinct_residences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-missing residence labels, exactly as stored."""
    return (_raw(spark, data_dir).select("employee_residence")
            .where(F.col("employee_residence").isNotNull()).distinct())


def same_country(raw: DataFrame) -> DataFrame:
    """Rows whose residence equals the employer's location (null never matches)."""
    return raw.where(F.col("employee_residence") == F.col("company_location"))


def same_country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return same_country(_raw(spark, data_dir)).select(
        "response_id", "revision", "employee_residence", "salary", "ratio")


def two_arm_welch(df: DataFrame, value: str | Merged, in_a, in_b, a: str, b: str) -> DataFrame:
    """One-row Welch test of two masked arms of one table (one aggregation)."""
    m = (with_value(df, value)
           .agg(*moment_aggs(value, "a_", in_a), *moment_aggs(value, "b_", in_b)))
    w = welch_columns("a_n", "a_mean", "a_var", "b_n", "b_mean", "b_var")
    return m.select(F.col("a_n").alias(f"n_{a}"), F.col("b_n").alias(f"n_{b}"),
                    w["mean_a"].alias(f"mean_{a}"), w["mean_b"].alias(f"mean_{b}"),
                    w["diff"].alias("diff"), w["t_stat"].alias("t_stat"), w["df"].alias("df"),
                    w["p_value"].alias("p_value"), w["ci95_low"].alias("ci95_low"),
                    w["ci95_high"].alias("ci95_high"), w["cohens_d"].alias("cohens_d"))


def same_country_remote_welch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully remote against fully on-site salaries among same-country rows."""
    rows = same_country(_raw(spark, data_dir))
    return two_arm_welch(rows, "salary", F.col("ratio") == 100, F.col("ratio") == 0,
                         "remote", "onsite")


def salary_positions(raw: DataFrame) -> DataFrame:
    return value_positions(raw, "salary")


def with_salary_bracket(raw: DataFrame) -> DataFrame:
    """Label rows Low, Medium, High by exact tertiles, else by rank thirds."""
    rule = bracket_rule(salary_positions(raw), "salary")
    return raw.withColumn("salary_bracket", bracket_column(F.col("salary"), rule))


def salary_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its salary bracket."""
    return with_salary_bracket(_raw(spark, data_dir)).select(
        "response_id", "revision", "salary", "salary_bracket")


def with_pct_rank(raw: DataFrame) -> DataFrame:
    """Attach each row's average rank over N (and its positions) by salary.

    The distinct-salary table is joined back on the salary value; adaptive
    execution broadcasts it when it is small and splits hot values when
    one salary holds many rows. Rows without a salary match nothing and are
    dealt out evenly.
    """
    spread = F.when(F.col("salary").isNull(), F.xxhash64("response_id", "revision")).otherwise(0)
    pos = salary_positions(raw).withColumn("_spread", F.lit(0).cast("long"))
    return (raw.withColumn("_spread", spread).join(pos, on=["salary", "_spread"], how="left").drop("_spread")
               .withColumn("pct_rank", average_rank_fraction(F.col("before"), F.col("c"), F.col("n"))))


def salary_pct_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-rank fraction of every row's salary (null salary stays null)."""
    return with_pct_rank(_raw(spark, data_dir)).select(
        "response_id", "revision", "salary", "pct_rank")


def salary_rank_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-third brackets applied directly, as two salary thresholds."""
    raw = _raw(spark, data_dir)
    rule = bracket_rule(salary_positions(raw), "salary", by_rank=True)
    return raw.select("response_id", "revision", "salary",
                      bracket_column(F.col("salary"), rule).alias("salary_bracket"))


def bracket_size_cells(raw: DataFrame, strata: list[str] | None = None) -> DataFrame:
    return crosstab_cells(with_salary_bracket(raw), "salary_bracket", "company_size", strata)


def bracket_size_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled bracket x company size counts over observed levels."""
    return bracket_size_cells(_raw(spark, data_dir))


def bracket_size_chisq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of bracket against company size."""
    cells = bracket_size_cells(_raw(spark, data_dir))
    return chi_square(cells, "salary_bracket", "company_size").select("n", "chi2", "dof", "p_value")


def size_bracket_chisq_by_country(spark: SparkSession, data_dir: str,
                                  min_cell: int = 5) -> DataFrame:
    """Per residence chi-square of global bracket x size, where dense enough."""
    return bracket_chisq_by_country(_raw(spark, data_dir), min_cell)


def bracket_chisq_by_country(raw: DataFrame, min_cell: int = 5) -> DataFrame:
    # The brackets come from all rows; only then do rows without a residence go.
    bracketed = with_salary_bracket(raw).where(F.col("employee_residence").isNotNull())
    cells = crosstab_cells(bracketed, "salary_bracket", "company_size", ["employee_residence"])
    res = chi_square(cells, "salary_bracket", "company_size", ["employee_residence"])
    return (res.where((F.col("r") >= 2) & (F.col("c") >= 2) & (F.col("min_cell") >= min_cell))
               .select(F.col("employee_residence").alias("country"), "chi2", "dof", "p_value"))


def salary_moments(raw: DataFrame) -> DataFrame:
    """Salary moments by residence, whether the employer is there too, and fully remote or on-site ratio.

    All tests of mean salaries can be read off it, so the rows are scanned once.
    """
    ratio = F.when(F.col("ratio").isin(0, 100), F.col("ratio"))
    same = F.coalesce(F.col("employee_residence") == F.col("company_location"), F.lit(False))
    return moment_table(raw.select("employee_residence", same.alias("same_country"), ratio.alias("ratio"), "salary"),
                        ["employee_residence", "same_country", "ratio"], "salary")


def residence_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of salary across residences."""
    return one_way_anova(_raw(spark, data_dir), "salary", "employee_residence")


def remote_onsite_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of same-country on-site and remote salaries."""
    return onsite_box(_raw(spark, data_dir))


def onsite_box(raw: DataFrame) -> DataFrame:
    rows = (same_country(raw)
            .withColumn("arm", label_arms(F.col("ratio"), REMOTE_ARM, ONSITE_ARM))
            .where(F.col("arm").isNotNull() & F.col("salary").isNotNull()))
    stats = box_summary(rows, "arm", "salary")
    arms = rows.sparkSession.createDataFrame([(ONSITE_ARM,), (REMOTE_ARM,)], "arm string")
    return (arms.join(stats, on="arm", how="left")
                .select("arm", F.coalesce(F.col("n"), F.lit(0)).alias("n"), "mean", "q1",
                        "median", "q3", "whisker_low", "whisker_high",
                        F.coalesce(F.col("n_outliers"), F.lit(0)).cast("long").alias("n_outliers")))


def country_mean_ci_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Mean salary and a normal 95% error bar for the most frequent residences."""
    return mean_ci_top(_raw(spark, data_dir), k)


def mean_ci_top(raw: DataFrame, k: int = 10, value: str | Merged = "salary") -> DataFrame:
    stats = mean_interval_normal(raw, "employee_residence", value)
    top = top_k(stats, "employee_residence", "n", k, rank="_rank")
    return top.select("employee_residence", "n", "mean_salary", "sd_salary", "half_width",
                      order_number([F.col("mean_salary").desc_nulls_last(),
                                    F.col("employee_residence")], "display_order"))


def country_vs_rest_welch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each residence against all other rows, with BH control."""
    return vs_rest(_raw(spark, data_dir))


def vs_rest(raw: DataFrame, value: str | Merged = "salary") -> DataFrame:
    out = one_vs_rest(raw, value, "employee_residence")
    return out.select(F.col("employee_residence").alias("country"), "n_country", "n_rest",
                      "mean_country", "mean_rest", "diff", *WELCH_COLUMNS)


def tukey_country_pairs(spark: SparkSession, data_dir: str, min_per_group: int = 20) -> DataFrame:
    """Tukey-Kramer pairs of residences with at least ``min_per_group`` rows."""
    return country_pairs(_raw(spark, data_dir), min_per_group)


def country_pairs(raw: DataFrame, min_per_group: int = 20, value: str | Merged = "salary") -> DataFrame:
    parallelism = raw.sparkSession.sparkContext.defaultParallelism
    return tukey_hsd(raw, value, "employee_residence",
                     min_per_group=min_per_group, parallelism=max(parallelism, 1))


def remote_penalty(raw: DataFrame, strata: list[str], value: str | Merged = "salary") -> DataFrame:
    out = stratified_welch(raw, value, (F.col("ratio") == 100, F.col("ratio") == 0),
                           strata, "remote", "onsite")
    return out.select(*strata, "n_remote", "n_onsite", "mean_remote", "mean_onsite", "diff",
                      *WELCH_COLUMNS)


def remote_penalty_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each residence, remote (100) against on-site (0), with BH."""
    return penalty_by_country(_raw(spark, data_dir))


def penalty_by_country(raw: DataFrame, value: str | Merged = "salary") -> DataFrame:
    out = remote_penalty(raw, ["employee_residence"], value)
    return out.withColumnRenamed("employee_residence", "country")


def remote_penalty_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The remote penalty per residence and work year, one BH family."""
    raw = _raw(spark, data_dir, extra=["work_year"])
    out = remote_penalty(raw, ["employee_residence", "work_year"])
    return out.withColumnRenamed("employee_residence", "country")
