"""Cohort selection, per-country moments, cross-feed checks and
false-discovery control over reported families of tests."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupstats.functions.text import null_if_missing, parse_number
from groupstats.operators.fdr import bh_adjust_distributed
from groupstats.operators.moments import moment_aggs
from groupstats.operators.ranks import QUARTILES, exact_quantiles
from groupstats.operators.welch import welch_columns
from groupstats.plans.prepare import latest_rows, prepare
from groupstats.sources.tables import read_partner, read_pvalues, read_survey


def _salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared survey rows without the company size, which no job here needs."""
    return prepare(read_survey(spark, data_dir), passthrough=["response_id"], with_size=False)


def select_cohort(spark: SparkSession, data_dir: str, level: str = "Senior",
                  statuses: tuple[str, ...] = ("Remote", "Hybrid"),
                  countries: tuple[str, ...] = ("US", "GB", "DE")) -> DataFrame:
    """Prepared rows of one level, some statuses and some countries."""
    obs = _salaries(spark, data_dir)
    return (obs.where((F.col("experience_level") == level)
                      & F.col("remote_status").isin(list(statuses))
                      & F.col("country").isin(list(countries)))
               .select("response_id", "country", "remote_status", "salary_in_usd"))


def country_salary_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean and sd of salary and of log salary per country."""
    obs = _salaries(spark, data_dir).where(F.col("country").isNotNull())
    return (obs.groupBy("country")
               .agg(F.count(F.lit(1)).alias("n"), F.avg("salary_in_usd").alias("mean_salary"),
                    F.stddev_samp("salary_in_usd").alias("sd_salary"),
                    F.avg("log_salary").alias("mean_log"), F.stddev_samp("log_salary").alias("sd_log")))


def source_salary_welch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner against survey salaries per experience level (Welch)."""
    partner = prepare(read_partner(spark, data_dir), passthrough=[], with_size=False)
    feeds = [rows.select(F.lit(source).alias("source"), "experience_level", "salary_in_usd")
             for source, rows in (("partner", partner), ("survey", _salaries(spark, data_dir)))]
    obs = feeds[0].unionByName(feeds[1]).where(F.col("experience_level").isNotNull())
    m = obs.groupBy("experience_level").agg(
        *moment_aggs("salary_in_usd", "a_", F.col("source") == "partner"),
        *moment_aggs("salary_in_usd", "b_", F.col("source") == "survey"))
    w = welch_columns("a_n", "a_mean", "a_var", "b_n", "b_mean", "b_var")
    return m.select("experience_level", F.col("a_n").alias("n_partner"),
                    F.col("b_n").alias("n_survey"), w["mean_a"].alias("mean_partner"),
                    w["mean_b"].alias("mean_survey"), w["diff"].alias("diff"),
                    w["t_stat"].alias("t_stat"), w["p_value"].alias("p_value"),
                    w["ci95_low"].alias("ci95_low"), w["ci95_high"].alias("ci95_high"),
                    w["cohens_d"].alias("cohens_d"))


def fdr_families(pvalues: DataFrame, alpha: float = 0.05) -> DataFrame:
    """BH adjustment within each family; exact repeated rows count once.

    Redelivered copies are collapsed with a distinct on the family key and
    label (partial aggregation before the shuffle); the adjustment then
    works on distinct p-values in value buckets, so a family holding most
    of the tests is still spread over many tasks.
    """
    tests = (pvalues.groupBy("family_id", "test_label")
                    .agg(F.first("p_value", ignorenulls=False).alias("p_value")))
    return bh_adjust_distributed(tests, "p_value", by=["family_id"], alpha=alpha,
                     adjusted="p_adj", reject="reject")


def fdr_adjust_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return fdr_families(read_pvalues(spark, data_dir))


def approx_brackets(obs: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate tertile edges with Spark's quantile sketch.

    The sketch's relative error is set ten times tighter than the stated
    rank error, and partial sketches merge map-side, so one pass suffices.
    """
    accuracy = int(round(10.0 / rank_error))
    row = obs.agg(F.count("salary_in_usd").alias("n"),
                  F.percentile_approx("salary_in_usd", [1.0 / 3.0, 2.0 / 3.0], accuracy).alias("e"))
    parts = F.array(F.struct(F.lit(1.0 / 3.0).alias("q"), F.col("e")[0].alias("edge")),
                    F.struct(F.lit(2.0 / 3.0).alias("q"), F.col("e")[1].alias("edge")))
    return row.select("n", F.inline(parts)).select("q", "n", "edge")


def approx_salary_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_brackets(_salaries(spark, data_dir))


def approx_quartiles(obs: DataFrame, by: str, rank_error: float = 0.01) -> DataFrame:
    accuracy = int(round(10.0 / rank_error))
    q = F.percentile_approx("salary_in_usd", [0.25, 0.5, 0.75], accuracy)
    return (obs.where(F.col(by).isNotNull()).groupBy(by)
               .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
               .select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                       F.col("_q")[2].alias("q3")))


def approx_country_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quartiles(_salaries(spark, data_dir), "country")



# Default caps of the winsorized moments: the exact 1st and 99th percentiles.
WINSOR_LOW, WINSOR_HIGH = Fraction(1, 100), Fraction(99, 100)


def winsorized_moments(rows: DataFrame, value: str, group: str,
                       low: Fraction = WINSOR_LOW, high: Fraction = WINSOR_HIGH) -> DataFrame:
    """Per group: moments of ``value`` as is and after capping it at the
    group's exact ``low`` and ``high`` quantiles (linear interpolation).

    The caps come from the distinct-value positions, so no group is sorted
    by one task; they are joined back on the group key (one row per group:
    adaptive execution broadcasts it when small and splits a hot group's
    rows otherwise), and both sets of moments are one aggregation.
    """
    v = F.col(value)
    kept = rows.where(F.col(group).isNotNull() & v.isNotNull() & ~F.isnan(v)).select(group, value)
    caps = exact_quantiles(kept, value, {"cap_low": low, "cap_high": high}, [group])
    capped = F.least(F.greatest(v, F.col("cap_low")), F.col("cap_high"))
    return (kept.join(caps.select(group, "cap_low", "cap_high"), on=group, how="inner")
                .groupBy(group)
                .agg(F.count(F.lit(1)).alias("n"),
                     F.first("cap_low").alias("cap_low"), F.first("cap_high").alias("cap_high"),
                     F.count(F.when(v < F.col("cap_low"), 1)).alias("n_capped_low"),
                     F.count(F.when(v > F.col("cap_high"), 1)).alias("n_capped_high"),
                     F.avg(v).alias("mean_raw"), F.avg(capped).alias("mean_winsorized"),
                     F.stddev_samp(v).alias("sd_raw"), F.stddev_samp(capped).alias("sd_winsorized")))


def salary_winsorized_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary moments per country with the top and bottom 1% capped.

    Set beside the raw moments, they show how much the extreme salaries
    move each country's mean and spread, and so the country tests.
    """
    obs = _salaries(spark, data_dir)
    return winsorized_moments(obs, "salary_in_usd", "country")


def conversion_audit(raw: DataFrame) -> DataFrame:
    """Each answer's exchange rate beside the usual one of its currency and year.

    ``rate`` is local salary per dollar, ``usual_rate`` the exact median over
    the rows with the same currency label and work year, and ``rate_ratio`` is
    far from 1 where a salary was converted wrongly. Rows equal in response and
    revision count once; rows without both salaries, a currency or a year are
    left out.
    """
    local, dollars = parse_number(F.col("salary")), parse_number(F.col("salary_in_usd"))
    rows = (raw.select("response_id", "revision", null_if_missing(F.col("salary_currency")).alias("salary_currency"),
                       "work_year", local.alias("local"), dollars.alias("dollars"))
            .where("local > 0 and dollars > 0 and salary_currency is not null and work_year is not null")
            .dropDuplicates(["response_id", "revision"])
            .select("response_id", "revision", "salary_currency", "work_year",
                    (F.col("local") / F.col("dollars")).alias("rate")))
    group = ["salary_currency", "work_year"]
    usual = exact_quantiles(rows, "rate", {"usual_rate": Fraction(1, 2)}, group)
    return (rows.join(usual.select(*group, "usual_rate"), group)
            .select("response_id", "revision", *group, "rate", "usual_rate",
                    (F.col("rate") / F.col("usual_rate")).alias("rate_ratio")))


def currency_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange rates of all survey answers against the usual ones."""
    return conversion_audit(read_survey(spark, data_dir))


def title_salaries(current: DataFrame) -> DataFrame:
    """Exact salary quartiles and the share of remote work per job title.

    Titles that differ only in case or white space count as one. The share is
    taken over rows with a known remote status and is null without any.
    """
    title = F.lower(F.trim(F.regexp_replace(null_if_missing(F.col("job_title")), r"(?U)\s+", " ")))
    rows = (prepare(current, passthrough=["job_title"], with_size=False)
            .select(title.alias("job_title"), "salary_in_usd", "remote_status").where("job_title != ''"))
    shares = rows.groupBy("job_title").agg(
        F.avg((F.col("remote_status") == "Remote").cast("double")).alias("share_remote"))
    return (exact_quantiles(rows, "salary_in_usd", QUARTILES, ["job_title"]).join(shares, "job_title")
            .select("job_title", "n", "q1", "median", "q3", "share_remote"))


def job_title_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaries per job title over the current answer of each response."""
    return title_salaries(latest_rows(read_survey(spark, data_dir)))
