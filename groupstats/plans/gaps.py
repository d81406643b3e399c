"""The remote pay gap of each country beside how far noise can move it.

One job pools the countries' gaps of mean log salary and draws each towards the
common one; the other gives gaps of median salary with a bootstrap interval, which
extreme salaries hardly move.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from groupstats.operators.moments import centred_ss, moment_aggs
from groupstats.operators.ranks import exact_quantiles, value_positions
from groupstats.plans.prepare import prepare
from groupstats.session import cut_lineage
from groupstats.sources.tables import read_survey

ARMS = {"Remote": "remote", "On-site": "onsite"}
DRAWS = 20_000      # moves an interval's ends by about 0.001 in probability


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(read_survey(spark, data_dir), passthrough=[], with_size=False)


def pooled_gap(obs: DataFrame) -> DataFrame:
    """Random-effects estimate of the remote gap of log salary across countries.

    All countries share one variance of salaries around the country's and
    status's mean. What the gaps differ beyond that noise is the true difference
    between countries, ``between_sd`` (DerSimonian and Laird's estimate).
    ``shrunk_gap`` lies between a country's own gap and ``pooled_gap``, nearer the
    latter the noisier the country is. Without any noise to measure only counts
    and gaps are given.
    """
    status = F.col("remote_status")
    arms = [a for name, short in ARMS.items() for a in moment_aggs("log_salary", f"{short}_", status == name)]
    gaps = cut_lineage(
        obs.where(F.col("country").isNotNull() & status.isin(*ARMS)).groupBy("country").agg(*arms)
        .where("remote_n > 0 and onsite_n > 0")
        .select("country", F.col("remote_n").alias("n_remote"), F.col("onsite_n").alias("n_onsite"),
                (F.col("remote_mean") - F.col("onsite_mean")).alias("gap"), F.abs("remote_mean").alias("size"),
                (centred_ss("remote_n", "remote_var") + centred_ss("onsite_n", "onsite_var")).alias("ss")))
    all_ = gaps.agg(F.count(F.lit(1)).alias("k"), F.sum(F.expr("n_remote + n_onsite")).alias("n"),
                    F.sum("ss").alias("ss"), F.max("size").alias("size")).first()
    spare = (all_.n or 0) - 2 * all_.k
    noise = all_.ss / spare if spare > 0 else 0.0
    none = F.lit(None).cast("double")
    if math.sqrt(noise) <= 1e-12 * max(all_.size or 0.0, 1.0):
        return gaps.select("country", "n_remote", "n_onsite", "gap", *(none.alias(c) for c in (
            "se", "shrunk_gap", "pooled_gap", "pooled_se", "between_sd")))
    gaps = gaps.withColumn("v", noise * (1 / F.col("n_remote") + 1 / F.col("n_onsite")))

    def mean_gap(weight):
        row = gaps.agg(F.sum(weight).alias("w"), F.sum(weight * weight).alias("w2"),
                       F.sum(weight * F.col("gap")).alias("wg")).first()
        return row.w, row.w2, row.wg / row.w
    w, w2, centre = mean_gap(1 / F.col("v"))
    spread = gaps.agg(F.sum((F.col("gap") - centre) ** 2 / F.col("v"))).first()[0]
    between = max(0.0, (spread - all_.k + 1) / (w - w2 / w)) if all_.k > 1 else 0.0
    u, _, pooled = mean_gap(1 / (F.col("v") + between))
    return gaps.select(
        "country", "n_remote", "n_onsite", "gap", F.sqrt("v").alias("se"),
        ((between * F.col("gap") + F.col("v") * pooled) / (between + F.col("v"))).alias("shrunk_gap"),
        F.lit(pooled).alias("pooled_gap"), F.lit(1 / math.sqrt(u)).alias("pooled_se"),
        F.lit(math.sqrt(between)).alias("between_sd"))


def pooled_remote_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the remote gap truly differs between countries."""
    return pooled_gap(_observations(spark, data_dir))


def median_draws(n: int, values: np.ndarray, up_to: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Medians of ``DRAWS`` resamples of a sorted column of ``n`` values.

    ``up_to`` counts the values up to and including each distinct one. A resample's
    middle values stand where the middle ones of ``n`` uniform numbers fall,
    so those are drawn directly instead of all ``n``.
    """
    at = lambda u: values[np.minimum(np.searchsorted(up_to, np.ceil(u * n)), len(values) - 1)]
    half = n // 2
    if n % 2:
        return at(rng.beta(half + 1, half + 1, DRAWS))
    low = rng.beta(half, half + 1, DRAWS)
    high = low + (1 - low) * (1 - rng.random(DRAWS) ** (1 / half))
    return (at(low) + at(high)) / 2


@F.pandas_udf(StructType([StructField("low", DoubleType()), StructField("high", DoubleType())]))
def _interval(n_a: pd.Series, a: pd.Series, n_b: pd.Series, b: pd.Series) -> pd.DataFrame:
    out = []
    for row in zip(n_a, a, n_b, b):
        rng = np.random.default_rng(20_240)      # the same draws in every run
        arms = []
        for n, middle in (row[:2], row[2:]):
            pairs = sorted((m["up_to"], m["value"]) for m in middle)
            arms.append(median_draws(n, np.array([p[1] for p in pairs]), np.array([p[0] for p in pairs]), rng))
        out.append(np.quantile(arms[0] - arms[1], [0.025, 0.975], method="inverted_cdf"))
    return pd.DataFrame(out, columns=["low", "high"])


def median_gap(obs: DataFrame, min_rows: int = 20) -> DataFrame:
    """Per country: remote minus on-site median salary with a 95% bootstrap interval.

    Countries with fewer than ``min_rows`` rows of either status are left out.
    Medians are exact. The bootstrap needs only the values around the middle,
    some 8 sqrt(n) of them, since a resample's median falls beyond them less than once in
    10**14 times.
    """
    by = ["country", "remote_status"]
    rows = obs.where(F.col("country").isNotNull() & F.col("remote_status").isin(*ARMS)).select(*by, "salary_in_usd")
    positions = cut_lineage(value_positions(rows, "salary_in_usd", by).where(F.col("n") >= min_rows))
    medians = exact_quantiles(rows, "salary_in_usd", {"median": Fraction(1, 2)}, by, positions)
    reach = 4 * F.sqrt("n") + 2
    up_to = F.col("before") + F.col("c")
    middle = (positions.where((up_to >= F.col("n") / 2 - reach) & (F.col("before") <= F.col("n") / 2 + reach))
              .groupBy(*by).agg(F.collect_list(F.struct(up_to.alias("up_to"), F.col("salary_in_usd").alias("value")))
                                .alias("middle")))
    arms = medians.join(middle, by)
    arm = lambda name: arms.where(F.col("remote_status") == name).select(
        "country", *(F.col(c).alias(f"{c}_{ARMS[name]}") for c in ("n", "median", "middle")))
    both = arm("Remote").join(arm("On-site"), "country")
    return (both.withColumn("ci", _interval("n_remote", "middle_remote", "n_onsite", "middle_onsite"))
            .select("country", "n_remote", "n_onsite", "median_remote", "median_onsite",
                    (F.col("median_remote") - F.col("median_onsite")).alias("gap"),
                    F.col("ci.low").alias("ci_low"), F.col("ci.high").alias("ci_high")))


def median_gap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median pay gaps per country with intervals that extreme salaries hardly move."""
    return median_gap(_observations(spark, data_dir))
