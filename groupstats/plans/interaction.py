"""The remote-by-experience study on prepared observations.

Raw cell means with Student-t intervals; a least-squares fit of log salary
on remote status x experience with country and company-size effects and
HC3 errors; a Wald test of the interaction block; and adjusted mean salary
per level and status, averaged over the observed country and size mix.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groupstats.functions.distributions import t_quantile
from groupstats.functions.text import EXPERIENCE_LEVELS, REMOTE_LEVELS, SIZE_LEVELS
from groupstats.operators.describe import pivot_levels
from groupstats.operators.fdr import bh_adjust
from groupstats.operators.roles import bind_frame
from groupstats.operators.regression import (Design, FittedModel, coefficients,
                                             fit_cells, fit_cells_by, predict, small, term_activity,
                                             wald_interactions, Z_975)
from groupstats.plans.prepare import (prepare, settle_observations, settled_size, size_domain_of_groups,
                                      typed_roles)
from groupstats.session import cut_lineage
from groupstats.sources.tables import read_partner, read_survey

FACTORS = ["remote_status", "experience_level", "country", "company_size"]
CELL_KEYS = ["experience_level", "remote_status"]
MIX_KEYS = ["country", "company_size"]


def factor_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Kept rows per key combination (missing keys included) with the
    moments the study needs: n, mean m and centred sum of squares ss of log
    salary, and the mean and ss of salary in US dollars."""
    n = F.count(F.lit(1))
    return rows.groupBy(*keys).agg(
        n.alias("n"), F.avg("log_salary").alias("m"),
        F.coalesce(F.var_samp("log_salary") * (n - 1), F.lit(0.0)).alias("ss"),
        F.avg("salary_in_usd").alias("usd_mean"),
        F.coalesce(F.var_samp("salary_in_usd") * (n - 1), F.lit(0.0)).alias("usd_ss"))


@dataclass
class Study:
    """Prepared survey rows and what the regression needs from them.

    ``groups`` is the :func:`factor_groups` table of the observations (made
    on first use when not given), checkpointed to the shared folder so a
    lost executor re-reads it instead of rescanning the rows; cell
    statistics, the size domain, the fit and the composition weights are
    all read from it. ``factors`` leaves out the company size where the source
    has no such column; the study then adjusts for countries alone.
    """
    observations: DataFrame
    size_levels: list[str] | None
    groups: DataFrame | None = None
    factors: list[str] = field(default_factory=lambda: list(FACTORS))

    @property
    def fit_rows(self) -> DataFrame:
        return self.observations.dropna(subset=self.factors)

    def factor_groups(self) -> DataFrame:
        if self.groups is None:
            self.groups = cut_lineage(factor_groups(self.observations, FACTORS))
        return self.groups


def load_study(spark: SparkSession, data_dir: str, group_by: list[str] | None = None) -> Study:
    """The study of the survey table of a data folder."""
    return study_of(read_survey(spark, data_dir), ["response_id", "revision"], group_by)


def study_of(raw: DataFrame, passthrough: list[str] | None = None,
             group_by: list[str] | None = None) -> Study:
    """Prepared observations and their factor groups from one scan.

    ``passthrough`` names the source columns to keep; by default all unbound
    ones stay.

    The kept rows are grouped by the factors (raw size labels) and
    ``group_by`` before the size domain is known; the domain share is then
    read off the groups and applied to them, so the rows are not scanned a
    second time.
    """
    group_by = list(group_by or [])
    factors = FACTORS if bind_frame(raw)["company_size"] else [f for f in FACTORS if f != "company_size"]
    typed = typed_roles(raw, None if passthrough is None else list(passthrough) + group_by)
    kept = (typed.where(F.col("salary_in_usd") > 0)
                 .withColumn("log_salary", F.log(F.col("salary_in_usd"))))
    raw_groups = cut_lineage(factor_groups(kept, FACTORS + group_by))
    domain = size_domain_of_groups(raw_groups)
    applied = domain["domain_applied"]
    obs = settle_observations(typed, applied)
    groups = raw_groups.withColumn("company_size", settled_size(applied))
    return Study(obs, SIZE_LEVELS if applied else None, groups, list(factors))


def build_design(cells: DataFrame, size_levels: list[str] | None) -> Design:
    """Term list: declared status and experience levels, observed countries
    in code-point order, declared sizes (or observed labels if free).

    ``cells`` is any table holding every observed factor combination, such
    as the cell moments, so the levels are read without another pass over
    the rows. Cells without a company size give no such terms.
    """
    countries = [r[0] for r in cells.select("country").distinct().orderBy("country").collect()]
    factors = [("remote_status", REMOTE_LEVELS), ("experience_level", EXPERIENCE_LEVELS), ("country", countries)]
    if "company_size" in cells.columns:
        found = size_levels or [r[0] for r in cells.select("company_size").distinct()
                                .orderBy("company_size").collect()]
        factors.append(("company_size", list(found)))
    return Design(factors, own="country")


def study_cells(study: Study, by: list[str] | None = None) -> DataFrame:
    """Log-salary moments per factor cell with every factor present, read
    from the cached factor groups (unique on the factors and ``by``)."""
    by = list(by or [])
    return (study.factor_groups().dropna(subset=study.factors + by)
                 .select(*by, *study.factors, "n", "m", "ss"))


def fit_study(study: Study) -> tuple[FittedModel, DataFrame]:
    cells = study_cells(study)
    design = build_design(cells, study.size_levels)
    return fit_cells(cells, design), cells


# ---------------------------------------------------------------------------
# Raw cell statistics.

def cell_stats(obs: DataFrame, confidence: float = 0.95) -> DataFrame:
    """n, mean, sample sd and Student-t interval of salary per cell."""
    rows = obs.where(F.col("remote_status").isNotNull() & F.col("experience_level").isNotNull())
    s = (rows.groupBy(*CELL_KEYS)
             .agg(F.count(F.lit(1)).alias("n"), F.avg("salary_in_usd").alias("mean_salary"),
                  F.stddev_samp("salary_in_usd").alias("std_salary")))
    return _with_interval(s, confidence)


def _with_interval(s: DataFrame, confidence: float) -> DataFrame:
    q = t_quantile(F.lit(1.0 - (1.0 - confidence) / 2.0), (F.col("n") - 1).cast("double"))
    half = q * F.col("std_salary") / F.sqrt(F.col("n"))
    ok = F.col("n") >= 2
    return s.select(*CELL_KEYS, "n", "mean_salary",
                    F.when(ok, F.col("std_salary")).alias("std_salary"),
                    F.when(ok, F.col("mean_salary") - half).alias("ci_lo"),
                    F.when(ok, F.col("mean_salary") + half).alias("ci_hi"))


def group_cell_stats(groups: DataFrame, confidence: float = 0.95) -> DataFrame:
    """:func:`cell_stats` from factor groups, merging their moments.

    Groups of one cell combine as N = sum n, M = sum n m / N and
    SS = sum (ss + n (m - M)^2); the table is small (one row per factor
    combination).
    """
    g = groups.where(F.col("remote_status").isNotNull() & F.col("experience_level").isNotNull())
    w = Window.partitionBy(*CELL_KEYS)
    g = g.withColumn("_M", F.sum(F.col("n") * F.col("usd_mean")).over(w) / F.sum("n").over(w))
    s = (g.groupBy(*CELL_KEYS)
          .agg(F.sum("n").alias("n"), F.first("_M").alias("mean_salary"),
               F.sum(F.col("usd_ss") + F.col("n") * (F.col("usd_mean") - F.col("_M")) ** 2).alias("_ss"))
          .withColumn("std_salary", F.sqrt(F.try_divide(F.col("_ss"), (F.col("n") - 1).cast("double")))))
    return _with_interval(s.drop("_ss"), confidence)


def interaction_cell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_cell_stats(load_study(spark, data_dir).factor_groups())


def level_grid(spark: SparkSession) -> DataFrame:
    """The 4 x 3 grid of experience levels and remote statuses with positions."""
    rows = [(e, s, i + 1, j + 1) for i, e in enumerate(EXPERIENCE_LEVELS)
            for j, s in enumerate(REMOTE_LEVELS)]
    return spark.createDataFrame(rows, "experience_level string, remote_status string, "
                                       "exp_order int, status_order int")


def cell_grid(stats: DataFrame) -> DataFrame:
    """Align cell statistics to the full grid with error-bar lengths."""
    present = F.col("n").isNotNull()
    return (level_grid(stats.sparkSession).join(stats, on=CELL_KEYS, how="left")
            .select(*CELL_KEYS, "exp_order", "status_order", "mean_salary",
                    F.when(present, F.col("mean_salary") - F.col("ci_lo")).otherwise(0.0).alias("err_low"),
                    F.when(present, F.col("ci_hi") - F.col("mean_salary")).otherwise(0.0).alias("err_high")))


def interaction_cell_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_grid(interaction_cell_stats(spark, data_dir))


def cell_mean_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw mean salary, experience levels as rows and statuses as columns."""
    stats = interaction_cell_stats(spark, data_dir)
    return pivot_levels(stats, ["experience_level"], "remote_status", "mean_salary",
                        REMOTE_LEVELS, ["on_site", "hybrid", "remote"])


# ---------------------------------------------------------------------------
# Regression.

def design_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's terms in order with how many fit rows activate each."""
    study = load_study(spark, data_dir)
    cells = study_cells(study)
    return term_activity(cells, build_design(cells, study.size_levels), spark)


def remote_experience_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients with HC3 standard errors, z values and normal p-values."""
    model, _ = fit_study(load_study(spark, data_dir))
    return coefficients(spark, model)


def interaction_wald_test(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = fit_study(load_study(spark, data_dir))
    return wald_interactions(spark, model)


def composition(cells: DataFrame) -> DataFrame:
    """Share of the fit rows of each country and company size, or of each
    country where the cells have no size."""
    counts = cells.groupBy(*[k for k in MIX_KEYS if k in cells.columns]).agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("w", F.col("n") / total)


def composition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    study = load_study(spark, data_dir)
    return composition(study_cells(study))


def scenarios(weights: DataFrame, model: FittedModel) -> DataFrame:
    """Every level x status scenario over every composition pair, predicted."""
    grid = F.array(*[F.struct(F.lit(e).alias("experience_level"), F.lit(s).alias("remote_status"))
                     for e in EXPERIENCE_LEVELS for s in REMOTE_LEVELS])
    mix = [k for k in MIX_KEYS if k in weights.columns]
    rows = (weights.select(*mix, "w", F.explode(grid).alias("_g"))
                   .select("_g.experience_level", "_g.remote_status", *mix, "w"))
    keys = CELL_KEYS + mix
    pred = predict(rows, model, keys, Z_975)
    return pred.select(*keys, "w", F.col("pred").alias("pred_log_mean"),
                       F.col("pred_se").alias("pred_log_se"),
                       F.col("pred_lo").alias("pred_log_lo"), F.col("pred_hi").alias("pred_log_hi"))


def scenario_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    study = load_study(spark, data_dir)
    model, cells = fit_study(study)
    return scenarios(composition(cells), model)


def adjusted(scen: DataFrame) -> DataFrame:
    """Weighted means of the scenario predictions per cell, then exp."""
    def wmean(c):
        return (F.sum(F.col(c) * F.col("w")) / F.sum("w")).alias(c)
    out = scen.groupBy(*CELL_KEYS).agg(wmean("pred_log_mean"), wmean("pred_log_lo"),
                                       wmean("pred_log_hi"))
    return out.select(*CELL_KEYS, "pred_log_mean", "pred_log_lo", "pred_log_hi",
                      F.exp("pred_log_mean").alias("pred_mean"),
                      F.exp("pred_log_lo").alias("pred_lo"), F.exp("pred_log_hi").alias("pred_hi"))


def adjusted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjusted(scenario_predictions(spark, data_dir))


def predict_rows(study: Study, model: FittedModel, cells: DataFrame) -> DataFrame:
    """Fitted value, interval and residual for every fit row.

    Predictions are made once per cell and joined back to the rows on the
    factor keys. Cells are counted first: few of them are broadcast, so a cell
    with very many rows isn't gathered.
    """
    keys = model.design.keys()
    per_cell = predict(cells.select(*keys), model, keys, Z_975)
    rows = study.fit_rows.join(small(per_cell, cells.count()), on=keys, how="inner")
    return rows.select("response_id", "revision", "log_salary", F.col("pred").alias("fitted"),
                       F.col("pred_lo").alias("fit_lo"), F.col("pred_hi").alias("fit_hi"),
                       (F.col("log_salary") - F.col("pred")).alias("residual"))


def predict_log_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    study = load_study(spark, data_dir)
    model, cells = fit_study(study)
    return predict_rows(study, model, cells)


def remote_experience_ols_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction coefficients fitted separately for each work year.

    Rows are reduced once to cells keyed by year. Each year gets its own
    design (the countries, and free size labels, seen that year), and all
    years are fitted together by one set of aggregations over the cells.
    """
    study = load_study(spark, data_dir, group_by=["work_year"])
    by_year = study_cells(study, by=["work_year"])
    levels = (by_year.groupBy("work_year")
                     .agg(F.array_sort(F.collect_set("country")).alias("countries"),
                          F.array_sort(F.collect_set(
                              "company_size" if "company_size" in by_year.columns else F.lit(""))).alias("sizes"))
                     .collect())
    sized = "company_size" in by_year.columns
    designs = {r["work_year"]: Design([("remote_status", REMOTE_LEVELS),
                                       ("experience_level", EXPERIENCE_LEVELS),
                                       ("country", list(r["countries"])),
                                       *([("company_size", list(study.size_levels or r["sizes"]))] if sized else [])],
                                      own="country")
               for r in levels}
    models = fit_cells_by(by_year, designs, "work_year") if designs else {}
    out = []
    for year in sorted(models):
        design = models[year].design
        for pos, term, coef, se, z, p in models[year].few_rows():
            if pos in design.interaction_positions():
                out.append((int(year), term, coef, se, z, p))
    return spark.createDataFrame(out, "work_year int, term string, coef double, se double, "
                                      "z_value double, p_value double")


REMOTE_TERM = "C(remote_status)[T.Remote]"
PENALTY_SCHEMA = ("country string, n long, n_remote long, n_onsite long, raw_log_gap double, "
                  "adj_log_gap double, se double, z_value double, p_value double, "
                  "adj_pct_gap double")


def _observed(levels: list[str], seen) -> list[str]:
    return [lv for lv in levels if lv in set(seen)]


def country_remote_penalty(study: Study) -> DataFrame:
    """Per country: remote against on-site log salary, raw and adjusted.

    Within each country with both remote and on-site rows, log salary is
    fitted on remote status, experience level and company size (main
    effects, levels seen in that country, on-site and the lowest seen
    level as bases) with HC3 errors. ``adj_log_gap`` is the Remote
    coefficient, ``adj_pct_gap`` = exp(coef) - 1, and ``raw_log_gap`` the
    plain difference of mean log salaries; the countries form one
    Benjamini-Hochberg family (``p_value_fdr_bh``, ``reject`` at 0.05). All countries are fitted by one
    set of aggregations over the cached cells, each with its own design.
    """
    cells = study_cells(study)
    sized = "company_size" in cells.columns
    spark = cells.sparkSession
    status = F.col("remote_status")
    levels = (cells.groupBy("country")
                   .agg(F.sum("n").alias("n"),
                        F.coalesce(F.sum(F.when(status == "Remote", F.col("n"))), F.lit(0)).alias("n_remote"),
                        F.coalesce(F.sum(F.when(status == "On-site", F.col("n"))), F.lit(0)).alias("n_onsite"),
                        F.sum(F.when(status == "Remote", F.col("n") * F.col("m"))).alias("s_remote"),
                        F.sum(F.when(status == "On-site", F.col("n") * F.col("m"))).alias("s_onsite"),
                        F.collect_set("remote_status").alias("statuses"),
                        F.collect_set("experience_level").alias("levels"),
                        F.array_sort(F.collect_set("company_size" if sized else F.lit(""))).alias("sizes"))
                   .where((F.col("n_remote") > 0) & (F.col("n_onsite") > 0))
                   .collect())
    designs, info = {}, {}
    for r in levels:
        sizes = _observed(study.size_levels, r["sizes"]) if study.size_levels else list(r["sizes"])
        designs[r["country"]] = Design(
            [("remote_status", _observed(REMOTE_LEVELS, r["statuses"])),
             ("experience_level", _observed(EXPERIENCE_LEVELS, r["levels"])),
             *([("company_size", sizes)] if sized else [])], interact=False)
        info[r["country"]] = r
    models = fit_cells_by(cells, designs, "country") if designs else {}
    out = []
    for country in sorted(models):
        r, model = info[country], models[country]
        pos = model.design.names.index(REMOTE_TERM)
        _, _, coef, se, z, p = model.few_rows()[pos]
        raw = r["s_remote"] / r["n_remote"] - r["s_onsite"] / r["n_onsite"]
        out.append((country, int(r["n"]), int(r["n_remote"]), int(r["n_onsite"]), float(raw),
                    coef, se, z, p, float(math.expm1(coef))))
    table = spark.createDataFrame(out, PENALTY_SCHEMA)
    return bh_adjust(table, "p_value", adjusted="p_value_fdr_bh", reject="reject")


def remote_penalty_hc3_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The remote penalty per country inside the log-salary regression, with
    HC3 errors, beside the unadjusted gap of mean log salaries."""
    return country_remote_penalty(load_study(spark, data_dir))


def gap_decomposition(study: Study) -> DataFrame:
    """The remote against on-site gap of log salary per experience level, in two parts.

    Only cells of country and company size with both statuses are compared.
    ``mix_effect`` is due to the two statuses' different shares of the cells,
    ``within_effect`` to different pay within a cell (midpoint weights), and
    they add up to ``gap``. All three are null without a cell to compare.
    """
    status, n, m = F.col("remote_status"), F.col("n"), F.col("m")
    arm = lambda name, value: F.max(F.when(status == name, value))
    rows = study_cells(study).where(status.isin("Remote", "On-site"))
    cells = (rows.groupBy("experience_level", *[k for k in MIX_KEYS if k in rows.columns])
             .agg(arm("Remote", n).alias("nr"), arm("Remote", m).alias("mr"),
                  arm("On-site", n).alias("no"), arm("On-site", m).alias("mo")))
    both = F.col("nr").isNotNull() & F.col("no").isNotNull()
    mean_of = lambda value, rows: F.try_divide(F.sum(F.when(both, F.col(rows) * value)), F.sum(F.when(both, F.col(rows))))
    apart, together = F.col("mr") - F.col("mo"), F.col("mr") + F.col("mo")
    count = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    return cells.groupBy("experience_level").agg(
        count(F.when(both, F.col("nr"))).alias("n_remote"), count(F.when(both, F.col("no"))).alias("n_onsite"),
        count(F.when(~both, F.coalesce("nr", "no"))).alias("n_unmatched"),
        (mean_of(F.col("mr"), "nr") - mean_of(F.col("mo"), "no")).alias("gap"),
        ((mean_of(together, "nr") - mean_of(together, "no")) / 2).alias("mix_effect"),
        ((mean_of(apart, "nr") + mean_of(apart, "no")) / 2).alias("within_effect"))


def remote_gap_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the remote gap is due to where people work, per level."""
    return gap_decomposition(load_study(spark, data_dir))


def salary_scores(study: Study, records: DataFrame, key: str) -> DataFrame:
    """Salaries of another feed beside what the study's model expects for them.

    ``records`` are prepared observations with a ``key``, whose copies count
    once. Expected values exist for countries that the fit has seen and are null
    otherwise. ``std_residual`` is in units of the fit's residual deviation,
    null when the fit leaves none.
    """
    model, cells = fit_study(study)
    keys = model.design.keys()
    fitted = predict(cells, model, keys)
    off = F.col("m") - F.col("pred")
    # A mean that the fit meets up to rounding has no residual, nor have salaries that are equal up to rounding.
    real = lambda value, size: F.when(value > size * F.greatest(F.abs("m"), F.lit(1.0)), value).otherwise(0.0)
    left = fitted.agg(F.sum(F.col("n") * (real(F.sqrt(F.col("ss") / F.col("n")), 1e-12) ** 2
                                          + real(F.abs(off), 1e-12) ** 2))).first()[0] or 0.0
    spare = model.n_obs - model.rank
    deviation = math.sqrt(left / spare) if spare > 0 else 0.0
    rows = records.dropDuplicates([key]).select(key, *keys, "log_salary")
    asked = cut_lineage(rows.select(*keys).dropna().distinct().join(cells.select("country").distinct(), "country"))
    expected = predict(asked, model, keys).select(*keys, F.col("pred").alias("pred_log"))
    residual = F.col("log_salary") - F.col("pred_log")
    return (rows.join(small(expected, asked.count()), keys, "left")
            .select(key, "country", "remote_status", "experience_level", "log_salary", "pred_log",
                    residual.alias("residual"),
                    (residual / F.lit(deviation or None).cast("double")).alias("std_residual")))


def partner_salary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner salaries scored by the survey's model, to find those that don't fit.

    The feeds label company sizes differently, so the model has no size terms.
    """
    survey = read_survey(spark, data_dir)
    size = bind_frame(survey)["company_size"]
    study = study_of(survey.drop(size) if size else survey, ["response_id"])
    return salary_scores(study, prepare(read_partner(spark, data_dir), ["record_ref"], with_size=False), "record_ref")
