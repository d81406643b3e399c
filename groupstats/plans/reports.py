"""Whole studies: run the jobs and write every result table to one folder.

Each report returns a small DataFrame listing the tables it wrote, their
paths and row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupstats.functions.text import EXPERIENCE_LEVELS, REMOTE_LEVELS, level_order
from groupstats.operators.moments import Merged
from groupstats.operators.regression import coefficients, wald_interactions
from groupstats.plans import hypothesis as hyp
from groupstats.plans import interaction as inter
from groupstats.plans.distribution import distribution, write_distribution
from groupstats.plans.prepare import prepare, rejected_rows
from groupstats.session import run_folder
from groupstats.sources.csv import write_report
from groupstats.sources.tables import read_partner, read_survey

MANIFEST_SCHEMA = "table string, path string, n_rows long"

TEST_HEADERS = {"reject": "reject_at_alpha_fdr_bh"}

def _by_level() -> list:
    """Order rows as the levels are declared, not by their names."""
    return [level_order("experience_level", EXPERIENCE_LEVELS), level_order("remote_status", REMOTE_LEVELS)]


def _manifest(spark: SparkSession, written: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Table name, path and row count of each written table.

    Rows are counted from the written files, so no job is run twice.
    """
    rows = []
    for name, path, _ in written:
        reader = spark.read.parquet if not path.endswith(".csv") else (
            lambda p: spark.read.option("header", "true").option("multiLine", "true").csv(p))
        rows.append((name, path, int(reader(path).count())))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def write_hypothesis_tables(spark: SparkSession, data_dir: str, out_dir: str) -> list:
    """Run the hypothesis study on the uncleaned table and write its tables.

    The uncleaned rows are parsed once and written as ``raw_study_rows``
    (Parquet) in the output folder. One scan of them gives the moments of
    salaries in ``salary_moments``, from which all tests of means are read; only
    brackets and quartiles need the rows again. A lost executor re-reads the
    files instead of recomputing the parse.
    """
    raw_path = f"{out_dir}/raw_study_rows"
    hyp._raw(spark, data_dir).write.mode("overwrite").parquet(raw_path)
    raw = spark.read.parquet(raw_path)
    moments_path = f"{out_dir}/salary_moments"
    hyp.salary_moments(raw).write.mode("overwrite").parquet(moments_path)
    moments = spark.read.parquet(moments_path)
    salary = Merged.of(moments)
    written = [("raw_study_rows", raw_path, raw), ("salary_moments", moments_path, moments)]

    def put(name, df, **kw):
        path = f"{out_dir}/{name}.csv"
        write_report(df, path, **kw)
        written.append((name, path, df))

    put("dataset_shape", hyp.dataset_shape(spark, data_dir))
    put("top_residences", hyp.top_k(
        moments.where("employee_residence is not null").groupBy("employee_residence").agg(F.sum("rows").alias("n")),
        "employee_residence", "n", 5), order_by=["rank"])
    put("same_country_remote_welch",
        hyp.two_arm_welch(moments.where("same_country"), salary, F.col("ratio") == 100,
                          F.col("ratio") == 0, "remote", "onsite"))
    bracketed = hyp.with_salary_bracket(raw)
    cells = hyp.crosstab_cells(bracketed, "salary_bracket", "company_size")
    put("bracket_size_crosstab", cells, order_by=["salary_bracket", "company_size"])
    put("bracket_size_chisq", hyp.chi_square(cells, "salary_bracket", "company_size")
        .select("n", "chi2", "dof", "p_value"))
    put("anova_table", hyp.one_way_anova(moments, salary, "employee_residence", "C(employee_residence)")
        .withColumnsRenamed({"f_value": "F", "p_value": "PR(>F)"}))
    put("remote_onsite_box", hyp.onsite_box(raw))
    put("country_mean_ci_top10", hyp.mean_ci_top(moments, value=salary),
        order_by=["display_order"])
    vs_rest = hyp.vs_rest(moments, salary).withColumnsRenamed(
        {"n_rest": "n_row", "mean_rest": "mean_ROW", "diff": "diff_country_minus_ROW", **TEST_HEADERS})
    put("country_vs_row_welch", vs_rest, order_by=["p_value_raw", "country"])
    put("tukey_country_pairs", hyp.country_pairs(moments, value=salary)
        .withColumnRenamed("p_adj", "p-adj"), order_by=["group1", "group2"])
    penalty = hyp.penalty_by_country(moments, salary).withColumnsRenamed(
        {"diff": "diff_remote_minus_onsite", **TEST_HEADERS})
    put("remote_penalty_by_country", penalty, order_by=["p_value_raw", "country"])
    put("country_company_size_chisq", hyp.bracket_chisq_by_country(raw)
        .select("country", "chi2", "p_value"), order_by=["p_value", "country"])
    return written


def hypothesis_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole hypothesis study and write all its result tables."""
    out_dir = out_dir or run_folder(spark, "hypothesis_report")
    return _manifest(spark, write_hypothesis_tables(spark, data_dir, out_dir))


def write_interaction_tables(spark: SparkSession, study: inter.Study, out_dir: str) -> list:
    """Cell statistics, coefficients, Wald test and adjusted predictions."""
    written = []

    def put(name, df, **kw):
        path = f"{out_dir}/{name}.csv"
        write_report(df, path, **kw)
        written.append((name, path, df))

    stats = inter.group_cell_stats(study.factor_groups())
    put("interaction_group_stats", stats, order_by=_by_level(), decimals=2)
    model, cells = inter.fit_study(study)
    coef = coefficients(spark, model)
    put("ols_remote_x_experience_coef",
        coef.select("term", "coef", "se", F.col("z_value").alias("t"), F.col("p_value").alias("pval"),
                    "position"),
        order_by=["position"], decimals=6, hidden=("position",))
    put("ols_remote_x_experience_wald",
        wald_interactions(spark, model).withColumnRenamed("p_value", "pval"), decimals=6)
    put("ols_remote_x_experience_fit", spark.createDataFrame(
        [(model.n_obs, model.design.p, model.rank, model.leverage_one_rows)],
        "n_rows long, n_terms int, design_rank int, leverage_one_rows long"))
    put("interaction_adjusted_predictions", inter.adjusted(inter.scenarios(inter.composition(cells), model)),
        order_by=_by_level(), decimals=2)
    return written


def interaction_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the remote-by-experience study and write its tables."""
    out_dir = out_dir or run_folder(spark, "interaction_report")
    study = inter.load_study(spark, data_dir)
    return _manifest(spark, write_interaction_tables(spark, study, out_dir))


def adjusted_salaries(study: inter.Study, out_dir: str) -> DataFrame:
    """Write the tables of the interaction study; return its adjusted salaries unrounded."""
    tables = {name: table for name, _, table in write_interaction_tables(
        study.observations.sparkSession, study, out_dir)}
    return tables["interaction_adjusted_predictions"]


def salary_study_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     min_n: int = 50, top_n: int = 20) -> DataFrame:
    """Prepare the data, then run the distribution, interaction and hypothesis
    reports, writing every table under one output folder.

    Prepared tables, that of the partner feed included, keep all other columns
    of their source.
    """
    out_dir = out_dir or run_folder(spark, "salary_study_run")
    study = inter.study_of(read_survey(spark, data_dir))
    prepared_path = f"{out_dir}/prepared_observations"
    study.observations.write.mode("overwrite").parquet(prepared_path)
    prepared = spark.read.parquet(prepared_path)
    partner_path = f"{out_dir}/prepared_partner_submissions"
    prepare(read_partner(spark, data_dir)).write.mode("overwrite").parquet(partner_path)
    rejected_path = f"{out_dir}/rejected_responses"
    rejected_rows(read_survey(spark, data_dir), ["response_id", "revision"]) \
        .write.mode("overwrite").parquet(rejected_path)
    written = [("prepared_observations", prepared_path, prepared),
               ("prepared_partner_submissions", partner_path, spark.read.parquet(partner_path)),
               ("rejected_responses", rejected_path, spark.read.parquet(rejected_path))]
    report = distribution(prepared, min_n, top_n)
    paths = write_distribution(report, out_dir)
    written += [("remote_distribution_by_country_counts", paths["counts"], report),
                ("remote_distribution_by_country_pct", paths["pct"], report)]
    study = inter.Study(prepared, study.size_levels, study.groups, study.factors)
    written += write_interaction_tables(spark, study, out_dir)
    written += write_hypothesis_tables(spark, data_dir, out_dir)
    return _manifest(spark, written)
