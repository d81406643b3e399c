"""Every job that has reference SQL returns the same rows as DuckDB."""

import pytest

from conftest import assert_same_rows, duck, spark_rows, sql_rows
from groupstats.plans import cohorts, distribution, hypothesis, interaction, prepare
from groupstats.plans.oracles import ORACLE_SQL
from groupstats.streaming import aggregates, arrivals, prepare_stream

JOBS = {
    "prepare_observations": prepare.prepare_observations,
    "stream_prepare_observations": prepare_stream.stream_prepare_observations,
    "prepare_partner_submissions": prepare.prepare_partner_submissions,
    "combined_observations": prepare.combined_observations,
    "rejected_responses": prepare.rejected_responses,
    "raw_study_rows": prepare.raw_study_rows,
    "dataset_shape": hypothesis.dataset_shape,
    "top_residences": hypothesis.top_residences,
    "distinct_residences": hypothesis.distinct_residences,
    "same_country_rows": hypothesis.same_country_rows,
    "country_status_counts": distribution.country_status_counts,
    "stream_remote_distribution": aggregates.stream_remote_distribution,
    "country_status_shares": distribution.country_status_shares,
    "supported_countries": distribution.supported_countries,
    "distribution_report": distribution.distribution_report,
    "remote_share_stack": distribution.remote_share_stack,
    "yearly_remote_shares": distribution.yearly_remote_shares,
    "remote_status_recode": prepare.remote_status_recode,
    "size_domain_check": prepare.size_domain_check,
    "country_salary_moments": cohorts.country_salary_moments,
    "select_cohort": cohorts.select_cohort,
    "composition_weights": interaction.composition_weights,
    "cell_mean_pivot": interaction.cell_mean_pivot,
    "stream_cell_moments": aggregates.stream_cell_moments,
    "fdr_adjust_families": cohorts.fdr_adjust_families,
    "salary_pct_rank": hypothesis.salary_pct_rank,
    "salary_rank_brackets": hypothesis.salary_rank_brackets,
    "salary_brackets": hypothesis.salary_brackets,
    "bracket_size_crosstab": hypothesis.bracket_size_crosstab,
    "country_mean_ci_top10": hypothesis.country_mean_ci_top10,
    "remote_onsite_box": hypothesis.remote_onsite_box,
    "latest_responses": arrivals.latest_responses,
    "partner_latest_records": arrivals.partner_latest_records,
    "currency_conversion_audit": cohorts.currency_conversion_audit,
    "job_title_salaries": cohorts.job_title_salaries,
    "remote_gap_decomposition": interaction.remote_gap_decomposition,
    "column_missing_profile": prepare.column_missing_profile,
    "daily_submissions_late_split": arrivals.daily_submissions_late_split,
}


def test_every_sql_has_a_job():
    assert set(ORACLE_SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    actual = spark_rows(JOBS[name](spark, path))
    expected = sql_rows(duck(path), ORACLE_SQL[name])
    assert_same_rows(actual, expected)
