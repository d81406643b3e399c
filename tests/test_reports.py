"""Whole-study reports write the same tables the single jobs return."""

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from groupstats.plans import distribution, hypothesis, prepare, reports


def read_csv(spark, path):
    return spark.read.option("header", "true").option("multiLine", "true").csv(path)


def as_float(x):
    return float("nan") if x in (None, "") else float(x)


@pytest.fixture(scope="module")
def hypothesis_run(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="hyp-report-")
    manifest = {r["table"]: r for r in reports.hypothesis_report(spark, folder, out).collect()}
    return folder, out, manifest


def test_manifest_counts_match_written_files(spark, hypothesis_run):
    _, out, manifest = hypothesis_run
    assert {"raw_study_rows", "country_vs_row_welch", "tukey_country_pairs", "anova_table",
            "remote_onsite_box", "remote_penalty_by_country"} <= set(manifest)
    for name, row in manifest.items():
        reader = spark.read.parquet if not row["path"].endswith(".csv") else (
            lambda p: read_csv(spark, p))
        assert reader(row["path"]).count() == row["n_rows"], name


def test_report_tables_equal_single_jobs(spark, hypothesis_run):
    folder, out, manifest = hypothesis_run
    written = {r["country"]: r for r in read_csv(spark, manifest["country_vs_row_welch"]["path"]).collect()}
    single = {r["country"]: r for r in hypothesis.country_vs_rest_welch(spark, folder).collect()}
    assert set(written) == set(single)
    for country, r in single.items():
        for col in ("p_value_raw", "t_stat", "p_value_fdr_bh"):
            a, b = as_float(written[country][col]), r[col]
            assert (math.isnan(a) and b is None) or a == pytest.approx(b, rel=1e-12), (country, col)
    pairs = read_csv(spark, manifest["tukey_country_pairs"]["path"])
    assert pairs.count() == hypothesis.tukey_country_pairs(spark, folder).count()
    anova = {r["term"]: r for r in read_csv(spark, manifest["anova_table"]["path"]).collect()}
    single = {r["term"]: r for r in hypothesis.residence_anova(spark, folder).collect()}
    for term, r in single.items():
        assert as_float(anova[term]["sum_sq"]) == pytest.approx(r["sum_sq"], rel=1e-12)
    box = {r["arm"]: r for r in read_csv(spark, manifest["remote_onsite_box"]["path"]).collect()}
    for r in hypothesis.remote_onsite_box(spark, folder).collect():
        assert int(box[r["arm"]]["n"]) == r["n"]
        if r["median"] is not None:
            assert as_float(box[r["arm"]]["median"]) == pytest.approx(r["median"], rel=1e-12)


def test_roles_bind_to_the_columns_of_the_file(spark, data_root, tmp_path):
    survey = spark.read.parquet(f"{data_root}/sf0.001/survey_responses.parquet")
    expected = prepare.prepare(survey).count()
    renamed = str(tmp_path / "renamed")
    survey.withColumnRenamed("salary_in_usd", "salaryUSD").write.parquet(f"{renamed}/survey_responses.parquet")
    assert prepare.prepare_observations(spark, renamed).count() == expected
    lacking = str(tmp_path / "lacking")
    survey.drop("remote_ratio").write.parquet(f"{lacking}/survey_responses.parquet")
    with pytest.raises(ValueError, match="remote_ratio"):
        prepare.prepare_observations(spark, lacking)


def test_brackets_come_from_rows_without_a_residence_too(spark):
    rows = [(i, float(i), "AA", "S" if i % 2 else "L") for i in range(1, 61)]
    rows += [(100 + i, 1000.0 + i, None, "S") for i in range(120)]
    raw = spark.createDataFrame(rows, "response_id long, salary double, employee_residence string, company_size string")
    # Every salary of AA is in the lowest third of all rows, so there is nothing to test.
    assert hypothesis.bracket_chisq_by_country(raw).count() == 0
    assert hypothesis.bracket_chisq_by_country(raw.where("employee_residence = 'AA'")).count() == 1


def test_report_headers_hold_no_sort_columns(spark, data_root, tmp_path):
    report = distribution.distribution_report(spark, f"{data_root}/sf0.01")
    paths = distribution.write_distribution(report, str(tmp_path))
    for path in paths.values():
        table = read_csv(spark, path)
        assert table.columns == ["country", "On-site", "Hybrid", "Remote"]
        assert [r.country for r in table.collect()] == [r.country for r in report.orderBy("row_order").collect()]


def test_tests_read_off_moments_equal_those_of_the_rows(spark, data_root):
    from groupstats.operators.moments import Merged
    from groupstats.plans import hypothesis as hyp
    from conftest import assert_same_rows, spark_rows

    raw = hyp._raw(spark, f"{data_root}/sf0.01").cache()
    moments = hyp.salary_moments(raw).cache()
    salary = Merged.of(moments)
    for job in (hyp.vs_rest, hyp.mean_ci_top, hyp.country_pairs, hyp.penalty_by_country):
        assert_same_rows(spark_rows(job(moments, value=salary)), spark_rows(job(raw)), rel=1e-6, abs_tol=1e-6)
    welch = lambda rows, value: hyp.two_arm_welch(rows, value, F.col("ratio") == 100, F.col("ratio") == 0, "a", "b")
    assert_same_rows(spark_rows(welch(moments.where("same_country"), salary)), spark_rows(welch(hyp.same_country(raw), "salary")))


def test_equal_salaries_have_no_variance_in_merged_moments(spark):
    from groupstats.operators.moments import Merged, moment_aggs, moment_table

    rows = spark.createDataFrame([("a", 0.1)] * 3 + [("b", 0.1)] * 4 + [("c", None), ("d", float("nan"))], "g string, v double")
    row = moment_table(rows, ["g"], "v").agg(*moment_aggs(Merged(7e4))).first()
    assert tuple(row) == (7, 0.1, 0.0)
