"""Text cleaning: numbers, remote bands, seniority codes, roles and sizes."""

import pytest
from pyspark.sql import functions as F

from groupstats.functions.text import decode_experience, experience_level, parse_number, remote_status, title_case
from groupstats.operators.roles import bind_roles
from groupstats.plans.prepare import prepare, rejected_rows


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x string")


def test_parse_number(spark):
    kept = ["50000", "1e5", "95.0e3", "1.2345e+05", "120000.0", " 100", "-5"]
    dropped = ["abc", "1,000", "12d", "NaN", "inf", "", None, "N/A", "1e999"]
    out = [r[0] for r in one_col(spark, kept + dropped).select(parse_number(F.col("x"))).collect()]
    assert out[:len(kept)] == [50000.0, 1e5, 95000.0, 123450.0, 120000.0, 100.0, -5.0]
    assert out[len(kept):] == [None] * len(dropped)


def test_remote_status_bands(spark):
    cases = {"-5": "On-site", "0": "On-site", "10": "On-site", "10.5": "On-site",
             "10.6": "Hybrid", "50": "Hybrid", "89.4": "Hybrid", "89.5": "Remote", "90": "Remote",
             "100": "Remote", " 100": "Remote", "250": "Remote", "100.0": "Remote",
             "abc": None, "NaN": None, "inf": None, "50%": None, "": None}
    df = one_col(spark, list(cases))
    out = {r[0]: r[1] for r in df.select("x", remote_status(F.col("x"))).collect()}
    assert out == cases


def test_experience_decoding(spark):
    cases = {" en ": ("Entry", "Entry"), "jr": ("Entry", "Entry"), "MI": ("Mid", "Mid"),
             "Sr": ("Senior", "Senior"), "SENIOR": ("Senior", "Senior"), "ex\t": ("Executive", "Executive"),
             "lead": ("Lead", None), "mid-level": ("Mid-Level", None), "Junior": ("Junior", None),
             "NULL": (None, None), "": (None, None)}
    df = one_col(spark, list(cases))
    out = {r[0]: (r[1], r[2]) for r in df.select("x", decode_experience(F.col("x")),
                                                   experience_level(F.col("x"))).collect()}
    assert out == cases


def test_title_case_like_python(spark):
    words = ["mid-level", "o'neil data", "3d artist", "ÉCOLE", "x"]
    out = [r[0] for r in one_col(spark, words).select(title_case(F.col("x"))).collect()]
    assert out == [w.title() for w in words]


def test_role_binding():
    names = {b.role: b.source_column for b in bind_roles(["Salary_USD", "remoteRatio", "company_country", "seniority"])}
    assert names == {"salary_in_usd": "Salary_USD", "remote_ratio": "remoteRatio",
                     "country": "company_country", "experience_level": "seniority", "company_size": None}
    both = {b.role: b.source_column for b in bind_roles(["salary", "salary_in_usd", "remote", "company_location", "experienceLevel"])}
    assert both["salary_in_usd"] == "salary_in_usd"
    with pytest.raises(ValueError, match="country"):
        bind_roles(["salary_in_usd", "remote_ratio", "country", "experience_level"])


def raw_frame(spark, sizes):
    rows = [(i, "1000", "0", "US", "SE", s) for i, s in enumerate(sizes)]
    return spark.createDataFrame(rows, "response_id long, salary_in_usd string, remote_ratio string, "
                                       "employee_residence string, experience_level string, company_size string")


def test_size_domain_threshold(spark):
    exactly = prepare(raw_frame(spark, ["S", "M", "L", "M", "XL", None]), passthrough=["response_id"])
    assert "XL" in [r[0] for r in exactly.select("company_size").collect()]
    above = prepare(raw_frame(spark, ["S", "M", "L", "M", "S", "XL"]), passthrough=["response_id"])
    assert "XL" not in [r[0] for r in above.select("company_size").collect()]


def test_rejected_and_kept_partition_the_rows(spark):
    salaries = ["50000", "0", "-5", "abc", "1,000", "12d", "NaN", None, "", "1e5"]
    rows = [(i, s, "0", "US", "SE", "M") for i, s in enumerate(salaries)]
    df = spark.createDataFrame(rows, "response_id long, salary_in_usd string, remote_ratio string, "
                                     "employee_residence string, experience_level string, company_size string")
    kept = {r[0] for r in prepare(df, passthrough=["response_id"]).select("response_id").collect()}
    rejected = {r["response_id"]: r["reason"] for r in rejected_rows(df, ["response_id"]).collect()}
    assert kept == {0, 9}
    assert rejected == {1: "not_positive", 2: "not_positive", 3: "not_a_number", 4: "not_a_number",
                        5: "not_a_number", 6: "missing", 7: "missing", 8: "missing"}


def test_source_columns_called_like_prepared_ones_are_kept(spark):
    raw = spark.createDataFrame([("US", "here", "mine", "100", "0", "EN", "1")],
                                "employee_residence string, country string, source_country string, "
                                "salary_in_usd string, remote_ratio string, experience_level string, Log_Salary string")
    row = prepare(raw).first()
    assert (row.country, row.source_source_country, row.source_country) == ("US", "here", "mine")
    assert row.source_Log_Salary == "1" and row.log_salary > 4
