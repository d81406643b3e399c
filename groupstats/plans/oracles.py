"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes one job's result directly from the raw tables,
registered as views under their own names. The tests run them with DuckDB
and compare the rows with the Spark jobs.
"""

from __future__ import annotations

from groupstats.functions.text import MISSING_TOKENS, NUMBER_PATTERN

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _text(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _num(c: str) -> str:
    s = _strip(c)
    return (f"(CASE WHEN {c} IS NOT NULL AND {c} NOT IN ({_TOKENS}) "
            f"AND regexp_full_match({s}, '{NUMBER_PATTERN[1:-1]}') "
            f"AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END)")


def _status(c: str) -> str:
    v = f"round_even({_num(c)}, 0)"
    return (f"(CASE WHEN {v} <= 10 THEN 'On-site' WHEN {v} < 90 THEN 'Hybrid' "
            f"WHEN {v} >= 90 THEN 'Remote' END)")


def _level(c: str) -> str:
    u = f"upper({_strip(_text(c))})"
    return (f"(CASE {u} WHEN 'EN' THEN 'Entry' WHEN 'JR' THEN 'Entry' WHEN 'ENTRY' THEN 'Entry' "
            f"WHEN 'MI' THEN 'Mid' WHEN 'MID' THEN 'Mid' WHEN 'SE' THEN 'Senior' "
            f"WHEN 'SR' THEN 'Senior' WHEN 'SENIOR' THEN 'Senior' WHEN 'EX' THEN 'Executive' "
            f"WHEN 'EXECUTIVE' THEN 'Executive' END)")


def _prepared(table: str, keys: str, salary: str, ratio: str, country: str, exp: str,
              size: str, extra: str = "") -> str:
    return f"""
typed AS (
  SELECT {keys}, {_text(country)} AS country, {_num(salary)} AS salary_in_usd,
         {_status(ratio)} AS remote_status, {_level(exp)} AS experience_level,
         {_text(size)} AS company_size{extra}
  FROM {table}
), kept AS (SELECT * FROM typed WHERE salary_in_usd > 0),
dom AS (SELECT count(company_size) AS n,
               count(*) FILTER (WHERE company_size IN ('S', 'M', 'L')) AS fit FROM kept),
prepared AS (
  SELECT * EXCLUDE (company_size),
         CASE WHEN (SELECT n > 0 AND fit / n > 0.8 FROM dom)
                   AND company_size NOT IN ('S', 'M', 'L') THEN NULL
              ELSE company_size END AS company_size,
         ln(salary_in_usd) AS log_salary
  FROM kept
)"""


PREPARED_SURVEY_CTE = _prepared("survey_responses", "response_id, revision", "salary_in_usd",
                                "remote_ratio", "employee_residence", "experience_level",
                                "company_size", ", work_year")
PREPARED_PARTNER_CTE = _prepared("partner_submissions", "record_ref", "Salary_USD", "remoteRatio",
                                 "company_country", "seniority", "companySize")

RAW_STUDY_CTE = f"""
raw AS (
  SELECT response_id, revision, {_num('salary_in_usd')} AS salary, {_num('remote_ratio')} AS ratio,
         {_text('employee_residence')} AS employee_residence,
         {_text('company_location')} AS company_location, {_text('company_size')} AS company_size,
         work_year
  FROM survey_responses
)"""

OBSERVATION_COLUMNS = ("country, salary_in_usd, remote_status, experience_level, company_size, "
                       "log_salary")

PREPARE_OBSERVATIONS_SQL = f"""WITH {PREPARED_SURVEY_CTE}
SELECT response_id, revision, {OBSERVATION_COLUMNS} FROM prepared"""

PREPARE_PARTNER_SUBMISSIONS_SQL = f"""WITH {PREPARED_PARTNER_CTE}
SELECT record_ref, {OBSERVATION_COLUMNS} FROM prepared"""

COMBINED_OBSERVATIONS_SQL = f"""WITH {PREPARED_SURVEY_CTE}
SELECT 'survey' AS source, response_id AS record_key, {OBSERVATION_COLUMNS} FROM prepared
UNION ALL
SELECT * FROM (WITH {PREPARED_PARTNER_CTE}
  SELECT 'partner' AS source, record_ref AS record_key, {OBSERVATION_COLUMNS} FROM prepared)"""

REJECTED_RESPONSES_SQL = f"""
SELECT response_id, revision, salary_in_usd AS salary_text,
       CASE WHEN salary_in_usd IS NULL OR salary_in_usd IN ({_TOKENS}) THEN 'missing'
            WHEN {_num('salary_in_usd')} IS NULL THEN 'not_a_number'
            ELSE 'not_positive' END AS reason
FROM survey_responses
WHERE NOT coalesce({_num('salary_in_usd')} > 0, false)"""

RAW_STUDY_ROWS_SQL = f"""WITH {RAW_STUDY_CTE}
SELECT response_id, revision, salary, ratio, employee_residence, company_location, company_size
FROM raw"""

DATASET_SHAPE_SQL = "SELECT count(*) AS n_rows, 16 AS n_columns FROM survey_responses"

TOP_RESIDENCES_SQL = f"""WITH {RAW_STUDY_CTE},
c AS (SELECT employee_residence, count(*) AS n FROM raw
      WHERE employee_residence IS NOT NULL GROUP BY 1)
SELECT employee_residence, n,
       CAST(row_number() OVER (ORDER BY n DESC, employee_residence) AS INTEGER) AS rank
FROM c ORDER BY n DESC, employee_residence LIMIT 5"""

DISTINCT_RESIDENCES_SQL = f"""WITH {RAW_STUDY_CTE}
SELECT DISTINCT employee_residence FROM raw WHERE employee_residence IS NOT NULL"""

SAME_COUNTRY_ROWS_SQL = f"""WITH {RAW_STUDY_CTE}
SELECT response_id, revision, employee_residence, salary, ratio FROM raw
WHERE employee_residence = company_location"""

COUNTRY_STATUS_COUNTS_SQL = f"""WITH {PREPARED_SURVEY_CTE}
SELECT country, remote_status, count(*) AS n FROM prepared
WHERE country IS NOT NULL AND remote_status IS NOT NULL GROUP BY 1, 2"""

COUNTRY_STATUS_SHARES_SQL = f"""WITH {PREPARED_SURVEY_CTE},
c AS (SELECT country, remote_status, count(*) AS n FROM prepared
      WHERE country IS NOT NULL AND remote_status IS NOT NULL GROUP BY 1, 2)
SELECT country, remote_status, n, sum(n) OVER (PARTITION BY country) AS total,
       100.0 * n / sum(n) OVER (PARTITION BY country) AS pct_row FROM c"""

SUPPORTED_COUNTRIES_SQL = f"""WITH {PREPARED_SURVEY_CTE},
t AS (SELECT country, count(*) AS total FROM prepared
      WHERE country IS NOT NULL AND remote_status IS NOT NULL GROUP BY 1 HAVING count(*) >= 50)
SELECT country, total, CAST(row_number() OVER (ORDER BY total DESC, country) AS INTEGER) AS rank
FROM t ORDER BY total DESC, country LIMIT 20"""

_DISTRIBUTION_CTE = f"""{PREPARED_SURVEY_CTE},
w AS (SELECT country,
             count(*) FILTER (WHERE remote_status = 'On-site') AS on_site,
             count(*) FILTER (WHERE remote_status = 'Hybrid') AS hybrid,
             count(*) FILTER (WHERE remote_status = 'Remote') AS remote,
             count(*) AS total
      FROM prepared WHERE country IS NOT NULL AND remote_status IS NOT NULL GROUP BY 1),
k AS (SELECT * FROM w WHERE total >= 50 ORDER BY total DESC, country LIMIT 20),
report AS (
  SELECT country, on_site, hybrid, remote, total,
         100.0 * on_site / total AS pct_on_site, 100.0 * hybrid / total AS pct_hybrid,
         100.0 * remote / total AS pct_remote,
         CAST(row_number() OVER (ORDER BY remote DESC, hybrid DESC, on_site DESC, country)
              AS INTEGER) AS row_order
  FROM k)"""

DISTRIBUTION_REPORT_SQL = f"WITH {_DISTRIBUTION_CTE}\nSELECT * FROM report"

REMOTE_SHARE_STACK_SQL = f"""WITH {_DISTRIBUTION_CTE}
SELECT country, 'On-site' AS remote_status, pct_on_site AS pct, 0.0 AS start,
       pct_on_site AS stop FROM report
UNION ALL
SELECT country, 'Hybrid', pct_hybrid, pct_on_site, pct_on_site + pct_hybrid FROM report
UNION ALL
SELECT country, 'Remote', pct_remote, pct_on_site + pct_hybrid,
       pct_on_site + pct_hybrid + pct_remote FROM report"""

YEARLY_REMOTE_SHARES_SQL = f"""WITH {PREPARED_SURVEY_CTE},
r AS (SELECT * FROM prepared WHERE work_year IS NOT NULL AND remote_status IS NOT NULL),
y AS (SELECT work_year, count(*) AS total FROM r GROUP BY 1),
s AS (SELECT * FROM (VALUES ('On-site'), ('Hybrid'), ('Remote')) v(remote_status)),
c AS (SELECT work_year, remote_status, count(*) AS n FROM r GROUP BY 1, 2)
SELECT y.work_year, s.remote_status, coalesce(c.n, 0) AS n, y.total,
       100.0 * coalesce(c.n, 0) / y.total AS pct
FROM y CROSS JOIN s LEFT JOIN c ON c.work_year = y.work_year AND c.remote_status = s.remote_status"""

REMOTE_STATUS_RECODE_SQL = f"""
SELECT remote_ratio AS raw_value, count(*) AS n_rows, {_status('remote_ratio')} AS status
FROM survey_responses WHERE remote_ratio IS NOT NULL GROUP BY remote_ratio"""

SIZE_DOMAIN_CHECK_SQL = f"""WITH {PREPARED_SURVEY_CTE}
SELECT 'survey_responses' AS source_table, count(company_size) AS n_sizes,
       count(*) FILTER (WHERE company_size IN ('S', 'M', 'L')) AS n_fit,
       n_fit / nullif(n_sizes, 0) AS share_fit, coalesce(share_fit > 0.8, false) AS domain_applied
FROM kept
UNION ALL
SELECT * FROM (WITH {PREPARED_PARTNER_CTE}
  SELECT 'partner_submissions', count(company_size),
         count(*) FILTER (WHERE company_size IN ('S', 'M', 'L')) AS n_fit,
         n_fit / nullif(count(company_size), 0) AS share_fit,
         coalesce(share_fit > 0.8, false)
  FROM kept)"""

COUNTRY_SALARY_MOMENTS_SQL = f"""WITH {PREPARED_SURVEY_CTE}
SELECT country, count(*) AS n, avg(salary_in_usd) AS mean_salary,
       stddev_samp(salary_in_usd) AS sd_salary, avg(log_salary) AS mean_log,
       stddev_samp(log_salary) AS sd_log
FROM prepared WHERE country IS NOT NULL GROUP BY country"""

SELECT_COHORT_SQL = f"""WITH {PREPARED_SURVEY_CTE}
SELECT response_id, country, remote_status, salary_in_usd FROM prepared
WHERE experience_level = 'Senior' AND remote_status IN ('Remote', 'Hybrid')
  AND country IN ('US', 'GB', 'DE')"""

COMPOSITION_WEIGHTS_SQL = f"""WITH {PREPARED_SURVEY_CTE},
f AS (SELECT * FROM prepared WHERE remote_status IS NOT NULL AND experience_level IS NOT NULL
      AND country IS NOT NULL AND company_size IS NOT NULL),
c AS (SELECT country, company_size, count(*) AS n FROM f GROUP BY 1, 2)
SELECT country, company_size, n, n / sum(n) OVER () AS w FROM c"""

CELL_MEAN_PIVOT_SQL = f"""WITH {PREPARED_SURVEY_CTE}
SELECT experience_level,
       avg(salary_in_usd) FILTER (WHERE remote_status = 'On-site') AS on_site,
       avg(salary_in_usd) FILTER (WHERE remote_status = 'Hybrid') AS hybrid,
       avg(salary_in_usd) FILTER (WHERE remote_status = 'Remote') AS remote
FROM prepared WHERE experience_level IS NOT NULL AND remote_status IS NOT NULL
GROUP BY experience_level"""

STREAM_CELL_MOMENTS_SQL = f"""WITH {PREPARED_SURVEY_CTE}
SELECT experience_level, remote_status, count(*) AS n, avg(salary_in_usd) AS mean_salary,
       stddev_samp(salary_in_usd) AS std_salary
FROM prepared WHERE experience_level IS NOT NULL AND remote_status IS NOT NULL GROUP BY 1, 2"""

FDR_ADJUST_FAMILIES_SQL = """
WITH t AS (SELECT DISTINCT family_id, test_label, p_value FROM pvalue_families),
v AS (SELECT *, p_value IS NOT NULL AND NOT isnan(p_value) AND p_value BETWEEN 0 AND 1 AS ok
      FROM t),
r AS (SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (PARTITION BY family_id) AS k,
             row_number() OVER (PARTITION BY family_id ORDER BY CASE WHEN ok THEN 0 ELSE 1 END,
                                p_value) AS j
      FROM v),
q AS (SELECT *, CASE WHEN ok THEN p_value * k / j END AS q FROM r),
a AS (SELECT *, min(q) OVER (PARTITION BY family_id ORDER BY j DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS adj FROM q)
SELECT family_id, test_label, p_value,
       CASE WHEN ok THEN least(adj, 1.0) END AS p_adj,
       CASE WHEN ok THEN least(adj, 1.0) <= 0.05 END AS reject
FROM a"""

_POSITIONS_CTE = f"""{RAW_STUDY_CTE},
vc AS (SELECT salary, count(*) AS c FROM raw WHERE salary IS NOT NULL GROUP BY 1),
pos AS (SELECT salary, c, sum(c) OVER (ORDER BY salary) - c AS before,
               sum(c) OVER () AS n FROM vc)"""

SALARY_PCT_RANK_SQL = f"""WITH {_POSITIONS_CTE}
SELECT r.response_id, r.revision, r.salary, (p.before + (p.c + 1) / 2.0) / p.n AS pct_rank
FROM raw r LEFT JOIN pos p ON r.salary = p.salary"""

SALARY_RANK_BRACKETS_SQL = f"""WITH {_POSITIONS_CTE}
SELECT r.response_id, r.revision, r.salary,
       CASE WHEN p.c IS NULL THEN NULL
            WHEN 3 * (2 * p.before + p.c + 1) <= 2 * p.n THEN 'Low'
            WHEN 3 * (2 * p.before + p.c + 1) <= 4 * p.n THEN 'Medium'
            ELSE 'High' END AS salary_bracket
FROM raw r LEFT JOIN pos p ON r.salary = p.salary"""

_BRACKETS_CTE = f"""{_POSITIONS_CTE},
e AS (SELECT quantile_cont(salary, 0.0) AS e0, quantile_cont(salary, 1 / 3) AS e1,
             quantile_cont(salary, 2 / 3) AS e2, quantile_cont(salary, 1.0) AS e3
      FROM raw WHERE salary IS NOT NULL),
br AS (
  SELECT r.*, CASE WHEN r.salary IS NULL THEN NULL
    WHEN (SELECT e0 < e1 AND e1 < e2 AND e2 < e3 FROM e) THEN
      CASE WHEN r.salary <= (SELECT e1 FROM e) THEN 'Low'
           WHEN r.salary <= (SELECT e2 FROM e) THEN 'Medium' ELSE 'High' END
    WHEN 3 * (2 * p.before + p.c + 1) <= 2 * p.n THEN 'Low'
    WHEN 3 * (2 * p.before + p.c + 1) <= 4 * p.n THEN 'Medium'
    ELSE 'High' END AS salary_bracket
  FROM raw r LEFT JOIN pos p ON r.salary = p.salary)"""

SALARY_BRACKETS_SQL = f"""WITH {_BRACKETS_CTE}
SELECT response_id, revision, salary, salary_bracket FROM br"""

BRACKET_SIZE_CROSSTAB_SQL = f"""WITH {_BRACKETS_CTE},
o AS (SELECT salary_bracket, company_size, count(*) AS n FROM br
      WHERE salary_bracket IS NOT NULL AND company_size IS NOT NULL GROUP BY 1, 2),
rl AS (SELECT DISTINCT salary_bracket FROM o), cl AS (SELECT DISTINCT company_size FROM o)
SELECT rl.salary_bracket, cl.company_size, coalesce(o.n, 0) AS n
FROM rl CROSS JOIN cl LEFT JOIN o ON o.salary_bracket = rl.salary_bracket
                                  AND o.company_size = cl.company_size"""

COUNTRY_MEAN_CI_TOP10_SQL = f"""WITH {RAW_STUDY_CTE},
g AS (SELECT employee_residence, count(*) AS n, count(salary) AS nv, avg(salary) AS mean_salary,
             stddev_samp(salary) AS sd FROM raw WHERE employee_residence IS NOT NULL GROUP BY 1),
t AS (SELECT * FROM g ORDER BY n DESC, employee_residence LIMIT 10)
SELECT employee_residence, n, mean_salary, CASE WHEN nv >= 2 THEN sd END AS sd_salary,
       1.96 * (CASE WHEN nv >= 2 THEN sd END) / sqrt(n) AS half_width,
       CAST(row_number() OVER (ORDER BY mean_salary DESC NULLS LAST, employee_residence)
            AS INTEGER) AS display_order
FROM t"""

REMOTE_ONSITE_BOX_SQL = f"""WITH {RAW_STUDY_CTE},
r AS (SELECT CASE WHEN ratio = 100 THEN 'Remote (100%)' ELSE 'On-site (0%)' END AS arm, salary
      FROM raw WHERE employee_residence = company_location AND ratio IN (0, 100)
        AND salary IS NOT NULL),
q AS (SELECT arm, count(*) AS n, avg(salary) AS mean, quantile_cont(salary, 0.25) AS q1,
             quantile_cont(salary, 0.5) AS median, quantile_cont(salary, 0.75) AS q3
      FROM r GROUP BY arm),
w AS (SELECT q.arm, least(min(r.salary) FILTER (WHERE r.salary >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1) AS wl,
             greatest(max(r.salary) FILTER (WHERE r.salary <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3) AS wh
      FROM q JOIN r ON r.arm = q.arm GROUP BY q.arm, q.q1, q.q3),
o AS (SELECT w.arm, count(*) FILTER (WHERE r.salary < w.wl OR r.salary > w.wh) AS n_outliers
      FROM w JOIN r ON r.arm = w.arm GROUP BY w.arm),
arms AS (SELECT * FROM (VALUES ('On-site (0%)'), ('Remote (100%)')) v(arm))
SELECT arms.arm, coalesce(q.n, 0) AS n, q.mean, q.q1, q.median, q.q3, w.wl AS whisker_low,
       w.wh AS whisker_high, coalesce(o.n_outliers, 0) AS n_outliers
FROM arms LEFT JOIN q ON q.arm = arms.arm LEFT JOIN w ON w.arm = arms.arm
LEFT JOIN o ON o.arm = arms.arm"""

LATEST_RESPONSES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY revision DESC) AS rn
  FROM survey_responses) WHERE rn = 1"""

PARTNER_LATEST_RECORDS_SQL = "SELECT DISTINCT * FROM partner_submissions"

CURRENCY_CONVERSION_AUDIT_SQL = f"""
WITH rates AS (
  SELECT DISTINCT response_id, revision, {_text('salary_currency')} AS salary_currency, work_year,
         {_num('salary')} / {_num('salary_in_usd')} AS rate
  FROM survey_responses
  WHERE {_num('salary')} > 0 AND {_num('salary_in_usd')} > 0
    AND {_text('salary_currency')} IS NOT NULL AND work_year IS NOT NULL
), usual AS (
  SELECT salary_currency, work_year, quantile_cont(rate, 0.5) AS usual_rate FROM rates GROUP BY ALL
)
SELECT response_id, revision, salary_currency, work_year, rate, usual_rate, rate / usual_rate AS rate_ratio
FROM rates JOIN usual USING (salary_currency, work_year)"""

# Characters that Unicode counts as white space.
_WHITE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

JOB_TITLE_SALARIES_SQL = f"""
WITH current AS ({LATEST_RESPONSES_SQL}),
titled AS (
  SELECT lower(trim(regexp_replace({_text('job_title')}, '{_WHITE}', ' ', 'g'))) AS job_title,
         {_num('salary_in_usd')} AS usd, {_status('remote_ratio')} AS status
  FROM current)
SELECT job_title, count(*) AS n, quantile_cont(usd, 0.25) AS q1, quantile_cont(usd, 0.5) AS median,
       quantile_cont(usd, 0.75) AS q3,
       count(*) FILTER (WHERE status = 'Remote') / nullif(count(status), 0) AS share_remote
FROM titled WHERE usd > 0 AND job_title != '' GROUP BY job_title"""

REMOTE_GAP_DECOMPOSITION_SQL = f"""
WITH {PREPARED_SURVEY_CTE},
cells AS (
  SELECT experience_level, country, company_size,
         count(*) FILTER (WHERE remote_status = 'Remote') AS nr,
         count(*) FILTER (WHERE remote_status = 'On-site') AS no,
         avg(log_salary) FILTER (WHERE remote_status = 'Remote') AS mr,
         avg(log_salary) FILTER (WHERE remote_status = 'On-site') AS mo
  FROM prepared
  WHERE remote_status IN ('Remote', 'On-site') AND country IS NOT NULL
    AND experience_level IS NOT NULL AND company_size IS NOT NULL
  GROUP BY ALL
), matched AS (
  SELECT *, nr / sum(nr) OVER (PARTITION BY experience_level) AS pr,
         no / sum(no) OVER (PARTITION BY experience_level) AS po
  FROM cells WHERE nr > 0 AND no > 0
), totals AS (
  SELECT experience_level, sum(nr + no) AS n_all FROM cells GROUP BY ALL
), parts AS (
  SELECT experience_level, sum(nr) AS nr, sum(no) AS no, sum(pr * mr) - sum(po * mo) AS gap,
         sum((pr - po) * (mr + mo) / 2) AS mix_effect, sum((mr - mo) * (pr + po) / 2) AS within_effect
  FROM matched GROUP BY ALL
)
SELECT experience_level, coalesce(nr, 0)::BIGINT AS n_remote, coalesce(no, 0)::BIGINT AS n_onsite,
       (n_all - coalesce(nr + no, 0))::BIGINT AS n_unmatched, gap, mix_effect, within_effect
FROM totals LEFT JOIN parts USING (experience_level)"""

_SURVEY_COLUMNS = [("response_id", False), ("revision", False), ("submitted_at", False),
                   ("ingested_at", False), ("work_year", False), ("experience_level", True),
                   ("employment_type", True), ("job_title", True), ("salary", True),
                   ("salary_currency", True), ("salary_in_usd", True),
                   ("employee_residence", True), ("remote_ratio", True),
                   ("company_location", True), ("company_size", True), ("respondent_note", True)]

COLUMN_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (f"count(*) FILTER (WHERE {c} IN ({_TOKENS}))" if text else "CAST(0 AS BIGINT)")
    + " AS n_token FROM survey_responses"
    for c, text in _SURVEY_COLUMNS)

DAILY_SUBMISSIONS_LATE_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT ON (response_id, revision) response_id, revision, submitted_at,
                  ingested_at FROM survey_responses),
k AS (SELECT CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS submit_day,
             ingested_at > submitted_at + INTERVAL 30 DAY AS late FROM d)
SELECT submit_day, count(*) FILTER (WHERE NOT late) AS n_on_time,
       count(*) FILTER (WHERE late) AS n_late, count(*) AS n_total
FROM k GROUP BY submit_day"""

ORACLE_SQL = {
    "prepare_observations": PREPARE_OBSERVATIONS_SQL,
    "stream_prepare_observations": PREPARE_OBSERVATIONS_SQL,
    "prepare_partner_submissions": PREPARE_PARTNER_SUBMISSIONS_SQL,
    "combined_observations": COMBINED_OBSERVATIONS_SQL,
    "rejected_responses": REJECTED_RESPONSES_SQL,
    "raw_study_rows": RAW_STUDY_ROWS_SQL,
    "dataset_shape": DATASET_SHAPE_SQL,
    "top_residences": TOP_RESIDENCES_SQL,
    "distinct_residences": DISTINCT_RESIDENCES_SQL,
    "same_country_rows": SAME_COUNTRY_ROWS_SQL,
    "country_status_counts": COUNTRY_STATUS_COUNTS_SQL,
    "stream_remote_distribution": COUNTRY_STATUS_COUNTS_SQL,
    "country_status_shares": COUNTRY_STATUS_SHARES_SQL,
    "supported_countries": SUPPORTED_COUNTRIES_SQL,
    "distribution_report": DISTRIBUTION_REPORT_SQL,
    "remote_share_stack": REMOTE_SHARE_STACK_SQL,
    "yearly_remote_shares": YEARLY_REMOTE_SHARES_SQL,
    "remote_status_recode": REMOTE_STATUS_RECODE_SQL,
    "size_domain_check": SIZE_DOMAIN_CHECK_SQL,
    "country_salary_moments": COUNTRY_SALARY_MOMENTS_SQL,
    "select_cohort": SELECT_COHORT_SQL,
    "composition_weights": COMPOSITION_WEIGHTS_SQL,
    "cell_mean_pivot": CELL_MEAN_PIVOT_SQL,
    "stream_cell_moments": STREAM_CELL_MOMENTS_SQL,
    "fdr_adjust_families": FDR_ADJUST_FAMILIES_SQL,
    "salary_pct_rank": SALARY_PCT_RANK_SQL,
    "salary_rank_brackets": SALARY_RANK_BRACKETS_SQL,
    "salary_brackets": SALARY_BRACKETS_SQL,
    "bracket_size_crosstab": BRACKET_SIZE_CROSSTAB_SQL,
    "country_mean_ci_top10": COUNTRY_MEAN_CI_TOP10_SQL,
    "remote_onsite_box": REMOTE_ONSITE_BOX_SQL,
    "latest_responses": LATEST_RESPONSES_SQL,
    "partner_latest_records": PARTNER_LATEST_RECORDS_SQL,
    "currency_conversion_audit": CURRENCY_CONVERSION_AUDIT_SQL,
    "job_title_salaries": JOB_TITLE_SALARIES_SQL,
    "remote_gap_decomposition": REMOTE_GAP_DECOMPOSITION_SQL,
    "column_missing_profile": COLUMN_MISSING_PROFILE_SQL,
    "daily_submissions_late_split": DAILY_SUBMISSIONS_LATE_SPLIT_SQL,
}
