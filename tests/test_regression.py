"""The cell-moment fit equals a row-level least-squares fit with HC3."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from groupstats.operators.regression import Design, cell_moments, fit_cells, fit_cells_by

STATUS = ["On-site", "Hybrid", "Remote"]
LEVELS = ["Entry", "Mid", "Senior", "Executive"]


def make_rows(rng, n, countries, sizes, drop_cell=None):
    rows = []
    for i in range(n):
        s, e = rng.choice(STATUS), rng.choice(LEVELS)
        if drop_cell and (e, s) == drop_cell:
            continue
        c, z = rng.choice(countries), rng.choice(sizes)
        y = 11 + 0.1 * STATUS.index(s) + 0.3 * LEVELS.index(e) + 0.05 * countries.index(c) + rng.normal(0, 0.4)
        rows.append((str(s), str(e), str(c), str(z), float(y)))
    return rows


def numpy_fit(rows, design):
    names = design.names
    index = {n: i for i, n in enumerate(names)}
    X = np.zeros((len(rows), len(names)))
    for r, (s, e, c, z, _) in enumerate(rows):
        X[r, 0] = 1
        for col, lv in (("remote_status", s), ("experience_level", e), ("country", c), ("company_size", z)):
            key = f"C({col})[T.{lv}]"
            if key in index:
                X[r, index[key]] = 1
        key = f"C(remote_status)[T.{s}]:C(experience_level)[T.{e}]"
        if key in index:
            X[r, index[key]] = 1
    y = np.array([r[4] for r in rows])
    B = np.linalg.pinv(X.T @ X, rcond=1e-12, hermitian=True)
    beta = B @ X.T @ y
    h = np.einsum("ij,jk,ik->i", X, B, X)
    e = y - X @ beta
    w = np.where(np.abs(1 - h) < 1e-10, 0.0, e ** 2 / (1 - h) ** 2)
    V = B @ (X.T * w) @ X @ B
    return beta, V


@pytest.mark.parametrize("own", [None, "country"])
@pytest.mark.parametrize("drop_cell", [None, ("Executive", "Hybrid")])
def test_cell_fit_matches_row_fit(spark, drop_cell, own):
    rng = np.random.default_rng(11)
    countries, sizes = ["AA", "BB", "CC", "DD"], ["S", "M", "L"]
    rows = make_rows(rng, 1500, countries, sizes, drop_cell)
    rows.append(("Remote", "Senior", "EE", "M", 11.5))  # a one-row country: leverage 1
    countries = countries + ["EE"]
    df = spark.createDataFrame(rows, "remote_status string, experience_level string, "
                                     "country string, company_size string, log_salary double")
    design = Design([("remote_status", STATUS), ("experience_level", LEVELS),
                     ("country", sorted(countries)), ("company_size", sizes)], own=own)
    model = fit_cells(cell_moments(df, design.keys(), "log_salary"), design)
    beta, V = numpy_fit(rows, design)
    assert model.coef == pytest.approx(beta, abs=1e-9)
    assert np.sqrt(np.diag(model.cov)) == pytest.approx(np.sqrt(np.clip(np.diag(V), 0, None)), abs=1e-9)
    assert model.leverage_one_rows == 1
    if drop_cell:
        assert model.rank < design.p
    else:
        assert model.rank == design.p


def test_strata_fit_together_match_separate_fits(spark):
    rng = np.random.default_rng(5)
    sizes = ["S", "M", "L"]
    plan = {2020: (["AA", "BB"], None), 2021: (["BB", "CC", "DD"], ("Executive", "Hybrid")),
            2022: (["AA", "CC"], None)}
    rows, designs = [], {}
    for year, (countries, drop) in plan.items():
        part = make_rows(rng, 600, countries, sizes, drop)
        rows += [(year,) + r for r in part]
        designs[year] = Design([("remote_status", STATUS), ("experience_level", LEVELS),
                                ("country", countries), ("company_size", sizes)], own="country")
    df = spark.createDataFrame(rows, "work_year int, remote_status string, experience_level string, "
                                     "country string, company_size string, log_salary double")
    keys = ["remote_status", "experience_level", "country", "company_size"]
    cells = cell_moments(df, keys, "log_salary", by=["work_year"])
    together = fit_cells_by(cells, designs, "work_year")
    assert sorted(together) == sorted(plan)
    for year, design in designs.items():
        alone = fit_cells(cells.where(f"work_year = {year}").drop("work_year"), design)
        beta, V = numpy_fit([r[1:] for r in rows if r[0] == year], design)
        assert together[year].coef == pytest.approx(alone.coef, abs=1e-12)
        assert together[year].coef == pytest.approx(beta, abs=1e-9)
        assert together[year].cov == pytest.approx(alone.cov, abs=1e-12)
        assert together[year].rank == alone.rank
        assert together[year].n_obs == sum(1 for r in rows if r[0] == year)


def test_country_remote_penalty_matches_row_fits(spark):
    import math

    from groupstats.plans.interaction import Study, country_remote_penalty

    rng = np.random.default_rng(9)
    sizes = ["S", "M", "L"]
    rows = []
    for country, n in (("AA", 400), ("BB", 250), ("CC", 60)):
        for r in make_rows(rng, n, [country], sizes, drop_cell=("Entry", "Hybrid")):
            if country == "BB" and r[1] == "Executive":
                continue
            rows.append(r)
    rows += [("On-site", "Mid", "DD", "S", 11.0), ("Hybrid", "Mid", "DD", "M", 11.2)]
    df = spark.createDataFrame(rows, "remote_status string, experience_level string, "
                                     "country string, company_size string, log_salary double")
    obs = df.withColumn("salary_in_usd", F.exp("log_salary"))
    got = {r["country"]: r for r in country_remote_penalty(Study(obs, sizes)).collect()}
    assert set(got) == {"AA", "BB", "CC"}
    for country, r in got.items():
        mine = [x for x in rows if x[2] == country]
        def seen(i, levels):
            return [lv for lv in levels if lv in {x[i] for x in mine}]
        design = Design([("remote_status", seen(0, STATUS)), ("experience_level", seen(1, LEVELS)),
                         ("company_size", seen(3, sizes))], interact=False)
        beta, V = numpy_fit(mine, design)
        k = design.names.index("C(remote_status)[T.Remote]")
        assert r["adj_log_gap"] == pytest.approx(beta[k], abs=1e-9)
        assert r["se"] == pytest.approx(math.sqrt(V[k, k]), rel=1e-7)
        remote = [x[4] for x in mine if x[0] == "Remote"]
        onsite = [x[4] for x in mine if x[0] == "On-site"]
        assert r["raw_log_gap"] == pytest.approx(np.mean(remote) - np.mean(onsite), rel=1e-12)
        assert r["n"] == len(mine) and r["n_remote"] == len(remote)
    ps = sorted((r["p_value"], c) for c, r in got.items())
    k = len(ps)
    adj = [min(1.0, min(ps[j][0] * k / (j + 1) for j in range(i, k))) for i in range(k)]
    for (p, c), a in zip(ps, adj):
        assert got[c]["p_value_fdr_bh"] == pytest.approx(a, rel=1e-12)
        assert got[c]["reject"] == (a <= 0.05)


def survey_like(spark, n=900):
    """Made-up survey rows without a company size."""
    rng = np.random.default_rng(3)
    rows = [(i, str(round(float(np.exp(rng.normal(11, 0.4))))), str(rng.choice([0, 50, 100])),
             str(rng.choice(["AA", "BB", "CC"])), str(rng.choice(["EN", "MI", "SE", "EX"]))) for i in range(n)]
    return spark.createDataFrame(rows, "response_id long, salary_in_usd string, remote_ratio string, "
                                       "employee_residence string, experience_level string")


def test_study_without_sizes_adjusts_for_countries(spark):
    from groupstats.plans import interaction

    study = interaction.study_of(survey_like(spark))
    model, cells = interaction.fit_study(study)
    assert model.n_obs == 900 and not any("company_size" in name for name in model.design.names)
    rows = [(r.remote_status, r.experience_level, r.country, "", r.log_salary) for r in study.fit_rows.collect()]
    beta, V = numpy_fit(rows, model.design)
    assert model.coef == pytest.approx(beta, abs=1e-9)
    weights = interaction.composition(cells)
    assert weights.columns == ["country", "n", "w"]
    share = {r.country: r.w for r in weights.collect()}
    index = {name: i for i, name in enumerate(model.design.names)}
    got = {(r.experience_level, r.remote_status): r for r in
           interaction.adjusted(interaction.scenarios(weights, model)).collect()}
    assert len(got) == 12
    for (level, status), r in got.items():
        terms = [f"C(remote_status)[T.{status}]", f"C(experience_level)[T.{level}]",
                 f"C(remote_status)[T.{status}]:C(experience_level)[T.{level}]"]
        mean, low = 0.0, 0.0
        for country, w in share.items():
            x = np.zeros(len(beta))
            x[[0] + [index[t] for t in terms + [f"C(country)[T.{country}]"] if t in index]] = 1
            mean += w * (x @ beta)
            low += w * (x @ beta - 1.959963984540054 * np.sqrt(x @ V @ x))
        assert r.pred_log_mean == pytest.approx(mean, abs=1e-9)
        assert r.pred_log_lo == pytest.approx(low, abs=1e-9)


def test_records_are_scored_by_the_model_of_the_survey(spark):
    from groupstats.plans import interaction

    study = interaction.study_of(survey_like(spark))
    records = spark.createDataFrame(
        [(1, "AA", "Remote", "Mid", 11.0), (1, "AA", "Remote", "Mid", 11.0), (2, "ZZ", "Remote", "Mid", 11.0),
         (3, "BB", None, "Mid", 11.0)],
        "record_ref long, country string, remote_status string, experience_level string, log_salary double")
    got = {r.record_ref: r for r in interaction.salary_scores(study, records, "record_ref").collect()}
    assert set(got) == {1, 2, 3} and got[2].pred_log is None and got[3].std_residual is None
    model, _ = interaction.fit_study(study)
    rows = [(r.remote_status, r.experience_level, r.country, "", r.log_salary) for r in study.fit_rows.collect()]
    index = {name: i for i, name in enumerate(model.design.names)}
    def fitted(status, level, country):
        names = ["Intercept", f"C(remote_status)[T.{status}]", f"C(experience_level)[T.{level}]",
                 f"C(country)[T.{country}]", f"C(remote_status)[T.{status}]:C(experience_level)[T.{level}]"]
        return sum(model.coef[index[n]] for n in names if n in index)
    left = sum((r[4] - fitted(*r[:3])) ** 2 for r in rows)
    assert got[1].pred_log == pytest.approx(fitted("Remote", "Mid", "AA"), abs=1e-9)
    assert got[1].std_residual == pytest.approx(
        (11.0 - got[1].pred_log) / np.sqrt(left / (len(rows) - model.rank)), rel=1e-9)


def test_many_countries_keep_the_driver_matrix_small(spark):
    """Half of the countries hold one size only, so the sizes are partly absorbed by them."""
    rng = np.random.default_rng(4)
    countries = [f"c{i:05d}" for i in range(3000)]
    rows = [(str(rng.choice(STATUS)), str(rng.choice(LEVELS)), c, "S" if i % 2 else str(rng.choice(["S", "M"])),
             float(i % 7 + rng.normal())) for i, c in enumerate(countries) for _ in range(3)]
    df = spark.createDataFrame(rows, "remote_status string, experience_level string, country string, "
                                     "company_size string, log_salary double")
    design = Design([("remote_status", STATUS), ("experience_level", LEVELS), ("country", countries),
                     ("company_size", ["S", "M"])], own="country")
    model = fit_cells(cell_moments(df, design.keys(), "log_salary"), design)
    assert model.few_cov.shape == (13, 13) and model.rank == design.p == 3012
    x = np.zeros((len(rows), 3012))
    at = {name: i for i, name in enumerate(design.names)}
    for r, (s, e, c, z, _) in enumerate(rows):
        for name in ("Intercept", f"C(remote_status)[T.{s}]", f"C(experience_level)[T.{e}]", f"C(country)[T.{c}]",
                     f"C(company_size)[T.{z}]", f"C(remote_status)[T.{s}]:C(experience_level)[T.{e}]"):
            if name in at:
                x[r, at[name]] = 1
    assert model.coef == pytest.approx(np.linalg.lstsq(x, np.array([r[4] for r in rows]), rcond=None)[0], abs=1e-8)


def test_wald_counts_the_directions_it_inverts(spark):
    from groupstats.operators.regression import FittedModel, wald_interactions

    design = Design([("a", ["0", "1", "2"]), ("b", ["0", "1"])])
    cov = np.diag([1.0, 1.0, 1.0, 1.0, 2.0, 1e-14])
    got = wald_interactions(spark, FittedModel(design, np.array([0, 0, 0, 0, 2.0, 1e-8]), cov, 6, 9, 6, 0)).first()
    assert (got.stat, got.df) == (2.0, 1.0) and got.p_value == pytest.approx(0.15729920705, rel=1e-9)


def test_no_scores_when_all_salaries_are_equal(spark):
    from groupstats.plans import interaction

    equal = survey_like(spark, 60).withColumn("salary_in_usd", F.lit("70001"))
    records = spark.createDataFrame([(1, "AA", "Remote", "Mid", 12.0)], "record_ref long, country string, "
                                    "remote_status string, experience_level string, log_salary double")
    assert interaction.salary_scores(interaction.study_of(equal), records, "record_ref").first().std_residual is None
