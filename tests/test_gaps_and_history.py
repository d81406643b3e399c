"""Pooled and median pay gaps, changed answers and stored summaries against plain Python."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from groupstats.plans import gaps, history
from groupstats.plans.prepare import latest_rows, prepare
from groupstats.sources.tables import read_survey

OBS = "country string, remote_status string, log_salary double, salary_in_usd double"


def made_up(seed, countries=6, n=120, spread=0.3):
    rng = np.random.default_rng(seed)
    shift = rng.normal(0, spread, countries)
    rows = []
    for _ in range(n * countries):
        c, remote = rng.integers(countries), rng.random() < 0.4
        log = float(rng.normal(11 + remote * shift[c], 0.4))
        rows.append((f"c{c}", "Remote" if remote else "On-site", log, math.exp(log)))
    return rows + [("lone", "Remote", 11.0, 6e4), (None, "Remote", 9.0, 1e3), ("c0", "Hybrid", 9.0, 1e3), ("c0", None, 9.0, 1e3)]


@pytest.mark.parametrize("spread", [0.3, 0.0])
def test_pooled_gap(spark, spread):
    rows = made_up(1, spread=spread)
    by = defaultdict(lambda: {"Remote": [], "On-site": []})
    for c, s, log, _ in rows:
        if c and s in ("Remote", "On-site"):
            by[c][s].append(log)
    by = {c: v for c, v in by.items() if all(v.values())}
    n = np.array([[len(v["Remote"]), len(v["On-site"])] for v in by.values()])
    gap = np.array([np.mean(v["Remote"]) - np.mean(v["On-site"]) for v in by.values()])
    s2 = sum(np.var(x) * len(x) for v in by.values() for x in v.values()) / (n.sum() - 2 * len(by))
    v = s2 * (1 / n).sum(axis=1)
    w = 1 / v
    q = (w * (gap - (w @ gap) / w.sum()) ** 2).sum()
    tau2 = max(0, (q - len(by) + 1) / (w.sum() - (w ** 2).sum() / w.sum()))
    u = 1 / (v + tau2)
    pooled = u @ gap / u.sum()
    got = {r.country: r for r in gaps.pooled_gap(spark.createDataFrame(rows, OBS)).collect()}
    assert set(got) == set(by)
    for i, c in enumerate(by):
        want = (gap[i], math.sqrt(v[i]), (tau2 * gap[i] + v[i] * pooled) / (tau2 + v[i]), pooled, u.sum() ** -0.5, tau2 ** 0.5)
        assert tuple(got[c])[3:] == pytest.approx(want, rel=1e-8, abs=1e-12)


def test_pooled_gap_without_noise(spark):
    rows = [("a", "Remote", 11.1, 1.0), ("a", "On-site", 11.0, 1.0), ("a", "On-site", 11.0, 1.0)]
    row = gaps.pooled_gap(spark.createDataFrame(rows, OBS)).first()
    assert row.gap == pytest.approx(0.1) and tuple(row)[4:] == (None,) * 5
    assert gaps.pooled_gap(spark.createDataFrame([], OBS)).count() == 0


def test_median_gap(spark):
    rows = made_up(2, countries=3, n=90) + [("few", "Remote", 1.0, 1.0)] * 19 + [("few", "On-site", 1.0, 1.0)] * 30
    got = {r.country: r for r in gaps.median_gap(spark.createDataFrame(rows, OBS)).collect()}
    again = {r.country: r for r in gaps.median_gap(spark.createDataFrame(rows[::-1], OBS)).collect()}
    assert set(got) == {"c0", "c1", "c2"} and got == again
    rng = np.random.default_rng(5)
    for c, r in got.items():
        arms = [np.array([x[3] for x in rows if x[:2] == (c, s)]) for s in ("Remote", "On-site")]
        assert (r.median_remote, r.median_onsite) == pytest.approx(tuple(map(np.median, arms)))
        drawn = np.subtract(*(np.median(rng.choice(a, (20000, len(a))), axis=1) for a in arms))
        for end, q in ((r.ci_low, 0.025), (r.ci_high, 0.975)):
            assert np.mean(drawn < end - 1e-6) <= q + 0.01 and np.mean(drawn <= end + 1e-6) >= q - 0.01


def test_changes_lead_to_the_latest_answers(spark, data_root):
    raw = read_survey(spark, f"{data_root}/sf0.001")
    columns = [c for c in raw.columns if c not in ("response_id", "revision", "submitted_at", "ingested_at")]
    text = lambda r: {c: None if r[c] is None else str(r[c]) for c in columns}
    versions = defaultdict(dict)
    for r in raw.collect():
        versions[r.response_id][r.revision] = text(r)
    found = history.changes(raw).collect()
    want = {(i, b, c, a, v[a][c], v[b][c]) for i, v in versions.items()
            for a, b in zip(sorted(v), sorted(v)[1:]) for c in columns if v[a][c] != v[b][c]}
    assert len(found) == len(want) > 50 and {tuple(r)[:6] for r in found} == want
    assert {r.changed_column for r in found if r.usd_ratio} == {"salary_in_usd"}
    made = spark.createDataFrame([(1, 1, "100", None), (1, 3, "150.0", ""), (1, 3, "150.0", ""), (2, 2, "5", "x")],
                                 "response_id long, revision int, salary_in_usd string, note string")
    assert sorted(tuple(r) for r in history.changes(made).collect()) == [
        (1, 3, "note", 1, None, "", None), (1, 3, "salary_in_usd", 1, "100", "150.0", 1.5)]


def test_quartiles_from_daily_summaries(spark, data_root):
    values = defaultdict(list)
    current = prepare(latest_rows(read_survey(spark, f"{data_root}/sf0.01")), passthrough=["submitted_at"], with_size=False)
    quarter = F.trunc(history.utc_day(F.col("submitted_at")), "quarter")
    for c, q, v in current.where("country is not null").select("country", quarter, "salary_in_usd").collect():
        values[c, q].append(v)
    got = history.daily_salary_sketches(spark, f"{data_root}/sf0.01").collect()
    assert {(r.country, r.quarter_start): r.n for r in got} == {k: len(v) for k, v in values.items()}
    for r in got:
        v = np.array(values[r.country, r.quarter_start])
        for q, x in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert x in v and (v <= x).sum() >= (q - 0.01) * len(v) and (v >= x).sum() >= (0.99 - q) * len(v)
