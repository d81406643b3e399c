"""Small inputs with known answers for every statistic."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from groupstats.functions import distributions
from groupstats.operators.contingency import chi_square, crosstab_cells
from groupstats.operators.describe import box_summary, mean_interval_normal
from groupstats.operators.fdr import bh_adjust, bh_adjust_distributed
from groupstats.operators.group_tests import one_vs_rest, one_way_anova, stratified_welch, tukey_hsd
from groupstats.operators.ranks import (TERTILES, bracket_column, bracket_rule, bucket_count,
                                        exact_quantiles, value_positions)
from groupstats.plans.cohorts import winsorized_moments
from groupstats.plans.hypothesis import two_arm_welch
from groupstats.plans.interaction import cell_stats


def samples(spark, groups):
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "g string, v double")


def test_welch_known_answer(spark):
    df = samples(spark, {"a": [1, 2, 3, 4, 5], "b": [2, 4, 6, 8, 10]})
    r = two_arm_welch(df, "v", F.col("g") == "a", F.col("g") == "b", "a", "b").first()
    assert r["t_stat"] == pytest.approx(-1.897367, abs=1e-6)
    assert r["df"] == pytest.approx(5.882353, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.107531, abs=1e-6)
    assert r["cohens_d"] == pytest.approx(-1.2, abs=1e-9)
    assert r["ci95_low"] == pytest.approx(-6.887742, abs=1e-6)
    assert r["ci95_high"] == pytest.approx(0.887742, abs=1e-6)


def test_welch_swap_negates(spark):
    df = samples(spark, {"a": [1, 2, 3, 4, 9], "b": [2, 4, 6, 8, 10, 13]})
    x = two_arm_welch(df, "v", F.col("g") == "a", F.col("g") == "b", "a", "b").first()
    y = two_arm_welch(df, "v", F.col("g") == "b", F.col("g") == "a", "a", "b").first()
    for k in ("diff", "t_stat", "cohens_d"):
        assert x[k] == pytest.approx(-y[k])
    assert x["p_value"] == pytest.approx(y["p_value"])


def test_welch_degenerate_arms(spark):
    flat = samples(spark, {"a": [3, 3, 3], "b": [5, 5]})
    r = two_arm_welch(flat, "v", F.col("g") == "a", F.col("g") == "b", "a", "b").first()
    assert r["cohens_d"] == 0.0 and r["t_stat"] is None and r["p_value"] is None
    assert r["ci95_low"] is None and r["diff"] == -2.0
    small = samples(spark, {"a": [3], "b": [5, 6]})
    r = two_arm_welch(small, "v", F.col("g") == "a", F.col("g") == "b", "a", "b").first()
    assert r["n_a"] == 1 and r["n_b"] == 2 and r["mean_a"] is None and r["t_stat"] is None


def test_mean_intervals(spark):
    df = samples(spark, {"x": [1, 2, 3, 4, 5]})
    normal = mean_interval_normal(df, "g", "v").first()
    assert normal["half_width"] == pytest.approx(1.385929, abs=1e-6)
    obs = spark.createDataFrame([("Mid", "Remote", float(v)) for v in [1, 2, 3, 4, 5]] + [("Entry", "Remote", 7.0)],
                                "experience_level string, remote_status string, salary_in_usd double")
    rows = {r["experience_level"]: r for r in cell_stats(obs).collect()}
    assert rows["Mid"]["ci_hi"] - 3 == pytest.approx(1.963243, abs=1e-6)
    assert rows["Entry"]["ci_lo"] is None and rows["Entry"]["std_salary"] is None


def test_anova_and_tukey(spark):
    df = samples(spark, {"A": [1, 2, 3, 4, 5], "B": [3, 4, 5, 6, 7], "C": [6, 7, 8, 9, 10]})
    rows = {r["term"]: r for r in one_way_anova(df, "v", "g").collect()}
    assert rows["C(g)"]["sum_sq"] == pytest.approx(63.333333, abs=1e-6)
    assert rows["Residual"]["sum_sq"] == pytest.approx(30.0)
    assert rows["C(g)"]["f_value"] == pytest.approx(12.666667, abs=1e-6)
    assert rows["C(g)"]["p_value"] == pytest.approx(0.001103, abs=1e-6)
    pairs = {(r["group1"], r["group2"]): r for r in tukey_hsd(df, "v", "g", min_per_group=5).collect()}
    assert pairs[("A", "B")]["meandiff"] == pytest.approx(2.0)
    assert pairs[("A", "B")]["p_adj"] == pytest.approx(0.1546, abs=1e-4)
    assert pairs[("A", "C")]["p_adj"] == pytest.approx(0.0008, abs=1e-4)
    assert pairs[("B", "C")]["p_adj"] == pytest.approx(0.0277, abs=1e-4)
    half = pairs[("A", "B")]["upper"] - 2.0
    assert half == pytest.approx(2.6679, abs=1e-4)
    assert [pairs[k]["reject"] for k in sorted(pairs)] == [False, True, True]


def test_tukey_drops_small_groups(spark):
    df = samples(spark, {"a": list(range(19)), "b": list(range(20)), "c": list(range(5, 25))})
    pairs = tukey_hsd(df, "v", "g", min_per_group=20).collect()
    assert {(r["group1"], r["group2"]) for r in pairs} == {("b", "c")}


def test_two_group_tukey_equals_anova(spark):
    df = samples(spark, {"a": [1, 2, 3, 5, 8], "b": [2, 6, 7, 9, 12, 15]})
    tukey = tukey_hsd(df, "v", "g", min_per_group=2).first()
    anova = [r for r in one_way_anova(df, "v", "g").collect() if r["term"] == "C(g)"][0]
    assert tukey["p_adj"] == pytest.approx(anova["p_value"], rel=1e-5)


def test_chi_square_yates(spark):
    rows = [("a", "x")] * 10 + [("a", "y")] * 20 + [("b", "x")] * 20 + [("b", "y")] * 10
    df = spark.createDataFrame(rows, "r string, c string")
    res = chi_square(crosstab_cells(df, "r", "c"), "r", "c").first()
    assert res["chi2"] == pytest.approx(5.4)
    assert res["p_value"] == pytest.approx(0.020137, abs=1e-6)
    assert res["dof"] == 1


def test_chi_square_counts_empty_cells_and_dof_zero(spark):
    rows = [("a", "x")] * 6 + [("b", "y")] * 7 + [("s", "x")] * 3
    df = spark.createDataFrame(rows + [(None, "x")], "r string, c string")
    cells = crosstab_cells(df, "r", "c")
    assert cells.count() == 6 and cells.where("n = 0").count() == 3
    one_row = spark.createDataFrame([("a", "x"), ("a", "y")], "r string, c string")
    res = chi_square(crosstab_cells(one_row, "r", "c"), "r", "c").first()
    assert res["dof"] == 0 and res["chi2"] == 0.0 and res["p_value"] == 1.0


def test_strata_guard(spark):
    def stratum(name, low):
        return ([(name, "a", "x")] * low + [(name, "a", "y")] * 9
                + [(name, "b", "x")] * 9 + [(name, "b", "y")] * 9)
    rows = stratum("s0", 0) + stratum("s4", 4) + stratum("s5", 5)
    df = spark.createDataFrame(rows, "s string, r string, c string")
    res = chi_square(crosstab_cells(df, "r", "c", ["s"]), "r", "c", ["s"])
    kept = res.where("r >= 2 AND c >= 2 AND min_cell >= 5").select("s").collect()
    assert [r["s"] for r in kept] == ["s5"]


def test_benjamini_hochberg(spark):
    p = [0.005, 0.03, 0.03, 0.035, 0.9]
    df = spark.createDataFrame([(f"t{i}", v) for i, v in enumerate(p)], "test string, p double")
    out = {r["test"]: r for r in bh_adjust(df, "p").collect()}
    adj = [out[f"t{i}"]["p_adj"] for i in range(5)]
    assert adj == pytest.approx([0.025, 0.04375, 0.04375, 0.04375, 0.9])
    assert [out[f"t{i}"]["reject"] for i in range(5)] == [True, True, True, True, False]


def test_bh_invalid_values_do_not_count(spark):
    vals = [0.01, None, float("nan"), 1.2, -0.01, 0.02]
    df = spark.createDataFrame([(f"t{i}", v) for i, v in enumerate(vals)], "test string, p double")
    out = {r["test"]: r for r in bh_adjust(df, "p").collect()}
    assert out["t0"]["p_adj"] == pytest.approx(0.02) and out["t5"]["p_adj"] == pytest.approx(0.02)
    for t in ("t1", "t2", "t3", "t4"):
        assert out[t]["p_adj"] is None and out[t]["reject"] is None


def test_bh_distributed_matches_window_form(spark):
    rng = random.Random(7)
    rows = []
    for fam, size in (("hot", 900), ("f1", 40), ("f2", 3), ("f3", 1)):
        for i in range(size):
            v = rng.choice([round(rng.random(), 2), rng.random() ** 3, 0.0, 1.0])
            rows.append((fam, f"{fam}-{i}", v))
    rows += [("f1", "bad-null", None), ("f1", "bad-nan", float("nan")),
             ("hot", "bad-high", 1.5), ("f4", "only-bad", -0.2)]
    df = spark.createDataFrame(rows, "fam string, test string, p double")
    want = {r["test"]: r for r in bh_adjust(df, "p", by=["fam"]).collect()}
    for buckets in (None, 12):
        got = {r["test"]: r for r in bh_adjust_distributed(df, "p", by=["fam"], buckets=buckets).collect()}
        assert set(got) == set(want) and len(got) == len(rows)
        for t, w in want.items():
            g = got[t]
            if w["p_adj"] is None:
                assert g["p_adj"] is None and g["reject"] is None
            else:
                assert g["p_adj"] == pytest.approx(w["p_adj"], rel=1e-12, abs=1e-15)
                assert g["reject"] == w["reject"]


def test_bh_distributed_whole_table(spark):
    p = [0.005, 0.03, 0.03, 0.035, 0.9]
    df = spark.createDataFrame([(f"t{i}", v) for i, v in enumerate(p)], "test string, p double")
    out = {r["test"]: r for r in bh_adjust_distributed(df, "p").collect()}
    assert [out[f"t{i}"]["p_adj"] for i in range(5)] == pytest.approx(
        [0.025, 0.04375, 0.04375, 0.04375, 0.9])


def test_tertile_brackets(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 2, 3, 4, 5, 9]], "v double")
    rule = bracket_rule(value_positions(df, "v"), "v")
    assert rule["mode"] == "tertiles"
    assert rule["edges"][1] == pytest.approx(2.0) and rule["edges"][2] == pytest.approx(3.666667, abs=1e-6)
    labels = [r[0] for r in df.select(bracket_column(F.col("v"), rule)).collect()]
    assert labels.count("Low") == 4 and labels.count("Medium") == 1 and labels.count("High") == 3


def test_rank_fallback_brackets(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1, 1, 1, 2, 3]] + [(None,)], "v double")
    pos = value_positions(df, "v")
    rule = bracket_rule(pos, "v")
    assert rule["mode"] == "ranks"
    labels = [r[0] for r in df.select(bracket_column(F.col("v"), rule)).collect()]
    assert labels.count("Low") == 0 and labels.count("Medium") == 4 and labels.count("High") == 2
    assert labels.count(None) == 1
    ranks = {r["v"]: (r["before"] + (r["c"] + 1) / 2) / r["n"] for r in pos.collect()}
    assert ranks[1.0] == pytest.approx(0.416667, abs=1e-6) and ranks[3.0] == 1.0


def test_exact_quantiles_match_numpy_across_buckets(spark):
    rng = np.random.default_rng(7)
    vals = np.round(rng.lognormal(11, 0.6, 3000)).tolist() + [50000.0] * 1000
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").repartition(5)
    q = exact_quantiles(df, "v", TERTILES, positions=value_positions(df, "v", buckets=16)).first()
    expected = np.quantile(np.array(vals), [0, 1 / 3, 2 / 3, 1])
    assert [q["e0"], q["e1"], q["e2"], q["e3"]] == pytest.approx(list(expected), rel=1e-12)


def test_positions_match_brute_force_with_infinities_and_groups(spark):
    rng = random.Random(11)
    rows = [("hot", float(rng.randint(0, 300))) for _ in range(2000)]
    rows += [("cold", float(rng.randint(-5, 5))) for _ in range(30)]
    rows += [("hot", float("inf")), ("hot", float("-inf")), ("hot", float("inf")),
             ("cold", None), ("cold", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    got = {(r["g"], r["v"]): (r["c"], r["before"], r["n"])
           for r in value_positions(df, "v", ["g"], buckets=24).collect()}
    for g in ("hot", "cold"):
        vals = sorted(v for k, v in rows if k == g and v is not None and not math.isnan(v))
        for v in set(vals):
            assert got[(g, v)] == (vals.count(v), sum(1 for x in vals if x < v), len(vals))
    assert len(got) == len({(k, v) for k, v in rows if v is not None and not math.isnan(v)})


def test_bucket_count_grows_with_distinct_values():
    assert bucket_count(0) == 1 and bucket_count(1_000_000) == 1 and bucket_count(1_000_001) == 2
    assert bucket_count(200_000_000) == 200 and bucket_count(10 ** 12) == 8192


def test_box_summary(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 9, 100, -50]
    df = spark.createDataFrame([("a", float(v)) for v in vals], "g string, v double")
    r = box_summary(df, "g", "v").first()
    q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
    assert r["whisker_low"] == 1.0 and r["whisker_high"] == 9.0 and r["n_outliers"] == 2
    assert r["mean"] == pytest.approx(np.mean(vals))


def test_group_tests_handle_nulls_and_tiny_groups(spark):
    rows = [("x", 1.0, 100), ("x", 2.0, 0), ("x", 3.0, 100), ("x", 4.0, 0), ("y", 5.0, 100),
            (None, 9.0, 0), ("z", None, 100)]
    df = spark.createDataFrame(rows, "g string, v double, ratio int")
    rest = {r["g"]: r for r in one_vs_rest(df, "v", "g").collect()}
    assert set(rest) == {"x"}
    assert rest["x"]["n_rest"] == 2 and rest["x"]["mean_rest"] == pytest.approx(7.0)
    strat = stratified_welch(df, "v", (F.col("ratio") == 100, F.col("ratio") == 0), ["g"])
    assert [r["g"] for r in strat.collect()] == ["x"]
    anova = {r["term"]: r for r in one_way_anova(df, "v", "g").collect()}
    assert anova["Residual"]["df"] == 3.0


def test_one_vs_rest_matches_direct_variance(spark):
    rng = np.random.default_rng(3)
    groups = {f"g{i}": rng.normal(100 + i, 10 + i, 40 + 7 * i).tolist() for i in range(6)}
    df = samples(spark, groups)
    res = {r["g"]: r for r in one_vs_rest(df, "v", "g").collect()}
    for g, vals in groups.items():
        rest = np.concatenate([np.array(v) for k, v in groups.items() if k != g])
        va, vb = np.var(vals, ddof=1), np.var(rest, ddof=1)
        t = (np.mean(vals) - np.mean(rest)) / math.sqrt(va / len(vals) + vb / len(rest))
        assert res[g]["t_stat"] == pytest.approx(t, rel=1e-9)


def test_winsorized_moments_match_numpy(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.choice([50_000, 60_000, rng.randint(1, 900_000)]))) for _ in range(1500)]
    rows += [("small", float(v)) for v in (10, 10, 20, 1_000_000)]
    rows += [("one", 7.0), ("small", None), ("small", float("nan")), (None, 5.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    got = {r["g"]: r for r in winsorized_moments(df, "v", "g").collect()}
    assert set(got) == {"hot", "small", "one"}
    for g, r in got.items():
        x = np.array([v for k, v in rows if k == g and v is not None and not math.isnan(v)])
        lo, hi = np.quantile(x, [0.01, 0.99])
        w = np.clip(x, lo, hi)
        assert r["n"] == len(x)
        assert r["cap_low"] == pytest.approx(lo, rel=1e-12) and r["cap_high"] == pytest.approx(hi, rel=1e-12)
        assert r["n_capped_low"] == int((x < lo).sum()) and r["n_capped_high"] == int((x > hi).sum())
        assert r["mean_raw"] == pytest.approx(x.mean(), rel=1e-12)
        assert r["mean_winsorized"] == pytest.approx(w.mean(), rel=1e-12)
        if len(x) > 1:
            assert r["sd_winsorized"] == pytest.approx(w.std(ddof=1), rel=1e-9)
        else:
            assert r["sd_raw"] is None and r["sd_winsorized"] is None


def test_constant_rest_has_no_variance(spark):
    df = samples(spark, {"a": [0.1, 0.1, 0.1], "b": [0.7, 0.7], "c": [0.7, 0.7, 0.7]})
    r = {x["g"]: x for x in one_vs_rest(df, "v", "g").collect()}
    assert r["a"]["t_stat"] is None and r["a"]["p_value_raw"] is None and r["a"]["cohens_d"] == 0.0
    assert r["a"]["mean_rest"] == 0.7
    assert r["b"]["t_stat"] is not None


def test_t_quantiles_at_every_size():
    known = {1: 12.706205, 3: 3.182446, 10: 2.228139, 100: 1.983972, 1e6: 1.959966, 1e9: 1.959964, 1e13: 1.959964}
    got = distributions.t_ppf(np.full(len(known), 0.975), np.array(list(known)))
    assert got == pytest.approx(list(known.values()), abs=2e-6)


def test_studentized_range_values():
    # Published tables give three decimals.
    for k, nu, q in ((3, 10, 3.877), (3, 1e6, 3.314), (3, 1e13, 3.314), (10, 20, 5.008)):
        assert distributions.srange_isf(0.05, k, nu) == pytest.approx(q, abs=6e-4)
        at = np.array([0.0, 0.3, 1.0, q, 7.5, 12.0])
        assert distributions.srange_tail(at, k, nu) == pytest.approx(distributions.srange_sf(at, k, nu), abs=1e-9)
