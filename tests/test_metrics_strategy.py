"""Discrimination, gains, stability, cutoffs, grades and policies against brute force."""

import itertools

import pytest
from pyspark.sql import functions as F

from credere.operators import metrics, strategy


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def _brute_ks(rows):
    pos = sorted(s for s, y in rows if y == 1)
    neg = sorted(s for s, y in rows if y == 0)
    return max(abs(sum(p <= t for p in pos) / len(pos) - sum(n <= t for n in neg) / len(neg)) for t in {s for s, _ in rows})


ROWS = [(s % 13, int(s % 5 == 0 or s % 13 > 9)) for s in range(200)] + [(None, 1), (4, None)]


def test_auc_and_ks_match_brute_force_with_ties(spark):
    df = spark.createDataFrame(ROWS, "s long, y int")
    clean = [(s, y) for s, y in ROWS if s is not None and y is not None]
    d = metrics.discrimination(df, "s", "y", "bad")
    assert d["auc"] == pytest.approx(_brute_auc(clean), abs=1e-12)
    assert d["ks"] == pytest.approx(_brute_ks(clean), abs=1e-12)
    g = metrics.discrimination(df, "s", "y", "good")
    assert g["auc"] == pytest.approx(1 - d["auc"], abs=1e-12) and g["gini"] == pytest.approx(2 * g["auc"] - 1)


def test_all_tied_scores_give_half_auc_and_zero_ks(spark):
    df = spark.createDataFrame([(5, i % 2) for i in range(20)], "s long, y int")
    d = metrics.discrimination(df, "s", "y")
    assert d["auc"] == 0.5 and d["ks"] == 0.0


def test_gains_table_cumulates_by_descending_score(spark):
    df = spark.createDataFrame(ROWS, "s long, y int")
    g = sorted(metrics.gains_table(df, "s", "y").collect(), key=lambda r: r["rank"])
    assert [r["s"] for r in g] == sorted({s for s, y in ROWS if s is not None and y is not None}, reverse=True)
    assert g[-1]["cum_bad_rate"] == pytest.approx(1.0) and g[-1]["cum_good_rate"] == pytest.approx(1.0)
    assert g[-1]["cum_n"] == sum(1 for s, y in ROWS if s is not None and y is not None)


def test_psi_of_a_sample_with_itself_is_zero(spark):
    df = spark.createDataFrame([(float(i % 37),) for i in range(500)], "s double")
    psi = metrics.stability(df, df, "s", 10).agg(F.sum("psi")).collect()[0][0]
    assert psi == pytest.approx(0.0, abs=1e-15)


def test_best_cutoff_matches_direct_evaluation(spark):
    rows = [(i / 97.0, int(i % 3 == 0)) for i in range(97)]
    df = spark.createDataFrame(rows, "p double, y int")
    curve = {r["k"]: r for r in metrics.best_cutoff(df, "p", "y", 200).collect()}
    lo, hi = min(p for p, _ in rows), max(p for p, _ in rows)
    P = sum(y for _, y in rows)
    N = len(rows) - P
    for k in (0, 13, 100, 199):
        t = lo + k * (hi - lo) / 199
        tp = sum(1 for p, y in rows if p >= t and y == 1)
        fp = sum(1 for p, y in rows if p >= t and y == 0)
        assert curve[k]["tpr"] == pytest.approx(tp / P) and curve[k]["fpr"] == pytest.approx(fp / N)
    assert sum(r["best"] for r in curve.values()) == 1


def test_grade_map_edges_and_nulls(spark):
    df = spark.createDataFrame([(800.0,), (799.9,), (1000.0,), (0.0,), (-1.0,), (None,)], "s double")
    got = [r["g"] for r in df.select(strategy.grade_by_ranges("s").alias("g")).collect()]
    assert got == ["A", "B", "UNKNOWN", "D", "UNKNOWN", "UNKNOWN"]


def test_tiers_and_overrides(spark):
    tiers = [strategy.Tier(800, "A", 1.0, 3.9, False), strategy.Tier(500, "C", 0.4, 7.9, False), strategy.Tier(0, "D", None, None, True)]
    df = spark.createDataFrame([(1, 850.0, 1, None), (2, 500.0, 0, 3), (3, -5.0, 0, 5), (4, None, None, 1)], "id long, s double, flag int, od int")
    tiered = df.withColumn("_t", strategy.decide_by_tier("s", tiers)).select("*", "_t.*").drop("_t")
    rules = [strategy.Override(1, "flag = 1", "REJECT", None), strategy.Override(2, "od >= 3", "REVIEW", "overdue"), strategy.Override(3, "od >= 5", "REJECT", "many")]
    out = {r["id"]: r for r in strategy.apply_overrides(tiered, rules).collect()}
    assert (out[1]["grade"], out[1]["decision"], out[1]["override_flag"], out[1]["override_reason"]) == ("A", "REJECT", 1, "flag = 1")
    assert (out[2]["grade"], out[2]["decision"], out[2]["override_reason"]) == ("C", "REVIEW", "overdue")
    assert (out[3]["grade"], out[3]["decision"], out[3]["limit_pct"], out[3]["override_reason"]) == ("REJECT_ALL", "REJECT", 0.0, "many")
    assert (out[4]["grade"], out[4]["decision"], out[4]["override_flag"]) == ("REJECT_ALL", "REJECT", 0)
    changed = {r["rule_no"]: r["changed"] for r in strategy.override_change_counts(tiered, rules).collect()}
    assert changed == {1: 1, 2: 2, 3: 1}


def test_matrix_bands_and_unknown_grades(spark):
    df = spark.createDataFrame([("A", 700.0), ("A", 699.9), ("B", None), ("a", 900.0), (None, 900.0)], "g string, s double")
    m = {"A": {"700+": "FULL", "500-700": "PART", "500-": "REVIEW"}, "B": {"700+": "FULL", "500-700": "PART", "500-": "REJECT"}}
    got = [r["d"] for r in df.select(strategy.decide_by_matrix("g", strategy.score_band("s"), m).alias("d")).collect()]
    assert got == ["FULL", "PART", "REJECT", "REVIEW", "REVIEW"]
