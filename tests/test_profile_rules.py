"""Profiling and rule operators against NumPy and brute-force counting."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from credere.operators import profile, rules


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(10, 3, 400).round(1)
    y = (x * 0.5 + rng.normal(0, 1, 400)).round(2)
    rows = [(float(a), float(b), int(a > 11)) for a, b in zip(x, y)]
    rows += [(None, 1.0, 0), (float("nan"), None, 1), (5.0, 5.0, None)]
    return spark.createDataFrame(rows, "x double, y double, t int"), x, y


def test_describe_matches_numpy(frame):
    df, x, _ = frame
    r = profile.describe(df, ["x"]).collect()[0]
    xs = np.append(x, 5.0)
    assert r["n"] == len(xs)
    assert r["mean"] == pytest.approx(xs.mean()) and r["sd"] == pytest.approx(xs.std(ddof=1))
    for name, q in [("p01", 0.01), ("p25", 0.25), ("p50", 0.5), ("p99", 0.99)]:
        assert r[name] == pytest.approx(np.quantile(xs, q), abs=1e-12)


def test_shape_matches_population_moments(frame):
    df, x, _ = frame
    xs = np.append(x, 5.0)
    m = xs - xs.mean()
    r = profile.distribution_shape(df, ["x"]).collect()[0]
    assert r["skewness"] == pytest.approx((m**3).mean() / (m**2).mean() ** 1.5)
    assert r["kurtosis"] == pytest.approx((m**4).mean() / (m**2).mean() ** 2 - 3)


def test_correlation_is_pairwise_complete(frame):
    df, x, y = frame
    r = profile.correlation_pairs(df, ["x", "y"]).collect()[0]
    xs, ys = np.append(x, 5.0), np.append(y, 5.0)
    assert r["n"] == len(xs) and r["r"] == pytest.approx(np.corrcoef(xs, ys)[0, 1])


def test_ks_separation_matches_brute_force(frame):
    df, _, _ = frame
    rows = [(a, t) for a, _, t in df.collect() if a is not None and not math.isnan(a) and t is not None]
    good = sorted(a for a, t in rows if t == 0)
    bad = sorted(a for a, t in rows if t == 1)
    ks = max(abs(sum(g <= v for g in good) / len(good) - sum(b <= v for b in bad) / len(bad)) for v in {a for a, _ in rows})
    r = profile.target_separation(df, ["x"], "t").collect()[0]
    assert r["ks"] == pytest.approx(ks) and r["n_good"] == len(good) and r["n_bad"] == len(bad)
    assert 0.0 <= r["p_value"] <= 1.0


def test_missing_counts_nan_as_null(frame):
    df, _, _ = frame
    got = {r["column_name"]: r["nulls"] for r in profile.missing_summary(df).collect()}
    assert got == {"x": 2, "y": 1, "t": 1}


def test_rule_counts_match_direct_counts(spark):
    rows = [(i, i % 4, int(i % 3 == 0)) for i in range(60)] + [(60, None, 1)]
    df = spark.createDataFrame(rows, "k long, a long, y int")
    rs = [rules.Rule(1, "a >= 2"), rules.Rule(2, "a = 0 AND k < 30"), rules.Rule(3, "a IS NULL")]
    got = {r["rule_id"]: r for r in rules.rule_counts(df, rs, "y").collect()}
    preds = {1: lambda k, a: a is not None and a >= 2, 2: lambda k, a: a == 0 and k < 30, 3: lambda k, a: a is None}
    rate = sum(y for *_, y in rows) / len(rows)
    for rid, pred in preds.items():
        hit = [(k, a, y) for k, a, y in rows if pred(k, a)]
        assert got[rid]["total"] == len(hit) and got[rid]["bad"] == sum(y for *_, y in hit)
        assert got[rid]["lift"] == pytest.approx((sum(y for *_, y in hit) / len(hit)) / rate)


def test_tree_leaves_partition_the_rows(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(float(a), float(b) if i % 10 else None, int(a + rng.normal() > 1)) for i, (a, b) in enumerate(rng.normal(size=(600, 2)))]
    df = spark.createDataFrame(rows, "a double, b double, y int")
    leaves = rules.tree_rules(df, ["a", "b"], "y", str(tmp_path), max_depth=3, min_leaf=50)
    hits = df.select(*[rules.hit(r.condition).cast("int").alias(f"h{r.rule_id}") for r in leaves])
    per_row = hits.select(sum(F.col(c) for c in hits.columns).alias("s")).groupBy("s").count().collect()
    assert [(r["s"], r["count"]) for r in per_row] == [(1, 600)]
    counts = rules.rule_counts(df, leaves, "y").collect()
    assert all(r["total"] >= 50 for r in counts)


def test_association_rules_match_brute_force(spark):
    rows = [(float(i % 10), float((i * 7) % 10), int(i % 4 == 0)) for i in range(200)]
    df = spark.createDataFrame(rows, "u double, v double, y int")
    got = {tuple(r["antecedent"]): r for r in rules.association_rules(df, ["u", "v"], "y", 5, 0.0, 0.0).collect()}
    from credere.operators.binning import fit_quantile_bins

    bins = fit_quantile_bins(df, ["u", "v"], 5)

    def item(name, x):
        return f"{name}:{1 + sum(x > e for e in bins[name].inner)}"

    items = [(item("u", u), item("v", v), y) for u, v, y in rows]
    n = len(rows)
    for size in (1, 2):
        for combo in {tuple(sorted(c)) for it in items for c in itertools.combinations(it[:2], size)}:
            has = [y for *its, y in items if set(combo) <= set(its)]
            assert got[combo]["support"] == pytest.approx(sum(has) / n)
            assert got[combo]["confidence"] == pytest.approx(sum(has) / len(has))
