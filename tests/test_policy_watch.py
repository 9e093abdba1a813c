"""Mined rules, saved models, graded scores and monitoring tables against plain versions."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from credere.operators import monitoring, profile
from credere.operators.rules import Rule
from credere.operators.strategy import Override
from credere.plans import binning_jobs, profiling_jobs, rules_jobs, scoring_jobs
from credere.plans.common import applications_mart, mature_mart


@pytest.fixture(scope="module")
def mart(spark, tiny_dir):
    return applications_mart(spark, tiny_dir).toPandas()


def binned(values, edges):
    """Numbers of right-closed bins whose first one holds the minimum."""
    return pd.cut(values, sorted(set(edges)), labels=False, include_lowest=True) + 1


def test_mined_rules_match_all_subsets(spark, tiny_dir, mart):
    found = rules_jobs.mined_bin_rules(spark, tiny_dir).toPandas()
    rows = mart[mart["default_yn"].notna()]
    bad, names = rows["default_yn"] == 1, sorted(rules_jobs.MINED_VARS)
    wanted = []
    for method, n_bins, sizes in (("woe_rule", 10, [1]), ("association", 5, range(1, 8))):
        bins = {v: binned(rows[v].astype(float), rows[v].astype(float).quantile(np.arange(n_bins + 1) / n_bins)) for v in names}
        rules = []
        for of in itertools.chain.from_iterable(itertools.combinations(names, k) for k in sizes):
            table = pd.DataFrame({v: bins[v] for v in of}).assign(bad=bad).dropna().groupby(list(of))["bad"].agg(["size", "sum"])
            for key, (total, hits) in zip(table.index, table.to_numpy().tolist(), strict=True):
                support = (total if method == "woe_rule" else hits) / len(rows)
                if hits / total >= (0.1 if method == "woe_rule" else 0.3) and (method == "woe_rule" or support >= 0.05):
                    keys = key if isinstance(key, tuple) else (key,)
                    items = sorted(f"{v}:{int(k)}" for v, k in zip(of, keys, strict=True))
                    rules.append((-hits / total, items, total, hits))
        wanted += [(method, k + 1, items, total, hits) for k, (_, items, total, hits) in enumerate(sorted(rules)[:50])]
    columns = found[["method", "rank", "items", "total", "bad"]].itertuples(index=False)
    assert sorted((m, r, list(i), t, b) for m, r, i, t, b in columns) == sorted(wanted)
    mature = mature_mart(spark, tiny_dir)
    hits = mature.agg(*[F.count_if(F.expr(c)) for c in found["condition"]]).first()
    assert list(hits) == found["total"].tolist()


def test_saved_model_scores_rows_alone_and_refuses_missing_features(spark, tiny_dir, tmp_path):
    scored = scoring_jobs.scored_new_applications(spark, tiny_dir)
    mart = applications_mart(spark, tiny_dir)
    later = mart.where("applied_at >= '2024-04-01'")
    assert scored.count() == later.count() and scored.select("app_id").distinct().count() == later.count()
    assert scored.where("NOT (score BETWEEN 0 AND 1) OR pred_class <> int(score <= 0.5)").count() == 0
    train = mart.where("applied_at < '2024-04-01' AND default_yn IS NOT NULL")
    features = ["age", "income"]
    model = scoring_jobs.M.classifier_pipeline(train, features, scoring_jobs.LogisticRegression())
    scoring_jobs.save_model(spark, model, features, str(tmp_path / "saved"))
    both = scoring_jobs.score_with_saved_model(spark, str(tmp_path / "saved"), later.select("app_id", *features)).orderBy("app_id").limit(3).collect()
    alone = scoring_jobs.score_with_saved_model(spark, str(tmp_path / "saved"), later.where(F.col("app_id") == both[1]["app_id"]).select("app_id", *features)).collect()
    assert alone == [both[1]]
    with pytest.raises(ValueError, match="income"):
        scoring_jobs.score_with_saved_model(spark, str(tmp_path / "saved"), later.select("app_id", "age"))


def test_graded_scores(spark, tiny_dir):
    graded = binning_jobs.graded_card_scores(spark, tiny_dir).toPandas().set_index("app_id")
    plain = binning_jobs.score_with_fixed_card(spark, tiny_dir).toPandas().set_index("app_id")
    assert (graded["score"] == plain["score"].reindex(graded.index)).all()
    assert graded["reverse_score"].min() >= 0 and (graded["score"] + graded["reverse_score"]).nunique() == 1
    grade = pd.cut(600 + graded["score"], [0, 400, 600, 800, 1000], right=False, labels=list("DCBA")).astype(object).fillna("UNKNOWN")
    assert (graded["grade"] == grade).all()


def test_variable_analysis(spark, tiny_dir):
    mart = applications_mart(spark, tiny_dir, ratios=False)
    found = profiling_jobs.application_variable_analysis(spark, tiny_dir).toPandas().set_index("column_name")
    rows = mart.toPandas()
    assert set(found.index) == set(rows.columns) - {"default_yn"}
    for name, got in found.iterrows():
        values = rows[name].dropna()
        assert got["count"] == len(values) and got["missing_rate"] == pytest.approx(1 - len(values) / len(rows))
        if pd.api.types.is_numeric_dtype(rows[name]) and name != "memo":
            good, bad = (np.sort(rows.loc[(rows["default_yn"] == y) & rows[name].notna(), name].to_numpy(float)) for y in (0, 1))
            at = np.unique(values.to_numpy(float))
            gap = np.abs(np.searchsorted(good, at, "right") / len(good) - np.searchsorted(bad, at, "right") / len(bad)).max()
            wanted = [values.mean(), values.std(), values.min(), values.max(), gap]
            assert got[["mean", "sd", "min", "max", "ks"]].tolist() == pytest.approx(wanted) and pd.isna(got["unique_count"])
        else:
            assert got["unique_count"] == values.nunique() and pd.isna(got["mean"])


def test_variable_analysis_keeps_sums_apart_from_distinct_values(spark):
    """Otherwise each distinct value would carry the sums of every column through a shuffle."""
    table = spark.createDataFrame([(1.0, "a", None, 0), (2.0, "b", None, 1), (3.0, "b", None, 1)], "x double, s string, empty string, y int")
    found = profile.variable_analysis(table, "y")
    assert {r["column_name"]: r["unique_count"] for r in found.collect()} == {"x": None, "s": 2, "empty": 0}
    assert "Expand" not in found._jdf.queryExecution().toString()


#: Decisions, scores and labels made up for the test.
SMALL = [
    (1, "m1", 10.0, 700.0, 0, "APPROVE", 5.0), (1, "m1", 20.0, 500.0, 1, "REJECT", 5.0), (1, "m2", 30.0, 500.0, None, "APPROVE", 9.0),
    (None, "m1", 40.0, 600.0, 1, "APPROVE", None), (None, "m2", 50.0, 610.0, 0, "REJECT", 1.0), (2, "m2", 60.0, 640.0, 1, "APPROVE", 9.0),
]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL, "partner long, month string, amount double, score double, y int, decision string, x double")


def test_swapped_decisions(small):
    rules = [Override(1, "x > 4", "REVIEW", None), Override(2, "x > 8", "REJECT", "high")]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in monitoring.swap_set(small, rules, "amount", "y").collect()}
    assert found == {
        ("APPROVE", "REVIEW"): (1, 10.0, 1, 0, 0.0), ("APPROVE", "REJECT"): (2, 90.0, 1, 1, 1.0), ("APPROVE", "APPROVE"): (1, 40.0, 1, 1, 1.0),
        ("REJECT", "REVIEW"): (1, 20.0, 1, 1, 1.0), ("REJECT", "REJECT"): (1, 50.0, 1, 0, 0.0),
    }


def test_rule_overlap(small):
    rules = [Rule(3, "x > 8"), Rule(1, "x > 4"), Rule(2, "x < 0")]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in monitoring.rule_overlap(small, rules, "y").collect()}
    assert found == {(1, 3): (4, 2, 2, 0.5, 0.5, 1.0), (1, 2): (4, 0, 0, 0.0, 0.0, None), (2, 3): (0, 2, 0, 0.0, None, 0.0)}


def test_drift_by_partner(small):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in monitoring.default_drift(small, "partner", "month", "score", F.col("month") == "m1", "y", 2).collect()}
    # Development scores 500, 600 and 700 give the bins up to 600 and above.
    term = lambda d, v: (max(d, 1e-9) - max(v, 1e-9)) * math.log(max(d, 1e-9) / max(v, 1e-9))
    assert found[1, "m1"] == (2, 2, 0.5, 0.0)
    assert found[1, "m2"] == (1, 0, None, pytest.approx(term(0.5, 1) + term(0.5, 0)))
    assert found[None, "m2"] == (1, 1, 0.0, pytest.approx(term(1, 0) + term(0, 1)))
    assert found[2, "m2"] == (1, 1, 1.0, None) and len(found) == 5


def test_approval_disparity_compares_with_the_largest_known_group(spark):
    people = [(1, 1984, "F "), (2, 1989, "f"), (3, 1991, "M"), (4, None, None)]
    borrowers = spark.createDataFrame([(*p, "11") for p in people], "cust_id long, birth_year int, gender string, region_code string")
    rows = [(1, "APPROVE", 1), (2, "REJECT", 1), (3, "APPROVE", None), (4, "APPROVE", 0), (None, "REJECT", None), (9, "REJECT", 0)]
    decided = spark.createDataFrame(rows, "cust_id long, decision string, y int")
    got = {(r[0], r[1]): tuple(r)[2:] for r in monitoring.approval_disparity(decided, borrowers, "y").collect()}
    assert got == {
        ("gender", "F"): (2, 0.5, 1.0, 1.0),
        ("gender", "M"): (1, 1.0, 2.0, None),
        ("gender", "unknown"): (3, pytest.approx(1 / 3), pytest.approx(2 / 3), 0.0),
        ("region_code", "11"): (4, 0.75, 1.0, 0.5),
        ("region_code", "unknown"): (2, 0.0, 0.0, None),
        ("birth_decade", "1980"): (2, 0.5, 1.0, 1.0),
        ("birth_decade", "1990"): (1, 1.0, 2.0, None),
        ("birth_decade", "unknown"): (3, pytest.approx(1 / 3), pytest.approx(2 / 3), 0.0),
    }
