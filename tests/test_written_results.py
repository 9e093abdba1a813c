"""What jobs write beside their result: cards, metrics, leaderboards and rates."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from credere.operators.mart import dev_flag
from credere.operators.models import positive_probability
from credere.plans import binning_jobs, model_jobs, report_jobs, rules_jobs
from credere.plans.common import mature_mart


@pytest.fixture
def folders(monkeypatch, tmp_path):
    """Sends the jobs' folders to a known place."""

    def here(spark, name):
        os.makedirs(tmp_path / name, exist_ok=True)
        return str(tmp_path / name)

    for module in (binning_jobs, model_jobs, rules_jobs):
        monkeypatch.setattr(module, "work_dir", here)
    return tmp_path


def test_scorecard_is_written_with_its_metrics(spark, small_dir, folders):
    card = binning_jobs.fit_points_scorecard(spark, small_dir)
    folder = folders / "points_scorecard"
    assert sorted(spark.read.parquet(f"{folder}/card").collect(), key=str) == sorted(card.collect(), key=str)
    found = {(r["sample"], r["metric"]): r["value"] for r in spark.read.parquet(f"{folder}/metrics").collect()}
    assert len(found) == 6
    assert found["train", "auc"] >= 0.65
    assert abs(found["train", "auc"] - found["validation", "auc"]) <= 0.05
    edges = {r["variable"] for r in spark.read.parquet(f"{folder}/edges").collect()}
    assert edges == {r["variable"] for r in card.collect()} - {"base"}


def test_rule_hit_rate_is_written(spark, tiny_dir, folders):
    hits = rules_jobs.policy_rule_hits(spark, tiny_dir)
    rate = spark.read.parquet(f"{folders}/policy_rule_hits/hit_rate").collect()[0]
    assert rate["applications"] == hits.count()
    assert rate["hit_rate"] == pytest.approx(hits.where(F.col("rule_hit_count") > 0).count() / hits.count())


def test_random_search_keeps_to_its_budget(spark, tiny_dir, folders):
    board = model_jobs.random_search(spark, tiny_dir, n_trials=4).collect()
    assert sorted(r["rank"] for r in board) == list(range(1, len(board) + 1))
    best = min(board, key=lambda r: r["rank"])
    assert best["val_auc"] == max(r["val_auc"] for r in board)
    written = spark.read.parquet(f"{folders}/automl_best/model_leaderboard").collect()
    assert sorted(written) == sorted(board)


def test_holdout_model_writes_its_metrics(spark, small_dir, folders):
    rows = {(r["sample"], r["metric"]): r["value"] for r in model_jobs.holdout_default_model(spark, small_dir).collect()}
    assert rows["holdout", "auc"] >= 0.65
    assert all(0 <= v <= 1 for (_, metric), v in rows.items() if metric != "logloss")
    written = spark.read.parquet(f"{folders}/default_model/model_metrics").collect()
    assert {(r["sample"], r["metric"]): r["value"] for r in written} == rows


def test_network_scores_each_validation_application(spark, small_dir, folders):
    val = model_jobs.mature_mart(spark, small_dir).where(~model_jobs.dev_flag())
    scored = model_jobs.neural_network(spark, small_dir).join(val.select("app_id", "default_yn"), "app_id").cache()
    assert scored.count() == val.count() == scored.select("app_id").distinct().count()
    assert scored.where("p BETWEEN 0 AND 1").count() == val.count()
    assert model_jobs.metrics.auc(scored, "p", "default_yn") >= 0.65


def test_voting_is_the_mean_of_the_saved_members(spark, tiny_dir, tmp_path):
    out = model_jobs.soft_voting_and_stacking(spark, tiny_dir, n_folds=2, out_dir=str(tmp_path))
    voting = {r["app_id"]: r["p"] for r in out.where("method = 'voting'").collect()}
    rows = mature_mart(spark, tiny_dir).where(~dev_flag())
    sums = dict.fromkeys(voting, 0.0)
    for name in ("logistic", "forest", "boosted"):
        member = PipelineModel.load(str(tmp_path / name))
        for r in positive_probability(member, rows).select("app_id", "p").collect():
            sums[r["app_id"]] += r["p"] / 3
    assert voting and voting == pytest.approx(sums)


def test_performance_report_holds_every_section(spark, tiny_dir):
    report = report_jobs.model_performance_report(spark, tiny_dir)
    sections = {r[0] for r in report.select("section").distinct().collect()}
    assert sections >= {"performance_dev", "performance_val", "scorecard", "information_value", "statistics", "missing", "correlation", "separation"}
