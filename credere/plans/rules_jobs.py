"""Rule-mining jobs: mine readable default rules, count them by period, select and apply them."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.operators import rule_mining
from credere.operators import rules as R
from credere.operators.binning import fit_quantile_bins
from credere.operators.mart import NUMERIC_FEATURES, dev_flag, with_period
from credere.operators.metrics import auc
from credere.operators.monitoring import rule_overlap
from credere.plans.common import applications_mart, mature_mart, small_table_rows
from credere.session import work_dir
from credere.sources.files import write_mart
from credere.sources.tables import load_table

TARGET = "default_yn"
TREE_FEATURES = [*NUMERIC_FEATURES, "debt_ratio"]
DECILE_VARS = ["income", "total_debt", "overdue_cnt", "inquiry_cnt_6m", "age", "debt_ratio"]


def policy_rules(spark: SparkSession, data_dir: str) -> list[R.Rule]:
    rows = small_table_rows(load_table(spark, data_dir, "override_rules"))
    return [R.Rule(int(r["rule_no"]), r["condition"]) for r in sorted(rows, key=lambda r: r["rule_no"])]


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf rules of a depth-4 tree (at least 50 rows per leaf) with counts, bad rate, support, lift."""
    mature = mature_mart(spark, data_dir)
    rules = R.tree_rules(mature, TREE_FEATURES, TARGET, work_dir(spark, "tree_rules"), 4, 50)
    counts = R.rule_counts(mature, rules, TARGET)
    conds = spark.createDataFrame([(r.rule_id, r.condition) for r in rules], "rule_id int, condition string")
    return conds.join(counts, "rule_id").select(
        "rule_id", "condition", F.col("total").alias("n"), "bad", "bad_rate", "support", "lift"
    )


def binned_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules from quintile-bin items to default with support >= 0.05 and confidence >= 0.3."""
    mature = mature_mart(spark, data_dir)
    return R.association_rules(mature, ["debt_ratio", "util_rate", "inquiry_cnt_6m", "age"], TARGET, 5, 0.05, 0.3)


def searched_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tree rules mined on the development period, kept at bad rate >= 0.1, top 50 by lift,
    counted on development and validation samples; the selected rule set is written out."""
    mature = with_period(mature_mart(spark, data_dir))
    dev = mature.where(F.col("sample") == "dev")
    work = out_dir or work_dir(spark, "rule_search")
    mined = R.tree_rules(dev, TREE_FEATURES, TARGET, work, 4, 50)
    dev_counts = {r["rule_id"]: r for r in R.rule_counts(dev, mined, TARGET).collect()}
    kept = [r for r in mined if (dev_counts[r.rule_id]["bad_rate"] or 0) >= 0.1]
    kept.sort(key=lambda r: (-(dev_counts[r.rule_id]["lift"] or 0), r.rule_id))
    kept = kept[:50]
    if not kept:
        return spark.createDataFrame([], "rule_id int, sample string, condition string, total long, good long, bad long, bad_rate double, support double, lift double")
    conds = spark.createDataFrame([(r.rule_id, r.condition) for r in kept], "rule_id int, condition string")
    write_mart(conds, os.path.join(work, "selected_rules"))
    counts = R.rule_counts(mature, kept, TARGET, by="sample")
    return counts.join(conds, "rule_id").select(
        "rule_id", "sample", "condition", "total", "good", "bad", "bad_rate", "support", "lift"
    )


MINED_VARS = ["income", "total_debt", "overdue_cnt", "inquiry_cnt_6m", "age", "debt_ratio", "util_rate"]


def mined_bin_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rules from deciles of single variables and from sets of quintiles, the top 50 of each by lift.

    A set of quintiles needs 5% of all rows as bad ones and a bad rate of 30%. The rules are also written to the job's folder."""
    mature = mature_mart(spark, data_dir).select(TARGET, *MINED_VARS)
    rows, bad = mature.agg(F.count("*"), F.count_if(F.col(TARGET) == 1)).first()
    deciles, quintiles = (fit_quantile_bins(mature, MINED_VARS, n) for n in (10, 5))
    single = rule_mining.single_bins(mature, deciles, TARGET)
    sets = rule_mining.frequent_sets(mature, quintiles, TARGET, 0.05 * rows).where(F.col("bad") >= 0.3 * F.col("total"))
    rules = rule_mining.ranked_rules(single, "woe_rule", deciles, rows, bad, "total").union(
        rule_mining.ranked_rules(sets, "association", quintiles, rows, bad, "bad")
    )
    path = os.path.join(work_dir(spark, "mined_rules"), "rules")
    write_mart(rules, path)
    return spark.read.parquet(path)


def policy_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each pair of policy rules hits the same applications, to find redundant rules."""
    return rule_overlap(applications_mart(spark, data_dir), policy_rules(spark, data_dir), TARGET)


def policy_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, goods and bads of each policy override rule on development and validation samples."""
    mature = with_period(mature_mart(spark, data_dir))
    counts = R.rule_counts(mature, policy_rules(spark, data_dir), TARGET, by="sample")
    return counts.select(F.col("rule_id").alias("rule_no"), "sample", "total", "good", "bad", "bad_rate", "support", "lift")


def policy_rule_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every single policy rule and every AND-pair, evaluated on the mature mart."""
    return R.combine_rules(mature_mart(spark, data_dir), policy_rules(spark, data_dir), TARGET, 2)


def greedy_decile_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five decile rules picked greedily by bad rate on the rows not yet covered."""
    mature = mature_mart(spark, data_dir)
    cands = R.decile_candidates(mature, DECILE_VARS, 10)
    picks = R.select_rules_greedy(mature, cands, TARGET, 5)
    rows = [(step, c[0], c[1], n, rate) for step, c, n, rate in picks]
    return spark.createDataFrame(rows, "step int, variable string, bin int, n_hit long, bad_rate double")


def genetic_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded genetic search for up to five decile rules whose union maximizes
    bad rate times the square root of support; the chosen rules with the set's counts."""
    mature = mature_mart(spark, data_dir)
    cands = R.decile_candidates(mature, DECILE_VARS, 10)
    chosen, fit, _ = R.select_rules_genetic(mature, cands, TARGET, 50, 30, 5, 0.1, 42)
    union = " OR ".join(f"({cands[i][-1]})" for i in chosen)
    row = mature.agg(
        F.count(F.lit(1)).alias("N"), F.count_if(R.hit(union)).alias("n"), F.count_if(R.hit(union) & (F.col(TARGET) == 1)).alias("b")
    ).collect()[0]
    rows = [(cands[i][0], cands[i][1], cands[i][-1], int(row["n"]), row["b"] / row["n"] if row["n"] else None, row["n"] / row["N"], fit) for i in chosen]
    return spark.createDataFrame(rows, "variable string, bin int, condition string, set_hits long, set_bad_rate double, set_support double, fitness double")


def policy_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which policy rules each current application hits, whether any, and how many. The number of
    applications and the share that hits some rule are written to the job's folder."""
    mart = applications_mart(spark, data_dir)
    out = R.apply_rules(mart, policy_rules(spark, data_dir))
    rate = out.agg(F.count(F.lit(1)).alias("applications"), F.avg("any_rule_hit").alias("hit_rate"))
    write_mart(rate, os.path.join(work_dir(spark, "policy_rule_hits"), "hit_rate"))
    return out.select("app_id", "hits", "any_rule_hit", "rule_hit_count")


def rulefit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """RuleFit on the development period: kept rules with their weight and training support."""
    mature = mature_mart(spark, data_dir)
    train = mature.where(dev_flag()).cache()
    rules, coefs, intercept = R.fit_rulefit(train, TREE_FEATURES, TARGET, work_dir(spark, "rulefit"), 5, 100)
    counts = {r["rule_id"]: r["support"] for r in R.rule_counts(train, rules, TARGET).collect()}
    rows = [(r.rule_id, r.condition, c, counts[r.rule_id]) for r, c in zip(rules, coefs)]
    train.unpersist()
    return spark.createDataFrame(rows, "rule_id int, condition string, coef double, support double")


def rulefit_validation_auc(spark: SparkSession, data_dir: str) -> float:
    mature = mature_mart(spark, data_dir)
    train = mature.where(dev_flag())
    rules, coefs, intercept = R.fit_rulefit(train, TREE_FEATURES, TARGET, work_dir(spark, "rulefit"), 5, 100)
    val = mature.where(~dev_flag()).withColumn("p", R.rule_score(rules, coefs, intercept))
    return auc(val, "p", TARGET)


def describe_rules(rules: list[R.Rule]) -> str:
    return json.dumps([{"rule_id": r.rule_id, "condition": r.condition} for r in rules])
