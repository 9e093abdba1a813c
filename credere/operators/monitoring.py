"""Watching a policy and a score in use: swapped decisions, overlapping rules, drift per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credere.operators.metrics import PSI_FLOOR, fit_score_bins
from credere.operators.rules import Rule, combine_rules
from credere.operators.combine import left_lookup
from credere.operators.strategy import Override, apply_overrides


def swap_set(decided: DataFrame, overrides: Sequence[Override], amount: str, target: str) -> DataFrame:
    """Rows per decision before and after the overrides, with their amounts and default rates.

    ``decided`` has the column ``decision``; rows whose decision stays the same are counted too."""
    after = apply_overrides(decided.withColumn("decision_before", F.col("decision")), overrides)
    groups = after.groupBy("decision_before", F.col("decision").alias("decision_after"))
    return groups.agg(
        F.count("*").alias("n"), F.sum(amount).alias("requested"), F.count(target).alias("n_mature"),
        F.count_if(F.col(target) == 1).alias("bad"), F.avg(target).alias("default_rate"),
    )


def approval_disparity(decided: DataFrame, borrowers: DataFrame, target: str) -> DataFrame:
    """Approval and default rates by borrowers' gender, region and decade of birth.

    ``impact_ratio`` is a group's approval rate over that of the attribute's largest known group, ties by
    name, and NULL if that rate is 0. Missing values form the group ``unknown``. The default rate covers
    approved rows with an outcome. ``decided`` has ``cust_id``, ``decision`` and the column ``target``."""
    decade = (F.floor(F.col("birth_year") / 10) * 10).cast("string")
    values = {"gender": F.upper(F.trim("gender")), "region_code": F.upper(F.trim("region_code")), "birth_decade": decade}
    groups = borrowers.where("cust_id IS NOT NULL").select("cust_id", *[v.alias(k) for k, v in values.items()])
    rows = left_lookup(decided.select("cust_id", "decision", target), groups, "cust_id", list(values))
    named = [F.struct(F.lit(k).alias("attribute"), F.coalesce(k, F.lit("unknown")).alias("group_value")) for k in values]
    approved = F.col("decision") == "APPROVE"
    rates = rows.select("decision", target, F.inline(F.array(*named))).groupBy("attribute", "group_value").agg(
        F.count("*").alias("n"), F.avg(F.coalesce(approved, F.lit(False)).cast("double")).alias("approval_rate"),
        F.avg(F.when(approved, F.col(target))).alias("default_rate"),
    )
    known = rates.where("group_value <> 'unknown'").groupBy("attribute")
    largest = known.agg(F.min_by("approval_rate", F.struct(-F.col("n"), "group_value")).alias("usual"))
    ratio = F.try_divide("approval_rate", "usual").alias("impact_ratio")
    return rates.join(largest, "attribute", "left").select("attribute", "group_value", "n", "approval_rate", ratio, "default_rate")


def rule_overlap(df: DataFrame, rules: Sequence[Rule], target: str) -> DataFrame:
    """How far each pair of rules hits the same rows; a share of 1 means that the other rule covers this one."""
    counts = combine_rules(df, rules, target, 2)
    hits = counts.where("rule_a = rule_b")
    a, b = hits.select("rule_a", F.col("n").alias("hits_a")), hits.select("rule_b", F.col("n").alias("hits_b"))
    pairs = counts.where("rule_a < rule_b").select("rule_a", "rule_b", F.col("n").alias("both")).join(a, "rule_a").join(b, "rule_b")
    either = F.col("hits_a") + F.col("hits_b") - F.col("both")
    shares = [F.try_divide("both", of.cast("double")).alias(name) for name, of in (("jaccard", either), ("share_a", F.col("hits_a")), ("share_b", F.col("hits_b")))]
    return pairs.select("rule_a", "rule_b", "hits_a", "hits_b", "both", *shares)


def default_drift(df: DataFrame, group: str, period: str, score: str, is_dev: Column, target: str, n_bins: int = 10) -> DataFrame:
    """Default rate and score drift of each ``group`` and ``period``.

    ``psi`` compares a period's scores with the group's development scores, in quantile bins of all groups'
    development scores with open outer bins; it is NULL for a group without development rows. NULL is a group."""
    bins = fit_score_bins(df.where(is_dev), score, n_bins)
    rows = df.select(group, period, target, is_dev.alias("dev"), bins.index(F.col(score)).alias("bin"))
    numbers = range(1, bins.n_bins + 1)
    count = lambda extra: F.array(*[F.count_if((F.col("bin") == k) & extra) for k in numbers])
    periods = rows.groupBy(group, period).agg(
        F.count("*").alias("n"), F.count(target).alias("n_mature"), F.avg(target).alias("default_rate"), count(F.lit(True)).alias("now"), count(F.col("dev")).alias("dev_now")
    )
    dev = periods.groupBy(F.col(group).alias("same_group")).agg(F.array(*[F.sum(F.col("dev_now")[k - 1]) for k in numbers]).alias("then"))
    total = lambda counts: F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
    share = lambda n, counts: F.greatest(n / total(counts), F.lit(PSI_FLOOR))
    term = lambda then, now: (share(then, "then") - share(now, "now")) * F.ln(share(then, "then") / share(now, "now"))
    psi = F.aggregate(F.zip_with("then", "now", term), F.lit(0.0), lambda a, x: a + x)
    joined = periods.join(dev, F.col(group).eqNullSafe(F.col("same_group")))
    return joined.select(group, period, "n", "n_mature", "default_rate", F.when((total("then") > 0) & (total("now") > 0), psi).alias("psi"))
