"""Model evaluation: gains, discrimination, deciles, ranks, stability, cutoffs and error metrics.

Scores are counted per distinct value first (a map-side combined aggregate), so ties are always
handled together and later steps work on a table of distinct scores. Running totals over that
table use bucketed windows (``credere.functions.prefix``).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credere.functions.expressions import bin_index
from credere.functions.prefix import running_totals
from credere.functions.quantiles import decile_probs, dedupe_edges, exact_quantiles, long_values
from credere.operators.binning import Bins
from credere.operators.combine import global_row_number

PSI_FLOOR = 1e-9


def score_counts(df: DataFrame, score: str, target: str) -> DataFrame:
    """``(s, n, bad, good)`` per distinct non-NULL score over rows with target 0 or 1."""
    rows = df.where(F.col(score).isNotNull() & F.col(target).isin(0, 1))
    return rows.groupBy(F.col(score).alias("s")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(target) == 1).alias("bad"),
        F.count_if(F.col(target) == 0).alias("good"),
    )


def _totals(counts: DataFrame) -> tuple[int, int]:
    r = counts.agg(F.sum("bad").alias("B"), F.sum("good").alias("G")).collect()[0]
    return int(r["B"] or 0), int(r["G"] or 0)


def gains_table(df: DataFrame, score: str, target: str) -> DataFrame:
    """Per distinct score, highest first: counts, cumulative counts and class rates, KS gap."""
    counts = score_counts(df, score, target).withColumns({"_neg": -F.col("s").cast("double"), "_one": F.lit(1)})
    B, G = _totals(counts)
    cum = running_totals(counts, [], "_neg", ["n", "bad", "good", "_one"])
    cbr = F.col("cum_bad") / F.lit(B) if B else F.lit(None).cast("double")
    cgr = F.col("cum_good") / F.lit(G) if G else F.lit(None).cast("double")
    return cum.select(
        F.col("cum__one").cast("int").alias("rank"),
        F.col("s").alias(score),
        "n",
        "bad",
        "good",
        F.col("cum_n").cast("long").alias("cum_n"),
        F.col("cum_bad").cast("long").alias("cum_bad"),
        F.col("cum_good").cast("long").alias("cum_good"),
        cbr.alias("cum_bad_rate"),
        cgr.alias("cum_good_rate"),
        F.abs(cbr - cgr).alias("ks_gap"),
    )


def discrimination(df: DataFrame, score: str, target: str, higher_is: str = "good") -> dict:
    """AUC (ties count one half), Gini and KS at distinct scores.

    ``higher_is="good"``: AUC is the chance a random good row scores above a random bad row;
    ``"bad"``: the chance a bad row scores above a good one. The per-score table is computed
    once; AUC and KS come from one aggregate over its running totals.
    """
    if higher_is not in ("good", "bad"):
        raise ValueError("higher_is must be 'good' or 'bad'")
    counts = score_counts(df, score, target).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        B, G = _totals(counts)
        if B == 0 or G == 0:
            return {"auc": None, "gini": None, "ks": None, "n_good": G, "n_bad": B}
        cum = running_totals(counts.withColumn("_o", F.col("s").cast("double")), [], "_o", ["bad", "good"])
        # each bad row beats the good rows strictly below its score and ties half of those at it
        beats = F.col("bad") * ((F.col("cum_good") - F.col("good")) + F.col("good") / 2.0)
        gap = F.abs(F.col("cum_good") / F.lit(G) - F.col("cum_bad") / F.lit(B))
        row = cum.agg(F.sum(beats).alias("num"), F.max(gap).alias("ks")).collect()[0]
        auc_bad = row["num"] / (B * G)
        auc = auc_bad if higher_is == "bad" else 1.0 - auc_bad
        return {"auc": float(auc), "gini": 2 * float(auc) - 1, "ks": float(row["ks"]), "n_good": G, "n_bad": B}
    finally:
        counts.unpersist()


def discrimination_frame(df: DataFrame, score: str, target: str, higher_is: str = "good") -> DataFrame:
    d = discrimination(df, score, target, higher_is)
    return df.sparkSession.createDataFrame(
        [(d["auc"], d["gini"], d["ks"], d["n_good"], d["n_bad"])],
        "auc double, gini double, ks double, n_good long, n_bad long",
    )


def auc(df: DataFrame, prob: str, label: str) -> float | None:
    """AUC of a probability for label 1 (higher means positive)."""
    return discrimination(df, prob, label, "bad")["auc"]


def fit_score_bins(df: DataFrame, score: str, n_bins: int = 10) -> Bins:
    q = exact_quantiles(long_values(df, [score]), decile_probs(n_bins)).get(score)
    return Bins(score, tuple(dedupe_edges(q or [])))


def decile_table(df: DataFrame, score: str, target: str, n_bins: int = 10) -> DataFrame:
    """Per quantile bin of the score, lowest first from 1: count, score range and mean, good,
    bad and bad rate."""
    bins = fit_score_bins(df.where(F.col(target).isin(0, 1)), score, n_bins)
    scored = df.where(F.col(score).isNotNull() & F.col(target).isin(0, 1)).withColumn("bin", bins.index(F.col(score)))
    return scored.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        F.avg(score).alias("mean_score"),
        F.count_if(F.col(target) == 0).alias("good"),
        F.count_if(F.col(target) == 1).alias("bad"),
    ).withColumn("bad_rate", F.col("bad") / F.col("n")).select(
        F.col("bin").cast("int"), "n", "min_score", "max_score", "mean_score", "good", "bad", "bad_rate"
    )


def score_rank(df: DataFrame, score: str, n_ranks: int = 10, name: str = "score_rank") -> DataFrame:
    """Adds a 1-based quantile rank of the score; equal scores share a rank."""
    bins = fit_score_bins(df, score, n_ranks)
    return df.withColumn(name, bins.index(F.col(score)).cast("int"))


def _psi_term(d: Column, v: Column) -> Column:
    return (d - v) * F.ln(d / v)


def stability(dev: DataFrame, val: DataFrame, score: str, n_bins: int = 10) -> DataFrame:
    """PSI per development decile: ``(d - v) * ln(d / v)`` with shares floored at 1e-9 and open
    outer bins, so every validation row has a bin."""
    bins = fit_score_bins(dev, score, n_bins)
    dv = dev.where(F.col(score).isNotNull()).select(bins.index(F.col(score)).alias("bin"), F.lit(1).alias("_d"), F.lit(0).alias("_v"))
    vv = val.where(F.col(score).isNotNull()).select(bins.index(F.col(score)).alias("bin"), F.lit(0).alias("_d"), F.lit(1).alias("_v"))
    counts = dv.unionByName(vv).groupBy("bin").agg(F.sum("_d").alias("dev_n"), F.sum("_v").alias("val_n"))
    spark = dev.sparkSession
    all_bins = spark.createDataFrame([(i,) for i in range(1, bins.n_bins + 1)], "bin int")
    t = counts.agg(F.sum("dev_n").alias("D"), F.sum("val_n").alias("V")).collect()[0]
    D, V = int(t["D"] or 0), int(t["V"] or 0)
    out = all_bins.join(counts, "bin", "left").select(
        "bin",
        F.coalesce("dev_n", F.lit(0)).cast("long").alias("dev_n"),
        F.coalesce("val_n", F.lit(0)).cast("long").alias("val_n"),
    )
    d = F.greatest(F.col("dev_n") / F.lit(max(D, 1)), F.lit(PSI_FLOOR))
    v = F.greatest(F.col("val_n") / F.lit(max(V, 1)), F.lit(PSI_FLOOR))
    return out.withColumns({"d": d, "v": v}).withColumn("psi", _psi_term(F.col("d"), F.col("v")))


def stability_by_period(dev: DataFrame, later: DataFrame, score: str, period_col: str, n_bins: int = 10) -> DataFrame:
    """PSI of each later period against the development scores, with ``n`` rows per period.

    Development shares are a small per-bin constant; a period's bins without rows add the
    floored term, so no period-by-bin grid is materialized.
    """
    bins = fit_score_bins(dev, score, n_bins)
    dev_counts = {
        int(r["bin"]): int(r["n"])
        for r in dev.where(F.col(score).isNotNull()).groupBy(bins.index(F.col(score)).alias("bin")).count().withColumnRenamed("count", "n").collect()
    }
    D = sum(dev_counts.values()) or 1
    shares = {i: max(dev_counts.get(i, 0) / D, PSI_FLOOR) for i in range(1, bins.n_bins + 1)}
    empty_total = sum((d - PSI_FLOOR) * math.log(d / PSI_FLOOR) for d in shares.values())
    d_expr = F.lit(PSI_FLOOR)
    for i, d in shares.items():
        d_expr = F.when(F.col("bin") == i, F.lit(d)).otherwise(d_expr)
    rows = later.where(F.col(score).isNotNull()).select(F.col(period_col).alias("_p"), bins.index(F.col(score)).alias("bin"))
    per_bin = rows.groupBy("_p", "bin").agg(F.count(F.lit(1)).alias("c"))
    per_bin = per_bin.withColumn("_n", F.sum("c").over(Window.partitionBy("_p")))
    d = d_expr
    v = F.greatest(F.col("c") / F.col("_n"), F.lit(PSI_FLOOR))
    adj = _psi_term(d, v) - (d - F.lit(PSI_FLOOR)) * F.ln(d / F.lit(PSI_FLOOR))
    return per_bin.groupBy(F.col("_p").alias(period_col)).agg(
        F.first("_n").cast("long").alias("n"), (F.lit(empty_total) + F.sum(adj)).alias("psi")
    )


def best_cutoff(df: DataFrame, prob: str, label: str, n_thresholds: int = 200) -> DataFrame:
    """Evenly spaced thresholds from min to max of ``prob``; rows with ``prob >= t`` are positive.
    Per threshold: TPR, FPR, KS = |TPR - FPR|, F1; ``best`` marks the largest KS (lowest
    threshold on ties). One histogram over threshold slots, then reverse running sums."""
    rows = df.where(F.col(prob).isNotNull() & F.col(label).isin(0, 1))
    mm = rows.agg(F.min(prob).alias("lo"), F.max(prob).alias("hi")).collect()[0]
    lo, hi = mm["lo"], mm["hi"]
    spark = df.sparkSession
    schema = "k int, threshold double, tpr double, fpr double, ks double, f1 double, best boolean"
    if lo is None:
        return spark.createDataFrame([], schema)
    step = (hi - lo) / (n_thresholds - 1)
    x = F.col(prob)
    if step > 0:
        k0 = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(step)), F.lit(0)), F.lit(n_thresholds - 1)).cast("int")

        def t_of(k: Column) -> Column:
            return F.lit(lo) + k.cast("double") * F.lit(step)

        k1 = F.when((k0 < n_thresholds - 1) & (t_of(k0 + 1) <= x), k0 + 1).otherwise(k0)
        slot = F.when(t_of(k1) > x, k1 - 1).otherwise(k1)
    else:
        slot = F.lit(n_thresholds - 1)
    hist = rows.groupBy(slot.alias("slot")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    ).collect()
    pos = {int(r["slot"]): int(r["pos"]) for r in hist}
    neg = {int(r["slot"]): int(r["neg"]) for r in hist}
    P, N = sum(pos.values()), sum(neg.values())
    curve, tp, fp = [], 0, 0
    for k in range(n_thresholds - 1, -1, -1):
        tp += pos.get(k, 0)
        fp += neg.get(k, 0)
        fn = P - tp
        tpr = tp / P if P else 0.0
        fpr = fp / N if N else 0.0
        den = 2 * tp + fp + fn
        f1 = 2 * tp / den if den else 0.0
        curve.append((k, lo + k * step, tpr, fpr, abs(tpr - fpr), f1))
    curve.sort()
    best_k = max(curve, key=lambda c: (c[4], -c[0]))[0]
    return spark.createDataFrame([(*c, c[0] == best_k) for c in curve], schema)


def classification_metrics(df: DataFrame, prob: str, label: str, threshold: float = 0.5, eps: float = 1e-15) -> DataFrame:
    """Accuracy, precision, recall, F1 (0 when undefined), AUC, KS and log loss of a probability."""
    rows = df.where(F.col(prob).isNotNull() & F.col(label).isin(0, 1))
    pred = F.col(prob) >= F.lit(threshold)
    y = F.col(label) == 1
    q = F.least(F.greatest(F.col(prob), F.lit(eps)), F.lit(1 - eps))
    r = rows.agg(
        F.count_if(pred & y).alias("tp"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"),
        F.count_if(~pred & ~y).alias("tn"),
        F.avg(-(F.col(label) * F.ln(q) + (1 - F.col(label)) * F.ln(1 - q))).alias("logloss"),
    ).collect()[0]
    tp, fp, fn, tn = (int(r[k]) for k in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    d = discrimination(rows, prob, label, "bad")
    metrics = [
        ("accuracy", (tp + tn) / n if n else 0.0),
        ("precision", precision),
        ("recall", recall),
        ("f1", f1),
        ("auc", d["auc"]),
        ("ks", d["ks"]),
        ("logloss", r["logloss"]),
    ]
    return df.sparkSession.createDataFrame(metrics, "metric string, value double")


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """``n``, RMSE and R² (NULL for a constant label)."""
    rows = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(label) - F.col(prediction)
    out = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    )
    return out.select("n", "rmse", F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"))


def uplift_table(df: DataFrame, key: str, score: str, treatment: str, outcome: str, n_bins: int = 10) -> DataFrame:
    """Equal-count bins of row position by descending score (then key), from 0: arm sizes,
    outcome rates (0 for an empty arm) and their difference."""
    n = df.count()
    pos = global_row_number(df, [F.col(score).desc(), F.col(key).asc()], "_pos")
    inner = [k * (n - 1) / n_bins for k in range(1, n_bins)]
    idx = bin_index(F.col("_pos") - 1, inner) - 1
    out = pos.withColumn("bin", idx.cast("int")).groupBy("bin").agg(
        F.count_if(F.col(treatment) == 1).alias("n_treat"),
        F.count_if(F.col(treatment) == 0).alias("n_control"),
        F.avg(F.when(F.col(treatment) == 1, F.col(outcome))).alias("_rt"),
        F.avg(F.when(F.col(treatment) == 0, F.col(outcome))).alias("_rc"),
    )
    rt, rc = F.coalesce("_rt", F.lit(0.0)), F.coalesce("_rc", F.lit(0.0))
    return out.select("bin", "n_treat", "n_control", rt.alias("rate_treat"), rc.alias("rate_control"), (rt - rc).alias("uplift"))


def score_stats(df: DataFrame, score: str) -> DataFrame:
    """n, mean, sample sd, min, exact quartiles and max of a score."""
    q = exact_quantiles(long_values(df, [score]), [0.25, 0.5, 0.75]).get(score, [None] * 3)
    r = df.agg(
        F.count(score).alias("n"), F.avg(score).alias("mean"), F.stddev_samp(score).alias("sd"),
        F.min(score).cast("double").alias("min"), F.max(score).cast("double").alias("max"),
    ).collect()[0]
    return df.sparkSession.createDataFrame(
        [(int(r["n"]), r["mean"], r["sd"], r["min"], q[0], q[1], q[2], r["max"])],
        "n long, mean double, sd double, min double, q1 double, median double, q3 double, max double",
    )


def weighted_sum(cols: Sequence[str], weights: Sequence[float]) -> Column:
    """Weighted sum of member probabilities; weights are used as given (not normalized)."""
    total = F.lit(0.0)
    for c, w in zip(cols, weights, strict=True):
        total = total + F.col(c) * F.lit(float(w))
    return total


def spread_outputs(vector: Column, names: Mapping[str, tuple[int, float]]) -> dict[str, Column]:
    """Named score columns from an output vector: ``name -> vector[index] * weight``."""
    return {n: F.element_at(vector, i + 1) * F.lit(float(w)) for n, (i, w) in names.items()}
