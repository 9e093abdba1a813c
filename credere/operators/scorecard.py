"""Points scorecards built on weight of evidence.

A scorecard is a small table ``(variable, bin, lo, hi, woe, points)`` plus frozen edges.
Scoring compiles it to one ``CASE`` per variable and sums them: a narrow projection with no
shuffle, identical for a batch or a stream.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credere.functions.expressions import LN2
from credere.operators.binning import Bins, apply_woe, fit_woe


def fixed_points(woe_rows: DataFrame, coefs: Mapping[str, float], pdo: float = 40.0, base_gain: float = 1.0) -> DataFrame:
    """Points without a regression: ``round_half_even(-coef * woe * pdo / ln 2 * base_gain)``."""
    factor = pdo / LN2
    coef = F.lit(None).cast("double")
    for v, c in coefs.items():
        coef = F.when(F.col("variable") == v, F.lit(float(c))).otherwise(coef)
    return woe_rows.withColumn(
        "points", F.bround(-coef * F.col("woe") * F.lit(factor * base_gain), 0).cast("int")
    )


def points_expression(bins: Mapping[str, Bins], points: Mapping[str, Mapping[int, int]], base: int = 0) -> Column:
    """Integer sum of matched bin points; NULL values and unmatched bins score 0."""
    total = F.lit(int(base))
    for v, b in bins.items():
        idx = b.index(F.col(v))
        expr = None
        for i, p in sorted(points.get(v, {}).items()):
            expr = F.when(idx == i, F.lit(int(p))) if expr is None else expr.when(idx == i, F.lit(int(p)))
        if expr is not None:
            total = total + expr.otherwise(F.lit(0))
    return total.cast("int")


def card_points(card: DataFrame) -> dict[str, dict[int, int]]:
    out: dict[str, dict[int, int]] = {}
    for r in card.select("variable", "bin", "points").collect():
        out.setdefault(r["variable"], {})[int(r["bin"])] = int(r["points"])
    return out


def fit_logistic_scorecard(
    train: DataFrame,
    features: Sequence[str],
    target: str,
    n_bins: int = 10,
    iv_threshold: float = 0.02,
    base_score: float = 600.0,
    pdo: float = 20.0,
    C: float = 1.0,
):
    """WOE bins, an IV screen (bin IVs rounded to 4 places before summing), and an L2 logistic
    fit on standardized WOE. Returns ``(card, bins, base_points, kept)`` where ``card`` is a
    DataFrame ``(variable, bin, lo, hi, woe, points)``.

    ``points = round(-(coef / sd) * woe * pdo / ln 2)``; the base row carries
    ``base_score - pdo / ln 2 * (b0 - sum(coef * mean / sd))`` so the intercept is not lost.
    """
    bins, woe, table = fit_woe(train, features, target, n_bins)
    ivs = (
        table.groupBy("variable").agg(F.sum(F.round("iv", 4)).alias("iv")).collect()
    )
    kept = sorted(r["variable"] for r in ivs if r["iv"] >= iv_threshold)
    if not kept:
        raise ValueError("no variable passes the information value screen")
    kb = {v: bins[v] for v in kept}
    woe_df = apply_woe(train, kb, woe).select(*[f"woe_{v}" for v in kept], F.col(target).cast("double").alias("label"))
    moments = woe_df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f"woe_{v}").alias(f"m_{v}") for v in kept],
        *[F.stddev_pop(f"woe_{v}").alias(f"s_{v}") for v in kept],
    ).collect()[0]
    n = moments["n"]
    means = {v: moments[f"m_{v}"] or 0.0 for v in kept}
    sds = {v: (moments[f"s_{v}"] or 0.0) or 1.0 for v in kept}
    std = woe_df.select(
        *[((F.col(f"woe_{v}") - F.lit(means[v])) / F.lit(sds[v])).alias(v) for v in kept], "label"
    )
    vec = VectorAssembler(inputCols=kept, outputCol="features").transform(std)
    lr = LogisticRegression(regParam=1.0 / (C * n), elasticNetParam=0.0, standardization=False, maxIter=200, tol=1e-9)
    model = lr.fit(vec)
    coefs = dict(zip(kept, model.coefficients.toArray().tolist()))
    factor = pdo / LN2
    rows = []
    for r in table.where(F.col("variable").isin(kept)).collect():
        v = r["variable"]
        pts = int(round(-(coefs[v] / sds[v]) * r["woe"] * factor))
        rows.append((v, str(int(r["bin"])), float(r["lo"]), float(r["hi"]), float(r["woe"]), pts))
    b0 = model.intercept - sum(coefs[v] * means[v] / sds[v] for v in kept)
    base_points = int(round(base_score - factor * b0))
    rows.append(("base", "base", None, None, None, base_points))
    card = train.sparkSession.createDataFrame(
        rows, "variable string, bin string, lo double, hi double, woe double, points int"
    )
    return card, kb, base_points, kept, coefs


def clip_probability(p: Column, eps: float = 1e-6) -> Column:
    return F.when(p < F.lit(eps), F.lit(eps)).when(p > F.lit(1 - eps), F.lit(1 - eps)).otherwise(p)


def probability_to_score(p: Column, pdo: float = 20.0, anchor: float = 600.0, eps: float = 1e-6) -> Column:
    """``round_half_even(anchor - pdo / ln 2 * ln(p / (1 - p)))`` with p clipped to ``[eps, 1 - eps]``."""
    pc = clip_probability(p, eps)
    return F.bround(F.lit(anchor) - F.lit(pdo / math.log(2)) * F.ln(pc / (F.lit(1.0) - pc)), 0).cast("int")
