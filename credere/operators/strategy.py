"""Grades and decision strategies, compiled to column expressions.

Policies are small specifications (grade maps, tiers, matrices, override rules). Each becomes a
``when`` chain evaluated row by row inside generated code: no join and no shuffle, the same for
a batch or a stream.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credere.functions.expressions import bin_index

#: Default grade map: grade, lower bound (included), upper bound (excluded), checked in order.
DEFAULT_GRADE_MAP = (("A", 800.0, 1000.0), ("B", 600.0, 800.0), ("C", 400.0, 600.0), ("D", 0.0, 400.0))


def grade_by_ranges(
    score: str | Column,
    grade_map: Sequence[tuple[str, float, float]] = DEFAULT_GRADE_MAP,
    closed: str = "left",
    match: str = "first",
    default: str | None = "UNKNOWN",
) -> Column:
    """Grade from ``(grade, lo, hi)`` ranges: ``closed="left"`` is ``[lo, hi)``, ``"both"`` is
    ``[lo, hi]``; ``match="first"`` or ``"last"`` picks among overlapping ranges."""
    x = F.col(score) if isinstance(score, str) else score
    items = list(grade_map) if match == "first" else list(reversed(grade_map))
    expr = None
    for g, lo, hi in items:
        cond = (x >= F.lit(lo)) & ((x < F.lit(hi)) if closed == "left" else (x <= F.lit(hi)))
        expr = F.when(cond, F.lit(g)) if expr is None else expr.when(cond, F.lit(g))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def grade_by_bins(score: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed bin (lowest edge included) holding the score; NULL outside."""
    x = F.col(score) if isinstance(score, str) else score
    idx = bin_index(x, edges[1:-1])
    inside = (x >= F.lit(edges[0])) & (x <= F.lit(edges[-1]))
    expr = None
    for i, lab in enumerate(labels, start=1):
        expr = F.when(idx == i, F.lit(lab)) if expr is None else expr.when(idx == i, F.lit(lab))
    return F.when(inside, expr)


def grade_for_rate(rate: float | None, grade_info: Sequence[tuple[str, float, float]]) -> str | None:
    """The last grade whose closed range contains the rate."""
    out = None
    if rate is None:
        return None
    for g, lo, hi in grade_info:
        if lo <= rate <= hi:
            out = g
    return out


def decide_by_cutoff(score: str | Column, cutoff: float, approve: str = "APPROVE", reject: str = "REJECT") -> Column:
    """``score >= cutoff`` approves; anything else, NULL included, rejects."""
    x = F.col(score) if isinstance(score, str) else score
    return F.when(x >= F.lit(cutoff), F.lit(approve)).otherwise(F.lit(reject))


def decide_by_grade(grade: str | Column, approve: Sequence[str] = ("A", "B")) -> Column:
    g = F.col(grade) if isinstance(grade, str) else grade
    return F.when(g.isin(*approve), F.lit("APPROVE")).otherwise(F.lit("REJECT"))


def score_band(score: str | Column, bands: tuple[float, float] = (500.0, 700.0)) -> Column:
    """``'700+'``, ``'500-700'`` or ``'500-'`` (NULL in the lowest band) for bands ``(lo, hi)``."""
    x = F.col(score) if isinstance(score, str) else score
    lo, hi = bands
    return (
        F.when(x >= F.lit(hi), F.lit(f"{hi:g}+"))
        .when(x >= F.lit(lo), F.lit(f"{lo:g}-{hi:g}"))
        .otherwise(F.lit(f"{lo:g}-"))
    )


def decide_by_matrix(grade: str | Column, band: str | Column, matrix: Mapping[str, Mapping[str, str]], default: str = "REVIEW") -> Column:
    """Decision from a grade-by-band matrix; an unknown grade or band gives ``default``."""
    g = F.col(grade) if isinstance(grade, str) else grade
    b = F.col(band) if isinstance(band, str) else band
    expr = None
    for gr, row in matrix.items():
        for bd, dec in row.items():
            cond = (g == F.lit(gr)) & (b == F.lit(bd))
            expr = F.when(cond, F.lit(dec)) if expr is None else expr.when(cond, F.lit(dec))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


@dataclass(frozen=True)
class Tier:
    score_min: float
    grade: str
    limit_pct: float | None
    rate: float | None
    reject: bool


def decide_by_tier(score: str | Column, tiers: Sequence[Tier]) -> Column:
    """Struct ``(grade, decision, limit_pct, rate)`` from the tier with the highest ``score_min``
    not above the score; none gives ``REJECT_ALL``, ``REJECT``, 0 and NULL rate."""
    x = F.col(score) if isinstance(score, str) else score
    expr = None
    for t in sorted(tiers, key=lambda t: -t.score_min):
        val = F.struct(
            F.lit(t.grade).alias("grade"),
            F.lit("REJECT" if t.reject else "APPROVE").alias("decision"),
            F.lit(t.limit_pct).cast("double").alias("limit_pct"),
            F.lit(t.rate).cast("double").alias("rate"),
        )
        cond = x >= F.lit(t.score_min)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    none = F.struct(
        F.lit("REJECT_ALL").alias("grade"),
        F.lit("REJECT").alias("decision"),
        F.lit(0.0).alias("limit_pct"),
        F.lit(None).cast("double").alias("rate"),
    )
    return none if expr is None else expr.otherwise(none)


@dataclass(frozen=True)
class Override:
    rule_no: int
    condition: str
    decision: str
    reason: str | None


def apply_overrides(df: DataFrame, rules: Sequence[Override], decision_col: str = "decision") -> DataFrame:
    """Run override rules in order; each match sets the decision, ``override_flag = 1`` and
    ``override_reason`` (the condition text when the reason is NULL); the last match wins. A
    NULL condition is no match."""
    decision = F.col(decision_col)
    flag = F.lit(0)
    reason = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: r.rule_no):
        hit = F.coalesce(F.expr(r.condition), F.lit(False))
        decision = F.when(hit, F.lit(r.decision)).otherwise(decision)
        flag = F.when(hit, F.lit(1)).otherwise(flag)
        reason = F.when(hit, F.lit(r.reason if r.reason is not None else r.condition)).otherwise(reason)
    return df.withColumns({decision_col: decision, "override_flag": flag, "override_reason": reason})


def override_change_counts(df: DataFrame, rules: Sequence[Override], decision_col: str = "decision") -> DataFrame:
    """How many decisions each rule changed when the rules are applied in turn (one pass)."""
    decision = F.col(decision_col)
    aggs = []
    for r in sorted(rules, key=lambda r: r.rule_no):
        hit = F.coalesce(F.expr(r.condition), F.lit(False))
        new = F.when(hit, F.lit(r.decision)).otherwise(decision)
        aggs.append(F.count_if(~new.eqNullSafe(decision)).alias(f"r{r.rule_no}"))
        decision = new
    row = df.agg(*aggs).collect()[0]
    return df.sparkSession.createDataFrame(
        [(r.rule_no, int(row[f"r{r.rule_no}"])) for r in sorted(rules, key=lambda r: r.rule_no)],
        "rule_no int, changed long",
    )


def strategy_summary(df: DataFrame, grade: str = "grade", decision: str = "decision", flag: Column | None = None) -> DataFrame:
    """Counts by grade and decision with subtotals and a grand total (grouping sets), the share of
    decisions starting with ``APPROVE`` and the number of flagged rows."""
    flag = flag if flag is not None else F.lit(False)
    tmp = df.select(F.col(grade).alias("grade"), F.col(decision).alias("decision"), flag.alias("_flag"))
    out = tmp.groupingSets(
        [["grade", "decision"], ["grade"], ["decision"], []], "grade", "decision"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("decision").startswith("APPROVE").cast("double")).alias("approve_share"),
        F.count_if(F.col("_flag")).alias("flagged"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("grade_decision"))
        .when(F.col("_gid") == 1, F.lit("grade"))
        .when(F.col("_gid") == 2, F.lit("decision"))
        .otherwise(F.lit("total"))
    )
    return out.select(level.alias("level"), "grade", "decision", "n", "approve_share", "flagged")
