"""Binning, weight-of-evidence and scorecard jobs on the application mart.

Which variables predict default, and how strongly? These jobs bin the mart's variables, measure
weight of evidence (WOE) and information value (IV) against the default flag, and turn WOE into
scorecard points.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.operators import binning, metrics, scorecard, strategy
from credere.operators.mart import dev_flag
from credere.plans.common import applications_mart, mature_mart, small_table_rows
from credere.session import work_dir
from credere.sources.files import write_mart
from credere.sources.tables import load_table

TARGET = "default_yn"
PROFILED = ["income", "total_debt", "credit_limit", "overdue_cnt", "age"]
RISK_VARS = ["debt_ratio", "overdue_cnt", "util_rate"]


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten quantile bins per numeric mart column and the rows in each."""
    mart = applications_mart(spark, data_dir, ratios=False)
    return binning.quantile_bin_counts(mart, PROFILED, 10)


def width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins between each column's minimum and maximum, empty bins included."""
    mart = applications_mart(spark, data_dir, ratios=False)
    return binning.width_bin_counts(mart, ["income", "credit_limit", "age"], 10)


def monotone_debt_ratio_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest quantile binning of debt ratio (20 bins down to 1) with a monotone bad rate."""
    return binning.monotone_bins(mature_mart(spark, data_dir), "debt_ratio", TARGET, 20)


def woe_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """WOE and IV per decile bin of each risk variable against default (mature rows)."""
    cols = PROFILED + ["debt_ratio", "util_rate"]
    return binning.woe_table(mature_mart(spark, data_dir), cols, TARGET, 10)


def information_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variables ranked by IV, NULLs as their own group; ``kept`` marks IV of at least 0.02."""
    numeric = ["income", "total_debt", "credit_limit", "overdue_cnt", "age", "debt_ratio"]
    categorical = ["channel", "product", "crif_grade"]
    return binning.information_value(mature_mart(spark, data_dir), numeric, categorical, TARGET, 10, 0.02)


def woe_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mart row's risk variables replaced by the WOE of bins frozen on the development period."""
    mart = applications_mart(spark, data_dir)
    train = mart.where(dev_flag() & F.col(TARGET).isNotNull())
    bins, woe, _ = binning.fit_woe(train, RISK_VARS, TARGET, 10)
    return binning.apply_woe(mart, bins, woe).select("app_id", *[f"woe_{v}" for v in RISK_VARS])


def range_recoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class codes from the range table, honouring each interval's brackets."""
    mart = applications_mart(spark, data_dir)
    ranges = [
        (r["var_nm"], r["cc"], r["range_desc"])
        for r in small_table_rows(load_table(spark, data_dir, "range_codes"))
    ]
    out = binning.recode(mart, ranges)
    wanted = ["income", "age", "overdue_cnt", "debt_ratio", "util_rate"]
    return out.select("app_id", *[f"{v}_recode" for v in wanted])


def _fixed_card(mature: DataFrame):
    bins, woe, table = binning.fit_woe(mature, RISK_VARS, TARGET, 10)
    card = scorecard.fixed_points(table, {v: -1.0 for v in RISK_VARS}, pdo=40.0, base_gain=1.0)
    return bins, card


def fixed_points_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard points from WOE with fixed coefficients of -1 and no regression."""
    _, card = _fixed_card(mature_mart(spark, data_dir))
    return card.select("variable", "bin", "lo", "hi", "woe", "points")


def score_with_fixed_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mart row scored as the sum of its bins' points under the frozen fixed card."""
    mart = applications_mart(spark, data_dir)
    bins, card = _fixed_card(mature_mart(spark, data_dir))
    points = scorecard.card_points(card)
    return mart.select("app_id", scorecard.points_expression(bins, points).alias("score"))


def graded_card_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores under the fixed card, in reverse as well, with a grade; the rows per grade are written to the job's folder.

    The reversed score is what the row lacks to the card's maximum, so it rises with risk and is never negative."""
    bins, card = _fixed_card(mature_mart(spark, data_dir))
    points = scorecard.card_points(card)
    best = sum(max(of.values()) for of in points.values())
    score = scorecard.points_expression(bins, points)
    scored = applications_mart(spark, data_dir).select("app_id", score.alias("score"))
    graded = scored.select("app_id", "score", (best - F.col("score")).alias("reverse_score"), strategy.grade_by_ranges(600 + F.col("score")).alias("grade"))
    write_mart(graded.groupBy("grade").count(), os.path.join(work_dir(spark, "graded_scores"), "grades"))
    return graded


def decile_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rule per decile of each numeric variable: hits, bad rate, support and lift."""
    mature = mature_mart(spark, data_dir)
    cols = ["income", "total_debt", "overdue_cnt", "inquiry_cnt_6m", "age", "debt_ratio"]
    table = binning.woe_table(mature, cols, TARGET, 10)
    totals = mature.agg(F.count(F.lit(1)).alias("N"), F.avg(TARGET).alias("rate")).collect()[0]
    return table.select(
        "variable",
        "bin",
        "lo",
        "hi",
        "n",
        "bad",
        "bad_rate",
        (F.col("n") / F.lit(totals["N"])).alias("support"),
        (F.col("bad_rate") / F.lit(totals["rate"])).alias("lift"),
    )


def fit_points_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A points scorecard for default: decile WOE bins, an IV screen and a logistic fit on the
    development period, with a base row holding the intercept's points.

    The card, the frozen bin edges, and AUC, Gini and KS of the summed points on the development and
    validation periods are written to ``out_dir``, the job's own folder if not given."""
    mature = mature_mart(spark, data_dir)
    train = mature.where(dev_flag())
    feats = ["requested_amount", "income", "total_debt", "used_limit", "credit_limit", "overdue_cnt",
             "inquiry_cnt_6m", "age", "fraud_flag", "debt_ratio", "util_rate"]
    card, bins, base, *_ = scorecard.fit_logistic_scorecard(train, feats, TARGET, 10, 0.02, 600.0, 20.0)
    points = scorecard.points_expression(bins, scorecard.card_points(card.where("variable <> 'base'")), base)
    folder = out_dir or work_dir(spark, "points_scorecard")
    write_mart(card, os.path.join(folder, "card"))
    edges = [(v, [float(e) for e in b.edges]) for v, b in bins.items()]
    write_mart(spark.createDataFrame(edges, "variable string, edges array<double>"), os.path.join(folder, "edges"))
    measured = []
    for sample, rows in [("train", train), ("validation", mature.where(~dev_flag()))]:
        found = metrics.discrimination(rows.select(points.alias("score"), TARGET), "score", TARGET)
        measured += [(sample, name, found[name]) for name in ("auc", "gini", "ks")]
    write_mart(spark.createDataFrame(measured, "sample string, metric string, value double"), os.path.join(folder, "metrics"))
    return card


#: Variables that a decline notice may name.
NOTICE_VARS = ["debt_ratio", "util_rate", "overdue_cnt", "inquiry_cnt_6m", "income", "age"]


def decline_reasons(spark: SparkSession, data_dir: str, most: int = 4) -> DataFrame:
    """The variables that cost each declined applicant the most points, up to ``most``, as a decline notice states them.

    The card has points from WOE without a regression; an applicant whose points sum to less than 0 is
    declined. A variable's loss is its best bin's points less the applicant's; ties go by name."""
    bins, _, table = binning.fit_woe(mature_mart(spark, data_dir), NOTICE_VARS, TARGET, 10)
    points = scorecard.card_points(scorecard.fixed_points(table, dict.fromkeys(NOTICE_VARS, -1.0)))
    declined = applications_mart(spark, data_dir).where(scorecard.points_expression(bins, points) < 0)
    losses = [
        F.struct((scorecard.points_expression({v: b}, points) - max(points[v].values())).alias("change"), F.lit(v).alias("variable"))
        for v, b in bins.items()
    ]
    worst = F.slice(F.array_sort(F.filter(F.array(*losses), lambda x: x["change"] < 0)), 1, most)
    reasons = declined.select("app_id", F.posexplode(worst).alias("at", "loss"))
    return reasons.select("app_id", (F.col("at") + 1).alias("reason_no"), "loss.variable", (-F.col("loss.change")).alias("points_lost"))


_CURRENT = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY loaded_at DESC) AS rn
   FROM applications) WHERE rn = 1)"""


def _num(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


_DEBT_RATIO = f"({_num('total_debt')} / nullif({_num('income')} + 1, 0))"
_UTIL_RATE = f"({_num('used_limit')} / nullif({_num('credit_limit')} + 1, 0))"
_DECILES = "[0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]"


def _long_sql(cols: dict[str, str], extra: str = "") -> str:
    return "\n  UNION ALL ".join(f"SELECT '{name}' AS variable, {expr} AS x{extra} FROM m" for name, expr in cols.items())


_BIN_EDGES = f"""e AS (SELECT variable, list_sort(list_distinct(quantile_cont(x, {_DECILES}))) AS edges
   FROM v WHERE x IS NOT NULL GROUP BY variable),
bins AS (SELECT e.variable, e.edges, g.bin FROM e, LATERAL (SELECT unnest(range(1, greatest(len(e.edges) - 1, 1) + 1)) AS bin) g),
hit AS (SELECT v.*, 1 + len(list_filter(e.edges[2:len(e.edges) - 1], lambda t: t < v.x)) AS bin
   FROM v JOIN e USING (variable) WHERE v.x IS NOT NULL)"""
_LO = "CASE WHEN len(bins.edges) = 1 THEN bins.edges[1] ELSE bins.edges[bins.bin] END"
_HI = "CASE WHEN len(bins.edges) = 1 THEN bins.edges[1] ELSE bins.edges[bins.bin + 1] END"

#: DuckDB: row counts per decile bin of each profiled mart column.
QUANTILE_BINS_SQL = f"""
WITH m AS {_CURRENT},
v AS ({_long_sql({c: _num(c) for c in PROFILED})}),
{_BIN_EDGES},
c AS (SELECT variable, bin, count(*) AS n FROM hit GROUP BY ALL)
SELECT bins.variable AS column_name, CAST(bins.bin AS INTEGER) AS bin, {_LO} AS lo, {_HI} AS hi, coalesce(c.n, 0) AS n
FROM bins LEFT JOIN c USING (variable, bin)"""

#: DuckDB: WOE and IV per decile bin of each variable over mature current applications.
WOE_BY_DECILE_SQL = f"""
WITH m AS (SELECT * FROM {_CURRENT} WHERE default_yn IS NOT NULL),
v AS ({_long_sql({**{c: _num(c) for c in PROFILED}, "debt_ratio": _DEBT_RATIO, "util_rate": _UTIL_RATE}, ", default_yn AS y")}),
{_BIN_EDGES},
c AS (SELECT variable, bin, count(*) AS n, count(*) FILTER (WHERE y = 0) AS good, count(*) FILTER (WHERE y = 1) AS bad
   FROM hit GROUP BY ALL),
s AS (SELECT *, good / sum(good) OVER (PARTITION BY variable) AS gs, bad / sum(bad) OVER (PARTITION BY variable) AS bs FROM c)
SELECT bins.variable, CAST(bins.bin AS INTEGER) AS bin, {_LO} AS lo, {_HI} AS hi, n, good, bad, bad / n AS bad_rate,
  CASE WHEN good > 0 AND bad > 0 THEN ln(gs / bs) ELSE 0 END AS woe,
  CASE WHEN good > 0 AND bad > 0 THEN (gs - bs) * ln(gs / bs) ELSE 0 END AS iv
FROM bins JOIN s USING (variable, bin)"""

#: DuckDB: information value per variable with a NULL group, categories as stored, rank and screen.
INFORMATION_VALUE_SQL = f"""
WITH m AS (SELECT * FROM {_CURRENT} WHERE default_yn IS NOT NULL),
v AS ({_long_sql({**{c: _num(c) for c in ["income", "total_debt", "credit_limit", "overdue_cnt", "age"]}, "debt_ratio": _DEBT_RATIO}, ", default_yn AS y")}),
e AS (SELECT variable, list_sort(list_distinct(quantile_cont(x, {_DECILES}))) AS edges FROM v WHERE x IS NOT NULL GROUP BY variable),
nb AS (SELECT v.variable, CASE WHEN v.x IS NULL THEN 'null'
          ELSE CAST(1 + len(list_filter(e.edges[2:len(e.edges) - 1], lambda t: t < v.x)) AS VARCHAR) END AS bin, v.y
       FROM v LEFT JOIN e USING (variable)),
cb AS (SELECT 'channel' AS variable, coalesce('=' || channel, 'null') AS bin, default_yn AS y FROM m
       UNION ALL SELECT 'product', coalesce('=' || product, 'null'), default_yn FROM m
       UNION ALL SELECT 'crif_grade', coalesce('=' || crif_grade, 'null'), default_yn FROM m),
c AS (SELECT variable, bin, count(*) FILTER (WHERE y = 0) AS good, count(*) FILTER (WHERE y = 1) AS bad
      FROM (SELECT * FROM nb UNION ALL SELECT * FROM cb) GROUP BY ALL),
s AS (SELECT *, good / sum(good) OVER (PARTITION BY variable) AS gs, bad / sum(bad) OVER (PARTITION BY variable) AS bs FROM c),
iv AS (SELECT variable, sum(CASE WHEN good > 0 AND bad > 0 THEN (gs - bs) * ln(gs / bs) ELSE 0 END) AS iv FROM s GROUP BY variable)
SELECT variable, iv, CAST(row_number() OVER (ORDER BY iv DESC, variable) AS INTEGER) AS rank, iv >= 0.02 AS kept FROM iv"""
