"""Report jobs: the exploratory profile and the model performance pack, as flat tables.

A report is one long table ``(section, item, metric, value, text)`` assembled from the
profiling, metric and scorecard operators, and written out as Parquet (and CSV) for sharing.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.operators import metrics, profile
from credere.operators.binning import Bins
from credere.operators.mart import dev_flag
from credere.operators.scorecard import card_points, points_expression
from credere.plans import binning_jobs
from credere.plans.common import applications_mart, mature_mart
from credere.plans.profiling_jobs import CATEGORICAL, NUMERIC, TARGET
from credere.session import work_dir
from credere.sources.files import export_file, write_mart
from credere.sources.tables import load_table

REPORT_SCHEMA = "section string, item string, metric string, value double, text string"


def _melt(df: DataFrame, section: str, item: str, metrics_cols: list[str], text: str | None = None) -> DataFrame:
    parts = [
        df.select(
            F.lit(section).alias("section"),
            F.col(item).cast("string").alias("item"),
            F.lit(m).alias("metric"),
            F.col(m).cast("double").alias("value"),
            (F.col(text).cast("string") if text else F.lit(None).cast("string")).alias("text"),
        )
        for m in metrics_cols
    ]
    return reduce(DataFrame.unionByName, parts)


def _write(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    out = os.path.join(work_dir(spark, name), "report")
    write_mart(report, out)
    export_file(spark.read.parquet(out), out + "_csv", fmt="csv")
    return spark.read.parquet(out)


def _eda_sections(apps: DataFrame, mart: DataFrame, top_n: int) -> DataFrame:
    """Statistics, missingness (flagging rates above 0.3), outliers, shape, top categories,
    correlations (pairs with |r| >= 0.9 flagged) and default separation of the application data."""
    sections = [
        _melt(profile.describe(apps, NUMERIC), "statistics", "column_name", ["n", "mean", "sd", "min", "max", "p01", "p25", "p50", "p75", "p99"]),
        _melt(profile.missing_summary(apps, 0.3).withColumn("warn", F.col("warn").cast("double")), "missing", "column_name", ["nulls", "rate", "warn"]),
        _melt(profile.outlier_summary(apps, NUMERIC), "outliers", "column_name", ["lower", "upper", "n_out", "rate"]),
        _melt(profile.distribution_shape(apps, NUMERIC), "shape", "column_name", ["skewness", "kurtosis"]),
        _melt(
            profile.category_frequencies(apps, CATEGORICAL, top_n).withColumn("key", F.concat_ws("=", "column_name", "value")),
            "categories", "key", ["n", "share"], "value",
        ),
        _melt(
            profile.correlation_pairs(mart, NUMERIC + ["debt_ratio"], 0.9).withColumn("pair", F.concat_ws("~", "col_a", "col_b")).withColumn("high", F.col("high").cast("double")),
            "correlation", "pair", ["r", "high"],
        ),
        _melt(profile.target_separation(mart.where(F.col(TARGET).isNotNull()), NUMERIC, TARGET), "separation", "column_name", ["ks", "p_value", "good_mean", "bad_mean"]),
    ]
    return reduce(DataFrame.unionByName, sections)


def eda_report(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """The exploratory tables of all application records as one written report."""
    apps = load_table(spark, data_dir, "applications").cache()
    out = _write(spark, _eda_sections(apps, applications_mart(spark, data_dir), top_n), "eda_report")
    apps.unpersist()
    return out


def model_performance_report(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """For the points scorecard fitted on the development period: discrimination and decile
    tables of its scores on development and validation rows, score statistics, population
    stability, the card itself, the variables' information values and the exploratory tables."""
    mature = mature_mart(spark, data_dir)
    folder = work_dir(spark, "performance_card")
    card = binning_jobs.fit_points_scorecard(spark, data_dir, folder).cache()
    bins = {r["variable"]: Bins(r["variable"], tuple(r["edges"])) for r in spark.read.parquet(os.path.join(folder, "edges")).collect()}
    base = card.where("variable = 'base'").first()["points"]
    points = points_expression(bins, card_points(card.where("variable <> 'base'")), base)
    apps = load_table(spark, data_dir, "applications").cache()
    scored = mature.withColumn("score", points).withColumn(
        "sample", F.when(dev_flag(), F.lit("dev")).otherwise(F.lit("val"))
    ).cache()
    parts = []
    for sample in ("dev", "val"):
        rows = scored.where(F.col("sample") == sample)
        d = metrics.discrimination(rows, "score", TARGET, "good")
        parts.append(spark.createDataFrame([(f"performance_{sample}", "score", k, float(d[k]), None) for k in ("auc", "gini", "ks", "n_good", "n_bad")], REPORT_SCHEMA))
        parts.append(_melt(metrics.decile_table(rows, "score", TARGET, 10), f"deciles_{sample}", "bin", ["n", "min_score", "max_score", "mean_score", "good", "bad", "bad_rate"]))
        parts.append(_melt(metrics.score_stats(rows, "score").withColumn("k", F.lit("score")), f"score_stats_{sample}", "k", ["n", "mean", "sd", "min", "q1", "median", "q3", "max"]))
    parts.append(_melt(metrics.stability(scored.where(F.col("sample") == "dev"), scored.where(F.col("sample") == "val"), "score", 10), "stability", "bin", ["dev_n", "val_n", "psi"]))
    parts.append(_melt(card.withColumn("key", F.concat_ws(":", "variable", "bin")), "scorecard", "key", ["lo", "hi", "woe", "points"]))
    parts.append(_melt(binning_jobs.information_value_ranking(spark, data_dir), "information_value", "variable", ["iv"]))
    parts.append(_eda_sections(apps, applications_mart(spark, data_dir), top_n))
    report = reduce(DataFrame.unionByName, parts)
    out = _write(spark, report, "performance_report")
    apps.unpersist()
    scored.unpersist()
    card.unpersist()
    return out
