"""Jobs on the single trees of boosted default models: explanations, and quality by number of trees."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.operators import models as M
from credere.operators import sampling
from credere.operators.boosting import Boosting, fit_boosted
from credere.operators.mart import dev_flag, model_features
from credere.operators.trees import auc_by_trees, margins_by_trees, tree_contributions
from credere.plans.common import applications_mart, mature_mart
from credere.plans.model_jobs import _parallel
from credere.session import work_dir

TARGET = "default_yn"
FEATURES = model_features()


def _filled(values: dict[str, float]) -> dict:
    return {c: F.coalesce(F.col(c).cast("double"), F.lit(v)) for c, v in values.items()}


def boosted_contributions(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """Additive contributions of each feature to every application's score under a boosted default model.

    The model is fitted on labelled applications of the development period, with missing values as 0.
    Contributions are Shapley values of the margin; with the bias they add up to it."""
    filled = _filled(dict.fromkeys(FEATURES, 0.0))
    train = mature_mart(spark, data_dir).where(dev_flag()).select(F.lit(0).alias("model"), TARGET, *[c.alias(n) for n, c in filled.items()])
    boosted = fit_boosted(train, FEATURES, TARGET, {0: Boosting(trees)})[0]
    return tree_contributions(applications_mart(spark, data_dir), "app_id", filled, boosted)


def validation_history(spark: SparkSession, data_dir: str, trees: int = 100, n_folds: int = 5) -> DataFrame:
    """Mean and deviation over stratified folds of the AUC after each number of trees.

    Each fold is scored by a model fitted on the others, with missing values as the others' medians."""
    rows = sampling.assign_folds(mature_mart(spark, data_dir), "app_id", TARGET, n_folds, seed=42).cache()
    work = work_dir(spark, "validation_history")
    filled = _parallel(lambda fold: _filled(M.train_medians(rows.where(F.col("fold") != fold), FEATURES)), range(n_folds))

    def others(fold: int) -> DataFrame:
        return rows.where(F.col("fold") != fold).select(F.lit(fold).alias("model"), TARGET, *[c.alias(n) for n, c in filled[fold].items()])

    models = fit_boosted(reduce(DataFrame.union, map(others, range(n_folds))), FEATURES, TARGET, dict.fromkeys(range(n_folds), Boosting(trees)))

    def scored(fold: int) -> DataFrame:
        return margins_by_trees(rows.where(F.col("fold") == fold), TARGET, filled[fold], models[fold]).withColumn("fold", F.lit(fold))

    aucs = auc_by_trees(reduce(DataFrame.union, map(scored, range(n_folds))), TARGET, ["fold"])
    history = aucs.groupBy("iteration").agg(F.round(F.avg("auc"), 6).alias("auc_mean"), F.round(F.stddev_pop("auc"), 6).alias("auc_std"))
    history.write.parquet(f"{work}/history")
    rows.unpersist()
    return spark.read.parquet(f"{work}/history")
