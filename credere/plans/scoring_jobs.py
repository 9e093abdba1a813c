"""Scoring new applications with a default model that was saved with all it needs."""

from __future__ import annotations

import json
import os

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.operators import models as M
from credere.operators.mart import dev_flag, model_features
from credere.operators.metrics import score_stats
from credere.operators.strategy import grade_by_ranges
from credere.plans.common import applications_mart
from credere.session import work_dir
from credere.sources.files import write_mart

TARGET = "default_yn"


def save_model(spark: SparkSession, model: PipelineModel, features: list[str], path: str) -> None:
    """Write a fitted pipeline, with its preparation, and the list of features that it needs."""
    model.write().save(os.path.join(path, "model"))
    spark.createDataFrame([(json.dumps(features),)], "features string").coalesce(1).write.text(os.path.join(path, "features"))


def score_with_saved_model(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    """``df`` with ``p`` (probability of default), the reversed ``score``, ``pred_class`` and ``grade``.

    Raises ValueError if a feature of the model is absent from ``df``. Missing values are filled with those stored in
    the model, so a row's score doesn't depend on the rows scored with it."""
    features = json.loads(spark.read.text(os.path.join(path, "features")).first()[0])
    absent = sorted(set(features) - set(df.columns))
    if absent:
        raise ValueError(f"features of the model are absent from the input: {', '.join(absent)}")
    scored = M.positive_probability(PipelineModel.load(os.path.join(path, "model")), df)
    score = F.round(1 - F.col("p"), 6)
    return scored.select(*df.columns, "p", score.alias("score"), (F.col("p") >= 0.5).cast("int").alias("pred_class"), grade_by_ranges(1000 * score).alias("grade"))


def scored_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications from April 2024 on, scored by a model fitted on the labelled ones before.

    The model is saved and read back; scored rows and statistics of the scores are written to the job's folder."""
    mart, work = applications_mart(spark, data_dir), work_dir(spark, "new_applications")
    features = model_features()
    train = mart.where(dev_flag() & F.col(TARGET).isNotNull())
    save_model(spark, M.classifier_pipeline(train, features, LogisticRegression(maxIter=100), standardize=True), features, work)
    scored = score_with_saved_model(spark, work, mart.where(~dev_flag()).select("app_id", *features))
    write_mart(scored.select("app_id", "score", "pred_class", "grade"), os.path.join(work, "scored"))
    stored = spark.read.parquet(os.path.join(work, "scored"))
    write_mart(score_stats(stored, "score"), os.path.join(work, "statistics"))
    return stored
