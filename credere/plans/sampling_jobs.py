"""Seeded samples, splits, folds and class balancing of the application mart.

Every draw orders rows by a hash of ``seed:app_id``, so it is repeatable, independent of
partitioning and of the rows' values, and has exactly the stated size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credere.operators import sampling
from credere.plans.common import applications_mart, mature_mart

TARGET = "default_yn"


def sample_applications(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` current applications without replacement."""
    mart = applications_mart(spark, data_dir, ratios=False)
    return sampling.sample(mart, "app_id", n, seed).select("app_id", "cust_id", "income", TARGET)


def stratified_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """About ``n`` mature applications keeping each default class's share."""
    return sampling.sample_stratified(mature_mart(spark, data_dir), "app_id", TARGET, n, seed).select("app_id", TARGET, "income")


def stratified_split(spark: SparkSession, data_dir: str, valid_ratio: float = 0.15, test_ratio: float = 0.15, seed: int = 42) -> DataFrame:
    """Train, validation and test sets of mature applications keeping class shares."""
    out = sampling.split_stratified(mature_mart(spark, data_dir), "app_id", TARGET, valid_ratio, test_ratio, seed)
    return out.select("app_id", TARGET, "split")


def stratified_folds(spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Cross-validation folds 0..k-1 of mature applications, balanced within each class."""
    return sampling.assign_folds(mature_mart(spark, data_dir), "app_id", TARGET, n_folds, seed).select("app_id", TARGET, "fold")


def balanced_goods(spark: SparkSession, data_dir: str, ratio: float = 3.0, seed: int = 42) -> DataFrame:
    """Every bad mature application plus exactly ``min(3 * bad, good)`` seeded good ones."""
    return sampling.undersample(mature_mart(spark, data_dir), "app_id", TARGET, ratio, seed).select("app_id", TARGET)
