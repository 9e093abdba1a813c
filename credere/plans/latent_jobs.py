"""Latent features and anomaly scores: clusters, SVD and principal components, reconstruction
error and novelty.

The decompositions need only a Gram or covariance matrix of the few feature columns: one
aggregate pass, a small eigen-solve on the driver, then projections written as literal column
expressions, so scoring is a narrow projection.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.functions.expressions import nan_to_null
from credere.functions.quantiles import exact_quantiles, long_values
from credere.operators import models as M
from credere.operators.mart import dev_flag
from credere.plans.common import applications_mart

BASE = ["requested_amount", "income", "total_debt", "used_limit", "credit_limit", "overdue_cnt", "inquiry_cnt_6m", "age"]
WITH_FLAG = BASE + ["fraud_flag", "debt_ratio", "util_rate"]
ANOMALY = BASE + ["debt_ratio", "util_rate"]


def _value(c: str) -> Column:
    return nan_to_null(F.col(c).cast("double"))


def standardized(df: DataFrame, cols, fit_on: DataFrame | None = None) -> tuple[list[Column], dict, dict]:
    """``(x - mean) / population sd`` over non-NULL values of ``fit_on``; NULL then 0."""
    means, sds = M.moments(fit_on if fit_on is not None else df, cols)
    exprs = [
        F.coalesce((_value(c) - F.lit(means[c])) / F.lit(sds[c] or 1.0), F.lit(0.0)) for c in cols
    ]
    return exprs, means, sds


def kmeans_centres(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five clusters of current applications on standardized features (NULL as 0), with each
    centre per feature in standardized units and the cluster size."""
    mart = applications_mart(spark, data_dir)
    filled = mart.select(*[F.coalesce(_value(c), F.lit(0.0)).alias(c) for c in BASE])
    vec = VectorAssembler(inputCols=BASE, outputCol="raw").transform(filled)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    scaled = M.bounded_partitions(scaled.select("features")).cache()
    model = KMeans(k=k, seed=seed, maxIter=300, tol=1e-9).fit(scaled)
    sizes = {r["prediction"]: r["n"] for r in model.transform(scaled).groupBy("prediction").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [
        (i, f, float(c[j]), int(sizes.get(i, 0)))
        for i, c in enumerate(model.clusterCenters())
        for j, f in enumerate(BASE)
    ]
    scaled.unpersist()
    return spark.createDataFrame(rows, "cluster int, feature string, centre double, size long")


def svd_coordinates(spark: SparkSession, data_dir: str, nv: int = 10) -> DataFrame:
    """Left singular vectors of the uncentred feature matrix (NULL as 0): ``u = X V / S`` for the
    top ``nv`` components, signs making each component's largest loading positive."""
    mart = applications_mart(spark, data_dir)
    x = mart.select("app_id", *[F.coalesce(_value(c), F.lit(0.0)).alias(c) for c in WITH_FLAG])
    g, _, _ = M.gram_matrix(x, WITH_FLAG)
    vals, vecs = M.sign_fixed_eigen(g)
    k = min(nv, len(WITH_FLAG))
    cols = [F.col(c) for c in WITH_FLAG]
    u = [
        M.linear_combination(cols, (vecs[:, j] / np.sqrt(vals[j])).tolist()) if vals[j] > 1e-12 else F.lit(0.0)
        for j in range(k)
    ]
    return x.select("app_id", F.array(*u).alias("u"))


def principal_scores(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Scores on the top ``k`` principal components of the standardized features (population sd
    over non-NULL values, NULL then 0), each eigenvector signed so its largest loading is positive."""
    mart = applications_mart(spark, data_dir)
    exprs, _, _ = standardized(mart, WITH_FLAG)
    z = mart.select("app_id", *[e.alias(c) for e, c in zip(exprs, WITH_FLAG)])
    g, s, n = M.gram_matrix(z, WITH_FLAG)
    mean = s / n
    cov = (g - n * np.outer(mean, mean)) / max(n - 1, 1)
    _, vecs = M.sign_fixed_eigen(cov)
    cols = [F.col(c) for c in WITH_FLAG]
    scores = [M.linear_combination(cols, vecs[:, j].tolist()) for j in range(min(k, len(WITH_FLAG)))]
    return z.select("app_id", F.array(*scores).alias("z"))


def _reconstruction_error(cols: list[Column], vecs: np.ndarray, k: int) -> Column:
    """Mean squared residual of each standardized row after projecting on the top ``k`` components."""
    vk = vecs[:, :k]
    proj = vk @ vk.T
    d = len(cols)
    sq = []
    for i in range(d):
        recon = M.linear_combination(cols, proj[i].tolist())
        sq.append((cols[i] - recon) * (cols[i] - recon))
    return sum(sq[1:], sq[0]) / F.lit(float(d))


def _pca_model(frame: DataFrame, cols: list[str]):
    g, s, n = M.gram_matrix(frame, cols)
    mean = s / n
    cov = (g - n * np.outer(mean, mean)) / max(n - 1, 1)
    return M.sign_fixed_eigen(cov)


def reconstruction_anomalies(spark: SparkSession, data_dir: str, k: int = 3, quantile: float = 0.95) -> DataFrame:
    """Mean squared reconstruction error from the top 3 principal components of the standardized
    features; rows above its exact 95th percentile are anomalies."""
    mart = applications_mart(spark, data_dir)
    exprs, _, _ = standardized(mart, ANOMALY)
    z = mart.select("app_id", *[e.alias(c) for e, c in zip(exprs, ANOMALY)])
    _, vecs = _pca_model(z, ANOMALY)
    scored = z.select("app_id", _reconstruction_error([F.col(c) for c in ANOMALY], vecs, k).alias("recon_error"))
    thr = exact_quantiles(long_values(scored, ["recon_error"]), [quantile])["recon_error"][0]
    return scored.select("app_id", "recon_error", (F.col("recon_error") > F.lit(thr)).alias("anomaly"))


def stacked_anomaly_scores(spark: SparkSession, data_dir: str, ks=(3, 5)) -> DataFrame:
    """Reconstruction error of every row under principal-component models (k = 3 and k = 5) whose
    standardization and components are fitted on the development period."""
    mart = applications_mart(spark, data_dir)
    dev = mart.where(dev_flag())
    exprs, _, _ = standardized(mart, ANOMALY, fit_on=dev)
    z = mart.select("app_id", "applied_at", *[e.alias(c) for e, c in zip(exprs, ANOMALY)])
    _, vecs = _pca_model(z.where(dev_flag()), ANOMALY)
    cols = [F.col(c) for c in ANOMALY]
    return z.select("app_id", *[_reconstruction_error(cols, vecs, k).alias(f"recon_error_k{k}") for k in ks])


def novelty(spark: SparkSession, data_dir: str, nu: float = 0.1) -> DataFrame:
    """Mahalanobis distance of each standardized row (NULL as 0) from the bulk of the data, a
    Gaussian model of normal rows; rows above the exact ``1 - nu`` quantile are flagged."""
    mart = applications_mart(spark, data_dir)
    exprs, _, _ = standardized(mart, BASE)
    z = mart.select("app_id", *[e.alias(c) for e, c in zip(exprs, BASE)])
    g, s, n = M.gram_matrix(z, BASE)
    mean = s / n
    cov = (g - n * np.outer(mean, mean)) / max(n - 1, 1)
    inv = np.linalg.pinv(cov)
    cols = [F.col(c) - F.lit(float(m)) for c, m in zip(BASE, mean)]
    quad = None
    for i in range(len(BASE)):
        term = cols[i] * M.linear_combination(cols, inv[i].tolist())
        quad = term if quad is None else quad + term
    scored = z.select("app_id", F.sqrt(F.greatest(quad, F.lit(0.0))).alias("novelty"))
    thr = exact_quantiles(long_values(scored, ["novelty"]), [1 - nu])["novelty"][0]
    return scored.select("app_id", "novelty", (F.col("novelty") > F.lit(thr)).alias("flagged"))


def cluster_assignments(model, scaled: DataFrame) -> DataFrame:
    return model.transform(scaled).select(vector_to_array("features").alias("x"), "prediction")
