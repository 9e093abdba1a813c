"""Model fitting on MLlib, with the preparation kept inside the fitted model.

Every classifier here is a ``PipelineModel``: imputation values and scaling constants are
frozen into SQL stages, categories into ``StringIndexer`` stages, so scoring a row alone or in
any batch gives the same result and a saved model carries its whole preparation and feature
list. Only small summaries (medians, moments, coefficients) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credere.functions.expressions import nan_to_null
from credere.functions.quantiles import exact_quantiles, long_values


def _sql_num(v: float) -> str:
    return repr(float(v))


def train_medians(train: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    q = exact_quantiles(long_values(train, cols), [0.5])
    return {c: (q[c][0] if c in q else 0.0) for c in cols}


FILLED = "__f"
SCALED = "__s"


def impute_stage(values: Mapping[str, float]) -> SQLTransformer:
    """SQL stage adding ``<c>__f``: the column with NULL (and NaN) replaced by a frozen value."""
    parts = [f"coalesce(nanvl(CAST(`{c}` AS DOUBLE), NULL), {_sql_num(v)}) AS `{c}{FILLED}`" for c, v in values.items()]
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def scale_stage(means: Mapping[str, float], sds: Mapping[str, float]) -> SQLTransformer:
    """SQL stage adding ``<c>__s = (<c>__f - mean) / sd`` with frozen constants (sd 0: centred only)."""
    parts = [
        f"(`{c}{FILLED}` - {_sql_num(means[c])}) / {_sql_num(sds[c] if sds[c] else 1.0)} AS `{c}{SCALED}`" for c in means
    ]
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def prepared_names(numeric: Sequence[str], standardize: bool) -> list[str]:
    return [f"{c}{SCALED if standardize else FILLED}" for c in numeric]


def moments(df: DataFrame, cols: Sequence[str]) -> tuple[dict[str, float], dict[str, float]]:
    """Mean and population standard deviation of each column (NULL and NaN ignored)."""
    aggs = []
    for c in cols:
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    r = df.agg(*aggs).collect()[0]
    return {c: r[f"m_{c}"] or 0.0 for c in cols}, {c: r[f"s_{c}"] or 0.0 for c in cols}


def category_stages(cols: Sequence[str]) -> tuple[list, list[str]]:
    """Trimmed, lower-cased categories indexed by frequency; unseen values get their own index."""
    clean = SQLTransformer(
        statement="SELECT *, " + ", ".join(f"lower(trim(`{c}`)) AS `{c}_cat`" for c in cols) + " FROM __THIS__"
    )
    idx = StringIndexer(
        inputCols=[f"{c}_cat" for c in cols], outputCols=[f"{c}_idx" for c in cols], handleInvalid="keep"
    )
    return [clean, idx], [f"{c}_idx" for c in cols]


def classifier_pipeline(
    train: DataFrame,
    numeric: Sequence[str],
    estimator,
    categorical: Sequence[str] = (),
    keep: Sequence[str] = ("app_id",),
    label: str = "default_yn",
    standardize: bool = False,
    impute: Mapping[str, float] | None = None,
    fill_missing: float | None = None,
    prepare_on: DataFrame | None = None,
) -> PipelineModel:
    """Fit imputation (train medians unless ``impute`` or ``fill_missing`` is given), optional
    standardization (train mean and population sd), category indexing, assembly and ``estimator``
    as one ``PipelineModel``. Medians, means and deviations come from ``prepare_on`` if given, so
    that a model fitted on resampled rows keeps the statistics of all training rows."""
    numeric = list(numeric)
    measured = train if prepare_on is None else prepare_on
    if fill_missing is not None:
        values = {c: fill_missing for c in numeric}
    else:
        values = dict(impute or {})
        missing = [c for c in numeric if c not in values]
        if missing:
            values.update(train_medians(measured, missing))
    stages: list = [impute_stage(values)]
    if standardize:
        imputed = stages[0].transform(measured)
        means, sds = moments(imputed, [f"{c}{FILLED}" for c in numeric])
        stages.append(scale_stage({c: means[f"{c}{FILLED}"] for c in numeric}, {c: sds[f"{c}{FILLED}"] for c in numeric}))
    cat_cols: list[str] = []
    if categorical:
        cs, cat_cols = category_stages(categorical)
        stages += cs
    stages.append(VectorAssembler(inputCols=prepared_names(numeric, standardize) + cat_cols, outputCol="features", handleInvalid="keep"))
    stages.append(estimator)
    data = train.withColumn("label", F.col(label).cast("double"))
    return Pipeline(stages=stages).fit(data)


def positive_probability(model: PipelineModel, df: DataFrame, name: str = "p") -> DataFrame:
    """Adds P(class 1) from a fitted classifier pipeline."""
    out = model.transform(df)
    return out.withColumn(name, vector_to_array(F.col("probability"))[1])


def balanced_weights(df: DataFrame, label: str) -> dict:
    """Balanced class weights ``n / (classes * n_class)``."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n, k = sum(counts.values()), len(counts)
    return {c: n / (k * m) for c, m in counts.items()}


def weight_column(label: str, weights: Mapping) -> Column:
    expr = F.lit(1.0)
    for c, w in weights.items():
        expr = F.when(F.col(label) == F.lit(c), F.lit(float(w))).otherwise(expr)
    return expr


def bounded_partitions(df: DataFrame, part_rows: int = 1_000_000) -> DataFrame:
    """``df``, dealt evenly into more partitions if they hold more than ``part_rows`` rows on average.

    Compressed files give partitions of many rows, and an iterative fit keeps and reads each of them whole."""
    parts = math.ceil(df.count() / part_rows)
    return df if df.rdd.getNumPartitions() >= parts else df.repartition(parts)


def gram_matrix(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """``X'X``, column sums and row count from one aggregate (NULL as 0)."""
    xs = [F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(0.0)) for c in cols]
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(xs[i]).alias(f"s{i}") for i in range(k)]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
    r = df.agg(*aggs).collect()[0]
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            g[i, j] = g[j, i] = r[f"p{i}_{j}"] or 0.0
    s = np.array([r[f"s{i}"] or 0.0 for i in range(k)])
    return g, s, int(r["n"])


def sign_fixed_eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and eigenvectors whose largest-magnitude loading is positive."""
    vals, vecs = np.linalg.eigh(matrix)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        i = int(np.argmax(np.abs(vecs[:, j])))
        if vecs[i, j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs


def linear_combination(cols: Sequence[Column], weights: Sequence[float], bias: float = 0.0) -> Column:
    out = F.lit(float(bias))
    for c, w in zip(cols, weights, strict=True):
        out = out + c * F.lit(float(w))
    return out


def logistic_column(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def binom_sf(k: int, n: int, p: float = 0.5) -> float:
    """P(X >= k) for X ~ Binomial(n, p)."""
    return sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k, n + 1))


def binom_cdf(k: int, n: int, p: float = 0.5) -> float:
    """P(X <= k) for X ~ Binomial(n, p)."""
    return sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(0, k + 1))


def holdout_auc(model: PipelineModel, df: DataFrame, label: str = "default_yn") -> float:
    """Exact ROC AUC of a fitted classifier on held-out rows (no score binning)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = model.transform(df.withColumn("label", F.col(label).cast("double")))
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(scored))
