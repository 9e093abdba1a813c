"""Model training jobs for the default target, on MLlib.

Train on the development period (applications before 2024-04-01), validate on the rest; the
preparation (medians, scaling, category codes) is fitted on the training rows and saved inside
the model.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import time
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.functions.expressions import nans_as_nulls
from credere.functions.prefix import running_totals
from credere.operators import binning, metrics, sampling
from credere.operators import models as M
from credere.operators.forests import Forest, forest_scores
from credere.operators.mart import NUMERIC_FEATURES, dev_flag, model_features
from credere.operators.trees import auc_by_trees
from credere.plans.common import applications_mart, mature_mart
from credere.plans.mart_jobs import latest_account_months
from credere.session import work_dir
from credere.sources.files import write_mart

TARGET = "default_yn"
FEATURES = model_features()  # numeric fields, debt_ratio and util_rate
#: Independent fits (folds, grid points, ensemble members) submitted to Spark at once.
PARALLEL_FITS = 6


def _parallel(fn, items):
    """Run independent fits concurrently; Spark schedules their jobs side by side."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        return list(pool.map(fn, items))


def _split(spark, data_dir):
    mature = mature_mart(spark, data_dir)
    return mature.where(dev_flag()), mature.where(~dev_flag())


def _val_probabilities(model, val) -> DataFrame:
    return M.positive_probability(model, val).select("app_id", "p")


def _save(model, spark, name: str, meta: dict | None = None) -> str:
    path = os.path.join(work_dir(spark, name), "model")
    model.write().overwrite().save(path)
    if meta is not None:
        write_mart(spark.createDataFrame([(json.dumps(meta, default=str),)], "meta string"), path + "_meta")
    return path


def elastic_net_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binomial elastic net (mixing 0.5) with the penalty chosen on a search path by the AUC of an
    inner seeded holdout of the training rows; validation probabilities."""
    train, val = _split(spark, data_dir)
    train = sampling.split_by_fractions(train, "app_id", 0.8, 0.2, seed=11).cache()
    inner_fit, inner_val = train.where(F.col("split") == "train"), train.where(F.col("split") != "train")
    inner_med = M.train_medians(inner_fit, FEATURES)
    best = None
    for reg in [0.03, 0.01, 0.003, 0.001]:
        lr = LogisticRegression(elasticNetParam=0.5, regParam=reg, maxIter=50)
        m = M.classifier_pipeline(inner_fit, FEATURES, lr, standardize=True, impute=inner_med)
        a = M.holdout_auc(m, inner_val)
        if best is None or a > best[1]:
            best = (reg, a)
    lr = LogisticRegression(elasticNetParam=0.5, regParam=best[0], maxIter=50)
    model = M.classifier_pipeline(train.drop("split"), FEATURES, lr, standardize=True)
    coefs = dict(zip(FEATURES, model.stages[-1].coefficients.toArray().tolist()))
    _save(model, spark, "glm", {"regParam": best[0], "coefficients": coefs, "features": FEATURES})
    train.unpersist()
    return _val_probabilities(model, val)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 trees of depth up to 20 on train medians; validation probabilities (seeded)."""
    train, val = _split(spark, data_dir)
    fill = M.impute_stage(M.train_medians(train, FEATURES))
    scored = forest_scores(fill.transform(train), fill.transform(val), ["app_id"], M.prepared_names(FEATURES, False), TARGET, Forest(((100, 20),), least=5))
    return scored.select("app_id", F.col("values")[0].alias("p"))


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees with early stopping on 2024-01..03, balanced class weights and
    channel and product as categories; probabilities on the later test period."""
    mature = mature_mart(spark, data_dir)
    es_start = F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    fit_rows = mature.where(dev_flag()).withColumn("is_val", F.col("applied_at") >= es_start)
    test = mature.where(~dev_flag())
    w = M.balanced_weights(fit_rows.where(~F.col("is_val")), TARGET)
    fit_rows = fit_rows.withColumn("w", M.weight_column(TARGET, w))
    gbt = GBTClassifier(
        maxIter=100, maxDepth=5, stepSize=0.1, seed=42, validationIndicatorCol="is_val", weightCol="w", validationTol=0.01, maxBins=64
    )
    model = M.classifier_pipeline(fit_rows, FEATURES, gbt, categorical=["channel", "product"])
    _save(model, spark, "boosting", {"trees_kept": model.stages[-1].getNumTrees, "weights": w})
    return _val_probabilities(model, test)


def monthly_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear and random forest regressions of used limit on limit, income, debt and overdue days
    over resolved monthly snapshots; test RMSE and R² (months from 2024-07 on)."""
    months = nans_as_nulls(latest_account_months(spark, data_dir))
    feats = ["credit_limit", "income", "total_debt", "overdue_days"]
    rows = months.where(F.col("used_limit").isNotNull() & F.col("credit_limit").isNotNull() & F.col("income").isNotNull() & F.col("total_debt").isNotNull())
    rows = rows.select("cust_id", "month", F.col("used_limit").alias("label"), *feats).persist(StorageLevel.MEMORY_AND_DISK)
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(rows)
    train, test = data.where(F.col("month") < "202407"), data.where(F.col("month") >= "202407")
    # A third of the features competes at a node, as is usual for regressions.
    forest = Forest(((50, 10),), tried=2)
    grown = forest_scores(train, test.select("label", *feats), ["cust_id", "month"], feats, "label", forest)
    out = []
    for name, pred in [("linear", LinearRegression().fit(train).transform(test)), ("forest", grown.withColumn("prediction", F.col("values")[0]))]:
        r = metrics.regression_metrics(pred, "label", "prediction").collect()[0]
        out += [(name, "rmse", float(r["rmse"])), (name, "r2", r["r2"])]
    rows.unpersist()
    return spark.createDataFrame(out, "model string, metric string, value double")


def neural_network(spark: SparkSession, data_dir: str, init_weights=None, epochs: int = 50) -> DataFrame:
    """Feed-forward network (128 and 64 hidden units), trained on all bad rows plus three good rows
    per bad row; optionally started from trained weights. Medians and standardization are those of
    all training rows."""
    train, val = _split(spark, data_dir)
    balanced = sampling.undersample(train, "app_id", TARGET, 3.0, seed=42)
    mlp = MultilayerPerceptronClassifier(layers=[len(FEATURES), 128, 64, 2], maxIter=epochs, seed=42, blockSize=128)
    if init_weights is not None:
        mlp.setInitialWeights(init_weights)
    model = M.classifier_pipeline(balanced, FEATURES, mlp, standardize=True, prepare_on=train)
    _save(model, spark, "mlp", {"features": FEATURES, "layers": [len(FEATURES), 128, 64, 2], "weights": model.stages[-1].weights.toArray().tolist()})
    return _val_probabilities(model, val)


def kernel_svm(spark: SparkSession, data_dir: str, n_components: int = 200, seed: int = 42) -> DataFrame:
    """RBF-kernel SVM by random Fourier features (Rahimi and Recht, 2007): standardized features,
    ``gamma = 1 / (features * variance)``, class-balanced linear SVM with C = 1, and a logistic
    (Platt) calibration of the margin. The feature map runs vectorized inside each task."""
    from pyspark.ml.functions import array_to_vector, vector_to_array

    train, val = _split(spark, data_dir)
    d = len(FEATURES)
    prep = M.classifier_pipeline(train, FEATURES, LogisticRegression(maxIter=1), standardize=True)
    prep_stages = PipelineModel(prep.stages[:-2])
    std_cols = M.prepared_names(FEATURES, True)
    std_train = prep_stages.transform(train)
    var = float(np.mean(list(std_train.agg(*[F.var_pop(c) for c in std_cols]).collect()[0])))
    gamma = 1.0 / (d * (var or 1.0))
    rng = np.random.default_rng(seed)
    W = rng.normal(0.0, np.sqrt(2 * gamma), size=(n_components, d))
    b = rng.uniform(0, 2 * np.pi, size=n_components)
    scale = float(np.sqrt(2.0 / n_components))

    def fourier_batches(batches):
        for pdf in batches:
            x = pdf[std_cols].to_numpy(dtype=float)
            z = scale * np.cos(x @ W.T + b)
            yield pdf[["app_id", "label"]].assign(rff=list(z))

    def fourier(df):
        base = prep_stages.transform(df).select("app_id", F.col(TARGET).cast("double").alias("label"), *std_cols)
        mapped = base.mapInPandas(fourier_batches, "app_id long, label double, rff array<double>")
        return mapped.select("app_id", "label", array_to_vector("rff").alias("features"))

    w = M.balanced_weights(train, TARGET)
    # A mapped row takes 8 bytes per component, far more than in the mart.
    tr = fourier(M.bounded_partitions(train, 20_000_000 // n_components)).withColumn("w", M.weight_column("label", {float(k): v for k, v in w.items()}))
    tr = tr.persist(StorageLevel.MEMORY_AND_DISK)
    n = tr.count()
    svm = LinearSVC(regParam=1.0 / n, weightCol="w", maxIter=50, standardization=False).fit(tr)

    def margin_features(df):
        scored = svm.transform(df).withColumn("margin", vector_to_array("rawPrediction")[1])
        return VectorAssembler(inputCols=["margin"], outputCol="mf").transform(scored.drop("rawPrediction", "prediction")).drop(
            "features"
        ).withColumnRenamed("mf", "features")

    platt = LogisticRegression(maxIter=50).fit(margin_features(tr))
    out = platt.transform(margin_features(fourier(val))).select("app_id", vector_to_array("probability")[1].alias("p"))
    tr.unpersist()
    return out


def standardized_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One saved bundle of constant imputation (income NULL to 0), train-median imputation of the
    rest, scaling by train mean and population sd, and a logistic regression."""
    train, val = _split(spark, data_dir)
    values = {"income": 0.0}
    lr = LogisticRegression(maxIter=100)
    model = M.classifier_pipeline(train, FEATURES, lr, standardize=True, impute=values)
    _save(model, spark, "standardized_bundle", {"features": FEATURES})
    return _val_probabilities(model, val)


MONOTONE = {"debt_ratio": True, "overdue_cnt": True, "inquiry_cnt_6m": True, "util_rate": True, "income": False}


def monotone_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """An additive monotone classifier: each feature is mapped through an isotonic fit of the
    default rate (rising or falling as declared), then a logistic regression with coefficients
    bounded below by 0 combines them, so the probability moves only in the declared direction."""
    train, val = _split(spark, data_dir)
    feats = list(MONOTONE)
    med = M.train_medians(train, feats)
    imp = M.impute_stage(med)
    tr = imp.transform(train).cache()
    iso_models = {}
    for c, inc in MONOTONE.items():
        data = VectorAssembler(inputCols=[f"{c}{M.FILLED}"], outputCol="features").transform(
            tr.select(f"{c}{M.FILLED}", F.col(TARGET).cast("double").alias("label"))
        )
        iso_models[c] = IsotonicRegression(isotonic=inc, featureIndex=0).fit(data)

    def shaped(df):
        out = imp.transform(df)
        for c, m in iso_models.items():
            bnd, pred = m.boundaries.toArray().tolist(), m.predictions.toArray().tolist()
            out = out.withColumn(f"m_{c}", _piecewise(F.col(f"{c}{M.FILLED}"), bnd, pred))
        return out

    mcols = [f"m_{c}" for c in feats]
    trs = VectorAssembler(inputCols=mcols, outputCol="features").transform(shaped(train).withColumn("label", F.col(TARGET).cast("double")))
    lr = LogisticRegression(maxIter=200, lowerBoundsOnCoefficients=_zero_bounds(len(feats)), standardization=False).fit(trs)
    va = VectorAssembler(inputCols=mcols, outputCol="features").transform(shaped(val))
    tr.unpersist()
    from pyspark.ml.functions import vector_to_array

    return lr.transform(va).select("app_id", vector_to_array("probability")[1].alias("p"))


def _zero_bounds(k: int):
    from pyspark.ml.linalg import DenseMatrix

    return DenseMatrix(1, k, [0.0] * k)


def _piecewise(x, boundaries, predictions):
    """Linear interpolation between isotonic boundaries, constant beyond the ends."""
    if len(boundaries) == 1:
        return F.lit(predictions[0])
    expr = F.when(x <= F.lit(boundaries[0]), F.lit(predictions[0]))
    for i in range(1, len(boundaries)):
        x0, x1, y0, y1 = boundaries[i - 1], boundaries[i], predictions[i - 1], predictions[i]
        if x1 == x0:
            seg = F.lit(y1)
        else:
            seg = F.lit(y0) + (x - F.lit(x0)) * F.lit((y1 - y0) / (x1 - x0))
        expr = expr.when(x <= F.lit(x1), seg)
    return expr.otherwise(F.lit(predictions[-1]))


def _gbt(**kw) -> GBTClassifier:
    params = {"maxIter": 20, "maxDepth": 4, "stepSize": 0.1, "seed": 42}
    params.update(kw)
    return GBTClassifier(**params)


def _members():
    return {
        "logistic": lambda: LogisticRegression(maxIter=50),
        "forest": lambda: RandomForestClassifier(numTrees=50, maxDepth=8, seed=42),
        "boosted": lambda: _gbt(),
    }


def soft_voting_and_stacking(spark: SparkSession, data_dir: str, n_folds: int = 5, out_dir: str | None = None) -> DataFrame:
    """Logistic, forest and boosted members; ``voting`` is the mean member probability and
    ``stacking`` a logistic model over 5-fold out-of-fold member probabilities.

    Each member is saved under its name in ``out_dir`` (the job's folder if not given), the stacking
    model as ``stacking``; validation rows are scored by the members as read back."""
    train, val = _split(spark, data_dir)
    train = sampling.assign_folds(train, "app_id", TARGET, n_folds, seed=42).cache()
    med = M.train_medians(train, FEATURES)
    members = _members()
    fold_meds = {k: M.train_medians(train.where(F.col("fold") != k), FEATURES) for k in range(n_folds)}

    def fit(task):
        k, name = task
        if k is None:
            return task, M.classifier_pipeline(train, FEATURES, members[name](), standardize=True, impute=med)
        fit_rows = train.where(F.col("fold") != k)
        return task, M.classifier_pipeline(fit_rows, FEATURES, members[name](), standardize=True, impute=fold_meds[k])

    tasks = [(None, n) for n in members] + [(k, n) for k in range(n_folds) for n in members]
    fitted = dict(_parallel(fit, tasks))
    out_dir = out_dir or work_dir(spark, "ensemble")
    for name in members:
        fitted[(None, name)].write().save(os.path.join(out_dir, name))
    full = {name: PipelineModel.load(os.path.join(out_dir, name)) for name in members}
    oof_parts = []
    for k in range(n_folds):
        held = train.where(F.col("fold") == k)
        scored = held.select("app_id", F.col(TARGET).cast("double").alias("label"))
        for name in members:
            p = M.positive_probability(fitted[(k, name)], held).select("app_id", F.col("p").alias(f"p_{name}"))
            scored = scored.join(p, "app_id")
        oof_parts.append(scored)
    oof = oof_parts[0]
    for part in oof_parts[1:]:
        oof = oof.unionByName(part)
    names = list(members)
    meta = LogisticRegression(maxIter=50).fit(
        VectorAssembler(inputCols=[f"p_{n}" for n in names], outputCol="features").transform(oof)
    )
    meta.write().save(os.path.join(out_dir, "stacking"))
    scored = val.select("app_id")
    for name, m in full.items():
        scored = scored.join(M.positive_probability(m, val).select("app_id", F.col("p").alias(f"p_{name}")), "app_id")
    voting = scored.select("app_id", F.lit("voting").alias("method"), (sum(F.col(f"p_{n}") for n in names) / len(names)).alias("p"))
    from pyspark.ml.functions import vector_to_array

    stack_in = VectorAssembler(inputCols=[f"p_{n}" for n in names], outputCol="features").transform(scored)
    stacking = meta.transform(stack_in).select("app_id", F.lit("stacking").alias("method"), vector_to_array("probability")[1].alias("p"))
    train.unpersist()
    return voting.unionByName(stacking)


def out_of_fold_boosting(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Every mature row scored by a boosted model fitted on the other four stratified folds, with
    medians of those folds."""
    mature = sampling.assign_folds(mature_mart(spark, data_dir), "app_id", TARGET, n_folds, seed=42).cache()
    def fold_scores(k):
        fit_rows, held = mature.where(F.col("fold") != k), mature.where(F.col("fold") == k)
        m = M.classifier_pipeline(fit_rows, FEATURES, _gbt())
        return M.positive_probability(m, held).select("app_id", F.col("fold").cast("int"), "p")

    parts = _parallel(fold_scores, range(n_folds))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    path = os.path.join(work_dir(spark, "out_of_fold"), "scores")
    out.write.parquet(path)
    mature.unpersist()
    return spark.read.parquet(path)


def undersampled_forests(spark: SparkSession, data_dir: str, n_models: int = 5) -> DataFrame:
    """Five forests (50 trees, depth 5), model i on every bad training row plus min(3 * bad, good)
    good rows drawn with seed i; p is the sum of member probabilities times 1/5."""
    train, val = _split(spark, data_dir)
    train = train.cache()
    med = M.train_medians(train, FEATURES)
    def member(i):
        sample = sampling.undersample(train, "app_id", TARGET, 3.0, seed=i)
        m = M.classifier_pipeline(sample, FEATURES, RandomForestClassifier(numTrees=50, maxDepth=5, seed=i), impute=med)
        return M.positive_probability(m, val).select("app_id", F.col("p").alias(f"p{i}"))

    total = None
    for p in _parallel(member, range(n_models)):
        total = p if total is None else total.join(p, "app_id")
    path = os.path.join(work_dir(spark, "undersampled"), "scores")
    total.select("app_id", (sum(F.col(f"p{i}") for i in range(n_models)) * F.lit(1.0 / n_models)).alias("p")).write.parquet(path)
    train.unpersist()
    return spark.read.parquet(path)


def per_target_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees for default and logistic regression for the fraud flag on one prepared mart,
    neither target a feature of the other; validation AUC and an output index per target."""
    mart = applications_mart(spark, data_dir).cache()
    base = [c for c in FEATURES if c not in ("fraud_flag",)]
    specs = [
        ("default_yn", "gbt", _gbt(), 0),
        ("fraud_flag", "logistic", LogisticRegression(maxIter=50), 1),
    ]
    out = []
    for target, kind, est, idx in specs:
        rows = mart.where(F.col(target).isNotNull())
        tr, va = rows.where(dev_flag()), rows.where(~dev_flag())
        m = M.classifier_pipeline(tr, base, est, label=target, standardize=(kind == "logistic"))
        a = M.holdout_auc(m, va, label=target)
        _save(m, spark, f"multitarget_{target}", {"target": target, "model_type": kind, "output_index": idx})
        out.append((target, kind, tr.count(), va.count(), a, idx))
    mart.unpersist()
    return spark.createDataFrame(out, "target string, model_type string, n_train long, n_valid long, auc double, output_index int")


def forest_grid_search(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Random forest cross-validated over trees (50, 100, 200) by depth (10, 20, 30) on stratified
    folds of the development period; mean and sd of fold AUC, best by mean (earlier on ties).

    The forests of a fold share their trees, so each fold grows the largest one and reads the others off it."""
    train = sampling.assign_folds(mature_mart(spark, data_dir).where(dev_flag()), "app_id", TARGET, n_folds, seed=42)
    train = train.select("app_id", TARGET, "fold", *FEATURES).cache()
    grid = [(t, d) for t in (50, 100, 200) for d in (10, 20, 30)]

    def fold_scores(k):
        fit_rows, held = train.where(F.col("fold") != k), train.where(F.col("fold") == k)
        fill = M.impute_stage(M.train_medians(fit_rows, FEATURES))
        return forest_scores(fill.transform(fit_rows), fill.transform(held), ["app_id"], M.prepared_names(FEATURES, False), TARGET, Forest(tuple(grid), least=5))

    scored = reduce(DataFrame.unionByName, _parallel(fold_scores, range(n_folds)))
    found = auc_by_trees(scored.select("fold", TARGET, F.col("values").alias("margins")), TARGET, ["fold"]).collect()
    rows = []
    for i, (t, d) in enumerate(grid, 1):
        aucs = [r["auc"] for r in found if r["iteration"] == i]
        rows.append((t, d, float(np.mean(aucs)), float(np.std(aucs, ddof=1))))
    best = max(range(len(rows)), key=lambda i: (rows[i][2], -i))
    train.unpersist()
    return spark.createDataFrame(
        [(*r, i == best) for i, r in enumerate(rows)], "ntrees int, max_depth int, mean_auc double, sd_auc double, best boolean"
    )


def _draw_trial(rng: random.Random):
    algo = rng.choice(["logistic", "forest", "boosted", "network"])
    if algo == "logistic":
        params = {"regParam": rng.choice([0.0, 0.001, 0.01, 0.1]), "elasticNetParam": rng.choice([0.0, 0.5, 1.0])}
        est = LogisticRegression(maxIter=50, **params)
    elif algo == "forest":
        params = {"numTrees": rng.choice([20, 50, 100]), "maxDepth": rng.choice([4, 6, 8, 10])}
        est = RandomForestClassifier(seed=42, **params)
    elif algo == "boosted":
        params = {"maxIter": rng.choice([20, 50, 100]), "maxDepth": rng.choice([3, 4, 5]), "stepSize": rng.choice([0.05, 0.1, 0.2])}
        est = GBTClassifier(seed=42, **params)
    else:
        h = rng.choice([16, 32, 64])
        params = {"layers": [len(FEATURES), h, 2], "maxIter": rng.choice([50, 100])}
        est = MultilayerPerceptronClassifier(seed=42, **params)
    return algo, params, est


def _rebuild(algo, params):
    cls = {"logistic": LogisticRegression, "forest": RandomForestClassifier, "boosted": GBTClassifier, "network": MultilayerPerceptronClassifier}[algo]
    extra = {"maxIter": 50} if algo == "logistic" and "maxIter" not in params else {}
    seed = {} if algo == "logistic" else {"seed": 42}
    return cls(**params, **extra, **seed)


def random_search(spark: SparkSession, data_dir: str, n_trials: int = 50, max_runtime_sec: float = 300.0, seed: int = 42) -> DataFrame:
    """Seeded random search over algorithms and settings within a trial and time budget; a
    leaderboard by validation AUC, written beside the best model, which is refitted and saved.

    Trials run side by side. None starts unless three times the longest trial so far still fits into
    ``max_runtime_sec``, which leaves time to finish it and to refit the best."""
    train, val = _split(spark, data_dir)
    train, val = train.cache(), val.cache()
    med = M.train_medians(train, FEATURES)
    rng = random.Random(seed)
    start = time.monotonic()
    taken = [0.0]

    def run(numbered):
        trial, (algo, params, est) = numbered
        begin = time.monotonic()
        if begin - start + 3 * max(taken) > max_runtime_sec:
            return None
        m = M.classifier_pipeline(train, FEATURES, est, standardize=True, impute=med)
        row = (trial, algo, json.dumps(params, sort_keys=True), M.holdout_auc(m, val))
        taken.append(time.monotonic() - begin)
        return row

    board = [r for r in _parallel(run, enumerate([_draw_trial(rng) for _ in range(n_trials)], 1)) if r]
    ranked = sorted(board, key=lambda r: (-r[3], r[0]))
    best = ranked[0]
    refit = M.classifier_pipeline(train, FEATURES, _rebuild(best[1], json.loads(best[2])), standardize=True, impute=med)
    path = _save(refit, spark, "automl_best", {"trial": best[0], "algorithm": best[1], "params": best[2], "val_auc": M.holdout_auc(refit, val)})
    rank = {r[0]: i + 1 for i, r in enumerate(ranked)}
    train.unpersist()
    val.unpersist()
    leaderboard = spark.createDataFrame([(*r, rank[r[0]]) for r in board], "trial int, algorithm string, params string, val_auc double, rank int")
    write_mart(leaderboard, path + "_leaderboard")
    return leaderboard


#: Search space of boosted trees: an ascending numeric pair is a range, other lists are choices.
GAP_SEARCH_SPACE = {"maxDepth": [2, 5], "stepSize": [0.05, 0.3], "maxIter": [10, 20, 40], "subsamplingRate": [0.6, 1.0]}


def _sample_space(space, rng):
    out = {}
    for k, v in space.items():
        if len(v) == 2 and all(isinstance(x, (int, float)) for x in v) and v[0] < v[1]:
            if all(isinstance(x, int) for x in v):
                out[k] = rng.randint(v[0], v[1])
            else:
                out[k] = rng.uniform(v[0], v[1])
        else:
            out[k] = rng.choice(v)
    return out


def gap_penalized_tuning(spark: SparkSession, data_dir: str, n_trials: int = 50, seed: int = 42) -> DataFrame:
    """Boosted trees tuned with loss ``min(max(1 - val_auc + 5 * max(0, dev_auc - val_auc), 0), 10)``;
    the three lowest-loss models blended on a 0.1 weight grid summing to 1, the blend with the best
    validation AUC winning. Trials run side by side. Blends are scored by exploding each row's blend scores (no join)."""
    train, val = _split(spark, data_dir)
    train, val = train.cache(), val.cache()
    med = M.train_medians(train, FEATURES)
    rng = random.Random(seed)

    def run(numbered):
        t, params = numbered
        m = M.classifier_pipeline(train, FEATURES, GBTClassifier(seed=42, **params), impute=med)
        dev_auc, val_auc = M.holdout_auc(m, train), M.holdout_auc(m, val)
        loss = min(max(1 - val_auc + 5 * max(0.0, dev_auc - val_auc), 0.0), 10.0)
        return {"trial": t, "dev_auc": dev_auc, "val_auc": val_auc, "loss": loss, "model": m}

    trials = _parallel(run, enumerate([_sample_space(GAP_SEARCH_SPACE, rng) for _ in range(n_trials)], 1))
    top = sorted(trials, key=lambda r: (r["loss"], r["trial"]))[:3]
    grid = [(a / 10, b / 10, (10 - a - b) / 10) for a in range(11) for b in range(11 - a)]
    scored = val.select("app_id", F.col(TARGET).alias("y"))
    for j, t in enumerate(top):
        scored = scored.join(M.positive_probability(t["model"], val).select("app_id", F.col("p").alias(f"p{j}")), "app_id")
    blends = F.array(*[
        F.struct(F.lit(g).alias("g"), sum(F.col(f"p{j}") * F.lit(w[j]) for j in range(len(top))).alias("s"))
        for g, w in enumerate(grid)
    ])
    long = scored.select("y", F.explode(blends).alias("b")).select("b.g", "b.s", "y")
    counts = long.groupBy("g", "s").agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg"))
    cum = running_totals(counts, ["g"], "s", ["neg"])
    P = val.where(F.col(TARGET) == 1).count()
    Nn = val.where(F.col(TARGET) == 0).count()
    aucs = cum.groupBy("g").agg(F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") / 2.0)).alias("num")).collect()
    by_g = {int(r["g"]): r["num"] / (P * Nn) for r in aucs}
    best_g = max(sorted(by_g), key=lambda g: by_g[g])
    weights = {t["trial"]: grid[best_g][j] for j, t in enumerate(top)}
    train.unpersist()
    val.unpersist()
    rows = [(t["trial"], t["dev_auc"], t["val_auc"], t["loss"], t["trial"] in weights, weights.get(t["trial"])) for t in trials]
    return spark.createDataFrame(rows, "trial int, dev_auc double, val_auc double, loss double, in_blend boolean, weight double")


def boosted_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (100 iterations, depth 5, rate 0.1): ranked feature importances with shares and
    a top-20 flag; validation log loss per iteration is written alongside."""
    train, val = _split(spark, data_dir)
    m = M.classifier_pipeline(train, FEATURES, GBTClassifier(maxIter=100, maxDepth=5, stepSize=0.1, seed=42))
    gbt = m.stages[-1]
    prepared = PipelineModel(m.stages[:-1]).transform(val.withColumn("label", F.col(TARGET).cast("double")))
    losses = gbt.evaluateEachIteration(prepared)
    write_mart(spark.createDataFrame(list(enumerate(losses, 1)), "iteration int, val_logloss double"), os.path.join(work_dir(spark, "diagnostics"), "loss"))
    imp = gbt.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    ranked = sorted(zip(FEATURES, imp), key=lambda t: (-t[1], t[0]))
    rows = [(f, float(v), float(v) / total, i + 1, i < 20) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, share double, rank int, top_n boolean")


CONTRIB_FEATURES = ["debt_ratio", "overdue_cnt", "inquiry_cnt_6m", "util_rate", "income"]


def linear_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled row and feature ``coef * (x - train mean)`` of a logistic model on train medians, plus a
    bias ``intercept + sum coef * mean``; together they sum to the row's log-odds."""
    mart = mature_mart(spark, data_dir)
    train = mart.where(dev_flag())
    med = M.train_medians(train, CONTRIB_FEATURES)
    m = M.classifier_pipeline(train, CONTRIB_FEATURES, LogisticRegression(maxIter=100), impute=med)
    lr = m.stages[-1]
    coefs = lr.coefficients.toArray().tolist()
    filled = M.impute_stage(med).transform(train)
    means, _ = M.moments(filled, [f"{c}{M.FILLED}" for c in CONTRIB_FEATURES])
    mu = [means[f"{c}{M.FILLED}"] for c in CONTRIB_FEATURES]
    bias = lr.intercept + sum(c * u for c, u in zip(coefs, mu))
    x = M.impute_stage(med).transform(mart)
    items = [
        F.struct(F.lit(f).alias("feature"), (F.lit(c) * (F.col(f"{f}{M.FILLED}") - F.lit(u))).alias("contribution"))
        for f, c, u in zip(CONTRIB_FEATURES, coefs, mu)
    ] + [F.struct(F.lit("bias").alias("feature"), F.lit(bias).alias("contribution"))]
    return x.select("app_id", F.explode(F.array(*items)).alias("_c")).select("app_id", "_c.feature", "_c.contribution")


def holdout_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A boosted default model on numeric fields plus channel and product categories, with a seeded
    stratified 80/20 holdout; metrics per sample, also written beside the model; saved with its
    preparation and reloaded."""
    mature = sampling.split_stratified(mature_mart(spark, data_dir), "app_id", TARGET, 0.0, 0.2, seed=42).cache()
    train, hold = mature.where(F.col("split") == "train"), mature.where(F.col("split") == "test")
    m = M.classifier_pipeline(train, NUMERIC_FEATURES, _gbt(), categorical=["channel", "product"])
    path = _save(m, spark, "default_model", {"features": NUMERIC_FEATURES, "categorical": ["channel", "product"]})
    reloaded = PipelineModel.load(path)
    out = []
    for name, rows in [("train", train), ("holdout", hold)]:
        scored = M.positive_probability(reloaded, rows)
        for r in metrics.classification_metrics(scored, "p", TARGET, 0.5).collect():
            out.append((name, r["metric"], r["value"]))
    mature.unpersist()
    result = spark.createDataFrame(out, "sample string, metric string, value double")
    write_mart(result, path + "_metrics")
    return result


def boosted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variables screened by information value (20 quantile bins, iv >= 0.02, else the first five),
    boosted trees (100 of depth 3, rate 0.1) on raw values with NULL as -9999, and
    ``score = round(1000 * p)`` per validation application."""
    mature = mature_mart(spark, data_dir)
    train, val = mature.where(dev_flag()), mature.where(~dev_flag())
    table = binning.woe_table(train, FEATURES, TARGET, 20)
    ivs = {r["variable"]: r["iv"] for r in table.groupBy("variable").agg(F.sum("iv").alias("iv")).collect()}
    kept = [f for f in FEATURES if ivs.get(f, 0.0) >= 0.02] or FEATURES[:5]
    m = M.classifier_pipeline(train, kept, GBTClassifier(maxIter=100, maxDepth=3, stepSize=0.1, seed=42), fill_missing=-9999.0)
    imp = m.stages[-1].featureImportances.toArray().tolist()
    write_mart(spark.createDataFrame(list(zip(kept, imp)), "variable string, importance double"), os.path.join(work_dir(spark, "boosted_scorecard"), "screen"))
    scored = M.positive_probability(m, val)
    return scored.select("app_id", F.round(F.lit(1000.0) * F.col("p")).cast("int").alias("score"))


#: Rows among which shadow copies are shuffled, on average, once a table has more than eight times as many.
SHADOW_ROWS = 200_000


def with_shadows(table: DataFrame, rows: int, names: list[str], seed: int, part_rows: int = SHADOW_ROWS) -> DataFrame:
    """``table`` (of ``rows`` rows) with a shuffled copy ``sh_<name>`` of each named column of doubles.

    Copies are shuffled within random partitions, inside the tasks; there are at least eight, and more
    for larger tables, so that none grows with the table."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema) + ", " + ", ".join(f"sh_{c} double" for c in names)

    def shadow(batches):
        g = np.random.default_rng(seed)
        for pdf in batches:
            for c in names:
                pdf[f"sh_{c}"] = g.permutation(pdf[c].to_numpy())
            yield pdf

    parts = max(8, rows // part_rows)
    return table.repartition(parts, F.floor(F.rand(seed) * parts)).mapInPandas(shadow, schema)


def boruta(spark: SparkSession, data_dir: str, max_iter: int = 100, alpha: float = 0.05, seed: int = 42) -> DataFrame:
    """Boruta (Kursa and Rudnicki, 2010): each round fits a class-balanced depth-5 forest on the
    candidates (features plus a seeded noise column) and shuffled shadow copies; a hit is an
    importance above the best shadow. A binomial test at ``alpha`` marks features selected or
    rejected; the search ends when none is tentative or after ``max_iter`` rounds."""
    mature = mature_mart(spark, data_dir).withColumn("noise", sampling.seeded_hash("app_id", seed) / F.lit(float(2**60)))
    cands = FEATURES + ["noise"]
    med = M.train_medians(mature, FEATURES)
    med["noise"] = 0.5
    filled = M.impute_stage(med).transform(mature).select(*[F.col(f"{c}{M.FILLED}").alias(c) for c in cands], F.col(TARGET).cast("double").alias("label"))
    w = M.balanced_weights(mature, TARGET)
    filled = filled.withColumn("w", M.weight_column("label", {float(k): v for k, v in w.items()})).cache()
    hits = {c: 0 for c in cands}
    status = {c: "tentative" for c in cands}
    rounds = 0
    n = filled.count()

    for r in range(max_iter):
        rounds = r + 1
        rs = seed + 1000 + r
        shuffled = with_shadows(filled, n, cands, rs)
        cols = cands + [f"sh_{c}" for c in cands]
        data = VectorAssembler(inputCols=cols, outputCol="features").transform(shuffled)
        rf = RandomForestClassifier(numTrees=30, maxDepth=5, seed=rs, weightCol="w").fit(data)
        imp = rf.featureImportances.toArray()
        shadow_max = float(imp[len(cands):].max())
        for i, c in enumerate(cands):
            if imp[i] > shadow_max:
                hits[c] += 1
        for c in cands:
            if status[c] != "tentative":
                continue
            if M.binom_sf(hits[c], rounds) < alpha:
                status[c] = "selected"
            elif M.binom_cdf(hits[c], rounds) < alpha:
                status[c] = "rejected"
        if all(s != "tentative" for s in status.values()):
            break
    filled.unpersist()
    return spark.createDataFrame([(c, status[c], hits[c]) for c in cands], "feature string, status string, hits int")
