"""Scoring with models that live outside Spark: any Python model object, an ONNX file, or a
text classifier.

Rows stream through ``mapInPandas`` in Arrow batches; each task builds its model once from a
caller's factory (or loads the ONNX file once) and scores batch by batch, so the model is never
shipped per row and the work is spread over all partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def score_external(
    df: DataFrame,
    make_model: Callable[[], object],
    feature_cols: Sequence[str],
    key_cols: Sequence[str] = ("app_id",),
    output_mode: str = "score",
    n_outputs: int | None = None,
    score_col: str = "p",
) -> DataFrame:
    """Score with an object having ``predict_proba`` (class-1 column) or ``predict``; with
    ``output_mode="embedding"`` its ``transform`` output becomes columns ``emb_0 .. emb_{k-1}``.
    Missing feature values reach the model as NaN."""
    keys, feats = list(key_cols), list(feature_cols)
    base = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in feats])
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in base.schema.fields if f.name in keys)
    if output_mode == "embedding":
        if not n_outputs:
            raise ValueError("embedding output needs n_outputs")
        schema = key_schema + ", " + ", ".join(f"emb_{i} double" for i in range(n_outputs))
    else:
        schema = f"{key_schema}, {score_col} double"

    def run(batches):
        model = make_model()
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float)
            out = pdf[keys].copy()
            if output_mode == "embedding":
                emb = np.asarray(model.transform(x), dtype=float)
                for i in range(n_outputs):
                    out[f"emb_{i}"] = emb[:, i]
            elif hasattr(model, "predict_proba"):
                out[score_col] = np.asarray(model.predict_proba(x), dtype=float)[:, 1]
            else:
                out[score_col] = np.asarray(model.predict(x), dtype=float)
            yield out

    return base.mapInPandas(run, schema)


def score_onnx(
    df: DataFrame,
    model_path: str,
    feature_cols: Sequence[str],
    key_cols: Sequence[str] = ("app_id",),
    batch_size: int = 10_000,
    score_col: str = "p",
) -> DataFrame:
    """Score with an ONNX model in float32 batches of at most ``batch_size`` rows: column 1 of the
    second output if the model has one (class probabilities), otherwise the first output."""
    keys, feats = list(key_cols), list(feature_cols)
    base = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in feats])
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in base.schema.fields if f.name in keys)

    def run(batches):
        import onnxruntime as ort

        sess = ort.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        name = sess.get_inputs()[0].name
        n_out = len(sess.get_outputs())
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start : start + batch_size]
                x = part[feats].to_numpy(dtype=np.float32)
                res = sess.run(None, {name: x})
                if n_out > 1:
                    p = np.asarray(res[1], dtype=float)[:, 1]
                else:
                    p = np.asarray(res[0], dtype=float).reshape(len(part), -1)[:, 0]
                out = part[keys].copy()
                out[score_col] = p
                yield out

    return base.mapInPandas(run, f"{key_schema}, {score_col} double")


def classify_text(
    df: DataFrame,
    make_model: Callable[[], Callable[[list[str]], list[tuple[str, float]]]],
    text_col: str,
    key_cols: Sequence[str] = ("app_id",),
    batch_size: int = 512,
) -> DataFrame:
    """Label texts with a caller-supplied classifier taking a list of texts and returning
    ``(label, score)`` per text, in batches of ``batch_size``; a NULL text is passed as ``""``."""
    keys = list(key_cols)
    base = df.select(*keys, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in base.schema.fields if f.name in keys)

    def run(batches):
        model = make_model()
        for pdf in batches:
            texts = pdf["_text"].tolist()
            labels, scores = [], []
            for start in range(0, len(texts), batch_size):
                for lab, sc in model(texts[start : start + batch_size]):
                    labels.append(lab)
                    scores.append(float(sc))
            out = pdf[keys].copy()
            out["pred_label"] = pd.Series(labels, index=pdf.index, dtype=object)
            out["pred_score"] = pd.Series(scores, index=pdf.index, dtype=float)
            yield out

    return base.mapInPandas(run, f"{key_schema}, pred_label string, pred_score double")
