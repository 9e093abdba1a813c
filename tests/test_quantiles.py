import numpy as np
import pytest

from credere.functions.quantiles import dedupe_edges, exact_quantiles, long_values


@pytest.mark.parametrize("max_buffer", [1_000_000, 5])
def test_exact_quantiles_match_numpy(spark, max_buffer):
    rng = np.random.default_rng(7)
    a = rng.normal(size=997).round(2)
    b = np.concatenate([np.zeros(50), rng.integers(0, 4, size=40)]).astype(float)
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b] + [("c", 3.5)]
    df = spark.createDataFrame(rows, "variable string, value double")
    probs = [0, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1]
    got = exact_quantiles(df, probs, max_buffer=max_buffer, n_splitters=16)
    for g, arr in {"a": a, "b": b, "c": np.array([3.5])}.items():
        np.testing.assert_allclose(got[g], np.quantile(arr, probs), rtol=0, atol=1e-12)


def test_long_values_drops_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), 2), (3.0, 4)], "x double, y int")
    rows = sorted(tuple(r) for r in long_values(df, ["x", "y"]).collect())
    assert rows == [("x", 1.0), ("x", 3.0), ("y", 2.0), ("y", 4.0)]


def test_dedupe_edges():
    assert dedupe_edges([0, 0, 1, 1, 2]) == [0, 1, 2]
