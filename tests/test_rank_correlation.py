"""Rank correlations against comparing all pairs of rows."""

import math

import numpy as np
import pytest

from credere.operators.rank_correlation import discordant, rank_correlations
from credere.plans import profiling_jobs


def average_ranks(v):
    return np.array([(v < x).sum() + ((v == x).sum() + 1) / 2 for x in v])


def plain(a, b):
    """(n, Spearman, Kendall) of two columns with None for missing values."""
    rows = np.array([(x, y) for x, y in zip(a, b, strict=True) if x is not None and y is not None and x == x and y == y]).reshape(-1, 2)
    x, y = rows.T
    if len(rows) < 2 or len(set(x)) == 1 or len(set(y)) == 1:
        return len(rows), None, None
    dx, dy = np.sign(x[:, None] - x), np.sign(y[:, None] - y)
    return len(rows), np.corrcoef(average_ranks(x), average_ranks(y))[0, 1], (dx * dy).sum() / math.sqrt((dx**2).sum() * (dy**2).sum())


@pytest.mark.parametrize("range_rows", [500_000, 15])
def test_coefficients_match_all_pairs(spark, range_rows):
    rng = np.random.default_rng(5)
    x = rng.normal(size=300)
    columns = {
        "a": x, "b": x**3 + rng.normal(size=300), "c": rng.integers(0, 3, 300), "d": np.where(rng.random(300) < 0.6, 0, x),
        "e": np.ones(300), "f": -np.round(x, 1),
    }
    lists = {k: [None if rng.random() < 0.1 else float(t) for t in v] for k, v in columns.items()}
    lists["a"][3] = float("nan")
    lists["g"] = [None] * 299 + [1.0]
    table = spark.createDataFrame(list(zip(*lists.values(), strict=True)), ", ".join(f"{k} double" for k in lists))
    found = {(r["method"], r["col_a"], r["col_b"]): r for r in rank_correlations(table, list(lists), range_rows=range_rows).collect()}
    assert len(found) == 42
    for method, a, b in found:
        n, *wanted = plain(lists[a], lists[b])
        r = wanted[method == "kendall"]
        row = found[method, a, b]
        assert row["n"] == n and row["high"] == (r is not None and abs(r) >= 0.8)
        assert row["r"] is None if r is None else row["r"] == pytest.approx(r, abs=1e-12)


def test_discordant_pairs_are_counted_by_weight():
    rng = np.random.default_rng(2)
    x, y, n = rng.integers(0, 9, (3, 200))
    wanted = ((x[:, None] < x) & (y[:, None] > y)) * n[:, None] * n
    assert discordant(x, y, n) == wanted.sum()


def test_job_gives_both_coefficients_of_every_pair(spark, tiny_dir):
    rows = profiling_jobs.mart_rank_correlations(spark, tiny_dir).collect()
    assert len(rows) == 72 and all(r["r"] is None or abs(r["r"]) <= 1 for r in rows)
