"""Binning edge cases, policy learners and latent features against direct computation."""

import itertools
import os

import numpy as np
import pytest

from credere.operators import binning
from credere.plans import latent_jobs


def test_bins_put_edge_values_in_the_lower_bin_and_handle_constants(spark):
    rows = [(float(x), 1.0, int(x > 5)) for x in [1, 2, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10]] + [(None, None, 0)]
    df = spark.createDataFrame(rows, "x double, c double, y int")
    bins = binning.fit_quantile_bins(df, ["x", "c"], 4)
    assert bins["c"].n_bins == 1 and bins["c"].edges == (1.0,)
    edges = bins["x"].edges
    idx = {r["x"]: r["b"] for r in df.select("x", bins["x"].index("x").alias("b")).collect() if r["x"] is not None}
    for x, b in idx.items():
        assert b == 1 + sum(x > e for e in edges[1:-1])
    table = {(r["variable"], r["bin"]): r for r in binning.woe_table(df, ["x", "c"], "y", bins=bins).collect()}
    assert table[("c", 1)]["n"] == 12 and table[("c", 1)]["iv"] == 0.0
    assert sum(r["n"] for k, r in table.items() if k[0] == "x") == 12


def test_recode_honours_brackets(spark):
    df = spark.createDataFrame([(0.2,), (0.4,), (0.41,), (None,), (-1.0,)], "r double")
    out = binning.recode(df, [("r", 1, "[0, 0.2]"), ("r", 2, "(0.2, 0.4]"), ("r", 3, "(0.4, inf)")])
    assert [row["r_recode"] for row in out.collect()] == [1, 2, 3, None, None]


def test_width_bins_list_every_bin(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (10.0,), (3.0,)], "x double")
    rows = sorted(binning.width_bin_counts(df, ["x"], 10).collect(), key=lambda r: r["bin"])
    assert [r["bin"] for r in rows] == list(range(1, 11)) and sum(r["n"] for r in rows) == 4
    assert rows[0]["n"] == 1 and rows[2]["n"] == 1 and rows[3]["n"] == 0 and rows[9]["n"] == 2


def test_svd_coordinates_are_orthonormal(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    u = np.array([r["u"] for r in latent_jobs.svd_coordinates(spark, d).collect()])
    np.testing.assert_allclose(u.T @ u, np.eye(u.shape[1]), atol=1e-8)


def test_reconstruction_flags_the_top_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rows = latent_jobs.reconstruction_anomalies(spark, d).collect()
    err = np.array([r["recon_error"] for r in rows])
    flagged = np.array([r["anomaly"] for r in rows])
    assert flagged.sum() == (err > np.quantile(err, 0.95)).sum()
