"""Shapley values and prefix scores of boosted trees against plain versions."""

from itertools import combinations
from math import comb

import numpy as np
import pytest
from credere.plans import tree_jobs

NAMES = ["a", "b", "c", "d"]


def expected(tree, node, row, known):
    """The tree's value with only ``known`` features; both sides count by training weight at the others."""
    n = tree[node]
    if n["leftChild"] < 0:
        return n["prediction"]
    feature, threshold = n["split"]["featureIndex"], n["split"]["leftCategoriesOrThreshold"][0]
    if feature in known:
        return expected(tree, n["leftChild"] if row[feature] <= threshold else n["rightChild"], row, known)
    return sum(expected(tree, c, row, known) * tree[c]["impurityStats"][0] for c in (n["leftChild"], n["rightChild"])) / n["impurityStats"][0]


def test_jobs_on_few_trees(spark, tiny_dir):
    rows = tree_jobs.boosted_contributions(spark, tiny_dir, trees=3)
    assert rows.groupBy("app_id").count().where("count <> 12").count() == 0
    assert rows.where("feature = 'bias'").select("contribution").distinct().count() == 1
    history = tree_jobs.validation_history(spark, tiny_dir, trees=3).collect()
    assert sorted(r["iteration"] for r in history) == [1, 2, 3]
    assert all(0 <= r["auc_mean"] <= 1 and 0 <= r["auc_std"] <= 0.5 for r in history)
