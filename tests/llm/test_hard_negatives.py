"""Hard negatives against sorting all scores, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from credere.llm.hard_negatives import cover_tree, mine_hard_negatives, whole_labelled_vectors
from tests.llm import plain

COLUMNS = "vec_id long, label int, embedding array<double>, tree string, wishes int"


def made_up_vectors(n: int, size: int) -> list[tuple]:
    """Clusters, copies and small numbers, so that many scores tie; one label holds a third of the rows."""
    rng = np.random.default_rng(7)
    centres = rng.integers(-9, 10, (6, size))
    vectors = centres[rng.integers(0, 6, n)] + rng.integers(-1, 2, (n, size))
    vectors[n // 2 : n // 2 + n // 5] = vectors[0]
    return [(k * 3 - 90, int(rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7])), v.tolist()) for k, v in enumerate(vectors)]


@pytest.mark.parametrize("tree_rows", [4096, 60])
def test_hard_negatives_match_sorting(spark, tree_rows):
    rows = made_up_vectors(400, 5)
    table = [(i, label, [x / 256 for x in v], "clash", None) for i, label, v in rows]
    odd = [(-5, 1, None), (-6, None, [1.0] * 5), (-7, 1, [float("nan")] * 5), (-8, 1, [float("inf")] * 5), (-9, 1, [None] * 5), (-10, 1, []), (-11, 1, [1.0]), (None, 1, [1.0] * 5)]
    table += [(*r, "clash", None) for r in odd] + table[:9]
    found = mine_hard_negatives(whole_labelled_vectors(spark.createDataFrame(table, COLUMNS)), F.col("vec_id") % 10 == 0, tree_rows=tree_rows).collect()
    assert sorted(map(tuple, found)) == sorted(plain.hard_negatives(rows, {i for i, *_ in rows if i % 10 == 0}))


def test_balls_hold_all_rows_below_them():
    vectors = np.array([v for *_, v in made_up_vectors(300, 4)], float)
    centres, radii, ends, again = cover_tree(vectors)
    begins = np.append(1, ends[:-1])
    assert sorted(centres[~again]) == list(range(300))

    def below(node):
        return [centres[node], *(row for child in range(begins[node], ends[node]) for row in below(child))]

    for node in range(len(centres)):
        assert np.linalg.norm(vectors[below(node)] - vectors[centres[node]], axis=1).max() <= radii[node] + 1e-6


def test_no_vectors_give_no_negatives(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert mine_hard_negatives(whole_labelled_vectors(none), F.col("vec_id") % 10 == 0).count() == 0
